"""The whole jobs write their outputs, and what they write reads back the same."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from taxaframe.plans import (communities,
                             simulation)
from taxaframe.sources.tables import read_table


def _load(spark, tables, name):
    return spark.read.parquet(os.path.join(tables, f"{name}.parquet"))


def test_build_communities_rewrites_only_given_samples(spark, root, scratch_dir):
    tables = os.path.join(root, "sf0.01")
    profile, catalog = _load(spark, tables, "taxon_profiles"), _load(spark, tables, "model_catalog")
    communities.run_build_communities(spark, profile, catalog, scratch_dir)
    parts = os.path.join(scratch_dir, "communities")
    before = {p: os.path.getmtime(os.path.join(parts, p)) for p in os.listdir(parts)
              if p.startswith("sample_id=")}
    one = sorted(before)[0].split("=", 1)[1]
    communities.run_build_communities(spark, profile.where(f"sample_id = '{one}'"), catalog,
                                      scratch_dir)
    after = {p: os.path.getmtime(os.path.join(parts, p)) for p in before}
    changed = [p for p in before if after[p] != before[p]]
    assert changed == [f"sample_id={one}"]
    manifest = read_table(spark, f"{scratch_dir}/manifest", {"total_taxa": "long"})
    # Samples without any modelled taxon have a manifest row but no community.
    assert manifest.count() == communities.community_manifest(spark, tables).count()


def test_stage_jobs(spark, root, scratch_dir):
    # Defined here so that it is shipped to the workers by value.
    def _growth_rule(members, medium, tradeoff):
        # Made-up rule for the test: every member grows in proportion to its share.
        return pd.DataFrame({"taxon": members["species"],
                             "abundance": members["community_share"],
                             "growth_rate": members["community_share"] * tradeoff})

    tables = os.path.join(root, "sf0.01")
    profile, catalog = _load(spark, tables, "taxon_profiles"), _load(spark, tables, "model_catalog")
    medium = _load(spark, tables, "growth_medium")
    summary = simulation.run_tradeoff_stage(spark, profile, catalog, medium, _growth_rule,
                                            f"{scratch_dir}/sweep")
    rows = summary.collect()
    assert len(rows) == 10 and all(r["mean_growing_fraction"] == 1.0 for r in rows)
    grown = simulation.run_grow_stage(spark, profile, catalog, medium, _growth_rule, 0.6,
                                      f"{scratch_dir}/grow")
    members = communities.community_members(spark, tables)
    assert grown.count() == members.count()
    assert {r["sample_id"] for r in grown.select("sample_id").distinct().collect()} == \
        {r["sample_id"] for r in members.select("sample_id").distinct().collect()}

"""The small worked example: counts, hits, manifest and catalog written by
hand, with results worked out by reading the rules (species rank, no renames)."""

from __future__ import annotations

import pandas as pd
import pytest

from tables import (CATALOG_SCHEMA, COUNTS_SCHEMA, HITS_SCHEMA, MANIFEST_SCHEMA,
                    RULES_SCHEMA, write_tables)
from taxaframe.plans import profiles


@pytest.fixture(scope="module")
def example():
    counts = pd.DataFrame(
        [("s1", "a1", 60), ("s1", "a2", 20), ("s1", "a3", 10), ("s1", "a4", 10),
         ("s1", "a5", 0), ("s2", "a3", 5), ("s2", "a4", 15), ("s3", "a1", 0),
         ("s4", "a1", 1), ("s4", "a3", 4), ("s4", "a5", 3)],
        columns=["sample_id", "asv", "count"]).assign(run_id="r1")
    hit_rows = [(1, "a1", "G2", 250, 250, 100.0, 462.0), (2, "a1", "G1", 250, 250, 100.0, 462.0),
                (3, "a1", "G1", 250, 250, 100.0, 462.0), (4, "a1", "G3", 250, 250, 96.0, 407.0),
                (5, "a2", "G2", 220, 200, 97.0, 337.0), (6, "a3", "G3", 250, 200, 100.0, 370.0),
                (7, "a5", "G4", 250, 250, 96.0, 407.0)]
    hits = pd.DataFrame([dict(hit_no=h, asv=a, taxid="0", accession=acc, title=f"{acc} 1 x",
                              query_length=q, align_length=al, nident=al, pident=p,
                              bitscore=b, evalue=1e-100, score=int(b))
                         for h, a, acc, q, al, p, b in hit_rows])
    manifest = pd.DataFrame([("G1", "Alpha", "Alpha one", "Alpha one X"),
                             ("G2", "Alpha", "Alpha one", "Alpha one Y"),
                             ("G3", "Beta", "Beta two", "Beta two Z"),
                             ("G4", "Gamma", "Gamma sp", "Gamma lavalensis")],
                            columns=["id", "genus", "species", "strain"])
    catalog = pd.DataFrame([("m1", "Alpha", "Alpha one", "m1.json"),
                            ("m2", "Gamma", "Gamma lavalensis", "m2.json")],
                           columns=["id", "genus", "species", "file"])
    rules = pd.DataFrame({"rule_no": pd.Series([], dtype="int32"), "A": [], "B": []})
    return write_tables({"asv_counts": (counts, COUNTS_SCHEMA), "blast_hits": (hits, HITS_SCHEMA),
                         "genome_manifest": (manifest, MANIFEST_SCHEMA),
                         "model_catalog": (catalog, CATALOG_SCHEMA),
                         "taxon_overrides": (rules, RULES_SCHEMA)})


def test_profile_and_reports(spark, example):
    profile = profiles.genome_to_taxon_profile(spark, example).collect()
    assert len(profile) == 9
    assert sum(r["species"] is None for r in profile) == 2
    assert {"Gamma lavalensis"} <= {r["species"] for r in profile}

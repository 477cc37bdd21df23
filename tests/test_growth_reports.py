"""Reports on stored growth results, on small archives made up for the test."""

from __future__ import annotations

import io
import zipfile
from datetime import datetime

import pandas as pd
import pytest

from taxaframe.operators import growth_reports
from taxaframe.plans import simulation


def _archive(path, day, rates, exchanges="", annotations=""):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("growth_rates.csv", "sample_id,taxon,abundance,growth_rate,tradeoff\n" + rates)
        z.writestr("exchanges.csv", "sample_id,taxon,reaction,flux,direction\n" + exchanges)
        z.writestr("annotations.csv", "reaction,metabolite,name\n" + annotations)
    return path, datetime(2026, 3, day), len(out.getvalue()), out.getvalue()


@pytest.fixture
def archives(spark):
    return spark.createDataFrame([
        _archive("growth/S1.zip", 1, "S1,A_a,0.5,1.0,0.6\nS1,B_b,0.5,2.0,0.6\nS1,C_c,0.1,,0.6\n"),
        _archive("rerun/S1.zip", 2, "S1,A_a,0.4,1.5,0.6\nS1,D_d,0.6,2.0,0.6\n",
                 "S1,A_a,EX_x,2.0,export\nS1,A_a,EX_x,2.0,export\nS1,D_d,EX_x,-1.0,export\n"
                 "S1,medium,EX_x,9,import\nS1,D_d,EX_y,,import\nS1,D_d,EX_z,0,import\n",
                 "EX_x,x2,x\nEX_x,x1,x\nEX_x,x1,x\n"),
        _archive("growth/S2.zip", 1, "S2,A_a,1.0,1.0,0.6\n"),
        ("rerun/S2.zip", datetime(2026, 3, 9), 3, b"bad"),
    ], "path string, modification_time timestamp, length long, content binary")


def test_drift_compares_the_last_two_usable_results(archives):
    rows = growth_reports.growth_drift(archives).collect()
    assert [tuple(r) for r in rows] == [("S1", 1, 1, 1, 0.5, 0.5, 0.5)]


def test_results_are_stale_when_a_community_changed(spark, archives):
    members = spark.createDataFrame([("S1", "A a", 0.5), ("S1", "E e", 0.5), ("S2", "A a", 1.0), ("S3", "A a", 1.0)],
                                    "sample_id string, species string, community_share double")
    rows = growth_reports.stale_results(members, archives).orderBy("sample_id").collect()
    assert [tuple(r) for r in rows] == [("S1", 1, 1, 1, True), ("S2", 0, 0, 0, False)]


def test_metabolite_rates_weigh_fluxes_by_abundance(archives):
    rows = growth_reports.metabolite_rates(archives).orderBy("reaction").collect()
    assert [tuple(r) for r in rows] == [("S1", "EX_x", "x1", pytest.approx(1.6), pytest.approx(0.6), 1, 1),
                                        ("S1", "EX_z", None, 0.0, 0.0, 0, 0)]


def test_growth_tables_are_merged_and_failures_recorded(spark, scratch_dir):
    def made_up_growth(members, medium, tradeoff):
        if (members["species"] == "B b").any():
            raise ValueError("no solution")
        return {"exchanges": pd.DataFrame({"taxon": members["species"], "reaction": "EX_x", "flux": -1.0,
                                           "direction": "import"}),
                "growth_rates": pd.DataFrame({"taxon": members["species"], "abundance": 1.0, "growth_rate": tradeoff}),
                "annotations": pd.DataFrame({"reaction": medium["reaction"], "metabolite": "x", "name": "x"})}

    profile = spark.createDataFrame([("S1", "A a", 1.0), ("S2", "B b", 1.0), ("S3", "A a", 1.0)],
                                    "sample_id string, species string, abundance double")
    catalog = spark.createDataFrame([("m1", "A a"), ("m2", "B b")], "id string, species string")
    medium = spark.createDataFrame([("EX_x", 1.0), ("EX_y", 0.0), ("EX_z", float("nan"))], "reaction string, flux double")
    tables = simulation.run_growth_tables(spark, profile, catalog, medium, made_up_growth, 0.6, scratch_dir)
    assert sorted(map(tuple, tables["growth_rates"].collect())) == [("S1", "A a", 1.0, 0.6, 0.6), ("S3", "A a", 1.0, 0.6, 0.6)]
    assert tables["exchanges"].count() == 2
    assert [tuple(r) for r in tables["annotations"].collect()] == [("EX_x", "x", "x")]
    failed = tables["failed_samples"].collect()
    assert [r["sample_id"] for r in failed] == ["S2"] and "no solution" in failed[0]["message"]

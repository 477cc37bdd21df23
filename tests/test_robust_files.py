"""Damaged archives, quoted and reordered CSV files, emptied samples, and tables stored as folders."""

from __future__ import annotations

import io
import os
import zipfile
from datetime import datetime

import pytest

from oracle import assert_same_rows
from taxaframe.plans import communities
from taxaframe.sources.tables import read_results, read_table, write_results, write_table
from taxaframe.streaming import jobs

ARCHIVES = "path string, modification_time timestamp, length long, content binary"
RATES = "sample_id,taxon,abundance,growth_rate,tradeoff\ns1,a,1,0.5,0.5\n"


def bundle(rates: str = RATES) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("exchanges.csv", "sample_id,taxon,reaction,flux,direction\n")
        z.writestr("growth_rates.csv", rates)
        z.writestr("annotations.csv", "reaction,metabolite,name\n")
    return out.getvalue()


def damaged(at: int, by: int) -> bytes:
    """A bundle corrupted on purpose."""
    data = bytearray(bundle(RATES * 50))
    data[at] ^= by
    return bytes(data)


def archive_rows(spark, contents: dict[str, bytes]):
    return spark.createDataFrame([(p, datetime(2026, 3, i + 1), len(c), bytearray(c)) for i, (p, c) in
                                  enumerate(contents.items())], ARCHIVES)


def test_sample_without_new_rows_loses_its_old_ones(spark, scratch_dir):
    path, schema = f"{scratch_dir}/results", "value int, sample_id string"
    first = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], schema)
    write_results(first, path)
    write_results(first.where("value = 9"), path, replaced=spark.createDataFrame([("a",)], "sample_id string"))
    assert sorted(r.sample_id for r in read_results(spark, path, first.schema).collect()) == ["b", "c"]
    write_results(first.where("value = 1"), path, replaced=spark.createDataFrame([("a",), ("b",)], "sample_id string"))
    assert sorted(r.sample_id for r in read_results(spark, path, first.schema).collect()) == ["a", "c"]


def test_csv_round_trip_of_quotes_and_commas(spark, scratch_dir):
    rows = [("007", 'Alpha "x", var', 0.5), ("8", "Beta, y", None), ("9", '"', 1.0)]
    write_table(spark.createDataFrame(rows, "sample_id string, species string, abundance double"), f"{scratch_dir}/t")
    back = read_table(spark, f"{scratch_dir}/t", {"sample_id": "string", "species": "string", "abundance": "double"})
    assert sorted(tuple(r) for r in back.collect()) == rows


def test_csv_files_with_other_column_orders(spark, scratch_dir):
    paths = [f"{scratch_dir}/a.csv", f"{scratch_dir}/b.csv"]
    for path, text in zip(paths, ("sample_id,species\n1,Alpha\n", "species,sample_id\nBeta,2\n")):
        with open(path, "w") as out:
            out.write(text)
    got = read_table(spark, paths, {"sample_id": "string", "species": "string"})
    assert sorted((r.sample_id, r.species) for r in got.collect()) == [("1", "Alpha"), ("2", "Beta")]


@pytest.mark.parametrize("stream, batch, tables", [
    (jobs.stream_tradeoff_summary, communities.tradeoff_summary, ["tradeoff_rates"]),
    ])
def test_streams_read_tables_stored_as_folders(spark, root, scratch_dir, stream, batch, tables):
    source = os.path.join(root, "sf0.001")
    for name in tables:
        spark.read.parquet(f"{source}/{name}.parquet").repartition(2).write.parquet(f"{scratch_dir}/{name}.parquet")
    got = stream(spark, scratch_dir)
    assert got.count() > 0
    assert_same_rows(got, batch(spark, source).toPandas())


def test_samples_are_written_by_many_tasks(spark, scratch_dir):
    write_results(spark.range(0, 60, 1, 1).selectExpr("concat('S', id) AS sample_id", "id"), f"{scratch_dir}/table")
    files = [name for _, _, names in os.walk(f"{scratch_dir}/table") for name in names if name.startswith("part-")]
    assert len(files) == 60
    assert len({name.split("-")[1] for name in files}) > 4

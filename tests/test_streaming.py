"""Streaming jobs: input arrives in parts, the job is stopped and restarted on
the same checkpoint, and the end result equals the batch job."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from oracle import assert_same_rows
from taxaframe.plans import communities
from taxaframe.streaming import common, jobs
from taxaframe.streaming.common import file_stream, read_or_empty, run_to_end, table_stream, touches


def _split(table_path: str, parts: int, key=None) -> list[str]:
    """Write a table as ``parts`` Parquet files in a fresh folder (not yet visible)."""
    table = pq.read_table(table_path)
    if key is not None:
        table = table.take(key(table))
    n = table.num_rows
    folder = tempfile.mkdtemp(prefix="taxaframe-parts-")
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(folder, f"part-{i}.staged")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def _land(paths: list[str], inbox: str) -> None:
    for p in paths:
        os.rename(p, os.path.join(inbox, os.path.basename(p).replace(".staged", ".parquet")))


def _run_in_parts(spark, table, build, parts=3, key=None):
    """Land the parts one by one, restarting the job each time; then once more
    with nothing new.  Returns the job's output folder."""
    staged = _split(table, parts, key)
    inbox = tempfile.mkdtemp(prefix="taxaframe-inbox-")
    out = tempfile.mkdtemp(prefix="taxaframe-out-")
    schema = pq.read_schema(staged[0])
    spark_schema = spark.read.parquet(table).schema
    for i in range(parts + 1):
        if i < parts:
            _land([staged[i]], inbox)
        stream = file_stream(spark, inbox, spark_schema, max_files=1)
        run_to_end(build(stream, out, f"{out}/_checkpoint"))
    assert schema is not None
    return out


def test_tradeoff_summary_stream_survives_restarts(spark, root):
    tables = os.path.join(root, "sf0.1")
    out = _run_in_parts(spark, f"{tables}/tradeoff_rates.parquet",
                        lambda s, o, c: jobs.tradeoff_summary_stream(s, o, c))
    got = read_or_empty(spark, f"{out}/summary", jobs.SUMMARY_SCHEMA, partition_by=None)
    assert_same_rows(got, communities.tradeoff_summary(spark, tables).toPandas())


def test_a_batch_reads_its_own_partitions_only(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    spark.range(40).selectExpr("id", "concat('00', id) AS sample_id").write.partitionBy("sample_id").parquet(path)
    batch = spark.createDataFrame([("003",), ("0017",), (None,)], "sample_id string")
    read = spark.read.schema("id long, sample_id string").parquet(path).where(touches(batch))
    assert {r.sample_id for r in read.collect()} >= {"003", "0017"}
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "xxhash64(sample_id" in plan.split("PartitionFilters: ")[1].split("PushedFilters")[0]
    assert read.select("_metadata.file_path").distinct().count() < 5
    assert spark.read.parquet(path).where(touches(batch.limit(0))).count() == 0


def test_many_samples_share_few_folders(spark, scratch_dir):
    rows = spark.range(3000).selectExpr("concat('S', id) AS sample_id", "id")
    common.write_groups(rows, f"{scratch_dir}/table")
    assert len([name for name in os.listdir(f"{scratch_dir}/table") if "=" in name]) <= 256
    assert common.read_groups(spark, f"{scratch_dir}/table", rows.schema, rows).count() == 3000


def test_growth_results_lie_in_groups_of_samples(spark, root, scratch_dir, monkeypatch):
    monkeypatch.setattr(common, "SAMPLE_GROUPS", 2)
    stream = table_stream(spark, os.path.join(root, "sf0.1"), "growth_archives")
    run_to_end(jobs.growth_archive_stream(stream, scratch_dir, f"{scratch_dir}/_checkpoint"))
    stored = f"{scratch_dir}/growth_rates"
    groups = [name for name in os.listdir(stored) if "=" in name]
    assert len(groups) == 2
    assert sum(name.startswith("_sample=") for group in groups for name in os.listdir(f"{stored}/{group}")) > 50


@pytest.mark.parametrize("table, job", [("tradeoff_rates", jobs.tradeoff_summary_stream),
                                        ("growth_archives", jobs.growth_archive_stream)])
def test_small_files_share_a_batch(spark, root, scratch_dir, table, job):
    os.mkdir(f"{scratch_dir}/{table}.parquet")
    _land(_split(os.path.join(root, "sf0.01", f"{table}.parquet"), 5), f"{scratch_dir}/{table}.parquet")
    run_to_end(job(table_stream(spark, scratch_dir, table), f"{scratch_dir}/out", f"{scratch_dir}/checkpoint"))
    assert [name for name in os.listdir(f"{scratch_dir}/checkpoint/commits") if name.isdigit()] == ["0"]

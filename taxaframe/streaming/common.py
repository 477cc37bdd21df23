"""Shared pieces of the streaming jobs.

Every job reads a folder of Parquet files as a file stream, keeps its
progress in a checkpoint folder, and writes with ``foreachBatch`` in a way
that makes a replayed micro-batch harmless: a batch's own files are written
under its batch id (replacing what an interrupted attempt left), and derived
tables are rewritten per sample, or per group of samples, with dynamic
partition overwrite.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from taxaframe.session import cut_lineage
from taxaframe.sources.files import is_file
from taxaframe.sources.tables import read_results, table_path


#: Files of this size together make a micro-batch: its fixed costs are then small beside its work.
BATCH_BYTES = 1 << 30


def file_stream(spark: SparkSession, folder: str, schema: T.StructType,
                glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """New Parquet files of ``folder`` (matching ``glob``) as a stream.

    A micro-batch takes ``max_files`` files, or by default about BATCH_BYTES.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, tables_dir: str, name: str,
                 max_files: int | None = None) -> DataFrame:
    """One table of a tables folder as a file stream, with the table's own schema.

    The table may be one file or a folder of part files.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    if is_file(spark, path):  # a stream reads folders: take this one file of its own
        folder, file = path.rsplit("/", 1)
        return file_stream(spark, folder, schema, file, max_files)
    return file_stream(spark, path, schema, "*", max_files)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def start(stream: DataFrame, process, checkpoint: str, output_mode: str = "append",
          once: bool = True, name: str | None = None) -> StreamingQuery:
    """Start ``process(batch, batch_id)`` over ``stream`` with a checkpoint folder.

    ``once`` processes everything available and stops (``availableNow``);
    otherwise the query keeps running and picks up new files as they land.
    """
    writer = (stream.writeStream.foreachBatch(process).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType,
                  partition_by: str | None = "sample_id") -> DataFrame:
    """A table written by these jobs, or an empty one before the first write."""
    try:
        if partition_by:
            return read_results(spark, path, schema, partition_by)
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())  # no other partition columns
    except AnalysisException:
        return spark.createDataFrame([], schema)


#: Samples are hashed to so many groups.  A table partitioned by them has a bounded number of folders.
#: A folder takes time to write and to list, however few rows it holds, so there are not many; a large group gets several files.
SAMPLE_GROUPS = 1 << 7
GROUP = "_sample_group"


def sample_group(sample: str = "sample_id") -> Column:
    """The group of the sample that column ``sample`` names."""
    return F.pmod(F.xxhash64(sample), F.lit(SAMPLE_GROUPS)).cast("int")


def touches(batch: DataFrame, group: Column | None = None) -> Column:
    """A condition that holds for every sample of ``batch`` and those in the same groups.

    It tests ``group``, by default computed from ``sample_id``.  On a table
    partitioned by that column it is a partition filter, so only those
    partitions are read.  It lists groups, not samples: its size is bounded.
    """
    groups = [row[0] for row in batch.select(sample_group()).distinct().collect()]
    return (sample_group() if group is None else group).isin(groups) if groups else F.lit(False)


def write_groups(rows: DataFrame, path: str, *within: str) -> None:
    """Write rows partitioned by sample group, then by ``within``, replacing the partitions they fall in."""
    (rows.withColumn(GROUP, sample_group()).hint("rebalance", GROUP)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(GROUP, *within).parquet(path))


def read_groups(spark: SparkSession, path: str, schema: T.StructType, batch: DataFrame) -> DataFrame:
    """The stored rows of all sample groups that ``batch`` touches."""
    full = T.StructType([*schema.fields, T.StructField(GROUP, T.IntegerType())])
    return read_or_empty(spark, path, full, partition_by=None) \
        .where(touches(batch, F.col(GROUP))).drop(GROUP)


def upsert_samples(updates: DataFrame, path: str, schema: T.StructType,
                   keys: list[str]) -> None:
    """Replace the rows of ``updates``' keys in a table partitioned by sample group.

    Rows of the touched groups that ``updates`` does not mention are kept;
    other partitions are not rewritten.  The merged rows are staged before the
    overwrite, because they are read from the partitions being replaced.
    """
    spark = updates.sparkSession
    updates = cut_lineage(updates, "updates")
    current = read_groups(spark, path, schema, updates)
    merged = current.join(updates.select(*keys), keys, "left_anti") \
        .unionByName(updates.select(*schema.fieldNames()))
    write_groups(cut_lineage(merged, "upsert"), path)


def batch_column(batch_id: int):
    return F.lit(batch_id).cast("long")

"""Incremental versions of the batch jobs on Structured Streaming.

* ``annotation_stream``: count batches from sequencing runs -> annotated
  abundance table, recomputing only the groups of samples a batch touches.
* ``model_coverage_stream``: taxon profiles -> post-QC table, as a stateful
  streaming aggregation upserted per group of samples.
* ``tradeoff_summary_stream``: sweep results -> chart numbers, from the
  streaming per-(sample, tradeoff) counts.
* ``growth_archive_stream``: result archives as they land -> current growth
  results per sample; unreadable archives are quarantined.

After its input has been read to the end, each job's output equals the batch
job over the whole input.  Progress lives in the checkpoint folder; a
restarted job resumes there without losing or repeating input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from taxaframe import schemas
from taxaframe.functions.expressions import positive
from taxaframe.operators import abundance, coverage, growth as growth_ops, hits as hit_ops
from taxaframe.operators.overrides import apply_overrides, resolve_overrides
from taxaframe.operators.results import (DEFAULT_TOLERANCE, sample_growing_fraction,
                                         tradeoff_summary)
from taxaframe.session import cut_lineage, scratch_path
from taxaframe.sources.archives import split_archives
from taxaframe.sources.tables import load_table, write_results
from taxaframe.streaming.common import (GROUP, batch_column, read_groups, read_or_empty, run_to_end, sample_group,
                                        start, table_stream, upsert_samples, write_groups)

ANNOTATED_SCHEMA = T.StructType([
    T.StructField("sample_id", T.StringType()), T.StructField("asv", T.StringType()),
    T.StructField("count", T.LongType()), T.StructField("run_id", T.StringType()),
    T.StructField("genome_id", T.StringType()), T.StructField("abundance", T.DoubleType())])
POST_QC_SCHEMA = T.StructType([
    T.StructField("sample_id", T.StringType()), T.StructField("species", T.StringType()),
    T.StructField("abundance", T.DoubleType())])
SUMMARY_SCHEMA = T.StructType([
    T.StructField("tradeoff", T.DoubleType()), T.StructField("n_samples", T.LongType()),
    T.StructField("mean_growing_fraction", T.DoubleType()),
    T.StructField("median_growing_fraction", T.DoubleType())])
SOURCES_SCHEMA = T.StructType([
    T.StructField("sample_id", T.StringType()), T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()), T.StructField("_batch", T.LongType())])


# -- annotation --------------------------------------------------------------

def annotation_stream(counts: DataFrame, best: DataFrame, out_dir: str, checkpoint: str,
                      once: bool = True) -> StreamingQuery:
    """Keep ``out_dir/annotated`` (partitioned by sample group) current as counts arrive.

    Each batch is stored under ``out_dir/raw`` by sample group and batch id;
    the groups it touches are then re-annotated from all their stored rows, so
    abundances use the full per-sample totals seen so far.
    """
    spark = counts.sparkSession
    raw_path, out_path = f"{out_dir}/raw", f"{out_dir}/annotated"
    raw_schema = T.StructType(counts.schema.fields + [T.StructField("_batch", T.LongType())])

    def process(batch: DataFrame, batch_id: int) -> None:
        write_groups(batch.withColumn("_batch", batch_column(batch_id)), raw_path, "_batch")
        stored = read_groups(spark, raw_path, raw_schema, batch).drop("_batch")
        annotated = abundance.relative_abundance(abundance.annotate_counts(stored, best))
        write_groups(annotated.select(*ANNOTATED_SCHEMA.fieldNames()), out_path)

    return start(counts, process, checkpoint, once=once)


def stream_annotate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts streamed in file by file and annotated; ends equal to the batch job."""
    base = scratch_path(spark, "stream-annotate")
    best = cut_lineage(hit_ops.best_hit_per_asv(load_table(spark, tables_dir, "blast_hits")),
                       "best-hits")
    run_to_end(annotation_stream(table_stream(spark, tables_dir, "asv_counts"), best,
                                 base, f"{base}/_checkpoint"))
    return read_or_empty(spark, f"{base}/annotated", ANNOTATED_SCHEMA, partition_by=None)


# -- model coverage ------------------------------------------------------------

def model_coverage_stream(profiles: DataFrame, catalog: DataFrame, rules: DataFrame | None,
                          out_dir: str, checkpoint: str, rank: str = "species",
                          once: bool = True) -> StreamingQuery:
    """Keep the post-QC table ``out_dir/post_qc`` current as profile rows arrive.

    Renaming and the catalog filter are stream-static joins; the per-sample,
    per-taxon sums are the stream's state, emitted in update mode and upserted
    into the partitions (groups of samples) that they change.
    """
    rows = profiles.where(positive("abundance")).select("sample_id", rank, "abundance")
    if rules is not None:
        rows = apply_overrides(rows, resolve_overrides(rules), rank)
    modelled = rows.where(F.col(rank).isNotNull()) \
        .join(coverage.catalog_taxa(catalog, rank), rank, "left_semi")
    sums = modelled.groupBy("sample_id", rank).agg(F.sum("abundance").alias("abundance"))
    schema = T.StructType([T.StructField("sample_id", T.StringType()),
                           T.StructField(rank, T.StringType()),
                           T.StructField("abundance", T.DoubleType())])
    out_path = f"{out_dir}/post_qc"

    def process(batch: DataFrame, batch_id: int) -> None:
        upsert_samples(batch, out_path, schema, ["sample_id", rank])

    return start(sums, process, checkpoint, output_mode="update", once=once)


def stream_model_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles streamed in and quality-controlled; ends equal to the batch job."""
    base = scratch_path(spark, "stream-coverage")
    run_to_end(model_coverage_stream(
        table_stream(spark, tables_dir, "taxon_profiles"),
        load_table(spark, tables_dir, "model_catalog"),
        load_table(spark, tables_dir, "taxon_overrides"), base, f"{base}/_checkpoint"))
    return read_or_empty(spark, f"{base}/post_qc", POST_QC_SCHEMA, partition_by=None)


# -- tradeoff summary ------------------------------------------------------------

def tradeoff_summary_stream(rates: DataFrame, out_dir: str, checkpoint: str,
                            tolerance: float = DEFAULT_TOLERANCE,
                            once: bool = True) -> StreamingQuery:
    """Keep ``out_dir/summary`` current as sweep result rows arrive.

    The per-(sample, tradeoff) counts are the stream's state (one row per
    sample and tradeoff value, not per input row); each batch recomputes the
    per-tradeoff summary from them.
    """
    fractions = sample_growing_fraction(rates, tolerance)
    spark = rates.sparkSession
    out_path = f"{out_dir}/summary"

    def process(batch: DataFrame, batch_id: int) -> None:
        summary = tradeoff_summary(cut_lineage(batch, "fractions"))
        cut_lineage(summary, "summary").write.mode("overwrite").parquet(out_path)

    return start(fractions, process, checkpoint, output_mode="complete", once=once)


def stream_tradeoff_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sweep results streamed in and summarised; ends equal to the batch job."""
    base = scratch_path(spark, "stream-tradeoff")
    run_to_end(tradeoff_summary_stream(table_stream(spark, tables_dir, "tradeoff_rates"),
                                       base, f"{base}/_checkpoint"))
    return read_or_empty(spark, f"{base}/summary", SUMMARY_SCHEMA, partition_by=None)


# -- growth archives ---------------------------------------------------------------

def growth_archive_stream(archives: DataFrame, out_dir: str, checkpoint: str,
                          once: bool = True) -> StreamingQuery:
    """Merge archives as they land into ``out_dir/growth_rates`` (by sample, within groups of samples).

    Per batch: archives that are not usable go to ``out_dir/quarantine``; each
    sample's newest usable archive of the batch replaces the sample's rows only
    if it is newer (modification time, then path) than the archive chosen so
    far, which is recorded in ``out_dir/sources`` by batch.
    """
    spark = archives.sparkSession
    sources_path = f"{out_dir}/sources"
    results_path = f"{out_dir}/growth_rates"
    quarantine_path = f"{out_dir}/quarantine"

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = growth_ops.result_archives(batch)
        split = split_archives(batch, growth_ops.GROWTH_MEMBER)
        status = split.status()
        (status.where(F.col("status") != "ok").withColumn("_batch", batch_column(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_batch").parquet(quarantine_path))
        candidates = growth_ops.current_archives(status, batch)
        earlier = read_or_empty(spark, sources_path, SOURCES_SCHEMA, partition_by=None) \
            .where(F.col("_batch") < batch_id)
        chosen = earlier.groupBy("sample_id").agg(
            F.max(F.struct("modification_time", "path")).alias("_cur"))
        winners = candidates.join(chosen, "sample_id", "left").where(
            F.col("_cur").isNull()
            | (F.struct("modification_time", "path") > F.col("_cur"))).drop("_cur")
        winners = cut_lineage(winners, "winners")
        rows = split.table(growth_ops.GROWTH_MEMBER) \
            .join(winners.select("path", F.col("sample_id").alias("_sample")), "path") \
            .drop("path")
        # Rows are filed under the archive's sample (its file name), so a
        # newer archive replaces exactly that sample's partition.
        write_results(rows, results_path, partition_by="_sample",
                      replaced=winners.select("sample_id"), within=(GROUP, sample_group("_sample")))
        (winners.withColumn("_batch", batch_column(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("_batch")
         .parquet(sources_path))

    return start(archives, process, checkpoint, once=once)


def stream_merge_growth_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives streamed in and merged with re-runs replacing older results."""
    base = scratch_path(spark, "stream-growth")
    run_to_end(growth_archive_stream(table_stream(spark, tables_dir, "growth_archives"),
                                     base, f"{base}/_checkpoint"))
    return read_or_empty(spark, f"{base}/growth_rates", schemas.GROWTH_RATES_SCHEMA,
                         partition_by="_sample")

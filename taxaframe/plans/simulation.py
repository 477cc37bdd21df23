"""Tradeoff and grow stages around a caller-supplied community simulation.

The tradeoff stage builds each sample's community, runs the caller's
simulation at every tradeoff value, stores the results per sample, merges
them and summarises the share of growing taxa per tradeoff.  The grow stage
runs the simulation at the chosen tradeoff and merges the per-sample results.
Per-sample results are written partitioned by sample, so a rerun replaces
only the samples it covers; ``missing_pairs`` lists what still has to run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxaframe import schemas
from taxaframe.functions.expressions import positive
from taxaframe.operators import communities as comm, per_sample, results
from taxaframe.session import cut_lineage
from taxaframe.sources.tables import read_results, write_results

# Columns a simulation returns per member taxon in the stages below.
GROWTH_ROW_SCHEMA = T.StructType([
    T.StructField("taxon", T.StringType()), T.StructField("abundance", T.DoubleType()),
    T.StructField("growth_rate", T.DoubleType())])


def sweep(profile: DataFrame, catalog: DataFrame, medium: DataFrame, fn: per_sample.SimulationFn,
          values: Sequence[float] = comm.DEFAULT_TRADEOFFS, rank: str = "species",
          cutoff: float = comm.DEFAULT_CUTOFF,
          schema: T.StructType = GROWTH_ROW_SCHEMA) -> DataFrame:
    """Simulation results for every sample community and tradeoff value."""
    members = comm.community_members(profile, catalog, rank, cutoff)
    grid = comm.tradeoff_grid(comm.community_samples(members), values)
    return per_sample.apply_per_sample(members, fn, schema, per_sample.medium_table(medium), grid)


def run_tradeoff_stage(spark: SparkSession, profile: DataFrame, catalog: DataFrame,
                       medium: DataFrame, fn: per_sample.SimulationFn, out_dir: str,
                       values: Sequence[float] = comm.DEFAULT_TRADEOFFS,
                       cutoff: float = comm.DEFAULT_CUTOFF) -> DataFrame:
    """Sweep, store per sample, merge and summarise; returns the summary."""
    write_results(sweep(profile, catalog, medium, fn, values, cutoff=cutoff),
                  f"{out_dir}/tradeoff_results")
    merged = read_results(spark, f"{out_dir}/tradeoff_results",
                          per_sample.result_schema(GROWTH_ROW_SCHEMA))
    summary = tradeoff_summary_of(merged)
    summary.write.mode("overwrite").parquet(f"{out_dir}/tradeoff_summary")
    return spark.read.parquet(f"{out_dir}/tradeoff_summary")


def tradeoff_summary_of(sweep_rows: DataFrame) -> DataFrame:
    """The chart numbers from successful simulation rows."""
    ok = sweep_rows.where(F.col("status") == "ok")
    return results.tradeoff_summary(results.sample_growing_fraction(ok))


def run_grow_stage(spark: SparkSession, profile: DataFrame, catalog: DataFrame,
                   medium: DataFrame, fn: per_sample.SimulationFn, tradeoff: float,
                   out_dir: str, cutoff: float = comm.DEFAULT_CUTOFF) -> DataFrame:
    """Simulate at the chosen ``tradeoff``, store per sample, return the merged rows."""
    write_results(sweep(profile, catalog, medium, fn, [tradeoff], cutoff=cutoff),
                  f"{out_dir}/growth_results")
    return read_results(spark, f"{out_dir}/growth_results",
                        per_sample.result_schema(GROWTH_ROW_SCHEMA))


#: The tables that a growth function returns per sample.
GROWTH_TABLES = {"exchanges": schemas.EXCHANGES_SCHEMA, "growth_rates": schemas.GROWTH_RATES_SCHEMA,
                 "annotations": schemas.ANNOTATIONS_SCHEMA}


def run_growth_tables(spark: SparkSession, profile: DataFrame, catalog: DataFrame, medium: DataFrame,
                      fn: Callable[[pd.DataFrame, pd.DataFrame, float], dict[str, pd.DataFrame]],
                      tradeoff: float, out_dir: str,
                      cutoff: float = comm.DEFAULT_CUTOFF) -> dict[str, DataFrame]:
    """Simulate each sample once and keep all GROWTH_TABLES that ``fn`` returns.

    ``fn`` gets the sample's members, the medium's reactions with a positive
    flux, and the tradeoff.  Each table is merged over all samples and written
    under ``out_dir``, annotations without repeats.  Samples for which ``fn``
    fails add no rows; ``failed_samples`` holds their error messages.
    """
    fields = {f.name: f for schema in GROWTH_TABLES.values() for f in schema.fields}
    everything = T.StructType([T.StructField("table", T.StringType()), *fields.values()])

    def as_one_table(members: pd.DataFrame, diet: pd.DataFrame, value: float) -> pd.DataFrame:
        tables = fn(members, diet, value)
        return pd.concat([tables[name].assign(table=name) for name in GROWTH_TABLES], ignore_index=True)

    rows = cut_lineage(sweep(profile, catalog, medium.where(positive("flux")), as_one_table, [tradeoff],
                             cutoff=cutoff, schema=everything), "growth-tables")
    tables = {name: rows.where((F.col("status") == "ok") & (F.col("table") == name)).select(schema.fieldNames())
              for name, schema in GROWTH_TABLES.items()}
    tables["annotations"] = tables["annotations"].distinct()
    tables["failed_samples"] = rows.where(F.col("status") == "failed").select("sample_id", "message")
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    return {name: spark.read.parquet(f"{out_dir}/{name}") for name in tables}

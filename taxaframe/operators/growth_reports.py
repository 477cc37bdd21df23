"""Reports on stored growth results: drift between runs, staleness, metabolite turnover."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxaframe.operators.growth import (ANNOTATIONS_MEMBER, EXCHANGES_MEMBER, GROWTH_MEMBER,
                                        result_archives)
from taxaframe.session import cut_lineage
from taxaframe.sources.archives import split_archives


class NewestResults:
    """Each sample's ``n`` newest usable results, from archives that are unpacked once."""

    def __init__(self, archives: DataFrame, *members: str, n: int = 1):
        archives = result_archives(archives)
        self.split = split_archives(archives, *members)
        usable = (self.split.status().where(F.col("status") == "ok").select("sample_id", "path")
                  .join(archives.select("path", "modification_time"), "path"))
        newest = Window.partitionBy("sample_id").orderBy(F.desc("modification_time"), F.desc("path"))
        #: ``sample_id, path, age``: age 1 for the newest.
        self.chosen = cut_lineage(usable.withColumn("age", F.row_number().over(newest)).where(F.col("age") <= n)
                                  .select("sample_id", "path", "age"), "newest-archives")

    def rows(self, member: str) -> DataFrame:
        """A table's rows in the chosen archives, with the archive's ``sample_id`` and ``age``."""
        return self.split.table(member).drop("sample_id").join(self.chosen, "path").drop("path")


def growth_drift(archives: DataFrame) -> DataFrame:
    """Per sample with two usable results or more, how the newest differs from the one before.

    A taxon's rate is its mean in a result; taxa without a rate in either are
    counted as added or removed, and the changes are over taxa with both.
    """
    two = NewestResults(archives, GROWTH_MEMBER, n=2)
    rerun = two.chosen.where(F.col("age") == 2).select("sample_id")
    rates = (two.rows(GROWTH_MEMBER).join(rerun, "sample_id", "left_semi")
             .where(F.col("growth_rate").isNotNull()))
    per_taxon = rates.groupBy("sample_id", "taxon").agg(
        F.avg(F.when(F.col("age") == 1, F.col("growth_rate"))).alias("current"),
        F.avg(F.when(F.col("age") == 2, F.col("growth_rate"))).alias("replaced"))
    change = F.col("current") - F.col("replaced")
    per_sample = per_taxon.groupBy("sample_id").agg(
        F.count(change).alias("n_taxa"), F.count_if(F.col("replaced").isNull()).alias("n_added"),
        F.count_if(F.col("current").isNull()).alias("n_removed"), F.avg(change).alias("mean_change"),
        F.avg(F.abs(change)).alias("mean_abs_change"), F.max(F.abs(change)).alias("max_abs_change"))
    return rerun.join(per_sample, "sample_id", "left").fillna(0, ["n_taxa", "n_added", "n_removed"])


def stale_results(members: DataFrame, archives: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Per sample with a result, how its taxa and shares differ from today's ``members``.

    Results write ``_`` for each space of a species.  A result is stale if a
    taxon was added or removed or its share moved by more than ``tolerance``.
    """
    newest = NewestResults(archives, GROWTH_MEMBER)
    result = (newest.rows(GROWTH_MEMBER)
              .where(F.col("taxon").isNotNull()).groupBy("sample_id", "taxon")
              .agg(F.sum(F.coalesce("abundance", F.lit(0.0))).alias("stored")))
    today = (members.groupBy("sample_id", F.translate("species", " ", "_").alias("taxon"))
             .agg(F.sum("community_share").alias("today")))
    per_sample = today.join(result, ["sample_id", "taxon"], "full").groupBy("sample_id").agg(
        F.count_if(F.col("stored").isNull()).alias("n_added"), F.count_if(F.col("today").isNull()).alias("n_removed"),
        F.count_if(F.abs(F.col("today") - F.col("stored")) > tolerance).alias("n_changed"))
    return (newest.chosen.select("sample_id").join(per_sample, "sample_id", "left")
            .fillna(0, ["n_added", "n_removed", "n_changed"])
            .withColumn("stale", F.expr("n_added + n_removed + n_changed > 0")))


def metabolite_rates(archives: DataFrame) -> DataFrame:
    """Per sample and exchange reaction, the flux of its taxa weighted by their abundance.

    Positive fluxes are produced and negative ones consumed, whatever the
    stored direction says; the community's own ``medium`` rows are left out.
    """
    newest = NewestResults(archives)
    weights = (newest.rows(GROWTH_MEMBER)
               .where("abundance is not null and taxon <> 'medium'").groupBy("sample_id", "taxon")
               .agg(F.avg("abundance").alias("weight")))
    lines = (newest.rows(EXCHANGES_MEMBER)
             .where(F.col("flux").isNotNull()).join(weights, ["sample_id", "taxon"]))
    names = (newest.rows(ANNOTATIONS_MEMBER)
             .groupBy("sample_id", "reaction").agg(F.min("metabolite").alias("metabolite")))
    out, into = F.col("flux") > 0, F.col("flux") < 0
    moved = F.abs("flux") * F.col("weight")
    totals = lines.groupBy("sample_id", "reaction").agg(
        F.sum(F.when(out, moved).otherwise(0.0)).alias("produced"),
        F.sum(F.when(into, moved).otherwise(0.0)).alias("consumed"),
        F.count_distinct(F.when(out, F.col("taxon"))).alias("n_producers"),
        F.count_distinct(F.when(into, F.col("taxon"))).alias("n_consumers"))
    return totals.join(names, ["sample_id", "reaction"], "left").select(
        "sample_id", "reaction", "metabolite", "produced", "consumed", "n_producers", "n_consumers")

"""Summaries of per-sample simulation results: growing taxa per tradeoff value.

Column names of the result tables are parameters, because the simulator's
output layout is not fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxaframe.operators.quantiles import exact_median

# Growth rates at or below this value count as not growing (solver noise).
DEFAULT_TOLERANCE = 1e-6
# Mean share of growing taxa the chosen tradeoff must still reach.
DEFAULT_MIN_GROWING = 0.5


def sample_growing_fraction(rates: DataFrame, tolerance: float = DEFAULT_TOLERANCE,
                            growth_col: str = "growth_rate",
                            tradeoff_col: str = "tradeoff") -> DataFrame:
    """Per sample and tradeoff: rows, rows growing above ``tolerance``, and their ratio.

    A null growth rate (a failed solve) never grows.
    """
    agg = rates.groupBy("sample_id", tradeoff_col).agg(
        F.count(F.lit(1)).alias("n_taxa"),
        F.count_if(F.col(growth_col) > F.lit(tolerance)).alias("n_growing"))
    return agg.withColumn("growing_fraction",
                          F.try_divide(F.col("n_growing").cast("double"),
                                       F.col("n_taxa").cast("double")))


def tradeoff_summary(fractions: DataFrame, tradeoff_col: str = "tradeoff") -> DataFrame:
    """Per tradeoff value: sample count, mean and exact median growing fraction."""
    stats = fractions.groupBy(tradeoff_col).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.avg("growing_fraction").alias("mean_growing_fraction"))
    medians = exact_median(fractions.where(F.col(tradeoff_col).isNotNull()), [tradeoff_col],
                           "growing_fraction", "median_growing_fraction")
    return stats.join(medians, tradeoff_col, "left").select(
        tradeoff_col, "n_samples", "mean_growing_fraction", "median_growing_fraction")


def approx_tradeoff_summary(fractions: DataFrame, tradeoff_col: str = "tradeoff",
                            accuracy: int = 10_000) -> DataFrame:
    """As ``tradeoff_summary`` with a mergeable sketch for the median."""
    return fractions.groupBy(tradeoff_col).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.avg("growing_fraction").alias("mean_growing_fraction"),
        F.percentile_approx("growing_fraction", 0.5, accuracy)
        .alias("median_growing_fraction"))


def pick_tradeoff(summary: DataFrame, min_growing: float = DEFAULT_MIN_GROWING,
                  tradeoff_col: str = "tradeoff") -> DataFrame:
    """One row: the largest tradeoff whose mean growing fraction reaches ``min_growing``."""
    return (summary.where(F.col("mean_growing_fraction") >= F.lit(min_growing))
            .groupBy().agg(F.max(tradeoff_col).alias(tradeoff_col)))

"""Per-sample communities: which modelled taxa a simulation of a sample combines.

Shares are computed from per-sample, per-taxon sums.  A sample's taxa are at
most the catalog's size, so the per-sample window that rescales shares works
on small groups even when one sample holds a large share of the raw rows: the
raw rows are summed (with map-side partial aggregation) before any per-sample
grouping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxaframe.functions.expressions import positive
from taxaframe.operators.joins import bounded_broadcast

# Abundance share below which a taxon is left out of a community.
DEFAULT_CUTOFF = 0.0001

# The tradeoff values swept by default: 0.1, 0.2, ..., 1.0, built from integers
# so each is the double nearest to k/10.
DEFAULT_TRADEOFFS = tuple(k / 10 for k in range(1, 11))


def taxon_shares(df: DataFrame, rank: str = "species") -> DataFrame:
    """Per sample and taxon: summed positive abundance and its share of the sample."""
    summed = (df.where(positive("abundance") & F.col(rank).isNotNull())
              .groupBy("sample_id", rank).agg(F.sum("abundance").alias("abundance")))
    total = F.sum("abundance").over(Window.partitionBy("sample_id"))
    return summed.withColumn("share", F.try_divide(F.col("abundance"), total))


def _modelled(shares: DataFrame, catalog: DataFrame, rank: str) -> DataFrame:
    taxa = bounded_broadcast(
        catalog.where(F.col(rank).isNotNull()).groupBy(rank)
        .agg(F.count(F.lit(1)).alias("n_models")), what="model catalog taxa")
    return (shares.join(taxa, rank, "left")
            .withColumn("modelled", F.col("n_models").isNotNull())
            .withColumn("n_models", F.coalesce("n_models", F.lit(0)).cast("long")))


def community_members(df: DataFrame, catalog: DataFrame, rank: str = "species",
                      cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Modelled taxa above ``cutoff`` per sample, with ``community_share`` summing to 1.

    Also carries ``n_models``, the number of catalog models of the taxon.
    """
    marked = _modelled(taxon_shares(df, rank), catalog, rank)
    kept = marked.where((F.col("share") > F.lit(cutoff)) & F.col("modelled"))
    rescale = F.sum("share").over(Window.partitionBy("sample_id"))
    return kept.select("sample_id", rank, "abundance", "share",
                       F.try_divide(F.col("share"), rescale).alias("community_share"),
                       "n_models")


def community_manifest(df: DataFrame, catalog: DataFrame, rank: str = "species",
                       cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """One row per sample: taxa above cutoff, how many are modelled, and their share."""
    marked = _modelled(taxon_shares(df, rank), catalog, rank)
    above = F.col("share") > F.lit(cutoff)
    found = above & F.col("modelled")
    agg = marked.groupBy("sample_id").agg(
        F.count_if(above).alias("total_taxa"),
        F.count_if(found).alias("found_taxa"),
        F.coalesce(F.sum(F.when(found, F.col("share"))), F.lit(0.0))
        .alias("found_abundance_fraction"))
    return agg.select(
        "sample_id", "total_taxa", "found_taxa",
        F.try_divide(F.col("found_taxa").cast("double"), F.col("total_taxa").cast("double"))
        .alias("found_fraction"),
        "found_abundance_fraction")


def member_changes(df: DataFrame, catalog: DataFrame, old_cutoff: float, new_cutoff: float,
                   rank: str = "species") -> DataFrame:
    """Members of a sample's community under one of two cutoffs only.

    ``change`` is ``leaves`` (a member under the old cutoff only) or ``enters``;
    ``community_share`` is the taxon's share of the community it belongs to.
    """
    modelled = _modelled(taxon_shares(df, rank), catalog, rank).where("modelled")
    old, new = (F.col("share") > F.lit(float(c)) for c in (old_cutoff, new_cutoff))
    sample = Window.partitionBy("sample_id")
    both = modelled.select("sample_id", rank, "share", old.alias("_old"), new.alias("_new"),
                           F.sum(F.when(old, F.col("share"))).over(sample).alias("_old_total"),
                           F.sum(F.when(new, F.col("share"))).over(sample).alias("_new_total"))
    return both.where(F.col("_old") != F.col("_new")).select(
        "sample_id", rank, F.when(F.col("_old"), "leaves").otherwise("enters").alias("change"), "share",
        F.try_divide("share", F.when(F.col("_old"), F.col("_old_total"))
                     .otherwise(F.col("_new_total"))).alias("community_share"))


def community_samples(members: DataFrame) -> DataFrame:
    """Samples that have a community (at least one member)."""
    return members.select("sample_id").distinct()


def tradeoff_grid(samples: DataFrame, values: Sequence[float] = DEFAULT_TRADEOFFS) -> DataFrame:
    """One row per sample and tradeoff value: the sweep's work list.

    The values are a short parameter list, expanded per sample with
    ``explode`` rather than a join.
    """
    grid = F.array(*[F.lit(float(v)) for v in values])
    return samples.select("sample_id", F.explode(grid).alias("tradeoff"))


def missing_samples(expected: DataFrame, results: DataFrame) -> DataFrame:
    """Expected samples with no result row at all."""
    have = results.select("sample_id").distinct()
    return expected.select("sample_id").distinct().join(have, "sample_id", "left_anti")


def missing_pairs(grid: DataFrame, results: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Grid (sample, tradeoff) pairs without a result whose tradeoff is within ``tolerance``.

    Stored tradeoffs carry float noise, so matching is by distance.  Both sides
    are bucketed by ``floor(tradeoff / tolerance)``; a grid value probes its
    own bucket and both neighbours, which turns the range match into an
    equi-join on (sample, bucket) followed by an exact distance check.
    """
    have = (results.where(F.col("tradeoff").isNotNull())
            .select("sample_id", F.col("tradeoff").alias("_t")).distinct()
            .withColumn("_b", F.floor(F.col("_t") / F.lit(tolerance))))
    probes = grid.withColumn("_b0", F.floor(F.col("tradeoff") / F.lit(tolerance))) \
        .withColumn("_b", F.explode(F.array(F.col("_b0") - 1, F.col("_b0"), F.col("_b0") + 1)))
    matched = (probes.join(have, ["sample_id", "_b"])
               .where(F.abs(F.col("_t") - F.col("tradeoff")) <= F.lit(tolerance))
               .select("sample_id", "tradeoff").distinct())
    return grid.select("sample_id", "tradeoff").join(matched, ["sample_id", "tradeoff"],
                                                     "left_anti")

"""Mixing sources to target weights along a time-varying curriculum.

Each source's target is its weighted share of all words, bounded by how often a
source may repeat.  Within a source, documents stand in a stable random order
and their words add up to the demand that the source has met so far.  The
source's weight schedule, integrated over training time and inverted, turns
that demand into the position at which a document is due.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from taxaframe.llm.text import WORD

#: Every source's documents are dealt to so many buckets for their running totals.
BUCKETS = 4096


def word_count(text: str) -> Column:
    """Number of words of a text as a long; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _in_turn(values: Sequence[float]) -> Column:
    """The value for a source by its rank, repeating."""
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), F.pmod(F.col("rank"), F.lit(len(values))) + 1)


def source_targets(docs: DataFrame, size_col: str, source_col: str, weights: Sequence[float] = (1, 2, 3),
                   trends: Sequence[float] = (-0.5, 0.0, 0.5), most: int = 3) -> DataFrame:
    """Each source's size, target and trend: ``(source, rank, source_size, target, trend)``.

    Sources take the weights in the order of their code points, null last, and
    share as many words as there are.  A target above ``most`` times its
    source's size stops there, and the rest is shared anew by weight.
    """
    # In ascending order of limit by weight, a source reaches its limit if the words left over by
    # those before it, shared among it and all that follow, would exceed it.
    order = W.orderBy("reach", "rank")
    everything = W.partitionBy()
    sources = (docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(size_col).alias("source_size"))
               .withColumn("rank", F.row_number().over(W.orderBy(F.asc_nulls_last("source"))) - 1)
               .withColumn("weight", _in_turn(weights)).withColumn("trend", _in_turn(trends))
               .withColumn("bound", (F.col("source_size") * most).cast("double"))
               .withColumn("reach", F.col("bound") / F.col("weight"))
               .withColumn("total", F.sum("source_size").over(everything))
               .withColumn("before", F.sum("bound").over(order) - F.col("bound"))
               .withColumn("open", F.sum("weight").over(order.rowsBetween(0, W.unboundedFollowing)))
               .withColumn("full", F.col("reach") <= (F.col("total") - F.col("before")) / F.col("open")))
    rest = F.col("total") - F.sum(F.when(F.col("full"), F.col("bound")).otherwise(0.0)).over(everything)
    shared = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    return sources.withColumn("target", F.when(F.col("full"), F.col("bound"))
                              .otherwise(F.try_divide(rest * F.col("weight"), shared))
                              ).select("source", "rank", "source_size", "target", "trend")


def due(share: Column, trend: Column) -> Column:
    """The time from 0 to 1 at which a source has met ``share`` of its demand.

    A source's weight changes as 1 + trend (2 t - 1) over time t, so by t it has
    asked for t + trend (t^2 - t) of its words; this is the inverse.
    """
    slope = 1 - trend
    return F.when(trend == 0, share).otherwise((F.sqrt(slope * slope + 4 * trend * share) - slope) / (2 * trend))


def plan_readings(docs: DataFrame, size_col: str = "size", source_col: str = "source", id_col: str = "doc_id",
                weights: Sequence[float] = (1, 2, 3), trends: Sequence[float] = (-0.5, 0.0, 0.5),
                most: int = 3) -> DataFrame:
    """Add to ``docs`` how often, when and how far each document is read.

    New columns: ``source_size``, ``target`` (words, of the document's source),
    ``taken`` (words the mix reads of the document, repeats counted) and
    ``readings``, an array of (position, words).  A source is read in whole
    rounds and a part of one; the document at the end of that part is read up
    to the word that meets the target.  Documents without words are never read.
    Repeated rows count as documents of their own.  ``size_col`` must not be null.
    """
    added = ["source_size", "target", "taken", "readings"]
    # The caller's columns go by number meanwhile, so that no name can clash.
    number = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    size, source = number[size_col], number[source_col]
    rows = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in number.items()])
    targets = source_targets(rows, size, source, weights, trends, most)
    key = F.xxhash64(F.col(number[id_col]), F.lit("mix"))
    placed = (rows.join(targets, rows[source].eqNullSafe(targets["source"])).drop("source")
              .withColumn("key", key).withColumn("bucket", F.pmod("key", F.lit(BUCKETS))))
    # Running totals in two steps, so that no task orders a whole source.
    bucket = (rows.select(source, size, F.pmod(key, F.lit(BUCKETS)).alias("bucket"))
              .groupBy(source, "bucket").agg(F.sum(size).alias("words"))
              .withColumn("earlier", F.sum("words").over(W.partitionBy(source).orderBy("bucket")) - F.col("words"))
              .select(F.col(source).alias("s"), F.col("bucket").alias("b"), "earlier"))
    inside = W.partitionBy("rank", "bucket").orderBy("key", number[id_col], size).rowsBetween(W.unboundedPreceding, 0)
    summed = (placed.withColumn("inside", F.sum(size).over(inside) - F.col(size))
              .join(bucket, placed[source].eqNullSafe(bucket["s"]) & (F.col("bucket") == F.col("b")))
              .withColumn("start", F.col("earlier") + F.col("inside")))
    words = F.col(size)

    def reading(round_: Column) -> Column:
        begin = round_ * F.col("source_size") + F.col("start")
        part = F.greatest(F.lit(0), F.least(words, F.round("target").cast("long") - begin))
        share = F.least(F.lit(1.0), F.try_divide(begin + part / 2, F.col("target")))  # a source may have no words
        return F.struct(due(share, F.col("trend")).alias("position"), part.cast("long").alias("words"))

    readings = F.filter(F.transform(F.sequence(F.lit(0), F.lit(most - 1)), reading), lambda r: r["words"] > 0)
    result = summed.withColumn("readings", readings).withColumn(
        "taken", F.aggregate("readings", F.lit(0).cast("long"), lambda total, r: total + r["words"]))
    return result.select(*[F.col(n).alias(c) for c, n in number.items() if c not in added], *added)


def mix_sources(docs: DataFrame, size_col: str = "size", source_col: str = "source", id_col: str = "doc_id",
                weights: Sequence[float] = (1, 2, 3), trends: Sequence[float] = (-0.5, 0.0, 0.5),
                most: int = 3) -> DataFrame:
    """The documents in the order in which training first reads them, with the columns of ``plan_readings``.

    They are sorted by range of position, so no task holds them all; documents
    that are never read come last.
    """
    planned = plan_readings(docs, size_col, source_col, id_col, weights, trends, most)
    first = F.array_min(F.transform("readings", lambda r: r["position"]))
    return planned.orderBy(first.asc_nulls_last(), planned[id_col])


def in_training_order(docs: DataFrame, text_col: str = "text", source_col: str = "source",
                      id_col: str = "doc_id") -> DataFrame:
    """The mixed corpus: one row per reading of a document, sorted by training position.

    Columns are those of ``docs``.  The few documents that are read in part end
    at their last word read, with single spaces between words.
    """
    sized = docs.select(F.struct(*docs.columns).alias("row"), F.col(source_col).alias("source"),
                        F.col(id_col).alias("doc_id"), word_count(text_col).alias("size"))
    readings = plan_readings(sized).select("row", "size", F.explode("readings").alias("r"))
    text = F.col("row")[text_col]
    part = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(f"({WORD})")), F.lit(1), F.col("r.words").cast("int")), " ")
    cut = F.when(F.col("r.words") < F.col("size"), part).otherwise(text)
    return readings.orderBy("r.position").select(
        *[(cut if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])

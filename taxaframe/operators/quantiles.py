"""Exact quantiles per group without collecting a group into one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, so a group holding a third of all rows would have to fit
one executor.  Here quantiles are found by position instead:

1. count each distinct (group, value) pair (partial aggregation);
2. range-partition those pairs by (group, value), so a large group spreads
   over many partitions in sorted order;
3. a running sum inside each partition, plus per-(partition, group) offsets
   from a table with about one row per partition and group, gives every value
   its position range within its group;
4. the rows covering the wanted positions are kept and interpolated.

Quantiles use linear interpolation between the sorted values at 0-based
position ``(n - 1) * p``, the usual definition (the median of an even count is
the mean of the two middle values).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxaframe.session import cut_lineage

_PID, _W, _CUM, _BW, _BOFF, _N = "_q_pid", "_q_w", "_q_cum", "_q_bw", "_q_boff", "_q_n"


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                    probs: Mapping[str, float]) -> DataFrame:
    """One row per group of ``keys`` with a column per entry of ``probs``.

    Null values are ignored; group keys must be non-null.  Groups with no
    values give no row.  The result also carries the value count as ``_q_n``.
    """
    keys = list(keys)
    weighted = (df.where(F.col(value).isNotNull()).groupBy(*keys, value)
                .agg(F.count(F.lit(1)).alias(_W)))
    order = [*keys, value]
    # Materialised first so the range partitioner's sampling pass reads it
    # instead of recomputing the upstream plan.
    weighted = cut_lineage(weighted, "values")
    ranged = cut_lineage(weighted.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn(_PID, F.spark_partition_id()), "ranged")
    local = Window.partitionBy(_PID, *keys).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    with_cum = ranged.withColumn(_CUM, F.sum(_W).over(local))
    blocks = ranged.groupBy(_PID, *keys).agg(F.sum(_W).alias(_BW))
    by_group = Window.partitionBy(*keys) if keys else Window.partitionBy()
    before = by_group.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        _PID, *keys,
        F.coalesce(F.sum(_BW).over(before), F.lit(0)).alias(_BOFF),
        F.sum(_BW).over(by_group).alias(_N))
    placed = with_cum.join(offsets, [_PID, *keys])
    start = F.col(_BOFF) + F.col(_CUM) - F.col(_W)
    end = start + F.col(_W) - 1
    positions = {}
    covers = F.lit(False)
    for name, p in probs.items():
        h = (F.col(_N) - 1).cast("double") * F.lit(float(p))
        lo, hi = F.floor(h), F.ceil(h)
        positions[name] = (h, lo, hi)
        covers = covers | ((start <= lo) & (lo <= end)) | ((start <= hi) & (hi <= end))
    placed = placed.withColumn("_q_start", start).withColumn("_q_end", end)
    picked = placed.where(covers)
    aggs = [F.first(_N).alias(_N)]
    for name, (h, lo, hi) in positions.items():
        in_range = lambda pos: (F.col("_q_start") <= pos) & (pos <= F.col("_q_end"))
        aggs += [F.max(F.when(in_range(lo), F.col(value))).alias(f"_lo_{name}"),
                 F.max(F.when(in_range(hi), F.col(value))).alias(f"_hi_{name}"),
                 F.first(h - lo).alias(f"_fr_{name}")]
    grouped = picked.groupBy(*keys).agg(*aggs)
    out = [*keys, _N]
    for name in probs:
        lo_v, hi_v, frac = F.col(f"_lo_{name}"), F.col(f"_hi_{name}"), F.col(f"_fr_{name}")
        out.append(F.when(frac == 0, lo_v).otherwise(lo_v + frac * (hi_v - lo_v)).alias(name))
    return grouped.select(*out)


def exact_median(df: DataFrame, keys: Sequence[str], value: str,
                 name: str = "median") -> DataFrame:
    """Exact median of ``value`` per group of ``keys``."""
    return exact_quantiles(df, keys, value, {name: 0.5}).drop(_N)

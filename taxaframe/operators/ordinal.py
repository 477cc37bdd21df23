"""Distributed row numbering in a total order.

A window ``row_number()`` without a partition key pulls every row into one
task.  Here the rows are range-partitioned on the order key instead, each
partition numbers its own rows, and a table holding one row per partition
supplies the offsets.  The only data that meets in one place is that
per-partition table, whose size is the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxaframe.session import cut_lineage

_PID, _MID, _N, _OFF = "_tf_pid", "_tf_mid", "_tf_n", "_tf_off"


def number_rows(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order_by`` order.

    ``order_by`` should be unique per row; ties get distinct but arbitrary
    numbers.  The range-partitioned copy is checkpointed so that the partition
    sizes and the rows they number come from the same materialisation.
    """
    cols = list(order_by)
    # Range partitioning samples its input in a separate job; reading a
    # materialised copy keeps that job from recomputing the upstream plan.
    source = cut_lineage(df, "rows")
    ranged = source.repartitionByRange(*cols).sortWithinPartitions(*cols)
    tagged = cut_lineage(ranged.withColumn(_PID, F.spark_partition_id())
                         .withColumn(_MID, F.monotonically_increasing_id()), "ranked")
    sizes = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias(_N))
    offsets = sizes.select(
        _PID,
        F.coalesce(F.sum(_N).over(Window.orderBy(_PID).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias(_OFF))
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), _PID)
            .withColumn(name, (F.col(_OFF) + local + 1).cast("long"))
            .drop(_PID, _MID, _OFF))

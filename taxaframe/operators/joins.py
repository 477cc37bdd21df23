"""Join helpers: broadcast only what has a checked size bound.

Lookup tables (genome manifest, model catalog, rename rules) are small by
nature, but they are data, not code: their size is checked with a count
before a broadcast hint is given.  Beyond the bound the join is left to the
planner, which shuffles both sides (and, with adaptive execution, may still
broadcast a side that turns out small at run time).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Rows of a lookup table we are willing to copy to every executor (a few short
# text columns, so tens of megabytes at most).
DEFAULT_BROADCAST_ROWS = 500_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                      what: str = "lookup") -> DataFrame:
    """Return ``df`` with a broadcast hint if it has at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(df)
    log.warning("%s has more than %d rows; joining it with a shuffle", what, max_rows)
    return df


def attach_row(df: DataFrame, one_row: DataFrame, how: str = "inner") -> DataFrame:
    """Add the columns of a one-row table (such as a global aggregate) to every row.

    The single row is broadcast and matched on a constant key, so ``df`` is
    neither shuffled nor paired with more than that one row.
    """
    key = "_tf_one"
    return (df.withColumn(key, F.lit(0))
            .join(F.broadcast(one_row.withColumn(key, F.lit(0))), key, how).drop(key))

"""Running a caller-supplied simulation once per sample community.

The library ships no solver.  The caller passes ``fn(members, medium,
tradeoff) -> pandas.DataFrame``; it runs with ``applyInPandas`` on one group
per sample and tradeoff value.  A group is one community, whose rows are its
member taxa (at most the catalog's size), so groups stay small no matter how
many reads a sample had.  An exception inside ``fn`` becomes one row with
``status='failed'`` and the message, and the other samples carry on.
"""

from __future__ import annotations

import traceback
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxaframe.session import ship_library

SimulationFn = Callable[[pd.DataFrame, pd.DataFrame, float], pd.DataFrame]

# The medium is copied into every task with the function; it is a diet
# definition of a few hundred reactions, refused beyond this many rows.
MAX_MEDIUM_ROWS = 100_000


def result_schema(schema: T.StructType) -> T.StructType:
    """The caller's row schema plus the run's keys and outcome."""
    keys = [T.StructField("sample_id", T.StringType()), T.StructField("tradeoff", T.DoubleType())]
    extra = [T.StructField("status", T.StringType()), T.StructField("message", T.StringType())]
    own = [f for f in schema.fields if f.name not in {"sample_id", "tradeoff", "status",
                                                      "message"}]
    return T.StructType(keys + own + extra)


def medium_table(medium: DataFrame, max_rows: int = MAX_MEDIUM_ROWS) -> pd.DataFrame:
    """The medium as a pandas table for the simulation function, size-checked."""
    rows = medium.limit(max_rows + 1).toPandas()
    if len(rows) > max_rows:
        raise ValueError(f"the medium has more than {max_rows} rows")
    return rows


def apply_per_sample(members: DataFrame, fn: SimulationFn, schema: T.StructType,
                     medium: pd.DataFrame, grid: DataFrame) -> DataFrame:
    """Run ``fn`` for every (sample, tradeoff) of ``grid`` on the sample's members.

    ``members`` holds one row per sample and member taxon; ``grid`` holds
    ``sample_id, tradeoff``.  Returns ``sample_id, tradeoff``, the columns of
    ``schema``, ``status`` and ``message``.
    """
    ship_library(members.sparkSession)
    out_schema = result_schema(schema)
    own = [f.name for f in out_schema.fields
           if f.name not in {"sample_id", "tradeoff", "status", "message"}]
    work = members.join(grid.select("sample_id", F.col("tradeoff").cast("double")), "sample_id")

    def run(group: pd.DataFrame) -> pd.DataFrame:
        sample = group["sample_id"].iloc[0]
        tradeoff = float(group["tradeoff"].iloc[0])
        community = group.drop(columns=["tradeoff"]).reset_index(drop=True)
        try:
            rows = fn(community, medium, tradeoff).reset_index(drop=True)
            result = pd.DataFrame({c: rows[c] if c in rows else None for c in own},
                                  index=rows.index)
            result.insert(0, "tradeoff", tradeoff)
            result.insert(0, "sample_id", sample)
            result["status"] = "ok"
            result["message"] = None
            return result
        except Exception as exc:
            failed = {c: [None] for c in own}
            message = f"{type(exc).__name__}: {exc}\n{traceback.format_exc(limit=3)}"
            return pd.DataFrame({"sample_id": [sample], "tradeoff": [tradeoff], **failed,
                                 "status": ["failed"], "message": [message]})

    return work.groupBy("sample_id", "tradeoff").applyInPandas(run, out_schema)

"""Sample selection: listing, numbering, excluding and limiting samples."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxaframe.operators.ordinal import number_rows


def list_samples(df: DataFrame, order_col: str | None = None) -> DataFrame:
    """Distinct ``sample_id`` numbered 1, 2, ... as ``sample_no``.

    With ``order_col`` (for instance a row number captured at the scan) the
    samples are numbered in order of their first row; otherwise in ascending
    binary order of ``sample_id``.  The numbering is distributed (see
    ``number_rows``), so it holds for any number of samples.
    """
    if order_col:
        firsts = df.groupBy("sample_id").agg(F.min(order_col).alias("_first"))
        return number_rows(firsts, ["_first", "sample_id"], "sample_no").select(
            "sample_id", "sample_no")
    distinct = df.select("sample_id").distinct()
    return number_rows(distinct, ["sample_id"], "sample_no").select("sample_id", "sample_no")


def as_id_list(ids: str | Iterable[str] | None) -> list[str]:
    """A single id is a one-element list, never a sequence of characters."""
    if ids is None:
        return []
    if isinstance(ids, str):
        return [ids]
    return [str(i) for i in ids]


def exclude_samples(samples: DataFrame, ignore: str | Iterable[str] | None,
                    spark: SparkSession | None = None) -> DataFrame:
    """Drop the listed sample ids (exact text).

    The ignore list is a run parameter; it is joined as a small table rather
    than inlined, so long lists stay cheap to plan.
    """
    ids = as_id_list(ignore)
    if not ids:
        return samples
    spark = spark or samples.sparkSession
    ignored = spark.createDataFrame([(i,) for i in ids], "sample_id string")
    return samples.join(F.broadcast(ignored), "sample_id", "left_anti")


def first_samples(samples: DataFrame, n: int | None, order_by: str = "sample_id") -> DataFrame:
    """The first ``n`` samples in ``order_by`` order; all of them when ``n`` is None.

    This is the test-run limit of the workflow, a top-k by design.
    """
    if n is None:
        return samples
    return samples.orderBy(order_by, "sample_id").limit(n)


def select_samples(df: DataFrame, ignore: str | Iterable[str] | None = None,
                   testn: int | None = None) -> DataFrame:
    """Samples a run processes: drop ignored ids, then keep the first ``testn``."""
    samples = df.select("sample_id").distinct()
    return first_samples(exclude_samples(samples, ignore), testn).select("sample_id")

"""Column expressions shared by the operators; all are Spark built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def positive(c: str | Column) -> Column:
    """True for values above zero.  Null and NaN are not positive.

    Spark orders NaN above every number, so ``NaN > 0`` is true and must be
    excluded explicitly.
    """
    c = col_(c)
    return (c > 0) & ~F.isnan(c)


def null_if_nan(c: str | Column) -> Column:
    c = col_(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def double_text(c: str | Column) -> Column:
    """The shortest decimal text of a double, without a trailing ``.0``.

    ``100.0`` gives ``100`` and ``97.5`` stays ``97.5``.
    """
    return F.regexp_replace(col_(c).cast("string"), r"\.0$", "")


def reverse_complement(c: str | Column) -> Column:
    """Reverse complement of an upper-case nucleotide string.

    A/T and C/G swap; other letters (N, ambiguity codes) stay as they are.
    """
    return F.reverse(F.translate(col_(c), "ACGT", "TGCA"))


def normalise_sequence(c: str | Column) -> Column:
    """Remove all white space and line breaks and upper-case the letters."""
    return F.upper(F.regexp_replace(col_(c), r"\s+", ""))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, null when ``den`` is zero or null."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))

"""Running per-text Python code over Arrow batches, and the words it works on.

Texts reach Python as UTF-8 bytes.  ``bytes.split()`` cuts at exactly the ASCII
white space characters (space and \\x09 to \\x0D), and ``bytes.lower()`` changes
A-Z only, so words never depend on a locale or a Unicode version.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from taxaframe.functions.expressions import col_

#: The same words as ``bytes.split()``, for Spark's regular expressions.
WORD = r"[^\x20\x09-\x0D]+"


def per_text(fn: Callable[[Iterable[bytes | None]], pa.Array], returns: str) -> Callable[..., Column]:
    """A column function that calls ``fn`` once per Arrow batch of texts.

    ``fn`` receives the batch's texts as a list of bytes (or None) and returns
    an Arrow array of the same length.  The call is marked as not repeatable so
    that the optimizer never evaluates it twice for a filter and a projection.
    """
    def run(texts: pa.Array) -> pa.Array:
        return fn(texts.to_pylist())

    udf = F.arrow_udf(run, returns).asNondeterministic()
    return lambda text: udf(col_(text).cast("binary"))


def rows(values: list[tuple], fields: list[tuple[str, pa.DataType]]) -> pa.Array:
    """An Arrow struct array with one struct per tuple."""
    columns = list(zip(*values)) if values else [()] * len(fields)
    return pa.StructArray.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields)],
                                      names=[n for n, _ in fields])

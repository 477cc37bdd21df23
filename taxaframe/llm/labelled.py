"""A bounded sample of labelled documents for training small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(doc_id: str | Column, divisor: int) -> Column:
    """The CRC-32 of the id's decimal text, modulo ``divisor``: a stable way to set rows aside."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(divisor))


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, learnable: Column, rows: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """At most ``rows`` labelled texts ``(text, label)``, chosen by a hash of their ids.

    ``learnable`` is a condition on the labels table.  Ids with a null, other or
    contradictory label are left out.  As the ids are bounded they travel to the
    documents, whose texts are not shuffled.
    """
    known = (labels.where(F.coalesce(learnable, F.lit(False)))
             .groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).alias("label"), F.max(label_col).alias("other"))
             .where("label = other and label in (0, 1) and id is not null")
             .orderBy(F.xxhash64("id"), "id").limit(rows).select("id", "label"))
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
            .join(F.broadcast(known), "id").select("text", F.col("label").cast("int").alias("label")))

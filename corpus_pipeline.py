"""From raw documents to packed training sequences.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, tables_dir)``
and returns a DataFrame, which is written as Parquet before the next stage reads
it.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxaframe.llm import mixing, near_duplicates, packing, quality_model, queries, repeated_passages
from taxaframe.llm.labelled import id_remainder
from taxaframe.session import cut_lineage, ship_library


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = queries.table(spark, tables_dir, "labels")
    model = quality_model.train_quality_model(docs, labels, id_remainder("doc_id", 5) != 0)
    scored = docs.select(F.struct(*docs.columns).alias("row"), quality_model.quality_score("text", model).alias("score"))
    return scored.where(F.col("score") >= queries.THRESHOLD).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    ship_library(spark)
    return near_duplicates.keep_one_per_group(docs, shingle=3, max_bits=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has too."""
    ship_library(spark)
    cut = repeated_passages.remove_repeated_passages(docs, min_words=50)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources meet their weights, in training order."""
    ship_library(spark)
    mixed = mixing.in_training_order(docs)
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the corpus and pack it, in training order, into sequences of 2048 tokens."""
    ship_library(spark)
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
                                  order=packing.order_in_files(docs))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared checkpoint folder."""
    docs = queries.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

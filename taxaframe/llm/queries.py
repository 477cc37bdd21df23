"""The corpus operators applied to the whole tables of a folder.

Each query takes ``(spark, tables_dir)``, reads ``documents``, ``labels``,
``benchmark`` or ``embeddings`` from ``<name>.parquet`` there and returns one
row per document, vector, query, piece or filter step.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxaframe.llm import (filter_audit, licenses, mixing, near_duplicates, packing, quality_model, quality_rules,
                           repeated_passages, target_sampling, toxicity, vector_duplicates, vector_search)
from taxaframe.llm.labelled import id_remainder
from taxaframe.session import ship_library

#: Texts with a score below are of low quality, those with a toxicity of at least this are toxic.
THRESHOLD = 0.3


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ship_library(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near duplicates that it belongs to."""
    groups = near_duplicates.near_duplicate_groups(table(spark, tables_dir, "documents"), shingle=3, max_bits=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth embedding, searched among all others."""
    return vector_search.nearest_neighbours(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def quality_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements of each document, its failed rules as bits, and the current policy's verdict."""
    ledger = quality_rules.rule_ledger(table(spark, tables_dir, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~quality_rules.passes("base")).alias("base_failed"),
                         quality_rules.passes("2026-1").alias("kept"), "failed")


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses as repeats of earlier documents, and a digest of the rest."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = repeated_passages.remove_repeated_passages(docs, min_words=50)
    return cut.select("doc_id", "n_words", "n_removed", repeated_passages.words_digest("text").alias("kept_sha256"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices and tags found in each document."""
    return licenses.scan_licenses(table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the training mix takes of each document, and when it is first read."""
    sized = table(spark, tables_dir, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    return mixing.mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken",
                                            F.try_element_at("readings", F.lit(1))["position"].alias("position"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality score, by a model that never saw the held-out fifth of the labels."""
    docs, labels = (table(spark, tables_dir, n) for n in ("documents", "labels"))
    held_out = id_remainder("doc_id", 5) == 0
    model = quality_model.train_quality_model(docs, labels, ~held_out)
    return (docs.select("doc_id", held_out.alias("held_out"), quality_model.quality_score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of all documents packed into sequences of 2048 tokens.

    The tokenizer is ``byte_bpe_50k.json`` in the folder named by TOKENIZER_DIR.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack_documents(table(spark, tables_dir, "documents"), path, size=2048, end_id=1)
    return pieces.select("doc_id", "start", "length", packing.ids_checksum("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity score, by a lexicon that never saw the held-out quarter of the labels."""
    docs, labels = (table(spark, tables_dir, n) for n in ("documents", "labels"))
    held_out = id_remainder("doc_id", 4) == 2
    lexicon = toxicity.train_lexicon(docs, labels, ~held_out)
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score("text", lexicon).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove at every step of every order, for each source."""
    docs, labels = (table(spark, tables_dir, n) for n in ("documents", "labels"))
    return filter_audit.filter_effects(filter_audit.tally_failures(docs, labels))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's near duplicates, of a cosine of 0.95 or more, and the group they form."""
    return vector_duplicates.near_duplicate_vectors(table(spark, tables_dir, "embeddings"), least=0.95)


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the tenth drawn by it."""
    docs, benchmark = (table(spark, tables_dir, n) for n in ("documents", "benchmark"))
    return target_sampling.resample_to_target(docs, benchmark, percent=10, min_words=20, longest=1)

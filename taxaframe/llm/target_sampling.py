"""Drawing the documents that look most like a target set of texts.

Every n-gram of words falls into one of a fixed number of buckets.  A bucket's
gain is the log ratio of its share in the target texts and in the corpus, and a
document's weight the mean gain of its n-grams.  Documents are drawn without
replacement in proportion to the exponential of their weights, by adding noise
that depends on the document's id only and keeping the highest sums.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxaframe.llm.text import per_text, rows
from taxaframe.operators.ordinal import number_rows
from taxaframe.session import cut_lineage

#: Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
WORDS = bytes(i + 32 if 65 <= i <= 90 else i if 48 <= i <= 57 or 97 <= i <= 122 or i >= 128 else 32 for i in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORDS).split()


def gram_hashes(words: list[bytes], longest: int) -> Iterator[int]:
    """CRC-32 of every run of 1 to ``longest`` words, joined by spaces.

    A run's checksum continues that of the run without its last word.
    """
    hashes = list(map(zlib.crc32, words))
    yield from hashes
    for n in range(1, longest):
        hashes = [zlib.crc32(b" " + word, start) for word, start in zip(words[n:], hashes)]
        yield from hashes


def bucket_counts(texts: DataFrame, buckets: int, longest: int, text_col: str = "text") -> dict[int, int]:
    """N-grams of all texts by bucket.  At most ``buckets`` numbers reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in batches:
            for text in batch[0]:
                total.update(h % buckets for h in gram_hashes(words_of(text.as_py()), longest))
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int32()), pa.array(total.values(), pa.int64())],
                                         names=["bucket", "n"])

    counted = texts.select(F.col(text_col).cast("binary")).mapInArrow(count, "bucket int, n long")
    return {r.bucket: r.n for r in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect()}


def bucket_gains(corpus: dict[int, int], target: dict[int, int], buckets: int) -> list[int]:
    """Thousandths of the log ratio of each bucket's share, with one more n-gram in every bucket."""
    all_corpus, all_target = sum(corpus.values()), sum(target.values())
    return [math.floor(1000 * math.log((target.get(b, 0) + 1) * (all_corpus + buckets)
                                       / ((corpus.get(b, 0) + 1) * (all_target + buckets)))) for b in range(buckets)]


def resample_to_target(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1,
                       buckets: int = 10_000, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text",
                       target_col: str = "text") -> DataFrame:
    """Score every document and draw ``percent`` of those with at least ``min_words`` words.

    Returns ``(<id_col>, n_features, weight, score, rank)``, one row per row of
    ``docs``.  ``rank`` counts the drawn documents from 1, highest score first,
    ties to the smaller id; it is null for the others.  Null and empty texts
    have no n-grams and weight 0.  Repeated rows count and are ranked each.
    Rows with a null id have no score and are never drawn or counted.  With no
    target texts, rarer n-grams weigh more.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest, text_col), bucket_counts(target, buckets, longest, target_col), buckets)

    def measure(texts: list[bytes | None]) -> pa.Array:
        out = []
        for text in texts:
            words = words_of(text)
            found = [gains[h % buckets] for h in gram_hashes(words, longest)]
            out.append((len(words), len(found), sum(found) // len(found) if found else 0))
        return rows(out, [("n_words", pa.int64()), ("n_features", pa.int64()), ("weight", pa.int64())])

    # The first 32 bits of the id's digest, as a number strictly between 0 and 1.
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = cut_lineage(
        docs.select(F.col(id_col).alias("id"),
                    per_text(measure, "struct<n_words: long, n_features: long, weight: long>")(text_col).alias("m"))
        .select("id", "m.*").withColumn("score", F.col("weight") + noise), "scored")
    eligible = (F.col("n_words") >= min_words) & F.col("id").isNotNull()
    wanted = scored.where(eligible).count() * percent // 100
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    # Scores are whole numbers, so few distinct ones tell which documents can be drawn at all.
    by_score = scored.where(eligible).groupBy("score").count().orderBy(F.desc("score"))
    lowest, seen = None, 0
    for row in by_score.toLocalIterator():
        lowest, seen = row["score"], seen + row["count"]
        if seen >= wanted:
            break
    near = F.coalesce(eligible & (F.col("score") >= lowest), F.lit(False))
    ranked = number_rows(scored.where(near).withColumn("order", -F.col("score")), ["order", "id", "n_features", "weight"], "rank")
    return (ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank"))).select(*columns, "rank")
            .unionByName(scored.where(~near).select(*columns, F.lit(None).cast("long").alias("rank"))))

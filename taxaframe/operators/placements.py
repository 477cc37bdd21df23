"""Gap-free placements of sequences on markers, found through a saved k-mer index.

A placement with few mismatches holds a run of exact letters.  Its least length
follows from the limits, so k-mers are taken from a query at just the distance
at which none of these runs can fall between them: no placement is missed.
Mismatches and letters beyond a marker's ends spoil only so many of these
k-mers.  One more than that are looked up, the rarest of the index, so that
words which most markers share do not pair every query with every marker.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxaframe.functions.expressions import reverse_complement
from taxaframe.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast
from taxaframe.operators.markers import KMER_SIZE, packed_index, packed_kmer
from taxaframe.operators.search import verify_partitions
from taxaframe.session import cut_lineage, ship_library

#: So many distinct markers, under 100 MB of letters, are copied to every executor; more are joined with a shuffle.
MARKER_TEXTS = 100_000


@F.arrow_udf(T.IntegerType())
def _equal_letters(a: pa.Array, b: pa.Array) -> pa.Array:
    """At how many places two texts of the same length, given as bytes, agree."""
    x, y = (np.frombuffer(b"".join(t.to_pylist()), np.uint8) for t in (a, b))
    ends = np.concatenate(([0], np.cumsum(pc.binary_length(a).to_numpy(zero_copy_only=False)))).astype(np.int64)
    equal = np.concatenate(([0], np.cumsum(x == y)))
    return pa.array(equal[ends[1:]] - equal[ends[:-1]], pa.int32())


def _mismatches(letters: Column, min_pident: float) -> Column:
    return F.floor(letters * F.lit(1 - min_pident / 100) + F.lit(1e-9))


def _placed(length: Column, max_ratio: float) -> Column:
    """How many letters of a query of this length can lie on a marker."""
    return F.sequence(F.ceil(length / F.lit(max_ratio) - F.lit(1e-9)), length.cast("long"))


def _stride(length: Column, k: int, min_pident: float, max_ratio: float) -> Column:
    """The distance of the k-mers that a query of this length must look up."""
    def exact_run(letters: Column) -> Column:
        mismatches = _mismatches(letters, min_pident)
        return F.ceil((letters - mismatches) / (mismatches + 1))

    return F.array_min(F.transform(_placed(length, max_ratio), exact_run)) - F.lit(k - 1)


def _enough_words(length: Column, k: int, min_pident: float, max_ratio: float) -> Column:
    """Of any so many of a query's k-mers that do not overlap, a placement that fits leaves one intact."""
    behind = length % k  # letters after the last k-mer

    def spoilt(letters: Column) -> Column:
        over = length - letters
        beyond = F.greatest(F.ceil(over / k), F.least(over, F.ceil((over - 1 - behind) / k) + 1))
        return _mismatches(letters, min_pident) + beyond

    return F.array_max(F.transform(_placed(length, max_ratio), spoilt)) + 1


def numbered_texts(queries: DataFrame, markers: DataFrame, k: int = KMER_SIZE, min_pident: float = 97.0,
                   max_ratio: float = 1.1) -> tuple[DataFrame, DataFrame]:
    """The distinct query and marker sequences, numbered ``qid`` and ``sid``.

    They are stored, as the numbers must stay the same.  Queries also get the
    distance of their k-mers and how many of them are ``enough`` to look up.
    """
    length = F.length("sequence")
    texts = cut_lineage(
        queries.select("sequence").distinct().where(length >= k)
        .withColumn("stride", _stride(length, k, min_pident, max_ratio)).where("stride >= 1")
        .withColumn("enough", _enough_words(length, k, min_pident, max_ratio))
        # Short queries do not hold that many and look up all, at the distance that no exact run can miss.
        .withColumn("stride", F.when(F.col("enough") <= F.floor(length / k), k).otherwise(F.col("stride")))
        .withColumn("enough", F.when(F.col("stride") == k, F.col("enough")).otherwise(length))
        .withColumn("qid", F.monotonically_increasing_id()), "query-texts")
    subjects = cut_lineage(
        markers.groupBy("sequence").agg(F.min(F.struct("genome_id", "marker_no")).alias("m"))
        .select(F.monotonically_increasing_id().alias("sid"), "sequence", "m.*"), "marker-texts")
    return texts, subjects


def shared_words(texts: DataFrame, subjects: DataFrame, index: DataFrame, k: int = KMER_SIZE) -> DataFrame:
    """Where the looked-up k-mers of the queries lay them on markers: ``qid, forward, sid, shift``."""
    index = packed_index(index)
    laid = texts.select("qid", "stride", "enough", F.explode(F.array(
        F.struct(F.lit(True).alias("forward"), F.col("sequence").alias("text")),
        F.struct(F.lit(False).alias("forward"), reverse_complement("sequence").alias("text")))).alias("q")) \
        .select("qid", "stride", "enough", "q.*")
    last = (F.length("text") - k + 1).cast("long")
    words = laid.withColumn("qpos", F.explode(F.sequence(F.lit(1).cast("long"), last, F.col("stride")))) \
        .select("qid", "forward", "enough", "qpos", packed_kmer(F.expr(f"substring(text, int(qpos), {k})")).alias("word"))
    # Fewer words than the broadcast limit can be this common; the others count as rare.
    common = index.groupBy("word").agg(F.count(F.lit(1)).alias("places")) \
        .where(F.col("places") > index.count() / DEFAULT_BROADCAST_ROWS)
    rarest = Window.partitionBy("qid", "forward").orderBy(F.coalesce("places", F.lit(0)), "qpos")
    looked_up = words.join(F.broadcast(common), "word", "left") \
        .withColumn("_r", F.row_number().over(rarest)).where("_r <= enough")
    by_kmer = index.join(bounded_broadcast(subjects.select("sid", "genome_id", "marker_no"), what="distinct markers"),
                         ["genome_id", "marker_no"]).select("word", "sid", F.col("pos").alias("spos"))
    return looked_up.join(by_kmer, "word").select(
        "qid", "forward", "sid", (F.col("spos") - F.col("qpos")).cast("int").alias("shift"))


def place_sequences(queries: DataFrame, markers: DataFrame, index: DataFrame, k: int = KMER_SIZE,
                    min_pident: float = 97.0, max_ratio: float = 1.1) -> DataFrame:
    """The best placement of each query (``asv, sequence``) on every marker it fits.

    A query or its reverse complement is laid on a marker without gaps and may
    hang over its ends.  It fits if ``min_pident`` percent of the letters on the
    marker agree and its length is at most ``max_ratio`` times their number.
    The placement with most equal letters counts, then strand ``+``, then the
    smallest ``start`` (the marker position under the first letter, below 1 if
    that hangs over).  ``index`` is the saved k-mer index of ``markers``.
    Queries that could fit on fewer than ``k`` letters are left out.
    """
    if any(math.ceil((n - m) / (m + 1)) < k for n in range(k, 100 * k)
           for m in [math.floor(n * (1 - min_pident / 100) + 1e-9)]):
        raise ValueError(f"k-mers of {k} letters cannot find every match of {min_pident} percent")
    spark = queries.sparkSession
    ship_library(spark)
    tasks = verify_partitions(spark)
    texts, subjects = numbered_texts(queries, markers, k, min_pident, max_ratio)
    dealt = texts.repartition(tasks, "qid")
    # Only numbers travel for a pair; the texts are met where the query's pairs lie.
    seeds = shared_words(dealt, subjects, index, k).repartition(tasks, "qid").distinct()

    # Letters other than A, C, G and T never agree.
    q = dealt.withColumn("turned", reverse_complement("sequence")).select("qid", *(
        F.regexp_replace(text, "[^ACGT]", "-").cast("binary").alias(text) for text in ("sequence", "turned")))
    s = bounded_broadcast(subjects.select("sid", F.regexp_replace("sequence", "[^ACGT]", ".").cast("binary").alias("ss")),
                          MARKER_TEXTS, what="distinct markers")
    first = "greatest(1, 1 - shift)"
    on_marker = (seeds.join(q.hint("shuffle_hash"), "qid").join(s, "sid")
                 .withColumn("qs", F.when(F.col("forward"), F.col("sequence")).otherwise(F.col("turned")))
                 .withColumn("align_length", F.expr(f"least(length(qs), length(ss) - shift) - {first} + 1"))
                 .where(F.length("qs") / F.col("align_length") <= max_ratio))
    equal = _equal_letters.asNondeterministic()(F.expr(f"substring(qs, {first}, align_length)"),
                                                F.expr(f"substring(ss, {first} + shift, align_length)"))
    measured = (on_marker.select("qid", "sid", F.when(F.col("forward"), "+").otherwise("-").alias("strand"),
                                 (F.col("shift") + 1).alias("start"), "align_length", equal.alias("nident"))
                .withColumn("pident", F.lit(100.0) * F.col("nident") / F.col("align_length"))
                .where(F.col("pident") >= min_pident))
    best = measured.groupBy("qid", "sid").agg(F.max_by(
        F.struct("strand", "start", "align_length", "nident", "pident"),
        F.struct(F.col("nident"), F.col("strand") == "+", -F.col("start"))).alias("b"))
    names = queries.select("asv", "sequence").join(texts, "sequence").select("asv", "qid")
    copies = markers.select("genome_id", "marker_no", "sequence").join(subjects.select("sid", "sequence"), "sequence") \
        .select("sid", "genome_id", "marker_no")
    return best.join(names, "qid").join(bounded_broadcast(copies, what="markers"), "sid") \
        .select("asv", "genome_id", "marker_no", "b.*")

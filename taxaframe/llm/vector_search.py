"""Approximate nearest neighbours by inverted lists and an adaptive dimension scan.

Vectors are rotated at random and dealt to lists around trained centres.  A
query visits its nearest lists.  Within a list, distances are summed over one
block of columns after another; as the rotation spreads a distance evenly over
all columns, a partial sum already tells, with a known error, whether a
candidate can still be among the nearest, and those that fail this test are
abandoned early.  Survivors are measured exactly, on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from taxaframe.session import cut_lineage

#: Columns of a block.
BLOCK = 16
#: Candidates of a list that one scan holds in memory; longer lists are split.
PIECE = 16_384


def usable(vector: str) -> Column:
    """True for vectors with finite components only, not all of them zero."""
    v = F.col(vector)
    return F.coalesce(F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
                      & F.exists(v, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.empty((0, 1))


def train_centres(sample: np.ndarray, lists: int, rounds: int = 12, seed: int = 1) -> np.ndarray:
    """k-means centres of the sample; empty clusters restart at a random vector."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = by_distance(sample, centres, 1)[:, 0]
        size = np.bincount(nearest, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, nearest, sample)
        centres = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None],
                           sample[rng.integers(len(sample), size=len(centres))])
    return centres


def by_distance(vectors: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    """Each vector's ``n`` nearest centres, nearest first."""
    out = []
    for i in range(0, len(vectors), 4096):
        d = (centres ** 2).sum(1) - 2 * vectors[i:i + 4096] @ centres.T
        out.append(np.argsort(d, axis=1, kind="stable")[:, :n] if n > 1 else d.argmin(1)[:, None])
    return np.concatenate(out) if out else np.empty((0, n), np.int64)


class Scan:
    """The candidates of one list, rotated and stored in blocks of columns."""

    def __init__(self, vectors: np.ndarray, keys: np.ndarray, rotation: np.ndarray, confidence: float):
        self.vectors, self.keys, self.rotation, self.confidence = vectors, keys, rotation, confidence
        turned = vectors @ rotation
        self.blocks = [np.ascontiguousarray(turned[:, i:i + BLOCK]) for i in range(0, turned.shape[1], BLOCK)]

    def nearest(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and distances of the ``k`` nearest, ties to smaller keys."""
        turned, width = query @ self.rotation, len(query)
        alive, sums, limit = np.arange(len(self.keys)), np.zeros(len(self.keys)), np.inf
        for i, block in enumerate(self.blocks):
            if len(alive) <= k:
                break
            sums = sums + ((block[alive] - turned[i * BLOCK:(i + 1) * BLOCK]) ** 2).sum(1)
            seen = min(width, (i + 1) * BLOCK)
            if i == 0:  # the k best so far bound the distance that is still of interest
                first = np.argpartition(sums, k - 1)[:k]
                limit = self._exact(alive[first], query).max() ** 2
            keep = sums * (width / seen) <= limit * (1 + self.confidence / np.sqrt(seen)) ** 2 + 1e-9
            alive, sums = alive[keep], sums[keep]
        distance = self._exact(alive, query)
        order = np.lexsort((self.keys[alive], distance))[:k]
        return alive[order], distance[order]

    def _exact(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.vectors[rows] - query) ** 2).sum(1))


def _scan_lists(rotation: np.ndarray, k: int, confidence: float):
    """Rows arrive sorted by list and piece, candidates before queries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, parts, scan, ids = None, [], None, []
        for batch in batches:
            where = np.stack([batch[n].to_numpy() for n in ("list", "piece", "query")])
            start = np.flatnonzero(np.concatenate(([True], (where[:, 1:] != where[:, :-1]).any(0))))
            for a, b in zip(start, [*start[1:], batch.num_rows]) if batch.num_rows else ():
                part, here = batch.slice(a, b - a), tuple(where[:2, a])
                if here != place:
                    place, parts, scan = here, [], None
                if not where[2, a]:
                    parts.append(part)
                    continue
                if not parts:
                    continue
                if scan is None:
                    keys = np.concatenate([p["key"].to_numpy() for p in parts])
                    scan = Scan(np.concatenate([_matrix(p["vector"]) for p in parts]), keys, rotation, confidence)
                    ids = [i for p in parts for i in p["ids"].to_pylist()]
                found = [(q, ids[i], float(d)) for q, v in zip(part["key"].to_pylist(), _matrix(part["vector"]))
                         for i, d in zip(*scan.nearest(v, k))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f[i] for f in found], t) for i, t in
                     enumerate((pa.int64(), pa.list_(pa.int64()), pa.float64()))], names=["key", "ids", "score"])
    return run


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", probes: float = 0.7, confidence: float = 2.1,
                       sample_rows: int = 20_000, max_lists: int = 1024, seed: int = 1) -> DataFrame:
    """The ``k`` nearest rows found for each row of ``is_query``: (query_id, rank, vec_id, score).

    Distance is Euclidean; ties go to the smaller id.  All rows are indexed and
    searched, in about the square root of their number of lists, of which a
    query visits the share ``probes`` and in any case enough to see ``k``
    others.  ``sample_rows`` bounds the rows that the list centres are trained on.
    ``confidence`` is the number of deviations by which a partial distance must
    exceed the limit before a candidate is given up.

    Null ids, unusable vectors (see ``usable``) and vectors whose length is not
    the most frequent one take no part.  Rows repeating an id count once for
    each different vector, and are never their own neighbours.  Equal vectors
    are searched once, and stand for their ``k + 1`` smallest ids, as no query
    can have more of them.
    """
    given = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("query")).where(F.col("id").isNotNull() & usable("vector"))
    width = given.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    if width is None:
        return given.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    given = given.where(F.size("vector") == width.n).distinct()
    smallest = W.partitionBy("vector").orderBy("id")
    distinct = cut_lineage(
        given.withColumn("at", F.row_number().over(smallest)).where(F.col("at") <= k + 1)
        .groupBy("vector").agg(F.min("id").alias("key"), F.sort_array(F.collect_list("id")).alias("ids")), "vectors")
    # Equal vectors share a key; rows of one id but different vectors may share it too, hence the hash.
    distinct = distinct.withColumn("key", F.xxhash64("vector", "key"))
    queries = cut_lineage(given.where("query").select("id", "vector").join(distinct.select("vector", "key"), "vector")
                          .select("id", "key"), "queries")

    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.standard_normal((width.n, width.n)))[0]
    sample = np.array([r.vector for r in distinct.orderBy(F.xxhash64("key")).limit(sample_rows)
                       .select("vector").toLocalIterator()])
    centres = train_centres(sample, min(max_lists, int(np.ceil(np.sqrt(distinct.count())))), seed=seed)

    @F.arrow_udf("int")
    def home(v: pa.Array) -> pa.Array:
        return pa.array(by_distance(_matrix(v), centres, 1)[:, 0], pa.int32())

    placed = cut_lineage(distinct.withColumn("list", home("vector")), "lists")
    size = np.zeros(len(centres), np.int64)
    for r in placed.groupBy("list").count().collect():  # one row per list
        size[r["list"]] = r["count"]
    pieces = np.maximum(1, -(-size // PIECE))
    least = max(1, int(np.ceil(probes * len(centres))))

    @F.arrow_udf("array<struct<list: int, piece: int>>")
    def visits(v: pa.Array) -> pa.Array:
        out = []
        for order in by_distance(_matrix(v), centres, max(2, len(centres))):
            enough = int(np.searchsorted(np.cumsum(size[order]), k + 1)) + 1
            out.append([{"list": int(i), "piece": p} for i in order[:max(least, enough)] for p in range(pieces[i])])
        return pa.array(out, pa.list_(pa.struct([("list", pa.int32()), ("piece", pa.int32())])))

    in_piece = F.pmod(F.col("key"), F.element_at(F.lit([int(p) for p in pieces]), F.col("list") + 1)).cast("int")
    columns = ["list", "piece", "query", "key", "ids", "vector"]
    candidates = placed.select("*", in_piece.alias("piece"), F.lit(0).alias("query")).select(columns)
    asking = (placed.drop("list").join(queries.select("key").distinct(), "key", "left_semi")
              .withColumn("visit", F.explode(visits.asNondeterministic()("vector")))
              .select("visit.list", "visit.piece", F.lit(1).alias("query"), "key",
                      F.array().cast("array<long>").alias("ids"), "vector"))
    found = (candidates.union(asking).repartition("list", "piece").sortWithinPartitions("list", "piece", "query")
             .mapInArrow(_scan_lists(rotation, k + 1, confidence), "key long, ids array<long>, score double"))
    best = W.partitionBy("key").orderBy("score", "id")
    near = (found.select("key", "score", F.explode("ids").alias("id"))
            .withColumn("at", F.row_number().over(best)).where(F.col("at") <= k + 1))
    rank = F.row_number().over(W.partitionBy("query_id", "key").orderBy("score", "vec_id"))
    return (queries.withColumnRenamed("id", "query_id").join(near.withColumnRenamed("id", "vec_id"), "key")
            .where("query_id <> vec_id").withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

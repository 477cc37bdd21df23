"""Near-duplicate embeddings, found by walking a flat graph of neighbours.

Vectors are dealt to clusters that overlap.  Each cluster builds a graph whose
edges are pruned robustly: a neighbour is dropped when another neighbour is
much closer to it, so that the few edges left lead in all directions.  The
lists that a vector got in its clusters are united.  A search then walks
greedily from the medoids towards every vector, and once it meets vectors in
range, it expands from those until none is new.  Links are verified in double
precision, and a sample of vectors is compared with all others to measure how
many links were found; the search is repeated with more overlap if too few.

Within a cluster, links are bits of a matrix, never rows: what leaves it is a
count for each vector and enough links to connect every group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxaframe.llm.components import connected_components
from taxaframe.llm.near_duplicates import merge_labels
from taxaframe.llm.vector_search import train_centres, usable
from taxaframe.session import cut_lineage

#: Vectors whose graph is built and searched at once; larger clusters are split.
PIECE = 8192
#: Queries that walk a graph side by side.
WALKERS = 512
#: Pairs of vectors that are compared at once.
STEP = 1 << 18


def unit(vectors: np.ndarray) -> np.ndarray:
    """Scaled to length 1, in two steps so that no square overflows or vanishes."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors ** 2).sum(1, keepdims=True))


def robust_prune(vectors: np.ndarray, at: np.ndarray, candidates: np.ndarray, degree: int, alpha: float) -> np.ndarray:
    """For each position ``at``, up to ``degree`` of its candidates (-1: none).

    The nearest candidate is taken and all those dropped to which it is
    ``alpha`` times closer than the position itself, until none is left.
    """
    near = np.einsum("ncd,nd->nc", vectors[candidates], vectors[at])
    order = np.argsort(-near, axis=1)
    candidates, near = np.take_along_axis(candidates, order, 1), np.take_along_axis(near, order, 1)
    alive = candidates != at[:, None]
    alive[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
    found, points, row = np.full((len(at), degree), -1), vectors[candidates], np.arange(len(at))
    for i in range(degree):
        first = alive.argmax(1)
        some = alive[row, first]
        if not some.any():
            break
        found[some, i] = candidates[row, first][some]
        between = np.einsum("ncd,nd->nc", points, points[row, first])
        alive &= alpha ** 2 * (1 - between) > 1 - near  # squared distances of unit vectors are 2 - 2 cosines
        alive[row, first] = False
    return found


def build_graph(vectors: np.ndarray, degree: int = 24, pool: int = 48, alpha: float = 1.2, seed: int = 1) -> np.ndarray:
    """Each vector's neighbours (-1: none), in an array twice as wide as ``degree``.

    Candidates are the nearest vectors and some random ones for long jumps.
    """
    size, rng = len(vectors), np.random.default_rng(seed)
    vectors = vectors.astype(np.float32)
    edges = np.full((size, 2 * degree), -1)
    for i in range(0, size, WALKERS):
        at = np.arange(i, min(i + WALKERS, size))
        near = vectors[at] @ vectors.T
        best = np.argpartition(-near, min(pool, size - 1), axis=1)[:, :pool + 1]
        jumps = rng.integers(size, size=(len(at), pool // 3))
        edges[at, :degree] = robust_prune(vectors, at, np.concatenate([best, jumps], axis=1), degree, alpha)
    # The way back, as far as there is room.
    a, b = np.repeat(np.arange(size), degree), edges[:, :degree].ravel()
    a, b = a[b >= 0], b[b >= 0]
    order = np.lexsort((rng.random(len(b)), b))
    a, b = a[order], b[order]
    place = np.arange(len(b)) - np.searchsorted(b, b)
    edges[b[place < degree], degree + place[place < degree]] = a[place < degree]
    return edges


def entry_points(vectors: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The medoid, and one vector of every part of the graph that cannot be reached from it."""
    start, seen, points = int((vectors @ vectors.mean(0)).argmax()), np.zeros(len(vectors), bool), []
    while True:
        points.append(start)
        front = np.array([start])
        seen[start] = True
        while len(front):
            front = np.unique(edges[front])
            front = front[(front >= 0) & ~seen[front]]
            seen[front] = True
        if seen.all():
            return np.array(points)
        start = int(seen.argmin())


def search_range(vectors: np.ndarray, edges: np.ndarray, entries: np.ndarray, queries: np.ndarray, own: np.ndarray,
                 least: float, beam: int = 24) -> np.ndarray:
    """Which vectors each query reaches with a cosine of at least ``least``: a boolean matrix.

    ``own`` is a query's position in the graph, from where it searches too, or -1.
    """
    n, size, row = len(queries), len(vectors), np.arange(len(queries))
    seen = np.zeros((n, size + 1), bool)
    seen[:, size] = True  # stands for missing neighbours
    entries = entries[(queries @ vectors[entries].T).argsort(1)[:, ::-1][:, :beam // 2]]
    start = np.concatenate([entries, np.where(own < 0, entries[:, 0], own)[:, None]], axis=1)
    ids = np.full((n, beam), size)
    near, done = np.full((n, beam), -2.0, np.float32), np.zeros((n, beam), bool)
    inside = np.zeros((n, size), bool)
    new = np.sort(start, axis=1)
    new[:, 1:][new[:, 1:] == new[:, :-1]] = size
    active = row
    while len(active):  # greedy: always from the nearest vector not left yet
        new = np.where(seen[active[:, None], new], size, new)
        seen[active[:, None], new] = True
        cosine = np.einsum("nrd,nd->nr", vectors[np.minimum(new, size - 1)], queries[active])
        cosine[new == size] = -2.0
        hit, which = np.nonzero(cosine >= least)
        inside[active[hit], new[hit, which]] = True
        ids_, near_ = np.concatenate([ids[active], new], axis=1), np.concatenate([near[active], cosine], axis=1)
        done_ = np.concatenate([done[active], np.zeros(new.shape, bool)], axis=1)
        best = np.argsort(-near_, axis=1, kind="stable")[:, :beam]
        ids[active], near[active], done[active] = (np.take_along_axis(x, best, 1) for x in (ids_, near_, done_))
        waiting = ~done[active] & (ids[active] < size)
        going = waiting.any(1)
        active, nearest = active[going], waiting[going].argmax(1)
        done[active, nearest] = True
        new = _neighbours(edges, ids[active, nearest], size)
    left = inside.copy()
    while True:  # the range grows from every vector found in it
        query, at = np.nonzero(left)
        if not len(query):
            return inside
        query, at = query[:STEP // edges.shape[1]], at[:STEP // edges.shape[1]]
        left[query, at] = False
        pair = (query[:, None] * (size + 1) + _neighbours(edges, at, size)).ravel()
        pair = np.unique(pair[~seen.ravel()[pair]])
        seen.ravel()[pair] = True
        query, at = np.divmod(pair, size + 1)
        near_enough = np.einsum("nd,nd->n", vectors[at], queries[query]) >= least
        inside[query[near_enough], at[near_enough]] = left[query[near_enough], at[near_enough]] = True


def _neighbours(edges: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Their neighbours, each once, with ``size`` for missing ones."""
    found = np.sort(np.where(edges[at] < 0, size, edges[at]), axis=1)
    found[:, 1:][found[:, 1:] == found[:, :-1]] = size
    return found


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], int, pa.RecordBatch]]:
    """Stretches of rows of one cluster's piece and role: ``((list, piece), role, rows)``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        where = np.stack([batch[n].to_numpy() for n in ("list", "piece", "role")])
        start = np.flatnonzero(np.concatenate(([True], (where[:, 1:] != where[:, :-1]).any(0))))
        for a, b in zip(start.tolist(), [*start[1:].tolist(), batch.num_rows]):
            yield (int(where[0, a]), int(where[1, a])), int(where[2, a]), batch.slice(a, b - a)


def _column(parts: list[pa.RecordBatch], name: str) -> np.ndarray:
    return np.concatenate([p[name].to_numpy(zero_copy_only=False) for p in parts])


def _lists(parts: list[pa.RecordBatch], name: str) -> np.ndarray:
    """A column of lists of equal length, as a matrix."""
    return np.concatenate([p[name].flatten().to_numpy(zero_copy_only=False).reshape(p.num_rows, -1) for p in parts])


def _build(degree: int, alpha: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def graph(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            key = _column(parts, "key")
            edges = build_graph(unit(_lists(parts, "vector").astype(np.float64)), degree, alpha=alpha)
            ends = np.concatenate(([0], np.cumsum((edges >= 0).sum(1))))
            return pa.RecordBatch.from_arrays(
                [pa.array(key), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(key[edges[edges >= 0]]))],
                names=["key", "near"])

        place, parts = None, []
        for here, _, part in _runs(batches):
            if here != place and parts:
                yield graph(parts)
                parts = []
            place = here
            parts.append(part)
        if parts:
            yield graph(parts)
    return run


class Piece:
    """A cluster's piece with its part of the united graph, and the links found so far."""

    def __init__(self, which: int, parts: list[pa.RecordBatch], least: float, beam: int):
        self.which, self.least, self.beam = which, least, beam
        self.vectors = unit(_lists(parts, "vector").astype(np.float64))
        self.rough = self.vectors.astype(np.float32)
        self.key, self.id, self.copies = (_column(parts, n) for n in ("key", "id", "copies"))
        self.homes = _lists(parts, "homes")
        self.edges = self._positions(parts)
        self.entries = entry_points(self.rough, self.edges)
        self.label, self.links = np.arange(len(self.key)), np.zeros(len(self.key), np.int64)

    def _positions(self, parts: list[pa.RecordBatch]) -> np.ndarray:
        """The united lists as positions; neighbours outside the piece are left out."""
        near = np.concatenate([p["near"].flatten().to_numpy() for p in parts])
        count = np.concatenate([p["near"].value_lengths().to_numpy() for p in parts])
        order = np.argsort(self.key)
        at = order[np.minimum(np.searchsorted(self.key, near, sorter=order), len(order) - 1)]
        owner = np.repeat(np.arange(len(count)), count)
        here = self.key[at] == near
        at, owner = at[here], owner[here]
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        edges = np.full((len(count), place.max(initial=0) + 1), -1)
        edges[owner, place] = at
        return edges

    def _reach(self, queries: np.ndarray, own: np.ndarray) -> np.ndarray:
        return search_range(self.rough, self.edges, self.entries, queries.astype(np.float32), own, self.least - 1e-4, self.beam)

    def _verify(self, reached: np.ndarray, queries: np.ndarray, homes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Links among the reached pairs, and which of them no earlier cluster counts."""
        query, at = np.nonzero(reached & (queries @ self.vectors.T >= self.least))
        counted = np.ones(len(query), bool)
        for i in range(homes.shape[1]):
            home = homes[query, i]
            counted &= (home >= self.which) | (home[:, None] != self.homes[at]).all(1)
        return query, at, counted

    def link_members(self) -> None:
        size = len(self.key)
        reached = np.zeros((size, size), bool)
        for i in range(0, size, WALKERS):
            at = np.arange(i, min(i + WALKERS, size))
            reached[at] = self._reach(self.vectors[at], at)
        np.fill_diagonal(reached, False)
        some = np.flatnonzero(reached.any(0) | reached.any(1))
        for i in range(0, len(some), WALKERS):
            rows = some[i:i + WALKERS]
            query, at, counted = self._verify(reached[rows] | reached[:, rows].T, self.vectors[rows], self.homes[rows])
            merge_labels(self.label, rows[query], at)
            self.links[rows] += np.bincount(query[counted], self.copies[at[counted]], len(rows)).astype(np.int64)

    def link_others(self, part: pa.RecordBatch) -> pa.RecordBatch:
        """Link members of the cluster's later pieces to this one."""
        vectors, copies = unit(_lists([part], "vector").astype(np.float64)), part["copies"].to_numpy()
        reached = np.concatenate([self._reach(vectors[i:i + WALKERS], np.full(len(vectors[i:i + WALKERS]), -1))
                                  for i in range(0, len(vectors), WALKERS)])
        query, at, counted = self._verify(reached, vectors, _lists([part], "homes"))
        linked, first = np.unique(query, return_index=True)
        merge_labels(self.label, at, at[first[np.searchsorted(linked, query)]])
        self.links += np.bincount(at[counted], copies[query[counted]], len(self.links)).astype(np.int64)
        links = np.bincount(query[counted], self.copies[at[counted]], len(vectors)).astype(np.int64)
        return _found(part["key"].to_numpy()[linked], links[linked], part["id"].to_numpy()[linked], self.id[at[first]])

    def found(self) -> pa.RecordBatch:
        some = (self.links > 0) | (self.label != np.arange(len(self.label)))
        return _found(self.key[some], self.links[some], self.id[some], self.id[self.label[some]])


def _found(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["key", "links", "a", "b"])


def _search(least: float, beam: int):
    """Rows arrive by cluster and piece, its members before the queries of later pieces."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, parts, piece = None, [], None

        def ready() -> Piece:
            made = Piece(place[0], parts, least, beam)
            made.link_members()
            return made

        for here, role, part in _runs(batches):
            if here != place:
                if parts:
                    yield (piece or ready()).found()
                place, parts, piece = here, [], None
            if role == 0:
                parts.append(part)
            elif parts:
                piece = piece or ready()
                yield piece.link_others(part)
        if parts:
            yield (piece or ready()).found()
    return run


def link_vectors(nodes: DataFrame, least: float, overlap: int, beam: int, degree: int, alpha: float,
                 sample_rows: int) -> DataFrame:
    """Links of the distinct vectors ``nodes(key, id, copies, vector)``: ``(key, links, a, b)``.

    ``links`` adds up, per key, to the number of vectors linked to it, copies
    included; the pairs of ids ``(a, b)`` connect every group.
    """
    sample = nodes.orderBy(F.xxhash64("key")).limit(sample_rows).select("vector").toArrow()["vector"].combine_chunks()
    sample = unit(sample.flatten().to_numpy().reshape(len(sample), -1).astype(np.float64))
    wanted = -(-nodes.count() * overlap * 2 // PIECE)
    centres = train_centres(sample, max(1, min(wanted, len(sample) // 8)))
    overlap = min(overlap, len(centres))

    @F.arrow_udf("array<int>")
    def homes(v: pa.Array) -> pa.Array:
        near = unit(v.flatten().to_numpy().reshape(len(v), -1).astype(np.float64)) @ centres.T - (centres ** 2).sum(1) / 2
        return pa.array(np.sort(np.argsort(-near, axis=1, kind="stable")[:, :overlap], axis=1).astype(np.int32).tolist(),
                        pa.list_(pa.int32()))

    placed = cut_lineage(nodes.withColumn("homes", homes("vector")), "clusters")
    size = np.zeros(len(centres), np.int64)
    for r in placed.select(F.explode("homes").alias("list")).groupBy("list").count().collect():  # one row per centre
        size[r["list"]] = r["count"]
    pieces = F.element_at(F.lit([int(-(-n // PIECE)) or 1 for n in size]), F.col("list") + 1)
    members = (placed.withColumn("list", F.explode("homes"))
               .withColumn("piece", F.pmod(F.xxhash64("key"), pieces).cast("int")).withColumn("role", F.lit(0)))
    by_piece = ["list", "piece", "role"]
    edges = (members.select(*by_piece, "key", "vector").repartition("list", "piece").sortWithinPartitions(*by_piece)
             .mapInArrow(_build(degree, alpha), "key long, near array<long>")
             .groupBy("key").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")))
    columns = [*by_piece, "key", "id", "copies", "homes", "vector", "near"]
    inside = members.join(edges, "key").select(columns)
    visiting = (members.where("piece > 0").withColumn("role", F.lit(1))
                .withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("piece") - 1)))
                .withColumn("near", F.array().cast("array<long>")).select(columns))
    return (inside.union(visiting).repartition("list", "piece").sortWithinPartitions(*by_piece)
            .mapInArrow(_search(least, beam), "key long, links long, a long, b long"))


def measured_recall(nodes: DataFrame, links: DataFrame, least: float, sample_rows: int) -> float:
    """The share of links found, of those that some vectors have by comparison with all others."""
    some = nodes.orderBy(F.xxhash64("key", F.lit(1))).limit(sample_rows).select("key", "vector", "copies").toArrow()
    if not some.num_rows:
        return 1.0
    vector = some["vector"].combine_chunks()
    sample = unit(vector.flatten().to_numpy().reshape(len(vector), -1).astype(np.float64))
    keys, copies = some["key"].to_numpy(), some["copies"].to_numpy()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(keys), np.int64)
        for batch in batches:
            if batch.num_rows:
                near = unit(_lists([batch], "vector").astype(np.float64)) @ sample.T >= least
                total += batch["copies"].to_numpy() @ near
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(total)], names=["key", "n"])

    true = nodes.select("vector", "copies").mapInArrow(compare, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    true = {r.key: r.n for r in true.collect()}
    found = links.where(F.col("key").isin(keys.tolist())).groupBy("key").agg(F.sum("links").alias("n"))
    expected = sum(true[k] - c for k, c in zip(keys.tolist(), copies.tolist()))
    return sum(r.n for r in found.collect()) / expected if expected else 1.0


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding",
                           overlap: int = 3, beam: int = 24, degree: int = 24, alpha: float = 1.2,
                           sample_rows: int = 20_000, audit_rows: int = 500, recall: float = 0.99) -> DataFrame:
    """Link vectors whose cosine is ``least`` or more: ``(<id_col>, n_links, component_id, kept)``.

    One row per row of ``vectors``.  ``n_links`` counts the other vectors linked
    to it directly, ``component_id`` is the smallest id reachable over links,
    its own included, and ``kept`` says that it is its own.

    Every vector belongs to its ``overlap`` nearest clusters, whose centres are
    trained on ``sample_rows`` vectors.  ``audit_rows`` vectors are compared
    with all others; while less than ``recall`` of their links are found, the
    search is repeated with twice the overlap and a wider beam.

    Null ids, unusable vectors (see ``usable``) and vectors whose length is not
    the most frequent one link with nothing.  Repeated rows count once.  Where
    an id has several vectors, each has its own links.
    """
    given = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    part = given.where(F.col("id").isNotNull() & usable("vector"))
    width = part.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    nothing = [F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept")]
    if width is None:
        return given.select(F.col("id").alias(id_col), *nothing)
    takes_part = F.col("id").isNotNull() & usable("vector") & (F.size("vector") == width.n)
    nodes = cut_lineage(part.where(F.size("vector") == width.n).distinct()
                        .groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                        .withColumn("key", F.monotonically_increasing_id()), "distinct-vectors")
    while True:
        links = cut_lineage(link_vectors(nodes, least, overlap, beam, degree, alpha, sample_rows), "vector-links")
        if overlap >= 32 or measured_recall(nodes, links, least, audit_rows) >= recall:
            break
        overlap, beam = 2 * overlap, 2 * beam
    groups = connected_components(links.select("a", "b")).select(F.col("node").alias("id"), "component")
    per_key = links.groupBy("key").agg(F.sum("links").alias("links"))
    # Only vectors that have copies or links differ from the rest.
    marked = (nodes.join(per_key, "key", "left").join(groups, "id", "left")
              .where("copies > 1 or links is not null or component is not null")
              .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                      F.coalesce("component", "id").alias("component")))
    rest = given.where(~F.coalesce(takes_part, F.lit(False))).select(F.col("id").alias(id_col), *nothing)
    return (given.where(takes_part).join(marked, "vector", "left")
            .select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")).union(rest))

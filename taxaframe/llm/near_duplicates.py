"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A text's 64-bit fingerprint has a bit set where more than half of its shingles'
hashes have it set, so texts that share most shingles differ in few bits.

Two fingerprints that differ in at most r bits agree in at least one choice of
``blocks - r`` out of ``blocks`` equal bit ranges.  Every such choice and value
is a shard with a BK-tree of its own: a node's children are keyed by their
Hamming distance to it, and a search follows only the edges within the radius.
Queries travel to the trees that can hold an answer, as a broadcast of all
trees would grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxaframe.llm.components import connected_components
from taxaframe.llm.text import per_text
from taxaframe.session import cut_lineage

#: Pairs of query and tree node that one step of a search handles at once.
STEP = 1 << 20


def fingerprint_of(text: bytes | None, shingle: int) -> int:
    """SimHash of the lower-cased words' shingles, as a signed 64-bit number."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(0, len(words) - shingle)
    parts = [joined[a:b] for a, b in zip(starts[:last + 1].tolist(),
                                         ends[min(shingle, len(words)) - 1:].tolist())]
    hashes = np.fromiter((xxhash.xxh64_intdigest(p, 42) for p in parts), np.uint64, len(parts))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), STEP):
        ones += np.unpackbits(hashes[i:i + STEP].view(np.uint8).reshape(-1, 8),
                              axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(parts), bitorder="little").view("<i8")[0])


def simhash(text: str | Column, shingle: int = 3) -> Column:
    """The fingerprint of each text as a long; zero for null and for no words."""
    return per_text(lambda texts: pa.array([fingerprint_of(t, shingle) for t in texts], pa.int64()),
                    "long")(text)


class Forest:
    """BK-trees over fingerprints, one tree per shard, stored as flat arrays."""

    def __init__(self, shard: np.ndarray, value: np.ndarray):
        """Insert the values in order; ``shard`` (sorted numbers) names each one's tree."""
        self.value = value
        self.root = np.searchsorted(shard, shard)  # the first value of each shard
        rest = np.flatnonzero(self.root != np.arange(len(value)))
        at, edges, children = self.root[rest], [], []
        while len(rest):
            key = at * 65 + np.bitwise_count(value[rest] ^ value[at])
            edge, first, which = np.unique(key, return_index=True, return_inverse=True)
            edges.append(edge)
            children.append(rest[first])
            below = np.ones(len(rest), bool)
            below[first] = False
            at, rest = rest[first][which[below]], rest[below]
        edges = np.concatenate([*edges, np.empty(0, np.int64)]).astype(np.int64)
        order = np.argsort(edges)
        self.edge = edges[order]
        self.child = np.concatenate([*children, np.empty(0, np.int64)]).astype(np.int64)[order]

    def neighbours(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions, in the same tree, whose values differ in ``radius`` bits at most."""
        stack = [(np.arange(len(self.value)), self.root)]
        while stack:
            query, node = stack.pop()
            if len(query) > STEP:
                half = len(query) // 2
                stack += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            distance = np.bitwise_count(self.value[query] ^ self.value[node]).astype(np.int64)
            near = (distance <= radius) & (query > node)
            if near.any():
                yield query[near], node[near]
            low = np.searchsorted(self.edge, node * 65 + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.edge, node * 65 + np.minimum(distance + radius, 64), "right")
            count = high - low
            if count.any():
                step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                stack.append((np.repeat(query, count), self.child[np.repeat(low, count) + step]))


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked positions the same, smallest label, where a label is a position."""
    while True:
        x, y = label[a], label[b]
        differ = x != y
        if not differ.any():
            return
        a, b, x, y = a[differ], b[differ], x[differ], y[differ]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while True:
            up = label[label]
            if (up == label).all():
                break
            label[:] = up


def links_within_shards(radius: int):
    """Link each fingerprint to the first of its group within its shard.

    Rows arrive sorted by shard.  Whole shards are gathered until there are
    enough for one forest, so memory does not depend on the partition's size.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []

        def link(table: np.ndarray) -> pa.RecordBatch:
            order = np.lexsort((table[3], table[1], table[0]))
            which, part, value, node = table[:, order]
            new = np.concatenate(([True], (which[1:] != which[:-1]) | (part[1:] != part[:-1])))
            label = np.arange(len(node))
            for a, b in Forest(np.cumsum(new), value.view(np.uint64)).neighbours(radius):
                merge_labels(label, a, b)
            moved = label != np.arange(len(node))
            return pa.RecordBatch.from_arrays(
                [pa.array(node[moved]), pa.array(node[label[moved]])], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            kept.append(np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns]))
            if sum(k.shape[1] for k in kept) < STEP // 8:
                continue
            table = np.concatenate(kept, axis=1)
            last = np.flatnonzero((table[0] != table[0, -1]) | (table[1] != table[1, -1]))
            cut = last[-1] + 1 if len(last) else 0
            kept = [table[:, cut:]]
            if cut:
                yield link(table[:, :cut])
        if kept:
            yield link(np.concatenate(kept, axis=1))
    return run


def near_duplicate_links(fingerprints: DataFrame, max_bits: int = 3, blocks: int = 4) -> DataFrame:
    """Links ``(a, b)`` that connect all ``fingerprints(fingerprint, node)`` within ``max_bits``.

    Enough links are returned to connect every group, not all of its pairs.
    With n distinct fingerprints a shard holds about n / 2^(64 - 64 max_bits /
    blocks); raise ``blocks`` to 5 or 6 for billions of documents.
    """
    if not 0 <= max_bits < blocks <= 64:
        raise ValueError("blocks must exceed max_bits")
    bounds = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << (bounds[i + 1] - bounds[i])) - 1) << bounds[i] for i in chosen)
             for chosen in combinations(range(blocks), blocks - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shards = fingerprints.select(
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in signed]))
        .alias("which", "part"), "fingerprint", "node")
    return (shards.repartition("which", "part").sortWithinPartitions("which", "part")
            .mapInArrow(links_within_shards(max_bits), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = 3, max_bits: int = 3, blocks: int = 4) -> DataFrame:
    """Each document's fingerprint and group: ``(<id_col>, fingerprint, component_id)``.

    Documents are linked when their fingerprints differ in ``max_bits`` bits at
    most; ``component_id`` is the smallest id reachable over links, the
    document's own included.  Null and empty texts have fingerprint zero and
    are linked like any other.  Repeated rows stay repeated.  A row with a null
    id belongs to the group of its fingerprint but never names it.
    """
    marked = cut_lineage(docs.select(F.col(id_col).cast("long").alias("id"),
                                     simhash(text_col, shingle).alias("fingerprint")), "fingerprints")
    # Equal fingerprints are one node, named after their smallest document.
    nodes = marked.groupBy("fingerprint").agg(F.min("id").alias("node"))
    groups = connected_components(near_duplicate_links(nodes.where("node is not null"), max_bits, blocks))
    named = (nodes.join(groups, "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return (marked.join(named, "fingerprint")
            .select(F.col("id").alias(id_col), "fingerprint", "component_id"))


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group.

    Rows that repeat a kept id are reduced to one.  Rows with a null id cannot
    be told apart and all stay.
    """
    groups = near_duplicate_groups(docs.where(F.col(id_col).isNotNull()), id_col, text_col,
                                   shingle, max_bits)
    firsts = groups.where(F.col(id_col) == F.col("component_id")).select(id_col).distinct()
    return (docs.join(firsts, id_col, "left_semi").dropDuplicates([id_col])
            .unionByName(docs.where(F.col(id_col).isNull())).select(docs.columns))

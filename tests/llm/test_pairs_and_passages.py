"""Near duplicates, repeated passages and vector search against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from taxaframe.llm.components import connected_components
from taxaframe.llm.near_duplicates import (Forest, fingerprint_of, keep_one_per_group, near_duplicate_groups,
                                           near_duplicate_links)
from taxaframe.llm.repeated_passages import remove_repeated_passages, words_digest
from taxaframe.llm.vector_search import nearest_neighbours

DOCS = "doc_id long, text string, id string, rest int"


def groups_of(nodes, edges):
    """Smallest reachable node of each node, by repeated relaxation."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def simhash_by_hand(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return bits - (1 << 64) if bits >> 63 else bits


def test_fingerprints_by_hand():
    rng = random.Random(1)
    texts = [None, "", " \n", "One", "one TWO", "É é A", *(" ".join(rng.choices("a B c dd É".split(), k=n)) for n in range(3, 40))]
    assert [fingerprint_of(t.encode() if t else None, 3) for t in texts] == [simhash_by_hand(t) for t in texts]


def test_tree_finds_every_pair():
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 1 << 63, 5, np.uint64)
    values = np.unique(np.array([c ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)))
                                 for c in centres for _ in range(80)], np.uint64))
    shard = np.sort(rng.integers(0, 3, len(values)))
    found = {(int(a), int(b)) for x, y in Forest(shard, values).neighbours(3) for a, b in zip(x, y)}
    assert found == {(i, j) for i in range(len(values)) for j in range(i)
                     if shard[i] == shard[j] and (int(values[i]) ^ int(values[j])).bit_count() <= 3}


def test_links_connect_all_within_the_radius(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(63) for _ in range(50)}
    values |= {v ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for v in list(values) for _ in range(6)}
    nodes = list(enumerate(sorted(values)))
    links = near_duplicate_links(spark.createDataFrame([(v, n) for n, v in nodes], "fingerprint long, node long"))
    want = groups_of(range(len(nodes)), [(a, b) for a, x in nodes for b, y in nodes if b < a and (x ^ y).bit_count() <= 3])
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {n: c for n, c in want.items() if n != c}


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 101), (None, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 101: 100}


def test_near_duplicate_groups_and_choice(spark):
    rows = [(5, "a b c d e f", "x", 1), (3, "A b  c d e f", "y", 2), (9, None, None, 3), (8, "", "", 4),
            (7, "quite another text here", "z", 5), (7, "quite another text here", "z", 5), (None, "a b c d e f", "n", 6)]
    docs = spark.createDataFrame(rows, DOCS)
    got = sorted((r.doc_id, r.component_id) for r in near_duplicate_groups(docs).where("doc_id is not null").collect())
    assert got == [(3, 3), (5, 3), (7, 7), (7, 7), (8, 8), (9, 8)]
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.rest) for r in kept.collect()) == [(0, 6), (3, 2), (7, 5), (8, 4)]
    assert keep_one_per_group(docs.limit(0)).count() == 0


def removed_by_hand(docs, size):
    first = {}
    for doc, text in docs:
        words = (text or "").split()
        for i in range(len(words) - size + 1):
            window = tuple(words[i:i + size])
            first[window] = min(doc, first.get(window, doc))
    out = {}
    for doc, text in docs:
        words = (text or "").split()
        gone = {j for i in range(len(words) - size + 1) if first[tuple(words[i:i + size])] < doc for j in range(i, i + size)}
        out[doc] = (len(words), len(gone), hashlib.sha256(" ".join(w for j, w in enumerate(words) if j not in gone).encode()).hexdigest())
    return out


@pytest.mark.parametrize("group_rows", [1, 4000])
def test_repeated_passages_against_every_window(spark, group_rows):
    rng = random.Random(4)
    shared = [rng.choices("abcdefgh", k=rng.randint(5, 40)) for _ in range(6)]
    docs = [(0, None), (1, ""), (2, "a " * 60), (3, "a " * 45 + "b " * 30), (4, " x\n" + "a b " * 30)]
    for doc in range(5, 60):
        parts = [rng.choice([rng.choice(shared), rng.choices("ijklmnop", k=rng.randint(1, 15))]) for _ in range(rng.randint(1, 6))]
        docs.append((doc, "  ".join(w for p in parts for w in p)))
    rng.shuffle(docs)
    cut = remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string"), min_words=10, group_rows=group_rows)
    got = {r.doc_id: (r.n_words, r.n_removed, r.digest) for r in cut.withColumn("digest", words_digest("text")).collect()}
    assert got == removed_by_hand(docs, 10)


def test_repeated_passages_keep_other_columns_and_white_space(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, passage, "a", 1), (2, f"one\n two  {passage} three\nfour", "b", 2),
                                  (2, passage, "c", 3), (None, passage, "d", 4)], DOCS)
    got = {r.rest: (r.text, r.id) for r in remove_repeated_passages(docs, min_words=10).collect()}
    assert got == {1: (passage, "a"), 2: ("one\n two  three\nfour", "b"), 3: ("", "c"), 4: (passage, "d")}


def test_vector_search_recall_and_order(spark):
    rng = np.random.default_rng(5)
    data = rng.standard_normal((3000, 32)).astype(np.float32)
    data[1::3] = data[1]  # a third of all rows are one vector
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(5001, None), (5002, [0.0] * 32), (5003, [float("nan")] * 32), (5004, [None] * 32), (5005, [1.0]), (None, [1.0] * 32)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, F.col("vec_id") % 100 == 0).toPandas()
    exact, hits = data.astype(float), 0
    for query, part in found.groupby("query_id"):
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(3000), distance)) if i != query][:10]
        part = part.sort_values("rank")
        assert list(part["rank"]) == list(range(1, 11))
        assert np.allclose(part.score, distance[part.vec_id])
        assert sorted(zip(part.score, part.vec_id)) == list(zip(part.score, part.vec_id))
        hits += len(set(order) & set(part.vec_id))
        if exact[query] is not None and (data[query] == data[1]).all():
            assert list(part.vec_id) == order
    assert found.query_id.nunique() == 30 and hits >= 0.9 * 300


def test_vector_search_of_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [3.0, 0.0])], "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, F.col("vec_id") == 0).collect()
    assert [(r.vec_id, r.score) for r in sorted(got, key=lambda r: r.rank)] == [(1, 1.0), (2, 2.0)]
    assert nearest_neighbours(table.limit(0), F.col("vec_id") == 0).count() == 0

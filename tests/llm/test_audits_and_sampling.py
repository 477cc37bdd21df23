"""Filter interactions, sampling towards a target and near-duplicate vectors, against plain brute force."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np

from taxaframe.llm.filter_audit import FILTERS, filter_effects, tally_failures
from taxaframe.llm.target_sampling import resample_to_target
from taxaframe.llm.vector_duplicates import measured_recall, near_duplicate_vectors

DOCS = "doc_id long, text string, source string, failed string, n long, copies int"


def texts(rng: random.Random, n: int) -> list[tuple]:
    """Made-up documents: some short, repetitive, shouting, full of symbols, copied, very long or null."""
    words = [f"w{i}" for i in range(400)] + ["É", "näh", "CAPS", "a#b", "\x0bx", "Über-Fall", "1,5"]
    kept = [None, "", "  \n", "w1 " * 300, " ".join(words) * 40, "LOUD " * 250]
    for _ in range(n):
        kept.append(rng.choice(kept) if rng.random() < 0.3 else
                    rng.choice([" ", "\n", "\x0c "]).join(rng.choices(words[:rng.choice([5, 400, 407])], k=rng.randint(1, 350))))
    return [(i * 3, t, rng.choice(["a", "b", None]), "x", 1, 2) for i, t in enumerate(kept)]


def failed_by_hand(doc: tuple, docs: list[tuple]) -> set[str]:
    text = doc[1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    rules = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
             "E": any((d[1] or "") == text and d[0] < doc[0] for d in docs)}
    return {f for f, hit in rules.items() if hit}


def test_filter_effects_replay_every_order(spark):
    docs = texts(random.Random(1), 80)
    docs.append(docs[10])  # a repeated row is no copy of itself
    labels = [(d[0], i % 3 == 0, i % 5 == 0) for i, d in enumerate(docs[:60])]
    table = spark.createDataFrame([(i, int(q), int(t)) for i, q, t in labels] + [(None, 1, 1), (3, None, 0)],
                                  "doc_id long, quality int, toxic int")
    found = filter_effects(tally_failures(spark.createDataFrame(docs, DOCS), table)).collect()
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found}
    good = {i for i, q, _ in labels if q}
    toxic = {i for i, _, t in labels if t}
    failed = [(d, failed_by_hand(d, docs)) for d in docs]
    want, total = {}, Counter()
    for part in ("a", "b", ""):
        here = [(d[0], f) for d, f in failed if (d[2] or "") == part]
        for order in permutations(FILTERS):
            left = here
            for step, f in enumerate(order, 1):
                out = [(i, bad) for i, bad in left if f in bad]
                left = [(i, bad) for i, bad in left if f not in bad]
                total[part, f] += len(out)
                want[part, "".join(order), step] = (
                    len(left), len(out), sum(f in bad for _, bad in here) - len(out), sum(bad == {f} for _, bad in here),
                    sum(i in good for i, _ in out), sum(i in toxic for i, _ in out))
    assert len(found) == len(want) == 3 * 600
    assert got == {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_filter_effects_without_documents_or_ids(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_effects(tally_failures(spark.createDataFrame([], DOCS), labels)).count() == 0
    nameless = spark.createDataFrame([(None, "same", "a", "", 0, 0)] * 3, DOCS)
    assert [(r.failed, r.n) for r in tally_failures(nameless, labels).collect()] == [(1, 3)]


def drawn_by_hand(docs: list[tuple], target: list[str | None], longest: int) -> dict:
    def grams(text):
        words = [w.encode() for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                                                re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]
        return [zlib.crc32(b" ".join(words[i:i + n])) % 10_000 for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)

    corpus, wanted = Counter(), Counter()
    for d in docs:
        corpus.update(grams(d[1])[0])
    for t in target:
        wanted.update(grams(t)[0])
    s, t, out = corpus.total(), wanted.total(), {}
    for d in docs:
        found, n_words = grams(d[1])
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000)))) for b in found]
        weight = math.floor(sum(gains) / len(gains)) if gains else 0
        h = int(hashlib.sha256(f"2024:{d[0]}".encode()).hexdigest()[:8], 16)
        out[d[0]] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n_words]
    eligible = sorted((i for i in out if out[i][4] >= 20), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(eligible[:len(eligible) // 10], 1):
        out[i][3] = rank
    return {i: tuple(v[:4]) for i, v in out.items()}


def test_sampling_towards_a_target(spark):
    docs = texts(random.Random(2), 300)
    target = ["w1 w2 w3 näh", None, "", "W7 w7-w8 É"]
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    for longest in (1, 3):
        found = resample_to_target(spark.createDataFrame(docs, DOCS), benchmark, longest=longest)
        assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == drawn_by_hand(docs, target, longest)


def test_sampling_of_few_or_nameless_documents(spark):
    benchmark = spark.createDataFrame([("a b",)], "text string")
    assert resample_to_target(spark.createDataFrame([], DOCS), benchmark).count() == 0
    long = " ".join(map(str, range(30)))
    rows = [(None, long, "a", "", 0, 0)] * 5 + [(i, long, "a", "", 0, 0) for i in range(9)] + [(8, long, "a", "", 0, 0)]
    found = resample_to_target(spark.createDataFrame(rows, DOCS), benchmark).collect()
    assert len(found) == 15 and [r["rank"] for r in found if r["rank"]] == [1]
    assert all(r.score is None for r in found if r.doc_id is None)


def links_by_hand(ids: list[int], data: np.ndarray) -> dict[int, tuple[int, int]]:
    turned = data / np.linalg.norm(data, axis=1, keepdims=True)
    near = turned @ turned.T >= 0.95
    label = np.array(ids)
    while True:
        new = np.where(near, label, label.max()).min(1)
        if (new == label).all():
            return {i: (int(n), int(c)) for i, n, c in zip(ids, near.sum(1) - 1, label)}
        label = new


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(3)
    data = rng.standard_normal((1500, 32))
    noise = rng.standard_normal((1500, 32))
    for start, end, spread in ((0, 300, 0.05), (300, 400, 0.2), (400, 410, 0.3)):  # dense and loose groups
        data[start:end] = data[start] + spread * noise[start:end]
    for i in range(410, 700, 2):  # pairs close to the limit, on both sides
        data[i + 1] = data[i] + rng.uniform(0.25, 0.4) * noise[i]
    data[700:800] = data[700]
    data[800:810] = data[700] * np.arange(2, 12)[:, None]
    ids = rng.permutation(5000)[:1500].tolist()
    rows = [(i, v.tolist(), 1) for i, v in zip(ids, data)]
    odd = [(9001, None, 1), (9002, [0.0] * 32, 1), (9003, [float("nan")] * 32, 1), (9004, [None] * 32, 1), (9005, [1.0], 1),
           (9006, [], 1), (9007, [float("inf")] * 32, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n_links int")
    want = links_by_hand(ids, data) | {r[0]: (0, r[0]) for r in odd}
    found = near_duplicate_vectors(table).collect()
    assert len(found) == len(rows) + len(odd) and all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == want


def test_near_duplicate_vectors_over_many_pieces(spark, monkeypatch):
    """Small clusters, split into pieces, still count every link once."""
    from taxaframe.llm import vector_duplicates

    monkeypatch.setattr(vector_duplicates, "PIECE", 64)
    rng = np.random.default_rng(4)
    data = rng.standard_normal((900, 16))
    data[:400] = data[0] + 0.05 * rng.standard_normal((400, 16))  # does not fit into one piece
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table).collect()}
    want = links_by_hand(list(range(900)), data)
    assert all(found[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _ in found.values()) >= 0.99 * sum(n for n, _ in want.values())
    assert sum(found[i][1] == want[i][1] for i in want) >= 0.99 * 900


def test_few_vectors_and_the_recall_measure(spark):
    kind = "vec_id long, embedding array<float>"
    assert near_duplicate_vectors(spark.createDataFrame([], kind)).count() == 0
    one = near_duplicate_vectors(spark.createDataFrame([(5, [1.0, 2.0]), (5, [1.0, 2.0])], kind)).collect()
    assert [tuple(r) for r in one] == [(5, 0, 5, True)] * 2
    nodes = spark.createDataFrame([(1, 1, 1, [1.0, 0.0]), (2, 2, 3, [1.0, 0.1]), (3, 3, 1, [0.0, 1.0])],
                                  "key long, id long, copies long, vector array<double>")
    links = spark.createDataFrame([(1, 3, 1, 2)], "key long, links long, a long, b long")
    assert measured_recall(nodes, links, 0.95, 10) == 3 / 4

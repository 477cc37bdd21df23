"""Removing passages that already stand in an earlier document.

A passage is a window of ``min_words`` consecutive words.  Looking at every
suffix of every text would shuffle the corpus many times over, so suffixes are
compared around anchors: in each window, the run of PREFIX words with the
smallest hash.  Equal windows have equal anchors at equal places.

1. Anchors that occur in one document only are dropped.
2. The rest are grouped by their prefix, each with the words around it.  A
   group's suffixes are sorted; the longest common prefixes of neighbours then
   delimit the inner nodes of its suffix tree, and a second tree holds the
   words before the anchor, read backwards.  A window is a pair of nodes whose
   depths add up to ``min_words``.
3. A prefix with more than ``group_rows`` occurrences is lengthened to the whole
   window.  Such a group is a single node, of which Spark's aggregation keeps
   the smallest document, so no task gathers a passage that everybody shares.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxaframe.functions.expressions import col_
from taxaframe.llm.text import WORD
from taxaframe.session import cut_lineage

#: Words of an anchor.
PREFIX = 8
#: Rows that a task gathers before it builds the trees of the complete groups among them.
ROWS = 20_000

_WORD = re.compile(WORD.encode())
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def anchors_of(text: bytes | None, min_words: int) -> tuple[np.ndarray, ...]:
    """Each anchor's hash and place, and the first and last window that it stands for."""
    words = (text or b"").split()
    if len(words) < min_words:
        return (np.empty(0, np.int64),) * 4
    prefix = min(PREFIX, min_words)
    single = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    hashes = np.zeros(len(words) - prefix + 1, np.uint64)
    for i in range(prefix):
        hashes = hashes * _FACTOR + single[i:i + len(hashes)]
    hashes ^= hashes >> np.uint64(29)
    hashes *= _FACTOR
    # The first place of the smallest hash among 1, 2, 4, ... neighbours, then among `width`.
    width, size, place = min_words - prefix + 1, 1, np.arange(len(hashes))

    def smaller(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(hashes[a] <= hashes[b], a, b)

    while size * 2 <= width:
        place, size = smaller(place[:-size], place[size:]), size * 2
    windows = len(words) - min_words + 1
    place = smaller(place[:windows], place[width - size:width - size + windows])
    first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    last = np.concatenate((first[1:], [windows])) - 1
    return hashes[place[first]].view(np.int64), place[first], first, last


def _anchors(min_words: int):
    """One row per document and prefix, with all of its places."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows, prefixes, places, counts = [], [], [], []
            for text in batch["text"].to_pylist():
                prefix, *place = anchors_of(text, min_words)
                order = np.argsort(prefix, kind="stable")
                start = np.flatnonzero(np.concatenate((np.ones(min(1, len(prefix)), bool), np.diff(prefix[order]) != 0)))
                rows.append(len(start))
                prefixes.append(prefix[order][start])
                places.append(np.stack(place)[:, order])
                counts.append(np.diff(np.append(start, len(prefix))))
            spots = pa.StructArray.from_arrays(
                [pa.array(c.astype(np.int32)) for c in np.concatenate(places, axis=1)], names=["anchor", "first", "last"])
            offsets = np.concatenate(([0], np.cumsum(np.concatenate(counts)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch[n].to_numpy(), rows)) for n in ("id", "version")]
                + [pa.array(np.concatenate(prefixes)), pa.ListArray.from_arrays(pa.array(offsets), spots)],
                names=["id", "version", "prefix", "spots"])
    return run


def _surroundings(min_words: int):
    """Cut out the words that the windows of each anchor cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for doc, version, text, prefixes in zip(*(batch[n].to_pylist() for n in
                                                      ("id", "version", "text", "prefixes"))):
                words = text.split()
                out += [(doc, version, p["prefix"], s["anchor"] - s["first"], s["first"],
                         s["last"] - s["first"] + 1, b" ".join(words[s["first"]:s["last"] + min_words]))
                        for p in prefixes for s in p["spots"]]
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 3 + [pa.int32()] * 3 + [pa.binary()])],
                    names=["id", "version", "prefix", "before", "first", "windows", "words"])
    return run


def _whole_windows(min_words: int):
    """The prefix lengthened to all words of a window: one row per document and different window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, version, text, prefixes in zip(*(batch[n].to_pylist() for n in
                                                      ("id", "version", "text", "prefixes"))):
                words, runs = text.split(), {}
                for i in sorted(i for p in prefixes for s in p["spots"] for i in range(s["first"], s["last"] + 1)):
                    window = hashlib.blake2b(b" ".join(words[i:i + min_words]), digest_size=16).digest()
                    spans = runs.setdefault(window, [])
                    if spans and i <= spans[-1]["stop"]:
                        spans[-1]["stop"] = i + min_words
                    else:
                        spans.append({"start": i, "stop": i + min_words})
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc] * len(runs), pa.int64()), pa.array([version] * len(runs), pa.int64()),
                     pa.array(list(runs), pa.binary()),
                     pa.array(list(runs.values()), pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))],
                    names=["id", "version", "window", "spans"])
    return run


def tree_nodes(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows; return the order and how many codes each shares with the one before."""
    text = np.ascontiguousarray(suffixes.astype(">u4"))
    order = np.argsort(text.view(f"S{4 * text.shape[1]}").ravel(), kind="stable")
    placed = text[order]
    differs = placed[1:] != placed[:-1]
    shared = np.where(differs.any(1), differs.argmax(1), text.shape[1])
    return order, np.concatenate(([0], shared))


def repeated_windows(prefix: np.ndarray, doc: np.ndarray, before: np.ndarray, windows: np.ndarray,
                     words: list[bytes], min_words: int) -> np.ndarray:
    """For each row and window of it, whether a row with a smaller ``doc`` has the same words.

    All rows of a prefix must be given.  Returns a boolean matrix, one column per window.
    """
    number: dict[bytes, int] = {}
    group = np.unique(prefix, return_inverse=True)[1] + 1
    after = np.zeros((len(doc), min_words + 1), np.uint32)  # the group, then the anchor and what follows
    back = np.zeros((len(doc), int(before.max()) + 1), np.uint32)  # what precedes it, backwards
    after[:, 0] = back[:, 0] = group
    for i, (text, b) in enumerate(zip(words, before.tolist())):
        codes = [number.setdefault(w, len(number) + 1) for w in text.split()]
        tail = codes[b:b + min_words]
        after[i, 1:len(tail) + 1] = tail
        back[i, 1:b + 1] = codes[:b][::-1]
    trees = [tree_nodes(after), tree_nodes(back)]

    def node(tree: tuple[np.ndarray, np.ndarray], depth: int) -> np.ndarray:
        """The node at this depth, in words, above each row's leaf."""
        order, shared = tree
        out = np.empty(len(order), np.int64)
        out[order] = np.cumsum(shared < depth + 1)
        return out

    found = np.zeros((len(doc), int(windows.max())), bool)
    for ahead in range(int(before.max()) + 1):  # words of the window before its anchor
        has = np.flatnonzero((before >= ahead) & (before - ahead < windows))
        if not len(has):
            continue
        pair = (node(trees[0], min_words - ahead)[has] * (len(doc) + 1) + node(trees[1], ahead)[has])
        order = np.lexsort((doc[has], pair))
        start = np.concatenate(([True], pair[order][1:] != pair[order][:-1]))
        least = doc[has][order][np.flatnonzero(start)][np.cumsum(start) - 1]
        row = has[order]
        found[row, before[row] - ahead] = doc[row] > least
    return found


def _search_trees(min_words: int):
    """Rows arrive sorted by prefix; emit the runs of windows that an earlier document has."""
    def spans(table: pa.Table) -> pa.RecordBatch:
        column = {n: table[n].to_numpy() for n in ("id", "version", "prefix", "before", "first", "windows")}
        found = repeated_windows(column["prefix"], column["id"], column["before"], column["windows"],
                                 table["words"].to_pylist(), min_words)
        edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, start = np.nonzero(edge == 1)
        stop = np.nonzero(edge == -1)[1]
        first = column["first"][row]
        return pa.RecordBatch.from_arrays(
            [pa.array(column["id"][row]), pa.array(column["version"][row]),
             pa.array((first + start).astype(np.int32)),
             pa.array((first + stop + min_words - 1).astype(np.int32))],
            names=["id", "version", "start", "stop"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                kept.append(batch.slice(at, ROWS))
                if sum(b.num_rows for b in kept) < ROWS:
                    continue
                table = pa.Table.from_batches(kept)
                prefix = table["prefix"].to_numpy()
                cut = int(np.searchsorted(prefix, prefix[-1]))
                kept = table.slice(cut).to_batches()
                if cut:
                    yield spans(table.slice(0, cut))
        if sum(b.num_rows for b in kept):
            yield spans(pa.Table.from_batches(kept))
    return run


def repeated_spans(docs: DataFrame, min_words: int = 50, group_rows: int = 4000) -> DataFrame:
    """Runs of words that earlier documents have too: ``(id, version, start, stop)``.

    ``docs`` has ``id`` (not null), ``version`` (tells texts of one id apart)
    and ``text`` (binary).
    """
    anchors = cut_lineage(docs.mapInArrow(
        _anchors(min_words), "id long, version long, prefix long, spots array<struct<anchor: int, first: int, last: int>>"),
        "anchors")
    shared = (anchors.groupBy("prefix")
              .agg(F.sum(F.size("spots")).alias("n"), F.min("id").alias("a"), F.max("id").alias("b"))
              .where("a < b").select("prefix", (F.col("n") > group_rows).alias("common")))
    spots = cut_lineage(anchors.join(shared, "prefix").groupBy("id", "version", "common").agg(
        F.collect_set(F.struct("prefix", "spots")).alias("prefixes")), "shared-anchors")

    def at(common: bool) -> DataFrame:
        return docs.join(spots.where(F.col("common") == common).drop("common"), ["id", "version"])

    trees = (at(False).mapInArrow(_surroundings(min_words), "id long, version long, prefix long, before int, "
                                  "first int, windows int, words binary")
             .repartition("prefix").sortWithinPartitions("prefix")
             .mapInArrow(_search_trees(min_words), "id long, version long, start int, stop int"))
    whole = cut_lineage(at(True).mapInArrow(_whole_windows(min_words),
                                            "id long, version long, window binary, spans array<struct<start: int, stop: int>>"),
                        "common-windows")
    least = whole.groupBy("window").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    common = (whole.join(least, "window").where("id > least")
              .select("id", "version", F.inline("spans")))
    return trees.union(common)


def _cut(text: bytes | None, spans: list[dict] | None) -> tuple[bytes | None, int, int]:
    if not text or not spans:
        return text, len((text or b"").split()), 0
    places = [m.span() for m in _WORD.finditer(text)]
    gone = np.zeros(len(places) + 1, np.int64)
    np.add.at(gone, [s["start"] for s in spans], 1)
    np.add.at(gone, [s["stop"] for s in spans], -1)
    gone = np.cumsum(gone)[:-1] > 0
    edge = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).astype(np.int8)))
    out, at = [], 0
    for a, b in edge.reshape(-1, 2).tolist():  # with the white space up to the next word
        out.append(text[at:places[a][0]])
        at = places[b][0] if b < len(places) else len(text)
    return b"".join([*out, text[at:]]), len(places), int(gone.sum())


def _cut_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = [_cut(t, s) for t, s in zip(texts.to_pylist(), spans.to_pylist())]
    return pa.StructArray.from_arrays(
        [pa.array([o[0] for o in out], pa.binary()), pa.array([o[1] for o in out], pa.int64()),
         pa.array([o[2] for o in out], pa.int64())], names=["text", "n_words", "n_removed"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             min_words: int = 50, group_rows: int = 4000) -> DataFrame:
    """Remove every word covered by a window that also starts in a document with a smaller id.

    Returns ``docs`` with the remaining text, white space between kept words as
    it was, and the columns ``n_words`` and ``n_removed``.  Windows are judged
    on the given texts.  Texts shorter than a window, empty and null texts stay
    as they are; rows that repeat an id keep what they share with each other;
    rows with a null id are neither changed nor compared.
    """
    @F.arrow_udf("struct<text: binary, n_words: long, n_removed: long>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return _cut_batch(texts, spans)

    # The caller's columns go by number meanwhile, so that no name can clash.
    number = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    text = number[text_col]
    named = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in number.items()]).select(
        "*", F.col(number[id_col]).cast("long").alias("id"), F.xxhash64(text).alias("version"))
    given = named.where("id is not null").select("id", "version", F.col(text).cast("binary").alias("text"))
    spans = repeated_spans(given, min_words, group_rows).groupBy("id", "version").agg(
        F.collect_set(F.struct("start", "stop")).alias("spans"))
    result = (named.join(spans, ["id", "version"], "left")
              .withColumn(text, cut.asNondeterministic()(F.col(text).cast("binary"), "spans")))
    return result.select(*[(F.col(f"{n}.text").cast("string") if n == text else F.col(n)).alias(c)
                           for c, n in number.items() if c not in ("n_words", "n_removed")],
                         f"{text}.n_words", f"{text}.n_removed")


def words_digest(text: str | Column) -> Column:
    """SHA-256 of a text's words joined by single spaces, as lower-case hex; null counts as empty."""
    spaced = F.regexp_replace(F.coalesce(col_(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.sha2(F.trim(spaced), 256)

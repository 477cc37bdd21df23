"""Packing tokenised documents into training sequences of equal cost.

A document longer than a sequence fills whole sequences first.  What remains of
all documents is placed in descending order of length, each piece into the
sequence with the lowest estimated cost among those with room for it.  Cost is
linear in the tokens plus quadratic in each piece, whose tokens attend to each
other only.  A piece that fits nowhere is cut.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tiktoken_ext.openai_public import r50k_pat_str
from tokenizers import Tokenizer

from taxaframe.functions.expressions import col_

#: Pieces that are packed together.
PIECES = 4096


class Encoder:
    """The token ids of texts, as a byte-level tokenizer's JSON file defines them.

    The file's vocabulary is handed to a faster encoder of the same kind.  Names
    of special tokens in a text become those tokens, as the file has it.
    """

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        cut = spec["pre_tokenizer"] or {}
        plain = cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space")
        if spec["model"]["type"] != "BPE" or spec["normalizer"] or not plain:
            raise ValueError(f"not a plain byte-level tokenizer: {path}")
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        value = byte_values()
        ranks = {bytes(map(value.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding(path, pat_str=r50k_pat_str, mergeable_ranks=ranks, special_tokens=special)
        self.type = np.dtype("<u2" if self.fast.max_token_value < 1 << 16 else "<u4")

    def encode(self, text: str | None) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text or "", allowed_special="all").astype(self.type)
        except ValueError:  # white space without end is too much for its pattern
            return np.array(Tokenizer.from_file(self.path).encode(text, add_special_tokens=False).ids, self.type)


def byte_values() -> dict[str, int]:
    """The characters that stand for bytes in such files: printable bytes for themselves, then from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)).difference(printable))
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One per worker process and file."""
    return Encoder(path)


def balance(lengths: np.ndarray, size: int, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Place pieces into as few sequences as hold them: (piece, start, length, sequence, offset).

    ``quadratic`` is the cost of a pair of tokens in units of one token's own.
    """
    count = -(-int(lengths.sum()) // size)
    room, cost, placed = np.full(count, size), np.zeros(count), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        start, left = 0, int(lengths[piece])
        while left:
            fits = room >= left
            if not fits.any():
                fits = room > 0
            at = int(np.argmin(np.where(fits, cost, np.inf)))
            part = min(left, int(room[at]))
            placed.append((piece, start, part, at, size - int(room[at])))
            room[at] -= part
            cost[at] += part + quadratic * part * part
            start, left = start + part, left - part
    return placed


def _tokenize(path: str, size: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part, out = batch.slice(at, 512), []
                for doc, text in zip(part["id"].to_pylist(), part["text"]):
                    ids = np.append(tokens.encode(text.as_py()), tokens.type.type(end_id))
                    out += [(doc, i, ids[i:i + size].tobytes(), len(ids)) for i in range(0, len(ids), size)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([o[i] for o in out], t) for i, t in
                     enumerate((pa.int64(), pa.int64(), pa.binary(), pa.int64()))],
                    names=["id", "start", "ids", "doc_tokens"])
    return run


def _pack(path: str, size: int, quadratic: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = encoder(path).type
        next_id = TaskContext.get().partitionId() << 36
        kept: list[tuple] = []

        def rows(pieces: list[tuple], placed: list[tuple[int, int, int, int, int]]) -> pa.RecordBatch:
            columns = [[], [], [], [], [], [], []]
            for piece, start, length, sequence, offset in placed:
                doc, first, ids, tokens = pieces[piece]
                ids = ids[start * kind.itemsize:(start + length) * kind.itemsize]
                for column, value in zip(columns, (doc, first + start, length, tokens, next_id + sequence, offset,
                                                   np.frombuffer(ids, kind).astype("<u4").tobytes())):
                    column.append(value)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 6 + [pa.binary()])],
                names=["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in batches:
            pieces = list(zip(*(batch[n].to_pylist() for n in ("id", "start", "ids", "doc_tokens"))))
            full = [p for p in pieces if len(p[2]) == size * kind.itemsize]
            if full:
                yield rows(full, [(i, 0, size, i, 0) for i in range(len(full))])
                next_id += len(full)
            kept += [p for p in pieces if len(p[2]) < size * kind.itemsize]
            while len(kept) >= 2 * PIECES:  # the last ones wait for company, so that no small rest is padded
                ready, kept = kept[:PIECES], kept[PIECES:]
                placed = balance(np.array([len(p[2]) // kind.itemsize for p in ready]), size, quadratic)
                yield rows(ready, placed)
                next_id += max(p[3] for p in placed) + 1
        if kept:
            yield rows(kept, balance(np.array([len(p[2]) // kind.itemsize for p in kept]), size, quadratic))
    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 1,
                   quadratic: float | None = None, id_col: str = "doc_id", text_col: str = "text",
                   order: Column | None = None) -> DataFrame:
    """Tokenise documents and pack them into sequences of ``size`` tokens at most.

    Returns one row per piece: the id column, ``start`` (the document's tokens
    before the piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset``
    (of the piece in its sequence) and ``ids`` (little-endian unsigned 32-bit
    numbers).  Every document ends with ``end_id``; null texts count as empty
    and consist of it alone.  Repeated rows are packed like any others.
    ``tokenizer_path`` names a byte-level tokenizer's JSON file, which every
    worker must be able to open.  ``quadratic`` defaults to 1 / ``size``.

    With ``order``, documents are packed in that order: ascending sequence ids
    follow it, except among pieces that are packed together.

    Each task packs its own documents and leaves less than one sequence's worth
    of padding per PIECES pieces.
    """
    quadratic = 1 / size if quadratic is None else quadratic
    tokenize, pack = _tokenize(tokenizer_path, size, end_id), _pack(tokenizer_path, size, quadratic)
    packed = "id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    columns = [F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")]
    if order is None:
        pieces = docs.select(*columns).mapInArrow(tokenize, "id long, start long, ids binary, doc_tokens long")
        result = pieces.repartition(F.xxhash64("id", "start")).mapInArrow(pack, packed)
    else:  # one call, as two would keep two Python workers busy in every task
        texts = docs.select(*columns, order.alias("order")).repartitionByRange("order").sortWithinPartitions("order")
        result = texts.select("id", "text").mapInArrow(lambda batches: pack(tokenize(batches)), packed)
    return result.withColumnRenamed("id", id_col)


def order_in_files(docs: DataFrame) -> Column:
    """Sorts rows as the files they were read from hold them.

    Spark deals files to tasks by size, so a sorted table does not arrive
    sorted.  Rows that come from no file keep the order in which they arrive.
    """
    arrival = F.monotonically_increasing_id()
    place = F.struct(F.col("_metadata.file_path"), F.col("_metadata.file_block_start"), arrival)
    try:
        docs.select(place)
    except AnalysisException:
        return arrival
    return place


def ids_checksum(ids: str | Column) -> Column:
    """CRC-32 of a piece's ids as an unsigned number."""
    return F.crc32(col_(ids))

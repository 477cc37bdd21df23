"""Rule-based quality filtering with a ledger of failure bits.

Texts are measured once.  Every rule is then evaluated once and recorded as a
bit, so that policies (sets of rules) can be changed, versioned and compared
without reading a text again.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxaframe.llm.text import per_text, rows

#: A document fails a rule where its condition over the measurements holds.
#: A rule's bit is its place in this list, so new rules go to the end.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "capitals": "2 * n_capitals > n_letters",
}

#: Versioned policies: the rules that decide.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "2026-1": ("few_words", "repeated_words", "symbols", "repeated_lines", "word_length", "capitals"),
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_letters", "n_capitals")

_SPACE = b" \t\n\r\x0b\x0c"
_NOT_A_CHARACTER = bytes(range(0x80, 0xC0)) + _SPACE  # white space, and all but the first byte of a character
_CAPITALS = bytes(range(65, 91))
_LETTERS = _CAPITALS + bytes(range(97, 123))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words_in_repeated_windows(words: list[bytes], size: int = 8) -> int:
    """Number of words that lie in a window of ``size`` words found twice or more."""
    count = len(words) - size + 1
    if count < 2:
        return 0
    single = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    hashes = np.zeros(count, np.uint64)
    for i in range(size):
        hashes = hashes * _FACTOR + single[i:i + count]
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    if not same.any():
        return 0
    maybe = np.unique(np.concatenate((order[1:][same], order[:-1][same]))).tolist()
    windows = [tuple(words[i:i + size]) for i in maybe]  # equal hashes need not mean equal words
    times = Counter(windows)
    edge = np.zeros(len(words) + 1, np.int64)
    for i, w in zip(maybe, windows):
        if times[w] > 1:
            edge[i] += 1
            edge[i + size] -= 1
    return int((np.cumsum(edge) > 0).sum())


def measures_of(text: bytes | None) -> tuple[int, ...]:
    """The values of MEASURES for one text; null counts as empty."""
    text = text or b""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip(_SPACE)]

    def number_of(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    return (len(words), len(text.translate(None, _NOT_A_CHARACTER)), number_of(b"#*$%&|<>"), len(lines),
            len(lines) - len(set(lines)), words_in_repeated_windows(words), number_of(_LETTERS), number_of(_CAPITALS))


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the MEASURES, and ``failed``, a bit for each failed rule.

    Null and empty texts measure zero everywhere and fail ``few_words`` only.
    """
    fields = [(m, pa.int64()) for m in MEASURES]
    measure = per_text(lambda texts: rows([measures_of(t) for t in texts], fields),
                       "struct<" + ", ".join(f"{m}: long" for m in MEASURES) + ">")
    measured = docs.select(F.col(id_col), measure(text_col).alias("m")).select(id_col, "m.*")
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed)


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def passes(policy: str):
    """Condition over a ledger: no rule of the policy failed."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: documents failing it, and those that only it rejects."""
    mask = policy_mask(policy)
    patterns = (ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask).cast("long")).alias("failed"))
                .agg(F.count("*").alias("n")))
    one = [F.sum(F.when(F.col("failed").bitwiseAND(F.lit(1 << i).cast("long")) != 0, F.col("n")).otherwise(0))
           for i in range(len(RULES))]
    only = [F.sum(F.when(F.col("failed") == 1 << i, F.col("n")).otherwise(0)) for i in range(len(RULES))]
    chosen = [(i, r) for i, r in enumerate(RULES) if mask >> i & 1]
    return patterns.agg(F.array(*[F.struct(F.lit(r).alias("rule"), F.coalesce(one[i], F.lit(0)).alias("failed"),
                                           F.coalesce(only[i], F.lit(0)).alias("failed_alone"))
                                  for i, r in chosen]).alias("r")).select(F.inline("r"))

"""Toxicity scores from a weighted lexicon.

Texts are folded first: look-alike letters of other scripts, accents and digits
in place of letters become the plain letter they imitate.  The lexicon holds
beginnings of words, and whole words that are shorter than those, with weights
learned from labelled documents.  One pass of
an Aho-Corasick automaton finds them, phrases that are harmless in spite of
such a word take its weight back, and the sum is normalised by length.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxaframe.llm.labelled import labelled_sample
from taxaframe.llm.text import per_text
from taxaframe.session import cut_lineage

#: Characters that stand in for a letter; i, l and 1 are one letter.
LOOKALIKES = {
    "i": "l1|!ıіιӏ", "o": "0оο", "e": "3еεє", "a": "4@аα", "s": "5$ѕ", "t": "7тτ", "b": "8", "g": "9", "c": "сϲ",
    "p": "рρ", "x": "хχ", "y": "уγ", "u": "υ", "n": "п", "k": "кκ", "m": "м", "h": "һ", "j": "ј", "d": "ԁ", "v": "ν", "w": "ԝ",
}
#: Lengths of the word beginnings that can enter the lexicon; shorter words enter whole.
STEMS = range(4, 11)

_WORD = re.compile(r"[^\W_]+")
#: Exclamation marks that end a word or sentence, and so stand for no letter.
_SHOUT = re.compile(r"(?<!!)!++(?=[\s.,;:?\"')\]]|\Z)")


def _folding() -> dict[int, str]:
    table = {ord(x): letter for letter, same in LOOKALIKES.items() for x in same + same.upper()}
    for code in [*range(65, 91), *range(0xC0, 0x250)]:
        if chr(code).isalpha() and code not in table:
            plain = "".join(c for c in unicodedata.normalize("NFKD", chr(code).lower()) if c.isalpha())
            table[code] = "".join(table.get(ord(c), c) for c in plain)
    return table


_FOLD = _folding()


def fold(text: bytes | None) -> str:
    """The text's words, folded, each with a space before it."""
    plain = _SHOUT.sub(" ", (text or b"").decode("utf-8", "replace")).translate(_FOLD)
    return " " + " ".join(_WORD.findall(plain)) + " "


def entries(word: str) -> list[str]:
    """The lexicon entries that would match a folded word.  A space ends those that match it whole."""
    return [word[:n] for n in STEMS if len(word) >= n] or [word + " "]


@dataclass
class Lexicon:
    """Word beginnings with weights; phrases that excuse one; the density that scores 0.3."""

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    limit: float = 1.0
    _finder: ahocorasick.Automaton | None = field(default=None, repr=False, compare=False)

    def __getstate__(self):
        return {"weights": self.weights, "exceptions": self.exceptions, "limit": self.limit, "_finder": None}

    def finder(self) -> ahocorasick.Automaton:
        if self._finder is None:
            self._finder = ahocorasick.Automaton()
            for stem, weight in self.weights.items():
                self._finder.add_word(" " + stem, (weight, len(stem)))
            for phrase in self.exceptions:
                self._finder.add_word(f" {phrase} ", (None, len(phrase)))
            self._finder.make_automaton()
        return self._finder

    def density(self, folded: str) -> float:
        """Weight of the words found, by the square root of the text's length in words."""
        if not self.weights:
            return 0.0
        hits, excused = {}, []
        for end, (weight, length) in self.finder().iter(folded):
            if weight is None:
                excused.append((end - length, end))
            else:
                start = end - length + 1
                hits[start] = max(hits.get(start, 0.0), weight)
        for start, end in excused:
            at = start
            while 0 < at < end:  # every word of the phrase
                hits.pop(at, None)
                at = folded.find(" ", at) + 1
        return sum(hits.values()) / np.sqrt(max(folded.count(" "), 20))

    def score(self, folded: str) -> float:
        """From 0 to 1; 0.3 at the limit."""
        density = self.density(folded)
        return density / (density + self.limit * 7 / 3)


def count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word beginning, the texts of a batch that hold it, and the toxic ones among them."""
    for batch in batches:
        everywhere, toxic = Counter(), Counter()
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
            words = set(fold(text).split())
            stems = {s for w in words for s in entries(w)}
            everywhere.update(stems)
            if label:
                toxic.update(stems)
        found = [s for s in everywhere if toxic[s]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.string()), pa.array([everywhere[s] for s in found], pa.int64()),
             pa.array([toxic[s] for s in found], pa.int64())], names=["stem", "n", "n_toxic"])


def choose_stems(found: list[tuple[str, int, int]], n: int, n_toxic: int) -> dict[str, float]:
    """Weights of the shortest sufficient beginnings: ``found`` has (stem, texts, toxic texts)."""
    weights: dict[str, float] = {}
    for stem, every, toxic in sorted(found, key=lambda f: (len(f[0]), f[0])):
        if not any(stem[:k] in weights for k in STEMS):
            weights[stem] = float(np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((every - toxic + 0.5) / (n - n_toxic + 1)))
    return weights


def train_lexicon(docs: DataFrame, labels: DataFrame, learnable: Column, label_col: str = "toxic",
                  rows: int = 20_000, evidence: float = 20.0, purity: float = 0.8,
                  exceptions: frozenset[str] = frozenset(), id_col: str = "doc_id", text_col: str = "text") -> Lexicon:
    """Learn a lexicon from at most ``rows`` labelled documents that fulfil ``learnable``.

    A word beginning or short word enters if the share ``purity`` of the texts with it is toxic
    and this is unlikely to be chance: ``evidence`` is twice the log likelihood
    ratio against the share of toxic texts overall.  Pairs of words that hold
    such a beginning but stand in harmless texts only become exceptions, beside
    those given.  Without toxic examples the lexicon is empty and scores zero.
    """
    sample = cut_lineage(labelled_sample(docs, labels, label_col, learnable, rows, id_col, text_col), "toxicity-sample")
    totals = sample.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("toxic")).first()
    if not 0 < totals.toxic < totals.n:
        return Lexicon({}, exceptions)
    share = totals.toxic / totals.n
    # Twice the log likelihood ratio of `n_toxic` out of `n` against the overall share.
    gain = 2 * (F.col("n_toxic") * F.log(F.col("n_toxic") / F.col("n") / share)
                + F.when(F.col("n") > F.col("n_toxic"), (F.col("n") - F.col("n_toxic"))
                         * F.log((F.col("n") - F.col("n_toxic")) / F.col("n") / (1 - share))).otherwise(0.0))
    stems = (sample.mapInArrow(count_stems, "stem string, n long, n_toxic long")
             .groupBy("stem").agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
             .where((gain >= evidence) & (F.col("n_toxic") >= purity * F.col("n"))))
    lexicon = Lexicon(choose_stems([tuple(r) for r in stems.collect()], totals.n, totals.toxic), exceptions)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                folded = fold(text)
                words, pairs = folded.split(), set()
                marked = [any(s in lexicon.weights for s in entries(w)) for w in words]
                for i in range(len(words) - 1):
                    if marked[i] or marked[i + 1]:
                        pairs.add(f"{words[i]} {words[i + 1]}")
                out.append((label, lexicon.density(folded), sorted(pairs)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([o[i] for o in out], t) for i, t in
                 enumerate((pa.int32(), pa.float64(), pa.list_(pa.string())))], names=["label", "density", "pairs"])

    measured = sample.mapInArrow(measure, "label int, density double, pairs array<string>")
    harmless = (measured.select("label", F.explode("pairs").alias("pair")).groupBy("pair")
                .agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).where("toxic = 0 and n >= 5"))
    lexicon.exceptions = exceptions | {r.pair for r in harmless.collect()}
    seen = measured.select("label", "density").toPandas()
    lexicon.limit = best_limit(seen["density"].to_numpy(), seen["label"].to_numpy())
    return lexicon


def best_limit(density: np.ndarray, label: np.ndarray) -> float:
    """The density that separates the labels with the fewest errors."""
    order = np.argsort(density, kind="stable")
    density, label = density[order], label[order]
    errors = np.concatenate(([0], np.cumsum(label))) + np.concatenate((np.cumsum((label == 0)[::-1])[::-1], [0]))
    allowed = np.concatenate(([density[0] > 0], density[1:] > density[:-1], [True]))
    at = int(np.argmin(np.where(allowed, errors, len(label) + 1)))
    low, high = density[at - 1] if at else 0.0, density[at] if at < len(density) else density[-1] * 2
    return float(max((low + high) / 2, 1e-6))


def toxicity_score(text: str | Column, lexicon: Lexicon) -> Column:
    """Each text's score from 0 to 1, higher for toxic texts.  Null and empty texts score 0."""
    return per_text(lambda texts: pa.array([lexicon.score(fold(t)) for t in texts], pa.float64()), "double")(text)

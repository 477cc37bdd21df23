"""A quality classifier: support vectors over naive Bayes features.

The features of a text are indicators of the n-grams of its words and of their
shapes.  The words tell good texts from bad by vocabulary.  A shape keeps what
tells prose from debris in any language: case, digits, punctuation, length and
immediate repetition.  Each indicator is scaled by the
log ratio of its frequency in good and bad texts, and a linear model with hinge
loss is fitted by dual coordinate descent.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxaframe.llm.labelled import labelled_sample
from taxaframe.llm.text import per_text
from taxaframe.session import cut_lineage

#: Features are hashed to so many bits.
BITS = 20
#: Words whose numbers a worker remembers.
REMEMBERED = 200_000

_CLASSES = bytes(65 if 65 <= i <= 90 else 97 if 97 <= i <= 122 or i >= 128 else 48 if 48 <= i <= 57 else i
                 for i in range(256))
_RUN = re.compile(rb"(.)\1+", re.S)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_MARKS = b".,;:!?\"'()[]"
_HALF = np.uint64(32)


class Shapes(dict):
    """Numbers by word: of its shape in the upper 32 bits, of the word without case and marks in the lower."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        # Upper-case letters beyond ASCII (two bytes, such as É) count as capitals too.
        upper = word.isupper() if word.isascii() else word.decode("utf-8", "replace").isupper()
        letters = word.translate(_CLASSES)
        letters = letters.replace(b"a", b"A") if upper and len(word) > 1 else letters
        shape = _RUN.sub(rb"\1\1", letters) + (b"#" if len(word) > 30 else b"")
        number = self[word] = zlib.crc32(shape) << 32 | zlib.crc32(word.lower().strip(_MARKS))
        return number


def features(words: list[bytes], shapes: Shapes) -> np.ndarray:
    """The hashed indicators of one text, sorted."""
    if not words:
        return np.zeros(1, np.int64)
    both = np.fromiter(map(shapes.__getitem__, words), np.uint64, len(words))
    shape, own = both >> _HALF, both | np.uint64(0xFFFFFFFF << 32)  # apart from all shapes
    same = np.fromiter(map(bytes.__eq__, words[1:], words[:-1]), bool, len(words) - 1)
    shape[1:][same] = 1  # a word that repeats the one before
    grams, gram = [np.unique(shape)], shape
    for i in range(1, 3):
        gram = gram[:-1] * _MIX + shape[i:] + np.uint64(i)
        grams.append(np.unique(gram))
    grams += [own, own[:-1] * _MIX + own[1:]]
    mixed = np.concatenate(grams) * _MIX
    return np.unique((mixed >> np.uint64(64 - BITS)).astype(np.int64))


@dataclass
class Model:
    """Weights of the hashed indicators, and a logistic curve from margins to scores."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        shapes = Shapes()
        margin = np.array([self.margin(features((t or b"").split(), shapes)) for t in texts])
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30)))

    def margin(self, found: np.ndarray) -> float:
        return float(self.weights[found].sum() / np.sqrt(len(found)) + self.bias)


class Sample:
    """Indicator lists of labelled texts, one after another in a single array."""

    def __init__(self, flat: np.ndarray, start: np.ndarray, end: np.ndarray, label: np.ndarray):
        self.flat, self.start, self.end, self.label = flat, start, end, label

    def __getitem__(self, i: int) -> np.ndarray:
        return self.flat[self.start[i]:self.end[i]]

    def counts(self, side: int) -> np.ndarray:
        """How many texts of a label have each indicator."""
        total = np.zeros(1 << BITS)
        for i in np.flatnonzero(self.label == side):
            total[self[i]] += 1  # an indicator is in a list once
        return total


def fit(sample: Sample, cost: float = 1.0, rounds: int = 12, seed: int = 1) -> Model:
    """Fit on texts with labels 0 and 1.

    With one class only, every text gets that class's score.
    """
    label = sample.label
    good = label == 1
    if good.all() or not good.any():
        return Model(np.zeros(1 << BITS), 0.0, 1.0, 4.0 if good.any() else -4.0 if len(label) else 0.0)
    counts = [sample.counts(side) + 1.0 for side in (1, 0)]
    square = (np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())) ** 2
    # Dual coordinate descent on the hinge loss; both classes weigh the same in total.  An indicator's
    # value is its log ratio, which its weight here includes already: hence the square in every step.
    sign = np.where(good, 1.0, -1.0)
    bound = cost * np.where(good, len(label) / (2 * good.sum()), len(label) / (2 * (~good).sum()))
    size = sample.end - sample.start
    norm = np.array([square[sample[i]].sum() / size[i] + 1 for i in range(len(label))])
    alpha, model = np.zeros(len(label)), Model(np.zeros(1 << BITS), 0.0, 1.0, 0.0)
    rng = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in rng.permutation(len(label)):
            new = min(max(alpha[i] + (1 - sign[i] * model.margin(sample[i])) / norm[i], 0.0), bound[i])
            if new != alpha[i]:
                step, alpha[i] = (new - alpha[i]) * sign[i], new
                model.weights[sample[i]] += step / np.sqrt(size[i]) * square[sample[i]]
                model.bias += step
    margin = np.array([model.margin(sample[i]) for i in range(len(label))])
    for _ in range(50):  # logistic regression on the margin, by Newton's method
        p = 1 / (1 + np.exp(-np.clip(model.slope * margin + model.offset, -30, 30)))
        w = p * (1 - p) + 1e-6
        gradient = np.array([((p - good) * margin).sum() + 1e-2 * model.slope, (p - good).sum()])
        hessian = np.array([[(w * margin ** 2).sum() + 1e-2, (w * margin).sum()], [(w * margin).sum(), w.sum()]])
        step = np.clip(np.linalg.solve(hessian, gradient), -1, 1)
        model.slope, model.offset = model.slope - step[0], model.offset - step[1]
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, learnable: Column, label_col: str = "quality",
                        rows: int = 20_000, indicators: int = 20_000_000, id_col: str = "doc_id",
                        text_col: str = "text") -> Model:
    """Train on labelled documents that fulfil ``learnable``.

    At most ``rows`` documents are used, and as many of them as have
    ``indicators`` n-grams in total, but one at least: the model is fitted on
    the driver, whose memory these two numbers bound, however long the texts are.
    """
    sample = labelled_sample(docs, labels, label_col, learnable, rows, id_col, text_col)

    @F.arrow_udf("array<int>")
    def found(texts: pa.Array) -> pa.Array:
        shapes = Shapes()
        return pa.array([features((t or b"").split(), shapes).astype(np.int32) for t in texts.to_pylist()],
                        pa.list_(pa.int32()))

    sample = cut_lineage(sample.select(found.asNondeterministic()("text").alias("found"), "label",
                                       F.xxhash64("text").alias("place")), "quality-sample")
    sizes = sample.select("place", F.size("found").alias("n")).toPandas().sort_values("place")
    fits = sizes["place"][(sizes["n"].cumsum() <= indicators).to_numpy() | (np.arange(len(sizes)) == 0)]
    table = sample.where(F.col("place") <= (int(fits.iloc[-1]) if len(fits) else 0)).toArrow()
    order = np.lexsort((table["label"].to_numpy(), table["place"].to_numpy()))
    label, lists = table["label"].to_numpy()[order], table["found"].combine_chunks()
    del table  # the lists are a copy
    ends = lists.offsets.to_numpy()
    return fit(Sample(lists.values.to_numpy(), ends[:-1][order], ends[1:][order], label))


def quality_score(text: str | Column, model: Model) -> Column:
    """Each text's score from 0 to 1, higher for good texts.  Null counts as empty."""
    return per_text(lambda texts: pa.array(model.score(texts), pa.float64()), "double")(text)

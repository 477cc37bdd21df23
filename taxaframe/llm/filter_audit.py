"""How filters interact: what each one removes, in every order they could run in.

A document's failures are bits of one number.  From the documents per number
follows what every coalition of filters removes together, and from those
tables everything else: a filter's effect at a step of an order is the
difference of two coalitions, and its Shapley value, the mean effect over all
orders, is the solution of a small least-squares problem that is solved in
exact fractions.
"""

from __future__ import annotations

import hashlib
from fractions import Fraction
from itertools import permutations
from math import comb, factorial, lcm

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from taxaframe.llm.text import per_text, rows

#: The filters, in the order of their bits.  The last one needs the whole table.
FILTERS = {"A": "fewer than 200 words", "B": "fewer than half of the words are distinct",
           "C": "more than 2% capitals A-Z", "D": "holds one of # $ % & * |", "E": "repeats the text of an earlier document"}

_CAPITALS = bytes(range(65, 91))
_SYMBOLS = b"#$%&*|"
_CONTINUATION = bytes(range(0x80, 0xC0))


def failures(text: bytes | None) -> int:
    """The bits of the filters A to D that a text fails."""
    text = text or b""
    words = text.split()
    characters = len(text.translate(None, _CONTINUATION))
    return ((len(words) < 200) | (100 * len(set(words)) < 50 * len(words)) << 1
            | (100 * (len(text) - len(text.translate(None, _CAPITALS))) > 2 * characters) << 2
            | (len(text.translate(None, _SYMBOLS)) < len(text)) << 3)


def tally_failures(docs: DataFrame, labels: DataFrame, part_col: str = "source", id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Documents by the filters they fail: ``(part, failed, n, good, toxic)``.

    Null texts count as empty and null parts as the empty string.  A document
    is good or toxic if any row of its id in ``labels`` says so.  Rows that
    repeat an id count each, and never as copies of one another.  Rows with a
    null id are neither copies nor originals.

    Texts are compared by 128-bit digests.  The rows of one text are summed up
    before they meet, so a text that a third of all documents share is no burden.
    """
    measure = per_text(lambda texts: rows([(failures(t), hashlib.blake2b(t or b"", digest_size=16).digest()) for t in texts],
                                          [("failed", pa.int32()), ("digest", pa.binary())]),
                       "struct<failed: int, digest: binary>")
    measured = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                           measure(text_col).alias("m"))
    known = labels.groupBy(F.col(id_col).alias("id")).agg(
        *(F.coalesce(F.max((F.col(n) == 1).cast("int")), F.lit(0)).alias(to)
          for n, to in (("quality", "good"), ("toxic", "toxic"))))
    kind = ["part", "failed", "good", "toxic"]
    each = (measured.join(known, "id", "left")
            .select("id", "part", "m.failed", F.when(F.col("id").isNotNull(), F.col("m.digest")).alias("digest"),
                    F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))
            .groupBy("id", "digest", *kind).agg(F.count("*").alias("n")))
    # Of each text's rows only those of its smallest id are no copies.
    texts = (each.groupBy("digest", *kind)
             .agg(F.sum("n").alias("n"), F.min(F.struct("id", "n")).alias("first")))
    least = F.min("first.id").over(W.partitionBy("digest"))
    original = (F.when(F.col("digest").isNull(), F.col("n"))
                .when(F.col("first.id") == F.col("least"), F.col("first.n")).otherwise(0))
    split = (texts.withColumn("least", least).withColumn("original", original)
             .select(*kind, F.explode(F.array(
                 F.struct(F.lit(0).alias("copy"), F.col("original").alias("n")),
                 F.struct(F.lit(1 << 4).alias("copy"), (F.col("n") - F.col("original")).alias("n")))).alias("c")))
    return (split.where("c.n > 0").groupBy("part", F.col("failed").bitwiseOR(F.col("c.copy")).alias("failed"))
            .agg(F.sum("c.n").alias("n"), F.sum(F.col("c.n") * F.col("good")).alias("good"),
                 F.sum(F.col("c.n") * F.col("toxic")).alias("toxic")))


def coalition_removals(tally: DataFrame, n_filters: int) -> DataFrame:
    """What every coalition of filters removes: one row per part, with arrays indexed by the coalition's bits.

    Returns ``(part, n, removed, good, toxic)``; the arrays have 2^n_filters entries.
    """
    hit = F.col("failed").bitwiseAND(F.col("coalition")) != 0
    long = (tally.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit((1 << n_filters) - 1))))
            .groupBy("part", "coalition")
            .agg(F.sum("n").alias("n"), *(F.sum(F.when(hit, F.col(c)).otherwise(0)).alias(to)
                                          for c, to in (("n", "removed"), ("good", "good"), ("toxic", "toxic")))))
    entries = F.sort_array(F.collect_list(F.struct("coalition", "removed", "good", "toxic")))
    return (long.groupBy("part").agg(F.max("n").alias("n"), entries.alias("e"))
            .select("part", "n", *(F.col(f"e.{c}").alias(c) for c in ("removed", "good", "toxic"))))


def shapley_weights(n_filters: int) -> list[list[Fraction]]:
    """For each filter, the factor of every coalition's value in its Shapley value.

    The values minimise the squared error, weighted by the Shapley kernel, of
    predicting each coalition by the sum of its members, on condition that all
    filters together are predicted exactly.  The normal equations with that
    condition are solved for all right-hand sides at once, by elimination in
    exact fractions.
    """
    size, everyone = n_filters, (1 << n_filters) - 1
    system = [[Fraction(0)] * (size + 1) + [Fraction(0)] * (everyone + 1) for _ in range(size + 1)]
    for coalition in range(1, everyone):
        members = [i for i in range(size) if coalition >> i & 1]
        kernel = Fraction(size - 1, comb(size, len(members)) * len(members) * (size - len(members)))
        for i in members:
            system[i][size + 1 + coalition] += kernel
            for j in members:
                system[i][j] += kernel
    for i in range(size):
        system[i][size] = system[size][i] = Fraction(1)
    system[size][size + 1 + everyone] = Fraction(1)
    for i in range(size + 1):
        pivot = next(r for r in range(i, size + 1) if system[r][i])
        system[i], system[pivot] = system[pivot], system[i]
        system[i] = [v / system[i][i] for v in system[i]]
        for r in range(size + 1):
            if r != i and system[r][i]:
                factor = system[r][i]
                system[r] = [a - factor * b for a, b in zip(system[r], system[i])]
    return [row[size + 1:] for row in system[:size]]


def filter_effects(tally: DataFrame, filters: str = "".join(FILTERS)) -> DataFrame:
    """The effect of every filter at every step of every order, per part of the corpus.

    ``tally`` has one row per part and set of failed filters, whose bits follow
    ``filters``.  Returns one row per part, ``filter_order`` and ``step`` with
    the documents ``kept`` after the step, ``removed`` in it, ``redundant``
    (failing its filter, but removed earlier), ``unique_fails`` (failing no
    other filter), the good and toxic ones among the removed, and ``shapley``:
    the filter's removals summed over all orders, wherever it stands in them.
    An empty tally gives no rows.
    """
    n, everyone = len(filters), (1 << len(filters)) - 1
    steps = []
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order):
            steps.append(("".join(filters[j] for j in order), step + 1, i, before, before | 1 << i))
            before |= 1 << i
    value = F.col("removed")
    factors = [[factorial(n) * w for w in row] for row in shapley_weights(n)]
    whole = lcm(*(w.denominator for row in factors for w in row))
    shapley = [sum(int(w * whole) * value[c] for c, w in enumerate(row) if w) for row in factors]
    alone = [value[1 << i] for i in range(n)]
    unique = [value[everyone] - value[everyone ^ 1 << i] for i in range(n)]
    plan = F.explode(F.from_json(F.lit("[%s]" % ",".join(
        '{"o":"%s","s":%d,"i":%d,"b":%d,"a":%d}' % s for s in steps)), "array<struct<o:string,s:int,i:int,b:int,a:int>>"))
    before, after = F.col("step.b"), F.col("step.a")
    removed = value[after] - value[before]

    def of_filter(values: list[Column]) -> Column:
        return F.element_at(F.array(*values), F.col("step.i") + 1)

    return (coalition_removals(tally, n).withColumn("step", plan)
            .select("part", F.col("step.o").alias("filter_order"), F.col("step.s").alias("step"),
                    (F.col("n") - value[after]).alias("kept"), removed.alias("removed"),
                    (of_filter(alone) - removed).alias("redundant"), of_filter(unique).alias("unique_fails"),
                    *((F.col(c)[after] - F.col(c)[before]).alias(f"{c}_lost") for c in ("good", "toxic")),
                    F.call_function("div", of_filter(shapley), F.lit(whole)).alias("shapley")))

"""Finding licence notices and evaluating the licence expressions of identifier tags.

One pass of an Aho-Corasick automaton finds the notice phrases in a text's
words.  Identifier tags (``SPDX-License-Identifier: MIT OR Apache-2.0``) are
found by a second automaton in the text as written; the expression behind a tag
is parsed with two stacks, operands and operators (the shunting-yard method).
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxaframe.llm.text import per_text, rows

#: Notice phrases, in lower-case words, and the label that each gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further phrases: they add labels but are not counted as notices.
MORE_PHRASES = {
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx-license-identifier:"
#: Identifiers by the family that they begin with, and how freely each allows reuse, from 0 to 1.
IDENTIFIERS = {"agpl": "agpl", "lgpl": "lgpl", "gpl": "gpl", "apache": "apache", "mit": "mit", "bsd": "bsd",
               "mpl": "mpl", "cc-by-nc": "cc-by-nc", "cc-by-sa": "cc-by-sa", "cc-by-nd": "cc-by-nd",
               "cc-by": "cc-by", "cc0": "cc0", "isc": "isc", "unlicense": "unlicense"}
FREEDOM = {"cc0": 1.0, "unlicense": 1.0, "mit": 1.0, "isc": 1.0, "bsd": 1.0, "apache": 1.0, "cc-by": 0.9, "mpl": 0.6,
           "lgpl": 0.5, "cc-by-sa": 0.5, "gpl": 0.3, "agpl": 0.2, "cc-by-nd": 0.1, "cc-by-nc": 0.1,
           "all-rights-reserved": 0.0}

#: What a licence with an exception allows at least.
EXCEPTED = FREEDOM["lgpl"]

#: ASCII letters in lower case and digits stay, other ASCII becomes a space; the rest of Unicode is letters.
_WORDS = bytes(ord(chr(i).lower()) if i < 128 and chr(i).isalnum() else 32 if i < 128 else i for i in range(256))
_TOKEN = re.compile(r"[()]|[a-z0-9.+:-]+")


def _automaton(phrases: dict, around: str = "") -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, value in phrases.items():
        found.add_word(around + phrase + around, (phrase, value))
    found.make_automaton()
    return found


def label_of(identifier: str) -> str | None:
    """The family of a licence identifier, which ends where a version or another part of the name begins."""
    known = [f for f in IDENTIFIERS if re.match(re.escape(f) + r"(?=$|[-+.]|v?\d)", identifier)]
    return IDENTIFIERS[max(known, key=len)] if known else None


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """The labels of a licence expression and how freely it allows reuse.

    ``or`` leaves the choice, so the freer side counts; ``and`` binds to both,
    so the stricter one does; ``with`` grants an exception to the licence before
    it, which is then as free as EXCEPTED at least.  ``with`` binds closest, then
    ``and``, then ``or``.  Reading stops at the first word that cannot continue
    the expression.  An unknown name is its own label if it has a hyphen or digit
    or if nothing but the expression goes on behind it; else it is prose.  None
    if there is no expression.
    """
    rank = {"or": 1, "and": 2, "with": 3}
    operands: list[tuple[set[str], float]] = []
    operators: list[str] = []

    def apply() -> None:
        operator, right, left = operators.pop(), operands.pop(), operands.pop()
        if operator == "with":
            operands.append((left[0], max(left[1], EXCEPTED)))
        else:
            choose = max if operator == "or" else min
            operands.append((left[0] | right[0], choose(left[1], right[1])))

    wants_operand, tokens = True, _TOKEN.findall(expression.lower())
    for token, following in zip(tokens, [*tokens[1:], ")"]):
        if wants_operand and token == "(":
            operators.append(token)
        elif wants_operand and token != ")" and token not in rank:
            label = label_of(token)
            if not label and not re.search(r"[-\d]", token) and following != ")" and following not in rank:
                break
            label = label or token
            operands.append(({label}, FREEDOM.get(label, 0.5)))
            wants_operand = False
        elif not wants_operand and token == ")" and "(" in operators:
            while operators[-1] != "(":
                apply()
            operators.pop()
        elif not wants_operand and token in rank:
            while operators and operators[-1] != "(" and rank[operators[-1]] >= rank[token]:
                apply()
            operators.append(token)
            wants_operand = True
        else:
            break
    if wants_operand and operators and operators[-1] != "(":
        operators.pop()  # an operator without a right side
    while operators:
        if operators[-1] == "(" or len(operands) < 2:
            operators.pop()
        else:
            apply()
    return operands[-1] if operands else None


def scan(texts: list[bytes | None]) -> list[tuple]:
    """For each text: n_words, n_base, first_word, last_word, base_labels, labels, score."""
    phrases = _automaton({p: (label, p in PHRASES) for p, label in (PHRASES | MORE_PHRASES).items()}, " ")
    tags = _automaton({TAG: ""})
    out = []
    for text in texts:
        words = (text or b"").translate(_WORDS).split()
        joined = " " + b" ".join(words).decode("latin-1") + " "
        places, base, labels = [], set(), set()
        before, at = 0, 0  # words that end before the place `at`
        for end, (phrase, (label, counted)) in phrases.iter(joined):
            before, at = before + joined.count(" ", at, end), end
            labels.add(label)
            if counted:
                base.add(label)
                places.append(before - phrase.count(" ") - 1)
        freedom = [FREEDOM[x] for x in labels]
        if b":" in (text or b""):
            written = text.lower().decode("latin-1")
            for end, _ in tags.iter(written):
                stop = written.find("\n", end)
                found = evaluate(written[end + 1:stop if stop >= 0 else len(written)])
                if found:
                    labels |= found[0]
                    freedom.append(found[1])
        out.append((len(words), len(places), min(places, default=None), max(places, default=None),
                    ",".join(sorted(base)), ",".join(sorted(labels)), float(min(freedom, default=0.0))))
    return out


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the licence notices found in it.

    ``n_base`` counts the places where a phrase of PHRASES stands as consecutive
    words, ``first_word`` and ``last_word`` are the smallest and largest of their
    starts (null without one), and ``base_labels`` their labels.  ``labels`` adds
    those of MORE_PHRASES and of identifier tags.  ``score`` tells how freely the
    strictest notice allows reuse, from 0 (not at all, or no notice) to 1.
    Null texts count as empty.
    """
    kinds = {"n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long",
             "base_labels": "string", "labels": "string", "score": "double"}
    arrow = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}
    found = per_text(lambda texts: rows(scan(texts), [(n, arrow[k]) for n, k in kinds.items()]),
                     "struct<" + ", ".join(f"{n}: {k}" for n, k in kinds.items()) + ">")
    return docs.select(F.col(id_col), found(text_col).alias("found")).select(id_col, "found.*")

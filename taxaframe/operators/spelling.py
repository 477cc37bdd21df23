"""Taxa that lack a model only because their name is spelt a little differently."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxaframe.operators.coverage import unmatched_rows


def comparable(name: str | Column) -> Column:
    """A taxon name as it is compared: no square brackets, single spaces, a-z for A-Z."""
    plain = F.regexp_replace(F.regexp_replace(name, r"[\[\]]", ""), r"[ \t\r\n]+", " ")
    return F.translate(F.trim(plain), string.ascii_uppercase, string.ascii_lowercase)


def remainders(texts: DataFrame, column: str, deletions: int) -> DataFrame:
    """Hashes of all that is left of each text after up to so many deletions: ``(column, rest)``."""
    rest = texts.toDF(column).withColumn("rest", F.col(column))
    for _ in range(deletions):
        places = F.sequence(F.lit(1), F.greatest(F.char_length("rest"), F.lit(1)))
        shorter = F.transform(places, lambda i: F.overlay("rest", F.lit(""), i, F.lit(1)))
        rest = rest.select(column, F.explode(F.concat(F.array("rest"), shorter)).alias("rest"))
    return rest.select(column, F.xxhash64("rest").alias("rest")).distinct()


def near_spellings(names: DataFrame, others: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs of texts within an edit distance: ``(name, other, distance)``.

    Both inputs have one column of distinct texts.  Texts within
    ``max_distance`` edits become equal once up to that many characters are
    deleted from each, so they meet on such a remainder, while names that only
    share a genus are never paired.  A text of n characters has about
    n^max_distance / max_distance! remainders.
    """
    pairs = (remainders(names, "name", max_distance).join(remainders(others, "other", max_distance), "rest")
             .select("name", "other").distinct())
    return pairs.withColumn("distance", F.levenshtein("name", "other")).where(F.col("distance") <= max_distance)


def suggest_overrides(df: DataFrame, catalog: DataFrame, rules: DataFrame, rank: str = "species",
                      max_distance: int = 2) -> DataFrame:
    """Draft rename rules ``(A, B, distance, count)`` for taxa without a model.

    For each unmatched taxon ``A`` that no rule renames yet: the catalog taxa
    ``B`` with the nearest spelling, ties included, if at most ``max_distance``
    edits away.  ``count`` is the number of profile rows that the rule would mend.
    """
    unmatched = (unmatched_rows(df, catalog, rank).groupBy(F.col(rank).alias("A"))
                 .agg(F.count(F.lit(1)).alias("count"))
                 .join(rules.select("A"), "A", "left_anti").withColumn("name", comparable("A")))
    modelled = (catalog.select(F.col(rank).alias("B")).where("B is not null").distinct()
                .withColumn("other", comparable("B")))
    near = near_spellings(unmatched.select("name").distinct(), modelled.select("other").distinct(), max_distance)
    nearest = near.groupBy("name").agg(F.min("distance").alias("distance"))
    return (near.join(nearest, ["name", "distance"]).join(unmatched, "name").join(modelled, "other")
            .select("A", "B", "distance", "count"))

"""The queries over whole tables that are empty, or hold nulls, repeated rows and a very long text."""

from __future__ import annotations

import pytest

from taxaframe.llm import queries

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
# Made-up rows: white space only, a text of over a million characters, repeated rows and null fields.
LONG = " ".join(f"word{i % 5000}" for i in range(120_000))
ROWS = {
    "documents": [(1, LONG, "en", "a", 1), (2, None, None, None, None), (3, " \n\t", "en", "a", 3), (4, "short text", "en", "b", 10),
                  (4, "short text", "en", "b", 10), (5, "x" * 300_000, "en", "b", 1)],
    "labels": [(1, 1, 0), (4, 0, 1), (3, None, None), (9, 1, 1)],
    "benchmark": [(1, None), (2, "word1 word2")],
    "embeddings": [(0, [1.0, 2.0], 1), (1, None, None), (2, [1.0, 2.1], 0), (100, [0.0, 0.0], 1)],
}
PER_DOCUMENT = ["near_duplicate_components", "quality_decisions", "passages_removed", "license_notices", "source_mix",
                "quality_scores", "toxicity_scores", "benchmark_like_documents"]
OTHERS = ["nearest_embeddings", "embedding_duplicates", "filter_interactions", "packed_sequences"]


def write(spark, folder, rows) -> str:
    for name, schema in TABLES.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("odd"), ROWS)


@pytest.mark.parametrize("name", PER_DOCUMENT + OTHERS)
def test_empty_tables_give_no_rows(spark, empty, name):
    assert getattr(queries, name)(spark, empty).count() == 0


@pytest.mark.parametrize("name", PER_DOCUMENT)
def test_every_row_is_judged(spark, odd, name):
    found = getattr(queries, name)(spark, odd).select("doc_id").collect()
    assert sorted(r.doc_id for r in found) == [1, 2, 3, 4, 4, 5]


def test_other_results_over_odd_rows(spark, odd):
    assert [(r.query_id, r.vec_id) for r in queries.nearest_embeddings(spark, odd).collect()] == [(0, 2)]
    assert {tuple(r)[:3] for r in queries.embedding_duplicates(spark, odd).collect()} == {(0, 1, 0), (2, 1, 0), (1, 0, 1), (100, 0, 100)}
    assert queries.filter_interactions(spark, odd).count() == 3 * 600
    pieces = queries.packed_sequences(spark, odd).collect()
    assert {r.doc_id for r in pieces} == {1, 2, 3, 4, 5} and max(r.length for r in pieces) == 2048

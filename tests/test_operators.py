"""Operator-level properties: rename chains, exact quantiles under skew,
distributed numbering, sketches, table round trips and per-sample runs."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxaframe.operators import  per_sample, results
from taxaframe.operators.ordinal import number_rows
from taxaframe.operators.quantiles import exact_quantiles
from taxaframe.plans import communities
from taxaframe.sources.tables import read_hits, read_table, write_table


def _rules(spark, rows):
    return spark.createDataFrame(rows, "rule_no int, A string, B string")


def _apply_one_by_one(rows, name):
    """Fold the rules into one per source name, then apply them in order."""
    table = {}
    for no, a, b in sorted(rows, key=lambda r: r[0]):
        if a not in table:
            table[a] = [no, b]
        else:
            table[a][1] = b
    value = name
    for a, (no, b) in sorted(table.items(), key=lambda kv: kv[1][0]):
        if value == a:
            value = b
    return value


def test_exact_quantiles_with_a_hot_group(spark):
    rng = np.random.default_rng(3)
    hot = rng.random(20000).round(3)
    small = rng.random(7)
    pdf = pd.DataFrame({"g": ["hot"] * len(hot) + ["small"] * len(small) + ["one"],
                        "v": np.concatenate([hot, small, [0.5]])})
    df = spark.createDataFrame(pdf).repartition(16)
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", {"q1": 0.25, "med": 0.5}).collect()}
    for g, vals in pdf.groupby("g")["v"]:
        assert got[g]["med"] == pytest.approx(np.quantile(vals, 0.5))
        assert got[g]["q1"] == pytest.approx(np.quantile(vals, 0.25))


def test_number_rows_is_a_total_order(spark):
    df = spark.range(5000).select(F.sha2(F.col("id").cast("string"), 256).alias("k"))
    got = number_rows(df.repartition(13), ["k"], "n").orderBy("n").collect()
    assert [r["n"] for r in got] == list(range(1, 5001))
    assert [r["k"] for r in got] == sorted(r["k"] for r in got)


def test_list_samples_keeps_leading_zeros(spark, root):
    rows = communities.list_samples(spark, os.path.join(root, "sf0.01")).collect()
    assert all(isinstance(r["sample_id"], str) for r in rows)
    assert sorted(r["sample_no"] for r in rows) == list(range(1, len(rows) + 1))


def _rank_ok(values, got, p, tol=0.01):
    s = np.sort(np.asarray(values))
    n = len(s)
    target = (n - 1) * p
    ranks = np.nonzero(s == got)[0]
    return ranks.size and np.min(np.abs(ranks - target)) <= math.ceil(tol * n) + 1


def test_table_round_trip_keeps_text_ids_and_nulls(spark, scratch_dir):
    # Made-up rows: a zero-padded id, a comma inside a name, NA and NaN.
    src = os.path.join(scratch_dir, "in.csv")
    with open(src, "w") as fh:
        fh.write(",sample_id,species,abundance\n0,007,\"Alpha one, var. x\",0.5\n"
                 "1,008,NA,NaN\n")
    df = read_table(spark, src, {"sample_id": "string", "species": "string",
                                 "abundance": "double"})
    assert df.columns == ["sample_id", "species", "abundance"]
    rows = sorted(df.collect())
    assert rows[0]["sample_id"] == "007" and rows[0]["species"] == "Alpha one, var. x"
    assert rows[1]["species"] is None and rows[1]["abundance"] is None
    out = os.path.join(scratch_dir, "out")
    write_table(df, out)
    back = sorted(read_table(spark, out, {"sample_id": "string", "species": "string",
                                          "abundance": "double"}).collect())
    assert back == rows


def test_read_hits_numbers_lines_in_file_order(spark, scratch_dir):
    path = os.path.join(scratch_dir, "hits.tsv")
    lines = [f"q{i % 3}\t0\tG{i}\tG{i} 1 x\t250\t250\t250\t100.0\t{400 - i}.0\t1e-100\t250"
             for i in range(20)]
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    got = read_hits(spark, path).orderBy("hit_no").collect()
    assert [r["hit_no"] for r in got] == list(range(1, 21))
    assert [r["accession"] for r in got] == [f"G{i}" for i in range(20)]


def test_apply_per_sample_records_failures(spark):
    members = spark.createDataFrame(
        [("s1", "A a", 0.5), ("s1", "B b", 0.5), ("s2", "A a", 1.0)],
        "sample_id string, species string, community_share double")
    grid = spark.createDataFrame([("s1", 0.5), ("s2", 0.5)], "sample_id string, tradeoff double")
    schema = T.StructType([T.StructField("taxon", T.StringType()),
                           T.StructField("growth_rate", T.DoubleType())])

    def fn(community, medium, tradeoff):
        # Made-up rule for the test: single-member communities fail.
        if len(community) == 1:
            raise RuntimeError("no partner")
        return pd.DataFrame({"taxon": community["species"],
                             "growth_rate": community["community_share"] * tradeoff})

    out = per_sample.apply_per_sample(members, fn, schema, pd.DataFrame({"flux": [1.0]}),
                                      grid).collect()
    ok = [r for r in out if r["status"] == "ok"]
    failed = [r for r in out if r["status"] == "failed"]
    assert len(ok) == 2 and {r["sample_id"] for r in ok} == {"s1"}
    assert len(failed) == 1 and failed[0]["sample_id"] == "s2"
    assert "no partner" in failed[0]["message"]


def test_pick_tradeoff_none_when_nothing_grows(spark):
    summary = spark.createDataFrame([(0.1, 3, 0.2, 0.1)], "tradeoff double, n_samples long, "
                                    "mean_growing_fraction double, median_growing_fraction double")
    assert results.pick_tradeoff(summary).first()["tradeoff"] is None


def test_merge_csv_tables_aligns_columns_by_name(spark, scratch_dir):
    # Made-up per-sample manifests with different column orders and an extra column.
    a = os.path.join(scratch_dir, "m1.csv")
    b = os.path.join(scratch_dir, "m2.csv")
    c = os.path.join(scratch_dir, "m3.csv")
    with open(a, "w") as fh:
        fh.write("sample_id,found_taxa,total_taxa\n001,2,3\n")
    with open(b, "w") as fh:
        fh.write("total_taxa,sample_id,found_taxa,note\n5,002,4,rerun\n")
    with open(c, "w") as fh:
        fh.write("sample_id,found_taxa,total_taxa\n003,1,1\n")
    from taxaframe.sources.tables import merge_csv_tables
    got = merge_csv_tables(spark, [a, b, c], {"found_taxa": "long", "total_taxa": "long"})
    rows = {r["sample_id"]: r for r in got.collect()}
    assert set(rows) == {"001", "002", "003"}
    assert (rows["002"]["found_taxa"], rows["002"]["total_taxa"], rows["002"]["note"]) == \
        (4, 5, "rerun")
    assert rows["001"]["note"] is None and rows["003"]["total_taxa"] == 1


def test_ignore_list_accepts_a_single_id(spark):
    from taxaframe.operators.samples import as_id_list, select_samples

    assert as_id_list("MG-01") == ["MG-01"]
    df = spark.createDataFrame([("MG-01",), ("MG-02",), ("M",), ("G",)], "sample_id string")
    # A bare string is one id, not the characters M, G, ...
    kept = [r["sample_id"] for r in select_samples(df, "MG-01", 10).collect()]
    assert sorted(kept) == ["G", "M", "MG-02"]
    assert [r["sample_id"] for r in select_samples(df, ["MG-01", "M"], 1).collect()] == ["G"]


def test_annotated_abundances_accept_the_older_column_name(spark, scratch_dir):
    from taxaframe.sources.tables import read_annotated_abundances

    # Made-up annotated rows in the older layout: the genome id sits under "species".
    path = os.path.join(scratch_dir, "asv_abundances.csv")
    with open(path, "w") as fh:
        fh.write("sample_id,asv,count,species,abundance\n007,a1,3,G1,0.75\n007,a2,1,NA,0.25\n")
    rows = sorted(read_annotated_abundances(spark, path).collect())
    assert [(r["sample_id"], r["genome_id"], r["count"]) for r in rows] == \
        [("007", "G1", 3), ("007", None, 1)]


def test_count_matrices_melt_to_long_rows(spark, scratch_dir):
    from taxaframe.sources.tables import read_count_matrix

    # Made-up exported matrices of two runs with different samples.
    a = os.path.join(scratch_dir, "run1.csv")
    b = os.path.join(scratch_dir, "run2.csv")
    with open(a, "w") as fh:
        fh.write("asv,007,HC1.2\na1,5,0\na2,0,3\n")
    with open(b, "w") as fh:
        fh.write("asv,008\na1,2\n")
    rows = sorted(tuple(r) for r in read_count_matrix(spark, [a, b]).collect())
    assert rows == [("a1", "007", 5), ("a1", "008", 2), ("a1", "HC1.2", 0),
                    ("a2", "007", 0), ("a2", "HC1.2", 3)]


def test_count_matrix_samples_may_differ_in_case_only(spark, scratch_dir):
    from taxaframe.sources.tables import read_count_matrix

    path = os.path.join(scratch_dir, "matrix.csv")
    with open(path, "w") as out:
        out.write('"",asv,HC1,hc1,007,a.b\n1,x,1,2,3,0\n2,y,4,5,6,NA\n')
    rows = {(r.asv, r.sample_id): r["count"] for r in read_count_matrix(spark, path).collect()}
    assert rows == {("x", "HC1"): 1, ("x", "hc1"): 2, ("x", "007"): 3, ("x", "a.b"): 0,
                    ("y", "HC1"): 4, ("y", "hc1"): 5, ("y", "007"): 6, ("y", "a.b"): None}


def test_melt_job_writes_the_long_table(spark, scratch_dir):
    from taxaframe.sources.tables import MissingColumnsError, read_count_matrix, run_melt_counts

    # Made-up matrices of two runs; the second has very many samples and quoted names.
    with open(f"{scratch_dir}/a.csv", "w") as out:
        out.write("asv,007,s1\nx,1,0\ny,2,NA\n\n")
    with open(f"{scratch_dir}/b.csv", "w") as out:
        out.write(",".join(['"s,%d"' % i for i in range(30_000)]) + ",asv\n" + "3," * 30_000 + "x\n")
    table = run_melt_counts(spark, [f"{scratch_dir}/a.csv", f"{scratch_dir}/b.csv"], f"{scratch_dir}/counts")
    assert table.columns == ["asv", "sample_id", "count"] and table.count() == 30_004
    small = {tuple(r) for r in table.where("sample_id in ('007', 's1', 's,29999')").collect()}
    assert small == {("x", "007", 1), ("x", "s1", 0), ("y", "007", 2), ("y", "s1", None), ("x", "s,29999", 3)}
    with pytest.raises(MissingColumnsError):
        read_count_matrix(spark, f"{scratch_dir}/a.csv", id_col="otu")


def test_tables_with_differing_headers_are_read_in_one_scan(spark, scratch_dir):
    from taxaframe.sources.tables import merge_csv_tables

    # Made-up manifests: every file has another column order, and one column of its own.
    for i in range(12):
        names = ["sample_id", "n", f"extra{i}"]
        names = names[i % 3:] + names[:i % 3]
        with open(f"{scratch_dir}/{i}.csv", "w") as out:
            out.write(",".join(names) + "\n" + ",".join({"sample_id": f'"0{i}, b"', "n": str(i)}.get(n, "NA" if i else "v") for n in names) + "\n")
    got = merge_csv_tables(spark, scratch_dir, {"n": "long"})
    assert len(got.columns) == 14
    assert sorted((r.sample_id, r.n, r.extra0) for r in got.collect()) == sorted((f"0{i}, b", i, None if i else "v") for i in range(12))
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Relation [value") == 1


def test_near_spellings_find_every_pair(spark):
    from taxaframe.operators.spelling import near_spellings

    rng = random.Random(3)
    names, others = ({"".join(rng.choices("abé", k=rng.randint(0, 6))) for _ in range(80)} for _ in range(2))
    found = near_spellings(spark.createDataFrame([(n,) for n in names], "n string"),
                           spark.createDataFrame([(o,) for o in others], "o string")).collect()

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    assert sorted(tuple(r) for r in found) == sorted(
        (a, b, distance(a, b)) for a in names for b in others if distance(a, b) <= 2)


def test_suggested_overrides(spark):
    from taxaframe.operators.spelling import suggest_overrides

    profile = spark.createDataFrame([("s", t, 1.0) for t in (
        "[Clostridium]  Innocuum", "Blautia obeun", "Blautia obeun", "Blautia obeum", "renamed", "far away", None)],
        "sample_id string, species string, abundance double")
    catalog = spark.createDataFrame([(t,) for t in ("Clostridium innocuum", "Blautia obeum", "Blautia obeus", "rename", None)],
                                    "species string")
    rules = spark.createDataFrame([("renamed", "x"), (None, "y")], "A string, B string")
    assert sorted(tuple(r) for r in suggest_overrides(profile, catalog, rules).collect()) == [
        ("Blautia obeun", "Blautia obeum", 1, 2), ("Blautia obeun", "Blautia obeus", 1, 2),
        ("[Clostridium]  Innocuum", "Clostridium innocuum", 0, 1)]

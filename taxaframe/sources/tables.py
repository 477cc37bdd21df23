"""Reading and writing the delimited and Parquet tables the jobs exchange.

Ids are always text: numeric-looking sample ids such as ``007`` must keep their
leading zeros, so CSV inputs are read with declared string columns and never
with schema inference.
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxaframe import schemas
from taxaframe.operators.ordinal import number_rows
from taxaframe.session import cut_lineage, ship_library, spread_tasks

# Marks the single row that stands for a sample without rows.
NO_ROWS = "_no_rows"


class MissingColumnsError(ValueError):
    """Raised when an input table lacks a column a job requires."""


def require_columns(df: DataFrame, columns: Iterable[str], table: str = "input") -> DataFrame:
    """Fail early, naming the absent columns, before any work is planned."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{table} must contain columns {', '.join(columns)}; missing: {', '.join(missing)}")
    return df


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load one Parquet table of a tables folder, checking its required columns."""
    df = spark.read.parquet(table_path(tables_dir, name))
    required = schemas.REQUIRED_COLUMNS.get(name)
    if required:
        require_columns(df, required, name)
    return df


def read_table(spark: SparkSession, paths: str | Sequence[str], columns: dict[str, str],
               sep: str = ",", required: Iterable[str] | None = None,
               null_value: str = "NA") -> DataFrame:
    """Read headered CSV/TSV files and cast the named columns.

    ``columns`` maps column names to Spark SQL types; every file column is read
    as text first and only the named ones are cast, by name, so the column
    order of the file does not matter.  Unnamed leading index columns written
    by pandas (header ``""`` or ``_c0``) are dropped.  Unparseable numbers
    become null rather than failing the job, and ``NaN`` doubles become null.
    """
    headers = file_headers(spark, paths, sep)
    names = [row["names"] for row in headers.select("names").distinct().limit(2).collect()]
    if len(names) > 1:  # Spark's reader would bind all files to the header of one
        df = _by_own_header(spark, paths, headers, sep, null_value)
    else:
        df = (spark.read.option("header", "true").option("sep", sep)
              .option("quote", '"').option("escape", '"')
              .option("inferSchema", "false").option("nullValue", null_value)
              .option("mode", "PERMISSIVE").csv(paths))
    index_cols = [c for c in df.columns if c in ("", "_c0")]
    if index_cols:
        df = df.drop(*index_cols)
    require_columns(df, required if required is not None else columns.keys(), "table")
    out = []
    for name in df.columns:
        # Quoted, because sample ids used as column names may contain dots.
        column = F.col("`" + name.replace("`", "``") + "`")
        if name in columns and columns[name] != "string":
            casted = column.try_cast(columns[name])
            if columns[name] == "double":
                casted = F.when(F.isnan(casted), F.lit(None).cast("double")).otherwise(casted)
            out.append(casted.alias(name))
        else:
            out.append(column.alias(name))
    return df.select(*out)


def read_hits(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read the headerless 11-column tab-separated search output.

    The file's line order is kept as ``hit_no`` (1-based within the listing
    order of files), which is the tie-break of the best-hit choice.
    """
    df = (spark.read.schema(schemas.RAW_HIT_SCHEMA).option("sep", "\t")
          .option("quote", "").option("header", "false").option("mode", "PERMISSIVE")
          .csv(list(paths) if not isinstance(paths, str) else paths))
    # Line order within a file survives the scan as (file, block start, row id).
    ordered = df.withColumn("_order", F.struct(
        F.col("_metadata.file_path"), F.col("_metadata.file_block_start"),
        F.monotonically_increasing_id()))
    numbered = number_rows(ordered, ["_order"], "hit_no")
    return numbered.select("hit_no", *[f.name for f in schemas.RAW_HIT_SCHEMA.fields])


def write_table(df: DataFrame, path: str, sep: str = ",", mode: str = "overwrite") -> None:
    """Write headered delimited text, quoting only fields that need it.

    No index column is written; nulls are written as ``NA`` so that
    ``read_table`` restores them.
    """
    (df.write.mode(mode).option("header", "true").option("sep", sep)
     .option("nullValue", "NA").option("quoteAll", "false").option("escapeQuotes", "true")
     .option("quote", '"').option("escape", '"')
     .csv(path))


def write_results(df: DataFrame, path: str, partition_by: str = "sample_id",
                  replaced: DataFrame | None = None, within: tuple[str, Column] | None = None) -> None:
    """Write per-sample tables so that rewriting some samples leaves the rest alone.

    Partitions present in ``df`` replace their earlier versions; other sample
    partitions already under ``path`` stay as they are.  A sample of
    ``replaced`` (one column of sample ids) that has no rows in ``df`` loses
    its earlier rows too: its partition then holds a single row marked by
    NO_ROWS, which ``read_results`` leaves out.

    ``within``, a name and an expression over ``partition_by``, puts the samples'
    folders into outer ones.  With very many samples these are quicker to list.
    """
    if replaced is not None:
        df = cut_lineage(df, "results")  # read twice
        empty = replaced.toDF(partition_by).where(F.col(partition_by).isNotNull()).distinct().join(
            df.select(partition_by), partition_by, "left_anti").withColumn(NO_ROWS, F.lit(True))
        df = df.unionByName(empty, allowMissingColumns=True)
    if within is not None:
        df = df.withColumn(*within)
    # The time goes into creating folders, not into their few rows: deal the samples out to all cores.
    (df.repartition(spread_tasks(df.sparkSession), partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*([within[0]] if within else []), partition_by).parquet(path))


def read_results(spark: SparkSession, path: str, schema: T.StructType,
                 partition_by: str = "sample_id") -> DataFrame:
    """Read ``write_results`` output with the sample partition column kept as text."""
    fields = [f for f in schema.fields if f.name != partition_by]
    full = T.StructType(fields + [T.StructField(NO_ROWS, T.BooleanType()),
                                  T.StructField(partition_by, T.StringType())])
    return (spark.read.schema(full).parquet(path).where(F.col(NO_ROWS).isNull())
            .select(*schema.fieldNames()))


def split_fields(line: str, sep: str, null_value: str = "NA") -> Column:
    """The fields of one line of delimited text; empty ones and ``null_value`` are null."""
    def run(lines: pa.Array) -> pa.Array:
        csv.field_size_limit(sys.maxsize)
        return pa.array([None if text is None else [None if f in ("", null_value) else f
                                                    for f in next(csv.reader([text], delimiter=sep), [])]
                         for text in lines.to_pylist()], pa.list_(pa.string()))

    return F.arrow_udf(run, "array<string>")(F.col(line))


def _text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``path, value``: every line that is not empty, with the place that it has in its file."""
    return (spark.read.text(list(paths) if not isinstance(paths, str) else paths)
            .select(F.col("_metadata.file_path").alias("path"), "value",
                    F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("place"))
            .where("value <> ''"))


def file_headers(spark: SparkSession, paths: str | Sequence[str], sep: str = ",") -> DataFrame:
    """``path, header, names``: the first line of every file and its fields.

    They are stored, so that the files are scanned for them once.
    """
    ship_library(spark)
    first = _text_lines(spark, paths).groupBy("path").agg(F.min_by("value", "place").alias("header"))
    return cut_lineage(first.withColumn("names", F.transform(split_fields("header", sep, ""), lambda n: F.coalesce(n, F.lit("")))),
                       "headers")


def _rows_with_headers(spark: SparkSession, paths: str | Sequence[str], headers: DataFrame, sep: str,
                       null_value: str, *columns: str) -> DataFrame:
    """``fields`` of every data line of all files in one scan, with ``columns`` of its file's header.

    A line that repeats its file's header is no data.
    """
    return (_text_lines(spark, paths).join(headers, "path").where("value <> header")
            .select(*columns, split_fields("value", sep, null_value).alias("fields")))


def _by_own_header(spark: SparkSession, paths: str | Sequence[str], headers: DataFrame, sep: str,
                   null_value: str) -> DataFrame:
    """Files with differing headers as one table of text; columns a file lacks are null."""
    found = headers.select(F.posexplode("names").alias("i", "name")).groupBy("name").agg(F.min("i").alias("i"))
    names = [row["name"] for row in found.orderBy("i", "name").collect()]
    rows = _rows_with_headers(spark, paths, headers, sep, null_value, "names")
    return rows.select(*[F.get("fields", F.array_position("names", F.lit(n)).cast("int") - 1).alias(n) for n in names])


def merge_csv_tables(spark: SparkSession, paths: str | Sequence[str],
                     columns: dict[str, str] | None = None, sep: str = ",") -> DataFrame:
    """Union-all of headered CSV files whose columns differ in order or number.

    Columns are combined by name, absent ones becoming null.  All files are
    read in one scan, each line with its own file's header; only the column
    names reach the driver.
    """
    return read_table(spark, paths, columns or {}, sep=sep, required=[])


ANNOTATED_COLUMNS = {"sample_id": "string", "asv": "string", "count": "long",
                     "genome_id": "string", "abundance": "double"}


def read_annotated_abundances(spark: SparkSession, paths: str | Sequence[str],
                              sep: str = ",") -> DataFrame:
    """Read annotated ASV abundance files (``sample_id, asv, count, genome_id, abundance``).

    Files written by older tools name the genome-id column ``species``; it is
    renamed to ``genome_id`` when no ``genome_id`` column is present.  Other
    columns pass through as text.
    """
    df = read_table(spark, paths, {**ANNOTATED_COLUMNS, "species": "string"}, sep=sep,
                    required=["sample_id", "asv", "count"])
    if "genome_id" not in df.columns and "species" in df.columns:
        df = df.withColumnRenamed("species", "genome_id")
    return require_columns(df, ["sample_id", "asv", "count", "genome_id", "abundance"],
                           "annotated abundances")


def read_count_matrix(spark: SparkSession, paths: str | Sequence[str], id_col: str = "asv",
                      sep: str = ",") -> DataFrame:
    """Read exported ASV-by-sample count matrices as long ``asv, sample_id, count`` rows.

    The header names the samples, exactly as written: leading zeros stay, and
    ids may differ in case only.  Every cell becomes one row, zeros included;
    columns without a name are row indexes.  Each file keeps its own samples,
    of which there may be any number: cells find their sample by its place.
    """
    headers = file_headers(spark, paths, sep)
    if not headers.where(~F.array_contains("names", id_col)).isEmpty():
        raise MissingColumnsError(f"count matrix must contain columns {id_col}")
    files = headers.select("path", "header", (F.array_position("names", F.lit(id_col)).cast("int") - 1).alias("id_at"))
    samples = (headers.select("path", F.posexplode("names").alias("i", "sample_id"))
               .where((F.col("sample_id") != "") & (F.col("sample_id") != id_col)))
    cells = (_rows_with_headers(spark, paths, files, sep, "NA", "path", "id_at")
             .select("path", F.get("fields", F.col("id_at")).alias(id_col), F.posexplode("fields").alias("i", "cell")))
    return cells.join(samples, ["path", "i"]).select(id_col, "sample_id", F.col("cell").try_cast("long").alias("count"))


def run_melt_counts(spark: SparkSession, paths: str | Sequence[str], out_path: str, sep: str = ",") -> DataFrame:
    """Write exported count matrices as one long count table, the input of the annotation job."""
    read_count_matrix(spark, paths, sep=sep).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)

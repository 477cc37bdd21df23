"""Folders of files as DataFrames of ``path, modification_time, length, content``.

Spark's ``binaryFile`` source reads each file into one row, but gives no row
for a zero-length file (such a file yields no input split).  Jobs that must
report empty downloads add them from a file-system listing, which holds only
names, sizes and times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a file and not a folder, on any file system Spark reads."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(at).isFile()


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``path, modification_time, length`` of every file under ``folder``.

    Listed through Hadoop's FileSystem API, so it works for any file system
    Spark reads and, unlike the ``binaryFile`` source, also sees empty files.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    entries = fs.listFiles(root, True)
    rows = []
    while entries.hasNext():
        status = entries.next()
        rows.append((status.getPath().toString(), status.getModificationTime(), status.getLen()))
    listing = spark.createDataFrame(rows, "path string, mtime long, length long")
    return listing.select("path", F.timestamp_millis("mtime").alias("modification_time"),
                          "length")


def read_binary_folder(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Every file under ``folder`` (optionally matching ``glob``) as one row,
    zero-length files included with empty content."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(folder).withColumnRenamed("modificationTime", "modification_time")
    listing = list_folder(spark, folder)
    if glob:
        pattern = glob.replace(".", r"\.").replace("*", ".*").replace("?", ".")
        listing = listing.where(F.regexp_extract("path", r"([^/]*)$", 1).rlike(f"^{pattern}$"))
    empty = (listing.where(F.col("length") == 0)
             .join(files.select("path"), "path", "left_anti")
             .withColumn("content", F.lit(b"").cast("binary")))
    return files.select("path", "modification_time", "length", "content").unionByName(
        empty.select("path", "modification_time", "length", "content"))

"""Session helpers: building a session and finding shared scratch space.

Jobs that cut lineage or keep streaming state write to the folder the cluster
names in ``spark.checkpoint.dir``.  Only when that setting is absent do we fall
back to a folder under the SQL warehouse, which on a cluster is shared storage.
"""

from __future__ import annotations

import os
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "taxaframe", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs rely on.

    Adaptive execution stays on so that shuffle partitions are coalesced and
    skewed join partitions are split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from the session: the SparkContext's checkpoint folder, else the
    ``spark.checkpoint.dir`` setting.  When neither is set, a folder under the
    warehouse location is used and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_taxaframe_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Materialise ``df`` as a Parquet table under the shared checkpoint folder.

    Used where a plan is read more than once and must give the same rows each
    time, or where an iterative plan would otherwise grow without bound.  The
    table is written once (an RDD checkpoint of an uncached plan would compute
    it twice) and, living on shared storage, survives the loss of executors.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def spread_tasks(spark: SparkSession) -> int:
    """Tasks for rows that take long each: a few per core of the cluster."""
    return max(8, 4 * spark.sparkContext.defaultParallelism)


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session.

    Operators that run Python on executors (archive and gzip readers, the
    per-sample simulation, the batch edit distance) refer to functions of this
    package.  Where the checkpoint folder is on a local file system (a single
    machine), the package is zipped there once per application and added with
    ``addPyFile``; on a cluster the package is expected to be installed with
    the job (for instance through ``--py-files``).
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    _SHIPPED.add(sc.applicationId)
    root = checkpoint_root(spark)
    local = root[len("file:"):] if root.startswith("file:") else root
    if not local.startswith("/"):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    os.makedirs(local, exist_ok=True)
    target = os.path.join(local, f"taxaframe-{uuid.uuid4().hex}.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(target)

"""Spark session helpers and the shared output folders jobs write to."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "stratum.output.dir"


def build_session(master: str | None = None, app_name: str = "stratum",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job relies on.

    UTC session time zone (timestamps are stored without a zone), ANSI mode,
    adaptive execution with skew-join handling, and Arrow for pandas exchange.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``. Only when that setting is
    missing in a local session, as in tests, is a fresh folder created here; on a
    cluster that is an error, since executors could not read the folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        current = tempfile.mkdtemp(prefix="stratum-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    if not (hasattr(sc, "getCheckpointDir") and sc.getCheckpointDir()):
        sc.setCheckpointDir(current)
    return current


SHIPPED_KEY = "stratum.code.shipped"


def ship_code(spark: SparkSession) -> None:
    """Make this package importable on every Python worker, once per context.

    Jobs that run pandas UDFs pickle functions defined here, so executors
    must import ``stratum``. Installed copies on the executors are enough;
    otherwise the package is zipped once and added with ``addPyFile``, the
    same mechanism as ``--py-files``.
    """
    sc = spark.sparkContext
    if sc.getConf().get(SHIPPED_KEY, None) == "1" or spark.conf.get(SHIPPED_KEY, None) == "1":
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="stratum-code-"), "stratum.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    spark.conf.set(SHIPPED_KEY, "1")


def output_root(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write.

    ``stratum.output.dir`` when set, else a ``stratum-output`` folder beside
    the checkpoint data, so that on a cluster it is shared storage too.
    """
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        root = ensure_checkpoint_dir(spark).rstrip("/") + "/stratum-output"
        spark.conf.set(OUTPUT_DIR_KEY, root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; nothing existing is overwritten."""
    return f"{output_root(spark).rstrip('/')}/{job}/run-{uuid.uuid4().hex[:12]}"


def table_folder(spark: SparkSession, job: str, name: str) -> str:
    """A stable folder for a table that a job maintains across runs."""
    return f"{output_root(spark).rstrip('/')}/{job}/{name}"


def input_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """A stable folder per job and input location, so reruns resume and merge."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return table_folder(spark, job, f"input-{tag}")


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so the path can be used with os functions."""
    return path[5:] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path exists and is a folder, through Hadoop's file system API."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


__all__ = ["is_folder", "build_session", "ensure_checkpoint_dir", "ship_code", "output_root", "run_folder",
           "table_folder", "input_folder", "path_exists", "local_path"]

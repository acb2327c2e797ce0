"""Session settings and the shared working folder for written tables."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", partitions: int = 8, app: str = "wenfen") -> SparkSession:
    """A session configured the way the library's jobs expect (UTC, AQE, Arrow)."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The folder that the driver and all executors share: the session's checkpoint folder.

    A cluster names it in `spark.checkpoint.dir`; without that setting there is
    no folder every executor can read, so the call fails. A local session has
    one machine only and gets a fresh temporary folder instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured and not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="wenfen-"))
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def file_system(spark: SparkSession, path: str):
    """(Hadoop file system of a path, the path as a Hadoop Path)."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared root."""
    path = f"{shared_root(spark)}/wenfen/{job}/{uuid.uuid4().hex}"
    fs, where = file_system(spark, path)
    if not fs.mkdirs(where):
        raise OSError(f"cannot create {path}")
    return path


def stored(df: DataFrame, job: str) -> DataFrame:
    """The same rows as a written table under the shared root.

    Cuts lineage like a checkpoint, survives lost executors, and gives later
    joins the true size; a checkpoint keeps the plan's estimate, which grows
    with every joined round of an iteration.
    """
    path = f"{run_folder(df.sparkSession, job)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per SparkContext).

    Executors unpickle the Arrow UDFs defined here, so they need the package
    on their path. It is zipped in memory, written below the shared root
    through the Hadoop FileSystem API (local or cluster storage alike), and
    added with `addPyFile`.
    """
    sc = spark.sparkContext
    if getattr(sc, "_wenfen_shipped", False):
        return
    import io
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    target = f"{shared_root(spark)}/wenfen/package/{uuid.uuid4().hex}/wenfen.zip"
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, False)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    sc._wenfen_shipped = True

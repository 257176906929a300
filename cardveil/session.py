"""Session settings and the shared work folder.

Jobs that materialize intermediate results (checkpoints, staged outputs,
token-map versions) put them under the cluster's shared checkpoint folder,
read from ``spark.checkpoint.dir``. A folder is only invented when the
setting is absent and Spark runs in local mode (tests, a laptop).
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings a job on this library expects; sized for large clusters, with AQE
# coalescing small partitions and splitting skewed join partitions at runtime.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def local_session(app_name: str = "cardveil", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests (UI off, UTC, AQE on)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged data.

    Taken from ``spark.checkpoint.dir``. When it is unset and the session is
    local, a temporary folder is created and registered as the checkpoint
    folder; on a cluster an unset value is an error, because a machine-local
    folder is not visible to the executors.
    """
    conf = spark.sparkContext.getConf()
    base = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if base:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(base)
        return base.rstrip("/")
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    base = tempfile.mkdtemp(prefix="cardveil-")
    spark.conf.set("spark.checkpoint.dir", base)
    spark.sparkContext.setCheckpointDir(base)
    return base


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder for one run of one job under the shared folder."""
    return f"{shared_dir(spark)}/cardveil-runs/{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED_CONF = "spark.cardveil.shippedTo"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, as ``--py-files`` would.

    Needed only by operators that run Python on the executors (the batched
    token provider). The package is zipped once per session, copied into the
    shared folder and added with ``addPyFile``.
    """
    if spark.conf.get(_SHIPPED_CONF, None):
        return
    root = os.path.dirname(os.path.abspath(__file__))
    build = tempfile.mkdtemp(prefix="cardveil-package-")
    local = os.path.join(build, "cardveil.zip")
    with zipfile.ZipFile(local, "w") as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    target = f"{new_run_dir(spark, 'package')}/cardveil.zip"
    jvm = spark.sparkContext._jvm
    dest = jvm.org.apache.hadoop.fs.Path(target)
    fs = dest.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.copyFromLocalFile(False, True, jvm.org.apache.hadoop.fs.Path(local), dest)
    spark.sparkContext.addPyFile(target)
    spark.conf.set(_SHIPPED_CONF, target)

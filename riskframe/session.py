"""Session construction and the shared working folder of a job."""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_WORKSPACE_CONF = "riskframe.workspace"


def build_session(master: str | None = None, app_name: str = "riskframe",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured for the jobs of this package.

    Adaptive execution re-plans joins and coalesces or splits skewed shuffle
    partitions at run time; the session clock is UTC so that any display of a
    timestamp matches the UTC instants the jobs compute with.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session. Only a local session without one gets a fresh
    folder of its own; a cluster session without one is a configuration error,
    because a machine-local folder does not survive the loss of an executor.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
    if not d:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        d = tempfile.mkdtemp(prefix="riskframe-ckpt-")
        spark.sparkContext.setCheckpointDir(d)
    return d


def workspace(spark: SparkSession, *parts: str) -> str:
    """Folder for the tables a job writes.

    ``riskframe.workspace`` when set, otherwise a ``riskframe`` folder under the
    checkpoint folder.
    """
    root = spark.conf.get(_WORKSPACE_CONF, None)
    if not root:
        base = checkpoint_dir(spark)
        root = base.rstrip("/") + "/riskframe"
        spark.conf.set(_WORKSPACE_CONF, root)
    return "/".join([root.rstrip("/"), *parts]) if parts else root


def table_path(data_dir: str, name: str) -> str:
    """Path of a Parquet table stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def stream_path(path: str) -> str:
    """The same path as a pattern that only it matches: file streams take a single file only by a pattern."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def _input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Digest of every file under ``paths``: name, length and modification time."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    entries = []
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        fs = hp.getFileSystem(conf)
        if not fs.exists(hp):
            entries.append(f"{p}:missing")
            continue
        files = fs.listFiles(hp, True)
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(entries)).encode()).hexdigest()[:16]


def materialized(spark: SparkSession, name: str, inputs: list[str], build: Callable[[], DataFrame]) -> DataFrame:
    """A table built from ``inputs`` once and reused while the inputs are unchanged.

    The table is written under ``materialized/<name>/<digest>`` in the
    workspace, where the digest covers the package version and every input
    file's name, length and modification time. A complete earlier write (its
    ``_SUCCESS`` marker present) is read back instead of rebuilding; reading a
    written table also cuts the lineage of the jobs that use it.
    """
    from riskframe import __version__
    key = hashlib.sha1(f"{__version__}:{_input_fingerprint(spark, inputs)}".encode()).hexdigest()[:16]
    path = workspace(spark, "materialized", name, key)
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    if not done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)

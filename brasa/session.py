"""Spark session defaults for the jobs, and the shared folder for intermediate tables."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session clock (timestamps are wall-clock
# values without zone), adaptive execution for skewed joins and small shuffles.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the job settings to an existing session."""
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)
    return spark


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Tables written inside the block are planned with another value of a Spark SQL setting."""
    before = spark.conf.get(name)
    if before == value:  # set already, maybe by another thread that will set it back
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Intermediate tables, model files and stream progress are written under it, so
    that they survive the loss of any executor.
    On a local master with no folder set, a new scratch folder is made and set,
    as single-machine runs and tests need; a cluster must name its own.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
    if not path and sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="brasa-checkpoint-")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return path.rstrip("/")


def shared_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir`` itself. Spark makes a new one in it for
    every application; what later applications should find lies beside those."""
    return (spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)).rstrip("/")


def on_store(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and the path as it takes it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark can reach."""
    store, path = on_store(spark, path)
    return store.exists(path)


_scratch = threading.local()


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job (under
    the current ``scratch_scope`` when one is open)."""
    base = getattr(_scratch, "root", None) or f"{checkpoint_root(spark)}/brasa"
    return f"{base}/{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession, name: str) -> Iterator[str]:
    """Folders made by ``fresh_path`` inside the block go under one new folder,
    removed when the block ends: for staged tables whose results have been written
    elsewhere by then, such as those of one stream micro-batch."""
    root = fresh_path(spark, name)
    previous = getattr(_scratch, "root", None)
    _scratch.root = root
    try:
        yield root
    finally:
        _scratch.root = previous
        store, path = on_store(spark, root)
        store.delete(path, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` checkpointed to the shared checkpoint folder (eagerly), so later reads
    start from stored rows and a lost executor costs a re-read, not a re-run."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()

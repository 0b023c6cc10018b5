"""Versions of the audited records: a whole base table and small changes on top of it.

A few actions change a few records, so only these are written. Reading a version joins the
latest change of each record to the base below; compacting writes a new base, after which
reads are cheap again. A log names the versions in order. Its entry is written last and makes
a version exist, and nothing is ever altered, so every version stays readable by name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from brasa.operators.records import STATE_COLUMNS, replay_actions
from brasa.session import path_exists

_LOG = "seq long, version string, kind string, folder string"
CHANGED = [*STATE_COLUMNS, "actions"]  # row_id and what actions change


def versions(spark: SparkSession, root: str) -> list[Row]:
    """The log: one entry per version or compaction, oldest first."""
    if not path_exists(spark, f"{root}/log"):
        return []
    return spark.read.schema(_LOG).parquet(f"{root}/log").orderBy("seq").collect()


def _commit(rows: DataFrame, root: str, version: str, kind: str, log: list[Row]) -> None:
    spark, folder = rows.sparkSession, f"{kind}-{uuid.uuid4().hex}"
    rows.write.parquet(f"{root}/{folder}")
    seq = log[-1].seq + 1 if log else 0
    spark.createDataFrame([(seq, version, kind, folder)], _LOG).coalesce(1).write.mode("append").parquet(f"{root}/log")


def create_records(audited: DataFrame, root: str, version: str) -> None:
    """Store audited records as the first version under ``root``. Does nothing if it is there."""
    log = versions(audited.sparkSession, root)
    if not log:
        _commit(audited.withColumn("actions", F.lit(0).cast("long")), root, version, "base", log)


def read_version(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """All records as they were in ``version``, or in the latest one."""
    log = versions(spark, root)
    upto = [e for e in log if version in (None, e.version)]
    if not upto:
        raise ValueError(f"no version {version!r} in {root}")
    log = [e for e in log if e.seq <= upto[-1].seq]
    start = max(i for i, e in enumerate(log) if e.kind == "base")
    base = spark.read.parquet(f"{root}/{log[start].folder}")
    changes = None
    for entry in log[start + 1:]:
        rows = spark.read.parquet(f"{root}/{entry.folder}").select("row_id", F.struct(F.lit(entry.seq).alias("seq"), *CHANGED[1:]).alias("new"))
        changes = rows if changes is None else changes.unionByName(rows)
    if changes is None:
        return base
    latest = changes.groupBy("row_id").agg(F.max_by("new", "new.seq").alias("new"))
    changed = F.col("new").isNotNull()
    return base.join(latest, "row_id", "left").select(*[
        F.when(changed, F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) if c in CHANGED[1:] else F.col(c) for c in base.columns])


def apply_actions(spark: SparkSession, root: str, actions: DataFrame, version: str) -> None:
    """Make ``version`` from the latest one by soft deletes and restores, writing only the
    records that they name.

    A version that exists is left alone, so a repeated run changes nothing. Actions that come
    late, after newer ones on the same record, are counted but leave its state as it is.
    """
    log = versions(spark, root)
    if any(e.version == version for e in log):
        return
    named = read_version(spark, root).join(actions.select("row_id").distinct(), "row_id", "left_semi")
    before = named.select("row_id", *STATE_COLUMNS[1:], F.struct(*CHANGED[1:]).alias("before"))
    after = replay_actions(before, actions)
    late = (F.col("before.actions") > 0) & (F.col("updated_at") < F.col("before.updated_at"))
    _commit(after.select("row_id", *[F.when(late, F.col(f"before.{c}")).otherwise(F.col(c)).alias(c) for c in STATE_COLUMNS[1:]],
                         (F.col("before.actions") + F.col("actions")).alias("actions")), root, version, "changes", log)


def compact(spark: SparkSession, root: str) -> None:
    """Write the latest version as a new base."""
    log = versions(spark, root)
    _commit(read_version(spark, root), root, log[-1].version, "base", log)

"""Lifecycle of stored detection records: audit fields, soft delete and restore.

Each operation returns a new snapshot of the whole table; nothing is updated in
place. The state of a record after a chain of actions depends only on its last
action in (``acted_at``, ``action_id``) order, so a replay is one aggregation per
record (``max`` over a struct), not a sequential loop, and a record with a very
long chain costs one partial aggregate per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SOFT_DELETE, RESTORE = "soft_delete", "restore"
STATE_COLUMNS = ["row_id", "is_deleted", "deleted_at", "deleted_by", "updated_at"]


def record_id(key: Column, salt: str) -> Column:
    """A version-4-layout UUID (36 lower-case characters) derived from a key and a salt.

    The value is a hash, so it is the same on every retry of a task and different
    for every key: ids survive the loss of an executor mid-write.
    """
    h = F.sha2(F.concat_ws("|", F.lit(salt), key.cast("string")), 256)
    variant = F.lower(F.conv(
        ((F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 8).cast("string"), 10, 16))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)), F.substring(h, 21, 12))


def audit_columns(records: DataFrame, actor: str, at: dt.datetime, key: str = "row_id",
                  salt: str | None = None) -> DataFrame:
    """Add id, creation, update and deletion audit fields for an actor and time."""
    ts = F.lit(at).cast("timestamp_ntz")
    salt = salt if salt is not None else f"{actor}|{at.isoformat()}"
    return records.withColumns({
        "id": record_id(F.col(key), salt),
        "created_at": ts,
        "created_by": F.lit(actor).cast("string"),
        "updated_at": ts,
        "updated_by": F.lit(actor).cast("string"),
        "deleted_at": F.lit(None).cast("timestamp_ntz"),
        "deleted_by": F.lit(None).cast("string"),
        "is_deleted": F.lit(False),
    })


def _latest(actions: DataFrame, action: str | None, name: str) -> DataFrame:
    a = actions if action is None else actions.filter(F.col("action") == F.lit(action))
    return a.groupBy("row_id").agg(
        F.max(F.struct("acted_at", "action_id", "action", "actor")).alias(name),
        F.count(F.lit(1)).alias(f"{name}_n"))


def soft_delete(audited: DataFrame, actions: DataFrame) -> DataFrame:
    """Mark records with at least one soft-delete action as deleted; remove nothing.

    ``deleted_at`` is the latest such action's time (ties: greater ``action_id``),
    ``deleted_by`` its actor and ``updated_at`` the same time. Actions on unknown
    records are ignored; repeating an action changes nothing.
    """
    sd = _latest(actions, SOFT_DELETE, "sd")
    j = audited.join(sd, "row_id", "left")
    hit = F.col("sd").isNotNull()
    return j.withColumns({
        "is_deleted": hit | F.col("is_deleted"),
        "deleted_at": F.when(hit, F.col("sd.acted_at")).otherwise(F.col("deleted_at")),
        "deleted_by": F.when(hit, F.col("sd.actor")).otherwise(F.col("deleted_by")),
        "updated_at": F.when(hit, F.col("sd.acted_at")).otherwise(F.col("updated_at")),
    }).drop("sd", "sd_n")


def restore_deleted(deleted: DataFrame, actions: DataFrame) -> DataFrame:
    """Clear the deletion of records restored after their latest soft delete.

    ``updated_at`` becomes the time of the latest restore. A restore of a record
    never deleted has no effect.
    """
    sd = _latest(actions, SOFT_DELETE, "sd")
    rs = _latest(actions, RESTORE, "rs")
    j = deleted.join(sd, "row_id", "left").join(rs, "row_id", "left")
    restored = (F.col("is_deleted") & F.col("sd").isNotNull() & F.col("rs").isNotNull()
                & (F.struct("rs.acted_at", "rs.action_id")
                   > F.struct("sd.acted_at", "sd.action_id")))
    return j.withColumns({
        "is_deleted": F.when(restored, F.lit(False)).otherwise(F.col("is_deleted")),
        "deleted_at": F.when(restored, F.lit(None)).otherwise(F.col("deleted_at")),
        "deleted_by": F.when(restored, F.lit(None)).otherwise(F.col("deleted_by")),
        "updated_at": F.when(restored, F.col("rs.acted_at")).otherwise(F.col("updated_at")),
    }).drop("sd", "sd_n", "rs", "rs_n")


def replay_actions(audited: DataFrame, actions: DataFrame) -> DataFrame:
    """Current state of every record after all its actions, in time order.

    The last action decides: a soft delete leaves the record deleted by its actor
    at its time, a restore leaves it active; every action moves ``updated_at``.
    ``actions`` counts the actions applied. Records without actions keep their
    audit state; actions on unknown records are ignored.
    """
    last = _latest(actions, None, "last")
    j = audited.join(last, "row_id", "left")
    acted = F.col("last").isNotNull()
    deleted = F.col("last.action") == F.lit(SOFT_DELETE)
    return j.withColumns({
        "is_deleted": F.when(acted, deleted).otherwise(F.col("is_deleted")),
        "deleted_at": F.when(acted, F.when(deleted, F.col("last.acted_at"))).otherwise(
            F.col("deleted_at")),
        "deleted_by": F.when(acted, F.when(deleted, F.col("last.actor"))).otherwise(
            F.col("deleted_by")),
        "updated_at": F.when(acted, F.col("last.acted_at")).otherwise(F.col("updated_at")),
        "actions": F.coalesce(F.col("last_n"), F.lit(0)).cast("bigint"),
    }).drop("last", "last_n")


def deleted_keys(actions: DataFrame) -> DataFrame:
    """Keys of records whose last action is a soft delete."""
    last = _latest(actions, None, "last")
    return last.filter(F.col("last.action") == F.lit(SOFT_DELETE)).select("row_id")


def active_records(state: DataFrame) -> DataFrame:
    """Records that are not soft-deleted."""
    return state.filter(~F.col("is_deleted"))


def record_export(records: DataFrame, columns: list[str]) -> DataFrame:
    """Each record as one JSON object of the given columns, NULLs written as null."""
    return records.select(
        "row_id",
        F.to_json(F.struct(*columns), {
            "ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}).alias("record"))

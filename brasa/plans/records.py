"""Record lifecycle jobs over the landed detections and the record actions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from brasa import record_versions
from brasa.operators import records as rec
from brasa.plans.common import daily_from_typed, hotspots, record_actions, staged_typed
from brasa.plans.daily_sql import daily_ctes
from brasa.schema import AUDIT_COLUMNS, RAW_TEXT_SCHEMA
from brasa.session import fresh_path

# Actor and time of the initial load that creates the audited records.
LOAD_ACTOR = "carga_inicial"
LOAD_TIME = dt.datetime(2025, 7, 1, 0, 0, 0)
HOTSPOT_COLUMNS = [f.name for f in RAW_TEXT_SCHEMA.fields]

_LATEST = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id
    ORDER BY acted_at DESC, action_id DESC) AS rn FROM record_actions WHERE action = '{a}')
  WHERE rn = 1)"""
SOFT_DELETE_SQL = f"""
WITH sd AS {_LATEST.format(a='soft_delete')}
SELECT h.row_id, sd.row_id IS NOT NULL AS is_deleted, sd.acted_at AS deleted_at,
       sd.actor AS deleted_by, coalesce(sd.acted_at, TIMESTAMP '2025-07-01 00:00:00') AS updated_at
FROM hotspots h LEFT JOIN sd ON h.row_id = sd.row_id"""
RESTORE_DELETED_SQL = f"""
WITH sd AS {_LATEST.format(a='soft_delete')}, rs AS {_LATEST.format(a='restore')},
j AS (
  SELECT h.row_id, sd.acted_at AS sd_at, sd.actor AS sd_by, rs.acted_at AS rs_at,
         sd.row_id IS NOT NULL AND rs.row_id IS NOT NULL
           AND (rs.acted_at > sd.acted_at
                OR (rs.acted_at = sd.acted_at AND rs.action_id > sd.action_id)) AS restored
  FROM hotspots h LEFT JOIN sd ON h.row_id = sd.row_id LEFT JOIN rs ON h.row_id = rs.row_id)
SELECT row_id,
  CASE WHEN restored THEN false ELSE sd_at IS NOT NULL END AS is_deleted,
  CASE WHEN restored THEN NULL ELSE sd_at END AS deleted_at,
  CASE WHEN restored THEN NULL ELSE sd_by END AS deleted_by,
  CASE WHEN restored THEN rs_at ELSE coalesce(sd_at, TIMESTAMP '2025-07-01 00:00:00') END
    AS updated_at
FROM j"""
_LAST = """l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id
    ORDER BY acted_at DESC, action_id DESC) AS rn, count(*) OVER (PARTITION BY row_id) AS n
  FROM record_actions) WHERE rn = 1)"""
RECORD_STATE_REPLAY_SQL = f"""
WITH {_LAST}
SELECT h.row_id, coalesce(l.action = 'soft_delete', false) AS is_deleted,
  CASE WHEN l.action = 'soft_delete' THEN l.acted_at END AS deleted_at,
  CASE WHEN l.action = 'soft_delete' THEN l.actor END AS deleted_by,
  coalesce(l.acted_at, TIMESTAMP '2025-07-01 00:00:00') AS updated_at,
  CAST(coalesce(l.n, 0) AS BIGINT) AS actions
FROM hotspots h LEFT JOIN l ON h.row_id = l.row_id"""
ACTIVE_RECORDS_SQL = f"""
WITH {_LAST}
SELECT h.row_id FROM hotspots h LEFT JOIN l ON h.row_id = l.row_id
WHERE coalesce(l.action, '') <> 'soft_delete'"""
ACTIVE_DAILY_ROLLUP_SQL = daily_ctes(source_cte=f"""active_h AS (
  SELECT * FROM hotspots WHERE row_id NOT IN (
    SELECT row_id FROM (SELECT *, row_number() OVER (PARTITION BY row_id
      ORDER BY acted_at DESC, action_id DESC) AS rn FROM record_actions)
    WHERE rn = 1 AND action = 'soft_delete'))""") + """
SELECT Data, Municipio, FRP, RiscoFogo, DiaSemChuva, Precipitacao, Latitude, Longitude,
       Categoria_Risco FROM daily"""


def _audited(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.audit_columns(hotspots(spark, tables_dir), LOAD_ACTOR, LOAD_TIME)


def audit_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed detection with an id and audit fields of the initial load."""
    return _audited(spark, tables_dir).select("row_id", *AUDIT_COLUMNS)


def soft_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records marked deleted by their soft-delete actions; none removed."""
    out = rec.soft_delete(_audited(spark, tables_dir), record_actions(spark, tables_dir))
    return out.select(*rec.STATE_COLUMNS)


def restore_deleted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deletions cleared where a restore follows the latest soft delete."""
    actions = record_actions(spark, tables_dir)
    deleted = rec.soft_delete(_audited(spark, tables_dir), actions)
    return rec.restore_deleted(deleted, actions).select(*rec.STATE_COLUMNS)


def replayed_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.replay_actions(_audited(spark, tables_dir), record_actions(spark, tables_dir))


def record_state_replay(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Current audit state of every record after replaying all actions.

    Under ``root`` (else in a new folder) the records are stored as version ``loaded`` and, with
    the changed ones added, ``replayed``. The state is read back; both versions stay readable.
    """
    root = root or fresh_path(spark, "audited_records")
    record_versions.create_records(_audited(spark, tables_dir), root, "loaded")
    record_versions.apply_actions(spark, root, record_actions(spark, tables_dir), "replayed")
    return record_versions.read_version(spark, root, "replayed").select(*rec.STATE_COLUMNS, "actions")


def active_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that are not soft-deleted, restored ones included."""
    return rec.active_records(replayed_state(spark, tables_dir)).select("row_id")


def record_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each audited record as one JSON object, NULLs included."""
    state = replayed_state(spark, tables_dir)
    return rec.record_export(state, HOTSPOT_COLUMNS + AUDIT_COLUMNS)


def active_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strict daily table computed only from records that are not soft-deleted."""
    lines = hotspots(spark, tables_dir).join(
        rec.deleted_keys(record_actions(spark, tables_dir)), "row_id", "left_anti")
    return daily_from_typed(staged_typed(lines))


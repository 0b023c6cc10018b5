"""Shared building blocks of the jobs: typed detections and the daily tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brasa.operators.repair import repaired_detections
from brasa.operators.rollup import daily_rollup, with_risk_category
from brasa.schema import DAILY_KEYS, RAW_TEXT_SCHEMA
from brasa.sinks import stage_table
from brasa.sources.detections import read_table, typed_detections


def hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed lines, under their fixed schema."""
    return spark.read.schema(RAW_TEXT_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/hotspots.parquet")


def landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_files")


def record_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "record_actions")


def typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed detections of all landed lines."""
    return typed_detections(hotspots(spark, tables_dir))


def staged_typed(lines: DataFrame) -> DataFrame:
    """Typed detections of landed lines, parsed once and stored for jobs that read
    them in several branches (every repair mode but ``off``)."""
    return stage_table(typed_detections(lines), "typed_detections")


def daily_from_typed(typed_df: DataFrame, mode: str = "strict",
                     scope: list[str] | None = None, risk: bool = True,
                     matched: DataFrame | None = None) -> DataFrame:
    """Daily table (with risk class) of typed detections under a repair mode.

    ``scope`` adds keys to every step: with ``["source_file"]`` donors come only
    from the recipient's own file and groups are per file. ``matched`` are
    the invalid detections with the donors found before.
    """
    keys = list(scope or []) + DAILY_KEYS
    rows = repaired_detections(typed_df, mode=mode, scope=keys, matched=matched)
    # The daily table is far smaller than the detections and is read again by the
    # table-wide bounds and every window, so it is stored once instead of the
    # repair being planned and run again for each of them.
    daily = stage_table(daily_rollup(rows, keys), "daily")
    return with_risk_category(daily) if risk else daily


def daily_table(spark: SparkSession, tables_dir: str, mode: str = "strict",
                scope: list[str] | None = None, risk: bool = True) -> DataFrame:
    lines = hotspots(spark, tables_dir)
    t = typed_detections(lines) if mode == "off" else staged_typed(lines)
    return daily_from_typed(t, mode, scope, risk)

"""Repair jobs: donor search, nearest donor, sentinel fill and the repaired union."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brasa.operators import repair as ops
from brasa.operators.quality import validity_split
from brasa.plans.common import hotspots, staged_typed
from brasa.plans.daily_sql import repair_ctes
from brasa.session import fresh_path

_REPAIRED_COLS = ("row_id, source_file, line_no, DataHora, Data, Satelite, Pais, Estado, "
                  "Municipio, Bioma, DiaSemChuva, Precipitacao, RiscoFogo, FRP, Latitude, "
                  "Longitude, donor_row_id, distance_km")

DONOR_CANDIDATES_SQL = repair_ctes() + """
SELECT r.row_id AS recipient_row_id, CAST(count(*) AS BIGINT) AS candidates
FROM recips r JOIN valid_rows d ON r.Data = d.Data AND r.Municipio = d.Municipio
GROUP BY r.row_id"""
NEAREST_DONOR_SQL = repair_ctes() + "\nSELECT recipient_row_id, donor_row_id, km FROM nearest"
RADIUS_MATCH_SQL = repair_ctes() + "\nSELECT recipient_row_id, donor_row_id, km FROM matched"
SENTINEL_FILL_SQL = repair_ctes() + (
    "\nSELECT row_id, DiaSemChuva, Precipitacao, RiscoFogo, FRP FROM repaired")
SPATIAL_REPAIR_SQL = repair_ctes() + f"\nSELECT {_REPAIRED_COLS} FROM repaired"
UNREPAIRABLE_ROWS_SQL = repair_ctes() + """
SELECT row_id FROM recips WHERE row_id NOT IN (SELECT recipient_row_id FROM matched)"""
UNION_VALID_REPAIRED_SQL = repair_ctes() + """
SELECT row_id, 'valid' AS origin FROM valid_rows
UNION ALL SELECT row_id, 'repaired' FROM literal_rep"""


def _split(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    # Donors and recipients both come from one staged parse of the lines.
    return validity_split(staged_typed(hotspots(spark, tables_dir)))


def donor_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per invalid detection, how many valid detections share its date and municipality."""
    donors, recipients = _split(spark, tables_dir)
    return ops.donor_candidates(donors, recipients)


def nearest_donor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per invalid detection with candidates, the nearest valid one, however far."""
    donors, recipients = _split(spark, tables_dir)
    return ops.nearest_donors(donors, recipients).select("recipient_row_id", "donor_row_id", "km")


def radius_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest donors that lie within 5 km of their recipient."""
    donors, recipients = _split(spark, tables_dir)
    return ops.radius_match(donors, recipients).select("recipient_row_id", "donor_row_id", "km")


def spatial_repair(spark: SparkSession, tables_dir: str, unrepaired: str | None = None) -> DataFrame:
    """Invalid detections repaired from their nearest donor within 5 km. Those that no donor
    can repair are stored in the new folder ``unrepaired``."""
    matched = ops.with_donors(*_split(spark, tables_dir))
    ops.unrepairable_rows(matched).write.parquet(unrepaired or fresh_path(spark, "unrepaired"))
    return ops.spatial_repair(matched)


def sentinel_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four measures of each repaired detection after the -999 fill."""
    return spatial_repair(spark, tables_dir).select(
        "row_id", "DiaSemChuva", "Precipitacao", "RiscoFogo", "FRP")


def unrepairable_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid detections that no donor within 5 km can repair."""
    return ops.unrepairable_rows(ops.with_donors(*_split(spark, tables_dir))).select("row_id")


def union_valid_repaired(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid detections plus complete repaired ones, with their origin."""
    donors, recipients = _split(spark, tables_dir)
    repaired = ops.spatial_repair(ops.with_donors(donors, recipients))
    return ops.union_valid_repaired(donors, repaired.drop("donor_row_id", "distance_km")).select(
        "row_id", "origin")

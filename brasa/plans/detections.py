"""Jobs over single landed lines: typing, validation, profiles and header checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brasa.functions.geo import haversine_km
from brasa.operators import quality
from brasa.operators.repeats import repeated_detections as _repeated_detections
from brasa.operators.rollup import row_count_profile as _row_count_profile
from brasa.plans.common import hotspots, landing_files, typed
from brasa.schema import DETECTION_COLUMNS
from brasa.session import fresh_path
from brasa.sinks import stage_table
from brasa.sources import detections as src
from brasa.sources.headers import header_check

# DuckDB SQL stating the typed detections, shared by the SQL statements below.
TYPED_DETECTIONS_SQL = r"""
typed AS (
  SELECT row_id, source_file, line_no,
    CASE WHEN regexp_full_match(DataHora,
              '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}|\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
         THEN try_strptime(substr(DataHora, 1, 4) || '-' || substr(DataHora, 6, 2) || '-'
                           || substr(DataHora, 9, 2) || ' ' || substr(DataHora, 12, 8),
                           '%Y-%m-%d %H:%M:%S') END AS DataHora,
    nullif(Satelite, '') AS Satelite, nullif(Pais, '') AS Pais, nullif(Estado, '') AS Estado,
    nullif(Municipio, '') AS Municipio, nullif(Bioma, '') AS Bioma,
    {num_DiaSemChuva} AS DiaSemChuva, {num_Precipitacao} AS Precipitacao,
    {num_RiscoFogo} AS RiscoFogo, {num_FRP} AS FRP,
    {num_Latitude} AS Latitude, {num_Longitude} AS Longitude
  FROM hotspots
),
typed_d AS (
  SELECT row_id, source_file, line_no, DataHora, CAST(DataHora AS DATE) AS Data,
         Satelite, Pais, Estado, Municipio, Bioma, DiaSemChuva, Precipitacao, RiscoFogo, FRP,
         Latitude, Longitude,
         coalesce(Pais = 'Brasil' AND Bioma = 'Amazônia' AND DataHora IS NOT NULL
                  AND Satelite IS NOT NULL AND DiaSemChuva >= 0 AND Precipitacao >= 0
                  AND RiscoFogo >= 0 AND FRP >= 0 AND Latitude IS NOT NULL
                  AND Longitude IS NOT NULL, false) AS valid
  FROM typed
)
"""
REPEATED_DETECTIONS_SQL = f"""
WITH landed AS (SELECT source_file, min(arrived_at) AS arrived_at FROM landing_files GROUP BY source_file),
ranked AS (
  SELECT row_id, source_file, first_value(row_id) OVER w AS original_row_id, first_value(source_file) OVER w AS file
  FROM hotspots LEFT JOIN landed USING (source_file)
  WINDOW w AS (PARTITION BY {', '.join(f"nullif({c}, '')" for c in DETECTION_COLUMNS)}
               ORDER BY arrived_at NULLS LAST, source_file, line_no, row_id))
SELECT row_id, original_row_id, source_file <> file AS other_file FROM ranked WHERE row_id <> original_row_id"""


def _sql_number(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*') "
            f"THEN CAST(regexp_extract({c}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') AS DOUBLE) END")


def _typed_cte() -> str:
    text = TYPED_DETECTIONS_SQL
    for c in ["DiaSemChuva", "Precipitacao", "RiscoFogo", "FRP", "Latitude", "Longitude"]:
        text = text.replace("{num_%s}" % c, _sql_number(c))
    return "WITH " + text


TYPED_CTE_SQL = _typed_cte()

TYPED_DETECTION_SCAN_SQL = TYPED_CTE_SQL + """
SELECT row_id, source_file, line_no, DataHora, Data, Satelite, Pais, Estado, Municipio, Bioma,
       DiaSemChuva, Precipitacao, RiscoFogo, FRP, Latitude, Longitude FROM typed_d"""
COERCE_COORDINATES_SQL = TYPED_CTE_SQL + "SELECT row_id, Latitude, Longitude FROM typed_d"
DETECTION_DATE_SQL = TYPED_CTE_SQL + "SELECT row_id, DataHora, Data FROM typed_d"
REGION_FILTER_SQL = TYPED_CTE_SQL + (
    "SELECT row_id FROM typed_d WHERE Pais = 'Brasil' AND Bioma = 'Amazônia'")
REQUIRED_NOT_NULL_SQL = TYPED_CTE_SQL + """
SELECT row_id FROM typed_d WHERE DataHora IS NOT NULL AND Satelite IS NOT NULL
  AND DiaSemChuva IS NOT NULL AND Precipitacao IS NOT NULL AND RiscoFogo IS NOT NULL
  AND FRP IS NOT NULL AND Latitude IS NOT NULL AND Longitude IS NOT NULL"""
NON_NEGATIVE_MEASURES_SQL = TYPED_CTE_SQL + """
SELECT row_id FROM typed_d
WHERE DiaSemChuva >= 0 AND Precipitacao >= 0 AND RiscoFogo >= 0 AND FRP >= 0"""
VALIDITY_SPLIT_SQL = TYPED_CTE_SQL + "SELECT row_id, source_file, line_no, valid FROM typed_d"
SENTINEL_MASK_SQL = TYPED_CTE_SQL + """
SELECT row_id, CASE WHEN RiscoFogo <> -999 THEN RiscoFogo END AS RiscoFogo,
       CASE WHEN DiaSemChuva <> -999 THEN DiaSemChuva END AS DiaSemChuva,
       CASE WHEN Precipitacao <> -999 THEN Precipitacao END AS Precipitacao, FRP
FROM typed_d"""
DROP_INCOMPLETE_ROWS_SQL = TYPED_CTE_SQL + """
SELECT row_id FROM typed_d WHERE DataHora IS NOT NULL AND Data IS NOT NULL
  AND Satelite IS NOT NULL AND Pais IS NOT NULL AND Estado IS NOT NULL
  AND Municipio IS NOT NULL AND Bioma IS NOT NULL AND DiaSemChuva IS NOT NULL
  AND Precipitacao IS NOT NULL AND RiscoFogo IS NOT NULL AND FRP IS NOT NULL
  AND Latitude IS NOT NULL AND Longitude IS NOT NULL"""
SCHEMA_VALIDATION_SQL = TYPED_CTE_SQL + """
SELECT row_id, len(reasons) = 0 AS accepted, reasons FROM (
  SELECT row_id, list_filter([
    CASE WHEN DataHora IS NULL THEN 'DataHora' END,
    CASE WHEN Satelite IS NULL THEN 'Satelite' END,
    CASE WHEN coalesce(Pais <> 'Brasil', true) THEN 'Pais' END,
    CASE WHEN coalesce(Bioma <> 'Amazônia', true) THEN 'Bioma' END,
    CASE WHEN coalesce(DiaSemChuva < 0, true) THEN 'DiaSemChuva' END,
    CASE WHEN coalesce(Precipitacao < 0, true) THEN 'Precipitacao' END,
    CASE WHEN coalesce(RiscoFogo < 0, true) THEN 'RiscoFogo' END,
    CASE WHEN coalesce(FRP < 0, true) THEN 'FRP' END,
    CASE WHEN Latitude IS NULL THEN 'Latitude' END,
    CASE WHEN Longitude IS NULL THEN 'Longitude' END], lambda x: x IS NOT NULL) AS reasons
  FROM typed_d)"""
ROW_COUNT_PROFILE_SQL = TYPED_CTE_SQL + """
SELECT f.source_file, CAST(count(t.row_id) AS BIGINT) AS rows,
       CAST(count(t.row_id) FILTER (WHERE NOT t.valid) AS BIGINT) AS invalid_rows
FROM landing_files f LEFT JOIN typed_d t ON t.source_file = f.source_file
GROUP BY f.source_file"""
HAVERSINE_DISTANCE_SQL = TYPED_CTE_SQL + """
SELECT a.row_id, b.row_id AS next_row_id,
  2 * 6371 * asin(sqrt(least(1.0,
    pow(sin(radians(b.Latitude - a.Latitude) / 2), 2)
    + cos(radians(a.Latitude)) * cos(radians(b.Latitude))
      * pow(sin(radians(b.Longitude - a.Longitude) / 2), 2)))) AS km
FROM typed_d a JOIN typed_d b ON a.source_file = b.source_file AND b.line_no = a.line_no + 1
WHERE a.Latitude IS NOT NULL AND a.Longitude IS NOT NULL
  AND b.Latitude IS NOT NULL AND b.Longitude IS NOT NULL"""
FILE_HEADER_CHECK_SQL = """
WITH h AS (
  SELECT source_file, starts_with(header, chr(65279)) AS has_bom,
         string_split(CASE WHEN starts_with(header, chr(65279)) THEN substr(header, 2)
                           ELSE header END, ',') AS names
  FROM landing_files),
e AS (SELECT ['DataHora','Satelite','Pais','Estado','Municipio','Bioma','DiaSemChuva',
              'Precipitacao','RiscoFogo','FRP','Latitude','Longitude'] AS exp)
SELECT source_file, has_bom,
       list_filter(exp, lambda x: NOT list_contains(names, x)) AS missing,
       list_filter(names, lambda x: NOT list_contains(exp, x)) AS extra,
       names = exp AS same_order,
       len(list_filter(exp, lambda x: NOT list_contains(names, x))) = 0
         AND len(list_filter(names, lambda x: NOT list_contains(exp, x))) = 0 AS header_ok
FROM h, e"""


def typed_detection_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line with its columns typed; junk becomes NULL, no line is lost."""
    return typed(spark, tables_dir)


def coerce_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latitude and longitude of every line as doubles."""
    return src.coordinates(hotspots(spark, tables_dir))


def detection_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detection time and date of every line."""
    return src.detection_dates(hotspots(spark, tables_dir))


def region_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines reported for Brazil in the Amazon biome, by exact text."""
    return quality.region_filter(typed(spark, tables_dir)).select("row_id")


def required_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with every required value after typing (municipality not required)."""
    return quality.required_not_null(typed(spark, tables_dir)).select("row_id")


def non_negative_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose four measures are all present and at least zero."""
    return quality.non_negative_measures(typed(spark, tables_dir)).select("row_id")


def validity_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every typed line with its never-NULL ``valid`` flag (both halves kept)."""
    return quality.with_validity(typed(spark, tables_dir)).select(
        "row_id", "source_file", "line_no", "valid")


def schema_validation(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Every typed line, accepted or rejected, with the checks it fails; the rejected ones
    are also stored whole, with their reasons, in the new folder ``quarantine``."""
    checked = stage_table(quality.schema_validation(typed(spark, tables_dir)), "validated")
    checked.filter(~F.col("accepted")).drop("accepted").write.parquet(quarantine or fresh_path(spark, "rejected"))
    return checked.select("row_id", "accepted", "reasons")


def sentinel_mask(spark: SparkSession, tables_dir: str) -> DataFrame:
    """-999 hidden from fire danger, dry days and rainfall; FRP kept as is."""
    return quality.sentinel_mask(typed(spark, tables_dir)).select(
        "row_id", "RiscoFogo", "DiaSemChuva", "Precipitacao", "FRP")


def drop_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with no missing value after typing."""
    return quality.drop_incomplete_rows(typed(spark, tables_dir)).select("row_id")


def row_count_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and invalid lines per landed file, header-only files included."""
    flagged = quality.with_validity(typed(spark, tables_dir))
    return _row_count_profile(landing_files(spark, tables_dir), flagged)


def file_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header of every landed file compared with the twelve detection columns."""
    return header_check(landing_files(spark, tables_dir))


def repeated_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that repeat a detection which landed before, within a file or in another."""
    return _repeated_detections(hotspots(spark, tables_dir), landing_files(spark, tables_dir))


def haversine_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance between each line's position and the next line's of the same file."""
    return distances_to_next_line(typed(spark, tables_dir))


def distances_to_next_line(detections: DataFrame, range_lines: int = 100_000) -> DataFrame:
    """``km`` from each typed detection to the one on the next line of its file, where both
    have a position.

    Files are cut into ranges of ``range_lines`` lines, so a large one is spread over many
    tasks. The first line of a range also ends the range before it, which loses no pair.
    """
    own = F.floor(F.col("line_no") / range_lines)
    ranges = F.when(F.col("line_no") % range_lines == 0, F.array(own, own - 1)).otherwise(F.array(own))
    lines = detections.select("row_id", "source_file", "line_no", "Latitude", "Longitude", F.explode(ranges).alias("range"))
    w = Window.partitionBy("source_file", "range").orderBy("line_no")
    following = F.lead(F.struct("line_no", "row_id", "Latitude", "Longitude")).over(w)
    return lines.withColumn("next", following).filter(
        (F.col("next.line_no") == F.col("line_no") + 1)
        & F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull()
        & F.col("next.Latitude").isNotNull() & F.col("next.Longitude").isNotNull()
    ).select("row_id", F.col("next.row_id").alias("next_row_id"),
             haversine_km("Latitude", "Longitude", "next.Latitude", "next.Longitude").alias("km"))

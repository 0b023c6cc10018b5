"""Daily-table jobs: rollups, risk classes, calendar and rolling features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brasa.operators import features as feat
from brasa.operators import windows
from brasa.operators.quality import with_validity
from brasa.operators.repair import REPAIR_MODES, detections_by_mode, repaired_detections
from brasa.operators.rollup import (
    daily_rollup as _daily_rollup,
    daily_rollup_by_mode,
    minmax_normalize as _minmax,
    monthly_history,
    namesake_municipalities as _namesakes,
    with_risk_category,
)
from brasa.plans.common import daily_from_typed, daily_table, hotspots, staged_typed, typed
from brasa.plans.daily_sql import RISK_SQL, daily_ctes, feature_select, repair_ctes, rollup_sql
from brasa.schema import DAILY_KEYS

_DAILY_COLS = "Data, Municipio, FRP, RiscoFogo, DiaSemChuva, Precipitacao, Latitude, Longitude"

DAILY_FIRE_POWER_SLICE_SQL = daily_ctes("off") + """
SELECT Data, Municipio, FRP, Categoria_Risco,
       avg(RiscoFogo) OVER (PARTITION BY Municipio ORDER BY Data
                            ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS RiscoFogo_media_movel_7
FROM daily"""
DAILY_ROLLUP_SQL = daily_ctes("off") + f"\nSELECT {_DAILY_COLS} FROM daily"
RISK_CATEGORY_SQL = daily_ctes("off") + "\nSELECT Data, Municipio, FRP, Categoria_Risco FROM daily"
DIRECT_DAILY_ROLLUP_SQL = repair_ctes() + f""",
d AS ({rollup_sql('typed_d', ['Data', 'Municipio'])})
SELECT {_DAILY_COLS} FROM d"""
REPAIR_MODE_COMPARISON_SQL = repair_ctes() + f""",
o AS ({rollup_sql('det_off', ['Data', 'Municipio'])}),
l AS ({rollup_sql('det_literal', ['Data', 'Municipio'])}),
s AS ({rollup_sql('det_strict', ['Data', 'Municipio'])})
SELECT 'off' AS mode, {_DAILY_COLS}, {RISK_SQL} AS Categoria_Risco FROM o
UNION ALL SELECT 'literal', {_DAILY_COLS}, {RISK_SQL} FROM l
UNION ALL SELECT 'strict', {_DAILY_COLS}, {RISK_SQL} FROM s"""
DAILY_ROLLUP_BY_STATE_SQL = repair_ctes() + f""",
s AS ({rollup_sql('det_strict', ['Data', 'Estado', 'Municipio'])})
SELECT Data, Estado, Municipio, FRP, RiscoFogo, DiaSemChuva, Precipitacao, Latitude, Longitude,
       {RISK_SQL} AS Categoria_Risco FROM s"""
PER_FILE_DAILY_ROLLUP_SQL = daily_ctes("strict", per_file=True) + (
    f"\nSELECT source_file, {_DAILY_COLS}, Categoria_Risco FROM daily")
NAMESAKE_MUNICIPALITIES_SQL = repair_ctes() + """,
ps AS (SELECT Municipio, upper(trim(Estado)) AS st, count(*) AS n FROM valid_rows
       WHERE Municipio IS NOT NULL AND Estado IS NOT NULL GROUP BY ALL)
SELECT Municipio, list_sort(list(st)) AS states, CAST(sum(n) AS BIGINT) AS detections
FROM ps GROUP BY Municipio HAVING count(*) >= 2"""
ORDERED_DAILY_OUTPUT_SQL = daily_ctes() + """
SELECT Data, Municipio, row_number() OVER (ORDER BY Data, Municipio) AS position
FROM daily ORDER BY position"""
FEATURE_ENGINEERING_SQL = daily_ctes("off") + "\n" + feature_select()
HOTSPOT_FEATURES_SQL = daily_ctes("strict") + "\n" + feature_select()
PER_FILE_FEATURES_SQL = daily_ctes("strict", per_file=True) + "\n" + feature_select(per_file=True)
_STRICT_FEATURES = daily_ctes("strict") + ",\nf AS (" + feature_select() + ")\n"
_STRICT_LAGGED = daily_ctes("strict") + ",\nf AS (" + feature_select(lagged=True) + ")\n"
CALENDAR_PARTS_SQL = _STRICT_FEATURES + "SELECT Data, Municipio, Ano, Mes, Dia, DiaAno FROM f"
CYCLICAL_ENCODING_SQL = _STRICT_FEATURES + (
    "SELECT Data, Municipio, Mes_sin, Mes_cos, DiaAno_sin, DiaAno_cos FROM f")
INTERACTION_TERM_SQL = _STRICT_FEATURES + "SELECT Data, Municipio, RiscoFogo_x_DiaSemChuva FROM f"
SQUARED_TERMS_SQL = _STRICT_FEATURES + (
    "SELECT Data, Municipio, RiscoFogo_squared, DiaSemChuva_squared FROM f")
MINMAX_NORMALIZE_SQL = _STRICT_FEATURES + "SELECT Data, Municipio, Latitude_norm, Longitude_norm FROM f"
ROLLING_MEAN_SQL = _STRICT_FEATURES + (
    "SELECT Data, Municipio, RiscoFogo_media_movel_7, Precipitacao_media_movel_7, "
    "DiaSemChuva_media_movel_14 FROM f")
ROLLING_VOLATILITY_SQL = _STRICT_FEATURES + (
    "SELECT Data, Municipio, RiscoFogo_volatilidade_7, Precipitacao_volatilidade_7 FROM f")
ROLLING_MAX_SQL = _STRICT_FEATURES + "SELECT Data, Municipio, RiscoFogo_max_14 FROM f"
ROLLING_MIN_SQL = _STRICT_FEATURES + "SELECT Data, Municipio, Precipitacao_min_7 FROM f"
ROLLING_SUM_SQL = _STRICT_FEATURES + (
    "SELECT Data, Municipio, Precipitacao_acumulada_7, Precipitacao_acumulada_30 FROM f")
LAGGED_ROLLING_FEATURES_SQL = _STRICT_LAGGED + (
    "SELECT Data, Municipio, RiscoFogo_media_movel_7, Precipitacao_media_movel_7, "
    "DiaSemChuva_media_movel_14, RiscoFogo_volatilidade_7, Precipitacao_volatilidade_7, "
    "RiscoFogo_max_14, Precipitacao_min_7, Precipitacao_acumulada_7, Precipitacao_acumulada_30 "
    "FROM f")
DAILY_DELTA_SQL = daily_ctes() + """
SELECT Data, Municipio,
  RiscoFogo - lag(RiscoFogo) OVER (PARTITION BY Municipio ORDER BY Data) AS RiscoFogo_delta_1,
  Precipitacao - lag(Precipitacao) OVER (PARTITION BY Municipio ORDER BY Data)
    AS Precipitacao_delta_1
FROM daily"""
_PREV7 = "(PARTITION BY Municipio ORDER BY Data ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)"
RECENT_FIRE_DAYS_SQL = daily_ctes() + f"""
SELECT Data, Municipio,
  CASE WHEN count(*) OVER {_PREV7} = 7
       THEN CAST(count(*) FILTER (WHERE FRP > 0) OVER {_PREV7} AS INT) END AS Dias_com_Fogo_7
FROM daily"""
DRY_SOIL_FLAG_SQL = _STRICT_FEATURES + """
SELECT Data, Municipio,
  CASE WHEN DiaSemChuva > 7 AND round(Precipitacao_acumulada_7, 9) < 5 THEN 1 ELSE 0 END
    AS Solo_Seco
FROM f"""
LAGGED_FEATURE_TABLE_SQL = _STRICT_LAGGED + f"""
SELECT f.*,
  RiscoFogo - lag(RiscoFogo) OVER (PARTITION BY Municipio ORDER BY Data) AS RiscoFogo_delta_1,
  Precipitacao - lag(Precipitacao) OVER (PARTITION BY Municipio ORDER BY Data)
    AS Precipitacao_delta_1,
  CASE WHEN DiaSemChuva > 7 AND round(Precipitacao_acumulada_7, 9) < 5 THEN 1 ELSE 0 END
    AS Solo_Seco,
  CASE WHEN count(*) OVER {_PREV7} = 7
       THEN CAST(count(*) FILTER (WHERE FRP > 0) OVER {_PREV7} AS INT) END AS Dias_com_Fogo_7
FROM f"""

MONTHLY_FIRE_HISTORY_SQL = daily_ctes() + """,
months AS (SELECT Municipio, CAST(year(Data) AS INT) AS Ano, CAST(month(Data) AS INT) AS Mes,
                  count(*) AS fire_days, count(*) FILTER (WHERE Categoria_Risco = 'Alto') AS high_risk_days,
                  sum(FRP) AS FRP
           FROM daily GROUP BY ALL)
SELECT m.*, p.FRP AS FRP_previous_year
FROM months m LEFT JOIN months p ON m.Municipio = p.Municipio AND m.Mes = p.Mes AND m.Ano = p.Ano + 1"""


def daily_fire_power_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each municipality's daily fire power and risk class, with its 7-row mean fire
    danger: typing, validation, rollup, risk class and one window, end to end."""
    daily = daily_table(spark, tables_dir, mode="off")
    return daily.select(
        "Data", "Municipio", "FRP", "Categoria_Risco",
        windows.rolling_column("mean", "RiscoFogo", 7).alias("RiscoFogo_media_movel_7"))


def daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid detections rolled up per (date, municipality), repairs off."""
    return daily_table(spark, tables_dir, mode="off", risk=False)


def direct_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rollup applied straight to typed, unvalidated detections: -999 masks
    matter and an erroneous FRP is summed as a number."""
    return _daily_rollup(typed(spark, tables_dir))


def risk_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk class of each valid municipality-day from its summed FRP."""
    return daily_table(spark, tables_dir, mode="off").select(
        "Data", "Municipio", "FRP", "Categoria_Risco")


def repair_mode_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rows with risk class under the three repair modes, side by side."""
    rows = detections_by_mode(staged_typed(hotspots(spark, tables_dir)))
    return with_risk_category(daily_rollup_by_mode(rows, REPAIR_MODES))


def daily_rollup_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict daily rollup keyed by state too, so namesakes in two states stay apart."""
    rows = repaired_detections(staged_typed(hotspots(spark, tables_dir)), mode="strict")
    daily = _daily_rollup(rows, ["Data", "Estado", "Municipio"])
    return with_risk_category(daily)


def per_file_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict daily rollup with every step scoped to one landed file."""
    return daily_table(spark, tables_dir, mode="strict", scope=["source_file"])


def namesake_municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipality names that occur in more than one state among valid detections."""
    valid = with_validity(typed(spark, tables_dir)).filter("valid")
    return _namesakes(valid)


def ordered_daily_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily table with its 1-based position in (date, municipality) order.

    Positions come from per-date row counts (one row per date, so a small table)
    turned into offsets, plus a row number within each date, so no window ever
    pulls the whole table into one partition. The result is sorted by position.
    """
    daily = daily_table(spark, tables_dir).select("Data", "Municipio")
    per_date = daily.groupBy("Data").agg(F.count(F.lit(1)).alias("n"))
    offsets = per_date.select(
        "Data",
        (F.sum("n").over(Window.orderBy("Data").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("offset"))
    within = daily.withColumn(
        "k", F.row_number().over(Window.partitionBy("Data").orderBy("Municipio")))
    return (within.join(offsets, "Data")
            .select("Data", "Municipio",
                    (F.coalesce("offset", F.lit(0)) + F.col("k")).cast("bigint").alias("position"))
            .orderBy("position"))


def _strict_features(spark: SparkSession, tables_dir: str, lagged: bool = False) -> DataFrame:
    return feat.feature_engineering(daily_table(spark, tables_dir), lagged=lagged)


def feature_engineering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk class and the 22 features on the valid-only daily rollup (repairs off)."""
    return feat.feature_engineering(daily_table(spark, tables_dir, mode="off"))


def calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, month, day and day of year of each daily row."""
    return feat.with_calendar(daily_table(spark, tables_dir)).select(
        "Data", "Municipio", "Ano", "Mes", "Dia", "DiaAno")


def cyclical_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sine and cosine of month and day of year of each daily row."""
    return feat.with_calendar(daily_table(spark, tables_dir)).select(
        "Data", "Municipio", "Mes_sin", "Mes_cos", "DiaAno_sin", "DiaAno_cos")


def interaction_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fire danger times dry days per daily row."""
    return feat.with_interactions(daily_table(spark, tables_dir)).select(
        "Data", "Municipio", "RiscoFogo_x_DiaSemChuva")


def squared_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squares of fire danger and dry days per daily row."""
    return feat.with_interactions(daily_table(spark, tables_dir)).select(
        "Data", "Municipio", "RiscoFogo_squared", "DiaSemChuva_squared")


def minmax_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latitude and longitude scaled to [0, 1] over the whole daily table."""
    return _minmax(daily_table(spark, tables_dir)).select(
        "Data", "Municipio", "Latitude_norm", "Longitude_norm")


def _rolling(spark: SparkSession, tables_dir: str, names: list[str],
             lagged: bool = False) -> DataFrame:
    specs = [s for s in windows.ROLLING_SPECS if s[0] in names]
    out = windows.rolling_features(daily_table(spark, tables_dir), lagged=lagged, specs=specs)
    return out.select("Data", "Municipio", *names)


def rolling_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Means over the last 7 (fire danger, rainfall) and 14 (dry days) rows."""
    return _rolling(spark, tables_dir, ["RiscoFogo_media_movel_7", "Precipitacao_media_movel_7",
                                        "DiaSemChuva_media_movel_14"])


def rolling_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample standard deviation of fire danger and rainfall over the last 7 rows."""
    return _rolling(spark, tables_dir, ["RiscoFogo_volatilidade_7", "Precipitacao_volatilidade_7"])


def rolling_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest fire danger over the last 14 rows."""
    return _rolling(spark, tables_dir, ["RiscoFogo_max_14"])


def rolling_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest rainfall over the last 7 rows."""
    return _rolling(spark, tables_dir, ["Precipitacao_min_7"])


def rolling_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rainfall accumulated over the last 7 and 30 rows."""
    return _rolling(spark, tables_dir, ["Precipitacao_acumulada_7", "Precipitacao_acumulada_30"])


def lagged_rolling_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine rolling features over earlier rows only: a row never sees its own day."""
    return _rolling(spark, tables_dir, [s[0] for s in windows.ROLLING_SPECS], lagged=True)


def daily_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in fire danger and rainfall from the municipality's previous row."""
    return windows.daily_delta(daily_table(spark, tables_dir)).select(
        "Data", "Municipio", "RiscoFogo_delta_1", "Precipitacao_delta_1")


def recent_fire_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the previous seven rows had FRP above zero."""
    return windows.recent_fire_days(daily_table(spark, tables_dir)).select(
        "Data", "Municipio", "Dias_com_Fogo_7")


def dry_soil_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry-soil flag from dry days and the 7-row rainfall sum (current row included)."""
    specs = [s for s in windows.ROLLING_SPECS if s[0] == "Precipitacao_acumulada_7"]
    out = windows.rolling_features(daily_table(spark, tables_dir), specs=specs)
    return windows.dry_soil_flag(out).select("Data", "Municipio", "Solo_Seco")


def lagged_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leakage-free model input built on the strict daily table."""
    return feat.lagged_feature_table(daily_table(spark, tables_dir))


def monthly_fire_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each municipality's months, set against the same month of the year before."""
    return monthly_history(daily_table(spark, tables_dir))

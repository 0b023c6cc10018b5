"""Dense calendar jobs: occurrence labels, calendar-day features and temporal folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brasa.modeling.datasets import PAST_COLUMNS, occurrence_training_rows
from brasa.modeling.splits import temporal_splits as _splits
from brasa.operators.calendar_grid import dense_calendar_features as _dense
from brasa.operators.calendar_grid import occurrence_labels as _labels
from brasa.operators.features import lagged_feature_table
from brasa.plans.common import daily_table
from brasa.plans.daily import LAGGED_FEATURE_TABLE_SQL
from brasa.plans.daily_sql import daily_ctes
from brasa.sinks import stage_table

_LABELS = """,
span AS (SELECT Municipio, min(Data) AS f, max(Data) AS l FROM daily GROUP BY Municipio),
dense AS (SELECT Municipio, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS Data
          FROM span),
labels AS (SELECT d.Municipio, d.Data,
                  CASE WHEN x.Municipio IS NULL THEN 0 ELSE 1 END AS has_fire
           FROM dense d LEFT JOIN daily x ON d.Municipio = x.Municipio AND d.Data = x.Data)"""
OCCURRENCE_LABELS_SQL = daily_ctes() + _LABELS + "\nSELECT Municipio, Data, has_fire FROM labels"
DENSE_CALENDAR_FEATURES_SQL = daily_ctes() + _LABELS + """,
j AS (SELECT l.*, x.RiscoFogo, x.Precipitacao, x.FRP, date_diff('day', DATE '1970-01-01', l.Data) AS dn,
             min(date_diff('day', DATE '1970-01-01', l.Data)) OVER (PARTITION BY l.Municipio) AS first_dn
      FROM labels l LEFT JOIN daily x ON l.Municipio = x.Municipio AND l.Data = x.Data)
SELECT Data, Municipio, has_fire,
  avg(RiscoFogo) OVER (PARTITION BY Municipio ORDER BY dn RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)
    AS RiscoFogo_media_movel_7,
  sum(Precipitacao) OVER (PARTITION BY Municipio ORDER BY dn
                          RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) AS Precipitacao_acumulada_7,
  CASE WHEN dn - 7 >= first_dn THEN CAST(count(*) FILTER (WHERE FRP > 0) OVER (
    PARTITION BY Municipio ORDER BY dn RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING) AS INT) END
    AS Dias_com_Fogo_7
FROM j"""
TEMPORAL_SPLITS_SQL = daily_ctes() + _LABELS + """,
dates AS (SELECT Data, row_number() OVER (ORDER BY Data) - 1 AS i, count(*) OVER () AS n
          FROM (SELECT DISTINCT Data FROM labels)),
blocks AS (SELECT Data,
  CASE WHEN i < (n % 6) * (n // 6 + 1) THEN i // (n // 6 + 1) + 1
       ELSE (n % 6) + (i - (n % 6) * (n // 6 + 1)) // (n // 6) + 1 END AS b FROM dates),
folds AS (SELECT CAST(unnest(range(1, 6)) AS INT) AS fold)
SELECT fold, Data, CASE WHEN b <= fold THEN 'train' ELSE 'validation' END AS role
FROM blocks, folds WHERE b <= fold + 1"""

OCCURRENCE_TRAINING_TABLE_SQL = f"""
WITH labels AS ({OCCURRENCE_LABELS_SQL}),
lagged AS ({LAGGED_FEATURE_TABLE_SQL})
SELECT l.Municipio, l.Data, l.has_fire, x.Data AS feature_date,
  CAST(date_diff('day', x.Data, l.Data) AS INT) AS days_since,
  sin(2 * pi() * month(l.Data) / 12) AS Mes_sin, cos(2 * pi() * month(l.Data) / 12) AS Mes_cos,
  sin(2 * pi() * dayofyear(l.Data) / 365) AS DiaAno_sin, cos(2 * pi() * dayofyear(l.Data) / 365) AS DiaAno_cos,
  {', '.join('x.' + c for c in PAST_COLUMNS)}
FROM labels l ASOF JOIN lagged x ON l.Municipio = x.Municipio AND l.Data > x.Data"""


def occurrence_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fire / no-fire label per municipality for every date of its active span."""
    return _labels(daily_table(spark, tables_dir))


def dense_calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling features over calendar days on the dense per-municipality table."""
    return _dense(daily_table(spark, tables_dir))


def temporal_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five expanding-window folds over the dates of the occurrence table."""
    return _splits(_labels(daily_table(spark, tables_dir)).select("Data"), k=5)


def occurrence_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored training table of the fire / no-fire model."""
    daily = daily_table(spark, tables_dir)
    return stage_table(occurrence_training_rows(_labels(daily), lagged_feature_table(daily)), "occurrence_training")

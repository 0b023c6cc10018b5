"""Row-based rolling features per municipality over the daily table.

Every frame counts rows of one municipality ordered by date, whatever the gaps in
days. All frames share one partitioning and ordering, so Spark plans a single
exchange, sort and Window node for all of them. The daily table holds at most one
row per municipality and day, so a window partition is bounded by the number of
days a municipality was active, not by how many detections it had.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brasa.schema import ENTITY_KEY

# (output column, input column, aggregate, frame rows) of the nine rolling features.
ROLLING_SPECS = [
    ("RiscoFogo_media_movel_7", "RiscoFogo", "mean", 7),
    ("Precipitacao_media_movel_7", "Precipitacao", "mean", 7),
    ("DiaSemChuva_media_movel_14", "DiaSemChuva", "mean", 14),
    ("RiscoFogo_volatilidade_7", "RiscoFogo", "volatility", 7),
    ("Precipitacao_volatilidade_7", "Precipitacao", "volatility", 7),
    ("RiscoFogo_max_14", "RiscoFogo", "max", 14),
    ("Precipitacao_min_7", "Precipitacao", "min", 7),
    ("Precipitacao_acumulada_7", "Precipitacao", "sum", 7),
    ("Precipitacao_acumulada_30", "Precipitacao", "sum", 30),
]


def entity_window(scope: list[str] | None = None, order: str = "Data") -> Window:
    return Window.partitionBy(*(list(scope or []) + [ENTITY_KEY])).orderBy(order)


def _aggregate(kind: str, c: str) -> Column:
    x = F.col(c)
    if kind == "mean":
        return F.avg(x)
    if kind == "volatility":
        return F.stddev_samp(x)
    if kind == "max":
        return F.max(x)
    if kind == "min":
        return F.min(x)
    if kind == "sum":
        return F.sum(x)
    raise ValueError(f"unknown rolling aggregate {kind!r}")


def rolling_column(kind: str, c: str, n: int, lagged: bool = False,
                   scope: list[str] | None = None) -> Column:
    """Aggregate of ``c`` over the last ``n`` rows, or the ``n`` rows before this one.

    Early rows use the rows that exist. Volatility is the sample standard deviation,
    0 while the frame holds fewer than two rows.
    """
    w = entity_window(scope)
    frame = w.rowsBetween(-n, -1) if lagged else w.rowsBetween(-(n - 1), 0)
    value = _aggregate(kind, c).over(frame)
    if kind == "volatility":
        value = F.coalesce(value, F.lit(0.0))
    return value


def rolling_features(daily: DataFrame, lagged: bool = False, scope: list[str] | None = None,
                     specs=ROLLING_SPECS) -> DataFrame:
    """Add the nine rolling features (current row included unless ``lagged``)."""
    return daily.withColumns(
        {name: rolling_column(kind, c, n, lagged, scope) for name, c, kind, n in specs}
    )


def daily_delta(daily: DataFrame, columns=("RiscoFogo", "Precipitacao"),
                scope: list[str] | None = None) -> DataFrame:
    """Change from the municipality's previous daily row; NULL on its first row."""
    w = entity_window(scope)
    return daily.withColumns({f"{c}_delta_1": F.col(c) - F.lag(c, 1).over(w) for c in columns})


def recent_fire_days(daily: DataFrame, n: int = 7, scope: list[str] | None = None,
                     name: str = "Dias_com_Fogo_7") -> DataFrame:
    """How many of the previous ``n`` rows had FRP above 0; NULL until ``n`` rows exist."""
    frame = entity_window(scope).rowsBetween(-n, -1)
    return daily.withColumn(
        name,
        F.when(F.count(F.lit(1)).over(frame) == F.lit(n),
               F.count_if(F.col("FRP") > F.lit(0.0)).over(frame).cast("int")),
    )


def dry_soil_flag(daily: DataFrame, rain_sum_col: str = "Precipitacao_acumulada_7",
                  min_dry_days: float = 7.0, max_rain_mm: float = 5.0) -> DataFrame:
    """``Solo_Seco`` = 1 when dry days exceed 7 and 7-row rainfall is under 5 mm, else 0.

    The rainfall sum is rounded to 9 decimals so that float noise in a window sum
    cannot flip the flag at the 5 mm boundary.
    """
    cond = (F.col("DiaSemChuva") > F.lit(min_dry_days)) & (
        F.round(F.col(rain_sum_col), 9) < F.lit(max_rain_mm))
    return daily.withColumn("Solo_Seco", F.when(cond, F.lit(1)).otherwise(F.lit(0)))

"""The feature table: daily rows, risk class and 22 features for fire-risk models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasa.functions.calendar import calendar_parts, cyclical_encoding
from brasa.operators.rollup import minmax_normalize, with_risk_category
from brasa.operators.windows import (
    daily_delta,
    dry_soil_flag,
    recent_fire_days,
    rolling_features,
)
from brasa.schema import FEATURE_COLUMNS, LAGGED_FEATURE_COLUMNS, STORED_COLUMNS


def with_calendar(daily: DataFrame) -> DataFrame:
    return daily.withColumns(calendar_parts("Data")).withColumns(cyclical_encoding())


def with_interactions(daily: DataFrame) -> DataFrame:
    return daily.withColumns({
        "RiscoFogo_x_DiaSemChuva": F.col("RiscoFogo") * F.col("DiaSemChuva"),
        "RiscoFogo_squared": F.col("RiscoFogo") * F.col("RiscoFogo"),
        "DiaSemChuva_squared": F.col("DiaSemChuva") * F.col("DiaSemChuva"),
    })


def feature_engineering(daily: DataFrame, scope: list[str] | None = None,
                        lagged: bool = False) -> DataFrame:
    """Add the risk class and the 22 features to a daily table.

    Min/max scaling and every rolling frame are taken within ``scope`` (the whole
    table when None, e.g. per ``source_file`` otherwise). Frames include the
    current row unless ``lagged``. Columns come in feature-table order, after any
    scope columns.
    """
    # The rolling features shuffle the table, so what a row gives by itself is added after them.
    out = rolling_features(minmax_normalize(daily, scope=scope), lagged=lagged, scope=scope)
    out = with_interactions(with_calendar(with_risk_category(out)))
    return out.select(*(list(scope or []) + FEATURE_COLUMNS))


def lagged_feature_table(daily: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """Leakage-free model input: same-day weather, lagged rolling features, deltas,
    dry-soil flag (on the lagged 7-row rainfall) and recent fire days."""
    out = feature_engineering(daily, scope=scope, lagged=True)
    out = daily_delta(out, scope=scope)
    out = dry_soil_flag(out)
    out = recent_fire_days(out, scope=scope)
    return out.select(*(list(scope or []) + LAGGED_FEATURE_COLUMNS))


def stored_projection(features: DataFrame) -> DataFrame:
    """The 24-column stored layout, by name; dry days become an integer (truncated)."""
    return features.select(*[
        F.col(c).cast("int").alias(c) if c == "DiaSemChuva" else F.col(c)
        for c in STORED_COLUMNS
    ])

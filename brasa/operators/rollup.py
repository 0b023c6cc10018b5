"""Daily rollup of detections per (date, municipality) and table-wide scalings.

The rollup is a plain ``groupBy``: Spark combines partial aggregates map-side, so a
municipality holding a large share of all detections costs one small partial row
per task and key, never one big group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brasa.functions.risk import risk_class
from brasa.schema import DAILY_KEYS, ENTITY_KEY, RISK_HIGH, SENTINEL


def _unmasked(c: str, sentinel: float) -> F.Column:
    return F.when(F.col(c) != F.lit(sentinel), F.col(c))


# Readings below this size are summed as decimals; a sum of 10 ** 14 of them still fits.
_ORDINARY = 1e15


def exact_sum(x: F.Column) -> F.Column:
    """Sum of doubles that does not depend on the order rows arrive in.

    Every value is split into its first nine decimals and the rest, which are summed
    exactly as decimals and turned into a double once, so every run and every retried
    task gives the same bits. Values of 10 ** 15 and more, which no reading reaches, are
    added as doubles.
    """
    ordinary = F.when(F.abs(x) < _ORDINARY, x)
    first = ordinary.cast("decimal(38,9)")
    behind = ordinary - first.cast("double")  # zero for readings of up to nine decimals
    rest = F.when(behind != 0, behind.cast("decimal(38,30)"))
    huge = F.when(F.abs(x) >= _ORDINARY, x)
    parts = [F.coalesce(F.sum(p).cast("double"), F.lit(0.0)) for p in (first, rest, huge)]
    return F.when(F.count(x) > 0, parts[0] + parts[1] + parts[2])


def exact_mean(x: F.Column) -> F.Column:
    """Mean as ``exact_sum / count``: independent of row order, like ``exact_sum``."""
    return F.try_divide(exact_sum(x), F.count(x))


def _daily_values(sentinel: float, counted: F.Column | None = None) -> list[F.Column]:
    """The daily values of a key group, from all of its detections or the ``counted`` ones."""
    def of(x: F.Column) -> F.Column:
        return x if counted is None else F.when(counted, x)

    return [
        F.coalesce(exact_sum(of(F.col("FRP"))), F.lit(0.0)).alias("FRP"),
        exact_mean(of(_unmasked("RiscoFogo", sentinel))).alias("RiscoFogo"),
        F.max(of(_unmasked("DiaSemChuva", sentinel))).alias("DiaSemChuva"),
        exact_mean(of(_unmasked("Precipitacao", sentinel))).alias("Precipitacao"),
        exact_mean(of(F.col("Latitude"))).alias("Latitude"),
        exact_mean(of(F.col("Longitude"))).alias("Longitude"),
    ]


def daily_rollup(detections: DataFrame, keys: list[str] = DAILY_KEYS,
                 sentinel: float = SENTINEL) -> DataFrame:
    """One row per key group of detections.

    ``FRP`` is the plain sum (0 when no value), ``RiscoFogo`` and ``Precipitacao``
    the means and ``DiaSemChuva`` the maximum of values other than -999, the
    coordinates their means. Sums and means are order-independent (``exact_sum``),
    so equal inputs always give bit-equal daily values and ties stay ties. Groups with a NULL key or any NULL result are dropped.
    """
    keys = list(keys)
    return detections.groupBy(*keys).agg(*_daily_values(sentinel)).dropna(how="any")


def daily_rollup_by_mode(detections: DataFrame, modes: list[str], keys: list[str] = DAILY_KEYS,
                         sentinel: float = SENTINEL) -> DataFrame:
    """The ``daily_rollup`` under each of ``modes``, named in ``mode``, of the detections that
    list it in their array ``modes``.

    A key group is rolled up under all modes at once, so that a detection counts in several
    without being copied for each.
    """
    keys = list(keys)
    rolled = detections.groupBy(*keys).agg(F.array(*[
        F.struct(F.lit(m).alias("mode"), *_daily_values(sentinel, F.array_contains("modes", m))) for m in modes]).alias("_modes"))
    by_mode = rolled.select(*keys, F.inline("_modes"))
    return by_mode.select("mode", *[c for c in by_mode.columns if c != "mode"]).dropna(how="any")


def with_risk_category(daily: DataFrame, frp: str = "FRP") -> DataFrame:
    """Add ``Categoria_Risco``; a table without an FRP column is returned unchanged."""
    if frp not in daily.columns:
        return daily
    return daily.withColumn("Categoria_Risco", risk_class(frp))


def minmax_normalize(daily: DataFrame, columns=("Latitude", "Longitude"),
                     scope: list[str] | None = None, suffix: str = "_norm") -> DataFrame:
    """Scale columns to [0, 1] by their minimum and maximum.

    Without a scope the bounds are table-wide and come from an uncorrelated scalar
    subquery, so no row is shuffled and no join is planned. With a scope (e.g.
    ``source_file``) the bounds are per scope and joined back on it. A constant
    column gives NULL rather than NaN.
    """
    def scaled(c: str, lo, hi):
        return F.try_divide(F.col(c) - lo, F.when(hi != lo, hi - lo))

    if not scope:
        # One scalar subquery yields every bound; Spark runs it once and reuses it.
        bounds = daily.select(F.struct(
            *[F.min(c).alias(f"lo_{c}") for c in columns],
            *[F.max(c).alias(f"hi_{c}") for c in columns])).scalar()
        return daily.withColumns({
            c + suffix: scaled(c, bounds.getField(f"lo_{c}"), bounds.getField(f"hi_{c}"))
            for c in columns})
    bounds = daily.groupBy(*scope).agg(
        *[F.min(c).alias(f"_min_{c}") for c in columns],
        *[F.max(c).alias(f"_max_{c}") for c in columns],
    )
    joined = daily.join(bounds, list(scope), "left")
    return joined.withColumns(
        {c + suffix: scaled(c, F.col(f"_min_{c}"), F.col(f"_max_{c}")) for c in columns}
    ).drop(*[f"_min_{c}" for c in columns], *[f"_max_{c}" for c in columns]).select(
        *daily.columns, *[c + suffix for c in columns])


def namesake_municipalities(valid: DataFrame) -> DataFrame:
    """Municipality names used in two or more states.

    States are compared trimmed and upper-cased; ``states`` lists them sorted and
    ``detections`` counts the input rows with that name. Two small aggregations,
    no collection of rows per name.
    """
    per_state = (
        valid.filter(F.col("Municipio").isNotNull() & F.col("Estado").isNotNull())
        .groupBy("Municipio", F.upper(F.trim(F.col("Estado"))).alias("state"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_state.groupBy("Municipio")
        .agg(F.sort_array(F.collect_list("state")).alias("states"),
             F.sum("n").alias("detections"))
        .filter(F.size("states") >= 2)
    )


def row_count_profile(files: DataFrame, flagged: DataFrame, valid_col: str = "valid") -> DataFrame:
    """Lines and invalid lines per landed file, files without lines included (0, 0)."""
    counts = flagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col(valid_col)).alias("invalid_rows"),
    )
    return (
        files.select("source_file").join(counts, "source_file", "left")
        .select("source_file",
                F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                F.coalesce("invalid_rows", F.lit(0)).cast("bigint").alias("invalid_rows"))
    )


def monthly_history(daily: DataFrame) -> DataFrame:
    """Fire days, days of high risk and fire power of each municipality and month with
    daily rows, beside the fire power of the same month a year before (NULL without rows).

    The window runs over the same month of one municipality, so it holds a row per year.
    """
    months = daily.groupBy(ENTITY_KEY, F.year("Data").alias("Ano"), F.month("Data").alias("Mes")).agg(
        F.count("*").alias("fire_days"),
        F.count_if(F.col("Categoria_Risco") == RISK_HIGH).alias("high_risk_days"),
        exact_sum(F.col("FRP")).alias("FRP"))
    year_before = Window.partitionBy(ENTITY_KEY, "Mes").orderBy("Ano").rangeBetween(-1, -1)
    return months.withColumn("FRP_previous_year", F.first("FRP").over(year_before))

"""Validation of typed detections.

A detection is valid when it reports the region exactly (``Pais`` = ``Brasil`` and
``Bioma`` = ``Amazônia``), has every required value, and all four measures are at
least zero, which rejects the -999 error marker. Every predicate is coalesced to
FALSE so that a NULL can never lose a row from both halves of the split.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brasa.schema import BIOME, COORDINATES, COUNTRY, MEASURES, SENTINEL

REQUIRED_COLUMNS = ["DataHora", "Satelite"] + MEASURES + COORDINATES
COMPLETE_COLUMNS = [
    "DataHora", "Data", "Satelite", "Pais", "Estado", "Municipio", "Bioma",
] + MEASURES + COORDINATES


def _all(preds: list[Column]) -> Column:
    return F.coalesce(reduce(lambda a, b: a & b, preds), F.lit(False))


def in_region(country: str = COUNTRY, biome: str = BIOME) -> Column:
    return _all([F.col("Pais") == F.lit(country), F.col("Bioma") == F.lit(biome)])


def has_required() -> Column:
    return _all([F.col(c).isNotNull() for c in REQUIRED_COLUMNS])


def measures_non_negative() -> Column:
    return _all([F.col(c) >= F.lit(0.0) for c in MEASURES])


def is_valid() -> Column:
    """Never-NULL validity flag of a typed detection."""
    return in_region() & has_required() & measures_non_negative()


def can_become_valid(sentinel: float = SENTINEL) -> Column:
    """Whether a detection is valid once its readings of exactly -999 are replaced."""
    return in_region() & _all([F.col(c).isNotNull() for c in COMPLETE_COLUMNS]) & _all(
        [(F.col(c) >= 0) | (F.col(c) == F.lit(sentinel)) for c in MEASURES])


def region_filter(typed: DataFrame) -> DataFrame:
    return typed.filter(in_region())


def required_not_null(typed: DataFrame) -> DataFrame:
    return typed.filter(has_required())


def non_negative_measures(typed: DataFrame) -> DataFrame:
    return typed.filter(measures_non_negative())


def with_validity(typed: DataFrame, name: str = "valid") -> DataFrame:
    return typed.withColumn(name, is_valid())


def validity_split(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, invalid): disjoint, and together every typed row."""
    flagged = with_validity(typed, "_valid")
    return (flagged.filter("_valid").drop("_valid"),
            flagged.filter(~F.col("_valid")).drop("_valid"))


def rejection_reasons() -> Column:
    """Names of the checks a typed detection fails, in check order; empty when none."""
    checks = [
        ("DataHora", F.col("DataHora").isNull()),
        ("Satelite", F.col("Satelite").isNull()),
        ("Pais", F.coalesce(F.col("Pais") != F.lit(COUNTRY), F.lit(True))),
        ("Bioma", F.coalesce(F.col("Bioma") != F.lit(BIOME), F.lit(True))),
    ]
    checks += [(m, F.coalesce(F.col(m) < F.lit(0.0), F.lit(True))) for m in MEASURES]
    checks += [(c, F.col(c).isNull()) for c in COORDINATES]
    return F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in checks]))


def schema_validation(typed: DataFrame) -> DataFrame:
    """Every typed row with ``accepted`` and the ``reasons`` it was rejected for."""
    return (typed.withColumn("reasons", rejection_reasons())
            .withColumn("accepted", F.size("reasons") == 0))


def quarantine(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows with their reasons)."""
    checked = schema_validation(typed)
    return (checked.filter("accepted").drop("accepted", "reasons"),
            checked.filter(~F.col("accepted")).drop("accepted"))


def sentinel_mask(typed: DataFrame, columns=("RiscoFogo", "DiaSemChuva", "Precipitacao"),
                  sentinel: float = SENTINEL) -> DataFrame:
    """Replace exactly -999 by NULL in the given measures; other negatives stay."""
    return typed.withColumns(
        {c: F.when(F.col(c) != F.lit(sentinel), F.col(c)) for c in columns}
    )


def drop_incomplete_rows(df: DataFrame, columns: list[str] = COMPLETE_COLUMNS) -> DataFrame:
    """Rows in which none of the given columns is NULL."""
    return df.dropna(how="any", subset=list(columns))

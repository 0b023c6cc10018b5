"""Landed detection lines and their typing.

A landed line keeps the raw text of its export plus three identity columns given
at landing (``row_id``, ``source_file``, ``line_no``). Typing never drops or merges
a line: junk becomes NULL, the sentinel -999 and other negatives stay numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.functions.parsing import (
    blank_to_null,
    decimal_or_null,
    detection_time,
    whole_number_or_null,
)
from brasa.schema import (
    COORDINATES,
    DETECTION_COLUMNS,
    IDENTITY_COLUMNS,
    MEASURES,
    TEXT_COLUMNS,
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables, e.g. ``hotspots`` or ``landing_files``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _ensure_columns(raw: DataFrame) -> DataFrame:
    """Add any detection column an export lacked (a legacy layout) as NULL text."""
    missing = [c for c in DETECTION_COLUMNS if c not in raw.columns]
    if missing:
        raw = raw.withColumns({c: F.lit(None).cast("string") for c in missing})
    return raw


def typed_detections(raw: DataFrame) -> DataFrame:
    """Give each raw text column its type.

    Columns: identity, ``DataHora`` (timestamp_ntz), ``Data`` (date), the five text
    columns (empty text becomes NULL, nothing else changes), the four measures and
    both coordinates as doubles.
    """
    raw = _ensure_columns(raw)
    ts = detection_time("DataHora")
    cols = [F.col(c) for c in IDENTITY_COLUMNS]
    cols += [ts.alias("DataHora"), F.to_date(ts).alias("Data")]
    cols += [blank_to_null(c).alias(c) for c in TEXT_COLUMNS]
    cols += [decimal_or_null(c).alias(c) for c in MEASURES + COORDINATES]
    return raw.select(*cols)


def raw_detection_rows(raw: DataFrame) -> DataFrame:
    """Rows of the raw detection table: text kept, numbers typed, nothing filtered.

    ``DiaSemChuva`` is an integer when its text is a whole number (``12``, ``12.0``);
    the other measures and the coordinates are doubles, with -999 kept.
    """
    raw = _ensure_columns(raw)
    cols = [F.col(c) for c in IDENTITY_COLUMNS]
    cols += [blank_to_null(c).alias(c) for c in ["DataHora"] + TEXT_COLUMNS]
    cols.append(whole_number_or_null("DiaSemChuva").alias("DiaSemChuva"))
    cols += [decimal_or_null(c).alias(c)
             for c in ["Precipitacao", "RiscoFogo", "FRP", "Latitude", "Longitude"]]
    return raw.select(*cols)


def coordinates(raw: DataFrame) -> DataFrame:
    """Latitude and longitude of every line as doubles; unparsable text becomes NULL."""
    return raw.select("row_id", *[decimal_or_null(c).alias(c) for c in COORDINATES])


def detection_dates(raw: DataFrame) -> DataFrame:
    """Detection time and date of every line."""
    ts = detection_time("DataHora")
    return raw.select("row_id", ts.alias("DataHora"), F.to_date(ts).alias("Data"))

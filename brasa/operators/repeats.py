"""Detections that landed more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasa.schema import DETECTION_COLUMNS
from brasa.sinks import stage_table


def repeated_detections(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Landed lines whose twelve detection columns repeat those of another line, with the
    ``original_row_id`` and whether that one lies in another file.

    The original is the line whose file landed first by ``files`` (unlisted ones last), then
    by file name, line number and row id; originals are not listed. Text counts exactly, and
    empty text as NULL. Only a SHA-256 of each line's text is moved. Originals are found by a
    grouping that combines map-side and are stored, so lines with very many repeats are joined
    to them in parallel.
    """
    # The length before each value keeps neighbouring columns apart.
    values = [F.coalesce(F.col(c), F.lit("")) for c in DETECTION_COLUMNS]
    text = F.unhex(F.sha2(F.concat(*[part for v in values for part in (F.length(v).cast("string"), F.lit(":"), v)]), 256))
    landed = files.groupBy("source_file").agg(F.min("arrived_at").alias("arrived_at"))
    told = lines.select("row_id", "source_file", "line_no", text.alias("text"))
    place = F.struct(F.col("arrived_at").isNull(), "arrived_at", "source_file", "line_no", "row_id")
    originals = stage_table(
        told.join(landed, "source_file", "left").groupBy("text")
        .agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
        .select("text", F.col("first.row_id").alias("original_row_id"), F.col("first.source_file").alias("_file")),
        "originals")
    return told.join(originals, "text").where("row_id <> original_row_id").select(
        "row_id", "original_row_id", (F.col("source_file") != F.col("_file")).alias("other_file"))

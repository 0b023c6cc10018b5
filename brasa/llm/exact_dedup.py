"""Exact deduplication by hash and bytes, with the result stored in buckets.

Texts are grouped by a 64-bit hash of their normalised form and by that form itself, so
texts that share a hash share an entry only if they are equal. The entries are stored in the
order of an extendible directory, which maps the leading bits of a key to a bucket: it
doubles, and an overfull bucket splits, until every bucket holds at most ``bucket_rows``
rows or the bits run out. The directory finds no copies; the grouping does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.sinks import stage_numbered, stage_table
from brasa.sources.detections import read_table

BLANKS = " \t\n\x0b\x0c\r"


def bucket_directory(counts: dict[int, int], bits: int, capacity: int) -> list[tuple[int, int]]:
    """(leading ``bits`` of a key, bucket) for every prefix in ``counts``.

    A bucket is named by its own bits behind a leading one, so names differ between
    depths. One that is overfull at full depth stays so; its keys are chained.
    """
    depth, open_prefixes, directory = 0, {0: sorted(counts)}, []
    while open_prefixes:
        split: dict[int, list[int]] = {}
        for prefix, members in open_prefixes.items():
            if depth == bits or sum(counts[m] for m in members) <= capacity:
                directory += [(m, (1 << depth) | prefix) for m in members]
            else:
                for m in members:
                    split.setdefault(m >> (bits - depth - 1), []).append(m)
        depth, open_prefixes = depth + 1, split
    return directory


def mark_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      bucket_rows: int = 1_000_000, directory_bits: int = 12) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text.

    Texts are equal when they are identical without blanks, tabs and line ends; a null
    counts as empty. Of equal texts the longest original stays, then the smallest id (a
    null id last); among rows that repeat both, exactly one stays. Extra columns are
    left out. ``docs`` is read once; its rows are stored with their numbers.

    Copies are combined before they are shuffled, so a text with very many copies costs
    one row per task. The directory has at most 2 ** ``directory_bits`` rows.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    plain = F.translate(text, BLANKS, "")
    prefix = F.shiftrightunsigned("key", 64 - directory_bits).cast("int")
    entries = stage_numbered(
        docs.select(F.col(id_col).alias("id"), F.length(text).alias("chars"), plain.alias("plain"))
        .withColumn("key", F.xxhash64("plain")).withColumn("prefix", prefix)
        .withColumn("sha", F.sha2("plain", 256)), "copy_entries")

    counts = {r["prefix"]: r["count"] for r in entries.groupBy("prefix").count().collect()}
    directory = spark.createDataFrame(bucket_directory(counts, directory_bits, bucket_rows),
                                      "prefix int, bucket long")
    # The preferred row has the largest struct: longest text, smallest id, first row.
    rank = F.struct("chars", (-F.col("id")).alias("id"), (-F.col("row")).alias("row"))
    chained = (entries.groupBy("key", "plain")  # equal keys are told apart by their bytes
               .agg(F.max(rank).alias("best"), F.count("*").alias("group_size"))
               .select("key", prefix.alias("prefix"), F.sha2("plain", 256).alias("sha"),
                       (-F.col("best.id")).alias("keep_id"), (-F.col("best.row")).alias("keep_row"),
                       "group_size"))
    index = stage_table(chained.join(F.broadcast(directory), "prefix")
                        .repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key")
                        .drop("prefix"), "copy_index")
    return entries.join(index, ["key", "sha"], "left").select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"), F.col("sha").alias("text_sha256"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return mark_exact_copies(read_table(spark, tables_dir, "documents"))


#: Reference result of ``exact_copies`` for tables without repeated rows.
EXACT_COPIES_SQL = """
WITH d AS (
  SELECT doc_id, length(coalesce(text, '')) AS chars,
         regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]', '', 'g') AS plain
  FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER w AS keep_id,
       count(*) OVER (PARTITION BY plain) AS group_size,
       row_number() OVER w = 1 AS kept,
       sha256(plain) AS text_sha256
FROM d
WINDOW w AS (PARTITION BY plain ORDER BY chars DESC, doc_id NULLS LAST
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

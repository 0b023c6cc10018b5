"""Prepares a corpus for training a language model, stage by stage.

Each stage takes the documents that its predecessor kept and returns the ones to go on
with, in the columns of ``documents``; the last returns the packed training sequences.
Between stages the documents are stored, so every stage reads stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.llm.line_dedup import drop_repeated_lines
from brasa.llm.mixing import mix_sources, word_count
from brasa.llm.near_duplicates import near_duplicate_classes
from brasa.llm.packing import packed_pieces
from brasa.llm.toxicity import fit_toxicity, score_toxicity
from brasa.sinks import stage_numbered, stage_table
from brasa.sources.detections import read_table

ADDED = "_found"  # a stage's own column, gone from its result


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic, by the labels in ``tables_dir``.

    Null and empty texts stay, and so do repeated rows unless they are toxic. Without any
    toxic label every document stays.
    """
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return score_toxicity(docs, model, score_col=ADDED).where(F.col(ADDED) < 0.5).drop(ADDED)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the runs of lines that an earlier one holds.

    ``n_chars`` follows the text. Documents of which nothing is left go; those that were null or
    empty before stay as they are.
    """
    left = drop_repeated_lines(docs, removed_col=ADDED).where((F.col(ADDED) == 0) | (F.trim("text") != ""))
    n_chars = F.when(F.col(ADDED) > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", n_chars).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near-duplicates, repeated rows included. Null, empty and
    wordless texts are similar to none and stay."""
    numbered = stage_numbered(docs.select(F.struct("*").alias("doc")), "numbered_documents")
    classes = near_duplicate_classes(numbered.select("row", "doc.doc_id", "doc.text"))
    return numbered.join(classes.where("kept").select("row"), "row").select("doc.*")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in as many copies (none to two) as the mix of sources takes. A null source is
    one of its own; a null or empty text has no words and no bearing on the mix."""
    whole = docs.select(F.struct("*").alias("doc"), "source", word_count(F.col("text")).alias("size"))
    return mix_sources(whole).where("copies > 0").select(
        "doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences. A null or empty text is packed as an
    end of text alone; repeated rows are packed as often as they come."""
    return packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_passages),
    ("near_duplicates", keep_one_of_each),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stage_table(stage(spark, docs, tables_dir), f"corpus_{name}")
    return STAGES[-1][1](spark, docs, tables_dir)

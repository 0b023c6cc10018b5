"""Deleting repeated runs of lines with a distributed suffix array over line ids.

Each document is a sequence of line ids. Prefix doubling ranks the suffixes by their
first 1, 2, 4, ... lines: the rank for twice as many lines follows from the pair of ranks
at a suffix and that many lines behind it. Suffixes of equal rank share a prefix, which
makes them an interval of the suffix array with at least that longest common prefix. A
suffix whose rank is unique takes no further part, so only repeated runs are carried on.

A run is deleted where it has come before and holds at least ``min_words`` words. Every
line of such a run lies in a shortest piece of the run that still has ``min_words``
words, so it is enough to look up these pieces, each as two overlapping intervals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brasa.llm.mixing import word_count
from brasa.sinks import stage_numbered, stage_table
from brasa.sources.detections import read_table

MIN_WORDS = 50


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per line with words: its document's ``row`` and ``id``, its number ``i`` among
    such lines and ``line_no`` among all, its hash ``h`` and its ``words``."""
    lines = F.transform(F.split(F.col(text_col), "\n"), lambda line, j: F.struct(
        j.alias("line_no"), F.xxhash64(F.trim(line)).alias("h"), word_count(line).alias("words")))
    spoken = F.filter(lines, lambda line: line["words"] > 0)
    return docs.select("row", F.col(id_col).alias("id"), F.posexplode(spoken).alias("i", "line")).select(
        "row", "id", "i", "line.*")


def _pieces(repeated: DataFrame, min_words: int) -> DataFrame:
    """The shortest pieces of at least ``min_words`` words that start or end at each line of
    a stretch of repeated lines: (row, stretch, i, length)."""
    stretch = Window.partitionBy("row", "stretch")
    forth, back = stretch.orderBy("upto"), stretch.orderBy(-F.col("since"))
    far = lambda w: w.rangeBetween(Window.unboundedPreceding, -min_words)
    found = (repeated.withColumn("upto", F.sum("words").over(stretch.orderBy("i")))
             .withColumn("since", F.col("upto") - F.col("words"))
             .withColumn("first", F.min("i").over(stretch)).withColumn("last", F.max("i").over(stretch))
             .withColumn("total", F.sum("words").over(stretch))
             .withColumn("start", F.coalesce(F.max("i").over(far(forth)) + 1, F.col("first")))
             .withColumn("stop", F.coalesce(F.min("i").over(far(back)) - 1, F.col("last"))))
    ends_here = F.when(F.col("upto") >= min_words, F.struct(
        F.col("start").alias("i"), (F.col("i") - F.col("start") + 1).alias("length")))
    starts_here = F.when(F.col("total") - F.col("since") >= min_words, F.struct(
        F.col("i").alias("i"), (F.col("stop") - F.col("i") + 1).alias("length")))
    return found.select("row", "id", F.explode(F.array_distinct(F.array(ends_here, starts_here))).alias("p")).where(
        "p is not null").select("row", "id", "p.*")


def _doubled(ranks: DataFrame, lines: int) -> DataFrame:
    """Ranks by the first ``2 * lines`` lines from ``ranks`` by the first ``lines``, for
    the suffixes that share them with another.

    A rank is (``h``, ``o``): the hash of the first line and an order among the suffixes
    that start with it, so it is found without a sort of all suffixes.
    """
    ahead = Window.partitionBy("row").orderBy("i").rangeBetween(lines, lines)
    paired = (ranks.withColumn("next", F.first(F.struct("h", "o")).over(ahead)).where("next is not null")
              .select("row", "i", "h", "o", F.col("next.h").alias("h2"), F.col("next.o").alias("o2")))
    pair = ["h", "o", "h2", "o2"]
    smaller = Window.partitionBy("h", "o").orderBy("h2", "o2").rowsBetween(Window.unboundedPreceding, -1)
    shared = (paired.groupBy(pair).agg(F.count("*").alias("n")).where("n > 1")
              .withColumn("rank", F.col("o") + F.coalesce(F.sum("n").over(smaller), F.lit(0))).drop("n"))
    return paired.join(shared, pair).select("row", "i", "h", F.col("rank").alias("o"))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_words: int = MIN_WORDS) -> DataFrame:
    """(``row``, ``gone``): for each document with such lines, the numbers of the lines that
    lie in a run of at least ``min_words`` words which also stands further ahead, in an
    earlier document (by id, null last, then row) or earlier in the same one."""
    lines = stage_table(_lines(docs, id_col, text_col), "lines")
    # Counts are stored before they meet their rows again: Spark splits the rows of a very common
    # key over several tasks only where both sides of a join are read as they are.
    often = stage_table(lines.groupBy("h").agg(F.count("*").alias("n")).where("n > 1").select("h"), "common_lines")
    by_row = Window.partitionBy("row").orderBy("i")
    repeated = stage_table(lines.join(often, "h").withColumn(
        "stretch", F.col("i") - F.row_number().over(by_row)), "repeated_lines")
    pieces = stage_table(_pieces(repeated, min_words), "line_pieces")

    # Pieces of one line are looked up by its hash, longer ones by the ranks of their
    # first and last 2 ** k lines. A line has a word, so no piece has over min_words lines.
    key = ["length", "h", "o", "h2", "o2"]
    alone = repeated.join(pieces.where("length = 1"), ["row", "i"]).select(
        "row", pieces["id"], "i", "length", "h", *[F.lit(0).cast("long").alias(c) for c in key[2:]])
    keyed, width = [alone], 1
    ranks = repeated.select("row", "i", "h", F.lit(0).cast("long").alias("o"))
    while width * 2 <= min_words:
        ranks = stage_table(_doubled(ranks, width), "line_ranks")
        width *= 2
        if ranks.isEmpty():
            break
        ends = ranks.select("row", F.col("i").alias("end"), F.col("h").alias("h2"), F.col("o").alias("o2"))
        keyed.append(pieces.where(F.col("length").between(width, 2 * width - 1))
                     .withColumn("end", F.col("i") + F.col("length") - width)
                     .join(ranks, ["row", "i"]).join(ends, ["row", "end"])
                     .select("row", "id", "i", *key))
    found = keyed[0]
    for more in keyed[1:]:
        found = found.unionByName(more)
    found = stage_table(found.withColumn("place", F.struct(F.col("id").isNull(), "id", "row", "i")), "line_keys")
    first = stage_table(found.groupBy(key).agg(F.min("place").alias("first"), F.count("*").alias("n"))
                        .where("n > 1").drop("n"), "first_places")
    later = found.join(first, key).where(F.col("place") > F.col("first"))
    gone = later.select("row", F.explode(F.sequence("i", F.col("i") + F.col("length") - 1)).alias("i")).distinct()
    return repeated.join(gone, ["row", "i"]).groupBy("row").agg(F.collect_list("line_no").alias("gone"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_words: int = MIN_WORDS, removed_col: str = "removed_lines") -> DataFrame:
    """``docs`` without the runs of lines that came before, and with the number of
    ``removed_col`` lines.

    Lines are compared without blanks at their ends; lines without words are ignored and
    stay. The first copy of every line stays. A text without such runs is returned as it
    is, null and empty ones too. All columns stay; one named ``removed_col`` is replaced.
    ``docs`` is stored once with numbered rows, which every later step reads.
    """
    docs = docs.drop(removed_col)
    numbered = stage_numbered(docs.select(F.struct("*").alias("doc")), "numbered_documents")
    texts = numbered.select("row", *[F.col(f"doc.`{c}`") for c in dict.fromkeys((id_col, text_col))])
    gone = repeated_lines(texts, id_col, text_col, min_words)
    text = F.col(f"doc.`{text_col}`")
    left = F.array_join(F.filter(F.split(text, "\n"), lambda line, j: ~F.array_contains("gone", j)), "\n")
    return numbered.join(gone, "row", "left").select(
        *[F.when(F.col("gone").isNull(), text).otherwise(left).alias(c)
          if c == text_col else F.col(f"doc.`{c}`") for c in docs.columns],
        F.coalesce(F.size("gone"), F.lit(0)).alias(removed_col))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without runs of 50 words or more that an earlier one holds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs)

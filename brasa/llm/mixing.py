"""Mixing sources to target weights by entropy balancing.

Every source gets a target number of words. Document rates are the ones closest to
taking each document once (in relative entropy) that meet the target: ``exp(l * size)``,
capped at the largest number of copies, with one multiplier ``l`` per source. Newton steps
on the convex dual find it. Rates are then rounded to whole copies so that each source's
words stay near the target.

Rates depend only on source and size, so the steps run over the counts of documents per
(source, size), which grow far more slowly than the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brasa.sinks import stage_table
from brasa.sources.detections import read_table

WEIGHTS = (5, 2, 1)  # of the sources in order, repeating
TOTAL_SHARE = 1.5  # size of the mix against that of all documents
MAX_COPIES = 2
NEWTON_STEPS = 16
ROUNDING_STEPS = 4
RANK_SHARDS = 64


def word_count(text: Column) -> Column:
    """Number of runs of characters that are neither blanks, tabs nor line ends."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``target`` words of each row of (source, source_size), one row per source.

    Sources by code point, null last, share ``TOTAL_SHARE`` of all words by weight. None
    gets more than ``MAX_COPIES`` times its size; what is above goes to the others by
    weight, until none is above.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)),
                          ((F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1).cast("int"))
    every = Window.partitionBy()
    # From the source that reaches its cap first to the one that does so last: a source is
    # capped if sharing out what the ones before it leave would take it above its cap.
    filled = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filled.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0))
    capped = F.col("fills_at") * F.sum("weight").over(onwards) <= left
    open_weight = F.sum(F.when(~F.col("capped"), F.col("weight"))).over(every)
    open_words = F.col("total") - F.coalesce(
        F.sum(F.when(F.col("capped"), F.col("cap"))).over(every), F.lit(0))
    return (sizes.withColumn("weight", weight)
            .withColumn("cap", F.col("source_size") * F.lit(float(MAX_COPIES)))
            .withColumn("fills_at", F.col("cap") / F.col("weight"))
            .withColumn("total", F.sum("source_size").over(every) * F.lit(TOTAL_SHARE))
            .withColumn("capped", capped)
            .withColumn("target", F.when(F.col("capped"), F.col("cap"))
                        .otherwise(F.try_divide(open_words * F.col("weight"), open_weight)))
            .select("source", "source_size", "target"))


def _balanced_rates(cells: DataFrame) -> DataFrame:
    """``cells`` (source, size, docs, source_size, target) with the ``rate`` of each size."""
    source = Window.partitionBy("source")
    words = F.col("docs") * F.col("size")
    # Sizes relative to the typical one keep the multipliers near 1.
    cells = (cells.withColumn("x", F.try_divide(
        F.col("size") * F.col("source_size"), F.sum(words * F.col("size")).over(source)))
             .withColumn("l", F.lit(0.0)).withColumn("low", F.lit(float("-inf")))
             .withColumn("high", F.lit(float("inf"))))
    rate = F.least(F.exp(F.col("l") * F.col("x")), F.lit(float(MAX_COPIES)))
    for _ in range(NEWTON_STEPS):
        taken, slope = F.col("taken"), F.col("slope")
        cells = (cells.withColumn("taken", F.sum(words * rate).over(source))
                 .withColumn("slope", F.sum(F.when(rate < MAX_COPIES, words * rate * F.col("x"))
                                            .otherwise(0.0)).over(source))
                 .withColumn("low", F.when(taken < F.col("target"), F.col("l")).otherwise(F.col("low")))
                 .withColumn("high", F.when(taken > F.col("target"), F.col("l")).otherwise(F.col("high")))
                 # A step on the logarithm: exact when all sizes are equal.
                 .withColumn("next", F.col("l") + F.try_divide(
                     F.log(F.try_divide(F.col("target"), taken)) * taken, slope))
                 .withColumn("l", F.when((F.col("next") > F.col("low")) & (F.col("next") < F.col("high")),
                                         F.col("next"))
                             .when((F.col("low") > float("-inf")) & (F.col("high") < float("inf")),
                                   (F.col("low") + F.col("high")) / 2)
                             .otherwise(F.col("l"))))
    full = F.col("target") >= MAX_COPIES * F.col("source_size")
    return cells.withColumn("rate", F.when(full, float(MAX_COPIES)).otherwise(F.coalesce(rate, F.lit(1.0))))


def _rounded_copies(cells: DataFrame) -> DataFrame:
    """``cells`` with ``copies``, the whole number of copies of all documents of each size."""
    source = Window.partitionBy("source")
    falling = source.orderBy(F.col("size").desc())
    due = F.sum(F.col("docs") * F.col("rate")).over(falling)
    cells = (cells.withColumn("due", F.round(due).cast("long"))
             .withColumn("copies", F.col("due") - F.coalesce(F.lag("due").over(falling), F.lit(0)))
             .withColumn("copies", F.least("copies", F.col("docs") * MAX_COPIES)))
    # What rounding leaves over or short is settled with documents that fit it, from the
    # largest down. If they are too few, one larger document first goes too far, provided
    # that the others can make up for it.
    before = falling.rowsBetween(Window.unboundedPreceding, -1)
    short, size = F.col("short"), F.col("size")
    spare = F.when(short > 0, F.col("docs") * MAX_COPIES - F.col("copies")).otherwise(F.col("copies"))
    for step in range(ROUNDING_STEPS):
        room = F.abs(short) - F.coalesce(F.sum(F.col("fits") * size).over(before), F.lit(0))
        change = F.greatest(F.lit(0), F.least("fits", F.floor(F.try_divide(room, size))))
        cells = (cells.withColumn("short", F.col("target") - F.sum(F.col("copies") * size).over(source))
                 .withColumn("fits", F.when((size > 0) & (size <= F.abs(short)), spare).otherwise(0))
                 .withColumn("change", F.coalesce(change, F.lit(0))))
        if step == 0:
            cells = (cells.withColumn("reach", F.sum(F.col("fits") * size).over(source))
                     .withColumn("larger", F.min(F.when((size > F.abs(short)) & (spare > 0), size)).over(source))
                     .withColumn("back", F.sum((F.col("docs") * MAX_COPIES - spare) * F.when(size <= F.abs(short), size)).over(source))
                     .withColumn("change", F.when((F.col("reach") < 0.99 * F.abs(short))
                                                  & (F.col("larger") - F.abs(short) <= F.col("back")),
                                                  (size == F.col("larger")).cast("int")).otherwise(F.col("change"))))
        cells = cells.withColumn("copies", F.col("copies") + F.col("change") * F.signum(short).cast("long"))
    return cells


def mix_sources(docs: DataFrame) -> DataFrame:
    """``docs`` (any columns, with ``source`` and a word count ``size``) with ``source_size``,
    the source's ``target`` and the ``copies`` (0 to ``MAX_COPIES``) that the mix takes.

    Null sources form one source; documents without words are taken once and count for
    nothing. Columns of the result's names are replaced. Which documents of equal source
    and size get the extra copy follows a hash of their columns, so reruns agree. ``docs``
    is read twice.

    The tables of sources and of (source, size) are handled by one task per source; the
    documents of one source and size are ranked in ``RANK_SHARDS`` shards, so copies of
    one text in very large numbers are spread as well.
    """
    made = ["source_size", "target", "copies"]
    docs = docs.drop(*made)
    marked = docs.select(F.struct("*").alias("doc"), "source", "size", F.xxhash64(*docs.columns).alias("mark"))
    marked = marked.withColumn("shard", F.pmod("mark", F.lit(RANK_SHARDS)))
    shards = marked.groupBy("source", "size", "shard").agg(F.count("*").alias("in_shard"))
    cells = shards.groupBy("source", "size").agg(F.sum("in_shard").alias("docs"))
    sizes = cells.groupBy("source").agg(F.sum(F.col("docs") * F.col("size")).alias("source_size"))
    targets = source_targets(sizes)
    cells = cells.alias("c").join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source"))).select(
        "c.*", "t.source_size", "t.target")
    cells = stage_table(_rounded_copies(_balanced_rates(cells)).select(
        "source", "size", "docs", *made), "mix_cells")

    # The first (copies mod docs) documents of a size get one copy more than the others.
    earlier = Window.partitionBy("source", "size").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.withColumn("earlier", F.coalesce(F.sum("in_shard").over(earlier), F.lit(0)))
    same = lambda a, b, *names: [F.col(f"{a}.{n}").eqNullSafe(F.col(f"{b}.{n}")) for n in names]
    plan = shards.alias("s").join(cells.alias("c"), same("s", "c", "source", "size")).select("s.*", "c.docs", *made)
    joined = marked.alias("d").join(plan.alias("p"), same("d", "p", "source", "size", "shard"), "left")
    rank = F.row_number().over(Window.partitionBy("d.source", "d.size", "d.shard").orderBy("d.mark"))
    copies = F.floor(F.col("p.copies") / F.col("p.docs")) + F.when(
        rank + F.col("p.earlier") <= F.col("p.copies") % F.col("p.docs"), 1).otherwise(0)
    copies = F.when(F.col("d.size") > 0, copies).otherwise(1)
    return joined.select("d.doc", "p.source_size", "p.target", copies.cast("long").alias("copies")).select(
        "doc.*", *made)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    docs = read_table(spark, tables_dir, "documents")
    sizes = stage_table(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "word_counts")
    return mix_sources(sizes).select("doc_id", "size", "source_size", "target",
                                     (F.col("copies") * F.col("size")).alias("taken"))

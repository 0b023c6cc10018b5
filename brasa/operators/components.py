"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasa.session import fresh_path, on_store


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``edges`` (two columns of numbers): the
    smallest node that can be reached from it.

    Alternating stars: each round points the larger neighbours of every node, and then the
    smaller ones, at the smallest neighbour, until only stars are left. That takes a number
    of rounds logarithmic in the size of a component. Minima are combined before they are
    shuffled, so a node with very many neighbours is no bottleneck. Every round is stored, and
    removed again once the next one is.
    """
    a, b = edges.columns
    spark, made = edges.sparkSession, []

    def stored(table: DataFrame, name: str) -> DataFrame:
        path = fresh_path(spark, name)
        table.write.parquet(path, compression="zstd")
        made.append(path)
        return spark.read.parquet(path)

    stars = stored(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct(), "links")
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (both.where("v > u").join(low, "u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")))
        large = stored(large.distinct(), "large_stars")
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        stars = stored(small.select("e.*").where("u <> v").distinct(), "stars")
        while len(made) > 1:
            store, path = on_store(spark, made.pop(0))
            store.delete(path, True)
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = stars.select(F.col("v").alias("node")).distinct()
    return stars.toDF("node", "component").unionByName(roots.withColumn("component", F.col("node")))

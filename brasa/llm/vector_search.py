"""Approximate search by inner product over balanced posting lists.

Vectors are lengthened by one component so that the largest inner product becomes the
smallest distance. A bounded sample is clustered with a penalty on full clusters, which
keeps the posting lists balanced. A vector near a boundary is stored in several lists.
A graph over the centroids, kept in memory, finds the lists closest to a vector; a query
reads only those whose distance is within a ratio of the closest one's. How many lists that
takes depends on the vectors and on the number of lists, so it is measured: a few queries
are also answered from all rows, and more lists are read until enough of that is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brasa.sinks import stage_table
from brasa.sources.detections import read_table

SAMPLE_ROWS = 20_000  # that fit the clusters; fewer rows are used whole
LIST_ROWS = 250  # wanted in a posting list
MAX_LISTS = 4_096  # bounds the centroids that each task holds
LEAST_PROBES = 8  # lists that a query reads even if the closest is far closer than the others
TARGET_RECALL = 0.95  # of the true neighbours of the measured queries
MEASURED_QUERIES = 256
BLOCK_ROWS = 20_000  # of one list that are searched by one task at a time


class CentroidGraph:
    """Centroids linked to their nearest others; a walk finds the ones closest to a vector."""

    def __init__(self, centroids: np.ndarray, links: int = 24):
        self.centroids, self.norms = centroids, (centroids ** 2).sum(1)
        links = min(links, len(centroids) - 1)
        near = self.norms[None, :] - 2 * centroids @ centroids.T
        np.fill_diagonal(near, np.inf)
        self.links = np.argsort(near, axis=1, kind="stable")[:, :links]
        # A few evenly spread starts reach every region.
        self.starts = np.unique(np.linspace(0, len(centroids) - 1, 32).astype(int))

    def closest(self, vectors: np.ndarray, n: int, width: int = 48) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances and numbers of the ``n`` closest centroids found, nearest first."""
        rows, size = np.arange(len(vectors))[:, None], len(self.centroids)
        n, width = min(n, size), min(max(n, width), size)
        distance = np.full((len(vectors), size), np.inf, dtype=np.float32)
        opened = np.zeros((len(vectors), size), dtype=bool)
        own = (vectors ** 2).sum(1)[:, None]
        if n > 48 and n * self.links.shape[1] >= size:  # a walk would reach all of them anyway
            distance = np.maximum(own + self.norms - 2 * vectors @ self.centroids.T, 0)
            found = np.argsort(distance, axis=1, kind="stable")[:, :n]
            return distance[rows, found], found
        reached = np.broadcast_to(self.starts, (len(vectors), len(self.starts)))
        while True:
            dots = np.einsum("qd,qkd->qk", vectors, self.centroids[reached])
            distance[rows, reached] = np.maximum(own + self.norms[reached] - 2 * dots, 0)
            best = np.argpartition(distance, width - 1, axis=1)[:, :width]
            waiting = np.where(opened[rows, best], np.inf, distance[rows, best])
            if not self.links.size or np.isinf(waiting).all():
                break
            # The closest centroids not yet opened, two at a time.
            step = best[rows, np.argsort(waiting, axis=1)[:, :2]]
            opened[rows, step] = True
            reached = self.links[step].reshape(len(vectors), -1)
        order = np.argsort(distance[rows, best], axis=1, kind="stable")[:, :n]
        found = best[rows, order]
        return distance[rows, found], found


def balanced_centroids(sample: np.ndarray, lists: int, rounds: int = 12) -> np.ndarray:
    """Centroids of ``lists`` clusters of about equal size: a cluster above its share looks
    farther away in the next round."""
    pick = np.random.default_rng(0)
    centroids = sample[pick.choice(len(sample), lists, replace=False)].copy()
    penalty = np.zeros(lists, dtype=np.float32)
    spread = float(sample.var(0).sum()) or 1.0
    for _ in range(rounds):
        nearest = np.concatenate([
            np.argmin((centroids ** 2).sum(1) - 2 * part @ centroids.T + penalty, axis=1)
            for part in np.array_split(sample, -(-len(sample) // 4096))])
        counts = np.bincount(nearest, minlength=lists)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        filled = counts > 0
        centroids[filled] = sums[filled] / counts[filled, None]
        centroids[~filled] = sample[pick.choice(len(sample), int((~filled).sum()))]
        penalty += 0.05 * spread * (counts * lists / len(sample) - 1).clip(-1, 1)
        penalty -= penalty.min()
    return centroids


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()) if len(column) else np.zeros((0, 1))


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(``id``, ``v``) of the vectors without null or non-finite components, not all zero."""
    v = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    fine = F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return (vectors.select(F.col(id_col).alias("id"), v.alias("v"))
            .where(F.col("v").isNotNull() & fine & F.exists("v", lambda x: x != 0)))


def _lists_near(graph: CentroidGraph, vectors: np.ndarray, least: int, most: int,
                ratio: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` closest lists of each vector, and which of them are within ``ratio`` of the
    closest one's distance or among the first ``least``."""
    distance, found = graph.closest(vectors, most)
    near = distance <= ratio ** 2 * distance[:, :1] + 1e-9
    near[:, :least] = True
    return found, near


def _true_neighbours(table: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """(``query``, ``id``): the ``k`` rows of the whole ``table`` with the largest inner product
    for each of a few queries, which are numbered from 0."""
    def best_of_part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = None
        for batch in batches:
            own = batch["id"].to_numpy()
            scores = queries @ _matrix(batch["v"]).T
            scores[ids[:, None] == own[None, :]] = -np.inf
            row, column = np.nonzero(scores > -np.inf)
            if scores.shape[1] > k:
                column = np.argpartition(-scores, k - 1, axis=1)[:, :k].ravel()
                row = np.repeat(np.arange(len(queries)), k)
            new = pd.DataFrame({"query": row, "id": own[column], "score": scores[row, column]})
            best = pd.concat([best, new[new["score"] > -np.inf]])
            best = best.sort_values(["score", "id"], ascending=[False, True]).groupby("query").head(k)
        if best is not None:
            yield best

    found = table.select("id", "v").mapInPandas(best_of_part, f"query int, id {dict(table.dtypes)['id']}, score double")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (found.dropDuplicates(["query", "id"]).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query", "id"))


def lists_to_read(graph: CentroidGraph, vectors: np.ndarray, homes: pd.DataFrame, most: int, ratio: float) -> tuple[int, int]:
    """The least and largest number of lists that a query has to read, from the lists (``homes``:
    ``query``, ``id``, ``list``) that hold the true neighbours of the queries ``vectors``.

    Both double until ``TARGET_RECALL`` is met, at the latest when every list is read.
    """
    least, size = LEAST_PROBES, len(graph.centroids)
    while least < size and len(homes):
        found, near = _lists_near(graph, vectors, least, most, ratio)
        read = np.zeros((len(vectors), size), dtype=bool)
        row, pick = np.nonzero(near)
        read[row, found[row, pick]] = True
        hit = homes.assign(hit=read[homes["query"], homes["list"]]).groupby(["query", "id"])["hit"].any()
        if hit.mean() >= TARGET_RECALL:
            break
        least, most = most, 2 * most
    return least, most


def search_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
                   vector_col: str = "embedding", replicas: int = 4, probes: int = 32,
                   store_ratio: float = 1.15, probe_ratio: float = 1.6) -> DataFrame:
    """The ``k`` rows of ``vectors`` found with the largest inner product for each row of
    ``queries``: ``query_id``, ``rank`` from 1, ``id_col`` and ``score`` in double precision.

    Equal scores go to the smaller id. A row is no match for the query with its own id;
    if there are fewer than ``k`` others, all found are returned. Vectors that are null,
    all zero or hold null or non-finite components take no part, nor do vectors of
    another length than most. Extra columns are left out.

    The clusters are fitted on at most ``SAMPLE_ROWS`` rows; every row is indexed. A vector
    is stored in up to ``replicas`` lists within ``store_ratio`` of its closest distance,
    and a query reads up to ``probes`` lists within ``probe_ratio``, or more if these hold
    less than ``TARGET_RECALL`` of the true neighbours of ``MEASURED_QUERIES`` queries. A long
    list (of very many equal vectors, say) is searched in blocks by several tasks.
    """
    spark = vectors.sparkSession
    usable = stage_table(_usable(vectors, id_col, vector_col), "vectors")
    asked = _usable(queries, id_col, vector_col)
    kinds = usable.groupBy(F.size("v").alias("length")).agg(
        F.count("*").alias("rows"), F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)).alias("norm")
    ).orderBy(F.desc("rows"), "length").limit(1).collect()
    schema = f"query_id {dict(queries.dtypes)[id_col]}, rank int, `{id_col}` {dict(vectors.dtypes)[id_col]}, score double"
    if not kinds:
        return spark.createDataFrame([], schema)
    length, rows, norm = kinds[0]
    usable, asked = usable.where(F.size("v") == length), asked.where(F.size("v") == length)

    sample = usable.orderBy(F.xxhash64("id", "v")).limit(SAMPLE_ROWS) if rows > SAMPLE_ROWS else usable
    points = _matrix(sample.select("v").toPandas()["v"]).astype(np.float32)
    lift = lambda m: np.sqrt(np.maximum(norm - (m ** 2).sum(1, keepdims=True), 0))
    lists = int(min(max(1, rows // LIST_ROWS), MAX_LISTS, len(points)))
    shared = spark.sparkContext.broadcast(balanced_centroids(np.hstack([points, lift(points)]), lists))

    def lifted(m: np.ndarray, stored: bool) -> np.ndarray:
        # Queries are scaled to the same length, which keeps the order of products.
        m = m if stored else m * np.sqrt(norm / (m ** 2).sum(1, keepdims=True))
        return np.hstack([m, lift(m) if stored else np.zeros((len(m), 1))]).astype(np.float32)

    def routed(table: DataFrame, least: int, most: int, ratio: float, stored: bool) -> DataFrame:
        """Each row once per list it belongs to."""
        def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            graph = CentroidGraph(shared.value)
            step = max(1, min(1024, 65_536 // most))  # bounds the copies made at a time
            for batch in batches:
                for at in range(0, len(batch), step):
                    part = batch.iloc[at:at + step]
                    found, near = _lists_near(graph, lifted(_matrix(part["v"]), stored), least, most, ratio)
                    row, pick = np.nonzero(near)
                    yield part.iloc[row].assign(list=found[row, pick])
        return table.mapInPandas(route, f"id {dict(table.dtypes)['id']}, v array<double>, list int")

    stored = stage_table(routed(usable, 1, replicas, store_ratio, True), "posting_lists")
    measured = asked.orderBy(F.xxhash64("id", "v")).limit(MEASURED_QUERIES).toPandas()
    least = LEAST_PROBES
    if len(measured) and lists > least:
        m = _matrix(measured["v"])
        truth = _true_neighbours(usable, measured["id"].to_numpy(), m, k)
        homes = stored.join(F.broadcast(truth), "id").select("query", "id", "list").toPandas()
        least, probes = lists_to_read(CentroidGraph(shared.value), lifted(m, False), homes, probes, probe_ratio)
    sizes = stored.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    stored = stored.join(sizes, "list").select(
        "id", "v", "list", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"))
    each = sizes.select(F.col("list").alias("in_list"),
                        F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)).alias("block"))
    wanted = routed(asked, least, probes, probe_ratio, False).join(each, F.col("list") == F.col("in_list")).select(
        "id", "v", "list", "block")

    def nearest(rows: pd.DataFrame, searches: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", kind="stable")
        ids, m, found = rows["id"].to_numpy(), _matrix(rows["v"]), []
        for at in range(0, len(searches) if len(rows) else 0, 256):
            part = searches.iloc[at:at + 256]
            scores = _matrix(part["v"]) @ m.T
            scores[part["id"].to_numpy()[:, None] == ids[None, :]] = -np.inf
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            row, _ = np.nonzero(np.ones_like(best))
            found.append(pd.DataFrame({"query_id": part["id"].to_numpy()[row], "id": ids[best.ravel()],
                                       "score": scores[row, best.ravel()]}))
        found = pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})
        return found[found["score"] > -np.inf]

    kind = dict(usable.dtypes)["id"]
    found = stored.groupBy("list", "block").cogroup(wanted.groupBy("list", "block")).applyInPandas(
        nearest, f"query_id {dict(asked.dtypes)['id']}, id {kind}, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.dropDuplicates(["query_id", "id"]).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every one whose id is divisible by 20."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return search_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))

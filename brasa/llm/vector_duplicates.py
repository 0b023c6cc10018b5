"""Near-duplicate embeddings, found with a forest of random-projection trees.

Every tree splits the vectors again and again by their projection on a random direction, at
the median. A vector close to a cut goes to both sides, so two similar vectors rarely end in
different leaves, and several trees leave hardly a pair apart. Inside a leaf every vector is
compared with every other one, and linked vectors are joined into components.

The splits need no driver: each leaf that is still too large is cut by what a sample of its
own rows says, all leaves and trees at once, until none can be split further. A leaf of
vectors that all lie close together stays whole and is compared in blocks by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.operators.components import connected_components
from brasa.sinks import stage_table
from brasa.sources.detections import read_table

THRESHOLD = 0.9
TREES = 4
LEAF_ROWS = 2_000  # a leaf with more is split, or compared in blocks of so many
SAMPLED_ROWS = 2_000  # of each leaf, to place its cuts; every row is put into leaves
LEVELS = 6  # splits between two shuffles
MARGIN = 0.24  # spill on both sides of a cut, over the root of the number of components
LARGEST_CHILD = 0.8  # of a node's rows; a cut that leaves more on one side splits nothing

_LEAF = ["dims", "tree", "leaf"]
_INNER = 2 ** LEVELS - 1  # cuts of a subtree of LEVELS levels, the root first


def _unit(column: pd.Series) -> np.ndarray:
    """Vectors in double precision, scaled to length 1 without overflow."""
    m = np.stack(column.to_numpy()).astype(np.float64)
    m /= np.abs(m).max(axis=1, keepdims=True)
    return m / np.sqrt((m * m).sum(axis=1, keepdims=True))


def _projected(m: np.ndarray, tree: int, turn: int) -> np.ndarray:
    """Projections of unit vectors on the random directions of a tree's next levels."""
    directions = np.random.default_rng([m.shape[1], tree, turn]).normal(size=(m.shape[1], LEVELS))
    return m @ (directions / np.sqrt((directions ** 2).sum(axis=0)))


def subtree(projections: np.ndarray, weight: float, margin: float) -> np.ndarray:
    """The cuts of a leaf, from the projections of sampled rows that stand for ``weight`` rows
    each. A node that is small enough or that no cut divides has none (NaN) and passes all
    rows on to its first child."""
    cuts = np.full(_INNER, np.nan)
    nodes = [(0, np.arange(len(projections)))]
    for level in range(LEVELS):
        below = []
        for at, rows in nodes:
            x = projections[rows, level]
            cut = np.median(x) if len(x) else 0.0
            first, second = rows[x < cut + margin], rows[x >= cut - margin]
            if len(rows) * weight > LEAF_ROWS and max(len(first), len(second)) <= LARGEST_CHILD * len(rows):
                cuts[at] = cut
                below += [(2 * at + 1, first), (2 * at + 2, second)]
            else:
                below.append((2 * at + 1, rows))
        nodes = below
    return cuts


def leaves_below(projections: np.ndarray, cuts: np.ndarray, margin: float) -> tuple[np.ndarray, np.ndarray]:
    """(row, number of the leaf) for every leaf that each row falls into under its own cuts."""
    rows = np.arange(len(projections))
    at = np.zeros(len(rows), dtype=np.int64)
    for level in range(LEVELS):
        cut, x = cuts[rows, at], projections[rows, level]
        first, second = np.isnan(cut) | (x < cut + margin), x >= cut - margin  # NaN compares as false
        rows = np.concatenate([rows[first], rows[second]])
        at = np.concatenate([2 * at[first] + 1, 2 * at[second] + 2])
    return rows, at - _INNER


def _split_leaves(leaves: DataFrame, vectors: DataFrame, turn: int) -> DataFrame | None:
    """``leaves`` (``node`` and the leaf it is in) with the leaves that are too large split by up
    to ``LEVELS`` levels; None if there is nothing to split."""
    large = leaves.groupBy(_LEAF).agg(F.count("*").alias("rows")).where(F.col("rows") > LEAF_ROWS)

    def place_cuts(sample: pd.DataFrame) -> pd.DataFrame:
        one = sample.iloc[0]
        weight = max(1.0, one["rows"] / SAMPLED_ROWS)
        cuts = subtree(_projected(_unit(sample["v"]), one["tree"], turn), weight, MARGIN / one["dims"] ** 0.5)
        found = pd.DataFrame({"dims": [one["dims"]], "tree": [one["tree"]], "leaf": [one["leaf"]], "cuts": [cuts]})
        return found[[not np.isnan(cuts).all()]]

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (dims, tree), part in batch.groupby(["dims", "tree"]):
                rows, below = leaves_below(_projected(_unit(part["v"]), tree, turn), np.stack(part["cuts"].to_numpy()),
                                           MARGIN / dims ** 0.5)
                part = part.iloc[rows]
                yield part[["node", "dims", "tree"]].assign(leaf=part["leaf"] * (_INNER + 1) + below)

    chosen = (F.pmod(F.xxhash64("node", "tree", F.lit(turn)), F.lit(1 << 30)) * F.col("rows")
              < F.lit(SAMPLED_ROWS * (1 << 30)))
    sample = leaves.join(large, _LEAF).where(chosen).join(vectors.select("node", "v"), "node")
    cuts = stage_table(sample.groupBy(_LEAF).applyInPandas(
        place_cuts, "dims int, tree int, leaf long, cuts array<double>"), "cuts")
    if cuts.isEmpty():
        return None
    split = leaves.join(cuts, _LEAF).join(vectors.select("node", "v"), "node").mapInPandas(
        route, "node long, dims int, tree int, leaf long")
    return stage_table(leaves.join(cuts, _LEAF, "left_anti").select("node", *_LEAF).unionByName(split), "leaves")


def _seen_before(codes: pd.Series, code: int) -> np.ndarray:
    """Which rows also share a leaf with a smaller code, so that each pair counts once."""
    codes = [c[c < code] for c in codes]
    owner = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
    values, places, counts = np.unique(np.concatenate(codes), return_inverse=True, return_counts=True)
    shared = np.zeros((len(codes), len(codes)), dtype=bool)
    column = np.cumsum(counts > 1) - 1
    keep = counts[places] > 1
    owner, places = owner[keep], column[places[keep]]
    for start in range(0, int((counts > 1).sum()), 1024):
        here = (places >= start) & (places < start + 1024)
        m = np.zeros((len(codes), 1024), dtype=np.float32)
        m[owner[here], places[here] - start] = 1
        shared |= m @ m.T > 0
    return shared


def link_leaf(group: pd.DataFrame) -> pd.DataFrame:
    """For the vectors of a leaf (or of two blocks of one) with links that no earlier leaf has:
    the number of linked rows, and the smallest node that each hangs together with here."""
    m, nodes, copies = _unit(group["v"]), group["node"].to_numpy(), group["copies"].to_numpy()
    across = group["low"].iloc[0] != group["high"].iloc[0]
    first = (group["block"] == group["low"]).to_numpy()
    linked = m @ m.T >= THRESHOLD
    np.fill_diagonal(linked, False)
    if across:  # pairs inside one block are another task's
        linked &= first[:, None] != first[None, :]
    some = np.flatnonzero(linked.any(axis=1))
    if len(some):
        linked, nodes, copies = linked[np.ix_(some, some)], nodes[some], copies[some]
        linked &= ~_seen_before(group["codes"].iloc[some], group["code"].iloc[0])
    else:
        linked, nodes, copies = linked[:0, :0], nodes[:0], copies[:0]
    head = nodes.copy()
    while True:
        lowest = np.array([min(own, head[row].min(initial=own)) for own, row in zip(head, linked)], dtype=np.int64)
        if (lowest == head).all():
            break
        head = lowest
    links = linked @ copies
    return pd.DataFrame({"node": nodes, "links": links, "head": head})[links > 0]


def _leaf_links(leaves: DataFrame, vectors: DataFrame) -> DataFrame:
    """The links found in all leaves. Every vector also carries the codes of its leaves."""
    leaves = leaves.withColumn("code", F.xxhash64(*_LEAF))
    codes = leaves.groupBy("node").agg(F.array_sort(F.collect_set("code")).alias("codes"))
    blocks = leaves.groupBy("code").agg(F.count("*").alias("rows")).where("rows > 1").select(
        "code", F.ceil(F.col("rows") / LEAF_ROWS).cast("int").alias("blocks"))
    each = (vectors.join(codes, "node").select("node", "copies", "v", "codes", F.explode("codes").alias("code"))
            .join(blocks, "code").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    return each.groupBy("code", "low", "high").applyInPandas(link_leaf, "node long, links long, head long")


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per row of ``vectors``: its id, the number ``n_links`` of other rows with a cosine
    of at least 0.9, the ``component_id`` (the smallest id that links lead to, its own
    included) and whether it is ``kept`` as the one of its component.

    Vectors that are null, empty, all zero or hold null or non-finite components are linked
    with nothing, and only vectors of the same length are compared. Equal vectors are compared
    once, so copies cost no more than one vector; repeated rows are copies. Of rows with the
    same smallest id one is kept. An empty table gives an empty result.
    """
    x = F.transform(F.col(vector_col), lambda c: c.cast("double"))
    fine = F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c)) & F.exists(x, lambda c: c != 0)
    rows = stage_table(vectors.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                                      F.when(fine, F.col(vector_col)).alias("v")), "vectors")
    copies = stage_table(rows.where("v IS NOT NULL").groupBy("v").agg(
        F.min("row").alias("node"), F.count("*").alias("copies")), "distinct_vectors")

    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    leaves = copies.select("node", F.size("v").alias("dims"), trees.alias("tree"), F.lit(0).cast("long").alias("leaf"))
    for turn in range(10):  # a leaf's number has room for ten turns of LEVELS bits
        split = _split_leaves(leaves, copies, turn)
        if split is None:
            break
        leaves = split
    found = stage_table(_leaf_links(leaves, copies), "leaf_links")

    components = connected_components(found.select("node", "head"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = copies.join(links, "node", "left").join(components, "node", "left").select(
        "v", F.coalesce("component", "node").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    told = stage_table(rows.join(known, "v", "left").select(
        "row", "id", F.coalesce("component", "row").alias("component"), F.coalesce("n_links", F.lit(0)).alias("n_links")), "linked_vectors")
    first = told.groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"))
    return told.join(first, "component").select(F.col("id").alias(id_col), "n_links", F.col("first.id").alias("component_id"),
                                                (F.col("row") == F.col("first.row")).alias("kept"))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its number of near-duplicates and its component."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"))

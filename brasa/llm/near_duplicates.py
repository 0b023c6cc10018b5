"""Near-duplicate documents: a Jaccard join on word shingles with a MinHash LSH forest.

Every text becomes the set of its runs of five words. Texts with equal sets are one node.
Each tree of the forest labels the nodes with a sequence of MinHash values and is a trie of
these labels: sorted by label, the nodes below one prefix lie side by side. Nodes are compared
below their longest common prefixes first. Prefixes are then shortened value by value until
the links found so far show that the target recall is met.

Below a prefix, two nodes are compared only where their labels as a whole agree well enough,
and only in the first tree that brings them together, so each pair counts once. The exact
similarity decides. Crowded prefixes are compared in blocks by many tasks, no pair is ever
written out, and only verified links join texts to classes. Last, the nodes of a class that no
tree has brought together are compared too, so that the links within it are complete.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.operators.components import connected_components
from brasa.sinks import stage_numbered, stage_table
from brasa.sources.detections import read_table

WORDS = 5
THRESHOLD = 0.8
TREES = 24
DEPTH = 8  # hash values of 8 bits in a tree's label
TARGET_RECALL = 0.998
# Of the 192 values, those that must agree before two texts are compared. Texts at the threshold
# share 154 on average, with a standard deviation of 5.5: one pair in a million falls below.
LEAST_EQUAL = 127
BLOCK_SHINGLES = 400_000  # verified against each other by one task at a time
BLOCK_TEXTS = 2_000  # of them, as every two texts take a place in a matrix
SLICE = 256  # rows of such a matrix that are widened to numbers at a time

_WORD = re.compile(r"\w+")
_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(0, 2 ** 63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 2 ** 63, TREES * DEPTH, dtype=np.uint64)
_POWERS = np.array([pow(0x9E3779B97F4A7C15, i, 2 ** 64) for i in range(WORDS)], dtype=np.uint64)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def chance(similarity, depth: int):
    """The chance that two texts share a prefix of ``depth`` values in some tree."""
    return 1 - (1 - similarity ** depth) ** TREES


class Shingler:
    """Hashes of the distinct shingles of texts; remembers the hashes of words."""

    def __init__(self, max_words: int = 1_000_000):
        self._words: dict[str, int] = {}
        self._max_words = max_words

    def shingles(self, text: str | None) -> np.ndarray:
        """Sorted hashes of the runs of five words, in lower case and without punctuation; a
        text of fewer words is one run, one without words has none."""
        words = _WORD.findall((text or "").lower())
        if not words:
            return np.empty(0, dtype=np.uint64)
        known = self._words
        if len(known) > self._max_words:
            known.clear()
        for w in set(words):
            if w not in known:
                known[w] = xxhash.xxh3_64_intdigest(w)
        h = np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))
        n = max(1, len(h) - WORDS + 1)
        total = np.full(n, min(len(h), WORDS), dtype=np.uint64)
        for i in range(min(WORDS, len(h))):
            total += h[i:i + n] * _POWERS[i]
        total ^= total >> np.uint64(31)
        total *= _MIX
        total ^= total >> np.uint64(29)
        return np.unique(total)


def tree_labels(shingles: np.ndarray) -> np.ndarray:
    """One number per tree: its MinHash values, 8 bits each, the first in the highest bits."""
    lowest = np.full(len(_FACTORS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 1024):
        part = shingles[at:at + 1024]
        np.minimum(lowest, (part[None, :] * _FACTORS[:, None] + _SHIFTS[:, None]).min(axis=1), out=lowest)
    values = ((lowest ^ lowest >> np.uint64(32)) * _MIX) >> np.uint64(56)
    return values.astype(">u8").astype(np.uint8).reshape(TREES, DEPTH).view(">i8").ravel().astype(np.int64)


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    shingler = Shingler()
    for batch in batches:
        sets = [shingler.shingles(t) for t in batch["text"]]
        yield pd.DataFrame({
            "row": batch["row"], "shingles": [len(s) for s in sets],
            "same": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
            "labels": [tree_labels(s) if len(s) else None for s in sets]})


def _with_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    shingler = Shingler()
    for batch in batches:
        yield batch.drop(columns="text").assign(set=[shingler.shingles(t).tobytes() for t in batch["text"]])


def similarities(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The Jaccard similarity of each left set with each right one."""
    sizes = [np.array([len(s) for s in side], dtype=np.int64) for side in (left, right)]
    values, places = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    owner = np.repeat(np.arange(len(left) + len(right)), np.concatenate(sizes))
    on_left = owner < len(left)
    # Only shingles of both sides count, a slice of them at a time.
    shared = (np.bincount(places[on_left], minlength=len(values)) > 0) & (
        np.bincount(places[~on_left], minlength=len(values)) > 0)
    column = np.where(shared, np.cumsum(shared) - 1, -1)[places]
    common = np.zeros((len(left), len(right)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for start in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, (start, start + 4096))
        m = np.zeros((len(left) + len(right), min(4096, int(shared.sum()) - start)), dtype=np.float32)
        m[owner[a:b], column[a:b] - start] = 1
        common += m[:len(left)] @ m[len(left):].T
    return common / (sizes[0][:, None] + sizes[1][None, :] - common.astype(np.float64))


def _equal_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many of the 8-bit values of two rows of labels agree, row by row."""
    low, high = np.uint64(0x7F7F7F7F7F7F7F7F), np.uint64(0x8080808080808080)
    differ = (a ^ b).view(np.uint64)
    differ = ((differ & low) + low | differ) & high  # one bit for each value that differs
    return TREES * DEPTH - np.bitwise_count(differ).sum(axis=1, dtype=np.int64)


def _to_compare(group: dict[str, np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nodes of the two blocks of a task, and which pairs of them it is to compare: those
    that no earlier tree and no longer prefix has brought together and whose labels agree."""
    low, high, tree = (group[c][0] for c in ("low", "high", "tree"))
    labels = np.stack(group["labels"])
    left, right = (np.flatnonzero(group["block"] == block) for block in (low, high))
    a, b = labels[left], labels[right]
    pairs = np.zeros((len(left), len(right)), dtype=bool)
    shift = 8 * (DEPTH - depth)
    for at in range(0, len(left), SLICE // 4):
        part = a[at:at + SLICE // 4]
        met = ((part.T[:tree, :, None] >> shift) == (b.T[:tree, None, :] >> shift)).any(axis=0)
        if depth < DEPTH:
            met |= ((part.T[:, :, None] >> shift - 8) == (b.T[:, None, :] >> shift - 8)).any(axis=0)
        if low == high:
            met |= left[at:at + SLICE // 4, None] >= right
        i, j = np.nonzero(~met)
        pairs[at + i, j] = _equal_values(part[i], b[j]) >= LEAST_EQUAL
    return left, right, pairs


def _candidates(group: dict[str, np.ndarray], depth: int) -> dict[str, np.ndarray]:
    """The nodes of a task that it has to compare with any other."""
    left, right, pairs = _to_compare(group, depth)
    needed = np.zeros(len(group["node"]), dtype=bool)
    needed[left] |= pairs.any(axis=1)
    needed[right] |= pairs.any(axis=0)
    return {c: group[c][needed] for c in ("node", "tree", "prefix", "low", "high", "block")}


def _verify(group: dict[str, np.ndarray], depth: int) -> dict[str, np.ndarray]:
    """The links of each node that a task finds, weighted by copies, the similarity of the
    weakest, and the smallest node that it hangs together with."""
    left, right, pairs = _to_compare(group, depth)
    sets = [np.frombuffer(s, dtype=np.uint64) for s in group["set"]]
    nodes, copies = group["node"], group["copies"]
    linked, weakest = np.zeros((len(nodes), len(nodes)), dtype=bool), np.ones(len(nodes))
    if pairs.any():
        similarity = similarities([sets[i] for i in left], [sets[i] for i in right])
        pairs &= similarity >= THRESHOLD - 1e-9
        similarity[~pairs] = 1
        weakest[left] = similarity.min(axis=1)
        weakest[right] = np.minimum(weakest[right], similarity.min(axis=0))
        linked[np.ix_(left, right)] = pairs
        linked |= linked.T
    slices = [linked[at:at + SLICE] for at in range(0, len(linked), SLICE)]
    links, head = np.concatenate([part @ copies for part in slices]), nodes.copy()
    while True:
        lowest = np.minimum(head, np.concatenate([
            np.where(part, head[None, :], np.iinfo(np.int64).max).min(axis=1) for part in slices]))
        if (lowest == head).all():
            break
        head = lowest
    return {c: v[links > 0] for c, v in {"node": nodes, "links": links, "weakest": weakest, "head": head}.items()}


TASK = ["tree", "prefix", "low", "high"]  # two blocks of nodes below one prefix


def _groups(batches: Iterator[pd.DataFrame]) -> Iterator[dict[str, np.ndarray]]:
    """The rows of each task, from batches sorted by task."""
    rest = None
    for batch in batches:
        rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        keys = rest[TASK].to_numpy()
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist()]
        columns = {c: rest[c].to_numpy() for c in rest}
        for start, stop in pairwise(cuts):
            yield {c: v[start:stop] for c, v in columns.items()}
        rest = rest.iloc[cuts[-1]:]
    if rest is not None and len(rest):
        yield {c: rest[c].to_numpy() for c in rest}


def _by_task(step: Callable, depth: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The results of ``step`` for all tasks, some thousand rows at a time."""
    held, rows = [], 0
    for group in _groups(batches):
        held.append(step(group, depth))
        rows += len(held[-1]["node"])
        if rows >= 5_000 or len(held) >= 5_000:
            yield pd.DataFrame({c: np.concatenate([h[c] for h in held]) for c in held[0]})
            held, rows = [], 0
    if held:
        yield pd.DataFrame({c: np.concatenate([h[c] for h in held]) for c in held[0]})


def _prefixes(nodes: DataFrame, depth: int) -> DataFrame:
    """The first ``depth`` values of each node's label in each tree."""
    return nodes.select("node", "shingles", F.posexplode("labels").alias("tree", "label")).select(
        "node", "shingles", "tree", F.shiftright("label", 8 * (DEPTH - depth)).alias("prefix"))


def _named_texts(texts: DataFrame, tasks: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``row`` is a ``node`` of ``tasks``, chosen while they are read.

    The nodes are sent to every task as bitmaps, one bit for each row, so that no other text is
    moved however many nodes there are.
    """
    named = tasks.groupBy(F.bitmap_bucket_number("node").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("node")).alias("bits"))
    place = F.bitmap_bit_position("row")
    byte = F.conv(F.hex(F.substring("bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (texts.withColumn("bucket", F.bitmap_bucket_number("row")).join(F.broadcast(named), "bucket")
            .where(F.getbit(byte, (place % 8).cast("int")) == 1).select(*texts.columns))


def _links_below(paths: DataFrame, nodes: DataFrame, texts: DataFrame, depth: int) -> DataFrame:
    """The links between nodes of equal ``tree`` and ``prefix`` that neither an earlier tree nor
    a prefix of more than ``depth`` values brings together, summed up by task and node."""
    crowded = paths.groupBy("tree", "prefix").agg(F.count("*").alias("nodes"), F.sum("shingles").alias("shingles")).where(
        "nodes > 1").select("tree", "prefix", F.ceil(F.greatest(
            F.col("shingles") / BLOCK_SHINGLES, F.col("nodes") / BLOCK_TEXTS)).cast("int").alias("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    members = (paths.join(crowded, ["tree", "prefix"])
               .select("node", "tree", "prefix", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"), other)
               .select("node", "tree", "prefix", F.least("block", "other").alias("low"),
                       F.greatest("block", "other").alias("high"), "block")
               .join(nodes.select("node", "labels"), "node"))
    near = members.repartition(*TASK).sortWithinPartitions(*TASK).mapInPandas(
        partial(_by_task, _candidates, depth), "node long, tree int, prefix long, low int, high int, block int")

    # Each text is read and cut into shingles once, then sent to the tasks that compare it. The
    # tasks are stored first, as they also tell which texts are needed.
    tasks = stage_table(near.groupBy("node").agg(F.collect_list(F.struct(*TASK, "block")).alias("tasks")), "tasks")
    sets = _named_texts(texts, tasks).join(tasks, F.col("row") == F.col("node")).select("node", "tasks", "text").mapInPandas(
        _with_shingles, "node long, tasks array<struct<tree int, prefix long, low int, high int, block int>>, set binary")
    return (sets.join(nodes.select("node", "copies", "labels"), "node")
            .select("node", "copies", "labels", "set", F.explode("tasks").alias("task"))
            .select("node", "copies", "labels", "set", "task.*").repartition(*TASK).sortWithinPartitions(*TASK)
            .mapInPandas(partial(_by_task, _verify, depth), "node long, links long, weakest double, head long"))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` (with a unique ``row``): ``row``, its id, the ``class_id``,
    the number ``n_links`` of other documents at least 0.8 similar, and whether it is
    ``kept`` as the one document of its class.

    A class holds all documents that are linked, directly or through others; its id is the
    smallest document id in it (a null id last, then the first row). Texts without words
    are similar to none. Repeated rows are copies of each other. ``docs`` is read several
    times, so its ``row`` must be stored (``stage_numbered``).
    """
    texts = docs.select("row", F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = stage_table(texts.select("row", "text").mapInPandas(
        _sketch, "row long, shingles long, same binary, labels array<long>"), "sketches")
    spoken = sketches.where("shingles > 0")
    copies = spoken.groupBy("same").agg(F.min("row").alias("node"), F.count("*").alias("copies"))
    nodes = stage_table(copies.join(spoken.select(F.col("row").alias("node"), "shingles", "labels"), "node"), "nodes")

    found = None
    for depth in range(DEPTH, 0, -1):
        links = stage_table(_links_below(_prefixes(nodes, depth), nodes, texts.select("row", "text"), depth), "links")
        found = links if found is None else found.unionByName(links)
        # A link of this similarity stands for as many as its chance to be found says. Each
        # text counts once, with its weakest link.
        weakest = found.groupBy("node").agg(F.min("weakest").alias("similarity"))
        recall = weakest.agg(F.count("*") / F.sum(1 / chance(F.col("similarity"), depth))).first()[0]
        if (recall or chance(THRESHOLD, depth)) >= TARGET_RECALL:
            break

    classes = stage_table(connected_components(found.select("node", "head")), "classes")
    within = classes.join(nodes, "node").select("node", "shingles", F.lit(TREES).alias("tree"), F.col("component").alias("prefix"))
    found = found.unionByName(_links_below(within, nodes, texts.select("row", "text"), depth))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = nodes.select("same", "node", "copies").join(classes, "node", "left").join(links, "node", "left").select(
        "same", F.coalesce("component", "node").alias("class"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    rows = stage_table(texts.select("row", "id").join(sketches.select("row", F.when(F.col("shingles") > 0, F.col("same")).alias("same")), "row")
                       .join(known, "same", "left").select("row", "id", F.coalesce("class", "row").alias("class"),
                                                           F.coalesce("n_links", F.lit(0)).alias("n_links")), "rows")
    first = rows.groupBy("class").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"))
    return rows.join(first, "class").select("row", F.col("id").alias(id_col), F.col("first.id").alias("class_id"), "n_links",
                                            (F.col("row") == F.col("first.row")).alias("kept"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of near-duplicates and its number of links."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicate_classes(stage_numbered(docs, "numbered_documents")).drop("row")

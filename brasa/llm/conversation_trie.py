"""The trie of conversation prefixes: how many conversations share their first turns.

Conversations are sorted by their turns and cut into ranges at splitters, which are taken
from a sample. Only a prefix of a splitter can be shared across a cut, so the splitters'
prefixes, the *skeleton*, are sent to every task. Each task builds the trie of its sorted
range in one pass and finishes all other nodes; for the skeleton it returns partial counts,
which are then summed. Equal conversations are ordered by their id, so even a third of all
conversations being the same one only makes them span several ranges.

A turn stands for itself by a 128-bit hash of its role and text, and a conversation by the
hashes of its turns one behind the other.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import groupby, islice

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brasa.sinks import stage_table

RANGE_ROWS = 20_000  # conversations wanted in a range
MAX_RANGES = 2_000  # bounds the splitters and so the skeleton
SAMPLED = 10  # conversations drawn for each splitter
TURN_BYTES = 16
LEAST_ID = -(1 << 63)
ID_CHUNK = 50_000  # ids of a very common conversation that are joined into one text

_SUMMED = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_COUNTS = ", ".join(f"{c} long" for c in _SUMMED)
_NODE = f"key binary, parent binary, conv_id long, depth long, turn_bytes long, {_COUNTS}, ends_sha256 string, parent_conv_id long"


def gathered_turns(rows: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns`` (role, text) in order of ``turn``, null first;
    equal turn numbers are ordered by role and text. Null roles and texts count as empty."""
    said = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(said), lambda a, b: _order(a, b)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _order(a: Column, b: Column) -> Column:
    """Comparison of two turns for sorting: -1, 0 or 1."""
    result = F.lit(0)
    for name in ("text", "role", "turn"):
        x, y = a[name], b[name]
        result = (F.when(x.isNull() & y.isNotNull(), -1).when(x.isNotNull() & y.isNull(), 1)
                  .when(x < y, -1).when(x > y, 1).otherwise(result))
    return result


def _paths(conversations: DataFrame) -> DataFrame:
    """(``conv_id``, ``path``, ``sizes``): hashes of the turns in a row, and their bytes of text."""
    turns = F.coalesce(F.col("turns"), F.array().cast("array<struct<role:string,text:string>>"))
    role, text = (lambda t: F.coalesce(t["role"], F.lit(""))), (lambda t: F.coalesce(t["text"], F.lit("")))
    hashes = F.transform(turns, lambda t: F.md5(F.concat(F.octet_length(role(t)).cast("string"), F.lit(":"), role(t), text(t))))
    return conversations.select("conv_id", F.unhex(F.array_join(hashes, "")).alias("path"),
                                F.transform(turns, lambda t: F.octet_length(text(t))).alias("sizes"))


def shared_turns(a: bytes, b: bytes) -> int:
    """The number of first turns that two paths have in common."""
    low, high = 0, min(len(a), len(b)) // TURN_BYTES
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * TURN_BYTES:middle * TURN_BYTES] == b[low * TURN_BYTES:middle * TURN_BYTES]:
            low = middle
        else:
            high = middle - 1
    return low


def splitters_of(sample: list[tuple[bytes, int]], ranges: int) -> list[tuple[bytes, int]]:
    """Up to ``ranges - 1`` splitters (path, id) that cut the sample into equal parts. A path is
    cut off behind the first turn in which it differs from the conversation before it."""
    sample, found = sorted(sample), set()
    for at in {i * len(sample) // ranges for i in range(1, ranges)} - {0}:
        before, (path, conv_id) = sample[at - 1][0], sample[at]
        found.add((path, conv_id) if before == path else (path[:(shared_turns(before, path) + 1) * TURN_BYTES], LEAST_ID))
    return sorted(found)


def prefix_keys(path: bytes) -> list[bytes]:
    """A key for every sequence of first turns: the hash of their hashes."""
    state = hashlib.md5()
    keys = [state.digest()]
    for at in range(0, len(path), TURN_BYTES):
        state.update(path[at:at + TURN_BYTES])
        keys.append(state.digest())
    return keys


class _Open:
    """A node of the range whose conversations are still being read."""

    __slots__ = ("state", "key", "low", "size", "n", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self, state, low: int, size: int):
        self.state, self.key, self.low, self.size = state, state.digest(), low, size
        self.n = self.children = self.leaves = self.saved = 0
        self.ends: list[int] = []
        self.waiting: list[tuple] = []  # finished children, until the smallest id is known


def range_trie(rows: Iterator[tuple[bytes, int, list[int]]], skeleton: set[bytes]) -> Iterator[tuple]:
    """The nodes of sorted conversations, in the columns of ``_NODE``.

    Nodes of the skeleton only hold the counts of this range: its conversations and, without
    those of other skeleton nodes, its finished children, leaves and savings.
    """
    stack: list[_Open] = []

    def close() -> list[tuple]:
        node, above = stack.pop(), stack[-1] if stack else None
        partial = node.key in skeleton
        if above:
            above.n, above.low = above.n + node.n, min(above.low, node.low)
        if not partial:
            node.leaves = node.leaves if node.children else 1
            node.saved += (node.n - 1) * node.size
            above.children, above.leaves, above.saved = above.children + 1, above.leaves + node.leaves, above.saved + node.saved
        done = [(*child, None if partial else node.low) for child in node.waiting]
        digest = None if partial else hashlib.sha256(",".join(map(str, node.ends)).encode()).hexdigest()
        own = (node.key, above.key if above else None, node.low, len(stack), node.size, node.n, node.children,
               node.leaves, node.saved, digest)
        if partial:
            return [*done, (*own, None)]
        above.waiting.append(own)
        return done

    last = b""
    for path, conv_id, sizes in rows:
        common = shared_turns(last, path)
        while len(stack) > common + 1:
            yield from close()
        if not stack:
            stack.append(_Open(hashlib.md5(), conv_id, 0))
        for depth in range(len(stack) - 1, len(path) // TURN_BYTES):
            state = stack[-1].state.copy()
            state.update(path[depth * TURN_BYTES:(depth + 1) * TURN_BYTES])
            stack.append(_Open(state, conv_id, int(sizes[depth])))
        end, last = stack[-1], path
        end.n, end.low = end.n + 1, min(end.low, conv_id)
        if end.key not in skeleton:
            end.ends.append(conv_id)  # equal paths are sorted by id
    while stack:
        yield from close()


def joined_skeleton(parts: pd.DataFrame) -> list[tuple]:
    """The skeleton's nodes, complete, from the summed counts of all ranges: key, ``conv_id``,
    depth, the four counts and ``parent_conv_id``."""
    nodes = {r.key: r._asdict() for r in parts.sort_values("depth", ascending=False).itertuples(index=False)}
    for node in nodes.values():
        node["n_leaves"] = node["n_leaves"] if node["n_children"] else 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["turn_bytes"]
        above = nodes.get(node["parent"])
        if above:
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
    return [(key, *(int(n[c]) for c in ("conv_id", "depth", *_SUMMED)),
             int(nodes[n["parent"]]["conv_id"]) if n["parent"] in nodes else None) for key, n in nodes.items()]


def _digests_of_ends(ends: DataFrame) -> DataFrame:
    """(``key``, ``ends_sha256``) of the ids that end at skeleton nodes, which may be very
    many: ranges of sorted ids are joined into pieces of text, and only these meet."""
    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, part in batch.groupby("key", sort=False):
                ids = part["conv_id"].tolist()
                for at in range(0, len(ids), ID_CHUNK):
                    piece = ids[at:at + ID_CHUNK]
                    yield pd.DataFrame({"key": [key], "first": piece[:1], "ids": [",".join(map(str, piece))]})

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, digest = None, None
        for batch in batches:
            for k, ids in zip(batch["key"], batch["ids"]):
                if k == key:
                    digest.update(b"," + ids.encode())
                    continue
                if key is not None:
                    yield pd.DataFrame({"key": [key], "ends_sha256": [digest.hexdigest()]})
                key, digest = k, hashlib.sha256(ids.encode())
        if key is not None:
            yield pd.DataFrame({"key": [key], "ends_sha256": [digest.hexdigest()]})

    pieces = (ends.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
              .mapInPandas(joined, "key binary, first long, ids string"))
    return pieces.repartition("key").sortWithinPartitions("key", "first").mapInPandas(digests, "key binary, ends_sha256 string")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns of ``conversations`` (``conv_id``, ``turns``
    of role and text), from the root without turns down.

    ``conv_id`` is the smallest of the ``n_convs`` conversations that start that way, ``depth``
    the number of turns and ``parent_conv_id`` the parent's ``conv_id`` (null for the root).
    ``n_children`` and ``n_leaves`` count children and, below or at the node, nodes without any;
    ``saved_tokens`` sums, over the same nodes, the bytes of the last text times the
    conversations that need not store it again. ``ends_sha256`` digests the ids that end here,
    in order, joined by commas.

    Null turns, roles and texts count as empty; a conversation without turns belongs to the
    root. Ids must be unique and not null. No conversations give no node. A task must hold the
    hashes of one conversation, and those nodes of its range whose parent is still open.
    """
    spark = conversations.sparkSession
    paths = stage_table(_paths(conversations), "paths")
    rows = paths.count()
    ranges = min(MAX_RANGES, -(-rows // RANGE_ROWS))
    drawn = F.pmod(F.xxhash64("conv_id"), F.lit(1 << 30)) * F.lit(max(1, rows)) <= F.lit(SAMPLED * ranges * (1 << 30))
    sample = paths.where(drawn).select("path", "conv_id") if ranges > 1 else paths.limit(0).select("path", "conv_id")
    splitters = splitters_of([(bytes(r.path), r.conv_id) for r in sample.collect()], ranges)
    skeleton = {key for path, _ in [(b"", 0), *splitters] for key in prefix_keys(path)}
    shared = spark.sparkContext.broadcast((splitters, skeleton))

    @F.pandas_udf("struct<range:int,key:binary>")
    def place(path: pd.Series, conv_id: pd.Series) -> pd.DataFrame:
        cuts, inner = shared.value
        keys = [hashlib.md5(p).digest() for p in path]
        return pd.DataFrame({"range": [bisect_right(cuts, row) for row in zip(path, conv_id)],
                             "key": [k if k in inner else None for k in keys]})

    placed = stage_table(paths.withColumn("at", place("path", "conv_id")).select("*", "at.*").drop("at"), "placed_paths")

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(batch["range"], batch["path"], batch["conv_id"], batch["sizes"]))
        # A task may get several ranges; they lie apart, so each is a trie of its own.
        nodes = (node for _, own in groupby(rows, key=lambda row: row[0])
                 for node in range_trie((row[1:] for row in own), shared.value[1]))
        while part := list(islice(nodes, 10_000)):
            yield pd.DataFrame(part, columns=[c.split()[0] for c in _NODE.split(", ")]).astype({"parent_conv_id": "Int64"})

    nodes = stage_table(placed.repartition("range").sortWithinPartitions("range", "path", "conv_id").select(
        "range", "path", "conv_id", "sizes").mapInPandas(build, _NODE), "trie_nodes")
    # Only prefixes of the splitters are left to be joined, so their sums fit one place.
    inner = F.col("ends_sha256").isNull()
    parts = nodes.where(inner).groupBy("key").agg(
        F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.first("turn_bytes").alias("turn_bytes"), *[F.sum(c).alias(c) for c in _SUMMED]).toPandas()
    for c in ("key", "parent"):
        parts[c] = parts[c].map(lambda k: None if k is None else bytes(k))
    joined = spark.createDataFrame(joined_skeleton(parts), f"key binary, conv_id long, depth long, {_COUNTS}, parent_conv_id long")
    ends = _digests_of_ends(placed.where("key IS NOT NULL").select("key", "conv_id"))
    joined = joined.join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))
    above = joined.select(F.col("key").alias("parent"), F.col("conv_id").alias("above"))
    outer = nodes.where(~inner).join(above, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    columns = ["conv_id", "depth", "parent_conv_id", *_SUMMED, "ends_sha256"]
    return outer.select(*columns).unionByName(joined.select(*columns))

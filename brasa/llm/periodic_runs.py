"""Periodic runs of words: passages that repeat themselves over and over.

Equal passages of a text are found by its suffixes. Suffixes are united into classes in the
order of their longest common prefixes (LCP), the longest first, as Kruskal's algorithm
takes its edges. Each class keeps its positions in order. Where two positions become
neighbours at a distance within the LCP, the text repeats with that distance as its period,
and the stretch is a run. Every run shows up in this way exactly once, from its start.

A run of at least ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods repeats a passage of
two thirds of that length, so texts without a repeated passage of ``SEED_WORDS`` words, by
far the most, are told apart first and need no suffixes.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 24
LEAST_PERIODS = 3
SEED_WORDS = LEAST_WORDS - LEAST_WORDS // LEAST_PERIODS  # a run's first words, found again a period later

RUN_TYPE = "struct<words:int,runs:array<struct<start:int,length:int,period:int>>,collapsed:string>"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Positions:
    """Positions in order, kept in short lists by their high bits, so that adding one to a
    very large class stays cheap."""

    BITS = 10

    def __init__(self, first: int):
        self.size, self.lists, self.used = 1, {first >> self.BITS: [first]}, [first >> self.BITS]

    def __iter__(self) -> Iterator[int]:
        return (x for key in self.used for x in self.lists[key])

    def add(self, x: int) -> tuple[int, int]:
        """Add ``x`` and return its neighbours, -1 where there is none."""
        key = x >> self.BITS
        values = self.lists.get(key)
        if values is None:
            values = self.lists[key] = []
            insort(self.used, key)
        at = bisect_left(values, x)
        values.insert(at, x)
        self.size += 1
        before = values[at - 1] if at else -1
        after = values[at + 1] if at + 1 < len(values) else -1
        if before < 0 or after < 0:
            place = bisect_left(self.used, key)
            if before < 0 and place:
                before = self.lists[self.used[place - 1]][-1]
            if after < 0 and place + 1 < len(self.used):
                after = self.lists[self.used[place + 1]][0]
        return before, after


def repeats_a_passage(ids: np.ndarray) -> bool:
    """Whether some ``SEED_WORDS`` words of the text stand in it twice, by their hashes: never
    false for a text that does, hardly ever true for another."""
    h, width = ids.astype(np.uint64), 1
    while width * 2 <= SEED_WORDS and len(h) > width:
        h = h[:-width] * _FACTOR + h[width:]
        h ^= h >> np.uint64(29)
        width *= 2
    h = np.sort(h)
    return bool((h[1:] == h[:-1]).any())


def common_prefixes(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of a text and the LCP of each suffix in it with the one before."""
    n, width = len(ids), 1
    ranks = [np.unique(ids, return_inverse=True)[1].astype(np.int64)]
    while True:
        rank = ranks[-1]
        behind = np.zeros(n, dtype=np.int64)  # 0 beyond the end, which sorts first
        behind[:max(0, n - width)] = rank[width:] + 1
        key = rank * (n + 1) + behind
        order = np.argsort(key, kind="stable")
        new = np.empty(n, dtype=np.int64)
        new[order] = np.cumsum(np.concatenate([[0], key[order][1:] != key[order][:-1]]))
        width *= 2
        if new[order[-1]] == n - 1:
            break
        ranks.append(new)
    # Equal ranks after 1, 2, 4, ... words tell in halving steps how far two suffixes agree.
    a, b = order[:-1].copy(), order[1:].copy()
    lcp = np.zeros(n, dtype=np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        inside = np.flatnonzero((a < n) & (b < n))
        same = inside[ranks[k][a[inside]] == ranks[k][b[inside]]]
        a[same] += 1 << k
        b[same] += 1 << k
        lcp[same + 1] += 1 << k
    return order, lcp


def runs_of(ids: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by start and then period."""
    if len(ids) < LEAST_WORDS or not repeats_a_passage(ids):
        return []
    order, lcp = common_prefixes(ids)
    edges = np.flatnonzero(lcp >= SEED_WORDS)
    edges = edges[np.argsort(-lcp[edges], kind="stable")]
    place, words = order.tolist(), ids.tolist()
    parent: dict[int, int] = {}
    classes: dict[int, Positions] = {}

    def top(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    found = []
    for edge, common in zip(edges.tolist(), lcp[edges].tolist()):
        small, large = top(edge - 1), top(edge)
        for root in (small, large):
            if root not in classes:
                classes[root] = Positions(place[root])
        if classes[small].size > classes[large].size:
            small, large = large, small
        into = classes[large]
        parent[small] = large
        # Neighbours from both classes; ``open_pair`` waits for the next position, which may
        # come between.
        last, open_pair, pairs = -1, None, []
        for x in classes.pop(small):
            before, after = into.add(x)
            if open_pair and x > open_pair[1]:
                pairs.append(open_pair)
            if before >= 0 and before != last:
                pairs.append((before, x))
            last, open_pair = x, (x, after) if after >= 0 else None
        if open_pair:
            pairs.append(open_pair)
        for i, j in pairs:
            period = j - i
            if common + period >= max(LEAST_WORDS, LEAST_PERIODS * period) and (
                    i == 0 or words[i - 1] != words[j - 1]):  # else the run starts further ahead
                found.append((i, common + period, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats from its first period."""
    dropped = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    return [w for w, gone in zip(words, np.cumsum(dropped).tolist()) if not gone]


def _read(text: str | None) -> tuple[int, list[dict], str]:
    words = (text or "").encode().split()  # bytes are split at blanks, tabs and line ends only
    numbers = {w: i for i, w in enumerate(set(words))}
    runs = runs_of(np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words)))
    kept = collapse(words, runs) if runs else words
    return len(words), [dict(zip(("start", "length", "period"), r)) for r in runs], b" ".join(kept).decode()


def find_runs(docs: DataFrame, text_col: str = "text", runs_col: str = "periodic") -> DataFrame:
    """``docs`` with a column of the number of ``words`` of each whole text, its ``runs`` (from
    word ``start``, counted from 0, over ``length`` words with the smallest ``period``) and the
    ``collapsed`` text: its words joined by blanks, each run cut down to its first period.

    A run is as long as its period holds, has at least 24 words and three periods; runs of
    different periods may overlap. Null and empty texts have no words and no runs. All columns
    stay; one named ``runs_col`` is replaced. One narrow pass, so copies and frequent sources
    cost no more than other rows; a task holds one text and its suffixes at a time.
    """
    @F.pandas_udf(RUN_TYPE)
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([_read(t) for t in texts], columns=["words", "runs", "collapsed"])

    return docs.withColumn(runs_col, read(F.col(text_col)))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document (``doc_id``, ``text``) the number of runs, the one with most repetitions
    (ties: the first, then the shortest period) and digests of all runs and of the collapsed text."""
    runs = F.col("periodic.runs")
    # length / period is compared exactly, by products of whole numbers.
    more = lambda a, b: (a["length"].cast("long") * b["period"] > b["length"].cast("long") * a["period"])
    best = F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))
    listed = F.array_join(F.transform(runs, lambda r: F.concat(
        F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n"))), "")
    found = find_runs(docs.select("doc_id", "text")).select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), best.alias("best"), F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("periodic.collapsed", 256).alias("collapsed_sha256"))
    length, period = F.col("best.length").cast("long"), F.col("best.period").cast("long")
    return found.select("doc_id", "n_runs", F.col("best.start").cast("long").alias("start"), length.alias("length"),
                        period.alias("period"), F.floor(length * 1000 / period).cast("long").alias("exponent_milli"),
                        "runs_sha256", "collapsed_sha256")

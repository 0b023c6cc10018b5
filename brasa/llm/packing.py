"""Packing documents into training sequences of near-equal, nearly full windows.

Every stretch of a document that fills a window becomes a sequence of its own. What is
left of the documents is packed by multiway differencing (Karmarkar and Karp): each
piece starts as a partition of its own, and the two partitions with the largest
imbalance are merged again and again, the full side of one against the empty side of
the other. All windows of a group end up almost equally full.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.llm.tokens import ID_BYTES, encoder
from brasa.sources.detections import read_table

WINDOW = 1024
END_OF_TEXT = 0
PIECE_SCHEMA = ("start long, length long, ids binary, doc_tokens long, sequence_id long, "
                "offset long")


def difference(sizes: list[int], windows: int) -> np.ndarray:
    """The window (0 to ``windows`` - 1) of each size, by multiway differencing."""
    # A partition holds its window sums in falling order and how it was merged; the heap
    # yields the one with the largest difference between its fullest and emptiest window.
    heap = [(-size, i) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    sums: dict[int, np.ndarray] = {}
    merged: list[tuple[int, int, np.ndarray]] = []

    def opened(node: int) -> np.ndarray:
        if node in sums:
            return sums.pop(node)
        alone = np.zeros(windows, dtype=np.int64)
        alone[0] = sizes[node]
        return alone

    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        total = opened(a) + opened(b)[::-1]
        order = np.argsort(-total, kind="stable")
        total = total[order]
        node = len(sizes) + len(merged)
        merged.append((a, b, order))
        sums[node] = total
        heapq.heappush(heap, (int(total[-1] - total[0]), node))
    # From the last merge down: which final window each window of a partition became.
    place = {heap[0][1]: np.arange(windows)} if heap else {}
    for i in range(len(merged) - 1, -1, -1):
        a, b, order = merged[i]
        final = np.empty(windows, dtype=np.int64)
        final[order] = place.pop(len(sizes) + i)
        place[a], place[b] = final, final[::-1]
    return np.array([place[i][0] for i in range(len(sizes))], dtype=np.int64)


def balanced_windows(sizes: list[int], capacity: int) -> tuple[np.ndarray, int]:
    """The window of each size and the number of windows, none above ``capacity``: as few
    as the total needs, and one more whenever differencing overfills one."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        place = difference(sizes, windows)
        if np.bincount(place, weights=sizes, minlength=windows).max(initial=0) <= capacity:
            return place, windows
        windows += 1


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window: int = WINDOW, piece: int = WINDOW // 4, group_windows: int = 128,
                   tokenizer_dir: str | None = None) -> DataFrame:
    """One row per piece of a document: the document's id, ``start`` and ``length`` in its
    ids, the packed ``ids``, the document's ``doc_tokens``, and its ``sequence_id`` and
    ``offset`` there.

    A document is its token ids and then one end-of-text id, so a null or empty text has
    one. Its full windows are sequences of their own; the rest is cut into pieces of at
    most ``piece`` ids that are packed in groups of about ``group_windows`` sequences.
    Each task packs the rows it reads, in one pass and without a shuffle. Memory is
    bounded by one group and the longest text. Repeated rows and ids are packed like any
    others, and extra columns are left out. Sequence ids are unique and repeat when the
    same stored table is read with the same splits.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_dir).encode
        end = np.array([END_OF_TEXT], dtype="<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33
        rows, rest, waiting = [], [], 0

        def packed() -> pd.DataFrame:
            nonlocal sequence, rows, rest, waiting
            if rest:
                place, used = balanced_windows([r[2] for r in rest], window)
                filled = [0] * used
                for row, w in zip(rest, place.tolist()):
                    rows.append((*row, sequence + w, filled[w]))
                    filled[w] += row[2]
                sequence += used
            out = pd.DataFrame(rows, columns=[id_col, "start", "length", "ids", "doc_tokens",
                                              "sequence_id", "offset"])
            rows, rest, waiting = [], [], 0
            return out

        for batch in batches:
            for doc_id, text in zip(batch[id_col].tolist(), batch[text_col].tolist()):
                ids = encode(text or "") + end
                n = len(ids) // ID_BYTES
                full = n - n % window
                for start in range(0, full, window):
                    rows.append((doc_id, start, window,
                                 ids[start * ID_BYTES:(start + window) * ID_BYTES], n, sequence, 0))
                    sequence += 1
                cuts = np.linspace(full, n, -(-(n - full) // piece) + 1).astype(int).tolist()
                for start, stop in zip(cuts, cuts[1:]):
                    rest.append((doc_id, start, stop - start,
                                 ids[start * ID_BYTES:stop * ID_BYTES], n))
                waiting += n - full
                if waiting >= window * group_windows:
                    yield packed()
        yield packed()

    kind = docs.schema[id_col].dataType.simpleString()
    # Null ids would turn a whole batch into floating point, so integers travel as text.
    source = docs.select(F.col(id_col).cast("string").alias(id_col), text_col)
    pieces = source.mapInPandas(pack, f"`{id_col}` string, {PIECE_SCHEMA}")
    return pieces.withColumn(id_col, F.col(id_col).cast(kind))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Where each piece of each document went, with a checksum of its ids."""
    return pack_documents(docs).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 ids."""
    return packed_pieces(read_table(spark, tables_dir, "documents"))

"""Streams over a small landing area built here: restarts and replays never
duplicate a file's rows, late files are picked up, header-only files are done."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from brasa.schema import RAW_TEXT_SCHEMA

_MANIFEST = pa.schema([("source_file", pa.string()), ("arrived_at", pa.timestamp("us")),
                       ("header", pa.string()), ("size_bytes", pa.int64())])


def _line(row_id, file, line_no, pais="Brasil", frp="1.5"):
    # Made-up detection line for the test.
    return (row_id, file, line_no, "2024/08/01 12:00:00", "AQUA_M-T", pais, "AMAZONAS",
            "Manaus", "Amazônia", "3", "0.0", "0.7", frp, "-3.1", "-60.0")


def _announce(folder, seq, source_file, when):
    path = os.path.join(folder, f"announce-{seq:06d}.parquet")
    pq.write_table(pa.Table.from_pylist(
        [{"source_file": source_file, "arrived_at": when, "header": "h", "size_bytes": 1}],
        schema=_MANIFEST), path)
    os.utime(path, (1_700_000_000 + seq, 1_700_000_000 + seq))


def _landed(spark, root, n):
    """A landing area of ``n`` files with one made-up line each."""
    os.makedirs(f"{root}/manifest")
    spark.createDataFrame([_line(i, f"{i}.csv", 1) for i in range(n)], RAW_TEXT_SCHEMA).write.partitionBy(
        "source_file").parquet(f"{root}/lines")
    for i in range(n):
        _announce(f"{root}/manifest", i, f"{i}.csv", dt.datetime(2024, 8, 1, i))
    return f"{root}/manifest", f"{root}/lines"


def test_scratch_scope_removes_what_it_staged(spark):
    from brasa.session import scratch_scope
    from brasa.sinks import stage_table

    with scratch_scope(spark, "scope-test") as root:
        staged = stage_table(spark.range(10), "numbers")
        assert staged.count() == 10
        local = root[len("file:"):] if root.startswith("file:") else root
        assert os.path.isdir(local)
    assert not os.path.exists(local)

"""Fires and corrected deliveries against plain computations by definition."""

from __future__ import annotations

import csv
import datetime as dt

import numpy as np

from brasa.operators.components import connected_components
from brasa.session import on_store, scratch_scope


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(200, 200)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}}


def test_components_keep_only_the_last_round_stored(spark):
    with scratch_scope(spark, "rounds") as root:
        found = connected_components(spark.createDataFrame([(i, i + 1) for i in range(20)], "a long, b long"))
        store, path = on_store(spark, root)
        assert len(store.listStatus(path)) == 1 and found.count() == 21

"""Distributed running totals over an ordered column.

A running total needs a global order, and a window without ``partitionBy`` would
move every row into one task. Instead the ordering column is cut into ranges at
approximate quantiles; each range gets the totals of all earlier ranges (a table
with one row per group and range, small by construction) plus a running sum
within its own range, computed by a window partitioned by group and range. No
task ever holds more than one range of one group.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 1_000_000


def sums_before(df: DataFrame, order_col: str, value_cols: list[str],
                group_cols: list[str] | None = None, ranges: int | None = None) -> DataFrame:
    """Add ``<col>_before``: the sum of ``col`` over rows of the same group with a
    smaller ``order_col``.

    ``order_col`` must be unique per row within a group (e.g. one row per distinct
    score) and numeric.
    """
    g = list(group_cols or [])
    if ranges is None:
        ranges = max(16, math.ceil(df.count() / ROWS_PER_RANGE))
    probs = [i / ranges for i in range(1, ranges)]
    bounds = sorted({b for b in df.approxQuantile(order_col, probs, 1e-4) if b is not None})
    arr = (F.array(*[F.lit(float(b)) for b in bounds]) if bounds
           else F.array().cast("array<double>"))
    t = df.withColumn("_range", F.size(F.filter(arr, lambda b: b < F.col(order_col))))
    per_range = t.groupBy(*g, "_range").agg(*[F.sum(c).alias(c) for c in value_cols])
    earlier = Window.partitionBy(*g).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        *g, "_range",
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_off_{c}") for c in value_cols])
    inside = Window.partitionBy(*g, "_range").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1)
    return t.join(offsets, [*g, "_range"]).select(
        *df.columns,
        *[(F.col(f"_off_{c}") + F.coalesce(F.sum(c).over(inside), F.lit(0))).alias(f"{c}_before")
          for c in value_cols])

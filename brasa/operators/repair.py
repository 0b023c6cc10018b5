"""Repair of invalid detections from the nearest valid detection nearby.

A *recipient* is an invalid detection and a *donor* a valid one of the same scope
keys (date and municipality, plus ``source_file`` when scoped per file). Repairs
never chain: donors are always originally valid rows.

Finding the nearest donor is a spatial join. Pairing every recipient with every
donor of its key would be quadratic in the busiest municipality-day, so the join
key also carries a grid cell. Cells are cubes in space, into which positions are put
as points on a unit sphere: the poles, the antimeridian and latitudes out of range
need no special care, and one bad position changes nothing for the others. A
recipient is matched only against the cells that a ball of the search radius touches.

Both sides are first reduced to distinct positions per scope key (for donors, the
co-located donor that would win a tie), so a swarm of detections on the same
sensor pixels costs one pair per pair of positions.

For the unbounded "nearest whatever the distance" question, recipients without a
donor within the radius are searched from coarse cells to fine ones. On every level the
distances to one donor of each cell bound the nearest one, and only cells that can hold it
are looked into, a handful per recipient.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasa.functions.geo import chord, haversine_km, on_sphere
from brasa.operators.quality import COMPLETE_COLUMNS, can_become_valid, is_valid, validity_split
from brasa.schema import (
    COORDINATES,
    DAILY_KEYS,
    EARTH_RADIUS_KM,
    MEASURES,
    REPAIR_RADIUS_KM,
    SENTINEL,
    TYPED_COLUMNS,
)
from brasa.session import session_setting
from brasa.sinks import stage_table

REPAIR_MODES = ["off", "literal", "strict"]
_CELL = ["_x", "_y", "_z"]
_DONOR_FIELDS = ["km", "d_source_file", "d_line_no", "donor_row_id"] + [f"d_{m}" for m in MEASURES]


def _keys_present(df: DataFrame, keys: list[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.filter(cond)


def donor_candidates(donors: DataFrame, recipients: DataFrame,
                     scope: list[str] = DAILY_KEYS) -> DataFrame:
    """Count, per recipient, the donors sharing its scope keys.

    Donors are counted per key first (map-side combined), so the join pairs each
    recipient with a single count row instead of with every donor.
    """
    scope = list(scope)
    counts = _keys_present(donors, scope).groupBy(*scope).agg(F.count(F.lit(1)).alias("candidates"))
    return (_keys_present(recipients, scope).join(counts, scope, "inner")
            .select(F.col("row_id").alias("recipient_row_id"), "candidates"))


def _width(radius_km: float) -> float:
    """Edge of a cell: four times the search radius, so that a recipient is copied to one or two
    cells in each direction."""
    return 4.0 * chord(radius_km)


def _in_cells(don: DataFrame, radius_km: float) -> DataFrame:
    """Donors with their cell, a cube of four times the search radius."""
    return don.withColumns({c: F.floor(x / _width(radius_km)) for c, x in zip(_CELL, on_sphere("d_lat", "d_lon"))})


def _narrow_recipients(recipients: DataFrame, scope: list[str]) -> DataFrame:
    r = _keys_present(recipients, scope).filter(
        F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull())
    return r.select(F.col("row_id").alias("recipient_row_id"), *scope,
                    F.col("Latitude").alias("r_lat"), F.col("Longitude").alias("r_lon"))


def _narrow_donors(donors: DataFrame, scope: list[str]) -> DataFrame:
    d = _keys_present(donors, scope)
    return d.select(*scope, F.col("row_id").alias("donor_row_id"),
                    F.col("source_file").alias("d_source_file"),
                    F.col("line_no").alias("d_line_no"),
                    F.col("Latitude").alias("d_lat"), F.col("Longitude").alias("d_lon"),
                    *[F.col(m).alias(f"d_{m}") for m in MEASURES])


def _donor_positions(don: DataFrame, scope: list[str]) -> DataFrame:
    """One donor per scope key and distinct position: the one that wins any tie
    (smallest source_file, then line_no). Co-located donors are equally far from
    every recipient, so the others can never be chosen."""
    winner = ["d_source_file", "d_line_no", "donor_row_id"] + [f"d_{m}" for m in MEASURES]
    best = don.groupBy(*scope, *_CELL, "d_lat", "d_lon").agg(F.min(F.struct(*winner)).alias("w"))
    return best.select(*scope, *_CELL, "d_lat", "d_lon", *[F.col(f"w.{f}").alias(f) for f in winner])


def _best(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Nearest donor per recipient position; ties go to the smallest source_file,
    then line_no."""
    best = pairs.groupBy(*keys).agg(F.min(F.struct(*_DONOR_FIELDS)).alias("b"))
    return best.select(*keys, *[F.col(f"b.{f}").alias(f) for f in _DONOR_FIELDS])


def _pairs(rec: DataFrame, don: DataFrame, scope: list[str]) -> DataFrame:
    return rec.join(don, scope, "inner").withColumn(
        "km", haversine_km("r_lat", "r_lon", "d_lat", "d_lon"))


def _within(rec: DataFrame, don: DataFrame, scope: list[str], radius_km: float) -> DataFrame:
    """Nearest donor within ``radius_km`` for recipient positions that have one; ``don`` is
    in cells for that radius."""
    reach, width = chord(radius_km), _width(radius_km)
    for c, x in zip(_CELL, on_sphere("r_lat", "r_lon")):
        rec = rec.withColumn(c, F.explode(F.sequence(F.floor((x - reach) / width), F.floor((x + reach) / width))))
    pairs = _pairs(rec, don, scope + _CELL)
    return _best(pairs.filter(F.col("km") <= F.lit(float(radius_km))), _positions(scope))


def _beyond(rec: DataFrame, don: DataFrame, scope: list[str], radius_km: float) -> DataFrame:
    """Nearest donor, however far, of recipient positions; ``don`` is in cells for
    ``radius_km``.

    Four cells in each direction make up one of the next level. From the top, where few cells
    cover the earth, a recipient meets one donor of each cell below those that are left, and
    cells too far away to hold the nearest donor are left out.
    """
    keys = _positions(scope)
    width = _width(radius_km)
    top = max(0, math.ceil(math.log(1.0 / width, 4)))
    near = None
    for level in range(top, -1, -1):
        own = {c: F.floor(F.col(c) / 4 ** level) for c in _CELL}
        above = {f"{c}_above": F.floor(F.col(c) / 4 ** (level + 1)) for c in _CELL}
        some = (don.select(*scope, *[x.alias(c) for c, x in (own | above).items()], "d_lat", "d_lon")
                .groupBy(*scope, *own, *above).agg(F.min(F.struct("d_lat", "d_lon")).alias("d"))
                .select(*scope, *own, *above, "d.*"))
        pairs = _pairs(rec, some, scope) if near is None else _pairs(
            near.select(*keys, *[F.col(f"c.{c}").alias(f"{c}_above") for c in _CELL]), some, [*scope, *above])
        # No two points of a cell are further apart than its diagonal.
        half_diagonal = min(1.0, math.sqrt(3.0) * width / 2.0 * 4 ** level)
        across = 2.0 * EARTH_RADIUS_KM * math.asin(half_diagonal) * (1.0 + 1e-9)
        cells = pairs.groupBy(*keys).agg(F.min("km").alias("least"), F.collect_list(F.struct("km", *_CELL)).alias("cells"))
        near = stage_table(cells.select(*keys, F.explode(F.filter(
            "cells", lambda c: c["km"] <= F.col("least") + across)).alias("c")), "near_cells")
    return _best(_pairs(near.select(*keys, *[F.col(f"c.{c}").alias(c) for c in _CELL]), don, scope + _CELL), keys)


def _positions(scope: list[str]) -> list[str]:
    return scope + ["r_lat", "r_lon"]


def nearest_donors(donors: DataFrame, recipients: DataFrame, scope: list[str] = DAILY_KEYS,
                   within_km: float | None = None) -> DataFrame:
    """Nearest donor of each recipient with candidates and known coordinates.

    With ``within_km`` only donors at most that far count. Without it, every recipient
    with a candidate gets its nearest donor, however far.
    Columns: ``recipient_row_id``, ``donor_row_id``, ``km``, the donor's
    ``d_source_file``, ``d_line_no`` and measures ``d_<measure>``.
    """
    scope = list(scope)
    keys = _positions(scope)
    rec = _narrow_recipients(recipients, scope)
    # The search runs on distinct positions: co-located recipients share their
    # nearest donor, and only one donor per position can win. Pairs are then bounded
    # by how densely positions can lie around a point, not by how many detections
    # a busy municipality-day holds.
    rec_pos = rec.select(*keys).distinct()
    radius = REPAIR_RADIUS_KM if within_km is None else within_km
    # Donors are dealt out by scope and cell, as the search needs them, so they are shuffled once.
    don = _donor_positions(_in_cells(_narrow_donors(donors, scope), radius).repartition(*scope, *_CELL), scope)
    if within_km is not None:
        found = _within(rec_pos, don, scope, radius)
    else:
        don = stage_table(don, "donor_positions")
        close = stage_table(_within(rec_pos, don, scope, radius), "close_donors")
        rest = stage_table(rec_pos.join(close, keys, "left_anti"), "far_recipients")
        found = close.unionByName(_beyond(rest, don, scope, radius))
    return rec.join(found, keys).select("recipient_row_id", *_DONOR_FIELDS)


def radius_match(donors: DataFrame, recipients: DataFrame, scope: list[str] = DAILY_KEYS,
                 radius_km: float = REPAIR_RADIUS_KM) -> DataFrame:
    """Nearest donor of each recipient that has one within the radius (inclusive)."""
    return nearest_donors(donors, recipients, scope, within_km=radius_km)


def with_donors(donors: DataFrame, recipients: DataFrame, scope: list[str] = DAILY_KEYS,
                radius_km: float = REPAIR_RADIUS_KM) -> DataFrame:
    """Every recipient with the donor that ``radius_match`` finds for it: its ``donor_row_id``,
    ``km`` and measures ``d_<measure>``, all NULL without a donor. The table is stored.

    Donors, positions and recipients are each shuffled once, by their scope keys, and every
    step of the search runs within those parts. A scope holds one municipality's day.
    """
    scope = list(scope)
    keys, found_columns = _positions(scope), ["donor_row_id", "km", *[f"d_{m}" for m in MEASURES]]
    placed = F.coalesce(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in [*scope, *COORDINATES]]), F.lit(False))
    don = _donor_positions(_in_cells(_narrow_donors(donors, scope).repartition(*scope), radius_km), scope)
    positions = _narrow_recipients(recipients, scope).select(*keys).repartition(*scope).distinct()
    found = _within(positions, don, scope, radius_km).select(*keys, *found_columns)
    searched = (recipients.filter(placed).repartition(*scope)
                .withColumns({"r_lat": F.col("Latitude"), "r_lon": F.col("Longitude")})
                .join(found, keys, "left").select(*recipients.columns, *found_columns))
    # Recipients without a place or a key have no donor, and would all meet in one part.
    every = searched.unionByName(recipients.filter(~placed), allowMissingColumns=True)
    with session_setting(recipients.sparkSession, "spark.sql.requireAllClusterKeysForCoPartition", "false"):
        return stage_table(every, "with_donors")


def spatial_repair(matched: DataFrame, sentinel: float = SENTINEL) -> DataFrame:
    """The recipients of ``with_donors`` that have a donor, with each -999 measure replaced by
    the donor's value.

    The recipient keeps its own time, position and other values: NULLs and other
    negatives stay. Adds ``donor_row_id`` and ``distance_km``.
    """
    filled = {x: F.when(F.col(x) == F.lit(sentinel), F.col(f"d_{x}")).otherwise(F.col(x))
              for x in MEASURES}
    cols = [filled[c].alias(c) if c in filled else F.col(c) for c in _own_columns(matched)]
    return matched.filter(F.col("donor_row_id").isNotNull()).select(*cols, "donor_row_id", F.col("km").alias("distance_km"))


def unrepairable_rows(matched: DataFrame) -> DataFrame:
    """The recipients of ``with_donors`` without a donor within the radius: the repair quarantine."""
    return matched.filter(F.col("donor_row_id").isNull()).select(*_own_columns(matched))


def _own_columns(matched: DataFrame) -> list[str]:
    return [c for c in matched.columns if c not in ("donor_row_id", "km", *[f"d_{m}" for m in MEASURES])]


def union_valid_repaired(valid: DataFrame, repaired: DataFrame) -> DataFrame:
    """Valid rows (``origin`` = valid) plus complete repaired rows (``origin`` = repaired).

    Repaired rows are not validated again here: this is the *literal* set.
    """
    complete = repaired.dropna(how="any", subset=COMPLETE_COLUMNS)
    cols = [c for c in valid.columns]
    return (valid.select(*cols, F.lit("valid").alias("origin"))
            .unionByName(complete.select(*cols, F.lit("repaired").alias("origin"))))


def repaired_detections(typed: DataFrame, mode: str = "strict", scope: list[str] = DAILY_KEYS,
                        radius_km: float = REPAIR_RADIUS_KM, matched: DataFrame | None = None) -> DataFrame:
    """Detections that enter the daily rollup under a repair mode.

    ``off``: valid rows only. ``literal``: valid rows plus complete repaired rows.
    ``strict``: as literal, keeping repaired rows only if they are then valid.
    ``matched`` are the invalid rows as an earlier ``with_donors`` gave them, if there was one.
    """
    flagged = typed.select(*TYPED_COLUMNS).withColumn("_valid", is_valid())
    valid = flagged.filter("_valid").drop("_valid")
    if mode == "off":
        return valid
    if mode not in ("literal", "strict"):
        raise ValueError(f"unknown repair mode {mode!r}")
    invalid = flagged.filter(~F.col("_valid")).drop("_valid") if matched is None else matched
    if mode == "strict":
        # Only the marked readings can change, so other faults need no search for a donor.
        invalid = invalid.filter(can_become_valid())
    if matched is None:
        invalid = with_donors(valid, invalid, scope, radius_km)
    repaired = spatial_repair(invalid).drop("donor_row_id", "distance_km")
    literal = union_valid_repaired(valid, repaired)
    if mode == "strict":
        literal = literal.filter((F.col("origin") == F.lit("valid")) | is_valid())
    return literal.drop("origin")


def detections_by_mode(typed: DataFrame, scope: list[str] = DAILY_KEYS,
                       radius_km: float = REPAIR_RADIUS_KM) -> DataFrame:
    """The rows of ``repaired_detections`` under all three modes, from one search for donors. Each
    row comes once and lists its modes in ``modes``."""
    valid, invalid = validity_split(typed.select(*TYPED_COLUMNS))
    repaired = spatial_repair(with_donors(valid, invalid, scope, radius_km))
    rows = union_valid_repaired(valid, repaired.drop("donor_row_id", "distance_km"))
    modes = (F.when(F.col("origin") == "valid", F.array(*map(F.lit, REPAIR_MODES)))
             .when(is_valid(), F.array(*map(F.lit, ("literal", "strict"))))
             .otherwise(F.array(F.lit("literal"))))
    return rows.select(modes.alias("modes"), *TYPED_COLUMNS)

"""Operators checked against brute force on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from brasa.functions.geo import haversine_km
from brasa.functions.parsing import decimal_or_null, detection_time, whole_number_or_null
from brasa.operators.prefix import sums_before
from brasa.operators.repair import nearest_donors
from brasa.operators.repeats import repeated_detections
from brasa.operators.rollup import daily_rollup, daily_rollup_by_mode, monthly_history
from brasa.schema import DETECTION_COLUMNS


def test_number_parsing_turns_junk_into_null(spark):
    texts = ["12", " -5.25 ", ".5", "1e-3", "12.0", "1,5", "NaN", "Infinity", "0x10", "1d",
             "", None, "-999", "12.5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", decimal_or_null("t").alias("x"), whole_number_or_null("t").alias("n"))
    rows = {r.t: (r.x, r.n) for r in got.collect()}
    assert rows["12"] == (12.0, 12)
    assert rows[" -5.25 "] == (-5.25, None)
    assert rows[".5"] == (0.5, None)
    assert rows["1e-3"] == (0.001, None)
    assert rows["12.0"] == (12.0, 12)
    assert rows["-999"] == (-999.0, -999)
    for junk in ["1,5", "NaN", "Infinity", "0x10", "1d", "", None]:
        assert rows[junk] == (None, None), junk


def test_detection_time_accepts_real_calendar_times_only(spark):
    texts = ["2024/02/29 13:05:09", "2024-02-29 13:05:09", "2024-02-29T13:05:09",
             "2025-02-29 10:00:00", "2024-01-01 24:00:00", "2024-01-01 10:00:60",
             "2024-01-01 10:00", "2024-01-01 10:00:00 ", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.ts for r in df.select("t", detection_time("t").alias("ts")).collect()}
    want = dt.datetime(2024, 2, 29, 13, 5, 9)
    assert got["2024/02/29 13:05:09"] == want
    assert got["2024-02-29 13:05:09"] == want
    assert got["2024-02-29T13:05:09"] == want
    for bad in texts[3:]:
        assert got[bad] is None, bad


def test_running_totals_match_brute_force(spark):
    rnd = random.Random(3)
    rows = [(g, float(i), rnd.randint(0, 5), rnd.randint(0, 5)) for g in ("a", "b")
            for i in rnd.sample(range(1000), 200)]
    df = spark.createDataFrame(rows, "g string, o double, p long, n long")
    got = {(r.g, r.o): (r.p_before, r.n_before)
           for r in sums_before(df, "o", ["p", "n"], group_cols=["g"], ranges=5).collect()}
    for g, o, _, _ in rows:
        want_p = sum(p for gg, oo, p, _ in rows if gg == g and oo < o)
        want_n = sum(n for gg, oo, _, n in rows if gg == g and oo < o)
        assert got[(g, o)] == (want_p, want_n)


def _brute_metrics(pairs, threshold=0.5):
    pos = [s for y, s in pairs if y == 1 and s is not None]
    neg = [s for y, s in pairs if y == 0 and s is not None]
    auc = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    scored = [(y, s) for y, s in pairs if s is not None]
    ap, prev = 0.0, 0.0
    for t in sorted({s for _, s in scored}, reverse=True):
        tp = sum(1 for y, s in scored if s >= t and y == 1)
        k = sum(1 for _, s in scored if s >= t)
        rec = tp / len(pos)
        ap += (rec - prev) * tp / k
        prev = rec
    tp = sum(1 for y, s in pairs if y == 1 and s is not None and s >= threshold)
    fp = sum(1 for y, s in pairs if y == 0 and s is not None and s >= threshold)
    return auc, ap, tp, fp


def _km(a_lat, a_lon, b_lat, b_lon):
    p1, p2 = math.radians(a_lat), math.radians(b_lat)
    h = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b_lon - a_lon) / 2) ** 2)
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


@pytest.mark.parametrize("center", [(-3.0, -60.0), (0.0, 179.99), (84.0, 10.0)])
def test_nearest_donor_within_radius_matches_brute_force(spark, center):
    rnd = random.Random(int(abs(center[0] * 100 + center[1])))
    lat0, lon0 = center

    def point():
        lon = lon0 + rnd.uniform(-0.3, 0.3)
        lon = (lon + 180.0) % 360.0 - 180.0
        return lat0 + rnd.uniform(-0.08, 0.08), lon

    keys = [(dt.date(2024, 8, 1), "A"), (dt.date(2024, 8, 1), "B"), (dt.date(2024, 8, 2), "A")]
    donors, recipients = [], []
    rid = 0
    for d, m in keys:
        for _ in range(40):
            rid += 1
            la, lo = point()
            donors.append((rid, "f1", rid, d, m, la, lo, 1.0, 2.0, 3.0, 4.0))
        for _ in range(15):
            rid += 1
            la, lo = point()
            recipients.append((rid, d, m, la, lo))
    # A donor exactly repeated (same place, other line): ties go to the lower line.
    donors.append((rid + 1, "f1", rid + 1, *donors[0][3:]))
    # Two recipients on the same position as another: all three share one donor.
    recipients += [(rid + 2, *recipients[0][1:]), (rid + 3, *recipients[0][1:])]
    schema_d = ("row_id long, source_file string, line_no long, Data date, Municipio string, "
                "Latitude double, Longitude double, DiaSemChuva double, Precipitacao double, "
                "RiscoFogo double, FRP double")
    don = spark.createDataFrame(donors, schema_d)
    rec = spark.createDataFrame(recipients, "row_id long, Data date, Municipio string, "
                                            "Latitude double, Longitude double")
    got = {r.recipient_row_id: (r.donor_row_id, r.km)
           for r in nearest_donors(don, rec, within_km=5.0).collect()}
    want = {}
    for r_id, d, m, la, lo in recipients:
        cands = sorted((_km(la, lo, x[5], x[6]), x[1], x[2], x[0]) for x in donors
                       if x[3] == d and x[4] == m)
        cands = [c for c in cands if c[0] <= 5.0]
        if cands:
            want[r_id] = (cands[0][3], cands[0][0])
    assert set(got) == set(want)
    for k, (donor, km) in want.items():
        assert got[k][0] == donor
        assert math.isclose(got[k][1], km, rel_tol=1e-9, abs_tol=1e-9)


def test_nearest_donor_at_any_distance_matches_brute_force(spark):
    rnd = random.Random(4)
    day = dt.date(2024, 8, 1)
    # Dense donors in one municipality, a few far away, one beyond the pole and one at it.
    places = [(-5 + rnd.uniform(-0.6, 0.6), -60 + rnd.uniform(-0.6, 0.6)) for _ in range(300)]
    places += [(3.0, -52.0), (-30.0, 170.0), (95.0, -60.0), (90.0, 0.0)]
    donors = [(i, "f", i, day, "A", la, lo, 1.0, 2.0, 3.0, 4.0) for i, (la, lo) in enumerate(places)]
    points = [(-5 + rnd.uniform(-3, 3), -60 + rnd.uniform(-3, 3)) for _ in range(60)]
    points += [(0.0, 0.0), (-30.0, -179.9), (84.9, 120.0), (89.0, 45.0), (-90.0, 0.0), (-17.0, -60.0)]
    recipients = [(1000 + i, day, "A", la, lo) for i, (la, lo) in enumerate(points)] + [(2000, day, "B", -5.0, -60.0)]
    don = spark.createDataFrame(donors, "row_id long, source_file string, line_no long, Data date, Municipio string, "
                                        "Latitude double, Longitude double, DiaSemChuva double, Precipitacao double, "
                                        "RiscoFogo double, FRP double")
    rec = spark.createDataFrame(recipients, "row_id long, Data date, Municipio string, Latitude double, Longitude double")
    nearest = {1000 + i: min((_km(la, lo, *place), n) for n, place in enumerate(places))
               for i, (la, lo) in enumerate(points)}
    got = {r.recipient_row_id: r for r in nearest_donors(don, rec).collect()}
    assert set(got) == set(nearest)
    close = {r.recipient_row_id: r.donor_row_id for r in nearest_donors(don, rec, within_km=50.0).collect()}
    assert close == {k: n for k, (km, n) in nearest.items() if km <= 50}
    for k, (km, n) in nearest.items():
        assert got[k].donor_row_id == n and math.isclose(got[k].km, km, rel_tol=1e-9)


def test_haversine_is_zero_on_same_point_and_symmetric(spark):
    df = spark.createDataFrame([(-3.1, -60.0, -3.2, -60.1)], "a double, b double, c double, d double")
    r = df.select(haversine_km("a", "b", "c", "d").alias("x"),
                  haversine_km("c", "d", "a", "b").alias("y"),
                  haversine_km("a", "b", "a", "b").alias("z")).first()
    assert math.isclose(r.x, r.y) and r.z == 0.0
    assert math.isclose(r.x, _km(-3.1, -60.0, -3.2, -60.1), rel_tol=1e-12)


def test_number_parsing_agrees_with_the_decimal_pattern_on_random_text(spark):
    import re

    from brasa.functions.parsing import DECIMAL_PATTERN

    rnd = random.Random(5)
    alphabet = list("0123456789+-.eE \t") + ["d", "f", "x", "N", "a", "I", "\x01", "_", ","]
    texts = sorted({"".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 6)))
                    for _ in range(5000)})
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.x for r in df.select("t", decimal_or_null("t").alias("x")).collect()}
    pattern = re.compile(DECIMAL_PATTERN.replace(r"\s", r"[ \t\n\r\f\x0b]"), re.ASCII)
    for t in texts:
        m = pattern.match(t)
        assert got[t] == (float(m.group(1)) if m else None), repr(t)


def test_repeats_name_the_line_that_landed_first(spark):
    # Lines made up for the test: 1 to 4 repeat each other (empty text is no text), 5 has blanks.
    told = {"DataHora": "2024/08/01 10:00:00", "Municipio": "x"}
    rows = [(1, "b", 1, ""), (2, "a", 2, None), (3, "a", 1, ""), (4, "unlisted", 1, None), (5, "a", 3, " ")]
    lines = spark.createDataFrame(rows, "row_id long, source_file string, line_no int, FRP string").select(
        "*", *[F.lit(told.get(c)).cast("string").alias(c) for c in DETECTION_COLUMNS if c != "FRP"])
    files = spark.createDataFrame([("a", "2024-08-03"), ("b", "2024-08-02")], "source_file string, arrived_at string")
    got = {tuple(r) for r in repeated_detections(lines, files).collect()}
    assert got == {(2, 1, True), (3, 1, True), (4, 1, True)}


def test_months_are_set_against_the_year_before(spark):
    rows = [("x", "2023-08-01", 1.0, "Alto"), ("x", "2023-08-31", 2.0, "Baixo"), ("x", "2024-08-05", 5.0, "Alto"),
            ("x", "2024-09-05", 7.0, "Baixo"), ("y", "2024-08-05", 9.0, "Alto"), ("x", "2026-08-05", 1.0, "Alto")]
    daily = spark.createDataFrame(rows, "Municipio string, Data string, FRP double, Categoria_Risco string").withColumn(
        "Data", F.to_date("Data"))
    assert {tuple(r) for r in monthly_history(daily).collect()} == {
        ("x", 2023, 8, 2, 1, 3.0, None), ("x", 2024, 8, 1, 1, 5.0, 3.0), ("x", 2024, 9, 1, 0, 7.0, None),
        ("y", 2024, 8, 1, 1, 9.0, None), ("x", 2026, 8, 1, 1, 1.0, None)}


def _exchanges(df):
    """The shuffles by key that ``df`` plans when nothing is small enough to broadcast."""
    df.sparkSession.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        df.sparkSession.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_donors_are_shuffled_once(spark, tables_dir):
    from brasa.operators.quality import validity_split
    from brasa.operators.repair import radius_match
    from brasa.plans.common import typed

    lines = _exchanges(radius_match(*validity_split(typed(spark, tables_dir))))
    assert lines and not any("d_lat" in line for line in lines)  # by cell, and not by position before


def test_repeats_move_no_text_of_lines(spark, tables_dir):
    from brasa.plans.detections import repeated_detections

    lines = _exchanges(repeated_detections(spark, tables_dir))
    assert lines and not any("_DataHora" in line for line in lines)


def test_a_repair_shuffles_each_side_once(spark, tables_dir, monkeypatch):
    from brasa.operators import repair
    from brasa.operators.quality import validity_split
    from brasa.plans.common import typed

    planned = []
    monkeypatch.setattr(repair, "stage_table", lambda table, name: planned.extend(_exchanges(table)) or table)
    donors, recipients = validity_split(typed(spark, tables_dir))
    repair.with_donors(donors, recipients)
    assert len(planned) == 3  # donors, distinct positions of recipients, recipients
    monkeypatch.undo()
    matched = repair.with_donors(donors, recipients)
    assert matched.count() == recipients.count()
    found = {(r.recipient_row_id, r.donor_row_id, r.km) for r in repair.radius_match(donors, recipients).collect()}
    assert found == {(r.row_id, r.donor_row_id, r.km) for r in matched.where("donor_row_id IS NOT NULL").collect()}


def test_detections_are_not_copied_for_each_repair_mode(spark, tables_dir):
    from brasa.plans.daily import repair_mode_comparison

    plan = repair_mode_comparison(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Exchange")  # the plan is printed from its last step

    pick = random.Random(3)
    rows = spark.createDataFrame(
        [(dt.date(2024, 1, pick.randrange(1, 9)), pick.choice(["A", "B", None]), pick.choice([["x"], ["x", "y"], ["y"], []]),
          *[pick.choice([None, -999.0, 0.1, 2.0, 7.3]) for _ in range(6)]) for _ in range(60)],
        "Data date, Municipio string, modes array<string>, FRP double, RiscoFogo double, DiaSemChuva double, "
        "Precipitacao double, Latitude double, Longitude double")
    each = [daily_rollup(rows.where(F.array_contains("modes", m))).select(F.lit(m).alias("mode"), "*") for m in "xy"]
    wanted = each[0].union(each[1])
    got = daily_rollup_by_mode(rows, ["x", "y"])
    assert got.columns == wanted.columns and got.count() > 10
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, wanted.collect()))


def test_plain_numbers_are_not_looked_up_by_character(spark):
    texts = ["1", "-5.25", "+.5", "5.", "1e5", "0x1p3", "0X1p3", "-0x1.8p1", "/5", "5/", "1-2", "+", ".", "5:", "\x015", "5\x01"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", decimal_or_null("t").alias("x"))
    want = {"1": 1.0, "-5.25": -5.25, "+.5": 0.5, "5.": 5.0, "1e5": 1e5}
    assert {r.t: r.x for r in df.collect()} == {t: want.get(t) for t in texts}
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("substring") < plan.index("translate")  # only tried where the first test fails


def test_rolling_features_shuffle_only_what_they_need(spark):
    from brasa.operators.features import feature_engineering

    daily = spark.createDataFrame([(dt.date(2024, 8, d), "x", *[float(d)] * 6) for d in range(1, 9)], "Data date, "
                                  "Municipio string, FRP double, RiscoFogo double, DiaSemChuva double, "
                                  "Precipitacao double, Latitude double, Longitude double")
    features = feature_engineering(daily)
    plan = features._jdf.queryExecution().optimizedPlan()
    while "Window" not in plan.nodeName():
        plan = plan.children().head()
    while "Window" in plan.nodeName():
        plan = plan.children().head()
    assert len(plan.output().mkString(",").split(",")) <= len(daily.columns) + 2  # and the scaled position
    assert features.count() == 8

"""Small hand-made tables that pin boundaries and edge cases."""

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fieldflow.functions.geometry import Area
from fieldflow.operators import relational as rel
from fieldflow.operators import tracking as trk
from fieldflow.operators import zones
from fieldflow.schemas import TRACKING
from fieldflow.sources import ledger
from fieldflow.sources.sensors import sample_quarantine, scan_samples

CUSTOMER_DDL = ("custkey BIGINT, name STRING, address STRING, nationkey INT, phone STRING, "
                "acctbal DOUBLE, mktsegment STRING, comment STRING")
ORDER_DDL = ("orderkey BIGINT, custkey BIGINT, orderstatus STRING, price DOUBLE, "
             "orderdate DATE, orderpriority STRING, clerk STRING, shippriority INT, "
             "comment STRING")


def _customers(spark):
    rows = [(1, "one", "a1", 1, "p", 1000.00, "BUILDING", "c"),
            (2, "two", " 1 Elm, Flat 2 ", 1, "p", 1000.50, "building ", "c"),
            (3, "three", "a3", 1, "p", 5000.00, "MACHINERY", "c"),
            (4, "four", "a4", 1, "p", -10.00, "MACHINERY", "c"),
            (5, "five", "a5", 1, "p", 5000.00, "MACHINERY", "c"),
            (5, "five", "a5", 1, "p", 5000.00, "MACHINERY", "c"),
            (6, "six", "a6", 1, "p", 5000.00, "HOUSEHOLD", "c"),
            (6, "six", "a6 moved", 1, "p", 5000.00, "HOUSEHOLD", "c"),
            (7, None, None, 1, "p", None, "HOUSEHOLD", None)]
    return spark.createDataFrame(rows, CUSTOMER_DDL)


def _orders(spark):
    import datetime as dt
    d = dt.date.fromisoformat
    rows = [(10, 1, "F", 50.0, d("1996-01-01")), (11, 2, "F", 100.0, d("1995-01-02")),
            (12, 2, "O", 300.0, d("1997-06-01")), (13, 2, "O", 900.0, d("1995-01-01")),
            (14, 3, "F", 70.0, d("1994-12-31")), (15, 6, "P", 40.0, d("1996-01-01")),
            (16, 99, "F", 10.0, d("1996-01-01")), (17, 3, "F", None, d("1996-01-01")),
            (18, 3, "F", 20.0, None)]
    return spark.createDataFrame([r + ("1-URGENT", "clerk", 0, "c") for r in rows], ORDER_DDL)


def test_avg_order_price_cases(spark):
    got = sorted((r["custkey"], r["address"], r["avg_price"]) for r in
                 rel.avg_order_price(_customers(spark), _orders(spark)).collect())
    # 1000.50 passes, 1000.00 does not; a customer stored twice gives two rows;
    # null prices and null dates never count.
    assert got == [(2, " 1 Elm, Flat 2 ", 200.0), (6, "a6", 40.0), (6, "a6 moved", 40.0)]


def test_no_orders_and_keys_seen_once(spark):
    none = sorted(tuple(r) for r in rel.customers_without_orders(
        _customers(spark), _orders(spark)).collect())
    assert none == [(4, "four"), (5, "five"), (5, "five"), (7, None)]
    once = sorted(tuple(r) for r in rel.keys_seen_once(_customers(spark), _orders(spark))
                  .collect())
    assert once == [(4, "four"), (7, None), (99, "1")]


def test_segments_and_recent(spark):
    seg = {r["segment"]: (r["customers"], r["orders"], r["avg_price"]) for r in
           rel.segment_avg_order_price(_customers(spark), _orders(spark)).collect()}
    assert seg == {"BUILDING": (1, 2, 200.0), "HOUSEHOLD": (1, 1, 40.0)}
    recent = sorted((r["custkey"], str(r["last_orderdate"])) for r in
                    rel.customers_without_recent_orders(_customers(spark), _orders(spark))
                    .collect())
    # Customer 3's order 17 is recent although it has no price.
    assert recent == [(4, "None"), (5, "None"), (5, "None"), (7, "None")]


def test_merge_customers(spark):
    changes = spark.createDataFrame(
        [("b/customer.tbl", 2, 6, "six", "new", 1, "p", 1.0, "X", "c"),
         ("a/customer.tbl", 9, 6, "six", "older", 1, "p", 1.0, "X", "c"),
         ("a/customer.tbl", 1, 8, "eight", "a8", 1, "p", 1.0, "X", "c")],
        "path STRING, line_no BIGINT, " + CUSTOMER_DDL)
    merged = rel.merge_customers(_customers(spark), changes).collect()
    assert sorted(r["address"] for r in merged if r["custkey"] == 6) == ["new"]
    assert [r["name"] for r in merged if r["custkey"] == 8] == ["eight"]
    assert sum(1 for r in merged if r["custkey"] == 5) == 2


def test_ledger_reasons(spark):
    # Raw lines made up for the test.
    lines = spark.createDataFrame([
        ("x/customer.tbl", 1, "1|Ann|  1 Elm, Flat 2 |3|p|1000.50|SEG|note  \r"),
        ("x/customer.tbl", 2, "2|Bob|addr|3|p|n/a|SEG|note"),
        ("x/customer.tbl", 3, "3|Cy|addr|3|p|12.00|SEG|note|"),
        ("x/customer.tbl", 4, "   "),
        ("x/customer.tbl", 5, "4|Di|addr|3|p|12|SEG"),
        ("x/orders.tbl", 1, "10|1|F|100.25| 1996-01-01 |1-URGENT|clerk|0|c"),
        ("x/orders.tbl", 2, "11|1|F|100.25|1995-02-30|1-URGENT|clerk|0|c"),
        ("x/orders.tbl", 3, "12|1|F|100.25|1995-13-45|1-URGENT|clerk|x|c"),
        ("x/orders.tbl", 4, ""),
        ("x/notes.txt", 1, "hello"),
    ], "path STRING, line_no BIGINT, line STRING")
    cust = ledger.scan_customers(lines).collect()
    assert [(r["custkey"], r["address"], r["acctbal"], r["comment"]) for r in cust] == [
        (1, "  1 Elm, Flat 2 ", 1000.5, "note  ")]
    orders = ledger.scan_orders(lines).collect()
    assert [(r["orderkey"], str(r["orderdate"])) for r in orders] == [(10, "1996-01-01")]
    bad = sorted((r["path"], r["line_no"], r["reason"]) for r in
                 ledger.ledger_quarantine(lines).collect())
    assert bad == [("x/customer.tbl", 2, "bad_number"), ("x/customer.tbl", 3, "field_count"),
                   ("x/customer.tbl", 5, "field_count"), ("x/notes.txt", 1, "unknown_file"),
                   ("x/orders.tbl", 2, "bad_date"), ("x/orders.tbl", 3, "bad_number")]


def test_mixed_scan(spark):
    good = spark.createDataFrame([
        ("a", 1, "1|Ann|addr|3|p|10.00|SEG|note"),
        ("b", 1, "10|1|F|100.25|1996-01-01|1-URGENT|clerk|0|c"),
        ("b", 2, " "),
    ], "path STRING, line_no BIGINT, line STRING")
    rows = sorted((r["record"], r["custkey"], r["price"]) for r in
                  ledger.scan_mixed_records(good).collect())
    assert rows == [("customer", 1, None), ("order", 1, 100.25)]
    # Corrupted on purpose: a field missing, and a trailing pipe that makes an order of a customer.
    bad = good.unionByName(spark.createDataFrame(
        [("c", 1, "1|Ann|addr|3|p|10.00|SEG"), ("c", 2, "1|Ann|addr|3|p|10.00|SEG|note|\r")],
        "path STRING, line_no BIGINT, line STRING"))
    assert ledger.scan_mixed_records(bad).count() == 2
    assert sorted(map(tuple, ledger.mixed_quarantine(bad).collect())) == [
        ("c", 1, "1|Ann|addr|3|p|10.00|SEG", "field_count"),
        ("c", 2, "1|Ann|addr|3|p|10.00|SEG|note|\r", "bad_number")]
    assert ledger.scan_mixed_records(good, strict=True).count() == 2
    with pytest.raises(PySparkException):
        ledger.scan_mixed_records(bad, strict=True).collect()


def test_sensor_scan(spark):
    # Raw recording lines made up for the test.
    lines = spark.createDataFrame([
        ("m.csv", 1, "16,10800000000000000,1,2,3,4,5,6,7,8,9,10,11\r"),
        ("m.csv", 2, "16, 10800000000000001, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11"),
        ("m.csv", 3, "16,10800000000000002,NaN,2,3,4,5,6,7,8,9,10,11"),
        ("m.csv", 4, "16,10800000000000003,1,2,3,4,5,6,7,8,9,10"),
        ("m.csv", 5, ""),
        ("m.csv", 6, "16,10800000000000004,1,2,3,4,5,6,7,8,9,10,99999999999"),
    ], "path STRING, line_no BIGINT, line STRING")
    good = sorted((r["line_no"], r["ts_ps"], r["az"]) for r in scan_samples(lines).collect())
    assert good == [(1, 10800000000000000, 11), (2, 10800000000000001, 11)]
    bad = sorted((r["line_no"], r["reason"]) for r in sample_quarantine(lines).collect())
    assert bad == [(3, "bad_number"), (4, "field_count"), (6, "bad_number")]


# --- movement ------------------------------------------------------------------------

S = 10 ** 12
FIRST_HALF = (10753295594424116, 12557295594424116)
SECOND_HALF = (13086639146403495, 14879639146403495)


def _periods(spark):
    return spark.createDataFrame([("first_half",) + FIRST_HALF, ("second_half",) + SECOND_HALF],
                                 "period STRING, start_ps BIGINT, end_ps BIGINT")


def _samples(spark, rows):
    """rows: (match_id, sensor_id, seq, ts_ps, x, y)."""
    full = [(s, t, x, y, 0, 0, 0, 0, 0, 0, 0, 0, 0, m, q) for m, s, q, t, x, y in rows]
    return spark.createDataFrame(full, TRACKING)


def test_movement_windows_and_best(spark):
    samples = _samples(spark, [(1, 16, 1, 10800 * S, 0, 0), (1, 16, 2, 10810 * S, 3, 4),
                               (1, 16, 3, 10870 * S, 3, 19)])
    windows = {r["window_start_ms"] // 1000: (r["samples"], r["mean_step"]) for r in
               trk.movement_windows(samples, _periods(spark)).collect()}
    assert windows == {10560: (2, 5.0), 10620: (3, 10.0), 10680: (3, 10.0), 10740: (3, 10.0),
                       10800: (3, 10.0), 10860: (1, None)}
    best = {r["window_start_ms"] // 1000: (r["first_ts_ps"] // S, r["last_ts_ps"] // S,
                                            r["mean_step"])
            for r in trk.highest_avg_movement(samples, _periods(spark), 16).collect()}
    assert best[10560] == (10800, 10810, 5.0)
    assert all(best[w] == (10800, 10870, 10.0) for w in (10620, 10680, 10740, 10800, 10860))


def test_period_bounds_and_equal_times(spark):
    start, end = FIRST_HALF
    samples = _samples(spark, [
        (1, 20, 1, start, 0, 0), (1, 20, 2, end, 5, 5), (1, 20, 3, 10799999999999999, 3, 4),
        (1, 21, 1, 11000 * S, 0, 0), (1, 21, 3, 11000 * S, 6, 8), (1, 21, 2, 11000 * S, 3, 4),
    ])
    play = trk.in_play_samples(samples, _periods(spark)).collect()
    assert sorted((r["sensor_id"], r["seq"]) for r in play) == [(20, 1), (20, 3), (21, 1),
                                                                 (21, 2), (21, 3)]
    steps = {(r["sensor_id"], r["seq"]): r["step_mm"] for r in
             trk.sensor_step_distances(samples).collect()}
    # Equal times are ordered by arrival number: 1 -> 2 -> 3 along (0,0), (3,4), (6,8).
    assert steps[(21, 1)] is None and steps[(21, 2)] == 5.0 and steps[(21, 3)] == 5.0
    # 10799999999999999 ps is still before 10,800 s, in the window starting at 10,740 s.
    windows = {(r["sensor_id"], r["window_start_ms"]) for r in
               trk.movement_windows(samples, _periods(spark)).collect()}
    assert (20, 10740000) in windows and (20, 10800000) not in windows


def test_steps_across_buckets_match_model(spark):
    import random
    rnd = random.Random(7)
    rows, seq = [], 0
    for sensor in (4, 16):
        t = 10800 * S
        for _ in range(400):
            t += rnd.choice([1, 5, 40, 61, 200]) * S // 10
            seq += 1
            rows.append((1, sensor, seq, t, rnd.randint(-500, 500), rnd.randint(-500, 500)))
    # A re-sent copy gives a second row with step 0.
    rows.append(rows[10])
    got = sorted((r["sensor_id"], r["seq"], r["step_mm"]) for r in
                 trk.sensor_step_distances(_samples(spark, rows)).collect())
    expected = []
    for sensor in (4, 16):
        ordered = sorted((r for r in rows if r[1] == sensor), key=lambda r: (r[3], r[2]))
        prev = None
        for r in ordered:
            step = None if prev is None else ((r[4] - prev[4]) ** 2 + (r[5] - prev[5]) ** 2) ** .5
            expected.append((sensor, r[2], step))
            prev = r
    assert [(a, b) for a, b, _ in got] == [(a, b) for a, b, _ in sorted(expected)]
    for (_, _, x), (_, _, y) in zip(got, sorted(expected, key=lambda e: (e[0], e[1],
                                                                         e[2] or -1))):
        assert (x is None and y is None) or abs(x - y) < 1e-9


# --- zones ---------------------------------------------------------------------------

AREAS = [Area("A", 6300, 46183, 15940, 33940, "high"),
         Area("B", 6300, 46183, -33968, -15965, "low")]
LETTER_Y = {"A": 20000, "a": 33940, "B": -20000, "b": -33968, "m": 0}


def model_exits(letters):
    """The four flag rules applied one sample at a time."""
    a = b = False
    out = []
    for i, ch in enumerate(letters):
        y = LETTER_Y[ch]
        in_a, goal_a = 15940 < y < 33940, y >= 33940
        in_b, goal_b = -33968 < y < -15965, y <= -33968
        if not a and in_a:
            a = True
        elif a and not in_a:
            a = False
            out.append(("A", i, goal_a))
        elif not b and in_b:
            b = True
        elif b and not in_b:
            b = False
            out.append(("B", i, goal_b))
    return out


CASES = {"Am": [("A", 1)], "Bm": [("B", 1)], "Aa": [], "Bb": [], "AmAm": [("A", 1), ("A", 3)],
         "ABm": [("A", 1)], "ABBm": [("A", 1), ("B", 3)], "BA": [], "BAA": [("B", 2)],
         "BAbb": [("A", 2)]}


def _zone_samples(spark, sequences):
    rows = []
    for match, letters in enumerate(sequences):
        for i, ch in enumerate(letters):
            rows.append((match, 4, i, 11000 * S + i * 30 * S, 20000, LETTER_Y[ch]))
    return _samples(spark, rows)


def test_zone_cases(spark):
    sequences = list(CASES)
    exits = zones.zone_exits(_zone_samples(spark, sequences), AREAS).collect()
    got = {}
    for r in exits:
        if not r["goal"]:
            got.setdefault(sequences[r["match_id"]], []).append((r["zone"], r["seq"]))
    for letters, expected in CASES.items():
        assert sorted(got.get(letters, [])) == expected, letters


def test_zone_rules_match_model(spark):
    import itertools
    import random
    rnd = random.Random(3)
    sequences = ["".join(p) for n in range(1, 5) for p in itertools.product("AaBbm", repeat=n)]
    sequences += ["".join(rnd.choice("AaBbm") for _ in range(rnd.randint(5, 40)))
                  for _ in range(300)]
    exits = zones.zone_exits(_zone_samples(spark, sequences), AREAS).collect()
    got = {}
    for r in exits:
        got.setdefault(r["match_id"], []).append((r["zone"], r["seq"], r["goal"]))
    for match, letters in enumerate(sequences):
        assert sorted(got.get(match, [])) == sorted(model_exits(letters)), letters


def test_exit_split_across_boundaries(spark):
    # "Am" across a minute boundary, across half-time, and across two balls.
    start2 = SECOND_HALF[0]
    rows = [(1, 4, 1, 11039 * S, 20000, 20000), (1, 4, 2, 11041 * S, 20000, 0),
            (2, 4, 1, FIRST_HALF[1] - S, 20000, 20000), (2, 4, 2, start2 + S, 20000, 0),
            (3, 4, 1, 11000 * S, 20000, 20000), (3, 8, 2, 11001 * S, 20000, 0)]
    play = trk.in_play_samples(_samples(spark, rows), _periods(spark))
    got = sorted((r["match_id"], r["zone"], r["running_count"]) for r in
                 zones.averted_goals(play, AREAS).collect())
    assert got == [(1, "A", 1), (2, "A", 1)]


def test_late_samples_model(spark):
    rows = [(1, 4, 1, 100 * S, 0, 0), (1, 4, 2, 105 * S, 0, 0), (1, 4, 3, 101 * S, 0, 0),
            (1, 4, 3, 101 * S, 0, 0), (1, 4, 4, 105 * S - S // 2, 0, 0), (2, 4, 1, 50 * S, 0, 0)]
    got = sorted((r["match_id"], r["seq"], r["lateness_ps"]) for r in
                 trk.late_samples(_samples(spark, rows)).collect())
    assert got == [(1, 3, 4 * S), (1, 3, 4 * S)]


@pytest.mark.parametrize("count", [2, 70])
def test_overlapping_periods_give_one_row_per_sample(spark, count):
    minute = 60 * 10**12
    spans = [(f"p{k:02d}", k * minute, (k + 2) * minute + 5) for k in range(count)]
    periods = spark.createDataFrame(spans, "period STRING, start_ps BIGINT, end_ps BIGINT")
    times = [-1, 0, minute, 2 * minute + 4, 2 * minute + 5, (count + 1) * minute + 5]
    samples = spark.createDataFrame([(t,) for t in times], "ts_ps BIGINT")
    holding = lambda t: next((name for name, a, b in spans if a <= t < b), None)
    found = [tuple(r) for r in trk.in_play_samples(samples, periods).select("ts_ps", "period").collect()]
    assert sorted(found) == [(t, holding(t)) for t in times if holding(t)]

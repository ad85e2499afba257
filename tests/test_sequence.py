"""The bucketed ordered operators equal a plain sort of each key's rows."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldflow.functions.clock import int_div
from fieldflow.operators.sequence import max_before, number_rows, previous_row

ROWS = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 500), st.integers(-50, 50)),
                min_size=1, max_size=120)


@settings(max_examples=8, deadline=None)
@given(ROWS, st.sampled_from([1, 7, 50, 1000]))
def test_previous_row_equals_sorted_lag(spark, rows, width):
    data = [(k, t, i, v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k BIGINT, t BIGINT, seq BIGINT, v BIGINT")
    got = {r["seq"]: (None if r["prev"] is None else (r["prev"]["seq"], r["prev"]["v"]))
           for r in previous_row(df, ["k"], ["t", "seq"], ["v"],
                                 int_div(F.col("t"), width)).collect()}
    expected = {}
    for key in {d[0] for d in data}:
        ordered = sorted((d for d in data if d[0] == key), key=lambda d: (d[1], d[2]))
        prev = None
        for d in ordered:
            expected[d[2]] = None if prev is None else (prev[2], prev[3])
            prev = d
    assert got == expected


@settings(max_examples=8, deadline=None)
@given(ROWS, st.sampled_from([1, 3, 40]))
def test_max_before_equals_running_max(spark, rows, width):
    # Some rows share an arrival number, as re-sent copies do.
    data = [(k, i // 2, t) for i, (k, t, _) in enumerate(rows)]
    data = [d for i, d in enumerate(data) if i % 2 == 0 or d[0] == data[i - 1][0]]
    data = [(k, s, t if i % 2 == 0 else data[i - 1][2]) for i, (k, s, t) in enumerate(data)]
    df = spark.createDataFrame(data, "k BIGINT, seq BIGINT, ts BIGINT")
    got = sorted((r["k"], r["seq"], r["ts"], r["max_before"]) for r in
                 max_before(df, ["k"], "seq", "ts", int_div(F.col("seq"), width)).collect())
    expected = sorted(
        (k, s, t, max((t2 for k2, s2, t2 in data if k2 == k and s2 < s), default=None))
        for k, s, t in data)
    assert got == expected


@settings(max_examples=8, deadline=None)
@given(ROWS, st.sampled_from([1, 7, 1000]))
def test_number_rows_equals_sorted_places(spark, rows, width):
    data = [(k or None, t, i) for i, (k, t, _) in enumerate(rows)]
    df = spark.createDataFrame(data, "k BIGINT, t BIGINT, seq BIGINT")
    got = {r["seq"]: r["place"] for r in number_rows(
        df, ["k"], ["t", "seq"], int_div(F.col("t"), width), "place").collect()}
    assert got == {d[2]: 1 + sum(e[0] == d[0] and e[1:] < d[1:] for e in data) for d in data}

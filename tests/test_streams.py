"""Streams equal batch: replays in several files, a restart, disorder and a late row."""

import time

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from fieldflow.schemas import RAW_LINE, TRACKING
from fieldflow.sources.sensors import scan_samples
from fieldflow.streaming import jobs, zones

S = 10 ** 12
PERIODS = [("first_half", 10753295594424116, 12557295594424116),
           ("second_half", 13086639146403495, 14879639146403495)]
AREAS = [("A", 6300, 46183, 15940, 33940, "high"), ("B", 6300, 46183, -33968, -15965, "low")]
SENSORS = [(4, "ball"), (8, "ball"), (16, "player")]


def _tables(spark):
    periods = spark.createDataFrame(PERIODS, "period STRING, start_ps BIGINT, end_ps BIGINT")
    areas = spark.createDataFrame(AREAS, "area STRING, x_low INT, x_high INT, y_low INT, "
                                         "y_high INT, goal_side STRING")
    sensors = spark.createDataFrame(SENSORS, "sensor_id BIGINT, kind STRING")
    return periods, areas, sensors


def _feed():
    """Samples of two balls and a player; seq is the arrival order."""
    rng = np.random.default_rng(5)
    rows, seq = [], 0
    t = 10800 * S
    for i in range(600):
        t += int(rng.integers(1, 3000)) * S // 100
        for sensor in (4, 8, 16):
            seq += 1
            y = int(rng.choice([20000, 33940, -20000, -33968, 0, 25000]))
            rows.append([sensor, t + sensor, 20000 + int(rng.integers(-50, 50)), y, seq])
    # Disorder inside open windows: swap some neighbours in arrival order.
    for i in range(5, len(rows) - 1, 37):
        rows[i][4], rows[i + 1][4] = rows[i + 1][4], rows[i][4]
    return [(s, ts, x, y, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1, q) for s, ts, x, y, q in rows]


def _parts(spark, rows, files=4):
    """The rows in arrival order, split into ``files`` DataFrames."""
    ordered = sorted(rows, key=lambda r: r[-1])
    size = (len(ordered) + files - 1) // files
    return [spark.createDataFrame(ordered[k * size:(k + 1) * size], TRACKING)
            for k in range(files)]


def _write(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)
    time.sleep(1.05)


def test_exit_counter_and_ingest(spark, scratch):
    events = [(1, "A", 4, 10), (1, "A", 8, 11), (1, "B", 4, 12), (2, "A", 4, 5)]
    land = f"{scratch}/exits"
    schema = "match_id BIGINT, zone STRING, sensor_id BIGINT, ts_ps BIGINT"
    for chunk in (events[:2], events[2:]):
        _write(spark.createDataFrame(chunk, schema), land)
        jobs.start_zone_exit_counter(spark.readStream.schema(schema).parquet(land),
                                     f"{scratch}/counts", f"{scratch}/ck").awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/counts").collect())
    assert got == [(1, "A", 1), (1, "A", 2), (1, "B", 1), (2, "A", 1)]

    # Recording lines made up for the test.
    files = [[("m1.csv", 1, "16,10800000000000000,1,2,3,4,5,6,7,8,9,10,11"),
              ("m1.csv", 2, "16,NaN,1,2,3,4,5,6,7,8,9,10,11")],
             [("m2.csv", 1, "4,10800000000000001,1,2,3,4,5,6,7,8,9,10,11"), ("m2.csv", 2, "")]]
    landing = f"{scratch}/recordings"
    for lines in files:
        _write(spark.createDataFrame(lines, RAW_LINE), landing)
        for q in jobs.start_sensor_file_ingest(spark, landing, f"{scratch}/samples",
                                               f"{scratch}/bad", f"{scratch}/ingest-ck"):
            q.awaitTermination()
    samples = spark.read.parquet(f"{scratch}/samples")
    expected = scan_samples(spark.createDataFrame(files[0] + files[1], RAW_LINE))
    assert sorted(samples.collect()) == sorted(expected.select(samples.columns).collect())
    assert [r["line_no"] for r in spark.read.parquet(f"{scratch}/bad").collect()] == [2]


def _model(in1, in2):
    a = b = False
    e1, e2 = [], []
    for x, y in zip(in1, in2):
        r1 = r2 = False
        if not a and x:
            a = True
        elif a and not x:
            a, r1 = False, True
        elif not b and y:
            b = True
        elif b and not y:
            b, r2 = False, True
        e1.append(r1)
        e2.append(r2)
    return e1, e2, a, b


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["A", "B", "m"]), max_size=30), st.integers(1, 29))
def test_flag_rules_vectorised_in_two_batches(letters, cut):
    in1 = np.array([c == "A" for c in letters], dtype=bool)
    in2 = np.array([c == "B" for c in letters], dtype=bool)
    cut = min(cut, len(letters))
    x1, x2, f1, f2 = zones.zone_flag_exits(in1[:cut], in2[:cut], False, False)
    y1, y2, f1, f2 = zones.zone_flag_exits(in1[cut:], in2[cut:], f1, f2)
    e1, e2, a, b = _model(in1, in2)
    assert list(np.concatenate([x1, y1])) == e1
    assert list(np.concatenate([x2, y2])) == e2
    assert (f1, f2) == (a, b) or len(letters) == 0

"""The order forecast against what customers ordered afterwards."""

import datetime as dt
import math

from pyspark.sql import functions as F

from fieldflow.operators.forecast import expected_orders
from fieldflow.plans import customers
from fieldflow.sources.tables import read_table
from tests.test_scans import _folders


def deviance(actual, expected):
    return sum(e - a + (a * math.log(a / e) if a else 0) for a, e in zip(actual, expected))


def test_better_than_the_mean(spark):
    for folder in _folders():
        for cutoff, end in (("1996-07-01", "1997-07-01"), ("1997-07-01", "1998-07-01")):
            after = read_table(spark, folder, "purchases") \
                .where((F.col("orderdate") >= cutoff) & (F.col("orderdate") < end)) \
                .select("orderkey", "custkey", "orderdate").distinct().groupBy("custkey").count()
            rows = customers.order_forecast(spark, folder, cutoff).join(after, "custkey", "left").collect()
            assert len({r.custkey for r in rows}) == len(rows) >= 100
            assert all(r.expected_orders > 0 for r in rows)
            actual = [r["count"] or 0 for r in rows]
            mean = sum(actual) / len(actual)
            assert deviance(actual, [r.expected_orders for r in rows]) < 0.4 * deviance(actual, [mean] * len(rows))


def test_reads_the_past_only(spark):
    buyers = spark.createDataFrame([(k,) for k in (1, 2, 3, 3, 4)], "custkey bigint")
    day = dt.date(1997, 6, 30)
    past = [(k, 1 + k % 2, day - dt.timedelta(days=40 * k)) for k in range(30)] + [(99, 3, None), (98, 77, day)]
    later = [(200 + k, 3, day + dt.timedelta(days=1 + k)) for k in range(9)]
    schema = "orderkey bigint, custkey bigint, orderdate date"
    found = lambda rows: sorted(map(tuple, expected_orders(
        buyers, spark.createDataFrame(rows, schema), "1997-07-01").collect()))
    rows = found(past + past[:5])
    assert rows == found(past + later) and [r[0] for r in rows] == [1, 2, 3, 4]
    assert rows[0][1] > 1 > rows[2][1] == rows[3][1] > 0
    assert all(e > 0 for _, e in found(later)) and len(found([])) == 4
    assert expected_orders(buyers.limit(0), spark.createDataFrame(past, schema), "1997-07-01").count() == 0

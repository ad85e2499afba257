"""Monthly revenue against its SQL, from the table and from files that arrive out of order."""

import duckdb

from fieldflow.plans import revenue
from fieldflow.sources.keyed import KeyedTable
from tests.compare import assert_same_rows, duckdb_rows
from tests.test_scans import _folders


def test_matches_sql(spark):
    for folder in _folders():
        assert_same_rows(revenue.segment_revenue_from_text(spark, folder).collect(),
                         duckdb_rows(folder, revenue.SEGMENT_REVENUE_SQL))


def test_files_in_any_order(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/ledger_lines.parquet")
    paths = sorted(r.path for r in lines.select("path").distinct().collect())
    store = f"{scratch}/revenue"
    # The newest files first; one is delivered twice.
    half = len(paths) // 2
    for some in (paths[half:], paths[:half] + paths[-1:]):
        revenue.add_ledger_lines(spark, lines.where(lines.path.isin(some)), store)
    expected = duckdb_rows(sf001, revenue.SEGMENT_REVENUE_SQL)
    assert_same_rows(revenue.segment_revenue(spark, store).collect(), expected)
    bad = KeyedTable(spark, f"{store}/quarantine", ["path", "line_no"]).read()
    assert bad.count() == revenue.ledger_quarantine(lines).count() > 0
    revenue.write_segment_revenue(spark, store, f"{scratch}/report")
    assert spark.read.csv(f"{scratch}/report/v*").count() == len(expected)


def test_late_customers_and_versions(spark, scratch):
    """Lines made up for the test: an order before its customer, then corrections of both."""
    line = "path string, line_no bigint, line string"
    customer = lambda segment: f"5|Ann|Road 1|3|11-22|10.5|{segment}|none"
    order = lambda price: f"9|5|O|{price}|1996-02-03|1-URGENT|Clerk#1|0|none"
    steps = [
        ([("b/orders.tbl", 1, order(10))], None, 10.0),
        ([("a/customer.tbl", 1, customer(" Autos "))], "AUTOS", 10.0),
        ([("a/orders.tbl", 1, order(99)), ("c/customer.tbl", 1, customer("toys"))], "TOYS", 10.0),
        ([("b/orders.tbl", 2, order(20))], "TOYS", 20.0),
    ]
    for rows, segment, price in steps:
        revenue.add_ledger_lines(spark, spark.createDataFrame(rows, line), scratch)
        found = revenue.segment_revenue(spark, scratch).collect()
        assert [(str(r.month), *r[1:]) for r in found] == [("1996-02-01", segment, 1, 1, price)]

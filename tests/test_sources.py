"""Readers and writers: raw files, delimited tables and the report jobs."""

import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from fieldflow.plans import customers
from fieldflow.schemas import CUSTOMER
from fieldflow.sources.tables import read_delimited, read_text_lines


def test_large_files_are_split(spark, scratch):
    """Lines keep their numbers when a file is read by many tasks."""
    os.makedirs(f"{scratch}/raw/deep")
    expected = []
    for name, n in (("a.txt", 3000), ("deep/b.txt", 700), ("c.txt", 1), ("empty.txt", 0)):
        lines = [f"{k}" * (k % 50) + "\r" * (k % 2) for k in range(n)]
        with open(f"{scratch}/raw/{name}", "w", newline="") as out:
            out.write("\n".join(lines) + "\n" * (name == "a.txt"))
        expected += [(name.split("/")[-1], k + 1, line) for k, line in enumerate(lines)]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        found = read_text_lines(spark, f"{scratch}/raw")
        assert found.rdd.getNumPartitions() > 20
        rows = sorted((r.path.split("/")[-1], r.line_no, r.line) for r in found.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert rows == [r for r in sorted(expected) if r[:2] != ("c.txt", 1)]


def test_read_text_lines_numbers_lines(spark, scratch):
    path = os.path.join(scratch, "g.txt")
    with open(path, "w") as fh:
        fh.write("# header\n1\t2\n\n3\t4\r\n")
    rows = sorted(tuple(r)[1:] for r in read_text_lines(spark, path).collect())
    assert rows == [(1, "# header"), (2, "1\t2"), (3, ""), (4, "3\t4\r")]


def test_read_delimited(spark, scratch):
    path = os.path.join(scratch, "customer.tbl")
    # Customer lines made up for the test.
    with open(path, "w") as fh:
        fh.write("1|Ann| 1 Elm, Flat 2 |3|p|1000.50|SEG|note \n2|Bob|b|4|p|-3.00|X|\n")
    rows = read_delimited(spark, path, CUSTOMER).orderBy("custkey").collect()
    assert rows[0]["address"] == " 1 Elm, Flat 2 " and rows[0]["acctbal"] == 1000.5
    assert rows[0]["comment"] == "note " and rows[1]["comment"] is None
    with open(path, "a") as fh:
        fh.write("3|Cy|c|x|p|1.00|X|c\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_delimited(spark, path, CUSTOMER).collect()


def test_ledger_scan_writes_rows_and_quarantine(spark, sf0001, scratch):
    customers.write_ledger_scan(spark, sf0001, f"{scratch}/scan")
    for name, job in (("customers", customers.customer_file_scan), ("orders", customers.order_file_scan),
                      ("quarantine", customers.ledger_bad_lines)):
        written = spark.read.parquet(f"{scratch}/scan/{name}")
        expected = job(spark, sf0001)
        assert written.columns == expected.columns
        assert sorted(map(repr, written.collect())) == sorted(map(repr, expected.collect()))

"""Monthly revenue per market segment, kept up to date from raw customer and order files.

Files arrive in any order and sometimes twice. What is stored is the newest version of every
customer and order, by file and line, so a delivery that is repeated changes nothing, and one that
comes late never replaces a newer version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldflow.plans.customers import LEDGER_SQL
from fieldflow.session import scratch_folder
from fieldflow.sources.keyed import KeyedTable
from fieldflow.sources.ledger import ledger_quarantine, scan_customers, scan_orders
from fieldflow.sources.sinks import write_csv_report
from fieldflow.sources.tables import read_raw_lines, read_text_lines


def _keep_newest(table: KeyedTable, rows: DataFrame, key: str) -> None:
    """Store the row of greatest (path, line_no) per ``key`` where it is newer than the stored one."""
    others = [c for c in rows.columns if c not in (key, "path", "line_no")]
    newest = rows.groupBy(key).agg(F.max(F.struct("path", "line_no", *others)).alias("_row")).select(key, "_row.*")
    if table.exists():
        stored = table.read().select(key, F.struct("path", "line_no").alias("_stored"))
        newest = newest.join(stored, key, "left").where(
            F.col("_stored").isNull() | (F.struct("path", "line_no") > F.col("_stored"))).drop("_stored")
    table.update(newest)


def _tables(spark: SparkSession, store_dir: str) -> tuple[KeyedTable, KeyedTable]:
    return (KeyedTable(spark, f"{store_dir}/customers", ["custkey"]),
            KeyedTable(spark, f"{store_dir}/orders", ["orderkey"]))


def add_ledger_lines(spark: SparkSession, lines: DataFrame, store_dir: str) -> None:
    """Add raw customer and order ``lines`` (path, line_no, line) to the revenue below ``store_dir``.

    Unreadable lines go to a quarantine beside it. A run that stops in between is simply repeated.
    """
    customers, orders = _tables(spark, store_dir)
    KeyedTable(spark, f"{store_dir}/quarantine", ["path", "line_no"]).update(ledger_quarantine(lines))
    _keep_newest(customers, scan_customers(lines).select(
        "custkey", "path", "line_no", F.upper(F.trim("mktsegment")).alias("segment")), "custkey")
    _keep_newest(orders, scan_orders(lines).select(
        "orderkey", "path", "line_no", "custkey", F.trunc("orderdate", "month").alias("month"), "price"), "orderkey")


def add_ledger_files(spark: SparkSession, paths: str | list[str], store_dir: str) -> None:
    """Add plain customer and order files, given by path, to a stored revenue table."""
    add_ledger_lines(spark, read_text_lines(spark, paths), store_dir)


def segment_revenue(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per month and segment: orders, customers and revenue. Orders of unknown customers have a
    null segment until their customer arrives."""
    customers, orders = (table.read() for table in _tables(spark, store_dir))
    # A customer is in one segment, so customers can be counted after the join.
    bought = orders.groupBy("month", "custkey").agg(F.count(F.lit(1)).alias("orders"), F.sum("price").alias("revenue"))
    return bought.join(customers.select("custkey", "segment"), "custkey", "left").groupBy("month", "segment").agg(
        F.sum("orders").alias("orders"), F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("revenue"))


def write_segment_revenue(spark: SparkSession, store_dir: str, out_dir: str) -> None:
    """Write the revenue table as headerless CSV, in place of the previous one."""
    write_csv_report(segment_revenue(spark, store_dir), out_dir, replace=True)


def segment_revenue_from_text(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Monthly revenue of all files in ``ledger_lines``, added to ``store_dir`` if given."""
    store_dir = store_dir or scratch_folder(spark, "revenue")
    add_ledger_lines(spark, read_raw_lines(spark, data_dir, "ledger_lines"), store_dir)
    return segment_revenue(spark, store_dir)


SEGMENT_REVENUE_SQL = LEDGER_SQL + """,
c AS (SELECT custkey, upper(trim(mktsegment, ' ')) AS segment FROM sc
      QUALIFY row_number() OVER (PARTITION BY custkey ORDER BY path DESC, line_no DESC) = 1),
o AS (SELECT * FROM so QUALIFY row_number() OVER (PARTITION BY orderkey ORDER BY path DESC, line_no DESC) = 1)
SELECT date_trunc('month', orderdate)::DATE AS month, segment, count(*) AS orders,
       count(DISTINCT o.custkey) AS customers, sum(price) AS revenue
FROM o LEFT JOIN c ON c.custkey = o.custkey GROUP BY ALL
"""

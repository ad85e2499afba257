"""Customer and order reports over a folder of tables (``buyers``, ``purchases``,
``ledger_lines``).

Each report is a function of ``(spark, data_dir)`` returning a DataFrame; the
``write_*`` jobs also store the result in the report's text format. The ``*_SQL``
constants state the same results in plain SQL over views of the same names; the
tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldflow.operators import relational as rel
from fieldflow.operators.forecast import expected_orders
from fieldflow.sources import ledger
from fieldflow.sources.sinks import (key_value_line, write_csv_report, write_table,
                                     write_table_version, write_text_lines)
from fieldflow.sources.tables import read_raw_lines, read_table


def _buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "buyers")


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases")


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_lines(spark, data_dir, "ledger_lines")


# --- reports over the typed tables -------------------------------------------------

def avg_order_price(spark: SparkSession, data_dir: str,
                    min_balance: float = rel.DEFAULT_MIN_BALANCE,
                    after: str = rel.DEFAULT_AFTER) -> DataFrame:
    """Mean price of orders after ``after`` for each customer row with balance above
    ``min_balance``: custkey, name, address, avg_price."""
    return rel.avg_order_price(_buyers(spark, data_dir), _purchases(spark, data_dir),
                               min_balance, after)


AVG_ORDER_PRICE_SQL = """
SELECT b.custkey, b.name, b.address, o.avg_price
FROM buyers b
JOIN (SELECT custkey, avg(price) AS avg_price FROM purchases
      WHERE orderdate > DATE '1995-01-01' AND price IS NOT NULL GROUP BY custkey) o
  ON b.custkey = o.custkey
WHERE b.acctbal > 1000
"""


def write_avg_order_price(spark: SparkSession, data_dir: str, out_dir: str,
                          min_balance: float = rel.DEFAULT_MIN_BALANCE,
                          after: str = rel.DEFAULT_AFTER) -> None:
    """Write the report as headerless CSV; fails if ``out_dir`` exists."""
    write_csv_report(avg_order_price(spark, data_dir, min_balance, after), out_dir)


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows whose key has no order at all: custkey, name."""
    return rel.customers_without_orders(_buyers(spark, data_dir), _purchases(spark, data_dir))


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT custkey, name FROM buyers b
WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.custkey = b.custkey)
"""


def funded_customers(spark: SparkSession, data_dir: str,
                     min_balance: float = rel.DEFAULT_MIN_BALANCE) -> DataFrame:
    """Customer rows with balance above ``min_balance``: custkey, name, address, acctbal."""
    return rel.funded_customers(_buyers(spark, data_dir), min_balance) \
        .select("custkey", "name", "address", "acctbal")


FUNDED_CUSTOMERS_SQL = """
SELECT custkey, name, address, acctbal FROM buyers WHERE acctbal > 1000
"""


def orders_after_date(spark: SparkSession, data_dir: str,
                      after: str = rel.DEFAULT_AFTER) -> DataFrame:
    """Order rows dated after ``after``: orderkey, custkey, price, orderdate."""
    return rel.orders_after(_purchases(spark, data_dir), after) \
        .select("orderkey", "custkey", "price", "orderdate")


ORDERS_AFTER_DATE_SQL = """
SELECT orderkey, custkey, price, orderdate FROM purchases WHERE orderdate > DATE '1995-01-01'
"""


def order_price_stats(spark: SparkSession, data_dir: str,
                      after: str = rel.DEFAULT_AFTER) -> DataFrame:
    """Per key: count, sum and mean price of priced orders after ``after``."""
    return rel.order_price_stats(_purchases(spark, data_dir), after) \
        .select("custkey", "order_count", "price_sum", "avg_price")


ORDER_PRICE_STATS_SQL = """
SELECT custkey, count(*)::BIGINT AS order_count, sum(price) AS price_sum,
       sum(price) / count(*) AS avg_price
FROM purchases WHERE orderdate > DATE '1995-01-01' AND price IS NOT NULL
GROUP BY custkey
"""


def customer_order_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order paired with each customer row of its key."""
    return rel.customer_order_join(_buyers(spark, data_dir), _purchases(spark, data_dir))


CUSTOMER_ORDER_JOIN_SQL = """
SELECT b.custkey, b.name, b.address, p.orderkey, p.price, p.orderdate
FROM buyers b JOIN purchases p ON b.custkey = p.custkey
"""


def tagged_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and orders stacked into one shape (kind, custkey, name, address, price)."""
    return rel.tagged_union(_buyers(spark, data_dir), _purchases(spark, data_dir))


TAGGED_UNION_SQL = """
SELECT 'customer' AS kind, custkey, name, address, CAST(NULL AS DOUBLE) AS price FROM buyers
UNION ALL
SELECT 'order', custkey, NULL, NULL, price FROM purchases
"""


def report_key_value_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The average-order-price report as key-tab-value JSON lines."""
    report = avg_order_price(spark, data_dir)
    return report.select("custkey", key_value_line(F.col("custkey"), F.col("name"),
                                                   F.col("address"),
                                                   F.col("avg_price")).alias("line"))


def write_report_key_value_lines(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the key/value lines as a text folder."""
    write_text_lines(report_key_value_lines(spark, data_dir), out_dir)


def report_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the average-order-price report in a fixed order."""
    report = avg_order_price(spark, data_dir)
    return report.orderBy(F.col("custkey").asc_nulls_first(), F.col("name").asc_nulls_first(),
                          F.col("address").asc_nulls_first(),
                          F.col("avg_price").asc_nulls_first()).limit(n)


REPORT_PREVIEW_SQL = f"""
SELECT * FROM ({AVG_ORDER_PRICE_SQL}) r
ORDER BY custkey NULLS FIRST, name NULLS FIRST, address NULLS FIRST, avg_price NULLS FIRST
LIMIT 20
"""


def segment_avg_order_price(spark: SparkSession, data_dir: str,
                            min_balance: float = rel.DEFAULT_MIN_BALANCE,
                            after: str = rel.DEFAULT_AFTER) -> DataFrame:
    """Average recent order price of well-funded customers per market segment."""
    return rel.segment_avg_order_price(_buyers(spark, data_dir), _purchases(spark, data_dir),
                                       min_balance, after)


SEGMENT_AVG_ORDER_PRICE_SQL = """
WITH k AS (SELECT custkey, min(upper(trim(mktsegment))) AS segment
           FROM buyers WHERE acctbal > 1000 GROUP BY custkey),
     o AS (SELECT custkey, price FROM purchases
           WHERE orderdate > DATE '1995-01-01' AND price IS NOT NULL)
SELECT k.segment, count(DISTINCT k.custkey)::BIGINT AS customers, count(*)::BIGINT AS orders,
       avg(o.price) AS avg_price
FROM k JOIN o ON k.custkey = o.custkey GROUP BY k.segment
"""


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows naming a customer key that has no customer row."""
    return rel.orphan_orders(_buyers(spark, data_dir), _purchases(spark, data_dir))


ORPHAN_ORDERS_SQL = """
SELECT orderkey, custkey, orderdate, price FROM purchases p
WHERE NOT EXISTS (SELECT 1 FROM buyers b WHERE b.custkey = p.custkey)
"""


def duplicate_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer keys stored more than once, with how many distinct versions."""
    return rel.duplicate_customer_keys(_buyers(spark, data_dir))


DUPLICATE_CUSTOMER_KEYS_SQL = """
SELECT custkey, sum(n)::BIGINT AS rows, count(*)::BIGINT AS versions
FROM (SELECT custkey, name, address, nationkey, phone, acctbal, mktsegment, comment,
             count(*) AS n
      FROM buyers GROUP BY ALL)
GROUP BY custkey HAVING sum(n) > 1
"""


def duplicate_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order keys stored more than once: rows, distinct versions, statuses."""
    return rel.duplicate_order_keys(_purchases(spark, data_dir))


DUPLICATE_ORDER_KEYS_SQL = """
SELECT orderkey, sum(n)::BIGINT AS rows, count(*)::BIGINT AS versions,
       list_sort(list_distinct(list(orderstatus) FILTER (WHERE orderstatus IS NOT NULL)))
         AS statuses
FROM (SELECT orderkey, custkey, orderstatus, price, orderdate, orderpriority, clerk,
             shippriority, comment, count(*) AS n
      FROM purchases GROUP BY ALL)
GROUP BY orderkey HAVING sum(n) > 1
"""


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer key: order count, price total, first and last order date."""
    return rel.customer_order_summary(_buyers(spark, data_dir), _purchases(spark, data_dir))


CUSTOMER_ORDER_SUMMARY_SQL = """
SELECT k.custkey, count(p.custkey)::BIGINT AS order_count,
       coalesce(sum(p.price), 0)::DOUBLE AS price_sum,
       min(p.orderdate) AS first_order, max(p.orderdate) AS last_order
FROM (SELECT DISTINCT custkey FROM buyers) k LEFT JOIN purchases p ON p.custkey = k.custkey
GROUP BY k.custkey
"""


def keys_seen_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys occurring in exactly one customer-or-order record, with its value."""
    return rel.keys_seen_once(_buyers(spark, data_dir), _purchases(spark, data_dir))


KEYS_SEEN_ONCE_SQL = """
SELECT custkey, min(value) AS value
FROM (SELECT custkey, name AS value FROM buyers
      UNION ALL SELECT custkey, '1' FROM purchases)
GROUP BY custkey HAVING count(*) = 1
"""


def customers_without_recent_orders(spark: SparkSession, data_dir: str,
                                    after: str = rel.DEFAULT_AFTER) -> DataFrame:
    """Customer rows without orders after ``after``, with their last order date."""
    return rel.customers_without_recent_orders(_buyers(spark, data_dir),
                                               _purchases(spark, data_dir), after)


CUSTOMERS_WITHOUT_RECENT_ORDERS_SQL = """
SELECT b.custkey, b.name, (SELECT max(orderdate) FROM purchases p WHERE p.custkey = b.custkey)
       AS last_orderdate
FROM buyers b
WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.custkey = b.custkey
                  AND p.orderdate > DATE '1995-01-01')
"""


# --- jobs over the raw text files --------------------------------------------------

def customer_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed customer rows of the good lines of the raw customer files."""
    return ledger.scan_customers(_ledger(spark, data_dir))


def order_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order rows of the good lines of the raw order files."""
    return ledger.scan_orders(_ledger(spark, data_dir))


def write_ledger_scan(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write typed customers, typed orders and the quarantine of bad lines as tables."""
    lines = _ledger(spark, data_dir)
    write_table(ledger.scan_customers(lines), f"{out_dir}/customers")
    write_table(ledger.scan_orders(lines), f"{out_dir}/orders")
    write_table(ledger.ledger_quarantine(lines), f"{out_dir}/quarantine")


def ledger_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank raw ledger line that cannot be read, with the first reason."""
    return ledger.ledger_quarantine(_ledger(spark, data_dir))


def mixed_record_scan(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """All ledger lines as one stream of records, told apart by field count.

    With ``strict`` a line that can't be read fails the job when it runs.
    """
    return ledger.scan_mixed_records(_ledger(spark, data_dir), strict)


def write_mixed_record_scan(spark: SparkSession, data_dir: str, out_dir: str,
                            strict: bool = False) -> None:
    """Write the records and the quarantine of unreadable lines as tables.

    With ``strict`` the job fails before it has written any record, if there is such a line.
    """
    lines = _ledger(spark, data_dir)
    write_table(ledger.scan_mixed_records(lines, strict), f"{out_dir}/records")
    write_table(ledger.mixed_quarantine(lines), f"{out_dir}/quarantine")


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the customers who first ordered in a month, how many order in each later one."""
    return rel.retention(_buyers(spark, data_dir), _purchases(spark, data_dir))


def order_forecast(spark: SparkSession, data_dir: str, cutoff: str = "1997-07-01") -> DataFrame:
    """Expected number of orders of every customer in the 12 months from ``cutoff`` on."""
    return expected_orders(_buyers(spark, data_dir), _purchases(spark, data_dir), cutoff)


def avg_order_price_from_text(spark: SparkSession, data_dir: str,
                              min_balance: float = rel.DEFAULT_MIN_BALANCE,
                              after: str = rel.DEFAULT_AFTER) -> DataFrame:
    """The average-order-price report computed from the raw customer and order files."""
    lines = _ledger(spark, data_dir)
    return rel.avg_order_price(ledger.scan_customers(lines), ledger.scan_orders(lines),
                               min_balance, after)


def write_avg_order_price_from_text(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the report as headerless CSV and the unreadable lines as a quarantine table.

    Fails if ``out_dir`` already holds a report.
    """
    write_csv_report(avg_order_price_from_text(spark, data_dir), f"{out_dir}/report")
    write_table(ledger.ledger_quarantine(_ledger(spark, data_dir)), f"{out_dir}/quarantine")


def customers_without_orders_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers that never ordered, from the raw customer and order files."""
    lines = _ledger(spark, data_dir)
    return rel.customers_without_orders(ledger.scan_customers(lines), ledger.scan_orders(lines))


def write_customers_without_orders_from_text(spark: SparkSession, data_dir: str,
                                             out_dir: str) -> None:
    """Write the customers as key-tab-value lines and the unreadable lines as quarantine."""
    rows = customers_without_orders_from_text(spark, data_dir)
    write_text_lines(rows.select(key_value_line(F.col("custkey"), F.col("name")).alias("line")),
                     f"{out_dir}/report")
    write_table(ledger.ledger_quarantine(_ledger(spark, data_dir)), f"{out_dir}/quarantine")


def customer_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table after upserting the scanned customer lines by key."""
    changes = ledger.scan_customers(_ledger(spark, data_dir))
    return rel.merge_customers(_buyers(spark, data_dir), changes)


def write_customer_table_merge(spark: SparkSession, table_root: str, lines: DataFrame) -> str:
    """Upsert customer lines into the versioned customer table under ``table_root``.

    The merged table is written as a new version; the previous one stays readable
    until the write completes. Returns the path of the new version.
    """
    from fieldflow.sources.sinks import read_table_version

    current = read_table_version(spark, table_root)
    return write_table_version(rel.merge_customers(current, ledger.scan_customers(lines)),
                               table_root)


# Parsed ledger lines: kind of file, fields, and the first reason a line is bad.
LEDGER_SQL = """
WITH l AS (
  SELECT path, line_no, line, regexp_replace(line, '\\r$', '') AS t FROM ledger_lines),
f AS (
  SELECT path, line_no, line, string_split(t, '|') AS f,
         CASE WHEN ends_with(path, 'customer.tbl') THEN 'customer'
              WHEN ends_with(path, 'orders.tbl') THEN 'order' END AS kind
  FROM l WHERE NOT regexp_matches(t, '^\\s*$')),
g AS (
  SELECT *,
    CASE WHEN kind IS NULL THEN 'unknown_file'
         WHEN kind = 'customer' AND len(f) <> 8 THEN 'field_count'
         WHEN kind = 'customer' AND (try_cast(trim(f[1]) AS BIGINT) IS NULL
              OR try_cast(trim(f[4]) AS INTEGER) IS NULL
              OR try_cast(trim(f[6]) AS DOUBLE) IS NULL) THEN 'bad_number'
         WHEN kind = 'order' AND len(f) <> 9 THEN 'field_count'
         WHEN kind = 'order' AND (try_cast(trim(f[1]) AS BIGINT) IS NULL
              OR try_cast(trim(f[2]) AS BIGINT) IS NULL
              OR try_cast(trim(f[4]) AS DOUBLE) IS NULL
              OR try_cast(trim(f[8]) AS INTEGER) IS NULL) THEN 'bad_number'
         WHEN kind = 'order' AND try_cast(trim(f[5]) AS DATE) IS NULL THEN 'bad_date'
    END AS reason
  FROM f),
sc AS (
  SELECT path, line_no, try_cast(trim(f[1]) AS BIGINT) AS custkey, f[2] AS name,
         f[3] AS address, try_cast(trim(f[4]) AS INTEGER) AS nationkey, f[5] AS phone,
         try_cast(trim(f[6]) AS DOUBLE) AS acctbal, f[7] AS mktsegment, f[8] AS comment
  FROM g WHERE kind = 'customer' AND reason IS NULL),
so AS (
  SELECT path, line_no, try_cast(trim(f[1]) AS BIGINT) AS orderkey,
         try_cast(trim(f[2]) AS BIGINT) AS custkey, f[3] AS orderstatus,
         try_cast(trim(f[4]) AS DOUBLE) AS price, try_cast(trim(f[5]) AS DATE) AS orderdate,
         f[6] AS orderpriority, f[7] AS clerk, try_cast(trim(f[8]) AS INTEGER) AS shippriority,
         f[9] AS comment
  FROM g WHERE kind = 'order' AND reason IS NULL)
"""

CUSTOMER_FILE_SCAN_SQL = LEDGER_SQL + "SELECT * FROM sc"

ORDER_FILE_SCAN_SQL = LEDGER_SQL + "SELECT * FROM so"

LEDGER_BAD_LINES_SQL = LEDGER_SQL + "SELECT path, line_no, line, reason FROM g WHERE reason IS NOT NULL"

AVG_ORDER_PRICE_FROM_TEXT_SQL = LEDGER_SQL + """
SELECT c.custkey, c.name, c.address, o.avg_price
FROM sc c
JOIN (SELECT custkey, avg(price) AS avg_price FROM so
      WHERE orderdate > DATE '1995-01-01' AND price IS NOT NULL GROUP BY custkey) o
  ON c.custkey = o.custkey
WHERE c.acctbal > 1000
"""

CUSTOMERS_WITHOUT_ORDERS_FROM_TEXT_SQL = LEDGER_SQL + """
SELECT custkey, name FROM sc WHERE NOT EXISTS (SELECT 1 FROM so WHERE so.custkey = sc.custkey)
"""

CUSTOMER_TABLE_MERGE_SQL = LEDGER_SQL + """,
w AS (SELECT * FROM sc QUALIFY row_number() OVER (PARTITION BY custkey
                                                  ORDER BY path DESC, line_no DESC) = 1)
SELECT custkey, name, address, nationkey, phone, acctbal, mktsegment, comment FROM buyers
WHERE custkey NOT IN (SELECT custkey FROM w)
UNION ALL
SELECT custkey, name, address, nationkey, phone, acctbal, mktsegment, comment FROM w
"""

MIXED_RECORD_SCAN_SQL = """
WITH l AS (SELECT string_split(regexp_replace(line, '\\r$', ''), '|') AS f FROM ledger_lines
           WHERE trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''),
t AS (SELECT f, list_transform(f, lambda x: trim(x, chr(32) || chr(9) || chr(13))) AS t FROM l)
SELECT 'customer' AS record, try_cast(t[1] AS BIGINT) AS custkey, f[2] AS name, f[3] AS address,
       NULL::DOUBLE AS price, NULL::DATE AS orderdate
FROM t WHERE len(f) = 8 AND try_cast(t[1] AS BIGINT) IS NOT NULL AND try_cast(t[4] AS INT) IS NOT NULL
  AND try_cast(t[6] AS DOUBLE) IS NOT NULL
UNION ALL
SELECT 'order', try_cast(t[2] AS BIGINT), NULL, NULL, try_cast(t[4] AS DOUBLE), try_cast(t[5] AS DATE)
FROM t WHERE len(f) = 9 AND try_cast(t[1] AS BIGINT) IS NOT NULL AND try_cast(t[2] AS BIGINT) IS NOT NULL
  AND try_cast(t[4] AS DOUBLE) IS NOT NULL AND try_cast(t[5] AS DATE) IS NOT NULL
  AND try_cast(t[8] AS INT) IS NOT NULL
"""

CUSTOMER_RETENTION_SQL = """
WITH o AS (SELECT DISTINCT custkey, date_trunc('month', orderdate)::DATE AS month FROM purchases
           WHERE orderdate IS NOT NULL AND custkey IN (SELECT custkey FROM buyers)),
c AS (SELECT *, min(month) OVER (PARTITION BY custkey) AS cohort FROM o),
n AS (SELECT cohort, month, count(*) AS customers FROM c GROUP BY cohort, month)
SELECT cohort, date_diff('month', cohort, month)::INT AS month_offset, customers,
       max(customers) FILTER (WHERE month = cohort) OVER (PARTITION BY cohort) AS cohort_size,
       customers / max(customers) FILTER (WHERE month = cohort) OVER (PARTITION BY cohort) AS share
FROM n
"""

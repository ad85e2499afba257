"""Customer and order operators: filters, per-customer aggregates, joins and upserts.

Inputs use the customer and order layouts of :mod:`fieldflow.schemas`. Orders are
skewed (one customer may place a large share of them), so every operator that
groups or joins orders by customer aggregates them per key first; the shuffle then
carries one partial row per key and task instead of every order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldflow.schemas import CUSTOMER_FIELDS, ORDER_FIELDS

DEFAULT_MIN_BALANCE = 1000.0
DEFAULT_AFTER = "1995-01-01"


def _date(value: str | dt.date):
    return F.lit(value).cast("date") if isinstance(value, str) else F.lit(value)


def funded_customers(customers: DataFrame, min_balance: float = DEFAULT_MIN_BALANCE) -> DataFrame:
    """Customer rows with a balance strictly above ``min_balance`` (NULL never passes)."""
    return customers.where(F.col("acctbal") > F.lit(float(min_balance)))


def orders_after(orders: DataFrame, after: str | dt.date = DEFAULT_AFTER) -> DataFrame:
    """Order rows dated strictly after ``after`` (NULL dates never pass)."""
    return orders.where(F.col("orderdate") > _date(after))


def priced_orders_after(orders: DataFrame, after: str | dt.date = DEFAULT_AFTER) -> DataFrame:
    """Orders after ``after`` that carry a price."""
    return orders_after(orders, after).where(F.col("price").isNotNull())


def order_price_stats(orders: DataFrame, after: str | dt.date = DEFAULT_AFTER) -> DataFrame:
    """Per customer key: count, sum and mean price of priced orders after ``after``."""
    return (priced_orders_after(orders, after)
            .groupBy("custkey")
            .agg(F.count(F.lit(1)).alias("order_count"), F.sum("price").alias("price_sum"))
            .withColumn("avg_price", F.col("price_sum") / F.col("order_count")))


def avg_order_price(customers: DataFrame, orders: DataFrame,
                    min_balance: float = DEFAULT_MIN_BALANCE,
                    after: str | dt.date = DEFAULT_AFTER) -> DataFrame:
    """Mean price of recent orders for each well-funded customer row.

    Orders are averaged per key before the join, so the join sees one row per key.
    A customer stored in several rows yields one result row per qualifying row.
    """
    stats = order_price_stats(orders, after).select("custkey", "avg_price")
    funded = funded_customers(customers, min_balance).select("custkey", "name", "address")
    return funded.join(stats, "custkey", "inner").select("custkey", "name", "address",
                                                        "avg_price")


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customer rows whose key occurs in no order (a true anti-join)."""
    ordering_keys = orders.select("custkey").distinct()
    return customers.join(ordering_keys, "custkey", "left_anti").select("custkey", "name")


def customers_without_recent_orders(customers: DataFrame, orders: DataFrame,
                                    after: str | dt.date = DEFAULT_AFTER) -> DataFrame:
    """Customer rows with no order after ``after``, with their last order date.

    A key has a recent order exactly when its latest dated order is after ``after``,
    so one aggregate per key answers both questions.
    """
    last = orders.groupBy("custkey").agg(F.max("orderdate").alias("last_orderdate"))
    joined = customers.select("custkey", "name").join(last, "custkey", "left")
    return (joined.where(F.col("last_orderdate").isNull()
                         | (F.col("last_orderdate") <= _date(after)))
            .select("custkey", "name", "last_orderdate"))


def customer_order_join(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every (customer row, order row) pair with equal keys."""
    return (customers.select("custkey", "name", "address")
            .join(orders.select("custkey", "orderkey", "price", "orderdate"), "custkey", "inner")
            .select("custkey", "name", "address", "orderkey", "price", "orderdate"))


def orphan_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Order rows whose key has no customer row."""
    keys = customers.select("custkey").distinct()
    return orders.join(keys, "custkey", "left_anti") \
        .select("orderkey", "custkey", "orderdate", "price")


def tagged_union(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers and orders stacked into one shape; fields a kind lacks are NULL."""
    left = customers.select(F.lit("customer").alias("kind"), "custkey", "name", "address")
    right = orders.select(F.lit("order").alias("kind"), "custkey", "price")
    return left.unionByName(right, allowMissingColumns=True) \
        .select("kind", "custkey", "name", "address", "price")


def keys_seen_once(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Keys occurring in exactly one record of customers and orders stacked together.

    A customer record carries its name, an order record the text ``'1'``. This is the
    literal reading of a key-counting no-orders report: a customer stored twice never
    appears and a lone orphan order does.
    """
    stack = customers.select("custkey", F.col("name").alias("value")).unionByName(
        orders.select("custkey", F.lit("1").alias("value")))
    counted = stack.groupBy("custkey").agg(F.count(F.lit(1)).alias("records"),
                                           F.min("value").alias("value"))
    return counted.where(F.col("records") == 1).select("custkey", "value")


def segment_avg_order_price(customers: DataFrame, orders: DataFrame,
                            min_balance: float = DEFAULT_MIN_BALANCE,
                            after: str | dt.date = DEFAULT_AFTER) -> DataFrame:
    """Average recent order price of well-funded customers per market segment.

    A key qualifies if any of its rows is well funded; its segment is the smallest
    trimmed, upper-cased segment among those rows.
    """
    keys = (funded_customers(customers, min_balance)
            .groupBy("custkey")
            .agg(F.min(F.upper(F.trim(F.col("mktsegment")))).alias("segment")))
    per_key = (priced_orders_after(orders, after).groupBy("custkey")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("total")))
    return (keys.join(per_key, "custkey", "inner")
            .groupBy("segment")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("n").alias("orders"),
                 (F.sum("total") / F.sum("n")).alias("avg_price")))


def customer_order_summary(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per distinct customer key: order count, price total and first and last order date."""
    per_key = orders.groupBy("custkey").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("price").alias("price_sum"),
        F.min("orderdate").alias("first_order"), F.max("orderdate").alias("last_order"))
    keys = customers.select("custkey").distinct()
    return keys.join(per_key, "custkey", "left").select(
        "custkey",
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce("price_sum", F.lit(0.0)).alias("price_sum"),
        "first_order", "last_order")


def duplicate_keys(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Keys stored in more than one row: row count and count of distinct versions.

    Counting runs in two steps (per distinct row, then per key), so a key with very
    many copies never lands in one task as raw rows. NULLs compare equal.
    """
    versions = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (versions.groupBy(key)
            .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("rows") > 1))


def duplicate_customer_keys(customers: DataFrame) -> DataFrame:
    """Customer keys stored more than once, with the number of distinct versions."""
    return duplicate_keys(customers, "custkey", CUSTOMER_FIELDS) \
        .select("custkey", F.col("rows").cast("bigint"), F.col("versions").cast("bigint"))


def duplicate_order_keys(orders: DataFrame) -> DataFrame:
    """Order keys stored more than once: rows, distinct versions and the statuses seen."""
    versions = orders.groupBy(*ORDER_FIELDS).agg(F.count(F.lit(1)).alias("_copies"))
    return (versions.groupBy("orderkey")
            .agg(F.sum("_copies").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).cast("bigint").alias("versions"),
                 F.array_sort(F.collect_set("orderstatus")).alias("statuses"))
            .where(F.col("rows") > 1))


def upsert_by_key(target: DataFrame, changes: DataFrame, key: str, order_by: list[str],
                  columns: list[str]) -> DataFrame:
    """Replace target rows by the winning change per key, inserting new keys.

    The winner among several changes of one key is the one greatest in ``order_by``.
    Target rows of unchanged keys are kept as they are, repeats included; all target
    rows of a changed key give way to exactly one row.
    """
    winner = F.max(F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in columns]))
    winners = changes.groupBy(key).agg(winner.alias("_w")) \
        .select(*[F.col(f"_w.{c}").alias(c) for c in columns])
    kept = target.select(*columns).join(winners.select(key), key, "left_anti")
    return kept.unionByName(winners)


def merge_customers(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert scanned customer lines into the customer table by customer key.

    For a key with several change rows, the one with the greatest (path, line_no) wins.
    """
    return upsert_by_key(customers, changes, "custkey", ["path", "line_no"], CUSTOMER_FIELDS)


def retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Share of each cohort of customers that orders again, month by month.

    A cohort is the customers of ``customers`` whose first dated order falls in one month.
    Returns ``cohort`` (its first day), ``month_offset`` (0 for the month itself), ``customers``
    who order in that month, ``cohort_size`` and ``share``. Months without orders have no row.
    """
    # One row per customer and month is left before the join, whoever places most orders.
    active = (orders.where(F.col("orderdate").isNotNull())
              .select("custkey", F.trunc("orderdate", "month").alias("month")).distinct()
              .join(customers.select("custkey").distinct(), "custkey", "left_semi"))
    cohorts = active.withColumn("cohort", F.min("month").over(Window.partitionBy("custkey")))
    counts = cohorts.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("customers"))) \
        .over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("month_offset"),
        "customers", "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("share"))

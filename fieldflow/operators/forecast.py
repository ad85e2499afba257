"""Forecast of how often customers will order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldflow.session import materialize

DAYS_PER_YEAR = 365.25


def expected_orders(buyers: DataFrame, purchases: DataFrame, cutoff: str) -> DataFrame:
    """Orders that every customer is expected to place in the 12 months from ``cutoff`` on.

    A customer's orders are taken to come at a steady rate, and rates to differ between customers
    (a gamma distribution). The forecast lies between the customer's own rate and the mean of all
    who ever ordered, nearer to the latter the less rates differ. Customers who never ordered get what
    those like them ordered in the last year: ones without an order until then. Only orders before
    ``cutoff`` are read. Returns ``custkey`` and ``expected_orders``, always above 0.
    """
    day = F.lit(cutoff).cast("date")
    orders = purchases.where(F.col("orderdate") < day).select("orderkey", "custkey", "orderdate").distinct()
    recent = F.col("orderdate") >= F.add_months(day, -12)
    counts = orders.groupBy("custkey").agg(
        F.count(F.lit(1)).alias("orders"), F.count(F.when(recent, 1)).alias("last_year"),
        F.datediff(day, F.min("orderdate")).alias("days"))
    customers = materialize(buyers.select("custkey").distinct().join(counts, "custkey", "left")
                            .fillna(0, ["orders", "last_year"]))
    ordered, new = F.col("orders") > 0, F.col("orders") == F.col("last_year")
    all_ = customers.agg(
        F.max("days").alias("days"), F.avg(F.when(ordered, F.col("orders"))).alias("mean"),
        F.var_pop(F.when(ordered, F.col("orders"))).alias("variance"),
        F.sum(F.when(new, F.col("last_year"))).alias("new_orders"), F.count(F.when(new, 1)).alias("new")).first()
    # Half an order more keeps the forecast above 0 where nobody new ordered.
    first_orders = F.lit(((all_["new_orders"] or 0) + 0.5) / (all_["new"] + 1))
    if all_["days"] is None:
        return customers.select("custkey", first_orders.alias("expected_orders"))
    years = all_["days"] / DAYS_PER_YEAR
    # Counts vary by chance as much as their mean; the rest is how much customers differ.
    differ = max(all_["variance"] - all_["mean"], 1e-9)
    weight = all_["mean"] * years / differ
    own = (F.col("orders") + weight * all_["mean"] / years) / (years + weight)
    return customers.select("custkey", F.when(ordered, own).otherwise(first_orders).alias("expected_orders"))

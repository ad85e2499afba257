"""Order-dependent operators that stay parallel when one key holds most of the rows.

A plain ``lag`` or running aggregate over ``Window.partitionBy(key)`` sorts every row
of a key in one task. One ball sensor may produce a large share of all samples, so
these operators split each key's order into buckets (time spans or arrival ranges):

* inside a bucket the window function runs as usual, partitioned by (key, bucket);
* each bucket is summarised to one row (its last row, or its maximum) by an
  aggregation that combines map-side, so only one row per bucket and task moves;
* a window over the summaries, one row per bucket, carries the value from the
  preceding buckets, and is joined back on (key, bucket).

The summaries grow with the time span covered, not with the sample rate, and the
join with them keeps the (key, bucket) partitioning of the large side. The input
is read twice (each read pruned to the columns its branch needs); callers chaining
several ordered passes materialise the intermediate result instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_row(df: DataFrame, keys: list[str], order: list[str], carry: list[str],
                 bucket: Column, name: str = "prev") -> DataFrame:
    """Add struct column ``name`` holding ``order + carry`` of the previous row.

    Rows are ordered by ``order`` within ``keys``; ``bucket`` must be non-decreasing
    in that order (for example a time span of the first order column). The first row
    of a key gets NULL. Rows equal in every ``order`` column must be identical.
    """
    fields = [F.col(c) for c in order + carry]
    payload = F.struct(*fields)
    staged = df.withColumn("_bucket", bucket)
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    local = staged.withColumn("_prev_local", F.lag(payload).over(within))
    last = staged.groupBy(*keys, "_bucket").agg(F.max(payload).alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    carried = last.select(*keys, "_bucket",
                          F.lag("_last").over(across).alias("_prev_bucket"))
    joined = local.join(carried, keys + ["_bucket"], "left")
    return joined.withColumn(name, F.coalesce("_prev_local", "_prev_bucket")) \
        .drop("_prev_local", "_prev_bucket", "_bucket")


def max_before(df: DataFrame, keys: list[str], order: str, value: str, bucket: Column,
               name: str = "max_before") -> DataFrame:
    """Add column ``name``: the greatest ``value`` among rows of the same key with a
    strictly smaller ``order`` value (NULL when there is none).

    ``bucket`` must be non-decreasing in ``order``.
    """
    staged = df.withColumn("_bucket", bucket)
    within = (Window.partitionBy(*keys, "_bucket").orderBy(order)
              .rangeBetween(Window.unboundedPreceding, -1))
    local = staged.withColumn("_local", F.max(value).over(within))
    per_bucket = staged.groupBy(*keys, "_bucket").agg(F.max(value).alias("_bmax"))
    earlier = (Window.partitionBy(*keys).orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = per_bucket.select(*keys, "_bucket", F.max("_bmax").over(earlier).alias("_before"))
    joined = local.join(carried, keys + ["_bucket"], "left")
    return joined.withColumn(name, F.greatest("_local", "_before")) \
        .drop("_local", "_before", "_bucket")


def number_rows(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                name: str) -> DataFrame:
    """Add column ``name``: the place of each row within ``keys`` by ``order``, from 1.

    ``bucket`` must be non-decreasing in ``order`` and not NULL. Rows with NULL keys are
    numbered together.
    """
    staged = df.withColumn("_bucket", bucket)
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    per_bucket = staged.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = (Window.partitionBy(*keys).orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = per_bucket.select(
        *[F.col(c).alias(f"_of_{c}") for c in [*keys, "_bucket"]],
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in [*keys, "_bucket"]]
    return staged.withColumn("_place", F.row_number().over(within)).join(carried, same) \
        .withColumn(name, F.col("_before") + F.col("_place")).select(*df.columns, name)

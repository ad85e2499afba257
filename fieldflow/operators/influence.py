"""Influence of the vertices of a directed graph (PageRank)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldflow.operators.graph import Adjacency, clean_edges, vertices_of
from fieldflow.session import materialize

DAMPING = 0.85
# Steps that run as one job, whose result is written. Planning more at once takes longer than it saves.
STEPS_PER_JOB = 4


def influence(edges: DataFrame, damping: float = DAMPING, tolerance: float = 5e-4) -> DataFrame:
    """Every vertex with its ``score`` and ``place``; scores are positive and sum to 1.

    A vertex passes ``damping`` of its score on, in equal parts along its edges; what vertices
    without edges would pass on goes to all alike. Repeated edges and self-loops change nothing.
    No score is off by more than a part of ``tolerance``. Equal scores share a place.

    What everybody gets alike is the same for all, so it is taken as 1 during the search and the
    scores are scaled at the end. If no score x moves by more than ``tolerance`` within a job,
    all that later jobs could add is at most ``tolerance`` * x, as every x is built from ones.
    """
    degrees = clean_edges(edges).groupBy(F.col("src").alias("vertex")).agg(F.count(F.lit(1)).alias("degree"))
    own = materialize(vertices_of(edges).join(degrees, "vertex", "left")
                      .select("vertex", F.lit(1.0).alias("part"), F.coalesce("degree", F.lit(0)).alias("degree")))
    rows = own.count()
    state = own.select("vertex", F.lit(1 / (1 - damping)).alias("score"), "degree")
    adjacency = Adjacency(edges)
    try:
        moved = float("inf") if rows else 0.0
        while moved > tolerance:
            before = state.select("vertex", F.col("score").alias("before"))
            for _ in range(STEPS_PER_JOB):
                passed = state.where("degree > 0").select(
                    "vertex", (F.col("score") * damping / F.col("degree")).alias("part"))
                arriving = adjacency.follow(passed, rows, 24).select(
                    F.col("dst").alias("vertex"), "part", F.lit(0).cast("bigint").alias("degree"))
                state = own.unionByName(arriving).groupBy("vertex") \
                    .agg(F.sum("part").alias("score"), F.max("degree").alias("degree"))
            state = materialize(state)
            moved = state.join(before, "vertex").agg(F.max(F.abs(F.col("score") - F.col("before")))).first()[0]
    finally:
        adjacency.unpersist()
    total = state.agg(F.sum("score")).first()[0] or 1.0
    # Ten digits: sums in another order don't tell vertices apart that are alike.
    score = F.format_string("%.9e", F.col("score") / total).cast("double")
    return with_place(state.select("vertex", score.alias("score")), "score")


def with_place(rows: DataFrame, score: str) -> DataFrame:
    """Add ``place``: 1 + the number of rows with a greater ``score``.

    The distinct scores are sorted over many tasks, and each range learns how many rows lie above it.
    """
    rows = materialize(rows)
    counts = materialize(rows.groupBy(score).agg(F.count(F.lit(1)).alias("_n"))
                         .orderBy(F.desc(score)).withColumn("_range", F.spark_partition_id()))
    # One row per range, as many as there are shuffle partitions at most.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy("_range").agg(F.sum("_n").alias("_rows")) \
        .select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_range").orderBy(F.desc(score)).rowsBetween(Window.unboundedPreceding, -1)
    places = counts.withColumn("_above", F.coalesce(F.sum("_n").over(within), F.lit(0))) \
        .join(F.broadcast(ranges), "_range") \
        .select(score, (F.col("_above") + F.col("_before") + 1).alias("place"))
    return rows.join(places, score).select(*rows.columns, "place")

"""Connected components of a large graph given as links between integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldflow.operators.graph import vertices_of
from fieldflow.operators.small import broadcast_if_small
from fieldflow.session import materialize


def components(links: DataFrame) -> DataFrame:
    """Component of every id that occurs in ``links`` (``src``, ``dst``): ``(id, component)``.

    ``component`` is the smallest id that can be reached. Each round every id moves to its
    smallest neighbour and the links are redrawn between the ids that are left, so that
    even long chains shrink quickly. Every round is written to the checkpoint folder.
    Links that hold a null or join an id to itself join nothing.
    """
    links = materialize(links.select("src", "dst").where("src <> dst").distinct())
    moved = [F.col("src").alias("id")], [F.col("dst").alias("id")]
    found = links.select(*moved[0]).union(links.select(*moved[1])).distinct() \
        .withColumn("component", F.col("id"))
    while not links.isEmpty():
        both = links.union(links.select("dst", "src"))
        parents = materialize(both.groupBy(F.col("src").alias("child")).agg(
            F.least(F.first("src"), F.min("dst")).alias("parent")))
        found = materialize(
            found.join(parents, found.component == parents.child, "left")
            .select("id", F.coalesce("parent", "component").alias("component")))
        of_src = parents.select(F.col("child").alias("src"), F.col("parent").alias("new_src"))
        of_dst = parents.select(F.col("child").alias("dst"), F.col("parent").alias("new_dst"))
        links = materialize(
            links.join(of_src, "src").join(of_dst, "dst")
            .select(F.col("new_src").alias("src"), F.col("new_dst").alias("dst"))
            .where("src <> dst").distinct())
    return found


# Groups larger than this are few enough to be sent to every task.
LARGE_GROUP = 100_000


def groups(edges: DataFrame) -> DataFrame:
    """Every vertex of an edge list with its group: ``vertex``, ``group_id`` (the group's smallest
    vertex) and ``group_size``. The direction of edges doesn't matter."""
    found = components(edges).select(F.col("id").alias("vertex"), F.col("component").alias("group_id"))
    members = materialize(vertices_of(edges).join(found, "vertex", "left").select(
        "vertex", F.coalesce("group_id", "vertex").alias("group_id")))
    sizes = materialize(members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")))
    # One group may hold most vertices, so its size isn't shuffled to its members.
    large = broadcast_if_small(sizes.where(F.col("group_size") > LARGE_GROUP), LARGE_GROUP)
    small = sizes.where(F.col("group_size") <= LARGE_GROUP)
    return members.join(large, "group_id").unionByName(
        members.join(large, "group_id", "left_anti").join(small, "group_id")) \
        .select("vertex", "group_id", "group_size")

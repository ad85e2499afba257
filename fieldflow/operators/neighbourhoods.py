"""Measures of a graph that look at the surroundings of every vertex at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldflow.functions.clock import int_div
from fieldflow.operators.graph import both_directions, clean_edges, vertices_of
from fieldflow.operators.sequence import number_rows
from fieldflow.session import RoundTable, materialize

# Registers of a sketch, as a power of two. 2**12 give a standard error of 1.6 %, so that 10 %
# lie six standard errors away.
SKETCH_BITS = 12
# Vertices to which distances are measured, and the standard error up to which they suffice.
TARGETS = 2048
MAX_ERROR = 0.02
# Vertices with more neighbours are hubs, whose pairs of neighbours are never listed.
HUB_NEIGHBOURS = 10_000
# Pairs of neighbours that one task lists, about.
PAIRS_PER_TASK = 500_000


def harmonic_closeness(edges: DataFrame) -> DataFrame:
    """How many others every vertex reaches along directed edges, and how closely.

    Returns ``vertex``, ``reachable`` and ``closeness``, the sum of 1 / distance over the vertices
    reached. Distances to ``TARGETS`` vertices drawn at random tell both for vertices that reach a
    large part of the graph; a graph with no more vertices is measured exactly. Vertices that reach
    too few of the targets are measured apart by sketches of all that they reach.
    """
    links = materialize(clean_edges(edges))
    vertices = materialize(vertices_of(edges))
    drawn = _closeness_to_targets(links, vertices)
    # Whatever a vertex leads to reaches no more targets than itself, so this part is complete.
    most = drawn.where(F.col("error") > MAX_ERROR).agg(F.max("hits")).first()[0]
    if most is None:
        return drawn.select("vertex", "reachable", "closeness")
    rest = materialize(drawn.where(F.col("hits") <= most).select("vertex"))
    inner = materialize(links.join(rest.withColumnRenamed("vertex", "src"), "src", "left_semi"))
    return drawn.where(F.col("hits") > most).select("vertex", "reachable", "closeness") \
        .unionByName(_closeness_by_sketches(inner, rest))


def _closeness_to_targets(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """Estimates from the distances to some vertices, with their standard ``error`` as a part of 1.

    Each vertex holds one bit per target, set once it is within so many hops; every round adds the
    bits of its out-neighbours. ``hits`` is the number of targets reached, itself included.
    """
    total = vertices.count()
    targets = min(total, TARGETS)
    by_chance = [F.xxhash64("vertex"), F.col("vertex")]
    chosen = vertices.orderBy(*by_chance).limit(TARGETS) \
        .select("vertex", (F.row_number().over(Window.orderBy(*by_chance)) - 1).alias("bit"))
    words = [f"w{k}" for k in range(TARGETS // 64)]
    own = [F.when(F.floor(F.col("bit") / 64) == k, F.expr("shiftleft(1L, bit % 64)")).otherwise(F.lit(0).cast("bigint"))
           .alias(w) for k, w in enumerate(words)]
    rounds = RoundTable(links.sparkSession)
    is_target = F.col("bit").isNotNull().cast("bigint")
    state = rounds.put(vertices.join(F.broadcast(chosen), "vertex", "left").select(
        "vertex", *own, is_target.alias("own"), is_target.alias("hits"), F.lit(0.0).alias("near"),
        F.lit(0.0).alias("squares"), is_target.cast("boolean").alias("grown")))
    hops = 0
    while not state.where("grown").isEmpty():
        hops += 1
        offers = links.join(state.where("grown").select(F.col("vertex").alias("dst"), *words), "dst") \
            .select(F.col("src").alias("vertex"), *words)
        new = sum((F.bit_count(w) for w in words), F.lit(0)) - F.col("hits")
        state = rounds.put(
            state.drop("grown").unionByName(offers, allowMissingColumns=True).groupBy("vertex")
            .agg(*[F.bit_or(w).alias(w) for w in words], *[F.max(c).alias(c) for c in ("own", "hits", "near", "squares")])
            .withColumn("new", new).select(
                "vertex", *words, "own", (F.col("hits") + F.col("new")).alias("hits"),
                (F.col("near") + F.col("new") / hops).alias("near"),
                (F.col("squares") + F.col("new") / hops ** 2).alias("squares"), (F.col("new") > 0).alias("grown")))
    others = F.col("hits") - F.col("own")
    scale = F.lit(total - 1) / F.greatest(F.lit(targets) - F.col("own"), F.lit(1))
    spread = F.when(others > 0, F.greatest(1 / others, F.col("squares") / F.col("near") ** 2) - 1 / max(targets, 1)) \
        .otherwise(1.0)
    return state.select("vertex", "hits", (others * scale).alias("reachable"), (F.col("near") * scale).alias("closeness"),
                        F.sqrt(F.greatest(spread, F.lit(0.0)) * (1 - targets / max(total, 1))).alias("error"))


def _closeness_by_sketches(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """Estimates from a sketch of the distinct vertices within so many hops of each vertex.

    Every round merges the sketches of its out-neighbours into it; only neighbours that still grow
    are read. Sketches of up to some hundred vertices are exact; larger ones give estimates with a
    standard error of 1.6 %.
    """
    own = F.hll_sketch_agg("vertex", SKETCH_BITS)
    rounds = RoundTable(links.sparkSession)
    state = rounds.put(vertices.groupBy("vertex").agg(own.alias("sketch")).select(
        "vertex", "sketch", F.lit(1).cast("bigint").alias("n"), F.lit(0.0).alias("closeness"),
        F.lit(True).alias("grown")))
    hops = 0
    while not state.where("grown").isEmpty():
        hops += 1
        growing = state.where("grown").select(F.col("vertex").alias("dst"), "sketch")
        offers = links.join(growing, "dst").groupBy("src").agg(F.hll_union_agg("sketch").alias("offer")) \
            .withColumnRenamed("src", "vertex")
        merged = state.join(offers, "vertex", "left").withColumn("sketch", F.when(
            F.col("offer").isNull(), F.col("sketch")).otherwise(F.hll_union("sketch", "offer")))
        now = F.when(F.col("offer").isNull(), F.col("n")).otherwise(
            F.greatest("n", F.hll_sketch_estimate("sketch")))
        state = rounds.put(merged.withColumn("now", now).select(
            "vertex", "sketch", F.col("now").alias("n"),
            (F.col("closeness") + (F.col("now") - F.col("n")) / hops).alias("closeness"),
            (F.col("now") > F.col("n")).alias("grown")))
    return state.select("vertex", (F.col("n") - 1).cast("double").alias("reachable"), "closeness")


def suggestions(edges: DataFrame, k: int = 10, hub_neighbours: int | None = None) -> DataFrame:
    """For every vertex the ``k`` others that share most neighbours with it and are none themselves.

    Edges count in both directions. Returns ``vertex``, ``suggestion``, ``common`` (neighbours
    shared) and ``place`` from 1; the smaller id wins a tie.

    Pairs that share an ordinary neighbour are counted one by one. Sharing a hub alone says little,
    and the pairs would be as many as the square of its neighbours. Such vertices only matter if
    they have small ids among those with the same hubs; per vertex, no more of them are read than it
    has neighbours of its own, plus ``k`` and itself.
    """
    limit = HUB_NEIGHBOURS if hub_neighbours is None else hub_neighbours
    links = materialize(clean_edges(both_directions(edges)))
    degrees = materialize(links.groupBy("src").agg(F.count(F.lit(1)).alias("degree")))
    hubs = degrees.where(F.col("degree") > limit).select(F.col("src").alias("dst"))
    # The hubs next to each vertex: vertices with equal ones form a circle.
    circles = materialize(links.join(hubs, "dst", "left_semi").groupBy("src").agg(
        F.array_sort(F.collect_list("dst")).alias("hubs")).join(degrees, "src"))

    pairs = _neighbour_pairs(links, degrees.where(F.col("degree") <= limit)) \
        .groupBy("vertex", "suggestion").agg(F.count(F.lit(1)).alias("common"))
    if not circles.isEmpty():
        of = lambda name: circles.select(F.col("src").alias(name), F.col("hubs").alias(f"{name}_hubs"))
        shared = F.coalesce(F.size(F.array_intersect("vertex_hubs", "suggestion_hubs")), F.lit(0))
        pairs = pairs.join(of("vertex"), "vertex", "left").join(of("suggestion"), "suggestion", "left") \
            .select("vertex", "suggestion", (F.col("common") + F.greatest(shared, F.lit(0))).alias("common"))
        pairs = pairs.unionByName(_through_hubs(circles, k)) \
            .groupBy("vertex", "suggestion").agg(F.max("common").alias("common"))
    known = links.select(F.col("src").alias("vertex"), F.col("dst").alias("suggestion"))
    best = Window.partitionBy("vertex").orderBy(F.desc("common"), "suggestion")
    return pairs.join(known, ["vertex", "suggestion"], "left_anti") \
        .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k) \
        .select("vertex", "suggestion", "common", "place")


def _neighbour_pairs(links: DataFrame, degrees: DataFrame) -> DataFrame:
    """All pairs ``(vertex, suggestion)`` of different neighbours of each vertex in ``degrees``.

    The pairs are far more than the edges they come from, so tasks are sized by them: a vertex with
    many is cut into parts, each some of its neighbours against all.
    """
    squares = F.col("degree") * F.col("degree")
    total = degrees.agg(F.sum(squares)).first()[0] or 0
    tasks = int(total // PAIRS_PER_TASK) + 1
    via = links.join(degrees.select("src", F.ceil(squares / PAIRS_PER_TASK).alias("parts")), "src")
    some = via.select("src", F.pmod(F.xxhash64("dst"), "parts").alias("part"), F.col("dst").alias("vertex"))
    every = via.select("src", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"),
                       F.col("dst").alias("suggestion"))
    return some.repartition(tasks, "src", "part").join(every.repartition(tasks, "src", "part"), ["src", "part"]) \
        .where(F.col("vertex") != F.col("suggestion")).select("vertex", "suggestion")


def _through_hubs(circles: DataFrame, k: int) -> DataFrame:
    """Vertices that share hubs, as many of the smallest ids as could be among the ``k`` best."""
    first, last, n = circles.agg(F.min("src"), F.max("src"), F.count("src")).first()
    width = (last - first) // (n // 100_000 + 1) + 1
    members = number_rows(circles.select("hubs", F.col("src").alias("suggestion")), ["hubs"],
                          ["suggestion"], int_div(F.col("suggestion") - first, width), "rank")
    distinct = materialize(circles.groupBy("hubs").agg(F.count(F.lit(1)).alias("members")))
    by_hub = distinct.select("hubs", "members", F.explode("hubs").alias("hub"))
    overlaps = by_hub.select("hub", F.col("hubs").alias("own")).join(by_hub, "hub") \
        .groupBy("own", "hubs", "members").agg(F.count(F.lit(1)).alias("common"))
    ranks = F.sequence(F.lit(1).cast("bigint"), F.least(F.col("members"), F.col("degree") + (k + 1)))
    wanted = circles.select(F.col("src").alias("vertex"), F.col("hubs").alias("own"), "degree") \
        .join(overlaps, "own").select("vertex", "hubs", "common", F.explode(ranks).alias("rank"))
    return wanted.join(members, ["hubs", "rank"]).where(F.col("vertex") != F.col("suggestion")) \
        .select("vertex", "suggestion", "common")

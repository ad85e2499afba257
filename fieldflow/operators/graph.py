"""Unweighted single-source shortest paths and the graph operators around them.

Edges are directed ``(src, dst)`` rows; repeated edges and self-loops change nothing.
Vertices are all values of ``src`` and ``dst``. Among several shortest paths the
smallest one, compared element by element as numbers, is chosen: the smallest path
to a vertex at distance ``d + 1`` is the smallest of (smallest path to a parent at
distance ``d``) + [vertex], so one minimum per vertex and round is enough.

The search runs breadth first, one distributed round per hop. Each round's newly
reached vertices are written as a Parquet folder below a state folder in shared
storage; that cuts the lineage, and a stopped run resumes from its last finished
round. Only the size of each round reaches the driver.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from fieldflow.operators.small import broadcast_if_small
from fieldflow.session import materialize, scratch_folder
from fieldflow.sources.logs import append_entry, read_entries

# Frontiers up to this estimated size are broadcast to the edge scan; larger ones
# are joined with a shuffle of the frontier only (the edges are kept partitioned). Every
# broadcast passes through the driver, once a round, and a search may take a hundred rounds.
BROADCAST_FRONTIER_BYTES = 4 * 1024 * 1024
# Edges of one vertex that are kept together; a vertex with more is a hub.
HUB_EDGES = 1_000_000
MAX_BROADCAST_HUBS = 100_000


def clean_edges(edges: DataFrame) -> DataFrame:
    """Distinct directed edges without self-loops."""
    return edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()


def vertices_of(edges: DataFrame) -> DataFrame:
    """Distinct vertices (both endpoints) of an edge list, as ``vertex``."""
    return edges.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()


def both_directions(edges: DataFrame) -> DataFrame:
    """The edges together with their reverses, for searches on an undirected graph."""
    return edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Every vertex with its out- and in-degree (repeats and self-loops counted)."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("vertex"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("dst").alias("vertex"), F.lit(0).alias("o"), F.lit(1).alias("i")),
    )).alias("e"))
    return (ends.groupBy(F.col("e.vertex").alias("vertex"))
            .agg(F.sum("e.o").cast("bigint").alias("out_degree"),
                 F.sum("e.i").cast("bigint").alias("in_degree")))


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Out-neighbours of every source vertex, repeats kept, sorted ascending."""
    return edges.groupBy(F.col("src").alias("vertex")) \
        .agg(F.array_sort(F.collect_list("dst")).alias("neighbours"))


# --- state folders -----------------------------------------------------------------

_ROUND_LOG = "k INT, path STRING, rows BIGINT"


class _Rounds:
    """Finished rounds of one search below a state folder.

    Every attempt at a round writes a folder of its own, ``round=NNNNN-<id>``, and is
    then recorded in the folder's log (:mod:`fieldflow.sources.logs`). Only recorded
    rounds are read, so an attempt cut short by a stop is ignored and nothing is ever
    overwritten. The log's first entry (``k = -1``) holds the search parameters.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.paths: dict[int, str] = {}
        self.sizes: dict[int, int] = {}

    def finished(self) -> list[int]:
        """The unbroken run of finished rounds from round 0."""
        found: dict[int, tuple[str, int]] = {}
        for entry in read_entries(self.spark, self.root, _ROUND_LOG):
            if entry["k"] >= 0:
                best = found.get(entry["k"])
                if best is None or entry["path"] < best[0]:
                    found[entry["k"]] = (entry["path"], entry["rows"])
        run = []
        while len(run) in found:
            k = len(run)
            self.paths[k], self.sizes[k] = found[k]
            run.append(k)
        return run

    def check_params(self, params: dict) -> None:
        """Record the search parameters, or refuse to resume a different search."""
        text = json.dumps(params, sort_keys=True)
        stored = [e["path"] for e in read_entries(self.spark, self.root, _ROUND_LOG)
                  if e["k"] == -1]
        if stored:
            if stored[0] != text:
                raise ValueError(f"{self.root} holds another search: {stored[0]}")
            return
        append_entry(self.spark, self.root, {"k": -1, "path": text, "rows": 0}, _ROUND_LOG)

    def write(self, k: int, df: DataFrame) -> int:
        """Write and record round ``k``; returns its number of rows (read from the Parquet
        footers of the written folder)."""
        path = f"{self.root}/round={k:05d}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path)
        rows = self.spark.read.schema(self.schema).parquet(path).count()
        append_entry(self.spark, self.root, {"k": k, "path": path, "rows": rows}, _ROUND_LOG)
        self.paths[k], self.sizes[k] = path, rows
        return rows

    def read(self, ks: list[int]) -> DataFrame:
        if not ks:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[self.paths[k] for k in ks])


class Adjacency:
    """Distinct edges, cached by source vertex so that no search round moves them again.

    The edges of a hub would all lie in one partition; they are dealt over several by a salt,
    and only a frontier row of such a hub is copied for each of them.
    """

    def __init__(self, edges: DataFrame):
        spark = edges.sparkSession
        distinct = clean_edges(edges)
        salts = F.ceil(F.count(F.lit(1)) / HUB_EDGES).cast("int")
        hubs = distinct.groupBy("src").agg(salts.alias("salts")).where(F.col("salts") > 1)
        self.hubs = broadcast_if_small(hubs.persist(StorageLevel.MEMORY_AND_DISK), MAX_BROADCAST_HUBS)
        salt = F.pmod(F.xxhash64("dst"), F.coalesce("salts", F.lit(1))).cast("int")
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.edges = distinct.join(self.hubs, "src", "left").select("src", "dst", salt.alias("salt")) \
            .repartition(partitions, "src", "salt").persist(StorageLevel.MEMORY_AND_DISK)

    def follow(self, frontier: DataFrame, rows: int, row_bytes: int) -> DataFrame:
        """Every row of ``frontier`` with the ``dst`` of each edge that leaves its ``vertex``.

        A frontier of a bounded size is broadcast; a larger one is shuffled to the edges.
        """
        if rows * row_bytes <= BROADCAST_FRONTIER_BYTES:
            return F.broadcast(frontier).join(self.edges, F.col("vertex") == F.col("src")).drop("src", "salt")
        spread = frontier.join(self.hubs.withColumnRenamed("src", "vertex"), "vertex", "left").withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.coalesce("salts", F.lit(1)) - 1))).drop("salts") \
            .withColumnRenamed("vertex", "src")
        return spread.hint("merge").join(self.edges, ["src", "salt"]).withColumnRenamed("src", "vertex").drop("salt")

    def unpersist(self) -> None:
        self.edges.unpersist()
        self.hubs.unpersist()


def _fingerprint(edges: DataFrame) -> list[int]:
    """Number and order-free hashes of the edges, to tell one graph from another."""
    code = F.xxhash64("src", "dst")
    row = edges.agg(F.count("*"), F.bit_xor(code), F.sum(F.shiftright(code, 24))).first()
    return [int(x or 0) for x in row]


# --- single source -----------------------------------------------------------------

_PATH_STATE = "vertex BIGINT, distance BIGINT, path ARRAY<BIGINT>"


def search_rounds(edges: DataFrame, source: int, max_hops: int | None = None,
                  state_dir: str | None = None) -> DataFrame:
    """Reached vertices ``(vertex, distance, path)`` of a breadth-first search.

    Runs until a round reaches no new vertex, or for at most ``max_hops`` rounds.
    With ``state_dir`` naming the folder of an earlier, stopped run of the same search
    the finished rounds are reused and the search goes on from the last one.
    """
    spark = edges.sparkSession
    state = _Rounds(spark, state_dir or scratch_folder(spark, "shortest-paths"), _PATH_STATE)
    state.check_params({"kind": "single-source", "source": int(source), "edges": _fingerprint(edges)})
    done = state.finished()
    if not done:
        seed = vertices_of(edges).where(F.col("vertex") == F.lit(source)).select(
            "vertex", F.lit(0).cast("bigint").alias("distance"),
            F.array(F.col("vertex")).alias("path"))
        size = state.write(0, seed)
        done = [0]
    else:
        size = state.sizes[done[-1]]
    adjacency = Adjacency(edges)
    try:
        while size > 0 and (max_hops is None or done[-1] < max_hops):
            k = done[-1]
            candidates = adjacency.follow(state.read([k]), size, 40 + 8 * (k + 1)).select(
                F.col("dst").alias("vertex"), F.array_append("path", F.col("dst")).alias("path"))
            best = candidates.groupBy("vertex").agg(F.min("path").alias("path"))
            reached = state.read(done).select("vertex")
            new = best.join(reached, "vertex", "left_anti").select(
                "vertex", F.lit(k + 1).cast("bigint").alias("distance"), "path")
            size = state.write(k + 1, new)
            done.append(k + 1)
    finally:
        adjacency.unpersist()
    # A resumed search may hold more rounds than this call's hop limit allows.
    return state.read([k for k in done if max_hops is None or k <= max_hops])


def shortest_paths(edges: DataFrame, source: int, max_hops: int | None = None,
                   state_dir: str | None = None) -> DataFrame:
    """One row per vertex: source, vertex, path and distance, NULL when unreachable."""
    reached = search_rounds(edges, source, max_hops, state_dir)
    return (vertices_of(edges).join(reached, "vertex", "left")
            .select(F.lit(source).cast("bigint").alias("source"), "vertex", "path",
                    "distance"))


def path_parents(paths: DataFrame) -> DataFrame:
    """Parent of each reached vertex other than the source in the shortest-path tree."""
    return (paths.where(F.col("distance") > 0)
            .select("vertex", F.element_at("path", -2).alias("parent"), "distance"))


def hop_histogram(paths: DataFrame) -> DataFrame:
    """Number of reached vertices at each distance."""
    return (paths.where(F.col("distance").isNotNull()).groupBy("distance")
            .agg(F.count(F.lit(1)).cast("bigint").alias("vertices")))


def unreached_count(paths: DataFrame, source: int) -> DataFrame:
    """One row: source, number of vertices and number without a path from source."""
    return paths.agg(
        F.count(F.lit(1)).cast("bigint").alias("vertices"),
        F.count_if(F.col("distance").isNull()).cast("bigint").alias("unreached"),
    ).select(F.lit(source).cast("bigint").alias("source"), "vertices", "unreached")


# --- several sources ---------------------------------------------------------------

_MULTI_STATE = "source BIGINT, vertex BIGINT, distance BIGINT"


def multi_source_distances(edges: DataFrame, sources: list[int],
                           state_dir: str | None = None) -> DataFrame:
    """Least hop counts ``(source, vertex, distance)`` from every source at once.

    All searches advance together, one round per hop, keyed by (source, vertex).
    """
    spark = edges.sparkSession
    unique = sorted({int(s) for s in sources})
    state = _Rounds(spark, state_dir or scratch_folder(spark, "multi-source"), _MULTI_STATE)
    state.check_params({"kind": "multi-source", "sources": unique, "edges": _fingerprint(edges)})
    done = state.finished()
    if not done:
        wanted = spark.createDataFrame([(s,) for s in unique], "vertex BIGINT")
        seed = vertices_of(edges).join(F.broadcast(wanted), "vertex").select(
            F.col("vertex").alias("source"), "vertex",
            F.lit(0).cast("bigint").alias("distance"))
        size = state.write(0, seed)
        done = [0]
    else:
        size = state.sizes[done[-1]]
    adjacency = Adjacency(edges)
    try:
        while size > 0:
            k = done[-1]
            candidates = adjacency.follow(state.read([k]), size, 48).select(
                "source", F.col("dst").alias("vertex")).distinct()
            reached = state.read(done).select("source", "vertex")
            new = candidates.join(reached, ["source", "vertex"], "left_anti") \
                .withColumn("distance", F.lit(k + 1).cast("bigint"))
            size = state.write(k + 1, new)
            done.append(k + 1)
    finally:
        adjacency.unpersist()
    return state.read(done)


# --- incremental update ------------------------------------------------------------

_CHANGE_STATE = "vertex BIGINT, distance BIGINT, path ARRAY<BIGINT>"


def added_edge_changes(stored: DataFrame, old_edges: DataFrame, new_edges: DataFrame,
                       source: int, state_dir: str | None = None) -> DataFrame:
    """Rows of a stored shortest-path result that change or are new after edges are added.

    New edges can only shorten a path or give a smaller one of equal length, so the
    update relaxes outwards from the vertices that improve: each round offers every
    out-neighbour of the vertices changed in the previous round a path one hop longer,
    and keeps the offers that beat the vertex's current distance and path. Vertices that
    never improve give no row; new vertices do, with a null path if they aren't reached.
    """
    spark = stored.sparkSession
    state = _Rounds(spark, state_dir or scratch_folder(spark, "path-update"), _CHANGE_STATE)
    all_edges = old_edges.select("src", "dst").unionByName(new_edges.select("src", "dst"))
    state.check_params({"kind": "update", "source": int(source), "edges": _fingerprint(all_edges),
                        "new": _fingerprint(new_edges)})
    adjacency = Adjacency(all_edges)
    current = (stored.where(F.col("distance").isNotNull())
               .select("vertex", F.struct("distance", "path").alias("label"))
               .repartition("vertex").persist(StorageLevel.MEMORY_AND_DISK))

    def improving(offers: DataFrame, done: list[int]) -> DataFrame:
        best = offers.groupBy("vertex").agg(F.min(F.struct("distance", "path")).alias("o"))
        changed = state.read(done).select("vertex", F.struct("distance", "path").alias("c"))
        prior = changed.groupBy("vertex").agg(F.min("c").alias("c"))
        return (best.join(current, "vertex", "left").join(prior, "vertex", "left")
                .where((F.col("label").isNull() | (F.col("o") < F.col("label")))
                       & (F.col("c").isNull() | (F.col("o") < F.col("c"))))
                .select("vertex", "o.distance", "o.path"))

    try:
        done = state.finished()
        if not done:
            labelled = current.select(F.col("vertex").alias("src"), "label")
            offers = (new_edges.select("src", "dst").where(F.col("src") != F.col("dst"))
                      .join(labelled, "src")
                      .select(F.col("dst").alias("vertex"),
                              (F.col("label.distance") + 1).alias("distance"),
                              F.array_append(F.col("label.path"), F.col("dst")).alias("path")))
            seed = vertices_of(all_edges).where(F.col("vertex") == F.lit(source)).select(
                "vertex", F.lit(0).cast("bigint").alias("distance"),
                F.array(F.col("vertex")).alias("path"))
            size = state.write(0, improving(offers.unionByName(seed), []))
            done = [0]
        else:
            size = state.sizes[done[-1]]
        while size > 0:
            k = done[-1]
            longest = state.read([k]).agg(F.max("distance")).first()[0]
            offers = adjacency.follow(state.read([k]), size, 48 + 8 * (longest + 1)).select(
                F.col("dst").alias("vertex"), (F.col("distance") + 1).alias("distance"),
                F.array_append("path", F.col("dst")).alias("path"))
            size = state.write(k + 1, improving(offers, done))
            done.append(k + 1)
        changes = (state.read(done).groupBy("vertex")
                   .agg(F.min(F.struct("distance", "path")).alias("c"))
                   .select("vertex", "c.distance", "c.path"))
        added = vertices_of(all_edges).join(stored.select("vertex"), "vertex", "left_anti") \
            .join(changes.select("vertex"), "vertex", "left_anti") \
            .select("vertex", F.lit(None).cast("array<bigint>").alias("path"),
                    F.lit(None).cast("bigint").alias("distance"))
        result = changes.select("vertex", "path", "distance").unionByName(added)
    finally:
        current.unpersist()
        adjacency.unpersist()
    return result.select(F.lit(source).cast("bigint").alias("source"), "vertex", "path",
                         "distance")


def replace_rows(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The stored result with the rows of ``changes`` in place of those of the same vertex."""
    return stored.join(changes.select("vertex"), "vertex", "left_anti").select(*changes.columns) \
        .unionByName(changes)


def update_shortest_paths(stored: DataFrame, old_edges: DataFrame, new_edges: DataFrame,
                          source: int, state_dir: str | None = None) -> DataFrame:
    """A stored shortest-path result brought up to date after edges are added."""
    return replace_rows(stored, added_edge_changes(stored, old_edges, new_edges, source, state_dir))


def one_way_edges(edges: DataFrame) -> DataFrame:
    """Distinct edges without one in the other direction."""
    distinct = clean_edges(edges)
    back = distinct.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return distinct.join(back, ["src", "dst"], "left_anti")


def withdrawn_edge_changes(stored: DataFrame, edges: DataFrame, withdrawn: DataFrame, source: int,
                           state_dir: str | None = None) -> DataFrame:
    """Rows of a stored shortest-path result that change after edges are withdrawn.

    ``edges`` are those the result was made from. Paths can only get longer or greater, so a
    vertex whose path uses no withdrawn edge keeps it. The others lose theirs and are reached
    anew from their intact neighbours. They all give a row, with a null path if out of reach.
    """
    gone = clean_edges(withdrawn)
    left = clean_edges(edges).join(gone, ["src", "dst"], "left_anti")
    steps = F.arrays_zip(F.slice("path", 1, F.size("path") - 1).alias("src"),
                         F.slice("path", 2, F.size("path") - 1).alias("dst"))
    broken = materialize(
        stored.where(F.col("distance") > 0).select("vertex", F.explode(steps).alias("e"))
        .select("vertex", "e.src", "e.dst").join(gone, ["src", "dst"], "left_semi").select("vertex").distinct())
    intact = stored.join(broken, "vertex", "left_anti")
    into_broken = left.join(broken.withColumnRenamed("vertex", "dst"), "dst", "left_semi").select("src", "dst")
    known = intact.unionByName(broken.withColumn("source", F.lit(source).cast("bigint")),
                               allowMissingColumns=True)
    found = added_edge_changes(known, left, into_broken, source, state_dir)
    return broken.join(found, "vertex", "left").select(
        F.lit(source).cast("bigint").alias("source"), "vertex", "path", "distance")

"""Path search over the collaboration graph (``links``) and raw edge files (``link_lines``).

Each job is a function of ``(spark, data_dir)``; the source defaults to vertex 1, the
hub of the graph. Searches keep their rounds in a fresh folder below the session's
checkpoint folder unless a ``state_dir`` is given; passing the folder of a stopped
run resumes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldflow.functions.paths import compact_line, padded_line
from fieldflow.operators import components, graph, influence, neighbourhoods
from fieldflow.sources.edges import edge_quarantine, scan_edges
from fieldflow.session import scratch_folder
from fieldflow.sources.keyed import KeyedTable
from fieldflow.sources.sinks import write_table, write_text_lines
from fieldflow.sources.tables import read_raw_lines, read_table

DEFAULT_SOURCE = 1
DEFAULT_MAX_HOPS = 30
DEFAULT_SOURCES = (1, 2, 3)


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "links")


def shortest_paths(spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE,
                   state_dir: str | None = None) -> DataFrame:
    """Hop count and smallest shortest path from ``source`` to every vertex."""
    return graph.shortest_paths(_links(spark, data_dir), source, state_dir=state_dir)


def write_shortest_paths(spark: SparkSession, data_dir: str, out_dir: str,
                         source: int = DEFAULT_SOURCE, state_dir: str | None = None) -> None:
    """Search (resumable through ``state_dir``) and write the compact report lines."""
    rows = shortest_paths(spark, data_dir, source, state_dir)
    write_text_lines(rows.select(compact_line().alias("line")), out_dir)


def shortest_paths_limited(spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE,
                           max_hops: int = DEFAULT_MAX_HOPS,
                           state_dir: str | None = None) -> DataFrame:
    """Shortest paths of at most ``max_hops`` edges; further vertices read as unreachable."""
    return graph.shortest_paths(_links(spark, data_dir), source, max_hops=max_hops,
                                state_dir=state_dir)


def shortest_paths_undirected(spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE,
                              state_dir: str | None = None) -> DataFrame:
    """Shortest paths from ``source`` when every edge may be followed both ways."""
    return graph.shortest_paths(graph.both_directions(_links(spark, data_dir)), source,
                                state_dir=state_dir)


def path_report_compact(spark: SparkSession, data_dir: str,
                        source: int = DEFAULT_SOURCE) -> DataFrame:
    """Shortest paths as compact text lines (``inf`` when unreachable)."""
    return shortest_paths(spark, data_dir, source).select(compact_line().alias("line"))


def path_report_padded(spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE,
                       max_hops: int = DEFAULT_MAX_HOPS) -> DataFrame:
    """Hop-limited shortest paths as fixed-width lines (``INFINITY`` when unreachable)."""
    return shortest_paths_limited(spark, data_dir, source, max_hops) \
        .select(padded_line().alias("line"))


def write_path_report(lines: DataFrame, out_dir: str) -> None:
    """Write report lines as one text folder."""
    write_text_lines(lines, out_dir)


def edge_list_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed edges ``(path, line_no, src, dst)`` of the raw edge-list files."""
    return scan_edges(read_raw_lines(spark, data_dir, "link_lines"))


def write_edge_list_scan(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the edges and the quarantine of unreadable lines as tables."""
    lines = read_raw_lines(spark, data_dir, "link_lines")
    write_table(scan_edges(lines), f"{out_dir}/edges")
    write_table(edge_quarantine(lines), f"{out_dir}/quarantine")


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex with its out- and in-degree."""
    return graph.vertex_degrees(_links(spark, data_dir))


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted out-neighbour list of every source vertex, repeats kept."""
    return graph.adjacency_lists(_links(spark, data_dir))


def clean_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct directed edges without self-loops."""
    return graph.clean_edges(_links(spark, data_dir))


def unreached_vertex_count(spark: SparkSession, data_dir: str,
                           source: int = DEFAULT_SOURCE) -> DataFrame:
    """Number of vertices and how many of them ``source`` cannot reach."""
    return graph.unreached_count(shortest_paths(spark, data_dir, source), source)


def hop_distance_histogram(spark: SparkSession, data_dir: str,
                           source: int = DEFAULT_SOURCE) -> DataFrame:
    """How many vertices lie at each hop distance from ``source``."""
    return graph.hop_histogram(shortest_paths(spark, data_dir, source))


def shortest_path_parents(spark: SparkSession, data_dir: str,
                          source: int = DEFAULT_SOURCE) -> DataFrame:
    """Parent of every reached vertex in the shortest-path tree from ``source``."""
    return graph.path_parents(shortest_paths(spark, data_dir, source))


def multi_source_hop_distances(spark: SparkSession, data_dir: str,
                               sources: tuple[int, ...] = DEFAULT_SOURCES) -> DataFrame:
    """Least hop counts from each of ``sources`` to every vertex it reaches."""
    return graph.multi_source_distances(_links(spark, data_dir), list(sources))


def shortest_paths_from_text(spark: SparkSession, data_dir: str,
                             source: int = DEFAULT_SOURCE,
                             state_dir: str | None = None) -> DataFrame:
    """Shortest paths over the edges read from the raw edge-list files."""
    edges = scan_edges(read_raw_lines(spark, data_dir, "link_lines"))
    return graph.shortest_paths(edges, source, state_dir=state_dir)


def write_shortest_paths_from_text(spark: SparkSession, data_dir: str, out_dir: str,
                                   source: int = DEFAULT_SOURCE,
                                   state_dir: str | None = None) -> None:
    """End to end: scan, quarantine bad lines, search and write the compact report."""
    lines = read_raw_lines(spark, data_dir, "link_lines")
    write_table(edge_quarantine(lines), f"{out_dir}/quarantine")
    rows = graph.shortest_paths(scan_edges(lines), source, state_dir=state_dir)
    write_text_lines(rows.select(compact_line().alias("line")), f"{out_dir}/report")


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of connected vertices that every vertex belongs to, and its size."""
    return components.groups(_links(spark, data_dir))


def collaborator_suggestions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every author the ``k`` people with most shared collaborators they haven't worked with."""
    return neighbourhoods.suggestions(_links(spark, data_dir), k)


def influence_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors ranked by influence: linked to by others who are influential themselves."""
    return influence.influence(_links(spark, data_dir))


def harmonic_closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many others every vertex reaches, and how closely, estimated within a few percent."""
    return neighbourhoods.harmonic_closeness(_links(spark, data_dir))


# --- a stored result ---------------------------------------------------------------

def store_shortest_paths(spark: SparkSession, edges: DataFrame, source: int, store_dir: str) -> KeyedTable:
    """Search all shortest paths over ``edges`` and keep them below ``store_dir``."""
    store = KeyedTable(spark, store_dir, ["vertex"])
    if store.exists():
        raise ValueError(f"{store_dir} already holds a result; update it instead")
    store.update(graph.shortest_paths(edges, source))
    return store


def add_edges(spark: SparkSession, store_dir: str, edges: DataFrame, new_edges: DataFrame, source: int) -> None:
    """Update the result stored for ``edges`` with ``new_edges``; only changed rows are written."""
    store = KeyedTable(spark, store_dir, ["vertex"])
    store.update(graph.added_edge_changes(store.read(), edges, new_edges, source))


def withdraw_edges(spark: SparkSession, store_dir: str, edges: DataFrame, withdrawn: DataFrame,
                   source: int) -> None:
    """Correct the result stored for ``edges`` after some are withdrawn; only the rows of
    vertices whose path used one are written."""
    store = KeyedTable(spark, store_dir, ["vertex"])
    store.update(graph.withdrawn_edge_changes(store.read(), edges, withdrawn, source))


def shortest_paths_incremental(spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE,
                               store_dir: str | None = None) -> DataFrame:
    """The stored shortest paths over ``links``, updated with the edges of ``link_lines``.

    ``store_dir`` may hold the result over ``links`` from an earlier run.
    """
    return _updated_store(spark, _links(spark, data_dir), source, store_dir, add_edges,
                          scan_edges(read_raw_lines(spark, data_dir, "link_lines")))


def path_store_withdrawals(spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE,
                           store_dir: str | None = None) -> DataFrame:
    """The stored shortest paths over ``links``, corrected after all edges that are listed in one
    direction only are withdrawn.

    ``store_dir`` may hold the result over ``links`` from an earlier run.
    """
    links = _links(spark, data_dir)
    return _updated_store(spark, links, source, store_dir, withdraw_edges, graph.one_way_edges(links))


def _updated_store(spark, links, source, store_dir, update, edges) -> DataFrame:
    store_dir = store_dir or scratch_folder(spark, "path-store")
    store = KeyedTable(spark, store_dir, ["vertex"])
    if not store.exists():
        store_shortest_paths(spark, links, source, store_dir)
    update(spark, store_dir, links, edges, source)
    return store.read()


EDGE_LIST_SCAN_SQL = """
WITH l AS (SELECT path, line_no, regexp_replace(regexp_replace(line, '\\r$', ''),
                                                '^\\s+|\\s+$', '', 'g') AS t
           FROM link_lines),
f AS (SELECT path, line_no, string_split(t, chr(9)) AS f FROM l
      WHERE t <> '' AND NOT starts_with(t, '#'))
SELECT path, line_no, try_cast(trim(f[1]) AS BIGINT) AS src, try_cast(trim(f[2]) AS BIGINT) AS dst
FROM f WHERE len(f) >= 2 AND try_cast(trim(f[1]) AS BIGINT) IS NOT NULL
  AND try_cast(trim(f[2]) AS BIGINT) IS NOT NULL
"""

GRAPH_VERTICES_SQL = """
SELECT v AS vertex, count(*) FILTER (WHERE o)::BIGINT AS out_degree,
       count(*) FILTER (WHERE NOT o)::BIGINT AS in_degree
FROM (SELECT src AS v, true AS o FROM links UNION ALL SELECT dst, false FROM links)
GROUP BY v
"""

ADJACENCY_LISTS_SQL = """
SELECT src AS vertex, list_sort(list(dst)) AS neighbours FROM links GROUP BY src
"""

CLEAN_EDGES_SQL = "SELECT DISTINCT src, dst FROM links WHERE src <> dst"

# Least hop counts from vertex 1 by a recursive walk over distinct (vertex, hops) pairs;
# the walk stops at 64 hops, beyond the greatest distance of the graphs checked.
_DISTANCES_SQL = """
WITH RECURSIVE walk(source, vertex, d) AS (
  SELECT DISTINCT s.source, s.source, 0
  FROM (SELECT unnest({sources}) AS source) s
  WHERE s.source IN (SELECT src FROM links UNION SELECT dst FROM links)
  UNION
  SELECT w.source, l.dst, w.d + 1 FROM walk w JOIN links l ON l.src = w.vertex
  WHERE w.d < 64 AND l.src <> l.dst),
dist AS (SELECT source, vertex, min(d)::BIGINT AS distance FROM walk GROUP BY ALL)
"""

HOP_DISTANCE_HISTOGRAM_SQL = _DISTANCES_SQL.format(sources="[1]") + """
SELECT distance, count(*)::BIGINT AS vertices FROM dist GROUP BY distance
"""

UNREACHED_VERTEX_COUNT_SQL = _DISTANCES_SQL.format(sources="[1]") + """,
v AS (SELECT src AS vertex FROM links UNION SELECT dst FROM links)
SELECT 1::BIGINT AS source, count(*)::BIGINT AS vertices,
       (count(*) - (SELECT count(*) FROM dist))::BIGINT AS unreached
FROM v
"""

MULTI_SOURCE_HOP_DISTANCES_SQL = _DISTANCES_SQL.format(sources="[1, 2, 3]") + """
SELECT source::BIGINT AS source, vertex, distance FROM dist
"""

COLLABORATION_GROUPS_SQL = """
WITH RECURSIVE e AS (SELECT src AS a, dst AS b FROM links UNION SELECT dst, src FROM links
                     UNION SELECT src, src FROM links UNION SELECT dst, dst FROM links),
g(vertex, reached) AS (SELECT a, b FROM e UNION SELECT g.vertex, e.b FROM g JOIN e ON e.a = g.reached),
m AS (SELECT vertex, min(reached) AS group_id, count(DISTINCT reached) AS group_size FROM g GROUP BY vertex)
SELECT vertex, group_id, group_size FROM m
"""

COLLABORATOR_SUGGESTIONS_SQL = """
WITH e AS (SELECT src AS a, dst AS b FROM links WHERE src <> dst
           UNION SELECT dst, src FROM links WHERE src <> dst),
c AS (SELECT x.b AS vertex, y.b AS suggestion, count(*) AS common
      FROM e x JOIN e y ON x.a = y.a AND x.b <> y.b GROUP BY ALL)
SELECT vertex, suggestion, common,
       row_number() OVER (PARTITION BY vertex ORDER BY common DESC, suggestion)::INT AS place
FROM c WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.a = c.vertex AND e.b = c.suggestion)
QUALIFY place <= 10
"""

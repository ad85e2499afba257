import collections
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from fieldflow.functions.paths import compact_line, padded_line
from fieldflow.operators import components, graph, neighbourhoods
from fieldflow.plans import graphs
from fieldflow.session import RoundTable
from fieldflow.sources.edges import edge_quarantine, scan_edges
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_root

SMALL_EDGES = [(1, 2), (1, 2), (1, 10), (2, 4), (10, 4), (4, 1), (4, 4), (4, 5), (7, 8)]


def model_paths(edges, source, max_hops=None):
    """Queue-based breadth-first search keeping the smallest path per vertex."""
    adj = collections.defaultdict(set)
    verts = set()
    for s, d in edges:
        verts.update((s, d))
        if s != d:
            adj[s].add(d)
    best = {source: [source]} if source in verts else {}
    frontier = list(best)
    hops = 0
    while frontier and (max_hops is None or hops < max_hops):
        nxt = {}
        for u in frontier:
            for v in adj[u]:
                if v in best:
                    continue
                p = best[u] + [v]
                if v not in nxt or p < nxt[v]:
                    nxt[v] = p
        best.update(nxt)
        frontier = list(nxt)
        hops += 1
    return {v: (best.get(v), len(best[v]) - 1 if v in best else None) for v in verts}


def as_dict(rows):
    return {r["vertex"]: (list(r["path"]) if r["path"] is not None else None, r["distance"])
            for r in rows}


def edges_df(spark, edges):
    return spark.createDataFrame(edges, "src BIGINT, dst BIGINT")


def test_small_graph(spark, scratch):
    rows = graph.shortest_paths(edges_df(spark, SMALL_EDGES), 1,
                                state_dir=f"{scratch}/s").collect()
    got = as_dict(rows)
    assert got == {1: ([1], 0), 2: ([1, 2], 1), 10: ([1, 10], 1), 4: ([1, 2, 4], 2),
                   5: ([1, 2, 4, 5], 3), 7: (None, None), 8: (None, None)}
    assert {r["source"] for r in rows} == {1}


def test_hop_limit(spark, scratch):
    rows = graph.shortest_paths(edges_df(spark, SMALL_EDGES), 1, max_hops=2,
                                state_dir=f"{scratch}/s").collect()
    assert as_dict(rows)[5] == (None, None)
    assert as_dict(rows)[4] == ([1, 2, 4], 2)


def test_source_not_in_graph(spark, scratch):
    rows = graph.shortest_paths(edges_df(spark, SMALL_EDGES), 99,
                                state_dir=f"{scratch}/s").collect()
    assert len(rows) == 7 and all(r["distance"] is None for r in rows)


def test_undirected_chain_and_ties(spark, scratch):
    chain = [(i, i + 1) for i in range(1, 5)] + [(i + 1, i) for i in range(1, 5)]
    rows = graph.shortest_paths(edges_df(spark, chain), 1, state_dir=f"{scratch}/a").collect()
    assert as_dict(rows)[5] == ([1, 2, 3, 4, 5], 4)
    # Ties break by number, not by text: 9 < 10 although "10" < "9".
    ties = [(1, 10), (1, 9), (10, 20), (9, 20)]
    rows = graph.shortest_paths(edges_df(spark, ties), 1, state_dir=f"{scratch}/b").collect()
    assert as_dict(rows)[20] == ([1, 9, 20], 2)


def test_matches_model_on_links(spark, sf0001, scratch):
    links = [tuple(r) for r in duckdb.sql(
        f"select src, dst from '{sf0001}/links.parquet'").fetchall()]
    got = as_dict(graphs.shortest_paths(spark, sf0001, 1, state_dir=f"{scratch}/s").collect())
    assert got == model_paths(links, 1)
    limited = as_dict(graphs.shortest_paths_limited(spark, sf0001, 1, max_hops=2,
                                                    state_dir=f"{scratch}/l").collect())
    assert limited == model_paths(links, 1, max_hops=2)


def test_undirected_matches_model(spark, sf0001, scratch):
    links = [tuple(r) for r in duckdb.sql(
        f"select src, dst from '{sf0001}/links.parquet'").fetchall()]
    got = as_dict(graphs.shortest_paths_undirected(spark, sf0001, 1,
                                                   state_dir=f"{scratch}/u").collect())
    assert got == model_paths(links + [(d, s) for s, d in links], 1)


def test_resume_after_stop(spark, sf0001, scratch):
    state = f"{scratch}/resume"
    links = graphs._links(spark, sf0001)
    graph.search_rounds(links, 1, max_hops=2, state_dir=state).count()
    # An attempt at round 3 that stopped before finishing leaves an unmarked folder.
    os.makedirs(f"{state}/round=00003-0123456789ab")
    with open(f"{state}/round=00003-0123456789ab/part-0.parquet", "w") as fh:
        fh.write("cut short")
    resumed = as_dict(graph.shortest_paths(links, 1, state_dir=state).collect())
    fresh = as_dict(graph.shortest_paths(links, 1, state_dir=f"{scratch}/fresh").collect())
    assert resumed == fresh
    # Reusing the finished search with a smaller hop limit keeps only the allowed rounds.
    limited = as_dict(graph.shortest_paths(links, 1, max_hops=2, state_dir=state).collect())
    assert limited == as_dict(graph.shortest_paths(links, 1, max_hops=2,
                                                   state_dir=f"{scratch}/two").collect())
    with pytest.raises(ValueError):
        graph.search_rounds(links, 2, state_dir=state)


def test_derived_reports(spark, sf0001, scratch):
    links = [tuple(r) for r in duckdb.sql(
        f"select src, dst from '{sf0001}/links.parquet'").fetchall()]
    model = model_paths(links, 1)
    hist = {r["distance"]: r["vertices"]
            for r in graphs.hop_distance_histogram(spark, sf0001).collect()}
    expected = collections.Counter(d for _, d in model.values() if d is not None)
    assert hist == dict(expected)
    (count,) = graphs.unreached_vertex_count(spark, sf0001).collect()
    assert (count["vertices"], count["unreached"]) == (
        len(model), sum(1 for _, d in model.values() if d is None))
    edge_set = set(links)
    for r in graphs.shortest_path_parents(spark, sf0001).collect():
        assert (r["parent"], r["vertex"]) in edge_set
        assert model[r["parent"]][1] == r["distance"] - 1


def test_multi_source_equals_single(spark, sf0001):
    links = [tuple(r) for r in duckdb.sql(
        f"select src, dst from '{sf0001}/links.parquet'").fetchall()]
    rows = graphs.multi_source_hop_distances(spark, sf0001, (1, 2, 1, 12345678)).collect()
    got = collections.defaultdict(dict)
    for r in rows:
        got[r["source"]][r["vertex"]] = r["distance"]
    for s in (1, 2):
        expected = {v: d for v, (_, d) in model_paths(links, s).items() if d is not None}
        assert got.get(s, {}) == expected
    assert 12345678 not in got


def test_incremental_equals_recompute(spark, sf0001):
    old = [tuple(r) for r in duckdb.sql(
        f"select src, dst from '{sf0001}/links.parquet'").fetchall()]
    got = as_dict(graphs.shortest_paths_incremental(spark, sf0001, 1).collect())
    new = [(r["src"], r["dst"]) for r in graphs.edge_list_scan(spark, sf0001).collect()]
    assert got == model_paths(old + new, 1)


def test_incremental_small(spark, scratch):
    old = [(1, 2), (2, 3), (3, 4), (7, 8)]
    new = [(1, 3), (8, 4), (4, 9)]
    stored = graph.shortest_paths(edges_df(spark, old), 1, state_dir=f"{scratch}/a")
    got = as_dict(graph.update_shortest_paths(stored, edges_df(spark, old),
                                              edges_df(spark, new), 1,
                                              state_dir=f"{scratch}/b").collect())
    assert got == model_paths(old + new, 1)


def test_report_lines(spark):
    rows = spark.createDataFrame(
        [(17274, 16470, None, None), (1, 2, [1, 2], 1), (1, 123456, [1, 5, 123456], 2)],
        "source BIGINT, vertex BIGINT, path ARRAY<BIGINT>, distance BIGINT")
    compact = [r[0] for r in rows.select(compact_line()).collect()]
    assert compact == ["17274 | 16470 |  | inf", "1 | 2 | 1,2 | 1", "1 | 123456 | 1,5,123456 | 2"]
    padded = [r[0] for r in rows.select(padded_line()).collect()]
    assert padded[0] == "17274 | 16470 | " + " " * 80 + " | INFINITY"
    assert padded[1] == "1 | 2     | " + "1, 2".ljust(80) + " | 1"
    assert padded[2].startswith("1 | 123456 | 1, 5, 123456 ")


def test_edge_scan(spark):
    lines = spark.createDataFrame([
        ("g.txt", 1, "# comment"), ("g.txt", 2, "  # indented comment"), ("g.txt", 3, ""),
        ("g.txt", 4, " 5\t6  "), ("g.txt", 5, "7\t8\r"), ("g.txt", 6, "9\t10\textra"),
        ("g.txt", 7, "11"), ("g.txt", 8, "12\tn/a"), ("g.txt", 9, "   "),
        ("g.txt", 10, "5\t6"),
    ], "path STRING, line_no BIGINT, line STRING")
    edges = sorted((r["line_no"], r["src"], r["dst"]) for r in scan_edges(lines).collect())
    assert edges == [(4, 5, 6), (5, 7, 8), (6, 9, 10), (10, 5, 6)]
    bad = sorted((r["line_no"], r["reason"]) for r in edge_quarantine(lines).collect())
    assert bad == [(7, "field_count"), (8, "bad_number")]


def test_degrees_and_adjacency(spark):
    df = edges_df(spark, SMALL_EDGES)
    deg = {r["vertex"]: (r["out_degree"], r["in_degree"])
           for r in graph.vertex_degrees(df).collect()}
    assert deg[4] == (3, 3) and deg[2] == (1, 2) and deg[8] == (0, 1)
    adj = {r["vertex"]: list(r["neighbours"]) for r in graph.adjacency_lists(df).collect()}
    assert adj[1] == [2, 2, 10] and 8 not in adj
    clean = sorted(tuple(r) for r in graph.clean_edges(df).collect())
    assert clean == sorted(set(e for e in SMALL_EDGES if e[0] != e[1]))


@pytest.mark.parametrize("name", ["sf0.01"])
def test_edge_scan_counts(spark, name):
    folder = os.path.join(data_root(), name)
    good = graphs.edge_list_scan(spark, folder).count()
    n = duckdb.sql(f"""
        with l as (select trim(regexp_replace(line, '\\r$', ''), ' \t') t
                   from '{folder}/link_lines.parquet')
        select count(*) from l where t <> '' and not starts_with(t, '#')
          and len(string_split(t, chr(9))) >= 2
          and try_cast(trim(string_split(t, chr(9))[1]) as bigint) is not null
          and try_cast(trim(string_split(t, chr(9))[2]) as bigint) is not null""").fetchall()[0][0]
    assert good == n


def test_resuming_on_another_graph_is_refused(spark, scratch):
    edges = lambda *rows: spark.createDataFrame(list(rows), "src BIGINT, dst BIGINT")
    graph.shortest_paths(edges((1, 2), (2, 3)), 1, state_dir=f"{scratch}/state").collect()
    with pytest.raises(ValueError, match="another search"):
        graph.shortest_paths(edges((1, 3), (1, 4)), 1, state_dir=f"{scratch}/state")


def _links_of(folder):
    return [tuple(r) for r in duckdb.sql(f"select src, dst from '{folder}/links.parquet'").fetchall()]


def test_large_frontiers_and_hubs(spark, sf0001, monkeypatch):
    """Frontiers too large to broadcast, and vertices whose edges are dealt over several keys."""
    monkeypatch.setattr(graph, "BROADCAST_FRONTIER_BYTES", 0)
    monkeypatch.setattr(graph, "HUB_EDGES", 3)
    assert as_dict(graphs.shortest_paths(spark, sf0001, 1).collect()) == model_paths(_links_of(sf0001), 1)


def test_withdrawn_edges(spark, sf0001, scratch):
    for folder in (sf0001, os.path.join(data_root(), "odd")):
        links = _links_of(folder)
        left = [(s, d) for s, d in links if (d, s) in set(links)]
        expected = {v: (None, None) for e in links for v in e} | {1: ([1], 0)} | model_paths(left, 1)
        assert as_dict(graphs.path_store_withdrawals(spark, folder, 1).collect()) == expected


def test_path_store_is_updated_in_place(spark, scratch):
    edges = [(1, 2), (2, 3), (3, 4), (4, 5), (1, 6), (6, 5), (7, 8), (2, 9)]
    store = graphs.store_shortest_paths(spark, edges_df(spark, edges), 1, f"{scratch}/store")
    with pytest.raises(ValueError, match="already"):
        graphs.store_shortest_paths(spark, edges_df(spark, edges), 1, f"{scratch}/store")
    written = lambda: sorted(os.listdir(f"{scratch}/store"))
    before = written()
    graphs.withdraw_edges(spark, f"{scratch}/store", edges_df(spark, edges), edges_df(spark, [(1, 2)]), 1)
    edges.remove((1, 2))
    (delta,) = set(written()) - set(before)
    assert {r["vertex"] for r in spark.read.parquet(f"{scratch}/store/{delta}").collect()} == {2, 3, 4, 9}
    expected = model_paths(edges, 1) | {v: (None, None) for v in (2, 3, 4, 9)}
    assert as_dict(store.read().collect()) == expected
    graphs.add_edges(spark, f"{scratch}/store", edges_df(spark, edges), edges_df(spark, [(5, 2), (8, 10)]), 1)
    expected = model_paths([*edges, (5, 2), (8, 10)], 1)
    assert as_dict(store.read().collect()) == expected
    store.compact()
    assert as_dict(store.read().collect()) == expected
    graphs.withdraw_edges(spark, f"{scratch}/store", edges_df(spark, [*edges, (5, 2), (8, 10)]),
                          edges_df(spark, [(5, 2), (5, 2), (8, 10)]), 1)
    assert as_dict(store.read().collect()) == model_paths(edges, 1) | {10: (None, None)}


def test_groups_and_suggestions_match_sql(spark, sf0001, monkeypatch):
    monkeypatch.setattr(components, "LARGE_GROUP", 20)
    for folder in (sf0001, os.path.join(data_root(), "odd")):
        assert_same_rows(graphs.collaboration_groups(spark, folder).collect(),
                         duckdb_rows(folder, graphs.COLLABORATION_GROUPS_SQL))
        expected = duckdb_rows(folder, graphs.COLLABORATOR_SUGGESTIONS_SQL)
        assert_same_rows(graphs.collaborator_suggestions(spark, folder).collect(), expected)
        links = spark.read.parquet(f"{folder}/links.parquet")
        assert_same_rows(neighbourhoods.suggestions(links, hub_neighbours=4).collect(), expected)


def test_closeness(spark, sf001):
    links = _links_of(sf001)
    chain = [(-k, -k - 1) for k in range(1, 9)] + [(-20, -20)]
    rows = neighbourhoods.harmonic_closeness(edges_df(spark, links + chain)).collect()
    after = collections.defaultdict(set)
    for s, d in links + chain:
        after[s].add(d)
    assert {r["vertex"] for r in rows} == {v for e in links + chain for v in e}
    for r in rows:
        seen, frontier, hops, closeness = {r["vertex"]}, {r["vertex"]}, 0, 0.0
        while frontier:
            hops += 1
            frontier = set().union(*(after[v] for v in frontier if v in after)) - seen
            seen |= frontier
            closeness += len(frontier) / hops
        assert abs(r["reachable"] - len(seen) + 1) <= 0.1 * (len(seen) - 1)
        assert abs(r["closeness"] - closeness) <= 0.1 * closeness + 1e-12


def test_closeness_estimates(spark, sf001, monkeypatch):
    """Estimates from a part of the vertices, and sketches for those that reach few, match exact values."""
    edges = edges_df(spark, _links_of(sf001) + [(-k, -k - 1) for k in range(1, 9)])
    exact = {r["vertex"]: r for r in neighbourhoods.harmonic_closeness(edges).collect()}
    monkeypatch.setattr(neighbourhoods, "TARGETS", 1024)
    sketched, plain = [], neighbourhoods._closeness_by_sketches
    monkeypatch.setattr(neighbourhoods, "_closeness_by_sketches",
                        lambda links, rest: sketched.append(rest.count()) or plain(links, rest))
    found = neighbourhoods.harmonic_closeness(edges).collect()
    assert 8 < sketched[0] < len(exact) / 2 and len(found) == len(exact)
    for r in found:
        for name in ("reachable", "closeness"):
            assert abs(r[name] - exact[r["vertex"]][name]) <= 0.1 * exact[r["vertex"]][name]


def test_rounds_do_not_pile_up(spark):
    rounds = RoundTable(spark)
    size = lambda: sum(os.path.getsize(os.path.join(top, f)) for folder in rounds.folders
                       for top, _, names in os.walk(folder.removeprefix("file:")) for f in names)
    table = rounds.put(spark.range(50_000).selectExpr("id", "0 as round"))
    first = size()
    for k in range(1, 6):
        table = rounds.put(table.selectExpr("id", "round + 1 as round").distinct())
        assert {(r[0], r[1]) for r in table.groupBy("round").count().collect()} == {(k, 50_000)}
    assert 0 < size() < 4 * first


def test_pairs_of_a_busy_vertex_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(neighbourhoods, "PAIRS_PER_TASK", 100)
    star = edges_df(spark, [(0, k) for k in range(1, 61)])
    degrees = star.groupBy("src").count().withColumnRenamed("count", "degree")
    pairs = neighbourhoods._neighbour_pairs(star, degrees)
    tasks = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == pairs.distinct().count() == 60 * 59 and max(tasks) < 60 * 59 / 3


def test_only_small_frontiers_pass_through_the_driver(spark, capsys):
    links = graph.Adjacency(edges_df(spark, [(1, 2), (2, 3)]))
    frontier = spark.createDataFrame([(1,)], "vertex bigint")

    def sorted_join(size):
        links.follow(frontier, size, 1).explain()
        return "SortMergeJoin" in capsys.readouterr().out

    # A hundred rounds of the larger size would send 1,000 MB.
    assert not sorted_join(100_000) and sorted_join(10_000_000)
    links.unpersist()

"""Round trips of the writers and scanners, and random graphs against the search model."""

import datetime as dt
import json
import os
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from fieldflow.operators import graph
from fieldflow.plans import  graphs
from fieldflow.sources import ledger
from tests.test_graph import as_dict, model_paths


def _random_graph(rnd, offset, n):
    edges = []
    for _ in range(rnd.randint(0, 3 * n)):
        edges.append((offset + rnd.randrange(n), offset + rnd.randrange(n)))
    return edges


def test_random_graphs_match_model(spark, scratch):
    rnd = random.Random(11)
    pieces = [_random_graph(rnd, 1000 * i, rnd.randint(2, 12)) for i in range(40)]
    pieces = [p for p in pieces if p]
    edges = [e for p in pieces for e in p]
    sources = [p[0][0] for p in pieces]
    df = spark.createDataFrame(edges, "src BIGINT, dst BIGINT")
    rows = graph.multi_source_distances(df, sources, state_dir=f"{scratch}/multi").collect()
    got = {}
    for r in rows:
        got.setdefault(r["source"], {})[r["vertex"]] = r["distance"]
    for piece, s in zip(pieces, sources):
        expected = {v: d for v, (_, d) in model_paths(piece, s).items() if d is not None}
        assert got.get(s, {}) == expected
    # Paths on a few whole graphs, smallest path on ties.
    for i, piece in enumerate(pieces[:4]):
        got = as_dict(graph.shortest_paths(spark.createDataFrame(piece, "src BIGINT, dst BIGINT"),
                                           piece[0][0], state_dir=f"{scratch}/one{i}").collect())
        assert got == model_paths(piece, piece[0][0])


TEXT = st.text(alphabet=st.sampled_from(list("ab ,.-'ÉøŁ#\t")), max_size=12)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 10 ** 12), TEXT, TEXT, st.integers(0, 24),
                          st.integers(-99999, 999999), TEXT,
                          st.dates(dt.date(1992, 1, 1), dt.date(1998, 12, 31))),
                min_size=1, max_size=30))
def test_scan_round_trip(spark, rows):
    """Render customer and order lines (made up for the test) and scan them back."""
    lines = []
    for i, (key, name, address, nation, cents, comment, day) in enumerate(rows):
        lines.append(("a/customer.tbl", i + 1,
                      f"{key}|{name}|{address}|{nation}|p|{cents / 100:.2f}|SEG|{comment}"))
        lines.append(("a/orders.tbl", i + 1,
                      f"{i}|{key}|F|{cents / 100:.2f}|{day.isoformat()}|1-URGENT|c|0|{comment}"))
    df = spark.createDataFrame(lines, "path STRING, line_no BIGINT, line STRING")
    cust = sorted((r["custkey"], r["name"], r["address"], r["nationkey"], r["acctbal"],
                   r["comment"]) for r in ledger.scan_customers(df).collect())
    assert cust == sorted((k, n, a, na, round(c / 100, 2), co)
                          for k, n, a, na, c, co, _ in rows)
    orders = sorted((r["orderkey"], r["custkey"], r["price"], r["orderdate"])
                    for r in ledger.scan_orders(df).collect())
    assert orders == sorted((i, k, round(c / 100, 2), d)
                            for i, (k, _, _, _, c, _, d) in enumerate(rows))
    assert ledger.ledger_quarantine(df).count() == 0

"""The ranking by influence against dense linear algebra."""

import numpy as np

from fieldflow.operators.influence import influence, with_place


def exact_scores(edges):
    """Solve the equations of the scores for all vertices at once."""
    names = sorted({v for e in edges for v in e})
    place = {v: k for k, v in enumerate(names)}
    n = len(names)
    passed = np.zeros((n, n))
    for src, dst in {e for e in edges if e[0] != e[1]}:
        passed[place[dst], place[src]] = 1
    out = passed.sum(axis=0)
    passed = np.where(out > 0, passed / np.maximum(out, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))))


def test_scores(spark):
    rng = np.random.default_rng(5)
    some = [(int(a), int(b)) for a, b in zip(rng.integers(0, 60, 150), rng.integers(0, 40, 150))]
    hub = [(k, 7) for k in range(60, 160)] + [(7, k) for k in range(60, 120)]
    ring = [(200, 201), (201, 202), (202, 200), (300, 301), (301, 300), (400, 400)]
    edges = some + some[:20] + hub + ring
    found = influence(spark.createDataFrame(edges, "src bigint, dst bigint")).collect()
    expected = exact_scores(edges)
    assert {r.vertex for r in found} == set(expected) and len(found) == len(expected)
    assert all(abs(r.score / expected[r.vertex] - 1) < 1e-3 for r in found)
    assert abs(sum(r.score for r in found) - 1) < 1e-6
    assert all(r.place == 1 + sum(o.score > r.score for o in found) for r in found)
    assert len({r.place for r in found if r.vertex in (200, 201, 202)}) == 1


def test_empty_and_ties(spark):
    assert influence(spark.createDataFrame([], "src bigint, dst bigint")).count() == 0
    rows = spark.createDataFrame([(k, float(k // 3)) for k in range(50)], "id int, score double")
    assert all(r.place == 1 + sum(o // 3 > r.score for o in range(50)) for r in with_place(rows, "score").collect())

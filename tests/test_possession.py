"""Possession jobs against their SQL, and the nearest player against a loop over all samples."""

import numpy as np
import pytest

from fieldflow.operators import possession
from fieldflow.plans import possession as P
from tests.compare import assert_same_rows, duckdb_rows
from tests.test_scans import _folders

MINUTE = 60 * 10 ** 12
CASES = [
    (P.ball_possession, P.BALL_POSSESSION_SQL),
    (P.pass_network, P.PASS_NETWORK_SQL),
    (P.team_possession, P.TEAM_POSSESSION_SQL),
    (P.averted_goal_defenders, P.AVERTED_GOAL_DEFENDERS_SQL),
    (P.possession_zones, P.POSSESSION_ZONES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, query, sql):
    for folder in _folders():
        assert_same_rows(query(spark, folder).collect(), duckdb_rows(folder, sql))


def test_nearest_over_gaps_ties_and_repeats(spark):
    """Sensors fall silent for minutes, stand equally near and send samples again."""
    rng = np.random.default_rng(3)
    schema = "m bigint, sensor_id bigint, ts_ps bigint, seq bigint, x int, y int"
    players = [(int(m), int(s), int(t) * MINUTE // 4, k, int(x), int(y)) for k, (m, s, t, x, y) in enumerate(
        zip(rng.integers(0, 2, 80), rng.integers(10, 15, 80), rng.integers(8, 60, 80),
            rng.integers(0, 4, 80), rng.integers(0, 4, 80)))]
    events = [(int(m), 4, int(t) * MINUTE // 4, 1000 + k, 1, 2) for k, (m, t) in enumerate(
        zip(rng.integers(0, 3, 60), rng.integers(0, 90, 60)))]
    found = possession.with_nearest(spark.createDataFrame(events + events[:9], schema),
                                    spark.createDataFrame(players + players[:9], schema), ["m"])
    expected = []
    for m, ball, ts, seq, x, y in events:
        stand = {}
        for p in sorted(players, key=lambda p: (p[2], p[3])):
            if p[0] == m and p[2] <= ts:
                stand[p[1]] = ((p[4] - x) ** 2 + (p[5] - y) ** 2, p[1])
        near = min(stand.values(), default=None)
        expected.append((m, ball, ts, seq, x, y, near and near[1], near and float(np.sqrt(near[0]))))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert sum(e[6] is None for e in expected) > 3
    empty = spark.createDataFrame([], schema)
    assert possession.with_nearest(empty, empty, ["m"]).count() == 0

import os

import pytest

from fieldflow.plans import football as FB
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_root

CASES = [
    (FB.in_play_samples, FB.IN_PLAY_SAMPLES_SQL),
    (FB.sensor_step_distances, FB.SENSOR_STEP_DISTANCES_SQL),
    (FB.distance_covered, FB.DISTANCE_COVERED_SQL),
    (FB.sensor_speed_profile, FB.SENSOR_SPEED_PROFILE_SQL),
    (FB.movement_windows, FB.MOVEMENT_WINDOWS_SQL),
    (FB.best_window_per_sensor, FB.BEST_WINDOW_PER_SENSOR_SQL),
    (FB.highest_avg_movement, FB.HIGHEST_AVG_MOVEMENT_SQL),
    (FB.averted_goals, FB.AVERTED_GOALS_SQL),
    (FB.goal_exits, FB.GOAL_EXITS_SQL),
    (FB.averted_goal_totals, FB.AVERTED_GOAL_TOTALS_SQL),
    (FB.ball_area_presence, FB.BALL_AREA_PRESENCE_SQL),
    (FB.tracking_duplicates, FB.TRACKING_DUPLICATES_SQL),
    (FB.tracking_dedup, FB.TRACKING_DEDUP_SQL),
    (FB.unknown_sensor_samples, FB.UNKNOWN_SENSOR_SAMPLES_SQL),
    (FB.match_coverage, FB.MATCH_COVERAGE_SQL),
    (FB.late_samples, FB.LATE_SAMPLES_SQL),
]


def _folders():
    root = data_root()
    folders = [os.path.join(root, "sf0.01")]
    odd = os.path.normpath(os.path.join(root, "odd"))
    if os.path.isdir(odd):
        folders.append(odd)
    return folders


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, query, sql):
    for folder in _folders():
        actual = query(spark, folder).collect()
        assert_same_rows(actual, duckdb_rows(folder, sql))

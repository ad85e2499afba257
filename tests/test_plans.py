"""Physical plans of the batch jobs: no Python in the hot path, no cartesian products,
no unpartitioned windows, and filters that reach the Parquet scan."""

import contextlib
import io
import os

import pytest

from fieldflow.plans import customers, football, graphs
from tests.conftest import data_root

BATCH = [
    customers.avg_order_price, customers.customers_without_orders,
    customers.segment_avg_order_price, customers.customer_order_summary,
    customers.keys_seen_once, customers.customers_without_recent_orders,
    customers.duplicate_order_keys, customers.orphan_orders, customers.customer_file_scan,
    customers.ledger_bad_lines, customers.customer_table_merge,
    graphs.graph_vertices, graphs.adjacency_lists, graphs.edge_list_scan, graphs.clean_edges,
    football.highest_avg_movement, football.movement_windows, football.best_window_per_sensor,
    football.averted_goals, football.goal_exits, football.averted_goal_totals,
    football.ball_area_presence, football.distance_covered, football.sensor_step_distances,
    football.in_play_samples, football.late_samples, football.match_coverage,
    football.unknown_sensor_samples, football.tracking_duplicates, football.sensor_file_scan,
    football.highest_avg_movement_from_text, football.averted_goals_from_text,
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin", "SinglePartition"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", BATCH, ids=[q.__name__ for q in BATCH])
def test_plan_has_no_slow_operators(spark, query):
    folder = os.path.join(data_root(), "sf0.001")
    plan = _plan(query(spark, folder))
    for word in FORBIDDEN:
        assert word not in plan, f"{query.__name__} plan holds {word}"


def test_filters_reach_the_scan(spark):
    folder = os.path.join(data_root(), "sf0.001")
    plan = _formatted(customers.avg_order_price(spark, folder))
    assert "GreaterThan(acctbal,1000.0)" in plan
    assert "GreaterThan(orderdate,1995-01-01)" in plan
    plan = _formatted(football.highest_avg_movement(spark, folder))
    assert "EqualTo(sensor_id,16)" in plan
    assert "GreaterThanOrEqual(ts_ps,10753295594424116)" in plan
    plan = _formatted(customers.customer_file_scan(spark, folder))
    assert "StringEndsWith(path,customer.tbl)" in plan


def test_scan_reads_only_needed_columns(spark):
    folder = os.path.join(data_root(), "sf0.001")
    plan = _formatted(customers.customers_without_orders(spark, folder))
    assert "ReadSchema: struct<custkey:bigint,name:string>" in plan
    assert "ReadSchema: struct<custkey:bigint>" in plan

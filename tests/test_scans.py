import os

import pytest

from fieldflow.plans import customers as C
from fieldflow.plans import football as FB
from fieldflow.plans import graphs as G
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_root

CASES = [
    (C.customer_file_scan, C.CUSTOMER_FILE_SCAN_SQL),
    (C.order_file_scan, C.ORDER_FILE_SCAN_SQL),
    (C.ledger_bad_lines, C.LEDGER_BAD_LINES_SQL),
    (C.mixed_record_scan, C.MIXED_RECORD_SCAN_SQL),
    (C.avg_order_price_from_text, C.AVG_ORDER_PRICE_FROM_TEXT_SQL),
    (C.customers_without_orders_from_text, C.CUSTOMERS_WITHOUT_ORDERS_FROM_TEXT_SQL),
    (C.customer_table_merge, C.CUSTOMER_TABLE_MERGE_SQL),
    (FB.sensor_file_scan, FB.SENSOR_FILE_SCAN_SQL),
    (FB.sensor_bad_lines, FB.SENSOR_BAD_LINES_SQL),
    (FB.highest_avg_movement_from_text, FB.HIGHEST_AVG_MOVEMENT_FROM_TEXT_SQL),
    (FB.averted_goals_from_text, FB.AVERTED_GOALS_FROM_TEXT_SQL),
    (G.edge_list_scan, G.EDGE_LIST_SCAN_SQL),
    (G.graph_vertices, G.GRAPH_VERTICES_SQL),
    (G.adjacency_lists, G.ADJACENCY_LISTS_SQL),
    (G.clean_edges, G.CLEAN_EDGES_SQL),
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


GRAPH_CASES = [
    (G.hop_distance_histogram, G.HOP_DISTANCE_HISTOGRAM_SQL),
    (G.unreached_vertex_count, G.UNREACHED_VERTEX_COUNT_SQL),
    (G.multi_source_hop_distances, G.MULTI_SOURCE_HOP_DISTANCES_SQL),
]


@pytest.mark.parametrize("query,sql", GRAPH_CASES, ids=[q.__name__ for q, _ in GRAPH_CASES])
def test_graph_counts_match_sql(spark, query, sql):
    folder = os.path.join(data_root(), "sf0.01")
    assert_same_rows(query(spark, folder).collect(), duckdb_rows(folder, sql))

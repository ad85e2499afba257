import os

import pytest

from fieldflow.plans import customers as C
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_root

CASES = [
    (C.avg_order_price, C.AVG_ORDER_PRICE_SQL),
    (C.customers_without_orders, C.CUSTOMERS_WITHOUT_ORDERS_SQL),
    (C.funded_customers, C.FUNDED_CUSTOMERS_SQL),
    (C.orders_after_date, C.ORDERS_AFTER_DATE_SQL),
    (C.order_price_stats, C.ORDER_PRICE_STATS_SQL),
    (C.customer_order_join, C.CUSTOMER_ORDER_JOIN_SQL),
    (C.tagged_union, C.TAGGED_UNION_SQL),
    (C.report_preview, C.REPORT_PREVIEW_SQL),
    (C.segment_avg_order_price, C.SEGMENT_AVG_ORDER_PRICE_SQL),
    (C.orphan_orders, C.ORPHAN_ORDERS_SQL),
    (C.duplicate_customer_keys, C.DUPLICATE_CUSTOMER_KEYS_SQL),
    (C.duplicate_order_keys, C.DUPLICATE_ORDER_KEYS_SQL),
    (C.customer_order_summary, C.CUSTOMER_ORDER_SUMMARY_SQL),
    (C.customer_retention, C.CUSTOMER_RETENTION_SQL),
    (C.keys_seen_once, C.KEYS_SEEN_ONCE_SQL),
    (C.customers_without_recent_orders, C.CUSTOMERS_WITHOUT_RECENT_ORDERS_SQL),
]


def _folders():
    root = data_root()
    names = ["sf0.01"]
    if os.path.isdir(os.path.join(root, "odd")):
        names.append("odd")
    return [os.path.normpath(os.path.join(root, n)) for n in names]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, query, sql):
    for folder in _folders():
        actual = query(spark, folder).collect()
        assert_same_rows(actual, duckdb_rows(folder, sql))

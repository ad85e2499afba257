"""Order-insensitive comparison of Spark results with DuckDB results of the same SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["buyers", "purchases", "ledger_lines", "links", "link_lines", "tracking",
          "sensor_lines", "league_tracking", "league_lines", "sensors", "pitch_areas",
          "match_periods"]


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, "" if v is None else repr(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: list, expected: list, float_places: int = 4) -> None:
    """Compare two row multisets; floats are matched after rounding for the sort."""

    def prep(rows):
        out = []
        for r in rows:
            vals = tuple(_norm(v) for v in (r if isinstance(r, tuple) else tuple(r)))
            out.append(vals)
        return sorted(out, key=lambda r: _key(tuple(
            round(v, float_places) if isinstance(v, float) else v for v in r)))

    a, e = prep(actual), prep(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for x, y in zip(a, e):
        assert _close(x, y), f"rows differ: {x} vs {y}"

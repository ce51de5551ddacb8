"""Helpers of the tests: test tables, DuckDB views of them, comparison of results."""

from __future__ import annotations

import math
import os

import pytest

PROJECT_TABLES = ["anime", "ratings", "title_payloads", "pick_payloads", "ranking_pages",
                  "seed_requests", "moods"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def duckdb_rows(data_dir: str, sql: str):
    """Run ``sql`` in DuckDB over the project tables of ``data_dir``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value, places: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places) + 0.0
    if hasattr(value, "as_tuple"):
        return round(float(value), places) + 0.0
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v, places) for v in value.values())
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _keyed(rows, places: int):
    """Rows paired with a sort key in which doubles are rounded."""
    return sorted(((tuple(_norm(v, places) for v in row), tuple(_norm(v, 12) for v in row))
                   for row in rows), key=lambda kr: _sort_key(kr[0]))


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, expected_rows, places: int = 4, columns=None, tol: float = 1e-6):
    """Compare a Spark result with expected rows, ignoring row order.

    Rows are sorted with doubles rounded to ``places`` and then compared
    with a tolerance, so summation order never fails a comparison.
    """
    if columns is not None:
        assert spark_df.columns == list(columns)
    got = _keyed([tuple(r) for r in spark_df.collect()], places)
    want = _keyed([tuple(r) for r in expected_rows], places)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g[1], w[1]) for g, w in zip(got, want) if not _close(g[1], w[1], tol)]
    assert not mismatches, mismatches[:5]

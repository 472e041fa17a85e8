"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

FEED_TABLES = ("customer_feed", "product_feed", "order_feed", "order_line_feed", "spend_feed", "visit_feed", "events")


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", v.normalize() if v == v.to_integral_value() else v)
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", Decimal(v).normalize())
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("d", v)
    return ("s", v)


def _sort_key(row):
    return tuple(("", "") if v is None else (v[0], str(round(v[1], 6)) if v[0] == "f" else str(v[1])) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if a[0] == "f" or b[0] == "f":
        x, y = float(a[1]), float(b[1])
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if a[0] == "n" and b[0] == "n":
        return Decimal(a[1]) == Decimal(b[1])
    return a == b


def assert_same_rows(spark_df, sql: str, root: str) -> None:
    cols, expected = duckdb_rows(sql, root)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    g = sorted(([None if v is None else _norm(v) for v in r] for r in got), key=_sort_key)
    e = sorted(([None if v is None else _norm(v) for v in r] for r in expected), key=_sort_key)
    for i, (a, b) in enumerate(zip(g, e)):
        assert all(_close(x, y) for x, y in zip(a, b)), f"row {i}: spark {a} != sql {b}"

"""Order-free comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("trip_records", "trip_corrections", "trip_drivers", "trip_feed_text", "zone_lookup", "driver_accounts", "work_history")

# Columns built from a floating standard deviation may differ by one cent at a tie.
TIE_COLUMNS = {
    "revenue_volatility",
    "risk_score",
    "stability_score",
    "max_risk",
    "current_risk",
    "drift",
    "revenue_volatility_score",
}


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _sort_value(v):
    if v is None:
        return (0, "")
    if isinstance(v, (int, float)):
        return (1, round(float(v), 6))
    return (2, str(v))


def assert_same_rows(spark_df, tables_dir: str, sql: str, tol: float = 1e-9, tie_tol: float = 0.0101):
    """Spark rows equal DuckDB rows as multisets, column by column, within tolerances."""
    names, expected = duckdb_rows(tables_dir, sql)
    got_cols = spark_df.columns
    assert [n.lower() for n in got_cols] == [n.lower() for n in names], (got_cols, names)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    # Sort on the exactly comparable columns so tolerant ones do not reorder rows.
    exact_idx = [i for i, n in enumerate(got_cols) if n not in TIE_COLUMNS]
    sk = lambda r: tuple(_sort_value(r[i]) for i in exact_idx) + tuple(_sort_value(v) for v in r)
    got.sort(key=sk)
    exp.sort(key=sk)
    bad = []
    for g, e in zip(got, exp):
        for i, (a, b) in enumerate(zip(g, e)):
            name = got_cols[i]
            if a is None or b is None:
                ok = a is None and b is None
            elif isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
                t = tie_tol if name in TIE_COLUMNS else tol
                ok = abs(float(a) - float(b)) <= t + tol * max(abs(float(a)), abs(float(b)))
            else:
                ok = a == b
            if not ok:
                bad.append((name, a, b, g, e))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:3]}"

"""Compare a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW_TABLES = ("trip_records", "trip_resends", "weather_files")


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool, float)):
        return float(v)
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, "NaN" if math.isnan(v) else f"{v:.6g}"))
        else:
            key.append((2, str(v)))
    return key


def _same(a, b, rel_tol: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-9)
    return a == b


def compare(spark_df, source_dir: str, sql: str, rel_tol: float = 1e-9, ordered: bool = False,
            drop: tuple[str, ...] = ()) -> list[str]:
    """Differences between the two results; empty when they agree."""
    names, expected = duckdb_rows(source_dir, sql)
    df = spark_df.drop(*drop) if drop else spark_df
    actual = [tuple(_norm(v) for v in r) for r in df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    problems = []
    if list(df.columns) != names:
        problems.append(f"columns differ: {df.columns} vs {names}")
    if len(actual) != len(expected):
        problems.append(f"row counts differ: {len(actual)} vs {len(expected)}")
    a = actual if ordered else sorted(actual, key=_sort_key)
    e = expected if ordered else sorted(expected, key=_sort_key)
    bad = [(x, y) for x, y in zip(a, e) if len(x) != len(y) or not all(_same(p, q, rel_tol) for p, q in zip(x, y))]
    if bad:
        problems.append(f"{len(bad)} rows differ, first: {bad[:3]}")
    return problems

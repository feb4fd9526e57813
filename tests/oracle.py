"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("product_reviews", "review_lines", "tuning_trials", "model_artifacts", "stop_words")


def run_sql(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits}g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "toArray"):
        return tuple(_norm(float(v), digits) for v in value.toArray())
    if hasattr(value, "asDict"):
        return tuple(_norm(v, digits) for v in value)
    return value


def rows_of(df, digits: int = 10) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in df.collect())


def assert_matches_sql(df, tables_dir: str, sql: str, digits: int = 10) -> None:
    """Same column names and the same multiset of rows (floats to ``digits`` digits)."""
    cols, rows = run_sql(tables_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of(df, digits)
    want = Counter(tuple(_norm(v, digits) for v in row) for row in rows)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"

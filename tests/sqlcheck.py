"""Compare a Spark DataFrame with a SQL formulation run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["grid_obs", "shape_files", "crop_regions", "crop_seasons", "metric_history", "metric_csv"]


def run_sql(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits=9):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, float(f"{v:.{digits}g}"))
    if isinstance(v, dt.datetime):
        return (2, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (2, v.isoformat())
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, int):
        return (1, float(v))
    if isinstance(v, (list, tuple)):
        return (4, repr([_norm(x) for x in v]))
    return (5, str(v))


def canonical(rows, digits=9):
    return sorted(tuple(_norm(v, digits) for v in r) for r in rows)


def diff(actual_df, root: str, sql: str, digits: int = 9):
    """Return (columns_match, missing, extra): rows of the SQL result not in the
    DataFrame and rows of the DataFrame not in the SQL result."""
    cols, expected = run_sql(root, sql)
    actual = [tuple(r) for r in actual_df.collect()]
    same_cols = list(actual_df.columns) == cols
    a = canonical(actual, digits)
    e = canonical(expected, digits)
    from collections import Counter
    ca, ce = Counter(a), Counter(e)
    missing = list((ce - ca).elements())
    extra = list((ca - ce).elements())
    return same_cols, missing, extra, len(a), len(e)

"""Helpers that compare a Spark result with the DuckDB reference SQL over the same tables."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb

PROJECT_TABLES = ("bar_feed", "funds", "industry_map", "share_changes", "universe_members", "trade_calendar", "fund_actions")


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return _norm(a) == _norm(b)


def compare_rows(spark_rows, duck_rows, columns, key, rel=1e-9, abs_=1e-9, limit=5):
    """Return a list of mismatch descriptions (empty when the results agree)."""
    idx = [columns.index(k) for k in key]

    def keyed(rows):
        out = {}
        for r in rows:
            k = tuple(_norm(r[i]) for i in idx)
            out.setdefault(k, []).append(r)
        return out

    s, d = keyed(spark_rows), keyed(duck_rows)
    problems = []
    for k in sorted(set(s) | set(d), key=repr):
        rs, rd = s.get(k, []), d.get(k, [])
        if len(rs) != len(rd):
            problems.append(f"key {k}: spark {len(rs)} rows, sql {len(rd)} rows")
        else:
            for a, b in zip(rs, rd):
                for c, x, y in zip(columns, a, b):
                    if not _close(x, y, rel, abs_):
                        problems.append(f"key {k} column {c}: spark {x!r} sql {y!r}")
        if len(problems) >= limit:
            break
    return problems


def spark_vs_sql(spark_df, con, sql, key, rel=1e-9, abs_=1e-9):
    columns = spark_df.columns
    spark_rows = [tuple(r) for r in spark_df.collect()]
    rel_ = con.execute(sql)
    duck_cols = [d[0] for d in rel_.description]
    duck_rows = rel_.fetchall()
    assert duck_cols == columns, f"columns differ: spark {columns} sql {duck_cols}"
    return compare_rows(spark_rows, duck_rows, columns, key, rel, abs_), len(spark_rows), len(duck_rows)

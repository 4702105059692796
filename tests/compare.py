"""Helpers to compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ("runs", "acoustic_samples", "probe_samples", "manifest")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return len(a) == len(b) and all(_close(p, q, rel, abs_tol) for p, q in zip(a, b))
    if hasattr(a, "tzinfo") and hasattr(b, "tzinfo"):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def mismatches(spark_rows, sql_cols, sql_rows, key_cols, rel=1e-9, abs_tol=1e-9, skip=()):
    """Rows (by key) that differ between the two results; empty when they agree."""
    got = {tuple(r[k] for k in key_cols): r.asDict() for r in spark_rows}
    want = {tuple(r[sql_cols.index(k)] for k in key_cols): dict(zip(sql_cols, r)) for r in sql_rows}
    problems = []
    if set(got) != set(want):
        problems.append(("keys", sorted(set(got) ^ set(want), key=str)[:5]))
    for key in set(got) & set(want):
        for col in sql_cols:
            if col in skip:
                continue
            if not _close(got[key][col], want[key][col], rel, abs_tol):
                problems.append((key, col, got[key][col], want[key][col]))
    return problems

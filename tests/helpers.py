"""Comparison of a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["survey_responses", "response_lines", "risk_scores", "jurisdictions", "recode_rules"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((0, round(v, 3)) if isinstance(v, float) else (1, repr(v)) for v in row)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _rows(raw, digits):
    return sorted((tuple(_norm(v, digits) for v in r) for r in raw), key=_key)


def assert_same_rows(df, con, sql, digits=9):
    got = _rows(df.collect(), digits)
    want = _rows(con.execute(sql).fetchall(), digits)
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, bad[:3]

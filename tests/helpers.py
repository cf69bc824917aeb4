"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def duck_rows(tables_dir: str, sql: str, tables=("fire_points_raw", "counties", "fire_lines", "states")) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def spark_rows(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _close(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return _norm(a) == _norm(b)


def assert_same_rows(got: list[dict], want: list[dict], key: list[str], columns: list[str] | None = None) -> None:
    """Same keys and values (floats to a relative 1e-9), whatever the row order."""
    columns = columns or list(want[0].keys()) if want else columns or []
    g = {tuple(_norm(r[k]) for k in key): r for r in got}
    w = {tuple(_norm(r[k]) for k in key): r for r in want}
    assert len(g) == len(got), "duplicate keys in result"
    assert set(g) == set(w), f"keys differ: only got {list(set(g) - set(w))[:5]}, only want {list(set(w) - set(g))[:5]}"
    for k, wr in w.items():
        gr = g[k]
        for c in columns:
            assert _close(gr[c], wr[c]), f"{k} {c}: got {gr[c]!r} want {wr[c]!r}"

"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["player_games", "games", "slate", "teams", "efficiency", "strength"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), digits) for x in v.toArray())
    return v


def rows_of_spark(df, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())


def rows_of_duck(con, sql: str, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall())


def _close(a, b, tol: float) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=tol, abs_tol=tol):
                return False
        elif x != y:
            return False
    return True


def _pair_off(missing: list, extra: list, tol: float) -> tuple[list, list]:
    """Match rows that differ only by float noise beyond the rounding."""
    def key(r):
        return tuple(v for v in r if not isinstance(v, float))

    pool: dict = {}
    for r in extra:
        pool.setdefault(key(r), []).append(r)
    left = []
    for r in missing:
        cands = pool.get(key(r), [])
        hit = next((i for i, c in enumerate(cands) if _close(r, c, tol)), None)
        if hit is None:
            left.append(r)
        else:
            cands.pop(hit)
    return left, [r for rs in pool.values() for r in rs]


def assert_same(df, con, sql: str, digits: int = 6, tol: float = 5e-6) -> None:
    got = rows_of_spark(df, digits)
    want = rows_of_duck(con, sql, digits)
    if got != want:
        missing, extra = _pair_off(
            list((want - got).elements()), list((got - want).elements()), tol
        )
        if not missing and not extra:
            return
        missing, extra = missing[:5], extra[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected\n"
            f"missing: {missing}\nextra: {extra}"
        )

"""Compare Spark rows with DuckDB statements over the same test tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("opp_staging", "dim_members", "load_batches", "build_log")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral() else v.quantize(decimal.Decimal("0.000001"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(v):
    # Floats sort by a coarse rounding so that last-digit noise cannot reorder rows.
    return (v is None, f"{v:.6g}" if isinstance(v, float) else str(v))


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple(_sort_key(x) for x in r))


def same_row(got: tuple, want: tuple) -> bool:
    """Equal rows; floats may differ in the last digits (sums of doubles depend on order)."""
    if len(got) != len(want):
        return False
    for g, w in zip(got, want):
        if isinstance(g, float) and isinstance(w, float):
            if not math.isclose(g, w, rel_tol=1e-9, abs_tol=1e-12):
                return False
        elif g != w:
            return False
    return True


def spark_rows(df) -> list[tuple]:
    return normalise([tuple(r) for r in df.collect()])


def duck_rows(root: str, sql: str) -> list[tuple]:
    return normalise(duck(root).execute(sql).fetchall())


def assert_same(df, root: str, sql: str):
    got = spark_rows(df)
    want = duck_rows(root, sql)
    assert len(got) == len(want), f"{len(got)} rows against {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if not same_row(g, w)]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"

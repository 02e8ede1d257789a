"""Multiset comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import DataFrame


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist(), digits)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def _rows(records: list[tuple], digits: int) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(r) for r in rel.fetchall()]


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df: DataFrame, con, sql: str, digits: int = 4, columns: list[str] | None = None) -> None:
    """The Spark result and the reference query hold the same rows, floats equal to 1e-9.

    Rows are sorted on a key with floats rounded to ``digits`` places and then
    compared one by one with a relative tolerance.
    """
    scols, srows = spark_rows(df if columns is None else df.select(*columns))
    dcols, drows = duck_rows(con, sql if columns is None else f"SELECT {', '.join(columns)} FROM ({sql}) q")
    assert [c.lower() for c in scols] == [c.lower() for c in dcols], (scols, dcols)
    a = sorted(((_rows([r], digits)[0], _rows([r], 15)[0]) for r in srows), key=lambda p: _key(p[0]))
    b = sorted(((_rows([r], digits)[0], _rows([r], 15)[0]) for r in drows), key=lambda p: _key(p[0]))
    bad = [(x[1], y[1]) for x, y in zip(a, b) if not _close(x[1], y[1])]
    if len(a) != len(b) or bad:
        raise AssertionError(f"{len(a)} rows from Spark, {len(b)} from the reference; first differences: {bad[:3]}")


def _key(row: tuple) -> tuple:
    return tuple((x is None, str(x)) for x in row)

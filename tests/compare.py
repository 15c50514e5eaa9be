"""Comparing a Spark result with rows from DuckDB."""

from __future__ import annotations

import math
from datetime import datetime
from decimal import Decimal


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0)
                 for v in row)


def normalize(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def same_rows(spark_rows, duck_rows, ordered: bool = False) -> tuple[bool, str]:
    a = normalize(spark_rows)
    b = normalize(duck_rows)
    if not ordered:
        try:
            a = sorted(a, key=_key)
            b = sorted(b, key=_key)
        except TypeError:
            a = sorted(a, key=repr)
            b = sorted(b, key=repr)
    if a == b:
        return True, ""
    extra = [r for r in a if r not in b][:5]
    missing = [r for r in b if r not in a][:5]
    return False, f"spark {len(a)} rows, duckdb {len(b)} rows; only spark: {extra}; only duckdb: {missing}"


def is_sorted(rows, key) -> bool:
    keys = [key(r) for r in rows]
    return all(keys[i] <= keys[i + 1] for i in range(len(keys) - 1))


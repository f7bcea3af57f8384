"""Comparing a Spark result with a DuckDB reference query."""

from __future__ import annotations

import json
import math
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(df, con, sql, ordered: bool = False, tol: float = 1e-6):
    """Same columns (names, count) and the same multiset of rows, or sequence if ordered."""
    left = spark_rows(df)
    cur = con.execute(sql)
    right_cols = [d[0] for d in cur.description]
    right = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    assert df.columns == right_cols, (df.columns, right_cols)
    if not ordered:
        left = sorted(left, key=_key)
        right = sorted(right, key=_key)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= tol * max(1.0, abs(y)), (a, b)
            else:
                assert x == y, (a, b)


def parsed_json(text):
    return json.loads(text) if text not in (None, "") else text

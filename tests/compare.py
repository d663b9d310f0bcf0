"""Comparing a Spark result with a reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return int(v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, (int,)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return out


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    quoted = ", ".join(f'"{c}"' for c in columns)
    rel = con.execute(f"SELECT {quoted} FROM ({sql}) q").fetchall()
    return [tuple(_norm(v) for v in r) for r in rel]


def assert_same_rows(got, want, rel_tol=1e-9, abs_tol=1e-9):
    assert len(got) == len(want), f"row counts differ: {len(got)} != {len(want)}"
    got = sorted(got, key=_key)
    want = sorted(want, key=_key)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, (int, float)) and isinstance(b, (int, float)) and a is not None:
                if isinstance(a, float) or isinstance(b, float):
                    if math.isinf(a) or math.isinf(b):
                        assert a == b, (g, w)
                    else:
                        assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=abs_tol), (g, w)
                else:
                    assert a == b, (g, w)
            else:
                assert a == b, (g, w)


def assert_matches_sql(df, con, sql, rel_tol=1e-9, abs_tol=1e-9):
    columns = df.columns
    assert_same_rows(rows_of_spark(df, columns), rows_of_duck(con, sql, columns), rel_tol, abs_tol)

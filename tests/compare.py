"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd
from decimal import Decimal

_CONNECTIONS: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(root: str) -> duckdb.DuckDBPyConnection:
    if root not in _CONNECTIONS:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for path in glob.glob(os.path.join(root, "*.parquet")):
            name = os.path.basename(path)[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        _CONNECTIONS[root] = con
    return _CONNECTIONS[root]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).tz_localize(None).isoformat() if pd.Timestamp(v).tzinfo \
            else pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _rows(records, cols):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c]) for c in cols))
    return out


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 4))
                 for x in row)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_matches(spark_df, sql: str, root: str, rel: float = 1e-6, abs_: float = 1e-6,
                   key: list[str] | None = None):
    """Assert that the Spark frame and the DuckDB query hold the same rows."""
    rel_ = duck(root).sql(sql)
    expected_cols = list(rel_.columns)
    expected = [dict(zip(expected_cols, r)) for r in rel_.fetchall()]
    cols = spark_df.columns
    got = [r.asDict(recursive=True) for r in spark_df.collect()]
    assert sorted(cols) == sorted(expected_cols), (cols, expected_cols)
    g = _rows(got, cols)
    e = _rows(expected, cols)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    if key:
        idx = [cols.index(k) for k in key]
        g.sort(key=lambda r: _sort_key([r[i] for i in idx]))
        e.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    else:
        g.sort(key=_sort_key)
        e.sort(key=_sort_key)
    for rg, re_ in zip(g, e):
        for c, a, b in zip(cols, rg, re_):
            assert _close(a, b, rel, abs_), f"column {c}: spark={a!r} duckdb={b!r}\n{rg}\n{re_}"

"""Compare a Spark result with DuckDB's answer to the same question over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


class Rows:
    """A query result as column names and Python tuples (NULL is None, NaN stays a float)."""

    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = [tuple(r) for r in rows]


def duckdb_rows(sql: str, table_dir: str) -> Rows:
    """Run ``sql`` in DuckDB with every ``<name>.parquet`` of ``table_dir`` as a view ``<name>``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(table_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return Rows(columns, cur.fetchall())


def spark_rows(df) -> Rows:
    return Rows(df.columns, df.collect())


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, int):
        return v
    if hasattr(v, "is_finite") and hasattr(v, "as_tuple"):
        return _norm(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _split(row, digits):
    exact, approx = [], []
    for v in row:
        n = _norm(v, digits)
        if isinstance(n, float):
            exact.append("<float>")
            approx.append(float(v))
        else:
            exact.append(n)
            approx.append(None)
    return tuple(exact), approx


def _close(x, y, rel):
    if x is None or y is None:
        return x is y
    return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)


def assert_same_rows(spark_df, expected: Rows, rel: float = 1e-9, digits: int = 12) -> None:
    """Assert equal multisets of rows, floats equal within ``rel`` relative tolerance.

    Rows are matched on their non-float values; floats of matched rows are then
    compared in sorted order. NULL and NaN are told apart; timestamps are
    compared as UTC wall-clock text.
    """
    actual = spark_rows(spark_df) if not isinstance(spark_df, Rows) else spark_df
    assert actual.columns == expected.columns, (actual.columns, expected.columns)
    groups_a, groups_e = {}, {}
    for rows, groups in ((actual.rows, groups_a), (expected.rows, groups_e)):
        for r in rows:
            key, floats = _split(r, digits)
            groups.setdefault(key, []).append(floats)
    problems = []
    if Counter({k: len(v) for k, v in groups_a.items()}) != Counter({k: len(v) for k, v in groups_e.items()}):
        missing = [k for k in groups_e if len(groups_e[k]) != len(groups_a.get(k, []))][:5]
        extra = [k for k in groups_a if len(groups_a[k]) != len(groups_e.get(k, []))][:5]
        problems.append(f"expected but missing: {missing}\nunexpected: {extra}")
    else:
        for key, fa in groups_a.items():
            fe = groups_e[key]
            sort = lambda fs: sorted(fs, key=lambda f: [(-1e308 if x is None else x) for x in f])
            for x, y in zip(sort(fa), sort(fe)):
                if not all(_close(p, q, rel) for p, q in zip(x, y)):
                    problems.append(f"{key}: spark {x} duckdb {y}")
                    break
            if len(problems) > 5:
                break
    if problems:
        raise AssertionError(
            f"rows differ: spark {len(actual.rows)} rows, duckdb {len(expected.rows)} rows\n" + "\n".join(problems)
        )

"""Compare a DataFrame with a DuckDB statement over the Parquet tables of one folder.

Numbers are equal within a relative difference of 1e-9: means are unrounded and depend on the order of summation.
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return ("~",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        return ("nan",) if math.isnan(f) else ("n", f)
    if isinstance(v, (dt.datetime, dt.date)):
        return ("t", v.isoformat())
    return ("s", str(v))


def _order(row: tuple) -> tuple:
    """Rows in an order that differences beyond six places don't change."""
    return tuple(("n", round(x[1], 6)) if x[0] == "n" else x for x in row)


def _same(a: tuple, b: tuple) -> bool:
    return len(a) == len(b) and all(
        math.isclose(x[1], y[1], rel_tol=1e-9, abs_tol=1e-9) if x[0] == y[0] == "n" else x == y for x, y in zip(a, b)
    )


def difference(df, con, sql: str) -> str | None:
    rel = con.sql(sql)
    expected = sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=_order)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_order)
    if [c.lower() for c in df.columns] != [c.lower() for c in rel.columns]:
        return f"columns {df.columns} vs {rel.columns}"
    if len(got) != len(expected):
        return f"{len(got)} rows vs {len(expected)}"
    for a, b in zip(got, expected):
        if not _same(a, b):
            return f"{a} vs {b}"
    return None

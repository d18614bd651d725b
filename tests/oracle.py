"""Compare a Spark result with reference SQL run by DuckDB on the same files."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for file in sorted(os.listdir(tables_dir)):
        name, kind = os.path.splitext(file)
        if kind == ".parquet":
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, file)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def same_rows(a: list[tuple], b: list[tuple], ordered: bool = False, rel: float = 1e-9) -> str | None:
    """None when equal (floats to a relative tolerance), else a description."""
    a = [tuple(_norm(x) for x in r) for r in a]
    b = [tuple(_norm(x) for x in r) for r in b]
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    for i, (ra, rb) in enumerate(zip(a, b)):
        if len(ra) != len(rb):
            return f"row {i} widths differ"
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return f"row {i}: {ra} vs {rb}"
                elif not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                    return f"row {i}: {ra} vs {rb}"
            elif x != y:
                return f"row {i}: {ra} vs {rb}"
    return None


def compare(df, sql: str, tables_dir: str, ordered: bool = False) -> None:
    cols, expected = duck_rows(sql, tables_dir)
    assert df.columns == cols, f"columns {df.columns} vs {cols}"
    got = [tuple(r) for r in df.collect()]
    problem = same_rows(got, expected, ordered=ordered)
    assert problem is None, problem

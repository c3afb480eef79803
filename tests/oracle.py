"""Compare a Spark DataFrame with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb


def duck(sf_dir: str, sql: str):
    """Rows and column names of ``sql`` with every table of ``sf_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in sorted(Path(sf_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def norm(v):
    """Comparable form of a value from either engine."""
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def as_bag(rows, cols) -> Counter:
    return Counter(tuple(norm(r[c] if not isinstance(r, tuple) else r[i]) for i, c in enumerate(cols))
                   for r in rows)


def diff(df, sf_dir: str, sql: str, limit: int = 5) -> str:
    """Empty when the Spark rows equal the SQL rows as multisets, else a short report."""
    cols, rows = duck(sf_dir, sql)
    spark_rows = df.select(*cols).collect()
    got = Counter(tuple(norm(r[c]) for c in cols) for r in spark_rows)
    want = Counter(tuple(norm(x) for x in row) for row in rows)
    if got == want:
        return ""
    extra = list((got - want).items())[:limit]
    missing = list((want - got).items())[:limit]
    return (f"spark rows {sum(got.values())}, sql rows {sum(want.values())}\n"
            f"only in spark: {extra}\nonly in sql: {missing}")

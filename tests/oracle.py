"""Compare a job's DataFrame with reference SQL run by DuckDB over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
        a, b = decimal.Decimal(str(a)), decimal.Decimal(str(b))
        exp = min(a.as_tuple().exponent, b.as_tuple().exponent)
        # One unit in the last place: float and decimal ties may round apart.
        return abs(a - b) <= decimal.Decimal(1).scaleb(exp)
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= 1e-6 * max(1.0, abs(float(a)))
    return _norm(a) == _norm(b)


def assert_matches(df, sql: str, data_dir: str, key: list[str], max_mismatch: int = 0):
    """Rows of ``df`` equal the SQL result, matched on ``key``, column by column."""
    cols, rows = duck_rows(sql, data_dir)
    spark_cols = df.columns
    assert [c.lower() for c in cols] == [c.lower() for c in spark_cols], (cols, spark_cols)
    got = {tuple(r[c] for c in key): r for r in (row.asDict() for row in df.collect())}
    want = {}
    for r in rows:
        d = dict(zip(cols, r))
        want[tuple(d[c] for c in key)] = d
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    assert set(got) == set(want), sorted(set(got) ^ set(want), key=str)[:10]
    bad = []
    for k, w in want.items():
        g = got[k]
        for c in cols:
            if not _close(g[c], w[c]):
                bad.append((k, c, g[c], w[c]))
    assert len(bad) <= max_mismatch, bad[:10]


def assert_same_rows(df, sql: str, data_dir: str, max_mismatch: int = 0):
    """The rows of ``df`` equal the SQL result as a multiset (no key needed)."""
    cols, want = duck_rows(sql, data_dir)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns], (cols, df.columns)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"

    def key(r):
        return tuple("" if v is None else str(v) for v in r)

    bad = [(g, w) for g, w in zip(sorted(got, key=key), sorted(want, key=key))
           if not all(_close(a, b) for a, b in zip(g, w))]
    assert len(bad) <= max_mismatch, bad[:5]

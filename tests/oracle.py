"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "__int__") and not isinstance(v, (bool, str)):
        return int(v)
    return v


def rows(values) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in values)


def assert_same(df, con, sql: str, drop: tuple[str, ...] = ()):
    """Multiset equality of a Spark DataFrame and a DuckDB query."""
    res = con.execute(sql)
    duck_cols = [d[0] for d in res.description]
    duck_rows = res.fetchall()
    keep = [c for c in df.columns if c not in drop]
    assert keep == [c for c in duck_cols if c not in drop], (keep, duck_cols)
    idx = [duck_cols.index(c) for c in keep]
    expected = rows([tuple(r[i] for i in idx) for r in duck_rows])
    got = rows(df.select(*keep).collect())
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")


def assert_positions(df, con, sql: str, tie_cols: tuple[str, ...], pos: str = "position"):
    """Positions agree up to the order of rows tied on ``tie_cols``: for each
    tie group, the multiset of positions is the same."""
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    idx = [cols.index(c) for c in tie_cols]
    p = cols.index(pos)

    def groups(rows_, key_idx, pos_idx):
        out: dict = {}
        for r in rows_:
            key = tuple(_norm(r[i]) for i in key_idx)
            out.setdefault(key, []).append(int(r[pos_idx]))
        return {k: sorted(v) for k, v in out.items()}

    expected = groups(res.fetchall(), idx, p)
    got_rows = df.select(*tie_cols, pos).collect()
    got = groups(got_rows, list(range(len(tie_cols))), len(tie_cols))
    bad = [k for k in set(expected) | set(got) if expected.get(k) != got.get(k)]
    assert not bad, f"{len(bad)} tie groups differ, e.g. {bad[:3]}"

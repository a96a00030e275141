"""Expressions for leaders, shares, rule checks and null-safe keys."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptally.spec import COUNT_END, COUNT_START


def leader(biden: Column | str = "biden", trump: Column | str = "trump",
           tie: str = "Tied") -> Column:
    """'Biden' or 'Trump' for a strict lead, else ``tie`` (also for NULLs)."""
    b = F.col(biden) if isinstance(biden, str) else biden
    t = F.col(trump) if isinstance(trump, str) else trump
    return F.when(b > t, F.lit("Biden")).when(t > b, F.lit("Trump")).otherwise(F.lit(tie))


def winning_pct(biden: str = "biden", trump: str = "trump",
                total: str = "totalvotes") -> Column:
    """Leader's votes as a percentage of all votes, unrounded.

    NULL when either candidate count is NULL (``greatest`` alone would skip
    it) or when the total is NULL or zero.
    """
    b, t = F.col(biden), F.col(trump)
    top = F.when(b.isNotNull() & t.isNotNull(), F.greatest(b, t))
    return F.try_divide(top.cast("double"), F.col(total)) * F.lit(100.0)


def contains_word(col: Column | str, word: str) -> Column:
    """True when ``col`` contains ``word`` in any ASCII letter case.

    Only ASCII letters fold; accented and other characters must match
    exactly, so 'Township' matches 'TOWNSHIP' but not 'TWP'.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike("(?i)" + re.escape(word))


def ntz(value: _dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal of a wall-clock time, free of any time zone.

    ``F.lit(datetime)`` would make a session-zone timestamp, and comparing it
    with the feed's zone-free times would convert through the session zone.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def outside_count(ts: Column | str = "ts", start=COUNT_START, end=COUNT_END) -> Column:
    """True when the time lies outside the count's inclusive range; NULL for NULL."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (c < ntz(start)) | (c > ntz(end))


def first_failing(*rules: tuple[str, Column]) -> Column:
    """The name of the first rule whose condition is true, else NULL.

    A rule whose condition is NULL passes, which is how SQL CHECK-style
    guards treat unknown values.
    """
    out = None
    for name, cond in rules:
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str],
                   how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL; keeps left's key columns."""
    r = right.select([F.col(c).alias(f"__r_{c}") if c in keys else F.col(c)
                      for c in right.columns])
    cond = None
    for k in keys:
        e = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = e if cond is None else cond & e
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*[f"__r_{k}" for k in keys])


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id: repeated request rows are identical copies."""
    return requests.dropDuplicates(["request_id"])


# Row limit under which a request-sized table is broadcast to every task.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count is checked first (one small job), so only tables of a proven
    size are shipped to every task; larger ones are joined by shuffle.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df

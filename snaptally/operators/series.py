"""Time series over the snapshot feed.

Counts are running totals, so sums are only meaningful within one snapshot
time: feed-wide series first reduce the feed to one row per snapshot time
(a hash aggregate whose result is as small as the number of snapshots) and
only then use windows over time.  Per-precinct series first collapse each
(precinct, time) to one report, so a window partition never holds more than
one row per snapshot time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaptally.functions import (broadcast_if_small, counted_rows, leader, ntz, null_safe_join,
                                 ordered_position)
from snaptally.spec import CANDIDATES, COUNT_START


def snapshot_totals(feed: DataFrame) -> DataFrame:
    """Per snapshot time: rows and summed counters (NULLs skipped)."""
    return (feed.where(F.col("ts").isNotNull())
            .groupBy("ts")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum("totalvotes").alias("totalvotes"),
                 F.sum("biden").alias("biden"),
                 F.sum("trump").alias("trump")))


def seconds_between(earlier, later):
    """Whole seconds from ``earlier`` to ``later``."""
    return F.timestamp_diff("SECOND", earlier, later)


def candidate_series(feed: DataFrame) -> DataFrame:
    """Each candidate's feed-wide sum at every snapshot time."""
    tot = snapshot_totals(feed)
    arr = F.array(*[F.struct(F.lit(label).alias("candidate"), F.col(col).alias("votes"))
                    for label, col in CANDIDATES])
    return tot.select("ts", F.inline(arr)).select("candidate", "ts", "votes")


def precinct_series(feed: DataFrame) -> DataFrame:
    """Every precinct's reported history, numbered in time order."""
    rows = feed.select("precinct", "ts", "totalvotes", "biden", "trump")
    return ordered_position(rows, ["precinct"], "ts", [], desc=False, nulls_first=True) \
        .select("precinct", "ts", "totalvotes", "biden", "trump", "position")


def _with_previous(totals: DataFrame) -> DataFrame:
    w = Window.orderBy("ts")
    return (totals.withColumn("prev_ts", F.lag("ts").over(w))
            .withColumn("prev_total", F.lag("totalvotes").over(w)))


def gain_ratio(feed: DataFrame) -> DataFrame:
    """Votes gained per second at each snapshot since the previous snapshot."""
    t = _with_previous(snapshot_totals(feed).select("ts", "totalvotes"))
    ratio = F.try_divide((F.col("totalvotes") - F.col("prev_total")).cast("double"),
                         seconds_between(F.col("prev_ts"), F.col("ts")))
    return t.select("ts", ratio.alias("ratio"))


def rank_timestamps(feed: DataFrame) -> DataFrame:
    """Snapshot times ranked by gain per second, fastest first, NULL last."""
    w = Window.orderBy(F.col("ratio").desc_nulls_last())
    return gain_ratio(feed).select("ts", F.rank().over(w).cast("int").alias("ranking"))


def gain_delta(feed: DataFrame, probes: list[_dt.datetime] | None = None) -> DataFrame:
    """At each probe time: gain since the previous snapshot, seconds, ratio.

    Probes are all snapshot times plus ``probes``.  The previous snapshot is
    the greatest snapshot time strictly before the probe (an as-of lookup
    done with ``last(ignorenulls)`` over the time-ordered union of snapshot
    and probe rows).  A probe that is no snapshot has no total, so its gain
    and ratio are NULL while its seconds are real.
    """
    spark = feed.sparkSession
    totals = snapshot_totals(feed).select("ts", "totalvotes")
    extra = spark.createDataFrame([(p,) for p in (probes or [])], "probe_ts timestamp_ntz")
    probe_rows = totals.select(F.col("ts").alias("probe_ts")).unionByName(extra).distinct()
    events = (probe_rows.select(F.col("probe_ts").alias("t"), F.lit(0).alias("kind"),
                                F.col("probe_ts"), F.lit(None).cast("timestamp_ntz").alias("snap"))
              .unionByName(totals.select(F.col("ts").alias("t"), F.lit(1).alias("kind"),
                                         F.lit(None).cast("timestamp_ntz").alias("probe_ts"),
                                         F.col("ts").alias("snap"))))
    # Probes sort before a snapshot at the same instant, so "preceding"
    # snapshots are strictly earlier.
    w = Window.orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, -1)
    asof = (events.withColumn("prev", F.last("snap", ignorenulls=True).over(w))
            .where(F.col("kind") == 0).select("probe_ts", "prev"))
    cur = totals.select(F.col("ts").alias("probe_ts"), F.col("totalvotes").alias("cur_total"))
    prv = totals.select(F.col("ts").alias("prev"), F.col("totalvotes").alias("prev_total"))
    j = asof.join(cur, "probe_ts", "left").join(prv, "prev", "left")
    gain = F.when(F.col("prev").isNotNull(), F.col("cur_total") - F.col("prev_total"))
    secs = seconds_between(F.col("prev"), F.col("probe_ts"))
    return j.select("probe_ts", gain.alias("gain"), secs.alias("delta_seconds"),
                    F.try_divide(gain.cast("double"), secs).alias("ratio"))


def daily_close(feed: DataFrame) -> DataFrame:
    """The last snapshot time of each calendar date."""
    return (feed.where(F.col("ts").isNotNull())
            .groupBy(F.to_date("ts").alias("day"))
            .agg(F.max("ts").alias("close_ts")))


def votes_per_day(feed: DataFrame, first: _dt.date = _dt.date(2020, 11, 3),
                  last: _dt.date = _dt.date(2020, 11, 11)) -> DataFrame:
    """Votes added per date: sums at its close minus sums at the prior date's close.

    The first date of the range gives zeros when it has a close; a date
    without a close, or whose previous date has none, gives no row.
    """
    totals = snapshot_totals(feed)
    closes = daily_close(feed).join(totals.withColumnRenamed("ts", "close_ts"), "close_ts")
    cur = closes.where((F.col("day") >= F.lit(first)) & (F.col("day") <= F.lit(last)))
    prev = closes.select(F.date_add("day", 1).alias("day"),
                         F.col("biden").alias("pb"), F.col("trump").alias("pt"),
                         F.col("totalvotes").alias("pv"), F.lit(True).alias("has_prev"))
    j = cur.join(prev, "day", "left")
    is_first = F.col("day") == F.lit(first)
    j = j.where(is_first | F.col("has_prev").isNotNull())
    zero = F.lit(0).cast("bigint")
    return j.select(
        "day",
        F.when(is_first, zero).otherwise(F.col("biden") - F.col("pb")).alias("biden"),
        F.when(is_first, zero).otherwise(F.col("trump") - F.col("pt")).alias("trump"),
        F.when(is_first, zero).otherwise(F.col("totalvotes") - F.col("pv")).alias("totalvotes"),
    )


def votes_per_interval(feed: DataFrame, width_seconds: int = 3600,
                       origin: _dt.datetime = COUNT_START) -> DataFrame:
    """Votes added per fixed bucket of ``width_seconds`` starting at ``origin``.

    Each bucket's close is its greatest snapshot time; a bucket's value is
    the sums at its close minus the sums at the close of the nearest earlier
    bucket that has one.
    """
    width_us = int(width_seconds) * 1_000_000
    us = F.timestamp_diff("MICROSECOND", ntz(origin), F.col("ts"))
    k = F.floor((us - F.pmod(us, F.lit(width_us))) / F.lit(width_us)).cast("bigint")
    totals = snapshot_totals(feed)
    closes = (totals.select("ts").withColumn("k", k)
              .groupBy("k").agg(F.max("ts").alias("close_ts")))
    b = closes.join(totals.withColumnRenamed("ts", "close_ts"), "close_ts")
    w = Window.orderBy("k")
    b = (b.withColumn("pv", F.lag("totalvotes").over(w))
          .withColumn("pb", F.lag("biden").over(w))
          .withColumn("pt", F.lag("trump").over(w))
          .withColumn("has_prev", F.lag(F.lit(True)).over(w)))
    start = F.timestamp_add("MICROSECOND", F.col("k") * F.lit(width_us), ntz(origin))
    return b.where(F.col("has_prev")).select(
        start.alias("bucket_start"), "close_ts",
        (F.col("totalvotes") - F.col("pv")).alias("totalvotes"),
        (F.col("biden") - F.col("pb")).alias("biden"),
        (F.col("trump") - F.col("pt")).alias("trump"))


def locality_series(feed: DataFrame) -> DataFrame:
    """Per locality and snapshot time: rows and summed counters."""
    return (feed.where(F.col("ts").isNotNull())
            .groupBy("locality", "ts")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum("totalvotes").alias("totalvotes"),
                 F.sum("biden").alias("biden"),
                 F.sum("trump").alias("trump")))


def total_regressions(feed: DataFrame) -> DataFrame:
    """Snapshots whose feed-wide total fell below the previous snapshot's."""
    return regressions_of_totals(snapshot_totals(feed))


def regressions_of_totals(totals: DataFrame) -> DataFrame:
    """Regressions from a per-snapshot totals table (ts, totalvotes)."""
    t = _with_previous(totals.select("ts", "totalvotes"))
    return t.where(F.col("totalvotes") < F.col("prev_total")).select(
        "ts", "prev_ts", F.col("totalvotes").alias("total"), "prev_total",
        (F.col("prev_total") - F.col("totalvotes")).alias("drop"))


def regression_attribution(feed: DataFrame) -> DataFrame:
    """For each regression snapshot, the precincts whose change was negative.

    Only rows with a time and a precinct count, for the totals too.

    A precinct's value at a snapshot is the sum of its totals there (0 when
    absent).  Only the few (regression, previous) time pairs are joined to
    the per-(precinct, time) sums, so the work scales with the rows of those
    snapshots.
    """
    rows = feed.where(F.col("ts").isNotNull() & F.col("precinct").isNotNull())
    regs = total_regressions(rows).select("ts", "prev_ts")
    # Only rows of regression snapshots and their predecessors are summed;
    # the set of those times is at most the number of snapshots.
    times = regs.select("ts").unionByName(regs.select(F.col("prev_ts").alias("ts"))).distinct()
    pts = (rows.join(broadcast_if_small(times), "ts", "left_semi")
           .groupBy("precinct", "ts").agg(F.sum("totalvotes").alias("v")))
    cur = pts.join(regs, "ts").select("ts", "prev_ts", "precinct", F.col("v").alias("cur"),
                                      F.lit(True).alias("present"))
    prv = (pts.withColumnRenamed("ts", "prev_ts").join(regs, "prev_ts")
           .select("ts", "prev_ts", "precinct", F.col("v").alias("prev"),
                   F.lit(True).alias("prev_present")))
    j = cur.join(prv, ["ts", "prev_ts", "precinct"], "full")
    absent = F.col("present").isNull()
    # A precinct absent at either snapshot counts 0 there.
    change = (F.when(absent, F.lit(0)).otherwise(F.col("cur"))
              - F.when(F.col("prev_present").isNull(), F.lit(0)).otherwise(F.col("prev")))
    return j.select("ts", "prev_ts", "precinct", change.cast("bigint").alias("change"),
                    absent.alias("absent")).where(F.col("change") < 0)


def locality_regression_attribution(feed: DataFrame) -> DataFrame:
    """For each regression snapshot, the localities whose summed totals fell.

    A locality's value at a snapshot is the sum of totals of its rows there
    (0 when it has none); rows are compared by exact locality (NULL is one
    locality).  Only the regression snapshots and their predecessors are
    read and summed.  ``n_precincts_absent`` counts the locality's precincts
    reported at the previous snapshot but not at the regression snapshot.
    """
    rows = feed.where(F.col("ts").isNotNull() & F.col("precinct").isNotNull())
    regs = total_regressions(rows).select("ts", "prev_ts")
    times = regs.select("ts").unionByName(regs.select(F.col("prev_ts").alias("ts"))).distinct()
    at = rows.join(broadcast_if_small(times), "ts", "left_semi")
    # Locality may be NULL: join on a NULL flag and a filled value instead.
    sums = (at.groupBy("locality", "ts").agg(F.sum("totalvotes").alias("v"))
            .select("ts", F.col("locality").isNull().alias("__ln"),
                    F.coalesce("locality", F.lit("")).alias("__lk"), "v"))
    cur = sums.join(regs, "ts").select("ts", "prev_ts", "__ln", "__lk", F.col("v").alias("cur"),
                                       F.lit(True).alias("present"))
    prv = (sums.withColumnRenamed("ts", "prev_ts").join(regs, "prev_ts")
           .select("ts", "prev_ts", "__ln", "__lk", F.col("v").alias("prev"),
                   F.lit(True).alias("prev_present")))
    j = cur.join(prv, ["ts", "prev_ts", "__ln", "__lk"], "full").withColumn(
        "locality", F.when(~F.col("__ln"), F.col("__lk")))
    change = (F.when(F.col("present").isNull(), F.lit(0)).otherwise(F.col("cur"))
              - F.when(F.col("prev_present").isNull(), F.lit(0)).otherwise(F.col("prev")))
    # Precincts present at the previous snapshot and missing at the regression one.
    keys = at.select("locality", "precinct", "ts").distinct()
    was = keys.join(regs.withColumnRenamed("ts", "reg_ts").withColumnRenamed("prev_ts", "ts"), "ts") \
        .select(F.col("reg_ts").alias("ts"), "locality", "precinct")
    now = keys.join(regs.select("ts"), "ts").select("ts", "precinct")
    gone = (was.join(now, ["ts", "precinct"], "left_anti")
            .groupBy("ts", "locality").agg(F.count(F.lit(1)).alias("n_precincts_absent")))
    out = null_safe_join(j.select("ts", "prev_ts", "locality", change.cast("bigint").alias("change")),
                         gone, ["ts", "locality"], "left")
    return out.where(F.col("change") < 0).select(
        "ts", "prev_ts", "locality", "change",
        F.coalesce(F.col("n_precincts_absent"), F.lit(0)).cast("bigint").alias("n_precincts_absent"))


def precinct_completeness(feed: DataFrame) -> DataFrame:
    """Per precinct report, the share of the precinct's final total reported.

    The final total is the greatest total at the precinct's last report
    time; a report's share is its (greatest) total over that final total,
    NULL when either is NULL or the final total is 0.  Shares above 1 mark
    reports later corrected downwards.
    """
    r = precinct_reports(feed).select("precinct", "ts", "totalvotes")
    final = r.groupBy("precinct").agg(F.max_by("totalvotes", "ts").alias("final_total"))
    return r.join(final, "precinct").select(
        "precinct", "ts", "totalvotes", "final_total",
        F.try_divide(F.col("totalvotes").cast("double"), F.col("final_total")).alias("share"))


def precinct_reports(feed: DataFrame) -> DataFrame:
    """One report per (precinct, time): greatest value of each counter."""
    return (feed.where(F.col("precinct").isNotNull() & F.col("ts").isNotNull())
            .groupBy("precinct", "ts")
            .agg(F.max("totalvotes").alias("totalvotes"),
                 F.max("biden").alias("biden"),
                 F.max("trump").alias("trump")))


def precinct_gains(feed: DataFrame) -> DataFrame:
    """Per precinct report: change of each counter since its previous report."""
    r = precinct_reports(feed)
    w = Window.partitionBy("precinct").orderBy("ts")
    r = r.select("*", *[F.lag(c).over(w).alias(f"p_{c}") for c in ("ts", "totalvotes", "biden", "trump")])
    secs = seconds_between(F.col("p_ts"), F.col("ts"))
    d_total = F.col("totalvotes") - F.col("p_totalvotes")
    return r.select(
        "precinct", "ts", F.col("p_ts").alias("prev_ts"),
        d_total.alias("d_total"),
        (F.col("biden") - F.col("p_biden")).alias("d_biden"),
        (F.col("trump") - F.col("p_trump")).alias("d_trump"),
        secs.alias("seconds"),
        F.try_divide(d_total.cast("double"), secs).alias("rate"))


def precinct_regressions(feed: DataFrame) -> DataFrame:
    """Precinct reports where a counter fell since the precinct's previous report."""
    # Exact repeats cannot change a per-report maximum, so no dedup is needed.
    g = precinct_gains(feed)
    fell = (F.col("d_total") < 0) | (F.col("d_biden") < 0) | (F.col("d_trump") < 0)
    return g.where(fell).select("precinct", "ts", "prev_ts", "d_total", "d_biden", "d_trump")


def lead_changes(feed: DataFrame) -> DataFrame:
    """Reports at which a precinct's leader differs from the previous report's."""
    return lead_changes_of_reports(precinct_reports(feed))


def lead_changes_of_reports(reports: DataFrame) -> DataFrame:
    """Lead changes from one report per (precinct, ts) with biden and trump."""
    r = reports.withColumn("leader", leader())
    w = Window.partitionBy("precinct").orderBy("ts")
    r = r.withColumn("prev_leader", F.lag("leader").over(w))
    return r.where(F.col("prev_leader").isNotNull() & (F.col("prev_leader") != F.col("leader"))) \
        .select("precinct", "ts", "prev_leader", "leader")


def snapshot_totals_carried(feed: DataFrame) -> DataFrame:
    """Feed-wide totals where a missing precinct counts with its last report.

    Each report is turned into the change it makes to its precinct's
    carried value (a lag within the precinct); the carried total at time t is
    then the running sum of those changes over time.  NULL counters are
    carried as "no value" through a parallel running count of non-NULL
    contributions.
    """
    r = precinct_reports(feed)
    w = Window.partitionBy("precinct").orderBy("ts")
    cols = ("totalvotes", "biden", "trump")
    deltas = [F.col("__first").cast("long").alias("d_first")]
    for c in cols:
        v = F.coalesce(F.col(c), F.lit(0))
        nn = F.col(c).isNotNull().cast("long")
        pv = F.coalesce(F.lag(F.col(c)).over(w), F.lit(0))
        pnn = F.coalesce(F.lag(F.col(c).isNotNull().cast("long")).over(w), F.lit(0))
        deltas += [(v - pv).alias(f"d_{c}"), (nn - pnn).alias(f"dn_{c}")]
    r = r.withColumn("__first", F.lag(F.lit(1)).over(w).isNull())
    per_ts = r.select("ts", *deltas).groupBy("ts").agg(
        F.count(F.lit(1)).alias("n_at"),
        F.sum("d_first").alias("d_first"),
        *[F.sum(f"d_{c}").alias(f"d_{c}") for c in cols],
        *[F.sum(f"dn_{c}").alias(f"dn_{c}") for c in cols])
    wt = Window.orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    out = per_ts.select(
        "ts", "n_at",
        F.sum("d_first").over(wt).alias("n_seen"),
        *[F.sum(f"d_{c}").over(wt).alias(f"s_{c}") for c in cols],
        *[F.sum(f"dn_{c}").over(wt).alias(f"n_{c}") for c in cols])
    return out.select(
        "ts",
        *[F.when(F.col(f"n_{c}") > 0, F.col(f"s_{c}")).alias(c) for c in cols],
        (F.col("n_seen") - F.col("n_at")).alias("n_carried"))


def snapshot_coverage(feed: DataFrame) -> DataFrame:
    """Per snapshot: rows, precincts reporting, precincts missing, repeats."""
    rows = feed.where(F.col("ts").isNotNull())
    per_ts = counted_rows(rows, "c").groupBy("ts").agg(
        F.sum("c").alias("n_rows"),
        (F.sum("c") - F.count(F.lit(1))).alias("n_repeats"))
    first = (rows.where(F.col("precinct").isNotNull()).groupBy("precinct")
             .agg(F.min("ts").alias("ts")).groupBy("ts")
             .agg(F.count(F.lit(1)).alias("n_first")))
    present = (rows.where(F.col("precinct").isNotNull()).select("ts", "precinct").distinct()
               .groupBy("ts").agg(F.count(F.lit(1)).alias("n_precincts")))
    j = per_ts.join(present, "ts", "left").join(first, "ts", "left").na.fill(0, ["n_precincts", "n_first"])
    w = Window.orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    seen_before = F.coalesce(F.sum("n_first").over(w), F.lit(0))
    # Precincts seen before t and absent at t: all seen before, minus those
    # at t that were seen before (those at t minus first-timers at t).
    missing = seen_before - (F.col("n_precincts") - F.col("n_first"))
    return j.select("ts", F.col("n_rows").cast("bigint"), F.col("n_precincts").cast("bigint"),
                    missing.cast("bigint").alias("n_missing"),
                    F.col("n_repeats").cast("bigint"))


def stale_precincts(feed: DataFrame) -> DataFrame:
    """Precincts whose last report precedes the feed's last snapshot."""
    times = feed.where(F.col("ts").isNotNull()).select("ts").distinct()
    w = Window.orderBy(F.col("ts").desc()).rowsBetween(Window.unboundedPreceding, -1)
    after = times.withColumn("n_missed", F.count(F.lit(1)).over(w))
    last = (feed.where(F.col("precinct").isNotNull() & F.col("ts").isNotNull())
            .groupBy("precinct").agg(F.max("ts").alias("last_ts")))
    return last.join(after.withColumnRenamed("ts", "last_ts"), "last_ts") \
        .where(F.col("n_missed") > 0).select("precinct", "last_ts", F.col("n_missed").cast("bigint"))


# Oracle SQL for DuckDB, written with correlated subqueries rather than windows.
_TOTALS = """
totals AS (SELECT ts, CAST(sum(totalvotes) AS BIGINT) AS total, CAST(sum(biden) AS BIGINT) AS b,
                  CAST(sum(trump) AS BIGINT) AS t, count(*) AS n
           FROM tally_feed WHERE ts IS NOT NULL GROUP BY ts),
prevs AS (SELECT a.ts, (SELECT max(b.ts) FROM totals b WHERE b.ts < a.ts) AS prev_ts FROM totals a)
"""

# the same over rows that name a precinct
_KEYED_TOTALS = _TOTALS.replace("WHERE ts IS NOT NULL", "WHERE ts IS NOT NULL AND precinct IS NOT NULL")

CANDIDATE_SERIES_SQL = """
SELECT 'Biden' AS candidate, ts, CAST(sum(biden) AS BIGINT) AS votes FROM tally_feed
WHERE ts IS NOT NULL GROUP BY ts
UNION ALL
SELECT 'Trump', ts, CAST(sum(trump) AS BIGINT) FROM tally_feed WHERE ts IS NOT NULL GROUP BY ts
"""

PRECINCT_SERIES_SQL = """
SELECT precinct, ts, totalvotes, biden, trump,
  CAST(row_number() OVER (PARTITION BY precinct ORDER BY ts ASC NULLS FIRST) AS INTEGER) AS position
FROM tally_feed
"""

GAIN_RATIO_SQL = "WITH " + _TOTALS + """
SELECT p.ts, (c.total - o.total)::DOUBLE / nullif(date_diff('second', p.prev_ts, p.ts), 0) AS ratio
FROM prevs p JOIN totals c ON c.ts = p.ts LEFT JOIN totals o ON o.ts = p.prev_ts
"""

GAIN_DELTA_SQL = "WITH " + _TOTALS + """
SELECT p.ts AS probe_ts, c.total - o.total AS gain,
  date_diff('second', p.prev_ts, p.ts) AS delta_seconds,
  (c.total - o.total)::DOUBLE / nullif(date_diff('second', p.prev_ts, p.ts), 0) AS ratio
FROM prevs p JOIN totals c ON c.ts = p.ts LEFT JOIN totals o ON o.ts = p.prev_ts
"""

RANK_TIMESTAMPS_SQL = "WITH " + _TOTALS + """,
r AS (SELECT p.ts, (c.total - o.total)::DOUBLE / nullif(date_diff('second', p.prev_ts, p.ts), 0) AS ratio
      FROM prevs p JOIN totals c ON c.ts = p.ts LEFT JOIN totals o ON o.ts = p.prev_ts)
SELECT a.ts, CAST(1 + CASE WHEN a.ratio IS NULL
    THEN (SELECT count(*) FROM r b WHERE b.ratio IS NOT NULL)
    ELSE (SELECT count(*) FROM r b WHERE b.ratio > a.ratio) END AS INTEGER) AS ranking
FROM r a
"""

DAILY_CLOSE_SQL = """
SELECT CAST(ts AS DATE) AS day, max(ts) AS close_ts FROM tally_feed
WHERE ts IS NOT NULL GROUP BY 1
"""

VOTES_PER_DAY_SQL = "WITH " + _TOTALS + """,
closes AS (SELECT CAST(ts AS DATE) AS day, max(ts) AS close_ts FROM tally_feed
           WHERE ts IS NOT NULL GROUP BY 1),
c AS (SELECT closes.day, totals.* FROM closes JOIN totals ON totals.ts = closes.close_ts)
SELECT day, CAST(0 AS BIGINT) AS biden, CAST(0 AS BIGINT) AS trump, CAST(0 AS BIGINT) AS totalvotes
FROM c WHERE day = DATE '2020-11-03'
UNION ALL
SELECT a.day, a.b - p.b, a.t - p.t, a.total - p.total
FROM c a JOIN c p ON p.day = a.day - INTERVAL 1 DAY
WHERE a.day > DATE '2020-11-03' AND a.day <= DATE '2020-11-11'
"""

VOTES_PER_INTERVAL_SQL = "WITH " + _TOTALS + """,
bk AS (SELECT ts, CAST(floor(date_diff('microsecond', TIMESTAMP '2020-11-03 00:00:00', ts)
                             / 3600000000.0) AS BIGINT) AS k FROM totals),
closes AS (SELECT k, max(ts) AS close_ts FROM bk GROUP BY k),
c AS (SELECT closes.k, closes.close_ts, totals.* FROM closes JOIN totals ON totals.ts = closes.close_ts)
SELECT TIMESTAMP '2020-11-03 00:00:00' + a.k * INTERVAL 1 HOUR AS bucket_start, a.close_ts,
  a.total - p.total AS totalvotes, a.b - p.b AS biden, a.t - p.t AS trump
FROM c a JOIN c p ON p.k = (SELECT max(k) FROM c x WHERE x.k < a.k)
"""

LOCALITY_SERIES_SQL = """
SELECT locality, ts, count(*) AS n_rows, CAST(sum(totalvotes) AS BIGINT) AS totalvotes,
  CAST(sum(biden) AS BIGINT) AS biden, CAST(sum(trump) AS BIGINT) AS trump
FROM tally_feed WHERE ts IS NOT NULL GROUP BY locality, ts
"""

TOTAL_REGRESSIONS_SQL = "WITH " + _TOTALS + """
SELECT p.ts, p.prev_ts, c.total, o.total AS prev_total, o.total - c.total AS "drop"
FROM prevs p JOIN totals c ON c.ts = p.ts JOIN totals o ON o.ts = p.prev_ts
WHERE c.total < o.total
"""

REGRESSION_ATTRIBUTION_SQL = "WITH " + _KEYED_TOTALS + """,
regs AS (SELECT p.ts, p.prev_ts FROM prevs p JOIN totals c ON c.ts = p.ts
         JOIN totals o ON o.ts = p.prev_ts WHERE c.total < o.total),
pts AS (SELECT precinct, ts, CAST(sum(totalvotes) AS BIGINT) AS v FROM tally_feed
        WHERE ts IS NOT NULL AND precinct IS NOT NULL GROUP BY precinct, ts),
cand AS (SELECT r.ts, r.prev_ts, x.precinct FROM regs r JOIN pts x ON x.ts = r.ts
         UNION SELECT r.ts, r.prev_ts, x.precinct FROM regs r JOIN pts x ON x.ts = r.prev_ts),
ch AS (SELECT c.ts, c.prev_ts, c.precinct,
         coalesce((SELECT v FROM pts WHERE pts.ts = c.ts AND pts.precinct = c.precinct), 0)
         - coalesce((SELECT v FROM pts WHERE pts.ts = c.prev_ts AND pts.precinct = c.precinct), 0)
           AS change0,
         NOT EXISTS (SELECT 1 FROM pts WHERE pts.ts = c.ts AND pts.precinct = c.precinct) AS absent,
         (SELECT count(*) FROM pts WHERE pts.ts = c.ts AND pts.precinct = c.precinct AND v IS NULL)
         + (SELECT count(*) FROM pts WHERE pts.ts = c.prev_ts AND pts.precinct = c.precinct
            AND v IS NULL) AS nulls
       FROM cand c)
SELECT ts, prev_ts, precinct, change0 AS change, absent FROM ch WHERE nulls = 0 AND change0 < 0
"""

_REPORTS = """
rep AS (SELECT precinct, ts, max(totalvotes) AS tv, max(biden) AS b, max(trump) AS t
        FROM tally_feed WHERE precinct IS NOT NULL AND ts IS NOT NULL GROUP BY precinct, ts),
rp AS (SELECT r.*, (SELECT max(q.ts) FROM rep q WHERE q.precinct = r.precinct AND q.ts < r.ts) AS prev_ts
       FROM rep r)
"""

PRECINCT_GAINS_SQL = "WITH " + _REPORTS + """
SELECT a.precinct, a.ts, a.prev_ts, a.tv - p.tv AS d_total, a.b - p.b AS d_biden, a.t - p.t AS d_trump,
  date_diff('second', a.prev_ts, a.ts) AS seconds,
  (a.tv - p.tv)::DOUBLE / nullif(date_diff('second', a.prev_ts, a.ts), 0) AS rate
FROM rp a LEFT JOIN rep p ON p.precinct = a.precinct AND p.ts = a.prev_ts
"""

PRECINCT_REGRESSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM tally_feed WHERE precinct IS NOT NULL AND ts IS NOT NULL),
rep AS (SELECT precinct, ts, max(totalvotes) AS tv, max(biden) AS b, max(trump) AS t
        FROM d GROUP BY precinct, ts),
rp AS (SELECT r.*, (SELECT max(q.ts) FROM rep q WHERE q.precinct = r.precinct AND q.ts < r.ts) AS prev_ts
       FROM rep r)
SELECT a.precinct, a.ts, a.prev_ts, a.tv - p.tv AS d_total, a.b - p.b AS d_biden, a.t - p.t AS d_trump
FROM rp a JOIN rep p ON p.precinct = a.precinct AND p.ts = a.prev_ts
WHERE a.tv < p.tv OR a.b < p.b OR a.t < p.t
"""

LEAD_CHANGES_SQL = "WITH " + _REPORTS + """,
l AS (SELECT precinct, ts, prev_ts,
        CASE WHEN b > t THEN 'Biden' WHEN t > b THEN 'Trump' ELSE 'Tied' END AS leader FROM rp)
SELECT a.precinct, a.ts, p.leader AS prev_leader, a.leader
FROM l a JOIN l p ON p.precinct = a.precinct AND p.ts = a.prev_ts
WHERE a.leader <> p.leader
"""

SNAPSHOT_TOTALS_CARRIED_SQL = """
WITH rep AS (SELECT precinct, ts, max(totalvotes) AS tv, max(biden) AS b, max(trump) AS t
             FROM tally_feed WHERE precinct IS NOT NULL AND ts IS NOT NULL GROUP BY precinct, ts),
times AS (SELECT DISTINCT ts FROM rep),
used AS (SELECT s.ts AS at_ts, r.* FROM times s JOIN rep r ON r.ts <= s.ts
         WHERE r.ts = (SELECT max(q.ts) FROM rep q WHERE q.precinct = r.precinct AND q.ts <= s.ts))
SELECT at_ts AS ts, CAST(sum(tv) AS BIGINT) AS totalvotes, CAST(sum(b) AS BIGINT) AS biden,
  CAST(sum(t) AS BIGINT) AS trump, count(*) FILTER (WHERE ts < at_ts) AS n_carried
FROM used GROUP BY at_ts
"""

SNAPSHOT_COVERAGE_SQL = """
WITH r AS (SELECT * FROM tally_feed WHERE ts IS NOT NULL),
times AS (SELECT DISTINCT ts FROM r)
SELECT s.ts,
  (SELECT count(*) FROM r WHERE r.ts = s.ts) AS n_rows,
  (SELECT count(DISTINCT precinct) FROM r WHERE r.ts = s.ts) AS n_precincts,
  (SELECT count(DISTINCT precinct) FROM r a WHERE a.ts < s.ts AND a.precinct IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM r b WHERE b.ts = s.ts AND b.precinct = a.precinct)) AS n_missing,
  (SELECT count(*) FROM r WHERE r.ts = s.ts)
    - (SELECT count(*) FROM (SELECT DISTINCT * FROM r WHERE r.ts = s.ts)) AS n_repeats
FROM times s
"""

STALE_PRECINCTS_SQL = """
WITH last AS (SELECT precinct, max(ts) AS last_ts FROM tally_feed
              WHERE precinct IS NOT NULL AND ts IS NOT NULL GROUP BY precinct),
times AS (SELECT DISTINCT ts FROM tally_feed WHERE ts IS NOT NULL)
SELECT precinct, last_ts, (SELECT count(*) FROM times WHERE times.ts > last.last_ts) AS n_missed
FROM last WHERE last_ts < (SELECT max(ts) FROM tally_feed)
"""

SNAPSHOT_TOTALS_SQL = """
SELECT ts, count(*) AS n_rows, CAST(sum(totalvotes) AS BIGINT) AS totalvotes,
  CAST(sum(biden) AS BIGINT) AS biden, CAST(sum(trump) AS BIGINT) AS trump
FROM tally_feed WHERE ts IS NOT NULL GROUP BY ts
"""

STREAM_LATEST_STATE_SQL = """
SELECT id, ts, state, locality, precinct, geo, totalvotes, biden, trump, filestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY precinct ORDER BY ts DESC NULLS LAST,
      filestamp DESC NULLS LAST, totalvotes DESC NULLS LAST, biden DESC NULLS LAST,
      trump DESC NULLS LAST, id DESC NULLS LAST, state DESC NULLS LAST,
      locality DESC NULLS LAST, geo DESC NULLS LAST) AS rn
  FROM tally_feed WHERE precinct IS NOT NULL AND ts IS NOT NULL) WHERE rn = 1
"""

STREAM_QUALITY_GATE_SQL = """
SELECT *, CASE
  WHEN precinct IS NULL OR ts IS NULL THEN 'missing_key'
  WHEN ts < TIMESTAMP '2020-11-03 00:00:00' OR ts > TIMESTAMP '2020-11-11 23:59:59'
    THEN 'out_of_range'
  WHEN totalvotes IS NULL OR biden IS NULL OR trump IS NULL THEN 'missing_count'
  WHEN totalvotes < biden + trump THEN 'short_total'
  WHEN geo IS NULL OR length(geo) = 0 THEN 'empty_geo'
END AS reason
FROM tally_feed
"""

LOCALITY_REGRESSION_ATTRIBUTION_SQL = "WITH " + _KEYED_TOTALS + """,
regs AS (SELECT p.ts, p.prev_ts FROM prevs p JOIN totals c ON c.ts = p.ts
         JOIN totals o ON o.ts = p.prev_ts WHERE c.total < o.total),
r AS (SELECT * FROM tally_feed WHERE ts IS NOT NULL AND precinct IS NOT NULL),
sums AS (SELECT locality, ts, sum(totalvotes) AS v FROM r GROUP BY locality, ts),
cur AS (SELECT g.ts, g.prev_ts, s.locality, s.v FROM regs g JOIN sums s ON s.ts = g.ts),
prv AS (SELECT g.ts, g.prev_ts, s.locality, s.v FROM regs g JOIN sums s ON s.ts = g.prev_ts),
ch AS (SELECT coalesce(c.ts, p.ts) AS ts, coalesce(c.prev_ts, p.prev_ts) AS prev_ts,
              CASE WHEN c.ts IS NULL THEN p.locality ELSE c.locality END AS locality,
              CASE WHEN c.ts IS NULL THEN 0 ELSE c.v END
                - CASE WHEN p.ts IS NULL THEN 0 ELSE p.v END AS change
       FROM cur c FULL JOIN prv p ON c.ts = p.ts AND c.locality IS NOT DISTINCT FROM p.locality),
gone AS (SELECT g.ts, a.locality, count(DISTINCT a.precinct) AS n
         FROM regs g JOIN r a ON a.ts = g.prev_ts
         WHERE NOT EXISTS (SELECT 1 FROM r b WHERE b.ts = g.ts AND b.precinct = a.precinct)
         GROUP BY g.ts, a.locality)
SELECT ch.ts, ch.prev_ts, ch.locality, CAST(ch.change AS BIGINT) AS change,
       coalesce(gone.n, 0) AS n_precincts_absent
FROM ch LEFT JOIN gone ON gone.ts = ch.ts AND gone.locality IS NOT DISTINCT FROM ch.locality
WHERE ch.change < 0
"""

PRECINCT_COMPLETENESS_SQL = """
WITH rep AS (SELECT precinct, ts, max(totalvotes) AS totalvotes FROM tally_feed
             WHERE precinct IS NOT NULL AND ts IS NOT NULL GROUP BY precinct, ts),
fin AS (SELECT r.precinct, r.totalvotes AS final_total FROM rep r
        WHERE r.ts = (SELECT max(q.ts) FROM rep q WHERE q.precinct = r.precinct))
SELECT r.precinct, r.ts, r.totalvotes, f.final_total,
       r.totalvotes::DOUBLE / nullif(f.final_total, 0) AS share
FROM rep r JOIN fin f ON f.precinct = r.precinct
"""

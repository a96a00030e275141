"""Make the feed's keys hold: one row per precinct and time, one set of attributes per precinct."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaptally.operators.normalize import has_geo
from snaptally.spec import DIM_COLUMNS, FEED_COLUMNS

KEY = ("precinct", "ts")


def keyed_rows(feed: DataFrame) -> DataFrame:
    """Rows that can be repaired: with precinct, time and geo."""
    return feed.where(has_geo()).na.drop(subset=list(KEY)).select(*FEED_COLUMNS)


def surviving_rows(rows: DataFrame) -> DataFrame:
    """One row of each precinct and time: of the latest file, then the highest
    counts, then the greatest id, then the smallest attributes; NULLs lose.

    Only a task's own best row of a key is shuffled, so a key with very many
    rows does not gather in one task.
    """
    order = [F.col(c).desc_nulls_last() for c in ("filestamp", "totalvotes", "biden", "trump", "id")]
    order += [F.col(c).asc_nulls_last() for c in ("geo", "locality", "state")]
    best = Window.partitionBy(*KEY).orderBy(*order)
    return rows.withColumn("n", F.row_number().over(best)).where("n = 1").drop("n")


def lost_rows(rows: DataFrame, survivors: DataFrame) -> DataFrame:
    """Rows that differ from the survivor of their precinct and time."""
    others = [c for c in FEED_COLUMNS if c not in KEY]
    kept = survivors.select(*KEY, F.struct(*others).alias("kept"))
    return (rows.join(kept, list(KEY)).where(~F.struct(*others).eqNullSafe(F.col("kept")))
            .select(*FEED_COLUMNS))


def settled_dimension(survivors: DataFrame) -> DataFrame:
    """One row per precinct: the attributes of its latest surviving row.

    A precinct has few sets of attributes, so their latest times are compared
    instead of all rows.
    """
    latest = Window.partitionBy("precinct").orderBy(F.col("ts").desc())
    return (survivors.groupBy(*DIM_COLUMNS).agg(F.max("ts").alias("ts"))
            .withColumn("n", F.row_number().over(latest)).where("n = 1").select(*DIM_COLUMNS))


REPAIR_FEED_SQL = """
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY precinct, ts
    ORDER BY filestamp DESC NULLS LAST, totalvotes DESC NULLS LAST, biden DESC NULLS LAST,
      trump DESC NULLS LAST, id DESC NULLS LAST, geo, locality ASC NULLS LAST,
      state ASC NULLS LAST) AS n
  FROM tally_feed WHERE precinct IS NOT NULL AND ts IS NOT NULL AND geo <> '') WHERE n = 1)
SELECT s.id, s.ts, d.state, d.locality, s.precinct, d.geo, s.totalvotes, s.biden, s.trump,
  s.filestamp
FROM s JOIN s d ON d.precinct = s.precinct AND d.ts = (SELECT max(q.ts) FROM s q
  WHERE q.precinct = s.precinct)
"""

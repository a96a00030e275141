"""Latest state of each precinct and the rankings built on it.

"Latest" is per precinct: its rows at its own greatest snapshot time (a
precinct that stopped reporting keeps its last rows).  NULL precinct forms one
group; a group whose times are all NULL keeps all its rows.

Plans: latest rows are a hash aggregate of the greatest time per precinct
semi-joined back to the feed, so no sort of the feed is needed and a hot
precinct is combined map-side.  Global and per-locality ranks use the
histogram form in :mod:`snaptally.functions.ordering` instead of a global
window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaptally.functions import (leader, null_safe_join, ordered_position, rank_desc,
                                 sorted_position, winning_pct)
from snaptally.spec import CANDIDATES


def latest_rows(feed: DataFrame) -> DataFrame:
    """Every row at its precinct's greatest non-NULL time; ties all survive.

    The greatest time per precinct is a hash aggregate over two columns
    (combined map-side, so a hot precinct costs nothing extra); the feed is
    then semi-joined to those (precinct, time) keys, NULL matching NULL.
    The key table has one row per precinct, so Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    last = feed.groupBy("precinct").agg(F.max("ts").alias("ts"))
    return null_safe_join(feed, last, ["precinct", "ts"], "left_semi")


def pick_latest(feed: DataFrame, extra_order: list[Column] | None = None,
                by_count: bool = True) -> DataFrame:
    """One latest row per precinct.

    Among rows at the greatest time prefer the highest total, then the
    highest biden and trump counts (NULLs last), then ``extra_order``.
    """
    order = [F.col("ts").desc_nulls_last()]
    if by_count:
        order += [F.col("totalvotes").desc_nulls_last(),
                  F.col("biden").desc_nulls_last(),
                  F.col("trump").desc_nulls_last()]
    order += list(extra_order or [])
    w = Window.partitionBy("precinct").orderBy(*order)
    # Only rows at the precinct's latest time compete, so the window sorts
    # one row per precinct (plus ties) instead of the whole feed.
    latest = latest_rows(feed)
    return latest.withColumn("__r", F.row_number().over(w)).where("__r = 1").drop("__r")


def precinct_winner(feed: DataFrame) -> DataFrame:
    """Leader, leader's share and total at each precinct's latest row."""
    return pick_latest(feed).select(
        "precinct",
        leader().alias("winner"),
        winning_pct().alias("winning_pct"),
        "totalvotes",
    )


def rank_overall(feed: DataFrame) -> DataFrame:
    """Rank of each latest row by total votes among all latest rows."""
    latest = latest_rows(feed).select("precinct", "ts", "totalvotes")
    return rank_desc(latest, "totalvotes").select("precinct", "ts", "totalvotes", "ranking")


def rank_in_locality(feed: DataFrame) -> DataFrame:
    """Rank of each latest row by total votes within its exact locality."""
    latest = latest_rows(feed).select("precinct", "locality", "totalvotes")
    return rank_desc(latest, "totalvotes", ["locality"]) \
        .select("precinct", "locality", "totalvotes", "ranking")


def candidate_column(name: str) -> tuple[str, str]:
    """(display name, column) of a candidate named in any letter case."""
    for label, col in CANDIDATES:
        if name.lower() == label.lower():
            return label, col
    raise ValueError(f"unknown candidate {name!r}; expected one of "
                     f"{[c[0] for c in CANDIDATES]}")


def _won_rows(latest: DataFrame, candidate: str) -> DataFrame:
    label, own = candidate_column(candidate)
    other = [c for _, c in CANDIDATES if c != own][0]
    return latest.where(F.col(own) > F.col(other)).select(
        F.lit(label).alias("candidate"),
        "precinct",
        F.abs(F.col(own) - F.col(other)).alias("diff"),
        F.col(own).alias("winner_votes"),
    )


def precincts_won(feed: DataFrame, candidates: list[str] | None = None) -> DataFrame:
    """Latest rows each candidate strictly leads, largest margin first.

    ``position`` numbers each candidate's rows by diff descending, then
    precinct ascending.
    """
    latest = latest_rows(feed)
    names = candidates or [c[0] for c in CANDIDATES]
    won = None
    for name in names:
        part = _won_rows(latest, name)
        won = part if won is None else won.unionByName(part)
    return ordered_position(won, ["candidate"], "diff", [F.col("precinct").asc_nulls_first()],
                            desc=True, nulls_first=False) \
        .select("candidate", "precinct", "diff", "winner_votes", "position")


def precincts_won_count(feed: DataFrame) -> DataFrame:
    """How many latest rows each candidate strictly leads (two rows)."""
    latest = latest_rows(feed)
    counts = latest.agg(
        F.count_if(F.col("biden") > F.col("trump")).alias("Biden"),
        F.count_if(F.col("trump") > F.col("biden")).alias("Trump"),
    )
    return counts.select(F.expr(
        "stack(2, 'Biden', CAST(Biden AS BIGINT), 'Trump', CAST(Trump AS BIGINT))"
        " AS (candidate, n_won)"))


def precincts_full_lead(feed: DataFrame) -> DataFrame:
    """Precincts a candidate leads strictly in every one of their rows."""
    g = feed.groupBy("precinct").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("biden") > F.col("trump")).alias("nb"),
        F.count_if(F.col("trump") > F.col("biden")).alias("nt"),
    )
    return g.select(
        "precinct",
        F.when(F.col("n") == F.col("nb"), F.lit("Biden"))
        .when(F.col("n") == F.col("nt"), F.lit("Trump")).alias("candidate"),
    ).where(F.col("candidate").isNotNull()).select("candidate", "precinct")


def earliest_over_threshold(feed: DataFrame, threshold: int = 1000) -> DataFrame:
    """The first row whose total exceeds ``threshold`` (largest total, then
    smallest precinct, among rows at that time)."""
    return (feed.where(F.col("ts").isNotNull() & (F.col("totalvotes") > F.lit(threshold)))
            .orderBy(F.col("ts").asc(), F.col("totalvotes").desc(),
                     F.col("precinct").asc_nulls_last())
            .limit(1)
            .select("precinct", "ts"))


LEADERBOARD_CATEGORIES = (("ALL", "totalvotes"), ("Biden", "biden"), ("Trump", "trump"))


def snapshot_leaderboard(feed: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """Per snapshot time and category, the rows at that time by votes ascending.

    NULL counts come first; ties on votes go by precinct (NULL first).
    """
    wanted = {c.upper() for c in (categories or [c for c, _ in LEADERBOARD_CATEGORIES])}
    known = {c.upper() for c, _ in LEADERBOARD_CATEGORIES}
    if not wanted <= known:
        raise ValueError(f"unknown categories {sorted(wanted - known)}")
    rows = feed.where(F.col("ts").isNotNull()).select("ts", "precinct", "totalvotes", "biden", "trump")
    cats = [(c, col) for c, col in LEADERBOARD_CATEGORIES if c.upper() in wanted]
    # One row per (feed row, category) via an inline array of structs.
    arr = F.array(*[F.struct(F.lit(c).alias("category"), F.col(col).alias("votes"))
                    for c, col in cats])
    long = rows.select("ts", "precinct", F.inline(arr))
    return sorted_position(long, ["ts", "category"], ["votes", "precinct"]) \
        .select("ts", "category", "precinct", "votes", "position")


def precinct_scorecard(feed: DataFrame) -> DataFrame:
    """Per precinct: latest leader, share, total, overall and locality rank."""
    picked = pick_latest(feed, [F.col("locality").asc_nulls_last()]).select(
        "precinct", "locality",
        leader().alias("winner"), winning_pct().alias("winning_pct"), "totalvotes")
    ranked = rank_desc(picked, "totalvotes", name="rank_overall")
    ranked = rank_desc(ranked, "totalvotes", ["locality"], name="rank_in_locality")
    return ranked.select("precinct", "locality", "winner", "winning_pct", "totalvotes",
                         "rank_overall", "rank_in_locality")


def locality_summary(feed: DataFrame) -> DataFrame:
    """Per locality: precincts, summed latest counts, precincts won, leader."""
    picked = pick_latest(feed.where(F.col("precinct").isNotNull()),
                         [F.col("locality").asc_nulls_last()])
    g = picked.groupBy("locality").agg(
        F.count(F.lit(1)).alias("n_precincts"),
        F.sum("totalvotes").alias("totalvotes"),
        F.sum("biden").alias("biden"),
        F.sum("trump").alias("trump"),
        F.count_if(F.col("biden") > F.col("trump")).alias("won_biden"),
        F.count_if(F.col("trump") > F.col("biden")).alias("won_trump"),
    )
    return g.select("locality", "n_precincts", "totalvotes", "biden", "trump",
                    F.col("won_biden").cast("bigint").alias("won_biden"),
                    F.col("won_trump").cast("bigint").alias("won_trump"),
                    leader("biden", "trump").alias("leader"))


def normalised_latest_winners(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Latest leader per precinct from the fact and dimension tables."""
    picked = pick_latest(facts.where(F.col("precinct").isNotNull()))
    loc = dim.where(F.col("precinct").isNotNull()).groupBy("precinct") \
        .agg(F.min("locality").alias("locality"))
    return picked.join(loc, "precinct", "left").select(
        "precinct", "locality", leader().alias("winner"),
        winning_pct().alias("winning_pct"), "totalvotes")


# Oracle SQL for DuckDB: same answers written as correlated subqueries and
# explicit counts, independent of the window plans above.
_LATEST_CTE = """
latest AS (
  SELECT f.* FROM tally_feed f
  WHERE f.ts IS NOT DISTINCT FROM (
      SELECT max(g.ts) FROM tally_feed g WHERE g.precinct IS NOT DISTINCT FROM f.precinct)
)
"""

_PICK_CTE = """
picked AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY precinct
        ORDER BY ts DESC NULLS LAST, totalvotes DESC NULLS LAST, biden DESC NULLS LAST,
                 trump DESC NULLS LAST, locality ASC NULLS LAST) AS rn
    FROM tally_feed) WHERE rn = 1
)
"""

_WINNER = """CASE WHEN biden > trump THEN 'Biden' WHEN trump > biden THEN 'Trump' ELSE 'Tied' END"""
_PCT = """CASE WHEN biden IS NULL OR trump IS NULL THEN NULL
          ELSE greatest(biden, trump)::DOUBLE / nullif(totalvotes, 0) * 100.0 END"""

LATEST_SNAPSHOT_SQL = "WITH " + _LATEST_CTE + "SELECT * FROM latest"

PRECINCT_WINNER_SQL = "WITH " + _PICK_CTE + f"""
SELECT precinct, {_WINNER} AS winner, {_PCT} AS winning_pct, totalvotes FROM picked
"""

RANK_OVERALL_SQL = "WITH " + _LATEST_CTE + """
SELECT a.precinct, a.ts, a.totalvotes,
  CAST(1 + CASE WHEN a.totalvotes IS NULL
                THEN (SELECT count(*) FROM latest b WHERE b.totalvotes IS NOT NULL)
                ELSE (SELECT count(*) FROM latest b WHERE b.totalvotes > a.totalvotes) END AS INTEGER)
    AS ranking
FROM latest a
"""

RANK_IN_LOCALITY_SQL = "WITH " + _LATEST_CTE + """
SELECT a.precinct, a.locality, a.totalvotes,
  CAST(1 + CASE WHEN a.totalvotes IS NULL
      THEN (SELECT count(*) FROM latest b WHERE b.totalvotes IS NOT NULL
                                        AND b.locality IS NOT DISTINCT FROM a.locality)
      ELSE (SELECT count(*) FROM latest b WHERE b.totalvotes > a.totalvotes
                                        AND b.locality IS NOT DISTINCT FROM a.locality) END
    AS INTEGER) AS ranking
FROM latest a
"""

PRECINCTS_WON_SQL = "WITH " + _LATEST_CTE + """,
won AS (
  SELECT 'Biden' AS candidate, precinct, abs(biden - trump) AS diff, biden AS winner_votes
  FROM latest WHERE biden > trump
  UNION ALL
  SELECT 'Trump', precinct, abs(biden - trump), trump FROM latest WHERE trump > biden
)
SELECT candidate, precinct, diff, winner_votes,
  CAST(row_number() OVER (PARTITION BY candidate ORDER BY diff DESC, precinct ASC NULLS FIRST)
       AS INTEGER) AS position
FROM won
"""

PRECINCTS_WON_COUNT_SQL = "WITH " + _LATEST_CTE + """
SELECT 'Biden' AS candidate, CAST(count(*) FILTER (WHERE biden > trump) AS BIGINT) AS n_won FROM latest
UNION ALL
SELECT 'Trump', CAST(count(*) FILTER (WHERE trump > biden) AS BIGINT) FROM latest
"""

PRECINCTS_FULL_LEAD_SQL = """
SELECT 'Biden' AS candidate, precinct FROM tally_feed GROUP BY precinct
HAVING count(*) = count(*) FILTER (WHERE biden > trump)
UNION ALL
SELECT 'Trump', precinct FROM tally_feed GROUP BY precinct
HAVING count(*) = count(*) FILTER (WHERE trump > biden)
"""

EARLIEST_OVER_THRESHOLD_SQL = """
SELECT precinct, ts FROM tally_feed
WHERE ts IS NOT NULL AND totalvotes > 1000
ORDER BY ts ASC, totalvotes DESC, precinct ASC NULLS LAST LIMIT 1
"""

SNAPSHOT_LEADERBOARD_SQL = """
WITH long AS (
  SELECT ts, 'ALL' AS category, precinct, totalvotes AS votes FROM tally_feed WHERE ts IS NOT NULL
  UNION ALL SELECT ts, 'Biden', precinct, biden FROM tally_feed WHERE ts IS NOT NULL
  UNION ALL SELECT ts, 'Trump', precinct, trump FROM tally_feed WHERE ts IS NOT NULL
)
SELECT ts, category, precinct, votes,
  CAST(row_number() OVER (PARTITION BY ts, category
       ORDER BY votes ASC NULLS FIRST, precinct ASC NULLS FIRST) AS INTEGER) AS position
FROM long
"""

PRECINCT_SCORECARD_SQL = "WITH " + _PICK_CTE + f""",
sc AS (SELECT precinct, locality, {_WINNER} AS winner, {_PCT} AS winning_pct, totalvotes
       FROM picked)
SELECT a.*,
  CAST(1 + CASE WHEN a.totalvotes IS NULL
      THEN (SELECT count(*) FROM sc b WHERE b.totalvotes IS NOT NULL)
      ELSE (SELECT count(*) FROM sc b WHERE b.totalvotes > a.totalvotes) END AS INTEGER)
    AS rank_overall,
  CAST(1 + CASE WHEN a.totalvotes IS NULL
      THEN (SELECT count(*) FROM sc b WHERE b.totalvotes IS NOT NULL
            AND b.locality IS NOT DISTINCT FROM a.locality)
      ELSE (SELECT count(*) FROM sc b WHERE b.totalvotes > a.totalvotes
            AND b.locality IS NOT DISTINCT FROM a.locality) END AS INTEGER) AS rank_in_locality
FROM sc a
"""

LOCALITY_SUMMARY_SQL = """
WITH picked AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY precinct
        ORDER BY ts DESC NULLS LAST, totalvotes DESC NULLS LAST, biden DESC NULLS LAST,
                 trump DESC NULLS LAST, locality ASC NULLS LAST) AS rn
    FROM tally_feed WHERE precinct IS NOT NULL) WHERE rn = 1
)
SELECT locality, count(*) AS n_precincts,
  CAST(sum(totalvotes) AS BIGINT) AS totalvotes, CAST(sum(biden) AS BIGINT) AS biden,
  CAST(sum(trump) AS BIGINT) AS trump,
  CAST(count(*) FILTER (WHERE biden > trump) AS BIGINT) AS won_biden,
  CAST(count(*) FILTER (WHERE trump > biden) AS BIGINT) AS won_trump,
  CASE WHEN sum(biden) > sum(trump) THEN 'Biden' WHEN sum(trump) > sum(biden) THEN 'Trump'
       ELSE 'Tied' END AS leader
FROM picked GROUP BY locality
"""

NORMALISED_LATEST_WINNERS_SQL = f"""
WITH facts AS (
  SELECT DISTINCT precinct, ts, id, totalvotes, biden, trump, filestamp
  FROM tally_feed WHERE geo IS NOT NULL AND length(geo) > 0
), dim AS (
  SELECT DISTINCT precinct, geo, locality, state
  FROM tally_feed WHERE geo IS NOT NULL AND length(geo) > 0
), picked AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY precinct
        ORDER BY ts DESC NULLS LAST, totalvotes DESC NULLS LAST, biden DESC NULLS LAST,
                 trump DESC NULLS LAST) AS rn
    FROM facts WHERE precinct IS NOT NULL) WHERE rn = 1
)
SELECT p.precinct, (SELECT min(d.locality) FROM dim d WHERE d.precinct = p.precinct) AS locality,
  {_WINNER} AS winner, {_PCT} AS winning_pct, totalvotes
FROM picked p
"""

"""Point lookups: one precinct, one time, one candidate or one day.

Each lookup filters the all-entity report it comes from, after any ranking,
so a rank is always the rank among all precincts.  Filters on the precinct
or time reach the Parquet scan where the report allows it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptally.functions import ntz
from snaptally.operators import latest, series


def winner_of(feed: DataFrame, precinct: str) -> DataFrame:
    """Leader, share and total of one precinct at its latest row (no row if unknown)."""
    rows = feed.where(F.col("precinct") == precinct)
    return latest.precinct_winner(rows).select("winner", "winning_pct", "totalvotes")


def rank_of(feed: DataFrame, precinct: str) -> DataFrame:
    """Overall rank of one precinct's latest rows among all precincts."""
    return latest.rank_overall(feed).where(F.col("precinct") == precinct).select("ranking")


def locality_rank_of(feed: DataFrame, precinct: str) -> DataFrame:
    """Rank of one precinct's latest rows within its locality."""
    return latest.rank_in_locality(feed).where(F.col("precinct") == precinct).select("ranking")


def history_of(feed: DataFrame, precinct: str) -> DataFrame:
    """One precinct's reported history in time order."""
    return (feed.where(F.col("precinct") == precinct)
            .select("ts", "totalvotes", "biden", "trump").orderBy("ts"))


def candidate_votes(feed: DataFrame, candidate: str) -> DataFrame:
    """One candidate's feed-wide sum per snapshot time, in time order."""
    label = latest.candidate_column(candidate)[0]
    return (series.candidate_series(feed).where(F.col("candidate") == label)
            .select("ts", "votes").orderBy("ts"))


def won_by(feed: DataFrame, candidate: str) -> DataFrame:
    """Precincts one candidate leads at their latest row, largest margin first."""
    return latest.precincts_won(feed, [candidate]).orderBy("position") \
        .select("precinct", "diff", "winner_votes")


def won_count_of(feed: DataFrame, candidate: str) -> DataFrame:
    """How many precincts one candidate leads at their latest row."""
    label = latest.candidate_column(candidate)[0]
    return latest.precincts_won_count(feed).where(F.col("candidate") == label).select("n_won")


def full_lead_of(feed: DataFrame, candidate: str) -> DataFrame:
    """Precincts that one candidate leads in every one of their rows."""
    label = latest.candidate_column(candidate)[0]
    return latest.precincts_full_lead(feed).where(F.col("candidate") == label).select("precinct")


def leaderboard_at(feed: DataFrame, t: _dt.datetime, category: str) -> DataFrame:
    """Precincts reported at exactly ``t``, ascending by the category's votes."""
    rows = feed.where(F.col("ts") == ntz(t))
    return latest.snapshot_leaderboard(rows, [category]).orderBy("position").select("precinct")


def gain_at(feed: DataFrame, t: _dt.datetime) -> DataFrame:
    """Gain, seconds and ratio since the previous snapshot at any time ``t``."""
    return series.gain_delta(feed, [t]).where(F.col("probe_ts") == ntz(t)) \
        .select("gain", "delta_seconds", "ratio")


def votes_on(feed: DataFrame, day: _dt.date, first: _dt.date = _dt.date(2020, 11, 3),
             last: _dt.date = _dt.date(2020, 11, 11)) -> DataFrame:
    """Votes added on one day of the count; a day outside the range is refused."""
    if not first <= day <= last:
        raise ValueError(f"day {day} is outside the count's range {first} to {last}")
    return series.votes_per_day(feed, first, last).where(F.col("day") == F.lit(day)) \
        .select("biden", "trump", "totalvotes")

"""Read-only reports over the raw feed, one job per report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snaptally.operators import approx, counting, forecast, latest, normalize, quality, rollups, series
from snaptally.sources import read_feed, read_requests


def _feed(spark: SparkSession, base: str) -> DataFrame:
    return read_feed(spark, base)


# Normalisation views (read-only forms; the writing job is in plans.loading).
def clean_feed(spark, base):
    """Distinct feed rows that carry a geo code."""
    return normalize.clean_feed(_feed(spark, base))


# Latest state and rankings.
def latest_snapshot(spark, base):
    """Each precinct's rows at its latest snapshot time."""
    return latest.latest_rows(_feed(spark, base))


def precinct_winner(spark, base):
    """Latest leader, share and total of every precinct."""
    return latest.precinct_winner(_feed(spark, base))


def rank_overall(spark, base):
    """Rank of every latest row by total votes."""
    return latest.rank_overall(_feed(spark, base))


def rank_in_locality(spark, base):
    """Rank of every latest row by total votes within its locality."""
    return latest.rank_in_locality(_feed(spark, base))


def precincts_won(spark, base):
    """Precincts each candidate leads at their latest row, by margin."""
    return latest.precincts_won(_feed(spark, base))


def precincts_won_count(spark, base):
    """Number of latest rows each candidate leads."""
    return latest.precincts_won_count(_feed(spark, base))


def precincts_full_lead(spark, base):
    """Precincts a candidate led in every report."""
    return latest.precincts_full_lead(_feed(spark, base))


def earliest_over_threshold(spark, base, threshold: int = 1000):
    """First row whose total exceeds the threshold."""
    return latest.earliest_over_threshold(_feed(spark, base), threshold)


def snapshot_leaderboard(spark, base):
    """Per snapshot and category, precincts in ascending order of votes."""
    return latest.snapshot_leaderboard(_feed(spark, base))


def precinct_scorecard(spark, base):
    """Latest leader, share, total and both ranks per precinct."""
    return latest.precinct_scorecard(_feed(spark, base))


def locality_summary(spark, base):
    """Per-locality totals, precincts won and leader at the latest rows."""
    return latest.locality_summary(_feed(spark, base))


def normalised_latest_winners(spark, base):
    """Latest leaders computed from the normalised fact and dimension tables."""
    feed = _feed(spark, base)
    return latest.normalised_latest_winners(normalize.snapshot_facts(feed),
                                            normalize.precinct_dimension(feed))


# Roll-ups by name class.
def class_result_township(spark, base):
    """Roll-up of precincts named like a township."""
    return rollups.class_result(_feed(spark, base), "township", "Township")


def class_result_borough(spark, base):
    """Roll-up of precincts named like a borough."""
    return rollups.class_result(_feed(spark, base), "borough", "Borough")


def class_result_ward(spark, base):
    """Roll-up of precincts named like a ward."""
    return rollups.class_result(_feed(spark, base), "ward", "Ward")


def class_results(spark, base):
    """All three name-class roll-ups in one pass."""
    return rollups.class_results(_feed(spark, base))


# Time series.
def precinct_series(spark, base):
    """Every precinct's reported history in time order."""
    return series.precinct_series(_feed(spark, base))


def candidate_series(spark, base):
    """Each candidate's feed-wide sum per snapshot."""
    return series.candidate_series(_feed(spark, base))


def gain_delta(spark, base, probes=None):
    """Gain, seconds and ratio since the previous snapshot at each probe."""
    return series.gain_delta(_feed(spark, base), probes)


def gain_ratio(spark, base):
    """Votes gained per second at each snapshot."""
    return series.gain_ratio(_feed(spark, base))


def rank_timestamps(spark, base):
    """Snapshot times ranked by votes gained per second."""
    return series.rank_timestamps(_feed(spark, base))


def daily_close(spark, base):
    """Last snapshot time of each date."""
    return series.daily_close(_feed(spark, base))


def votes_per_day(spark, base):
    """Votes added per day of the count."""
    return series.votes_per_day(_feed(spark, base))


def votes_per_interval(spark, base, width_seconds: int = 3600):
    """Votes added per fixed time bucket."""
    return series.votes_per_interval(_feed(spark, base), width_seconds)


def locality_series(spark, base):
    """Per locality and snapshot, summed counts."""
    return series.locality_series(_feed(spark, base))


def total_regressions(spark, base):
    """Snapshots whose feed-wide total fell."""
    return series.total_regressions(_feed(spark, base))


def regression_attribution(spark, base):
    """Precincts explaining each fall of the feed-wide total."""
    return series.regression_attribution(_feed(spark, base))


def locality_regression_attribution(spark, base):
    """Localities explaining each fall of the feed-wide total."""
    return series.locality_regression_attribution(_feed(spark, base))


def precinct_completeness(spark, base):
    """Share of each precinct's final total reported at every report."""
    return series.precinct_completeness(_feed(spark, base))


def precinct_gains(spark, base):
    """Per-report changes of each precinct's counters."""
    return series.precinct_gains(_feed(spark, base))


def precinct_regressions(spark, base):
    """Precinct reports where a counter fell."""
    return series.precinct_regressions(_feed(spark, base))


def lead_changes(spark, base):
    """Reports at which a precinct's leader changed."""
    return series.lead_changes(_feed(spark, base))


def snapshot_totals_carried(spark, base):
    """Feed-wide totals with missing precincts carried forward."""
    return series.snapshot_totals_carried(_feed(spark, base))


def snapshot_coverage(spark, base):
    """Completeness of each snapshot."""
    return series.snapshot_coverage(_feed(spark, base))


def stale_precincts(spark, base):
    """Precincts that stopped reporting before the last snapshot."""
    return series.stale_precincts(_feed(spark, base))


# Quality checks.
def dependency_violations(spark, base):
    """Determinants of the stated dependencies with several dependents."""
    return quality.dependency_violations(_feed(spark, base))


def primary_key_violations(spark, base):
    """NULL or repeated precinct keys of the dimension."""
    return quality.primary_key_violations(_feed(spark, base))


def foreign_key_violations(spark, base):
    """Fact insert requests without a dimension parent."""
    return quality.foreign_key_violations(_feed(spark, base),
                                          read_requests(spark, base, "fact_inserts"))


def check_totals_cover_parts(spark, base):
    """'TRUE' when no row's total is below its two candidates."""
    return quality.check_totals_cover_parts(_feed(spark, base))


def check_time_range(spark, base):
    """'TRUE' when every row lies within the count's range."""
    return quality.check_time_range(_feed(spark, base))


def check_monotone_across_pivot(spark, base):
    """'TRUE' when no counter fell across the pivot time."""
    return quality.check_monotone_across_pivot(_feed(spark, base))


def pivot_violations(spark, base):
    """Precinct counters failing the pivot check."""
    return quality.pivot_violations(_feed(spark, base))


def two_candidate_rows(spark, base):
    """Rows with no third-party votes."""
    return quality.two_candidate_rows(_feed(spark, base))


def locality_turnout_curve(spark, base):
    """Votes reported so far per locality and snapshot, and their share of the final total."""
    return counting.locality_turnout_curve(_feed(spark, base))


def late_count_shift(spark, base):
    """How votes counted after election night split, and whether they changed the leader."""
    return counting.late_count_shift(_feed(spark, base))


def safe_call_times(spark, base):
    """When each locality's and the whole feed's winner could not change any more."""
    return counting.safe_call_times(_feed(spark, base))


def snapshot_at(spark, base, t=None):
    """All rows of one snapshot time."""
    feed = _feed(spark, base)
    return quality.snapshot_at(feed) if t is None else quality.snapshot_at(feed, t)


def cleaning_audit(spark, base):
    """Rows removed by cleaning, by reason."""
    return quality.cleaning_audit(_feed(spark, base))


# Approximate answers.
def approx_latest_total_quantiles(spark, base):
    """Approximate quantiles of latest precinct totals per locality."""
    return approx.approx_latest_total_quantiles(_feed(spark, base))


def approx_distinct_precincts_per_snapshot(spark, base):
    """Approximate distinct precincts per snapshot (exact when small)."""
    return approx.approx_distinct_precincts_per_snapshot(_feed(spark, base))


def approx_percent_rank(spark, base):
    """Percentile position of each precinct's latest total."""
    return approx.approx_percent_rank(_feed(spark, base))


# Forecasts and anomaly scores.
def turnout_forecast_by_locality(spark, base):
    """Forecast of each locality's final total from its growth so far."""
    return forecast.turnout_forecast_by_locality(_feed(spark, base))


def projected_final_margin(spark, base):
    """Projected final share and margin of precincts still counting."""
    return forecast.projected_final_margin(_feed(spark, base))


def snapshot_anomaly_scores(spark, base):
    """Anomaly scores of snapshot gains and precinct report changes."""
    return forecast.snapshot_anomaly_scores(_feed(spark, base))


#: Every report of this module; a full refresh writes them all.
REPORTS = (
    clean_feed, latest_snapshot, precinct_winner, rank_overall, rank_in_locality, precincts_won,
    precincts_won_count, precincts_full_lead, earliest_over_threshold, snapshot_leaderboard,
    precinct_scorecard, locality_summary, normalised_latest_winners, class_result_township,
    class_result_borough, class_result_ward, class_results, precinct_series, candidate_series,
    gain_delta, gain_ratio, rank_timestamps, daily_close, votes_per_day, votes_per_interval,
    locality_series, total_regressions, regression_attribution, locality_regression_attribution,
    precinct_completeness, precinct_gains, precinct_regressions, lead_changes,
    snapshot_totals_carried, snapshot_coverage, stale_precincts, dependency_violations,
    primary_key_violations, foreign_key_violations, check_totals_cover_parts, check_time_range,
    check_monotone_across_pivot, pivot_violations, two_candidate_rows, snapshot_at,
    cleaning_audit, approx_latest_total_quantiles, approx_distinct_precincts_per_snapshot,
    approx_percent_rank, turnout_forecast_by_locality, projected_final_margin,
    snapshot_anomaly_scores, locality_turnout_curve, late_count_shift, safe_call_times,
)

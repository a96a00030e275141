"""Hand-checked answers on a tiny feed built here.

Four precincts in two localities over four snapshots: a precinct whose
total falls after midnight (Cedar), one with a 0-0 first report and a later
drop (Birch), a permanent tie (Cedar), and one with an empty geo whose total
is below its two candidates (Edwards, whose name contains 'ward').
"""

from __future__ import annotations

import datetime as dt

import pytest

from snaptally.operators import latest, normalize, series
from snaptally.spec import FEED_SCHEMA

T1 = dt.datetime(2020, 11, 3, 22, 0)
T2 = dt.datetime(2020, 11, 4, 10, 0)
T3 = dt.datetime(2020, 11, 5, 0, 0)
T4 = dt.datetime(2020, 11, 5, 12, 0)

ROWS = [
    ("Alder Township", "North", "g1", T1, 10, 6, 3),
    ("Alder Township", "North", "g1", T2, 100, 60, 35),
    ("Alder Township", "North", "g1", T3, 150, 90, 55),
    ("Alder Township", "North", "g1", T4, 160, 95, 60),
    ("Birch Borough", "North", "g2", T1, 0, 0, 0),
    ("Birch Borough", "North", "g2", T2, 120, 40, 70),
    ("Birch Borough", "North", "g2", T3, 210, 80, 120),
    ("Birch Borough", "North", "g2", T4, 160, 60, 95),
    ("Cedar Ward", "South", "g3", T1, 20, 10, 10),
    ("Cedar Ward", "South", "g3", T2, 100, 50, 50),
    ("Cedar Ward", "South", "g3", T3, 100, 50, 50),
    ("Cedar Ward", "South", "g3", T4, 90, 45, 45),
    ("Edwards TWP", "South", "", T2, 5, 2, 4),
]


@pytest.fixture(scope="module")
def feed(spark):
    data = [(str(i), ts, "PA", loc, p, geo, tv, b, t, f"snap_{i}.json")
            for i, (p, loc, geo, ts, tv, b, t) in enumerate(ROWS)]
    return spark.createDataFrame(data, FEED_SCHEMA)


def by_precinct(df, *cols):
    return {r["precinct"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_normalisation_counts(feed):
    assert normalize.clean_feed(feed).count() == 12
    assert normalize.precinct_dimension(feed).count() == 3
    assert normalize.snapshot_facts(feed).count() == 12


def test_winners(feed):
    got = by_precinct(latest.precinct_winner(feed), "winner", "winning_pct")
    assert got == {"Alder Township": ("Biden", 59.375), "Birch Borough": ("Trump", 59.375),
                   "Cedar Ward": ("Tied", 50.0), "Edwards TWP": ("Trump", 80.0)}


def test_ranks(feed):
    assert by_precinct(latest.rank_overall(feed), "ranking") == {
        "Alder Township": (1,), "Birch Borough": (1,), "Cedar Ward": (3,), "Edwards TWP": (4,)}
    assert by_precinct(latest.rank_in_locality(feed), "ranking") == {
        "Alder Township": (1,), "Birch Borough": (1,), "Cedar Ward": (1,), "Edwards TWP": (2,)}


def test_leads(feed):
    counts = {r["candidate"]: r["n_won"] for r in latest.precincts_won_count(feed).collect()}
    assert counts == {"Biden": 1, "Trump": 2}
    full = {(r["candidate"], r["precinct"]) for r in latest.precincts_full_lead(feed).collect()}
    assert full == {("Biden", "Alder Township"), ("Trump", "Edwards TWP")}
    won = latest.precincts_won(feed).where("candidate = 'Trump'").orderBy("position").collect()
    assert [r["precinct"] for r in won] == ["Birch Borough", "Edwards TWP"]


def test_earliest_over_threshold(feed):
    row = latest.earliest_over_threshold(feed, 120).collect()
    assert [(r["precinct"], r["ts"]) for r in row] == [("Birch Borough", T3)]


def test_gains_and_ranked_times(feed):
    got = {r["probe_ts"]: (r["gain"], r["delta_seconds"])
           for r in series.gain_delta(feed, [dt.datetime(2020, 11, 4, 11, 0)]).collect()}
    assert got == {T1: (None, None), T2: (295, 43200), T3: (135, 50400), T4: (-50, 43200),
                   dt.datetime(2020, 11, 4, 11, 0): (None, 3600)}
    ranks = {r["ts"]: r["ranking"] for r in series.rank_timestamps(feed).collect()}
    assert ranks == {T1: 4, T2: 1, T3: 2, T4: 3}


def test_votes_per_day(feed):
    got = {r["day"].day: (r["biden"], r["trump"], r["totalvotes"])
           for r in series.votes_per_day(feed).collect()}
    assert got == {3: (0, 0, 0), 4: (136, 146, 295), 5: (48, 41, 85)}


def test_regressions(feed):
    regs = series.total_regressions(feed).collect()
    assert [(r["ts"], r["total"], r["prev_total"], r["drop"]) for r in regs] == [(T4, 410, 460, 50)]
    att = {r["precinct"]: r["change"] for r in series.regression_attribution(feed).collect()}
    assert att == {"Birch Borough": -50, "Cedar Ward": -10}
    lead = {(r["precinct"], r["ts"]): (r["prev_leader"], r["leader"])
            for r in series.lead_changes(feed).collect()}
    assert lead == {("Birch Borough", T2): ("Tied", "Trump")}


def test_point_lookups(feed):
    from snaptally.operators import lookups as LK
    assert [tuple(r) for r in LK.winner_of(feed, "Cedar Ward").collect()] == [("Tied", 50.0, 90)]
    assert LK.winner_of(feed, "Nowhere").count() == 0
    assert [r[0] for r in LK.rank_of(feed, "Cedar Ward").collect()] == [3]
    assert [r[0] for r in LK.locality_rank_of(feed, "Edwards TWP").collect()] == [2]
    assert [r["totalvotes"] for r in LK.history_of(feed, "Birch Borough").collect()] == \
        [0, 120, 210, 160]
    assert [r["votes"] for r in LK.candidate_votes(feed, "biden").collect()] == [16, 152, 220, 200]
    assert [r["precinct"] for r in LK.won_by(feed, "Trump").collect()] == \
        ["Birch Borough", "Edwards TWP"]
    assert [r[0] for r in LK.leaderboard_at(feed, T4, "ALL").collect()] == \
        ["Cedar Ward", "Alder Township", "Birch Borough"]
    assert [tuple(r) for r in LK.gain_at(feed, dt.datetime(2020, 11, 4, 11, 0)).collect()] == \
        [(None, 3600, None)]
    assert [tuple(r) for r in LK.votes_on(feed, dt.date(2020, 11, 4)).collect()] == [(136, 146, 295)]
    with pytest.raises(ValueError):
        LK.votes_on(feed, dt.date(2020, 11, 12))
    with pytest.raises(ValueError):
        LK.candidate_votes(feed, "Hawkins")

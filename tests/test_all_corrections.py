"""All correction batches in sequence equal a plain replay in Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from snaptally.operators import history as H
from snaptally.operators.normalize import snapshot_facts
from snaptally.plans import corrections as P
from snaptally.sources import read_feed, read_requests
from snaptally.spec import  REQUEST_SCHEMAS

FIRST, LAST = dt.datetime(2020, 11, 3), dt.datetime(2020, 11, 11, 23, 59, 59)


def corrected(spark, base):
    return P.apply_batches(read_feed(spark, base),
                           {batch: read_requests(spark, base, batch) for batch in P.BATCHES})


def rows(df):
    return Counter(map(tuple, df.collect()))


FEED = "ts timestamp_ntz, precinct string, geo string, totalvotes long, biden long, trump long"


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    """A made-up feed of three precincts, and requests that build on one another."""
    from snaptally.spec import FEED_SCHEMA

    base = str(tmp_path_factory.mktemp("small"))
    at = lambda hour: dt.datetime(2020, 11, 4, hour)
    feed = [("1", at(1), "PA", "L", "p", "g", 10, 5, 5, "f"), ("2", at(2), "PA", "L", "p", "g", 20, 12, 8, "f"),
            ("3", at(1), "PA", "L", "q", "g", 7, 3, 4, "f"), ("4", at(1), "PA", "L", "r", "g", 9, 1, 8, "f")]
    requests = {
        "precinct_inserts": [(1, "new", "g", "L", "PA")],
        "precinct_deletes": [(2, "q")],
        "precinct_updates": [(3, "q", "q2", "g", "L", "PA"), (4, "new", "newer", "g", "L", "PA")],
        "fact_inserts": [(5, "new", at(3), "5", 1, 1, 0, "f"), (6, "newer", at(3), "6", 1, 1, 0, "f"),
                         (7, "q", at(3), "7", 1, 1, 0, "f")],
        "fact_deletes": [(8, "p", at(2)), (9, "q", at(1))],
        "fact_updates": [(10, "newer", at(3), "newer", at(4), "10", 5, 2, 3, "f"),
                         (11, "r", at(1), "r", at(1), "4", 9, 1, 8, "f")]}
    spark.createDataFrame(feed, FEED_SCHEMA).write.parquet(f"{base}/tally_feed.parquet")
    for name, schema in REQUEST_SCHEMAS.items():
        spark.createDataFrame(requests.get(name, []), schema).write.parquet(f"{base}/{name}.parquet")
    return base


def test_each_batch_sees_what_the_last_one_left(spark, small):
    """A fact may name a renamed new precinct, but neither its old name nor a deleted one."""
    got = corrected(spark, small)
    assert {(r["request_id"], r["reason"]) for r in got["rejected"].collect()} == {
        (5, "no_parent"), (7, "no_parent")}
    facts = {(r["id"], r["precinct"]) for r in H.final_facts(got["states"]).collect()}
    assert facts == {("1", "p"), ("3", None), ("4", "r"), ("10", "newer")}


def test_facts_are_restored_as_of_any_request(spark, small):
    states = P.fact_history(spark, small)
    ids = lambda batch, request: sorted(
        (r["id"], r["precinct"]) for r in H.facts_as_of(states, batch, request).collect())
    start = [("1", "p"), ("2", "p"), ("3", "q"), ("4", "r")]
    assert ids("precinct_inserts", 1) == ids("precinct_deletes", 1) == start
    after = [("1", "p"), ("2", "p"), ("3", None), ("4", "r")]
    assert ids("precinct_deletes", 2) == ids("precinct_updates", 99) == after
    assert ids("fact_inserts", 6) == sorted([*after, ("6", "newer")])
    assert ids("fact_deletes", 8) == [("1", "p"), ("3", None), ("4", "r"), ("6", "newer")]
    assert ids("fact_updates", 10) == [("1", "p"), ("10", "newer"), ("3", None), ("4", "r")]
    assert H.facts_as_of(states, "fact_updates", 99).exceptAll(H.final_facts(states)).count() == 0
    # an update that changes no value still ends a state
    assert states.where("to_request = 11").count() == states.where("from_request = 11").count() == 1
    with pytest.raises(ValueError):
        H.facts_as_of(states, "vote_moves", 1)


def test_impact_lists_changed_precincts(spark, small):
    got = {r["precinct"]: r for r in P.correction_impact(spark, small).collect()}
    assert set(got) == {"p", "q", "newer"}
    assert (got["p"]["leader_before"], got["p"]["leader_after"], got["p"]["leader_changed"]) == (
        "Biden", "Tied", True)
    assert got["q"]["leader_after"] is None and got["newer"]["totalvotes_before"] is None
    facts = snapshot_facts(read_feed(spark, small))
    assert H.correction_impact(facts, facts.union(facts)).count() == 0

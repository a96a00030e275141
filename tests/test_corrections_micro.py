"""Correction rules on requests built here, with hand-checked outcomes."""

from __future__ import annotations

import datetime as dt

import pytest

from snaptally.operators import corrections as C
from snaptally.operators.normalize import precinct_dimension, snapshot_facts
from snaptally.spec import FEED_SCHEMA, REQUEST_SCHEMAS

T1 = dt.datetime(2020, 11, 4, 10, 0)
T2 = dt.datetime(2020, 11, 5, 10, 0)


@pytest.fixture(scope="module")
def feed(spark):
    rows = [
        ("1", T1, "PA", "North", "Alder", "g1", 100, 60, 35, "a.json"),
        ("2", T2, "PA", "North", "Alder", "g1", 150, 90, 55, "b.json"),
        ("3", T1, "PA", "North", "Birch", "g2", 120, 40, 70, "a.json"),
        ("4", T2, "PA", "North", "Birch", "g2", 200, 80, 110, "b.json"),
        ("5", T1, "PA", "South", "Cedar", "", 20, 10, 10, "a.json"),
    ]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def reasons(outcomes):
    return {r["request_id"]: r["reason"] for r in outcomes.collect()}


def test_vote_moves(spark, feed):
    req = spark.createDataFrame([
        (1, "Alder", T1, "Trump", 10),      # accepted: moves at T1 and T2
        (2, "Alder", T2, "Biden", 5),       # same precinct, higher id: conflict
        (3, "Birch", T1, "Hawkins", 1),     # wrong_candidate
        (4, "Birch", T1, "trump", 0),       # vote_num_not_positive
        (5, "Nowhere", T1, "Biden", 1),     # unknown_precinct
        (6, "Birch", dt.datetime(2020, 11, 6), "Biden", 1),  # unknown_timestamp
        (7, "Birch", T1, "BIDEN", 41),      # not_enough_votes (Birch has 40)
        (7, "Birch", T1, "BIDEN", 41),      # a resubmitted copy counts once
    ], REQUEST_SCHEMAS["vote_moves"])
    res = C.move_votes(feed, req)
    assert reasons(res.outcomes) == {1: None, 2: "conflict", 3: "wrong_candidate",
                                     4: "vote_num_not_positive", 5: "unknown_precinct",
                                     6: "unknown_timestamp", 7: "not_enough_votes"}
    alder = {r["ts"]: (r["totalvotes"], r["biden"], r["trump"])
             for r in res.table.where("precinct = 'Alder'").collect()}
    assert alder == {T1: (100, 70, 25), T2: (150, 100, 45)}
    assert res.table.count() == feed.count()


def test_fact_inserts_and_updates(spark, feed):
    facts, dim = snapshot_facts(feed), precinct_dimension(feed)
    keys = dim.select("precinct").distinct()
    ins = spark.createDataFrame([
        (1, "Alder", T1, "9", 10, 5, 5, "c.json"),                          # accepted, key repeats
        (2, "Alder", dt.datetime(2020, 11, 12), "9", 10, 5, 5, "c.json"),   # bad_day
        (3, "Alder", T1, "9", 9, 5, 5, "c.json"),                           # short_total
        (4, "Cedar", T1, "9", 10, 5, 5, "c.json"),                          # no_parent (empty geo)
        (5, None, None, "9", None, 5, 5, "c.json"),                         # NULLs pass every rule
    ], REQUEST_SCHEMAS["fact_inserts"])
    res = C.insert_facts(facts, keys, ins)
    assert reasons(res.outcomes) == {1: None, 2: "bad_day", 3: "short_total", 4: "no_parent",
                                     5: None}
    assert res.table.count() == facts.count() + 2
    upd = spark.createDataFrame([
        (1, "Alder", T1, "Alder", T1, "new", 101, 61, 35, "d.json"),
        (2, "Alder", T1, "Alder", T1, "other", 102, 61, 35, "d.json"),      # conflict
        (3, "Birch", T2, "Nowhere", T2, "x", 1, 0, 0, "d.json"),            # no_parent
    ], REQUEST_SCHEMAS["fact_updates"])
    res = C.update_facts(facts, keys, upd)
    assert reasons(res.outcomes) == {1: None, 2: "conflict", 3: "no_parent"}
    log = res.log.collect()
    assert [(r["id"], r["new_id"], r["totalvotes"], r["request_id"]) for r in log] == \
        [("1", "new", 100, 1)]


def test_dimension_updates_and_deletes(spark, feed):
    facts, dim = snapshot_facts(feed), precinct_dimension(feed)
    upd = spark.createDataFrame([
        (1, "Alder", "Alder", "g9", "North", "PA"),     # overwrite in place: accepted
        (2, "Birch", "Alder", "g2", "North", "PA"),     # rename onto a taken key
        (3, "Birch", "Beech", "g2", "North", "PA"),     # rename away from a key with facts
        (4, "Nowhere", "Elm", "g5", "North", "PAX"),    # too_long state
        (5, "Nowhere", None, "g5", "North", "PA"),      # null_key
    ], REQUEST_SCHEMAS["precinct_updates"])
    res = C.update_dimension(dim, facts, upd)
    assert reasons(res.outcomes) == {1: None, 2: "key_taken", 3: "has_facts", 4: "too_long",
                                     5: "null_key"}
    assert {tuple(r) for r in res.table.collect()} == {("Alder", "g9", "North", "PA"),
                                                       ("Birch", "g2", "North", "PA")}
    dele = spark.createDataFrame([(1, "Birch"), (2, "Birch")], REQUEST_SCHEMAS["precinct_deletes"])
    res = C.delete_dimension(dim, facts, dele)
    assert reasons(res.outcomes) == {1: None, 2: "conflict"}
    assert {r["precinct"] for r in res.table.collect()} == {"Alder"}
    # Facts of the removed precinct stay, with precinct NULL.
    assert res.extra.where("precinct IS NULL").count() == 2
    assert [(r["precinct"], r["request_id"]) for r in res.log.collect()] == [("Birch", 1)]

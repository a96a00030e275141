"""Reports stay exact when one precinct holds a third of all rows.

The hot precinct's rows are made up for the test: the odd data set plus
copies of one precinct at existing snapshot times, with repeats and ties.
"""

from __future__ import annotations

import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from snaptally.operators import latest, series
from snaptally.plans import analytics as A
from tests.conftest import data_dir
from tests.oracle import assert_positions, assert_same, duck


@pytest.fixture(scope="module")
def hot_base():
    src = data_dir("odd")
    feed = pq.read_table(os.path.join(src, "tally_feed.parquet"))
    times = sorted({t for t in feed.column("ts").to_pylist() if t is not None})
    rnd = random.Random(11)
    n = feed.num_rows // 2
    rows = {
        "id": [str(9_000_000 + i) for i in range(n)],
        "ts": [rnd.choice(times) for _ in range(n)],
        "state": ["PA"] * n,
        "locality": [rnd.choice(["Hotland", "Hotland ", None]) for _ in range(n)],
        "precinct": ["HOT Ward 1"] * n,
        "geo": ["42999-HOT 1"] * n,
        "totalvotes": [rnd.choice([None, 0, 10, 500, 500, 9000]) for _ in range(n)],
        "biden": [rnd.choice([0, 5, 250, 250, 4000]) for _ in range(n)],
        "trump": [rnd.choice([0, 5, 250, 4000]) for _ in range(n)],
        "filestamp": ["snap_hot.json"] * n,
    }
    base = tempfile.mkdtemp(prefix="hot-key-")
    pq.write_table(pa.concat_tables([feed, pa.table(rows, schema=feed.schema)]),
                   os.path.join(base, "tally_feed.parquet"))
    return base


CASES = [
    ("latest_snapshot", A.latest_snapshot, latest.LATEST_SNAPSHOT_SQL, ()),
    ("precinct_winner", A.precinct_winner, latest.PRECINCT_WINNER_SQL, ()),
    ("rank_in_locality", A.rank_in_locality, latest.RANK_IN_LOCALITY_SQL, ()),
    ("precinct_scorecard", A.precinct_scorecard, latest.PRECINCT_SCORECARD_SQL, ()),
    ("precinct_series", A.precinct_series, series.PRECINCT_SERIES_SQL, ("position",)),
    ("snapshot_leaderboard", A.snapshot_leaderboard, latest.SNAPSHOT_LEADERBOARD_SQL,
     ("position",)),
    ("precinct_gains", A.precinct_gains, series.PRECINCT_GAINS_SQL, ()),
    ("lead_changes", A.lead_changes, series.LEAD_CHANGES_SQL, ()),
]


@pytest.mark.parametrize("name,job,sql,drop", CASES, ids=[c[0] for c in CASES])
def test_hot_precinct(spark, hot_base, name, job, sql, drop):
    assert_same(job(spark, hot_base), duck(hot_base), sql, drop=drop)


def test_hot_precinct_positions(spark, hot_base):
    con = duck(hot_base)
    assert_positions(A.precinct_series(spark, hot_base), con, series.PRECINCT_SERIES_SQL,
                     ("precinct", "ts"))
    assert_positions(A.snapshot_leaderboard(spark, hot_base), con,
                     latest.SNAPSHOT_LEADERBOARD_SQL, ("ts", "category", "votes", "precinct"))

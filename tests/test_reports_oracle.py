"""Every read-only report equals its DuckDB formulation on real and odd data."""

from __future__ import annotations

import pytest

from snaptally.operators import (latest,
                                 series)
from snaptally.plans import analytics as A
from tests.conftest import data_dir
from tests.oracle import assert_positions, duck

# Positions among rows equal in every ordering key may come in any order, so
# they are compared as a multiset of the other columns.
UNORDERED_POSITION = {"precincts_won", "snapshot_leaderboard", "precinct_series"}


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def dataset(request):
    folder = data_dir(request.param)
    return folder, duck(folder)


TIES = {
    "precincts_won": (A.precincts_won, latest.PRECINCTS_WON_SQL, ("candidate", "diff", "precinct")),
    "snapshot_leaderboard": (A.snapshot_leaderboard, latest.SNAPSHOT_LEADERBOARD_SQL,
                             ("ts", "category", "votes", "precinct")),
    "precinct_series": (A.precinct_series, series.PRECINCT_SERIES_SQL, ("precinct", "ts")),
}


@pytest.mark.parametrize("name", sorted(TIES))
def test_positions_up_to_ties(spark, dataset, name):
    folder, con = dataset
    job, sql, tie_cols = TIES[name]
    assert_positions(job(spark, folder), con, sql, tie_cols)

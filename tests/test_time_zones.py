"""Results do not depend on the session time zone: feed times are wall-clock
times without a zone, and every time constant is compared as one."""

from __future__ import annotations

from collections import Counter

import pytest

from snaptally.plans import analytics as A
from tests.conftest import data_dir

TIME_SENSITIVE = ["check_time_range", "check_monotone_across_pivot", "pivot_violations",
                  "snapshot_at", "votes_per_day", "votes_per_interval", "daily_close",
                  "turnout_forecast_by_locality", "gain_delta"]


@pytest.fixture(scope="module")
def far_east(spark):
    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    return other


@pytest.mark.parametrize("name", TIME_SENSITIVE)
def test_same_answer_in_any_session_zone(spark, far_east, name):
    base = data_dir("odd")
    here = getattr(A, name)(spark, base)
    there = getattr(A, name)(far_east, base)
    assert here.schema == there.schema
    assert Counter(map(tuple, here.collect())) == Counter(map(tuple, there.collect()))

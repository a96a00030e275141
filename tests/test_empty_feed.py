"""Every report runs on an empty feed; one-row checks keep their single row."""

from __future__ import annotations

import os
import tempfile

import pytest

from snaptally.plans import analytics as A
from snaptally.spec import FEED_SCHEMA, REQUEST_SCHEMAS
from tests.test_plans import READ_ONLY

ONE_ROW = {
    "check_totals_cover_parts": [("TRUE", 0)],
    "check_time_range": [("TRUE", 0)],
    "check_monotone_across_pivot": [("FALSE", 0)],
    "class_result_township": [("TIE", None, None, None)],
    "class_result_borough": [("TIE", None, None, None)],
    "class_result_ward": [("TIE", None, None, None)],
    "class_results": [("Township", "TIE", None, None, None), ("Borough", "TIE", None, None, None),
                      ("Ward", "TIE", None, None, None)],
    "precincts_won_count": [("Biden", 0), ("Trump", 0)],
}


@pytest.fixture(scope="module")
def empty_base(spark):
    base = tempfile.mkdtemp(prefix="empty-feed-")
    spark.createDataFrame([], FEED_SCHEMA).write.parquet(os.path.join(base, "tally_feed.parquet"))
    for kind, schema in REQUEST_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(base, f"{kind}.parquet"))
    return base


@pytest.mark.parametrize("name", READ_ONLY)
def test_report_on_empty_feed(spark, empty_base, name):
    rows = [tuple(r) for r in getattr(A, name)(spark, empty_base).collect()]
    assert sorted(rows, key=str) == sorted(ONE_ROW.get(name, []), key=str)


def _all_jobs():
    from snaptally.__main__ import available_jobs
    return sorted(n for n in available_jobs() if n not in READ_ONLY)

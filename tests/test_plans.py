"""Physical plans: built-in expressions only, filters and columns pushed to
the Parquet scan, no whole-feed window in one partition."""

from __future__ import annotations

import re

import pytest

from snaptally.plans import analytics as A
from tests.conftest import data_dir

READ_ONLY = [name for name in dir(A) if not name.startswith("_") and callable(getattr(A, name))
             and name not in ("DataFrame", "SparkSession", "read_feed", "read_requests")]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_in_reports(spark, name):
    plan = plan_of(getattr(A, name)(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_snapshot_filter_reaches_scan(spark):
    plan = plan_of(A.snapshot_at(spark, data_dir("sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(ts,", plan)


def test_columns_are_pruned(spark):
    plan = plan_of(A.class_results(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("filestamp" not in s and "geo" not in s for s in schemas)


def _depth(line: str) -> int:
    m = re.search(r"[A-Za-z]", line)
    return m.start() if m else 0


@pytest.mark.parametrize("name", READ_ONLY)
def test_only_aggregates_reach_a_single_partition(spark, name):
    """Every path from a single-partition exchange down to a file scan
    passes through an aggregate: raw rows are never gathered in one task."""
    lines = plan_of(getattr(A, name)(spark, data_dir("sf0.001"))).split("\n")
    for i, line in enumerate(lines):
        if "Scan parquet" not in line and "FileScan" not in line:
            continue
        depth, seen_aggregate = _depth(line), False
        for above in reversed(lines[:i]):
            d = _depth(above)
            if d >= depth:
                continue
            depth = d
            if "Aggregate" in above:
                seen_aggregate = True
            if "Exchange SinglePartition" in above:
                assert seen_aggregate, f"raw rows gathered in one task in {name}: {above.strip()}"
                seen_aggregate = False


def test_latest_rows_combine_map_side(spark):
    """A hot precinct is reduced before the shuffle: partial max, no window."""
    plan = plan_of(A.latest_snapshot(spark, data_dir("sf0.001")))
    assert "partial_max(ts" in plan
    assert "Window" not in plan


def test_locality_rank_counts_values_not_rows(spark):
    """A hot locality is ranked through a per-value histogram (partial count)."""
    plan = plan_of(A.rank_in_locality(spark, data_dir("sf0.001")))
    assert "partial_count(" in plan


def test_leaderboard_rows_are_not_shuffled_for_their_offsets(spark):
    """The offsets are few, so they go to the rows, whatever the planner thinks of their size."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        plan = plan_of(A.snapshot_leaderboard(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set(key, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan

"""Repeated rows and keys are found by hashes and then compared in full."""

import pytest

from snaptally.functions import counted_rows, distinct_rows, rows_not_in, rows_with_keys, split_repeats
from snaptally.operators.corrections import multiset_mismatch

ROWS = [("a", 1), ("a", 1), ("a", None), ("a", None), (None, 1), ("b", 2), ("b", 3), (None, None)]


def bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, "k string, v int")


def test_only_repeated_rows_are_compared(rows):
    alone, others = split_repeats(rows)
    assert bag(others) == sorted(ROWS[:4], key=repr)
    assert bag(alone) == sorted(ROWS[4:], key=repr)
    _, sharing = split_repeats(rows, ["k"])
    assert bag(sharing) == sorted(ROWS, key=repr)


@pytest.mark.parametrize("max_hashes", [0, 100])
def test_distinct_and_counted_rows(rows, max_hashes):
    assert bag(distinct_rows(rows, max_hashes)) == sorted(set(ROWS), key=repr)
    assert bag(counted_rows(rows, "n", max_hashes)) == \
        sorted(((*r, ROWS.count(r)) for r in set(ROWS)), key=repr)


@pytest.mark.parametrize("max_hashes", [0, 100])
def test_rows_with_keys(spark, rows, max_hashes):
    keys = spark.createDataFrame([("b", 2), ("a", None), ("c", 1)], "k string, v int")
    assert bag(rows_with_keys(rows, keys, max_hashes)) == [("b", 2)]


@pytest.mark.parametrize("max_hashes", [0, 100])
def test_rows_not_in(spark, rows, max_hashes):
    table = spark.createDataFrame([("a", None), ("b", 2), (None, None), ("c", 1)], "k string, v int")
    assert bag(rows_not_in(rows.distinct(), table, max_hashes)) == \
        sorted([("a", 1), (None, 1), ("b", 3)], key=repr)


def test_mismatch_counts_copies(spark, rows):
    other = spark.createDataFrame([*ROWS[1:], ("b", 3), ("c", 4)], "k string, v int")
    assert multiset_mismatch(rows, rows, ["k", "v"]).first()["mismatched"] == 0
    assert multiset_mismatch(rows, other, ["k", "v"]).first()["mismatched"] == 3

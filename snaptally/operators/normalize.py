"""Cleaning and normalisation of the raw feed.

The raw feed repeats each precinct's attributes on every snapshot row.  The
clean feed drops exact repeats and rows without a geo code; from it come the
precinct dimension (attributes) and the snapshot facts (measurements).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptally.functions import distinct_rows
from snaptally.spec import DIM_COLUMNS, FACT_COLUMNS


def has_geo(geo: str = "geo"):
    """Rows whose geo is neither NULL nor the empty string."""
    return F.col(geo).isNotNull() & (F.length(F.col(geo)) > 0)


def clean_feed(feed: DataFrame) -> DataFrame:
    """Distinct feed rows (all columns, NULL equal to NULL) that carry a geo."""
    return distinct_rows(feed.where(has_geo()))


def precinct_dimension(feed: DataFrame) -> DataFrame:
    """Distinct (precinct, geo, locality, state) tuples of the clean feed."""
    return feed.where(has_geo()).select(*DIM_COLUMNS).distinct()


def snapshot_facts(feed: DataFrame) -> DataFrame:
    """Distinct measurement tuples of the clean feed; facts have no unique key."""
    return distinct_rows(feed.where(has_geo()).select(*FACT_COLUMNS))


def dimension_keys(feed: DataFrame) -> DataFrame:
    """Distinct precinct values of the clean feed (the dimension's keys)."""
    return feed.where(has_geo()).select("precinct").distinct()


CLEAN_FEED_SQL = """
SELECT DISTINCT * FROM tally_feed WHERE geo IS NOT NULL AND length(geo) > 0
"""

PRECINCT_DIMENSION_SQL = """
SELECT DISTINCT precinct, geo, locality, state
FROM tally_feed WHERE geo IS NOT NULL AND length(geo) > 0
"""

SNAPSHOT_FACTS_SQL = """
SELECT DISTINCT precinct, ts, id, totalvotes, biden, trump, filestamp
FROM tally_feed WHERE geo IS NOT NULL AND length(geo) > 0
"""

LOAD_FEED_SQL = """
SELECT *, CAST(ts AS DATE) AS day FROM tally_feed
"""

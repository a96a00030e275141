"""Streaming jobs over a base folder: the feed file there is the stream source.

Each job runs its query until the data present is processed (an
``availableNow`` trigger), then returns the table it maintains.  Pointed at
a landing folder with a longer-running trigger, the same queries keep the
tables current as new files arrive.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from snaptally.session import source_key, stable_root
from snaptally.sources import stream_table, table_path
from snaptally.streaming import feed_stream as FS


def _paths(spark: SparkSession, base: str, name: str) -> FS.StreamPaths:
    """State and progress, kept for each source folder so that a later run resumes."""
    return FS.StreamPaths(os.path.join(stable_root(spark), "snaptally", "streams",
                                       source_key(base), name))


def _source(spark: SparkSession, base: str, paths: FS.StreamPaths) -> DataFrame:
    """The feed as a stream; new rows must come as new files.

    A stream knows the files it has read by their paths.  Rows added by
    replacing such a file would be passed over, so that is an error.
    """
    files = spark.read.format("binaryFile").load(table_path(base, "tally_feed")) \
        .select("path", "length", "modificationTime")
    try:
        known = spark.read.schema(files.schema).parquet(paths.table("files"))
    except AnalysisException:
        known = spark.createDataFrame([], files.schema)
    before = known.select("path", F.struct("length", "modificationTime").alias("before"))
    changed = files.join(before, "path").where(
        F.struct("length", "modificationTime") != F.col("before")).first()
    if changed is not None:
        raise RuntimeError(f"{changed['path']} has changed since the stream read it; "
                           "put new rows into new files, or start with a new state folder")
    files.join(known, "path", "left_anti").coalesce(1).write.mode("append") \
        .parquet(paths.table("files"))
    return stream_table(spark, base)


def stream_latest_state(spark: SparkSession, base: str) -> DataFrame:
    """Each precinct's latest row, maintained from the streamed feed."""
    p = _paths(spark, base, "latest_state")
    FS.latest_state(_source(spark, base, p), p)
    return FS.read_latest_state(spark, p)


def stream_clean_feed(spark: SparkSession, base: str) -> DataFrame:
    """The clean feed, built by a streaming dedup."""
    p = _paths(spark, base, "clean_rows")
    FS.clean_feed(_source(spark, base, p), p)
    return FS.read_clean_feed(spark, p)


def stream_snapshot_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per-snapshot totals maintained from the streamed feed."""
    p = _paths(spark, base, "snapshot_totals")
    FS.snapshot_totals(_source(spark, base, p), p)
    return FS.read_snapshot_totals(spark, p)


def stream_regression_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Current regression alerts maintained from the streamed feed."""
    p = _paths(spark, base, "snapshot_totals")
    FS.snapshot_totals(_source(spark, base, p), p)
    return FS.read_regression_alerts(spark, p)


def stream_quality_gate(spark: SparkSession, base: str) -> DataFrame:
    """Every streamed row with the first rule it breaks (NULL if accepted)."""
    p = _paths(spark, base, "quality_gate")
    FS.quality_gate(_source(spark, base, p), p)
    return FS.read_quality_gate(spark, p)


def stream_lead_changes(spark: SparkSession, base: str) -> DataFrame:
    """Lead changes maintained from the streamed feed."""
    p = _paths(spark, base, "lead_changes")
    FS.lead_changes(_source(spark, base, p), p)
    return FS.read_lead_changes(spark, p)

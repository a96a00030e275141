"""Read the raw feed and request batches with their declared schemas.

Tables are Parquet.  A table is either a single ``NAME.parquet`` file or a
directory of part files of that name under a base folder.  Reading with the
declared schema (no inference) keeps types stable and lets Parquet push
filters and prune columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from snaptally.spec import FEED_SCHEMA, REQUEST_SCHEMAS


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``."""
    return os.path.join(base, f"{name}.parquet")


def read_feed(spark: SparkSession, base: str, name: str = "tally_feed") -> DataFrame:
    """The raw snapshot feed, every row as delivered."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(base, name))


def read_requests(spark: SparkSession, base: str, kind: str) -> DataFrame:
    """One raw correction batch (``vote_moves``, ``fact_inserts``, ...)."""
    return spark.read.schema(REQUEST_SCHEMAS[kind]).parquet(table_path(base, kind))


def stream_table(spark: SparkSession, base: str, name: str = "tally_feed") -> DataFrame:
    """A table under ``base`` as a stream, be it one file or a directory of part files."""
    # a pattern, since the stream source takes a plain path for a directory
    return spark.readStream.schema(FEED_SCHEMA).parquet(table_path(base, name)[:-1] + "[t]")


def stream_feed(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of Parquet files landing in ``folder``.

    ``pattern`` selects which files of the folder belong to the feed; new
    files matching it are picked up as they arrive.
    """
    reader = (spark.readStream.schema(FEED_SCHEMA)
              .option("pathGlobFilter", pattern))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)

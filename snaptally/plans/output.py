"""Where jobs write their tables: new version folders under the session's
checkpoint folder (see :mod:`snaptally.session`)."""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptally.session import checkpoint_root


def output_root(spark: SparkSession) -> str:
    """The folder under which jobs write their tables."""
    return os.path.join(checkpoint_root(spark), "snaptally")


def new_version_path(spark: SparkSession, table: str) -> str:
    """A fresh, never reused folder for one new version of ``table``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(output_root(spark), table, f"v-{stamp}-{uuid.uuid4().hex[:8]}")


def write_table(df: DataFrame, path: str, partition_by_day: bool = False,
                day_of: str = "ts", compression: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table.

    With ``partition_by_day`` the table is partitioned by the calendar date
    of ``day_of`` (rows with NULL time land in the NULL partition), so date
    filters prune whole folders.
    """
    spark = df.sparkSession
    schema = df.schema
    if partition_by_day:
        parts = write_parts(df.withColumn("day", F.to_date(F.col(day_of))), path, ["day"],
                            compression or "zstd")
        return parts.select(*schema.names)
    df.write.mode("errorifexists").parquet(path, compression=compression)
    return spark.read.schema(schema).parquet(path)


#: Folders that a task writes to at the same time; with more it sorts its other rows.
FOLDERS_AT_ONCE = 32


def write_parts(df: DataFrame, path: str, columns: list[str],
                compression: str = "zstd") -> DataFrame:
    """Write ``df`` with a folder for each value of ``columns`` and return the written table.

    Each task writes a file to every folder it has rows for, side by side, so
    the rows are neither shuffled nor sorted for it.  With many precincts their
    names outgrow Parquet's dictionaries, so the codec decides the table's size.
    """
    conf, writers = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(writers)
    conf.set(writers, str(max(int(before), FOLDERS_AT_ONCE)))
    try:
        df.write.mode("errorifexists").partitionBy(*columns).parquet(
            path, compression=compression)
    finally:
        conf.set(writers, before)
    kept = [f for f in df.schema.fields if f.name not in columns]
    schema = T.StructType(kept + [df.schema[c] for c in columns])
    return df.sparkSession.read.schema(schema).parquet(path).select(*df.columns)

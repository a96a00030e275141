"""Streaming forms of the feed reports.

The feed arrives as Parquet files in a landing folder, in any order and in
any number of triggers.  Each job is a Structured Streaming query with a
checkpoint, so a restart resumes from the last committed batch.  Outputs are
written either by Spark's exactly-once file sink or by ``foreachBatch`` into
a folder named by the batch id in overwrite mode, so a batch replayed after
a failure replaces its own output instead of adding to it.

No watermark is used: late rows must still count and repeats must be
dropped however late they come, so state is kept for every key (use the
RocksDB state store provider on a cluster).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from snaptally.functions import distinct_rows, first_failing, ntz, outside_count, rows_not_in
from snaptally.operators.normalize import has_geo
from snaptally.operators.series import regressions_of_totals
from snaptally.plans.output import new_version_path, write_table
from snaptally.spec import FEED_COLUMNS, FEED_SCHEMA
from snaptally.streaming.lead_state import CHANGES, NO_COUNT, LeadHistory


@dataclass(frozen=True)
class StreamPaths:
    """Checkpoint and output folders of one streaming job."""

    root: str

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "_checkpoint")

    def table(self, name: str) -> str:
        return os.path.join(self.root, name)


def _run(writer, available_now: bool = True):
    """Start a query; with ``available_now`` process what is there and stop."""
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return None
    return writer.start()


def _batch_writer(paths: StreamPaths, outputs, first_is_source: bool = False):
    """A foreachBatch function writing each output to <table>/batch_id=<id>.

    With ``first_is_source`` the micro-batch is written once as the first
    output and the other outputs are built from that written copy, so the
    stateful micro-batch is computed exactly once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        items = list(outputs.items())
        for k, (name, build) in enumerate(items):
            out = build(batch, batch_id)
            if out is None:
                continue
            folder = os.path.join(paths.table(name), f"batch_id={batch_id}")
            out.write.mode("overwrite").parquet(folder)
            if k == 0 and first_is_source:
                batch = spark.read.schema(out.schema).parquet(folder)

    return write


def _read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).parquet(folder)
    except AnalysisException:
        return spark.createDataFrame([], full)


# ------------------------------------------------------------- quality gate
def gate_reason(df: DataFrame) -> F.Column:
    """First rule a feed row breaks, judged on the row alone; NULL if none."""
    return first_failing(
        ("missing_key", F.col("precinct").isNull() | F.col("ts").isNull()),
        ("out_of_range", outside_count("ts")),
        ("missing_count", F.col("totalvotes").isNull() | F.col("biden").isNull()
         | F.col("trump").isNull()),
        ("short_total", F.col("totalvotes") < F.col("biden") + F.col("trump")),
        ("empty_geo", ~has_geo()),
    )


def quality_gate(stream: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Route rows to the ``accepted`` table or to ``quarantine`` with a reason."""
    judged = stream.withColumn("reason", gate_reason(stream))
    writer = judged.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(
        _batch_writer(paths, {
            "accepted": lambda b, i: b.where(F.col("reason").isNull()).drop("reason"),
            "quarantine": lambda b, i: b.where(F.col("reason").isNotNull()),
        }))
    return _run(writer, available_now)


def read_quality_gate(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Accepted and quarantined rows together, each with its reason."""
    acc = _read_batches(spark, paths.table("accepted"), FEED_SCHEMA).select(
        *FEED_COLUMNS, F.lit(None).cast("string").alias("reason"))
    qs = T.StructType(list(FEED_SCHEMA.fields) + [T.StructField("reason", T.StringType())])
    quar = _read_batches(spark, paths.table("quarantine"), qs).select(*FEED_COLUMNS, "reason")
    return acc.unionByName(quar)


# --------------------------------------------------------------- clean feed
def clean_feed(stream: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Append clean rows (geo present, first copy only) to the ``clean`` table.

    The table is its own state: a trigger adds those of its rows that no
    earlier trigger wrote.  Copies share their time, so only the part of the
    table within the trigger's times is looked at, by a hash of each row.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        spark, table = batch.sparkSession, paths.table("clean")
        news = distinct_rows(batch.where(has_geo()))
        held = _read_batches(spark, table, FEED_SCHEMA).where(F.col("batch_id") < batch_id)
        if not held.isEmpty():
            news = write_table(news, new_version_path(spark, "stream_news"))
            first, last = news.agg(F.min("ts"), F.max("ts")).first()
            within = F.col("ts").isNull()
            if first is not None:
                within |= F.col("ts").between(ntz(first), ntz(last))
            news = rows_not_in(news, held.where(within).select(*FEED_COLUMNS))
        news.write.mode("overwrite").parquet(os.path.join(table, f"batch_id={batch_id}"))

    writer = stream.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(add)
    return _run(writer, available_now)


def read_clean_feed(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _read_batches(spark, paths.table("clean"), FEED_SCHEMA).select(*FEED_COLUMNS)


# --------------------------------------------------- snapshot totals, alerts
_TOTALS_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampNTZType()), T.StructField("n_rows", T.LongType()),
    T.StructField("totalvotes", T.LongType()), T.StructField("biden", T.LongType()),
    T.StructField("trump", T.LongType()),
])
_ALERT_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampNTZType()), T.StructField("prev_ts", T.TimestampNTZType()),
    T.StructField("total", T.LongType()), T.StructField("prev_total", T.LongType()),
    T.StructField("drop", T.LongType()),
])


def _alerts_from_totals(totals: DataFrame) -> DataFrame:
    return regressions_of_totals(totals)


def snapshot_totals(stream: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Running per-snapshot totals, and the regression alerts they imply.

    The aggregation emits the full totals table each trigger (one row per
    snapshot time, small); each trigger writes that table and the alert set
    recomputed from it, so alerts that late rows invalidate are withdrawn.
    """
    totals = (stream.where(F.col("ts").isNotNull()).groupBy("ts")
              .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("totalvotes").alias("totalvotes"),
                   F.sum("biden").alias("biden"), F.sum("trump").alias("trump")))
    writer = (totals.writeStream.outputMode("complete")
              .option("checkpointLocation", paths.checkpoint)
              .foreachBatch(_batch_writer(paths, {
                  "totals": lambda b, i: b,
                  "alerts": lambda b, i: _alerts_from_totals(b),
              }, first_is_source=True)))
    return _run(writer, available_now)


def _latest_version(df: DataFrame) -> DataFrame:
    last = df.agg(F.max("batch_id").alias("__last"))
    return df.join(last, F.col("batch_id") == F.col("__last")).drop("__last", "batch_id")


def read_snapshot_totals(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _latest_version(_read_batches(spark, paths.table("totals"), _TOTALS_SCHEMA))


def read_regression_alerts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _latest_version(_read_batches(spark, paths.table("alerts"), _ALERT_SCHEMA))


# ------------------------------------------------------------- latest state
# Winner order: greatest ts, then filestamp, totalvotes, biden, trump, id;
# NULL loses every comparison.  Remaining columns only break exact ties.
_LATEST_ORDER = ("ts", "filestamp", "totalvotes", "biden", "trump", "id",
                 "state", "locality", "geo")
#: Parts of the latest-state table; a trigger rewrites those its precincts fall into.
LATEST_BUCKETS = 64
_BUCKETED = T.StructType([*FEED_SCHEMA.fields, T.StructField("bucket", T.IntegerType())])
_CURRENT_SCHEMA = "bucket int, version long"


def _best_rows(rows: DataFrame) -> DataFrame:
    """Each precinct's latest row."""
    best = Window.partitionBy("precinct").orderBy(*[F.col(c).desc_nulls_last()
                                                    for c in _LATEST_ORDER])
    return rows.withColumn("n", F.row_number().over(best)).where("n = 1").drop("n")


def _current_buckets(spark: SparkSession, paths: StreamPaths, before: int | None = None
                     ) -> dict[int, int]:
    """The trigger that wrote each bucket's current rows, as of the last trigger (before one)."""
    schema = T.StructType.fromDDL(_CURRENT_SCHEMA)
    lists = _read_batches(spark, paths.table("current"), schema)
    if before is not None:
        lists = lists.where(F.col("batch_id") < before)
    return {r["bucket"]: r["version"] for r in _latest_version(lists).collect()}


def _read_buckets(spark: SparkSession, paths: StreamPaths, versions: dict[int, int]) -> DataFrame:
    folders = [os.path.join(paths.table("rows"), f"batch_id={version}", f"bucket={bucket}")
               for bucket, version in versions.items()]
    if not folders:
        return spark.createDataFrame([], FEED_SCHEMA)
    return spark.read.schema(FEED_SCHEMA).parquet(*folders)


def latest_state(stream: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Keep a table of each precinct's latest row, current after every trigger.

    The table is its own state.  It lies in hash buckets of precincts; a
    trigger merges its rows into the buckets they fall into, writes these
    anew under its own number and lists the current version of all buckets.
    A trigger that is repeated after a stop starts from the list before it,
    so it changes nothing.  Superseded versions stay until the folder's owner
    removes them.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        bucket = F.pmod(F.xxhash64("precinct"), F.lit(LATEST_BUCKETS)).cast("int")
        part = lambda name: os.path.join(paths.table(name), f"batch_id={batch_id}")
        # one row per precinct of this trigger, read twice below
        _best_rows(batch.where(F.col("precinct").isNotNull() & F.col("ts").isNotNull())) \
            .withColumn("bucket", bucket).write.mode("overwrite").parquet(part("news"))
        news = spark.read.schema(_BUCKETED).parquet(part("news"))
        touched = [r["bucket"] for r in news.select("bucket").distinct().collect()]
        current = _current_buckets(spark, paths, before=batch_id)
        held = _read_buckets(spark, paths, {b: v for b, v in current.items() if b in touched})
        merged = _best_rows(held.unionByName(news.drop("bucket"))).withColumn("bucket", bucket)
        merged.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket") \
            .parquet(part("rows"))
        current |= dict.fromkeys(touched, batch_id)
        spark.createDataFrame(list(current.items()), _CURRENT_SCHEMA).coalesce(1) \
            .write.mode("overwrite").parquet(part("current"))

    writer = stream.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(merge)
    return _run(writer, available_now)


def read_latest_state(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Each precinct's latest row as of the last trigger."""
    return _read_buckets(spark, paths, _current_buckets(spark, paths))


# ------------------------------------------------------------- lead changes
_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"
_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def lead_changes(stream: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Follow every precinct's lead from its own reports, kept as keyed state.

    A trigger reads only its new rows and the states of the precincts they
    name, and writes the lead changes that appeared, changed or vanished.
    """
    spark = stream.sparkSession
    count = lambda c: F.coalesce(F.col(c), F.lit(NO_COUNT)).alias(c)
    reports = stream.where(F.col("precinct").isNotNull() & F.col("ts").isNotNull()).select(
        "precinct", F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, ts)").alias("moment"),
        count("biden"), count("trump"))
    told = reports.groupBy("precinct").transformWithStateInPandas(
        LeadHistory(), outputStructType=CHANGES, outputMode="Update", timeMode="None")
    writer = (told.writeStream.outputMode("update")
              .option("checkpointLocation", paths.checkpoint)
              .foreachBatch(_batch_writer(paths, {"changes": lambda b, i: b})))
    # keyed state needs this store; a query keeps the one it was started with
    key = "spark.sql.streaming.stateStore.providerClass"
    given = spark.conf.get(key)
    spark.conf.set(key, _ROCKS_DB)
    try:
        return _run(writer, available_now)
    finally:
        spark.conf.set(key, given)


def read_lead_changes(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The lead changes as of the last trigger: the last word on each report counts."""
    told = _read_batches(spark, paths.table("changes"), T.StructType.fromDDL(CHANGES))
    last = F.struct("prev_leader", "leader")
    final = told.groupBy("precinct", "moment").agg(F.max_by(last, "batch_id").alias("last"))
    return final.where(F.col("last.leader").isNotNull()).select(
        "precinct", F.expr(f"timestampadd(MICROSECOND, moment, {_EPOCH})").alias("ts"), "last.*")

"""Streaming jobs reach the batch answers whatever the arrival order,
batching and restarts."""

from __future__ import annotations

import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from snaptally.operators import normalize, series
from snaptally.sources import read_feed, stream_feed
from snaptally.spec import FEED_COLUMNS
from snaptally.streaming import feed_stream as FS
from tests.conftest import data_dir


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def arrivals():
    """The odd feed cut into shuffled files, delivered in three waves."""
    table = pq.read_table(os.path.join(data_dir("odd"), "tally_feed.parquet"))
    order = list(range(table.num_rows))
    random.Random(7).shuffle(order)
    chunks = [order[i::6] for i in range(6)]
    src = tempfile.mkdtemp(prefix="arrivals-")
    files = []
    for k, idx in enumerate(chunks):
        path = os.path.join(src, f"part-{k}.parquet")
        pq.write_table(table.take(sorted(idx)), path)
        files.append(path)
    return files


def _run_in_waves(spark, files, start):
    """Deliver the files in three waves, restarting the query after each."""
    landing = tempfile.mkdtemp(prefix="landing-")
    paths = FS.StreamPaths(tempfile.mkdtemp(prefix="stream-"))
    for wave in (files[:2], files[2:3], files[3:]):
        for f in wave:
            os.link(f, os.path.join(landing, os.path.basename(f)))
        start(stream_feed(spark, landing, "*.parquet", max_files_per_trigger=1), paths)
    return paths


def test_stream_clean_feed(spark, arrivals):
    paths = _run_in_waves(spark, arrivals, FS.clean_feed)
    _same(FS.read_clean_feed(spark, paths), normalize.clean_feed(read_feed(spark, data_dir("odd"))))


def test_clean_stream_keeps_no_second_copy_of_its_rows(spark, arrivals):
    paths = _run_in_waves(spark, arrivals[:3], FS.clean_feed)
    assert not os.path.exists(os.path.join(paths.checkpoint, "state"))


def test_stream_totals_and_alerts(spark, arrivals):
    paths = _run_in_waves(spark, arrivals, FS.snapshot_totals)
    feed = read_feed(spark, data_dir("odd"))
    _same(FS.read_snapshot_totals(spark, paths),
          series.snapshot_totals(feed).select("ts", "n_rows", "totalvotes", "biden", "trump"))
    _same(FS.read_regression_alerts(spark, paths), series.total_regressions(feed))


def test_stream_latest_state(spark, arrivals):
    paths = _run_in_waves(spark, arrivals, FS.latest_state)
    feed = read_feed(spark, data_dir("odd")).where(
        F.col("precinct").isNotNull() & F.col("ts").isNotNull())
    order = [F.col(c).desc_nulls_last() for c in ("ts", "filestamp", "totalvotes", "biden",
                                                   "trump", "id", "state", "locality", "geo")]
    expected = (feed.withColumn("r", F.row_number().over(Window.partitionBy("precinct")
                                                         .orderBy(*order)))
                .where("r = 1").select(*FEED_COLUMNS))
    _same(FS.read_latest_state(spark, paths), expected)


def test_stream_lead_changes(spark, arrivals):
    paths = _run_in_waves(spark, arrivals, FS.lead_changes)
    _same(FS.read_lead_changes(spark, paths), series.lead_changes(read_feed(spark, data_dir("odd"))))


def test_stream_quality_gate(spark, arrivals):
    paths = _run_in_waves(spark, arrivals, FS.quality_gate)
    feed = read_feed(spark, data_dir("odd"))
    got = FS.read_quality_gate(spark, paths)
    _same(got, feed.withColumn("reason", FS.gate_reason(feed)))
    reasons = {r[0] for r in got.select("reason").distinct().collect()}
    assert {None, "missing_key", "empty_geo"} <= reasons


def test_jobs_read_a_feed_of_part_files_and_resume(spark, tmp_path):

    from snaptally.streaming import jobs

    base = str(tmp_path)
    feed = read_feed(spark, data_dir("sf0.001"))
    early = feed.where("ts < timestamp_ntz'2020-11-05 00:00:00'")
    early.repartition(3).write.parquet(f"{base}/tally_feed.parquet")
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(jobs.stream_snapshot_totals(spark, base)) == \
        rows(series.snapshot_totals(read_feed(spark, base))
             .select(*jobs.stream_snapshot_totals(spark, base).columns))
    feed.subtract(early).write.mode("append").parquet(f"{base}/tally_feed.parquet")
    again = jobs.stream_snapshot_totals(spark, base)
    assert rows(again) == rows(series.snapshot_totals(read_feed(spark, base)).select(*again.columns))


def _last_commit_undone(paths):
    """Make the next start repeat the last trigger, as after a stop before its commit."""
    commits = os.path.join(paths.checkpoint, "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    return int(last)


@pytest.mark.parametrize("start,read", [(FS.latest_state, FS.read_latest_state),
                                        (FS.lead_changes, FS.read_lead_changes)])
def test_a_repeated_trigger_changes_nothing(spark, arrivals, start, read):
    landing = tempfile.mkdtemp(prefix="landing-")
    for f in arrivals[:3]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    paths = FS.StreamPaths(tempfile.mkdtemp(prefix="stream-"))
    source = lambda: stream_feed(spark, landing, "*.parquet", max_files_per_trigger=1)
    start(source(), paths)
    before = sorted(map(str, read(spark, paths).collect()))
    assert _last_commit_undone(paths) == 2
    start(source(), paths)
    assert sorted(map(str, read(spark, paths).collect())) == before


def test_a_trigger_rewrites_only_its_buckets(spark, tmp_path):
    landing, paths = str(tmp_path / "in"), FS.StreamPaths(str(tmp_path / "state"))
    feed = read_feed(spark, data_dir("sf0.001")).where("precinct is not null and ts is not null")
    one = feed.select("precinct").first()[0]
    feed.coalesce(1).write.parquet(landing)
    FS.latest_state(stream_feed(spark, landing), paths)
    before = FS.read_latest_state(spark, paths)
    assert before.count() == feed.select("precinct").distinct().count()
    late = feed.where(F.col("precinct") == one).limit(1).withColumn(
        "ts", F.expr("timestamp_ntz'2020-11-12 00:00:00'"))
    late.coalesce(1).write.mode("append").parquet(landing)
    FS.latest_state(stream_feed(spark, landing), paths)
    assert len(os.listdir(tmp_path / "state" / "rows" / "batch_id=1")) <= 3  # a bucket, _SUCCESS and its sum
    now = FS.read_latest_state(spark, paths)
    assert [r["precinct"] for r in now.exceptAll(before).collect()] == [one]
    assert now.count() == before.count()


def test_a_replaced_file_is_an_error(spark, tmp_path):
    from snaptally.streaming import jobs

    base = str(tmp_path)
    table = pq.read_table(os.path.join(data_dir("sf0.001"), "tally_feed.parquet"))
    pq.write_table(table.slice(0, 100), f"{base}/tally_feed.parquet")
    assert jobs.stream_clean_feed(spark, base).count() <= 100
    pq.write_table(table, f"{base}/tally_feed.parquet")
    with pytest.raises(RuntimeError, match="has changed"):
        jobs.stream_clean_feed(spark, base)

"""Tables written in folders keep their rows in the tasks that made them."""

import glob
import os

from snaptally.plans.output import write_parts, write_table


def test_tasks_write_their_own_rows(spark, tmp_path):
    df = spark.range(0, 300, 1, 3).selectExpr("id", "id % 2 AS part")
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    path = str(tmp_path / "table")
    written = write_parts(df, path, ["part"])
    assert sorted(map(tuple, written.collect())) == [(i, i % 2) for i in range(300)]
    assert len(glob.glob(os.path.join(path, "part=*", "*.parquet"))) == 3 * 2
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before


def test_tables_by_day_are_written_compactly(spark, tmp_path):
    """Names that outgrow Parquet's dictionaries take less room than Snappy would leave."""
    rows = spark.range(60_000).selectExpr("timestamp_ntz'2020-11-04 00:00:00' ts",
                                          "sha2(string(id), 256) precinct").coalesce(1)
    write_table(rows, str(tmp_path / "table"), partition_by_day=True)
    size = sum(f.stat().st_size for f in (tmp_path / "table").rglob("*.parquet"))
    assert size < 0.6 * 60_000 * 64

"""The command-line runner lists the jobs and runs one over a folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from snaptally.__main__ import main
from snaptally.operators.lookups import full_lead_of, winner_of, won_by
from snaptally.sources import read_feed
from tests.conftest import data_dir


def test_runs_a_job_and_writes_parquet(spark, capsys):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    assert main(["class_results", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 3
    assert main(["--list"]) == 0
    assert "precinct_winner" in capsys.readouterr().out


def test_lookups_take_their_values(spark, capsys):
    base = data_dir("sf0.001")
    feed = read_feed(spark, base)
    name = feed.where("precinct is not null and ts is not null").first()["precinct"]
    assert main(["history_of", base, "--precinct", name]) == 0
    assert "totalvotes" in capsys.readouterr().out
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    assert main(["winner_of", base, "--precinct", name, "--out", out]) == 0
    assert spark.read.parquet(out).collect() == winner_of(feed, name).collect()
    assert main(["won_count_of", base, "--candidate", "biden", "--out", out + "-won"]) == 0
    won = spark.read.parquet(out + "-won").first()["n_won"]
    assert won == feed.transform(won_by, "Biden").count() > 0
    assert full_lead_of(feed, "Trump").subtract(won_by(feed, "Trump").select("precinct")).count() == 0
    assert main(["votes_on", base, "--day", "2020-11-04"]) == 0
    assert main(["earliest_over_threshold", base, "--threshold", "1137"]) == 0
    for wrong in (["winner_of", base], ["class_results", base, "--precinct", name]):
        with pytest.raises(SystemExit):
            main(wrong)

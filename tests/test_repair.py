"""A repaired feed keeps its keys, and every row that lost is set aside."""

from __future__ import annotations

from snaptally.operators import repair
from snaptally.sources import read_feed
from snaptally.spec import FEED_COLUMNS
from tests.conftest import data_dir


def test_every_row_survives_equals_a_survivor_or_is_lost(spark):
    rows = repair.keyed_rows(read_feed(spark, data_dir("odd")))
    kept = repair.surviving_rows(rows)
    lost = repair.lost_rows(rows, kept)
    copies = rows.exceptAll(kept).exceptAll(lost)
    assert lost.count() > 0 and copies.subtract(kept).count() == 0
    assert lost.select(*FEED_COLUMNS).intersect(kept).count() == 0

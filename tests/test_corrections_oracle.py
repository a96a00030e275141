"""Correction batches equal their DuckDB formulation on real and odd data."""

from __future__ import annotations

import pytest

from snaptally.operators import corrections as C
from snaptally.operators.normalize import snapshot_facts
from snaptally.plans import corrections as P
from snaptally.sources import read_feed, read_requests
from snaptally.spec import FACT_COLUMNS
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = [
    ("move_votes_validation", P.move_votes_validation, C.MOVE_VOTES_VALIDATION_SQL),
    ("move_votes", P.move_votes, C.MOVE_VOTES_SQL),
    ("winners_after_moves", P.winners_after_moves, C.WINNERS_AFTER_MOVES_SQL),
    ("insert_facts", P.insert_facts, C.INSERT_FACTS_SQL),
    ("log_fact_inserts", P.log_fact_inserts, C.LOG_FACT_INSERTS_SQL),
    ("insert_dimension", P.insert_dimension, C.INSERT_DIMENSION_SQL),
    ("log_dimension_inserts", P.log_dimension_inserts, C.LOG_DIMENSION_INSERTS_SQL),
    ("delete_facts", P.delete_facts, C.DELETE_FACTS_SQL),
    ("log_fact_deletes", P.log_fact_deletes, C.LOG_FACT_DELETES_SQL),
    ("delete_dimension", P.delete_dimension, C.DELETE_DIMENSION_SQL),
    ("log_dimension_deletes", P.log_dimension_deletes, C.LOG_DIMENSION_DELETES_SQL),
    ("update_facts", P.update_facts, C.UPDATE_FACTS_SQL),
    ("log_fact_updates", P.log_fact_updates, C.LOG_FACT_UPDATES_SQL),
    ("update_dimension", P.update_dimension, C.UPDATE_DIMENSION_SQL),
    ("log_dimension_updates", P.log_dimension_updates, C.LOG_DIMENSION_UPDATES_SQL),
    ("correction_rejections", P.correction_rejections, C.CORRECTION_REJECTIONS_SQL),
]


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def dataset(request):
    folder = data_dir(request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_oracle(spark, dataset, name, job, sql):
    folder, con = dataset
    assert_same(job(spark, folder), con, sql)


@pytest.mark.parametrize("folder_name", ["odd", "sf0.01"])
def test_change_logs_reconcile(spark, folder_name):
    rows = P.change_log_reconciliation(spark, data_dir(folder_name)).collect()
    assert len(rows) == 6
    assert all(r["passed"] and r["mismatched"] == 0 for r in rows), rows


def test_a_missing_log_row_is_noticed(spark):
    base = data_dir("odd")
    facts = snapshot_facts(read_feed(spark, base))
    result = C.delete_facts(facts, read_requests(spark, base, "fact_deletes"))
    one = result.log.orderBy(*FACT_COLUMNS).limit(1)
    short = C.BatchResult(result.checked, table=lambda _: result.table,
                          log=lambda _: result.log.exceptAll(one))
    for of, missing in ((result, 0), (short, 1)):
        row = C.reconcile("fact_deletes", facts, of, list(FACT_COLUMNS)).first()
        assert (row["passed"], row["mismatched"]) == (missing == 0, missing)

"""Correction jobs: validate a request batch, write the new table version,
the change log and the rejected requests, and return the new table.

The base tables are built from the clean feed (rows with a geo): the facts
are its distinct measurements and the dimension its distinct precinct
attributes.  Vote moves correct the raw feed itself.  Inputs are never
overwritten; each run writes a new version folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptally.functions import leader, null_safe_join, winning_pct
from snaptally.operators import corrections as C
from snaptally.operators import history as H
from snaptally.operators.latest import pick_latest
from snaptally.operators.normalize import precinct_dimension, snapshot_facts
from snaptally.operators.replay import replay_dimension_updates, replay_moves
from snaptally.plans.output import new_version_path, write_parts, write_table
from snaptally.sources import read_feed, read_requests
from snaptally.spec import DIM_COLUMNS, FACT_COLUMNS

BATCHES = ("vote_moves", "fact_inserts", "fact_updates", "fact_deletes",
           "precinct_inserts", "precinct_updates", "precinct_deletes")


def _base_tables(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The raw feed and the facts and dimension built from its clean rows."""
    feed = read_feed(spark, base)
    return feed, snapshot_facts(feed), precinct_dimension(feed)


def run_batch(spark: SparkSession, base: str, batch: str,
              tables: tuple[DataFrame, DataFrame, DataFrame] | None = None) -> C.BatchResult:
    """Validate and apply one request batch against the base built from the feed."""
    feed, facts, dim = tables or _base_tables(spark, base)
    req = read_requests(spark, base, batch)
    if batch == "vote_moves":
        return C.move_votes(feed, req)
    keys = dim.select("precinct").distinct()
    if batch == "fact_inserts":
        return C.insert_facts(facts, keys, req)
    if batch == "fact_updates":
        return C.update_facts(facts, keys, req)
    if batch == "fact_deletes":
        return C.delete_facts(facts, req)
    if batch == "precinct_inserts":
        return C.insert_dimension(dim, req)
    if batch == "precinct_updates":
        return C.update_dimension(dim, facts, req)
    if batch == "precinct_deletes":
        return C.delete_dimension(dim, facts, req)
    raise ValueError(f"unknown batch {batch!r}")


_TABLE_OF = {"vote_moves": "feed", "fact_inserts": "facts", "fact_updates": "facts",
             "fact_deletes": "facts", "precinct_inserts": "dimension",
             "precinct_updates": "dimension", "precinct_deletes": "dimension"}


def apply_and_write(spark: SparkSession, base: str, batch: str) -> DataFrame:
    """Run one batch and write its outputs; return the new table as written.

    The validated requests are kept for the job, so validation runs once;
    the change log reads only the requested keys' rows, so the feed-wide
    distinct that builds the base runs for the new table alone.
    """
    res = run_batch(spark, base, batch).hold()
    table = _TABLE_OF[batch]
    try:
        out = write_table(res.table, new_version_path(spark, table),
                          partition_by_day=table in ("facts", "feed"))
        if res.extra is not None:
            write_table(res.extra, new_version_path(spark, "facts"), partition_by_day=True)
        if res.log is not None:
            write_table(res.log, new_version_path(spark, f"{batch}_log"))
        write_table(res.rejected, new_version_path(spark, f"{batch}_rejected"))
    finally:
        res.release()
    return out


def move_votes_validation(spark, base):
    """Outcome and first failing reason of every vote move."""
    return run_batch(spark, base, "vote_moves").outcomes


def move_votes(spark, base):
    """The feed after applying validated vote moves (written as a new version)."""
    return apply_and_write(spark, base, "vote_moves")


def insert_facts(spark, base):
    """Facts after appending the valid insert requests."""
    return apply_and_write(spark, base, "fact_inserts")


def insert_dimension(spark, base):
    """Dimension after appending the valid precinct inserts."""
    return apply_and_write(spark, base, "precinct_inserts")


def delete_facts(spark, base):
    """Facts remaining after the delete batch."""
    return apply_and_write(spark, base, "fact_deletes")


def delete_dimension(spark, base):
    """Dimension remaining after the precinct deletes."""
    return apply_and_write(spark, base, "precinct_deletes")


def update_facts(spark, base):
    """Facts after the update batch."""
    return apply_and_write(spark, base, "fact_updates")


def update_dimension(spark, base):
    """Dimension after the precinct updates."""
    return apply_and_write(spark, base, "precinct_updates")


def log_dimension_inserts(spark, base):
    """Change log of the precinct insert batch."""
    return run_batch(spark, base, "precinct_inserts").log


def log_fact_inserts(spark, base):
    """Change log of the fact insert batch."""
    return run_batch(spark, base, "fact_inserts").log


def log_dimension_updates(spark, base):
    """Old dimension rows overwritten by the update batch."""
    return run_batch(spark, base, "precinct_updates").log


def log_fact_updates(spark, base):
    """Old facts overwritten by the update batch, with the new id."""
    return run_batch(spark, base, "fact_updates").log


def log_dimension_deletes(spark, base):
    """Dimension rows removed by the delete batch."""
    return run_batch(spark, base, "precinct_deletes").log


def log_fact_deletes(spark, base):
    """Facts removed by the delete batch."""
    return run_batch(spark, base, "fact_deletes").log


def correction_rejections(spark, base):
    """Rejected requests of all seven batches with batch name and reason.

    The seven validations share one dimension (one row per precinct
    variant), kept while the union is written back, so the feed is scanned
    for it once.
    """
    feed, facts, dim = _base_tables(spark, base)
    dim = dim.persist()
    try:
        out = None
        for batch in BATCHES:
            r = run_batch(spark, base, batch, (feed, facts, dim)).rejected.select(
                F.lit(batch).alias("batch"), "request_id", "reason")
            out = r if out is None else out.unionByName(r)
        return write_table(out, new_version_path(spark, "correction_rejections"))
    finally:
        dim.unpersist()


def change_log_reconciliation(spark, base):
    """Per fact/dimension batch: does base +/- log reproduce the new table?"""
    feed, facts, dim = _base_tables(spark, base)
    # Every batch is reconciled against the same base tables: build them once.
    root = new_version_path(spark, "reconciled")
    facts = write_table(facts, os.path.join(root, "facts"))
    dim = write_table(dim, os.path.join(root, "dimension"))
    out = None
    for batch in BATCHES[1:]:
        res = run_batch(spark, base, batch, (feed, facts, dim))
        is_fact = batch.startswith("fact")
        cols = list(FACT_COLUMNS if is_fact else DIM_COLUMNS)
        new_values = None
        if batch.endswith("updates"):
            new_values = C.requested_values(res, read_requests(spark, base, batch), cols)
        r = C.reconcile(batch, facts if is_fact else dim, res, cols, new_values)
        out = r if out is None else out.unionByName(r)
    return write_table(out, os.path.join(root, "report"))


def winners_after_moves(spark, base):
    """Latest leader per precinct after the vote moves, and whether it changed."""
    feed = read_feed(spark, base)
    moved = run_batch(spark, base, "vote_moves").table

    def winners(df):
        return pick_latest(df).select("precinct", leader().alias("winner"),
                                      winning_pct().alias("winning_pct"), "totalvotes")

    before = winners(feed).select("precinct", F.col("winner").alias("__before"))
    after = winners(moved)
    j = null_safe_join(after, before, ["precinct"], "left")
    return j.select("precinct", "winner", "winning_pct", "totalvotes",
                    (~F.col("winner").eqNullSafe(F.col("__before"))).alias("changed"))


def sequential_move_replay(spark, base):
    """The feed after applying vote moves one at a time in request order.

    Writes each request's outcome and the final feed as new versions.
    """
    table, outcomes = replay_moves(read_feed(spark, base), read_requests(spark, base, "vote_moves"))
    write_table(outcomes, new_version_path(spark, "vote_moves_replay_outcomes"))
    return write_table(table, new_version_path(spark, "feed"), partition_by_day=True)


def sequential_dimension_replay(spark, base):
    """The dimension after applying precinct updates one at a time.

    Writes each request's outcome and the change log of overwritten rows.
    """
    _, facts, dim = _base_tables(spark, base)
    table, log, outcomes = replay_dimension_updates(
        dim, facts, read_requests(spark, base, "precinct_updates"))
    write_table(outcomes, new_version_path(spark, "precinct_updates_replay_outcomes"))
    write_table(log, new_version_path(spark, "precinct_updates_replay_log"))
    return write_table(table, new_version_path(spark, "dimension"))


def apply_batches(feed: DataFrame, requests: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Apply the vote moves and then all six table batches, each to what the last one left.

    ``requests`` has a table for each of :data:`BATCHES`.

    Only requests and the dimension, one row per precinct, are written from
    batch to batch.  The facts are read once, when the requests that touch
    them are known, and written once with all their states: current ones
    apart from ended ones, so the final facts are a part of that table.
    Returns the written tables: dimension, states, fact_log, dimension_log, rejected.
    """
    root = new_version_path(feed.sparkSession, "corrected")
    path = lambda *names: os.path.join(root, *names)
    checked = lambda batch, result: result.store(path("checked", batch))

    results = {"vote_moves": checked("vote_moves", C.move_votes(feed, requests["vote_moves"]))}
    facts = snapshot_facts(results["vote_moves"].table)
    dim = write_table(precinct_dimension(feed), path("dimensions", "start"))
    # facts and dimension come from the same rows, so they name the same precincts
    in_facts = dim.select("precinct").distinct()
    for batch in H.BATCH_ORDER[:3]:
        if batch == "precinct_inserts":
            result = C.insert_dimension(dim, requests[batch])
        elif batch == "precinct_deletes":
            result = C.delete_dimension(dim, facts, requests[batch])
        else:
            result = C.update_dimension(dim, in_facts, requests[batch])
        results[batch] = checked(batch, result)
        dim = write_table(result.table, path("dimensions", batch))
        if batch == "precinct_deletes":
            gone = result.checked.where(F.col("reason").isNull()).select("precinct")
            in_facts = in_facts.join(gone, "precinct", "left_anti")
    keys = dim.select("precinct").distinct()
    for batch, result in (
            ("fact_inserts", C.insert_facts(facts, keys, requests["fact_inserts"])),
            ("fact_deletes", C.delete_facts(facts, requests["fact_deletes"])),
            ("fact_updates", C.update_facts(facts, keys, requests["fact_updates"]))):
        results[batch] = checked(batch, result)

    states = H.fact_states(facts, *[results[batch].checked for batch in (
        "precinct_deletes", "fact_inserts", "fact_deletes", "fact_updates")])
    states = write_parts(states.withColumn("ended", F.col("to_batch").isNotNull()), path("states"),
                         ["ended"])
    logs, rejected = None, None
    for batch, result in results.items():
        lost = result.rejected.select(F.lit(batch).alias("batch"), "request_id", "reason")
        rejected = lost if rejected is None else rejected.unionByName(lost)
        if batch.startswith("precinct"):
            logs = result.log if logs is None else logs.unionByName(result.log)
    return {"dimension": dim, "states": states,
            "fact_log": write_table(H.fact_log(states), path("fact_log")),
            "dimension_log": write_table(logs, path("dimension_log")),
            "rejected": write_table(rejected, path("rejected"))}


def _corrected(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return apply_batches(read_feed(spark, base),
                         {batch: read_requests(spark, base, batch) for batch in BATCHES})


def apply_all_corrections(spark, base):
    """The facts after all correction batches, each applied to what the last one left.

    Also writes the final dimension, the logs and the rejected requests.
    """
    states = _corrected(spark, base)["states"]
    return states.where(~F.col("ended")).select(*FACT_COLUMNS)


def fact_history(spark, base):
    """Every state of every fact through all correction batches."""
    return _corrected(spark, base)["states"].select(*H.STATE_COLUMNS)


def correction_impact(spark, base):
    """Precincts whose latest counts or leader change once all batches are applied."""
    return H.correction_impact(snapshot_facts(read_feed(spark, base)),
                               apply_all_corrections(spark, base))

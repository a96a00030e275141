"""The states that facts go through while correction batches are applied in order.

A fact changes only when a request of a batch names its current key, so all
batches are applied in one pass over the facts: each row is joined to the
accepted requests that touch it and gives one row per state, with the request
that made the state and the one that ended it.  Final facts, change log and
the facts as of any request are all read from these rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptally.functions import broadcast_if_small, leader, rows_with_keys
from snaptally.operators.latest import pick_latest
from snaptally.spec import FACT_COLUMNS, FACT_SCHEMA

#: The batches in the order in which they are applied after the vote moves.
BATCH_ORDER = ("precinct_inserts", "precinct_deletes", "precinct_updates",
               "fact_inserts", "fact_deletes", "fact_updates")
STATE_COLUMNS = (*FACT_COLUMNS, "from_batch", "from_request", "to_batch", "to_request")
_LOG_OPS = {"fact_inserts": "insert", "fact_deletes": "delete", "fact_updates": "update"}


def _accepted(checked: DataFrame, *columns: Column | str) -> DataFrame:
    return checked.where(F.col("reason").isNull()).select("request_id", *columns)


def _state(values: dict[str, Column | str], made: tuple, ended: tuple) -> Column:
    """A state as a struct; ``made`` and ``ended`` are (batch, request) or (None, None)."""
    columns = [F.col(v) if isinstance(v, str) else v for v in (values[c] for c in FACT_COLUMNS)]
    marks = [F.lit(v) if v is None or isinstance(v, str) else v for v in (*made, *ended)]
    kinds = [FACT_SCHEMA[c].dataType for c in FACT_COLUMNS] + ["string", "bigint"] * 2
    return F.struct(*[c.cast(kind).alias(name)
                      for c, kind, name in zip(columns + marks, kinds, STATE_COLUMNS)])


def fact_states(facts: DataFrame, precinct_deletes: DataFrame, fact_inserts: DataFrame,
                fact_deletes: DataFrame, fact_updates: DataFrame) -> DataFrame:
    """Every state of every fact while the four checked batches are applied in this order.

    ``facts`` are those before the first batch; the batches hold one row per
    request with its ``reason``, null if accepted, and at most one accepted
    request for a key.  A deleted precinct leaves its facts with a null one,
    which no later request can name.
    """
    gone = _accepted(precinct_deletes, "precinct").withColumnRenamed("request_id", "gone")
    first = facts.select(*FACT_COLUMNS, F.lit(None).cast("bigint").alias("inserted")).join(
        broadcast_if_small(gone), "precinct", "left")
    added = _accepted(fact_inserts, *FACT_COLUMNS).select(
        *FACT_COLUMNS, F.col("request_id").alias("inserted"), F.lit(None).cast("bigint").alias("gone"))
    rows = first.select(*FACT_COLUMNS, "inserted", "gone").unionByName(added) \
        .withColumn("precinct_now", F.when(F.col("gone").isNull(), F.col("precinct")))
    removed = _accepted(fact_deletes, F.col("precinct").alias("precinct_now"), "ts") \
        .withColumnRenamed("request_id", "removed")
    updated = _accepted(fact_updates, F.col("precinct_old").alias("precinct_now"),
                        F.col("ts_old").alias("ts"), F.struct(*FACT_COLUMNS).alias("new")) \
        .withColumnRenamed("request_id", "updated")
    rows = (rows.join(broadcast_if_small(removed), ["precinct_now", "ts"], "left")
            .join(broadcast_if_small(updated), ["precinct_now", "ts"], "left")
            .withColumn("updated", F.when(F.col("removed").isNull(), F.col("updated"))))
    own = {c: c for c in FACT_COLUMNS}
    batch_of = (F.when(F.col("gone").isNotNull(), "precinct_deletes")
                .when(F.col("removed").isNotNull(), "fact_deletes")
                .when(F.col("updated").isNotNull(), "fact_updates"))
    states = F.array(
        _state(own, (F.when(F.col("inserted").isNotNull(), "fact_inserts"), F.col("inserted")),
               (batch_of, F.coalesce("gone", "removed", "updated"))),
        F.when(F.col("gone").isNotNull(), _state(
            own | {"precinct": F.lit(None)}, ("precinct_deletes", F.col("gone")), (None, None))),
        F.when(F.col("updated").isNotNull(), _state(
            {c: F.col("new")[c] for c in FACT_COLUMNS}, ("fact_updates", F.col("updated")),
            (None, None))))
    return rows.select(F.inline(F.array_compact(states)))


def final_facts(states: DataFrame) -> DataFrame:
    """The facts after all batches."""
    return states.where(F.col("to_batch").isNull()).select(*FACT_COLUMNS)


def facts_as_of(states: DataFrame, batch: str, request_id: int) -> DataFrame:
    """The facts right after a request of a batch was applied.

    Requests count in the order of their batches and of their ids within one.
    The request itself need not have been accepted or exist.
    """
    if batch not in BATCH_ORDER:
        raise ValueError(f"unknown batch {batch!r}; expected one of {BATCH_ORDER}")
    at = BATCH_ORDER.index(batch)

    def by_then(side: str) -> Column:
        """True if the change is earlier than or is the request; false for none."""
        of, request = F.col(f"{side}_batch"), F.col(f"{side}_request")
        return F.coalesce(of.isin(*BATCH_ORDER[:at]) | ((of == batch) & (request <= request_id)),
                          F.lit(False))

    return states.where((F.col("from_batch").isNull() | by_then("from")) & ~by_then("to")) \
        .select(*FACT_COLUMNS)


def fact_log(states: DataFrame) -> DataFrame:
    """Facts that were inserted, deleted or overwritten, as they were before, with op and request.

    Facts that lost their precinct are not logged, as their request is about the dimension.
    """
    logged = lambda side: F.struct(F.col(f"{side}_batch").alias("batch"),
                                   F.col(f"{side}_request").alias("request_id"))
    changes = F.filter(F.array(F.when(F.col("from_batch") == "fact_inserts", logged("from")),
                               F.when(F.col("to_batch").isin("fact_deletes", "fact_updates"),
                                      logged("to"))), lambda c: c.isNotNull())
    op = F.create_map(*[F.lit(x) for pair in _LOG_OPS.items() for x in pair])
    touched = states.where(F.col("from_batch").isNotNull() | F.col("to_batch").isNotNull())
    return (touched.select(*FACT_COLUMNS, F.explode(changes).alias("change"))
            .select(*FACT_COLUMNS, op[F.col("change.batch")].alias("op"), "change.request_id"))


def correction_impact(before: DataFrame, after: DataFrame) -> DataFrame:
    """Precincts whose latest fact differs between two versions of the facts."""
    compared = ("ts", "totalvotes", "biden", "trump")

    def side(facts: DataFrame, name: str) -> DataFrame:
        keyed = facts.where(F.col("precinct").isNotNull() & F.col("ts").isNotNull())
        last = keyed.groupBy("precinct").agg(F.max("ts").alias("ts"))
        return pick_latest(rows_with_keys(keyed, last)).select(
            "precinct", *[F.col(c).alias(f"{c}_{name}") for c in compared],
            leader().alias(f"leader_{name}"))

    changed = lambda c: ~F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after"))
    differs = changed("ts") | changed("totalvotes") | changed("biden") | changed("trump")
    return (side(before, "before").join(side(after, "after"), "precinct", "full")
            .where(differs).withColumn("leader_changed", changed("leader")))

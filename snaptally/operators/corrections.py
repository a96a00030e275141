"""Validated bulk corrections with a change log.

Each correction kind is a batch operator: it takes the current table(s) and
a batch of requests and returns the new table version, the change log and
one outcome per request (accepted, or the first rule it breaks).  A batch is
validated against the state before the batch; among valid requests that
claim the same key, the lowest ``request_id`` wins and the others are
rejected as ``conflict`` (keys group as in GROUP BY, NULL with NULL).

Requests are small next to the tables, so every step joins the requests to
per-key facts derived from the tables; the tables themselves are touched by
one join on their key when the new version is built.  Request-derived
tables meet the big tables as broadcasts once their row count is checked
(:func:`snaptally.functions.broadcast_if_small`), so the big side is never
shuffled for a correction; above the limit the join shuffles both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptally.functions import (
    broadcast_if_small,
    dedupe_requests,
    first_failing,
    null_safe_join,
    outside_count,
)
from snaptally.plans.output import write_table
from snaptally.spec import DIM_COLUMNS, FACT_COLUMNS, FEED_COLUMNS, LOCALITY_MAX_LEN, STATE_MAX_LEN


class BatchResult:
    """Validated requests of one batch and what they produce.

    ``checked`` holds one row per request with its ``reason`` (NULL when
    accepted) and whatever the batch needs to apply it; the outcomes, the new
    table, the change log and any extra table are built from it on first
    use.  A job writing several outputs calls :meth:`hold` first, so the
    validation (joins of the requests with keys drawn from the whole feed)
    runs once, and :meth:`release` after.
    """

    def __init__(self, checked: DataFrame, table, log=None, extra=None):
        self.checked = checked
        self._parts = {"table": table, "log": log, "extra": extra}
        self._built: dict = {}

    def _get(self, name: str):
        if name not in self._built:
            part = self._parts[name]
            self._built[name] = part(self.checked) if part is not None else None
        return self._built[name]

    def hold(self) -> "BatchResult":
        """Keep the validated requests (request-sized) for all outputs."""
        self.checked = self.checked.persist()
        self._built.clear()
        return self

    def release(self) -> None:
        self.checked.unpersist()

    def store(self, path: str) -> "BatchResult":
        """Write the validated requests and go on from the written table, so that
        batches applied one after another don't repeat each other's validation."""
        self.checked = write_table(self.checked, path)
        self._built.clear()
        return self

    @property
    def outcomes(self) -> DataFrame:
        return _outcomes(self.checked)

    @property
    def table(self) -> DataFrame:
        return self._get("table")

    @property
    def log(self) -> DataFrame | None:
        return self._get("log")

    @property
    def extra(self) -> DataFrame | None:
        return self._get("extra")

    @property
    def rejected(self) -> DataFrame:
        return self.outcomes.where(~F.col("accepted")).select("request_id", "reason")


def _accepted(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull())


def _outcomes(df: DataFrame) -> DataFrame:
    return df.select("request_id", F.col("reason").isNull().alias("accepted"), "reason")


def _resolve_conflicts(checked: DataFrame, keys: list[str]) -> DataFrame:
    """Mark all but the lowest request_id per key (among passing) as conflict."""
    winners = (checked.where(F.col("reason").isNull())
               .groupBy(*keys).agg(F.min("request_id").alias("__win")))
    j = null_safe_join(checked, winners, keys, "left")
    lost = F.col("reason").isNull() & (F.col("request_id") != F.col("__win"))
    return j.withColumn("reason", F.when(lost, F.lit("conflict")).otherwise(F.col("reason"))) \
        .drop("__win")


def _too_long(state: str = "state", locality: str = "locality") -> Column:
    return (F.length(state) > STATE_MAX_LEN) | (F.length(locality) > LOCALITY_MAX_LEN)


def _short(total="totalvotes", b="biden", t="trump") -> Column:
    return F.col(total) < F.col(b) + F.col(t)


def _matching(table: DataFrame, requests: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``table`` whose key equals a request's (NULL matches nothing).

    Written as a semi join on the request keys, which Catalyst pushes below
    the distinct that builds a base table, so a change log reads only the
    feed rows of the requested keys instead of the whole base table.
    """
    wanted = broadcast_if_small(requests.select(*keys).distinct())
    return table.join(wanted, keys, "left_semi")


def _flag(keys: DataFrame, name: str) -> DataFrame:
    return keys.withColumn(name, F.lit(True))


# ---------------------------------------------------------------- vote moves
#: Precincts, or precincts and times, of vote moves that are broadcast to find their feed rows.
MOST_REQUESTED_KEYS = 1_000_000


def _candidate_key(col: str = "from_candidate") -> Column:
    return F.lower(F.col(col))


def validate_moves(feed: DataFrame, moves: DataFrame, conflicts: bool = True) -> DataFrame:
    """Check each vote move against the feed; the first failing rule wins.

    Returns the requests with their per-request facts and ``reason``.
    """
    req = dedupe_requests(moves)
    known_p = _flag(feed.where(F.col("precinct").isNotNull()).select("precinct").distinct(), "__pk")
    known_t = _flag(feed.where(F.col("ts").isNotNull()).select("ts").distinct(), "__tk")
    wanted = req.where(F.col("precinct").isNotNull() & F.col("ts").isNotNull()) \
        .select("precinct", "ts").distinct()
    wanted = broadcast_if_small(wanted, MOST_REQUESTED_KEYS)
    at_key = (feed.join(wanted, ["precinct", "ts"], "left_semi")
              .groupBy("precinct", "ts")
              .agg(F.count(F.lit(1)).alias("__n"), F.first("biden").alias("__b"),
                   F.first("trump").alias("__t")))
    j = (req.join(known_p, "precinct", "left").join(known_t, "ts", "left")
         .join(at_key, ["precinct", "ts"], "left"))
    cand = _candidate_key()
    own = F.when(cand == "trump", F.col("__t")).otherwise(F.col("__b"))
    reason = first_failing(
        ("wrong_candidate", ~F.coalesce(cand.isin("trump", "biden"), F.lit(False))),
        ("vote_num_not_positive", F.coalesce(F.col("vote_num") < 1, F.lit(True))),
        ("unknown_precinct", F.col("__pk").isNull()),
        ("unknown_timestamp", F.col("__tk").isNull()),
        ("not_one_row", F.coalesce(F.col("__n"), F.lit(0)) != 1),
        ("not_enough_votes", F.coalesce(F.col("vote_num") > own, F.lit(True))),
    )
    checked = j.withColumn("reason", reason)
    if conflicts:
        checked = _resolve_conflicts(checked, ["precinct"])
    return checked


def move_votes_validation(feed: DataFrame, moves: DataFrame) -> DataFrame:
    """One row per request: accepted, and the first failing reason."""
    return _outcomes(validate_moves(feed, moves))


def apply_moves(feed: DataFrame, accepted: DataFrame) -> DataFrame:
    """Shift votes at each accepted move's time and every later row.

    ``accepted`` holds at most one move per precinct (precinct, ts,
    from_candidate, vote_num).  Totals are unchanged and NULL counts stay
    NULL; rows with NULL time are untouched.
    """
    mv = accepted.select("precinct", F.col("ts").alias("__from"),
                         F.when(_candidate_key() == "trump", F.col("vote_num"))
                         .otherwise(-F.col("vote_num")).alias("__to_biden"))
    j = feed.join(broadcast_if_small(mv), "precinct", "left")
    shift = F.when(F.col("ts") >= F.col("__from"), F.col("__to_biden")).otherwise(F.lit(0))
    return j.select(*[
        (F.col("biden") + shift).alias("biden") if c == "biden" else
        (F.col("trump") - shift).alias("trump") if c == "trump" else F.col(c)
        for c in FEED_COLUMNS])


def move_votes(feed: DataFrame, moves: DataFrame) -> BatchResult:
    """Validate a batch of vote moves and apply the accepted ones.  Moves are
    corrections of the raw feed and are not logged."""
    return BatchResult(validate_moves(feed, moves),
                       table=lambda chk: apply_moves(feed, _accepted(chk)))


# --------------------------------------------------------------- fact batches
def _fact_rules(j: DataFrame, parent_flag: str) -> Column:
    return first_failing(
        ("bad_day", outside_count("ts")),
        ("short_total", _short()),
        ("no_parent", F.col("precinct").isNotNull() & F.col(parent_flag).isNull()),
    )


def insert_facts(facts: DataFrame, dim_keys: DataFrame, requests: DataFrame) -> BatchResult:
    """Append requested facts that pass the day, total and parent rules."""
    req = dedupe_requests(requests)
    j = req.join(_flag(dim_keys, "__parent"), "precinct", "left")
    checked = j.withColumn("reason", _fact_rules(j, "__parent"))
    return BatchResult(
        checked,
        table=lambda chk: facts.select(*FACT_COLUMNS).unionByName(
            _accepted(chk).select(*FACT_COLUMNS)),
        log=lambda chk: _accepted(chk).select(*FACT_COLUMNS, F.lit("insert").alias("op"),
                                              "request_id"))


def delete_facts(facts: DataFrame, requests: DataFrame) -> BatchResult:
    """Remove every fact whose (precinct, ts) equals an applied request's."""
    req = dedupe_requests(requests).withColumn("reason", F.lit(None).cast("string"))
    checked = _resolve_conflicts(req, ["precinct", "ts"])

    def log(chk):
        applied = _accepted(chk).select("precinct", "ts", "request_id")
        removed = _matching(facts, applied, ["precinct", "ts"]).join(applied, ["precinct", "ts"])
        return removed.select(*FACT_COLUMNS, F.lit("delete").alias("op"), "request_id")

    def table(chk):
        keys = broadcast_if_small(_accepted(chk).select("precinct", "ts"))
        return facts.join(keys, ["precinct", "ts"], "left_anti").select(*FACT_COLUMNS)

    return BatchResult(checked, table=table, log=log)


def update_facts(facts: DataFrame, dim_keys: DataFrame, requests: DataFrame) -> BatchResult:
    """Overwrite facts matching a request's old key with its new values."""
    req = dedupe_requests(requests)
    j = req.join(_flag(dim_keys, "__parent"), "precinct", "left")
    checked = _resolve_conflicts(j.withColumn("reason", _fact_rules(j, "__parent")),
                                 ["precinct_old", "ts_old"])

    def acc(chk):
        return _accepted(chk).select(
            F.col("precinct_old").alias("precinct"), F.col("ts_old").alias("ts"), "request_id",
            *[F.col(c).alias(f"__new_{c}") for c in FACT_COLUMNS])

    def table(chk):
        j2 = facts.join(broadcast_if_small(acc(chk)), ["precinct", "ts"], "left")
        hit = F.col("request_id").isNotNull()
        return j2.select(*[F.when(hit, F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c)
                           for c in FACT_COLUMNS])

    def log(chk):
        a = acc(chk)
        old = _matching(facts, a, ["precinct", "ts"]).join(a, ["precinct", "ts"])
        return old.select(*FACT_COLUMNS, F.lit("update").alias("op"), "request_id",
                          F.col("__new_id").alias("new_id"))

    return BatchResult(checked, table=table, log=log)


# ---------------------------------------------------------- dimension batches
def insert_dimension(dim: DataFrame, requests: DataFrame) -> BatchResult:
    """Append requested precincts unless the key is NULL or taken or too long."""
    req = dedupe_requests(requests)
    keys = dim.select("precinct").distinct()
    j = req.join(_flag(keys, "__taken"), "precinct", "left")
    reason = first_failing(
        ("null_key", F.col("precinct").isNull()),
        ("key_taken", F.col("__taken").isNotNull()),
        ("too_long", _too_long()),
    )
    checked = _resolve_conflicts(j.withColumn("reason", reason), ["precinct"])
    return BatchResult(
        checked,
        table=lambda chk: dim.select(*DIM_COLUMNS).unionByName(
            _accepted(chk).select(*DIM_COLUMNS)),
        log=lambda chk: _accepted(chk).select(*DIM_COLUMNS, F.lit("insert").alias("op"),
                                              "request_id"))


def delete_dimension(dim: DataFrame, facts: DataFrame, requests: DataFrame) -> BatchResult:
    """Remove requested precincts; their facts keep their rows with precinct NULL.

    ``extra`` holds the new facts; the fact changes are not logged.
    """
    req = dedupe_requests(requests).withColumn("reason", F.lit(None).cast("string"))
    checked = _resolve_conflicts(req, ["precinct"])

    def log(chk):
        applied = _accepted(chk).select("precinct", "request_id")
        removed = _matching(dim, applied, ["precinct"]).join(applied, "precinct")
        return removed.select(*DIM_COLUMNS, F.lit("delete").alias("op"), "request_id")

    def table(chk):
        keys = broadcast_if_small(_accepted(chk).select("precinct"))
        return dim.join(keys, "precinct", "left_anti").select(*DIM_COLUMNS)

    def new_facts(chk):
        gone = _flag(_accepted(chk).where(F.col("precinct").isNotNull()).select("precinct")
                     .distinct(), "__gone")
        f = facts.join(broadcast_if_small(gone), "precinct", "left")
        return f.select(*[F.when(F.col("__gone").isNull(), F.col(c)).alias(c)
                          if c == "precinct" else F.col(c) for c in FACT_COLUMNS])

    return BatchResult(checked, table=table, log=log, extra=new_facts)


def update_dimension(dim: DataFrame, facts: DataFrame, requests: DataFrame) -> BatchResult:
    """Overwrite or rename precincts, refusing renames onto taken keys or
    away from keys that facts use."""
    req = dedupe_requests(requests)
    keys = dim.select("precinct").distinct()
    used = facts.where(F.col("precinct").isNotNull()).select(F.col("precinct").alias("precinct_old")) \
        .distinct()
    j = (req.join(_flag(keys, "__taken"), "precinct", "left")
         .join(_flag(used, "__used"), "precinct_old", "left"))
    renames = ~F.col("precinct").eqNullSafe(F.col("precinct_old"))
    reason = first_failing(
        ("null_key", F.col("precinct").isNull()),
        ("too_long", _too_long()),
        ("key_taken", renames & F.col("__taken").isNotNull()),
        ("has_facts", renames & F.col("__used").isNotNull()),
    )
    checked = j.withColumn("reason", reason)
    # A request claims its old and its new key; per claimed key the lowest
    # passing request_id wins, and a request must win all its claims.
    claims = (checked.where(F.col("reason").isNull())
              .select("request_id", F.explode(F.array_distinct(
                  F.array("precinct_old", "precinct"))).alias("__key")))
    winners = claims.groupBy("__key").agg(F.min("request_id").alias("__win"))
    lost = (null_safe_join(claims, winners, ["__key"])
            .where(F.col("request_id") != F.col("__win"))
            .select("request_id").distinct().withColumn("__lost", F.lit(True)))
    checked = checked.join(lost, "request_id", "left").withColumn(
        "reason", F.when(F.col("__lost").isNotNull(), F.lit("conflict")).otherwise(F.col("reason")))

    def acc(chk):
        return _accepted(chk).select(F.col("precinct_old").alias("precinct"), "request_id",
                                     *[F.col(c).alias(f"__new_{c}") for c in DIM_COLUMNS])

    def table(chk):
        j2 = dim.join(broadcast_if_small(acc(chk)), "precinct", "left")
        hit = F.col("request_id").isNotNull()
        return j2.select(*[F.when(hit, F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c)
                           for c in DIM_COLUMNS])

    def log(chk):
        a = acc(chk)
        return _matching(dim, a, ["precinct"]).join(a, "precinct").select(
            *DIM_COLUMNS, F.lit("update").alias("op"), "request_id")

    return BatchResult(checked, table=table, log=log)


# ------------------------------------------------------------- reconciliation
def _signed(df: DataFrame, cols, sign: int) -> DataFrame:
    return df.select(*cols, F.lit(sign).alias("__s"))


#: Parts of two compared tables; rows are compared one by one only in parts that differ.
COMPARED_PARTS = 1 << 14


def _mismatch(signed: DataFrame, cols) -> DataFrame:
    """Sum over all rows of how far the signs of equal rows are from cancelling out.

    Each task first adds up the rows of every part: their signs and the four
    halves of two 64-bit hashes.  Where all sums are 0 the rows cancel out, so
    only the rows of other parts are shuffled.
    """
    low = F.lit((1 << 32) - 1)
    hashes = F.xxhash64(*cols), F.xxhash64(F.lit("again"), *cols)
    halves = [half for h in hashes for half in (h.bitwiseAND(low), F.shiftrightunsigned(h, 32))]
    parted = signed.withColumn("__part", F.pmod(hashes[0], F.lit(COMPARED_PARTS)))
    sums = parted.groupBy("__part").agg(
        F.sum("__s").alias("__0"),
        *[F.sum(F.col("__s") * half).alias(f"__{k}") for k, half in enumerate(halves, 1)])
    differing = sums.where(" or ".join(f"__{k} != 0" for k in range(5))).select("__part")
    per_row = (parted.join(F.broadcast(differing), "__part", "left_semi")
               .groupBy(*cols).agg(F.sum("__s").alias("__d")))
    return per_row.agg(F.coalesce(F.sum(F.abs("__d")), F.lit(0)).cast("bigint").alias("mismatched"))


def multiset_mismatch(expected: DataFrame, actual: DataFrame, cols) -> DataFrame:
    """Rows, with multiplicity, present in one input and missing from the other."""
    return _mismatch(_signed(expected, cols, 1).unionByName(_signed(actual, cols, -1)), cols)


def reconcile(name: str, base: DataFrame, result: BatchResult, cols, new_values: DataFrame | None = None
              ) -> DataFrame:
    """Check that base minus logged old rows plus logged/requested new rows
    reproduces the batch's new table."""
    log_rows = result.log.select(*cols)
    if name.endswith("inserts"):
        parts = [_signed(base, cols, 1), _signed(log_rows, cols, 1)]
    else:
        parts = [_signed(base, cols, 1), _signed(log_rows, cols, -1)]
        if new_values is not None:
            parts.append(_signed(new_values, cols, 1))
    parts.append(_signed(result.table, cols, -1))
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    return _mismatch(allp, cols).select(
        F.lit(name).alias("batch"), (F.col("mismatched") == 0).alias("passed"), "mismatched")


def requested_values(result: BatchResult, requests: DataFrame, cols) -> DataFrame:
    """For every logged update, the new values its request asked for."""
    req = dedupe_requests(requests).select("request_id", *cols)
    return result.log.select("request_id").join(req, "request_id").select(*cols)


# Oracle SQL for DuckDB.  Each batch is decided with correlated subqueries
# (existence probes and per-key minimum request ids) instead of joins.
_BASE = """
facts AS (SELECT DISTINCT precinct, ts, id, totalvotes, biden, trump, filestamp FROM tally_feed
          WHERE geo IS NOT NULL AND length(geo) > 0),
dim AS (SELECT DISTINCT precinct, geo, locality, state FROM tally_feed
        WHERE geo IS NOT NULL AND length(geo) > 0)
"""

_OUT = "TIMESTAMP '2020-11-03 00:00:00'", "TIMESTAMP '2020-11-11 23:59:59'"


def _moves_decided(p: str = "vm") -> str:
    return f"""
{p}_req AS (SELECT DISTINCT * FROM vote_moves),
{p}_chk AS (
  SELECT r.*, CASE
    WHEN r.from_candidate IS NULL OR lower(r.from_candidate) NOT IN ('trump', 'biden')
      THEN 'wrong_candidate'
    WHEN r.vote_num IS NULL OR r.vote_num < 1 THEN 'vote_num_not_positive'
    WHEN NOT EXISTS (SELECT 1 FROM tally_feed f WHERE f.precinct = r.precinct) THEN 'unknown_precinct'
    WHEN NOT EXISTS (SELECT 1 FROM tally_feed f WHERE f.ts = r.ts) THEN 'unknown_timestamp'
    WHEN (SELECT count(*) FROM tally_feed f WHERE f.precinct = r.precinct AND f.ts = r.ts) <> 1
      THEN 'not_one_row'
    WHEN coalesce(r.vote_num > (SELECT max(CASE WHEN lower(r.from_candidate) = 'trump'
                                               THEN f.trump ELSE f.biden END)
                                FROM tally_feed f WHERE f.precinct = r.precinct AND f.ts = r.ts),
                  true) THEN 'not_enough_votes'
  END AS reason0 FROM {p}_req r),
{p}_dec AS (
  SELECT c.*, CASE WHEN reason0 IS NULL AND request_id > (
      SELECT min(q.request_id) FROM {p}_chk q WHERE q.reason0 IS NULL AND q.precinct = c.precinct)
    THEN 'conflict' ELSE reason0 END AS reason FROM {p}_chk c)
"""


def _fact_rules_sql(r: str = "r") -> str:
    return f"""CASE
    WHEN {r}.ts < {_OUT[0]} OR {r}.ts > {_OUT[1]} THEN 'bad_day'
    WHEN {r}.totalvotes < {r}.biden + {r}.trump THEN 'short_total'
    WHEN {r}.precinct IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim d WHERE d.precinct = {r}.precinct)
      THEN 'no_parent' END"""


def _fact_inserts_decided(p: str = "fi") -> str:
    return f"""
{p}_req AS (SELECT DISTINCT * FROM fact_inserts),
{p}_dec AS (SELECT r.*, {_fact_rules_sql()} AS reason FROM {p}_req r)
"""


def _fact_updates_decided(p: str = "fu") -> str:
    return f"""
{p}_req AS (SELECT DISTINCT * FROM fact_updates),
{p}_chk AS (SELECT r.*, {_fact_rules_sql()} AS reason0 FROM {p}_req r),
{p}_dec AS (
  SELECT c.*, CASE WHEN reason0 IS NULL AND request_id > (
      SELECT min(q.request_id) FROM {p}_chk q WHERE q.reason0 IS NULL
        AND q.precinct_old IS NOT DISTINCT FROM c.precinct_old
        AND q.ts_old IS NOT DISTINCT FROM c.ts_old)
    THEN 'conflict' ELSE reason0 END AS reason FROM {p}_chk c)
"""


def _fact_deletes_decided(p: str = "fd") -> str:
    return f"""
{p}_req AS (SELECT DISTINCT * FROM fact_deletes),
{p}_dec AS (
  SELECT r.*, CASE WHEN request_id > (
      SELECT min(q.request_id) FROM {p}_req q WHERE q.precinct IS NOT DISTINCT FROM r.precinct
        AND q.ts IS NOT DISTINCT FROM r.ts) THEN 'conflict' END AS reason FROM {p}_req r)
"""


def _dim_inserts_decided(p: str = "pi") -> str:
    return f"""
{p}_req AS (SELECT DISTINCT * FROM precinct_inserts),
{p}_chk AS (SELECT r.*, CASE
    WHEN r.precinct IS NULL THEN 'null_key'
    WHEN EXISTS (SELECT 1 FROM dim d WHERE d.precinct = r.precinct) THEN 'key_taken'
    WHEN length(r.state) > 2 OR length(r.locality) > 255 THEN 'too_long'
  END AS reason0 FROM {p}_req r),
{p}_dec AS (
  SELECT c.*, CASE WHEN reason0 IS NULL AND request_id > (
      SELECT min(q.request_id) FROM {p}_chk q WHERE q.reason0 IS NULL AND q.precinct = c.precinct)
    THEN 'conflict' ELSE reason0 END AS reason FROM {p}_chk c)
"""


def _dim_updates_decided(p: str = "pu") -> str:
    return f"""
{p}_req AS (SELECT DISTINCT * FROM precinct_updates),
{p}_chk AS (SELECT r.*, CASE
    WHEN r.precinct IS NULL THEN 'null_key'
    WHEN length(r.state) > 2 OR length(r.locality) > 255 THEN 'too_long'
    WHEN r.precinct IS DISTINCT FROM r.precinct_old
         AND EXISTS (SELECT 1 FROM dim d WHERE d.precinct = r.precinct) THEN 'key_taken'
    WHEN r.precinct IS DISTINCT FROM r.precinct_old
         AND EXISTS (SELECT 1 FROM facts f WHERE f.precinct = r.precinct_old) THEN 'has_facts'
  END AS reason0 FROM {p}_req r),
{p}_claims AS (SELECT request_id, precinct_old AS k FROM {p}_chk WHERE reason0 IS NULL
               UNION SELECT request_id, precinct FROM {p}_chk WHERE reason0 IS NULL),
{p}_lost AS (SELECT DISTINCT c.request_id FROM {p}_claims c WHERE c.request_id > (
               SELECT min(q.request_id) FROM {p}_claims q WHERE q.k IS NOT DISTINCT FROM c.k)),
{p}_dec AS (
  SELECT c.*, CASE WHEN reason0 IS NULL AND request_id IN (SELECT request_id FROM {p}_lost)
    THEN 'conflict' ELSE reason0 END AS reason FROM {p}_chk c)
"""


def _dim_deletes_decided(p: str = "pd") -> str:
    return f"""
{p}_req AS (SELECT DISTINCT * FROM precinct_deletes),
{p}_dec AS (
  SELECT r.*, CASE WHEN request_id > (
      SELECT min(q.request_id) FROM {p}_req q WHERE q.precinct IS NOT DISTINCT FROM r.precinct)
    THEN 'conflict' END AS reason FROM {p}_req r)
"""


_SHIFT = """CASE WHEN a.request_id IS NOT NULL AND f.ts >= a.ts
     THEN CASE WHEN lower(a.from_candidate) = 'trump' THEN a.vote_num ELSE -a.vote_num END
     ELSE 0 END"""

MOVE_VOTES_VALIDATION_SQL = "WITH " + _moves_decided() + """
SELECT request_id, reason IS NULL AS accepted, reason FROM vm_dec
"""

_MOVED = _moves_decided() + f""",
moved AS (
  SELECT f.id, f.ts, f.state, f.locality, f.precinct, f.geo, f.totalvotes,
         f.biden + {_SHIFT} AS biden, f.trump - {_SHIFT} AS trump, f.filestamp
  FROM tally_feed f LEFT JOIN (SELECT * FROM vm_dec WHERE reason IS NULL) a
    ON a.precinct = f.precinct)
"""

MOVE_VOTES_SQL = "WITH " + _MOVED + "SELECT * FROM moved"

_PICK = """
SELECT precinct, CASE WHEN biden > trump THEN 'Biden' WHEN trump > biden THEN 'Trump'
                      ELSE 'Tied' END AS winner,
  CASE WHEN biden IS NULL OR trump IS NULL THEN NULL
       ELSE greatest(biden, trump)::DOUBLE / nullif(totalvotes, 0) * 100.0 END AS winning_pct,
  totalvotes
FROM (SELECT *, row_number() OVER (PARTITION BY precinct ORDER BY ts DESC NULLS LAST,
        totalvotes DESC NULLS LAST, biden DESC NULLS LAST, trump DESC NULLS LAST) AS rn
      FROM {src}) WHERE rn = 1
"""

WINNERS_AFTER_MOVES_SQL = "WITH " + _MOVED + f""",
after AS ({_PICK.format(src="moved")}),
before AS ({_PICK.format(src="tally_feed")})
SELECT a.precinct, a.winner, a.winning_pct, a.totalvotes,
  a.winner IS DISTINCT FROM b.winner AS changed
FROM after a LEFT JOIN before b ON a.precinct IS NOT DISTINCT FROM b.precinct
"""

INSERT_FACTS_SQL = "WITH " + _BASE + "," + _fact_inserts_decided() + """
SELECT * FROM facts
UNION ALL SELECT precinct, ts, id, totalvotes, biden, trump, filestamp FROM fi_dec WHERE reason IS NULL
"""

LOG_FACT_INSERTS_SQL = "WITH " + _BASE + "," + _fact_inserts_decided() + """
SELECT precinct, ts, id, totalvotes, biden, trump, filestamp, 'insert' AS op, request_id
FROM fi_dec WHERE reason IS NULL
"""

INSERT_DIMENSION_SQL = "WITH " + _BASE + "," + _dim_inserts_decided() + """
SELECT * FROM dim
UNION ALL SELECT precinct, geo, locality, state FROM pi_dec WHERE reason IS NULL
"""

LOG_DIMENSION_INSERTS_SQL = "WITH " + _BASE + "," + _dim_inserts_decided() + """
SELECT precinct, geo, locality, state, 'insert' AS op, request_id FROM pi_dec WHERE reason IS NULL
"""

DELETE_FACTS_SQL = "WITH " + _BASE + "," + _fact_deletes_decided() + """
SELECT * FROM facts f WHERE NOT EXISTS (
  SELECT 1 FROM fd_dec a WHERE a.reason IS NULL AND a.precinct = f.precinct AND a.ts = f.ts)
"""

LOG_FACT_DELETES_SQL = "WITH " + _BASE + "," + _fact_deletes_decided() + """
SELECT f.*, 'delete' AS op, a.request_id FROM facts f
JOIN fd_dec a ON a.reason IS NULL AND a.precinct = f.precinct AND a.ts = f.ts
"""

DELETE_DIMENSION_SQL = "WITH " + _BASE + "," + _dim_deletes_decided() + """
SELECT * FROM dim d WHERE NOT EXISTS (
  SELECT 1 FROM pd_dec a WHERE a.reason IS NULL AND a.precinct = d.precinct)
"""

LOG_DIMENSION_DELETES_SQL = "WITH " + _BASE + "," + _dim_deletes_decided() + """
SELECT d.*, 'delete' AS op, a.request_id FROM dim d
JOIN pd_dec a ON a.reason IS NULL AND a.precinct = d.precinct
"""

UPDATE_FACTS_SQL = "WITH " + _BASE + "," + _fact_updates_decided() + """
SELECT CASE WHEN a.request_id IS NULL THEN f.precinct ELSE a.precinct END AS precinct,
  CASE WHEN a.request_id IS NULL THEN f.ts ELSE a.ts END AS ts,
  CASE WHEN a.request_id IS NULL THEN f.id ELSE a.id END AS id,
  CASE WHEN a.request_id IS NULL THEN f.totalvotes ELSE a.totalvotes END AS totalvotes,
  CASE WHEN a.request_id IS NULL THEN f.biden ELSE a.biden END AS biden,
  CASE WHEN a.request_id IS NULL THEN f.trump ELSE a.trump END AS trump,
  CASE WHEN a.request_id IS NULL THEN f.filestamp ELSE a.filestamp END AS filestamp
FROM facts f LEFT JOIN (SELECT * FROM fu_dec WHERE reason IS NULL) a
  ON a.precinct_old = f.precinct AND a.ts_old = f.ts
"""

LOG_FACT_UPDATES_SQL = "WITH " + _BASE + "," + _fact_updates_decided() + """
SELECT f.*, 'update' AS op, a.request_id, a.id AS new_id FROM facts f
JOIN fu_dec a ON a.reason IS NULL AND a.precinct_old = f.precinct AND a.ts_old = f.ts
"""

UPDATE_DIMENSION_SQL = "WITH " + _BASE + "," + _dim_updates_decided() + """
SELECT CASE WHEN a.request_id IS NULL THEN d.precinct ELSE a.precinct END AS precinct,
  CASE WHEN a.request_id IS NULL THEN d.geo ELSE a.geo END AS geo,
  CASE WHEN a.request_id IS NULL THEN d.locality ELSE a.locality END AS locality,
  CASE WHEN a.request_id IS NULL THEN d.state ELSE a.state END AS state
FROM dim d LEFT JOIN (SELECT * FROM pu_dec WHERE reason IS NULL) a ON a.precinct_old = d.precinct
"""

LOG_DIMENSION_UPDATES_SQL = "WITH " + _BASE + "," + _dim_updates_decided() + """
SELECT d.*, 'update' AS op, a.request_id FROM dim d
JOIN pu_dec a ON a.reason IS NULL AND a.precinct_old = d.precinct
"""

CORRECTION_REJECTIONS_SQL = "WITH " + _BASE + "," + ",".join([
    _moves_decided(), _fact_inserts_decided(), _fact_updates_decided(), _fact_deletes_decided(),
    _dim_inserts_decided(), _dim_updates_decided(), _dim_deletes_decided()]) + """
SELECT 'vote_moves' AS batch, request_id, reason FROM vm_dec WHERE reason IS NOT NULL
UNION ALL SELECT 'fact_inserts', request_id, reason FROM fi_dec WHERE reason IS NOT NULL
UNION ALL SELECT 'fact_updates', request_id, reason FROM fu_dec WHERE reason IS NOT NULL
UNION ALL SELECT 'fact_deletes', request_id, reason FROM fd_dec WHERE reason IS NOT NULL
UNION ALL SELECT 'precinct_inserts', request_id, reason FROM pi_dec WHERE reason IS NOT NULL
UNION ALL SELECT 'precinct_updates', request_id, reason FROM pu_dec WHERE reason IS NOT NULL
UNION ALL SELECT 'precinct_deletes', request_id, reason FROM pd_dec WHERE reason IS NOT NULL
"""

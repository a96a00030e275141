"""Documents that share at least 80 % of their five-word shingles.

The join is exact.  Its steps:

1. Each document becomes a set of shingle hashes.  Shingles that many
   documents share come last in the order of a set.
2. Two linked documents share at least ``agreed(n)`` shingles among the first
   ``n // 5 + agreed(n)`` of each set, so only those go through a shuffle, as
   keys.  A document that shares fewer with all others together has no link.
   Most documents that have a passage in common end here.
3. Large groups of near copies are joined early: each set is verified against
   one central set that shares many of its keys.
4. Of its shared keys a set leaves out the most widespread ones, as many as a
   link can spare.  Where a key still meets sets of several groups, a tree over count vectors
   finds the pairs that can be similar.  Shingles are hashed to GROUPS groups;
   the overlap of two sets is at most the sum over groups of the smaller
   count, and for a tree node the largest counts below it bound all its sets.
   Keys with many sets are dealt out in blocks.  A pair that already met at
   one of the last few keys of both sets is not returned again.  Finer counts,
   kept modulo 2, are looked up once a pair and sort out most of those just
   under the limit.
5. Pairs that survive are verified on the whole sets; connected components of
   the verified links give the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaptally.llm import sieve
from snaptally.llm.text_arrays import (U64, distinct_sorted, list_array, mix, shingles, slices,
                                       utf8)
from snaptally.operators.components import connected_components
from snaptally.plans.output import new_version_path, write_table

GROUPS = 64
#: Coarse counts from here on stand for any number.
MOST = 2**16 - 1
FANOUT = 16
#: Linked sets share one in so many of their shingles as keys, and one more.
AGREED_PART = 20
#: Bits for odd counts, at least so many times the shingles of a set.
FINER = 4
#: Earlier keys of a set by which pairs that met before are told.
RECENT = 4
#: A shingle is common if this share of all documents has it.
COMMON_SHARE = 0.005
#: Sets of one key that one group of a task compares; more are dealt out in blocks.
BLOCK = 2048
#: Node pairs that a tree search opens at once.
FRONTIER = 1024


def may_link(overlap: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether an overlap reaches 80 % of the union, given both sizes' sum."""
    return 9 * overlap >= 4 * sizes


def agreed(n):
    """Keys that a set of n shingles shares with a linked set that isn't smaller."""
    return n // AGREED_PART + 1


def needed(n):
    """Keys that a set of n shingles shares with any set it is linked with.

    The smaller one of two linked sets has at least four fifths of the larger.
    """
    return agreed((4 * n + 4) // 5)


def _sets(part: pa.RecordBatch, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, common ones last (their top bit is set)."""
    value, count = shingles(*utf8(part.column("text")))
    value >>= U64(1)
    if len(common):
        place = np.minimum(np.searchsorted(common, value), len(common) - 1)
        value[common[place] == value] |= U64(1 << 63)
    return distinct_sorted(value, count)


def _set_ids(value: np.ndarray, count: np.ndarray) -> np.ndarray:
    """A 64-bit id for each set, equal for equal sets; 0 for the empty set."""
    sums = np.concatenate((np.zeros(1, U64), np.cumsum(mix(value))))
    end = np.cumsum(count)
    return np.where(count > 0, mix(sums[end] - sums[end - count] + count.astype(U64)),
                    U64(0)).view(np.int64)


def count_vectors(value: np.ndarray, count: np.ndarray) -> list[bytes]:
    """Each set's counts by hash group: GROUPS counts, then finer ones modulo 2.

    The counts are unsigned 16-bit integers.  Of the finer groups, at least
    FINER times as many as shingles, only a bit each is kept, whether the count
    is odd.
    """
    doc = np.repeat(np.arange(len(count)), count)
    group = value.view(np.int64)
    coarse = np.bincount(doc * GROUPS + (group & (GROUPS - 1)), minlength=len(count) * GROUPS)
    coarse = np.minimum(coarse, MOST).astype(np.uint16).reshape(-1, GROUPS)
    width = np.maximum(64, 1 << np.ceil(np.log2(np.maximum(FINER * count, 1))).astype(np.int64))
    at = np.concatenate(([0], np.cumsum(width)))
    odd = np.packbits((np.bincount(at[doc] + (group & (width[doc] - 1)), minlength=at[-1]) & 1)
                      .astype(np.uint8))
    at = (at // 8).tolist()
    return [c.tobytes() + odd[a:b].tobytes() for c, a, b in zip(coarse, at[:-1], at[1:])]


def least_difference(x: np.ndarray, y: np.ndarray) -> int:
    """The fewest shingles that only one of two sets has, by their odd counts.

    A group whose counts differ by an odd number holds at least one.
    """
    width = min(len(x), len(y))
    x, y = (np.bitwise_xor.reduce(v.reshape(-1, width), 0) for v in (x, y))
    return int(np.bitwise_count(x ^ y).sum())


def common_shingles(docs: DataFrame) -> np.ndarray:
    """Hashes of the shingles that over COMMON_SHARE of all documents hold.

    A shingle with that share overall has it in some batch, so each batch
    reports its own frequent ones.  At most (mean set size / share) of them
    can exist, however many documents there are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            value = np.concatenate([_sets(part, np.zeros(0, U64))[0]
                                    for part in slices(batch, "text")])
            least = max(8, COMMON_SHARE * batch.num_rows)
            # a bucket of hashes that is rare holds no frequent shingle
            bucket = (value >> U64(41)).astype(np.int64)
            value = value[np.bincount(bucket, minlength=1 << 22)[bucket] >= least]
            key, n = np.unique(value, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[n >= least].view(np.int64)), pa.array(n[n >= least])], ["key", "n"])

    least = max(8, COMMON_SHARE / 2 * docs.count())
    found = (docs.select("text").mapInArrow(run, "key long, n long")
             .groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    return np.sort(found.select("key").toArrow()["key"].to_numpy().view(U64))


def _profiles(docs: DataFrame, common: Broadcast) -> DataFrame:
    """(doc_id, n, node, keys): set size, set id, keys to share."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                value, count = _sets(part, common.value)
                rank = np.arange(len(value)) - np.repeat(np.cumsum(count) - count, count)
                keys = np.where(count > 0, count // 5 + agreed(count), 0)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(count, pa.int64()),
                     pa.array(_set_ids(value, count)),
                     list_array(value[rank < np.repeat(keys, count)].view(np.int64), keys,
                                pa.int64())],
                    ["doc_id", "n", "node", "keys"])

    return docs.mapInArrow(run, "doc_id long, n long, node long, keys array<long>")


def _shared_keys(profiles: DataFrame) -> DataFrame:
    """(key, docs, node, n, telling, spread) for the keys that sets share with other sets.

    Sets that share fewer keys than a link needs are left out.  ``docs`` is how
    many documents have the key, ``spread`` its sum over the set's keys.  The
    search for pairs needs only the telling keys: all but the most widespread
    ones of a set, one fewer than it needs.  Any two linked sets have the rarest
    key that they share among these.
    """
    # All keys pass here, so they go without their sets; keys that only copies of one
    # set share are told apart below.
    keys = profiles.select(F.explode("keys").alias("key"))
    shared = write_table(keys.groupBy("key").agg(F.count("*").alias("docs")).where("docs > 1"),
                         new_version_path(profiles.sparkSession, "shared_keys"))
    known = sieve.build(shared, "key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = batch.column("keys").flatten().to_numpy()
            count = batch.column("keys").value_lengths().to_numpy()
            row = np.repeat(np.arange(len(count)), count)
            keep = sieve.passes(known.value, value)
            enough = (np.bincount(row[keep], minlength=len(count))
                      >= needed(batch.column("n").to_numpy()))
            # of a batch's copies one stands for all
            alone = np.zeros(len(count), bool)
            alone[np.unique(batch.column("node").to_numpy(), return_index=True)[1]] = True
            keep &= (enough & alone)[row]
            row = row[keep]
            yield pa.RecordBatch.from_arrays(
                [pa.array(value[keep]), batch.column("node").take(pa.array(row)),
                 batch.column("n").take(pa.array(row))], ["key", "node", "n"])

    some = profiles.select("node", "n", "keys").mapInArrow(run, "key long, node long, n long")
    own = Window.partitionBy("node")
    least = F.expr(f"(4 * n + 4) div 5 div {AGREED_PART} + 1")
    # dealt out by key, the rows stay where they are until the sets' own windows
    sets = F.count("*").over(Window.partitionBy("key"))
    return (some.repartition("key").distinct().withColumn("sets", sets).where("sets > 1")
            .join(shared, "key")
            .withColumn("place", F.row_number().over(own.orderBy(F.desc("docs"), F.desc("key"))))
            .withColumn("keys", F.count("*").over(own))
            .withColumn("spread", F.sum("docs").over(own)).where(F.col("keys") >= least)
            .select("key", "docs", "node", "n", (F.col("place") >= least).alias("telling"),
                    "spread"))


def _centers(members: DataFrame) -> DataFrame:
    """(node, center): for each set the one to try first.

    The set whose keys are the most widespread stands for a key; in a group of
    near copies that is the text they were made from, which most of them link
    with.  A set is paired with the center of most of its keys.
    """
    center = F.max_by("node", F.struct("spread", "node")).over(Window.partitionBy("key"))
    return (members.withColumn("center", center).where("node <> center").groupBy("node", "center")
            .agg(F.count("*").alias("keys"), F.first("n").alias("n"))
            .where("5 * keys >= 2 * (n div 5 + 1)")
            .groupBy("node").agg(F.max_by("center", F.struct("keys", "center")).alias("center")))


def _verified(pairs: DataFrame, docs: DataFrame, profiles: DataFrame,
              common: Broadcast) -> DataFrame:
    """The pairs (a, b) of set ids that are linked, checked on the whole sets."""
    spark = docs.sparkSession
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = write_table(
        profiles.select("node", "doc_id").where("doc_id is not null").join(nodes, "node", "semi")
        .groupBy("node").agg(F.min("doc_id").alias("doc_id")),
        new_version_path(spark, "wanted_sets"))
    known = sieve.build(wanted, "node")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                value, count = _sets(part, common.value)
                node = _set_ids(value, count)
                keep = sieve.passes(known.value, node) & (count > 0)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").filter(pa.array(keep)), pa.array(node[keep]),
                     list_array(value[np.repeat(keep, count)].view(np.int64), count[keep],
                                pa.int64())], ["doc_id", "node", "items"])

    sets = write_table(docs.mapInArrow(read, "doc_id long, node long, items array<long>")
                       .join(wanted, ["node", "doc_id"], "semi").select("node", "items"),
                       new_version_path(spark, "sets"))

    shared = F.size(F.array_intersect("x", "y"))
    return write_table(
        pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
        .where(9 * shared >= 4 * (F.size("x") + F.size("y"))).select("a", "b"),
        new_version_path(spark, "links"))


def _order(points: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """An order that puts sets of similar size and counts side by side."""
    done, todo = [], [np.argsort(sizes, kind="stable")]
    while todo:
        rows = todo.pop()
        if len(rows) <= FANOUT:
            done.append(rows)
            continue
        some = points[rows]
        widest = int(np.argmax(some.max(0) - some.min(0)))
        half = (len(rows) // 2 + FANOUT - 1) // FANOUT * FANOUT
        rows = rows[np.argpartition(some[:, widest], min(half, len(rows) - 1))]
        todo += [rows[half:], rows[:half]]
    return np.concatenate(done)


def similar_pairs(points: np.ndarray, sizes: np.ndarray,
                  label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs with unlike labels whose count vectors allow a link.

    An R-tree over the vectors is joined with itself from the root down.  A
    pair of nodes stays open while their largest counts allow enough overlap
    for their smallest sets, and unless all below both has one label.
    """
    order = _order(points, sizes)
    points, sizes, label = points[order], sizes[order], label[order]
    levels = [(points, sizes, label, label)]
    while len(levels[-1][0]) > 1:
        top, least, low, high = levels[-1]
        cut = np.arange(0, len(top), FANOUT)
        levels.append((np.maximum.reduceat(top, cut), np.minimum.reduceat(least, cut),
                       np.minimum.reduceat(low, cut), np.maximum.reduceat(high, cut)))
    found: list[np.ndarray] = []
    todo = [(len(levels) - 1, np.zeros((1, 2), np.int64))]
    while todo:
        depth, open_ = todo.pop()
        if len(open_) > FRONTIER:
            todo += [(depth, open_[i:i + FRONTIER]) for i in range(0, len(open_), FRONTIER)]
            continue
        if depth == 0:
            found.append(open_)
            continue
        top, least, low, high = levels[depth - 1]
        child = np.arange(FANOUT)
        x = np.repeat(open_[:, :1] * FANOUT + child, FANOUT, axis=1).ravel()
        y = np.tile(open_[:, 1:] * FANOUT + child, (1, FANOUT)).ravel()
        keep = (y < len(top)) & ((x < y) if depth == 1 else (x <= y))
        x, y = x[keep], y[keep]
        keep = ~((low[x] == high[x]) & (low[y] == high[y]) & (low[x] == low[y]))
        x, y = x[keep], y[keep]
        keep = may_link(np.minimum(top[x], top[y]).sum(1), least[x] + least[y])
        if keep.any():
            todo.append((depth - 1, np.stack((x[keep], y[keep]), 1)))
    pairs = order[np.concatenate(found)] if found else np.zeros((0, 2), np.int64)
    return pairs[:, 0], pairs[:, 1]


def _vectors(rows: DataFrame, docs: DataFrame, common: Broadcast) -> DataFrame:
    """(node, groups): the count vectors of the sets in ``rows``, and of few others.

    Most sets never need one, so they are made from the texts when it is known which do.
    """
    known = sieve.build(rows.select("node").distinct(), "node")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                value, count = _sets(part, common.value)
                node = _set_ids(value, count)
                keep = sieve.passes(known.value, node) & (count > 0)
                groups = count_vectors(value[np.repeat(keep, count)], count[keep])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[keep]), pa.array(groups, pa.binary())], ["node", "groups"])

    return write_table(docs.select("text").mapInArrow(run, "node long, groups binary")
                       .groupBy("node").agg(F.first("groups").alias("groups")),
                       new_version_path(docs.sparkSession, "open_vectors"))


def _candidates(members: DataFrame, docs: DataFrame, common: Broadcast) -> DataFrame:
    """Pairs of sets that share a key, belong to different groups of copies
    and can be similar by their count vectors.

    The shingles of a passage are often held by the very same sets.  Such keys
    give the same pairs, so one of them is searched; a digest of 128 bits tells
    which keys have the same sets.

    ``recent`` holds the last few keys before this one that a set is searched
    for.  Two sets that have one of these in common were compared there, so
    near copies come back about once and not for every key they share.
    """
    spread = (members.groupBy("key")
              .agg(F.min("label").alias("low"), F.max("label").alias("high"),
                   F.count("*").alias("sets"), F.bit_xor(F.xxhash64("node")).alias("digest"),
                   F.bit_xor(F.xxhash64("node", F.lit(1))).alias("digest2"))
              .where("low <> high")
              .groupBy("sets", "digest", "digest2").agg(F.min("key").alias("key"))
              .select("key", "sets"))
    before = Window.partitionBy("node").orderBy("key")
    recent = F.array(*(F.lag("key", i).over(before) for i in range(1, RECENT + 1)))
    rows = write_table(members.join(spread, "key").withColumn("recent", recent),
                       new_version_path(members.sparkSession, "open_keys"))
    vectors = _vectors(rows, docs, common)
    few = _pairs_of_rare_keys(rows.where(F.col("sets") <= FANOUT))
    many = _pairs_of_common_keys(rows.where(F.col("sets") > FANOUT), vectors)
    return _fitting(few.unionByName(many).distinct(), vectors)


def _pairs_of_rare_keys(rows: DataFrame) -> DataFrame:
    """The pairs (a, b, an, bn) at keys of at most FANOUT sets, with the sets' sizes."""
    x, y = (rows.select("key", F.col("node").alias(i), F.col("n").alias(i + "n"),
                        F.col("label").alias(i + "label"), F.col("recent").alias(i + "recent"))
            for i in "ab")
    return (x.join(y, "key").where("a < b and alabel <> blabel")
            .where("9 * least(an, bn) >= 4 * (an + bn)")
            .where(~F.coalesce(F.arrays_overlap("arecent", "brecent"), F.lit(False)))
            .select("a", "b", "an", "bn"))


def _fitting(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """The pairs (a, b) whose counts, coarse and finer ones, allow a link."""
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                sizes = part["an"].to_numpy() + part["bn"].to_numpy()
                keep = may_link(np.minimum(_coarse(part["x"]), _coarse(part["y"])).sum(1), sizes)
                keep &= 9 * np.array([*map(least_difference, _finer(part["x"]),
                                           _finer(part["y"]))]) <= sizes
                yield part.loc[keep, ["a", "b"]]

    return (pairs.join(vectors.toDF("a", "x"), "a").join(vectors.toDF("b", "y"), "b")
            .mapInPandas(run, "a long, b long"))


def _pairs_of_common_keys(rows: DataFrame, vectors: DataFrame) -> DataFrame:
    """The pairs (a, b, an, bn) at keys of many sets, found by a tree for each block of a key.

    A set comes with each of its keys, so it brings only its coarse counts.
    """
    blocks = F.ceil(F.col("sets") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    coarse = vectors.select("node", F.substring("groups", 1, 2 * GROUPS).alias("groups"))
    dealt = (rows.join(coarse, "node").withColumn("blocks", blocks).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("key", F.least("own", "other").alias("x"), F.greatest("own", "other")
                     .alias("y"), "node", "n", "label", "groups",
                     F.transform("recent", lambda k: F.coalesce(k, F.lit(0))).alias("recent")))

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for part in parts:
            part = part if rest is None else pd.concat((rest, part), ignore_index=True)
            run_ = part[["key", "x", "y"]].to_numpy()
            cut = np.flatnonzero((run_[1:] != run_[:-1]).any(1)) + 1
            if len(cut):
                yield _pairs_of_runs(part.iloc[:cut[-1]], np.append(0, cut))
                part = part.iloc[cut[-1]:]
            rest = part
        if rest is not None and len(rest):
            yield _pairs_of_runs(rest, np.array([0, len(rest)]))

    return (dealt.repartition("key", "x", "y").sortWithinPartitions("key", "x", "y")
            .mapInPandas(run, "a long, b long, an long, bn long"))


def _coarse(groups: pd.Series) -> np.ndarray:
    """The coarse counts of each set."""
    points = np.stack([np.frombuffer(g, np.uint16, GROUPS) for g in groups])
    return np.where(points == MOST, 2**24, points.astype(np.int32))


def _finer(groups: pd.Series) -> list[np.ndarray]:
    """The bits of each set's finer counts."""
    return [np.frombuffer(g, np.uint8, offset=2 * GROUPS) for g in groups]


def _pairs_of_runs(part: pd.DataFrame, cut: np.ndarray) -> pd.DataFrame:
    """Search each run of rows with one key."""
    node, sizes, label = (part[c].to_numpy() for c in ("node", "n", "label"))
    points = _coarse(part["groups"])
    recent = np.stack(part["recent"].to_list())
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for lo, hi in zip(cut[:-1].tolist(), cut[1:].tolist()):
        x, y = similar_pairs(points[lo:hi], sizes[lo:hi], label[lo:hi])
        met = np.zeros(len(x), bool)
        for i in range(RECENT):  # 0 stands for no key
            own = recent[lo + x, i]
            met |= ((own[:, None] == recent[lo + y]) & (own != 0)[:, None]).any(1)
        left.append(x[~met] + lo)
        right.append(y[~met] + lo)
    x, y = np.concatenate(left), np.concatenate(right)
    x, y = np.where(node[x] < node[y], (x, y), (y, x))
    return pd.DataFrame({"a": node[x], "b": node[y], "an": sizes[x], "bn": sizes[y]}
                        ).drop_duplicates(["a", "b"])


def similar_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    component_id is the smallest doc_id reachable over links, itself included.
    Texts that are null, empty or without words have no shingles and link with
    nothing.  Rows with equal texts are linked.  A row whose doc_id is null
    gets its component's id and never gives one.  Only doc_id and text are
    read, so other columns may have any name.
    """
    spark = docs.sparkSession
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
    common = spark.sparkContext.broadcast(common_shingles(docs))
    profiles = write_table(_profiles(docs, common), new_version_path(spark, "shingle_profiles"))
    members = write_table(_shared_keys(profiles), new_version_path(spark, "shared_members"))

    near = write_table(_centers(members).toDF("a", "b"), new_version_path(spark, "set_centers"))
    first = _verified(near, docs, profiles, common)
    merged = connected_components(first, "a", "b").toDF("node", "label")
    labelled = (members.where("telling").join(merged, "node", "left")
                .select("key", "node", "n", F.coalesce("label", "node").alias("label")))
    pairs = write_table(_candidates(labelled, docs, common),
                        new_version_path(spark, "similar_pairs"))
    links = first.unionByName(_verified(pairs, docs, profiles, common))
    merged = connected_components(links, "a", "b").toDF("node", "label")

    rows = (profiles.select("doc_id", "n", "node").join(merged, "node", "left")
            .select("doc_id", "n", F.coalesce("label", "node").alias("label")))
    lowest = rows.where("n > 0").groupBy("label").agg(F.min("doc_id").alias("lowest"))
    return (rows.join(lowest, "label", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("lowest")).otherwise(F.col("doc_id"))
                    .alias("component_id")))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that are similar to one with a smaller doc_id.

    One document of each connected group stays, the one with the smallest id;
    rows without a doc_id stay.
    """
    extra = similar_documents(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)

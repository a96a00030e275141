"""Mine hard negatives: rows of other labels that score nearly as high as a positive.

Scores are inner products of vectors rounded down to whole numbers, so they
are exact and ties are real.  A block of anchors meets a part of the table in
one task.  There the vectors stand in buckets by length, each with a sorted
list of every coordinate: the least score an anchor still needs bounds the
coordinates where the anchor is largest, and only vectors within all these
bounds are scored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaptally.plans.output import new_version_path, write_table

#: Vectors of a part, anchors of a block, vectors of a bucket.
PART, BLOCK, BUCKET = 8192, 4096, 1024
#: Coordinates of an anchor that select candidates.
FOCUS = 4
#: Each round reads this many times as many parts as all rounds before it.
GROWTH = 4

_LEAST, _MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
_FOUND = "anchor_id long, want long, vec_id long, score long"


class Bucket:
    """Vectors of similar length with a sorted list of every coordinate's values."""

    def __init__(self, vectors: np.ndarray, length: np.ndarray):
        unit = vectors / np.maximum(length, 1e-300)[:, None]
        self.order = np.argsort(unit, 0)
        self.values = np.take_along_axis(unit, self.order, 0)
        self.longest, self.shortest = length.max(), length.min()

    def candidates(self, anchor: np.ndarray, length: float, focus: np.ndarray,
                   least: int) -> np.ndarray:
        """Rows that may reach the score ``least``; none that does is left out."""
        size = length * (self.longest if least > 0 else self.shortest)
        rows = len(self.order)
        if least == _LEAST or size == 0:
            return np.arange(rows if least <= 0 else 0)
        cosine = least / size
        if cosine > 1 + 1e-9:
            return np.arange(0)
        # a vector within the angle of the anchor has each coordinate's angle within it too
        reach = np.arccos(np.clip(cosine, -1, 1)) + 1e-6
        angle = np.arccos(np.clip(anchor[focus] / length, -1, 1))
        low, high = np.cos(np.minimum(angle + reach, np.pi)), np.cos(np.maximum(angle - reach, 0))
        hits = np.zeros(rows, np.int64)
        for at, lo, hi in zip(focus, low - 1e-9, high + 1e-9):
            begin, end = np.searchsorted(self.values[:, at], (lo, hi))
            hits[self.order[begin:end, at]] += 1
        return np.flatnonzero(hits == len(focus))


def best_in_part(part: pd.DataFrame, anchors: pd.DataFrame, same: bool, k: int) -> pd.DataFrame:
    """For each range of scores an anchor wants, its ``k`` best rows of the part within it."""
    out = []
    if len(part) and len(anchors):
        vectors = np.stack(part["v"]).astype(np.int64)
        length = np.sqrt((vectors.astype(float) ** 2).sum(1))
        order = np.argsort(-length, kind="stable")
        vectors, length = vectors[order], length[order]
        ids, labels = part["id"].to_numpy()[order], part["label"].to_numpy()[order]
        buckets = [(lo, Bucket(vectors[lo:lo + BUCKET], length[lo:lo + BUCKET]))
                   for lo in range(0, len(ids), BUCKET)]
        for own, label, anchor, want, low, high in zip(*(
                anchors[c] for c in ("id", "label", "v", "want", "low", "high"))):
            anchor, floor = np.asarray(anchor, np.int64), np.array(low)
            size = float(np.sqrt((anchor.astype(float) ** 2).sum()))
            focus = np.argsort(-np.abs(anchor), kind="stable")[:FOCUS]
            row, score = np.zeros(0, np.int64), np.zeros(0, np.int64)
            for begin, bucket in buckets:
                at = begin + bucket.candidates(anchor, size, focus, floor.min())
                at = at[((labels[at] == label) == same) & (ids[at] != own)]
                row = np.append(row, at)
                score = np.append(score, vectors[at] @ anchor)
                best = np.lexsort((ids[row], -score))
                row, score = row[best], score[best]
                inside = (score >= floor[:, None]) & (score <= high[:, None])
                inside &= np.cumsum(inside, 1) <= k
                full = inside.sum(1) == k
                worst = np.where(inside, score, _MOST).min(1, initial=_MOST)
                floor[full] = worst[full]
                kept = inside.any(0)
                row, score, inside = row[kept], score[kept], inside[:, kept]
            of, at = np.nonzero(inside)
            out.append(pd.DataFrame({"anchor_id": own, "want": np.asarray(want)[of],
                                     "vec_id": ids[row[at]], "score": score[at]}))
    return pd.concat(out) if out else pd.DataFrame(columns=["anchor_id", "want", "vec_id", "score"])


def search(vectors: DataFrame, parts: int, wants: DataFrame, same: bool, k: int) -> DataFrame:
    """The ``k`` best rows, of the same or of other labels, within every wanted range of scores.

    ``vectors`` has (part, size, id, label, v), ``wants`` (id, label, v, want,
    low, high).  Returns (anchor_id, want, vec_id, score).  Rounds read more
    and more parts; each passes on the worst score kept, so that later parts
    return only rows that beat it and the rows passed on hardly grow with the table.
    """
    spark = vectors.sparkSession
    wants = write_table(wants, new_version_path(spark, "wanted_scores"))
    found, begin = None, 0
    of_want = Window.partitionBy("anchor_id", "want").orderBy(F.desc("score"), "vec_id")
    asked = wants.select("id").distinct().count()
    blocks = -(-asked // BLOCK)
    while begin < parts and blocks:
        end = min(parts, begin + max(1, begin) * GROWTH)
        open_ = wants
        if found is not None:
            floors = (found.groupBy(F.col("anchor_id").alias("id"), "want")
                      .agg(F.min("score").alias("floor"), F.count("*").alias("n")).where(f"n = {k}"))
            open_ = wants.join(floors, ["id", "want"], "left") \
                .withColumn("low", F.greatest("low", "floor"))
        one = F.struct("want", "low", "high")
        anchors = (open_.groupBy("id").agg(F.first("label").alias("label"), F.first("v").alias("v"),
                                           F.collect_list(one).alias("w"))
                   .select("id", "label", "v", F.size("v").alias("size"),
                           *[F.col("w")[c].alias(c) for c in ("want", "low", "high")],
                           F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
                           F.explode(F.sequence(F.lit(begin), F.lit(end - 1))).alias("part")))
        rows = (vectors.where(F.col("part").between(begin, end - 1))
                .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
        keys = ["part", "block", "size"]
        more = (rows.groupBy(*keys).cogroup(anchors.groupBy(*keys))
                .applyInPandas(lambda part, some: best_in_part(part, some, same, k), _FOUND))
        if found is not None:
            more = more.unionByName(found)
        found = write_table(more.withColumn("at", F.row_number().over(of_want))
                            .where(F.col("at") <= k).drop("at"),
                            new_version_path(spark, "best_scores"))
        begin = end
    return spark.createDataFrame([], _FOUND) if found is None else found


def mine(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5,
         least: int = 80, most: int = 100, scale: int = 256, id_column: str = "vec_id",
         vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Hard negatives for each of an anchor's nearest positives.

    Components are multiplied by ``scale`` and rounded down; a score is the
    inner product of two such vectors and goes before a lower one, ties by
    smaller id.  ``is_anchor`` is an SQL condition on ``id``.  An anchor's
    positives are its first ``positives`` other rows of the same label.  Its
    negatives for a positive are the first ``negatives`` rows of other labels
    that score ``least`` to ``most`` percent of it, so a positive below zero has none.
    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score.

    Rows with a null id, label, vector or component take no part, nor do
    vectors with components that are not finite.  Only vectors of the same
    number of components are compared.  Rows repeated with one id are copies of one.
    """
    spark = vectors.sparkSession
    v = F.col(vector_column).cast("array<double>")
    rows = (vectors.select(F.col(id_column).cast("long").alias("id"),
                           F.col(label_column).cast("string").alias("label"), v.alias("v"))
            .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("v").isNotNull()
                   & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x)
                              & (F.abs(x) < float("inf"))))
            .dropDuplicates(["id"])
            .withColumn("v", F.transform("v", lambda x: F.floor(x * scale))))
    stored = write_table(rows, new_version_path(spark, "whole_vectors"))
    parts = max(1, -(-stored.count() // PART))
    stored = stored.select(F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"),
                           F.size("v").alias("size"), "id", "label", "v")
    anchors = stored.where(is_anchor).select("id", "label", "v")
    whole = anchors.select("*", F.lit(0).cast("long").alias("want"),
                           F.lit(int(_LEAST)).alias("low"), F.lit(int(_MOST)).alias("high"))
    near = search(stored, parts, whole, True, positives).select(
        F.col("anchor_id").alias("id"), F.col("vec_id").alias("want"),
        F.col("score").alias("positive_score"))
    score = F.col("positive_score")
    ranges = near.select("id", "want", F.expr(f"-((-{least} * positive_score) div 100)").alias("low"),
                         F.expr(f"({most} * positive_score) div 100").alias("high")) \
        .where(score >= 0)
    hard = search(stored, parts, anchors.join(ranges, "id"), False, negatives)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "negative_id")
    return (hard.join(near.withColumnRenamed("id", "anchor_id"), ["anchor_id", "want"])
            .select("anchor_id", F.col("want").alias("positive_id"),
                    F.col("vec_id").alias("negative_id"), "positive_score", "score")
            .select("anchor_id", "positive_id", F.row_number().over(order).alias("rank"),
                    "negative_id", "positive_score", F.col("score").alias("negative_score")))

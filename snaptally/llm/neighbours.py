"""Approximate nearest neighbours by largest inner product.

Vectors are kept in posting lists around centroids.  One more coordinate
makes all vectors equally long, so that the largest inner product is the
smallest distance.  A vector near the border of several lists is stored in
each of them.  A small graph over the centroids, which fits in memory, is
searched for the lists of a query: those whose centroid is not much farther
than the nearest one, and the next ones while they hold too few vectors.  Long lists are cut into parts of equal size, so one
popular region or vector never becomes one task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaptally.plans.output import new_version_path, write_table

#: Vectors that the centroids are fitted on, at most.
SAMPLE = 20_000
#: Vectors for each list, and how many of them the sample must have at least.
#: A centroid of fewer lies nearer to those few than to the others of its list,
#: and distances to centroids then no longer tell where neighbours are.
PER_LIST = 256
SAMPLED = 100
#: A vector is stored in up to COPIES lists within this ratio of the nearest.
COPIES = 4
BORDER = 1.15
#: A query reads the lists within this ratio of the nearest.
REACH = 1.13
#: It reads on until its lists hold this many times the vectors asked for.
SPARE = 4
#: Lists that a query reads first.
FIRST_LISTS = 8
#: Vectors, and queries, that one group of a task compares.
PART = 4096
DEGREE = 16


@dataclass
class Lists:
    """Centroids, their graph, and the length that all vectors are brought to."""

    centroids: np.ndarray
    graph: np.ndarray
    length: float


def _longer(vectors: np.ndarray, length: float) -> np.ndarray:
    """Vectors with the coordinate that brings them to ``length``."""
    rest = np.sqrt(np.maximum(length**2 - (vectors**2).sum(1), 0))
    return np.column_stack((vectors, rest))


def fit_lists(vectors: np.ndarray, lists: int, length: float, seed: int = 5) -> Lists:
    """Centroids by k-means, each linked to its nearest ones and the next in a ring."""
    points = _longer(vectors, length)
    rng = np.random.default_rng(seed)
    lists = max(1, min(lists, len(points)))
    centroids = points[rng.permutation(len(points))[:lists]].copy()
    for _ in range(8):
        own = _squares(points, centroids).argmin(1)
        count = np.bincount(own, minlength=lists)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, points)
        centroids[count > 0] = sums[count > 0] / count[count > 0, None]
        empty = np.flatnonzero(count == 0)
        centroids[empty] = points[rng.integers(0, len(points), len(empty))]
    near = np.argsort(_squares(centroids, centroids), 1)[:, 1:DEGREE]
    ring = (np.arange(lists)[:, None] + 1) % lists
    return Lists(centroids, np.column_stack((near, ring)), length)


def _squares(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.maximum((points**2).sum(1)[:, None] + (centroids**2).sum(1)
                      - 2 * points @ centroids.T, 0)


def count_lists(vectors: int) -> int:
    """How many lists to keep so many vectors in."""
    return max(1, min(vectors // PER_LIST, SAMPLE // SAMPLED))


def search_lists(lists: Lists, points: np.ndarray, ratio: float,
                 held: np.ndarray | None = None, least: int = 0) -> np.ndarray:
    """Distance of each point to the lists within ``ratio`` of its nearest; else infinity.

    Where these hold fewer than ``least`` vectors, the next nearest lists are
    added until they do; ``held`` has the number of vectors in each list.

    A best-first walk over the graph: each point opens its nearest unopened
    centroid until all that are left lie beyond the ratio and the opened ones
    hold enough.
    """
    rows, count = len(points), len(lists.centroids)
    found = np.full((rows, count), np.inf)
    closed = np.zeros((rows, count), bool)
    start = np.unique(np.linspace(0, count - 1, min(count, 2 * DEGREE)).astype(int))
    found[:, start] = np.sqrt(_squares(points, lists.centroids[start]))
    squares = (points**2).sum(1)
    norms = (lists.centroids**2).sum(1)
    held = np.zeros(count, np.int64) if held is None else held
    opened = np.zeros(rows, np.int64)
    row = np.arange(rows)
    while len(row):
        open_ = np.where(closed[row], np.inf, found[row])
        at = open_.argmin(1)
        far = open_[np.arange(len(row)), at]
        go = (far <= ratio * found[row].min(1) + 1e-12) | (np.isfinite(far) & (opened[row] < least))
        row, at = row[go], at[go]
        closed[row, at] = True
        opened[row] += held[at]
        beside = lists.graph[at]
        inner = np.einsum("rd,rkd->rk", points[row], lists.centroids[beside])
        found[row[:, None], beside] = np.sqrt(
            np.maximum(squares[row, None] + norms[beside] - 2 * inner, 0))
    beyond = found > ratio * found.min(1, keepdims=True) + 1e-12
    few = np.flatnonzero(np.where(beyond, 0, held).sum(1) < least)
    order = np.argsort(found[few], 1)
    nearer = np.cumsum(held[order], 1) - held[order]
    beyond[few[:, None], order] &= nearer >= least
    found[beyond] = np.inf
    return found


def _usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, v) of vectors that are not null, not zero and finite throughout."""
    v = vectors[vector_column].cast("array<double>")
    picked = vectors.select(vectors[id_column].cast("long").alias("id"), v.alias("v"))
    fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return picked.where(F.col("id").isNotNull() & F.col("v").isNotNull()
                        & fine & F.exists("v", lambda x: x != 0))


def nearest(vectors: DataFrame, is_query: str, k: int = 20, id_column: str = "vec_id",
            vector_column: str = "embedding", reach: float = REACH) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by inner product.

    ``is_query`` is an SQL condition on ``id`` that picks the queries; every
    other vector is a candidate.  Returns query_id, rank (from 1), vec_id and
    score, ties in favour of the smaller vec_id.  Vectors that are null, zero
    or hold anything but finite numbers take no part, nor do those of another
    length than most.  A larger ``reach`` reads more lists and finds more.
    """
    spark = vectors.sparkSession
    usable = _usable(vectors, id_column, vector_column)
    sizes = (usable.groupBy(F.size("v").alias("size"))
             .agg(F.count("*").alias("n"), F.max(F.aggregate(
                 "v", F.lit(0.0), lambda a, x: a + x * x)).alias("square"))
             .orderBy(F.desc("n"), "size").first())
    schema = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return spark.createDataFrame([], schema)
    usable = usable.where(F.size("v") == sizes["size"])
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("v").toPandas()
    count = count_lists(sizes["n"])
    lists = spark.sparkContext.broadcast(
        fit_lists(np.stack(sample["v"]), count, float(np.sqrt(sizes["square"]))))

    def place(queries: bool, held: np.ndarray | None = None):
        def run(parts):
            for part in parts:
                for lo in range(0, len(part), 512):
                    some = part.iloc[lo:lo + 512]
                    v = np.stack(some["v"])
                    points = (np.column_stack((v, np.zeros(len(v)))) if queries
                              else _longer(v, lists.value.length))
                    far = (search_lists(lists.value, points, reach, held, SPARE * k + 1) if queries
                           else search_lists(lists.value, points, BORDER))
                    home = far.argmin(1)
                    if not queries and far.shape[1] > COPIES:
                        last = np.partition(far, COPIES - 1, axis=1)[:, COPIES - 1:COPIES]
                        far[far > last] = np.inf
                    row, at = np.nonzero(np.isfinite(far))
                    place_ = far.argsort(1).argsort(1)[row, at]
                    yield pd.DataFrame({"list": at, "id": some["id"].to_numpy()[row],
                                        "v": some["v"].to_numpy()[row], "home": at == home[row],
                                        "place": place_})
        return run

    kind = "list long, id long, v array<double>, home boolean, place long"
    # bring queries to the common length too: only their direction matters to the search
    scale = F.lit(float(np.sqrt(sizes["square"]))) / F.sqrt(
        F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    stored = write_table(usable.mapInPandas(place(False), kind),
                         new_version_path(spark, "posting_lists"))
    # every vector counts in its nearest list only, so that no copy passes for another vector
    held = np.zeros(len(lists.value.centroids), np.int64)
    for row in stored.where("home").groupBy("list").count().collect():
        held[row["list"]] = row["count"]
    asked = (usable.where(is_query).select("id", F.transform("v", lambda x: x * scale).alias("v"))
             .mapInPandas(place(True, held), kind).select("list", "id", "place"))
    asked = write_table(asked, new_version_path(spark, "list_queries"))

    def parts(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy("list").agg(F.ceil(F.count("*") / PART).cast("int").alias(name))

    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def compare(stored_part: pd.DataFrame, asked_part: pd.DataFrame) -> pd.DataFrame:
        if not len(stored_part) or not len(asked_part):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return best_of(asked_part["id"].to_numpy(), np.stack(asked_part["v"]),
                       stored_part["id"].to_numpy(), np.stack(stored_part["v"]), k,
                       asked_part["floor"].to_numpy())

    def search(some: DataFrame) -> DataFrame:
        """The best of the lists that ``some`` (list, id, floor) asks, from ``floor`` up."""
        # one row per list
        deal = F.broadcast(parts(stored, "n_stored").join(parts(some, "n_asked"), "list"))
        left = stored.join(deal, "list").select("list", own("n_stored").alias("s"),
                                                every("n_asked").alias("q"), "id", "v")
        right = (some.join(usable, "id").join(deal, "list")
                 .select("list", every("n_stored").alias("s"), own("n_asked").alias("q"), "id", "v",
                         "floor"))
        return (left.groupBy("list", "s", "q").cogroup(right.groupBy("list", "s", "q"))
                .applyInPandas(compare, "query_id long, vec_id long, score double"))

    def best(found: DataFrame) -> DataFrame:
        return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
                .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k))

    # The nearest lists hold most results.  The worst score kept there is the least that the
    # other lists need to return, so a query's rows hardly grow with the number of its lists.
    first = write_table(best(search(asked.where(F.col("place") < FIRST_LISTS)
                                    .withColumn("floor", F.lit(float("-inf"))))),
                        new_version_path(spark, "nearest_so_far"))
    floors = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"),
                                                    F.col("score").alias("floor"))
    rest = (asked.where(F.col("place") >= FIRST_LISTS).join(floors, "id", "left")
            .withColumn("floor", F.coalesce("floor", F.lit(float("-inf")))))
    found = best(first.drop("rank").unionByName(search(rest)))
    return found.select("query_id", "rank", "vec_id", "score")


def best_of(query_id: np.ndarray, queries: np.ndarray, vec_id: np.ndarray, vectors: np.ndarray,
            k: int, floor: np.ndarray) -> pd.DataFrame:
    """Each query's ``k`` best of some vectors that score its ``floor`` at least, itself left out."""
    rough = queries @ vectors.T
    rough[query_id[:, None] == vec_id] = -np.inf
    if len(vec_id) > k:
        least = np.partition(rough, len(vec_id) - k, axis=1)[:, len(vec_id) - k]
    else:
        least = np.full(len(queries), -np.inf)
    # products of a matrix round differently by place: sum the best ones again, one by one
    margin = 1e-9 * np.abs(queries).sum(1) * np.abs(vectors).max()
    least = np.maximum(least, floor)
    row, col = np.nonzero(np.isfinite(rough) & (rough >= (least - margin)[:, None]))
    score = (queries[row] * vectors[col]).sum(1)
    row, col, score = (x[score >= floor[row]] for x in (row, col, score))
    order = np.lexsort((vec_id[col], -score, row))
    row, col, score = row[order], col[order], score[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    keep = rank < k
    return pd.DataFrame({"query_id": query_id[row[keep]], "vec_id": vec_id[col[keep]],
                         "score": score[keep]})

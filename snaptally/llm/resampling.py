"""Draw documents that resemble a target: importance resampling over hashed n-grams.

Every run of words falls into one of a fixed number of buckets.  A bucket is
worth more the commoner it is in the target and the rarer in the corpus, a
document weighs what its runs are worth together, and seeded Gumbel noise
turns the order by weight into a draw without replacement.

Inside a task, the runs of a part of the text are interned in an
open-addressed table, so each distinct one is hashed into its bucket once.
"""

from __future__ import annotations

import math
import operator
import zlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptally.functions.ordering import sorted_position
from snaptally.llm.text_arrays import slices, utf8, words
from snaptally.plans.output import new_version_path, write_table

#: Words that are interned together.
PART_WORDS = 1 << 18

#: ASCII digits and letters, lower-cased, and all bytes of other characters; the rest is a gap.
_WORD_BYTE = np.full(256, 32, np.uint8)
_WORD_BYTE[48:58] = np.arange(48, 58)
_WORD_BYTE[65:91] = _WORD_BYTE[97:123] = np.arange(97, 123)
_WORD_BYTE[128:] = np.arange(128, 256)


def intern(grams: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The slot of every string, and the first string that each slot holds (-1: none).

    Equal strings share a slot, others never do: a slot found by its 64-bit
    key is taken only if the bytes agree too, else the next one is tried.
    """
    keys = np.fromiter(map(xxhash.xxh64_intdigest, grams), np.uint64, len(grams))
    size = 1 << (2 * len(grams)).bit_length()
    holder = np.full(size, -1, np.int64)
    slot = (keys & np.uint64(size - 1)).astype(np.int64)
    left = np.arange(len(grams))
    while len(left):
        at = slot[left]
        free = holder[at] < 0
        holder[at[free][::-1]] = left[free][::-1]
        held = holder[at]
        same = keys[held] == keys[left]
        one, other = (map(grams.__getitem__, i[same].tolist()) for i in (held, left))
        same[same] = np.fromiter(map(operator.eq, one, other), bool)
        left = left[~same]
        slot[left] = (slot[left] + 1) & (size - 1)
    return slot, holder


def _parts(batch: pa.RecordBatch, column: str, least: int, most: int, buckets: int):
    """For each part of a batch's n-grams: owners, slots, and the bucket and count of each slot.

    Yields the number of words of each document first.
    """
    data, at = utf8(batch.column(column))
    data = _WORD_BYTE[data]
    first, last, doc = words(data, at)
    yield np.bincount(doc, minlength=batch.num_rows)
    data = data.tobytes()
    for lo in range(0, len(first), PART_WORDS):
        hi = lo + PART_WORDS + most - 1
        found = [data[b:e] for b, e in zip(first[lo:hi].tolist(), last[lo:hi].tolist())]
        for n in range(least, most + 1):
            # runs that begin among this part's words and end in the same document
            begin = np.arange(min(PART_WORDS, len(found) - n + 1))
            begin = begin[doc[lo + begin] == doc[lo + begin + n - 1]]
            grams = (found[:len(begin)] if n == 1 else
                     [b" ".join(found[i:i + n]) for i in begin.tolist()])
            slot, holder = intern(grams)
            used = np.flatnonzero(holder >= 0)
            bucket = np.zeros(len(holder), np.int64)
            bucket[used] = np.fromiter(
                (zlib.crc32(grams[i]) % buckets for i in holder[used].tolist()), np.int64)
            yield doc[lo + begin], slot, bucket, np.bincount(slot, minlength=len(holder))


def bucket_counts(texts: DataFrame, column: str, least: int, most: int,
                  buckets: int) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""

    def run(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for some in slices(batch, "text"):
                found = _parts(some, "text", least, most, buckets)
                next(found)
                for _, _, bucket, count in found:
                    total += np.bincount(bucket, count, buckets).astype(np.int64)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    rows = (texts.select(F.col(column).cast("string").alias("text"))
            .mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")))
    total = np.zeros(buckets, np.int64)
    for row in rows.collect():  # one row for each bucket at most
        total[row["bucket"]] = row["n"]
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a bucket adds to a weight: a thousand times the log ratio of its two
    shares, each count raised by one, rounded down."""
    n, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log(
        float(t + 1) * float(all_corpus + n) / (float(s + 1) * float(all_target + n))))
        for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(documents: DataFrame, gain: np.ndarray, id_column: str, text_column: str, least: int,
          most: int) -> DataFrame:
    """(id, n_words, n_features, weight) of every document."""

    def run(batches):
        for batch in batches:
            for some in slices(batch, "text"):
                found = _parts(some, "text", least, most, len(gain))
                n_words = next(found)
                features = np.zeros(some.num_rows, np.int64)
                weight = np.zeros(some.num_rows, np.int64)
                for doc, slot, bucket, _ in found:
                    features += np.bincount(doc, minlength=some.num_rows)
                    worth = np.concatenate(([0], np.cumsum(gain[bucket][slot])))
                    owner, begin = np.unique(doc, return_index=True)
                    weight[owner] += np.diff(worth[np.append(begin, len(doc))])
                yield pa.RecordBatch.from_arrays(
                    [some.column("id"), *map(pa.array, (n_words, features, weight))],
                    ["id", "n_words", "n_features", "weight"])

    return (documents.select(F.col(id_column).cast("long").alias("id"),
                             F.col(text_column).cast("string").alias("text"))
            .mapInArrow(run, "id long, n_words long, n_features long, weight long"))


def draw(documents: DataFrame, target: DataFrame, percent: int = 10, sizes: tuple = (1, 1),
         buckets: int = 10_000, least_words: int = 20, seed: int = 2024,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents, likelier the more they resemble the target's texts.

    Features are all runs of ``sizes[0]`` to ``sizes[1]`` words; documents of
    fewer than ``least_words`` words are weighed but never drawn.  Returns
    every row's id, n_features, weight, score and rank (from 1 in order of the
    draw, null if not drawn); equal scores go by id.  The noise depends on
    seed and id alone, so a draw can be repeated.

    Null and empty texts have no features and weigh 0.  Repeated rows count
    as often as they occur and get ranks of their own; rows without an id
    share one noise value and come first among equal scores.  Without a target every bucket is
    judged by the corpus alone; an empty corpus gives an empty result.
    """
    least, most = sizes
    gain = gains(bucket_counts(documents, text_column, least, most, buckets),
                 bucket_counts(target, text_column, least, most, buckets))
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    # written before it is sorted, as the sort reads its input twice
    weighed = write_table(weigh(documents, gain, id_column, text_column, least, most),
                          new_version_path(documents.sparkSession, "document_weights"))
    rows = (weighed.withColumn("score", F.col("weight") + noise)
            .select(F.when(F.col("n_words") >= least_words, 0).otherwise(1).alias("short"),
                    (-F.col("score")).alias("order"), "id", "n_features", "weight", "score"))
    placed = sorted_position(rows, ["short"], ["order", "id"], "rank", "long")
    drawn = percent * placed.where("short = 0").count() // 100
    return placed.select(F.col("id").alias(id_column), "n_features", "weight", "score",
                         F.when((F.col("short") == 0) & (F.col("rank") <= drawn), F.col("rank"))
                         .alias("rank"))

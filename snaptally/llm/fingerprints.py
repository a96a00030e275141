"""SimHash fingerprints of texts, and the search for close ones.

Each word of a text votes on every bit of the fingerprint, with the square
root of its number of occurrences; the majority sets the bit.  Similar texts
differ in few bits.  To find all fingerprints within RADIUS bits, the bits are
cut into RADIUS + 2 blocks: two such fingerprints agree in at least two
blocks.  The first of these brings them into one task, the second together there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptally.llm.text_arrays import U64, hash_ranges, mix, ragged, slices, utf8, words

BITS = 128
#: Of texts that share 80 % of their five-word shingles, 95 % differ in up to
#: 10 bits; so do most texts of 300 words with six words changed.
RADIUS = 12
#: Fingerprints with one block in common that a task takes from each side.
PART = 4096
#: Pairs that are compared at once.
PAIRS = 1 << 16


def simhash(value: np.ndarray, doc: np.ndarray, docs: int) -> list[str]:
    """The hex fingerprint of each text from its word hashes, repeats included.

    ``doc`` has the text of each hash.  A text without words gets all zeros.
    """
    votes = np.zeros((docs, BITS), np.int64)
    total = np.zeros(docs, np.int64)
    if len(value):
        order = np.lexsort((value, doc))
        value, doc = value[order], doc[order]
        first = np.flatnonzero(np.append(True, (value[1:] != value[:-1]) | (doc[1:] != doc[:-1])))
        times = np.diff(np.append(first, len(value)))
        value, doc = value[first], doc[first]
        # whole numbers, so that sums don't depend on the order
        weight = np.rint(64 * np.sqrt(times)).astype(np.int32)
        start = np.flatnonzero(np.append(True, doc[1:] != doc[:-1]))
        some = doc[start]
        total[some] = np.add.reduceat(weight, start, dtype=np.int64)
        for k in range(BITS // 64):
            part = mix(value + U64(k)).view(np.uint8).reshape(-1, 8)
            for lo in range(8):
                bits = np.unpackbits(part[:, lo:lo + 1], axis=1)
                at = k * 64 + lo * 8
                votes[some, at:at + 8] = np.add.reduceat(bits * weight[:, None], start, axis=0,
                                                         dtype=np.int64)
    return [p.tobytes().hex() for p in np.packbits(2 * votes > total[:, None], axis=1)]


def _of_texts(data: np.ndarray, at: np.ndarray) -> list[str]:
    begin, end, doc = words(data, at)
    return simhash(hash_ranges(data, begin, end, fold_case=True), doc, len(at) - 1)


def fingerprints(texts: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by fingerprint columns; ``columns`` maps old names to new.

    One row per row of ``texts``.  Null texts count as empty.
    """
    rest = [f for f in texts.schema.fields if f.name not in columns]
    schema = T.StructType(rest + [T.StructField(c, T.StringType()) for c in columns.values()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, next(iter(columns))):
                made = [pa.array(_of_texts(*utf8(part.column(c))), pa.string()) for c in columns]
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in rest), *made],
                                                 schema.names)

    return texts.mapInArrow(run, schema)


def _word(fingerprint: Column, k: int) -> Column:
    return F.conv(F.substring(fingerprint, 16 * k + 1, 16), 16, -10).cast("long")


def distance(a: Column, b: Column) -> Column:
    """In how many bits two fingerprints differ."""
    return sum((F.bit_count(_word(a, k).bitwiseXOR(_word(b, k))) for k in range(BITS // 64)),
               F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """1 for equal fingerprints, 0 for opposite ones; unrelated texts are near one half."""
    return 1 - distance(a, b) / F.lit(float(BITS))


def _blocks(radius: int) -> list[tuple[int, int, int]]:
    """(word, shift, width) of the radius + 2 blocks of bits, none across two words."""
    many, words_ = radius + 2, BITS // 64
    found = []
    for word in range(words_):
        n = many * (word + 1) // words_ - many * word // words_
        cut = [round(i * 64 / n) for i in range(n + 1)]
        found += [(word, lo, hi - lo) for lo, hi in zip(cut, cut[1:])]
    return found


def close_pairs(bits: np.ndarray, side: np.ndarray, block: int,
                radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs within ``radius`` bits whose first common block is ``block``.

    ``bits`` holds distinct fingerprints as rows of 64-bit words, all with that
    block in common.  Where there are two sides, only pairs across them count.
    """
    blocks = _blocks(radius)
    part = lambda x, b: (x[:, b[0]] >> U64(b[1])) & U64((1 << b[2]) - 1)
    across = side.min() != side.max()
    for second in range(block + 1, len(blocks)):
        value = part(bits, blocks[second])
        order = np.argsort(value, kind="stable")
        # each one is compared with those after it that have the same value
        later = np.searchsorted(value[order], value[order], "right") - np.arange(len(order)) - 1
        done = np.cumsum(later)
        lo = 0
        while lo < len(order):
            before = done[lo] - later[lo]
            hi = max(lo + 1, int(np.searchsorted(done, before + PAIRS, "right")))
            a = order[np.repeat(np.arange(lo, hi), later[lo:hi])]
            b = order[ragged(np.arange(lo, hi) + 1, later[lo:hi])]
            lo = hi
            differ = bits[a] ^ bits[b]
            keep = np.bitwise_count(differ).sum(1, dtype=np.int64) <= radius
            if across:
                keep &= side[a] != side[b]
            a, b, differ = a[keep], b[keep], differ[keep]
            # a pair with more common blocks is found at the first two only
            new = np.ones(len(a), bool)
            for other in range(second):
                if other != block:
                    new &= part(differ, blocks[other]) != 0
            yield a[new], b[new]


def _groups(prints: DataFrame, column: str, radius: int) -> DataFrame:
    """Distinct fingerprints, brought together where they have a block in common.

    A common value of a block is cut into parts, and every two parts meet in a
    group of their own: (block, value, p, q).
    """
    word = [_word(F.col("a"), k) for k in range(BITS // 64)]
    # the last block can't be the first of two
    keys = F.array(*[F.shiftrightunsigned(word[w], lo).bitwiseAND(F.lit((1 << n) - 1))
                     for w, lo, n in _blocks(radius)[:-1]])
    table = (prints.select(F.col(column).alias("a")).where("a is not null").distinct()
             .select("a", F.posexplode(keys).alias("block", "value")))
    sizes = (table.groupBy("block", "value").agg(F.count("*").alias("n")).where("n > 1")
             .withColumn("parts", F.ceil(F.col("n") / PART).cast("int")).drop("n"))
    own = F.pmod(F.xxhash64("a"), F.col("parts")).cast("int")
    return (table.join(sizes, ["block", "value"]).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("block", "value", F.least("own", "other").alias("p"),
                    F.greatest("own", "other").alias("q"), "own", F.unhex("a").alias("a")))


def _pairs_of_group(group: pd.DataFrame, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of a group that no other group finds."""
    bits = np.frombuffer(b"".join(group["a"]), ">u8").astype(np.uint64).reshape(-1, BITS // 64)
    side = group["own"].to_numpy()
    if group["p"].iloc[0] == group["q"].iloc[0] or side.min() != side.max():
        yield from close_pairs(bits, side, int(group["block"].iloc[0]), radius)


def close_fingerprints(prints: DataFrame, column: str = "fingerprint",
                       radius: int = RADIUS) -> DataFrame:
    """All pairs (a, b) of distinct fingerprints, a < b, that differ in at most ``radius`` bits.

    Texts with equal fingerprints count once, so a group of copies of any size
    is one row here; join the pairs back to the texts to list members.
    """
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found = [np.zeros((2, 0), np.int64), *map(np.stack, _pairs_of_group(group, radius))]
        a, b = np.concatenate(found, 1)
        return pd.DataFrame({"a": group["a"].to_numpy()[a], "b": group["a"].to_numpy()[b]})

    hexed = lambda c: F.lower(F.hex(c))
    return (_groups(prints, column, radius).groupBy("block", "value", "p", "q")
            .applyInPandas(compare, "a binary, b binary")
            .select(hexed(F.least("a", "b")).alias("a"), hexed(F.greatest("a", "b")).alias("b")))


def count_close(prints: DataFrame, column: str = "fingerprint", radius: int = RADIUS) -> DataFrame:
    """(fingerprint, n_close): to how many other distinct fingerprints each one is close.

    Fingerprints without a close one are left out.  Pairs are counted where
    they are found, so a large group of similar texts gives a few rows for each.
    """
    def count(group: pd.DataFrame) -> pd.DataFrame:
        n = np.zeros(len(group), np.int64)
        for a, b in _pairs_of_group(group, radius):
            n += np.bincount(a, minlength=len(n)) + np.bincount(b, minlength=len(n))
        return pd.DataFrame({"a": group["a"].to_numpy()[n > 0], "n": n[n > 0]})

    return (_groups(prints, column, radius).groupBy("block", "value", "p", "q")
            .applyInPandas(count, "a binary, n long").groupBy("a").agg(F.sum("n").alias("n_close"))
            .select(F.lower(F.hex("a")).alias(column), "n_close"))

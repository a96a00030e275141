"""Array views of text columns: words, hashes and shingles of a whole batch.

A slice of documents is one byte array plus the offset of each document, the
way Arrow stores strings.  All functions work on that pair at once, so no
Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

U64 = np.uint64
#: Text handled at once; a longer document is a slice of its own.
SLICE_BYTES = 2 << 20

_rng = np.random.default_rng(20201103)
#: A random odd value for each byte; capitals A-Z share the values of a-z in FOLDED.
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * U64(2) + U64(1)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] = np.arange(97, 123)
#: Longer ranges are hashed one by one: of sums modulo 2**64, those of long texts
#: that repeat two parts in certain patterns would agree.
LONG_RANGE = 128
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[str, np.ndarray] = {"up": np.ones(1, U64), "down": np.ones(1, U64)}

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse, modulo 2**64."""
    if len(_powers["up"]) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, U64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets (one more than rows) of a string column; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if len(at) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` bytes of text or one row."""
    if batch.num_rows == 0:
        return
    _, at = utf8(batch.column(text))
    begin = 0
    while begin < batch.num_rows:
        end = int(np.searchsorted(at, at[begin] + limit, "right")) - 1
        end = min(max(end, begin + 1), batch.num_rows)
        yield batch.slice(begin, end - begin)
        begin = end


def hash_ranges(data: np.ndarray, begin: np.ndarray, end: np.ndarray,
                fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte range; equal ranges have equal hashes."""
    up, down = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum((_FOLDED if fold_case else _BYTE)[data] * up[:len(data)], out=sums[1:])
    hashes = mix((sums[end] - sums[begin]) * down[begin])
    for i in np.flatnonzero(end - begin > LONG_RANGE).tolist():
        some = data[begin[i]:end[i]]
        hashes[i] = xxhash.xxh64_intdigest((_LOWER[some] if fold_case else some).tobytes())
    return hashes


def words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and document of every run of bytes other than ASCII white space."""
    inside = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    begin = inside.copy()
    begin[1:] &= ~inside[:-1] | edge[1:-1]
    end = inside.copy()
    end[:-1] &= ~inside[1:] | edge[1:-1]
    first = np.flatnonzero(begin)
    return first, np.flatnonzero(end) + 1, np.searchsorted(at, first, "right") - 1


def shingles(data: np.ndarray, at: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-word shingles in order, and how many each document has.

    Words are cut at ASCII white space and A-Z count as a-z.  A document with
    fewer words has its whole sequence as its only shingle; one without words
    has none.  Repeats within a document are kept.
    """
    docs = len(at) - 1
    first, last, doc = words(data, at)
    hashes = hash_ranges(data, first, last, fold_case=True)
    n_words = np.bincount(doc, minlength=docs)
    spread = [mix(np.array([i + 1], U64))[0] | U64(1) for i in range(size)]
    windows = max(len(hashes) - size + 1, 0)
    whole = np.zeros(windows, U64)
    for i in range(size):
        whole += hashes[i:i + windows] * spread[i]
    keep = doc[:windows] == doc[size - 1:] if windows else np.zeros(0, bool)
    value, owner = mix(whole[keep]), doc[:windows][keep]
    short = np.flatnonzero((n_words > 0) & (n_words < size))
    if len(short):
        start = np.cumsum(n_words) - n_words
        total = n_words[short].astype(U64)
        for i in range(size - 1):
            has = n_words[short] > i
            total[has] += hashes[start[short[has]] + i] * spread[i]
        owner = np.concatenate((owner, short))
        value = np.concatenate((value, mix(total)))
        order = np.argsort(owner, kind="stable")
        owner, value = owner[order], value[order]
    return value, np.bincount(owner, minlength=docs)


def distinct_sorted(value: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each document's values and drop its repeats; ``value`` is sorted in place."""
    end = np.cumsum(count)
    for lo, hi in zip((end - count).tolist(), end.tolist()):
        value[lo:hi].sort()
    keep = np.ones(len(value), bool)
    keep[1:] = value[1:] != value[:-1]
    keep[(end - count)[count > 0]] = True
    doc = np.repeat(np.arange(len(count)), count)
    return value[keep], np.bincount(doc[keep], minlength=len(count))


def ragged(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The indices begin[0], begin[0]+1, ... of every range, one after another."""
    total = int(length.sum())
    skip = np.repeat(begin - (np.cumsum(length) - length), length)
    return np.arange(total) + skip


def list_array(values: np.ndarray, count: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column of consecutive runs of ``values``."""
    at = np.zeros(len(count) + 1, np.int32)
    np.cumsum(count, out=at[1:])
    return pa.ListArray.from_arrays(pa.array(at), pa.array(values, kind))

"""Byte-level BPE: encode texts to token ids and decode them again.

Texts are cut into pieces by character class, distinct pieces are encoded
once per slice, and ids are put back in order.  Encoding keeps, for each
piece, a segment tree over byte positions whose root is the leftmost pair of
lowest rank.  A merge changes three leaves (the merged pair, the swallowed
one and the live neighbour before it) and their paths, so a piece of n bytes
takes O(n log n) however long it is.  Pieces of similar length advance
together, one merge per step.

The vocabulary is the rank file that many public tokenizers ship: a line with
a base64 token and its rank for every token.
"""

from __future__ import annotations

import base64
import hashlib
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from snaptally.llm.text_arrays import hash_ranges, list_array, ragged, slices, utf8

NONE = np.int64(2**62)
#: Cells of the trees that advance together.
TREE_CELLS = 1 << 20

OTHER, LETTER, NUMBER, BLANK, SPACE = range(5)
#: Characters with the Unicode property White_Space, besides the plain space.
WHITE_SPACE = [9, 10, 11, 12, 13, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
               0x202F, 0x205F, 0x3000]


@dataclass
class Vocabulary:
    """Tokens by rank, the pairs that merge, and each token's bytes in one pool."""

    tokens: list[bytes]
    byte_ids: np.ndarray = field(init=False)
    pair_keys: np.ndarray = field(init=False)
    pair_ranks: np.ndarray = field(init=False)
    whole_keys: np.ndarray = field(init=False)
    whole_ranks: np.ndarray = field(init=False)
    pool: np.ndarray = field(init=False)
    at: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        rank = {t: i for i, t in enumerate(self.tokens)}
        self.byte_ids = np.array([rank[bytes([b])] for b in range(256)])
        pairs = {(rank[t[:k]] << 32) + rank[t[k:]]: i for i, t in enumerate(self.tokens)
                 for k in range(1, len(t)) if t[:k] in rank and t[k:] in rank}
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        self.pool = np.frombuffer(b"".join(self.tokens), np.uint8)
        self.at = np.concatenate(([0], np.cumsum([len(t) for t in self.tokens])))
        whole = hash_ranges(self.pool, self.at[:-1], self.at[1:])
        order = np.argsort(whole)
        self.whole_keys, self.whole_ranks = whole[order], order

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return _look_up(self.pair_keys, self.pair_ranks, (left << 32) + right)


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), NONE)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[place] == wanted, values[place], NONE)


def read_vocabulary(path: str) -> Vocabulary:
    """Read a rank file; ranks must run from 0 and cover all single bytes."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return Vocabulary([ranks[i] for i in range(len(ranks))])


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)],
                     np.uint8)
    table[WHITE_SPACE] = BLANK
    table[32] = SPACE
    return table


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each character's code point and first byte."""
    first = np.flatnonzero((data & 0xC0) != 0x80)
    lead = data[first].astype(np.int32)
    point = lead.copy()
    size = np.ones(len(first), np.int8)
    size[lead >= 0xC0], size[lead >= 0xE0], size[lead >= 0xF0] = 2, 3, 4
    for n, mask in ((2, 0x1F), (3, 0x0F), (4, 0x07)):
        some = np.flatnonzero(size == n)
        if len(some):
            value = lead[some] & mask
            for i in range(1, n):
                value = (value << 6) | (data[np.minimum(first[some] + i, len(data) - 1)] & 0x3F)
            point[some] = value
    return np.minimum(point, 0x10FFFF), first


def pieces(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and document of every piece that merges never cross.

    A piece is a run of letters, of digits or of other signs, with one space
    before it if there is one; or an English contraction such as 's or 'll;
    or a run of white space up to what the next piece takes.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    point, first = code_points(data)
    kind = _classes()[point]
    white = kind >= BLANK
    n = len(point)
    edge = np.zeros(n + 1, bool)
    edge[np.searchsorted(first, at)] = True
    same = ~edge[1:n]  # character i + 1 belongs to the document of i
    begin = np.ones(n, bool)
    group = np.minimum(kind, BLANK)
    begin[1:] = (group[1:] != group[:-1]) | ~same
    last_white = white[:-1] & ~white[1:] & same  # white space right before a word
    begin[1:] &= ~(last_white & (kind[:-1] == SPACE))
    begin[:-1] |= last_white
    quote = np.flatnonzero(begin & (point == 39))
    if len(quote):
        end = np.append(np.flatnonzero(edge), n)
        room = end[np.searchsorted(end, quote, "right")] - quote  # characters left in the document
        one = point[np.minimum(quote + 1, n - 1)]
        two = point[np.minimum(quote + 2, n - 1)]
        short = (room > 1) & np.isin(one, [ord(c) for c in "stmd"])
        pair = (one << 8) + two
        long = (room > 2) & np.isin(pair, [(ord(a) << 8) + ord(b) for a, b in ("re", "ve", "ll")])
        for which, size in ((short, 2), (long & ~short, 3)):
            some = quote[which]
            begin[some + 1] = False
            rest = some + size
            rest = rest[rest < n]
            # white space and signs after it begin a piece anyway, letters now do too
            begin[rest[kind[rest] == LETTER]] = True
    start = first[begin]
    return start, np.searchsorted(at, start, "right") - 1


def _merge(vocabulary: Vocabulary, data: np.ndarray, begin: np.ndarray, size: np.ndarray,
           width: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge pieces of at most ``width`` bytes (a power of two); returns the
    ids left at byte positions, and which positions are live."""
    rows = len(begin)
    kind = np.int32 if len(vocabulary.tokens) * width < 2**31 - 1 else np.int64
    none = kind(np.iinfo(kind).max)
    place = np.arange(width)
    live = place < size[:, None]
    bytes_ = data[np.minimum(begin[:, None] + place, len(data) - 1)]
    ids = np.where(live, vocabulary.byte_ids[bytes_], 0).ravel()
    after = np.where(place + 1 < size[:, None], place + 1, width).ravel()
    before = np.broadcast_to(place - 1, (rows, width)).ravel().copy()
    live = live.ravel()

    def pair(cell: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The leaf of the pair that begins at ``at``: its rank, then its place."""
        nxt = after[cell]
        found = vocabulary.pair_rank(ids[cell], ids[np.where(nxt < width, cell - at + nxt, cell)])
        return np.where((nxt < width) & (found < NONE), found * width + at, none).astype(kind)

    tree = np.full((rows, 2 * width), none, kind)
    some = np.flatnonzero(after < width)
    leaves = np.full(rows * width, none, kind)
    leaves[some] = pair(some, some % width)
    tree[:, width:] = leaves.reshape(rows, width)
    level = width
    while level > 1:
        np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2],
                   out=tree[:, level // 2:level])
        level //= 2
    tree = tree.ravel()

    row = np.flatnonzero(tree[1::2 * width] < none)
    while len(row):
        rank, at = np.divmod(tree[row * (2 * width) + 1], width)
        cell = row * width + at
        gone = after[cell]
        nxt = after[cell - at + gone]
        left = before[cell]
        ids[cell] = rank
        live[cell - at + gone] = False
        after[cell] = nxt
        some = nxt < width
        before[(cell - at + nxt)[some]] = at[some]
        some = left >= 0
        # the leaves of the swallowed token, the merged one and the live one before it
        top = np.concatenate((row, row, row[some])) * (2 * width)
        changed = np.concatenate((at, left[some]))
        cells = np.concatenate((cell, (cell - at + left)[some]))
        tree[top[:len(row)] + width + gone] = none
        tree[top[len(row):] + width + changed] = pair(cells, changed)
        node = np.concatenate((gone, changed)) + width
        while node[0] > 1:
            low = top + (node & ~1)
            node >>= 1
            tree[top + node] = np.minimum(tree[low], tree[low + 1])
        row = row[tree[row * (2 * width) + 1] < none]
    ids, live = ids.reshape(rows, width), live.reshape(rows, width)
    return ids, live


def encode_pieces(vocabulary: Vocabulary, data: np.ndarray, begin: np.ndarray,
                  end: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of each piece, one piece after another, and their number."""
    whole = _look_up(vocabulary.whole_keys, vocabulary.whole_ranks, hashes)
    count = np.ones(len(begin), np.int64)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    size = end - begin
    rest = np.flatnonzero(whole == NONE)
    width = 2
    while len(rest):
        fits = size[rest] <= width
        group, rest = rest[fits], rest[~fits]
        step = max(1, TREE_CELLS // width)
        for lo in range(0, len(group), step):
            part = group[lo:lo + step]
            ids, live = _merge(vocabulary, data, begin[part], size[part], width)
            count[part] = live.sum(1)
            found.append((part, ids[live]))
        width *= 2
    at = np.cumsum(count) - count
    out = np.zeros(int(count.sum()), np.int64)
    single = whole < NONE
    out[at[single]] = whole[single]
    for part, ids in found:
        out[ragged(at[part], count[part])] = ids
    return out, count


def encode_texts(vocabulary: Vocabulary, data: np.ndarray,
                 at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all documents of a slice, and how many each has."""
    begin, doc = pieces(data, at)
    if not len(begin):
        return np.zeros(0, np.int64), np.zeros(len(at) - 1, np.int64)
    end = np.append(begin[1:], len(data))
    _, sample, which = np.unique(hashes := hash_ranges(data, begin, end), return_index=True,
                                 return_inverse=True)
    ids, count = encode_pieces(vocabulary, data, begin[sample], end[sample], hashes[sample])
    start = np.cumsum(count) - count
    own = count[which]
    return (ids[ragged(start[which], own)],
            np.bincount(doc, own, minlength=len(at) - 1).astype(np.int64))


def decode_ids(vocabulary: Vocabulary, ids: np.ndarray,
               count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of runs of ids, and the offset of each run's bytes."""
    size = vocabulary.at[ids + 1] - vocabulary.at[ids]
    data = vocabulary.pool[ragged(vocabulary.at[ids], size)]
    bytes_at = np.concatenate(([0], np.cumsum(size)))
    return data, bytes_at[np.concatenate(([0], np.cumsum(count)))]


def encode(docs: DataFrame, vocabulary_path: str, id_column: str = "doc_id",
           text_column: str = "text") -> DataFrame:
    """One row (id, ids array<int>) per row of ``docs``, repeats included.

    Null and empty texts have no ids.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                ids, count = encode_texts(shared.value, *utf8(part.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), list_array(ids, count, pa.int32())], ["id", "ids"])

    picked = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))
    return picked.mapInArrow(run, "id long, ids array<int>").withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, vocabulary_path: str, id_column: str = "doc_id") -> DataFrame:
    """Turn (id, ids) back into (id, text binary); a null list gives no bytes.

    The bytes equal the encoded text's UTF-8, and need not be valid UTF-8 for
    ids that come from elsewhere.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            count = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            flat = ids.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            data, at = decode_ids(shared.value, flat, count)
            texts = [data[a:b].tobytes() for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.binary())],
                                             ["id", "text"])

    picked = encoded.select(encoded[id_column].alias("id"), encoded["ids"])
    return picked.mapInArrow(run, "id long, text binary").withColumnRenamed("id", id_column)


def round_trip_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Encode every text, decode its ids again, and digest both.

    One row per row of ``docs``: doc_id, n_tokens, ids_sha256 (ids as
    little-endian unsigned 32-bit integers) and decoded_sha256, lower-case
    hex.  Null texts count as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                ids, count = encode_texts(shared.value, *utf8(part.column("text")))
                data, at = decode_ids(shared.value, ids, count)
                packed = ids.astype("<u4")
                end = np.cumsum(count)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(count, pa.int64()),
                     pa.array([hashlib.sha256(packed[a:b]).hexdigest()
                               for a, b in zip((end - count).tolist(), end.tolist())], pa.string()),
                     pa.array([hashlib.sha256(data[a:b]).hexdigest()
                               for a, b in zip(at[:-1].tolist(), at[1:].tolist())], pa.string())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    picked = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
    return picked.mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")

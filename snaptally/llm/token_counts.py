"""Token counts that follow edits without encoding whole texts again.

Each text keeps a segment tree over its pieces.  A leaf stands for a few
words and begins where white space begins after other signs: a token always
begins there, whatever comes before.  Every node holds the characters and
tokens below it.  An edit touches the leaves from the character before it to
the character after it; only their new text is encoded, and the sums on their
paths to the root are updated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptally.llm.bpe import (BLANK, _classes, code_points, encode_pieces, encode_texts, pieces,
                               read_vocabulary)
from snaptally.llm.text_arrays import hash_ranges, slices, utf8

#: Words that a leaf stands for.
LEAF = 8
TREE = T.StructType([T.StructField("chars", T.ArrayType(T.IntegerType())),
                     T.StructField("tokens", T.ArrayType(T.IntegerType()))])


def _heap(leaves: np.ndarray) -> np.ndarray:
    """Sums of (2, n) leaf values as a heap with the root at 1."""
    width = 1 << max(leaves.shape[1] - 1, 0).bit_length()
    heap = np.zeros((2, 2 * width), np.int32)
    heap[:, width:width + leaves.shape[1]] = leaves
    while width > 1:
        heap[:, width // 2:width] = heap[:, width:2 * width:2] + heap[:, width + 1:2 * width:2]
        width //= 2
    return heap


def trees(vocabulary, data: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """The tree of each text of a slice: characters in row 0 and tokens in row 1."""
    if not len(data):
        return [_heap(np.zeros((2, 1), np.int32)) for _ in at[1:]]
    begin, _ = pieces(data, at)
    end = np.append(begin[1:], len(data))
    _, sample, which = np.unique(hashes := hash_ranges(data, begin, end), return_index=True,
                                 return_inverse=True)
    _, count = encode_pieces(vocabulary, data, begin[sample], end[sample], hashes[sample])
    point, first = code_points(data)
    white = _classes()[point] >= BLANK
    hard = white.copy()
    hard[1:] &= ~white[:-1]
    starts = np.searchsorted(first, at[:-1][np.diff(at) > 0])
    hard[starts] = True
    word = np.flatnonzero(hard)
    doc = np.searchsorted(at, first[word], "right") - 1
    words = np.bincount(doc, minlength=len(at) - 1)
    rank = np.arange(len(word)) - (np.cumsum(words) - words)[doc]
    leaf = word[rank % LEAF == 0]
    owner = doc[rank % LEAF == 0]
    piece = np.searchsorted(begin, first[leaf])
    sums = np.stack((np.diff(np.append(leaf, len(first))),
                     np.add.reduceat(count[which], piece)))
    bounds = np.searchsorted(owner, np.arange(len(at)))
    return [_heap(sums[:, lo:hi] if hi > lo else np.zeros((2, 1), np.int32))
            for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def _leaf(chars: np.ndarray, at: int) -> tuple[int, int]:
    """The leaf that holds a character, and the leaf's first character."""
    node, start, width = 1, 0, len(chars) // 2
    while node < width:
        node *= 2
        if at - start >= chars[node]:
            start += int(chars[node])
            node += 1
    return node, start


def edit(vocabulary, texts: list[str], heaps: list[np.ndarray],
         edits: list[list[tuple[int, int, str]]]) -> tuple[list[str], list[int]]:
    """Apply each text's edits in order; trees change in place.

    An edit (begin, removed, text) replaces ``removed`` characters from
    ``begin`` on; places outside the text are moved to its edge.  Returns the
    new texts and how many characters of each were encoded again.
    """
    texts, again = list(texts), [0] * len(texts)
    for turn in range(max(map(len, edits), default=0)):
        jobs, regions = [], []
        for i, own in enumerate(edits):
            if turn >= len(own):
                continue
            old, chars = texts[i], heaps[i][0]
            begin = min(max(own[turn][0] or 0, 0), len(old))
            end = min(begin + max(own[turn][1] or 0, 0), len(old))
            low, start = _leaf(chars, max(begin - 1, 0))
            high, stop = _leaf(chars, max(min(end, len(old) - 1), 0))
            stop += int(chars[high])
            region = old[start:begin] + (own[turn][2] or "") + old[end:stop]
            texts[i] = old[:start] + region + old[stop:]
            jobs.append((i, low, high))
            regions.append(region)
            again[i] += len(region)
        _, tokens = encode_texts(vocabulary, *utf8(pa.array(regions, pa.string())))
        for (i, low, high), region, n in zip(jobs, regions, tokens.tolist()):
            heap = heaps[i]
            heap[:, low:high + 1] = 0
            heap[:, low] = len(region), n
            while low > 1:
                low, high = low // 2, high // 2
                heap[:, low:high + 1] = (heap[:, 2 * low:2 * high + 2:2]
                                         + heap[:, 2 * low + 1:2 * high + 2:2])
    return texts, again


def _tree_array(heaps: list[np.ndarray]) -> pa.Array:
    at = np.concatenate(([0], np.cumsum([h.shape[1] for h in heaps]))).astype(np.int32)
    flat = np.concatenate(heaps, axis=1) if heaps else np.zeros((2, 0), np.int32)
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(at), pa.array(flat[k])) for k in range(2)],
        ["chars", "tokens"])


def with_trees(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``docs`` with a column ``tree``; tree.tokens[1] is a text's token count.

    Store it with the texts, so that later edits need not encode them again.
    Null texts count as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    docs = docs.drop("tree")
    schema = T.StructType([*docs.schema.fields, T.StructField("tree", TREE)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                made = _tree_array(trees(shared.value, *utf8(part.column("text"))))
                yield pa.RecordBatch.from_arrays([*part.columns, made], schema.names)

    return docs.mapInArrow(run, schema)


def apply_edits(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Apply the edits of every row to its text and tree.

    ``docs`` has the columns text, tree (see :func:`with_trees`) and edits, an
    array of (begin, removed, text) in characters, applied in order; a null
    array or an empty one changes nothing.  The result has the same columns
    but edits, and n_tokens (of the new text) and encoded_chars (how much was
    encoded again).
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    docs = docs.drop("n_tokens", "encoded_chars")
    rest = [f for f in docs.schema.fields if f.name not in ("text", "tree", "edits")]
    schema = T.StructType([*rest, T.StructField("text", T.StringType()),
                           T.StructField("tree", TREE), T.StructField("n_tokens", T.LongType()),
                           T.StructField("encoded_chars", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                tree = part.column("tree")
                heaps = [np.stack((c.values.to_numpy(), n.values.to_numpy()))
                         for c, n in zip(tree.field("chars"), tree.field("tokens"))]
                wanted = [[(e["begin"], e["removed"], e["text"]) for e in own or [] if e]
                          for own in part.column("edits").to_pylist()]
                texts, again = edit(shared.value, [t or "" for t in part.column("text").to_pylist()],
                                    heaps, wanted)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(f.name) for f in rest), pa.array(texts, pa.string()),
                     _tree_array(heaps), pa.array([int(h[1, 1]) for h in heaps], pa.int64()),
                     pa.array(again, pa.int64())], schema.names)

    return docs.mapInArrow(run, schema)


def counts_after_edits(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Token counts of every text before and after its edits.

    ``docs`` has doc_id, text and edits.  Returns doc_id, n_tokens,
    edited_n_tokens, edited_n_chars and encoded_chars for every row.
    """
    picked = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"], docs["edits"])
    before = with_trees(picked, vocabulary_path).withColumn(
        "before", F.element_at("tree.tokens", 2).cast("long"))
    return apply_edits(before, vocabulary_path).select(
        "doc_id", F.col("before").alias("n_tokens"), F.col("n_tokens").alias("edited_n_tokens"),
        F.length("text").cast("long").alias("edited_n_chars"), "encoded_chars")

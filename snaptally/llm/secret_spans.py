"""Credentials in text: three fixed patterns, and a tagger that learns from them.

The tagger is a linear-chain conditional random field.  A text is a sequence
of tokens (runs of word characters, and runs of other signs), each of which
begins a secret, continues one, or stands outside.  Its features are the
token's shape, the tokens around it and traits of the whole text.  It is
fitted on what the patterns find, and then also finds secrets that have the
looks and the surroundings but not the exact form.  Viterbi's algorithm gives
each text its best sequence of tags.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptally.llm.fitting import fit_in_task, parts
from snaptally.llm.text_arrays import SPACE, U64, hash_ranges, slices, utf8

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"""([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: What a text must hold, in lower case, for ASSIGN or ACCESS to match.
MARKS = (b"password", b"passwd", b"secret", b"token", b"api_key", b"apikey", b"akia")
KINDS = ("assign", "access", "hex", "tagged")
MIN_VALUE = 6
MIN_HEX = 24
#: Java's form of the patterns, to draw a sample.
LOOKS_SECRET = (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|AKIA[A-Z0-9]{16}"
                r"|[0-9a-f]{24}")
#: Texts with and texts without a match that the tagger is fitted on, at most.
SAMPLE = 600
#: Bytes of text in the sample, at most.
SAMPLE_BYTES = 16 << 20

BEGIN, INSIDE, OUTSIDE = range(3)
NEVER = -1e4
TABLE = 1 << 13
WINDOW = 40
#: Share of the windows that are fitted without the names of the tokens before.
HIDE = 0.4
UNKNOWN = [1536, 2560, 3584]
SLICE = 2 << 20

_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *map(ord, "+/_.-"), *range(128, 256)]] = True


@dataclass
class Tagger:
    """Scores of each feature for each tag, and of each tag after another."""

    weights: np.ndarray
    moves: np.ndarray


@dataclass
class Tokens:
    begin: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    features: np.ndarray


def tokens(data: np.ndarray, at: np.ndarray) -> Tokens:
    """Tokens of a slice of texts with their features."""
    docs = len(at) - 1
    kind = np.where(SPACE[data], 0, np.where(_WORD[data], 1, 2)).astype(np.int8)
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[at] = True
    cut = np.flatnonzero(edge)
    real = kind[cut[:-1]] > 0
    begin, end = cut[:-1][real], cut[1:][real]
    if not len(begin):
        return Tokens(begin, end, begin, np.zeros((0, 8), np.int64))
    doc = np.searchsorted(at, begin, "right") - 1

    def share(mask: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(mask, dtype=np.int32)))
        return sums[end] - sums[begin]

    size = end - begin
    digits = share((data >= 48) & (data < 58))
    capitals = share((data >= 65) & (data < 91))
    small = share((data >= 97) & (data < 123))
    length = np.minimum(np.searchsorted([2, 4, 8, 12, 16, 20, 32, 64], size), 7)
    shape = (((length * 4 + np.minimum(4 * digits // size, 3)) * 2 + (capitals > 0)) * 2
             + (small > 0)) * 2 + (kind[begin] == 2)
    name = (hash_ranges(data, begin, end, fold_case=True) & U64(1023)).astype(np.int64)
    name[size > 12] = 0
    count = np.bincount(doc, minlength=docs)
    figures = np.bincount(doc, digits, minlength=docs) / np.maximum(np.diff(at), 1)
    file = (np.minimum(np.searchsorted([30, 100, 300, 1000], count), 3) * 4
            + np.minimum(np.searchsorted([0.001, 0.01, 0.05], figures), 3))

    def beside(value: np.ndarray, step: int, none: int) -> np.ndarray:
        """The value ``step`` tokens on in the same text."""
        out = np.full(len(value), none)
        if len(value) > abs(step):
            here, there = (slice(None, -step), slice(step, None)) if step > 0 else \
                (slice(-step, None), slice(None, step))
            same = doc[here] == doc[there]
            out[here] = np.where(same, value[there], none)
        return out

    columns = [shape, 512 + name, 1536 + beside(name, -1, 1), 2560 + beside(name, -2, 1),
               3584 + beside(name, -3, 1), 4608 + beside(name, 1, 1),
               5632 + beside(shape, -1, 511), 6144 + file[doc] * 8 + length]
    return Tokens(begin, end, doc, np.stack(columns, 1))


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """(begin, end, kind) of the fixed patterns' matches, in code points and in order."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text)
             if len(m[2]) >= MIN_VALUE]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _tags(found: Tokens, texts: list[bytes], at: np.ndarray) -> np.ndarray:
    """Tags that the patterns give: the value of an assignment, and whole keys."""
    tag = np.full(len(found.begin), OUTSIDE)
    for doc, raw in enumerate(texts):
        text = raw.decode("utf-8", "replace")
        spans = [m.span(2) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
        spans += [m.span() for p in (ACCESS, HEX) for m in p.finditer(text)]
        for a, b in sorted(spans):
            lo = at[doc] + len(text[:a].encode())
            hi = lo + len(text[a:b].encode())
            inside = slice(np.searchsorted(found.end, lo, "right"), np.searchsorted(found.begin, hi))
            if (tag[inside] == OUTSIDE).all():
                tag[inside] = INSIDE
                tag[inside.start:inside.start + 1] = BEGIN
    return tag


def fit(texts: list[bytes], epochs: int = 30, seed: int = 3) -> Tagger | None:
    """Fit by maximum likelihood on windows of WINDOW tokens; None without any secret."""
    features, tags = [np.zeros((0, 8), np.int16)], [np.zeros(0, np.int64)]
    for some, data, at in parts(texts):
        found = tokens(data, at)
        features.append(found.features.astype(np.int16))
        tags.append(_tags(found, texts[some], at))
    features, tag = np.concatenate(features), np.concatenate(tags)
    secret = np.flatnonzero(tag == BEGIN)
    if not len(secret) or len(tag) < WINDOW:
        return None
    rng = np.random.default_rng(seed)
    start = np.concatenate((secret - rng.integers(4, WINDOW - 4, len(secret)),
                            rng.integers(0, len(tag), 3000)))
    start = np.clip(start, 0, len(tag) - WINDOW)
    index = start[:, None] + np.arange(WINDOW)
    model = Tagger(np.zeros((TABLE, 3)), np.zeros((3, 3)))
    model.moves[OUTSIDE, INSIDE] = NEVER
    seen_w, seen_m = np.full((TABLE, 3), 1e-8), np.full((3, 3), 1e-8)
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(index)), max(1, len(index) // 256)):
            cells = index[rows]
            seen = features[cells]
            hidden = rng.random(len(rows)) < HIDE
            seen[hidden, :, 2:5] = UNKNOWN  # learn to do without telling words, too
            slope_w, slope_m = _slopes(model, seen, tag[cells])
            slope_w = slope_w / len(rows) + 1e-5 * model.weights
            slope_m = slope_m / len(rows)
            seen_w += slope_w**2
            seen_m += slope_m**2
            model.weights -= 0.3 * slope_w / np.sqrt(seen_w)
            model.moves -= 0.1 * slope_m / np.sqrt(seen_m)
            model.moves[OUTSIDE, INSIDE] = NEVER
    return Tagger(model.weights.astype(np.float32), model.moves.astype(np.float32))


def _total(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def _slopes(model: Tagger, features: np.ndarray, tag: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient of the negative log-likelihood, by the forward-backward algorithm."""
    score = model.weights[features].sum(2)
    rows, length, _ = score.shape
    ahead, back = np.zeros_like(score), np.zeros_like(score)
    ahead[:, 0] = score[:, 0]
    for t in range(1, length):
        ahead[:, t] = _total(ahead[:, t - 1, :, None] + model.moves, 1) + score[:, t]
        u = length - 1 - t
        back[:, u] = _total(model.moves + (score[:, u + 1] + back[:, u + 1])[:, None], 2)
    whole = _total(ahead[:, -1], 1)
    single = np.exp(ahead + back - whole[:, None, None])
    double = np.exp(ahead[:, :-1, :, None] + model.moves
                    + (score[:, 1:] + back[:, 1:])[:, :, None] - whole[:, None, None, None])
    single[np.arange(rows)[:, None], np.arange(length), tag] -= 1
    moves = double.sum((0, 1)) - np.bincount((tag[:, :-1] * 3 + tag[:, 1:]).ravel(),
                                             minlength=9).reshape(3, 3)
    flat = features.reshape(-1)
    each = np.repeat(single.reshape(-1, 3), features.shape[2], 0)
    return np.stack([np.bincount(flat, each[:, k], minlength=TABLE) for k in range(3)], 1), moves


def viterbi(model: Tagger, score: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The best tags of each text; ``count`` tokens of ``score`` belong to each.

    All texts advance together, longest first.  A text in which no token can
    gain from leaving OUTSIDE, whatever tags surround it, is all OUTSIDE and
    left out.
    """
    tag = np.full(len(score), OUTSIDE, np.int8)
    usual = model.moves[OUTSIDE, OUTSIDE]
    gain = score[:, :2].max(1) - score[:, 2] + 2 * max(float((model.moves - usual).max()), 0.0)
    start = np.cumsum(count) - count
    doc = np.repeat(np.arange(len(count)), count)
    some = np.flatnonzero(np.bincount(doc[gain > 0], minlength=len(count)))
    some = some[np.argsort(-count[some], kind="stable")]
    if not len(some):
        return tag
    start, count = start[some], count[some]
    came = np.zeros((len(score), 3), np.int8)
    best = score[start].copy()
    best[:, INSIDE] = NEVER
    last = best.copy()
    for t in range(1, int(count[0])):
        n = int(np.searchsorted(-count, -t, "left"))  # texts with more than t tokens
        step = best[:n, :, None] + model.moves
        came[start[:n] + t] = step.argmax(1)
        best = step.max(1) + score[start[:n] + t]
        last[:n] = best
    now = last.argmax(1)
    for t in range(int(count[0]) - 1, -1, -1):
        n = int(np.searchsorted(-count, -t, "left"))
        tag[start[:n] + t] = now[:n]
        if t:
            now[:n] = came[start[:n] + t, now[:n]]
    return tag


def find(model: Tagger | None, data: np.ndarray,
         at: np.ndarray) -> dict[int, list[tuple[int, int, str]]]:
    """Spans of each text of a slice that has any, in code points and in order."""
    found = tokens(data, at)
    long = np.bincount(found.doc[found.end - found.begin >= MIN_HEX], minlength=len(at) - 1) > 0
    tagged: dict[int, list[tuple[int, int]]] = {}
    if model is not None and len(found.begin):
        score = model.weights[found.features[:, 0]]
        for k in range(1, found.features.shape[1]):
            score += model.weights[found.features[:, k]]
        tag = viterbi(model, score, np.bincount(found.doc, minlength=len(at) - 1))
        for i in np.flatnonzero(tag == BEGIN).tolist():
            j = i + 1
            while j < len(tag) and tag[j] == INSIDE and found.doc[j] == found.doc[i]:
                j += 1
            tagged.setdefault(int(found.doc[i]), []).append((int(found.begin[i]),
                                                             int(found.end[j - 1])))
    out = {}
    for doc, (lo, hi) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
        raw = data[lo:hi].tobytes()
        folded = raw.lower()
        if not (long[doc] or doc in tagged or any(m in folded for m in MARKS)):
            continue
        spans = base_spans(raw.decode("utf-8", "replace"))
        for a, b in tagged.get(doc, []):
            a = len(raw[:a - lo].decode("utf-8", "replace"))
            b = a + len(data[lo:hi][len(raw.decode("utf-8", "replace")[:a].encode()):b - lo]
                        .tobytes().decode("utf-8", "replace"))
            if b - a >= MIN_VALUE and all(b <= x or a >= y for x, y, _ in spans):
                spans.append((a, b, "tagged"))
        if spans:
            out[doc] = sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))
    return out


def learn(docs: DataFrame, sample: int = SAMPLE) -> Tagger | None:
    """Fit the tagger on at most ``sample`` texts with a match and as many without."""
    texts = docs.select(F.xxhash64("doc_id", "text").alias("order"),
                        F.coalesce("text", F.lit("")).alias("text"))
    marked = texts.select("order", F.length(F.col("text").cast("binary")).alias("bytes"),
                          F.col("text").rlike(LOOKS_SECRET).alias("marked"))
    # ids and sizes first, so that the fit never gets more text than the bound
    chosen = [marked.where("marked" if has else "not marked").orderBy("order").limit(sample)
              for has in (True, False)]
    sizes = chosen[0].unionByName(chosen[1]).toPandas()
    if not len(sizes) or not sizes["marked"].any():
        return None
    sizes = sizes.sort_values(["marked", "order"], ascending=[False, True])
    picked = sizes["order"][sizes["bytes"].cumsum() <= SAMPLE_BYTES].drop_duplicates()

    def fit_rows(rows: pa.Table) -> Tagger | None:
        return fit([t.encode() for t in rows.sort_by("order")["text"].to_pylist()])

    return fit_in_task(texts.where(F.col("order").isin(picked.tolist())).dropDuplicates(["order"]),
                       fit_rows)


def _join(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)


def scan(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with what was found in its whole text.

    doc_id, n_assign, n_access, n_hex, base_sha256 (a digest of the patterns'
    spans) and spans, the text kind:begin:end of every span in order, joined
    by commas.  Spans of the tagger have the kind "tagged" and never overlap a
    pattern's.  Offsets count code points.  Null texts are empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                found = find(shared.value, *utf8(part.column("text")))
                spans = [found.get(i, []) for i in range(part.num_rows)]
                count = [[sum(s[2] == kind for s in each) for each in spans] for kind in KINDS[:3]]
                base = [_join([s for s in each if s[2] != "tagged"]) for each in spans]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(c, pa.int64()) for c in count),
                     pa.array([hashlib.sha256(b.encode()).hexdigest() for b in base], pa.string()),
                     pa.array([_join(each) for each in spans], pa.string())],
                    ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    picked = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
    return picked.mapInArrow(run, "doc_id long, n_assign long, n_access long, n_hex long, "
                                  "base_sha256 string, spans string")


def redact(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every span in ``text`` replaced by ``mark``.

    Overlapping spans become one mark.  n_chars, if there is such a column,
    follows the new text; all other columns and texts stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn(docs))

    def clean(text: str, spans: list[tuple[int, int, str]]) -> str:
        out, done = [], 0
        for a, b, _ in spans:
            if a >= done:
                out += [text[done:a], mark]
            done = max(done, b)
        return "".join(out) + text[done:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                found = find(shared.value, *utf8(part.column("text")))
                if found:
                    texts = part.column("text").to_pylist()
                    for i, spans in found.items():
                        texts[i] = clean(texts[i], spans)
                    part = part.set_column(part.schema.get_field_index("text"), "text",
                                           pa.array(texts, part.column("text").type))
                yield part

    out = docs.mapInArrow(run, docs.schema)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(),
                                               F.length("text").cast(kind)))
    return out

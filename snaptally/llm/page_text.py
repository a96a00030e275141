"""The main text of web pages, by a recurrent labeller of blocks.

A page is cut into blocks, the texts between the tags that start or end one.
A bidirectional LSTM in numpy reads the whole sequence of blocks, each as the
mean vectors of its tag path and of its hashed words plus a few measures, and
labels every block as main text or not, so the decision on a block can depend
on all others.

There are no labelled pages, so the network learns from markup that states a
block's role: names of elements, classes and ids in MAIN and ASIDE.  It sees
the sampled pages as they are and rebuilt in other layouts with more of the
usual surroundings.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptally.llm.text_arrays import slices

#: Pages that the labeller is fitted on, at most, and bytes of their html.
SAMPLE = 300
SAMPLE_BYTES = 8 << 20

#: Elements that start and end a block.
BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog
    div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html label
    legend li main menu nav ol option p pre section select summary table tbody td textarea tfoot th
    thead title tr ul""".split())
#: Names of containers that hold main text, and of what is not main text wherever it stands.
MAIN = frozenset("article main content post entry story body-text articlebody".split())
ASIDE = frozenset("""nav header footer aside form head menu sidebar notice cookie banner ad ads
    advert advertisement promo sponsored comment comments respond related share social breadcrumb
    breadcrumbs newsletter subscribe popup modal button select label dialog widget""".split())

#: What a tag holds after its name.  It ends at a "<" outside quotes, so a tag that is
#: never closed costs no more than its own length.
INSIDE = r"""(?:"[^"]*"|'[^']*'|[^'"<>])*+"""
#: Comments, elements without text for readers, tags, declarations.  An svg element may
#: close itself; the others can't.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?!svg\b{INSIDE}(?<=/)>)(script|style|noscript|template|svg|iframe|object)\b{INSIDE}>"
    r".*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][\w:-]*+)({INSIDE})>"
    r"|<[!?][^>]*(?:>|\Z)", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

PATH_BINS, WORD_BINS = 512, 1024
PATH_DEPTH, WORD_DEPTH, MEASURES, HIDDEN = 12, 4, 4, 12
INPUT = PATH_DEPTH + WORD_DEPTH + MEASURES


@dataclass
class Block:
    text: str
    path: tuple[str, ...]
    linked: int


def blocks(page: str) -> list[Block]:
    """The blocks of a page that have text, in order.

    Character references are decoded and white space is one space.  Unclosed
    elements end with their parent; a paragraph ends where the next block starts.
    """
    found: list[Block] = []
    open_: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked = at = 0
    in_link = False

    def close() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                found.append(Block(text, tuple(n for _, names in open_ for n in names), linked))
            parts.clear()
        linked = 0

    for tag in MARKUP.finditer(page):
        if tag.start() > at:
            parts.append(page[at:tag.start()])
            linked += in_link * (tag.start() - at)
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "a":
            in_link = not tag[2]
        elif name == "br":
            parts.append(" ")
        elif name in BLOCKS:
            close()
            if tag[2]:
                for i in range(len(open_) - 1, -1, -1):
                    if open_[i][0] == name:
                        del open_[i:]
                        break
            elif name != "hr":
                if open_ and open_[-1][0] == "p":
                    open_.pop()
                names = [name]
                if "=" in tag[4]:
                    for value in NAMES.findall(tag[4]):
                        names += "".join(value).lower().split()
                open_.append((name, tuple(names)))
    if at < len(page):
        parts.append(page[at:])
    close()
    return found


def stated_role(path: tuple[str, ...]) -> int:
    """1 if the markup states that a block is main text, else 0."""
    words = {w for name in path for w in (name, *re.split(r"[-_]", name))}
    return int(bool(words & MAIN) and not words & ASIDE)


def _bins(values: list[str], size: int) -> list[int]:
    return [crc32(v.encode()) % size for v in values]


@dataclass
class Inputs:
    """Hashed names and words of every block of some pages, one after another."""

    path: np.ndarray
    path_of: np.ndarray
    word: np.ndarray
    word_of: np.ndarray
    measures: np.ndarray
    count: np.ndarray


def inputs(pages: list[list[Block]]) -> Inputs:
    path, path_of, word, word_of, measures = [], [], [], [], []
    seen: dict[tuple[str, ...], list[int]] = {}
    n = 0
    for page in pages:
        for block in page:
            if block.path not in seen:
                names = [w for p in block.path for w in {p, *re.split(r"[-_]", p)}]
                seen[block.path] = _bins(names, PATH_BINS)
            own = seen[block.path]
            words = _bins(block.text.lower().split(), WORD_BINS)
            path += own
            path_of += [n] * len(own)
            word += words
            word_of += [n] * len(words)
            size = len(block.text)
            measures.append((np.log1p(size) / 5, min(block.linked / size, 1.0),
                             block.text[-1] in ".!?", 1.0))
            n += 1
    return Inputs(np.array(path, np.int64), np.array(path_of, np.int64), np.array(word, np.int64),
                  np.array(word_of, np.int64), np.array(measures, float).reshape(-1, MEASURES),
                  np.array([len(p) for p in pages], np.int64))


@dataclass
class Labeller:
    """Vectors of names and words, an LSTM for each direction, and the output weights."""

    path: np.ndarray
    word: np.ndarray
    ahead: np.ndarray
    back: np.ndarray
    out: np.ndarray
    steps: int = field(default=0)

    @staticmethod
    def fresh(seed: int = 11) -> Labeller:
        rng = np.random.default_rng(seed)
        gates = lambda: rng.normal(0, 0.2, (INPUT + HIDDEN, 4 * HIDDEN))
        return Labeller(rng.normal(0, 0.5, (PATH_BINS, PATH_DEPTH)),
                        rng.normal(0, 0.1, (WORD_BINS, WORD_DEPTH)), gates(), gates(),
                        rng.normal(0, 0.2, 2 * HIDDEN))


def _mean(table: np.ndarray, index: np.ndarray, owner: np.ndarray, rows: int) -> np.ndarray:
    count = np.maximum(np.bincount(owner, minlength=rows), 1)
    return np.stack([np.bincount(owner, table[index, k], minlength=rows)
                     for k in range(table.shape[1])], 1) / count[:, None]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _lstm(weights: np.ndarray, x: np.ndarray, steps: list[np.ndarray]) -> tuple[np.ndarray, list]:
    """Run over all pages at once; ``steps`` holds the blocks that come at each turn,
    pages with more blocks first."""
    out = np.zeros((len(x), HIDDEN))
    n = len(steps[0]) if steps else 0
    h, c, kept = np.zeros((n, HIDDEN)), np.zeros((n, HIDDEN)), []
    for at in steps:
        h, c = h[:len(at)], c[:len(at)]
        seen = np.hstack((x[at], h))
        gate = seen @ weights
        i, f, o = (_sigmoid(gate[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
        g = np.tanh(gate[:, 3 * HIDDEN:])
        old, c = c, f * c + i * g
        tanh = np.tanh(c)
        h = o * tanh
        out[at] = h
        kept.append((seen, i, f, o, g, old, tanh))
    return out, kept


def _lstm_slopes(weights: np.ndarray, steps: list[np.ndarray], kept: list, slope: np.ndarray,
                 to_x: np.ndarray) -> np.ndarray:
    """Back through time; adds to the slopes of the inputs and returns those of the weights."""
    total = np.zeros_like(weights)
    dh, dc = np.zeros((0, HIDDEN)), np.zeros((0, HIDDEN))
    for at, (seen, i, f, o, g, old, tanh) in zip(reversed(steps), reversed(kept)):
        more = len(at) - len(dh)
        dh = np.vstack((dh, np.zeros((more, HIDDEN)))) + slope[at]
        dc = np.vstack((dc, np.zeros((more, HIDDEN)))) + dh * o * (1 - tanh**2)
        gate = np.hstack((dc * g * i * (1 - i), dc * old * f * (1 - f),
                          dh * tanh * o * (1 - o), dc * i * (1 - g**2)))
        total += seen.T @ gate
        below = gate @ weights.T
        to_x[at] += below[:, :INPUT]
        dh, dc = below[:, INPUT:], dc * f
    return total


def _turns(count: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The blocks of each turn, from the first block on and from the last one back."""
    order = np.argsort(-count, kind="stable")
    start, size = (np.cumsum(count) - count)[order], count[order]
    ahead, back = [], []
    for t in range(int(size[0]) if len(size) else 0):
        n = int(np.searchsorted(-size, -t, "left"))
        ahead.append(start[:n] + t)
        back.append((start + size)[:n] - 1 - t)
    return ahead, back


def main_text_chance(net: Labeller, data: Inputs) -> np.ndarray:
    """The probability of being main text for each block of some pages."""
    return _run(net, data)[0]


def _run(net: Labeller, data: Inputs) -> tuple:
    rows = len(data.measures)
    x = np.hstack((_mean(net.path, data.path, data.path_of, rows),
                   _mean(net.word, data.word, data.word_of, rows), data.measures))
    turns = _turns(data.count)
    runs = [_lstm(w, x, t) for w, t in zip((net.ahead, net.back), turns)]
    hidden = np.hstack([r[0] for r in runs])
    return _sigmoid(hidden @ net.out), hidden, turns, runs, x


def fit(pages: list[list[Block]], labels: list[list[int]], epochs: int = 12,
        seed: int = 11) -> Labeller:
    """Fit by Adam on pages with a label for each block."""
    net = Labeller.fresh(seed)
    rng = np.random.default_rng(seed)
    names = ("path", "word", "ahead", "back", "out")
    first = {k: np.zeros_like(getattr(net, k)) for k in names}
    second = {k: np.zeros_like(getattr(net, k)) for k in names}
    for _ in range(epochs):
        order = rng.permutation(len(pages))
        for lo in range(0, len(order), 16):
            some = order[lo:lo + 16]
            data = inputs([pages[i] for i in some])
            truth = np.array([y for i in some for y in labels[i]], float)
            if not len(truth):
                continue
            guess, hidden, turns, runs, x = _run(net, data)
            error = (guess - truth) / len(truth)
            to_x = np.zeros_like(x)
            slope = error[:, None] * net.out
            found = {"out": hidden.T @ error}
            for k, name in enumerate(("ahead", "back")):
                found[name] = _lstm_slopes(getattr(net, name), turns[k], runs[k][1],
                                           slope[:, k * HIDDEN:(k + 1) * HIDDEN], to_x)
            for name, index, owner, at, depth, size in (
                    ("path", data.path, data.path_of, 0, PATH_DEPTH, PATH_BINS),
                    ("word", data.word, data.word_of, PATH_DEPTH, WORD_DEPTH, WORD_BINS)):
                share = 1 / np.maximum(np.bincount(owner, minlength=len(x)), 1)
                found[name] = np.stack(
                    [np.bincount(index, (to_x[:, at + k] * share)[owner], minlength=size)
                     for k in range(depth)], 1)
            net.steps += 1
            for name, value in found.items():
                first[name] = 0.9 * first[name] + 0.1 * value
                second[name] = 0.99 * second[name] + 0.01 * value**2
                setattr(net, name, getattr(net, name) - 0.02 * first[name] / (1 - 0.9**net.steps)
                        / (np.sqrt(second[name] / (1 - 0.99**net.steps)) + 1e-8))
    return net


def _rebuilt(page: list[Block], rng: np.random.Generator) -> str:
    """A page's blocks in another layout, with the usual surroundings put around them."""
    body = [html.escape(b.text) for b in page if stated_role(b.path)]
    rest = [html.escape(b.text) for b in page if not stated_role(b.path)] or ["Menu"]

    def aside() -> str:
        name = str(rng.choice(sorted(ASIDE - {"head"})))
        text = str(rng.choice(rest + body)) if body else str(rng.choice(rest))
        inner = f"<p>{text}</p>" if rng.random() < 0.5 else f"<ul><li><a href='/'>{text}</a></li></ul>"
        if name in BLOCKS and rng.random() < 0.7:
            return f"<{name}>{inner}</{name}>"
        return f'<div {rng.choice(["class", "id"])}="{name}">{inner}</div>'

    shell = str(rng.choice(sorted(MAIN)))
    tag = shell if shell in BLOCKS else "div"
    kinds = ["p", "p", "p", "h2", "li", "blockquote", "td", "pre", "div"]
    main = [f"<{k}>{t}</{k}>" for t in body for k in [str(rng.choice(kinds))]]
    for _ in range(int(rng.integers(0, 3))):
        main.insert(int(rng.integers(0, len(main) + 1)), aside())
    around = [[aside() for _ in range(int(rng.integers(0, 5)))] for _ in range(2)]
    opened = f"<{tag}>" if tag == shell else f'<div class="{shell}">'
    return "".join(["<body>", *around[0], opened, *main, f"</{tag}>", *around[1], "</body>"])


def learn(pages: DataFrame, sample: int = SAMPLE) -> Labeller:
    """Fit the labeller on at most ``sample`` pages, and two rebuilt forms of each."""
    texts = pages.select(F.xxhash64("page_id", "html").alias("order"), F.col("html").alias("html"))
    texts = texts.where("html is not null")
    sizes = (texts.select("order", F.octet_length("html").alias("bytes")).orderBy("order")
             .limit(sample).toPandas())
    # ids and sizes first, so that the driver never gets more html than the bound
    picked = sizes["order"][sizes["bytes"].cumsum() <= SAMPLE_BYTES]
    if not len(picked):
        return fit([], [])
    rows = texts.where(F.col("order") <= int(picked.max())).dropDuplicates(["order"]).toArrow()
    own = [blocks(h) for h in rows.sort_by("order")["html"].to_pylist()]
    rng = np.random.default_rng(1)
    own += [blocks(_rebuilt(page, rng)) for page in own for _ in range(2)]
    return fit(own, [[stated_role(b.path) for b in page] for page in own])


def extract(net: Labeller, pages: list[str]) -> list[str]:
    """The main text of each page: its blocks in order, one on a line."""
    cut = [blocks(p) for p in pages]
    keep = iter((main_text_chance(net, inputs(cut)) >= 0.5).tolist())
    return ["\n".join(b.text for b in page if next(keep)) for page in cut]


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages``.

    The whole html counts; null html is an empty page.  text is empty if the
    page has no main text; n_chars are its code points.
    """
    shared = pages.sparkSession.sparkContext.broadcast(learn(pages))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = extract(shared.value, [h or "" for h in part.column("html").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())],
                    ["page_id", "url", "text", "n_chars"])

    picked = pages.select(pages["page_id"].cast("long").alias("page_id"), pages["url"],
                          pages["html"].cast("string").alias("html"))
    return picked.mapInArrow(run, "page_id long, url string, text string, n_chars long")

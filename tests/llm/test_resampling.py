"""Importance resampling against a plain Python version on small rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from snaptally.llm import resampling

DOCS = "doc_id long, text string, rank int"


def features(text, most):
    """Words and n-grams of a text, as the operator states them."""
    words = re.findall(r"[0-9a-z\u0080-\U0010ffff]+",
                       re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i:i + n]) for n in range(1, most + 1)
                   for i in range(len(words) - n + 1)]


def plain_draw(docs, target, most, percent, buckets, least_words):
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    s = Counter(bucket(f) for _, text in docs for f in features(text, most)[1])
    t = Counter(bucket(f) for text in target for f in features(text, most)[1])
    all_s, all_t = sum(s.values()) + buckets, sum(t.values()) + buckets
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t)))
    rows = {}
    for i, text in docs:
        words, found = features(text, most)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(f)) for f in found)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows[i] = [len(found), weight, score, len(words) >= least_words]
    order = sorted((-row[2], i) for i, row in rows.items() if row[3])
    ranks = {i: n + 1 for n, (_, i) in enumerate(order[:percent * len(order) // 100])}
    return {i: (*row[:3], ranks.get(i)) for i, row in rows.items()}


def test_draw_matches_a_plain_version(spark, monkeypatch):
    """Made-up words; some runs cross the parts that are interned together."""
    monkeypatch.setattr(resampling, "PART_WORDS", 50)
    rng = random.Random(3)
    words = ["Straße", "ÉTÉ", "été", "a1", "B", "the", "THE", "x" * 40, "数", "k9k"]
    text = lambda: "".join(rng.choice(words) + rng.choice([" ", "-", "\n", ". ", "_"])
                           for _ in range(rng.randrange(60)))
    docs = [(i, text()) for i in range(200)]
    docs += [(200, None), (201, ""), (202, " .,- "), (203, "the " * 20_000)]
    target = [text() for _ in range(9)] + [None, ""]
    for most in (1, 3):
        got = resampling.draw(
            spark.createDataFrame([(*d, 7) for d in docs], DOCS),
            spark.createDataFrame([(t,) for t in target], "text string"),
            percent=30, sizes=(1, most), buckets=97, least_words=15)
        assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
        assert {r[0]: tuple(r)[1:] for r in got.collect()} == \
            plain_draw(docs, target, most, 30, 97, 15)


def test_empty_tables_and_repeated_rows(spark):
    none = spark.createDataFrame([], DOCS)
    assert resampling.draw(none, none).collect() == []
    twice = spark.createDataFrame([(1, "a b " * 20, 0)] * 4 + [(None, "a " * 30, 0)], DOCS)
    rows = resampling.draw(twice, none, percent=100).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3, 4, 5]


def test_strings_with_one_key_stay_apart(monkeypatch):
    """With all keys alike, only the bytes tell the strings apart."""
    monkeypatch.setattr(resampling.xxhash, "xxh64_intdigest", lambda gram: 5)
    grams = [b"a", b"b", b"a", b"", b"c", b"b"]
    slot, holder = resampling.intern(grams)
    assert [grams[i] for i in holder[slot]] == grams
    assert len(np.unique(slot)) == 4

"""Operators on documents against brute force, round trips and other libraries."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest

from snaptally.llm import bpe, fingerprints, jaccard_join, mixing, quality, secret_spans
from snaptally.llm import token_counts
from snaptally.llm.text_arrays import hash_ranges

PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Made-up texts: null, empty, blank, long, repeated, and awkward white space.
ODD = [None, "", " \n\t ", "a", "it's  we'll\n\n'x' ''s 12٣ é漢🙂\x1c\x85 end  ", "ab" * 3000,
       "one two three four five six", "one two three four five six", "!" * 500]


def _docs(spark, texts, first=1):
    """Documents with extra columns whose names the operators also use."""
    rows = [(i + first, t, f"k{i}", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, tree string")


def _words(rng, n, size=400):
    return [f"w{rng.randrange(size)}" for _ in range(n)]


def test_encoding_equals_another_library_and_decodes(spark, vocabulary):
    import tiktoken

    ranks = {t: i for i, t in enumerate(bpe.read_vocabulary(vocabulary).tokens)}
    other = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    signs = ["'", "s", "re", " ", "  ", "\n", "a", "é", "1", "!", "the", " ", "<|endoftext|>"]
    texts = ODD + ["".join(rng.choices(signs, k=rng.randrange(20))) for _ in range(500)]
    encoded = bpe.encode(_docs(spark, texts), vocabulary)
    ids = {r["doc_id"]: r["ids"] for r in encoded.collect()}
    assert [ids[i + 1] for i in range(len(texts))] == [other.encode_ordinary(t or "") for t in texts]
    back = {r["doc_id"]: bytes(r["text"]) for r in bpe.decode(encoded, vocabulary).collect()}
    assert [back[i + 1] for i in range(len(texts))] == [(t or "").encode() for t in texts]
    for row in bpe.round_trip_digests(_docs(spark, texts), vocabulary).collect():
        text = (texts[row["doc_id"] - 1] or "").encode()
        assert row["decoded_sha256"] == hashlib.sha256(text).hexdigest()
        assert row["n_tokens"] == len(ids[row["doc_id"]])


def test_counts_after_edits_equal_full_encoding(spark, vocabulary):
    rng = random.Random(2)
    texts = ODD + [" ".join(_words(rng, rng.randrange(200))) for _ in range(60)]
    edits = [[(rng.randrange(len(t or "") + 3), rng.randrange(9), rng.choice(["", " ", "'s", " x y"]))
              for _ in range(rng.randrange(4))] for t in texts]
    rows = [(i, t, e or None) for i, (t, e) in enumerate(zip(texts, edits))]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, edits array<struct<begin:int,removed:int,text:string>>")
    after = []
    for text, own in zip(texts, edits):
        text = text or ""
        for begin, removed, new in own:
            begin = min(begin, len(text))
            text = text[:begin] + new + text[begin + removed:]
        after.append(text)
    count = {r["doc_id"]: r["n_tokens"] for r in
             bpe.round_trip_digests(_docs(spark, texts + after, 0), vocabulary).collect()}
    for row in token_counts.counts_after_edits(docs, vocabulary).collect():
        assert row["n_tokens"] == count[row["doc_id"]]
        assert row["edited_n_tokens"] == count[row["doc_id"] + len(texts)]
        assert row["edited_n_chars"] == len(after[row["doc_id"]])


def _brute_components(texts):
    fold = {i: i + 32 for i in range(65, 91)}
    sets = []
    for text in texts:
        words = [w for w in (text or "").translate(fold).replace("\n", " ").replace("\t", " ")
                 .split(" ") if w]
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return {i + 1: (len(s), label[i] + 1) for i, s in enumerate(sets)}


def test_jaccard_join_equals_brute_force(spark):
    rng = random.Random(3)
    shared = _words(rng, 60)
    texts = ODD[:-1]
    for _ in range(12):  # families of near copies around the limit, all with one passage
        base = shared + _words(rng, rng.randrange(20, 150))
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(len(copy))] = f"n{rng.random()}"
            texts.append(" ".join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
    found = jaccard_join.similar_documents(_docs(spark, texts)).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == _brute_components(texts)


def test_jaccard_join_keeps_only_what_the_search_needs(spark):
    """Keys that only copies share are dropped, and count vectors made for the sets asked for."""
    rng = random.Random(6)
    alone, near = _words(rng, 80, 10**6), _words(rng, 80, 10**6)
    texts = [" ".join(t) for t in (alone, alone, near, near, [*near[:-1], "other"])]
    docs = _docs(spark, texts).select("doc_id", "text")
    common = spark.sparkContext.broadcast(np.zeros(0, np.uint64))
    profiles = jaccard_join._profiles(docs, common)
    node = {r["doc_id"]: r["node"] for r in profiles.collect()}
    members = jaccard_join._shared_keys(profiles)
    assert {r["node"] for r in members.collect()} == {node[3], node[5]}
    vectors = jaccard_join._vectors(members, docs, common).collect()
    assert sorted(r["node"] for r in vectors) == sorted((node[3], node[5]))
    assert all(np.frombuffer(r["groups"], np.uint16, jaccard_join.GROUPS).sum() == 76
               for r in vectors)


def test_tree_search_finds_every_pair(monkeypatch):
    rng = np.random.default_rng(4)
    points = rng.poisson(3, (300, jaccard_join.GROUPS)).astype(np.int32)
    points[100:] = points[rng.integers(0, 100, 200)] + (rng.random((200, jaccard_join.GROUPS)) < 0.1)
    sizes, label = points.sum(1), rng.integers(0, 200, 300)
    x, y = jaccard_join.similar_pairs(points, sizes, label)
    expected = {(i, j) for i in range(300) for j in range(i) if label[i] != label[j]
                and 9 * np.minimum(points[i], points[j]).sum() >= 4 * (sizes[i] + sizes[j])}
    assert {(max(p), min(p)) for p in zip(x.tolist(), y.tolist())} == expected and expected


def test_fingerprints_and_their_search(spark):
    rng = random.Random(5)
    texts = ODD + [" ".join(_words(rng, 300)) for _ in range(30)]
    made = fingerprints.fingerprints(_docs(spark, texts).select("doc_id", "text"),
                                     {"text": "fingerprint"}).collect()
    by_id = {r["doc_id"]: r["fingerprint"] for r in made}
    assert by_id[7] == by_id[8] and by_id[1] == by_id[2] == by_id[3]
    near = [int(by_id[12], 16) ^ sum(1 << b for b in rng.sample(range(128), n)) for n in range(6)]
    prints = [(f"{v:032x}",) for v in [*near, *near, *(rng.getrandbits(128) for _ in range(50))]]
    found = fingerprints.close_fingerprints(spark.createDataFrame(prints, "fingerprint string"))
    values = sorted({p[0] for p in prints})
    assert {tuple(r) for r in found.collect()} == {
        (a, b) for a in values for b in values
        if a < b and (int(a, 16) ^ int(b, 16)).bit_count() <= fingerprints.RADIUS}


def test_edited_texts_are_close(spark):
    rng = random.Random(8)
    texts = []
    for _ in range(100):
        words = _words(rng, 300, 3000)
        edited = list(words)
        for at in rng.sample(range(300), 3):
            edited[at] = "new" + edited[at]
        texts += [" ".join(words), " ".join(edited)]
    prints = fingerprints.fingerprints(_docs(spark, texts).select("doc_id", "text"),
                                       {"text": "fingerprint"}).cache()
    by_id = {r["doc_id"]: r["fingerprint"] for r in prints.collect()}
    found = [tuple(r) for r in fingerprints.close_fingerprints(prints).collect()]
    copies = {tuple(sorted((by_id[i], by_id[i + 1]))) for i in range(1, 200, 2)}
    assert len(copies & set(found)) >= 95 and set(found) <= copies


def test_close_fingerprints_of_a_common_block(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "PART", 50)
    rng = random.Random(9)
    first = rng.getrandbits(128)
    values = sorted({first ^ sum(1 << b for b in rng.sample(range(128), rng.randrange(12)))
                     for _ in range(400)})
    found = fingerprints.close_fingerprints(
        spark.createDataFrame([(f"{v:032x}",) for v in values], "fingerprint string")).collect()
    assert sorted(tuple(r) for r in found) == [
        (f"{a:032x}", f"{b:032x}") for i, a in enumerate(values) for b in values[i + 1:]
        if (a ^ b).bit_count() <= fingerprints.RADIUS]


def test_quality_on_held_out_documents(spark):
    """Made-up good prose and made-up shouting; labels of held-out rows are not used."""
    rng = random.Random(6)
    texts = [" ".join(_words(rng, 80)) if i % 2 else " ".join(w.upper() + "!!" for w in _words(rng, 80))
             for i in range(400)]
    docs = _docs(spark, texts + ODD)
    labels = spark.createDataFrame([(i + 1, i % 2) for i in range(400)], "doc_id long, quality int")
    rows = quality.classify(docs, labels).collect()
    assert len(rows) == len(texts) + len(ODD) and all(0 <= r["score"] <= 1 for r in rows)
    held = [r for r in rows if r["held_out"] and r["doc_id"] <= 400]
    assert sum(r["predicted"] == (r["doc_id"] - 1) % 2 for r in held) >= 0.95 * len(held) > 0
    assert quality.classify(docs, labels.limit(0)).count() == len(rows)


def test_secrets_keep_the_patterns_and_redact(spark):
    """All credentials here are made up."""
    rng = random.Random(7)
    key = lambda n: "".join(rng.choices("0123456789abcdef", k=n))
    texts = [f"{' '.join(_words(rng, 20))} token = \"{key(40)}\" {' '.join(_words(rng, 9))}"
             for _ in range(60)]
    texts += ["é🙂 Password: hunter22 and AKIA" + "A1" * 8, "token=abc", "token=token:abcdefgh", *ODD]
    rows = {r["doc_id"]: r for r in secret_spans.scan(_docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        spans = secret_spans.base_spans(text or "")
        base = ",".join(f"{k}:{a}:{b}" for a, b, k in spans)
        assert rows[i + 1]["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()
        assert set(base.split(",")) <= set(rows[i + 1]["spans"].split(","))
    assert rows[61]["spans"].startswith("assign:3:21,access:26:46")
    assert rows[62]["n_assign"] == rows[63]["n_assign"] == 0
    clean = {r["doc_id"]: r["text"] for r in secret_spans.redact(_docs(spark, texts)).collect()}
    assert clean[61] == "é🙂 [SECRET] and [SECRET]" and clean[64] is None and clean[70] == ODD[6]


def test_mixing_meets_targets(spark, vocabulary):
    rng = random.Random(8)
    texts = ["".join(rng.choices("abcd" if i % 4 else "wxyz", k=5)) + " "
             + " ".join("".join(rng.choices("abcd" if i % 4 else "wxyz", k=6)) for _ in range(40))
             for i in range(400)]
    docs = _docs(spark, texts + ODD).selectExpr(
        "*", "case when doc_id > 400 or doc_id % 3 = 0 then null "
             "when (doc_id - 1) % 4 = 0 then 'z' else 'a' end as lang")
    for least in (0.0, 1.0):
        rows = mixing.domain_rates(docs, {"a": 0.5, "z": 0.5}, vocabulary, least=least).collect()
        tokens = np.array([r["n_tokens"] * r["rate"] * np.array(r["posterior"]) for r in rows]).sum(0)
        assert len(rows) == len(texts) + len(ODD) and min(r["rate"] for r in rows) >= least
        assert tokens[0] / tokens.sum() == pytest.approx(0.5, abs=0.01)
    assert mixing.mix(docs, {"a": 0.5, "z": 0.5}, vocabulary, least=1.0).select(
        "doc_id").distinct().count() == len(texts) + len(ODD)
    encoded = {r["doc_id"]: len(r["ids"]) for r in bpe.encode(docs, vocabulary).collect()}
    assert {r["doc_id"]: r["n_tokens"] for r in rows} == encoded


def test_models_are_fitted_in_tasks(spark, monkeypatch):
    """The driver gets the models, not the texts; the credentials here are made up."""
    docs = _docs(spark, ["token = abcdefgh", "some words"] * 10).selectExpr("*", "'en' as lang")
    labels = docs.selectExpr("doc_id", "doc_id % 2 as quality")
    for module, name in ((quality, "fit"), (mixing, "fit_classifier"), (secret_spans, "fit")):
        monkeypatch.setattr(module, name, lambda *_: os.getpid())
    made = [quality.learn(docs, labels), mixing.learn(docs, "lang", ["en"]),
            secret_spans.learn(docs)]
    assert all(made) and os.getpid() not in made


def test_empty_tables(spark, vocabulary):
    docs = _docs(spark, ["x"]).limit(0).selectExpr("*", "'en' as lang")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for made in (bpe.encode(docs, vocabulary), jaccard_join.similar_documents(docs),
                 quality.classify(docs, labels), secret_spans.scan(docs),
                 mixing.domain_rates(docs, {"en": 1.0}, vocabulary)):
        assert made.count() == 0


def test_patterned_words_have_hashes_of_their_own():
    """Two made-up words of a and b that polynomial sums modulo 2**64 cannot tell apart."""
    word = b"a"
    for _ in range(11):
        word += word.translate(bytes.maketrans(b"ab", b"ba"))
    data = np.frombuffer(word + word.translate(bytes.maketrans(b"ab", b"BA")), np.uint8)
    half = len(word)
    one, other = hash_ranges(data, np.array([0, half]), np.array([half, 2 * half]), fold_case=True)
    assert one != other

"""Archives, page texts and nearest neighbours on small made-up rows."""

from __future__ import annotations

import hashlib
import io
import time

import numpy as np

from snaptally.llm import neighbours, page_text, warc

NEAR = "query_id long, rank int, vec_id long, score double"


def test_archives_round_trip(spark):
    long = "<p>" + "é" * 700 + "</p>"
    pages = [(1, "http://a/ b", long), (2, None, long), (3, "u", "short"), (4, "u", "short"),
             (5, "u", None), (6, "u", ""), (7, "u", long), (8, "u", "x" * 3_000_000)]
    rows = {r["page_id"]: r for r in warc.archived_pages(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert len(rows) == len(pages)
    for page, _, text in pages:
        data = (text or "").encode()
        assert rows[page]["payload_bytes"] == len(data)
        assert rows[page]["payload_digest"] == hashlib.sha1(data).hexdigest()
        assert rows[page]["refers_to"] == (7 if page in (1, 2) else None)
        assert rows[page]["record_type"] == ("revisit" if page in (1, 2) else "response")


def test_chunks_carry_running_digests():
    payload = bytes(range(256)) * 10
    record = b"".join(warc.record_parts(5, "u", memoryview(payload),
                                        hashlib.sha1(payload).hexdigest(), None))
    rows = list(warc.read_records(io.BytesIO(record * 2), size=1000))
    assert [r[1] for r in rows] == [0, 1, 2] * 2 and b"".join(r[2] for r in rows) == payload * 2
    assert all(r[4] == hashlib.sha1(payload[:r[3]]).hexdigest() for r in rows)


def test_records_of_other_writers():
    """A made-up archive as crawlers write it."""
    def record(kind, body, *more):
        head = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{kind}>", *more,
                f"Content-Length: {len(body)}"]
        return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"

    http = "Content-Type: application/http; msgtype=response"
    stated = hashlib.sha1(b"two\n").hexdigest()
    archive = (record("warcinfo", b"software: x\r\n")
               + record("request", b"GET / HTTP/1.1\r\n\r\n", http)
               + record("response", b"HTTP/1.1 200 OK\r\nServer: y\r\n\r\none", http)
               + record("response", b"two\n", "Content-Type: text/dns",
                        f"WARC-Payload-Digest: sha1:{stated}")
               + record("revisit", b"HTTP/1.1 304 Not Modified\r\n\r\n", http)
               + record("metadata", b"WARC/1.0\r\n"))
    rows = list(warc.read_records(io.BytesIO(archive)))
    assert [(r[0], r[2], r[5], r[8]) for r in rows] == [
        (None, b"one", "response", "<urn:uuid:response>"),
        (None, b"two\n", "response", "<urn:uuid:response>"),
        (None, b"", "revisit", "<urn:uuid:revisit>")]


def test_markup_that_is_never_closed():
    page = "<p>one <svg/> two<svg width='1' /> three<svg><text>no</text></svg></p><p>four</p>"
    assert [b.text for b in page_text.blocks(page)] == ["one two three", "four"]
    begin = time.perf_counter()
    for text in ("<a ", "<svg ", "<!", "<a '", '<p "<a '):
        page_text.blocks("<p>one</p>" + text * 100_000)
    assert time.perf_counter() - begin < 10


def test_main_text_of_unseen_pages(spark):
    """Made-up pages; the last has another layout than those the labeller sees."""
    page = ("<html><head><title>T{0}</title><script>var a='</p>';</script></head><body><nav><ul><li>"
            "<a href='/'>Home</a></li></ul></nav><article><h1>Head {0}</h1><p><b>One &amp;\n two<br>"
            "<p>Body of {0}.</p><div class='ad'>Buy {0}</div></article><footer>&copy; {0}</footer>")
    other = ("<div id=sidebar><p>Links</p></div><div class='post'><p>Only &lt;this&gt;.</p></div>"
             "<div class='comments'><p>First!</p></div>")
    pages = [(i, "u", page.format(i)) for i in range(120)]
    pages += [(120, None, None), (121, "u", ""), (122, "u", other)]
    rows = {r["page_id"]: r for r in page_text.main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(rows[i]["text"] == f"Head {i}\nOne & two\nBody of {i}." for i in range(120))
    assert rows[120]["text"] == rows[121]["text"] == "" and rows[122]["text"] == "Only <this>."
    assert all(r["n_chars"] == len(r["text"]) for r in rows.values())


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32)
    vectors[100:400] = vectors[7]  # one very common vector
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16), (3003, [None] * 16),
             (3004, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in neighbours.nearest(table, "id % 20 = 0").orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert sorted(found) == list(range(0, 3000, 20))
    exact = vectors.astype(float)
    hits = 0
    for query, own in found.items():
        score = (exact * exact[query]).sum(1)
        score[query] = -np.inf
        best = np.lexsort((np.arange(3000), -score))[:20]
        hits += len(set(best.tolist()) & {v for v, _ in own})
        assert own == sorted(own, key=lambda p: (-p[1], p[0])) and len(own) == 20
    assert hits >= 0.9 * 20 * len(found)
    assert neighbours.nearest(table.limit(0), "id % 20 = 0").count() == 0


def test_queries_read_on_until_they_have_enough(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PER_LIST", 8)
    vectors = np.random.default_rng(2).normal(size=(1000, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, "id % 20 = 0", reach=1.0).groupBy("query_id").count()
    assert [r["count"] for r in found.collect()] == [20] * 50


def test_recall_holds_among_a_million_vectors():
    rng = np.random.default_rng(3)
    n, sampled = 1_000_000, neighbours.SAMPLE
    vectors = rng.normal(size=(n, 64)).astype(np.float32)
    vectors += rng.normal(size=(10, 64)).astype(np.float32)[rng.integers(0, 10, n)] * 0.35
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    lists = neighbours.fit_lists(vectors[:sampled].astype(float), neighbours.count_lists(n), 1.0)
    for first in (0, sampled):  # queries that the centroids were fitted on, and others
        asked = np.arange(first, first + 100)
        score = vectors[asked] @ vectors.T
        score[np.arange(100), asked] = -np.inf
        best = np.argpartition(-score, 20, axis=1)[:, :20]
        read = neighbours.search_lists(lists, np.pad(vectors[asked].astype(float), ((0, 0), (0, 1))),
                                       neighbours.REACH)
        hits = 0
        for own, near in zip(np.isfinite(read), best):
            far = neighbours.search_lists(
                lists, np.pad(vectors[near].astype(float), ((0, 0), (0, 1))), neighbours.BORDER)
            last = np.sort(far, axis=1)[:, neighbours.COPIES - 1:neighbours.COPIES]
            hits += (np.isfinite(far) & (far <= last) & own).any(1).sum()
        assert hits >= 0.9 * 20 * 100

"""Vector search, URL rules and web archives against brute-force versions."""

from __future__ import annotations

import hashlib
import math
import os
import re

import numpy as np
import pytest
import zstandard

from stratum.llm import jobs, search, urls, warc
from stratum.session import run_folder


def plain_top_k(rows, is_query, k=5):
    vectors = {i: [math.floor(256 * float(x)) for x in v] for i, v in rows}
    for q in filter(is_query, vectors):
        scored = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q]))
        for rank, (score, i) in enumerate(scored[:k], 1):
            yield q, rank, i, -score


@pytest.mark.parametrize("blocks", [(2_048, 8_192), (3, 70)])
def test_top_k_matches_all_scores(spark, sf001, monkeypatch, blocks):
    monkeypatch.setattr(search, "QUERY_BLOCK", blocks[0])
    monkeypatch.setattr(search, "CANDIDATE_BLOCK", blocks[1])
    rows = jobs.read(spark, sf001, "embeddings").select("vec_id", "embedding").collect()
    found = sorted(map(tuple, jobs.vector_neighbours(spark, sf001).collect()))
    assert found == sorted(plain_top_k(rows, lambda i: i % 50 == 0))


def test_top_k_of_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0, -1.0], "x"), (1, [1.0, 2.0, -1.0], "x"), (2, [1.0, 2.0, -1.0], "x"), (3, None, "x"), (4, [1.0, None, 0.0], "x"), (5, [nan, 1.0, 1.0], "x"),
            (6, [inf, 1.0, 1.0], "x"), (7, [], "x"), (None, [9.0, 9.0, 9.0], "x"), (8, [0.001, -0.001, 0.5], "x"), (9, [1.0, 2.0], "x"), (2, [1.0, 2.0, -1.0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank string")
    usable = [(i, [float(np.float32(x)) for x in v]) for i, v, _ in rows if i in (0, 1, 2, 8, 9)]
    found = sorted(map(tuple, search.top_k(table, "vec_id >= 0").collect()))
    assert found == sorted(plain_top_k(dict(usable).items(), lambda i: True))
    assert search.top_k(table.limit(0), "vec_id >= 0").count() == 0


def test_segment_bounds_hold():
    rng = np.random.default_rng(2)
    a, b = rng.integers(-300, 300, (40, 30)), rng.integers(-300, 300, (50, 30))
    exact, before = a @ b.T, np.inf
    for segments in (1, 4, 16):
        bound = search.segment_statistics(a, segments) @ search.segment_statistics(b, segments).T
        assert (bound >= exact - 1e-6).all()
        assert bound.sum() <= before
        before = bound.sum()


def plain_verdict(url, rules=urls.RULES):
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups() if url and "://" in url else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, v) for (h, p), v in rules.items() if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_url_verdicts_match_rules(spark, sf01):
    rows = jobs.read(spark, sf01, "pages").collect()
    found = {r.page_id: tuple(r)[1:] for r in jobs.page_verdicts(spark, sf01).collect()}
    assert found == {r.page_id: plain_verdict(r.url) for r in rows}


def test_url_verdicts_of_odd_rows_and_many_rules(spark):
    addresses = [None, "", "no scheme/es/", "http://", "http://org", "http://org/", "HTTP://WWW.Example.ORG/es/x?q=/de/#f", "x://a://b/", "http://notexample.org/es/",
                 "http://example.org/en/1234", "http://example.org/en/2", "http://É.com/de/", "http://a..com/fr/", "http://com?x/fr/", "http://u@a.com:80/fr/", "http://a.com/fr", "http://a.com/FR/\nx",
                 *(f"https://h{i}.site{i % 90}.net/p{i % 7}/" for i in range(3000))]
    pages = spark.createDataFrame([(i, u, "h", "k") for i, u in enumerate(addresses)], "page_id long, url string, host string, key string")
    many = urls.RULES | {(f"site{i}.net", f"/p{i % 7}"): "block" if i % 3 else "allow" for i in range(60)}
    for rules in (urls.RULES, many):
        found = {r.page_id: tuple(r)[1:] for r in urls.judge_urls(pages, rules).collect()}
        assert found == {i: plain_verdict(u, rules) for i, u in enumerate(addresses)}
    assert urls.judge_urls(pages.limit(0)).count() == 0


def plain_records(rows):
    last = {}
    for page_id, html in rows:
        if page_id is not None:
            last[html] = max(last.get(html, page_id), page_id)
    for page_id, html in rows:
        data = (html or "").encode()
        again = len(data) >= 1000 and page_id is not None and page_id < last[html]
        yield page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", last[html] if again else None


def test_archives_round_trip(spark, sf01):
    rows = [(r.page_id, r.html) for r in jobs.read(spark, sf01, "pages").collect()]
    assert sorted(map(tuple, jobs.page_archives(spark, sf01).collect())) == sorted(plain_records(rows))


def test_archives_of_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 3000)
    long, break_ = "é\r\n\r\n" * 400, "a\r\n\r\nWARC/1.1\r\n"
    rows = [(1, long), (2, long), (3, long), (3, long), (4, None), (5, ""), (None, long), (None, None), (6, break_), (7, break_), (8, "x" * 200_000), (9, "y" * 999), (10, "y" * 999)]
    pages = spark.createDataFrame([(i, None if i == 4 else f"http://x/{i}\r\né", h, "d") for i, h in rows], "page_id long, url string, html string, digest string")
    folder = run_folder(spark, "odd_archives")
    index = warc.write_archives(pages, folder).collect()
    found = warc.read_archives(spark, folder).collect()
    assert sorted(map(tuple, found), key=str) == sorted(plain_records(rows), key=str)
    entry = next(e for e in index if e.record_id == warc.record_id(8))
    fields, payload = warc.fetch_record(folder, entry)
    assert payload == b"x" * 200_000 and fields["WARC-Type"] == "response" and fields["WARC-Target-URI"] == "http://x/8%0D%0A%C3%A9"
    # Any Zstandard tool reads the whole file, seek table included.
    with open(os.path.join(folder.removeprefix("file:"), "files", entry.file), "rb") as f:
        whole = zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read()
    assert whole.count(b"WARC-Record-ID") == sum(e.file == entry.file for e in index)
    assert warc.archived_pages(spark, pages.limit(0)).count() == 0

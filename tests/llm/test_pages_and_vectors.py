"""Archives, URL rules and neighbour search on small made-up rows."""

import base64
import gzip
import hashlib

import numpy as np
from pyspark.sql import functions as F

from gantry.llm import archives, neighbours, url_filter


def test_archives_round_trip(spark, tmp_path):
    pages = [
        (1, "http://a.example/x", "<p>same</p>"), (2, "http://a.example/\r\ny", "<p>same</p>"), (3, None, None),
        (4, "http://a.example/z", ""), (5, "u", "ünï\r\n\r\ncode"), (6, "u", "long " * 600_000), (None, "u", "<p>same</p>"),
    ]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    whole = archives.write_whole_streams(frame, str(tmp_path / "whole"), file_bytes=1000)
    split = archives.normalise_archives(whole, str(tmp_path / "split"))
    found = {r.page_id: tuple(r)[1:] for r in archives.read_archives(split).collect()}
    refers = {1: 2, None: 2, 3: 4}
    for page, _, html in pages:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert found[page] == (len(payload), digest, "revisit" if page in refers else "response", refers.get(page))
    for path in (r.path for r in split.collect()):
        raw = open(path.removeprefix("file:"), "rb").read()
        for line in open(path.removeprefix("file:") + ".index"):
            member = __import__("json").loads(line)
            assert gzip.decompress(raw[member["offset"] :][: member["length"]]).startswith(b"WARC/1.1\r\n")
    empty = archives.write_whole_streams(frame.limit(0), str(tmp_path / "none"))
    assert archives.read_archives(archives.normalise_archives(empty, str(tmp_path / "none2"))).count() == 0


def test_longest_rule_wins(spark):
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("allow", "a.example.org", "/es/"), ("block", "com", "")]
    urls = {
        "http://x.ORG/A": ("x.org", "/A", "org/", "allow"), "http://example.org/es/1?q": ("example.org", "/es/1", "example.org/es/", "block"),
        "https://b.a.example.org/es/#f": ("b.a.example.org", "/es/", "a.example.org/es/", "allow"),
        "http://notexample.org": ("notexample.org", "", None, "allow"), "x://y.com": ("y.com", "", "com", "block"),
        "no-scheme.com/": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
        "http://telecom/": ("telecom", "/", None, "allow"), "a://b.org/c://d.com": ("b.org", "/c://d.com", "org/", "allow"),
    }
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, host string")
    found = url_filter.judge_urls(pages, url_filter.write_rules(spark, rules)).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in found] == list(urls.values())
    assert url_filter.judge_urls(pages.limit(0), url_filter.write_rules(spark, [])).count() == 0


def test_neighbours_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 400)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 30)
    points = np.random.default_rng(2).normal(size=(1000, 16)) * np.linspace(0.5, 2, 1000)[:, None]
    points[500:520] = points[40]  # ties
    rows = [(k, p.tolist()) for k, p in enumerate(points)]
    odd = [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [None] * 16), (1080, [1.0]), (None, [1.0] * 16)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    frame = frame.union(frame.where("vec_id % 7 = 0"))  # repeated rows, queries among them
    found = neighbours.nearest(frame, F.col("vec_id") % 20 == 0, 10).toPandas()
    assert set(found["query_id"]) == set(range(0, 1000, 20))
    right = 0
    for query, best in found.groupby("query_id"):
        scores = (points * points[query]).sum(axis=1)
        scores[query] = -np.inf
        best = best.sort_values("rank")
        assert best["rank"].tolist() == list(range(1, 11))
        assert np.allclose(best["score"], scores[best["vec_id"]], rtol=1e-12)
        assert best[["score", "vec_id"]].apply(tuple, axis=1).tolist() == sorted(zip(best["score"], best["vec_id"]), key=lambda x: (-x[0], x[1]))
        right += len(set(best["vec_id"]) & set(np.lexsort((np.arange(1000), -scores))[:10].tolist()))
    assert right >= 0.9 * 500
    assert neighbours.nearest(frame.where("vec_id < 3"), F.lit(True), 20).count() == 6
    assert neighbours.nearest(frame.limit(0), F.lit(True)).count() == 0

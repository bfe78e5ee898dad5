"""Centroid clustering, address rules and resampling against brute force, on rows made up for the test."""

import hashlib
import math
import re
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from xdrlens.llm import centroids, importance, url_rules


@pytest.mark.parametrize("count, width, most", [(40, 64, 60), (5, 3, 2), (1, 4, 9), (60, 8, centroids.MOST - 1), (7, 5, 0)])
def test_search_finds_the_nearest_centroid(count, width, most):
    draw = np.random.default_rng(count)
    points = draw.integers(-most, most + 1, (count, width))
    vectors = np.r_[draw.integers(-most, most + 1, (500, width)), points, points + 1]
    squares = ((vectors[:, None] - points[None]) ** 2).sum(2)
    best, distance, computed = centroids.nearest_centroids(vectors, points)
    assert (best == squares.argmin(1)).all() and (distance == squares.min(1)).all()
    assert computed <= squares.size


def test_search_skips_distant_centroids():
    points = np.arange(100)[:, None] * np.full(16, 50)
    vectors = points + np.random.default_rng(1).integers(-5, 6, (100, 16))
    assert centroids.nearest_centroids(vectors, points)[2] < 5 * 100


def _clusters(vectors, count, rounds):
    """The whole clustering with plain integers."""
    points = {i: [math.floor(256 * float(x)) for x in v] for i, v in enumerate(vectors) if v and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted(points, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    middles = [points[i] for i in order[:count]]
    nearest = lambda p: min((sum((a - b) ** 2 for a, b in zip(p, m, strict=True)), c) for c, m in enumerate(middles))
    for _ in range(rounds):
        groups = {}
        for p in points.values():
            groups.setdefault(nearest(p)[1], []).append(p)
        middles = [[sum(c) // len(groups[i]) for c in zip(*groups[i], strict=True)] if i in groups else m for i, m in enumerate(middles)]
    return {(i, *nearest(p)[::-1]) for i, p in points.items()}, middles


def test_clusters_match_plain_integers(spark):
    draw = np.random.default_rng(4)
    vectors = (draw.normal(size=(300, 4)) + draw.integers(0, 3, (300, 1)) * 2).astype(np.float32).tolist()
    vectors += [vectors[5]] * 40 + [None, [], [1.0] * 3, [1.0, None, 1.0, 1.0], [float("nan")] * 4, [1.0, 1.0, 1.0, float("inf")]]
    rows = spark.createDataFrame([(i, v, "clash") for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, cluster string").repartition(5)
    want, middles = _clusters(vectors, 12, 3)
    members, found = centroids.cluster_vectors(rows, count=12, rounds=3, width=4)
    assert {tuple(r) for r in members.collect()} == want and members.count() == 340
    assert found.tolist() == middles
    few, found = centroids.cluster_vectors(rows.limit(3), count=12, rounds=3, width=4)
    assert few.count() == len(found) == 3
    assert centroids.cluster_vectors(rows.where("false"), count=12, rounds=3, width=4)[0].count() == 0


URLS = [
    None, "", "no scheme.net/en/", "http://", "http://Shop.NET/x", "http://net", "http://net/", "http://example.net/en/1", "http://a.b.example.net/en/", "http://badexample.net/en/",
    "http://example.net/EN/1", "http://example.net?/en/", "http://x.example.com/de/?q", "http://example.com/de", "http://my.org/fr/1#t", "http://my.org:80/fr/1", "http://casino-win.example.com/en/",
    "http://ok.com/Casino/", "http://ok.com/casinos/", "http://ok.com/a?go=poker", "http://ok.com/payday-loans", "http://ok.com/track/x\ny/1.gif", "ftp://ok.com/http://spam.net/", "http://" + "a." * 5000 + "net/" + "b" * 50_000,
    "http://é.com/ſpam/", "http:///net/", "http://ok.com/track.gif",
]


def test_page_verdicts_match_the_plain_rules(spark, tmp_path):
    spark.createDataFrame([(i, u, "h") for i, u in enumerate(URLS + URLS[:9])], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    pages = duckdb.read_parquet(str(tmp_path / "pages.parquet/*.parquet"))
    want = duckdb.query_df(pages.df(), "pages", url_rules.PAGE_VERDICTS_SQL).fetchall()
    got = [tuple(r) for r in url_rules.page_verdicts(spark, str(tmp_path)).collect()]
    assert sorted(got) == sorted(want)
    verdicts = {URLS[r[0]]: r[3:] for r in got if r[0] < len(URLS)}
    assert verdicts["http://example.net/en/1"] == ("example.net/en/", "allow") and verdicts["http://badexample.net/en/"] == ("net/", "block")
    assert verdicts["http://ok.com/casinos/"] == (None, "allow") and verdicts[None] == (None, "allow")


def test_index_loses_no_rule(spark):
    rules = [url_rules.UrlRule(p, p, "block") for p in ("||net^", "ab", "*b/", "^ab^", "a*b", "||b.com/*x", "", "/a/b^", "AB/", "||ok.com")]
    urls = ["http://ok.com/a/b", "http://b.com/zx/ab/", "http://ab", "https://a.b.com/AB/x?y=net", "http://net:80", "x://net.ok.com/xaby", None]
    pages = spark.createDataFrame([(u, "clash") for u in urls], "url string, host string")
    regexes = {r.name: re.compile(url_rules.pattern_regex(r.pattern).replace(r"\z", r"\Z")) for r in rules}
    for row in url_rules.fitting_rules(pages, rules).collect():
        address = row.url and "/" + row.url.partition("://")[2]
        assert [r.name for r in row.rules] == [name for name, regex in regexes.items() if address and regex.search(address)]
    assert url_rules.fitting_rules(pages, []).where("size(rules) > 0").count() == 0
    assert url_rules.judge_urls(pages.where("false")).count() == 0
    assert url_rules.literal_words("||b.com/*x") == ["b", "com"] and url_rules.literal_words("ab/cd^") == ["cd"]


TEXTS = [None, "", " .,-", "One", "Two words", "é É ß2 x", "tail\x7fword\x00next", "a b " * 30, "w" * 20_000 + " end", "The quick brown fox, " * 9] + [f"shared words number {i} " * (i % 9 + 1) + "of the rest" for i in range(60)]


def test_resampling_matches_plain_counts(spark):
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(TEXTS)], "doc_id long, text string, score double").repartition(4)
    aims = ["the quick fox", "words of the rest", None]

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
        return len(words), [zlib.crc32(f.encode()) % 10000 for f in [*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))]]

    own, aim = [features(t) for t in TEXTS], [b for t in aims for b in features(t)[1]]
    every = [b for _, found in own for b in found]
    gain = lambda b: math.floor(1000 * math.log((aim.count(b) + 1) * (len(every) + 10000) / ((every.count(b) + 1) * (len(aim) + 10000))))
    want = []
    for i, (words, found) in enumerate(own):
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        want.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words))
    able = sorted((w for w in want if w[4] >= 20), key=lambda w: (-w[3], w[0]))
    ranks = {w[0]: place for place, w in enumerate(able[: len(able) // 4], 1)}
    got = importance.resample(docs, spark.createDataFrame([(t,) for t in aims], "text string"))
    assert {tuple(r) for r in got.collect()} == {(*w[:4], ranks.get(w[0])) for w in want}
    assert len(ranks) > 3
    assert importance.resample(docs.where("false"), docs).count() == 0
    assert importance.resample(docs, docs.where("false")).count() == len(TEXTS)


def test_features_of_a_slice_are_those_of_its_texts():
    texts = pa.array(TEXTS[3:] * 3)
    for part in (texts, texts.slice(7, 50), texts.slice(120)):
        found, rows = importance.feature_buckets(part, 10_000)
        again, same = importance.feature_buckets(pa.array(part.to_pylist()), 10_000)
        assert (found == again).all() and (rows == same).all()

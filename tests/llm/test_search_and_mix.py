"""URL rules, source mixing and vector search against plain Python."""

import random
import re

import numpy as np

from warestar.llm import url_filter
from warestar.llm.nearest import nearest_neighbours
from warestar.llm.source_mix import mix_sources
from warestar.llm.stored import Workspace
from warestar.llm.url_filter import FEW, exact_filter, hashes_for, judge_urls


def judged(url, rules, default):
    host, path = "", ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest).group()
        path = re.match(r"[^?#]*", rest[len(host):]).group()
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), v == "block", h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, default)))


def test_urls_follow_the_longest_rule(spark):
    rng = random.Random(8)
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "", "allow"),
             ("bad.com", "", "block"), ("both.net", "/x", "allow"), ("both.net", "/x", "block")]
    hosts = ["a.ORG", "org", "example.org", "www.example.org", "notexample.org", "bad.com", "x.bad.com", "verybad.com", "both.net", "net", "", ".com", "é.org:80"]
    urls = [None, "", "example.org/es/", "http://", "://", "a://b://bad.com/", "http://bad.com\n/x"] + [
        f"http://{rng.choice(hosts)}{rng.choice(['', '/', '/es/1', '/en/12?x', '/en/2#y', '?q=/es/', '#/', '/x'])}" for _ in range(300)]
    pages = spark.createDataFrame([(k, u, "h") for k, u in enumerate(urls)], "page_id long, url string, host string")
    listed = spark.createDataFrame(rules + [(None, "/", "block")], "host string, path string, verdict string")
    for default in ("allow", "block"):
        found = {r["page_id"]: tuple(r)[1:] for r in judge_urls(spark, pages, listed, default).collect()}
        assert found == {k: judged(u, rules, default) for k, u in enumerate(urls)}
    assert judge_urls(spark, pages.limit(0), listed).collect() == []
    assert {r["verdict"] for r in judge_urls(spark, pages, listed.limit(0), "block").collect()} == {"block"}


def test_pages_too_short_for_a_rule_follow_shorter_ones(spark, monkeypatch):
    """Also where the filter would let a missing key pass."""
    monkeypatch.setattr(url_filter, "exact_filter", lambda *given: lambda key, test=exact_filter(*given): key.isNull() | test(key))
    pages = spark.createDataFrame([(1, "http://a.org/"), (2, "http://a.org/long/path")], "page_id long, url string")
    rules = spark.createDataFrame([("a.org", "/long/path", "block"), ("org", "/", "allow")], "host string, path string, verdict string")
    found = judge_urls(spark, pages, rules, "block").collect()
    assert sorted((r["page_id"], r["rule"], r["verdict"]) for r in found) == [(1, "org/", "allow"), (2, "a.org/long/path", "block")]


def test_filter_cascade_is_exact(spark):
    keys = spark.range(60_000).selectExpr("cast(id as string) as key")
    listed = keys.where("xxhash64(key) % 11 = 0")
    test = exact_filter(Workspace(spark, "test"), listed, keys)
    assert keys.where(test(keys["key"])).exceptAll(listed).isEmpty()
    assert listed.where(~test(listed["key"])).isEmpty()


def test_filter_in_many_small_parts_is_exact(spark):
    keys = spark.range(20_000).selectExpr("string(id) as key")
    listed = keys.where("int(key) % 7 = 0")
    test = exact_filter(Workspace(spark, "test"), listed, keys, most_bits=6400)
    assert keys.where(test(keys["key"]) != (keys["key"].cast("int") % 7 == 0)).isEmpty()


def test_later_filters_do_not_grow_with_the_keys_asked_for():
    for inside, outside in [(10, 100), (1_000_000, 10**11), (100_000_000, 10**12), (5, 10**13)]:
        assert outside * 0.2213 ** hashes_for(inside, outside) <= max(inside, FEW)


def test_mix_meets_targets(spark):
    rng = random.Random(9)
    docs = [(k, rng.choice([" ", "\n"]).join(["w"] * rng.choice([0, 1, 5, 300, 4000])), rng.choice(["a", "b", "c", None, "b", "b", "b"])) for k in range(400)]
    docs += [(900, None, "a"), (901, "", "empty"), (902, "v " * 9000, "a")]
    weights = {"a": 3, "b": 1, "c": 2, "empty": 3, None: 1}
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, source string, size int")
    given = spark.createDataFrame(list(weights.items()), "source string, weight int")
    sized, sources, mix = mix_sources(spark, frame, given, block_words=100)
    size = {r["doc_id"]: r["size"] for r in sized.collect()}
    assert size == {k: len((t or "").split()) for k, t, _ in docs}
    total = {s: sum(size[k] for k, _, own in docs if own == s) for s in weights}
    target, open_ = {}, dict(weights)
    while True:
        left = 1.5 * sum(total.values()) - sum(target.values())
        full = [s for s in open_ if left * open_[s] / sum(open_.values()) >= 2 * total[s]]
        if not full:
            break
        for s in full:
            target[s] = 2.0 * total[s]
            del open_[s]
    target |= {s: left * w / sum(open_.values()) for s, w in open_.items()}
    assert all(abs(r["target"] - target[r["source"]]) < 1e-6 for r in sources.collect())
    rows = mix.collect()
    taken, of = {}, {k: s for k, _, s in docs}
    for r in rows:
        taken[r["doc_id"]] = taken.get(r["doc_id"], 0) + r["end_word"] - r["first_word"]
    assert all(n <= 2 * size[k] for k, n in taken.items())
    for s in weights:
        assert abs(sum(n for k, n in taken.items() if of[k] == s) - target[s]) <= 1
    middle = max(r["slot"] for r in rows) / 2
    for s in ("a", "b", "c"):
        early = sum(r["end_word"] - r["first_word"] for r in rows if of[r["doc_id"]] == s and r["slot"] < middle)
        assert abs(early - target[s] / 2) < 100 * 6
    again = mix_sources(spark, frame.repartition(5), given, block_words=100)[2].collect()
    assert sorted(rows) == sorted(again)


def test_mix_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_sources(spark, docs, spark.createDataFrame([], "source string, weight int"))[2].collect() == []


def test_neighbours_and_recall(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(1500, 24)) + 2 * rng.normal(size=(6, 24))[rng.integers(0, 6, 1500)]
    points[700:760] = points[700]
    rows = [(k, [float(x) for x in v], 0.0) for k, v in enumerate(points)]
    rows += [(2000, None, 0.0), (2001, [0.0] * 24, 0.0), (2002, [1.0] * 23 + [None], 0.0), (2003, [float("nan")] * 24, 0.0), (2050, [1.0], 0.0), (2004, [], 0.0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score double")
    found = nearest_neighbours(spark, vectors, vectors.where("vec_id % 50 = 0"), block_rows=100).collect()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1500, 50):
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        cosine = np.round(unit @ unit[query], 12)
        cosine[query] = -2
        best = np.lexsort((np.arange(1500), -cosine))[:5]
        assert [r for r, _, _ in own] == [1, 2, 3, 4, 5]
        assert all(abs(s - cosine[v]) < 1e-9 for _, v, s in own)
        hits += len({v for _, v, _ in own} & set(best.tolist()))
    assert {r["query_id"] for r in found} == set(range(0, 1500, 50))
    assert [r["vec_id"] for r in sorted(found) if r["query_id"] == 700] == [701, 702, 703, 704, 705]
    assert hits >= 0.9 * 150


def test_few_and_no_vectors(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (1, [-1.0, 0.1]), (2, [0.0, -1.0])], "vec_id long, embedding array<float>")
    found = nearest_neighbours(spark, vectors, vectors).collect()
    assert sorted((r["query_id"], r["vec_id"]) for r in found) == [(a, b) for a in range(3) for b in range(3) if a != b]
    assert nearest_neighbours(spark, vectors.limit(0), vectors.limit(0)).collect() == []

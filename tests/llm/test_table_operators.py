"""Operators on sizes, vectors and URLs against plain versions."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm import hash_shards, nearest_vectors, source_mix, url_reputation

#: Made-up texts in sources of very different size.
MIXED = [(i, "w " * (1 + i * 37 % 50), "big" if i % 3 else f"s{i % 7}", 0) for i in range(600)] + [
    (1001, None, None, 1), (1002, "a b", None, 1), (1003, "", "empty", 1), (1004, "a b c", "", 1), (1004, "a b c", "", 1),
]


@pytest.fixture(scope="module")
def mixed(spark):
    return spark.createDataFrame(MIXED, "doc_id long, text string, source string, target int").repartition(4).cache()


def plain_targets():
    sizes = {}
    for _, text, source, _ in MIXED:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    fixed, total = {}, sum(sizes.values())
    while True:
        left, free = total - sum(fixed.values()), [s for s in names if s not in fixed]
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = {s: 3 * sizes[s] for s in free if share[s] > 3 * sizes[s]}
        if not above:
            return fixed | share
        fixed |= above


def test_sources_reach_their_targets(mixed, monkeypatch):
    monkeypatch.setattr(source_mix, "SLICE_ROWS", 50)
    rows, targets = source_mix.queue(mixed).collect(), plain_targets()
    assert len(rows) == len(MIXED)
    for source, target in targets.items():
        own = [r for r in rows if r.source == source]
        assert all(r.target == pytest.approx(target) and 0 <= r.copies <= 3 for r in own)
        assert abs(sum(r.copies * r["size"] for r in own) - target) <= max(r["size"] for r in own)
    assert sorted(source_mix.queue(mixed).collect(), key=str) == sorted(rows, key=str)


def test_the_mix_ends_where_the_sorted_documents_reach_the_budget(mixed, monkeypatch):
    monkeypatch.setattr(source_mix, "SLICE_ROWS", 50)
    rows = source_mix.queue(mixed).collect()
    budget = sum(plain_targets().values())
    words, taken = 0, {}
    for _, _, i in sorted((r.finish + n * r.lap, r.place, i) for i, r in enumerate(rows) if r["size"] for n in range(3)):
        if words + rows[i]["size"] / 2 > budget:
            break
        words += rows[i]["size"]
        taken[i] = taken.get(i, 0) + 1
    assert {i: r.copies for i, r in enumerate(rows) if r["size"] and r.copies} == taken
    assert abs(words - budget) <= 25


def test_mix_of_no_words_and_of_no_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, " ", None)], "doc_id long, text string, source string")
    assert sorted((r.doc_id, r["size"], r.copies) for r in source_mix.queue(docs).collect()) == [(1, 0, 1), (2, 0, 1)]
    assert source_mix.queue(docs.limit(0)).count() == source_mix.mix(docs.limit(0)).count() == 0


def test_every_part_of_the_mix_has_the_proportions(mixed):
    unique = mixed.dropDuplicates()
    taken = {r.doc_id: r.copies for r in source_mix.queue(unique).collect() if r.copies}
    order = [(r.doc_id, r.source) for r in source_mix.mix(unique).collect()]
    assert {i: sum(o[0] == i for o in order) for i, _ in order} == taken
    half = order[: len(order) // 2]
    for source in ("big", "s3"):
        assert sum(s == source for _, s in half) == pytest.approx(sum(s == source for _, s in order) / 2, rel=0.25)


def test_shards_fit_and_lose_no_row(mixed):
    rows = hash_shards.shards(mixed, 400).collect()
    assert sorted(r.doc_id for r in rows) == sorted(i for i, *_ in MIXED)
    sizes, names = {}, {r.shard for r in rows}
    for r in rows:
        sizes[r.shard] = sizes.get(r.shard, 0) + r.n_bytes
    assert max(sizes.values()) <= 400 and len(names) > 30
    assert not any(a != b and b.startswith(a) for a in names for b in names)
    # A shard was only split because its parts didn't fit together.
    for name in names:
        assert sum(n for s, n in sizes.items() if s.startswith(name[:-1])) > 400


def test_shards_of_long_and_equal_rows(spark):
    docs = spark.createDataFrame([(1, "x" * 100)] * 7 + [(2, "y" * 900), (3, None)], "doc_id long, text string")
    sizes = {}
    for r in hash_shards.shards(docs, 250).collect():
        sizes.setdefault(r.shard, []).append(r.n_bytes)
    assert sorted(map(sum, sizes.values())) in ([100, 200, 200, 200, 900], [0, 100, 200, 200, 200, 900])
    assert hash_shards.shards(docs.limit(0)).count() == 0


def test_nearest_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(5)
    # Made-up vectors of different lengths around a few centres, with ties.
    vectors = rng.normal(size=(3000, 24)) + 2 * rng.normal(size=(8, 24))[rng.integers(0, 8, 3000)]
    vectors[100:140] = vectors[100]
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] + [1.0] * 23, []]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000 + 20 * i, v) for i, v in enumerate(odd)]
    found = {}
    for r in nearest_vectors.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert set(found) == set(range(0, 3000, 20))
    right = 0
    for query, own in found.items():
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        right += len(set(np.argsort(-scores, kind="stable")[:20]) & {v for v, _ in own.values()})
        assert sorted(own) == list(range(1, 21))
        assert all(s == pytest.approx(scores[v]) for v, s in own.values())
        assert list(own[i] for i in range(1, 21)) == sorted(own.values(), key=lambda x: (-x[1], x[0]))
    assert right >= 0.9 * 20 * len(found)


@pytest.mark.parametrize("longer", [100, 1000])
def test_a_few_very_long_vectors_hide_no_neighbours(spark, longer):
    rng = np.random.default_rng(8)
    # Made-up vectors of one length around a few centres, but for three much longer ones.
    vectors = rng.normal(size=(3000, 24)) + 2 * rng.normal(size=(8, 24))[rng.integers(0, 8, 3000)]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[[7, 1111, 2222]] *= longer
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_vectors.nearest(rows, F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    scores = vectors[::20] @ vectors.T
    scores[np.arange(150), np.arange(0, 3000, 20)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    assert sum(len(found[20 * i] & set(own)) for i, own in enumerate(best.tolist())) >= 0.9 * best.size


def test_few_vectors_are_all_found(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [2.0, 0.0]), (3, [5.0])], "vec_id long, embedding array<float>")
    found = nearest_vectors.nearest(rows, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 2, 2.0), (0, 2, 1, 1.0)]
    assert nearest_vectors.nearest(rows.limit(0), F.lit(True)).count() == 0


def test_vectors_that_are_mostly_copies(spark):
    # Made-up vectors, two thirds of them equal.
    vectors = np.random.default_rng(6).normal(size=(900, 8))
    vectors[::3] = vectors[1::3] = vectors[0]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest(rows, F.col("vec_id") == 0, k=5).collect()
    assert [r["rank"] for r in sorted(found)] == [1, 2, 3, 4, 5]
    scores = np.sort((vectors[1:] * vectors[0]).sum(axis=1))[::-1]
    assert sorted((r.score for r in found), reverse=True) == pytest.approx(scores[:5].tolist())


URLS = [
    None, "", "no scheme", "http://", "http://A.Example.COM/en/x?y=/z#u", "http://www.example.com/en/1", "https://x.net/es/1",
    "https://x.net/en/1", "ftp://net/fr/", "a://b://c/d", "http://h.org?q=http://example.com/en/", "http://notexample.com/en/1", "http://é.org/\n/x",
]


def test_urls_by_the_longest_rule(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    for r in url_reputation.judge_urls(pages).collect():
        rest = (URLS[r.page_id] or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fitting = [
            (len(rule), rule, verdict) for verdict, rule in url_reputation.RULES
            if f".{host}".endswith("." + rule.split("/", 1)[0]) and path.startswith("/" + rule.split("/", 1)[1])
        ]
        assert (r.host, r.path) == (host, path)
        assert r.rule == (max(fitting)[1] if fitting else None)
        assert r.verdict == (max(fitting)[2] if fitting else r.verdict)


def test_hosts_borrow_from_their_domain(spark):
    pages = [("a.bad.org", True)] * 60 + [("b.bad.org", None)] + [("c.good.org", False)] * 200 + [("d.good.org", True)]
    found = {r.host: r for r in url_reputation.host_reputation(spark.createDataFrame(pages, "host string, bad boolean")).collect()}
    assert found["a.bad.org"].bad_share > found["b.bad.org"].bad_share > found["d.good.org"].bad_share > found["c.good.org"].bad_share
    assert found["a.bad.org"].bad_share_bound > url_reputation.LIMIT > found["d.good.org"].bad_share_bound


def test_mix_takes_repeated_rows_as_often_as_the_queue_says(spark):
    # Made-up texts; a third of all rows are the same one.
    rows = [(i, f"word{i} " * (i % 7), "ab"[i % 2]) for i in range(60)] + [(7, "word7 again", "b")] * 30 + [(8, None, None)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    want = {}
    for r in source_mix.queue(docs).collect():
        want[r.doc_id, r.source, r.size] = want.get((r.doc_id, r.source, r.size), 0) + r.copies
    found = {}
    for r in source_mix.mix(docs).collect():
        place = r.doc_id, r.source, len((r.text or "").split())
        found[place] = found.get(place, 0) + 1
    assert found == {place: n for place, n in want.items() if n}

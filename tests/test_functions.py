"""Edge cases of the column functions and small operators."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from echoqa.functions.hashing import embed_texts, hashed_embedding
from echoqa.functions.text import html_to_text
from echoqa.functions.vectors import invalid_reason, vector_distances
from echoqa.operators import reuse as R
from echoqa.operators.chunking import bpe_chunker, chunk_documents


def test_length_gate_counts_code_points(spark):
    emoji = "\U0001F600" * 512
    rows = [(1, ""), (2, "a" * 201), (3, "a" * 512), (4, "a" * 513), (5, emoji)]
    df = spark.createDataFrame(rows, "seq long, question string")
    got = dict(df.select("seq", R.is_cacheable(F.col("question")).alias("c")).collect())
    assert got == {1: True, 2: True, 3: True, 4: False, 5: True}


def test_yes_replies(spark):
    replies = ["y", "YES", " y", "yeah", "", None, "Y", "y "]
    df = spark.createDataFrame([(r,) for r in replies], "r string")
    got = [row.f for row in df.select(R.is_yes(F.col("r")).alias("f")).collect()]
    assert got == [True, True, False, False, False, False, True, False]


def test_hashed_embedding_laws(spark):
    texts = ["How do I list Domains?", "domains LIST, how... do i", "", "!!! ...", None,
             "café 😀 naïve", "CAFÉ naïve"]
    vecs = embed_texts(texts)
    assert np.array_equal(vecs[0], vecs[1])
    assert vecs[2] is None and vecs[3] is None and vecs[4] is None
    assert np.array_equal(vecs[5], vecs[6])
    for v in (vecs[0], vecs[5]):
        assert v.dtype == np.float32 and len(v) == 384
        assert abs(float(np.linalg.norm(v.astype(np.float64))) - 1.0) < 1e-6
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    spark_vecs = [r.e for r in df.select(hashed_embedding(F.col("t")).alias("e")).collect()]
    for a, b in zip(spark_vecs, vecs):
        assert (a is None and b is None) or np.allclose(a, b, atol=0)


def test_repeated_tokens_keep_the_direction():
    one, two = embed_texts(["alpha", "alpha alpha"])
    assert np.array_equal(one, two)


def test_html_rules(spark):
    cases = {
        '<script>var t="</p>";</script><p>a &amp;lt; b': "a &lt; b",
        "<HEAD><title>x</title></head><DIV>one</div><div>two  \t three</div>": "one\ntwo three",
        "<!-- note --><p>&copy; 2024 &middot; &#65;&#x42;</p><br/>tail": "© 2024 · AB\ntail",
        "<style>p{}</style>unclosed <b>bold": "unclosed bold",
        "<script>never closed <p>gone": "",
        "5 < 6 &unknown; & done": "5 < 6 &unknown; & done",
    }
    df = spark.createDataFrame([(k,) for k in cases], "h string")
    got = {r.h: r.t for r in df.select("h", html_to_text(F.col("h")).alias("t")).collect()}
    assert got == cases


def test_chunk_counts(spark):
    docs = [(n, " ".join(f"w{i}" for i in range(n))) for n in (0, 1, 4, 5, 7, 8)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    chunks = chunk_documents(df, size=4, overlap=1).collect()
    per = {n: 0 for n, _ in docs}
    for c in chunks:
        per[c.doc_id] += 1
    assert per == {0: 0, 1: 1, 4: 1, 5: 2, 7: 2, 8: 3}
    eight = sorted((c.chunk_no, c.text) for c in chunks if c.doc_id == 8)
    assert eight == [(0, "w0 w1 w2 w3"), (1, "w3 w4 w5 w6"), (2, "w6 w7")]
    with pytest.raises(ValueError):
        chunk_documents(df, size=4, overlap=4)


def test_vector_rules(spark):
    good = [0.1] * 384
    rows = [(None, "sentence-384-v2"), ([0.1] * 256, "sentence-384-v2"),
            ([float("nan")] + good[1:], "sentence-384-v2"), ([0.0] * 384, "sentence-384-v2"),
            (good, "other"), (good, "sentence-384-v2"), ([float("inf")] + good[1:], "sentence-384-v2")]
    df = spark.createDataFrame(rows, "e array<float>, m string")
    got = [r.r for r in df.select(invalid_reason(F.col("e"), F.col("m")).alias("r")).collect()]
    assert got == ["null", "dim", "nan", "zero", "model", None, "nan"]


def test_distances(spark):
    rows = [([1.0, 0.0], [0.0, 1.0]), ([1.0, 0.0], [1.0, 0.0, 0.0]), ([0.0, 0.0], [1.0, 0.0]),
            ([1.0, float("nan")], [1.0, 0.0]), (None, [1.0])]
    df = spark.createDataFrame(rows, "a array<float>, b array<float>")
    d = vector_distances(F.col("a"), F.col("b"))
    got = df.select(d["l2sq"].alias("s"), d["cosine"].alias("c"), d["valid"].alias("v")).collect()
    assert (got[0].s, got[0].c, got[0].v) == (2.0, 1.0, True)
    assert (got[1].s, got[1].v) == (None, False)
    assert got[2].s == 1.0 and got[2].c is None and got[2].v
    assert (got[3].s, got[3].v) == (None, False)
    assert (got[4].s, got[4].v) == (None, False)


def _unit(deg):
    r = math.radians(deg)
    return [math.cos(r), math.sin(r)]


def test_threshold_is_strict_and_default(spark):
    req = spark.createDataFrame([(1, [0.0, 0.0]), (2, _unit(18)), (3, _unit(19))],
                                "seq long, embedding array<float>")
    hist = spark.createDataFrame([(10, [0.5, 0.0]), (11, _unit(0))],
                                 "row_id long, embedding array<float>")
    strict = R.similarity_join(req.where("seq = 1"), hist.where("row_id = 10"), 0.25).collect()
    assert strict == []
    got = {(r.seq, r.row_id): r.distance for r in R.similarity_join(req, hist).collect()}
    assert set(got) == {(2, 11)}
    assert abs(got[(2, 11)] - 0.097887) < 1e-6


def test_duplicates_both_match_latest_wins(spark):
    req = R.prepare_requests(spark.createDataFrame(
        [(1, "List the domains", None, None)],
        "seq long, question string, force_reply string, succinct_reply string"))
    hist = R.prepare_history(spark.createDataFrame(
        [(2, "list the domains", "a"), (7, "List the domains!", "b"), (7, "List the domains!", "b")],
        "row_id long, question string, answer string"))
    m = R.similarity_join(req, hist)
    assert sorted((r.row_id, r.distance) for r in m.collect()) == [(2, 0.0), (7, 0.0)]
    best = R.reuse_lookup(req, hist, m).first()
    assert (best.row_id, best.n_matches, best.answer) == (7, 2, "b")


def test_quotes_round_trip(spark):
    # Made-up stored text with quotes, separators and a code fence.
    answer = 'He said "don\'t"; use `x`\\n\n```c\nprintf("%s\\n", s);\n```'
    hist = R.prepare_history(spark.createDataFrame(
        [(5, "quote's \"test\"; DROP", answer)], "row_id long, question string, answer string"))
    req = R.prepare_requests(spark.createDataFrame(
        [(1, "quote's \"test\"; DROP", None, None)],
        "seq long, question string, force_reply string, succinct_reply string"))
    out = R.reuse_lookup(req, hist).first()
    assert out.answer == answer and out.stored_question == "quote's \"test\"; DROP"


def test_empty_history_and_no_chunks(spark):
    req = R.prepare_requests(spark.createDataFrame(
        [(1, "anything", "y", "n")],
        "seq long, question string, force_reply string, succinct_reply string"))
    hist = spark.createDataFrame([], "row_id long, embedding array<float>, question string, answer string")
    assert R.similarity_join(req, hist).count() == 0
    routes = R.cache_route(req, R.similarity_join(req, hist)).collect()
    assert [(r.seq, r.route) for r in routes] == [(1, "miss")]
    collected = R.collect_matches(req, R.answer_lookup(R.similarity_join(req, hist), hist)).first()
    assert collected.n_matches == 0 and collected.matches == []


def test_prefix_filtering_equals_all_pairs(spark):
    import numpy as np

    from echoqa.operators.prefix import prefix_threshold_join
    from echoqa.operators.similarity import pair_join

    rng = np.random.default_rng(1)
    # Made-up sparse vectors of many lengths, also very short and zero ones.
    vectors = rng.normal(size=(120, 12)) * (rng.random((120, 12)) < 0.3) * rng.choice([0.0, 0.1, 0.6, 1.0], size=(120, 1))
    vectors = np.vstack([vectors, vectors[:60] + rng.normal(size=(60, 12)) * 0.05])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    a = spark.createDataFrame(rows, "a long, embedding array<double>").repartition(3)
    b = spark.createDataFrame(rows[::-1], "b long, embedding array<double>").repartition(5, "b")
    apart = ((vectors[:, None] - vectors[None]) ** 2).sum(axis=2)
    for t in (0.05, 0.4):
        near = {(i, j) for i, j in zip(*np.nonzero(apart < t))}
        pairs = prefix_threshold_join(a, b, left_id="a", right_id="b", threshold=t)
        assert sorted((r.a, r.b) for r in pairs.collect()) == sorted(near)
        once = sorted(p for p in near if p[0] < p[1])
        own = prefix_threshold_join(a, a.withColumnRenamed("a", "b"), left_id="a", right_id="b", threshold=t, self_join=True)
        assert sorted((r.a, r.b) for r in own.collect()) == once
        # The two sides of a self join may arrive in different order.
        own = pair_join(a, b, left_id="a", right_cols=["b"], threshold=t, self_join=True)
        assert sorted((r.a, r.b) for r in own.collect()) == once


def test_page_text_lines_and_odd_numbers(spark):
    from echoqa.functions.text import html_to_text

    pages = {
        "<p>a </p> b": "a\nb",
        "<p> a <br> <br> b </p>  c ": "a\nb\nc",
        "x&#1114112;y&#99999999999999999999999;z&#xD800;": "x&#1114112;y&#99999999999999999999999;z&#xD800;",
        "&#65;&#x1F600;&#0000000000066;": "A\U0001f600B",
    }
    df = spark.createDataFrame([(k,) for k in pages], "html string")
    assert {r.html: r.text for r in df.select("html", html_to_text(F.col("html")).alias("text")).collect()} == pages


def test_subword_chunks_leave_the_worker_a_few_documents_at_a_time():
    docs = pd.DataFrame({"doc_id": range(300), "text": [f"Page {i}. " + "It has many words. " * (i % 7) for i in range(300)]})
    run = bpe_chunker(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), size=16, overlap=2)
    together = list(run([docs]))
    alone = pd.concat(run(docs.iloc[i:i + 1] for i in range(300)))
    assert max(part["doc_id"].nunique() for part in together) <= 64
    pd.testing.assert_frame_equal(pd.concat(together, ignore_index=True), alone.reset_index(drop=True))


def test_texts_embedded_in_slices_have_the_same_vectors():
    texts = [f"word{i} and word{i % 9}" for i in range(1100)]
    np.testing.assert_array_equal(embed_texts(texts), [embed_texts([t])[0] for t in texts])

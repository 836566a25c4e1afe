"""Packed vectors and searches that compare equal vectors once."""

import numpy as np
from pyspark.sql import functions as F

from echoqa.functions.packed import pack_vector, unpack_vectors
from echoqa.operators import similarity
from echoqa.operators.similarity import nearest_rows


def test_packed_vectors_come_back_and_equal_ones_are_equal_bytes():
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(40, 50)) * (rng.random((40, 50)) < rng.choice([0, 0.1, 1], size=(40, 1)))).astype("f4")
    rows = [pack_vector(v) for v in vectors]
    np.testing.assert_array_equal(unpack_vectors(rows), vectors)
    assert pack_vector([0.0, 1.0, 0.0, 0.0]) == pack_vector([-0.0, 1.0, 0.0, -0.0])
    assert len(pack_vector(np.eye(384)[5])) < 20


def test_nearest_rows_equal_brute_force_and_scan_equal_vectors_once(spark):
    rng = np.random.default_rng(4)
    stored = rng.normal(size=(300, 16)).astype("f4")
    stored[200:] = stored[:100]  # ties
    asked = np.repeat(rng.normal(size=(20, 16)).astype("f4"), 15, axis=0)
    schema = "{} long, embedding array<float>"
    left = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(asked)], schema.format("seq"))
    right = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(stored)], schema.format("row_id"))
    for metric, sign in (("dot", -1), ("l2sq", 1)):
        found = nearest_rows(left, right, left_id="seq", right_cols=["row_id"], metric=metric, k=3,
                             right_order=[("row_id", False)], block_rows=64)
        got = {r.seq: r.ids for r in found.groupBy("seq").agg(
            F.transform(F.sort_array(F.collect_list(F.struct("rank", "row_id"))), lambda x: x["row_id"]).alias("ids")).collect()}
        a, b = asked.astype(float), stored.astype(float)
        score = a @ b.T if metric == "dot" else ((a[:, None] - b[None]) ** 2).sum(axis=2)
        want = {i: [int(j) for j in np.lexsort((-np.arange(300), sign * np.round(s, 9)))[:3]] for i, s in enumerate(score)}
        assert got == want


def test_larger_searches_do_not_copy_rows_to_ever_more_blocks():
    left, right = ([similarity._topk_block_count(n, largest) for n in (100, 20_000, 800_000, 8_000_000)]
                   for largest in (similarity.LARGEST_LEFT, similarity.LARGEST_RIGHT))
    assert left == [1, 3, 32, 32] and right == [1, 1, 25, 245]


def test_long_rows_are_copied_to_few_blocks():
    assert similarity._topk_blocks(100, 50) == (1, 1)
    assert similarity._topk_blocks(60_000, 7_000) == (8, 1)
    assert similarity._topk_blocks(200_000, 70_000) == (4, 8)
    assert similarity._topk_blocks(8_000_000, 8_000_000) == (31, 245)


def test_blocks_scored_a_part_at_a_time_give_the_same_rows(spark, monkeypatch):
    rng = np.random.default_rng(5)
    schema = "{} long, embedding array<float>"
    left, right = (spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(n, 8)))], schema.format(name))
                   for n, name in ((150, "seq"), (90, "row_id")))

    def best():
        return sorted(map(tuple, nearest_rows(left, right, left_id="seq", right_cols=["row_id"], metric="dot", k=2,
                                              right_order=[("row_id", True)]).collect()))

    whole = best()
    monkeypatch.setattr(similarity, "TOPK_BLOCK", 40)
    assert len(whole) == 300 and best() == whole


def test_questions_are_embedded_and_packed_in_one_python_worker(spark):
    from echoqa.functions.hashing import embed_texts
    from echoqa.functions.packed import pack_vector
    from echoqa.operators import reuse as R

    asked = spark.createDataFrame([(1, "sort a list"), (2, "?!")], "seq long, question string").selectExpr(
        "*", "'no' AS force_reply", "'no' AS succinct_reply")
    found = R.with_packed(R.prepare_requests(asked, R.packed_embedding).select("seq", "embedding"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython [") == 1
    rows = {r.seq: r.embedding for r in found.collect()}
    assert rows == {1: pack_vector(embed_texts(["sort a list"])[0]), 2: None}


def test_a_self_join_sends_vectors_to_few_blocks():
    blocks = [-(-n // similarity.self_join_block(n)) for n in (10_000, 120_000, 390_000, 750_000)]
    assert blocks == [1, 8, 8, 16]

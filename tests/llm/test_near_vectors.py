"""Near-duplicate vectors against a comparison of all pairs."""

import numpy as np
import pytest

from llm.near_vectors import filters_of, near_vectors


def _expected(rows, least):
    """n_links and component of each row of (vec_id, embedding, label), comparing every two."""
    usable = [
        (i, np.array(v, dtype=np.float64), label)
        for i, v, label in rows
        if i is not None and label is not None and v and None not in v and np.isfinite(v).all() and np.any(v)
    ]
    links = {i: 0 for i, _, _ in rows}
    root = {i: i for i, _, _ in rows}
    near = []
    for a, (i, v, own) in enumerate(usable):
        for j, w, other in usable[:a]:
            if own == other and len(v) == len(w) and v @ w / np.sqrt(v @ v) / np.sqrt(w @ w) >= least:
                near.append((i, j))
                links[i] += 1
                links[j] += 1
    for _ in rows:
        for i, j in near:
            root[i] = root[j] = min(root[i], root[j])
    return {i: (links[i], root[i], root[i] == i) for i, _, _ in rows}


def _found(spark, rows, **kw):
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, label int, filter int")
    return {r[0]: tuple(r[1:]) for r in near_vectors(table.repartition(3), **kw).collect()}


def test_equals_comparing_all_pairs(spark):
    random = np.random.default_rng(1)
    centres = random.standard_normal((12, 64))
    rows = []
    for i in range(900):
        # Made-up groups of near vectors of any length, beside vectors without neighbours.
        noise = 0.08 if i % 3 else 3.0
        vector = (centres[i % 12] + noise * random.standard_normal(64)) * 10.0 ** random.integers(-3, 4)
        rows.append((i, vector.astype(np.float32).tolist(), i % 2))
    rows += [(1000 + i, rows[4][1], rows[4][2]) for i in range(30)]
    assert _found(spark, rows) == _expected(rows, 0.93)


def test_large_filters_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("llm.near_vectors.BLOCK", 16)
    random = np.random.default_rng(2)
    rows = [(i, (1 + 0.1 * random.standard_normal(20)).astype(np.float32).tolist(), 7) for i in range(150)]
    for least in (0.93, 0.99):
        assert _found(spark, rows, least=least) == _expected(rows, least)


def test_pairs_at_the_limit(spark):
    # The cosine of the first two is 0.96 exactly: near enough, while that of the first and last is not.
    rows = [(1, [1.0, 0.0], 0), (2, [24.0, 7.0], 0), (3, [0.9599, 0.2804], 0)]
    assert _found(spark, rows, least=0.96) == {1: (1, 1, True), 2: (2, 1, False), 3: (1, 1, False)}


def test_odd_rows(spark):
    nan, v = float("nan"), [1.0, 2.0, 3.0]
    rows = [(1, v, 0), (2, v, None), (3, None, 0), (4, [0.0] * 3, 0), (5, [1.0, nan, 3.0], 0), (6, [], 0)]
    rows += [(7, [1.0, None, 3.0], 0), (8, [1.0, 2.0], 0), (9, v, 0), (10, v, 1), (11, [float("inf")] * 3, 0)]
    assert _found(spark, rows) == _expected(rows, 0.93)
    assert _found(spark, []) == {}
    assert _found(spark, [(None, v, 0), (3, v, 0)]) == {None: (0, None, True), 3: (0, 3, True)}


@pytest.mark.parametrize("cosine, least", [(0.93, 0.96), (0.96, 0.99)])
def test_share_of_pairs_that_meet(cosine, least):
    random = np.random.default_rng(3)
    x, y = random.standard_normal((2, 4000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y = cosine * x + np.sqrt(1 - cosine**2) * y / np.linalg.norm(y, axis=1, keepdims=True)
    own, other = (set(zip(*map(np.ndarray.tolist, filters_of(v, 16)))) for v in (x, y))
    assert len({row for row, _ in own & other}) >= least * len(x)

"""Stages of the corpus pipeline on rows that share or lack an id."""

import corpus_pipeline


def test_one_row_of_each_group_stays(spark):
    # Made-up texts: b is a near copy of a, the others have nothing in common.
    a, c, d = (" ".join(f"{name}{i}" for i in range(80)) for name in ("red", "green", "blue"))
    b = a + " end"
    rows = [(1, a), (1, a), (3, b), (3, c), (None, d), (None, d), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (3, c), (None, d), (5, None)], key=str)

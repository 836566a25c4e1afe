"""FAQ, relevance by any model, refreshed answers and exact containment. All texts are made up."""

import datetime as dt
import os

import numpy as np
import pandas as pd
from pyspark.sql import types as T
from echoqa.plans.answer_checks import refresh_stale_answers
from echoqa.plans.faq import faq_build


def test_a_long_chain_is_one_group(spark):
    # Each vector is near the next one only; the last question stands alone.
    angles = [0.25 * i for i in range(12)] + [4.5]
    rows = [(i + 1, f"q{i}", None if i % 2 else 5, [float(np.cos(a)), float(np.sin(a))]) for i, a in enumerate(angles)]
    requests = spark.createDataFrame(rows, "seq long, question string, user_id long, embedding array<float>")
    replies = spark.createDataFrame([(4, dt.datetime(2026, 1, 2), "late"), (7, dt.datetime(2026, 1, 1), "early")],
                                    "seq long, replied_at timestamp, answer string")
    found = sorted(map(tuple, faq_build(requests.repartition(3), replies).collect()))
    assert found == [(1, "q0", 12, 1, "late"), (13, "q12", 1, 1, None)]


def test_stale_answers_are_generated_once(spark, tmp_path):
    log = tmp_path / "calls"
    log.mkdir()

    def generator(frames, folder=str(log)):
        for frame in frames:
            for seq in frame["seq"]:
                with open(os.path.join(folder, str(seq)), "a") as calls:
                    calls.write("x")
            yield pd.DataFrame({"seq": frame["seq"], "answer": ["new"] * len(frame)})

    def day(n):
        return dt.datetime(2026, 1, n)

    questions = spark.createDataFrame([(1, "i", "old page", False, [1.0, 0.0]), (2, "i", "same page", False, [0.0, 1.0])],
                                      "seq long, index_id string, question string, succinct boolean, embedding array<float>")
    replies = spark.createDataFrame([(1, day(2), "old"), (2, day(2), "kept")], "seq long, replied_at timestamp, answer string")
    index = spark.createDataFrame([("i", 7, "u", 0, "text u", [1.0, 0.0]), ("i", 7, "u", 1, "more u", [1.0, 0.1]),
                                   ("i", 8, "v", 0, "text v", [0.0, 1.0]), ("i", 8, "v", 1, "more v", [0.1, 1.0])],
                                  "index_id string, doc_id long, url string, chunk_no int, text string, embedding array<float>")
    templates = spark.createDataFrame([("standard", "t", "{query_str}", True)], "style string, template_id string, body string, active boolean")
    for changes in ([("u", day(3)), ("v", day(1))],) * 2 + ([("u", day(3)), ("u", day(5))],):
        changed = spark.createDataFrame(changes, "url string, fetched_at timestamp")
        found = refresh_stale_answers(questions, replies, index, changed, templates, str(tmp_path / "ledger"), generator)
        last = max(at for url, at in changes if url == "u")
        assert list(map(tuple, found.collect())) == [(1, day(2), last, 1, "old", "new")]
    assert {f.name: len(f.read_text()) for f in log.iterdir()} == {"1": 2}

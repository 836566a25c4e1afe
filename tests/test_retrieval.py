"""Retrieval and answering keep and move little: texts are embedded once, long texts are not kept."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from echoqa.plans import answer_checks
from echoqa.session import cut_lineage


@pytest.fixture()
def tables(spark):
    questions = spark.createDataFrame(
        [(1, "i", "red", False), (2, "i", "red", False), (3, "i", "blue", True), (4, "none", "red", False)],
        "seq long, index_id string, question string, succinct boolean")
    index = spark.createDataFrame([("i", 7, "u", 0, "a red page", [1.0, 0.0]), ("i", 8, "v", 0, "a blue page", [0.0, 1.0])],
                                  "index_id string, doc_id long, url string, chunk_no int, text string, embedding array<float>")
    templates = spark.createDataFrame([("standard", "t", "{context_str}|{query_str}", True), ("succinct", "s", "{query_str}", True)],
                                      "style string, template_id string, body string, active boolean")
    return questions, index, templates


def color(text):
    """A made-up model with one slot for each colour."""
    return F.when(text == "red", F.array(F.lit(1.0), F.lit(0.5))).otherwise(F.array(F.lit(0.5), F.lit(1.0))).cast("array<float>")


def kept_columns(monkeypatch, *modules):
    """Columns of every table that is materialised from now on."""
    seen = []

    def recorded(df, *args):
        seen.append(set(df.columns))
        return cut_lineage(df, *args)

    for module in modules:
        monkeypatch.setattr(module, "cut_lineage", recorded)
    return seen


def test_stale_answers_are_found_without_keeping_chunk_texts(spark, tables, monkeypatch, tmp_path):
    questions, index, templates = tables
    replies = spark.sql("SELECT 1L AS seq, timestamp'2026-01-02' AS replied_at, 'old' AS answer")
    changed = spark.sql("SELECT 'u' AS url, timestamp'2026-01-03' AS fetched_at")
    seen = kept_columns(monkeypatch, answer_checks)
    found = answer_checks.refresh_stale_answers(questions.withColumn("embedding", color(F.col("question"))), replies, index,
                                                changed, templates, str(tmp_path / "ledger"))
    assert [(r.seq, r.new_answer) for r in found.collect()] == [(1, "a red page a blue page")]
    assert not any("text" in columns for columns in seen)

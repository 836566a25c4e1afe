"""Cleaning jobs for the raw logs: one clean table plus a quarantine per log.

Each function returns ``(clean, quarantine)`` DataFrames; :func:`write_clean`
writes both. "Latest per key" choices use a grouped ``max``/``min`` over a
struct, which Spark aggregates map-side first, so a key with very many rows
(a URL crawled thousands of times, a reply retried often) never gathers its
rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoqa.functions.vectors import MODEL_DIM, MODEL_NAME, invalid_reason

QUESTION_COLUMNS = ["seq", "session_id", "user_id", "asked_at", "received_at", "channel",
                    "index_id", "question", "force_reply", "succinct_reply"]


def ingest_questions(questions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Collapse repeated deliveries (same seq, exact copies); quarantine NULL questions."""
    once = questions.dropDuplicates(["seq"])
    clean = once.where(F.col("question").isNotNull()).select(*QUESTION_COLUMNS)
    quarantine = (once.where(F.col("question").isNull())
                  .select(*QUESTION_COLUMNS, F.lit("null_question").alias("reason")))
    return clean, quarantine


def usable_reply(df: DataFrame):
    return F.col("answer").isNotNull() & (F.col("finish_reason") != "error")


def ingest_replies(replies: DataFrame, questions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Latest usable reply per logged question; orphans (unknown seq) go to the side output."""
    logged = questions.select("seq").distinct()
    known = replies.join(logged, "seq", "left_semi")
    orphans = replies.join(logged, "seq", "left_anti").dropDuplicates()
    best = F.max(F.struct("replied_at", "answer", "model", "style", "finish_reason"))
    clean = (known.where(usable_reply(known))
             .groupBy("seq").agg(best.alias("r"))
             .select("seq", "r.replied_at", "r.model", "r.style", "r.finish_reason", "r.answer"))
    return clean, orphans


def page_unusable_reason():
    return (F.when(F.col("http_status") != 200, F.lit("status"))
            .when(F.col("html").isNull(), F.lit("null_body"))
            .when(~F.coalesce(F.lower(F.col("content_type")).startswith("text/html"),
                              F.lit(False)), F.lit("not_html")))


def usable_fetches(doc_pages: DataFrame) -> DataFrame:
    """Fetches with status 200, a body (possibly empty) and an HTML content type."""
    return doc_pages.where(page_unusable_reason().isNull())


def latest_fetch_per_url(usable: DataFrame) -> DataFrame:
    """Per exact url, the usable fetch with the latest fetched_at, ties to the larger page_id."""
    best = F.max(F.struct("fetched_at", "page_id", "html"))
    return (usable.groupBy("url").agg(best.alias("p"))
            .select("p.page_id", "url", "p.fetched_at", "p.html"))


def ingest_pages(doc_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current page per URL; failed and non-HTML fetches go to quarantine with a reason."""
    with_reason = doc_pages.withColumn("reason", page_unusable_reason())
    clean = latest_fetch_per_url(with_reason.where(F.col("reason").isNull()))
    quarantine = with_reason.where(F.col("reason").isNotNull())
    return clean, quarantine


def vector_validate(question_vectors: DataFrame, dim: int = MODEL_DIM,
                    model_name: str = MODEL_NAME) -> DataFrame:
    """Label every stored vector row with the first rule it breaks (NULL when valid)."""
    reason = invalid_reason(F.col("embedding"), F.col("model"), dim, model_name)
    n_dims = F.when(F.col("embedding").isNotNull(), F.size("embedding")).cast("int")
    return question_vectors.select(
        "row_id", "model", "computed_at", n_dims.alias("n_dims"),
        reason.isNull().alias("valid"), reason.alias("reason"))


def ingest_question_vectors(question_vectors: DataFrame, dim: int = MODEL_DIM,
                            model_name: str = MODEL_NAME) -> tuple[DataFrame, DataFrame]:
    """Latest valid vector per row_id (ties: smallest embedding element by element)."""
    reason = invalid_reason(F.col("embedding"), F.col("model"), dim, model_name)
    labelled = question_vectors.withColumn("reason", reason)
    best = F.min(F.struct((-F.unix_micros("computed_at")).alias("age"), "embedding", "model",
                          "computed_at"))
    clean = (labelled.where(F.col("reason").isNull())
             .groupBy("row_id").agg(best.alias("v"))
             .select("row_id", "v.model", "v.computed_at", "v.embedding"))
    quarantine = labelled.where(F.col("reason").isNotNull())
    return clean, quarantine


def write_clean(clean: DataFrame, quarantine: DataFrame, path: str) -> None:
    """Write ``clean`` to ``path/clean`` and ``quarantine`` to ``path/quarantine``, replacing both."""
    clean.write.mode("overwrite").parquet(f"{path}/clean")
    quarantine.write.mode("overwrite").parquet(f"{path}/quarantine")

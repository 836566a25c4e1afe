"""Declared schemas of the service's tables and readers that enforce them.

Reading with a declared schema (instead of inferring one) keeps every job's
types stable when a file is rewritten, and lets the Parquet scan prune
columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

QUESTIONS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("asked_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("index_id", T.StringType()),
    T.StructField("question", T.StringType()),
    T.StructField("force_reply", T.StringType()),
    T.StructField("succinct_reply", T.StringType()),
])

REPLIES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("replied_at", T.TimestampType()),
    T.StructField("model", T.StringType()),
    T.StructField("style", T.StringType()),
    T.StructField("finish_reason", T.StringType()),
    T.StructField("answer", T.StringType()),
])

ANSWER_HISTORY = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("stored_at", T.TimestampType()),
    T.StructField("question", T.StringType()),
    T.StructField("answer", T.StringType()),
])

QUESTION_VECTORS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("computed_at", T.TimestampType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

DOC_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("html", T.StringType()),
])

PAGE_MANIFEST = T.StructType([
    T.StructField("index_id", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("enabled", T.BooleanType()),
    T.StructField("listed_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
])

PROMPT_TEMPLATES = T.StructType([
    T.StructField("template_id", T.StringType()),
    T.StructField("style", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("body", T.StringType()),
])

# Shared tables used as a second corpus and vector set.
PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

BENCHMARK = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("text", T.StringType()),
])

EMBEDDINGS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])

CONVERSATIONS = T.StructType([
    T.StructField("conv_id", T.LongType()),
    T.StructField("turn", T.LongType()),
    T.StructField("role", T.StringType()),
    T.StructField("text", T.StringType()),
])

SCHEMAS = {
    "questions": QUESTIONS,
    "replies": REPLIES,
    "answer_history": ANSWER_HISTORY,
    "question_vectors": QUESTION_VECTORS,
    "doc_pages": DOC_PAGES,
    "page_manifest": PAGE_MANIFEST,
    "prompt_templates": PROMPT_TEMPLATES,
    "pages": PAGES,
    "documents": DOCUMENTS,
    "benchmark": BENCHMARK,
    "embeddings": EMBEDDINGS,
    "conversations": CONVERSATIONS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one Parquet file per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))

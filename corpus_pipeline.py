"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written and read again as the next stage's ``docs``. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoqa.session import scratch_path
from llm import language_id, near_duplicates, packing, personal_data, source_mix
from llm.storage import table, written


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set ``lang`` to the language found in the text; texts in no language go."""
    labelled = docs.where(~language_id.is_held_out(F.col("doc_id"))).select("text", "lang").dropna()
    return language_id.relabel(docs, language_id.fit(labelled))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of every group of near-equal documents, one with the smallest id.

    Rows are numbered, because different texts can share an id, and copies can share or lack one.
    """
    rows = written(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    found = near_duplicates.near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text"))
    found = found.select(F.col("doc_id").alias("__row"), "component_id")
    groups = written(found.join(rows.select("__row", "doc_id"), "__row"), "groups")
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "__row")).alias("first")
    kept = groups.groupBy("component_id").agg(first).select("first.__row")
    removed = groups.select("__row").join(kept, "__row", "left_anti")
    return rows.join(removed, "__row", "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind."""
    return personal_data.mask(docs, personal_data.fit(docs)).withColumn("n_chars", F.length("text").cast("long"))


def weighted_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents until every source has its share of the words, in mixed order."""
    return source_mix.mix(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in sequences of 1024: every piece with its place in a sequence."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language_id", known_languages),
    ("near_duplicates", one_of_each_group),
    ("personal_data", without_personal_data),
    ("source_mix", weighted_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"pipeline-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

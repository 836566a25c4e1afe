"""An FAQ from the question log: questions that mean the same, each group with its newest answer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoqa.operators.components import connected_components
from echoqa.operators.prefix import prefix_threshold_join
from echoqa.operators.reuse import REUSE_THRESHOLD, by_vector


def faq_build(requests: DataFrame, replies: DataFrame, threshold: float = REUSE_THRESHOLD) -> DataFrame:
    """group_id, question, n_questions, n_users and answer of each group of questions.

    ``requests``: seq, question, user_id, embedding; those without a vector are left
    out. ``replies``: the reply kept for each seq. Questions nearer than
    ``threshold`` are linked, and a group is all that links connect. Its question is
    the first one asked, its answer the latest given to any of them.
    """
    members, vectors = by_vector(requests, "seq", "q")
    vectors = vectors.select(F.col("q").alias("a"), "embedding")
    links = prefix_threshold_join(vectors, vectors, left_id="a", right_id="b", threshold=threshold, self_join=True)
    roots = connected_components(links).withColumnRenamed("node", "q")
    grouped = members.join(roots, "q", "left").select("seq", F.coalesce("root", "q").alias("root"))
    rows = (grouped.join(requests.select("seq", "question", "user_id"), "seq")
            .join(replies.select("seq", "replied_at", "answer"), "seq", "left"))
    latest = F.max(F.when(F.col("replied_at").isNotNull(), F.struct("replied_at", "seq", "answer")))
    return (rows.groupBy("root")
            .agg(F.min(F.struct("seq", "question")).alias("first"), F.count("*").alias("n_questions"),
                 F.countDistinct("user_id").alias("n_users"), latest.alias("latest"))
            .select(F.col("first.seq").alias("group_id"), "first.question", "n_questions", "n_users", "latest.answer"))

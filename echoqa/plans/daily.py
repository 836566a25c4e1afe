"""Answer reuse in daily runs over a history that keeps its vectors and search index."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoqa.functions.models import Embedder
from echoqa.operators.reuse import distinct_history, is_cacheable
from echoqa.plans import history as H
from echoqa.plans.vectors import SavedVectors
from echoqa.session import path_exists

FOUND = "seq long, row_id long, distance double, answer string, day date"


class DailyReuse:
    """The history, its saved vectors and what each day's questions found, in the folder ``path``.

    An answer serves questions from the day after it was given. So a run may cover
    several days at once, for instance to catch up, and gives the same as a run for
    each; and a day that runs again finds what it found and stores nothing new.
    """

    def __init__(self, spark: SparkSession, path: str, embedder: Embedder):
        self.spark, self.path, self.embedder = spark, path.rstrip("/"), embedder
        self.vectors = SavedVectors(spark, f"{self.path}/vectors")

    def start(self, history: DataFrame) -> None:
        """Take over the answers stored so far."""
        history = distinct_history(history)
        H.create_history(self.spark, f"{self.path}/history", history)
        self.vectors.add(self.embedder, history)
        self.vectors.switch(self.embedder, history)

    def history(self) -> DataFrame:
        """All stored questions and answers."""
        return H.history_scan(self.spark, f"{self.path}/history")

    def run(self, first: dt.date, last: dt.date, questions: DataFrame, replies: DataFrame) -> None:
        """Look up the questions asked from ``first`` to ``last`` and store the answers given until then.

        ``questions`` are distinct; ``replies`` holds the reply kept for each.
        """
        given = F.to_date("replied_at")
        answered = questions.where(is_cacheable(F.col("question"))).select("seq", "question").join(
            replies.where(given.between(F.lit(first), F.lit(last))), "seq")
        # A day's answers are one batch, which a repeated run writes again as it is.
        new = answered.select((F.col("seq") + 1).alias("row_id"), F.unix_date(given).cast("long").alias("batch_id"),
                              F.col("replied_at").alias("stored_at"), "question", "answer",
                              F.date_add(given, 1).alias("found_from"))
        # Each day's answers are brought together, or every task would write a file for every day.
        H.write_batch(new.hint("rebalance", "batch_id"), f"{self.path}/history", writer="daily")
        self.vectors.add(self.embedder, new)
        day = F.to_date("asked_at")
        asked = questions.where(is_cacheable(F.col("question")) & day.between(F.lit(first), F.lit(last)))
        found = self.vectors.nearest(self.embedder, asked.select("seq", "question", day.alias("day")))
        answers = self.history().select("row_id", "answer").dropDuplicates(["row_id"])
        found = found.join(answers, "row_id").join(asked.select("seq", day.alias("day")), "seq")
        (found.select("seq", "row_id", "distance", "answer", "day").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{self.path}/found"))

    def found(self) -> DataFrame:
        """day, seq, row_id, distance and answer of every question that found a stored one so far."""
        path = f"{self.path}/found"
        rows = self.spark.read.schema(FOUND).parquet(path) if path_exists(self.spark, path) else \
            self.spark.createDataFrame([], FOUND)
        return rows.select("day", "seq", "row_id", "distance", "answer")

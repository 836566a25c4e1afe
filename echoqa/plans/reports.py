"""Monitoring reports over the question log and the reuse results.

Days are UTC calendar days computed from the epoch, independent of the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echoqa.operators.reuse import MAX_REUSE_CHARS

NORMAL_FORM_SPLIT = r"[^\p{L}\p{N}]+"
MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def normal_form(question: Column) -> Column:
    """Lowercase, every run of non-letters/digits to one space, trimmed."""
    return F.trim(F.regexp_replace(F.lower(question), NORMAL_FORM_SPLIT, " "))


def question_volume_daily(questions: DataFrame, max_chars: int = MAX_REUSE_CHARS) -> DataFrame:
    """Per day: questions, askers, over-long and late questions, and the busiest asker's share."""
    once = questions.dropDuplicates(["seq"]).withColumn("day", utc_day(F.col("asked_at")))
    late = (F.unix_micros("received_at") - F.unix_micros("asked_at")) > 3_600_000_000
    daily = once.groupBy("day").agg(
        F.count("*").alias("n_questions"),
        F.countDistinct("user_id").alias("n_users"),
        F.count(F.when(F.length("question") > max_chars, 1)).alias("n_long"),
        F.count(F.when(late, 1)).alias("n_late"))
    per_user = (once.where(F.col("user_id").isNotNull())
                .groupBy("day", "user_id").agg(F.count("*").alias("n")))
    top = (per_user.groupBy("day")
           .agg(F.max(F.struct(F.col("n"), (-F.col("user_id")).alias("neg"))).alias("t"))
           .select("day", (-F.col("t.neg")).alias("top_user"), F.col("t.n").alias("top_n")))
    return (daily.join(top, "day", "left")
            .select("day", "n_questions", "n_users", "n_long", "n_late", "top_user",
                    (F.col("top_n") / F.col("n_questions")).alias("top_share")))


def distinct_questions_approx(questions: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per day: exact question count and HyperLogLog++ estimates of distinct forms and askers."""
    once = (questions.where(F.col("question").isNotNull()).dropDuplicates(["seq"])
            .withColumn("day", utc_day(F.col("asked_at")))
            .withColumn("form", normal_form(F.col("question"))))
    form = F.when(F.col("form") != "", F.col("form"))
    return once.groupBy("day").agg(
        F.count("*").alias("n_questions"),
        F.approx_count_distinct(form, rsd).alias("approx_forms"),
        F.approx_count_distinct("user_id", rsd).alias("approx_users"))


def popular_questions_topk(questions: DataFrame, k: int = 20) -> DataFrame:
    """The k most asked normal forms, with askers and the earliest wording as an example."""
    once = (questions.where(F.col("question").isNotNull()).dropDuplicates(["seq"])
            .withColumn("normal_form", normal_form(F.col("question")))
            .where(F.col("normal_form") != ""))
    per_form = once.groupBy("normal_form").agg(
        F.count("*").alias("n_questions"),
        F.countDistinct("user_id").alias("n_users"),
        F.min(F.struct("seq", "question")).alias("first"))
    w = Window.orderBy(F.col("n_questions").desc(), F.col("normal_form").asc())
    # The global window sees one row per distinct form, after the limit below.
    top = per_form.orderBy(F.col("n_questions").desc(), F.col("normal_form").asc()).limit(k)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "normal_form",
                      "n_questions", "n_users", F.col("first.question").alias("example"))


def route_counts_daily(routes: DataFrame, questions: DataFrame) -> DataFrame:
    """Questions per UTC day and route, with the day's hit share of non-bypass questions."""
    days = (questions.dropDuplicates(["seq"])
            .select("seq", utc_day(F.col("asked_at")).alias("day")))
    counts = routes.join(days, "seq").groupBy("day", "route").agg(F.count("*").alias("n"))
    w = Window.partitionBy("day")
    hits = F.sum(F.when(F.col("route") == "hit", F.col("n")).otherwise(0)).over(w)
    looked = F.sum(F.when(F.col("route") != "bypass", F.col("n")).otherwise(0)).over(w)
    return counts.select("day", "route", "n",
                         F.when(looked > 0, hits / looked).alias("hit_share"))


def user_reuse_summary(routes: DataFrame, questions: DataFrame) -> DataFrame:
    """Per asker (NULL askers together): questions per route and the reuse share."""
    users = questions.dropDuplicates(["seq"]).select("seq", "user_id")
    per = routes.join(users, "seq").groupBy("user_id").agg(
        F.count("*").alias("n_questions"),
        *[F.count(F.when(F.col("route") == r, 1)).alias(f"n_{r}")
          for r in ("bypass", "miss", "hit", "refresh")])
    denom = F.col("n_questions") - F.col("n_bypass")
    return per.select("user_id", "n_questions", "n_bypass", "n_miss", "n_hit", "n_refresh",
                      F.when(denom > 0, (F.col("n_hit") + F.col("n_refresh")) / denom)
                      .alias("reuse_share"))

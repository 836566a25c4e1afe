"""Checks of logged answers: are they about the question, do they call functions that
exist, and are the pages they came from still the same?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoqa.operators.retrieval import best_chunks, best_chunks_of_texts
from echoqa.plans.answering import answer_texts
from echoqa.session import cut_lineage, path_exists

# The embedding function is called by name, so that any model can stand behind it.
ANSWER_RELEVANCE_STATEMENT = """
SELECT seq, model, style,
       aggregate(zip_with(q, a, (x, y) -> double(x) * double(y)), 0D, (total, x) -> total + x) AS similarity
FROM (SELECT r.seq, r.model, r.style, embed(q.question) AS q, embed(r.answer) AS a
      FROM {replies} r LEFT JOIN {questions} q ON q.seq = r.seq)
"""

_NAME = r"(?<![A-Za-z0-9_])([A-Za-z_][A-Za-z0-9_]*)"


def answer_relevance(spark: SparkSession, replies: DataFrame, questions: DataFrame) -> DataFrame:
    """How close each answer is to its question, by the model registered as ``embed``.

    ``questions`` has one row per seq. See :func:`echoqa.functions.models.register_embedder`.
    """
    return spark.sql(ANSWER_RELEVANCE_STATEMENT, replies=replies, questions=questions)


def called_functions(replies: DataFrame, docs: DataFrame) -> DataFrame:
    """Names that answers call, and how many documents of the same index mention each.

    ``replies``: seq, index_id, answer, once per seq. ``docs``: index_id, doc_id, text. A
    name is a whole run of letters, digits and underscores that begins with no digit;
    it is called where an opening bracket follows.
    """
    def names(text: str, pattern: str):
        return F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), 1))).alias("name")

    called = (replies.select("index_id", "seq", names("answer", _NAME + r"\("))
              .groupBy("index_id", "name").agg(F.count("*").alias("n_answers"), F.min("seq").alias("first_seq")))
    mentioned = (docs.select("index_id", names("text", _NAME))
                 .groupBy("index_id", "name").agg(F.count("*").alias("n_pages")))
    return called.join(mentioned, ["index_id", "name"], "left").select(
        "index_id", "name", "n_answers", "first_seq", F.coalesce("n_pages", F.lit(0)).alias("n_pages"))


REFRESHED = ("seq long, replied_at timestamp, changed_at timestamp, n_pages long, old_answer string, "
             "new_answer string")


def stale_answers(replies: DataFrame, retrieved: DataFrame, index: DataFrame, changed: DataFrame) -> DataFrame:
    """Replies with a source page whose body changed after the answer was given.

    ``retrieved``: the chunks each question is answered from; ``changed``: url and
    fetched_at of every re-crawl with a new body. Returns seq, replied_at, changed_at,
    n_pages and old_answer.
    """
    pages = index.select("doc_id", "url").distinct()
    # A page has changed since the answer if its last change is later.
    latest = changed.groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))
    sources = retrieved.select("seq", "doc_id").distinct().join(pages, "doc_id").join(latest, "url")
    return (sources.select("seq", "url", "fetched_at").distinct().join(replies, "seq").where("fetched_at > replied_at")
            .groupBy("seq", "replied_at", F.col("answer").alias("old_answer"))
            .agg(F.max("fetched_at").alias("changed_at"), F.count("*").alias("n_pages"))
            .select("seq", "replied_at", "changed_at", "n_pages", "old_answer"))


def refresh_stale_answers(questions: DataFrame, replies: DataFrame, index: DataFrame, changed: DataFrame,
                          templates: DataFrame, ledger: str, generator=None) -> DataFrame:
    """Answer the questions of stale answers again, and keep both answers in the table ``ledger``.

    ``questions``: seq, index_id, question, succinct and, if they are known already, the
    vectors in embedding. An answer that was refreshed since its pages last changed is not
    generated again. Returns the newest row of each stale answer.
    """
    spark = questions.sparkSession
    answered = questions.join(replies.select("seq"), "seq", "left_semi")
    search = best_chunks if "embedding" in questions.columns else best_chunks_of_texts
    retrieved = cut_lineage(search(answered, index))
    stale = cut_lineage(stale_answers(replies, retrieved, index, changed))
    key = ["seq", "replied_at", "changed_at"]
    todo = stale
    if path_exists(spark, ledger):
        todo = stale.join(spark.read.schema(REFRESHED).parquet(ledger), key, "left_anti")
    asked = questions.drop("embedding").join(todo.select("seq"), "seq", "left_semi")
    new = answer_texts(asked, index, templates, generator,
                       retrieved=retrieved.join(todo.select("seq"), "seq", "left_semi"))
    todo.join(new.select("seq", F.col("answer").alias("new_answer")), "seq").write.mode("append").parquet(ledger)
    return spark.read.schema(REFRESHED).parquet(ledger).join(stale.select(key), key, "left_semi")

"""Answer reuse: find earlier answers to questions like the incoming ones.

A question may be looked up and stored only when it is at most 512 code
points long. Stored and incoming questions are compared by the squared
Euclidean distance of their embeddings; pairs strictly below the reuse
threshold are matches. Routes per question:

* ``bypass`` - too long to look up or store; always answered afresh;
* ``miss``   - no earlier match; answered and stored;
* ``refresh``- matches exist but the asker forces a new answer; stored again;
* ``hit``    - matches exist; the nearest stored answer is returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from echoqa.functions.hashing import hashed_embedding
from echoqa.functions.packed import packed, with_packed
from echoqa.operators.similarity import TIE_DECIMALS, nearest_rows
from echoqa.session import cut_lineage

MAX_REUSE_CHARS = 512
REUSE_THRESHOLD = 0.1
YES_REPLIES = ("y", "yes")  # replies that count as "yes", compared after lowercasing only

MATCH_STRUCT = T.StructType([
    T.StructField("distance", T.DoubleType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("question", T.StringType()),
    T.StructField("answer", T.StringType()),
])


def is_yes(reply: Column) -> Column:
    """True when the reply lowercases to exactly 'y' or 'yes'; spaces count, NULL is no."""
    return F.coalesce(F.lower(reply).isin(*YES_REPLIES), F.lit(False))


def is_cacheable(question: Column, max_chars: int = MAX_REUSE_CHARS) -> Column:
    """At most ``max_chars`` Unicode code points."""
    return F.length(question) <= max_chars


def distinct_questions(questions: DataFrame) -> DataFrame:
    """One row per seq whose question is not NULL (repeated deliveries are exact copies)."""
    return questions.where(F.col("question").isNotNull()).dropDuplicates(["seq"])


def distinct_history(history: DataFrame) -> DataFrame:
    """The newest answer of each history row_id.

    A later reply is stored beside the one it replaces, and a batch written twice
    repeats rows exactly. Histories without ``stored_at`` have only such repeats.
    """
    if "stored_at" not in history.columns:
        return history.dropDuplicates(["row_id"])
    order = sorted((c for c in history.columns if c != "row_id"), key=lambda c: (c != "stored_at", c != "answer"))
    newest = history.groupBy("row_id").agg(F.max(F.struct(*order)).alias("newest"))
    return newest.select("row_id", "newest.*").select(*history.columns)


def request_flags(questions: DataFrame, max_chars: int = MAX_REUSE_CHARS) -> DataFrame:
    """Adds ``cacheable``, ``force`` and ``succinct`` to distinct questions."""
    return (questions
            .withColumn("cacheable", is_cacheable(F.col("question"), max_chars))
            .withColumn("force", is_yes(F.col("force_reply")))
            .withColumn("succinct", is_yes(F.col("succinct_reply"))))


def embed(df: DataFrame, text_col: str = "question", out: str = "embedding",
          embedder=hashed_embedding) -> DataFrame:
    """Adds the embedding of ``text_col``; the default embedder is the hashed stand-in."""
    return df.withColumn(out, embedder(F.col(text_col)))


def packed_embedding(text: Column) -> Column:
    """The default embedding, packed in the same Python worker, for jobs that only compare vectors."""
    return packed(hashed_embedding(text))


def vector_key(vector: Column) -> Column:
    """128 bits of hash that stand for a vector in joins."""
    return F.struct(F.xxhash64(vector).alias("a"), F.xxhash64(F.lit(1), vector).alias("b"))


def by_vector(rows: DataFrame, row_id: str, group: str) -> tuple[DataFrame, DataFrame]:
    """(row_id, group) of every row with a vector, and (group, embedding, rows) of every distinct vector.

    A group is named by its largest row id; its vector is packed.
    """
    rows = cut_lineage(with_packed(rows.select(row_id, "embedding").where(F.col("embedding").isNotNull())))
    vectors = cut_lineage(rows.groupBy("embedding").agg(
        F.max(row_id).alias(group), F.count("*").alias(f"{group}_rows")))
    members = rows.select(row_id, vector_key(F.col("embedding")).alias("key")).join(
        vectors.select(group, vector_key(F.col("embedding")).alias("key")), "key")
    return members.select(row_id, group), vectors


def _vector_pairs(asked: DataFrame, stored: DataFrame, threshold: float, **kw) -> DataFrame:
    """(q, s, distance) of the distinct vectors that match."""
    from echoqa.operators.prefix import prefix_threshold_join

    return prefix_threshold_join(asked.select("q", "embedding"), stored.select("s", "embedding"),
                                 left_id="q", right_id="s", threshold=threshold, **kw)


def similarity_join(requests: DataFrame, history: DataFrame,
                    threshold: float = REUSE_THRESHOLD, **kw) -> DataFrame:
    """Every (seq, row_id) with squared distance strictly below ``threshold``.

    ``requests`` holds ``seq, embedding``; ``history`` holds ``row_id,
    embedding``. NULL vectors match nothing. No limit per question. Distances
    are computed once for each two distinct vectors. To learn only how many
    matches a question has, or the nearest, use :func:`nearest_stored`.
    """
    seqs, asked = by_vector(requests, "seq", "q")
    rows, stored = by_vector(history, "row_id", "s")
    return (_vector_pairs(asked, stored, threshold, **kw).join(seqs, "q").join(rows, "s")
            .select("seq", "row_id", "distance"))


def nearest_stored(requests: DataFrame, history: DataFrame,
                   threshold: float = REUSE_THRESHOLD, **kw) -> DataFrame:
    """Per matched seq: n_matches and the nearest row (row_id, distance), newest row winning ties.

    The same as :func:`nearest_match` of :func:`similarity_join`, without
    listing the pairs: rows with equal vectors are counted as one.
    """
    seqs, asked = by_vector(requests, "seq", "q")
    _, stored = by_vector(history, "row_id", "s")
    best = F.min(F.struct(F.round("distance", TIE_DECIMALS).alias("key"),
                          (-F.col("s")).alias("neg_row"), F.col("distance")))
    found = (_vector_pairs(asked, stored, threshold, **kw).join(stored.select("s", "s_rows"), "s")
             .groupBy("q").agg(F.sum("s_rows").cast("int").alias("n_matches"), best.alias("b")))
    return seqs.join(found, "q").select("seq", "n_matches", (-F.col("b.neg_row")).alias("row_id"),
                                        F.col("b.distance").alias("distance"))


def answer_lookup(matches: DataFrame, history: DataFrame) -> DataFrame:
    """Attach the stored question and answer of each match by row id."""
    stored = distinct_history(history).select("row_id", "question", "answer")
    return matches.join(stored, "row_id", "inner").select(
        "seq", "row_id", "distance", "question", "answer")


def collect_matches(requests: DataFrame, looked_up: DataFrame) -> DataFrame:
    """Per request, its matches sorted by distance, then newest row first; empty, never NULL."""
    grouped = looked_up.groupBy("seq").agg(
        F.collect_list(F.struct("distance", "row_id", "question", "answer")).alias("m"))
    ordered = F.array_sort(
        F.col("m"),
        lambda a, b: F.when(F.round(a["distance"], TIE_DECIMALS)
                            < F.round(b["distance"], TIE_DECIMALS), -1)
        .when(F.round(a["distance"], TIE_DECIMALS) > F.round(b["distance"], TIE_DECIMALS), 1)
        .when(a["row_id"] > b["row_id"], -1)
        .when(a["row_id"] < b["row_id"], 1)
        .otherwise(0))
    empty = F.array().cast(T.ArrayType(MATCH_STRUCT))
    return (requests.select("seq").join(grouped, "seq", "left")
            .select("seq", F.coalesce(ordered, empty).alias("matches"))
            .select("seq", F.size("matches").cast("int").alias("n_matches"), "matches"))


def reusable_pairs(requests: DataFrame, history: DataFrame, answers: DataFrame) -> DataFrame:
    """The lists of :func:`collect_matches` for every request, from its matches in ``history``.

    Requests with equal vectors have the same list. It is gathered once for each
    different vector, so stored texts are not moved again for every request.
    ``answers`` holds the stored questions and answers.
    """
    seqs, asked = by_vector(requests.where("cacheable"), "seq", "q")
    asked = asked.select(F.col("q").alias("seq"), "embedding")
    found = answer_lookup(similarity_join(asked, history), answers)
    lists = collect_matches(asked, found).withColumnRenamed("seq", "q")
    empty = F.array().cast(T.ArrayType(MATCH_STRUCT))
    return (requests.select("seq").join(seqs, "seq", "left").join(lists, "q", "left")
            .select("seq", F.coalesce("n_matches", F.lit(0)).alias("n_matches"), F.coalesce("matches", empty).alias("matches")))


def route_of(cacheable: Column, has_match: Column, force: Column) -> Column:
    return (F.when(~cacheable, F.lit("bypass"))
            .when(~has_match, F.lit("miss"))
            .when(force, F.lit("refresh"))
            .otherwise(F.lit("hit")))


def cache_route(flagged: DataFrame, matches: DataFrame) -> DataFrame:
    """Route each request against a fixed history, given its matches."""
    matched = matches.select("seq").distinct().withColumn("_m", F.lit(True))
    return (flagged.join(matched, "seq", "left")
            .select("seq", route_of(F.col("cacheable"), F.col("_m").isNotNull(),
                                    F.col("force")).alias("route")))


def nearest_match(matches: DataFrame) -> DataFrame:
    """Per seq: the match count and the nearest match, newest row winning ties.

    Aggregates with a map-side partial step, so a question with very many
    matches never gathers them in one place.
    """
    best = F.min(F.struct(F.round("distance", TIE_DECIMALS).alias("key"),
                          (-F.col("row_id")).alias("neg_row"), F.col("distance")))
    return (matches.groupBy("seq")
            .agg(F.count("*").cast("int").alias("n_matches"), best.alias("b"))
            .select("seq", "n_matches", (-F.col("b.neg_row")).alias("row_id"),
                    F.col("b.distance").alias("distance")))


def prepare_requests(questions: DataFrame, embedder=hashed_embedding) -> DataFrame:
    """Distinct questions with flags and, for cacheable ones, an embedding."""
    flagged = request_flags(distinct_questions(questions))
    # Long questions are never looked up; the model sees NULL for them.
    return flagged.withColumn(
        "embedding", embedder(F.when(F.col("cacheable"), F.col("question"))))


def prepare_history(history: DataFrame, embedder=hashed_embedding) -> DataFrame:
    """Distinct history rows with the embedding of their question."""
    return distinct_history(history).withColumn("embedding", embedder(F.col("question")))


def reuse_lookup(requests: DataFrame, history: DataFrame, matches: DataFrame | None = None,
                 threshold: float = REUSE_THRESHOLD) -> DataFrame:
    """Cacheable requests that have a match, with the nearest stored answer.

    ``requests`` come from :func:`prepare_requests`, ``history`` from
    :func:`prepare_history`.
    """
    cacheable = requests.where("cacheable")
    best = nearest_stored(cacheable, history, threshold) if matches is None else nearest_match(matches)
    stored = history.select("row_id", F.col("question").alias("stored_question"), "answer")
    return (best.join(cacheable.select("seq", "question"), "seq")
            .join(stored, "row_id")
            .select("seq", "question", "n_matches", "row_id", "distance",
                    "stored_question", "answer"))


def history_latest(history: DataFrame, questions: DataFrame) -> DataFrame:
    """For each asked text stored verbatim in the history, its newest row id."""
    asked = questions.where(F.col("question").isNotNull()).select("question").distinct()
    return (history.select("question", "row_id")
            .join(asked, "question", "left_semi")
            .groupBy("question").agg(F.max("row_id").alias("row_id")))


def topk_similar(requests: DataFrame, history: DataFrame, k: int = 5, **kw) -> DataFrame:
    """The k nearest stored questions per request, whatever their distance."""
    left = requests.select("seq", "embedding")
    right = history.select("row_id", "embedding")
    return nearest_rows(left, right, left_id="seq", right_cols=["row_id"], metric="l2sq", k=k,
                        right_order=[("row_id", False)], **kw).select(
        "seq", F.col("rank").cast("int").alias("rank"), "row_id", "distance")


def threshold_sweep(requests: DataFrame, history: DataFrame,
                    thresholds=(0.05, 0.1, 0.2, 0.4)) -> DataFrame:
    """Pair and question counts at several reuse thresholds, from one join at the largest."""
    cacheable = requests.where("cacheable")
    n_total = cacheable.count()
    _, asked = by_vector(cacheable, "seq", "q")
    _, stored = by_vector(history, "row_id", "s")
    pairs = (_vector_pairs(asked, stored, max(thresholds)).join(asked.select("q", "q_rows"), "q")
             .join(stored.select("s", "s_rows"), "s"))
    near = [F.sum(F.when(F.col("distance") < t, F.col("s_rows"))).alias(f"n{i}") for i, t in enumerate(thresholds)]
    per_vector = pairs.groupBy("q", "q_rows").agg(*near)
    zero = F.lit(0).cast("long")
    totals = per_vector.agg(F.array(*(
        F.struct(F.lit(float(t)).alias("threshold"),
                 F.coalesce(F.sum(F.col(f"n{i}") * F.col("q_rows")), zero).alias("n_pairs"),
                 F.coalesce(F.sum(F.when(F.col(f"n{i}") > 0, F.col("q_rows"))), zero).alias("n_questions"))
        for i, t in enumerate(thresholds))).alias("t"))
    share = F.col("n_questions") / F.lit(n_total) if n_total else F.lit(None).cast("double")
    return totals.select(F.inline("t")).withColumn("share", share)

"""Mixing sources to target weights by weighted fair queueing.

Every source queues its documents in a random but repeatable order. A
document's virtual finish time is its source's words so far, divided by the
source's target, so sources with a larger target advance faster; it counts as
finished once half of it is through, which keeps every source within about half
a document of its target. Sorted by these times, the mix has the target
proportions from its first words on. It ends where the words of all sources
together reach the budget. A source that must give more than it has starts over.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm.storage import table, written

#: A source is used this many times at most.
MOST_PASSES = 3
#: A source's queue is summed in slices of about this many documents.
SLICE_ROWS = 4096


def n_words(text: Column) -> Column:
    """Number of runs of anything but space, tab, newline, vertical tab, form feed and return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycling_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, repeating over the sources in code point order, null last."""
    # One row for each source, so the whole order fits one task.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", ((place - 1) % cycle + 1).cast("double"))


def targets(sources: DataFrame, budget_share: float = 1.0) -> DataFrame:
    """Add ``target`` (words) to rows (source, source_size, weight).

    The targets share the budget by weight. One that exceeds MOST_PASSES times
    its source's size stops there, and its excess goes to the others by weight,
    until none is above. That is the same as one price for all: filled in the
    order in which sources reach their limits, each source takes its limit or
    its weight's share of what is then left.
    """
    limit = MOST_PASSES * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    left = budget_share * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    price = left / F.sum("weight").over(after)
    return (
        sources.withColumn("price", price)
        .withColumn("price", F.max(F.when(F.col("price") * F.col("weight") <= limit, F.col("price"))).over(everything))
        .withColumn("target", F.least(limit.cast("double"), F.coalesce(F.col("price") * F.col("weight"), limit)))
        .drop("price")
    )


def _stop(number: int | Column) -> Column:
    """Where the mix comes to a document for the ``number``-th time, counted from 0."""
    return F.struct(
        (F.col("finish") + number * F.col("lap")).alias("time"), F.col("place"), F.lit(number).cast("int").alias("number")
    )


def _within_budget(rows: DataFrame, budget: float, slices: int) -> Callable[[Column], Column]:
    """Whether the mix, in the order of its times, comes to a stop before its words exceed the budget.

    The words of each slice of time are summed first, so that only the slice in
    which the budget ends is sorted document by document.
    """
    numbers = F.explode(F.sequence(F.lit(0), F.lit(MOST_PASSES - 1))).alias("number")
    stops = rows.where("size > 0").select("*", numbers).select("size", _stop(F.col("number")).alias("stop"))

    def slice_of(stop: Column) -> Column:
        return F.floor(stop["time"] * slices)

    stops = stops.withColumn("slice", slice_of(F.col("stop")))
    # One row for each slice of thousands of documents, so their running sum fits one task.
    before = F.sum("words").over(Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    sums = stops.groupBy("slice").agg(F.sum("size").alias("words")).select("slice", F.coalesce(before, F.lit(0)).alias("start"))
    last = sums.where(F.col("start") <= budget).orderBy(F.desc("slice")).first()
    if last is None:
        return lambda stop: F.lit(True)
    inside = Window.partitionBy("slice").orderBy("stop").rowsBetween(Window.unboundedPreceding, 0)
    middle = last["start"] + F.sum("size").over(inside) - F.col("size") / 2
    ends = stops.where(F.col("slice") == last["slice"]).withColumn("middle", middle).where(F.col("middle") > budget)
    left_out = ends.agg(F.min("stop").alias("stop")).first()["stop"]
    if left_out is None:
        return lambda stop: slice_of(stop) <= last["slice"]
    end = F.struct(F.lit(left_out["time"]), F.lit(left_out["place"]).cast("long"), F.lit(left_out["number"]))
    return lambda stop: stop < end


def queue(docs: DataFrame, seed: int = 0) -> DataFrame:
    """doc_id, source, size, source_size, target, place, finish, lap and copies.

    ``finish`` is the virtual time in the source's first pass, ``lap`` what every
    further pass adds, and ``copies`` how often the mix takes the document before
    the budget ends. The last document is taken when at least half of it fits.
    Takes doc_id, text and source; other columns are ignored. Null texts have no
    words; documents of null source form one source. Repeated rows queue one by
    one. The order depends on nothing but doc_id, text and ``seed``.
    """
    place = F.xxhash64("doc_id", "text", F.lit(seed))
    rows = written(docs.select("doc_id", "source", n_words(F.col("text")).alias("size"), place.alias("place")), "sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    sources = written(targets(cycling_weights(sources)), "sources")
    budget, n_rows = sources.agg(F.sum("target"), F.sum("n")).first()
    # A slice holds documents that follow each other in the queue: sum the slices, then within each.
    share = F.col("place") / F.lit(2.0**64) + 0.5
    rows = rows.withColumn("own", F.coalesce("source", F.lit(""))).withColumn("no_source", F.isnull("source"))
    keys = ["own", "no_source"]
    sources = sources.select(
        F.coalesce("source", F.lit("")).alias("own"), F.isnull("source").alias("no_source"), "source_size", "target",
        F.ceil(F.col("n") / SLICE_ROWS).alias("slices"),
    )
    rows = rows.join(sources, keys).withColumn("slice", F.floor(share * F.col("slices")))
    sums = rows.groupBy(*keys, "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*keys, "slice", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("slice_start"))
    inside = Window.partitionBy(*keys, "slice").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("end", F.sum("size").over(inside)).join(sums, [*keys, "slice"])
    end = F.col("slice_start") + F.col("end")
    unit = F.greatest("target", F.lit(1.0))
    timed = rows.select(
        "doc_id", "source", "size", "source_size", "target", "place",
        ((end - F.col("size") / 2) / unit).alias("finish"), (F.col("source_size") / unit).alias("lap"),
    )
    timed = written(timed, "queue")
    taken = _within_budget(timed, budget or 0.0, math.ceil((n_rows or 0) / SLICE_ROWS))
    copies = sum((taken(_stop(number)).cast("int") for number in range(1, MOST_PASSES)), taken(_stop(0)).cast("int"))
    # Starting over adds nothing to a source without words.
    return timed.withColumn("copies", F.when(F.col("source_size") > 0, copies).otherwise(1))


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` that the mix takes, as often as it takes them, in the order of their finish times."""
    columns = [F.col(f"d.{c}") for c in docs.columns]
    rows = queue(docs, seed).where("copies > 0").select(F.xxhash64("place", "source").alias("key"), "finish", "copies", "lap")
    # Repeated rows queue one by one, so each place in the queue takes the same row of them.
    key = F.xxhash64(F.xxhash64("doc_id", "text", F.lit(seed)), "source")
    once = docs.withColumn("__key", key).dropDuplicates(["__key"])
    taken = once.alias("d").join(rows.alias("q"), F.col("d.__key") == F.col("q.key"))
    laps = F.explode(F.sequence(F.lit(0), F.col("q.copies").cast("int") - 1))
    return (
        taken.select(*columns, F.struct("q.finish", "q.lap").alias("__time"), laps.alias("__pass"))
        .orderBy(F.col("__time.finish") + F.col("__pass") * F.col("__time.lap"))
        .select(*docs.columns)
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    return queue(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )

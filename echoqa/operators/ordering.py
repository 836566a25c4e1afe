"""Successor lookups without a global sort in one task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_by_key(df: DataFrame, key: str, out: str, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """For each distinct ``key``, the next larger key (NULL for the largest).

    Keys are cut into ranges of about ``rows_per_bucket`` rows; a window
    inside each range finds most successors, and the first key of the next
    non-empty range supplies the successor of each range's last key. Only the
    per-range summary (one row per range) is ordered as a whole.
    """
    keys = df.select(key).distinct()
    stats = keys.agg(F.min(key).alias("lo"), F.max(key).alias("hi"), F.count("*").alias("n")).first()
    if stats["n"] == 0:
        return keys.select(key, F.lit(None).cast(df.schema[key].dataType).alias(out))
    n_buckets = max(1, math.ceil(stats["n"] / rows_per_bucket))
    width = max(1, math.ceil((int(stats["hi"]) - int(stats["lo"]) + 1) / n_buckets))
    b = F.floor((F.col(key) - F.lit(int(stats["lo"]))) / F.lit(width)).cast("long")
    keyed = keys.withColumn("_b", b)
    inner = keyed.withColumn(out, F.lead(key).over(Window.partitionBy("_b").orderBy(key)))
    firsts = keyed.groupBy("_b").agg(F.min(key).alias("_first"))
    follow = firsts.select("_b", F.lead("_first").over(Window.orderBy("_b")).alias("_next_first"))
    return (inner.join(follow, "_b")
            .select(key, F.coalesce(F.col(out), F.col("_next_first")).alias(out)))

"""Sharding by extendible hashing: shards of bounded size that follow the leading bits of a hash.

A directory gives every prefix of the hash its shard. It starts with one shard
for all rows; a shard above the limit splits in two on the next bit, and no
other shard changes. All splits of a round are worked out on a small table of
bytes per prefix, not on the documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm.storage import table, written

MAX_BYTES = 16 << 20
#: Bits that the table of bytes per prefix has beyond those that even shards would need.
SPARE_BITS = 6


def _prefix(bits: int | Column) -> Column:
    """The first bits of the hash as a string of 0 and 1."""
    return F.lpad(F.bin("place"), 64, "0").substr(F.lit(1), F.lit(bits) if isinstance(bits, int) else bits)


def _leaves(cells: DataFrame, bits: int, known: int, max_bytes: int) -> DataFrame:
    """(cell, shard): the shortest prefix of each cell, longer than ``known`` bits, that fits the limit."""
    depths = F.explode(F.sequence(F.lit(known), F.lit(bits))).alias("depth")
    nested = cells.select("cell", "n_bytes", depths).withColumn("shard", F.substring("cell", F.lit(1), F.col("depth")))
    fitting = nested.groupBy("shard").agg(F.sum("n_bytes").alias("total")).where(F.col("total") <= max_bytes)
    return nested.join(fitting.select("shard"), "shard").groupBy("cell").agg(F.min("shard").alias("shard"))


def shards(docs: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """doc_id, n_bytes (of the text in UTF-8), shard and depth (bits of its prefix) of every row.

    Takes doc_id and text; other columns are ignored. The texts of a shard have
    ``max_bytes`` together at most; a longer text has a shard of its own, named
    by all 64 bits. Null texts have no bytes. Rows that are equal in both
    columns have the same hash, so when they alone exceed the limit their
    shards are numbered.
    """
    place = F.xxhash64(F.lit("shard"), "doc_id", "text")
    rows = written(
        docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), place.alias("place")),
        "sizes",
    )
    small = rows.where(F.col("n_bytes") <= max_bytes)
    total = small.agg(F.sum("n_bytes")).first()[0] or 0
    bits, known = min(64, SPARE_BITS + max(0, math.ceil(math.log2(max(total, 1) / max_bytes)))), 0
    done = [
        rows.where(F.col("n_bytes") > max_bytes).select(
            "doc_id", "n_bytes", F.concat(_prefix(64), F.lit("."), F.row_number().over(Window.partitionBy("place").orderBy("doc_id"))).alias("shard")
        )
    ]
    while True:
        cells = small.groupBy(_prefix(bits).alias("cell")).agg(F.sum("n_bytes").alias("n_bytes"))
        leaves = written(_leaves(cells, bits, known, max_bytes), "directory")
        placed = small.withColumn("cell", _prefix(bits)).join(leaves, "cell", "left")
        done.append(placed.where("shard is not null").select("doc_id", "n_bytes", "shard"))
        left = placed.where("shard is null").select("doc_id", "n_bytes", "place")
        if left.isEmpty():
            break
        if bits == 64:
            # Equal rows: as many to a shard as fit.
            order = F.row_number().over(Window.partitionBy("place").orderBy("doc_id"))
            number = F.floor((order - 1) / F.floor(F.lit(max_bytes) / F.col("n_bytes")))
            done.append(left.select("doc_id", "n_bytes", F.concat(_prefix(64), F.lit("."), number).alias("shard")))
            break
        small, known, bits = written(left, "oversized"), bits + 1, min(64, bits + 8)
    out = done[0]
    for part in done[1:]:
        out = out.union(part)
    return out.withColumn("depth", F.length(F.substring_index("shard", ".", 1)))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document."""
    return shards(table(spark, data_dir, "documents"))

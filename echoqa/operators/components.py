"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoqa.session import scratch_path


def _written(links: DataFrame) -> DataFrame:
    path = scratch_path(links.sparkSession, "links")
    links.write.parquet(path)
    return links.sparkSession.read.schema(links.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b), where root is the component's smallest node.

    Every round points the neighbours of each node at the smallest of them:
    first the larger neighbours, then the smaller ones. A node with very many
    links costs one partial minimum and a join that can be split. Rounds grow
    with the logarithm of a component's size. Null nodes and links of a node to
    itself are left out.
    """
    stars = _written(links.where("a <> b")
                     .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    last = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == last or not state[0]:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                stars.select("v", "v").distinct())
        last = state
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        stars = _written(small.where("u <> v").distinct())

"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.shared import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node that it reaches: node, root.

    ``links`` has the columns a and b, in any order and with repeats.  Alternating star
    operations: each node hands its neighbours on to the smallest of them, first the larger
    ones, then all smaller ones.  The links of a component soon form a star around its
    smallest node.  A node's links are never gathered; only their minimum is joined back.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    stars, before = stored(stars, "links"), None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                stars.select(F.col("v"), F.col("v")).distinct()
            )
        before = state
        both = stars.union(stars.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = stored(small.union(lowest).distinct(), "links")

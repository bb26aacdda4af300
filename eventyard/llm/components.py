"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventyard.llm.stages import stored


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node, root`` for every node of ``links``; ``root`` is the smallest node it reaches.

    Alternates two steps until nothing changes: every node's larger neighbours are
    linked to its smallest neighbour, then so are its smaller ones. Each step is
    one partial aggregate and one equi-join on the node, and at most as many links
    as before remain, so a node with very many neighbours stays spread over tasks.
    The number of steps grows with the logarithm of the longest chain. Links with
    a null end are ignored; repeated links and loops are harmless.
    """
    edges = stored(
        links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
        .where((F.col(left).isNotNull()) & F.col(right).isNotNull() & (F.col("a") != F.col("b"))).distinct(),
        "links",
    )
    state = None
    while True:
        # Both directions; each node's smallest neighbour takes over the larger ones.
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a != b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = stored(small.select("e.*").where("a != b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())

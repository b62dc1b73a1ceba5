"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from orderdesk.llm.common import Workspace


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """node and component (its smallest member) for every node of ``links`` (a, b).

    Each turn ties every node's larger neighbours, then its smaller ones, to
    the smallest node next to it, until all links are stars. The number of
    turns grows with the logarithm of a component's size. Nodes without a
    link to another node are left out. ``work`` holds each turn's links.
    """
    pairs = work.stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        both = pairs.union(pairs.select("b", "a")).toDF("node", "next")
        lowest = both.groupBy("node").agg(F.min("next").alias("low"))
        larger = work.stored(both.where("next > node").join(lowest, "node")
                        .select(F.col("next").alias("node"), F.least("node", "low").alias("root")).distinct(), "links")
        roots = larger.groupBy("node").agg(F.min("root").alias("low"))
        joined = larger.join(roots, "node").select(F.explode(F.array(
            F.struct(F.col("node").alias("a"), F.col("low").alias("b")),
            F.struct(F.col("root").alias("a"), F.col("low").alias("b")))).alias("link"))
        smaller = joined.select("link.a", "link.b").where("a <> b").distinct()
        pairs = work.stored(smaller, "links")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = state

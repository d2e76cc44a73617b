"""Connected components of a graph given as pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.session import materialize


def components(pairs: DataFrame) -> DataFrame:
    """(id, component) for every id in the pairs (a, b); a component is named by
    its smallest id.

    Large-star and small-star rounds: each node hands its larger neighbours, then
    its smaller ones, to the smallest id it knows, until every tree is a star.
    Minima are pre-aggregated, so a node with very many links is no bottleneck.
    Each round is written to shared storage.
    """
    def star(edges: DataFrame, both: bool) -> DataFrame:
        # In edges, a is larger than b.
        near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both else edges
        low = near.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        moved = near.join(low, "a")
        if both:
            out = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        else:
            out = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
                low.select("a", F.col("low").alias("b")))
        return out.where("a <> b").distinct()

    measure = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    edges = materialize(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before = measure(edges)
    while before[0]:
        edges = materialize(star(star(edges, True), False), "links")
        now = measure(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())

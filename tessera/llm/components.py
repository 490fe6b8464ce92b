"""Connected components of a link table, by alternating stars.

A large star links every larger neighbour of a node to the smallest node around
it, a small star does so for the smaller neighbours. Both only move links, so the
table never grows, and after a few rounds each component is one star around its
smallest node. All steps are aggregations and joins; a node with very many links
is combined before the shuffle and split by the skew join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

#: Links that one task handles well; small link tables go on in few tasks.
LINKS_PER_TASK = 200_000


def _star(links: DataFrame, both_ways: bool) -> DataFrame:
    """Links (a, b) with a > b, moved to the smallest node around each node."""
    around = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else links
    least = around.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = around.join(least, "a")
    if both_ways:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    kept = least.select("a", F.col("m").alias("b"))
    return moved.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(kept).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node with a link
    to another one. ``links`` has two columns of one type; a link may be given
    either way and repeatedly, and those with a null or to itself don't count."""
    a, b = (F.col(c) for c in links.columns)
    links = materialize(
        links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                links.select("b", "b").distinct()
            )
        before = state
        tasks = 1 + state[0] // LINKS_PER_TASK
        links = materialize(_star(_star(links.coalesce(tasks), both_ways=True), both_ways=False).coalesce(tasks))

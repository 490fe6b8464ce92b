"""Shards of near-equal size in which equal texts stay together.

Longest-processing-time scheduling: groups of equal texts, largest first, each
go to the shard that is least loaded so far, found through a heap. There can be
billions of groups, so only those above a fixed share of all bytes are scheduled
one by one; their number is bounded by that share. All smaller groups are
gathered by hash into as many bundles, and a bundle is scheduled like a group.
The schedule therefore has at most ``2 * bundles`` entries at any table size.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

BUNDLES = 8192


def longest_first(sizes: dict[str, int], shards: int) -> dict[str, int]:
    """Shard of each entry: by falling size, to the least loaded shard."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for name, size in sorted(sizes.items(), key=lambda item: (-item[1], item[0])):
        load, placed[name] = heapq.heappop(heap)
        heapq.heappush(heap, (load + size, placed[name]))
    return placed


def shard_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 8, bundles: int = BUNDLES
) -> DataFrame:
    """One row per document: the id column, ``size`` (UTF-8 bytes plus one),
    ``text_crc32``, ``shard`` and ``slot``, its place in the shard from 0 on.

    A null text has no bytes and stays with the empty texts. Repeated rows each
    get a slot. Slots follow the id within each of several parts of a shard.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    slim = materialize(docs.select(
        F.col(id_col),
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.md5(text).alias("_text"),
    ))
    total, rows = slim.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    bundle = F.concat(F.lit("bundle "), F.pmod(F.xxhash64("_text"), F.lit(bundles)).cast("string"))
    groups = slim.groupBy("_text").agg(F.sum("size").alias("size"))
    # at most ``bundles`` groups can reach this share of all bytes
    large = F.col("size") * bundles >= F.lit(total)
    entries = groups.groupBy(F.when(large, F.col("_text")).otherwise(bundle).alias("entry")).agg(F.sum("size").alias("size"))
    placed = longest_first({row["entry"]: row["size"] for row in entries.collect()}, shards)
    schedule = F.broadcast(spark.createDataFrame(list(placed.items()), "_entry string, _shard int"))
    single = schedule.select(F.col("_entry").alias("_text"), F.col("_shard").alias("_own"))
    placed_rows = (
        slim.withColumn("_entry", bundle)
        .join(single, "_text", "left")
        .join(schedule, "_entry", "left")
        .withColumn("shard", F.coalesce("_own", "_shard"))
    )
    # number the rows of a shard in parts, so that no task needs a whole shard
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows >> 20)
    placed_rows = placed_rows.withColumn("_part", F.pmod(F.xxhash64(id_col, "text_crc32"), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed_rows.groupBy("shard", "_part").count()
        .select("shard", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    )
    inside = Window.partitionBy("shard", "_part").orderBy(id_col, "text_crc32", "size")
    return (
        placed_rows.withColumn("_row", F.row_number().over(inside))
        .join(offsets, ["shard", "_part"])
        .select(id_col, "size", "text_crc32", "shard", (F.col("_before") + F.col("_row") - 1).alias("slot"))
    )

"""Exact quantiles with linear interpolation, without putting a group in one task.

Equal values of a group are counted first, so a value that fills most of a group
is one row. The counted values are range-partitioned by (group keys, value), so a
large group is spread over many tasks in value order, and written once: ranks and
offsets have to see the same partitions. The last rank of a value is the running
count in its partition plus that of the group's earlier partitions. A quantile
interpolates between the values at ranks around position (n - 1) * q.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    qs: dict[str, float],
    partitions: int | None = None,
) -> DataFrame:
    """``keys``, ``n`` and one column per named quantile of ``value`` (nulls skipped)."""
    keys = list(keys)
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    values = rows.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    ranged = materialize(values.repartitionByRange(parts, *keys, "_v").withColumn("_pid", F.spark_partition_id()))
    in_part = Window.partitionBy("_pid", *keys).orderBy("_v")
    ranked = ranged.withColumn("_local", F.sum("_c").over(in_part))
    counts = ranged.groupBy(*keys, "_pid").agg(F.sum("_c").alias("_c"))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *keys, "_pid",
        F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_off"),
        F.sum("_c").over(Window.partitionBy(*keys)).alias("_n"),
    )
    ranked = ranked.join(offsets, [*keys, "_pid"]).withColumn("_last", F.col("_off") + F.col("_local"))
    pos = {name: (F.col("_n") - 1) * F.lit(q) for name, q in qs.items()}
    lo = {name: F.floor(p) + 1 for name, p in pos.items()}
    hi = {name: F.ceil(p) + 1 for name, p in pos.items()}
    holds = lambda rank: (rank <= F.col("_last")) & (rank > F.col("_last") - F.col("_c"))
    wanted = None
    for name in qs:
        c = holds(lo[name]) | holds(hi[name])
        wanted = c if wanted is None else (wanted | c)
    picked = ranked.where(wanted)
    aggs = [F.first("_n").alias("n")]
    for name in qs:
        aggs.append(F.max(F.when(holds(lo[name]), F.col("_v"))).alias(f"_lo_{name}"))
        aggs.append(F.max(F.when(holds(hi[name]), F.col("_v"))).alias(f"_hi_{name}"))
        aggs.append(F.first(pos[name] - F.floor(pos[name])).alias(f"_fr_{name}"))
    g = picked.groupBy(*keys).agg(*aggs)
    out = [
        (F.col(f"_lo_{name}") + F.col(f"_fr_{name}") * (F.col(f"_hi_{name}") - F.col(f"_lo_{name}"))).alias(name)
        for name in qs
    ]
    return g.select(*keys, F.col("n").cast("bigint").alias("n"), *out)

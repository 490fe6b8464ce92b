"""General-purpose grouping helpers: constant projections, first value per key,
key-sorted output and per-group sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.formatting import concat_layout

#: Rows that one task counts copies of, on average.
DEALT_ROWS = 1 << 17


def project_constant(df: DataFrame, **literals) -> DataFrame:
    """Add one literal column per keyword argument."""
    for name, value in literals.items():
        df = df.withColumn(name, F.lit(value))
    return df


def first_value_per_key(
    df: DataFrame, key: str, value: str, marker: int = 10
) -> DataFrame:
    """``label`` = key joined to the group's first value, and a constant ``marker``.

    "First" is the smallest value, so the result does not depend on row order.
    An empty input gives no rows.
    """
    g = df.groupBy(key).agg(F.min(value).alias("_v"))
    return g.select(
        concat_layout(F.col(key), F.col("_v")).alias("label"),
        F.lit(marker).cast("int").alias("marker"),
    )


def sort_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Ascending order by the given keys (text by code point, numbers by value)."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def count_copies(df: DataFrame, count_col: str) -> DataFrame:
    """One row per distinct row (nulls equal), with the number of copies.

    Rows are dealt by their values before any are counted, to a number of tasks that
    grows with the table. Counted where they are read, all different rows of a file
    split would be in memory at once.
    """
    dealt = df.repartition(1 + df.count() // DEALT_ROWS, *df.columns)
    return dealt.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))


def sample_within(df: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    Every row gets the same chance whatever its group, so each group (for
    example each flow) is sampled at the same rate. A hash of the seed, the row and
    the number of its copy decides, so the same rows give the same sample however
    the table is stored.
    """
    columns = df.columns
    lines = count_copies(df, "_copies")
    copy = lines.select(*columns, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    draw = F.pmod(F.xxhash64(F.lit(seed), *columns, "_copy"), F.lit(1 << 52)) / float(1 << 52)
    return copy.where(draw < fraction).select(*columns)

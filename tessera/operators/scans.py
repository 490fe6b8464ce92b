"""Ordered running sums that do not put a whole group into one task.

Files are ordered line by line, and several jobs need a prefix over that
order: the record a FASTA line belongs to is the number of header lines at or
before it, and a line's offset inside its record is the total length of the
lines before it. A plain window partitioned by file would send every line of a
file (or every line of a huge record) to one task.

``running_sum`` splits each group into chunks of ``chunk_size`` consecutive
order values. Rows are summed within their chunk by a window over that bounded
chunk; chunk totals (one row per chunk) get an exclusive prefix per group; and
the two are added. Only the small chunk-total table is ordered per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 16


def running_sums(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    values: dict[str, Column],
    chunk_size: int = DEFAULT_CHUNK,
    then: str | None = None,
) -> DataFrame:
    """Add one column per entry of ``values``: the sum of that value over rows
    of the same group whose ``order`` is at or before this row's (ties
    included, unless the column ``then`` puts them in order). All sums share
    one pass: one chunk window, one chunk-total aggregate and one join."""
    group = list(group)
    chunk = "_rs_chunk"
    names = list(values)
    d = df.withColumn(chunk, F.floor(F.col(order) / F.lit(chunk_size)).cast("bigint"))
    for i, name in enumerate(names):
        d = d.withColumn(f"_rs_v{i}", F.coalesce(values[name].cast("bigint"), F.lit(0).cast("bigint")))
    in_chunk = Window.partitionBy(*group, chunk).orderBy(order)
    if then:
        in_chunk = in_chunk.orderBy(order, then).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for i in range(len(names)):
        d = d.withColumn(f"_rs_in{i}", F.sum(f"_rs_v{i}").over(in_chunk))
    totals = d.groupBy(*group, chunk).agg(
        *[F.sum(f"_rs_v{i}").alias(f"_rs_t{i}") for i in range(len(names))]
    )
    before = Window.partitionBy(*group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group, chunk,
        *[F.coalesce(F.sum(f"_rs_t{i}").over(before), F.lit(0)).alias(f"_rs_o{i}") for i in range(len(names))],
    )
    joined = d.join(offsets, on=[*group, chunk], how="inner")
    for i, name in enumerate(names):
        joined = joined.withColumn(name, F.col(f"_rs_o{i}") + F.col(f"_rs_in{i}"))
    helpers = [chunk] + [f"_rs_{k}{i}" for i in range(len(names)) for k in ("v", "in", "o")]
    return joined.drop(*helpers)


def running_sum(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    value: Column | str,
    out: str,
    chunk_size: int = DEFAULT_CHUNK,
    then: str | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same group whose
    ``order`` is at or before this row's (ties included, unless the column
    ``then`` puts them in order)."""
    value = F.col(value) if isinstance(value, str) else value
    return running_sums(df, group, order, {out: value}, chunk_size, then)


def sums_since(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    flag: str,
    number: str,
    values: dict[str, Column],
    chunk_size: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Add ``number``, the flagged rows of the group up to this one, and one
    column per entry of ``values``: the sum of that (non-negative) value over
    the rows from the last flagged row on, this row left out. ``order`` is
    unique in a group.

    Each chunk passes on its totals and what stood before its last flagged row,
    so a row learns where its section began without a join to the flagged rows.
    """
    group, chunk, names = list(group), "_ss_chunk", list(values)
    d = df.withColumn(chunk, F.floor(F.col(order) / F.lit(chunk_size)).cast("bigint"))
    d = d.select("*", *[F.coalesce(values[n].cast("bigint"), F.lit(0)).alias(f"_ss_v{i}") for i, n in enumerate(names)])
    here = Window.partitionBy(*group, chunk).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.select(
        "*", F.sum(F.col(flag).cast("bigint")).over(here).alias("_ss_n"),
        *[F.sum(f"_ss_v{i}").over(here).alias(f"_ss_in{i}") for i in range(len(names))],
    )
    at_flag = lambda i: F.when(F.col(flag), F.col(f"_ss_in{i}") - F.col(f"_ss_v{i}"))
    d = d.select("*", *[F.max(at_flag(i)).over(here).alias(f"_ss_at{i}") for i in range(len(names))])
    ends = d.groupBy(*group, chunk).agg(
        F.max("_ss_n").alias("n"),
        *[F.max(f"_ss_{k}{i}").alias(f"{k}{i}") for i in range(len(names)) for k in ("in", "at")],
    )
    before = Window.partitionBy(*group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    ends = ends.select(
        *group, chunk, so_far("n").alias("_ss_before"),
        *[so_far(f"in{i}").alias(f"_ss_p{i}") for i in range(len(names))], *[f"at{i}" for i in range(len(names))],
    )
    ends = ends.select(
        *group, chunk, "_ss_before", *[f"_ss_p{i}" for i in range(len(names))],
        *[F.max(F.col(f"_ss_p{i}") + F.col(f"at{i}")).over(before).alias(f"_ss_q{i}") for i in range(len(names))],
    )

    def since(i: int) -> Column:
        p = F.col(f"_ss_p{i}")
        return p + F.col(f"_ss_in{i}") - F.col(f"_ss_v{i}") - F.coalesce(p + F.col(f"_ss_at{i}"), F.col(f"_ss_q{i}"), F.lit(0))

    return d.join(ends, [*group, chunk]).select(
        *df.columns, (F.col("_ss_before") + F.col("_ss_n")).alias(number), *[since(i).alias(n) for i, n in enumerate(names)]
    )

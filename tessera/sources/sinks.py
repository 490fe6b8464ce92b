"""Writers of results: key<TAB>value text folders and Parquet tables.

``write_key_value`` writes lines sorted by key across the part files of a
new folder (range-partitioned, so no single task sorts everything) and fails
when the folder exists, so a rerun never silently mixes two results. Pass
``single_file=True`` only for small results that must be one file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.formatting import key_value_line


def write_key_value(
    df: DataFrame,
    path: str,
    key: Column | str,
    value: Column | str,
    sort_by: Sequence[Column | str] | None = None,
    single_file: bool = False,
    mode: str = "errorifexists",
) -> None:
    """Write ``key<TAB>value`` lines, ascending by ``sort_by`` (default: the key)."""
    key_c = F.col(key) if isinstance(key, str) else key
    order = [F.col(c) if isinstance(c, str) else c for c in (sort_by or [key_c])]
    out = df.select(*[o.alias(f"_s{i}") for i, o in enumerate(order)], key_value_line(key_c, value).alias("value"))
    out = out.orderBy(*[F.col(f"_s{i}").asc_nulls_first() for i in range(len(order))])
    if single_file:
        out = out.coalesce(1)
    out.select("value").write.mode(mode).text(path)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
) -> None:
    """Write a Parquet table, optionally partitioned by columns."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_keyed_table(df: DataFrame, path: str, key: str, mode: str = "errorifexists") -> None:
    """Write a table range-partitioned and sorted by ``key``, so a lookup of a
    few keys reads few files and Parquet row-group statistics skip the rest."""
    df.repartitionByRange(key).sortWithinPartitions(key).write.mode(mode).parquet(path)

"""Plain-text and key<TAB>value readers.

``scan_text`` reads files line by line. ``parse_key_value`` splits stored
``key<TAB>value`` output lines, so one job's output folder can feed the next
job; ``scan_key_value`` does both for a folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def scan_text(spark: SparkSession, path: str, with_file: bool = False) -> DataFrame:
    """One row per line of a file or folder of text files: ``value``.

    With ``with_file`` the source path is kept as ``file_name``.
    """
    df = spark.read.text(path)
    if with_file:
        df = df.withColumn("file_name", F.col("_metadata.file_path"))
    return df


def scan_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files with their exact 1-based position: ``file_name``,
    ``line_no``, ``value``.

    A large file is read as several splits in parallel. Each split's lines
    arrive together and in order, so a line's number is the count of lines in
    the earlier splits of its file (a prefix over the few splits per file)
    plus its position within its split. Row ids depend only on the file
    listing and split size, so every branch of the plan sees the same ids.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        "value",
    )
    splits = raw.groupBy("file_name", "_block").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return raw.join(splits, ["file_name", "_block"]).select(
        "file_name",
        (F.col("_before") + F.col("_row") - F.col("_first") + 1).alias("line_no"),
        "value",
    )


def drop_trailing_cr(c: Column | str) -> Column:
    """Remove one carriage return at the end of a line."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, "\r\\z", "")


def parse_key_value(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Split ``line_col`` at its first tab into ``key`` and ``value``.

    One trailing CR is dropped first. A line without a tab gives the whole
    line as ``key`` and a null ``value``; the value keeps any further tabs.
    """
    line = drop_trailing_cr(line_col)
    pos = F.instr(line, "\t")
    key = F.substring_index(line, "\t", 1)
    value = F.when(pos > 0, F.substr(line, pos + F.lit(1)))
    return df.withColumn("key", key).withColumn("value", value)


def scan_key_value(spark: SparkSession, path: str) -> DataFrame:
    """Read a key<TAB>value output folder: ``key``, ``value`` and its ``file_name``."""
    df = scan_text(spark, path, with_file=True).withColumnRenamed("value", "line")
    return parse_key_value(df, "line").drop("line")

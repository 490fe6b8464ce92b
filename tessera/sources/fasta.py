"""FASTA file readers.

``scan_fasta`` gives the sequence lines of FASTA files (headers dropped),
enough for symbol counts and entropy. ``scan_fasta_lines`` keeps every line
with its file and exact line number, which record-level jobs need to tell
which record a line belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.text import scan_numbered_lines


def scan_fasta(spark: SparkSession, path: str) -> DataFrame:
    """``sequence``: every line of the FASTA files that is not a '>' header."""
    lines = spark.read.text(path)
    return lines.where(~F.col("value").startswith(">")).select(F.col("value").alias("sequence"))


def scan_fasta_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_id``, ``file_name``, ``line_no``, ``value`` for every line of the files."""
    lines = scan_numbered_lines(spark, path)
    line_id = F.xxhash64("file_name", "line_no")
    return lines.select(line_id.alias("line_id"), "file_name", "line_no", "value")

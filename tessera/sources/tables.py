"""Readers for the Parquet tables the jobs start from.

Each table is one Parquet file or folder named ``{name}.parquet`` inside a
tables folder. Reading goes through ``spark.read.parquet`` so column pruning
and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of text files: line_id, file_name, line_no, value."""
    return read_table(spark, tables_dir, "text_lines")


def trade_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commodity-trade extract lines, all ten data fields as text."""
    return read_table(spark, tables_dir, "trade_records")


def fire_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest-fire weather readings, with reading_id and load time."""
    return read_table(spark, tables_dir, "fire_readings")


def fasta_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of FASTA files: line_id, file_name, line_no, value."""
    return read_table(spark, tables_dir, "fasta_lines")


def word_count_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of stored word-count output files: shard_file, line_no, line."""
    return read_table(spark, tables_dir, "word_count_shards")


def temp_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored per-batch (total, n) temperature states per month."""
    return read_table(spark, tables_dir, "temp_partials")

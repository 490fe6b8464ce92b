"""Readers for the delimited fire-weather and trade extracts.

Both formats are read with a fixed schema, quoting off and no inference, so a
comma inside a commodity description or an apostrophe in a country name is
plain text. Trade fields stay text; each query parses the numbers it needs
under its own grammar (see :mod:`tessera.functions.numbers`).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIRE_SCHEMA = T.StructType([
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("month", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("ffmc", T.DoubleType()),
    T.StructField("dmc", T.DoubleType()),
    T.StructField("dc", T.DoubleType()),
    T.StructField("isi", T.DoubleType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("rh", T.IntegerType()),
    T.StructField("wind", T.DoubleType()),
    T.StructField("rain", T.DoubleType()),
    T.StructField("area", T.DoubleType()),
])

# The ten semicolon-separated fields of a trade extract line, in file order.
TRADE_FIELDS = [
    "country_or_area", "year", "comm_code", "commodity", "flow",
    "trade_usd", "weight_kg", "quantity_name", "quantity", "category",
]
TRADE_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in TRADE_FIELDS])


def scan_fires(spark: SparkSession, path: str, mode: str = "FAILFAST") -> DataFrame:
    """Read headerless comma-separated fire readings with the 13-field schema."""
    return spark.read.csv(path, schema=FIRE_SCHEMA, sep=",", quote="", header=False, mode=mode)


def project_fields(
    df: DataFrame, col: str, sep: str, names: list[str], positions: list[int] | None = None
) -> DataFrame:
    """Split a text column on a literal separator and pick fields by position.

    Blank fields stay empty strings; positions past the end of a short line
    are null. No quoting is applied.
    """
    parts = F.split(F.col(col), re.escape(sep), -1)
    positions = positions if positions is not None else list(range(len(names)))
    return df.select(
        *[F.try_element_at(parts, F.lit(p + 1)).alias(n) for n, p in zip(names, positions)],
        *[c for c in df.columns if c != col],
    )


def scan_trade(
    spark: SparkSession, path: str, header: bool = False, with_source: bool = False
) -> DataFrame:
    """Read semicolon-separated trade extracts as ten text fields.

    Lines are split by position, so a blank field stays an empty string and a
    truncated line has nulls in its missing trailing fields. A trailing CR is
    dropped. With ``header`` the header lines (whose year field is the text
    'year') are removed; without it they stay, as the raw files hold them.
    With ``with_source`` each row also gets its file (``source_file``) and the
    file's modification time (``loaded_at``).
    """
    raw = spark.read.text(path)
    extra = []
    if with_source:
        extra = [
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_modification_time").alias("loaded_at"),
        ]
    lines = raw.select(F.regexp_replace("value", "\r\\z", "").alias("value"), *extra)
    rows = project_fields(lines, "value", ";", TRADE_FIELDS)
    if header:
        rows = rows.where(F.coalesce(F.col("year") != F.lit("year"), F.lit(True)))
    return rows

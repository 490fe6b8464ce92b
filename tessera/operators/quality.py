"""Validation, typing, de-duplication and audits of raw loads.

A typed load splits its input into a typed table of valid rows and a
quarantine of invalid rows with a reason; both come from one scan, and the
counts always add up to the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import numbers as num
from tessera.operators.aggregates import count_copies
from tessera.operators.weather import MONTHS

TRADE_COLUMNS = [
    "country_or_area", "year", "comm_code", "commodity", "flow", "trade_usd",
    "weight_kg", "quantity_name", "quantity", "category", "source_file", "loaded_at",
]


def trade_row_reason(trade: DataFrame) -> Column:
    """Why a non-header trade line is invalid, or null when it is valid."""
    return (
        F.when(~F.coalesce(F.col("year").rlike(num.FOUR_DIGIT_YEAR), F.lit(False)), F.lit("bad_year"))
        .when(~num.is_readable_number("trade_usd"), F.lit("bad_trade_usd"))
    )


def trade_with_reason(trade: DataFrame) -> DataFrame:
    """Non-header trade lines with their ``reason`` column (null when valid)."""
    body = trade.where(F.coalesce(F.col("year") != F.lit("year"), F.lit(True)))
    return body.withColumn("reason", trade_row_reason(body))


def typed_trade(checked: DataFrame) -> DataFrame:
    """Valid rows of :func:`trade_with_reason`, with year, value, weight and
    quantity typed; unreadable weights and quantities become null."""
    return checked.where(F.col("reason").isNull()).select(
        "country_or_area",
        F.col("year").cast("int").alias("year"),
        "comm_code", "commodity", "flow",
        num.readable_number("trade_usd").alias("trade_usd"),
        num.readable_number("weight_kg").alias("weight_kg"),
        "quantity_name",
        num.readable_number("quantity").alias("quantity"),
        "category", "source_file", "loaded_at",
    )


def trade_quarantine(checked: DataFrame) -> DataFrame:
    """Invalid rows of :func:`trade_with_reason`, unchanged, with their reason."""
    return checked.where(F.col("reason").isNotNull())


def trade_typed_load(trade: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed table, quarantine) of raw trade lines; header lines are dropped."""
    checked = trade_with_reason(trade)
    return typed_trade(checked), trade_quarantine(checked)


def exact_dedup(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """One row per distinct row (nulls equal), with the number of copies."""
    return count_copies(df, count_col)


def number_check(trade: DataFrame, fields: tuple[str, ...] = ("trade_usd", "weight_kg", "quantity")) -> DataFrame:
    """``field``, ``kind``, ``n``: how many rows hold each kind of number text."""
    body = trade.where(F.coalesce(F.col("year") != F.lit("year"), F.lit(True)))

    def kind(c: str) -> Column:
        v = F.col(c)
        return (
            F.when(v.isNull(), F.lit("null"))
            .when(v == F.lit(""), F.lit("blank"))
            .when(num.is_plain_decimal(v), F.lit("plain"))
            .when(num.is_readable_number(v), F.lit("other_number"))
            .otherwise(F.lit("bad"))
        )

    pairs = body.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("field"), kind(c).alias("kind")) for c in fields]))
        .alias("p")
    )
    return pairs.groupBy(F.col("p.field").alias("field"), F.col("p.kind").alias("kind")).agg(
        F.count(F.lit(1)).alias("n")
    )


def load_audit(trade: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per extract file: lines, header lines, repeated lines, bad values and late loads.

    Copies of a line are counted first, then lines per file and load time. All
    else, the late lines included, follows from that small table.
    """
    is_header = F.coalesce(F.col("year") == F.lit("year"), F.lit(False))
    per_line = trade.groupBy(*TRADE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    total = lambda which: F.sum(F.when(which, F.col("copies")).otherwise(0))
    per_load = per_line.groupBy("source_file", "loaded_at").agg(
        F.sum("copies").alias("lines"),
        total(is_header).alias("header_lines"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_lines"),
        total(~is_header & ~num.is_plain_decimal("trade_usd")).alias("bad_trade_usd"),
    )
    per_load = per_load.withColumn("first_loaded", F.min("loaded_at").over(Window.partitionBy("source_file")))
    late = F.col("loaded_at") > F.col("first_loaded") + F.expr(f"INTERVAL {late_after_hours} HOURS")
    return per_load.groupBy("source_file").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("lines", "header_lines", "repeated_lines", "bad_trade_usd")],
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
        F.sum(F.when(late, F.col("lines")).otherwise(0)).cast("bigint").alias("late_lines"),
    )


FIRE_COLUMNS = [
    "reading_id", "x", "y", "month", "day", "ffmc", "dmc", "dc", "isi",
    "temp", "rh", "wind", "rain", "area", "loaded_at",
]


def fire_reason() -> Column:
    """Why a reading is unusable by the weather jobs, or null when it is valid."""
    return (
        F.when(~F.coalesce(F.col("month").isin(*MONTHS), F.lit(False)), F.lit("bad_month"))
        .when(F.col("temp").isNull() | F.isnan("temp"), F.lit("bad_temp"))
        .when(F.col("wind").isNull(), F.lit("bad_wind"))
    )


def one_per_reading(readings: DataFrame) -> DataFrame:
    """One row per reading_id; resent readings repeat their id with equal values."""
    return readings.dropDuplicates(["reading_id"])


def fire_typed_load(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid readings, quarantine): one row per reading_id either way."""
    checked = one_per_reading(readings).withColumn("reason", fire_reason())
    valid = checked.where(F.col("reason").isNull()).select(*FIRE_COLUMNS)
    quarantine = checked.where(F.col("reason").isNotNull())
    return valid, quarantine


def late_loads(trade: DataFrame, limit_hours: int = 24) -> DataFrame:
    """Per extract file and number of days late: ``first_loaded``, ``lines`` loaded
    more than ``limit_hours`` after the file's first line, and ``still_late``, the
    lines that a limit of that many days would still lose."""
    loads = trade.groupBy("source_file", "loaded_at").agg(F.count(F.lit(1)).alias("n"))
    loads = loads.withColumn("first_loaded", F.min("loaded_at").over(Window.partitionBy("source_file")))
    late = F.unix_micros("loaded_at") - F.unix_micros("first_loaded")
    days = F.ceil(late / F.lit(86_400_000_000)).cast("int")
    per_day = (
        loads.where(late > limit_hours * 3_600_000_000)
        .groupBy("source_file", days.alias("days_late"), "first_loaded").agg(F.sum("n").alias("lines"))
    )
    later = Window.partitionBy("source_file").orderBy(F.desc("days_late")).rowsBetween(Window.unboundedPreceding, -1)
    return per_day.select("source_file", "days_late", "first_loaded", "lines", F.coalesce(F.sum("lines").over(later), F.lit(0)).alias("still_late"))


def identical_readings(readings: DataFrame) -> DataFrame:
    """``reading_id``, ``original_id``, ``readings`` of readings whose weather fields
    all equal those of another id; the original is the smallest such id."""
    fields = [c for c in FIRE_COLUMNS if c not in ("reading_id", "loaded_at")]
    alike = Window.partitionBy(*fields)
    return (
        one_per_reading(readings)
        .select("reading_id", F.min("reading_id").over(alike).alias("original_id"), F.count(F.lit(1)).over(alike).alias("readings"))
        .where("readings > 1")
    )

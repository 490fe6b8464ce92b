"""End-to-end file jobs: read raw files, compute, write result folders.

These are the batch jobs as a cluster runs them: each reads text, CSV,
FASTA or key/value files from an input path, runs one operator and writes a
new output folder (failing if it already exists). Paths may be local, HDFS or
object-store URIs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import formatting as fmt
from tessera.functions import numbers as num
from tessera.operators import exports, quality, sequence, trade, weather, words
from tessera.operators.aggregates import first_value_per_key
from tessera.session import materialize
from tessera.sources.delimited import scan_fires, scan_trade
from tessera.sources.sinks import write_key_value, write_keyed_table, write_table
from tessera.sources.text import scan_key_value, scan_numbered_lines, scan_text

# ---------------------------------------------------------------- text


def run_word_count(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Word count of text files; writes ``word<TAB>n`` sorted by word."""
    counts = words.word_count(scan_text(spark, input_path))
    write_key_value(counts, output_path, "word", "n")
    return counts


def run_word_length_histogram(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Word-length histogram of text files; writes ``word_len<TAB>n`` by length."""
    hist = words.word_length_histogram(scan_text(spark, input_path))
    write_key_value(hist, output_path, "word_len", "n")
    return hist


def run_smoke_label(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Writes ``Big Data eh legal<TAB>10`` when the input has a line."""
    lines = scan_text(spark, input_path).select(
        F.lit("Big Data").alias("k"), F.lit(" eh legal").alias("v")
    )
    out = first_value_per_key(lines, "k", "v", marker=10)
    write_key_value(out, output_path, "label", "marker", single_file=True)
    return out


def run_shard_merge(
    spark: SparkSession, input_path: str, output_path: str, invalid_path: str
) -> DataFrame:
    """Merge stored word-count folders; invalid lines go to ``invalid_path``."""
    lines = scan_numbered_lines(spark, input_path)
    shards = lines.select(F.col("file_name").alias("shard_file"), "line_no", F.col("value").alias("line"))
    merged = words.merge_word_counts(shards)
    write_key_value(merged, output_path, "word", "n")
    write_table(words.invalid_count_lines(shards), invalid_path)
    return merged


def run_shard_merge_table(
    spark: SparkSession, shards: DataFrame, output_path: str, invalid_path: str
) -> DataFrame:
    """Merge a table of stored count lines (``shard_file``, ``line_no``, ``line``)."""
    merged = words.merge_word_counts(shards)
    write_key_value(merged, output_path, "word", "n")
    write_table(words.invalid_count_lines(shards), invalid_path)
    return merged


def run_inverted_index(spark: SparkSession, lines: DataFrame, output_path: str) -> None:
    """Write the word index as a table range-partitioned and sorted by word."""
    write_keyed_table(words.inverted_index(lines), output_path, "word")


# ---------------------------------------------------------------- fire weather


def run_fire_mean_temperature(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Mean temperature of a headerless fire CSV; writes ``media<TAB>avg_temp``."""
    mean = weather.mean_temperature(scan_fires(spark, input_path))
    write_key_value(mean, output_path, "label", "avg_temp", single_file=True)
    return mean


def run_fire_monthly_maxima(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Monthly maxima; writes ``month<TAB>temperatura={t}, vento={w}`` by month."""
    maxima = weather.monthly_maxima(scan_fires(spark, input_path))
    write_key_value(maxima, output_path, "month", fmt.weather_layout("max_temp", "max_wind"))
    return maxima


def run_fire_typed_load(
    spark: SparkSession, readings: DataFrame, output_path: str, quarantine_path: str
) -> DataFrame:
    """Write validated readings and the quarantine of unusable ones."""
    valid, quarantine = quality.fire_typed_load(readings)
    write_table(quarantine.select("reading_id", "reason", *[c for c in quality.FIRE_COLUMNS if c != "reading_id"]),
                quarantine_path)
    write_table(valid, output_path)
    return valid


# ---------------------------------------------------------------- trade


def run_trade_country_count(
    spark: SparkSession, input_path: str, output_path: str, country: str = "Brazil", header: bool = False
) -> DataFrame:
    out = trade.country_count(scan_trade(spark, input_path, header=header), country)
    write_key_value(out, output_path, "country", "n", single_file=True)
    return out


def run_trade_count_per_year(
    spark: SparkSession, input_path: str, output_path: str, header: bool = False
) -> DataFrame:
    out = trade.count_per_year(scan_trade(spark, input_path, header=header))
    write_key_value(out, output_path, "year", "n")
    return out


def run_trade_mean_value_per_year(
    spark: SparkSession, input_path: str, output_path: str, header: bool = False
) -> DataFrame:
    """Mean trade value per year; writes ``year<TAB>mean`` by year."""
    out = trade.mean_value_per_year(scan_trade(spark, input_path, header=header))
    write_key_value(out, output_path, "year", "avg_trade_usd")
    return out


def run_trade_count_per_flow_year(
    spark: SparkSession, input_path: str, output_path: str, header: bool = False
) -> DataFrame:
    out = trade.count_per_flow_year(scan_trade(spark, input_path, header=header))
    write_key_value(out, output_path, fmt.pair_layout("flow", "year"), "n", sort_by=["flow", "year"])
    return out


def run_trade_top_commodity_per_flow(
    spark: SparkSession, input_path: str, output_path: str, year: str = "2016", header: bool = False
) -> DataFrame:
    out = trade.top_commodity_per_flow(scan_trade(spark, input_path, header=header), year)
    write_key_value(out, output_path, "flow", fmt.pair_layout("quantity", "comm_code"))
    return out


def run_trade_max_value(
    spark: SparkSession, input_path: str, output_path: str, header: bool = False
) -> DataFrame:
    out = trade.max_value_per_unit_year(scan_trade(spark, input_path, header=header))
    write_key_value(
        out, output_path, fmt.pair_layout("quantity_name", "year"), "max_trade_usd",
        sort_by=["quantity_name", "year"],
    )
    return out


def run_trade_mean_unit_price(
    spark: SparkSession, input_path: str, output_path: str,
    flow: str = "Export", country: str = "Brazil", header: bool = False,
) -> tuple[DataFrame, int]:
    """Mean unit price with the four-line key layout; returns the result and
    the number of rows left out for unreadable numbers."""
    rows = scan_trade(spark, input_path, header=header)
    out = trade.mean_unit_price(rows, flow, country)
    left_out = trade.unreadable_count(rows, flow, country).first()["left_out"]
    write_key_value(
        out, output_path, fmt.triple_layout("year", "category", "quantity_name"), "avg_unit_price",
        sort_by=["year", "category", "quantity_name"],
    )
    return out, int(left_out)


def trade_reports(rows: DataFrame, year: str = "2016", flow: str = "Export", country: str = "Brazil") -> DataFrame:
    """Every line of the trade reports: ``report``, ``key1`` to ``key3``, ``value`` and,
    for the top commodities, ``comm_code``.

    The rows are read once and added up by the keys of all reports together; each report
    follows from these sums, which are as many as there are units, flows and years.
    """
    own = F.coalesce(F.col("country_or_area") == country, F.lit(False))
    priced = own & F.coalesce((F.col("flow") == flow) & F.col("category").isNotNull(), F.lit(False))
    usd, quantity = num.plain_decimal("trade_usd"), num.plain_decimal("quantity")
    price = lambda on_zero: F.when(priced, num.unit_price(num.readable_number("trade_usd"), num.readable_or_zero("quantity"), on_zero))
    keyed = rows.select(
        "year", "flow", "quantity_name", own.alias("own"), priced.alias("priced"), F.when(priced, F.col("category")).alias("category"),
        usd.alias("usd"), price("ieee").alias("price"), price("skip").alias("price_skip"),
        F.when((F.col("year") == year) & quantity.isNotNull(), F.struct((-quantity).alias("less"), "comm_code")).alias("top"),
    )
    both = lambda value: F.struct(F.sum(value).alias("sum"), F.count(value).alias("n"))
    parts = materialize(keyed.groupBy("year", "flow", "quantity_name", "own", "priced", "category").agg(
        F.count(F.lit(1)).alias("n"), F.max("usd").alias("most"), F.min("top").alias("top"), *(both(c).alias(c) for c in ("usd", "price", "price_skip")),
    ))

    def report(name: str, keys: list[Column | str], value: Column, found: Column | bool = True, code: Column | None = None) -> DataFrame:
        own_keys = [(F.col(k) if isinstance(k, str) else k).alias(f"k{i}") for i, k in enumerate(keys)]
        sums = parts.where(found).groupBy(*own_keys).agg(value.cast("double").alias("value"), (F.lit(None).cast("string") if code is None else code).alias("comm_code"))
        named = [F.coalesce(f"k{i}", F.lit("")) if i < len(keys) else F.lit("") for i in range(3)]
        return sums.select(F.lit(name).alias("report"), *(c.alias(f"key{i + 1}") for i, c in enumerate(named)), "value", "comm_code")

    line, prices = F.col("year") != "year", ["year", "category", "quantity_name"]
    lines, mean, top = F.sum("n"), lambda c: F.sum(f"{c}.sum") / F.sum(f"{c}.n"), F.min("top")
    return reduce(DataFrame.unionAll, [
        report("ex1", [F.lit(country)], lines, line & F.col("own")),
        report("ex2", ["year"], lines, line),
        report("exe3", ["flow"], -top["less"], F.col("top").isNotNull(), top["comm_code"]),
        report("exe4", ["year"], mean("usd"), F.col("usd.n") > 0),
        report("exe5", prices, mean("price"), F.col("priced") & (F.col("price.n") > 0)),
        report("exe5_skip", prices, mean("price_skip"), F.col("priced") & (F.col("price_skip.n") > 0)),
        report("exe6", ["quantity_name", "year"], F.max("most"), F.col("most").isNotNull()),
        report("exe7", ["flow", "year"], lines, line),
    ])


def run_trade_reports(rows: DataFrame, output_path: str) -> DataFrame:
    """Compute all trade reports once and write each as sorted ``key<TAB>value``
    lines to a folder of its own name under ``output_path``."""
    lines = materialize(trade_reports(rows))
    count, pair, triple = F.col("value").cast("bigint"), fmt.pair_layout("key1", "key2"), fmt.triple_layout("key1", "key2", "key3")
    layouts = {
        "ex1": ("key1", count), "ex2": ("key1", count), "exe3": ("key1", fmt.pair_layout("value", "comm_code")), "exe4": ("key1", "value"),
        "exe5": (triple, "value"), "exe5_skip": (triple, "value"), "exe6": (pair, "value"), "exe7": (pair, count),
    }
    for report, (key, value) in layouts.items():
        write_key_value(lines.where(F.col("report") == report), f"{output_path}/{report}", key, value, sort_by=["key1", "key2", "key3"])
    return lines


def run_commodity_lookup(rows: DataFrame, output_path: str) -> DataFrame:
    """Write the usual description, category and unit of every commodity code as
    a table sorted by code, for other jobs to join."""
    write_keyed_table(exports.commodity_lookup(rows), output_path, "comm_code")
    return rows.sparkSession.read.parquet(output_path)


def run_trade_typed_load(
    spark: SparkSession, input_path: str, output_path: str, quarantine_path: str, header: bool = False
) -> DataFrame:
    """Read ten-field extracts, write the typed table and the quarantine."""
    raw = scan_trade(spark, input_path, header=header, with_source=True)
    checked = quality.trade_with_reason(raw)
    write_table(quality.trade_quarantine(checked), quarantine_path)
    typed = quality.typed_trade(checked)
    write_table(typed, output_path, partition_by=["year"])
    return typed


# ---------------------------------------------------------------- sequences


def run_fasta_base_counts(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Stage one of the entropy job: writes ``base<TAB>n``."""
    lines = scan_text(spark, input_path)
    counts = sequence.base_counts(lines)
    write_key_value(counts, output_path, "base", "n")
    return counts


def run_fasta_entropy(
    spark: SparkSession, input_path: str, counts_path: str, output_path: str
) -> DataFrame:
    """Both entropy stages: counts to ``counts_path``, read back, and
    ``base<TAB>bits`` to ``output_path``."""
    run_fasta_base_counts(spark, input_path, counts_path)
    stored = scan_key_value(spark, counts_path).select(
        F.col("key").alias("base"), F.col("value").cast("bigint").alias("n")
    )
    entropy = sequence.entropy_from_counts(stored)
    write_key_value(entropy, output_path, "base", "bits")
    return entropy


def run_fasta_records_from_files(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Read FASTA files with exact line numbers and write the records table."""
    from tessera.sources.fasta import scan_fasta_lines

    return run_fasta_records_table(spark, scan_fasta_lines(spark, input_path), output_path)


def run_fasta_records_table(spark: SparkSession, lines: DataFrame, output_path: str) -> DataFrame:
    """Write one row per FASTA record with its id, description and sequence."""
    records = sequence.records_table(lines)
    write_table(records, output_path)
    return records

"""Commodity-trade statistics over raw extract lines.

Input is a DataFrame of trade lines whose ten data fields are text
(``country_or_area``, ``year``, ``comm_code``, ``commodity``, ``flow``,
``trade_usd``, ``weight_kg``, ``quantity_name``, ``quantity``,
``category``). Keys are compared as exact text: 'Brazil', 'brazil' and
'Brazil ' are different countries, and '010121' differs from '10121'. Each
query parses the numbers it needs with one of the grammars of
:mod:`tessera.functions.numbers`, so bad fields drop rows instead of failing
the job.

Every query here is a filter, a projection and a hash aggregate; Spark adds
map-side partial aggregation, so a country holding a large share of the rows
is combined on each executor before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import numbers as num
from tessera.operators.quantiles import exact_quantiles
from tessera.operators.words import top_k_by_rank


def _not_header() -> Column:
    # Header lines repeat the column names inside some extract files.
    return F.col("year") != F.lit("year")


def _detail() -> Column:
    return F.col("comm_code") != F.lit("TOTAL")


def _usd() -> Column:
    return num.plain_decimal("trade_usd")


def filter_country(trade: DataFrame, country: str = "Brazil") -> DataFrame:
    """Rows of one reporting country: exact, case-sensitive, untrimmed."""
    return trade.where(F.col("country_or_area") == F.lit(country))


def filter_year(trade: DataFrame, year: str = "2016") -> DataFrame:
    """Rows of one year, compared as text."""
    return trade.where(F.col("year") == F.lit(year))


def filter_flow_country(trade: DataFrame, flow: str = "Export", country: str = "Brazil") -> DataFrame:
    """Rows of one flow and one country, both exact."""
    return filter_country(trade, country).where(F.col("flow") == F.lit(flow))


def filter_parsable(trade: DataFrame, col: str) -> DataFrame:
    """Rows whose field is a plain decimal; other rows are dropped silently."""
    return trade.where(num.is_plain_decimal(col))


def country_count(trade: DataFrame, country: str = "Brazil") -> DataFrame:
    """``country``, ``n``: rows of one country (exact match); no row if none."""
    m = trade.where(_not_header() & (F.col("country_or_area") == F.lit(country)))
    return m.groupBy(F.col("country_or_area").alias("country")).agg(F.count(F.lit(1)).alias("n"))


def count_per_year(trade: DataFrame) -> DataFrame:
    """``year``, ``n``: rows per year text, header lines skipped."""
    return trade.where(_not_header()).groupBy("year").agg(F.count(F.lit(1)).alias("n"))


def count_per_flow_year(trade: DataFrame) -> DataFrame:
    """``flow``, ``year``, ``n``: rows per flow and year."""
    return trade.where(_not_header()).groupBy("flow", "year").agg(F.count(F.lit(1)).alias("n"))


def count_per_country_flow_year(trade: DataFrame) -> DataFrame:
    """``country_or_area``, ``flow``, ``year``, ``n``."""
    return (
        trade.where(_not_header())
        .groupBy("country_or_area", "flow", "year")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_commodity_per_flow(trade: DataFrame, year: str = "2016") -> DataFrame:
    """``flow``, ``quantity``, ``comm_code``: per flow, the single row of the year
    with the largest quantity (plain decimals only); ties go to the smallest code.

    The arg-max is a ``min`` over a (-quantity, code) struct, which Spark
    aggregates partially on every executor like any other ``min``.
    """
    q = num.plain_decimal("quantity")
    rows = trade.where((F.col("year") == F.lit(year)) & q.isNotNull()).select(
        "flow", q.alias("q"), "comm_code"
    )
    best = rows.groupBy("flow").agg(
        F.min(F.struct((-F.col("q")).alias("neg_q"), F.col("comm_code").alias("code"))).alias("b")
    )
    return best.select(
        "flow", (-F.col("b.neg_q")).alias("quantity"), F.col("b.code").alias("comm_code")
    )


def mean_value_per_year(trade: DataFrame) -> DataFrame:
    """``year``, ``avg_trade_usd`` over rows whose value is a plain decimal."""
    return (
        trade.select("year", _usd().alias("v"))
        .where(F.col("v").isNotNull())
        .groupBy("year")
        .agg(F.avg("v").alias("avg_trade_usd"))
    )


def unit_price_rows(
    trade: DataFrame, flow: str = "Export", country: str = "Brazil", on_zero: str = "ieee"
) -> DataFrame:
    """Rows of one country and flow with their unit price (``on_zero`` as in
    :func:`tessera.functions.numbers.unit_price`), and a flag for rows left out
    because a number is unreadable."""
    m = trade.where(
        (F.col("flow") == F.lit(flow))
        & (F.col("country_or_area") == F.lit(country))
        & F.col("category").isNotNull()
    )
    v = num.readable_number("trade_usd")
    q = num.readable_or_zero("quantity")
    return m.select(
        "year", "category", "quantity_name",
        num.unit_price(v, q, on_zero).alias("price"),
        (v.isNull() | q.isNull()).alias("unreadable"),
    )


def mean_unit_price(
    trade: DataFrame, flow: str = "Export", country: str = "Brazil", on_zero: str = "ieee"
) -> DataFrame:
    """``year``, ``category``, ``quantity_name``, ``avg_unit_price``: the unweighted
    mean of per-row value / quantity for one country's flow. A zero quantity
    follows IEEE rules; with ``on_zero='skip'`` its row does not count."""
    rows = unit_price_rows(trade, flow, country, on_zero).where(~F.col("unreadable") & F.col("price").isNotNull())
    return rows.groupBy("year", "category", "quantity_name").agg(
        F.avg("price").alias("avg_unit_price")
    )


def unreadable_count(trade: DataFrame, flow: str = "Export", country: str = "Brazil") -> DataFrame:
    """One row: ``left_out``, the rows the unit-price mean skips for unreadable numbers."""
    rows = unit_price_rows(trade, flow, country)
    return rows.agg(F.count(F.when(F.col("unreadable"), True)).alias("left_out"))


def max_value_per_unit_year(trade: DataFrame) -> DataFrame:
    """``quantity_name``, ``year``, ``max_trade_usd``: the true maximum value."""
    return (
        trade.select("quantity_name", "year", _usd().alias("v"))
        .where(F.col("v").isNotNull())
        .groupBy("quantity_name", "year")
        .agg(F.max("v").alias("max_trade_usd"))
    )


def value_per_country_year(trade: DataFrame) -> DataFrame:
    """``country_or_area``, ``flow``, ``year``, ``total_usd``, ``records`` over detail rows."""
    return (
        trade.where(_detail())
        .select("country_or_area", "flow", "year", _usd().alias("v"))
        .where(F.col("v").isNotNull())
        .groupBy("country_or_area", "flow", "year")
        .agg(F.sum("v").alias("total_usd"), F.count(F.lit(1)).alias("records"))
    )


def balance_per_country_year(trade: DataFrame) -> DataFrame:
    """``country_or_area``, ``year``, ``export_usd``, ``import_usd``, ``balance``."""
    rows = (
        trade.where(_detail() & F.col("flow").isin("Export", "Import"))
        .select("country_or_area", "year", "flow", _usd().alias("v"))
        .where(F.col("v").isNotNull())
    )
    g = rows.groupBy("country_or_area", "year").agg(
        F.coalesce(F.sum(F.when(F.col("flow") == "Export", F.col("v"))), F.lit(0.0)).alias(
            "export_usd"
        ),
        F.coalesce(F.sum(F.when(F.col("flow") == "Import", F.col("v"))), F.lit(0.0)).alias(
            "import_usd"
        ),
    )
    return g.withColumn("balance", F.col("export_usd") - F.col("import_usd"))


def top_exporters_per_year(trade: DataFrame, k: int = 10) -> DataFrame:
    """``year``, ``country_or_area``, ``export_usd``, ``rank`` for the k largest exporters."""
    totals = (
        trade.where((F.col("flow") == "Export") & _detail())
        .select("year", "country_or_area", _usd().alias("v"))
        .where(F.col("v").isNotNull())
        .groupBy("year", "country_or_area")
        .agg(F.sum("v").alias("export_usd"))
    )
    return top_k_by_rank(totals, "export_usd", k, partition=["year"])


def top_commodities_per_year(trade: DataFrame, k: int = 20) -> DataFrame:
    """``year``, ``flow``, ``comm_code``, ``total_usd``, ``rank`` per year and flow."""
    totals = (
        trade.where(_detail() & _not_header())
        .select("year", "flow", "comm_code", _usd().alias("v"))
        .where(F.col("v").isNotNull())
        .groupBy("year", "flow", "comm_code")
        .agg(F.sum("v").alias("total_usd"))
    )
    return top_k_by_rank(totals, "total_usd", k, partition=["year", "flow"])


def _priced_rows(trade: DataFrame) -> DataFrame:
    q = num.plain_decimal("quantity")
    return trade.select("*", _usd().alias("v"), q.alias("q")).where(
        F.col("v").isNotNull() & F.col("q").isNotNull() & (F.col("q") > 0)
    )


def weighted_unit_price(trade: DataFrame) -> DataFrame:
    """Total value over total quantity per (comm_code, quantity_name, year)."""
    g = _priced_rows(trade).groupBy("comm_code", "quantity_name", "year").agg(
        F.sum("v").alias("total_usd"),
        F.sum("q").alias("total_quantity"),
        F.count(F.lit(1)).alias("records"),
    )
    return g.select(
        "comm_code", "quantity_name", "year", "total_usd", "total_quantity",
        (F.col("total_usd") / F.col("total_quantity")).alias("unit_price"),
        "records",
    )


def unit_price_distribution(trade: DataFrame) -> DataFrame:
    """Quartiles of per-row unit price per (comm_code, quantity_name), with outliers.

    Quartiles interpolate linearly at position (n - 1) * q and are computed by
    rank over range-partitioned rows, so a commodity with a huge number of
    records is never sorted in one task. Outliers lie more than 1.5
    interquartile ranges outside the quartiles; they are counted by joining
    the small per-group quartile table back to the priced rows.
    """
    rows = _priced_rows(trade).select(
        "comm_code", "quantity_name", (F.col("v") / F.col("q")).alias("price")
    )
    quart = exact_quantiles(
        rows, ["comm_code", "quantity_name"], "price", {"q1": 0.25, "median": 0.5, "q3": 0.75}
    )
    iqr = F.col("q3") - F.col("q1")
    flagged = rows.join(quart, ["comm_code", "quantity_name"]).select(
        "comm_code", "quantity_name",
        ((F.col("price") < F.col("q1") - 1.5 * iqr) | (F.col("price") > F.col("q3") + 1.5 * iqr))
        .alias("out"),
    )
    outliers = flagged.groupBy("comm_code", "quantity_name").agg(
        F.count(F.when(F.col("out"), True)).alias("outliers")
    )
    return quart.join(outliers, ["comm_code", "quantity_name"]).select(
        "comm_code", "quantity_name", "n", "q1", "median", "q3", "outliers"
    )


def value_growth(trade: DataFrame) -> DataFrame:
    """Year-over-year change of each country's value per flow.

    The previous year's total is found by an equi-join on (country, flow,
    year - 1), not by a window, so no country's whole history lands in one task.
    """
    totals = (
        trade.where(_detail() & F.col("year").rlike(num.FOUR_DIGIT_YEAR))
        .select("country_or_area", "flow", F.col("year").cast("int").alias("year"), _usd().alias("v"))
        .where(F.col("v").isNotNull())
        .groupBy("country_or_area", "flow", "year")
        .agg(F.sum("v").alias("total_usd"))
    )
    prev = totals.select(
        "country_or_area", "flow", (F.col("year") + 1).alias("year"), F.col("total_usd").alias("prev_usd")
    )
    j = totals.join(prev, ["country_or_area", "flow", "year"], "left")
    growth = F.when(
        F.col("prev_usd").isNotNull() & (F.col("prev_usd") != 0),
        (F.col("total_usd") - F.col("prev_usd")) / F.col("prev_usd"),
    )
    return j.select("country_or_area", "flow", "year", "total_usd", "prev_usd", growth.alias("growth"))


def category_share(trade: DataFrame) -> DataFrame:
    """Share of each category in a country's value per flow and year."""
    from pyspark.sql import Window

    g = (
        trade.where(_detail() & F.col("category").isNotNull())
        .select("country_or_area", "flow", "year", "category", _usd().alias("v"))
        .where(F.col("v").isNotNull())
        .groupBy("country_or_area", "flow", "year", "category")
        .agg(F.sum("v").alias("category_usd"))
    )
    # One window partition is one (country, flow, year): at most a few hundred
    # category rows, whatever the size of the input.
    w = Window.partitionBy("country_or_area", "flow", "year")
    total = F.sum("category_usd").over(w)
    return g.withColumn("share", F.when(total != 0, F.col("category_usd") / total))


def distinct_commodities(trade: DataFrame) -> DataFrame:
    """``country_or_area``, ``flow``, ``commodities`` (distinct codes), ``records``.

    Codes are made distinct per (country, flow) first, so the count is a plain
    count over a shuffle-partitioned distinct rather than one in-memory set.
    """
    rows = trade.where(_not_header() & _detail())
    per_code = rows.groupBy("country_or_area", "flow", "comm_code").agg(
        F.count(F.lit(1)).alias("r")
    )
    return per_code.groupBy("country_or_area", "flow").agg(
        F.count(F.lit(1)).alias("commodities"), F.sum("r").cast("bigint").alias("records")
    )


def country_name_variants(trade: DataFrame) -> DataFrame:
    """Spellings of a country that differ only in case or surrounding white space.

    ``variant`` (raw text), ``n`` (its rows), ``canonical`` (the most common raw
    spelling of the same normal form; ties to the smallest) and ``variants``.
    """
    from pyspark.sql import Window

    counts = (
        trade.where(_not_header())
        .groupBy("country_or_area")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("norm", F.lower(F.regexp_replace("country_or_area", r"^\s+|\s+$", "")))
    )
    # One window partition is one normal form: the handful of spellings of a
    # single country name.
    w = Window.partitionBy("norm")
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("country_or_area").alias("name"))).over(w)
    return counts.select(
        F.col("country_or_area").alias("variant"),
        "n",
        best["name"].alias("canonical"),
        F.count(F.lit(1)).over(w).alias("variants"),
    )


def total_reconciliation(trade: DataFrame) -> DataFrame:
    """Reported TOTAL rows against the sum of detail rows per country, flow, year."""
    rows = trade.select(
        "country_or_area", "flow", "year", "comm_code", _usd().alias("v")
    ).where(F.col("v").isNotNull())
    is_total = F.col("comm_code") == F.lit("TOTAL")
    g = rows.groupBy("country_or_area", "flow", "year").agg(
        F.sum(F.when(is_total, F.col("v"))).alias("total_row_usd"),
        F.sum(F.when(~is_total, F.col("v"))).alias("detail_usd"),
    )
    return g.withColumn("difference", F.col("total_row_usd") - F.col("detail_usd"))


def unit_price_all_countries(trade: DataFrame) -> DataFrame:
    """Mean per-row unit price per country, flow, year, category and unit,
    over rows with plain-decimal numbers and a positive quantity."""
    rows = _priced_rows(trade).where(F.col("category").isNotNull())
    return rows.groupBy("country_or_area", "flow", "year", "category", "quantity_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg(F.col("v") / F.col("q")).alias("avg_unit_price"),
    )

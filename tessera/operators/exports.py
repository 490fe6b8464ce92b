"""Who exports what: specialization, trade spells and the names of commodities."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import numbers as num


def country_key(country: Column | str) -> Column:
    """One spelling per country: no white space around the name, lower case."""
    return F.lower(F.regexp_replace(country, r"(?U)^\s+|\s+$", ""))


def export_values(trade: DataFrame) -> DataFrame:
    """``year``, ``country``, ``comm_code``, ``export_usd``: value of all export
    lines of a commodity with a plain decimal value above zero."""
    usd = num.plain_decimal("trade_usd")
    lines = trade.where((F.col("flow") == "Export") & (F.col("comm_code") != "TOTAL") & (usd > 0))
    return lines.groupBy("year", country_key("country_or_area").alias("country"), "comm_code").agg(F.sum(usd).alias("export_usd"))


def revealed_advantage(trade: DataFrame) -> DataFrame:
    """``export_values`` with ``advantage``: the commodity's share in the country's
    exports over its share in all countries' exports of the year."""
    values = export_values(trade)
    total = lambda *keys: F.sum("export_usd").over(Window.partitionBy(*keys))
    years = values.groupBy("year").agg(F.sum("export_usd").alias("all_usd"))
    shares = values.select("*", total("year", "country").alias("country_usd"), total("year", "comm_code").alias("commodity_usd"))
    advantage = (F.col("export_usd") / F.col("country_usd")) / (F.col("commodity_usd") / F.col("all_usd"))
    return shares.join(years, "year").select("year", "country", "comm_code", "export_usd", advantage.alias("advantage"))


def export_spells(trade: DataFrame) -> DataFrame:
    """``country``, ``comm_code``, ``first_year``, ``last_year``, ``export_usd`` of
    every unbroken run of years with exports of the commodity."""
    dated = export_values(trade).where(F.col("year").rlike("^[0-9]{4}\\z")).withColumn("year", F.col("year").cast("int"))
    # consecutive years keep their distance to their rank
    rank = F.row_number().over(Window.partitionBy("country", "comm_code").orderBy("year"))
    runs = dated.withColumn("run", F.col("year") - rank).groupBy("country", "comm_code", "run")
    spells = runs.agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.sum("export_usd").alias("export_usd"))
    return spells.drop("run")


def commodity_lookup(trade: DataFrame) -> DataFrame:
    """Per ``comm_code`` the usual ``commodity``, ``category`` and ``quantity_name``,
    the number of different ``descriptions`` and of ``records``. Of equally
    frequent values the smallest is taken; nulls don't count."""
    fields = ("commodity", "category", "quantity_name")
    lines = trade.where(F.coalesce(F.col("year") != "year", F.lit(True)))
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])
    counts = lines.select("comm_code", F.inline(pairs)).groupBy("comm_code", "field", "value").agg(F.count(F.lit(1)).alias("n"))
    of = lambda f: F.col("field") == f
    usual = lambda f: F.min(F.when(of(f) & F.col("value").isNotNull(), F.struct(-F.col("n"), "value")))["value"].alias(f)
    return counts.groupBy("comm_code").agg(
        *map(usual, fields),
        F.count(F.when(of("commodity"), F.col("value"))).alias("descriptions"),
        F.sum(F.when(of("commodity"), F.col("n"))).alias("records"),
    )


def export_similarity(trade: DataFrame) -> DataFrame:
    """``year``, ``country_a``, ``country_b``, ``common``, ``similarity``: for each two
    countries with a common export of the year, the number of such commodities and
    the sum of the smaller of the two shares that each has in its country's exports.

    A commodity's exporters are one row, at most as long as the list of countries,
    and are paired inside it; pairs are combined before the shuffle.
    """
    share = F.col("export_usd") / F.sum("export_usd").over(Window.partitionBy("year", "country"))
    shares = export_values(trade).select("year", "comm_code", "country", share.alias("share"))
    sellers = shares.groupBy("year", "comm_code").agg(F.array_sort(F.collect_list(F.struct("country", "share"))).alias("by"))
    first = sellers.select("year", "by", F.posexplode("by").alias("i", "a"))
    pairs = first.select("year", "a", F.explode(F.slice("by", F.col("i") + 2, F.size("by"))).alias("b"))
    return pairs.groupBy("year", F.col("a.country").alias("country_a"), F.col("b.country").alias("country_b")).agg(
        F.count(F.lit(1)).alias("common"), F.sum(F.least("a.share", "b.share")).alias("similarity")
    )


def country_fitness(trade: DataFrame, rounds: int = 20) -> DataFrame:
    """``year``, ``country``, ``commodities``, ``fitness``: how many commodities a
    country exports with an advantage of 1 or more, and how exclusive they are.

    Fitness sums the quality of these commodities, and a commodity loses quality
    by every exporter, most by unfit ones; both are scaled to a mean of 1 in each of
    the ``rounds``. A year's table has one row per country and commodity code,
    however many trade lines there are, so a year is one task's work.
    """

    def settle(pairs: pd.DataFrame) -> pd.DataFrame:
        country, names = pd.factorize(pairs["country"], sort=True)
        commodity, codes = pd.factorize(pairs["comm_code"], sort=True)
        strong = pairs["advantage"].to_numpy() >= 1 - 1e-9
        c, p = country[strong], commodity[strong]
        fitness, quality = np.ones(len(names)), np.ones(len(codes))
        for _ in range(rounds):
            new = np.bincount(c, weights=quality[p], minlength=len(names))
            quality = 1 / np.bincount(p, weights=1 / fitness[c], minlength=len(codes))
            fitness, quality = new / new.mean(), quality / quality.mean()
        return pd.DataFrame({
            "year": pairs["year"].iloc[0], "country": names, "commodities": np.bincount(c, minlength=len(names)), "fitness": fitness
        })

    pairs = revealed_advantage(trade).select("year", "country", "comm_code", "advantage")
    return pairs.groupBy("year").applyInPandas(settle, "year string, country string, commodities bigint, fitness double")

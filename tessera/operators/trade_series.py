"""Trade over time: changes of level, earlier prices and price indices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import numbers as num
from tessera.operators.exports import country_key
from tessera.session import materialize

#: Costs of cuttings that differ by less are equal.
EQUAL_COSTS = 1e-9
#: Records of one commodity and unit that are put in order by a single task at most.
ORDERED_TOGETHER = 1 << 17
_ITEM = ["comm_code", "quantity_name"]


def level_runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Cut a series into runs of about one level: (first, last + 1) of each run.

    A cutting costs the squared distances of all values from the mean of their run, and
    3 * ln(n) times the variance of the series for each cut, which keeps noise from
    making runs. Of equally cheap cuttings the one with fewest cuts counts, then the
    one with the earliest cuts. No more cuts than n / (3 * ln(n)) can ever pay.
    """
    n = len(values)
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred**2))
    per_cut = 3 * np.log(n) * squares[-1] / n if n > 1 else 0.0

    def spread(first: int) -> np.ndarray:
        """Squared distances within the runs from ``first`` to each later end."""
        size = np.arange(1, n - first + 1)
        return np.maximum(squares[first + 1 :] - squares[first] - (sums[first + 1 :] - sums[first]) ** 2 / size, 0.0)

    # least[k][i]: cheapest way to cut the values from i on into k + 1 runs
    least = [np.array([spread(i)[-1] for i in range(n)] + [np.inf])]
    most = int(n / (3 * np.log(n))) if n > 1 and per_cut > 0 else 0
    for _ in range(most):
        least.append(np.array([np.min(spread(i) + least[-1][i + 1 :]) for i in range(n)] + [np.inf]))
    costs = np.array([least[k][0] + k * per_cut for k in range(len(least))])
    cuts = int(np.flatnonzero(costs < costs.min() + EQUAL_COSTS)[0])

    runs, first, left = [], 0, costs.min() + EQUAL_COSTS - cuts * per_cut
    for k in range(cuts, 0, -1):
        own = spread(first)
        size = int(np.flatnonzero(own + least[k - 1][first + 1 :] < max(left, np.nextafter(least[k][first], np.inf)))[0]) + 1
        runs.append((first, first + size))
        first, left = first + size, left - own[size - 1]
    return [*runs, (first, n)]


def value_breaks(trade: DataFrame) -> DataFrame:
    """``country``, ``flow``, ``first_year``, ``last_year``, ``years``, ``level`` and
    ``change``: runs of years in which a country's trade stays at one level, and each
    level over the one before (null in the first run).

    Levels are geometric means of yearly values, so equal percentage changes count
    alike. Values are added up before the shuffle; a series has one row per year.
    """
    usd = num.plain_decimal("trade_usd")
    lines = trade.where((F.col("comm_code") != "TOTAL") & F.col("year").rlike(num.FOUR_DIGIT_YEAR) & (usd > 0))
    yearly = lines.groupBy(country_key("country_or_area").alias("country"), "flow", F.col("year").cast("int").alias("year")).agg(F.sum(usd).alias("usd"))

    def runs(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("year")
        years, logs = series["year"].to_numpy(), np.log(series["usd"].to_numpy())
        found = level_runs(logs)
        levels = np.array([np.exp(logs[a:z].mean()) for a, z in found])
        return pd.DataFrame({
            "country": series["country"].iloc[0], "flow": series["flow"].iloc[0],
            "first_year": [years[a] for a, _ in found], "last_year": [years[z - 1] for _, z in found], "years": [z - a for a, z in found],
            "level": levels, "change": [None, *(levels[1:] / levels[:-1])],
        })

    schema = "country string, flow string, first_year int, last_year int, years int, level double, change double"
    return yearly.groupBy("country", "flow").applyInPandas(runs, schema)


def price_asof(trade: DataFrame) -> DataFrame:
    """Every record with its ``price`` (value by quantity, null where either is no
    plain decimal or the quantity isn't above zero), and ``last_price`` and
    ``last_loaded_at``: the last price of the same commodity and unit that was loaded
    before it; the smallest, if several were loaded at that time.

    Records of a commodity and unit are put in order by one task, which needs them once.
    Only those with too many records for that are shared out by load time.
    """
    usd, quantity = num.plain_decimal("trade_usd"), num.plain_decimal("quantity")
    records = trade.where(F.coalesce(F.col("year") != "year", F.lit(True))).select(
        "country_or_area", "year", "comm_code", "flow", "quantity_name", "source_file", "loaded_at", F.when(quantity > 0, usd / quantity).alias("price")
    )
    frequent = records.groupBy(*_ITEM).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > ORDERED_TOGETHER).select(*_ITEM).collect()
    if not frequent:
        return _last_price_in_order(records)
    # at most one in ORDERED_TOGETHER records, so the list stays small
    listed = F.broadcast(trade.sparkSession.createDataFrame(frequent, "code string, unit string"))
    same = F.col("comm_code").eqNullSafe(F.col("code")) & F.col("quantity_name").eqNullSafe(F.col("unit"))
    return _last_price_in_order(records.join(listed, same, "left_anti")).unionAll(_last_price_by_time(records.join(listed, same, "left_semi")))


def _last_price_in_order(records: DataFrame) -> DataFrame:
    """Last prices of commodities that one task can hold in order."""
    # the largest is the last one loaded, and of those the one with the smallest price
    known = F.when(F.col("price").isNotNull(), F.struct("loaded_at", F.nullif(-F.col("price"), F.lit(float("nan"))).alias("below")))
    dealt = records.repartition(*_ITEM).withColumn("known", known)
    last = F.expr(f"max(known) OVER (PARTITION BY {', '.join(_ITEM)} ORDER BY loaded_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING)")
    named = F.col("comm_code").isNotNull() & F.col("quantity_name").isNotNull() & F.col("loaded_at").isNotNull()
    found = dealt.withColumn("last", last).withColumn("last", F.when(named, F.col("last")))
    price = F.when(F.col("last").isNotNull(), F.coalesce(-F.col("last.below"), F.lit(float("nan"))))
    return found.select(*records.columns, price.alias("last_price"), F.col("last.loaded_at").alias("last_loaded_at"))


def _last_price_by_time(records: DataFrame) -> DataFrame:
    """Last prices of commodities with any number of records.

    Prices are reduced to one per commodity, unit and load time first. Neighbouring
    load times form chunks of similar size, so a commodity with a large share of all
    records takes many tasks, and chunks hand their last price on. Records then look up
    their own load time; none are paired with each other.
    """
    times = records.groupBy(*_ITEM, "loaded_at").agg(F.min("price").alias("price"))
    times = materialize(times.repartitionByRange(*_ITEM, "loaded_at").withColumn("chunk", F.spark_partition_id()))
    known = F.when(F.col("price").isNotNull(), F.struct("loaded_at", "price"))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    inside = times.withColumn("last", F.max(known).over(before(Window.partitionBy(*_ITEM, "chunk").orderBy("loaded_at"))))
    ends = times.groupBy(*_ITEM, "chunk").agg(F.max(known).alias("end"))
    ends = ends.select(*_ITEM, "chunk", F.max("end").over(before(Window.partitionBy(*_ITEM).orderBy("chunk"))).alias("carried"))
    last = F.coalesce("last", "carried")
    earlier = inside.join(ends, [*_ITEM, "chunk"]).select(*_ITEM, "loaded_at", last["price"].alias("last_price"), last["loaded_at"].alias("last_loaded_at"))
    return records.join(earlier, [*_ITEM, "loaded_at"], "left").select(*records.columns, "last_price", "last_loaded_at")


def price_index(trade: DataFrame) -> DataFrame:
    """``country``, ``flow``, ``year``, ``items``, ``link``, ``price_index``: how prices
    of a country's trade moved from the calendar year before, by the Fisher index over
    the ``items`` (commodity and unit) of both years. The index starts at 100 and
    starts again after a year without common items."""
    usd, quantity = num.plain_decimal("trade_usd"), num.plain_decimal("quantity")
    lines = trade.where((F.col("comm_code") != "TOTAL") & F.col("year").rlike(num.FOUR_DIGIT_YEAR) & (usd > 0) & (quantity > 0))
    series = ["country", "flow"]
    items = lines.groupBy(country_key("country_or_area").alias("country"), "flow", F.col("year").cast("int").alias("year"), "comm_code", "quantity_name")
    items = items.agg(F.sum(usd).alias("v1"), F.sum(quantity).alias("q1"))
    by_year = Window.partitionBy(*series, "comm_code", "quantity_name").orderBy("year")
    follows = F.lag("year").over(by_year) == F.col("year") - 1
    items = items.select("*", F.when(follows, F.lag("v1").over(by_year)).alias("v0"), F.when(follows, F.lag("q1").over(by_year)).alias("q0"))
    both, p0, p1 = F.col("q0").isNotNull(), F.col("v0") / F.col("q0"), F.col("v1") / F.col("q1")
    total = lambda value: F.sum(F.when(both, value))
    old_basket, new_basket = total(p1 * F.col("q0")) / total(F.col("v0")), total(F.col("v1")) / total(p0 * F.col("q1"))
    years = items.groupBy(*series, "year").agg(F.count("q0").alias("items"), F.sqrt(old_basket * new_basket).alias("link"))
    upto = Window.partitionBy(*series).orderBy("year")
    years = years.withColumn("start", F.count(F.when(F.col("link").isNull(), 1)).over(upto))
    chained = F.sum(F.coalesce(F.ln("link"), F.lit(0.0))).over(Window.partitionBy(*series, "start").orderBy("year"))
    return years.select(*series, "year", "items", "link", (100 * F.exp(chained)).alias("price_index"))

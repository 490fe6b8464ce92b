"""Forest-fire weather statistics.

Input is a DataFrame of readings with the 13 weather fields (``x``, ``y``,
``month``, ``day``, ``ffmc``, ``dmc``, ``dc``, ``isi``, ``temp``, ``rh``,
``wind``, ``rain``, ``area``); the load-level queries also use
``reading_id`` and ``loaded_at``. Months and days are grouped as stored, so
'aug' and 'Aug' are different groups. A NaN temperature is treated like a
missing one: aggregates skip it, so it can never win a maximum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.numbers import usable_double

MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def _temp() -> Column:
    return usable_double("temp")


def _fire() -> Column:
    return F.col("area") > F.lit(0.0)


def mean_temperature(readings: DataFrame, label: str = "media") -> DataFrame:
    """One row ``label``, ``avg_temp`` over all usable temperatures; no rows if none."""
    t = readings.select(_temp().alias("t")).where(F.col("t").isNotNull())
    return t.groupBy(F.lit(label).alias("label")).agg(F.avg("t").alias("avg_temp"))


def monthly_mean_temperature(readings: DataFrame) -> DataFrame:
    """``month``, ``avg_temp`` per month as stored, over usable temperatures."""
    t = readings.select("month", _temp().alias("t")).where(F.col("t").isNotNull())
    return t.groupBy("month").agg(F.avg("t").alias("avg_temp"))


def monthly_maxima(readings: DataFrame, total_label: str = "anual") -> DataFrame:
    """``month``, ``max_temp``, ``max_wind`` per month plus one overall row.

    One scan feeds both grouping levels (a rollup); the overall row is told
    apart by ``grouping``, so a month stored as the label text cannot merge
    into it. The two maxima are independent.
    """
    g = readings.rollup("month").agg(
        F.max(_temp()).alias("max_temp"),
        F.max(usable_double("wind")).alias("max_wind"),
        F.grouping("month").alias("_total"),
    )
    return g.select(
        F.when(F.col("_total") == 1, F.lit(total_label)).otherwise(F.col("month")).alias("month"),
        "max_temp",
        "max_wind",
    )


def cell_monthly_maxima(readings: DataFrame, total_label: str = "anual") -> DataFrame:
    """``x``, ``y``, ``month``, ``max_temp``, ``max_wind`` per grid cell and
    stored month, plus one row per cell labelled ``total_label`` over all its
    readings. Both levels come from one scan (grouping sets)."""
    g = readings.groupingSets(
        [["x", "y", "month"], ["x", "y"]], "x", "y", "month"
    ).agg(
        F.max(_temp()).alias("max_temp"),
        F.max(usable_double("wind")).alias("max_wind"),
        F.grouping("month").alias("_total"),
    )
    return g.select(
        "x", "y",
        F.when(F.col("_total") == 1, F.lit(total_label)).otherwise(F.col("month")).alias("month"),
        "max_temp", "max_wind",
    )


def stats_by_weekday(readings: DataFrame) -> DataFrame:
    """``day``, ``readings``, ``avg_temp``, ``fires``, ``burned_area`` per weekday."""
    return readings.groupBy("day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(_temp()).alias("avg_temp"),
        F.count(F.when(_fire(), True)).alias("fires"),
        F.sum("area").alias("burned_area"),
    )


def month_weekday_counts(readings: DataFrame) -> DataFrame:
    """``month``, ``day``, ``readings``, ``fires`` per stored month and weekday."""
    return readings.groupBy("month", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(_fire(), True)).alias("fires"),
    )


def cell_summary(readings: DataFrame) -> DataFrame:
    """Per grid cell: readings, fires, total and largest area, mean temperature."""
    return readings.groupBy("x", "y").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(_fire(), True)).alias("fires"),
        F.sum("area").alias("total_area"),
        F.max("area").alias("max_area"),
        F.avg(_temp()).alias("avg_temp"),
    )


def cell_hotspots(readings: DataFrame) -> DataFrame:
    """``x``, ``y``, ``total_area``, ``neighbourhood``, ``z``: the Getis-Ord Gi* score
    of each grid cell's burned area. A neighbourhood is the cell and those around it
    that have readings; resent readings count once. ``z`` is null where all cells
    burned alike or are neighbours."""
    once = readings.dropDuplicates(["reading_id"])
    cells = once.groupBy("x", "y").agg(F.coalesce(F.sum("area"), F.lit(0.0)).alias("total_area"))
    steps = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    spread = cells.select("x", "y", "total_area", F.inline(steps))
    own = (F.col("i") == 0) & (F.col("j") == 0)
    around = spread.groupBy((F.col("x") + F.col("i")).alias("x"), (F.col("y") + F.col("j")).alias("y")).agg(
        F.max(F.when(own, F.col("total_area"))).alias("total_area"),
        F.count(F.lit(1)).alias("w"), F.sum("total_area").alias("local_area"),
    ).where(F.col("total_area").isNotNull())
    park = cells.agg(F.struct(
        F.count(F.lit(1)).alias("n"), F.avg("total_area").alias("m"), F.stddev_pop("total_area").alias("s"),
        (F.min("total_area") < F.max("total_area")).alias("differs"),
    )).scalar()
    around = around.withColumn("park", park)
    n, w = F.col("park.n"), F.col("w")
    spread_of_sum = F.col("park.s") * F.sqrt((n * w - w * w) / F.nullif(n - 1, F.lit(0)))
    z = F.when(F.col("park.differs") & (w < n), (F.col("local_area") - w * F.col("park.m")) / F.nullif(spread_of_sum, F.lit(0.0)))
    return around.select("x", "y", "total_area", w.cast("int").alias("neighbourhood"), z.alias("z"))


def top_cells_by_area(readings: DataFrame, k: int = 10) -> DataFrame:
    """``x``, ``y``, ``total_area``, ``rank`` for the k cells with most burned area."""
    from tessera.operators.words import top_k_by_rank

    totals = readings.groupBy("x", "y").agg(F.sum("area").alias("total_area"))
    return top_k_by_rank(totals, "total_area", k)


def temp_area_correlation(readings: DataFrame) -> DataFrame:
    """``month``, ``n``, ``correlation``: Pearson correlation of temp and area.

    Null when fewer than two rows or either column is constant.
    """
    t = readings.select("month", _temp().alias("t"), "area").where(F.col("t").isNotNull())
    # Built from the numerically stable co-moment aggregates; the guard keeps
    # the division away from a zero variance (which ANSI mode would reject).
    g = t.groupBy("month").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("t", "area").alias("cov"),
        F.var_pop("t").alias("vt"),
        F.var_pop("area").alias("va"),
    )
    ok = (F.col("n") >= 2) & (F.col("vt") > 0) & (F.col("va") > 0)
    corr = F.col("cov") / F.sqrt(F.col("vt") * F.col("va"))
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr))
    return g.select("month", "n", F.when(ok, bounded).alias("correlation"))


def temp_median_by_month(readings: DataFrame) -> DataFrame:
    """``month``, ``n``, ``median_temp``: exact median of usable temperatures.

    ``percentile`` keeps a count per distinct value, and temperatures have one
    decimal, so its state stays small however many readings a month has.
    """
    t = readings.select("month", _temp().alias("t")).where(F.col("t").isNotNull())
    return t.groupBy("month").agg(
        F.count(F.lit(1)).alias("n"), F.percentile("t", F.lit(0.5)).alias("median_temp")
    )


def fire_rate_by_conditions(
    readings: DataFrame, temp_step: float = 5.0, wind_step: float = 2.0
) -> DataFrame:
    """Share of readings with a fire per band of temperature and wind."""
    t = readings.select(
        (F.floor(_temp() / temp_step) * temp_step).cast("int").alias("temp_band"),
        (F.floor(F.col("wind") / wind_step) * wind_step).cast("int").alias("wind_band"),
        "area",
        _temp().alias("t"),
        "wind",
    ).where(F.col("t").isNotNull() & F.col("wind").isNotNull())
    g = t.groupBy("temp_band", "wind_band").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(_fire(), True)).alias("fires"),
    )
    return g.withColumn("fire_rate", F.col("fires") / F.col("readings"))


def merge_mean_partials(
    partials: DataFrame, keys: list[str] | None = None, total: str = "total", n: str = "n"
) -> DataFrame:
    """Combine stored (total, n) mean states: ``keys``, ``total``, ``n``, ``mean``.

    Rows delivered twice (identical in every column) count once, and failed
    batches (null total) are left out with their n. The mean is null when n is 0.
    """
    keys = keys or ["month"]
    ok = partials.dropDuplicates().where(F.col(total).isNotNull())
    g = ok.groupBy(*keys).agg(F.sum(total).alias("total"), F.sum(n).cast("bigint").alias("n"))
    return g.withColumn(
        "mean", F.when(F.col("n") != 0, F.col("total") / F.col("n"))
    )

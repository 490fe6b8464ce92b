"""Fire-weather statistics on made-up readings with NaN, nulls and odd months."""

import math

import pytest

from tessera.operators import quality, weather

SCHEMA = (
    "reading_id long, x int, y int, month string, day string, ffmc double, dmc double, dc double, "
    "isi double, temp double, rh int, wind double, rain double, area double, loaded_at timestamp"
)


def _readings(spark):
    import datetime as dt

    t = dt.datetime(2017, 1, 1)
    rows = [
        (1, 1, 2, "aug", "mon", 90.0, 30.0, 600.0, 9.0, 30.2, 40, 2.7, 0.0, 0.0, t),
        (2, 1, 2, "aug", "tue", 90.0, 30.0, 600.0, 9.0, 25.0, 35, 8.9, 0.0, 12.5, t),
        (2, 1, 2, "aug", "tue", 90.0, 30.0, 600.0, 9.0, 25.0, 35, 8.9, 0.0, 12.5, t),
        (3, 2, 3, "Aug", "mon", 91.0, 31.0, 601.0, 9.1, float("nan"), 30, 4.0, 0.0, 3.0, t),
        (4, 2, 3, "sep", "sun", 85.0, 20.0, 500.0, 5.0, None, None, None, 0.0, 0.0, t),
        (5, 3, 4, "anual", "sun", 85.0, 20.0, 500.0, 5.0, 11.0, 50, 1.0, 0.0, 0.0, t),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_monthly_maxima_rollup(spark):
    got = {(r["month"]): (r["max_temp"], r["max_wind"]) for r in weather.monthly_maxima(_readings(spark)).collect()}
    # The stored month 'anual' stays its own group next to the overall row.
    assert sorted(weather.monthly_maxima(_readings(spark)).collect(), key=lambda r: r["month"])[0]["month"] == "Aug"
    assert got["aug"] == (30.2, 8.9)
    assert got["Aug"] == (None, 4.0)
    assert got["sep"] == (None, None)
    rows = weather.monthly_maxima(_readings(spark)).where("month = 'anual'").collect()
    assert sorted((r["max_temp"], r["max_wind"]) for r in rows) == [(11.0, 1.0), (30.2, 8.9)]


def test_means_skip_nan_and_null(spark):
    mean = weather.mean_temperature(_readings(spark)).first()
    assert mean["label"] == "media" and mean["avg_temp"] == pytest.approx((30.2 + 25 + 25 + 11) / 4)
    by_month = {r["month"]: r["avg_temp"] for r in weather.monthly_mean_temperature(_readings(spark)).collect()}
    assert set(by_month) == {"aug", "anual"}


def test_mean_of_empty_input_has_no_rows(spark):
    none = _readings(spark).where("reading_id < 0")
    assert weather.mean_temperature(none).count() == 0
    assert weather.monthly_maxima(none).count() == 0


def test_median_and_correlation(spark):
    med = {r["month"]: (r["n"], r["median_temp"]) for r in weather.temp_median_by_month(_readings(spark)).collect()}
    assert med["aug"] == (3, 25.0)
    corr = {r["month"]: r["correlation"] for r in weather.temp_area_correlation(_readings(spark)).collect()}
    assert corr["anual"] is None
    assert -1.0 <= corr["aug"] <= 1.0


def test_fire_rate_bands(spark):
    got = {(r["temp_band"], r["wind_band"]): (r["readings"], r["fires"]) for r in
           weather.fire_rate_by_conditions(_readings(spark)).collect()}
    assert got == {(30, 2): (1, 0), (25, 8): (2, 2), (10, 0): (1, 0)}


def test_merge_partials(spark):
    rows = [("b1", "aug", 10.0, 2), ("b1", "aug", 10.0, 2), ("b2", "aug", 20.0, 2), ("b3", "aug", None, 5),
            ("b4", "jan", 0.0, 0)]
    df = spark.createDataFrame(rows, "batch_id string, month string, total double, n long")
    got = {r["month"]: (r["total"], r["n"], r["mean"]) for r in weather.merge_mean_partials(df).collect()}
    assert got == {"aug": (30.0, 4, 7.5), "jan": (0.0, 0, None)}


def test_fire_typed_load(spark):
    valid, quarantine = quality.fire_typed_load(_readings(spark))
    assert sorted(r["reading_id"] for r in valid.collect()) == [1, 2]
    assert sorted((r["reading_id"], r["reason"]) for r in quarantine.collect()) == [
        (3, "bad_month"), (4, "bad_temp"), (5, "bad_month")]


def test_top_cells_keep_ties(spark):
    rows = [(1, 1, 5.0), (1, 2, 5.0), (2, 2, 1.0)]
    df = spark.createDataFrame(rows, "x int, y int, area double")
    got = sorted(tuple(r) for r in weather.top_cells_by_area(df, k=1).collect())
    assert got == [(1, 1, 5.0, 1), (1, 2, 5.0, 1)]
    assert not math.isnan(got[0][2])

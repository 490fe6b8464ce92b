"""Laws that tie queries together, checked on the sample tables."""

import math

import pytest
from pyspark.sql import functions as F

from tessera.operators import sequence, trade, weather, words
from tessera.sources import tables as tb


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def test_trade_counts_roll_up(spark, sf):
    t = tb.trade_records(spark, sf)
    per_year = {r["year"]: r["n"] for r in trade.count_per_year(t).collect()}
    by_flow = trade.count_per_flow_year(t).groupBy("year").agg(F.sum("n").alias("n"))
    assert {r["year"]: r["n"] for r in by_flow.collect()} == per_year
    by_country = trade.count_per_country_flow_year(t).groupBy("flow", "year").agg(F.sum("n").alias("n"))
    assert sorted(map(tuple, by_country.collect())) == sorted(map(tuple, trade.count_per_flow_year(t).collect()))


def test_maxima_total_is_max_of_months(spark, sf):
    rows = {r["month"]: r for r in weather.monthly_maxima(tb.fire_readings(spark, sf)).collect()}
    total = rows.pop("anual")
    assert total["max_temp"] == max(r["max_temp"] for r in rows.values() if r["max_temp"] is not None)
    assert total["max_wind"] == max(r["max_wind"] for r in rows.values() if r["max_wind"] is not None)


def test_monthly_means_weight_to_overall_mean(spark, sf):
    r = tb.fire_readings(spark, sf)
    overall = weather.mean_temperature(r).first()["avg_temp"]
    usable = r.where(F.col("temp").isNotNull() & ~F.isnan("temp"))
    n = {x["month"]: x["count"] for x in usable.groupBy("month").count().collect()}
    means = {x["month"]: x["avg_temp"] for x in weather.monthly_mean_temperature(r).collect()}
    assert sum(means[m] * n[m] for m in n) / sum(n.values()) == pytest.approx(overall)


def test_entropy_bounds(spark, data_root):
    lines = tb.fasta_lines(spark, f"{data_root}/sf0.01")
    rows = sequence.base_entropy(lines).collect()
    total = rows[0]["total_bits"]
    assert 0.0 <= total <= math.log2(len(rows)) + 1e-12
    for r in sequence.entropy_per_record(lines).collect():
        assert 0.0 <= r["entropy"] <= math.log2(r["symbols"]) + 1e-12


def test_repartitioning_changes_nothing(spark, sf):
    lines = tb.text_lines(spark, sf)
    a = sorted(map(tuple, words.word_count(lines).collect()))
    b = sorted(map(tuple, words.word_count(lines.repartition(13, "file_name")).collect()))
    assert a == b
    t = tb.trade_records(spark, sf)
    x = {r[:3]: r[3] for r in trade.value_per_country_year(t).collect()}
    y = {r[:3]: r[3] for r in trade.value_per_country_year(t.repartition(5)).collect()}
    assert x.keys() == y.keys() and all(x[k] == pytest.approx(y[k]) for k in x)


def test_per_file_counts_sum_to_word_count(spark, sf):
    lines = tb.text_lines(spark, sf)
    summed = words.word_count_per_file(lines).groupBy("word").agg(F.sum("n").alias("n"))
    assert sorted(map(tuple, summed.collect())) == sorted(map(tuple, words.word_count(lines).collect()))

"""Approximate queries checked against exact answers over the sample tables."""

import math

import pytest
from pyspark.sql import functions as F

from tessera.functions.numbers import plain_decimal
from tessera.operators import sketches, words
from tessera.plans import catalog
from tessera.sources import tables as tb


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def test_approx_distinct_words(spark, sf):
    exact = words.distinct_word_count(tb.text_lines(spark, sf)).first()["words"]
    est = catalog.approx_distinct_words(spark, sf).first()["words_estimate"]
    assert abs(est - exact) <= 0.05 * exact
    assert catalog.approx_distinct_words(spark, sf).first()["words_estimate"] == est


def test_distinct_commodities_approx(spark, sf):
    exact = {(r[0], r[1]): r[2] for r in catalog.trade_distinct_commodities(spark, sf).collect()}
    est = {(r[0], r[1]): r[2] for r in catalog.trade_distinct_commodities_approx(spark, sf).collect()}
    assert set(exact) == set(est)
    for k, e in exact.items():
        if e < 100:
            assert est[k] == e
        else:
            assert abs(est[k] - e) <= 0.05 * e


def test_heavy_hitters(spark, sf):
    lines = tb.text_lines(spark, sf)
    counts = {r["word"]: r["n"] for r in words.word_count(lines).collect()}
    total = sum(counts.values())
    got = {r["word"]: r["n_estimate"] for r in catalog.word_heavy_hitters_approx(spark, sf).collect()}
    for w, n in counts.items():
        if n >= 0.001 * total:
            assert w in got
    for w, est in got.items():
        assert counts[w] >= 0.0009 * total
        assert abs(est - counts[w]) <= 0.0001 * total


def test_heavy_hitters_small_summary(spark):
    # With few counters the summary must prune, and the bounds still hold.
    data = [("a",)] * 500 + [("b",)] * 300 + [(f"w{i}",) for i in range(2000)]
    df = spark.createDataFrame(data, "word string").repartition(4)
    got = {r["word"]: r["n_estimate"] for r in sketches.heavy_hitters(df, share=0.1, m=50).collect()}
    total = len(data)
    assert set(got) == {"a", "b"}
    assert all(abs(got[w] - n) <= total / 51 for w, n in (("a", 500), ("b", 300)))


def test_value_quantiles_rank_bound(spark, sf):
    rows = tb.trade_records(spark, sf).select("category", plain_decimal("trade_usd").alias("v")).where(
        F.col("category").isNotNull() & F.col("v").isNotNull()
    )
    values = {}
    for r in rows.collect():
        values.setdefault(r["category"], []).append(r["v"])
    got = catalog.trade_value_quantiles_approx(spark, sf).collect()
    assert len(got) == len(values)
    for r in got:
        vs = sorted(values[r["category"]])
        n = len(vs)
        assert r["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(vs) if v == r[name]]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1


def test_sample_by_flow(spark, sf):
    rows = tb.trade_records(spark, sf).where("year <> 'year'")
    m = {r["flow"]: r["count"] for r in rows.groupBy("flow").count().collect()}
    s1 = catalog.trade_sample_by_flow(spark, sf)
    kept = {r["flow"]: r["count"] for r in s1.groupBy("flow").count().collect()}
    for flow, n in m.items():
        assert abs(kept.get(flow, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    assert sorted(map(tuple, s1.collect())) == sorted(map(tuple, catalog.trade_sample_by_flow(spark, sf).collect()))


def test_a_sample_does_not_depend_on_how_the_table_is_stored(spark, sf):
    from tessera.operators.aggregates import sample_within

    rows = tb.trade_records(spark, sf)
    first, second = (sorted(map(str, sample_within(stored, 0.05).collect())) for stored in (rows, rows.repartition(7)))
    assert first == second and first != sorted(map(str, sample_within(rows, 0.05, seed=1).collect()))


def test_tasks_that_count_copies_grow_with_the_table(spark, monkeypatch):
    from tessera.operators import aggregates, quality

    monkeypatch.setattr(aggregates, "DEALT_ROWS", 100)
    rows = spark.range(1000).selectExpr("if(id % 3 = 0, null, id % 300) as a", "string(id % 2) as b")
    found = quality.exact_dedup(rows)
    assert found.rdd.getNumPartitions() == aggregates.sample_within(rows, 0.5).rdd.getNumPartitions() == 11
    assert sorted(map(str, found.collect())) == sorted(map(str, rows.groupBy("a", "b").agg(F.count("*").alias("copies")).collect()))

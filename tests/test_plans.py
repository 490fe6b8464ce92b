"""Physical plans: filters and columns reach the scan, no Python in hot paths,
partial aggregation before the shuffle, and one scan for the rollup."""

import pytest

from tessera.plans import catalog


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def _plan(df):
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_word_count_stays_in_the_jvm(spark, sf):
    plan = _plan(catalog.word_count(spark, sf))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("HashAggregate") >= 2
    assert "ReadSchema: struct<value:string>" in plan


def test_trade_scan_prunes_columns_and_pushes_filters(spark, sf):
    plan = _plan(catalog.trade_country_count(spark, sf))
    assert "EqualTo(country_or_area,Brazil)" in plan.split("PushedFilters:")[1].split("]")[0]
    assert "ReadSchema: struct<country_or_area:string,year:string>" in plan


def test_rollup_scans_once(spark, sf):
    plan = _plan(catalog.fire_monthly_maxima(spark, sf))
    assert plan.count("FileScan parquet") == 1 and "Expand" in plan


@pytest.mark.parametrize("name", ["trade_top_exporters_per_year", "word_top_k", "fire_top_cells_by_area"])
def test_top_k_limits_before_the_shuffle(spark, sf, name):
    df = getattr(catalog, name)(spark, sf)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_word_postings_and_load_audit_shuffle_little(spark, data_root):
    from tessera.operators import quality, words
    from tessera.sources import tables as tb

    def exchanges(df):
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")

    lines = tb.text_lines(spark, f"{data_root}/sf0.001")
    assert exchanges(words.inverted_index_postings(lines)) == 0
    assert exchanges(words.inverted_index(lines)) == 1
    assert exchanges(words.word_document_frequency(lines)) <= 2
    audit = quality.load_audit(tb.trade_records(spark, f"{data_root}/sf0.001"))
    assert audit._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_trade_reports_read_their_rows_once(spark, data_root):
    from tessera.plans import jobs
    from tessera.sources import tables as tb

    read = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = tb.trade_records(spark, f"{data_root}/sf0.001")
    reports = jobs.trade_reports(rows.mapInArrow(seen, rows.schema))
    assert len({r["report"] for r in reports.collect()}) == 8
    assert read.value == rows.count()

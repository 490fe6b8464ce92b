"""Trade and fire statistics over a few lines made up here, worked out by hand."""

import pytest

from tessera.operators import exports, quality, trade, weather, words
from tessera.plans import jobs


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


@pytest.fixture(scope="module")
def lines(spark):
    made = [
        # country, year, code, flow, usd, quantity, category
        ("A", "2015", "01", "Export", "100", "10", "x"),
        ("A", "2015", "01", "Export", "100", "10", "x"),
        ("A", "2015", "02", "Export", "200", "0", "y"),
        ("A", "2016", "01", "Export", "600", "20", "x"),
        ("A", "2016", "02", "Import", "150", "5", "y"),
        ("B", "2016", "01", "Export", "200", "50", "x"),
        ("B", "2016", "02", "Export", "n/a", "1", "y"),
        ("B", "2016", "TOTAL", "Export", "250", "", "all"),
        ("country_or_area", "year", "comm_code", "flow", "trade_usd", "quantity", "category"),
    ]
    names = "country_or_area string, year string, comm_code string, flow string, trade_usd string, quantity string, category string, quantity_name string, commodity string"
    return spark.createDataFrame([(*m, "kg", f"item {m[2]}") for m in made], names)


def test_totals_balance_and_growth(lines):
    assert rows(trade.value_per_country_year(lines), "country_or_area", "flow", "year", "total_usd", "records") == [
        ("A", "Export", "2015", 400.0, 3), ("A", "Export", "2016", 600.0, 1), ("A", "Import", "2016", 150.0, 1), ("B", "Export", "2016", 200.0, 1)]
    assert rows(trade.balance_per_country_year(lines), "country_or_area", "year", "balance") == [("A", "2015", 400.0), ("A", "2016", 450.0), ("B", "2016", 200.0)]
    assert ("B", "Export", "2016", 250.0, 200.0) in rows(trade.total_reconciliation(lines), "country_or_area", "flow", "year", "total_row_usd", "detail_usd")
    grown = [r.asDict() for r in trade.value_growth(lines).where("country_or_area = 'A' and flow = 'Export' and year = 2016").collect()]
    assert len(grown) == 1 and {600.0, 400.0, 0.5} <= set(grown[0].values())


def test_ranks_and_shares(lines):
    assert rows(trade.top_exporters_per_year(lines, k=1), "year", "country_or_area", "export_usd", "rank") == [("2015", "A", 400.0, 1), ("2016", "A", 600.0, 1)]
    assert ("2016", "Export", "01", 800.0, 1) in rows(trade.top_commodities_per_year(lines), "year", "flow", "comm_code", "total_usd", "rank")
    shares = {r["category"]: r.asDict() for r in trade.category_share(lines).where("country_or_area = 'A' and year = '2015'").collect()}
    assert set(shares) == {"x", "y"} and all(0.5 in s.values() for s in shares.values())
    assert rows(trade.distinct_commodities(lines), "country_or_area", "flow", "commodities", "records") == [("A", "Export", 2, 4), ("A", "Import", 1, 1), ("B", "Export", 2, 2)]


def test_unit_prices(lines):
    assert ("01", "2016", 800.0, 70.0, 800 / 70) in rows(trade.weighted_unit_price(lines), "comm_code", "year", "total_usd", "total_quantity", "unit_price")
    assert rows(trade.unit_price_all_countries(lines), "country_or_area", "year", "category", "records", "avg_unit_price") == [
        ("A", "2015", "x", 2, 10.0), ("A", "2016", "x", 1, 30.0), ("A", "2016", "y", 1, 30.0), ("B", "2016", "x", 1, 4.0)]
    # prices 4, 10, 10 and 30: quartiles 8.5, 10 and 15, so 30 lies outside 15 + 1.5 * 6.5
    found = trade.unit_price_distribution(lines).where("comm_code = '01'").first().asDict()
    assert [found[k] for k in ("q1", "median", "q3")] == [8.5, 10.0, 15.0] and found["outliers"] == 1


def test_copies_numbers_and_names(lines):
    assert sorted(r["copies"] for r in quality.exact_dedup(lines).collect()) == [1] * 7 + [2]
    kinds = {(r["field"], r["kind"]): r["n"] for r in quality.number_check(lines, ("trade_usd", "quantity")).collect()}
    assert kinds == {("trade_usd", "plain"): 7, ("trade_usd", "bad"): 1, ("quantity", "plain"): 7, ("quantity", "blank"): 1}
    assert ("01", "item 01", "x", 1, 4) in rows(exports.commodity_lookup(lines), "comm_code", "commodity", "category", "descriptions", "records")


def test_advantage_and_spells(lines):
    got = {(r["year"], r["country"], r["comm_code"]): r["advantage"] for r in exports.revealed_advantage(lines).collect()}
    assert got == {("2015", "a", "01"): 1.0, ("2015", "a", "02"): 1.0, ("2016", "a", "01"): 1.0, ("2016", "b", "01"): 1.0}
    assert rows(exports.export_spells(lines), "country", "comm_code", "first_year", "last_year", "export_usd") == [
        ("a", "01", 2015, 2016, 800.0), ("a", "02", 2015, 2015, 200.0), ("b", "01", 2016, 2016, 200.0)]


def test_fire_statistics(spark):
    made = [(1, 1, 1, "aug", "mon", 10.0, 1.0, 0.0), (2, 1, 1, "aug", "mon", 20.0, 3.0, 4.0), (3, 1, 2, "sep", "tue", None, 2.0, 6.0)]
    fires = spark.createDataFrame(made, "reading_id long, x int, y int, month string, day string, temp double, wind double, area double")
    assert rows(weather.stats_by_weekday(fires), "day", "readings", "avg_temp", "fires", "burned_area") == [("mon", 2, 15.0, 1, 4.0), ("tue", 1, None, 1, 6.0)]
    assert rows(weather.month_weekday_counts(fires), "month", "day", "readings", "fires") == [("aug", "mon", 2, 1), ("sep", "tue", 1, 1)]
    assert rows(weather.cell_summary(fires), "x", "y", "readings", "fires", "total_area", "max_area") == [(1, 1, 2, 1, 4.0, 4.0), (1, 2, 1, 1, 6.0, 6.0)]
    assert rows(weather.cell_monthly_maxima(fires), "x", "y", "month", "max_temp", "max_wind")[:2] == [(1, 1, "anual", 20.0, 3.0), (1, 1, "aug", 20.0, 3.0)]


def test_exports_alike(spark):
    made = [("A", "01", "50"), ("A", "02", "50"), ("B", "01", "20"), ("B", "03", "80"), ("C", "04", "1")]
    trade_lines = spark.createDataFrame([(c, "2015", p, "Export", v) for c, p, v in made], "country_or_area string, year string, comm_code string, flow string, trade_usd string")
    assert rows(exports.export_similarity(trade_lines), "country_a", "country_b", "common", "similarity") == [("a", "b", 1, 0.2)]


def test_trade_reports_are_written_as_text(spark, lines, scratch):
    table = jobs.run_trade_reports(lines, f"{scratch}/reports")
    text = lambda report: [r["value"] for r in spark.read.option("lineSep", "\x00").text(f"{scratch}/reports/{report}").collect()]
    assert "".join(text("ex2")) == "2015\t3\n2016\t5\n"
    assert "".join(text("exe3")) == "Export\t50.0 01\nImport\t5.0 02\n"
    assert "".join(text("exe4")).startswith("2015\t133.33")
    assert table.where("report = 'exe7' and key1 = 'Export' and key2 = '2016'").first()["value"] == 4.0
    with pytest.raises(Exception, match="(?i)exist"):
        jobs.run_trade_reports(lines, f"{scratch}/reports")


def test_skipped_zero_quantities(spark):
    made = [("2015", "x", "10", "0"), ("2015", "x", "10", "5"), ("2016", "x", "10", ""), ("2016", "x", "10", None)]
    brazil = spark.createDataFrame([("Brazil", "Export", "kg", *m) for m in made], "country_or_area string, flow string, quantity_name string, year string, category string, trade_usd string, quantity string")
    assert rows(trade.mean_unit_price(brazil, on_zero="skip"), "year", "avg_unit_price") == [("2015", 2.0)]


def test_hotspots_of_three_cells(spark):
    made = [(1, 1, 1, 8.0), (1, 1, 1, 8.0), (2, 1, 2, 1.0), (3, 5, 5, 0.0)]
    found = rows(weather.cell_hotspots(spark.createDataFrame(made, "reading_id long, x int, y int, area double")), "x", "y", "total_area", "neighbourhood", "z")
    # mean 3, deviation sqrt(38 / 3): (9 - 6) / (s * sqrt((3 * 2 - 4) / 2)) and (0 - 3) / (s * sqrt((3 - 1) / 2))
    z = 3 / (38 / 3) ** 0.5
    assert [r[:4] for r in found] == [(1, 1, 8.0, 2), (1, 2, 1.0, 2), (5, 5, 0.0, 1)]
    assert [r[4] for r in found] == pytest.approx([z, z, -z])


def test_spelling_suggestions(spark):
    text = spark.createDataFrame([("casa casa casa caza cas acsa casal casal a b b ab",)], "value string")
    assert rows(words.spelling_suggestions(text), "word", "n", "suggestion", "suggestion_n") == [
        ("a", 1, "b", 2), ("ab", 1, "b", 2), ("cas", 1, "casa", 3), ("casal", 2, "casa", 3), ("caza", 1, "casa", 3)]


def test_spelling_suggestions_of_very_long_words(spark):
    long, most = "x" * 9000, "y" * 31
    text = spark.createDataFrame([(f"{long}a {long}a {long}b {long} {most} {most} {most}y",)], "value string")
    assert rows(words.spelling_suggestions(text), "word", "n", "suggestion", "suggestion_n") == [
        (long, 1, f"{long}a", 2), (f"{long}b", 1, f"{long}a", 2), (f"{most}y", 1, most, 2)]


def test_commodity_lookup_is_written_by_code(spark, lines, scratch):
    table = jobs.run_commodity_lookup(lines, f"{scratch}/lookup")
    assert [r["comm_code"] for r in table.collect()] == ["01", "02", "TOTAL"]  # header lines name no commodity
    with pytest.raises(Exception, match="(?i)exist"):
        jobs.run_commodity_lookup(lines, f"{scratch}/lookup")

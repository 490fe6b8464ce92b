"""Trade queries on a small hand-written extract with odd rows."""

import math

import pytest
from pyspark.sql import functions as F

from tessera.operators import quality, trade
from tessera.sources.delimited import scan_trade

# Made-up extract lines: a header, a lower-case country, a blank quantity, an
# unreadable value ('n/a') and a value in exponent form ('1e3').
EXTRACT = """country;year;comm_code;unused_3;flow;trade_usd;unused_6;quantity_name;quantity;category
Brazil;2016;020;x;Export;100;0;kg;10;grain
Brazil;2016;030;x;Export;800;0;kg;40;grain
Chile;2016;010;x;Export;300;0;kg;40;fruit
Chile;2016;020;x;Export;200;0;kg;35;grain
Brazil;2016;040;x;Import;n/a;0;items;7;tools
Brazil;2015;050;x;Export;60;0;none;;misc
brazil;2015;020;x;Export;90;0;kg;9;grain
Brazil;2016;060;x;Re-Export;1e3;0;kg;;grain
"""


def _extract(spark, scratch, header=True):
    path = f"{scratch}/extract.csv"
    with open(path, "w") as fh:
        fh.write(EXTRACT if header else EXTRACT.split("\n", 1)[1])
    return scan_trade(spark, path, header=header)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_reader_keeps_text_and_blanks(spark, scratch):
    df = _extract(spark, scratch)
    first = df.where("comm_code = '050'").first()
    assert first["quantity"] == "" and first["comm_code"] == "050"
    assert df.count() == 8


def test_country_count_is_exact(spark, scratch):
    assert _rows(trade.country_count(_extract(spark, scratch))) == [("Brazil", 5)]
    assert _rows(trade.country_count(_extract(spark, scratch), "Peru")) == []


def test_count_per_year_skips_header_lines(spark, scratch):
    expected = [("2015", 2), ("2016", 6)]
    assert _rows(trade.count_per_year(_extract(spark, scratch))) == expected
    # Without header handling the header line is a row whose year is 'year'.
    df = scan_trade(spark, f"{scratch}/extract.csv", header=False)
    assert df.where("year = 'year'").count() == 1
    assert _rows(trade.count_per_year(df)) == expected


def test_top_commodity_per_flow_tie_break(spark, scratch):
    got = _rows(trade.top_commodity_per_flow(_extract(spark, scratch), "2016"))
    assert got == [("Export", 40.0, "010"), ("Import", 7.0, "040")]


def test_mean_value_per_year_drops_unplain_values(spark, scratch):
    assert _rows(trade.mean_value_per_year(_extract(spark, scratch))) == [("2015", 75.0), ("2016", 350.0)]


def test_mean_unit_price_is_mean_of_ratios(spark, scratch):
    got = _rows(trade.mean_unit_price(_extract(spark, scratch)))
    assert got[1] == ("2016", "grain", "kg", 15.0)
    assert got[0][:3] == ("2015", "misc", "none") and math.isinf(got[0][3])


def test_mean_unit_price_ieee_cases(spark):
    # Made-up rows: 0/0 gives NaN, both infinities give NaN, one gives it.
    rows = [
        ("Brazil", "2016", "1", "Export", "0", "kg", "0", "a"),
        ("Brazil", "2016", "1", "Export", "5", "kg", "0", "b"),
        ("Brazil", "2016", "1", "Export", "-5", "kg", "", "b"),
        ("Brazil", "2016", "1", "Export", "5", "kg", "0", "c"),
        ("Brazil", "2016", "1", "Export", "5", "kg", "5", "c"),
        ("Brazil", "2016", "1", "Export", "n/a", "kg", "5", "d"),
    ]
    df = spark.createDataFrame(
        rows, "country_or_area string, year string, comm_code string, flow string, trade_usd string, "
        "quantity_name string, quantity string, category string",
    )
    got = {r["category"]: r["avg_unit_price"] for r in trade.mean_unit_price(df).collect()}
    assert math.isnan(got["a"]) and math.isnan(got["b"]) and got["c"] == math.inf
    assert "d" not in got
    assert trade.unreadable_count(df).first()["left_out"] == 1


def test_max_value_is_true_maximum(spark, scratch):
    got = _rows(trade.max_value_per_unit_year(_extract(spark, scratch)))
    assert got == [("kg", "2015", 90.0), ("kg", "2016", 800.0), ("none", "2015", 60.0)]


def test_count_per_flow_year_counts_bad_numbers(spark, scratch):
    got = _rows(trade.count_per_flow_year(_extract(spark, scratch)))
    assert got == [("Export", "2015", 2), ("Export", "2016", 4), ("Import", "2016", 1), ("Re-Export", "2016", 1)]


def test_typed_load_accounts_for_every_line(spark, scratch):
    _extract(spark, scratch)
    raw = scan_trade(spark, f"{scratch}/extract.csv", header=False)
    from pyspark.sql import functions as F

    raw = raw.withColumn("source_file", F.lit("f")).withColumn("loaded_at", F.current_timestamp())
    typed, quarantine = quality.trade_typed_load(raw)
    headers = raw.where("year = 'year'").count()
    assert typed.count() + quarantine.count() + headers == raw.count()
    assert [r["reason"] for r in quarantine.collect()] == ["bad_trade_usd"]
    row = typed.where("comm_code = '060'").first()
    assert row["trade_usd"] == 1000.0 and row["quantity"] is None and row["year"] == 2016


def test_country_name_variants(spark):
    rows = [("Brazil",)] * 3 + [("brazil",)] * 2 + [("Brazil ",)] + [("Chile",)]
    df = spark.createDataFrame([(c, "2016") for (c,) in rows], "country_or_area string, year string")
    got = {r["variant"]: (r["n"], r["canonical"], r["variants"]) for r in trade.country_name_variants(df).collect()}
    assert got == {
        "Brazil": (3, "Brazil", 3), "brazil": (2, "Brazil", 3), "Brazil ": (1, "Brazil", 3),
        "Chile": (1, "Chile", 1),
    }


def test_exact_quantiles_brute_force(spark):
    import random

    from tessera.operators.quantiles import exact_quantiles

    rng = random.Random(8)
    # One group holds most rows, so it spans several range partitions.
    rows = [("hot", float(rng.randint(0, 500))) for _ in range(3000)]
    rows += [(f"g{i}", float(rng.randint(0, 50))) for i in range(40) for _ in range(rng.randint(1, 9))]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", {"q1": 0.25, "med": 0.5, "q3": 0.75}, partitions=7).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    for g, vs in groups.items():
        vs.sort()
        n = len(vs)
        assert got[g]["n"] == n
        for name, q in (("q1", 0.25), ("med", 0.5), ("q3", 0.75)):
            p = (n - 1) * q
            lo, hi = int(math.floor(p)), int(math.ceil(p))
            assert got[g][name] == pytest.approx(vs[lo] + (p - lo) * (vs[hi] - vs[lo]))


def test_quantiles_do_not_depend_on_exchange_reuse(spark):
    from tessera.operators.quantiles import exact_quantiles

    df = spark.range(6000).select((F.col("id") % 3).alias("g"), F.when(F.col("id") % 2 == 0, 7.0).otherwise((F.col("id") * 37 % 1009).cast("double")).alias("v"))
    want = {r["g"]: r["p"] for r in df.groupBy("g").agg(F.expr("percentile(v, array(0.25, 0.5, 0.75))").alias("p")).collect()}
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        try:
            got = exact_quantiles(df, ["g"], "v", {"a": 0.25, "b": 0.5, "c": 0.75}, partitions=5).collect()
        finally:
            spark.conf.unset("spark.sql.exchange.reuse")
        assert {r["g"]: [r["a"], r["b"], r["c"]] for r in got} == want


def test_unit_price_of_negative_zero_and_skipped_zero(spark):
    from tessera.functions import numbers as num
    from tessera.operators import trade as tr

    row = spark.range(1).select(num.ieee_divide(F.lit(5.0), F.lit("-0").cast("double")), num.ieee_divide(F.lit(-5.0), F.lit("-0").cast("double"))).first()
    assert tuple(row) == (float("-inf"), float("inf"))
    lines = spark.createDataFrame(
        [("Brazil", "2016", "Export", "10", "0", "kg", "a"), ("Brazil", "2016", "Export", "10", "4", "kg", "a")],
        "country_or_area string, year string, flow string, trade_usd string, quantity string, quantity_name string, category string",
    )
    assert tr.mean_unit_price(lines).first()["avg_unit_price"] == float("inf")
    assert tr.mean_unit_price(lines, on_zero="skip").first()["avg_unit_price"] == 2.5

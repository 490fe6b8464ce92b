"""Small named helpers: filters, constants, ordering, layouts and readers."""

from pyspark.sql import functions as F

from tessera.functions import formatting as fmt
from tessera.operators import aggregates, trade, words
from tessera.sources.fasta import scan_fasta


def test_trade_filters(spark):
    df = spark.createDataFrame(
        [("Brazil", "2016", "Export", "5"), ("brazil", "2016", "Export", "+5"), ("Brazil", "2015", "Import", "1e3")],
        "country_or_area string, year string, flow string, trade_usd string",
    )
    assert trade.filter_country(df).count() == 2
    assert trade.filter_year(df, "2016").count() == 2
    assert trade.filter_flow_country(df, "Export", "Brazil").count() == 1
    assert [r["trade_usd"] for r in trade.filter_parsable(df, "trade_usd").collect()] == ["5"]


def test_token_filters(spark):
    df = spark.createDataFrame([("a",), ("",), ("bb",), ("\U0001F600x",)], "word string")
    assert words.filter_empty_tokens(df).count() == 3
    assert [r["word"] for r in words.filter_min_length(df).collect()] == ["bb", "\U0001F600x"]


def test_constants_order_and_layouts(spark):
    df = spark.createDataFrame([("b", 2.0, 1.0), ("a", None, 3.5)], "k string, t double, w double")
    out = aggregates.sort_by_key(aggregates.project_constant(df, tag="x"), "k").select(
        "k", "tag", fmt.weather_layout("t", "w").alias("l"), fmt.pair_layout("k", "w").alias("p")
    ).collect()
    assert [tuple(r) for r in out] == [
        ("a", "x", "temperatura=null, vento=3.5", "a 3.5"),
        ("b", "x", "temperatura=2.0, vento=1.0", "b 1.0"),
    ]
    big = spark.range(1).select(fmt.as_text(F.lit(1.0e7)))
    assert big.first()[0] == "1.0E7"


def test_scan_fasta(spark, scratch):
    with open(f"{scratch}/x.fa", "w") as fh:
        fh.write(">h1\nACGT\n\n>h2\nnn\n")
    assert [r["sequence"] for r in scan_fasta(spark, f"{scratch}/x.fa").collect()] == ["ACGT", "", "nn"]

"""Number grammars and IEEE division."""

import math

import pytest

from tessera.functions import numbers as num

PLAIN_OK = ["5", "-5", ".5", "-.5", "007", "12.25"]
PLAIN_BAD = ["", " 5", "+5", "5.", "1e3", "5d", "NaN", "Infinity", "1.2.3", "-", "5\n", None]
READABLE_OK = ["5", " 123", "+50", "12.", "1.2e+05", "-.5E-3", "7 "]
READABLE_BAD = ["", "n/a", "NaN", "Infinity", "1e", "--5", "5d", "1.2.3", None]


def _eval(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr("v")).collect()]


def test_plain_decimal(spark):
    assert all(_eval(spark, PLAIN_OK, num.is_plain_decimal))
    assert not any(_eval(spark, PLAIN_BAD, num.is_plain_decimal))


def test_readable_number(spark):
    assert all(_eval(spark, READABLE_OK, num.is_readable_number))
    assert not any(_eval(spark, READABLE_BAD, num.is_readable_number))
    assert _eval(spark, ["1.2e+05", " 123", "+50", "12."], num.readable_number) == [120000.0, 123.0, 50.0, 12.0]


def test_ascii_bigint(spark):
    got = _eval(spark, ["0", "4821", "9223372036854775807", "9223372036854775808", "-1", "1.0", " 1"], num.ascii_bigint)
    assert got == [0, 4821, 9223372036854775807, None, None, None, None]


@pytest.mark.parametrize(
    "a,b,expected",
    [(1.0, 0.0, math.inf), (-1.0, 0.0, -math.inf), (0.0, 0.0, math.nan), (6.0, 3.0, 2.0)],
)
def test_ieee_divide(spark, a, b, expected):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(a, b)], "a double, b double")
    got = df.select(num.ieee_divide(F.col("a"), F.col("b"))).first()[0]
    if math.isnan(expected):
        assert math.isnan(got)
    else:
        assert got == expected


def test_parse_number_and_unit_price(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("10", ""), ("10", "4"), ("n/a", "1")], "v string, q string")
    got = df.select(
        num.unit_price(num.parse_number("v"), num.parse_number("q", blank_as_zero=True)).alias("ieee"),
        num.unit_price(num.parse_number("v"), num.parse_number("q", blank_as_zero=True), on_zero="skip").alias("skip"),
    ).collect()
    assert [tuple(r) for r in got] == [(math.inf, None), (2.5, 2.5), (None, None)]
    with pytest.raises(ValueError):
        num.unit_price(F.col("v"), F.col("q"), on_zero="zero")

"""Text layouts of result keys and values.

Results stay typed DataFrames; these expressions render them as the text
lines that key<TAB>value output folders hold. Numbers are rendered by Spark's
own cast to string (``1.0E7``, ``9999999.0``, ``Infinity``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_text(c: Column | str) -> Column:
    return _col(c).cast("string")


def concat_layout(key: Column | str, value: Column | str) -> Column:
    """``{key}{value}``: the two texts joined directly."""
    return F.concat(as_text(key), as_text(value))


def pair_layout(a: Column | str, b: Column | str) -> Column:
    """``{a} {b}``: a two-part key or value joined by one space."""
    return F.concat_ws(" ", as_text(a), as_text(b))


def triple_layout(a: Column | str, b: Column | str, c: Column | str) -> Column:
    """The four-line label of a three-part key; the second name is lower-case."""
    return F.concat(
        F.lit("Key1: "), as_text(a),
        F.lit("\nkey2: "), as_text(b),
        F.lit("\nKey3: "), as_text(c),
        F.lit("\nResultado: "),
    )


def weather_layout(temp: Column | str, wind: Column | str) -> Column:
    """``temperatura={t}, vento={w}``: the value line of the maxima job."""
    return F.concat(
        F.lit("temperatura="), F.coalesce(as_text(temp), F.lit("null")),
        F.lit(", vento="), F.coalesce(as_text(wind), F.lit("null")),
    )


def key_value_line(key: Column | str, value: Column | str) -> Column:
    """``key<TAB>value``: one line of a key/value output folder."""
    return F.concat(
        F.coalesce(as_text(key), F.lit("")),
        F.lit("\t"),
        F.coalesce(as_text(value), F.lit("")),
    )

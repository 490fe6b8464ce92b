"""Tokenizer cases: case, deleted punctuation, separators, symbols that stay."""

import pytest
from pyspark.sql import functions as F

from tessera.functions import text as tx
from tessera.operators import words

CASES = [
    ("The cat, the HAT.", ["the", "cat", "the", "hat"]),
    ("3:14 it's well-known", ["its", "wellknown"]),
    ("a  b", ["a", "b"]),
    ("in/out x@y [z]", ["in/out", "x@y", "[z]"]),
    ("up\tdown", ["up\tdown"]),
    ("one\r\ntwo", ["one", "two"]),
    ("AÇÃO", ["ação"]),
    ("100% (42)", []),
    ("", []),
    ("  lead and trail  ", ["lead", "and", "trail"]),
    ("non breaking zero​width", ["non breaking", "zero​width"]),
    ("ΛΟΓΟΣ ΛΟΓΟΣ's", ["λογος", "λογοσs"]),
]


@pytest.mark.parametrize("line,expected", CASES)
def test_token_array(spark, line, expected):
    got = spark.createDataFrame([(line,)], "value string").select(tx.token_array("value")).first()[0]
    assert got == expected


def test_positions_skip_empty_tokens(spark):
    df = spark.createDataFrame([(1, "a  b, c"), (2, "..."), (3, "x")], "line_id long, value string")
    rows = sorted(words.text_tokens(df).collect())
    assert [tuple(r) for r in rows] == [(1, 0, "a"), (1, 1, "b"), (1, 2, "c"), (3, 0, "x")]


def test_lengths_are_code_points(spark):
    # Made-up line: an emoji, a decomposed accent and a precomposed one.
    df = spark.createDataFrame([("\U0001F600\U0001F600 café café",)], "value string")
    hist = {r["word_len"]: r["n"] for r in words.word_length_histogram(df).collect()}
    assert hist == {2: 1, 5: 1, 4: 1}


def test_histogram_is_word_count_regrouped(spark):
    df = spark.createDataFrame(
        [("a bb ccc bb",), ("Dd, ee! f",), ("ccc",), ("ccc",)], "value string"
    )
    counts = words.word_count(df)
    regrouped = (
        counts.where(F.length("word") >= 2).groupBy(F.length("word").alias("l")).agg(F.sum("n").alias("n"))
    )
    expected = {r["l"]: r["n"] for r in regrouped.collect()}
    got = {r["word_len"]: r["n"] for r in words.word_length_histogram(df).collect()}
    assert got == expected


def test_normalized_count_merges_accent_spellings(spark):
    df = spark.createDataFrame([("café café",), ("ﬁ fi",)], "value string")
    got = {r["word"]: r["n"] for r in words.word_count_normalized(df).collect()}
    assert got == {"café": 2, "ﬁ": 1, "fi": 1}
    plain = {r["word"]: r["n"] for r in words.word_count(df).collect()}
    assert sum(plain.values()) == sum(got.values())

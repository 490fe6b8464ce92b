"""Word statistics against brute-force Python versions on made-up lines."""

import math
import re
from collections import Counter
from itertools import combinations

import pytest

from tessera.operators import words
from tessera.sources.text import parse_key_value

# Made-up lines with repeats, punctuation, empty lines and a CR inside.
LINES = [
    (1, "f1", 1, "O gato, o rato; O GATO."),
    (2, "f1", 2, ""),
    (3, "f1", 3, "rato rato gato\r\nfim"),
    (4, "f2", 1, "o fim"),
    (5, "f2", 2, "O gato, o rato; O GATO."),
    (6, "f3", 1, "   "),
]


def _df(spark):
    return spark.createDataFrame(LINES, "line_id long, file_name string, line_no long, value string")


def _toks(text):
    t = re.sub(r"[,.:;'\"()!?^$*%0-9-]", "", text.lower())
    return [w for w in re.split(r"[ \r\n]", t) if w]


def test_bigrams(spark):
    exp = Counter()
    for _, _, _, v in LINES:
        t = _toks(v)
        exp.update(zip(t, t[1:]))
    got = {(r["first"], r["second"]): r["n"] for r in words.word_bigram_count(_df(spark)).collect()}
    assert got == dict(exp)


def test_cooccurrence(spark):
    exp = Counter()
    for _, _, _, v in LINES:
        exp.update(combinations(sorted(set(_toks(v))), 2))
    got = {(r["word_a"], r["word_b"]): r["lines"] for r in words.word_cooccurrence_in_line(_df(spark)).collect()}
    assert got == dict(exp)


def test_document_frequency_and_tf_idf(spark):
    df = _df(spark)
    freq = {r["word"]: (r["files"], r["lines"], r["n"]) for r in words.word_document_frequency(df).collect()}
    assert freq["gato"] == (2, 3, 5) and freq["fim"] == (2, 2, 2)
    tfidf = {(r["file_name"], r["word"]): r for r in words.word_tf_idf(df).collect()}
    f1_tokens = sum(len(_toks(v)) for _, f, _, v in LINES if f == "f1")
    r = tfidf[("f1", "gato")]
    assert r["tf"] == pytest.approx(3 / f1_tokens)
    assert r["idf"] == pytest.approx(math.log(3 / 2))


def test_top_k_keeps_ties(spark):
    got = {r["word"]: (r["n"], r["rank"]) for r in words.word_top_k(_df(spark), k=2).collect()}
    assert got == {"o": (7, 1), "gato": (5, 2)}


def test_distinct_word_count(spark):
    got = words.distinct_word_count(_df(spark)).first().asDict()
    all_toks = [w for _, _, _, v in LINES for w in _toks(v)]
    c = Counter(all_toks)
    assert got == {"lines": 6, "tokens": len(all_toks), "words": len(c), "hapax": sum(v == 1 for v in c.values())}
    empty = words.distinct_word_count(_df(spark).where("line_id < 0")).collect()
    assert [tuple(r) for r in empty] == [(0, 0, 0, 0)]


def test_line_stats(spark):
    got = {r["file_name"]: tuple(r)[1:] for r in words.line_stats_per_file(_df(spark)).collect()}
    assert got["f1"] == (3, 1, len(_toks(LINES[0][3])) + len(_toks(LINES[2][3])), 23, 3)
    assert got["f3"] == (1, 0, 0, 3, 1)


def test_inverted_index(spark):
    got = {r["word"]: (list(r["line_ids"]), r["lines"]) for r in words.inverted_index(_df(spark)).collect()}
    assert got["gato"] == ([1, 3, 5], 3)
    assert got["fim"] == ([3, 4], 2)


def test_key_value_parse_round_trip(spark):
    # Made-up stored lines: an empty key, no tab, extra tabs and a trailing CR.
    lines = ["al\t12", "\t4821", "no tab here", "a\tb\tc", "cr\t7\r", "big\t9999999999"]
    df = spark.createDataFrame([("s", i, l) for i, l in enumerate(lines)], "shard_file string, line_no long, line string")
    got = [(r["key"], r["value"]) for r in parse_key_value(df).orderBy("line_no").collect()]
    assert got == [("al", "12"), ("", "4821"), ("no tab here", None), ("a", "b\tc"), ("cr", "7"), ("big", "9999999999")]
    for (k, v), line in zip(got, lines):
        if v is not None:
            assert f"{k}\t{v}" == line.rstrip("\r")


def test_shard_merge(spark):
    rows = [
        ("run1/part-0", 1, "al\t2"), ("run1/part-0", 2, "\t9"), ("run1/part-1", 1, "al\t3\r"),
        ("run2/part-0", 1, "al 5"), ("run2/part-0", 2, "be\t5000000000"), ("run2/part-0", 3, "be\t-1"),
        ("run2/part-0", 4, "ce\t99999999999999999999"),
    ]
    df = spark.createDataFrame(rows, "shard_file string, line_no long, line string")
    got = {r["word"]: (r["n"], r["shards"]) for r in words.merge_word_counts(df).collect()}
    assert got == {"al": (5, 2), "be": (5000000000, 1)}
    bad = sorted((r["shard_file"], r["line_no"]) for r in words.invalid_count_lines(df).collect())
    assert bad == [("run1/part-0", 2), ("run2/part-0", 1), ("run2/part-0", 3), ("run2/part-0", 4)]


def test_stored_counts_against_a_fresh_count(spark):
    lines = spark.createDataFrame([(1, "f", 1, "um dois um")], "line_id long, file_name string, line_no long, value string")
    shards = spark.createDataFrame([("r/p0", 1, "um\t1"), ("r/p1", 1, "um\t1"), ("r/p1", 2, "tres\t4"), ("r/p1", 3, "\t9")], "shard_file string, line_no long, line string")
    got = sorted(map(tuple, words.stored_count_check(lines, shards).collect()))
    assert got == [("dois", 1, 0, -1), ("tres", 0, 4, 4), ("um", 2, 2, 0)]


def test_pairs_of_words_are_counted_where_they_are_made(spark):
    import re

    line = " ".join("".join(chr(97 + int(d)) for d in str(k)) for k in range(300))  # a made-up line of 300 different words
    found = words.word_cooccurrence_in_line(spark.createDataFrame([(1, line), (2, line)], "line_id long, value string"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(a#\d+L?, b#", plan)
    assert found.groupBy("lines").count().collect() == [(2, 300 * 299 // 2)]

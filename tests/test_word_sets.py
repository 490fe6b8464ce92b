"""Frequent word sets against a count of all sets of every line."""

from collections import Counter
from itertools import combinations
from random import Random

from tessera.operators.word_sets import frequent_word_sets


def test_word_sets_equal_a_count_of_all_sets(spark):
    draw = Random(3)
    # made-up lines; the frequency of word k falls with k
    lines = [" ".join(("ABCDEFGHI"[k] if draw.random() < 0.3 else "abcdefghi"[k] + "é1.") for k in range(9) if draw.random() < 1 / (k + 1.3)) for _ in range(650)] + [""] * 50
    tokens = [sorted({t for t in line.lower().replace(".", "").translate({c: None for c in range(48, 58)}).split(" ") if t}) for line in lines]
    assert any(len(t) > 1 for t in tokens)
    counts = Counter(" ".join(s) for t in tokens for size in range(2, len(t) + 1) for s in combinations(t, size))
    found = frequent_word_sets(spark.createDataFrame([(line,) for line in lines], "value string"), percent=2)
    got = {r["words"]: (r["size"], r["lines"]) for r in found.collect()}
    assert got == {words: (words.count(" ") + 1, n) for words, n in counts.items() if n >= 14} and got


def test_word_sets_at_exactly_the_limit_and_of_no_lines(spark):
    lines = ["a b"] * 7 + ["c d"] * 6 + ["a"] * 687  # one in a hundred of 700 lines are 7
    found = frequent_word_sets(spark.createDataFrame([(line,) for line in lines], "value string")).collect()
    assert [tuple(r) for r in found] == [("a b", 2, 7)]
    assert frequent_word_sets(spark.createDataFrame([], "value string")).count() == 0


def test_the_tree_gets_frequent_words_only(spark, monkeypatch):
    from tessera.operators import word_sets

    seen, grow = [], word_sets.FPGrowth.fit
    monkeypatch.setattr(word_sets.FPGrowth, "fit", lambda self, data: seen.extend(data.collect()) or grow(self, data))
    lines = [f"a b rare{'x' * k}" for k in range(150)] + ["a alone"] * 2 + [None]
    found = frequent_word_sets(spark.createDataFrame([(line,) for line in lines], "value string"), percent=2)
    assert [tuple(r) for r in found.collect()] == [("a b", 2, 150)]
    assert len(seen) == 150 and all(len(r["items"]) == 2 for r in seen)

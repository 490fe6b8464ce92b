"""Repeated passages against a comparison of all positions. All texts are made up."""

import random
from collections import defaultdict

import pytest

from tessera.operators import passages
from tessera.operators.passages import repeated_passages

SCHEMA = "line_id long, file_name string, line_no long, value string"


def by_hand(files, least):
    places = defaultdict(list)
    for name, words in files.items():
        for i in range(len(words)):
            for j in range(i + 1, len(words) + 1):
                places[tuple(words[i:j])].append(name)
    covered = set()
    for passage, where in places.items():
        covered |= {part for part in (passage[1:], passage[:-1]) if part and len(places[part]) == len(where)}
    return {
        (" ".join(p), len(p), len(where), len(set(where)))
        for p, where in places.items() if len(p) >= least and len(set(where)) > 1 and p not in covered
    }


def as_lines(files, draw):
    rows = []
    for name, words in files.items():
        at = no = 0
        while at < len(words):
            n = draw.randint(0, 5)
            no += draw.randint(0, 2)  # some lines share their number: then the id decides
            rows.append((len(rows), name, no, draw.choice([" ", ", ", "\r\n"]).join(words[at : at + n]).upper() + draw.choice(["", " 7.", "\r"])))
            at += n
        rows.append((len(rows), name, no + 1, None))
    return rows


@pytest.mark.parametrize(("chunk", "tried"), [(1 << 10, 1 << 18), (4, 8), (4, 24)])
def test_passages_equal_a_comparison_of_all_positions(spark, chunk, tried):
    draw = random.Random(8)
    text = lambda n, letters: [draw.choice(letters) for _ in range(n)]
    long = text(45, "abcdefghijklmnop")
    files = {
        "copy": long, "quote": text(6, "xyz") + long[3:40] + text(5, "xyz"), "twice": long[10:30] + ["é"] + long[10:31],
        "few words": text(40, "ab"), "few more": text(30, "ab"), "same": ["ha"] * 9, "same again": ["ha"] * 12, "short": ["ha"], "alone": text(12, "uvw") * 2,
    }
    rows = as_lines(files, draw)
    draw.shuffle(rows)
    found = [tuple(r) for r in repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(3), least=3, chunk=chunk, tried=tried).collect()]
    expected = by_hand(files, 3)
    assert len(found) == len(set(found)) and max(r[1] for r in found) == 37
    assert set(found) == expected


def test_passages_of_no_lines_and_of_one_file(spark):
    assert repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
    assert repeated_passages(spark.createDataFrame([(1, "a", 1, "one two three four " * 3), (2, "b", 1, "")], SCHEMA)).count() == 0


def test_only_words_that_can_start_a_passage_are_described_in_full(spark, monkeypatch):
    described, shared = [], passages._shared
    monkeypatch.setattr(passages, "_shared", lambda found: described.append(found.count()) or shared(found))
    alone = lambda name: " ".join(f"{name}{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(600))
    copied = " ".join(f"z{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(300))
    rows = [(1, "one", 1, f"{alone('x')} {copied}"), (2, "two", 1, f"{alone('y')} {copied}")]
    assert [tuple(r)[1:] for r in repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()] == [(300, 2, 2)]
    assert described[0] == 2


def test_a_frequent_passage_has_few_keys_to_compare(spark, monkeypatch):
    compared, openings = [], passages._openings
    monkeypatch.setattr(passages, "_openings", lambda keys: compared.append(keys.groupBy("key_a").count().agg({"count": "max"}).first()[0]) or openings(keys))
    often = lambda name: " ".join(f"{name}{chr(97 + k // 26)}{chr(97 + k % 26)} one two three four" for k in range(300))
    rows = [(1, "one", 1, often("x")), (2, "two", 1, often("y"))]
    assert [tuple(r) for r in repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()] == [("one two three four", 4, 600, 2)]
    assert compared == [4]


def test_passages_with_long_words_are_whole(spark):
    words = ["a" * 64, "é" * 65, "b" * 5000, "c"]
    rows = [(1, "one", 1, " ".join(["x", *words, "y"])), (2, "two", 1, " ".join(words)), (3, "three", 1, " ".join([*words[:2], "b" * 4999, "c"]))]
    assert [tuple(r) for r in repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()] == [(" ".join(words), 4, 2, 2)]

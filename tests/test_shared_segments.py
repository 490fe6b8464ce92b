"""Shared stretches against a comparison of all positions. All sequences are made up."""

import random

import pytest

from tessera.operators.shared_segments import shared_segments

OTHER = str.maketrans("ACGT", "TGCA")


def by_hand(records, least):
    found = set()
    for (file_a, no_a), a in records.items():
        for (file_b, no_b), b in records.items():
            if (file_a, no_a) >= (file_b, no_b):
                continue
            for strand, text in (("+", b), ("-", b.translate(OTHER)[::-1])):
                alike = lambda i, j: 0 <= i < len(a) and 0 <= j < len(text) and a[i] == text[j] and a[i] in "ACGT"
                for i in range(len(a)):
                    for j in range(len(text)):
                        if alike(i, j) and not alike(i - 1, j - 1):
                            n = 1
                            while alike(i + n, j + n):
                                n += 1
                            if n >= least:
                                found.add((file_a, no_a, i, file_b, no_b, j if strand == "+" else len(b) - j - n, strand, n))
    return found


@pytest.mark.parametrize("block", [1 << 16, 16])
def test_segments_equal_a_comparison_of_all_positions(spark, block):
    draw = random.Random(4)
    text = lambda n: "".join(draw.choice("ACGT") for _ in range(n))
    common = text(70)
    records = {
        ("a.fa", 1): text(20) + common + text(5), ("a.fa", 2): common[10:50] + "N" + common[51:],
        ("b.fa", 1): text(7) + common[5:60].translate(OTHER)[::-1] + text(9), ("b.fa", 2): "ACGT" * 6 + "R" + common, ("é.fa", 1): "A" * 12 + "T" * 12,
        ("é.fa", 2): "", ("é.fa", 3): "ACG",
    }
    lines = []
    for (file, _), sequence in records.items():
        own, width = [">record"], draw.randint(3, 30)
        own += [draw.choice(["", " "]) + (s.lower() if draw.random() < 0.3 else s) + "\r" for s in (sequence[k : k + width] for k in range(0, len(sequence), width))]
        lines += [(file, line) for line in [*own, ""]]
    rows = [(file, no, line) for no, (file, line) in enumerate(lines)]
    found = shared_segments(spark.createDataFrame(rows, "file_name string, line_no long, value string").repartition(3), least=8, block=block).collect()
    assert len(found) == len(set(map(tuple, found))) > 10 and {r["strand"] for r in found} == {"+", "-"}
    assert set(map(tuple, found)) == by_hand(records, 8)


def test_segments_of_no_lines(spark):
    assert shared_segments(spark.createDataFrame([], "file_name string, line_no long, value string")).count() == 0


def test_seeds_are_not_sent_to_every_task(spark):
    draw = random.Random(5)
    text = "".join(draw.choice("ACGT") for _ in range(400))
    rows = [(file, no, line) for file in ("a.fa", "b.fa") for no, line in enumerate([">r", text])]
    found = shared_segments(spark.createDataFrame(rows, "file_name string, line_no long, value string"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=merge" in plan and [r["length"] for r in found.collect()] == [400]

"""Open reading frames, masked runs and country fitness against plain versions."""

import random

import numpy as np
import pytest

from tessera.operators import exports, reading_frames, sequence

CODE = dict(zip((a + b + c for a in "TCAG" for b in "TCAG" for c in "TCAG"), reading_frames.AMINO_ACIDS, strict=True))


def plain_frames(text):
    """Codon by codon, as the definition reads."""
    found = []
    for strand, read in (("+", text), ("-", text[::-1].translate(str.maketrans("ACGT", "TGCA")))):
        for frame in range(3):
            start = None
            for at in range(frame, len(read) - 2, 3):
                codon = read[at : at + 3]
                if start is None and codon == "ATG":
                    start, protein = at, ""
                if start is None:
                    continue
                if CODE.get(codon) == "*":
                    span = (start, at + 3) if strand == "+" else (len(read) - at - 3, len(read) - start)
                    found.append((strand, *span, protein))
                    start = None
                else:
                    protein += CODE.get(codon, "X")
    return sorted(found)


@pytest.fixture(scope="module")
def records():
    draw = random.Random(4)
    whole = ["".join(draw.choices("ACGTN", (9, 9, 9, 9, 1), k=k)) for k in (1, 2, 3, 50, 700, 2000)]
    whole += ["ATG" + "N" * 90 + "TAA", "", "TTACAT", "ATGATGTAG"]
    return [text if k % 2 else text.replace("G", "g") for k, text in enumerate(whole)]


@pytest.fixture(scope="module")
def lines(spark, records):
    """The records as one file, in lines of changing width."""
    draw, rows = random.Random(5), [("f", 1, "ACGT")]
    for text in records:
        rows.append(("f", len(rows) + 1, ">made up"))
        while text:
            width = draw.choice((1, 2, 7, 60, 400))
            rows.append(("f", len(rows) + 1, text[:width] + draw.choice(("", "\r", " "))))
            text = text[width:]
            if draw.random() < 0.1:
                rows.append(("f", len(rows) + 1, ""))
    return spark.createDataFrame(rows, "file_name string, line_no long, value string")


@pytest.mark.parametrize("piece", [3, 30, reading_frames.PIECE])
def test_frames_match_the_definition(lines, records, piece):
    got = sorted(tuple(r)[1:] for r in reading_frames.open_reading_frames(lines, piece).collect())
    assert got == sorted((k + 1, *frame) for k, text in enumerate(records) for frame in plain_frames(text.upper()))


def test_masked_runs_match_the_definition(lines, records):
    expected = []
    for k, text in enumerate(records):
        for kind, inside in (("unknown", "Nn".__contains__), ("soft_masked", str.islower)):
            flags = [False, *map(inside, text), False]
            edges = [i for i in range(len(text) + 1) if flags[i] != flags[i + 1]]
            expected += [(k + 1, kind, a, z) for a, z in zip(edges[::2], edges[1::2], strict=True)]
    assert sorted(tuple(r)[1:] for r in sequence.masked_intervals(lines).collect()) == sorted(expected)


def test_positions_do_not_depend_on_chunks(lines, spark):
    from pyspark.sql import functions as F

    from tessera.operators.scans import sums_since

    flagged = lines.withColumn("head", F.col("value").startswith(">"))
    places = [
        sorted(tuple(r) for r in sums_since(flagged, ["file_name"], "line_no", "head", "no", {"off": F.length("value")}, size).select("line_no", "no", "off").collect())
        for size in (1, 3, 1 << 16)
    ]
    total, number, expected = 0, 0, []
    for row in sorted(lines.collect(), key=lambda r: r["line_no"]):
        if row["value"].startswith(">"):
            total, number = 0, number + 1
        expected.append((row["line_no"], number, total))
        total += len(row["value"])
    assert places == [expected] * 3


def test_fitness_matches_dense_matrices(spark):
    draw = np.random.default_rng(2)
    values = draw.integers(1, 1000, (6, 9)) * (draw.random((6, 9)) < 0.7)
    made = [(f"C{c}", "2015", f"{p:02}", "Export", str(v)) for (c, p), v in np.ndenumerate(values) if v]
    trade = spark.createDataFrame(made, "country_or_area string, year string, comm_code string, flow string, trade_usd string")
    strong = (values / values.sum(1, keepdims=True)) / (values.sum(0) / values.sum()) >= 1 - 1e-9
    fitness, quality = np.ones(6), np.ones(9)
    for _ in range(20):
        fitness, quality = strong @ quality, 1 / (strong.T @ (1 / fitness))
        fitness, quality = fitness / fitness.mean(), quality / quality.mean()
    got = {r["country"]: (r["commodities"], r["fitness"]) for r in exports.country_fitness(trade).collect()}
    assert got == {f"c{c}": (strong[c].sum(), pytest.approx(fitness[c])) for c in range(6)}

"""FASTA records, symbol counts, entropy, k-mers and GC windows against
brute-force versions on small made-up files."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.operators import scans, sequence


def _lines(spark, files):
    rows, lid = [], 0
    for name, text in files.items():
        for no, value in enumerate(text.split("\n"), start=1):
            lid += 1
            rows.append((lid, name, no, value))
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no long, value string")


def _records(files):
    """Brute force: (file, record_no) -> (header, joined sequence lines)."""
    out = {}
    for name, text in files.items():
        rec, header, parts = 0, None, []
        for value in text.split("\n"):
            if value.startswith(">"):
                if rec:
                    out[(name, rec)] = (header, "".join(parts))
                rec, header, parts = rec + 1, value, []
            elif rec:
                parts.append("".join(ch for ch in value if ch not in " \t\r\n"))
        if rec:
            out[(name, rec)] = (header, "".join(parts))
    return out


# Made-up FASTA files: lines before the first header, blank lines, CRs,
# lower-case stretches, N runs, ambiguity codes and a record with no bases.
FILES = {
    "a.fa": "junk before\n>r1 first record\r\nACGTNNac\r\nggtt\r\n\r\n>r2\nRYKM\n\n>empty one\n>r4  spaced  desc \nAAAA\nCC",
    "b.fa": ">x\n" + "\n".join("".join(random.Random(i).choice("ACGTacgtN") for _ in range(7)) for i in range(40)),
}


@pytest.mark.parametrize("seq,bits", [("AAAA", 0.0), ("aaTT", 1.0), ("ACGT", 2.0)])
def test_entropy_cases(spark, seq, bits):
    df = _lines(spark, {"f": f">h\n{seq}"})
    got = sequence.base_entropy(df).select("total_bits").distinct().collect()
    assert len(got) == 1 and got[0][0] == pytest.approx(bits, abs=1e-12)


def test_base_counts_brute_force(spark):
    df = _lines(spark, FILES)
    expected = Counter()
    for text in FILES.values():
        for value in text.split("\n"):
            if not value.startswith(">"):
                expected.update(ch for ch in value.upper() if ch not in " \t\r\n")
    got = {r["base"]: r["n"] for r in sequence.base_counts(df).collect()}
    assert got == dict(expected)


def test_records_table(spark):
    df = _lines(spark, FILES)
    got = {(r["file_name"], r["record_no"]): r for r in sequence.records_table(df).collect()}
    brute = _records(FILES)
    assert set(got) == set(brute)
    assert got[("a.fa", 1)]["seq_id"] == "r1" and got[("a.fa", 1)]["description"] == "first record"
    assert got[("a.fa", 1)]["sequence"] == "ACGTNNacggtt"
    assert got[("a.fa", 3)]["sequence"] == "" and got[("a.fa", 3)]["length"] == 0
    assert got[("a.fa", 4)]["description"] == "spaced  desc"


def test_record_stats_and_entropy(spark):
    df = _lines(spark, FILES)
    stats = {(r["file_name"], r["record_no"]): r for r in sequence.record_stats(df).collect()}
    ent = {(r["file_name"], r["record_no"]): r for r in sequence.entropy_per_record(df).collect()}
    for key, (_, seq) in _records(FILES).items():
        s = stats[key]
        acgt = sum(ch in "ACGTacgt" for ch in seq)
        assert s["length"] == len(seq)
        assert s["n_count"] == sum(ch in "Nn" for ch in seq)
        assert s["soft_masked"] == sum(ch.islower() for ch in seq)
        assert s["other"] == sum(ch not in "ACGTNacgtn" for ch in seq)
        assert (s["gc"] is None) == (acgt == 0)
        if acgt:
            assert s["gc"] == pytest.approx(sum(ch in "GCgc" for ch in seq) / acgt)
        if seq:
            c = Counter(seq.upper())
            h = -sum(v / len(seq) * math.log2(v / len(seq)) for v in c.values())
            assert ent[key]["entropy"] == pytest.approx(h, abs=1e-9)
        else:
            assert key not in ent


def test_kmers_cross_line_breaks(spark):
    df = _lines(spark, FILES)
    expected = Counter()
    for _, seq in _records(FILES).values():
        s = seq.upper()
        expected.update(s[i:i + 3] for i in range(len(s) - 2) if set(s[i:i + 3]) <= set("ACGT"))
    got = {r["kmer"]: r["n"] for r in sequence.kmer_counts(df, k=3).collect()}
    assert got == dict(expected)


def test_gc_windows(spark):
    df = _lines(spark, FILES)
    expected = {}
    for (f, r), (_, seq) in _records(FILES).items():
        s = seq.upper()
        for st in range(0, len(s), 10):
            p = s[st:st + 10]
            acgt = sum(ch in "ACGT" for ch in p)
            expected[(f, r, st)] = (len(p), acgt, sum(ch in "GC" for ch in p) / acgt if acgt else None)
    got = {
        (x["file_name"], x["record_no"], x["start"]): (x["length"], x["acgt"], x["gc"])
        for x in sequence.gc_windows(df, w=10).collect()
    }
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k][:2] == v[:2]
        assert (got[k][2] is None and v[2] is None) or got[k][2] == pytest.approx(v[2])


def test_running_sum_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(g, o, rng.randint(0, 3)) for g in ("a", "b") for o in rng.sample(range(1000), 300)]
    df = spark.createDataFrame(rows, "g string, o long, v long")
    got = {(r["g"], r["o"]): r["s"] for r in scans.running_sum(df, ["g"], "o", F.col("v"), "s", chunk_size=16).collect()}
    for g, o, _ in rows:
        assert got[(g, o)] == sum(v for gg, oo, v in rows if gg == g and oo <= o)


def test_running_sum_puts_ties_in_order(spark):
    rows = [(o, t, 10 * o + t) for o in (1, 2, 40) for t in range(5)]
    df = spark.createDataFrame([("g", *r) for r in reversed(rows)], "g string, o long, t long, v long")
    got = {(r.o, r.t): r.s for r in scans.running_sum(df, ["g"], "o", "v", "s", chunk_size=16, then="t").collect()}
    assert got == {(o, t): sum(r[2] for r in rows if r[:2] <= (o, t)) for o, t, _ in rows}


def test_sequence_lines_keep_blank_lines(spark):
    df = _lines(spark, FILES)
    got = sequence.sequence_lines(df)
    assert got.count() == sum(not v.startswith(">") for t in FILES.values() for v in t.split("\n"))

"""DNA sequence statistics over FASTA lines.

Input is a DataFrame of FASTA lines: ``file_name``, ``line_no`` (order within
the file), ``value`` and, for line-level output, ``line_id``. A record is a
'>' header line and the lines after it in the same file up to the next
header; lines before a file's first header belong to no record.

Records are numbered by a chunked running count of header lines
(:func:`tessera.operators.scans.running_sum`), and positions inside a record
by a chunked running sum of line lengths, so neither a huge file nor a record
holding a large share of all bases is ever ordered inside one task. Symbol
counts are taken per line with string-length arithmetic and summed, instead of
one row per base.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import sequence as sq
from tessera.operators.scans import running_sum, sums_since

# Symbols counted by string arithmetic; any other symbol is rare and exploded.
COMMON_SYMBOLS = ["A", "C", "G", "T", "N"]
# First symbols of a line that travel without the line; the longest k-mer.
HEAD = 64


def sequence_lines(lines: DataFrame) -> DataFrame:
    """``line_id``, ``sequence``: every non-header line, unchanged."""
    return lines.where(~sq.is_header("value")).select(
        "line_id", F.col("value").alias("sequence")
    )


def with_records(lines: DataFrame) -> DataFrame:
    """Lines that belong to a record, with ``record_no`` (1-based header order
    in the file) and ``is_header``."""
    d = lines.withColumn("is_header", sq.is_header("value"))
    d = running_sum(d, ["file_name"], "line_no", F.col("is_header").cast("int"), "record_no")
    return d.where(F.col("record_no") > 0).withColumn("record_no", F.col("record_no").cast("int"))


def symbol_counts(df: DataFrame, keys: list[str], seq_col: str = "seq") -> DataFrame:
    """``keys``, ``base``, ``n``: occurrences of each symbol of an upper-cased,
    white-space-free sequence column, summed per key."""
    s = F.col(seq_col)
    common = [
        F.struct(F.lit(b).alias("base"), sq.count_matching(s, b).alias("n")) for b in COMMON_SYMBOLS
    ]
    rest = F.transform(
        sq.symbol_list(F.regexp_replace(s, "[" + "".join(COMMON_SYMBOLS) + "]", "")),
        lambda c: F.struct(c.alias("base"), F.lit(1).cast("bigint").alias("n")),
    )
    per_line = df.select(*keys, F.explode(F.concat(F.array(*common), rest)).alias("c")).where(
        F.col("c.n") > 0
    )
    return per_line.groupBy(*keys, F.col("c.base").alias("base")).agg(
        F.sum("c.n").cast("bigint").alias("n")
    )


def base_counts(lines: DataFrame) -> DataFrame:
    """``base``, ``n``: symbols of all sequence lines, pooled over files."""
    seq = lines.where(~sq.is_header("value")).select(
        F.upper(sq.symbols("value")).alias("seq")
    )
    return symbol_counts(seq.where(F.length("seq") > 0), [])


def entropy_from_counts(counts: DataFrame) -> DataFrame:
    """``base``, ``n``, ``bits``, ``total_bits`` from a (base, n) table.

    p = n / N; bits = -p log2 p; total_bits is their sum. The input holds one
    row per symbol, so the two global sums are tiny scalar subqueries.
    """
    total = counts.agg(F.sum("n")).scalar()
    p = F.col("n") / total
    bits = -p * F.log2(p)
    with_bits = counts.select("base", "n", bits.alias("bits"))
    total_bits = with_bits.agg(F.sum("bits")).scalar()
    return with_bits.withColumn("total_bits", total_bits)


def base_entropy(lines: DataFrame) -> DataFrame:
    """Shannon entropy in bits of the pooled symbol distribution, per symbol."""
    return entropy_from_counts(base_counts(lines))


def _record_sequences(lines: DataFrame) -> DataFrame:
    """Sequence lines of records: keys, ``line_no`` and ``seq`` (no white space)."""
    return with_records(lines).where(~F.col("is_header")).select(
        "file_name", "record_no", "line_no", sq.symbols("value").alias("seq")
    )


def record_stats(lines: DataFrame) -> DataFrame:
    """Per record: ``length``, ``gc``, ``n_count``, ``soft_masked``, ``other``."""
    recs = with_records(lines)
    seq = F.when(~F.col("is_header"), sq.symbols("value")).otherwise(F.lit(""))
    per_line = recs.select(
        "file_name", "record_no",
        F.length(seq).cast("bigint").alias("length"),
        sq.count_matching(seq, "[GCgc]").alias("gc"),
        sq.count_matching(seq, "[ACGTacgt]").alias("acgt"),
        sq.count_matching(seq, "[Nn]").alias("n_count"),
        sq.count_matching(seq, r"\p{Ll}").alias("soft_masked"),
        sq.count_matching(seq, "[ACGTNacgtn]").alias("known"),
    )
    g = per_line.groupBy("file_name", "record_no").agg(
        F.sum("length").cast("bigint").alias("length"),
        F.sum("gc").alias("gc_n"),
        F.sum("acgt").alias("acgt"),
        F.sum("n_count").cast("bigint").alias("n_count"),
        F.sum("soft_masked").cast("bigint").alias("soft_masked"),
        F.sum("known").alias("known"),
    )
    return g.select(
        "file_name", "record_no", "length",
        F.when(F.col("acgt") > 0, F.col("gc_n") / F.col("acgt")).alias("gc"),
        "n_count", "soft_masked",
        (F.col("length") - F.col("known")).cast("bigint").alias("other"),
    )


def entropy_per_record(lines: DataFrame) -> DataFrame:
    """``file_name``, ``record_no``, ``symbols``, ``entropy`` for records with symbols.

    -sum p log2 p = log2 N - (sum n log2 n) / N, so one aggregate per record
    over its symbol counts is enough.
    """
    seq = _record_sequences(lines).select(
        "file_name", "record_no", F.upper("seq").alias("seq")
    ).where(F.length("seq") > 0)
    counts = symbol_counts(seq, ["file_name", "record_no"])
    g = counts.groupBy("file_name", "record_no").agg(
        F.sum("n").cast("bigint").alias("symbols"),
        F.sum(F.col("n") * F.log2("n")).alias("nlogn"),
    )
    entropy = F.greatest(F.lit(0.0), F.log2("symbols") - F.col("nlogn") / F.col("symbols"))
    return g.select("file_name", "record_no", "symbols", entropy.alias("entropy"))


def positioned_sequence(lines: DataFrame, seq: Column | None = None, counts: dict[str, str] | None = None) -> DataFrame:
    """Non-empty sequence lines of records: ``record_no``, ``seq`` (upper-cased and
    white-space free unless given), its length ``len``, and from the record's
    beginning up to the line the symbols (``off``) and non-empty lines (``ord``).

    ``counts`` names character classes whose symbols are counted up to the line
    as well. One chunked pass gives all of it.
    """
    hdr = sq.is_header("value")
    seq = F.upper(sq.symbols("value")) if seq is None else seq
    d = lines.select("file_name", "line_no", hdr.alias("is_header"), F.when(~hdr, seq).otherwise(F.lit("")).alias("seq"))
    d = d.withColumn("len", F.length("seq").cast("bigint")).withColumn("head", F.substring("seq", 1, HEAD))
    sums = {"off": F.col("len"), "ord": (F.col("len") > 0).cast("int")}
    sums |= {name: sq.count_matching("seq", symbols) for name, symbols in (counts or {}).items()}
    d = sums_since(d, ["file_name"], "line_no", "is_header", "record_no", sums)
    return d.where((F.col("record_no") > 0) & (F.col("len") > 0)).withColumn("record_no", F.col("record_no").cast("int"))


def kmer_occurrences(lines: DataFrame, k: int = 3) -> DataFrame:
    """``file_name``, ``record_no``, ``kmer``: one row per overlapping k-mer
    of A, C, G, T within a record.

    A k-mer may cross line breaks. Each line borrows the first k - 1 symbols
    that follow it in its record: the next k - 1 non-empty lines each send
    their first k - 1 symbols back to it (a small, bounded group per line).
    """
    if k > HEAD:
        raise ValueError(f"k must be at most {HEAD}: {k}")
    placed = positioned_sequence(lines)
    seq = placed.select("file_name", "record_no", "ord", "seq")
    if k > 1:
        offsets = F.sequence(F.lit(1), F.lit(k - 1))
        sent = placed.select(
            "file_name", "record_no", F.explode(offsets).alias("j"), "ord",
            F.substring("head", 1, k - 1).alias("head"),
        ).select("file_name", "record_no", (F.col("ord") - F.col("j")).alias("ord"), "j", "head")
        carry = sent.groupBy("file_name", "record_no", "ord").agg(
            F.substring(
                F.array_join(
                    F.transform(
                        F.array_sort(F.collect_list(F.struct("j", "head"))), lambda x: x["head"]
                    ),
                    "",
                ),
                1,
                k - 1,
            ).alias("carry")
        )
        seq = seq.join(carry, ["file_name", "record_no", "ord"], "left")
        text = F.concat("seq", F.coalesce("carry", F.lit("")))
    else:
        text = F.col("seq")
    # A zero-width lookahead finds every overlapping k-mer start. A match that
    # began inside the borrowed tail would be shorter than k, so none does.
    found = F.regexp_extract_all(text, F.lit(f"(?=([ACGT]{{{k}}}))"), 1)
    return seq.select("file_name", "record_no", F.explode(found).alias("kmer"))


def kmer_counts(lines: DataFrame, k: int = 3) -> DataFrame:
    """``kmer``, ``n``: overlapping k-mers of A, C, G, T over all records."""
    return kmer_occurrences(lines, k).groupBy("kmer").agg(F.count(F.lit(1)).alias("n"))


def record_kmer_counts(lines: DataFrame, k: int = 3) -> DataFrame:
    """``file_name``, ``record_no``, ``kmer``, ``n``: the k-mer profile of each record."""
    return (
        kmer_occurrences(lines, k)
        .groupBy("file_name", "record_no", "kmer")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def gc_windows(lines: DataFrame, w: int = 1000) -> DataFrame:
    """GC content of consecutive windows of ``w`` symbols along every record.

    A line's offset in its record comes from the chunked running sum of line
    lengths; each line then splits into the (at most a few) windows it
    overlaps, and the pieces are summed per window.
    """
    seq = positioned_sequence(lines).withColumn("end", F.col("off") + F.col("len"))
    first = F.floor(F.col("off") / w)
    last = F.floor((F.col("end") - 1) / w)

    def piece(i):
        lo = F.greatest(i * w, F.col("off"))
        hi = F.least((i + 1) * w, F.col("end"))
        part = F.substring("seq", (lo - F.col("off") + 1).cast("int"), (hi - lo).cast("int"))
        return F.struct(
            (i * w).alias("start"),
            F.length(part).alias("length"),
            sq.count_matching(part, "[ACGT]").alias("acgt"),
            sq.count_matching(part, "[GC]").alias("gc"),
        )

    pieces = seq.select(
        "file_name", "record_no",
        F.explode(F.transform(F.sequence(first, last), piece)).alias("p"),
    )
    g = pieces.groupBy("file_name", "record_no", F.col("p.start").cast("bigint").alias("start")).agg(
        F.sum("p.length").cast("int").alias("length"),
        F.sum("p.acgt").cast("int").alias("acgt"),
        F.sum("p.gc").alias("gc_n"),
    )
    return g.select(
        "file_name", "record_no", "start", "length", "acgt",
        F.when(F.col("acgt") > 0, F.col("gc_n") / F.col("acgt")).alias("gc"),
    )


def records_table(lines: DataFrame) -> DataFrame:
    """One row per record: ``seq_id``, ``description``, ``sequence``, ``length``.

    CRs and trailing spaces are removed from every line first. The sequence is
    assembled from its lines in order; its size is the record's own size.
    """
    clean = lines.withColumn("value", F.rtrim(F.regexp_replace("value", "\r", "")))
    recs = with_records(clean)
    header = F.when(F.col("is_header"), F.col("value"))
    body = F.when(~F.col("is_header"), F.struct("line_no", sq.symbols("value").alias("s")))
    g = recs.groupBy("file_name", "record_no").agg(
        F.max(header).alias("header"),
        F.collect_list(body).alias("parts"),
    )
    sequence = F.array_join(F.transform(F.array_sort("parts"), lambda x: x["s"]), "")
    return g.select(
        "file_name", "record_no",
        F.regexp_extract("header", r"^>(\S*)", 1).alias("seq_id"),
        F.regexp_replace(F.regexp_extract("header", r"^>\S*(.*)$", 1), r"^\s+|\s+$", "").alias(
            "description"
        ),
        sequence.alias("sequence"),
    ).withColumn("length", F.length("sequence").cast("bigint"))



def runs_of(pattern: str) -> Callable[[Column | str], Column]:
    """A column function: the runs of a text that match ``pattern``, each with its
    ``start``, ``length`` and ``earlier``, the symbols of earlier runs."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("earlier", pa.int64())]))
    find = re.compile(pattern).finditer

    @F.arrow_udf("array<struct<start:bigint,length:bigint,earlier:bigint>>")
    def runs(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts.to_pylist():
            earlier, own = 0, []
            for start, end in (m.span() for m in find(text or "")):
                own.append((start, end - start, earlier))
                earlier += end - start
            found.append(own)
        return pa.array([[dict(zip(("start", "length", "earlier"), r, strict=True)) for r in own] for own in found], type=kind)

    return runs


def masked_intervals(lines: DataFrame) -> DataFrame:
    """``file_name``, ``record_no``, ``kind``, ``start``, ``end``: every longest run
    of unknown (N, n) and of soft-masked (lower-case) symbols of a record.

    A run may cross any number of lines. Its parts are those with the same number
    of other symbols before them, so they meet by that number, combined before
    the shuffle, and no record is read in order by one task.
    """
    lower = r"\p{Ll}"
    placed = positioned_sequence(lines, sq.symbols("value"), {"unknown": "[Nn]", "soft_masked": lower})
    parts = lambda kind, runs: F.transform(runs, lambda r: F.struct(
        F.lit(kind).alias("kind"), (F.col("off") + r["start"]).alias("start"), r["length"].alias("length"),
        (F.col("off") + r["start"] - F.col(kind) - r["earlier"]).alias("others"),
    ))
    found = F.concat(
        parts("unknown", runs_of("[Nn]+")("seq")),
        parts("soft_masked", runs_of("a+")(F.regexp_replace("seq", lower, "a"))),
    )
    runs = placed.select("file_name", "record_no", F.inline(found)).groupBy("file_name", "record_no", "kind", "others")
    whole = runs.agg(F.min("start").alias("start"), F.sum("length").alias("length"))
    return whole.select("file_name", "record_no", "kind", "start", (F.col("start") + F.col("length")).alias("end"))

"""Open reading frames of DNA records, translated to protein.

A record is cut into pieces of bounded size, each with the two symbols after it,
so that every codon begins in one piece. A piece is translated in all six frames
and falls apart at its stop codons. What lies between two stops of a piece is
done; the parts at its edges are joined with those of its neighbours.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.sequence import positioned_sequence
from tessera.session import materialize

#: Symbols of a piece; a multiple of three, so that frames agree between pieces.
PIECE = 3 << 14
BASES = "TCAG"
#: The standard genetic code: amino acids of TTT, TTC, TTA, TTG, TCT, ... GGG; * is a stop.
AMINO_ACIDS = "FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG"
UNKNOWN = "X"
_PART = pa.struct([
    ("strand", pa.string()), ("frame", pa.int32()), ("nth", pa.int32()), ("at", pa.int64()),
    ("after_stop", pa.bool_()), ("before_stop", pa.bool_()), ("protein", pa.string()),
])


def _codes() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digit of each byte (4: no base), and the amino acid of a codon's number on
    the strand as given and on its reverse complement."""
    digit = np.full(256, 4, dtype=np.int64)
    digit[[ord(b) for b in BASES]] = range(4)
    forward = np.full((5, 5, 5), ord(UNKNOWN), dtype=np.uint8)
    forward[:4, :4, :4] = np.frombuffer(AMINO_ACIDS.encode(), np.uint8).reshape(4, 4, 4)
    partner = [BASES.index(b) for b in "AGTC"] + [4]  # of T, C, A and G
    backward = forward[np.ix_(partner, partner, partner)].transpose(2, 1, 0)
    return digit, forward.ravel(), backward.ravel()


def parts_of(text: str, start: int, piece: int) -> list[tuple]:
    """Parts of a piece between its stops, in all frames, in the order of the
    sequence as given. Parts between two stops that hold no start are left out."""
    digit, forward, backward = _codes()
    base = digit[np.frombuffer(text.encode("ascii", "replace"), np.uint8)]
    number = (base[:-2] * 25 + base[1:-1] * 5 + base[2:])[:piece]
    found = []
    for strand, table in (("+", forward), ("-", backward)):
        for frame in range(3):
            at, proteins = start + frame, table[number[frame::3]].tobytes().decode().split("*")
            for nth, protein in enumerate(proteins):
                inner = 0 < nth < len(proteins) - 1
                if not inner or "M" in protein:
                    found.append((strand, frame, nth, at, nth > 0, nth < len(proteins) - 1, protein))
                at += 3 * len(protein) + 3
    return found


def open_reading_frames(lines: DataFrame, piece: int = PIECE) -> DataFrame:
    """``file_name``, ``record_no``, ``strand``, ``start``, ``end``, ``protein`` of
    every open reading frame: from the first ATG after a stop codon, or after the
    strand's beginning, to the next stop, which ``end`` includes.

    Codons with a symbol other than A, C, G and T are X. ``start`` and ``end`` are
    places on the sequence as given, on both strands. ``piece`` is a multiple of 3.
    """
    if piece % 3:
        raise ValueError(f"piece must be a multiple of 3: {piece}")
    seq = positioned_sequence(lines).withColumn("end", F.col("off") + F.col("len"))

    def share(i):
        low, high = F.greatest(i * piece, F.col("off")), F.least((i + 1) * piece + 2, F.col("end"))
        text = F.substring("seq", (low - F.col("off") + 1).cast("int"), (high - low).cast("int"))
        return F.struct(i.alias("piece"), low.alias("low"), text.alias("text"))

    first = F.floor(F.greatest(F.col("off") - 2, F.lit(0)) / piece)
    shares = seq.select("file_name", "record_no", F.inline(F.transform(F.sequence(first, F.floor((F.col("end") - 1) / piece)), share)))
    ordered = F.array_sort(F.collect_list(F.struct("low", "text")))
    pieces = shares.groupBy("file_name", "record_no", "piece").agg(F.array_join(ordered["text"], "").alias("text"))

    @F.arrow_udf("array<struct<strand:string,frame:int,nth:int,at:bigint,after_stop:boolean,before_stop:boolean,protein:string>>")
    def translated(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        names = [f.name for f in _PART]
        return pa.array([
            [dict(zip(names, part, strict=True)) for part in parts_of(text, number * piece, piece)]
            for text, number in zip(texts.to_pylist(), numbers.to_pylist(), strict=True)
        ], type=pa.list_(_PART))

    # about as large as the result, and read by both branches below
    parts = materialize(pieces.select("file_name", "record_no", "piece", F.inline(translated("text", "piece"))))
    whole = F.col("after_stop") & F.col("before_stop")
    keys = ["file_name", "record_no", "strand", "frame"]
    # an edge part goes on until one begins after a stop
    order = Window.partitionBy(*keys).orderBy("piece", "nth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    edges = parts.where(~whole).withColumn("stretch", F.sum(F.col("after_stop").cast("int")).over(order))
    joined = edges.groupBy(*keys, "stretch").agg(
        F.min("at").alias("at"), F.max("after_stop").alias("after_stop"), F.max("before_stop").alias("before_stop"),
        F.array_join(F.array_sort(F.collect_list(F.struct("piece", "nth", "protein")))["protein"], "").alias("protein"),
    )
    columns = [*keys, "at", "after_stop", "before_stop", "protein"]
    every = parts.where(whole).select(*columns).unionByName(joined.select(*columns))
    forward = F.col("strand") == "+"
    read = F.when(forward, F.col("protein")).otherwise(F.reverse("protein"))
    opened = every.where(F.when(forward, F.col("before_stop")).otherwise(F.col("after_stop")) & F.col("protein").contains("M"))
    opened = opened.withColumn("whole", F.length("protein")).withColumn("protein", F.substr(read, F.instr(read, "M")))
    length = 3 * (F.length("protein") + 1)
    start = F.when(forward, F.col("at") + 3 * (F.col("whole") + 1) - length).otherwise(F.col("at") - 3)
    return opened.select("file_name", "record_no", "strand", start.alias("start"), (start + length).alias("end"), "protein")

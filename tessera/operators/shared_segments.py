"""Stretches of DNA that two records share, on either strand.

Every 16 bases in a row are a seed, known by a number that is the same for both
strands. Records are cut into blocks of bounded size with a little overlap, so no task
reads a record as a whole. There is a seed for nearly every base, so their rows hold
numbers only, and those that just one record has are left out before any are paired. A
seed also tells the bases beside it: of all places where two records have the same
seed, only those matter at which the match can't go on to one side. A shared stretch of any length thus leaves two rows, its ends, and these meet by
the difference (on the other strand the sum) of their positions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.sequence import positioned_sequence
from tessera.session import materialize

#: Positions of a record that one task reads at once.
BLOCK = 1 << 16
#: Two bits tell 32 bases in 64 bits.
LONGEST_SEED = 31
NO_BASE = 4
_BASE = np.full(256, NO_BASE, dtype=np.uint8)
_BASE[[ord(c) for c in "ACGT"]] = range(4)  # a base and its complement add up to 3
_SEEDS = "file long, record_no int, at long, seed long, reverse boolean, both boolean, before byte, after byte"


def seeds(size: int, block: int):
    """For a (file, record, block) of pieces, its seeds with the bases beside them."""

    def work(key: tuple[pa.Scalar, ...], pieces: pa.Table) -> pa.Table:
        first = key[2].as_py() * block - 1
        base = np.full(block + size + 1, NO_BASE, dtype=np.uint8)
        for start, text in zip(pieces["start"].to_pylist(), pieces["piece"].to_pylist(), strict=True):
            base[start - first : start - first + len(text)] = _BASE[np.frombuffer(text.encode("ascii", "replace"), dtype=np.uint8)]
        known = np.concatenate([[0], np.cumsum(base < NO_BASE)])
        at = np.flatnonzero(known[1 + size : -1] - known[1 : -1 - size] == size) + 1
        forward, backward = np.zeros(len(at), dtype=np.int64), np.zeros(len(at), dtype=np.int64)
        for k in range(size):
            forward = forward << 2 | base[at + k]
            backward |= (3 - base[at + k].astype(np.int64)) << 2 * k
        return pa.table({
            "file": pa.array(np.full(len(at), key[0].as_py(), dtype=np.int64)), "record_no": pa.array(np.full(len(at), key[1].as_py(), dtype=np.int32)),
            "at": pa.array(at + first), "seed": pa.array(np.minimum(forward, backward)), "reverse": pa.array(backward < forward), "both": pa.array(backward == forward),
            "before": pa.array(base[at - 1].astype(np.int8)), "after": pa.array(base[at + size].astype(np.int8)),
        })

    return work


def record_seeds(lines: DataFrame, files: DataFrame, size: int, block: int = BLOCK) -> DataFrame:
    """All seeds of all records: where they are, their number, whether that is read
    from the other strand (or alike on both), and the bases before and after.
    ``files`` has the number (``file``) of each ``file_name``."""
    placed = positioned_sequence(lines).withColumn("end", F.col("off") + F.col("len"))
    # block b reads from one base before it to `size` bases after it
    reads = F.sequence(F.greatest(F.floor((F.col("off") - size) / block), F.lit(0)), F.floor(F.col("end") / block))
    spread = placed.select("file_name", "record_no", "off", "end", "seq", F.explode(reads).alias("block"))
    low, high = F.greatest("off", F.col("block") * block - 1), F.least("end", (F.col("block") + 1) * block + size)
    piece = F.substring("seq", (low - F.col("off") + 1).cast("int"), (high - low).cast("int"))
    pieces = spread.where(low < high).select("file_name", "record_no", "block", low.alias("start"), piece.alias("piece"))
    return pieces.join(files, "file_name").groupBy("file", "record_no", "block").applyInArrow(seeds(size, block), _SEEDS)


def shared_segments(lines: DataFrame, least: int = 16, block: int = BLOCK) -> DataFrame:
    """``file_a``, ``record_a``, ``start_a``, ``file_b``, ``record_b``, ``start_b``,
    ``strand``, ``length``: every longest stretch of at least ``least`` known bases that
    two records share, as it stands ('+') or as its reverse complement ('-').

    Each pair of places has a row, so a stretch repeated in many records has one for
    every two of them; the work before that grows with the number of bases.
    """
    if not 1 <= least <= LONGEST_SEED:
        raise ValueError(f"least must be from 1 to {LONGEST_SEED}: {least}")
    in_order = lines.select("file_name").distinct().orderBy("file_name")
    files = materialize(in_order.select("file_name", F.monotonically_increasing_id().alias("file")))
    found = record_seeds(lines, files, least, block)
    record, alike = F.struct("file", "record_no"), Window.partitionBy("seed")
    found = found.select("*", F.min(record).over(alike).alias("first"), F.max(record).over(alike).alias("last"))
    found = materialize(found.where("first != last").drop("first", "last"))
    side = lambda s: found.select("seed", *(F.col(c).alias(f"{c}_{s}") for c in found.columns if c != "seed"))
    first = F.struct("file_a", "record_no_a") < F.struct("file_b", "record_no_b")
    # seeds are far more than the lines they come from, by which Spark guesses their
    # size; without the hint it may send all of them to every task
    pairs = side("a").hint("merge").join(side("b"), "seed").where(first)
    same = F.col("reverse_a") == F.col("reverse_b")
    strands = F.when(F.col("both_a"), F.array(F.lit("+"), F.lit("-"))).when(same, F.array(F.lit("+"))).otherwise(F.array(F.lit("-")))
    pairs = pairs.withColumn("strand", F.explode(strands))

    forward = F.col("strand") == "+"
    next_to = lambda own, other, opposite: (F.col(own) < NO_BASE) & (F.col(own) == F.when(forward, F.col(other)).otherwise(3 - F.col(opposite)))
    opens, closes = ~next_to("before_a", "before_b", "after_b"), ~next_to("after_a", "after_b", "before_b")
    line = F.when(forward, F.col("at_b") - F.col("at_a")).otherwise(F.col("at_b") + F.col("at_a"))
    keys = ["file_a", "record_no_a", "file_b", "record_no_b", "strand", "line"]
    ends = pairs.select(*keys[:-1], line.alias("line"), "at_a", "at_b", opens.alias("opens"), closes.alias("closes")).where("opens or closes")
    # in order, ends alternate: where one opens, the next row that closes is its own or the one after
    after = lambda c: F.lead(c).over(Window.partitionBy(*keys).orderBy("at_a"))
    ends = ends.select("*", F.when(F.col("closes"), F.col("at_a")).otherwise(after("at_a")).alias("last_a"), F.when(F.col("closes"), F.col("at_b")).otherwise(after("at_b")).alias("last_b"))
    found = ends.where("opens").select(
        *keys[:-2], F.col("at_a").alias("start_a"), F.least("at_b", "last_b").alias("start_b"), "strand", (F.col("last_a") - F.col("at_a") + least).alias("length")
    )
    for s in ("a", "b"):
        found = found.join(files.select(F.col("file").alias(f"file_{s}"), F.col("file_name").alias(f"name_{s}")), f"file_{s}")
    return found.select(
        F.col("name_a").alias("file_a"), F.col("record_no_a").alias("record_a"), "start_a",
        F.col("name_b").alias("file_b"), F.col("record_no_b").alias("record_b"), "start_b", "strand", "length",
    )

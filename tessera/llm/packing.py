"""Packing of tokenized documents into fixed-length training sequences.

A document gives its ids plus one end id. Whole sequence lengths go out as they
are. The rest, shorter than a sequence, is placed online: of all fill levels at
which it fits, the one is taken that leaves the smallest sum of squared numbers
of windows per level. This keeps the levels mixed, so that later rests find a
window they complete. The numbers per level are one array, and a window leaves
memory when it is full.

When many windows stand open, and at the end of the input, the emptiest windows
are cut up to fill the fullest ones, so that one partial window stays. The last
one is cut into sequences whose lengths are powers of two, which need no
padding. Each task packs the documents it reads; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from . import spans
from .bpe import BytePairTokenizer

SEQUENCE_LENGTH = 1024
END_ID = 0
MOST_OPEN = 2048
#: Sequence ids of one task start at its number times this.
IDS_PER_TASK = 1 << 36


@dataclass
class Piece:
    doc: object
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        """The first ``at`` ids and the others."""
        return (
            Piece(self.doc, self.start, self.ids[:at], self.doc_tokens),
            Piece(self.doc, self.start + at, self.ids[at:], self.doc_tokens),
        )


@dataclass
class Window:
    fill: int = 0
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.fill += len(piece.ids)


class SumOfSquaresPacker:
    """Places rests of documents; full windows collect in ``done``."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.levels = np.zeros(length + 1, dtype=np.int64)
        self.open: list[list[Window]] = [[] for _ in range(length)]
        self.done: list[Window] = []

    def level_for(self, size: int) -> int:
        """Fill level (0: a new window) at which ``size`` ids leave the smallest
        sum of squares; of equal ones, the fullest."""
        room = self.length - size + 1
        change = 2 * (self.levels[size : size + room] - self.levels[:room] + 1)
        change[0] = 2 * self.levels[size] + 1
        change[-1] = 1 - 2 * self.levels[room - 1]
        change[1:][self.levels[1:room] == 0] = np.iinfo(np.int64).max
        return room - 1 - int(change[::-1].argmin())

    def put(self, window: Window) -> None:
        if window.fill == self.length:
            self.done.append(window)
        elif window.fill:
            self.levels[window.fill] += 1
            self.open[window.fill].append(window)

    def place(self, piece: Piece) -> None:
        level = self.level_for(len(piece.ids))
        window = Window()
        if level:
            self.levels[level] -= 1
            window = self.open[level].pop()
        window.add(piece)
        self.put(window)

    def settle(self) -> None:
        """Fill the fullest open windows with what the emptiest ones hold."""
        left = [w for level in reversed(self.open) for w in level]
        self.levels[:] = 0
        self.open = [[] for _ in range(self.length)]
        low = len(left) - 1
        for high, window in enumerate(left):
            while window.fill < self.length and low > high:
                piece = left[low].pieces.pop()
                left[low].fill -= len(piece.ids)
                room = self.length - window.fill
                if len(piece.ids) > room:
                    piece, rest = piece.cut(room)
                    left[low].add(rest)
                window.add(piece)
                low -= not left[low].fill
            self.put(window)

    def finish(self) -> None:
        """Settle, then cut the last window into powers of two."""
        self.settle()
        for window in [w for level in self.open for w in level]:
            for power in (1 << k for k in reversed(range(self.length.bit_length())) if window.fill >> k & 1):
                part = Window()
                while part.fill < power:
                    piece = window.pieces.pop(0)
                    if len(piece.ids) > power - part.fill:
                        piece, rest = piece.cut(power - part.fill)
                        window.pieces.insert(0, rest)
                    part.add(piece)
                self.done.append(part)
        self.levels[:] = 0
        self.open = [[] for _ in range(self.length)]


def pack_documents(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """One row per piece: the id column, ``start`` (ids of the document before
    it), ``length``, ``ids``, ``doc_tokens`` (with the end id), ``sequence_id``
    and ``offset`` in the sequence.

    A null or empty text is its end id alone. Repeated rows are packed as often
    as they come; an empty table gives no piece. ``length`` is a power of two.
    """
    if length & (length - 1):
        raise ValueError(f"length must be a power of two: {length}")
    kind = docs.schema[id_col].dataType
    schema = T.StructType([
        T.StructField(id_col, kind),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids", T.ArrayType(T.IntegerType())),
        T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
    ])

    def rows(windows: list[Window], first: int, id_type: pa.DataType) -> pa.RecordBatch:
        placed = [(first + k, p) for k, w in enumerate(windows) for p in w.pieces]
        sizes = np.array([len(p.ids) for _, p in placed], dtype=np.int64)
        sequence = np.array([k for k, _ in placed], dtype=np.int64)
        before = spans.prefix(sizes)[:-1]
        begins = np.append(True, sequence[1:] != sequence[:-1])
        ids = pa.ListArray.from_arrays(pa.array(spans.prefix(sizes).astype(np.int32)), pa.array(np.concatenate([p.ids for _, p in placed])))
        columns = [
            pa.array([p.doc for _, p in placed], type=id_type),
            pa.array([p.start for _, p in placed], type=pa.int64()),
            pa.array(sizes),
            ids,
            pa.array([p.doc_tokens for _, p in placed], type=pa.int64()),
            pa.array(sequence),
            pa.array(before - before[begins][np.cumsum(begins) - 1]),
        ]
        return pa.RecordBatch.from_arrays(columns, names=schema.names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, given, id_type = SumOfSquaresPacker(length), TaskContext.get().partitionId() * IDS_PER_TASK, pa.null()
        for batch in batches:
            id_type, at = batch.column(0).type, 0
            for texts in spans.slices(batch.column(1)):
                lists = tokenizer.encode(texts)
                edges = lists.offsets.to_numpy()
                flat = lists.values.to_numpy()
                for k, doc in enumerate(batch.column(0).slice(at, len(texts)).to_pylist()):
                    ids = np.append(flat[edges[k] : edges[k + 1]], np.int32(end_id))
                    whole = len(ids) // length * length
                    for start in range(0, whole, length):
                        packer.put(Window(length, [Piece(doc, start, ids[start : start + length], len(ids))]))
                    if whole < len(ids):
                        packer.place(Piece(doc, whole, ids[whole:], len(ids)))
                at += len(texts)
                if packer.levels.sum() > MOST_OPEN:
                    packer.settle()
                if packer.done:
                    yield rows(packer.done, given, id_type)
                    given += len(packer.done)
                    packer.done = []
        packer.finish()
        if packer.done:
            yield rows(packer.done, given, id_type)

    return docs.select(id_col, text_col).mapInArrow(pack, schema)

"""Quality classifier: a factorisation machine over hashed words, structure
statistics and metadata.

Besides a weight, every feature has a short vector, and two features that occur
together add the product of their vectors. The sum over all pairs equals half of
"square of the sum minus sum of the squares", so a score takes time linear in the
document's features.

The model is fitted on a bounded sample of labelled documents (``most_rows``),
whose features are small enough for one process; scoring runs in the tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import spans
from .quality_rules import MEASURES, measure

WORD_FEATURES = 1 << 14
STATISTICS = ("bias", "length", "word_length", "symbols", "repeated_lines", "repeated_words", "upper_case", "shouted", "no_words", "stutter")
SIZE = WORD_FEATURES + len(STATISTICS)
MOST_ROWS = 10_000


@dataclass
class Features:
    """Features of consecutive documents: ids, values, and where each begins."""

    ids: np.ndarray
    values: np.ndarray
    begins: np.ndarray


def _statistics(column: pa.Array) -> np.ndarray:
    measured = measure(column)
    m = {name: measured.field(i).to_numpy().astype(np.float64) for i, name in enumerate(MEASURES)}
    words, lines, letters = (np.maximum(m[k], 1) for k in ("n_words", "n_lines", "n_letters"))
    return np.stack([
        np.ones(len(column)),
        np.log1p(m["n_words"]) / 10,
        np.minimum(m["word_chars"] / words / 10, 3),
        np.minimum(m["n_symbols"] / words, 3),
        m["n_dup_lines"] / lines,
        m["n_repeat_words"] / words,
        m["n_upper"] / letters,
        m["n_shouted"] / words,
        m["n_words"] == 0,
    ], axis=1).astype(np.float32)


def features(column: pa.Array, *metadata: pa.Array) -> Features:
    """Words by their share of the text, statistics, and a feature for each value
    of the metadata columns. A null or blank text has the statistics of no words."""
    data, ends = spans.text_bytes(column)
    data = spans.lower_ascii(data)
    starts, stops, of_text = spans.words(data, ends)
    counts = np.diff(of_text)
    doc = np.repeat(np.arange(len(column), dtype=np.int64), counts)
    hashes = spans.span_hashes(data, starts, stops)
    word = (hashes % np.uint64(WORD_FEATURES)).astype(np.int64)
    values = 1 / np.sqrt(np.maximum(counts, 1))[doc]
    for k, extra in enumerate(metadata):
        named = pa.array([f"{k}={v}" for v in extra.to_pylist()])
        text, edges = spans.text_bytes(named)
        doc = np.append(doc, np.arange(len(column)))
        word = np.append(word, (spans.span_hashes(text, edges[:-1], edges[1:]) % np.uint64(WORD_FEATURES)).astype(np.int64))
        values = np.append(values, np.ones(len(column)))
    keys, place = np.unique(doc * SIZE + word, return_inverse=True)
    summed = np.bincount(place, weights=values, minlength=len(keys))
    again = np.append(False, (hashes[1:] == hashes[:-1]) & (doc[1 : len(hashes)] == doc[: len(hashes) - 1])) if len(hashes) else np.zeros(0)
    stutter = np.bincount(doc[: len(hashes)], weights=again, minlength=len(column)) / np.maximum(counts, 1)
    statistics = np.column_stack([_statistics(column), stutter]).astype(np.float32)
    own = np.arange(len(column), dtype=np.int64)[:, None] * SIZE + WORD_FEATURES + np.arange(len(STATISTICS))
    keys, summed = np.append(keys, own.ravel()), np.append(summed, statistics.ravel())
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    return Features((keys % SIZE).astype(np.int32), summed[order].astype(np.float32), np.searchsorted(keys, np.arange(len(column)) * SIZE))


@dataclass
class FactorisationMachine:
    weights: np.ndarray
    vectors: np.ndarray

    def margins(self, f: Features) -> tuple[np.ndarray, np.ndarray]:
        """Score before the logistic function, and the summed vectors."""
        scaled = self.vectors[f.ids] * f.values[:, None]
        total = np.add.reduceat(scaled, f.begins, axis=0)
        squares = np.add.reduceat((scaled * scaled).sum(axis=1), f.begins)
        linear = np.add.reduceat(self.weights[f.ids] * f.values, f.begins)
        return linear + 0.5 * ((total * total).sum(axis=1) - squares), total

    def scores(self, f: Features) -> np.ndarray:
        if not len(f.begins):
            return np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self.margins(f)[0].astype(np.float64), -30, 30)))


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], factors: int = 6, passes: int = 12, rate: float = 0.05, batch: int = 128) -> FactorisationMachine:
    """Fit to (ids, values, label) rows by adaptive gradient steps on log loss.
    The result depends on the rows and their order only."""
    if not rows:
        return FactorisationMachine(np.zeros(SIZE, np.float32), np.zeros((SIZE, factors), np.float32))
    draw = np.random.default_rng(11)
    model = FactorisationMachine(np.zeros(SIZE, np.float32), (0.01 * draw.standard_normal((SIZE, factors))).astype(np.float32))
    seen_w, seen_v = np.full(SIZE, 1e-3, np.float32), np.full((SIZE, factors), 1e-3, np.float32)
    for _ in range(passes):
        order = draw.permutation(len(rows))
        for at in range(0, len(rows), batch):
            some = [rows[k] for k in order[at : at + batch]]
            sizes = np.array([len(r[0]) for r in some])
            f = Features(np.concatenate([r[0] for r in some]), np.concatenate([r[1] for r in some]), spans.prefix(sizes)[:-1])
            margin, total = model.margins(f)
            error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - np.array([r[2] for r in some])
            pull = np.repeat(error / len(some), sizes).astype(np.float32) * f.values
            ids, place = np.unique(f.ids, return_inverse=True)
            by_w = np.bincount(place, weights=pull, minlength=len(ids)).astype(np.float32) + 1e-6 * model.weights[ids]
            part = pull[:, None] * (np.repeat(total, sizes, axis=0) - model.vectors[f.ids] * f.values[:, None])
            by_v = np.stack([np.bincount(place, weights=part[:, k], minlength=len(ids)) for k in range(part.shape[1])], axis=1).astype(np.float32)
            by_v += 1e-5 * model.vectors[ids]
            seen_w[ids] += by_w**2
            seen_v[ids] += by_v**2
            model.weights[ids] -= 2 * rate * by_w / np.sqrt(seen_w[ids])
            model.vectors[ids] -= rate * by_v / np.sqrt(seen_v[ids])
    return model


def _sparse() -> Callable[..., Column]:
    """A column function: text (and metadata columns) to its features."""

    @F.arrow_udf("struct<ids:array<int>,vals:array<float>>")
    def sparse(text: pa.Array, *metadata: pa.Array) -> pa.Array:
        f = features(text, *metadata)
        edges = pa.array(np.append(f.begins, len(f.ids)).astype(np.int32))
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(edges, pa.array(f.ids)), pa.ListArray.from_arrays(edges, pa.array(f.values))], names=["ids", "vals"])

    return sparse


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    metadata: tuple[str, ...] = (),
    most_rows: int = MOST_ROWS,
) -> FactorisationMachine:
    """Fit a model on at most ``most_rows`` labelled documents, chosen by the hash
    of their id. Labels other than 0 and 1, and labels without a document, don't
    count. Without any label the model gives 0.5 everywhere."""
    chosen = (
        labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id").limit(most_rows)
    )
    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *(F.col(c).cast("string").alias(f"metadata{k}") for k, c in enumerate(metadata)))
    rows = (
        given.join(F.broadcast(chosen), "id")
        .select(F.xxhash64("id").alias("at"), "label", F.xxhash64("text").alias("own"), _sparse()("text", *given.columns[2:]).alias("f"))
        .orderBy("at", "label", "own").limit(most_rows)  # an id may stand on any number of rows
        .toArrow().sort_by([("at", "ascending"), ("label", "ascending"), ("own", "ascending")])
    )
    found = rows["f"].combine_chunks()
    ids, values = found.field(0), found.field(1)
    return fit([
        (ids[k].values.to_numpy(), values[k].values.to_numpy(), label)
        for k, label in enumerate(rows["label"].to_pylist())
    ])


def scorer(model: FactorisationMachine) -> Callable[..., Column]:
    """A column function: text (and metadata columns) to a score from 0 to 1."""

    @F.arrow_udf("double")
    def score(text: pa.Array, *metadata: pa.Array) -> pa.Array:
        found, at = [np.zeros(0)], 0
        for part in spans.slices(text):
            found.append(model.scores(features(part, *(m.slice(at, len(part)) for m in metadata))))
            at += len(part)
        return pa.array(np.concatenate(found).astype(np.float64))

    return score

"""Readings unlike all others, by an isolation forest.

A tree cuts a small sample of readings at random places until each stands alone.
Readings that few cuts set apart are unusual. Trees need a few hundred readings each,
whatever the size of the table, so they are grown from a sample of bounded size that
a hash chooses; every reading is then scored in the tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ml import CLUSTER_FEATURES
from tessera.operators.quality import one_per_reading

TREES, SAMPLE = 200, 256
#: Least number of standard deviations that a tree's first cuts reach on each side.
REACH = 4.0


@dataclass
class Tree:
    """Nodes in order: the value that is cut, where, the node below the cut (the one
    above it follows), and for an end (``value`` -1) the number of cuts that lead
    there, with those that its readings would still need."""

    value: np.ndarray
    cut: np.ndarray
    below: np.ndarray
    depth: np.ndarray


def cuts_needed(count: int) -> float:
    """Mean number of cuts that set one of ``count`` readings apart."""
    return 2 * (np.log(count - 1) + np.euler_gamma) - 2 * (count - 1) / count if count > 2 else float(count == 2)


def grow(sample: np.ndarray, draw: np.random.Generator) -> Tree:
    """Cut a sample at random until each reading stands alone or has as many equals
    as are left. The room that is cut reaches beyond the sample, so that a reading
    outside of it is set apart as well."""
    nodes: list[list[float]] = [[-1, 0.0, 0, 0.0]]
    middle, spread = sample.mean(axis=0), REACH * sample.std(axis=0)
    low, high = np.minimum(sample.min(axis=0), middle - spread), np.maximum(sample.max(axis=0), middle + spread)
    open_nodes, deepest = [(0, sample, low, high, 0)], 2 * int(np.ceil(np.log2(max(len(sample), 2))))
    while open_nodes:
        at, rows, low, high, depth = open_nodes.pop()
        wide = np.flatnonzero(high > low)
        if len(rows) <= 1 or depth >= deepest or not len(wide) or (rows == rows[0]).all():
            nodes[at][3] = depth + cuts_needed(len(rows))
            continue
        k = int(draw.choice(wide))
        cut = draw.uniform(low[k], high[k])
        nodes[at][:3] = [k, cut, len(nodes)]
        nodes += [[-1, 0.0, 0, 0.0], [-1, 0.0, 0, 0.0]]
        under = rows[:, k] < cut
        below, above = high.copy(), low.copy()
        below[k] = above[k] = cut
        open_nodes += [(len(nodes) - 2, rows[under], low, below, depth + 1), (len(nodes) - 1, rows[~under], above, high, depth + 1)]
    value, cut, below, depth = (np.array(c) for c in zip(*nodes, strict=True))
    return Tree(value.astype(np.int64), cut, below.astype(np.int64), depth)


def forest_scores(trees: list[Tree], rows: np.ndarray) -> np.ndarray:
    """From 0 to 1, larger for readings that fewer cuts set apart."""
    total = np.zeros(len(rows))
    for tree in trees:
        node, going = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
        while going.size:
            going = going[tree.value[node[going]] >= 0]
            at = node[going]
            node[going] = tree.below[at] + (rows[going, tree.value[at]] >= tree.cut[at])
        total += tree.depth[node]
    return 2.0 ** (-total / max(len(trees), 1) / cuts_needed(SAMPLE))


def weather_anomalies(readings: DataFrame, seed: int = 7, trees: int = TREES) -> DataFrame:
    """``reading_id``, ``score``: how unlike the others a reading's weather is.

    Readings whose weather isn't known in full or isn't finite are left out, resent ones
    count once. The same readings and seed give the same scores, however they are stored.
    """
    number = [F.col(c).cast("double") for c in CLUSTER_FEATURES]
    known = one_per_reading(readings).select("reading_id", *(c.alias(name) for c, name in zip(number, CLUSTER_FEATURES, strict=True)))
    for name in CLUSTER_FEATURES:
        known = known.where(F.col(name).isNotNull() & ~F.isnan(name) & (F.abs(name) < float("inf")))
    chosen = known.orderBy(F.xxhash64("reading_id", F.lit(seed)), "reading_id").limit(trees * SAMPLE).toArrow()
    pool = np.column_stack([chosen[name].to_numpy() for name in CLUSTER_FEATURES])
    draw = np.random.default_rng(seed)
    forest = [grow(pool[draw.permutation(len(pool))[:SAMPLE]], draw) for _ in range(trees if len(pool) else 0)]

    @F.arrow_udf("double")
    def score(*values: pa.Array) -> pa.Array:
        return pa.array(forest_scores(forest, np.column_stack([v.to_numpy(zero_copy_only=False) for v in values])))

    return known.select("reading_id", score(*CLUSTER_FEATURES).alias("score"))

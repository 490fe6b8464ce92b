"""Near-duplicate documents: circulant MinHash, then exact similarity.

1. Each text becomes a set of word shingles. Texts with equal sets are one class
   and go on as one document, however many copies there are.
2. One permutation scatters the shingles, a second one, shifted by one place per
   coordinate, gives the whole signature: coordinate k of a document is the
   smallest entry of the second permutation found k places after any of its
   shingles. Two tables thus do the work of hundreds of hash functions.
3. Documents that agree on a band of coordinates are candidates. Each is tied to
   the smallest document of its band, never to all others in it, and the tied
   groups are the clusters.
4. Within a cluster the full sets are compared. A cluster is compared in blocks
   of bounded size. Whatever is not in its largest component after that meets
   every other block, so no link between different texts is lost, while two
   documents that are already connected need no comparison.

At a similarity of 0.8 a pair shares no band with probability (1 - 0.8**5)**32,
three in a million. More rows per band keep chance candidates rare in very large
collections; the number of bands then has to grow with them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize
from . import spans
from .components import connected_components

BANDS, ROWS = 32, 5
UNIVERSE = 1 << 20
BLOCK = 2048
#: Keys under which the members of one large cluster look up its size.
DEALT = 64


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit shingles of each text: runs of ``width`` words, A-Z
    in lower case. A text with fewer words is one shingle, one without a word none."""
    data, ends = spans.text_bytes(column)
    data = spans.lower_ascii(data)
    starts, stops, of_text = spans.words(data, ends)
    word = spans.span_hashes(data, starts, stops)
    count = max(0, len(word) - width + 1)
    runs = np.full(count, width, dtype=np.uint64)
    for k in range(width):
        runs = spans.mix(runs * np.uint64(3) + word[k : k + count])
    sets = []
    for a, z in zip(of_text[:-1].tolist(), of_text[1:].tolist(), strict=True):
        if z - a >= width:
            sets.append(np.unique(runs[a : z - width + 1]))
            continue
        short = np.full(min(1, z - a), z - a, dtype=np.uint64)
        for k in range(a, z):
            short = spans.mix(short * np.uint64(3) + word[k])
        sets.append(short)
    return sets


@lru_cache(maxsize=2)
def _permutations(coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """The scattering permutation, and all shifts of the second one by row."""
    draw = np.random.default_rng(20)
    first, second = (draw.permutation(UNIVERSE).astype(np.int32) for _ in range(2))
    around = np.concatenate([second, second[:coordinates]])
    return first, np.lib.stride_tricks.sliding_window_view(around, coordinates)


def signature(shingles: np.ndarray, coordinates: int = BANDS * ROWS) -> np.ndarray:
    """Circulant MinHash signature of a non-empty shingle set."""
    first, shifted = _permutations(coordinates)
    places = first[(shingles & np.uint64(UNIVERSE - 1)).astype(np.int64)]
    return np.min([shifted[places[k : k + 4096]].min(axis=0) for k in range(0, len(places), 4096)], axis=0)


def _band_keys(signatures: np.ndarray, bands: int, rows: int) -> np.ndarray:
    values = signatures.reshape(-1, bands, rows).astype(np.uint64)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), values.shape[:2]).copy()
    for k in range(rows):
        keys = spans.mix(keys * np.uint64(3) + values[:, :, k] + np.uint64(1))
    return keys.astype(np.int64)


def fingerprints(docs: DataFrame, id_col: str, text_col: str, width: int, bands: int, rows: int) -> DataFrame:
    """id, n_shingles, set_key (128 bits of the whole set; null if it is empty)
    and the band keys of every document."""
    schema = T.StructType([
        T.StructField("id", docs.schema[id_col].dataType),
        T.StructField("n_shingles", T.LongType()),
        T.StructField("set_key", T.BinaryType()),
        T.StructField("bands", T.ArrayType(T.LongType())),
    ])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import blake2b

        for batch in batches:
            at = 0
            for texts in spans.slices(batch.column(1)):
                sets = shingle_sets(texts, width)
                full = [s for s in sets if len(s)]
                keys = _band_keys(np.stack([signature(s, bands * rows) for s in full]), bands, rows) if full else np.zeros((0, bands), np.int64)
                sizes = np.array([len(s) for s in sets], dtype=np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(texts)),
                    pa.array(sizes),
                    pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], type=pa.binary()),
                    pa.ListArray.from_arrays(pa.array(spans.prefix((sizes > 0) * bands).astype(np.int32)), pa.array(keys.ravel())),
                ], names=schema.names)
                at += len(texts)

    return docs.select(id_col, text_col).mapInArrow(work, schema)


def linked_in_block(sets: list[np.ndarray], probes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect what is similar in a block: each probe is compared with
    all sets at once, until all that is left to compare is connected already."""
    if not probes.any():
        return []
    sizes = np.array([len(s) for s in sets])
    codes, _ = pd.factorize(np.concatenate(sets))
    begins = spans.prefix(sizes)[:-1]
    marked = np.zeros(codes.max() + 1, dtype=np.uint8)
    label, links = np.arange(len(sets)), []
    waiting = probes.copy()
    while waiting.any():
        largest = np.bincount(label).argmax()
        # two sets of the largest component need no comparison; if some of it
        # aren't probes, all other probes have met them when the loop ends
        left = np.flatnonzero(waiting & (label != largest)) if probes.all() else np.flatnonzero(waiting)
        if not left.size or (label == label[0]).all():
            break
        k = left[0]
        waiting[k] = False
        own = codes[begins[k] : begins[k] + sizes[k]]
        marked[own] = 1
        shared = np.add.reduceat(marked[codes], begins, dtype=np.int64)
        marked[own] = 0
        alike = np.flatnonzero((100 * shared >= percent * (sizes + sizes[k] - shared)) & (label != label[k]))
        joined, which = np.unique(label[alike], return_index=True)
        links += [(int(k), int(alike[w])) for w in which]
        label[np.isin(label, joined)] = label[k]
    return links


def _links(blocks: DataFrame, percent: int) -> DataFrame:
    """Links within each (cluster, block, part) of id, shingles and probe."""
    kind = blocks.schema["id"].dataType

    def work(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows[rows["shingles"].str.len() > 0]
        sets = [np.frombuffer(s, dtype=np.uint64) for s in rows["shingles"]]
        found = linked_in_block(sets, rows["probe"].to_numpy(), percent)
        ids = rows["id"].to_numpy()
        return pd.DataFrame({"a": [ids[i] for i, _ in found], "b": [ids[j] for _, j in found]})

    schema = T.StructType([T.StructField("a", kind), T.StructField("b", kind)])
    return blocks.groupBy("cluster", "block", "part").applyInPandas(work, schema)


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 80,
    bands: int = BANDS,
    rows: int = ROWS,
    block: int = BLOCK,
) -> DataFrame:
    """``id_col``, ``n_shingles``, ``component_id`` (the smallest id that links of
    at least ``percent`` Jaccard similarity reach) and ``kept`` (it is that one).

    A null or blank text has no shingle and is alone. Rows that repeat an id are
    one document: they share their component. A row without an id is alone, has
    no component and is kept.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, width, bands, rows))
    named = prints.where(F.col("id").isNotNull() & F.col("set_key").isNotNull())
    classes = materialize(named.groupBy("set_key").agg(F.min(F.struct("id", "bands")).alias("r")).select("set_key", "r.*"))
    banded = classes.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    ties = banded.join(shared.select("band", "first"), "band").where("id <> first").select("id", "first").distinct()
    clusters = connected_components(ties).select(F.col("node").alias("id"), F.col("component").alias("cluster"))

    @F.arrow_udf("binary")
    def shingles_of(text: pa.Array) -> pa.Array:
        return spans.by_slices(text, lambda part: pa.array([s.tobytes() for s in shingle_sets(part, width)], type=pa.binary()), pa.binary())

    # only clusters of several blocks are looked up, under DEALT keys each, as one may hold most documents
    counts = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / block).alias("blocks")).where("blocks > 1")
    dealt = counts.withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(DEALT - 1))))
    sized = (
        clusters.withColumn("deal", F.pmod(F.xxhash64("id"), F.lit(DEALT)).cast("int")).join(dealt, ["cluster", "deal"], "left")
        .select("id", "cluster", F.coalesce("blocks", F.lit(1)).alias("blocks"))
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    members = (
        texts.join(sized, "id")
        .select("id", "cluster", "blocks", F.pmod(F.xxhash64("id"), "blocks").alias("block"), shingles_of("text").alias("shingles"))
    )
    members = materialize(members)
    alone = members.select("id", "cluster", "block", "shingles", F.lit(0).alias("part"), F.lit(True).alias("probe"))
    links = materialize(_links(alone, percent))

    large = members.where("blocks > 1")
    if not large.isEmpty():
        # what the largest component of a cluster has not taken in meets every block;
        # shingle sets are dealt by cluster and block, never by cluster alone
        held = materialize(large.select("cluster", "block").distinct())
        found = connected_components(links).select(F.col("node").alias("id"), "component")
        placed = large.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
        sizes = placed.groupBy("cluster", "component").count()
        main = sizes.groupBy("cluster").agg(F.max(F.struct("count", "component")).alias("m")).select("cluster", F.col("m.component").alias("main"))
        outside = placed.join(held.join(main, "cluster"), ["cluster", "block"]).where("component <> main")
        chunks = outside.groupBy("cluster").agg(F.ceil(F.count("*") / block).alias("parts"))
        by_block = held.join(chunks, "cluster")
        outside = outside.join(by_block, ["cluster", "block"]).withColumn("part", F.pmod(F.xxhash64("id", F.lit(1)), "parts"))
        every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
        met = large.join(by_block, ["cluster", "block"]).select(
            "id", "cluster", "block", "shingles", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(False).alias("probe")
        )
        across = outside.select("id", "cluster", every, "shingles", "part", F.lit(True).alias("probe")).unionByName(met)
        links = links.unionAll(_links(across, percent))

    found = connected_components(links)
    joined = classes.select("set_key", F.col("id").alias("node")).join(found, "node", "left")
    by_class = joined.select("set_key", F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("set_key").isNull(), F.col("id")).otherwise(F.col("component"))
    return (
        prints.select("id", "n_shingles", "set_key").join(by_class, "set_key", "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            F.when(F.col("id").isNotNull(), component).alias("component_id"),
            F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
        )
    )

"""The product space: commodities linked by the countries that export both.

Two commodities are close if the countries strong in one are mostly strong in the
other. Of all links only the strongest that connect everything are kept: a maximum
spanning forest. A link that closes a circle within some of the links is the weakest of
that circle, so it isn't in the forest of all links either. Each task therefore reduces
the links it finds to a forest at once, and forests are merged in small groups; the
quadratic number of links is never stored or shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.exports import export_values
from tessera.session import materialize

#: Commodities compared with as many others in one task.
BLOCK = 512
#: Forests merged in one task.
MERGED = 16
LINKS = "commodity_a string, commodity_b string, common long, proximity double"


def strong_countries(trade: DataFrame) -> DataFrame:
    """``comm_code`` and ``countries``: who exports more of it, by its share in their
    exports, than all countries together, over all years. A commodity has one row, at
    most as long as the list of countries."""
    values = export_values(trade).groupBy("country", "comm_code").agg(F.sum("export_usd").alias("usd"))
    everything = values.agg(F.sum("usd").alias("all_usd"))
    total = lambda key: F.sum("usd").over(Window.partitionBy(key))
    shares = values.select("*", total("country").alias("country_usd"), total("comm_code").alias("commodity_usd")).join(F.broadcast(everything))
    advantage = (F.col("usd") / F.col("country_usd")) / (F.col("commodity_usd") / F.col("all_usd"))
    return shares.where(advantage >= 1 - 1e-9).groupBy("comm_code").agg(F.collect_list("country").alias("countries"))


def forest(links: pa.Table) -> pa.Table:
    """The links that are kept when they are taken strongest first (then by name) and
    those between commodities already connected are left out."""
    links = links.sort_by([("proximity", "descending"), ("commodity_a", "ascending"), ("commodity_b", "ascending")])
    names = pa.concat_arrays([links[c].combine_chunks() for c in ("commodity_a", "commodity_b")]).dictionary_encode()
    ends = names.indices.to_numpy().reshape(2, -1).T.tolist()
    root, kept = list(range(len(names.dictionary))), []
    for k, (a, b) in enumerate(ends):
        while root[a] != a:
            root[a] = a = root[root[a]]
        while root[b] != b:
            root[b] = b = root[root[b]]
        if a != b:
            root[b] = a
            kept.append(k)
            if len(kept) == len(root) - 1:
                break
    return links.take(pa.array(kept, type=pa.int64()))


def _merged(rows: pa.Table) -> pa.Table:
    return forest(rows.drop_columns("group"))


def _block_links(rows: pa.Table) -> pa.Table:
    """Forest of the links between two blocks of commodities, or within one."""
    rows = rows.sort_by("comm_code")
    names, countries = rows["comm_code"].combine_chunks(), rows["countries"].combine_chunks()
    which = countries.flatten().dictionary_encode()
    strong = np.zeros((len(rows), len(which.dictionary)), dtype=np.float32)
    strong[np.repeat(np.arange(len(rows)), countries.value_lengths().to_numpy()), which.indices.to_numpy()] = 1
    common = np.triu(strong @ strong.T, 1)
    own = rows["own"].to_numpy()
    if len(np.unique(own)) > 1:  # links within a block are another task's
        common *= own[:, None] != own
    a, b = np.nonzero(common)
    size = strong.sum(axis=1)
    shared = common[a, b].astype(np.int64)
    return forest(pa.table({
        "commodity_a": names.take(pa.array(a)), "commodity_b": names.take(pa.array(b)),
        "common": pa.array(shared), "proximity": pa.array(shared / np.maximum(size[a], size[b]).astype(np.float64)),
    }))


def product_space(trade: DataFrame, block: int = BLOCK) -> DataFrame:
    """``commodity_a``, ``commodity_b``, ``common``, ``proximity``: the strongest links
    that connect all commodities with a common strong exporter. ``proximity`` is the
    number of countries strong in both over the larger number strong in one."""
    strong = materialize(strong_countries(trade))
    blocks = 1 + strong.count() // block
    own = F.pmod(F.xxhash64("comm_code"), F.lit(blocks)).cast("int")
    # a commodity meets every other one in the task of their two blocks
    placed = strong.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    pairs = placed.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("other")
    found, groups = pairs.groupBy("low", "high").applyInArrow(_block_links, LINKS), blocks * (blocks + 1) // 2
    while groups > 1:
        groups = -(-groups // MERGED)
        found = found.withColumn("group", F.pmod(F.xxhash64("commodity_a", "commodity_b"), F.lit(groups)))
        found = materialize(found.groupBy("group").applyInArrow(_merged, LINKS))
    return found.select("commodity_a", "commodity_b", "common", "proximity")

"""Fire danger by the equations of the Canadian Fire Weather Index System."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.quality import one_per_reading


def danger_index(readings: DataFrame) -> DataFrame:
    """``reading_id``, ``bui``, ``fwi``, ``severity``: what the Canadian Fire Weather
    Index System derives from a reading's dmc, dc and isi, which must be finite and not
    negative. Resent readings count once."""
    p, d, r = (F.col(c).cast("double") for c in ("dmc", "dc", "isi"))
    valid = reduce(Column.__and__, [c.isNotNull() & ~F.isnan(c) & (c >= 0) & (c < float("inf")) for c in (p, d, r)])
    both = F.when(p > 0, p + 0.4 * d)
    buildup = F.when(p <= 0.4 * d, 0.8 * p * d / both).otherwise(p - (1 - 0.8 * d / both) * (0.92 + F.pow(0.0114 * p, F.lit(1.7))))
    rows = one_per_reading(readings).select("reading_id", r.alias("r"), F.when(valid, F.greatest(F.coalesce(buildup, F.lit(0.0)), F.lit(0.0))).alias("bui"))
    bui = F.col("bui")
    duff = F.when(bui <= 80, 0.626 * F.pow(bui, F.lit(0.809)) + 2).otherwise(1000 / (25 + 108.64 * F.exp(-0.023 * bui)))
    rows = rows.withColumn("b", 0.1 * F.col("r") * duff)
    b = F.col("b")
    rows = rows.withColumn("fwi", F.when(b > 1, F.exp(2.72 * F.pow(0.434 * F.ln(b), F.lit(0.647)))).otherwise(b))
    return rows.select("reading_id", "bui", F.when(bui.isNotNull(), F.col("fwi")).alias("fwi"), F.when(bui.isNotNull(), 0.0272 * F.pow("fwi", F.lit(1.77))).alias("severity"))

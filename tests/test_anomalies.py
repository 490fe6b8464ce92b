"""Scores of unusual readings: planted ones rank first, equal ones are equal."""

import numpy as np
import pytest

from tessera.operators import anomalies
from tessera.operators.ml import CLUSTER_FEATURES
from tessera.sources import tables as tb


def ranks_above(score, rare):
    """Area under the ROC curve."""
    order = np.argsort(np.argsort(score)) + 1.0
    return (order[rare].sum() - rare.sum() * (rare.sum() + 1) / 2) / (rare.sum() * (~rare).sum())


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_scores_rank_unusual_weather_first(spark, data_root, folder):
    readings = tb.fire_readings(spark, f"{data_root}/{folder}")
    found = anomalies.weather_anomalies(readings).toPandas().set_index("reading_id")["score"].sort_index()
    again = anomalies.weather_anomalies(readings.repartition(5)).toPandas().set_index("reading_id")["score"].sort_index()
    assert found.equals(again)
    rows = readings.toPandas().drop_duplicates("reading_id").set_index("reading_id").loc[found.index, CLUSTER_FEATURES].astype(float)
    assert np.isfinite(rows.to_numpy()).all()
    unusual = (((rows - rows.mean()) / rows.std(ddof=0)) ** 2).sum(axis=1)
    rare = (unusual.rank(ascending=False, method="first") <= max(1, len(rows) // 100)).to_numpy()
    assert ranks_above(found.to_numpy(), rare) >= 0.9
    assert found.groupby([rows[c] for c in CLUSTER_FEATURES]).nunique().max() == 1

    # one made-up reading, ten standard deviations above the mean in everything
    values = rows.mean() + 10 * rows.std(ddof=0)
    kinds = readings.select("reading_id", *CLUSTER_FEATURES).limit(0).schema
    made = {"reading_id": -1} | {c: (int(round(values[c])) if kinds[c].dataType.typeName() == "integer" else float(values[c])) for c in CLUSTER_FEATURES}
    more = readings.select("reading_id", *CLUSTER_FEATURES).unionByName(spark.createDataFrame([tuple(made[f.name] for f in kinds)], kinds))
    scores = anomalies.weather_anomalies(more).toPandas().set_index("reading_id")["score"]
    assert (scores > scores[-1]).sum() < len(scores) / 100


def test_scores_of_few_and_of_no_readings(spark):
    schema = "reading_id long, " + ", ".join(f"{c} double" for c in CLUSTER_FEATURES)
    rows = [(1, *[1.0] * 7), (2, *[1.0] * 7), (2, *[1.0] * 7), (3, None, *[1.0] * 6), (4, float("nan"), *[1.0] * 6), (5, float("inf"), *[1.0] * 6)]
    found = anomalies.weather_anomalies(spark.createDataFrame(rows, schema)).collect()
    assert sorted(r["reading_id"] for r in found) == [1, 2] and found[0]["score"] == found[1]["score"]
    assert anomalies.weather_anomalies(spark.createDataFrame([], schema)).count() == 0

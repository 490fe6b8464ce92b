"""k-means laws and held-out accuracy of the fire model on the sample tables."""

import math

import pytest
from pyspark.sql import functions as F

from tessera.operators import ml
from tessera.sources import tables as tb


@pytest.fixture(scope="module")
def readings(spark, data_root):
    return tb.fire_readings(spark, f"{data_root}/sf0.01")


def test_clusters_laws(spark, readings):
    clusters = ml.weather_clusters(readings, k=5).collect()
    usable = ml.usable_readings(readings)
    assert len(clusters) == 5 and all(c["size"] > 0 for c in clusters)
    assert sum(c["size"] for c in clusters) == usable.count()
    centers = [[c[f] for f in ml.CLUSTER_FEATURES] for c in sorted(clusters, key=lambda c: c["cluster"])]
    z = ml.standardize(usable, ml.CLUSTER_FEATURES)
    assigned = z.withColumn("cluster", ml._nearest(centers, ml.CLUSTER_FEATURES))
    means = assigned.groupBy("cluster").agg(F.count("*").alias("size"), *[F.avg(f).alias(f) for f in ml.CLUSTER_FEATURES])
    for row in means.collect():
        c = clusters[[x["cluster"] for x in clusters].index(row["cluster"])]
        assert row["size"] == c["size"]
        assert all(math.isclose(row[f], c[f], abs_tol=1e-6) for f in ml.CLUSTER_FEATURES)


def test_fire_model_auc(spark, readings, scratch):
    train, held = ml.split_for_model(readings)
    model = ml.train_fire_model(train)
    scores = ml.score_fire_model(model, held)
    assert scores.count() == held.count()
    assert scores.where((F.col("p_fire") < 0) | (F.col("p_fire") > 1)).count() == 0
    assert ml.area_under_roc(scores, held) >= 0.65

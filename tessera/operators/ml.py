"""Models of fire weather: k-means clusters and a fire classifier.

Both start from one row per reading with usable weather (temp neither null
nor NaN, rh and wind present) and use Spark ML, which trains with distributed
passes over the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.quality import one_per_reading

CLUSTER_FEATURES = ["temp", "rh", "wind", "ffmc", "dmc", "dc", "isi"]
MODEL_NUMERIC = ["x", "y", "ffmc", "dmc", "dc", "isi", "temp", "rh", "wind", "rain"]


def usable_readings(readings: DataFrame) -> DataFrame:
    """One row per reading_id with temp, rh and wind usable."""
    return one_per_reading(readings).where(
        F.col("temp").isNotNull() & ~F.isnan("temp") & F.col("rh").isNotNull() & F.col("wind").isNotNull()
    )


def standardize(df: DataFrame, cols: list[str]) -> DataFrame:
    """Each column minus its mean, over its population standard deviation.

    The means and deviations come from one aggregate row.
    """
    stats = df.agg(
        *[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]
    ).first()
    out = []
    for c in cols:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        if s:
            out.append(((F.col(c).cast("double") - F.lit(m)) / F.lit(s)).alias(c))
        else:
            out.append(F.lit(0.0).alias(c))
    return df.select("reading_id", *out)


def _nearest(centers: list[list[float]], cols: list[str]) -> Column:
    """Index of the nearest center (Euclidean), as plain column arithmetic
    that whole-stage code generation compiles."""
    dists = []
    for center in centers:
        terms = [(F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v))) for c, v in zip(cols, center)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        dists.append(total)
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    expr = F.lit(None).cast("int")
    for i in reversed(range(len(dists))):
        expr = F.when(dists[i] == best, F.lit(i)).otherwise(expr)
    return expr


def weather_clusters(
    readings: DataFrame, k: int = 5, seed: int = 7, max_refine: int = 50
) -> DataFrame:
    """``cluster``, ``size`` and the standardized centroid of k weather clusters.

    Spark ML k-means finds the clusters; Lloyd steps then continue until the
    assignment is stable, so every centroid is the mean of the readings
    nearest to it. Centers are k small vectors held on the driver. If the
    assignment still changes after ``max_refine`` steps, the job fails.
    """
    cols = CLUSTER_FEATURES
    z = standardize(usable_readings(readings), cols).cache()
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(z)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-6, featuresCol="features").fit(vec)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    for _ in range(max_refine):
        assigned = z.withColumn("cluster", _nearest(centers, cols))
        rows = (
            assigned.groupBy("cluster")
            .agg(*[F.avg(c).alias(c) for c in cols])
            .orderBy("cluster")
            .collect()
        )
        new = [list(c) for c in centers]
        for r in rows:
            new[r["cluster"]] = [float(r[c]) for c in cols]
        if all(abs(a - b) <= 1e-12 for ca, cb in zip(new, centers) for a, b in zip(ca, cb)):
            break
        centers = new
    else:
        raise RuntimeError(f"the clusters have not settled after {max_refine} steps")
    assigned = z.withColumn("cluster", _nearest(centers, cols))
    result = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), *[F.avg(c).alias(c) for c in cols]
    )
    result = result.select(F.col("cluster").cast("int"), "size", *cols)
    rows = [tuple(r) for r in result.collect()]  # one per cluster
    z.unpersist()
    return readings.sparkSession.createDataFrame(rows, result.schema)


def fire_label() -> Column:
    return (F.col("area") > F.lit(0.0)).cast("double")


def fire_model_pipeline(seed: int = 11) -> Pipeline:
    """A random forest on the weather fields, month and weekday.

    All trees grow together, one distributed pass over the data per tree
    level, so training cost grows with depth rather than with the tree count.
    """
    names = StringIndexer(inputCols=["month", "day"], outputCols=["month_ix", "day_ix"], handleInvalid="keep")
    feats = VectorAssembler(
        inputCols=[*MODEL_NUMERIC, "month_ix", "day_ix"], outputCol="features", handleInvalid="keep"
    )
    forest = RandomForestClassifier(
        labelCol="label", featuresCol="features", numTrees=50, maxDepth=8, seed=seed, maxBins=64,
    )
    return Pipeline(stages=[names, feats, forest])


def split_for_model(readings: DataFrame, folds: int = 5) -> tuple[DataFrame, DataFrame]:
    """(train, held out): readings with reading_id mod ``folds`` != 0 and = 0."""
    usable = usable_readings(readings).withColumn("label", fire_label())
    held = F.pmod(F.col("reading_id"), F.lit(folds)) == 0
    return usable.where(~held), usable.where(held)


def train_fire_model(train: DataFrame, seed: int = 11) -> PipelineModel:
    train = train.persist()  # the indexer and every tree level read it
    try:
        return fire_model_pipeline(seed).fit(train)
    finally:
        train.unpersist()


def score_fire_model(model: PipelineModel, readings: DataFrame) -> DataFrame:
    """``reading_id``, ``p_fire``: the model's probability of a fire."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(readings)
    return scored.select(
        "reading_id", F.element_at(vector_to_array("probability"), 2).alias("p_fire")
    )


def area_under_roc(scores: DataFrame, labels: DataFrame) -> float:
    """Area under the ROC curve of ``p_fire`` against the fire label."""
    j = scores.join(labels.select("reading_id", "label"), "reading_id")
    ev = BinaryClassificationEvaluator(rawPredictionCol="p_fire", labelCol="label")
    return ev.evaluate(j)

"""Learned views of the catalogue: epicentre zones and an event-type classifier.

Both train with Spark ML estimators, which fit on distributed partitions
(k-means|| initialisation and Lloyd steps as tree aggregates; gradient
boosted trees from binned histograms), so no training set passes through
the driver. Only the fitted model, of fixed size, does.
"""

from __future__ import annotations

import json
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.session import discard, stored, tables_read

ZONES = 12
SEED = 42
TRAIN_PERCENT = 80
# Stand-in for a missing numeric feature; trees split it off on its own.
MISSING = -999.0


def _unit_xyz(lat: Column, lon: Column) -> list[Column]:
    """A point on the unit sphere, so zones wrap around the date line and poles."""
    p, l = F.radians(lat), F.radians(lon)
    return [(F.cos(p) * F.cos(l)).alias("x"), (F.cos(p) * F.sin(l)).alias("y"), F.sin(p).alias("z")]


def epicenter_kmeans_zones(ev: DataFrame, k: int = ZONES, seed: int = SEED) -> DataFrame:
    """Partition located events into ``k`` zones by k-means on their unit-sphere position.

    One row per zone: its centre (the mean direction, as latitude and
    longitude), events, strong events (magnitude 4.0 or more), mean and
    largest magnitude, mean depth, and the mean great-circle distance of its
    events from the centre.
    """
    pts = ev.select("id", "mag", "depth", *_unit_xyz(F.col("latitude"), F.col("longitude")))
    feats = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, maxIter=40, featuresCol="features", predictionCol="zone").fit(feats)
    zoned = model.transform(feats)
    per_zone = zoned.groupBy("zone").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("mag") >= F.lit(4.0)).alias("n_ge_4"),
        F.avg("mag").alias("mean_mag"),
        F.max("mag").alias("max_mag"),
        F.avg("depth").alias("mean_depth"),
        F.avg("x").alias("cx"),
        F.avg("y").alias("cy"),
        F.avg("z").alias("cz"),
    )
    r = F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2 + F.col("cz") ** 2)
    lat = F.degrees(F.asin(F.col("cz") / r))
    lon = F.degrees(F.atan2(F.col("cy"), F.col("cx")))
    centred = per_zone.withColumns({"center_lat": lat, "center_lon": lon, "_r": r})
    dist = zoned.join(centred.select("zone", "cx", "cy", "cz", "_r"), "zone").groupBy("zone").agg(
        F.avg(
            F.lit(6371.0)
            * F.acos(F.least(F.lit(1.0), F.greatest(F.lit(-1.0),
                (F.col("x") * F.col("cx") + F.col("y") * F.col("cy") + F.col("z") * F.col("cz")) / F.col("_r"))))
        ).alias("mean_km_from_center")
    )
    return centred.join(dist, "zone").select(
        F.col("zone").cast("int").alias("zone"),
        "center_lat",
        "center_lon",
        F.col("n_events").cast("bigint").alias("n_events"),
        F.col("n_ge_4").cast("bigint").alias("n_ge_4"),
        "mean_mag",
        "max_mag",
        "mean_depth",
        "mean_km_from_center",
    )


def type_examples(current: DataFrame) -> DataFrame:
    """One labelled example per keyed event with a type and a time, with its features.

    ``label`` is 1 for anything but an earthquake. Features never use the
    type or the place text: position, depth, magnitude, magnitude type,
    network, UTC hour and weekday, and the local solar hour (UTC hour
    shifted by longitude), since blasting follows the local working day.
    """
    e = current.where(F.col("type").isNotNull() & F.col("time_ts").isNotNull())
    hour = F.hour("time_ts") + F.minute("time_ts") / F.lit(60.0)
    solar = F.pmod(hour + F.coalesce(F.col("longitude"), F.lit(0.0)) / F.lit(15.0), F.lit(24.0))
    ang = F.lit(2 * math.pi / 24.0)

    def num(c: str) -> Column:
        return F.coalesce(F.col(c).cast("double"), F.lit(MISSING))

    return e.select(
        "id",
        F.when(F.col("type") == F.lit("earthquake"), 0).otherwise(1).cast("int").alias("label"),
        num("latitude").alias("f_lat"),
        num("longitude").alias("f_lon"),
        num("depth").alias("f_depth"),
        num("mag").alias("f_mag"),
        hour.alias("f_hour"),
        F.sin(solar * ang).alias("f_solar_sin"),
        F.cos(solar * ang).alias("f_solar_cos"),
        solar.alias("f_solar"),
        (F.dayofweek("time_ts")).cast("double").alias("f_weekday"),
        F.coalesce(F.col("magType"), F.lit("")).alias("mag_type"),
        F.pmod(F.xxhash64(F.coalesce(F.col("net"), F.lit(""))), F.lit(NETWORK_CODES)).cast("string").alias("network"),
    )


#: Networks are hashed to so many codes, so that the trees' bins suffice for any number of them.
NETWORK_CODES = 96


def is_training(id_col: Column, train_percent: int = TRAIN_PERCENT) -> Column:
    """Deterministic split by id: the same id always lands on the same side."""
    return F.pmod(F.xxhash64(id_col), F.lit(100)) < F.lit(train_percent)


def type_pipeline(seed: int = SEED) -> Pipeline:
    num = ["f_lat", "f_lon", "f_depth", "f_mag", "f_hour", "f_solar_sin", "f_solar_cos", "f_solar", "f_weekday"]
    idx = [
        StringIndexer(inputCol="mag_type", outputCol="i_mag_type", handleInvalid="keep"),
        StringIndexer(inputCol="network", outputCol="i_network", handleInvalid="keep"),
    ]
    vec = VectorAssembler(inputCols=num + ["i_mag_type", "i_network"], outputCol="features")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=60, maxDepth=5, maxBins=128, seed=seed)
    return Pipeline(stages=[*idx, vec, gbt])


def train_type_classifier(examples: DataFrame, model_dir: str, seed: int = SEED) -> tuple[PipelineModel, DataFrame, float]:
    """Fit on the training ids, save the model under ``model_dir``, score the held-out ids.

    Returns the model, the held-out scores (id, label, score) and their area
    under the ROC curve; the AUC is also written beside the model.
    """
    # Fitting reads the examples several times, and both the metric and the caller read the scores.
    examples = stored(examples, "classifier-examples")
    train = examples.where(is_training(F.col("id")))
    held = examples.where(~is_training(F.col("id")))
    model = type_pipeline(seed).fit(train)
    model.write().overwrite().save(f"{model_dir}/model")
    scored = stored(
        model.transform(held).select("id", "label", vector_to_array("probability")[1].alias("score")), "classifier-scores"
    )
    discard(examples.sparkSession, tables_read(examples))
    auc = BinaryClassificationEvaluator(
        labelCol="label", rawPredictionCol="score", metricName="areaUnderROC"
    ).evaluate(scored)
    spark = examples.sparkSession
    spark.createDataFrame([(json.dumps({"held_out_auc": auc}),)], "value string").write.mode("overwrite").text(
        f"{model_dir}/metrics"
    )
    return model, scored, auc

"""Learned predictors of arrival delay and punctuality, trained on earlier days and tested on later ones.

Features come from the observation and its timetable row only: route, stop,
stop sequence, local (Europe/Rome) hour and weekday of the report, and the
scheduled arrival hour. The delay itself is never a feature. Models are
Spark ML pipelines, trained and applied as distributed jobs.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puntuale.functions import local_wall_clock
from puntuale.operators.punctuality import TIMETABLE_KEY
from puntuale.operators.quality import DELAY_RANGE
from puntuale.operators.service_day import clock_seconds

ROW_FEATURES = ("stop_sequence_f", "local_hour", "weekday", "scheduled_hour")
FEATURES = ("route_stat", "stop_stat", *ROW_FEATURES)


def model_rows(flagged: DataFrame, staged_stop_times: DataFrame) -> DataFrame:
    """Matched observations (one row per timetable copy) with the model features."""
    local = local_wall_clock(F.unix_seconds("feed_at"))
    sched = clock_seconds(F.col("scheduled_arrival"))
    return (flagged.join(staged_stop_times.select(*TIMETABLE_KEY, "scheduled_arrival"), list(TIMETABLE_KEY))
            .withColumn("route_key", F.coalesce(F.col("route_id"), F.lit("")))
            .withColumn("stop_sequence_f", F.col("stop_sequence").cast("double"))
            .withColumn("local_hour", F.hour(local).cast("double"))
            .withColumn("weekday", F.dayofweek(local).cast("double"))
            .withColumn("scheduled_hour", F.coalesce(F.floor(sched / 3600), F.lit(-1)).cast("double"))
            .select(*TIMETABLE_KEY, "dt", "route_id", "route_key", "arrival_delay", "is_on_time", *ROW_FEATURES))


def _pipeline(estimator) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep")
    return Pipeline(stages=[assembler, estimator])


# Weight of the overall mean in a route's or stop's mean label, in rows.
PRIOR_ROWS = 200


class LabelMeans:
    """Mean training label per route and per stop, drawn towards the overall mean where rows are few.

    They describe the route and stop to a model. Routes and stops unseen in
    training get the overall mean, and no label of other rows is used.
    """

    def __init__(self, train: DataFrame):
        self.overall, self.rows = train.agg(F.avg("label"), F.count("label")).first()
        self.tables = {name: train.groupBy(key).agg(
            ((F.sum("label") + PRIOR_ROWS * F.lit(self.overall)) / (F.count("label") + PRIOR_ROWS)).alias(name))
            for key, name in (("route_key", "route_stat"), ("stop_id", "stop_stat"))}

    def add_to(self, rows: DataFrame) -> DataFrame:
        return (rows.join(self.tables["route_stat"], "route_key", "left").join(self.tables["stop_stat"], "stop_id", "left")
                .fillna(self.overall, subset=["route_stat", "stop_stat"]))


def split_by_day(rows: DataFrame, last_train_day: str) -> tuple[DataFrame, DataFrame]:
    """Training rows (UTC day up to ``last_train_day``) and test rows (later days)."""
    cut = F.lit(_dt.date.fromisoformat(last_train_day))
    return rows.where(F.col("dt") <= cut), rows.where(F.col("dt") > cut)


# Days at the end of the training span held out to choose between the settings of a model.
VALIDATION_DAYS = 14
# Tree depth and smallest leaf of the candidate models, from flexible to cautious.
TREE_SETTINGS = ({"maxDepth": 4, "minInstancesPerNode": 50}, {"maxDepth": 2, "minInstancesPerNode": 200})


# Most training rows in one partition; passes over larger ones would crowd out the cached rows.
ROWS_PER_PARTITION = 1_000_000


def training_table(train: DataFrame, means: LabelMeans) -> DataFrame:
    """Each distinct combination of features and label once, with its number of rows as ``copies``.

    Boosting passes over its input a few hundred times. Weighted by ``copies``,
    the combinations give the same trees as the single rows. They are dealt
    evenly, because each pass takes as long as its largest partition.
    """
    cores = train.sparkSession.sparkContext.defaultParallelism
    partitions = cores * max(1, math.ceil(means.rows / (cores * ROWS_PER_PARTITION)))
    return (means.add_to(train).groupBy(*FEATURES, "label").agg(F.count(F.lit(1)).cast("double").alias("copies"))
            .repartition(partitions))


def fit_trees(table: DataFrame, rows: int, estimator, settings: dict) -> PipelineModel:
    """Fit a boosted model to a :func:`training_table` made of ``rows`` rows.

    The smallest leaf counts rows, not combinations, so it is set as a share of
    the weight. With too few rows for two leaves the count itself prevents a split.
    """
    smallest = settings["minInstancesPerNode"]
    if rows >= 2 * smallest:
        settings = settings | {"minInstancesPerNode": 1, "minWeightFractionPerNode": (smallest - 0.5) / rows}
    return _pipeline(estimator.copy().setParams(weightCol="copies", **settings)).fit(table)


def _fit_best(train: DataFrame, estimator, loss, last_train_day: str, model_path: str):
    """Fit a boosted model with each of :data:`TREE_SETTINGS` and keep the one with the lower validation loss.

    The validation rows are those of the last :data:`VALIDATION_DAYS` training
    days. The chosen model is refit on all training rows and stored at
    ``model_path``. Returns a function that adds ``prediction`` to other rows.
    """
    cut = (_dt.date.fromisoformat(last_train_day) - _dt.timedelta(days=VALIDATION_DAYS)).isoformat()
    fit, valid = split_by_day(train, cut)
    means = LabelMeans(fit)
    table = training_table(fit, means).persist()
    valid = means.add_to(valid).select(*FEATURES, "label").persist()
    losses = [loss(fit_trees(table, means.rows, estimator, s).transform(valid)) for s in TREE_SETTINGS]
    table.unpersist()
    valid.unpersist()
    best = TREE_SETTINGS[min(range(len(losses)), key=lambda i: float("inf") if losses[i] is None else losses[i])]
    means = LabelMeans(train)
    table = training_table(train, means).persist()
    fit_trees(table, means.rows, estimator, best).write().overwrite().save(model_path)
    table.unpersist()
    model = PipelineModel.load(model_path)
    return lambda rows: model.transform(means.add_to(rows))


def delay_model(rows: DataFrame, last_train_day: str, model_path: str, predictions_path: str) -> DataFrame:
    """Predict arrival delays; compare the test MAE with the route-mean baseline.

    The model is a gradient-boosted regressor with absolute loss.
    """
    valid = rows.where(F.col("arrival_delay").between(*DELAY_RANGE)).withColumn(
        "label", F.col("arrival_delay").cast("double"))
    train, test = split_by_day(valid, last_train_day)
    estimator = GBTRegressor(featuresCol="features", labelCol="label", lossType="absolute", maxIter=20,
                             stepSize=0.1, maxBins=64, seed=7)

    def mae(df: DataFrame):
        return df.agg(F.avg(F.abs(F.col("prediction") - F.col("label")))).first()[0]

    predict = _fit_best(train, estimator, mae, last_train_day, model_path)
    predicted = predict(test)
    (predicted.select(*TIMETABLE_KEY, "dt", "route_id", "arrival_delay", "prediction")
     .write.mode("overwrite").parquet(predictions_path))
    predicted_back = rows.sparkSession.read.parquet(predictions_path).withColumn(
        "label", F.col("arrival_delay").cast("double")).withColumn("route_key", F.coalesce("route_id", F.lit("")))
    overall = train.agg(F.avg("label")).first()[0]
    route_means = train.groupBy("route_key").agg(F.avg("label").alias("_baseline"))
    scored = (predicted_back.join(route_means, "route_key", "left")
              .withColumn("_baseline", F.coalesce("_baseline", F.lit(overall))))
    metrics = scored.agg(F.count(F.lit(1)).alias("test_rows"),
                         F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("mae"),
                         F.avg(F.abs(F.col("_baseline") - F.col("label"))).alias("baseline_mae"))
    return train.agg(F.count(F.lit(1)).alias("train_rows")).crossJoin(metrics).select(
        "train_rows", "test_rows", "mae", "baseline_mae")


def on_time_model(rows: DataFrame, last_train_day: str, model_path: str, predictions_path: str) -> DataFrame:
    """Predict ``is_on_time``; compare the test accuracy with the route-majority baseline (ties count as on time).

    The model is a gradient-boosted classifier.
    """
    labelled = rows.withColumn("label", F.col("is_on_time").cast("double"))
    train, test = split_by_day(labelled, last_train_day)
    estimator = GBTClassifier(featuresCol="features", labelCol="label", maxIter=20, stepSize=0.1,
                              maxBins=64, seed=7)
    majority = (F.avg("label") >= 0.5).cast("double")

    def error_rate(df: DataFrame):
        return df.agg(F.avg((F.col("prediction") != F.col("label")).cast("double"))).first()[0]

    predict = _fit_best(train, estimator, error_rate, last_train_day, model_path)
    predicted = predict(test)
    (predicted.select(*TIMETABLE_KEY, "dt", "route_id", "is_on_time", "prediction")
     .write.mode("overwrite").parquet(predictions_path))
    back = rows.sparkSession.read.parquet(predictions_path).withColumn(
        "label", F.col("is_on_time").cast("double")).withColumn("route_key", F.coalesce("route_id", F.lit("")))
    fallback = train.agg(majority).first()[0]
    baseline = train.groupBy("route_key").agg(majority.alias("_baseline"))
    scored = back.join(baseline, "route_key", "left").withColumn(
        "_baseline", F.coalesce("_baseline", F.lit(fallback if fallback is not None else 1.0)))
    metrics = scored.agg(F.count(F.lit(1)).alias("test_rows"),
                         F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
                         F.avg((F.col("_baseline") == F.col("label")).cast("double")).alias("baseline_accuracy"))
    return train.agg(F.count(F.lit(1)).alias("train_rows")).crossJoin(metrics).select(
        "train_rows", "test_rows", "accuracy", "baseline_accuracy")

"""The predictors are trained models, scored on later days, and store their model and predictions."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from puntuale import jobs
from puntuale.operators import models as ML


def test_models_meet_baselines_and_store_outputs(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    rows = jobs.model_rows(spark, root, f"{scratch}/rows")
    delay = ML.delay_model(rows, jobs.LAST_TRAIN_DAY, f"{scratch}/delay", f"{scratch}/delay_pred").first()
    assert delay.train_rows > 0 and delay.test_rows > 0 and delay.mae <= delay.baseline_mae
    on_time = ML.on_time_model(rows, jobs.LAST_TRAIN_DAY, f"{scratch}/ontime", f"{scratch}/ontime_pred").first()
    assert on_time.accuracy >= on_time.baseline_accuracy
    for folder in ("delay", "delay_pred", "ontime", "ontime_pred"):
        assert os.listdir(f"{scratch}/{folder}")
    predictions = spark.read.parquet(f"{scratch}/delay_pred")
    assert predictions.count() == delay.test_rows
    assert {"trip_id", "stop_id", "stop_sequence", "dt", "prediction"} <= set(predictions.columns)
    for folder in ("delay", "ontime"):
        model = PipelineModel.load(f"{scratch}/{folder}").stages[-1]
        assert model.getNumTrees > 1 and model.totalNumNodes > model.getNumTrees
    right = spark.read.parquet(f"{scratch}/ontime_pred").agg(
        F.avg((F.col("prediction") == F.col("is_on_time").cast("double")).cast("double"))).first()[0]
    assert abs(right - on_time.accuracy) < 1e-12


def _visits(spark, n: int, copies: int):
    """Made-up training rows: ``n`` different stop visits, each observed ``copies`` times with the same delay."""
    return spark.range(n * copies).select(
        (F.col("id") % n).alias("i")).select(
        F.concat(F.lit("R"), F.col("i") % 5).alias("route_key"), F.concat(F.lit("S"), F.col("i") % 11).alias("stop_id"),
        F.lit(dt.date(2025, 11, 3)).alias("dt"), (F.col("i") % 13).cast("double").alias("stop_sequence_f"),
        (F.col("i") % 17).cast("double").alias("local_hour"), (F.col("i") % 7).cast("double").alias("weekday"),
        (F.col("i") % 19).cast("double").alias("scheduled_hour"),
        ((F.col("i") % 17 > 8) != (F.col("i") % 10 == 0)).cast("double").alias("label"), F.lit("note").alias("unused"))


def test_training_passes_over_distinct_rows_only(spark, scratch, monkeypatch):
    passed = []
    fit = Pipeline.fit
    monkeypatch.setattr(Pipeline, "fit", lambda self, rows: passed.append((set(rows.columns), rows.count())) or fit(self, rows))
    estimator = GBTClassifier(featuresCol="features", labelCol="label", maxIter=2, seed=7)
    ML._fit_best(_visits(spark, 300, 20), estimator, lambda df: float(df.count()), jobs.LAST_TRAIN_DAY, f"{scratch}/model")
    assert len(passed) == len(ML.TREE_SETTINGS) + 1
    for columns, rows in passed:
        assert "unused" not in columns and rows <= 300


@pytest.mark.parametrize("kind, more", [(GBTClassifier, {}), (GBTRegressor, {"lossType": "absolute"})])
@pytest.mark.parametrize("n, copies", [(300, 7), (90, 1)])
def test_weighted_rows_give_the_trees_of_single_rows(spark, kind, more, n, copies):
    train, settings = _visits(spark, n, copies), {"maxDepth": 3, "minInstancesPerNode": 50}
    means = ML.LabelMeans(train)
    estimator = kind(maxIter=3, maxBins=64, seed=7, **more)
    weighted = ML.fit_trees(ML.training_table(train, means), means.rows, estimator, settings).stages[-1]
    single = ML._pipeline(estimator.copy().setParams(**settings)).fit(means.add_to(train)).stages[-1]
    points = [Vectors.dense(row) for row in means.add_to(train).select(*ML.FEATURES).distinct().collect()]
    of_weighted, of_single = ([model.predictRaw(x)[1] if kind is GBTClassifier else model.predict(x) for x in points]
                              for model in (weighted, single))
    assert np.allclose(of_weighted, of_single, rtol=0, atol=1e-9)
    assert (len({round(y, 9) for y in of_weighted}) > 1) == (n * copies >= 2 * settings["minInstancesPerNode"])


def test_stored_rows_hold_only_what_the_models_use(spark, data_dir, scratch):
    rows = jobs.model_rows(spark, os.path.join(data_dir, "sf0.001"), f"{scratch}/rows")
    assert set(rows.columns) == {"trip_id", "stop_id", "stop_sequence", "dt", "route_id", "route_key", "arrival_delay",
                                 "is_on_time", "stop_sequence_f", "local_hour", "weekday", "scheduled_hour"}

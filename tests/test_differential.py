"""Our metrics against Spark's own evaluators, and learning on a planted-preference table."""

import math

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.mllib.evaluation import RankingMetrics
from pyspark.sql import functions as F

from shelfrank.functions.ranking import average_precision, ndcg_at, precision_at
from shelfrank.plans import evaluate as E


def test_rmse_equals_regression_evaluator(spark, sf001):
    preds = E.validation_predictions(spark, sf001).withColumn("rating", F.col("rating").cast("double"))
    ours = E.rmse_of(preds).first()["rmse"]
    theirs = RegressionEvaluator(metricName="rmse", labelCol="rating", predictionCol="prediction").evaluate(preds)
    assert math.isclose(ours, theirs, rel_tol=1e-9)


def test_ranking_metrics_equal_spark_ranking_metrics(spark, sf001):
    pairs = E.ranking_pairs(spark, sf001)
    rows = pairs.select("predicted", "truth").collect()
    metrics = RankingMetrics(spark.sparkContext.parallelize([(r["predicted"], r["truth"]) for r in rows], 4))
    ours = pairs.select(
        average_precision(F.col("predicted"), F.col("truth")).alias("ap"),
        precision_at(F.col("predicted"), F.col("truth"), 10).alias("p"),
        ndcg_at(F.col("predicted"), F.col("truth"), 10).alias("n"),
    ).agg(F.avg("ap"), F.avg("p"), F.avg("n")).first()
    assert math.isclose(ours[0], metrics.meanAveragePrecision, rel_tol=1e-9)
    assert math.isclose(ours[1], metrics.precisionAt(10), rel_tol=1e-9)
    assert math.isclose(ours[2], metrics.ndcgAt(10), rel_tol=1e-9)

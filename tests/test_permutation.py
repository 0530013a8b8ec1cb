"""Permutation importance on made-up test rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from horizoncast.plans.forecasting import permutation_importance
from horizoncast.plans.training import LinearModel


def test_shuffled_features_lose_what_they_explain_in_one_shuffle_of_the_rows(spark):
    hours = spark.range(4000).select(
        (F.col("id") % 4).alias("station_id"), F.expr("timestamp_ntz'2024-01-01' + make_interval(0,0,0,0,id)").alias("observed_at"),
        F.lit(24).alias("horizon_h"), F.rand(1).alias("a"), F.rand(2).alias("b")).withColumn("y", F.col("a") * 3).localCheckpoint()
    model = LinearModel(("a", "b"), (0.0, 0.0), (1.0, 1.0), (3.0, 0.0), 0.0, 4000)
    found = permutation_importance(hours, {24: model}, bucket_rows=1000)
    got = {r.feature: r.importance for r in found.collect()}
    # Values in random order double the variance that is left, so R-squared falls from 1 to -1.
    assert abs(got["a"] - 2) < 0.15 and abs(got["b"]) < 1e-9
    joins = found._jdf.queryExecution().optimizedPlan().toString().count("Join ")
    assert joins == 1  # that of the scores, one row for each horizon

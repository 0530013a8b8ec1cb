"""Reports over the training log: leaderboards, the model catalog and skill.

The log has one row per run, horizon and candidate; rows logged twice are
identical copies and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN_KEYS = ["run_id", "horizon_h"]


def distinct_runs(runs: DataFrame) -> DataFrame:
    return runs.dropDuplicates(["run_id", "horizon_h", "model_name"])


def catalog_latest(runs: DataFrame) -> DataFrame:
    reg = distinct_runs(runs).where(F.col("registered_version").isNotNull())
    fields = ["registered_version", "run_id", "trained_at", "model_name", "rmse", "mae", "r2",
              "feature_names", "artifact_uri"]
    row = F.struct(*[F.col(f) for f in fields])
    order = F.struct(F.col("registered_version"), F.col("trained_at"), F.col("run_id"))
    best = reg.groupBy("horizon_h").agg(F.max_by(row, order).alias("_w"))
    return best.select(
        "horizon_h", F.col("_w.registered_version").alias("version"),
        *[F.col(f"_w.{f}").alias(f) for f in fields[1:]],
    )

"""Hand-worked cases: small series built here, with odd values on purpose."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from horizoncast.functions import banding
from horizoncast.functions.stats import exact_quantiles, regression_metrics, sample_skewness
from horizoncast.plans import forecasting, training

T0 = datetime(2024, 1, 1, 0, 0)


def hourly(spark, values, station=1, col="aqi", start=T0):
    rows = [(station, start + timedelta(hours=i), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"station_id bigint, observed_at timestamp_ntz, {col} double")


def column(df, col):
    return [r[col] for r in df.orderBy("station_id", "observed_at").collect()]


def test_bands_have_integer_edges(spark):
    vals = [50, 50.5, 51, 151, 501, -1, None]
    df = spark.createDataFrame([(v if v is None else float(v),) for v in vals], "aqi double")
    got = [r[0] for r in df.select(banding.category(F.col("aqi"))).collect()]
    assert got == ["Good", "Unknown", "Moderate", "Unhealthy", "Hazardous", "Unknown", "Unknown"]


def test_quantiles_and_skew(spark):
    df = spark.createDataFrame([(1, float(v)) for v in (1, 2, 3, 10)], "k int, x double")
    q = exact_quantiles(df, ["k"], "x", (0.05, 0.5, 0.95)).first()
    assert (q["p05"], q["p50"], q["p95"]) == pytest.approx((1.15, 2.5, 8.95))
    r = df.agg(F.stddev_samp("x").alias("sd"), sample_skewness(F.col("x")).alias("sk")).first()
    assert r["sd"] == pytest.approx(4.082483, abs=1e-6) and r["sk"] == pytest.approx(1.763633, abs=1e-6)


def test_regression_metrics(spark):
    df = spark.createDataFrame(list(zip([10.0, 20.0, 30.0, 40.0], [12.0, 18.0, 33.0, 39.0])), "y double, p double")
    r = df.agg(*regression_metrics(F.col("y"), F.col("p"))).first()
    assert r["rmse"] == pytest.approx(2.121320, abs=1e-6) and r["mae"] == pytest.approx(2.0)
    assert r["r2"] == pytest.approx(0.964, abs=1e-3)


def test_split_sizes(spark):
    rows = spark.createDataFrame([(1, 24, T0 + timedelta(hours=i)) for i in range(205)],
                                 "station_id bigint, horizon_h int, observed_at timestamp_ntz")
    counts = {r["split"]: r["count"] for r in training.label_splits(rows).groupBy("split").count().collect()}
    assert counts == {"fit": 147, "validation": 17, "test": 41}


def test_split_drops_short_groups(spark):
    rows = spark.createDataFrame([(1, 24, T0 + timedelta(hours=i)) for i in range(199)],
                                 "station_id bigint, horizon_h int, observed_at timestamp_ntz")
    assert training.label_splits(rows).count() == 0


def test_hazard_alert_picks_worst_horizon(spark):
    fc = spark.createDataFrame([(1, 24, T0, T0 + timedelta(hours=24), 141.0), (1, 48, T0, T0 + timedelta(hours=48), 156.0),
                                (1, 72, T0, T0 + timedelta(hours=72), 160.0), (2, 24, T0, T0, 100.0)],
                               "station_id bigint, horizon_h int, origin_at timestamp_ntz, valid_at timestamp_ntz, forecast double")
    rows = forecasting.alerts(fc).collect()
    assert len(rows) == 1 and rows[0]["breached"] == "48h, 72h" and rows[0]["worst_h"] == 72


def test_ridge_matches_closed_form(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 3)) * [1, 5, 0.1] + [0, 3, 1]
    y = x @ [2.0, -1.0, 10.0] + rng.normal(size=300)
    df = spark.createDataFrame([(24, *map(float, r), float(t)) for r, t in zip(x, y)],
                               "horizon_h int, a double, b double, c double, y double")
    m = training.fit_ridge_by_group(df, ["a", "b", "c"], alpha=10.0)[24]
    mu, sd = x.mean(0), x.std(0)
    z = (x - mu) / sd
    coef = np.linalg.solve(z.T @ z + 10.0 * np.eye(3), z.T @ (y - y.mean()))
    assert np.allclose(m.coef, coef, atol=1e-9) and m.intercept == pytest.approx(y.mean())

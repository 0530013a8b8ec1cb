"""Ready-to-run jobs over a folder of landed tables.

Each function takes a session and the folder holding the tables
(``aq_payloads.parquet``, ``weather_payloads.parquet``, ``station_feed.parquet``,
``ground_csv.parquet``, ``stations.parquet``, ``model_runs.parquet``,
``model_trees.parquet``, ``model_terms.parquet``) and returns a DataFrame. Jobs that must leave tables behind (rejects, stores,
forecasts) write them below the session's ``spark.checkpoint.dir`` and
return what they wrote, read back.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from horizoncast.operators import stitch as st
from horizoncast.plans import (
    backtest, forecasting, history, network, profile, registry, training,
)
from horizoncast.plans.series import (
    aq_grid, aq_series, joined, stored_aq_series, stored_weather_series, weather_grid, weather_series,
)
from horizoncast.session import materialize, run_dir
from horizoncast.sources import feed, payloads
from horizoncast.sources.tables import read_table
from horizoncast.streaming import live_conditions

DEFAULT_AS_OF = datetime(2024, 12, 31, 23, 0)
DEFAULT_SYNC_SINCE = datetime(2024, 12, 1, 0, 0)


# ------------------------------------------------------------------ ingest

def aq_payload_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Typed air-quality rows per payload hour; rejected payloads written aside."""
    raw = read_table(spark, root, "aq_payloads")
    out = run_dir(spark, "aq_payload_flatten")
    payloads.aq_rejects(raw).write.parquet(f"{out}/rejects")
    payloads.flatten_aq(raw).write.parquet(f"{out}/rows")
    return spark.read.parquet(f"{out}/rows")


def weather_payload_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Typed weather rows per payload hour with lead hours; rejects written aside."""
    raw = read_table(spark, root, "weather_payloads")
    out = run_dir(spark, "weather_payload_flatten")
    payloads.weather_rejects(raw).write.parquet(f"{out}/rejects")
    payloads.flatten_weather(raw).write.parquet(f"{out}/rows")
    return spark.read.parquet(f"{out}/rows")


def station_feed_parse(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct station reading in local time; reject counts written aside."""
    raw = read_table(spark, root, "station_feed")
    stations = read_table(spark, root, "stations")
    out = run_dir(spark, "station_feed_parse")
    feed.reject_counts(raw).write.parquet(f"{out}/rejects_by_status")
    return feed.distinct_readings(feed.parse_polls(raw, stations))


def aq_archive_chunk_union(spark: SparkSession, root: str) -> DataFrame:
    return st.archive_chunk_union(read_table(spark, root, "aq_payloads"))


def weather_stitch(spark: SparkSession, root: str) -> DataFrame:
    return weather_series(spark, root)


# ------------------------------------------------------------------ stores


# ------------------------------------------------------------------ grids and features


def aq_weather_join(spark: SparkSession, root: str) -> DataFrame:
    return joined(spark, root)


def aqi_lag_features(spark: SparkSession, root: str) -> DataFrame:
    return history.aqi_lags(aq_grid(spark, root))


def aqi_rolling_stats(spark: SparkSession, root: str) -> DataFrame:
    return history.aqi_rolling_long(aq_grid(spark, root))


def aqi_change_rates(spark: SparkSession, root: str) -> DataFrame:
    return history.aqi_changes(aq_grid(spark, root))


def pollutant_rolling_means(spark: SparkSession, root: str) -> DataFrame:
    return history.pollutant_means(aq_grid(spark, root))


def weather_context(spark: SparkSession, root: str) -> DataFrame:
    return history.weather_context(weather_grid(spark, root))


def covariate_leads(spark: SparkSession, root: str) -> DataFrame:
    return history.covariate_leads(weather_grid(spark, root))


def target_day_windows(spark: SparkSession, root: str) -> DataFrame:
    return history.target_day_windows(weather_grid(spark, root))


def lead_time_windows(spark: SparkSession, root: str) -> DataFrame:
    return history.lead_time_windows(weather_grid(spark, root))


def forecast_targets(spark: SparkSession, root: str) -> DataFrame:
    return history.forecast_targets(aq_grid(spark, root))


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    return history.calendar(joined(spark, root))


# ------------------------------------------------------------------ reports

def aqi_banding(spark: SparkSession, root: str) -> DataFrame:
    return profile.aqi_banding(aq_series(spark, root))


def series_coverage(spark: SparkSession, root: str) -> DataFrame:
    return profile.series_coverage(aq_series(spark, root))


def column_missingness(spark: SparkSession, root: str) -> DataFrame:
    return profile.column_missingness(aq_series(spark, root))


def aqi_distribution(spark: SparkSession, root: str) -> DataFrame:
    return profile.aqi_distribution(aq_series(spark, root))


def aqi_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return profile.aqi_quantiles_approx(aq_series(spark, root))


def aqi_histogram(spark: SparkSession, root: str) -> DataFrame:
    return profile.aqi_histogram(aq_series(spark, root))


def daily_mean(spark: SparkSession, root: str) -> DataFrame:
    return profile.daily_mean(aq_series(spark, root))


def daily_trend(spark: SparkSession, root: str) -> DataFrame:
    return profile.daily_trend(profile.daily_mean(aq_series(spark, root)))


def monthly_climatology(spark: SparkSession, root: str) -> DataFrame:
    return profile.monthly_climatology(aq_series(spark, root))


def year_month_means(spark: SparkSession, root: str) -> DataFrame:
    return profile.year_month_means(aq_series(spark, root))


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.hourly_profile(aq_series(spark, root))


def weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.weekday_profile(aq_series(spark, root))


def cycle_extremes(spark: SparkSession, root: str) -> DataFrame:
    return profile.cycle_extremes(aq_series(spark, root))


def hour_month_pivot(spark: SparkSession, root: str) -> DataFrame:
    return profile.hour_month_pivot(aq_series(spark, root))


def weather_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return profile.correlation_matrix(joined(spark, root))


def driver_ranking(spark: SparkSession, root: str) -> DataFrame:
    return profile.driver_ranking(joined(spark, root))


def ventilation_response(spark: SparkSession, root: str) -> DataFrame:
    return profile.ventilation_response(joined(spark, root))


def rain_effect(spark: SparkSession, root: str) -> DataFrame:
    return profile.rain_effect(joined(spark, root))


def category_share(spark: SparkSession, root: str) -> DataFrame:
    return profile.category_share(aq_series(spark, root))


def category_mix(spark: SparkSession, root: str) -> DataFrame:
    return profile.category_mix(aq_series(spark, root))


def autocorrelation(spark: SparkSession, root: str) -> DataFrame:
    return profile.autocorrelation(aq_grid(spark, root))


def recent_summary(spark: SparkSession, root: str) -> DataFrame:
    return profile.recent_summary(aq_series(spark, root))


def city_point_error(spark: SparkSession, root: str) -> DataFrame:
    """How badly each station speaks for the rest of its city."""
    return network.city_point_error(read_table(spark, root, "stations"), aq_series(spark, root))


def archive_repair_plan(spark: SparkSession, root: str, past_days: int = 14) -> DataFrame:
    """Date ranges to request again from the archives: hours that never arrived and that no refresh reloads."""
    aq = network.delivered_hours(st.observed_aq_rows(read_table(spark, root, "aq_payloads")), "air_quality")
    weather = network.delivered_hours(payloads.flatten_weather(read_table(spark, root, "weather_payloads"), dedupe=False), "weather")
    delivered = materialize(spark, aq.unionByName(weather), "archive_repair_plan", "delivered")
    newest = delivered.where("series = 'air_quality'").agg(F.max("newest")).first()[0]
    return network.repair_requests(read_table(spark, root, "stations"), delivered, newest, 24 * past_days)


# ------------------------------------------------------------------ models

def _compact_rows(spark: SparkSession, root: str) -> DataFrame:
    """Six features and the target (null where unknown) per station hour and horizon."""
    s = stored_aq_series(spark, root)
    return training.compact_rows(aq_weather_join_frame(s, stored_weather_series(spark, root)))


def _model_rows(spark: SparkSession, root: str, job: str) -> DataFrame:
    """Compact design rows (six features, target) labelled by the time split; rows and split times are stored once."""
    rows = materialize(spark, _compact_rows(spark, root).where("y IS NOT NULL"), job, "model_rows")
    return training.with_splits(rows, materialize(spark, training.split_ends(rows), job, "split_ends"))


def aq_weather_join_frame(s: DataFrame, w: DataFrame) -> DataFrame:
    from horizoncast.operators.grid import aq_weather_join as join_grid
    return join_grid(s, w)


def hourly_grid_frame(s: DataFrame) -> DataFrame:
    from horizoncast.operators.grid import hourly_grid as to_grid
    return to_grid(s, ["aqi"])


def _stored(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The training log and the tables of stored trees and linear terms."""
    return tuple(read_table(spark, root, name) for name in ("model_runs", "model_trees", "model_terms"))


def hazard_alerts(spark: SparkSession, root: str) -> DataFrame:
    return forecasting.alerts(forecasting.stand_in_forecasts(aq_grid(spark, root)))


def rolling_origin_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy per horizon and month of a forecaster refitted at the start of every month."""
    rows = materialize(spark, _compact_rows(spark, root).where("y IS NOT NULL"), "rolling_origin_backtest", "rows")
    return backtest.rolling_scores(rows, backtest.monthly_models(rows))


def model_catalog_latest(spark: SparkSession, root: str) -> DataFrame:
    return registry.catalog_latest(read_table(spark, root, "model_runs"))


# ------------------------------------------------------------------ feature jobs


# ------------------------------------------------------------------ streams

def _table_glob(root: str, name: str) -> str:
    """A glob naming one landed table, so a file-stream source can list it."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def live_conditions_stream(spark: SparkSession, root: str) -> DataFrame:
    """Latest reading and band per station from the feed table read as a stream."""
    out = run_dir(spark, "live_conditions_stream")
    return live_conditions.run(spark, _table_glob(root, "station_feed"),
                               read_table(spark, root, "stations"), out)


# ------------------------------------------------------------------ learners

def _has_rows(df: DataFrame) -> bool:
    """Whether ``df`` has a row; horizons without training rows are skipped."""
    return df.limit(1).count() > 0


def _union(parts: list[DataFrame], spark: SparkSession, schema: str) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    res = parts[0]
    for p in parts[1:]:
        res = res.unionByName(p)
    return res


# ------------------------------------------------------------------ explanations and the contest


IMPORTANCE_SCHEMA = "horizon_h int, feature string, importance double, rank int, kind string"

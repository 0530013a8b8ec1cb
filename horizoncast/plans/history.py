"""Feature blocks as stand-alone tables over the hourly grids.

These expose single blocks of the feature table (lags, rolling statistics,
weather leads...) for inspection and reuse, each computed over blocked
windows on the grid it needs: ``G`` for AQI history, ``Wg`` for weather and
``J`` for the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horizoncast import spec
from horizoncast.operators import features as fx

ST = spec.STATION
TS = spec.TS


def aqi_lags(g: DataFrame) -> DataFrame:
    return fx.windowed(
        g, spec.WEEK_HOURS, 0,
        lambda w: [F.col("aqi"), *fx.lag_columns(w), F.lag("aqi", spec.WEEK_HOURS).over(w).alias("aqi_lag_168h_same_hour")],
    )


def aqi_rolling_long(g: DataFrame, windows: Sequence[int] = spec.ROLLING_WINDOWS) -> DataFrame:
    """One row per grid hour and window length with mean, sample deviation, max and min."""
    def build(w):
        return [*fx.rolling_columns(w, windows=windows), fx.deviation_column(w)]

    wide = fx.windowed(g, max(windows), 0, build, prepare=fx.AQI_DAYS)
    arr = F.array(*[
        F.struct(F.lit(n).alias("window_h"), *[F.col(f"aqi_rolling_{a}_{n}h").alias(f"{a}_aqi")
                                                for a in ("mean", "std", "max", "min")])
        for n in windows
    ])
    return wide.select(ST, TS, "aqi_vs_24h_mean", F.inline(arr)).select(
        ST, TS, "window_h", "mean_aqi", "std_aqi", "max_aqi", "min_aqi", F.col("aqi_vs_24h_mean").alias("vs_24h_mean")
    )


def aqi_changes(g: DataFrame) -> DataFrame:
    return fx.windowed(g, max(spec.CHANGE_HOURS), 0, fx.change_columns)


def pollutant_means(g: DataFrame) -> DataFrame:
    return fx.windowed(g, 23, 0, fx.pollutant_mean_columns)


def weather_context(wg: DataFrame) -> DataFrame:
    return fx.windowed(wg, 23, 0, fx.weather_context_columns)


def covariate_leads(wg: DataFrame, horizons: Sequence[int] = spec.HORIZONS) -> DataFrame:
    names = [n for v in spec.LEAD_WEATHER for n in (v, f"{v}_delta")] + ["wind_dir_sin", "wind_dir_cos", "ventilation"]

    def build(w):
        out = []
        for h in horizons:
            out += fx.lead_value_columns(w, h, f"fc{h}_")
        return out

    wide = fx.windowed(wg, 0, max(horizons), build)
    return fx.long_by_horizon(wide, horizons, names)


def target_day_windows(wg: DataFrame, horizons: Sequence[int] = spec.HORIZONS) -> DataFrame:
    names = [f"{v}_w24_{a}" for v, a in spec.TARGET_DAY_AGGS]

    def build(w):
        out = []
        for h in horizons:
            out += fx.target_day_columns(w, h, f"fc{h}_")
        return out

    wide = fx.windowed(wg, 0, max(horizons), build, prepare=(fx.day_columns,))
    return fx.long_by_horizon(wide, horizons, names)


def lead_time_windows(wg: DataFrame, horizons: Sequence[int] = spec.HORIZONS) -> DataFrame:
    names = ["precip_total", "wind_mean_lead", "blh_min_lead"]

    def build(w):
        out = []
        for h in horizons:
            out += fx.lead_window_columns(w, h, f"fc{h}_")
        return out

    wide = fx.windowed(wg, 0, max(horizons), build, prepare=fx.AHEAD_DAYS)
    return fx.long_by_horizon(wide, horizons, names)


def forecast_targets(g: DataFrame, horizons: Sequence[int] = spec.HORIZONS) -> DataFrame:
    return fx.windowed(g, 0, max(horizons), lambda w: [F.col("aqi"), *fx.target_columns(w, horizons=horizons)])


def calendar(j: DataFrame) -> DataFrame:
    return j.select(ST, TS, *fx.calendar_columns())

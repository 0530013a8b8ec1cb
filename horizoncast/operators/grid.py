"""Hourly grids: one row per station and hour between its first and last row.

Row-based windows (``lag``, ``rowsBetween``) mean "n hours" only on such a
grid. The hour list per station comes from ``sequence`` over its span, then a
left join on (station, hour) puts the readings back.

Both sides of these joins grow with the number of stations, so they are always
merged. Spark judges stored series by their file size, a small part of what
their rows take in memory, and would otherwise broadcast them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horizoncast import spec


def station_hours(df: DataFrame) -> DataFrame:
    """Every whole hour from each station's first to last row (both included)."""
    span = df.groupBy(spec.STATION).agg(F.min(spec.TS).alias("_lo"), F.max(spec.TS).alias("_hi"))
    return span.select(
        spec.STATION,
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 HOUR"))).alias(spec.TS),
    )


def hourly_grid(series: DataFrame, values: Sequence[str], flag: str | None = None) -> DataFrame:
    """Densify ``series`` per station; added hours carry nulls.

    With ``flag`` set, a boolean column of that name is true on hours that were
    present in ``series``.
    """
    cols = [spec.STATION, spec.TS, *values]
    src = series.select(*cols)
    if flag:
        src = src.withColumn(flag, F.lit(True))
    grid = station_hours(series).join(src.hint("merge"), list(spec.KEYS), "left")
    out = [spec.STATION, spec.TS]
    if flag:
        out.append(F.coalesce(F.col(flag), F.lit(False)).alias(flag))
    return grid.select(*out, *values)


def aq_weather_join(aq: DataFrame, weather: DataFrame) -> DataFrame:
    """Air quality and weather per station hour, on one grid over the span of both.

    Future weather hours (after the last observation) survive, as the
    forecast features need them.
    """
    keys = list(spec.KEYS)
    hours = station_hours(aq.select(keys).union(weather.select(keys)))
    a = aq.select(*keys, *spec.AQ_COLUMNS).hint("merge")
    w = weather.select(*keys, *spec.WEATHER_COLUMNS).hint("merge")
    return hours.join(a, keys, "left").join(w, keys, "left")

"""The shared hourly inputs every report and model starts from.

* ``S``  – stitched air-quality observations (one row per station hour);
* ``W``  – stitched weather, past and forecast hours;
* ``G``  – ``S`` densified to every hour of each station's span;
* ``Wg`` – ``W`` densified the same way;
* ``J``  – ``S`` full-outer-joined with ``W``, then densified.

The grids read their stitched series more than once (span, join, the gap
fill's block summary), and Catalyst prunes each read differently, so shared
exchanges are not reused. The grid builders therefore store ``S`` and ``W``
once in the work folder and read them back: the landed payloads, the
largest tables, are scanned and stitched once per job.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from horizoncast import spec
from horizoncast.operators.grid import aq_weather_join, hourly_grid
from horizoncast.operators.stitch import aq_stitch, weather_stitch
from horizoncast.session import materialize
from horizoncast.sources.tables import read_table


def aq_series(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    return aq_stitch(read_table(spark, root, "aq_payloads"), as_of)


def weather_series(spark: SparkSession, root: str) -> DataFrame:
    return weather_stitch(read_table(spark, root, "weather_payloads"))


def stored_aq_series(spark: SparkSession, root: str) -> DataFrame:
    return materialize(spark, aq_series(spark, root), "series", "aq")


def stored_weather_series(spark: SparkSession, root: str) -> DataFrame:
    return materialize(spark, weather_series(spark, root), "series", "weather")


def aq_grid(spark: SparkSession, root: str) -> DataFrame:
    """``G`` with an ``observed`` flag on hours present in ``S``."""
    return hourly_grid(stored_aq_series(spark, root), spec.AQ_COLUMNS, flag="observed")


def weather_grid(spark: SparkSession, root: str) -> DataFrame:
    return hourly_grid(stored_weather_series(spark, root), spec.WEATHER_COLUMNS)


def joined(spark: SparkSession, root: str) -> DataFrame:
    return aq_weather_join(stored_aq_series(spark, root), stored_weather_series(spark, root))

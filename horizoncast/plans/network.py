"""How well the station network covers its cities, and which hours it must fetch again."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from horizoncast import spec
from horizoncast.functions.stats import pearson
from horizoncast.functions.timeparse import add_hours, hour_floor

ST = spec.STATION
TS = spec.TS


def city_point_error(stations: DataFrame, s: DataFrame) -> DataFrame:
    """Each station against the mean of its city's other stations at the same hours, one row per station.

    ``missed_pct`` is the share of hours hazardous at another station of the city in which this one was not.
    """
    cities = stations.select(ST, F.lower(F.trim("city")).alias("_city"))
    hour = Window.partitionBy("_city", TS)
    hazardous = (F.col("aqi") >= spec.HAZARD_THRESHOLD).cast("int")
    others = F.count(F.lit(1)).over(hour) - 1
    rows = s.where("aqi IS NOT NULL").select(ST, TS, "aqi").join(cities, ST).select(
        ST, "aqi", F.when(others > 0, (F.sum("aqi").over(hour) - F.col("aqi")) / others).alias("_rest"),
        hazardous.alias("_here"), (F.sum(hazardous).over(hour) - hazardous).alias("_elsewhere"))
    apart = F.col("aqi") - F.col("_rest")
    found = rows.groupBy(ST).agg(
        F.count("_rest").alias("n_hours"), F.avg(apart).alias("bias"), F.sqrt(F.avg(apart**2)).alias("rmse"),
        pearson(F.col("aqi"), F.col("_rest")).alias("correlation"),
        (100 * F.avg(F.when(F.col("_elsewhere") > 0, 1 - F.col("_here")))).alias("missed_pct"))
    return stations.select(ST).join(found, ST, "left").select(
        ST, F.coalesce("n_hours", F.lit(0)).cast("long").alias("n_hours"), "bias", "rmse", "correlation", "missed_pct")


# ------------------------------------------------------------------ hours to fetch again

def delivered_hours(rows: DataFrame, series: str) -> DataFrame:
    """Per station and day, the hours that ``rows`` hold as the bits of one number, and the newest of them."""
    return rows.groupBy(ST, F.to_date(TS).alias("day")).agg(
        F.bit_or(F.expr(f"shiftleft(1, hour({TS}))")).alias("hours"), F.max(TS).alias("newest")).withColumn("series", F.lit(series))


def _first_whole_hour(ts: Column) -> Column:
    floor = hour_floor(ts)
    return F.when(floor < ts, add_hours(floor, 1)).otherwise(floor)


def repair_requests(stations: DataFrame, delivered: DataFrame, newest: datetime | None, healed_hours: int) -> DataFrame:
    """Ranges of days with hours that never arrived, per station and series.

    ``delivered`` holds the days of both series. The ``healed_hours`` before ``newest`` are left to the
    regular refresh. Days, not hours, are compared, so the plan handles one row for each day of a station.
    """
    end = F.lit(newest and newest - timedelta(hours=healed_hours)).cast("timestamp_ntz")
    stop = add_hours(_first_whole_hour(F.col("active_to")), -1)
    spans = stations.select(ST, _first_whole_hour(F.col("active_from")).alias("_lo"), F.when(stop < end, stop).otherwise(end).alias("_hi")) \
        .where("_lo <= _hi")
    days = spans.select("*", F.explode(F.array(F.lit("air_quality"), F.lit("weather"))).alias("series")) \
        .select("*", F.explode(F.sequence(F.to_date("_lo"), F.to_date("_hi"))).alias("day"))
    first = "if(day = to_date(_lo), hour(_lo), 0)"
    last = "if(day = to_date(_hi), hour(_hi), 23)"
    missing = F.expr(f"bit_count((shiftleft(1, {last} + 1) - shiftleft(1, {first})) & ~coalesce(hours, 0))")
    gaps = days.join(delivered.drop("newest"), [ST, "series", "day"], "left").select(ST, "series", "day", missing.alias("_missing")) \
        .where("_missing > 0")
    # Days that follow each other are equally far from their position.
    position = F.row_number().over(Window.partitionBy(ST, "series").orderBy("day"))
    return gaps.withColumn("_run", F.date_sub("day", position)).groupBy(ST, "series", "_run").agg(
        F.min("day").alias("request_start"), F.max("day").alias("request_end"), F.sum("_missing").cast("long").alias("missing_hours")).drop("_run")

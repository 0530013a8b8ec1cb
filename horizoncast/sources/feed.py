"""Real-time station feed polls to typed readings in station-local time.

A poll's reading time is ISO 8601 with an offset (or ``Z``); it is moved to
the station's wall clock with ``convert_timezone`` from the parsed UTC wall
clock, so the session time zone plays no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from horizoncast import spec
from horizoncast.functions.timeparse import parse_local

# Station-feed map keys and the reading column each one fills.
FEED_KEYS = {
    "pm25": "pm25",
    "pm10": "pm10",
    "o3": "o3",
    "no2": "no2",
    "so2": "so2",
    "co": "co",
    "t": "temperature",
    "h": "humidity",
    "p": "pressure",
    "w": "wind",
    "dew": "dew_point",
}
READING_COLUMNS = ("aqi", *FEED_KEYS.values())

_ISO = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$"


def iso_to_local(iso: Column, tz: Column) -> Column:
    """ISO 8601 text to the wall clock of zone ``tz``.

    With an offset or ``Z`` the instant is honoured; without one the text is
    already local. Unparseable text gives null.
    """
    wall = parse_local(F.regexp_extract(iso, _ISO, 1), allow_space=False)
    off = F.regexp_extract(iso, _ISO, 3)
    sign = F.when(F.substring(off, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    digits = F.regexp_replace(off, "[+:-]", "")
    minutes = sign * (F.substring(digits, 1, 2).try_cast("int") * 60 + F.substring(digits, 3, 2).try_cast("int"))
    utc_wall = F.timestamp_add("MINUTE", -minutes, wall)
    local = F.when(off == "", wall).when(off == "Z", F.convert_timezone(F.lit("UTC"), tz, wall)).otherwise(
        F.convert_timezone(F.lit("UTC"), tz, utc_wall)
    )
    return F.when(iso.rlike(_ISO), local)


def number(text: Column) -> Column:
    """Text to double; anything not numeric (``-``, ``nan``) gives null."""
    v = F.trim(text).try_cast("double")
    return F.nanvl(v, F.lit(None).cast("double"))


def parse_polls(feed: DataFrame, stations: DataFrame) -> DataFrame:
    """Every accepted poll as a typed reading (before de-duplication).

    Accepted: status ``ok`` with data. Polls whose reading time text is
    present but unreadable are dropped with the rejects.
    """
    ok = feed.where((F.col("status") == "ok") & F.col("data").isNotNull())
    tz = stations.select("station_id", "tz_name")
    rows = ok.join(tz, "station_id", "left")
    iso = F.col("data.time.iso")
    observed = F.when(iso.isNull(), F.col("fetched_at")).otherwise(iso_to_local(iso, F.col("tz_name")))
    iaqi = F.col("data.iaqi")
    return rows.select(
        "station_id",
        observed.alias(spec.TS),
        "reading_id",
        "fetched_at",
        F.trim(F.col("data.city.name")).alias("station_name"),
        number(F.col("data.aqi")).alias("aqi"),
        *[F.try_element_at(iaqi, F.lit(k)).getField("v").alias(name) for k, name in FEED_KEYS.items()],
    ).where(F.col(spec.TS).isNotNull())


def reject_counts(feed: DataFrame) -> DataFrame:
    """Rejected polls counted by status (``no data`` for an ``ok`` poll without data)."""
    bad = feed.where((F.col("status") != "ok") | F.col("status").isNull() | F.col("data").isNull())
    reason = F.when(F.col("status") == "ok", F.lit("ok without data")).otherwise(
        F.coalesce(F.col("status"), F.lit("null status"))
    )
    return bad.groupBy(reason.alias("status")).agg(F.count(F.lit(1)).alias("polls"))


def distinct_readings(polls: DataFrame) -> DataFrame:
    """One row per (station, reading time): the earliest poll, then the lowest reading id."""
    values = ["reading_id", "fetched_at", "station_name", *READING_COLUMNS]
    order = F.struct(F.col("fetched_at").alias("f"), F.col("reading_id").alias("r"))
    row = F.struct(*[F.col(v) for v in values])
    return polls.groupBy("station_id", spec.TS).agg(F.min_by(row, order).alias("_w")).select(
        "station_id", spec.TS, *[F.col(f"_w.{v}").alias(v) for v in values]
    )


def latest_readings(polls: DataFrame) -> DataFrame:
    """Per station, the newest reading with a known AQI: latest time, fetch, then id."""
    known = polls.where(F.col("aqi").isNotNull())
    order = F.struct(F.col(spec.TS).alias("t"), F.col("fetched_at").alias("f"), F.col("reading_id").alias("r"))
    row = F.struct(F.col(spec.TS), F.col("reading_id"), F.col("aqi"))
    return known.groupBy("station_id").agg(F.max_by(row, order).alias("_w")).select(
        "station_id", F.col(f"_w.{spec.TS}").alias(spec.TS), "_w.reading_id", "_w.aqi"
    )

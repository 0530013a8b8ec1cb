"""Landed API payloads to typed hourly rows.

A payload holds parallel arrays: ``hourly.time`` and one array per measure,
element i belonging to ``time[i]``. Flattening is one generator per payload
(``posexplode`` of the time array), so it runs inside the scan
stage with no shuffle; only the optional de-duplication of landed copies
shuffles, on ``payload_id``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from horizoncast import spec
from horizoncast.functions.timeparse import epoch_hours, hour_floor, parse_payload_hour


def _null_nan(x: Column) -> Column:
    """NaN readings are missing values."""
    return F.nanvl(x, F.lit(None).cast("double"))


def validity(payloads: DataFrame, arrays: Mapping[str, str]) -> Column:
    """Reason a payload is rejected, or null when it is valid.

    Valid: ``hourly`` and ``hourly.time`` are present and every present
    variable array is exactly as long as ``time``.
    """
    n = F.size("hourly.time")
    reason = F.when(F.col("hourly").isNull(), F.lit("hourly is null")).when(
        F.col("hourly.time").isNull(), F.lit("hourly.time is null")
    )
    for src in arrays.values():
        arr = F.col(f"hourly.{src}")
        reason = reason.when(
            arr.isNotNull() & (F.size(arr) != n), F.lit(f"{src} length differs from time")
        )
    return reason


def _flatten(payloads: DataFrame, arrays: Mapping[str, str], keep: list[str]) -> DataFrame:
    """One row per valid payload and array position, values typed and NaN-free."""
    valid = payloads.where(validity(payloads, arrays).isNull())

    hours = valid.select(*keep, "hourly", F.posexplode("hourly.time").alias("_i", "_t"))
    return hours.select(
        *keep,
        parse_payload_hour(F.col("_t")).alias(spec.TS),
        *[_null_nan(F.get(F.col(f"hourly.{src}"), F.col("_i"))).alias(name) for name, src in arrays.items()],
    ).where(F.col(spec.TS).isNotNull())


def rejects(payloads: DataFrame, arrays: Mapping[str, str]) -> DataFrame:
    """Invalid payloads with the reason, one row per payload_id."""
    return (
        payloads.select("payload_id", "station_id", "source", "fetched_at",
                        validity(payloads, arrays).alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["payload_id"])
    )


def flatten_aq(payloads: DataFrame, dedupe: bool = True, extra: tuple[str, ...] = ()) -> DataFrame:
    """Air-quality payloads to rows with ``is_forecast``.

    ``is_forecast`` marks live hours after the fetch hour: those are the
    provider's forecast, not observations. With ``dedupe`` identical landed
    copies of a payload count once.
    """
    src = payloads.dropDuplicates(["payload_id"]) if dedupe else payloads
    keep = ["payload_id", "station_id", "source", "fetched_at", *extra]
    rows = _flatten(src, spec.AQ_PAYLOAD_ARRAYS, keep)
    return rows.select(
        *keep,
        spec.TS,
        *spec.AQ_COLUMNS,
        ((F.col("source") == "live") & (F.col(spec.TS) > hour_floor(F.col("fetched_at"))))
        .alias("is_forecast"),
    )


def flatten_weather(payloads: DataFrame, dedupe: bool = True) -> DataFrame:
    """Weather payloads to rows with ``lead_hours`` from the fetch hour."""
    src = payloads.dropDuplicates(["payload_id"]) if dedupe else payloads
    keep = ["payload_id", "station_id", "source", "fetched_at"]
    arrays = {v: v for v in spec.WEATHER_COLUMNS}
    rows = _flatten(src, arrays, keep)
    lead = (epoch_hours(F.col(spec.TS)) - epoch_hours(hour_floor(F.col("fetched_at")))).cast("int")
    return rows.select(*keep, spec.TS, lead.alias("lead_hours"), *spec.WEATHER_COLUMNS)


def aq_rejects(payloads: DataFrame) -> DataFrame:
    return rejects(payloads, spec.AQ_PAYLOAD_ARRAYS)


def weather_rejects(payloads: DataFrame) -> DataFrame:
    return rejects(payloads, {v: v for v in spec.WEATHER_COLUMNS})

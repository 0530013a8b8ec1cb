"""Stitching landed hourly rows into one row per station hour.

Every variant is a whole-row winner pick: ``groupBy(station, hour)`` with
``max_by(row, priority)``. The key is the station *hour*, not the station, so
a hub polled far more often than other stations still spreads evenly over
tasks, and the partial aggregate folds repeated polls before the shuffle.
Identical landed copies tie on every field, so they need no separate
de-duplication here.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from horizoncast import spec
from horizoncast.sources.payloads import flatten_aq, flatten_weather


def pick_row(df: DataFrame, keys: Sequence[str], priority: Sequence[Column],
             values: Sequence[str], lowest: bool = False) -> DataFrame:
    """One row per ``keys``: the whole row of ``values`` with the best priority.

    Priority is compared field by field (highest wins, or lowest with
    ``lowest``). The chosen row is taken whole, so its nulls win too.
    """
    order = F.struct(*[p.alias(f"_p{i}") for i, p in enumerate(priority)])
    row = F.struct(*[F.col(v) for v in values])
    pick = F.min_by(row, order) if lowest else F.max_by(row, order)
    return df.groupBy(*keys).agg(pick.alias("_w")).select(*keys, *[F.col(f"_w.{v}").alias(v) for v in values])


def observed_aq_rows(payloads: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Flattened air-quality rows that are observations (no provider forecasts)."""
    rows = flatten_aq(payloads, dedupe=False).where(~F.col("is_forecast"))
    if as_of is not None:
        rows = rows.where(F.col(spec.TS) <= F.lit(as_of).cast("timestamp_ntz"))
    return rows


def aq_stitch(payloads: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Observed hourly series per station: archive over live, then newest fetch.

    Output: station_id, observed_at, source, payload_id and the seven measures.
    """
    rows = observed_aq_rows(payloads, as_of)
    return pick_row(
        rows,
        spec.KEYS,
        [(F.col("source") == "archive").cast("int"), F.col("fetched_at"), F.col("payload_id")],
        ["source", "payload_id", *spec.AQ_COLUMNS],
    )


def weather_stitch(payloads: DataFrame) -> DataFrame:
    """Hourly weather per station, past and future: archive over forecast, then newest."""
    rows = flatten_weather(payloads, dedupe=False)
    return pick_row(
        rows,
        spec.KEYS,
        [(F.col("source") == "archive").cast("int"), F.col("fetched_at"), F.col("payload_id")],
        ["source", "payload_id", *spec.WEATHER_COLUMNS],
    )


def archive_chunk_union(payloads: DataFrame) -> DataFrame:
    """Archive chunks only; on overlaps the first chunk (earliest request) wins."""
    rows = flatten_aq(payloads.where(F.col("source") == "archive"), dedupe=False,
                      extra=("request_start",))
    return pick_row(
        rows,
        spec.KEYS,
        [F.col("request_start"), F.col("fetched_at"), F.col("payload_id")],
        ["payload_id", *spec.AQ_COLUMNS],
        lowest=True,
    )


def latest_by_fetch(rows: DataFrame, values: Sequence[str]) -> DataFrame:
    """One row per station hour: the newest fetch, then the highest payload id."""
    return pick_row(rows, spec.KEYS, [F.col("fetched_at"), F.col("payload_id")], values)

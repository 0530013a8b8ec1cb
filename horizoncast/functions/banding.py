"""AQI health bands, colours and advice as column expressions.

Bands are closed integer ranges, so a fractional value between two bands
(50.5, 150.5), a negative value or a null is ``Unknown``; anything above the
top band is ``Hazardous``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from horizoncast import spec


def category(aqi: Column, bands=spec.AQI_BANDS) -> Column:
    expr = None
    for lo, hi, label in bands:
        cond = (aqi >= lo) & (aqi <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    top = bands[-1]
    return expr.when(aqi > top[1], F.lit(top[2])).otherwise(F.lit(spec.UNKNOWN_BAND))


def _lookup(table: dict[str, str], label: Column) -> Column:
    pairs = []
    for k, v in table.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), label)


def color(label: Column) -> Column:
    return _lookup(spec.BAND_COLORS, label)


def advice(label: Column) -> Column:
    return _lookup(spec.BAND_ADVICE, label)

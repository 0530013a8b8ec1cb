"""Time-blocked windows for long hourly series.

A window ``partitionBy(station).orderBy(hour)`` puts a whole station into one
task, however long its history. Instead every row gets a home block of
``block_hours`` hours and is also copied, as context, into the neighbouring
block when it lies within ``before`` hours of that block's start or within
``after`` hours of its end. Windows then run per (station, block); results are
kept only on home rows. Rows are duplicated by at most
``(before + after) / block_hours`` (about 11% with a week of look-back and
three days of look-ahead on 90-day blocks), and no task holds more than one
block of one station.

On a dense hourly grid a row offset inside a (station, block) partition is an
hour offset, so ``lag``/``lead``/``rowsBetween`` keep their hourly meaning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from horizoncast import spec
from horizoncast.functions.timeparse import epoch_hours

BLOCK = "_blk"
HOME = "_home"


def with_blocks(df: DataFrame, before: int, after: int, block_hours: int = spec.BLOCK_HOURS) -> DataFrame:
    """Add ``_blk`` (the partition a copy belongs to) and ``_home`` (its own block)."""
    if before > block_hours or after > block_hours:
        raise ValueError("context must not exceed the block length")
    h = epoch_hours(F.col(spec.TS))
    home = F.floor(h / F.lit(block_hours)).cast("long")
    off = h - home * F.lit(block_hours)
    # Missing candidates are dropped after the explode: a filter on the array would run for each element, outside compiled code.
    blocks = F.array(home, F.when(off >= F.lit(block_hours - before), home + 1), F.when(off < F.lit(after), home - 1))
    return df.select("*", home.alias(HOME), F.explode(blocks).alias(BLOCK)).where(F.col(BLOCK).isNotNull())


def block_window() -> WindowSpec:
    """Ordered window over one (station, block) partition."""
    return Window.partitionBy(spec.STATION, BLOCK).orderBy(spec.TS)


def home_rows(df: DataFrame) -> DataFrame:
    """Keep each row once, from its own block, and drop the helper columns."""
    return df.where(F.col(BLOCK) == F.col(HOME)).drop(BLOCK, HOME)


def roll(agg, x: Column, start: int, end: int, min_count: int, w: WindowSpec | None = None) -> Column:
    """``agg(x)`` over rows ``start..end`` around the current row, null under ``min_count`` values."""
    f = (w or block_window()).rowsBetween(start, end)
    return F.when(F.count(x).over(f) >= min_count, agg(x).over(f))


def lag_ignore_nulls(name: str, w: WindowSpec) -> Column:
    """Nearest earlier non-null value of column ``name`` in the window."""
    return F.expr(f"lag(`{name}`) IGNORE NULLS").over(w)


def lead_ignore_nulls(name: str, w: WindowSpec) -> Column:
    """Nearest later non-null value of column ``name`` in the window."""
    return F.expr(f"lead(`{name}`) IGNORE NULLS").over(w)

"""Parsing of local wall-clock text into ``timestamp_ntz`` without raising.

The parsers take fields apart with a regular expression and rebuild the value
with ``try_make_timestamp_ntz``, so bad text becomes null and the session time
zone never shifts a wall-clock value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_local(text: Column, allow_space: bool = True, allow_t: bool = True,
                allow_seconds: bool = True) -> Column:
    """Parse ``YYYY-MM-DD?HH:MM[:SS]`` text; any other shape or an invalid date gives null.

    The separator ``?`` is ``T`` and/or a space, as allowed. Fields sit at fixed
    positions, so they are cut with ``substr`` once the shape is checked.
    """
    sep = "[T ]" if (allow_t and allow_space) else ("T" if allow_t else " ")
    secs = r"(:\d{2})?" if allow_seconds else ""
    pattern = rf"^\d{{4}}-\d{{2}}-\d{{2}}{sep}\d{{2}}:\d{{2}}{secs}$"

    def part(pos: int, n: int) -> Column:
        return F.substring(text, pos, n).try_cast("int")

    sec = F.when(F.length(text) == 19, part(18, 2)).otherwise(F.lit(0))
    value = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), sec)
    return F.when(text.rlike(pattern), value)


def parse_payload_hour(text: Column) -> Column:
    """Payload hour text ``YYYY-MM-DDTHH:MM``.

    Every landed hour passes through here. In this form a cast reads the whole text at once.
    """
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$"), text.try_cast("timestamp_ntz"))


def hour_floor(ts: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to its hour, keeping the type."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def add_hours(ts: Column, hours) -> Column:
    """``ts`` plus a whole number of hours (a column or an int)."""
    h = hours if isinstance(hours, Column) else F.lit(int(hours))
    return F.timestamp_add("HOUR", h, ts)


def epoch_hours(ts: Column) -> Column:
    """Whole hours since 1970-01-01 00:00 of a wall-clock timestamp."""
    return F.unix_date(ts.cast("date")).cast("long") * 24 + F.hour(ts)

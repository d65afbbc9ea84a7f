"""Time parsing and day arithmetic for order milestones.

Raw milestone times arrive as text in the form ``YYYY-MM-DD HH:MM:SS`` with no
zone. Anything else (empty text, ``NULL``, ``n/a``, ``0000-00-00 00:00:00``, a
day that does not exist, another layout) is treated as missing. Parsed values
are ``TIMESTAMP_NTZ`` wall times, so results never depend on the session time
zone or on daylight-saving gaps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact layout of a valid raw time: four-digit year, two-digit month and day,
# hour 00-23, minute and second 00-59.
WALL_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"

SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wall_time(c: str | Column) -> Column:
    """Text -> TIMESTAMP_NTZ, NULL unless the text names a real calendar time
    in exactly the ``YYYY-MM-DD HH:MM:SS`` layout."""
    text = _col(c)

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).try_cast("int")

    return F.when(
        (F.length(text) == 19) & text.rlike(WALL_TIME_REGEX),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)),
    )


def days_between(start: str | Column, end: str | Column) -> Column:
    """Signed, fractional days from ``start`` to ``end``: whole seconds / 86400.
    NULL when either end is NULL."""
    return F.timestamp_diff("SECOND", _col(start), _col(end)) / F.lit(SECONDS_PER_DAY)


def calendar_days(start: str | Column, end: str | Column) -> Column:
    """Whole calendar days from ``start`` to ``end``, ignoring the time of day."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def is_delayed(sla_breach_days: str | Column) -> Column:
    """1 when delivered after the promise (one second late counts), 0 when on
    time, NULL when unknown."""
    return (_col(sla_breach_days) > 0).cast("int")


def purchase_month(ts: str | Column) -> Column:
    """Month of a timestamp as the integer YYYYMM."""
    t = _col(ts)
    return (F.year(t) * 100 + F.month(t)).cast("int")


def delivery_status_label(flag: str | Column) -> Column:
    """0 -> 'On Time', 1 -> 'Delayed', anything else NULL."""
    f = _col(flag)
    return F.when(f == 0, F.lit("On Time")).when(f == 1, F.lit("Delayed"))

"""Time-of-record helpers that do not depend on the session time zone.

The survey timestamps are wall-clock values without a zone (timestamp_ntz).
Formatting them through the session zone would shift labels around daylight
saving changes, so hours, weekdays and day counts are taken from the wall
clock directly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_label(ts) -> Column:
    """Hour of day as a 24-hour label such as ``07:00``."""
    return F.concat(F.lpad(F.hour(_col(ts)).cast("string"), 2, "0"), F.lit(":00"))


def weekday_name(ts) -> Column:
    """Full English weekday name (``Monday``) of the timestamp's calendar date."""
    return F.date_format(F.to_date(_col(ts)), "EEEE")


def whole_days_between(start, end) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (``end >= start``).

    Subtracting wall-clock timestamps gives a day-time interval without any
    zone conversion; its DAY field counts complete 24-hour periods.
    """
    return F.extract(F.lit("DAY"), _col(end) - _col(start)).cast("bigint")

"""Time expressions: hour buckets and arrest date parsing.

All inputs and outputs are ``timestamp_ntz`` (wall-clock values with no zone), and
every expression here is zone-free: the result never depends on the session time
zone, so a job gives the same answer on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitescore.functions.common import ColumnLike, as_col

# Month/day/year with one- or two-digit month and day and a four-digit year, nothing else.
ARREST_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ARREST_DATE_FORMAT = "M/d/yyyy"


def hour_start(ts: ColumnLike) -> Column:
    """Cut a timestamp_ntz down to the start of its clock hour (10:59:59 gives 10:00)."""
    c = as_col(ts)
    return F.to_date(c).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(c))


def nearest_hour(ts: ColumnLike) -> Column:
    """Round a timestamp_ntz to the nearest whole hour, exactly half past rounding up.

    09:29:59 gives 09:00, 09:30:00 gives 10:00, and 23:30 on 31 December gives
    midnight of the next year. Equivalent to rounding epoch seconds half up.
    """
    return hour_start(as_col(ts) + F.expr("INTERVAL 30 MINUTES"))


def parse_arrest_date(text: ColumnLike) -> Column:
    """Parse month/day/year text to midnight of that day as timestamp_ntz, else null.

    Accepts ``11/25/2019`` and ``1/5/2019``; rejects impossible dates (``02/30/2019``),
    extra text (``11/25/2019 10:00``, leading spaces), other layouts (``2019-11-25``)
    and two-digit years.
    """
    c = as_col(text)
    parsed = F.try_to_date(c, ARREST_DATE_FORMAT).cast("timestamp_ntz")
    return F.when(c.rlike(ARREST_DATE_PATTERN), parsed)


def format_arrest_date(text: ColumnLike) -> Column:
    """Render a parsed arrest date as 'yyyy-MM-dd HH:mm:ss' text at midnight, else null."""
    return F.date_format(parse_arrest_date(text), "yyyy-MM-dd HH:mm:ss")


def month_start(ts: ColumnLike) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(F.to_date(as_col(ts)), "month")

"""Number parsing and exact truncated means.

Means are computed exactly: each value is read as a decimal rounded to 6 places,
summed as whole micro-units in a 64-bit integer (fixed-size aggregation state, so
partial aggregation stays on the fast hash path), and divided with integer division,
which cuts toward zero. A floating-point mean can land just under a whole number
depending on summation order, so ``avg(x).cast('int')`` is not repeatable across
partitionings; this is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitescore.functions.common import ColumnLike, as_col

MICROS = 1000000
TIMESTAMP_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def to_micros(x: ColumnLike) -> Column:
    """A number rounded half-up to 6 decimals, as a count of millionths (bigint).

    Values of 10^12 or more do not fit and raise under ANSI mode rather than being
    silently dropped from a sum.
    """
    return (as_col(x).cast("decimal(18,6)") * F.lit(MICROS)).cast("bigint")


def truncated_mean(micro_sum: str, count: str) -> Column:
    """Mean of values from their micro-unit sum and count, cut toward zero, as int."""
    return F.expr(f"`{micro_sum}` div (`{count}` * {MICROS})").cast("int")


def text_to_int(text: ColumnLike) -> Column:
    """Text read as a decimal number, spaces ignored, cut toward zero to a 32-bit int.

    '161.0' gives 161, '.90' gives 0, '-4.5' gives -4, '-0.00' gives 0. Text that is
    not a finite number ('N/A', 'unknown', 'nan') and values outside int range give null.
    """
    return F.trim(as_col(text)).try_cast("decimal(38,10)").try_cast("int")


def text_to_double(text: ColumnLike) -> Column:
    """Text read as a double, spaces ignored: '.90' gives 0.9, 'nan' gives NaN, junk gives null."""
    return F.trim(as_col(text)).try_cast("double")


def text_to_timestamp(text: ColumnLike) -> Column:
    """Text of the exact form 'yyyy-MM-dd HH:mm:ss' (spaces around ignored) as timestamp_ntz, else null."""
    t = F.trim(as_col(text))
    return F.when(t.rlike(TIMESTAMP_TEXT_PATTERN), t.try_cast("timestamp_ntz"))

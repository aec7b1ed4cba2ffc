"""Small helpers shared by the expression modules."""

from __future__ import annotations

from typing import Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnLike = Union[Column, str]


def as_col(c: ColumnLike) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def is_present(c: ColumnLike, floating: bool = True) -> Column:
    """True when a value is not null and, for a floating column, not NaN."""
    col = as_col(c)
    return (col.isNotNull() & ~F.isnan(col)) if floating else col.isNotNull()


def all_present(df: DataFrame, *names: str) -> Column:
    """True when every named column of df is non-null and, if floating, not NaN."""
    cond = F.lit(True)
    for n in names:
        floating = isinstance(df.schema[n].dataType, (T.DoubleType, T.FloatType))
        cond = cond & is_present(n, floating)
    return cond

"""Demand score rules.

A trip earns up to three points: one for a short trip, one for a shared trip and one
for a paid fare above a floor. The defaults are the project's thresholds: a distance
that is not zero and below 2 miles, 2 or more passengers, and a total above 5 dollars.
Zero distance never counts as short, 2.0 miles is not short, and 5.00 is not above 5.
NaN never scores (Spark orders NaN above every number, so it is guarded explicitly).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitescore.functions.common import ColumnLike, as_col


@dataclass(frozen=True)
class ScoreRules:
    """Thresholds of the demand score."""

    short_below: float = 2.0
    shared_from: int = 2
    paid_above: float = 5.0
    zero_distance_scores: bool = False


DEFAULT_RULES = ScoreRules()
# The variant in which a zero (or negative) distance counts as short.
ZERO_INCLUSIVE_RULES = ScoreRules(zero_distance_scores=True)


def _num(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def short_trip(distance: ColumnLike, rules: ScoreRules = DEFAULT_RULES) -> Column:
    d = as_col(distance)
    cond = _num(d) & (d < F.lit(rules.short_below))
    if not rules.zero_distance_scores:
        cond = cond & (d != F.lit(0.0))
    return cond


def shared_trip(passengers: ColumnLike, rules: ScoreRules = DEFAULT_RULES) -> Column:
    p = as_col(passengers)
    return _num(p) & (p >= F.lit(rules.shared_from))


def paid_trip(amount: ColumnLike, rules: ScoreRules = DEFAULT_RULES) -> Column:
    a = as_col(amount)
    return _num(a) & (a > F.lit(rules.paid_above))


def trip_points(distance: ColumnLike, passengers: ColumnLike, amount: ColumnLike,
                rules: ScoreRules = DEFAULT_RULES) -> Column:
    """Points (0 to 3) one trip contributes to its zone-hour."""
    return (
        short_trip(distance, rules).cast("int")
        + shared_trip(passengers, rules).cast("int")
        + paid_trip(amount, rules).cast("int")
    )


def score_lists(distances: ColumnLike, passengers: ColumnLike, amounts: ColumnLike,
                rules: ScoreRules = DEFAULT_RULES) -> Column:
    """Score a zone-hour from its collected lists; nulls in the lists are skipped."""
    def count(arr: ColumnLike, pred) -> Column:
        return F.coalesce(F.size(F.filter(as_col(arr), lambda x: F.coalesce(pred(x), F.lit(False)))), F.lit(0))

    return (
        count(distances, lambda x: short_trip(x, rules))
        + count(passengers, lambda x: shared_trip(x, rules))
        + count(amounts, lambda x: paid_trip(x, rules))
    ).cast("int")

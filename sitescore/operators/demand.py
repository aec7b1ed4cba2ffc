"""Trip demand scoring: trips to hourly demand scores per pickup zone.

The whole score is one ``groupBy().agg()`` over fixed-size aggregation state (counts,
64-bit micro-unit sums and conditional counts), so Spark combines partial aggregates
map-side and shuffles one row per zone-hour per task: a zone holding a tenth of all
trips costs no more shuffle than any other. No Python runs in the plan.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitescore.functions.common import all_present
from sitescore.functions.numbers import to_micros, truncated_mean
from sitescore.functions.scoring import DEFAULT_RULES, ScoreRules, paid_trip, shared_trip, short_trip
from sitescore.functions.times import hour_start, nearest_hour
from sitescore.schemas import SCORED_TRIP_COLUMNS

PICKUP = "tpep_pickup_datetime"
#: What score_sums returns for zones and hours.
SUMS = T.StructType([T.StructField("location_id", T.IntegerType()), T.StructField("event_time", T.TimestampNTZType()),
                     *[T.StructField(n, T.LongType()) for n in ("_n", "_d", "_p", "_a", "_s1", "_s2", "_s3")]])
SCORE_COLUMNS = ["location_id", "event_time", "distance_avg", "psg_count_avg", "amount_avg", "count", "score"]


def complete(trips: DataFrame) -> Column:
    """True for trips whose six scored columns are all non-null and not NaN."""
    return all_present(trips, *SCORED_TRIP_COLUMNS)


def complete_trips(trips: DataFrame) -> DataFrame:
    """Drop trips with a null or NaN in any scored column (VendorID included, though unused)."""
    return trips.where(complete(trips))


def before_cutoff(trips: DataFrame, cutoff: str = "2018-01-01 00:00:00") -> DataFrame:
    """Trips picked up strictly before a cutoff; filtering the raw column lets Parquet skip row groups."""
    return trips.where(F.col(PICKUP) < F.lit(cutoff).cast("timestamp_ntz"))


def hour_buckets(trips: DataFrame) -> DataFrame:
    """Every trip with its pickup and the nearest hour of it (half past rounds up)."""
    return trips.select(PICKUP, nearest_hour(PICKUP).alias("event_time"))


def scored_trips(trips: DataFrame, bucket: Callable[[str], Column] = nearest_hour) -> DataFrame:
    """Complete trips keyed by zone and hour bucket, with the three measures."""
    return complete_trips(trips).select(
        F.col("PULocationID").alias("location_id"),
        bucket(PICKUP).alias("event_time"),
        F.col("trip_distance").alias("distance"),
        F.col("passenger_count").alias("passengers"),
        F.col("total_amount").alias("amount"),
    )


def score_sums(keyed: DataFrame, keys: list[str], rules: ScoreRules = DEFAULT_RULES) -> DataFrame:
    """The exact sums behind the scores of keyed trips (distance, passengers, amount). Sums of parts add up to those of the whole."""
    return keyed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(to_micros("distance")).alias("_d"),
        F.sum(to_micros("passengers")).alias("_p"),
        F.sum(to_micros("amount")).alias("_a"),
        F.count_if(short_trip("distance", rules)).alias("_s1"),
        F.count_if(shared_trip("passengers", rules)).alias("_s2"),
        F.count_if(paid_trip("amount", rules)).alias("_s3"),
    )


def finish_scores(sums: DataFrame, keys: list[str]) -> DataFrame:
    """Count, exact truncated means and demand score from sums."""
    return sums.select(
        *keys,
        truncated_mean("_d", "_n").alias("distance_avg"),
        truncated_mean("_p", "_n").alias("psg_count_avg"),
        truncated_mean("_a", "_n").alias("amount_avg"),
        F.col("_n").cast("int").alias("count"),
        (F.col("_s1") + F.col("_s2") + F.col("_s3")).cast("int").alias("score"),
    )


def score_groups(keyed: DataFrame, keys: list[str], rules: ScoreRules = DEFAULT_RULES) -> DataFrame:
    """Count, exact truncated means and demand score of keyed trips (distance, passengers, amount)."""
    return finish_scores(score_sums(keyed, keys, rules), keys)


def trip_demand_score(trips: DataFrame, bucket: Callable[[str], Column] = nearest_hour,
                      rules: ScoreRules = DEFAULT_RULES) -> DataFrame:
    """Per pickup zone and hour: trip count, truncated means of distance, passengers and
    amount, and the demand score (short + shared + paid trips)."""
    return score_groups(scored_trips(trips, bucket), ["location_id", "event_time"], rules)


def trip_demand_score_floor_hour(trips: DataFrame, rules: ScoreRules = DEFAULT_RULES) -> DataFrame:
    """As trip_demand_score, counting each trip in the clock hour it starts in."""
    return trip_demand_score(trips, bucket=hour_start, rules=rules)


def trip_measure_lists(trips: DataFrame) -> DataFrame:
    """Each zone-hour's distances, passenger counts and amounts as sorted lists.

    Lists grow with the group, so this is a diagnostic view of a zone-hour, not a step
    of the score: the score itself keeps fixed-size state.
    """
    return scored_trips(trips).groupBy("location_id", "event_time").agg(
        F.sort_array(F.collect_list("distance")).alias("distances"),
        F.sort_array(F.collect_list("passengers")).alias("passengers"),
        F.sort_array(F.collect_list("amount")).alias("amounts"),
    )

"""Approximate summaries with mergeable, fixed-size state.

Each summary is a built-in sketch aggregate (HyperLogLog++ for distinct counts,
Greenwald-Khanna for quantiles), so partial sketches are merged after the shuffle and
a hot group costs one sketch per task instead of one row per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitescore.operators import demand, safety

# Relative standard deviation of distinct-count sketches: 1% keeps estimates well
# inside a 5% tolerance.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10000


def trip_distance_quantiles(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per pickup zone: kept trips and approximate median and 90th percentile distance."""
    kept = demand.scored_trips(trips)
    return kept.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("distance", [0.5, 0.9], accuracy).alias("_q"),
    ).select("location_id", "trips", F.col("_q")[0].alias("p50_distance"), F.col("_q")[1].alias("p90_distance"))


def zone_active_hours(trips: DataFrame) -> DataFrame:
    """Per pickup zone: number of distinct nearest hours with a kept trip.

    A sketch is off by one or two in small zones, which is over 5% there. A zone has at most 8,760 hours a
    year, so the pairs are few once each task has merged its own, and counting them is exact.
    """
    hours = demand.scored_trips(trips).groupBy("location_id", "event_time").agg(F.lit(1).alias("one"))
    return hours.groupBy("location_id").agg(F.count("one").alias("active_hours"))


def arrest_cells_per_borough(arrests: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per arrest borough code: approximate number of distinct fully known grid cells."""
    cells = safety.with_cells(arrests)
    known = F.when(F.col("lat_cell").isNotNull() & F.col("lon_cell").isNotNull(),
                   F.struct("lat_cell", "lon_cell"))
    return cells.groupBy("ARREST_BORO").agg(F.approx_count_distinct(known, rsd).alias("cells_est"))


def heavy_hitter_zones(trips: DataFrame, share: float = 0.01) -> DataFrame:
    """Pickup zones holding at least ``share`` of all trips with a known pickup zone.

    Zone ids are a small dimension, so per-zone counts are exact after map-side
    combining; only the (small) per-zone table is ranked against the total.
    """
    per_zone = trips.where(F.col("PULocationID").isNotNull()).groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips_est")
    )
    total = F.sum("trips_est").over(Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return per_zone.withColumn("_total", total).where(F.col("trips_est") >= F.lit(share) * F.col("_total")).select(
        F.col("PULocationID").alias("location_id"), "trips_est"
    )

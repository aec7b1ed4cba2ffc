"""Reports over the score tables: rollups, top hours and per-zone profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitescore.functions.times import month_start
from sitescore.operators.nearby import counts_within
from sitescore.operators.spatial import with_nearest


def zone_boroughs(zones: DataFrame) -> DataFrame:
    """Zone id to borough; the zone table is a fixed-size dimension and is broadcast."""
    return F.broadcast(zones.select(F.col("location_id").cast("int").alias("location_id"), "borough"))


def borough_demand_rollup(trip_scores: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and score per (borough, month), per borough, and overall, marked by level 0, 1, 2."""
    rows = trip_scores.join(zone_boroughs(zones), "location_id", "left").select(
        "borough", month_start("event_time").alias("month"), "count", "score"
    )
    rolled = rows.rollup("borough", "month").agg(
        F.grouping_id().alias("_gid"),
        F.sum("count").cast("bigint").alias("trips"),
        F.sum("score").cast("bigint").alias("score"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return rolled.select(level.cast("int").alias("level"), "borough", "month", "trips", "score")


def peak_hours(trip_scores: DataFrame, k: int = 3) -> DataFrame:
    """Per zone, the k hours with the highest score (ties: higher count, then earlier hour).

    ``row_number() <= k`` lets Spark keep only k rows per zone in each task before the
    shuffle (window group limit), so a busy zone does not move all its hours.
    """
    w = Window.partitionBy("location_id").orderBy(F.desc("score"), F.desc("count"), F.asc("event_time"))
    return trip_scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "location_id", F.col("rank").cast("int").alias("rank"), "event_time", "score", "count"
    )


def zone_demand_safety_profile(zones: DataFrame, trip_scores: DataFrame, arrest_scores: DataFrame) -> DataFrame:
    """Every zone with its total trips, total demand score and total matched arrests (0 when none)."""
    demand = trip_scores.groupBy("location_id").agg(
        F.sum("count").cast("bigint").alias("trips"), F.sum("score").cast("bigint").alias("demand")
    )
    arrests = arrest_scores.groupBy("location_id").agg(F.sum("score").cast("bigint").alias("arrests"))
    base = zones.select(F.col("location_id").cast("int").alias("location_id"), "borough")
    return base.join(demand, "location_id", "left").join(arrests, "location_id", "left").select(
        "location_id", "borough",
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
        F.coalesce("demand", F.lit(0)).cast("bigint").alias("demand"),
        F.coalesce("arrests", F.lit(0)).cast("bigint").alias("arrests"),
    )


def candidate_sites(locations: DataFrame, zones: DataFrame, trip_scores: DataFrame, arrests: DataFrame, accidents: DataFrame, radius_m: float) -> DataFrame:
    """Per location: nearest_zone, that zone's demand, and the arrests and accidents within radius_m. A location without both coordinates has null in all four."""
    placed = zones.where("longitude IS NOT NULL AND latitude IS NOT NULL").select(F.col("location_id").alias("cid"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    sites = with_nearest(locations.select("location_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon")), placed)
    event = lambda df, arrest: df.select(F.col("Latitude").alias("lat"), F.col("Longitude").alias("lon"), F.lit(arrest).alias("arrests"), F.lit(1 - arrest).alias("accidents"))
    near = counts_within(sites, event(arrests, 1).unionByName(event(accidents, 0)), radius_m, ["arrests", "accidents"])
    demand = trip_scores.groupBy(F.col("location_id").alias("nearest_zone")).agg(F.sum("score").alias("demand"))
    rows = sites.withColumn("nearest_zone", F.col("nearest.cid")).join(demand, "nearest_zone", "left").join(near, ["lat", "lon"], "left")
    return rows.select("location_id", "nearest_zone", F.when(F.col("nearest_zone").isNotNull(), F.coalesce("demand", F.lit(0))).cast("bigint").alias("demand"),
                       F.col("arrests").cast("bigint").alias("arrests"), F.col("accidents").cast("bigint").alias("accidents"))


def site_ranking(zones: DataFrame, trip_scores: DataFrame, arrests_per_zone: DataFrame) -> DataFrame:
    """Zones ranked by site_score = demand percentile x (1 - arrest percentile).

    The ranking windows run over one row per zone, a fixed-size dimension.
    """
    demand = trip_scores.groupBy("location_id").agg(F.sum("score").cast("bigint").alias("demand"))
    base = zones.select(F.col("location_id").cast("int").alias("location_id"), "borough")
    rows = base.join(demand, "location_id", "left").join(arrests_per_zone, "location_id", "left").select(
        "location_id", "borough", F.coalesce("demand", F.lit(0)).cast("bigint").alias("demand"),
        F.coalesce("arrests", F.lit(0)).cast("bigint").alias("arrests"),
    )
    all_zones = Window.orderBy("demand")
    rows = rows.withColumn("demand_pct", F.percent_rank().over(all_zones)).withColumn(
        "safety_pct", F.lit(1.0) - F.percent_rank().over(Window.orderBy("arrests"))
    ).withColumn("site_score", F.col("demand_pct") * F.col("safety_pct"))
    return rows.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("site_score"), F.desc("demand"), "location_id")).cast("int")
    )

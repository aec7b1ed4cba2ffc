"""How many scooters a zone must hold at midnight to serve its short trips.

A departure takes a scooter away and an arrival brings one. The stock needed is the highest level
that departures minus arrivals ever reach during the day. An hour is known by two numbers, its
net change and its highest level, and hours combine to a day from these alone. So trips are
added up per instant first, and a busy zone's day is spread over tasks by the hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitescore.functions.scoring import short_trip


def short_trip_moves(trips: DataFrame) -> DataFrame:
    """Departures and arrivals of short trips per zone (location_id) and instant (at). A null zone leaves out its end of the trip."""
    end = lambda zone, at, out: F.struct(F.col(zone).alias("location_id"), F.col(at).alias("at"), F.lit(out).alias("departures"), F.lit(1 - out).alias("arrivals"))
    ends = F.array(end("PULocationID", "tpep_pickup_datetime", 1), end("DOLocationID", "tpep_dropoff_datetime", 0))
    moves = trips.where(short_trip("trip_distance")).select(F.explode(ends).alias("e")).select("e.*").dropna(subset=["location_id", "at"])
    return moves.groupBy("location_id", "at").agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))


def daily_stock(moves: DataFrame) -> DataFrame:
    """Per zone and day: departures, arrivals and stock_needed, the fewest scooters at midnight that serve every departure.

    At one instant, arrivals come before departures. Nothing carries over from the day before.
    """
    timed = moves.select("location_id", F.to_date("at").alias("day"), F.hour("at").alias("hour"), "at", "departures", "arrivals")
    within = Window.partitionBy("location_id", "day", "hour").orderBy("at")
    hours = timed.withColumn("level", F.sum(F.col("departures") - F.col("arrivals")).over(within)).groupBy("location_id", "day", "hour").agg(
        F.max("level").alias("peak"), F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
    earlier = Window.partitionBy("location_id", "day").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.col("departures") - F.col("arrivals")).over(earlier), F.lit(0))
    return hours.withColumn("peak", F.col("peak") + start).groupBy("location_id", "day").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"), F.greatest(F.max("peak"), F.lit(0)).alias("stock_needed"))

"""Simple per-zone models: fare lines and next-day demand forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescore.functions.numbers import MICROS
from sitescore.operators import demand
from sitescore.sources.store import scratch_dir


def fare_per_mile(trips: DataFrame) -> DataFrame:
    """Per pickup zone: least-squares line total_amount = intercept + per_mile * trip_distance.

    Trained on kept trips with a positive distance. The slope and intercept come from
    Spark's numerically stable regression aggregates (co-moments merged across
    partitions); both are null when a zone's distances are all equal.
    """
    rows = demand.scored_trips(trips).where(F.col("distance") > 0)
    fit = rows.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.regr_intercept("amount", "distance").alias("intercept"),
        F.regr_slope("amount", "distance").alias("per_mile"),
        (F.max("distance") > F.min("distance")).alias("_varies"),
    )
    return fit.select(
        "location_id", "trips",
        F.when(F.col("_varies"), F.col("intercept")).alias("intercept"),
        F.when(F.col("_varies"), F.col("per_mile")).alias("per_mile"),
    )


def next_day_demand(trip_scores: DataFrame, as_of: str | None = None, window_days: int = 28) -> DataFrame:
    """Forecast each zone's hourly demand score for the day after ``as_of``.

    The forecast for an hour is the mean of two seasonal averages over the trailing
    ``window_days``: the same hour on every day, and the same hour on the same weekday.
    Hours with no trips count as a score of 0. ``as_of`` defaults to the latest
    day of the scores; leave clock faults out of them, or give the day.
    """
    days = trip_scores.select(F.to_date("event_time").alias("day"), "location_id", "event_time", "score")
    if as_of is None:
        as_of = days.agg(F.max("day")).first()[0]
    if as_of is None:
        return days.sparkSession.createDataFrame([], "location_id int, forecast_time timestamp_ntz, forecast_score double")
    end = F.lit(str(as_of)).cast("date")
    target = F.date_add(end, 1)
    weeks = window_days // 7
    hist = days.where((F.col("day") > F.date_sub(end, window_days)) & (F.col("day") <= end))
    same_weekday = F.dayofweek("day") == F.dayofweek(target)
    agg = hist.groupBy("location_id", F.hour("event_time").alias("hour")).agg(
        F.sum("score").alias("all_days"),
        F.sum(F.when(same_weekday, F.col("score")).otherwise(0)).alias("weekday"),
    )
    forecast = (F.col("all_days") / F.lit(float(window_days)) + F.col("weekday") / F.lit(float(weeks))) / 2
    return agg.select(
        "location_id",
        (target.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.col("hour"))).alias("forecast_time"),
        forecast.alias("forecast_score"),
    )


def _zone_months(trips: DataFrame, arrests: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone and month with trips or arrests: trips, demand score, mean fare and arrests at the nearest zone."""
    from sitescore.functions.times import month_start, parse_arrest_date
    from sitescore.operators import spatial

    keyed = demand.scored_trips(trips).withColumn("month", month_start("event_time"))
    trip_months = demand.score_sums(keyed, ["location_id", "month"]).select(
        "location_id", "month", F.col("_n").alias("trips"), F.expr("_s1 + _s2 + _s3").alias("demand"),
        (F.col("_a") / F.col("_n") / MICROS).alias("fare"))
    nearest = spatial.nearest_zone_arrests(arrests, zones)
    per_key = arrests.groupBy("ARREST_KEY").agg(F.count(F.lit(1)).alias("copies"),
                                                F.first("ARREST_DATE").alias("ARREST_DATE"))
    arrest_months = per_key.join(nearest, "ARREST_KEY").groupBy(
        "location_id", month_start(parse_arrest_date("ARREST_DATE")).alias("month")
    ).agg(F.sum("copies").alias("arrests"))
    return trip_months.join(arrest_months, ["location_id", "month"], "full").fillna(0, ["trips", "demand", "arrests"])


def suitability(trips: DataFrame, arrests: DataFrame, zones: DataFrame, as_of) -> DataFrame:
    """Learn next-month demand from (trips, demand, fare, arrests) and rank zones by
    predicted demand discounted by arrests per trip.

    The month of the date ``as_of`` is the one ranked; a pickup rounded into the month after it doesn't
    start that month. Every zone is ranked; one without trips in that month counts with the month's mean fare. Trips with implausible pickup times should be left out by the caller.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    path = scratch_dir(trips.sparkSession, "zone-months")
    _zone_months(trips, arrests, zones).write.parquet(path)  # small, and read several times
    months = trips.sparkSession.read.parquet(path).where(F.col("month") <= F.lit(as_of))
    zm = months.where(F.col("trips") > 0)
    nxt = zm.select("location_id", F.add_months("month", -1).alias("month"), F.col("demand").alias("label"))
    train = zm.join(nxt, ["location_id", "month"])
    features = ["trips", "demand", "fare", "arrests"]
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.1).fit(
        assembler.transform(train.select(*features, F.col("label").cast("double").alias("label")))
    )
    last = zm.agg(F.max("month")).first()[0]
    fare = zm.where(F.col("month") == F.lit(last)).agg(F.sum(F.col("fare") * F.col("trips")) / F.sum("trips")).first()[0]
    current = zones.select("location_id").join(
        months.where(F.col("month") == F.lit(last)).drop("month"), "location_id", "full"
    ).fillna(0, ["trips", "demand", "arrests"]).fillna(fare, ["fare"]).withColumn("month", F.lit(last))
    scored = model.transform(assembler.transform(current)).select(
        "location_id", "month", "trips", "arrests", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_demand")
    )
    suit = F.col("predicted_demand") / (F.lit(1.0) + F.col("arrests") / F.greatest(F.col("trips"), F.lit(1)))
    from pyspark.sql import Window
    return scored.withColumn("suitability", suit).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("suitability"), "location_id")).cast("int")
    ).select(F.col("location_id").cast("int"), "month", "predicted_demand", "arrests", "suitability", "rank")

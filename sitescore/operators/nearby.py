"""Events counted within a distance of places.

Events are first added up per coordinate, and those per small grid cell. A place meets the
cells in its reach. A cell that lies inside the radius as a whole adds its sum, and one outside adds
nothing. Only for cells that the circle cuts are single coordinates looked at. So a hotspot's
rows are never paired with places, and the work per place doesn't grow with the number of events.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitescore.functions.geo import EARTH_RADIUS_M, haversine_m
from sitescore.sources.store import stored

#: A reach is this many cells wide, about.
CELLS_ACROSS = 100


def _slack_m(height: Column, width: Column) -> Column:
    """A distance that no point of a box of this height and width (degrees) exceeds from its centre."""
    return F.radians(height / 2 + width / 2) * EARTH_RADIUS_M * (1 + 1e-9)


def counts_within(places: DataFrame, events: DataFrame, radius_m: float, counts: list[str]) -> DataFrame:
    """For each distinct (lat, lon) of places, the sums of the columns counts over all events (lat, lon) at most radius_m away.

    Places with nothing near them get 0, and those without both coordinates are left out. Distances are great-circle ones.
    """
    reach = math.degrees(radius_m / EARTH_RADIUS_M) * (1 + 1e-9)
    columns = max(1, int(360 / max(reach, 1e-4)))  # squares around the globe, each at least as wide as the reach
    size, cell = 360 / columns, 360 / columns / CELLS_ACROSS * 2
    square = lambda x: F.floor(x / size)
    whole = lambda df: df.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())

    keys = ["gy", "gx", "cy", "cx"]
    sums = [F.sum(c).alias(c) for c in counts]
    coordinates = stored(whole(events).groupBy("lat", "lon").agg(*sums).select(
        "lat", "lon", *counts, square(F.col("lat")).alias("gy"), F.pmod(square(F.col("lon")), F.lit(columns)).alias("gx"),
        F.floor(F.col("lat") / cell).alias("cy"), F.floor(F.col("lon") / cell).alias("cx")), "coordinates")
    cells = coordinates.groupBy(*keys).agg(
        *sums, ((F.min("lat") + F.max("lat")) / 2).alias("y"), ((F.min("lon") + F.max("lon")) / 2).alias("x"),
        _slack_m(F.max("lat") - F.min("lat"), F.max("lon") - F.min("lon")).alias("slack"))

    here = stored(whole(places).select("lat", "lon").distinct(), "places")
    # the circle's width in degrees grows towards the poles, and around a pole it covers all longitudes
    narrow = F.sin(F.radians(F.lit(reach))) / F.cos(F.radians(F.least(F.abs("lat"), F.lit(90.0))))
    width = F.when(F.abs("lat") + reach < 90, F.degrees(F.asin(F.least(narrow, F.lit(1.0)))) * (1 + 1e-9)).otherwise(180.0)
    last = F.least(square(F.col("lon") + width), square(F.col("lon") - width) + columns - 1)
    probes = here.withColumn("gy", F.explode(F.sequence(square(F.col("lat") - reach), square(F.col("lat") + reach)))).withColumn(
        "gx", F.explode(F.sequence(square(F.col("lon") - width), last))).withColumn("gx", F.pmod("gx", F.lit(columns)))
    met = probes.join(cells, ["gy", "gx"]).withColumn("d", haversine_m("lat", "lon", "y", "x")).where(F.col("d") - F.col("slack") <= radius_m)
    met = stored(met.select("lat", "lon", *keys, *counts, (F.col("d") + F.col("slack") <= radius_m).alias("inside")), "cells-in-reach")
    single = coordinates.withColumnsRenamed({"lat": "y", "lon": "x"})
    cut = met.where("NOT inside").drop(*counts).join(single, keys).where(haversine_m("lat", "lon", "y", "x") <= radius_m)
    near = met.where("inside").select("lat", "lon", *counts).unionByName(cut.select("lat", "lon", *counts))
    none = here.select("lat", "lon", *[F.lit(0).alias(c) for c in counts])
    return near.unionByName(none).groupBy("lat", "lon").agg(*sums)

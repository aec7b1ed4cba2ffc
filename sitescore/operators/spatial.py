"""Proximity: nearest zone point by great-circle distance, and hotspot clustering.

With few candidates, such as the taxi zones, every grid square that holds points gets the list of
candidates that can be nearest to a point in it, mostly one to three. Points look up their square's
list inside the scan, so they are neither copied nor shuffled.

With many candidates the search uses a hierarchy of square grids. At each level a point is
paired only with the candidates in its own and the 8 surrounding grid squares. The
best candidate is certain when it lies closer than any point outside that 3 x 3
block can be; points without such a certain answer move on to the next, coarser
level. The last level's block covers the whole globe, so every point is answered
exactly, while nearly all points are settled at the first level with a handful of
candidates each; nothing pairs every point with every candidate.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescore.functions.geo import EARTH_RADIUS_M, haversine_m
from sitescore.operators.graph import ensure_checkpoint_dir
from sitescore.plans.joins import broadcast_if_small
from sitescore.sources.store import stored

# Grid sizes in degrees, finest first; the last covers the globe in one 3 x 3 block.
SEARCH_LEVELS = (0.02, 1.0, 180.0)
#: Candidates that fit in one row.
FEW_CANDIDATES = 2000
NEIGHBOUR_OFFSETS = [(dy, dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)]


def _block_clearance_m(lat, lon, size: float):
    """Lower bound in metres on the distance from (lat, lon) to any point outside its 3 x 3 block."""
    gy, gx = F.floor(lat / size), F.floor(lon / size)
    south, north = (gy - 1) * size, (gy + 2) * size
    west, east = (gx - 1) * size, (gx + 2) * size
    dlat = F.radians(F.least(lat - south, north - lat))
    dlon = F.radians(F.least(lon - west, east - lon))
    # Outside the block's latitude band: at least the latitude gap. Inside the band but
    # outside in longitude: the gap at the band's most poleward latitude.
    cos_max = F.cos(F.radians(F.least(F.lit(90.0), F.greatest(F.abs(south), F.abs(north)))))
    lon_bound = F.lit(2.0) * F.asin(F.least(F.lit(1.0), cos_max * F.sin(dlon / 2)))
    return F.lit(EARTH_RADIUS_M) * F.least(dlat, lon_bound) * F.lit(1 - 1e-9)


def _grid_column(lon: str, size: float):
    """The grid column of a longitude. 180 itself belongs to the last column, so the last level's block reaches every candidate."""
    columns = math.ceil(180 / size)
    return F.greatest(F.lit(-columns), F.least(F.lit(columns - 1), F.floor(F.col(lon) / size)))


def with_nearest(points: DataFrame, candidates: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """points with nearest: struct<d, cid>, the distance in metres and the id of the nearest candidate (cid, lat, lon).

    Exact ties go to the smaller cid. Null where a coordinate is null or there are no candidates. All candidates
    go into one row, so there should be FEW_CANDIDATES at most.
    """
    size = SEARCH_LEVELS[0]
    square = {"_gy": F.floor(F.col(lat) / size), "_gx": F.floor(F.col(lon) / size)}
    few = candidates.agg(F.collect_list(F.struct("cid", "lat", "lon")).alias("all"))
    distance = lambda y, x: lambda c: F.struct(haversine_m(y, x, c["lat"], c["lon"]).alias("d"), c["cid"].alias("cid"), c["lat"].alias("lat"), c["lon"].alias("lon"))
    squares = stored(points.select(*[c.alias(n) for n, c in square.items()]).dropna().distinct(), "squares")
    middle = (F.col("_gy") + 0.5) * size, (F.col("_gx") + 0.5) * size
    measured = squares.join(F.broadcast(few)).withColumn("all", F.sort_array(F.transform("all", distance(*middle))))
    # no point of a square is further from its centre than half its height and width together
    spare = 2 * math.radians(size) * EARTH_RADIUS_M * (1 + 1e-9)
    lists = measured.select("_gy", "_gx", F.filter("all", lambda c: c["d"] <= F.col("all")[0]["d"] + spare).alias("_near"))
    met = points.withColumns(square).join(broadcast_if_small(stored(lists, "near-squares")), ["_gy", "_gx"], "left")
    best = F.array_min(F.transform("_near", lambda c: F.struct(haversine_m(lat, lon, c["lat"], c["lon"]).alias("d"), c["cid"].alias("cid"))))
    return met.withColumn("nearest", best).drop("_gy", "_gx", "_near")


def nearest_points(points: DataFrame, candidates: DataFrame, levels=SEARCH_LEVELS) -> DataFrame:
    """For each point (pid, lat, lon), the candidate (cid, lat, lon) at the smallest haversine distance.

    Exact ties go to the smaller cid. Returns pid, cid, distance_m.
    """
    if candidates.count() <= FEW_CANDIDATES:
        near = with_nearest(points.select("pid", "lat", "lon"), candidates).where("nearest IS NOT NULL")
        return near.select("pid", F.col("nearest.cid").alias("cid"), F.col("nearest.d").alias("distance_m"))
    ensure_checkpoint_dir(points)
    cands = candidates.select("cid", F.col("lat").alias("clat"), F.col("lon").alias("clon"))
    pending = points.select("pid", "lat", "lon")
    answers = None
    offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy, dx in NEIGHBOUR_OFFSETS])
    for i, size in enumerate(levels):
        last = i == len(levels) - 1
        grid = cands.select("cid", "clat", "clon", F.floor(F.col("clat") / size).alias("gy"),
                            _grid_column("clon", size).alias("gx"))
        probes = pending.select(
            "pid", "lat", "lon", F.explode(offsets).alias("o")
        ).select("pid", "lat", "lon", (F.floor(F.col("lat") / size) + F.col("o.dy")).alias("gy"),
                 (_grid_column("lon", size) + F.col("o.dx")).alias("gx"))
        pairs = probes.join(grid, ["gy", "gx"]).select(
            "pid", "cid", haversine_m("lat", "lon", "clat", "clon").alias("d")
        )
        best = pairs.groupBy("pid").agg(F.min(F.struct("d", "cid")).alias("b")).select(
            "pid", F.col("b.cid").alias("cid"), F.col("b.d").alias("distance_m")
        )
        judged = pending.join(best, "pid", "left").withColumn(
            "_sure", F.lit(True) if last else (F.col("distance_m") <= _block_clearance_m(F.col("lat"), F.col("lon"), size))
        )
        # Each level's verdicts are written out once: the next level and the final
        # union read them instead of recomputing every earlier level.
        judged = judged.checkpoint()
        settled = judged.where(F.col("_sure") & F.col("cid").isNotNull()).select("pid", "cid", "distance_m")
        answers = settled if answers is None else answers.unionByName(settled)
        if last:
            break
        pending = judged.where(~F.coalesce(F.col("_sure"), F.lit(False)) | F.col("cid").isNull()).select(
            "pid", "lat", "lon"
        )
    return answers


def nearest_zone_arrests(arrests: DataFrame, zones: DataFrame) -> DataFrame:
    """Each distinct arrest key with both coordinates, its nearest zone point and the distance in metres."""
    pts = arrests.where(F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull()).dropDuplicates(
        ["ARREST_KEY"]).select(F.col("ARREST_KEY").alias("pid"), F.col("Latitude").alias("lat"),
                               F.col("Longitude").alias("lon"))
    cands = zones.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.col("location_id").alias("cid"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon")
    )
    return nearest_points(pts, cands).select(
        F.col("pid").alias("ARREST_KEY"), F.col("cid").cast("int").alias("location_id"), "distance_m"
    )


def hotspot_centres(arrests: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """k-means centres of arrest coordinates (distributed Lloyd iterations, k-means|| start).

    Coordinates of 0, 0 and nulls are left out as non-locations. Returns one row per
    centre: cluster, latitude, longitude and the number of arrest rows assigned to it.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    located = arrests.where(
        F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull()
        & ~((F.col("Latitude") == 0) & (F.col("Longitude") == 0))
    ).select("Latitude", "Longitude")
    # Scale longitude by cos(latitude) so squared distances are proportional to ground distance.
    lat0 = 40.7
    feats = located.select(F.col("Latitude").alias("y"), (F.col("Longitude") * math.cos(math.radians(lat0))).alias("x"))
    vec = VectorAssembler(inputCols=["y", "x"], outputCol="features").transform(feats)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(vec)
    assigned = model.transform(vec).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("arrests"), F.avg("y").alias("latitude"),
        (F.avg("x") / math.cos(math.radians(lat0))).alias("longitude"),
    )
    return assigned.select(F.col("cluster").cast("int").alias("cluster"), "latitude", "longitude", "arrests")

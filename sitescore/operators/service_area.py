"""Which zones to serve, for every size of service area.

A scooter trip can be served if it starts and ends inside the area. The plan starts from all
zones and gives up one at a time, always the one that costs the fewest of the trips still
inside. Read backwards, it says which zone to add next.

Trips are added up per pair of zones first, in parallel. What one task then orders are these
sums, about half the square of the number of zones at most, however many trips there are. Its
memory grows with the pairs that have trips.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescore.functions.scoring import short_trip


def short_trip_flows(trips: DataFrame) -> DataFrame:
    """Short trips per unordered pair of zones (a, b), a being the smaller; a trip within one zone has it twice. Trips with a null zone are left out."""
    ends = F.least("PULocationID", "DOLocationID").alias("a"), F.greatest("PULocationID", "DOLocationID").alias("b")
    known = F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull()
    return trips.where(short_trip("trip_distance") & known).groupBy(*ends).agg(F.count("*").alias("trips"))


def _give_up_zones(flows: pd.DataFrame) -> pd.DataFrame:
    zones, ends = np.unique(flows[["a", "b"]].to_numpy(), return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    trips = flows["trips"].to_numpy()
    apart = a != b
    # each zone's neighbours stand together, from start[zone] to start[zone + 1]
    zone, other, between = np.concatenate([a[apart], b[apart]]), np.concatenate([b[apart], a[apart]]), np.tile(trips[apart], 2)
    order = np.argsort(zone, kind="stable")
    other, between = other[order], between[order]
    start = np.searchsorted(zone[order], np.arange(len(zones) + 1))

    loss = np.zeros(len(zones), np.int64)
    np.add.at(loss, a, trips)
    np.add.at(loss, b[apart], trips[apart])
    inside, left = int(trips.sum()), np.ones(len(zones), bool)
    queue = [(n, -z) for z, n in enumerate(loss.tolist())]  # among equals, the largest id leaves first
    heapq.heapify(queue)
    plan = []
    while queue:
        n, z = heapq.heappop(queue)
        z = -z
        if not left[z] or n != loss[z]:
            continue  # its loss has fallen since, and a newer entry says so
        plan.append((zones[z], len(zones) - len(plan), inside))
        left[z] = False
        inside -= n
        near = slice(start[z], start[z + 1])
        stays = left[other[near]]
        touched = other[near][stays]
        loss[touched] -= between[near][stays]
        for u, now in zip(touched.tolist(), loss[touched].tolist()):
            heapq.heappush(queue, (now, -u))
    return pd.DataFrame(plan, columns=["location_id", "area_size", "trips_inside"])


def service_area_plan(flows: DataFrame) -> DataFrame:
    """For flows (a, b, trips): every zone with area_size, the number of zones in the area just before it is given up, and trips_inside, the trips inside that area.

    The best area of n zones is thus the rows with an area_size up to n.
    """
    return flows.groupBy().applyInPandas(_give_up_zones, "location_id int, area_size int, trips_inside long")

"""Iterative and approximate operators against brute force on the test tables."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitescore import jobs
from sitescore.operators import graph, spatial
from sitescore.sources import tables
from tests.conftest import data_root


def _haversine(lat1, lon1, lat2, lon2, r=6371008.8):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    a = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(np.radians(lon2 - lon1) / 2) ** 2
    return 2 * r * np.arcsin(np.minimum(1.0, np.sqrt(a)))


def test_nearest_zone_matches_brute_force(spark):
    d = os.path.join(data_root(), "odd")
    got = {r.ARREST_KEY: (r.location_id, r.distance_m) for r in jobs.nearest_zone_arrests(spark, d).collect()}
    zones = tables.zone_points(spark, d).where("latitude is not null and longitude is not null").toPandas()
    arrests = tables.arrest_records(spark, d).where("Latitude is not null and Longitude is not null").toPandas()
    arrests = arrests.drop_duplicates("ARREST_KEY")
    assert len(got) == len(arrests)
    for row in arrests.itertuples():
        dist = _haversine(row.Latitude, row.Longitude, zones.latitude.values, zones.longitude.values)
        best = dist.min()
        loc, dm = got[row.ARREST_KEY]
        assert math.isclose(dm, best, rel_tol=1e-9, abs_tol=1e-6)
        near = set(zones.location_id.values[np.abs(dist - best) <= 1e-9 * max(best, 1e-9)])
        assert loc in near


def test_pagerank_matches_dense_power_iteration(spark):
    d = os.path.join(data_root(), "sf0.001")
    got = {r.location_id: r.rank for r in jobs.zone_flow_rank(spark, d).collect()}
    e = graph.flow_edges(tables.trip_records(spark, d)).toPandas()
    nodes = sorted(set(e.src) | set(e.dst))
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, t, w in e.itertuples(index=False):
        m[idx[s], idx[t]] += w
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        p = np.divide(m, out[:, None], out=np.zeros_like(m), where=out[:, None] > 0)
        r = 0.15 / n + 0.85 * (r @ p + dangling / n)
    r /= r.sum()
    assert set(got) == set(nodes)
    for node, i in idx.items():
        assert math.isclose(got[node], r[i], rel_tol=1e-6, abs_tol=1e-12)


def test_hot_cell_components_match_union_find(spark):
    d = os.path.join(data_root(), "sf0.01")
    got = {(r.lat_cell, r.lon_cell): (r.component_lat, r.component_lon, r.component_cells)
           for r in jobs.hotspot_cell_components(spark, d, min_arrests=2).collect()}
    cells = jobs.distinct_arrest_cells(spark, d).where(
        "lat_cell is not null and lon_cell is not null and arrests >= 2").collect()
    keys = [(c.lat_cell, c.lon_cell) for c in cells]
    parent = {k: k for k in keys}

    def find(k):
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    for (a, b) in keys:
        for dy in (-1, 0, 1):
            for dx in (-1, 0, 1):
                nb = (a + dy, b + dx)
                if nb in parent:
                    ra, rb = find((a, b)), find(nb)
                    if ra != rb:
                        parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for k in keys:
        groups.setdefault(find(k), []).append(k)
    expected = {k: (min(g)[0], min(g)[1], len(g)) for g in groups.values() for k in g}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sketches_within_bounds(spark, folder):
    d = os.path.join(data_root(), folder)
    trips = tables.trip_records(spark, d).toPandas()
    kept = trips.dropna(subset=["VendorID", "tpep_pickup_datetime", "passenger_count", "trip_distance",
                                "PULocationID", "total_amount"])
    q = {r.location_id: r for r in jobs.trip_distance_quantiles_approx(spark, d).collect()}
    for zone, g in kept.groupby("PULocationID"):
        vals = np.sort(g.trip_distance.values)
        n = len(vals)
        r = q[int(zone)]
        assert r.trips == n
        for qq, v in ((0.5, r.p50_distance), (0.9, r.p90_distance)):
            target = math.ceil(qq * n)
            lo, hi = np.searchsorted(vals, v, "left") + 1, np.searchsorted(vals, v, "right")
            assert v in vals and lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
    hh = {r.location_id: r.trips_est for r in jobs.hot_zone_heavy_hitters(spark, d).collect()}
    zones = trips.dropna(subset=["PULocationID"]).groupby("PULocationID").size()
    total = zones.sum()
    for zone, c in zones.items():
        if c >= 0.01 * total:
            assert abs(hh[int(zone)] - c) <= 0.001 * total
        if c < 0.009 * total:
            assert int(zone) not in hh
    active = {r.location_id: r.active_hours for r in jobs.zone_active_hours_approx(spark, d).collect()}
    exact = {r.location_id: r.n for r in jobs._trip_scores(spark, d).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    for z, n in exact.items():
        assert abs(active[z] - n) <= 0.05 * n


def test_fare_line_matches_numpy(spark):
    d = os.path.join(data_root(), "sf0.01")
    got = {r.location_id: r for r in jobs.zone_fare_per_mile(spark, d).collect()}
    trips = tables.trip_records(spark, d).toPandas().dropna(
        subset=["VendorID", "tpep_pickup_datetime", "passenger_count", "trip_distance", "PULocationID", "total_amount"])
    trips = trips[trips.trip_distance > 0]
    for zone, g in trips.groupby("PULocationID"):
        r = got[int(zone)]
        assert r.trips == len(g)
        if g.trip_distance.nunique() > 1:
            slope, intercept = np.polyfit(g.trip_distance.values, g.total_amount.values, 1)
            assert math.isclose(r.per_mile, slope, rel_tol=1e-6, abs_tol=1e-6)
            assert math.isclose(r.intercept, intercept, rel_tol=1e-6, abs_tol=1e-6)
        else:
            assert r.per_mile is None and r.intercept is None


def test_spatial_search_resolves_far_points(spark):
    # Made-up points: one near a candidate, one at 0, 0 far from every candidate.
    pts = spark.createDataFrame([(1, 40.75, -73.99), (2, 0.0, 0.0)], "pid long, lat double, lon double")
    cands = spark.createDataFrame([(10, 40.7501, -73.9901), (11, 40.0, -74.0)], "cid int, lat double, lon double")
    got = {r.pid: r.cid for r in spatial.nearest_points(pts, cands).collect()}
    assert got == {1: 10, 2: 11}


def test_spatial_search_answers_the_last_longitude(spark):
    # Made-up points on the 180th meridian, and a candidate on it.
    pts = spark.createDataFrame([(1, 40.7, 180.0), (2, 40.7, -180.0), (3, -80.0, -100.0)], "pid long, lat double, lon double")
    near = lambda lon: {r.pid: r.cid for r in spatial.nearest_points(pts, spark.createDataFrame([(10, 40.75, lon)], "cid int, lat double, lon double")).collect()}
    assert near(-73.99) == near(180.0) == {1: 10, 2: 10, 3: 10}


def test_suitability_ranks_every_zone(spark):
    d = os.path.join(data_root(), "sf0.001")
    got = jobs.site_suitability_model(spark, d).collect()
    assert sorted(r.location_id for r in got) == sorted(r.location_id for r in tables.zone_points(spark, d).collect())
    assert sorted(r["rank"] for r in got) == list(range(1, len(got) + 1)) and all(r.suitability >= 0 for r in got)

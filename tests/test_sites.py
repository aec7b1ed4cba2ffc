"""Nearness, stock and point geometry against plain calculations. All coordinates and trips are made up for the test."""

from __future__ import annotations

import datetime
import math
import random
import struct

import pytest
from pyspark.sql import functions as F

from sitescore import jobs
from sitescore.functions.geo import binary_point, point_binary
from sitescore.operators import asof, nearby, service_area, spatial, stock
from sitescore.sources.tables import SchemaMismatch

RADIUS = 6371008.8


def metres(a, b):
    (y1, x1), (y2, x2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * RADIUS * math.asin(min(1.0, math.sqrt(h)))


@pytest.fixture(scope="module")
def points():
    draw = random.Random(2)
    around = lambda y, x, spread: (y + draw.uniform(-spread, spread), x + draw.uniform(-spread, spread))
    made = [around(40.75, -73.98, 0.01) for _ in range(300)] + [around(40.75, -73.98, 0.0001) for _ in range(200)]
    made += [around(0, 179.999, 0.0009) for _ in range(20)] + [around(0, -179.999, 0.0009) for _ in range(20)]
    return made + [(89.999, draw.uniform(-180, 180)) for _ in range(20)] + [(90.0, 5.0), (0.0, 180.0), (0.0, 0.0), made[0], made[0]]


@pytest.mark.parametrize("radius", [30.0, 500.0, 3_000_000.0])
def test_counts_within_a_radius(spark, points, radius):
    events = spark.createDataFrame([(*p, i % 3) for i, p in enumerate(points)] + [(None, 1.0, 1), (1.0, None, 1)], "lat double, lon double, n int")
    places = [*points[::23], (40.7, -73.98), (10.0, 10.0), (90.0, 0.0), (-90.0, 0.0)]
    got = nearby.counts_within(spark.createDataFrame([*places, (None, 1.0)], "lat double, lon double"), events, radius, ["n"]).collect()
    assert {(r.lat, r.lon): r.n for r in got} == {p: sum(i % 3 for i, e in enumerate(points) if metres(p, e) <= radius) for p in places}


@pytest.mark.parametrize("few", [2000, 0])
def test_nearest_of_few_and_of_many(spark, points, few, monkeypatch):
    monkeypatch.setattr(spatial, "FEW_CANDIDATES", few)
    candidates = {i: p for i, p in enumerate(points[::31])}
    table = lambda rows, name: spark.createDataFrame([(i, *p) for i, p in rows], f"{name} int, lat double, lon double")
    got = spatial.nearest_points(table(enumerate(points), "pid"), table(candidates.items(), "cid")).collect()
    assert len(got) == len(points)
    for r in got:
        assert r.distance_m == pytest.approx(min(metres(points[r.pid], c) for c in candidates.values()), rel=1e-9, abs=1e-6)


def test_points_as_binary_geometry(spark, points):
    odd = [(0.0, -0.0), (1.0, -2.0), (7.999999999999999, 1e-9), (None, 1.5), (2.5, None), (None, None)]
    df = spark.createDataFrame([*points, *odd], "x double, y double").withColumn("g", point_binary("x", "y"))
    lon, lat = binary_point("g")
    for r in df.select("*", lon.alias("lon"), lat.alias("lat")).collect():
        assert (r.lon, r.lat) == (r.x, r.y)
        if None not in (r.x, r.y):
            assert bytes(r.g) == struct.pack(">BIIdd", 0, 0x20000001, 4326, r.x or 0.0, r.y or 0.0)
    little = spark.createDataFrame([(bytearray(struct.pack("<BIIdd", 1, 0x20000001, 4326, *p)),) for p in points], "g binary")
    assert [tuple(r) for r in little.select(*binary_point("g")).collect()] == points


@pytest.mark.parametrize("partitions", [1, 13])
def test_latest_before_with_keys_that_span_ranges(spark, partitions):
    draw, zero = random.Random(8), datetime.datetime(2018, 1, 1)
    at = lambda: None if draw.random() < 0.02 else zero + datetime.timedelta(hours=draw.randrange(900))
    history = [(draw.choice([1, 1, 1, 1, 2, None]), at(), i if i % 9 else None) for i in range(400)]
    rows = [(i, draw.choice([1, 1, 1, 2, 3, None]), at()) for i in range(700)]
    left = spark.createDataFrame(rows, "id int, k int, t timestamp_ntz")
    got = asof.latest_before(left, spark.createDataFrame(history, "k int, t timestamp_ntz, v int"), "k", "t", ["v"], partitions).collect()
    assert len(got) == len(rows)
    for r in got:
        before = [(t, -1 if v is None else v) for k, t, v in history if k is not None and k == r.k and t is not None and r.t is not None and t <= r.t]
        assert r.v == (None if not before or max(before)[1] < 0 else max(before)[1])


def test_stock_of_a_day_by_replaying_it(spark):
    draw, zero = random.Random(6), datetime.datetime(2017, 5, 1)
    at = lambda: zero + datetime.timedelta(minutes=draw.randrange(0, 2880, 20))
    trips = [(at(), at(), draw.choice([0.0, 1.0, 1.9, 2.0, None, math.nan]), draw.choice([1, 2, None]), draw.choice([1, 2, None])) for _ in range(600)]
    schema = "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, trip_distance double, PULocationID int, DOLocationID int"
    moves = [m for up, off, d, a, b in trips if d in (1.0, 1.9) for m in ((a, up, 1), (b, off, 0)) if m[0]]
    expected = {}
    for zone, when, out in sorted(moves, key=lambda m: (m[1], m[2])):  # arrivals first
        day = expected.setdefault((zone, when.date()), [0, 0, 0])
        day[1 - out] += 1
        day[2] = max(day[2], day[0] - day[1])
    got = stock.daily_stock(stock.short_trip_moves(spark.createDataFrame(trips, schema))).collect()
    assert {(r.location_id, r.day): [r.departures, r.arrivals, r.stock_needed] for r in got} == expected


def test_dimension_is_built_once_and_again_for_new_points(spark, sf0001, scratch):
    for name in ("zone_points", "crime_points"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").withColumn("borough", F.lit(scratch)).write.parquet(f"{scratch}/{name}.parquet")
    files = lambda: sorted(jobs.location_dimension(spark, scratch).inputFiles())
    first = files()
    assert files() == first
    spark.createDataFrame([(-73.5, 40.5, None, None)], "longitude double, latitude double, location_id int, borough string").write.mode("append").parquet(f"{scratch}/crime_points.parquet")
    assert files() != first and jobs.location_dimension(spark, scratch).where("latitude = 40.5 AND longitude = -73.5").count() == 1


def test_missing_locations_refuse_an_existing_export(spark, sf0001, scratch):
    rows = jobs.missing_locations(spark, sf0001, f"{scratch}/export")
    assert len(rows.inputFiles()) == 1 and spark.read.text(f"{scratch}/export").first()[0] == "lat_cell,lon_cell"
    with pytest.raises(Exception, match="(?i)exist"):
        jobs.missing_locations(spark, sf0001, f"{scratch}/export")


def test_ingest_splits_tables_and_rejects_other_columns(spark, sf0001, scratch):
    rows = jobs.trip_records_ingest(spark, sf0001)
    assert len({f.split("/snapshot=")[0] for f in rows.inputFiles()}) == 2
    spark.read.parquet(f"{sf0001}/trip_records.parquet").limit(5).withColumn("tax", F.lit(1)).write.parquet(f"{scratch}/trip_records.parquet")
    with pytest.raises(SchemaMismatch, match="undeclared tax"):
        jobs.trip_records_ingest(spark, scratch)


@pytest.mark.parametrize("zones, trips", [(12, 60), (40, 1500), (1, 3), (5, 0)])
def test_each_zone_given_up_costs_the_fewest_trips(spark, zones, trips):
    draw = random.Random(zones)
    pick = lambda: int(draw.triangular(1, zones + 1, 1))
    rows = [(pick(), pick(), draw.choice([0.5, 1.9])) for _ in range(trips)]
    odd = [(900, 901, 2.0), (902, 1, 0.0), (903, 1, None), (904, 1, float("nan")), (None, 905, 1.0), (906, None, 1.0)]
    table = spark.createDataFrame([*rows, *rows[:3], *odd], "PULocationID int, DOLocationID int, trip_distance double").repartition(3)
    short = [(a, b) for a, b, _ in [*rows, *rows[:3]]]
    area, expected = {z for t in short for z in t}, []
    inside = lambda zones: sum(a in zones and b in zones for a, b in short)
    while area:
        gone = max(area, key=lambda z: (inside(area - {z}), z))
        expected.append((gone, len(area), inside(area)))
        area = area - {gone}
    got = service_area.service_area_plan(service_area.short_trip_flows(table))
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert [t for _, t in got.dtypes] == ["int", "int", "bigint"]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_areas_have_every_size(spark, folder, request):
    plan = sorted(jobs.service_area_plan(spark, request.getfixturevalue(folder)).collect(), key=lambda r: r.area_size)
    assert [r.area_size for r in plan] == list(range(1, len(plan) + 1)) and len({r.location_id for r in plan}) == len(plan) > 0
    assert all(a.trips_inside <= b.trips_inside for a, b in zip(plan, plan[1:]))

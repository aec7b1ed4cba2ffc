"""Edge cases worked out by hand on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sitescore import schemas
from sitescore.functions.geo import float_cut, grid_cell, point_text, point_text_latitude, point_text_longitude
from sitescore.functions.scoring import DEFAULT_RULES, ZERO_INCLUSIVE_RULES, score_lists
from sitescore.functions.times import format_arrest_date, hour_start, nearest_hour, parse_arrest_date
from sitescore.operators import demand, locations, safety

T = dt.datetime
NAN = float("nan")


def trips_df(spark, rows):
    full = [(v, p, None, n, d, None, None, z, None, None, None, None, None, None, None, None, a, "f")
            for (v, p, n, d, z, a) in rows]
    return spark.createDataFrame(full, schemas.TRIP_RECORDS)


def test_trip_scores_round_to_nearest_hour_and_cut_means(spark):
    # Made-up trips covering ties, zero and boundary distances, NaN and a year rollover.
    trips = trips_df(spark, [
        (1, T(2017, 1, 1, 9, 30), 1, 1.5, 7, 8.0),
        (2, T(2017, 1, 1, 10, 29, 59), 2, 0.0, 7, 5.0),
        (1, T(2017, 1, 1, 10, 0), 3, 2.0, 7, 12.9),
        (None, T(2017, 1, 1, 10, 5), 4, 0.5, 7, 9.0),
        (2, T(2017, 1, 1, 10, 10), 1, NAN, 7, 6.0),
        (1, T(2017, 1, 1, 10, 30), 0, -1.5, 7, -4.5),
        (2, T(2017, 12, 31, 23, 45), 2, 1.99, 9, 5.01),
    ])
    got = sorted(tuple(r) for r in demand.trip_demand_score(trips).collect())
    assert got == [
        (7, T(2017, 1, 1, 10), 1, 2, 8, 3, 5),
        (7, T(2017, 1, 1, 11), -1, 0, -4, 1, 1),
        (9, T(2018, 1, 1, 0), 1, 2, 5, 1, 3),
    ]


def test_hour_functions_are_zone_free(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(T(2017, 3, 12, 2, 30),), (T(2017, 3, 12, 1, 59, 59),)], "t timestamp_ntz")
        got = [tuple(r) for r in df.select(nearest_hour("t"), hour_start("t")).collect()]
        assert got == [(T(2017, 3, 12, 3), T(2017, 3, 12, 2)), (T(2017, 3, 12, 2), T(2017, 3, 12, 1))]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_arrest_dates(spark):
    texts = ["11/25/2019", "1/5/2019", "02/30/2019", "11/25/2019 10:00", "2019-11-25", " 1/5/2019", "3/4/19",
             "unknown", None]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [tuple(r) for r in df.select(parse_arrest_date("d"), format_arrest_date("d")).collect()]
    assert got[0] == (T(2019, 11, 25), "2019-11-25 00:00:00")
    assert got[1] == (T(2019, 1, 5), "2019-01-05 00:00:00")
    assert all(g == (None, None) for g in got[2:])


def test_grid_cells_exact_and_float(spark):
    vals = [40.70115, 40.7011, -73.98915, -73.9891, -0.00005, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [tuple(r) for r in df.select(grid_cell("x"), grid_cell(float_cut("x")),
                                       grid_cell(float_cut(float_cut("x")))).collect()]
    assert got == [
        (407011, 407011, 407010), (407011, 407010, 407010), (-739891, -739891, -739890),
        (-739891, -739890, -739890), (0, 0, 0), (None, None, None),
    ]


def test_point_text_round_trip(spark):
    df = spark.createDataFrame([(-73.9857, 40.7484), (-73.0, 1e-05), (None, 40.0)], "lon double, lat double")
    out = df.select(point_text("lon", "lat").alias("t")).select(
        "t", point_text_longitude("t").alias("x"), point_text_latitude("t").alias("y")).collect()
    assert out[0].t == "SRID=4326;POINT(-73.9857 40.7484)" and (out[0].x, out[0].y) == (-73.9857, 40.7484)
    assert out[1].t == "SRID=4326;POINT(-73 0.00001)" and (out[1].x, out[1].y) == (-73.0, 1e-05)
    assert out[2].t is None and out[2].x is None


def test_score_lists_variants(spark):
    df = spark.createDataFrame([([0.0, 1.5, 2.0], [1, 1, 2], [5.0, 5.01]), ([], [], [])],
                               "d array<double>, p array<int>, a array<double>")
    got = [tuple(r) for r in df.select(score_lists("d", "p", "a", DEFAULT_RULES),
                                       score_lists("d", "p", "a", ZERO_INCLUSIVE_RULES)).collect()]
    assert got == [(3, 4), (0, 0)]


def test_arrest_scores_match_by_cell(spark):
    # Made-up arrests around four locations: cut not rounded, conflicting and null
    # descriptions, a cell holding two locations, a bad date, unmatched and null points.
    locs = spark.createDataFrame(
        [(7, "z", -73.9857, 40.7484, 4326), (9, "z", -73.9442, 40.6782, 4326),
         (501, "p", -73.95005, 40.70115, 4326), (502, "p", -73.98572, 40.74843, 4326)],
        "location_id int, detail string, longitude double, latitude double, srid int")
    rows = [
        ("01/15/2019", 105, "ROBBERY", 40.67825, -73.94421),
        ("01/15/2019", 105, "ROBBERY 2", 40.67829, -73.94429),
        ("01/16/2019", None, "OTHER", 40.67821, -73.94425),
        ("01/15/2019", 344, "ASSAULT", 40.74841, -73.98571),
        ("unknown", 105, None, 40.70115, -73.95005),
        ("01/15/2019", 105, "AAA", 40.80005, -73.90005),
        ("01/17/2019", 344, "ASSAULT", 40.80009, -73.90001),
        ("01/15/2019", 344, "ASSAULT", None, None),
    ]
    arrests = spark.createDataFrame(
        [(i, d, None, None, k, o, None, None, None, None, None, None, None, None, None, la, lo)
         for i, (d, k, o, la, lo) in enumerate(rows)], schemas.ARREST_RECORDS)
    got = sorted((tuple(r) for r in safety.arrest_score(arrests, locs).collect()), key=repr)
    assert got == sorted([
        (7, T(2019, 1, 15), 344, "ASSAULT", 1), (9, T(2019, 1, 15), 105, "ROBBERY", 2),
        (9, T(2019, 1, 16), None, None, 1), (501, None, 105, "ROBBERY", 1),
        (502, T(2019, 1, 15), 344, "ASSAULT", 1),
    ], key=repr)
    missing = {tuple(r) for r in safety.missing_locations(arrests, locs).collect()}
    assert missing == {(408000, -739000), (None, None)}
    # Matched pairs and unmatched rows split the arrests.
    matched_keys = {r.ARREST_KEY for r in safety.arrest_location_match(arrests, locs).collect()}
    unmatched_keys = {r.ARREST_KEY for r in safety.unmatched_arrests(arrests, locs).collect()}
    assert matched_keys.isdisjoint(unmatched_keys) and len(matched_keys | unmatched_keys) == len(rows)


def test_crime_point_ids_dense_and_ordered(spark):
    pts = [(-73.9 - i * 0.001, 40.7 + (i % 5) * 0.01, 999, "x") for i in range(40)] + [(None, 40.0, 1, None),
                                                                                     (-73.0, 40.71, None, None),
                                                                                     (-73.0, 40.71, None, None)]
    df = spark.createDataFrame(pts, schemas.CRIME_POINTS).repartition(5)
    got = locations.crime_point_ids(df).orderBy("location_id").collect()
    assert [r.location_id for r in got] == list(range(501, 501 + 42))
    keys = [(r.latitude, r.longitude) for r in got]
    assert keys == sorted(keys)

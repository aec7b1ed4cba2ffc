"""Reports and approximate summaries against plain Python over the same tables."""

from __future__ import annotations

import datetime
import math
from collections import Counter, defaultdict
from decimal import Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from sitescore import jobs
from sitescore.operators import quality
from sitescore.sources import tables


def number(text):
    try:
        return Decimal(text.strip(" ")) if text is not None else None
    except InvalidOperation:
        return None


def whole(text):
    n = number(text)
    return int(n) if n is not None and n.is_finite() else None


def nearest_hour(t):
    return (t + datetime.timedelta(minutes=30)).replace(minute=0, second=0, microsecond=0)


def test_text_trips_are_scored_like_numbers(spark, odd):
    expected = defaultdict(lambda: [0, 0])
    for r in tables.trip_text(spark, odd).collect():
        try:
            at = datetime.datetime.strptime((r.tpep_pickup_datetime or "").strip(" "), "%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
        people, zone, miles, total = whole(r.passenger_count), whole(r.PULocationID), number(r.trip_distance), number(r.total_amount)
        if None in (whole(r.VendorID), people, zone, miles, total) or miles.is_nan() or total.is_nan():
            continue
        group = expected[zone, nearest_hour(at)]
        group[0] += 1
        group[1] += (miles != 0 and miles < 2) + (people >= 2) + (total > 5)
    got = {(r.location_id, r.event_time): [r["count"], r.score] for r in jobs.text_trip_demand_score(spark, odd).collect()}
    assert got == expected and got


def test_dimension_with_missing_cells_leaves_only_arrests_without_coordinates(spark, odd):
    dim = jobs.location_dimension_with_missing(spark, odd)
    left = jobs.safety.unmatched_arrests(tables.arrest_records(spark, odd), dim).collect()
    assert left and all(r.Latitude is None or r.Longitude is None for r in left)
    ids = sorted(r.location_id for r in dim.where("detail = 'location name'").collect())
    assert ids == list(range(501, 501 + len(ids)))


def test_point_text_reads_back(spark, odd):
    dim = {r.location_id: (r.longitude, r.latitude) if r.srid else (None, None) for r in jobs.location_dimension_plan(spark, odd).collect()}
    assert {r.location_id: (r.longitude, r.latitude) for r in jobs.point_coordinates(spark, odd).collect()} == dim


def test_audit_and_profile_add_up(spark, odd):
    scores = jobs.arrest_score(spark, odd).collect()
    audit = jobs.arrest_match_audit(spark, odd).first()
    assert tuple(audit) == (tables.arrest_records(spark, odd).count(), jobs.arrest_location_match(spark, odd).count(),
                            jobs.unmatched_arrests(spark, odd).count(), len(scores), sum(r.score for r in scores))
    arrests, trips, demand = Counter(), Counter(), Counter()
    for r in scores:
        arrests[r.location_id] += r.score
    for r in jobs.trip_demand_score(spark, odd).collect():
        trips[r.location_id] += r["count"]
        demand[r.location_id] += r.score
    for r in jobs.zone_demand_safety_profile(spark, odd).collect():
        assert (r.trips, r.demand, r.arrests) == (trips[r.location_id], demand[r.location_id], arrests[r.location_id])


def test_float_cells_cut_twice(spark, odd):
    cut = lambda x: int(x * 10000.0) / 10000.0
    cells = defaultdict(list)
    for r in tables.zone_points(spark, odd).dropna(subset=["longitude", "latitude"]).collect():
        cells[cut(cut(r.latitude)), cut(cut(r.longitude))].append(r.location_id)
    for r in jobs.crime_point_ids(spark, odd).collect():
        cells[cut(r.latitude), cut(r.longitude)].append(r.location_id)
    expected = Counter()
    for r in tables.arrest_records(spark, odd).dropna(subset=["Latitude", "Longitude"]).collect():
        for location in cells.get((cut(cut(r.Latitude)), cut(cut(r.Longitude))), []):
            expected[location, r.KY_CD] += 1
    got = Counter()
    for r in jobs.arrest_score_float_cells(spark, odd).collect():
        got[r.location_id, r.crime_ky_cd] += r.score
    assert got == expected and got


def test_repeats_per_file(spark, odd):
    rows = defaultdict(Counter)
    for r in tables.trip_records(spark, odd).collect():
        rows[r.source_file][repr(tuple(r))] += 1
    got = {r.source_file: (r.rows, r.distinct_rows, r.repeated) for r in jobs.trip_repeat_report(spark, odd).collect()}
    assert got == {f: (c.total(), len(c), c.total() - len(c)) for f, c in rows.items()}


def test_distinct_cells_are_near_the_exact_number(spark, sf001):
    exact = defaultdict(set)
    for r in jobs.safety.with_cells(tables.arrest_records(spark, sf001)).dropna(subset=["lat_cell", "lon_cell"]).collect():
        exact[r.ARREST_BORO].add((r.lat_cell, r.lon_cell))
    got = {r[0]: r[1] for r in jobs.arrest_cells_distinct_approx(spark, sf001).collect()}
    assert all(got[b] == pytest.approx(len(cells), rel=0.1, abs=2) for b, cells in exact.items())


def test_nearest_zone_scores_count_every_copy(spark, odd):
    zones = {r.ARREST_KEY: r.location_id for r in jobs.nearest_zone_arrests(spark, odd).collect()}
    arrests = tables.arrest_records(spark, odd).dropna(subset=["Latitude", "Longitude"]).collect()
    expected, got = Counter((zones[r.ARREST_KEY], r.KY_CD) for r in arrests), Counter()
    for r in jobs.nearest_zone_arrest_score(spark, odd).collect():
        got[r.location_id, r.crime_ky_cd] += r.score
    assert got == expected


def test_ranking_multiplies_percentiles(spark, odd):
    rows = jobs.site_ranking(spark, odd).collect()
    below = lambda r, column: sum(o[column] < r[column] for o in rows) / (len(rows) - 1)
    for r in rows:
        assert r.site_score == pytest.approx(below(r, "demand") * (1 - below(r, "arrests")))
    assert [r.rank for r in sorted(rows, key=lambda r: (-r.site_score, -r.demand, r.location_id))] == list(range(1, len(rows) + 1))


def test_hotspot_centres_are_the_means_of_their_arrests(spark, odd):
    centres = jobs.arrest_hotspot_kmeans(spark, odd).collect()
    scale = math.cos(math.radians(40.7))
    groups = defaultdict(list)
    for r in tables.arrest_records(spark, odd).dropna(subset=["Latitude", "Longitude"]).collect():
        if (r.Latitude, r.Longitude) != (0, 0):
            near = min(centres, key=lambda c: (c.latitude - r.Latitude) ** 2 + ((c.longitude - r.Longitude) * scale) ** 2)
            groups[near.cluster].append(r.Latitude)
    assert sum(c.arrests for c in centres) == sum(map(len, groups.values()))
    for c in centres:
        assert len(groups[c.cluster]) == pytest.approx(c.arrests, rel=0.1, abs=5) and sum(groups[c.cluster]) / len(groups[c.cluster]) == pytest.approx(c.latitude, abs=0.01)


def test_forecast_is_the_mean_of_two_seasons(spark, odd):
    rows = jobs.zone_demand_forecast(spark, odd).collect()
    target = rows[0].forecast_time.date()
    scores = defaultdict(int)
    for r in jobs.trip_demand_score(spark, odd).collect():
        scores[r.location_id, r.event_time] += r.score
    days = [target - datetime.timedelta(days=n) for n in range(1, 29)]
    for r in rows:
        at = lambda day: scores.get((r.location_id, datetime.datetime.combine(day, r.forecast_time.time())), 0)
        same = [d for d in days if d.weekday() == target.weekday()]
        assert r.forecast_score == pytest.approx((sum(map(at, days)) / 28 + sum(map(at, same)) / 4) / 2)


def test_larger_feeds_are_compared_by_more_tasks(spark, monkeypatch):
    rows = spark.range(1000).selectExpr("concat('file-', id % 2) AS source_file", "CAST(id % 500 AS double) AS x")
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 100)
    parts = quality.equal_rows_together(rows, 100).groupBy(F.spark_partition_id().alias("part")).count().collect()
    assert len(parts) > 5 and max(r["count"] for r in parts) < 300
    assert {tuple(r) for r in quality.repeats_per_file(rows).collect()} == {("file-0", 500, 250, 250), ("file-1", 500, 250, 250)}

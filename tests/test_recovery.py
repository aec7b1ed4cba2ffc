"""Jobs that are stopped and started again, and loops that have to reach their end."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitescore import schemas
from sitescore.operators import demand, graph
from sitescore.operators.components import connected_components
from sitescore.operators.numbering import dense_number
from sitescore.plans.changes import ScoreChanges
from sitescore.sources import tables
from sitescore.sources.daily import DayTable
from sitescore.sources.store import SnapshotTable
from sitescore.streaming import trips_stream
from sitescore.streaming.trips_stream import upsert


def _rows(df):
    return sorted(df.collect(), key=repr)


def test_upsert_replaces_rows_with_null_keys(spark, scratch):
    table = SnapshotTable(spark, scratch, "scores")
    day = datetime.datetime(2018, 1, 2)
    schema = "id int, day timestamp_ntz, code int, n int"
    upsert(table, spark.createDataFrame([(1, None, 5, 1), (1, day, None, 1), (2, day, 5, 1)], schema), ["id", "day", "code"])
    for n in (2, 3):
        upsert(table, spark.createDataFrame([(1, None, 5, n), (1, day, None, n)], schema), ["id", "day", "code"])
    assert _rows(table.read()) == _rows(spark.createDataFrame([(1, None, 5, 3), (1, day, None, 3), (2, day, 5, 1)], schema))


def test_long_chains_of_cells_are_one_component(spark):
    cells = spark.range(400).select(F.lit(1).alias("lat_cell"), F.col("id").cast("int").alias("lon_cell"))
    cells = cells.unionAll(spark.createDataFrame([(5, 7), (6, 8), (9, 9)], cells.schema))
    found = {(r.lat_cell, r.lon_cell): (r.component_lat, r.component_lon, r.component_cells) for r in graph.touching_components(cells).collect()}
    assert {found[1, i] for i in range(400)} == {(1, 0, 400)}
    assert found[5, 7] == found[6, 8] == (5, 7, 2) and found[9, 9] == (9, 9, 1)


def test_components_ignore_nulls_and_loops(spark):
    edges = spark.createDataFrame([(1, 1), (None, 2), (3, 2), (2, 3), (9, 3), (7, 8)], "a long, b long")
    assert _rows(connected_components(edges)) == _rows(spark.createDataFrame([(3, 2), (9, 2), (8, 7)], "node long, component long"))


def test_numbering_has_no_gaps_without_shuffle_reuse(spark):
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(1_000_000).select((F.rand(3) * 1e6).cast("int").alias("x"))
        ids = dense_number(rows, ["x"], "id", base=10).agg(F.min("id"), F.max("id"), F.count_distinct("id")).first()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    assert tuple(ids) == (11, 1_000_010, 1_000_000)


def test_pagerank_says_so_when_it_does_not_converge(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (3, 1, 2.0), (1, 3, 1.0)], "src int, dst int, w double")
    with pytest.raises(RuntimeError, match="still change"):
        graph.weighted_pagerank(edges, max_iter=1, rounds_per_job=1)


def test_hourly_counts_and_uncounted_trips_add_up(spark, scratch, monkeypatch):
    # Made-up trips: null zones, an old pickup, late ones and clock faults.
    files = {
        "trips_2018-01": [(1, "2017-03-05 10:10"), (None, "2018-01-31 20:00"), (None, "2018-01-31 20:59"), (1, "2018-01-31 23:10"), (1, "2084-01-01 00:00")],
        "trips_2018-02": [(1, "2018-01-31 20:59"), (1, "2018-01-31 21:00"), (None, "2018-02-01 00:00"), (2, "2018-02-28 23:59"), (2, "2018-03-01 00:00")],
        "trips_2018-03": [(2, "2018-02-28 21:30"), (2, "2018-02-28 20:59"), (1, "2018-03-31 12:00")],
    }
    names = [f.name for f in schemas.TRIP_RECORDS]

    def land(name):
        rows = [tuple({"PULocationID": z, "tpep_pickup_datetime": datetime.datetime.fromisoformat(t), "source_file": name}.get(c) for c in names) for z, t in files[name]]
        spark.createDataFrame(rows, schemas.TRIP_RECORDS).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")

    run = lambda: trips_stream.run_hourly_window_counts(spark, f"{scratch}/landing", f"{scratch}/checkpoint", f"{scratch}/out")
    land("trips_2018-01")
    run()
    land("trips_2018-02")
    with monkeypatch.context() as m:  # stopped after the file's counts were written
        whole = SnapshotTable.replace
        m.setattr(SnapshotTable, "replace", lambda t, df: whole(t, df) if "/counts/" in t.path else 1 / 0)
        with pytest.raises(Exception, match="division by zero"):
            run()
    land("trips_2018-03")
    got = [(r.location_id, str(r.hour_start)[:13], r.trips) for r in run().collect()]
    assert sorted(got, key=repr) == sorted([
        (1, "2017-03-05 10", 1), (None, "2018-01-31 20", 2), (1, "2018-01-31 23", 1), (1, "2018-01-31 21", 1),
        (None, "2018-02-01 00", 1), (2, "2018-02-28 23", 1), (2, "2018-02-28 21", 1), (1, "2018-03-31 12", 1)], key=repr)
    left = [(str(r.tpep_pickup_datetime)[:16], r.reason) for r in trips_stream.uncounted_trips(spark, f"{scratch}/out").collect()]
    assert sorted(left) == [("2018-01-31 20:59", "late"), ("2018-02-28 20:59", "late"), ("2018-03-01 00:00", "clock fault"), ("2084-01-01 00:00", "clock fault")]


def _file_of(spark, names_and_rows):
    """Made-up trips as (zone, pickup) in the trip table's columns."""
    columns = schemas.TRIP_RECORDS.fieldNames()
    rest = {"VendorID": 1, "passenger_count": 2, "trip_distance": 1.5, "total_amount": 8.0}
    rows = [tuple({**rest, "PULocationID": z, "tpep_pickup_datetime": datetime.datetime.fromisoformat(t), "source_file": f}.get(c) for c in columns) for f, z, t in names_and_rows]
    return spark.createDataFrame(rows, schemas.TRIP_RECORDS)


def test_score_changes_write_touched_days_only_and_survive_a_stop(spark, scratch, monkeypatch):
    feed = ScoreChanges(spark, scratch)
    first = _file_of(spark, [("a", 1, "2018-01-01 10:00"), ("a", 1, "2018-01-02 10:00"), ("a", 2, "2018-01-02 23:40")])
    second = _file_of(spark, [("b", 1, "2018-01-02 10:10"), ("b", 3, "2018-01-02 12:00")])
    feed.apply(first, "a")
    files = lambda: {f for f in feed.scores().inputFiles()}
    before = files()
    with monkeypatch.context() as m:
        m.setattr(SnapshotTable, "replace", lambda *a: 1 / 0)  # stopped before the change is committed
        with pytest.raises(ZeroDivisionError):
            feed.apply(second, "b")
    assert files() == before and feed.changes().count() == 3
    for _ in range(2):
        feed = ScoreChanges(spark, scratch)
        feed.apply(second, "b")
    assert {f for f in before if "2018-01-02" not in f} <= files() and len(files() & before) == len(before) - 1
    assert _rows(feed.scores()) == _rows(demand.trip_demand_score(first.unionByName(second)))
    assert sorted((r.source_file, r.location_id, r.change, r["count"]) for r in feed.changes().collect()) == [
        ("a", 1, "insert", 1), ("a", 1, "insert", 1), ("a", 2, "insert", 1), ("b", 1, "update", 2), ("b", 3, "insert", 1)]
    assert len(feed.sums.unused_folders()) == 1


def test_day_table_replaces_rows_with_null_keys(spark, scratch):
    table = DayTable(spark, scratch, "t", T._parse_datatype_string("id int, event_time timestamp_ntz, n int"))
    day = datetime.datetime(2018, 1, 2)
    for n in (1, 2):
        table.upsert(spark.createDataFrame([(1, None, n), (None, day, n)], table.schema), ["id", "event_time"])
    assert _rows(table.read()) == _rows(spark.createDataFrame([(1, None, 2), (None, day, 2)], table.schema))


def test_late_trip_joins_two_bursts_after_a_stop(spark, scratch, monkeypatch):
    land = lambda rows: _file_of(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    run = lambda: trips_stream.run_trip_bursts(spark, f"{scratch}/landing", f"{scratch}/checkpoint", f"{scratch}/out")
    land([("a", 1, "2018-01-01 23:50"), ("a", 1, "2018-01-01 23:50"), ("a", 1, "2018-01-02 00:40"), ("a", 1, "2018-01-02 01:10"), ("a", None, "2018-01-02 00:00"), ("a", 2, "2018-01-02 00:10")])
    assert run().count() == 4
    land([("b", 1, "2018-01-02 00:15"), ("b", 2, "2001-05-05 00:00")])
    with monkeypatch.context() as m:
        m.setattr(SnapshotTable, "replace", lambda *a: 1 / 0)
        with pytest.raises(Exception, match="division by zero"):
            run()
    got = [(r.location_id, str(r.burst_start)[:16], str(r.burst_end)[:16], r.trips) for r in run().collect()]
    assert sorted(got) == [(1, "2018-01-01 23:50", "2018-01-02 00:40", 4), (1, "2018-01-02 01:10", "2018-01-02 01:10", 1),
                           (2, "2001-05-05 00:00", "2001-05-05 00:00", 1), (2, "2018-01-02 00:10", "2018-01-02 00:10", 1)]


def test_busy_zone_is_compared_by_stretches_not_by_trips(spark):
    seconds = [*range(0, 7200), 9000, 9000 + 1499, 9000 + 1499 + 1500, 86390, 86410]  # of 2018-01-01; the last is on the next day
    trips = spark.createDataFrame([(1, s) for s in seconds], "PULocationID int, s int").selectExpr(
        "PULocationID", "TIMESTAMP_NTZ'2018-01-01 00:00:00' + make_dt_interval(0, 0, 0, s) AS tpep_pickup_datetime")
    assert trips_stream.pickup_spells(trips, "25 minutes").count() < 12
    got = trips_stream.trip_bursts(trips, "25 minutes").orderBy("burst_start").collect()
    assert [(str(r.burst_start)[8:], str(r.burst_end)[8:], r.trips) for r in got] == [
        ("01 00:00:00", "01 01:59:59", 7200), ("01 02:30:00", "01 02:54:59", 2), ("01 03:19:59", "01 03:19:59", 1), ("01 23:59:50", "02 00:00:10", 2)]

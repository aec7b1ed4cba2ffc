"""Batch jobs over a folder of input tables.

Every function here takes a SparkSession and the folder holding the input tables
(``trip_records``, ``trip_text``, ``arrest_records``, ``zone_points``,
``crime_points``, ``accident_records`` as Parquet) and returns a DataFrame. Jobs that own a stored table
write it (replacing an earlier run) and return the stored rows; the others are lazy
plans that the caller runs or writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescore import schemas
from sitescore.functions.geo import float_cut, grid_cell, point_text_latitude, point_text_longitude
from sitescore.functions.numbers import text_to_double, text_to_int, text_to_timestamp
from sitescore.functions.scoring import DEFAULT_RULES, ZERO_INCLUSIVE_RULES, score_lists
from sitescore.functions.times import format_arrest_date, parse_arrest_date
from sitescore.operators import asof, demand, graph, locations, models, quality, reports, safety, service_area, sketches, spatial, stock
from sitescore.plans.backfill import backfill_missing
from sitescore.plans.joins import broadcast_if_small
from sitescore.plans.runs import SnapshotWarehouse
from sitescore.sources import csv, tables
from sitescore.sources.store import SnapshotTable, content_mark, scratch_dir


# ---------------------------------------------------------------- trips → demand

def trip_demand_score(spark: SparkSession, data_dir: str, store: SnapshotTable | None = None) -> DataFrame:
    """Score all trips per pickup zone and nearest hour and replace the trip score table."""
    scores = demand.trip_demand_score(tables.trip_records(spark, data_dir))
    store = store or SnapshotTable.in_shared_dir(spark, schemas.TRIP_SCORES_TABLE)
    return store.replace(scores)


def trip_demand_score_floor_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.trip_demand_score_floor_hour(tables.trip_records(spark, data_dir))


def trips_before_cutoff(spark: SparkSession, data_dir: str, cutoff: str = "2018-01-01 00:00:00") -> DataFrame:
    return demand.trip_demand_score(demand.before_cutoff(tables.trip_records(spark, data_dir), cutoff))


def trip_hour_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.hour_buckets(tables.trip_records(spark, data_dir))


def trip_measure_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.trip_measure_lists(tables.trip_records(spark, data_dir))


def score_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    lists = trip_measure_lists(spark, data_dir)
    return lists.select("location_id", "event_time",
                        score_lists("distances", "passengers", "amounts", DEFAULT_RULES).alias("score"))


def score_arrays_zero_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    lists = trip_measure_lists(spark, data_dir)
    return lists.select("location_id", "event_time",
                        score_lists("distances", "passengers", "amounts", ZERO_INCLUSIVE_RULES).alias("score"))


def parsed_trip_text(text: DataFrame) -> DataFrame:
    """Trip text turned into the scored columns' types (junk becomes null)."""
    return text.select(
        text_to_int("VendorID").alias("VendorID"),
        text_to_timestamp("tpep_pickup_datetime").alias("tpep_pickup_datetime"),
        text_to_int("passenger_count").alias("passenger_count"),
        text_to_double("trip_distance").alias("trip_distance"),
        text_to_int("PULocationID").alias("PULocationID"),
        text_to_double("total_amount").alias("total_amount"),
    )


def text_trip_demand_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.trip_demand_score(parsed_trip_text(tables.trip_text(spark, data_dir)))


# ---------------------------------------------------------------- locations

def location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored location table. It is built in one batched write if there is none for these point lists yet."""
    zones, points = tables.zone_points(spark, data_dir), tables.crime_points(spark, data_dir)
    table = SnapshotTable.in_shared_dir(spark, f"{schemas.LOCATIONS_TABLE}/inputs={content_mark(zones, points)}")
    stored = table.read() if table.exists() else table.replace(locations.to_stored(locations.location_dimension(zones, points)))
    return locations.from_stored(stored)


def location_dimension_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location dimension as a lazy plan (not stored)."""
    return locations.location_dimension(tables.zone_points(spark, data_dir), tables.crime_points(spark, data_dir))


def crime_point_ids(spark: SparkSession, data_dir: str, base: int = locations.CRIME_ID_BASE) -> DataFrame:
    return locations.crime_point_ids(tables.crime_points(spark, data_dir), base)


def location_trial_load(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return locations.first_n_locations(tables.zone_points(spark, data_dir), tables.crime_points(spark, data_dir), n)


def location_bulk_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.location_rows_for_storage(location_dimension_plan(spark, data_dir))


def point_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longitude and latitude read back out of stored point text."""
    return point_coordinates_of(location_bulk_rows(spark, data_dir))


def point_coordinates_of(stored: DataFrame) -> DataFrame:
    return stored.select(
        "location_id",
        point_text_longitude("geometry_text").alias("longitude"),
        point_text_latitude("geometry_text").alias("latitude"),
    )


def location_dimension_with_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dimension rebuilt with every uncovered arrest cell added as a crime point."""
    zones = tables.zone_points(spark, data_dir)
    points = tables.crime_points(spark, data_dir)
    missing = safety.missing_locations(tables.arrest_records(spark, data_dir),
                                       locations.location_dimension(zones, points))
    new_points = locations.cells_as_points(missing)
    all_points = points.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()).select(
        "longitude", "latitude"
    ).unionByName(new_points)
    return locations.location_dimension(zones, all_points)


# ---------------------------------------------------------------- arrests → safety

def arrest_score(spark: SparkSession, data_dir: str, store: SnapshotTable | None = None) -> DataFrame:
    """Score arrests against the stored location table and replace the arrest score table."""
    locs = location_dimension(spark, data_dir)
    loc_cells = broadcast_if_small(locations.location_cells(locs))
    scores = safety.score_prepared(safety.prepared_arrests(tables.arrest_records(spark, data_dir)), loc_cells)
    store = store or SnapshotTable.in_shared_dir(spark, schemas.ARREST_SCORES_TABLE)
    return store.replace(scores)


def arrest_score_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrest scores as a lazy plan against the in-plan location dimension."""
    return safety.arrest_score(tables.arrest_records(spark, data_dir), location_dimension_plan(spark, data_dir))


def arrest_location_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return safety.arrest_location_match(tables.arrest_records(spark, data_dir), location_dimension_plan(spark, data_dir))


def unmatched_arrests(spark: SparkSession, data_dir: str) -> DataFrame:
    return safety.unmatched_arrests(tables.arrest_records(spark, data_dir), location_dimension_plan(spark, data_dir))


def offence_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return safety.offence_dictionary(tables.arrest_records(spark, data_dir), location_dimension_plan(spark, data_dir))


def daily_arrest_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return safety.daily_arrest_count(tables.arrest_records(spark, data_dir), location_dimension_plan(spark, data_dir))


def distinct_arrest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return safety.distinct_arrest_cells(tables.arrest_records(spark, data_dir))


def missing_locations(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Exports the arrest cells without a location as one CSV file in the new folder path, and returns the exported rows.

    An existing path is an error. By default the folder is a fresh one under the shared folder.
    """
    path = path or scratch_dir(spark, "missing-locations")
    csv.export_single_file(missing_locations_plan(spark, data_dir), path)
    return csv.read_export(spark, path, "lat_cell int, lon_cell int")


def missing_locations_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return safety.missing_locations(tables.arrest_records(spark, data_dir), location_dimension_plan(spark, data_dir))


def arrest_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row totals around matching and counting, in one row, so a load can be reconciled."""
    arrests = tables.arrest_records(spark, data_dir)
    locs = location_dimension_plan(spark, data_dir)
    return quality.match_audit(arrests, locs)


def arrest_score_float_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    zones = tables.zone_points(spark, data_dir)
    numbered = locations.crime_point_ids(tables.crime_points(spark, data_dir))
    return safety.arrest_score_float_cells(tables.arrest_records(spark, data_dir), zones, numbered)


def arrest_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.one_per_key(tables.arrest_records(spark, data_dir), "ARREST_KEY")


def arrest_score_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    return safety.arrest_score(arrest_dedup(spark, data_dir), location_dimension_plan(spark, data_dir))


def arrest_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    dates = tables.arrest_records(spark, data_dir).select("ARREST_DATE").distinct()
    return dates.select("ARREST_DATE", parse_arrest_date("ARREST_DATE").alias("event_time"))


def arrest_date_text(spark: SparkSession, data_dir: str) -> DataFrame:
    dates = tables.arrest_records(spark, data_dir).select("ARREST_DATE").distinct()
    return dates.select("ARREST_DATE", format_arrest_date("ARREST_DATE").alias("date_text"))


def _arrest_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.arrest_records(spark, data_dir).select(
        F.col("Latitude").alias("latitude"), F.col("Longitude").alias("longitude")
    ).distinct()


def coordinate_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return _arrest_coordinates(spark, data_dir).select(
        "latitude", "longitude", grid_cell("latitude").alias("lat_cell"), grid_cell("longitude").alias("lon_cell")
    )


def coordinate_cells_float(spark: SparkSession, data_dir: str) -> DataFrame:
    return _arrest_coordinates(spark, data_dir).select(
        "latitude", "longitude",
        float_cut("latitude").alias("lat_cut1"), float_cut("longitude").alias("lon_cut1"),
        float_cut(float_cut("latitude")).alias("lat_cut2"), float_cut(float_cut("longitude")).alias("lon_cut2"),
    )


def missing_location_backfill(spark: SparkSession, data_dir: str, warehouse: SnapshotWarehouse | None = None) -> DataFrame:
    """Stores a location for every arrest cell without one, scores its arrests, and returns the score rows that this adds.

    The warehouse holds the location and arrest score tables to extend. By default it is a new one filled from data_dir.
    """
    arrests = tables.arrest_records(spark, data_dir)
    if warehouse is None:
        warehouse = SnapshotWarehouse(spark, scratch_dir(spark, "backfill"))
        dim = location_dimension(spark, data_dir)
        warehouse.write(schemas.LOCATIONS_TABLE, locations.to_stored(dim))
        warehouse.write(schemas.ARREST_SCORES_TABLE, safety.arrest_score(arrests, dim))
    return backfill_missing(warehouse, arrests)


# ---------------------------------------------------------------- accidents

def accident_score(spark: SparkSession, data_dir: str, store: SnapshotTable | None = None) -> DataFrame:
    """Every accident at each stored location in its grid cell; replaces the accident score table."""
    loc_cells = broadcast_if_small(locations.location_cells(location_dimension(spark, data_dir)))
    store = store or SnapshotTable.in_shared_dir(spark, schemas.ACCIDENT_SCORES_TABLE)
    return store.replace(safety.accident_score(tables.accident_records(spark, data_dir), loc_cells))


def accident_demand_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accident once, with its nearest zone and that zone's latest demand score by then (demand_time, score)."""
    accidents = quality.one_per_key(tables.accident_records(spark, data_dir), "ACCIDENT_KEY")
    zones = tables.zone_points(spark, data_dir).dropna(subset=["latitude", "longitude"]).select(
        F.col("location_id").alias("cid"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    placed = spatial.with_nearest(accidents, zones, "Latitude", "Longitude").select(
        "ACCIDENT_KEY", F.col("nearest.cid").alias("location_id"), F.col("ACCIDENT_TIME").alias("at"))
    scores = _trip_scores(spark, data_dir).select("location_id", F.col("event_time").alias("at"), F.col("event_time").alias("demand_time"), "score")
    return asof.latest_before(placed, scores, "location_id", "at", ["demand_time", "score"]).select("ACCIDENT_KEY", "location_id", "demand_time", "score")


# ---------------------------------------------------------------- trip feed quality

def late_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_rows_per_file(tables.trip_records(spark, data_dir))


def trip_repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeats_per_file(tables.trip_records(spark, data_dir))


def trip_records_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes complete trips to the trip table and incomplete ones to quarantine, and returns the rows of both.

    Input with missing, undeclared or differently typed columns is an error, and nothing is written.
    """
    marked = quality.split_complete(tables.trip_records(spark, data_dir, exact=True))
    kept, held = (SnapshotTable.in_shared_dir(spark, name).replace(marked.where(F.col("status") == status))
                  for name, status in (("trips", quality.OK), ("trips_quarantine", quality.INCOMPLETE)))
    return kept.unionByName(held)


# ---------------------------------------------------------------- approximate summaries

def trip_distance_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.trip_distance_quantiles(tables.trip_records(spark, data_dir))


def zone_active_hours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.zone_active_hours(tables.trip_records(spark, data_dir))


def hot_zone_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.heavy_hitter_zones(tables.trip_records(spark, data_dir))


def arrest_cells_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.arrest_cells_per_borough(tables.arrest_records(spark, data_dir))


# ---------------------------------------------------------------- reports

def _trip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.trip_demand_score(tables.trip_records(spark, data_dir))


def borough_demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.borough_demand_rollup(_trip_scores(spark, data_dir), tables.zone_points(spark, data_dir))


def peak_hours_topk(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return reports.peak_hours(_trip_scores(spark, data_dir), k)


def zone_demand_safety_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.zone_demand_safety_profile(
        tables.zone_points(spark, data_dir), _trip_scores(spark, data_dir), arrest_score_plan(spark, data_dir)
    )


# ---------------------------------------------------------------- graphs, proximity, models

def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.weighted_pagerank(graph.flow_edges(tables.trip_records(spark, data_dir)))


def hotspot_cell_components(spark: SparkSession, data_dir: str, min_arrests: int = 5) -> DataFrame:
    cells = safety.distinct_arrest_cells(tables.arrest_records(spark, data_dir)).where(
        F.col("lat_cell").isNotNull() & F.col("lon_cell").isNotNull() & (F.col("arrests") >= min_arrests)
    )
    comps = graph.touching_components(cells.select("lat_cell", "lon_cell"))
    return comps.join(cells, ["lat_cell", "lon_cell"]).select(
        "lat_cell", "lon_cell", "arrests", "component_lat", "component_lon", "component_cells"
    )


def nearest_zone_arrests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.nearest_zone_arrests(tables.arrest_records(spark, data_dir), tables.zone_points(spark, data_dir))


def nearest_zone_arrest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily arrest counts per zone and offence with every arrest at its nearest zone point.

    Repeated deliveries of a key are whole-row copies, so arrests are first folded to
    one row per key with its number of copies; only distinct keys are located.
    """
    arrests = tables.arrest_records(spark, data_dir).where(
        F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull()
    )
    per_key = arrests.groupBy("ARREST_KEY").agg(
        F.count(F.lit(1)).alias("copies"), F.first("ARREST_DATE").alias("ARREST_DATE"),
        F.first("KY_CD").alias("KY_CD"), F.first("OFNS_DESC").alias("OFNS_DESC"),
    )
    nearest = spatial.nearest_zone_arrests(arrests, tables.zone_points(spark, data_dir))
    rows = per_key.join(nearest, "ARREST_KEY").select(
        "location_id", parse_arrest_date("ARREST_DATE").alias("event_time"), "KY_CD", "OFNS_DESC", "copies"
    )
    counts = rows.groupBy("location_id", "event_time", "KY_CD").agg(F.sum("copies").alias("n"))
    dictionary = rows.where(F.col("KY_CD").isNotNull()).groupBy("KY_CD").agg(F.min("OFNS_DESC").alias("OFNS_DESC"))
    return counts.join(dictionary, "KY_CD", "left").select(
        F.col("location_id").cast("int").alias("location_id"), "event_time", F.col("KY_CD").alias("crime_ky_cd"),
        F.col("OFNS_DESC").alias("crime_description"), F.col("n").cast("int").alias("score"),
    )


def arrest_hotspot_kmeans(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    return spatial.hotspot_centres(tables.arrest_records(spark, data_dir), k)


def zone_fare_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.fare_per_mile(tables.trip_records(spark, data_dir))


def _latest_day(trips: DataFrame):
    """Day of the latest pickup within its own file's month, so clock faults don't count."""
    start, pickup = quality.file_month_start(), F.col(demand.PICKUP)
    return trips.where((pickup >= start) & (pickup < F.add_months(start, 1))).agg(F.max(F.to_date(pickup))).first()[0]


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly demand for the day after the latest pickup."""
    latest = _latest_day(tables.trip_records(spark, data_dir))
    return models.next_day_demand(_trip_scores(spark, data_dir), latest)


# ---------------------------------------------------------------- raw text fields

def csv_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six trip fields from the raw text feed read as integers, fractions dropped."""
    return csv.typed_fields(tables.trip_text(spark, data_dir))


# ---------------------------------------------------------------- siting

def _nearest_zone_arrest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrest rows with coordinates per nearest zone, repeats counted."""
    return nearest_zone_arrest_score(spark, data_dir).groupBy("location_id").agg(
        F.sum("score").cast("bigint").alias("arrests")
    )


def site_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones ranked by demand and safety together.

    Demand is the zone's total demand score; safety is judged from the arrests whose
    nearest zone point it is (grid-cell matching reaches few arrests for a single zone
    point). site_score = demand percentile x (1 - arrest percentile), so a site must
    be both busy and quiet to rank high.
    """
    return reports.site_ranking(
        tables.zone_points(spark, data_dir), _trip_scores(spark, data_dir),
        _nearest_zone_arrest_counts(spark, data_dir),
    )


def candidate_site_scores(spark: SparkSession, data_dir: str, radius: float = 500.0) -> DataFrame:
    """Demand and safety of every stored location, candidate points included: the demand of its nearest zone,
    and the arrests and accidents at most radius metres away."""
    return reports.candidate_sites(
        location_dimension(spark, data_dir), locations.zone_locations(tables.zone_points(spark, data_dir)),
        _trip_scores(spark, data_dir), tables.arrest_records(spark, data_dir), tables.accident_records(spark, data_dir), radius)


def daily_scooter_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many scooters each zone needs at midnight to serve the day's short trips."""
    return stock.daily_stock(stock.short_trip_moves(tables.trip_records(spark, data_dir)))


def service_area_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which zones to offer scooters, for every number of zones."""
    return service_area.service_area_plan(service_area.short_trip_flows(tables.trip_records(spark, data_dir)))


def site_suitability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """A learned suitability score per zone: next-month demand predicted from this
    month's demand, fares and arrests, discounted by the zone's arrest rate.

    All trips count, however old, but those picked up after their file's month: these are clock faults. Their
    number is returned for each zone."""
    trips = tables.trip_records(spark, data_dir)
    in_time = quality.by_end_of_file_month()
    ranked = models.suitability(
        trips.where(in_time), tables.arrest_records(spark, data_dir), tables.zone_points(spark, data_dir), _latest_day(trips))
    faults = trips.where(~in_time).groupBy(F.col("PULocationID").alias("location_id")).agg(F.count("*").alias("clock_faults"))
    return ranked.join(faults, "location_id", "left").fillna(0, ["clock_faults"])

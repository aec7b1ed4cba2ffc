"""The location dimension: taxi zone points plus candidate points from arrests.

Zone points keep their ids and are cut to the 4-decimal grid. Crime points keep their
coordinates as given and are numbered from ``base + 1`` by latitude, then longitude,
ignoring any id or label they carry. Both go into one table with no deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitescore.functions.geo import SRID_WGS84, binary_point, cell_degrees, grid_cell, point_binary, point_text, truncate_degrees
from sitescore.operators.numbering import dense_number

CRIME_POINT_LABEL = "location name"
CRIME_ID_BASE = 500
LOCATION_COLUMNS = ["location_id", "detail", "longitude", "latitude", "srid"]


def zone_locations(zones: DataFrame) -> DataFrame:
    """Zone points as locations: own id, borough as detail, coordinates cut to the grid."""
    return zones.select(
        F.col("location_id").cast("int").alias("location_id"),
        F.col("borough").alias("detail"),
        truncate_degrees("longitude").alias("longitude"),
        truncate_degrees("latitude").alias("latitude"),
    )


def crime_point_ids(points: DataFrame, base: int = CRIME_ID_BASE) -> DataFrame:
    """Crime points with both coordinates, numbered base + 1, ... by latitude then longitude."""
    located = points.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()).select(
        "longitude", "latitude"
    )
    return dense_number(located, ["latitude", "longitude"], "location_id", base).select(
        "location_id", "longitude", "latitude"
    )


def crime_locations(points: DataFrame, base: int = CRIME_ID_BASE) -> DataFrame:
    return crime_point_ids(points, base).select(
        "location_id", F.lit(CRIME_POINT_LABEL).alias("detail"), "longitude", "latitude"
    )


def with_srid(locations: DataFrame) -> DataFrame:
    present = F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    return locations.withColumn("srid", F.when(present, F.lit(SRID_WGS84)).cast("int"))


def location_dimension(zones: DataFrame, points: DataFrame, base: int = CRIME_ID_BASE) -> DataFrame:
    """Zones and crime points as one location table: location_id, detail, longitude, latitude, srid."""
    return with_srid(zone_locations(zones).unionByName(crime_locations(points, base))).select(*LOCATION_COLUMNS)


def to_stored(locations: DataFrame) -> DataFrame:
    """Locations as the location table keeps them: location_id, detail and geometry."""
    return locations.select("location_id", "detail", point_binary("longitude", "latitude").alias("geometry"))


def from_stored(rows: DataFrame) -> DataFrame:
    """The location table's rows with their points as longitude, latitude and srid."""
    lon, lat = binary_point("geometry")
    return with_srid(rows.select("location_id", "detail", lon.alias("longitude"), lat.alias("latitude")))


def first_n_locations(zones: DataFrame, points: DataFrame, n: int = 3, base: int = CRIME_ID_BASE) -> DataFrame:
    """A trial dimension from the n zones with the smallest ids and the first n located crime points."""
    few_zones = zones.orderBy("location_id").limit(n)
    located = points.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    few_points = located.orderBy("latitude", "longitude").limit(n)
    return location_dimension(few_zones, few_points, base)


def location_cells(locations: DataFrame) -> DataFrame:
    """Grid cell of every location with both coordinates."""
    return locations.select(
        "location_id",
        grid_cell("latitude").alias("lat_cell"),
        grid_cell("longitude").alias("lon_cell"),
    ).where(F.col("lat_cell").isNotNull() & F.col("lon_cell").isNotNull())


def cell_corner() -> dict[str, Column]:
    """Longitude and latitude of a cell's corner."""
    return {"longitude": cell_degrees("lon_cell"), "latitude": cell_degrees("lat_cell")}


def cells_as_points(cells: DataFrame) -> DataFrame:
    """New candidate points at the corner of each fully known cell."""
    return cells.where(F.col("lat_cell").isNotNull() & F.col("lon_cell").isNotNull()).select(*[c.alias(n) for n, c in cell_corner().items()])


def location_rows_for_storage(locations: DataFrame) -> DataFrame:
    """Locations as stored rows: id, label and the point as SRID 4326 text, longitude first."""
    return locations.select(
        "location_id", "detail", point_text("longitude", "latitude").alias("geometry_text")
    )

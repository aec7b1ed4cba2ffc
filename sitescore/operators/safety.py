"""Arrest safety scoring: arrests matched to locations by grid cell, counted per day and offence.

An arrest matches every location whose grid cell equals its own (cell equality, not
proximity); null coordinates never match. Scores count matched arrests per location,
arrest day and offence key code, and carry one description per code.

Plan shape. Arrests are first aggregated per (cell, day, code); partial aggregation
collapses a hotspot cell to one row per task before any shuffle, so the third of all
arrests that sit in a few hotspot cells does not skew anything downstream. Only those
aggregates meet the locations. A location lies in exactly one cell, so each
(cell, day, code) row joined to a location is already that location's group: no
second aggregation is needed.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitescore.functions.geo import float_cut, grid_cell
from sitescore.functions.times import parse_arrest_date
from sitescore.operators.locations import location_cells

CELLS = ["lat_cell", "lon_cell"]
SCORE_COLUMNS = ["location_id", "event_time", "crime_ky_cd", "crime_description", "score"]


def with_cells(arrests: DataFrame, cell: Callable[[str], Column] = grid_cell) -> DataFrame:
    """Add lat_cell and lon_cell from the raw coordinates (null stays null)."""
    return arrests.withColumns({"lat_cell": cell("Latitude"), "lon_cell": cell("Longitude")})


def _located(df: DataFrame) -> DataFrame:
    return df.where(F.col("lat_cell").isNotNull() & F.col("lon_cell").isNotNull())


def arrest_location_match(arrests: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per (arrest row, location) pair sharing a grid cell; unmatched arrests drop out."""
    a = _located(with_cells(arrests).select("ARREST_KEY", *CELLS))
    return a.join(location_cells(locations), CELLS, "inner").select("ARREST_KEY", "location_id", *CELLS)


def unmatched_arrests(arrests: DataFrame, locations: DataFrame) -> DataFrame:
    """Arrest rows whose cell holds no location, including any with a null coordinate."""
    a = with_cells(arrests).select("ARREST_KEY", "Latitude", "Longitude", *CELLS)
    cells = location_cells(locations).select(*CELLS).distinct()
    return a.join(cells, CELLS, "left_anti").select("ARREST_KEY", "Latitude", "Longitude", *CELLS)


def distinct_arrest_cells(arrests: DataFrame) -> DataFrame:
    """Every distinct (lat_cell, lon_cell) of the arrests, null equal to null, with its row count."""
    return with_cells(arrests).groupBy(*CELLS).agg(F.count(F.lit(1)).alias("arrests"))


def missing_locations(arrests: DataFrame, locations: DataFrame) -> DataFrame:
    """Distinct arrest cells that no location covers; a null coordinate gives a null cell.

    Cells are made distinct before the anti join, so hotspot repeats cost nothing.
    """
    arrest_cells = with_cells(arrests).select(*CELLS).distinct()
    covered = location_cells(locations).select(*CELLS).distinct()
    return arrest_cells.join(covered, CELLS, "left_anti")


def _cell_day_code_counts(arrests: DataFrame) -> DataFrame:
    return _located(arrests).groupBy(*CELLS, "event_time", "KY_CD").agg(F.count(F.lit(1)).alias("n"))


def _cell_code_descriptions(arrests: DataFrame) -> DataFrame:
    return (
        _located(arrests)
        .where(F.col("KY_CD").isNotNull() & F.col("OFNS_DESC").isNotNull())
        .select(*CELLS, "KY_CD", "OFNS_DESC")
        .distinct()
    )


def offence_dictionary_from_cells(descriptions: DataFrame, loc_cells: DataFrame) -> DataFrame:
    """Smallest description per code (by code point) over cells that hold a location."""
    matched = descriptions.join(loc_cells.select(*CELLS).distinct(), CELLS, "left_semi")
    return matched.groupBy("KY_CD").agg(F.min("OFNS_DESC").alias("OFNS_DESC"))


def offence_dictionary(arrests: DataFrame, locations: DataFrame) -> DataFrame:
    """One description per non-null offence code, taken only from arrests that matched a location.

    Codes whose matched arrests all lack a description keep a null description.
    """
    a = with_cells(arrests)
    codes = (
        _located(a).where(F.col("KY_CD").isNotNull()).select(*CELLS, "KY_CD", "OFNS_DESC").distinct()
        .join(location_cells(locations).select(*CELLS).distinct(), CELLS, "left_semi")
    )
    return codes.groupBy("KY_CD").agg(F.min("OFNS_DESC").alias("OFNS_DESC"))


def prepared_arrests(arrests: DataFrame, cell: Callable[[str], Column] = grid_cell) -> DataFrame:
    """Arrests reduced to what scoring reads: cells, day, code and description."""
    return with_cells(arrests, cell).select(
        *CELLS, parse_arrest_date("ARREST_DATE").alias("event_time"), "KY_CD", "OFNS_DESC"
    )


def score_prepared(prepared: DataFrame, loc_cells: DataFrame) -> DataFrame:
    """Arrest scores from prepared arrests and the (location_id, lat_cell, lon_cell) of each location."""
    counts = _cell_day_code_counts(prepared).join(loc_cells, CELLS, "inner")
    dictionary = offence_dictionary_from_cells(_cell_code_descriptions(prepared), loc_cells)
    return counts.join(dictionary, "KY_CD", "left").select(
        F.col("location_id").cast("int").alias("location_id"),
        "event_time",
        F.col("KY_CD").alias("crime_ky_cd"),
        F.col("OFNS_DESC").alias("crime_description"),
        F.col("n").cast("int").alias("score"),
    )


def daily_arrest_count(arrests: DataFrame, locations: DataFrame) -> DataFrame:
    """Matched arrests per (arrest day, location, offence code); null days and codes are groups."""
    counts = _cell_day_code_counts(prepared_arrests(arrests)).join(location_cells(locations), CELLS, "inner")
    return counts.select("event_time", F.col("location_id").cast("int").alias("location_id"), "KY_CD",
                         F.col("n").alias("count"))


def arrest_score(arrests: DataFrame, locations: DataFrame) -> DataFrame:
    """Per location, arrest day and offence code: matched arrest count and offence description."""
    return score_prepared(prepared_arrests(arrests), location_cells(locations))


def accident_score(accidents: DataFrame, loc_cells: DataFrame, text_limit: int = 200) -> DataFrame:
    """One row per accident row and location (location_id, lat_cell, lon_cell) in its cell, with time, type and the text's first characters."""
    return _located(with_cells(accidents)).join(loc_cells, CELLS).select(
        F.col("location_id").cast("int").alias("location_id"), F.col("ACCIDENT_TIME").alias("event_time"), F.col("ACCIDENT_TYPE").alias("accident_type"),
        F.substring("ACCIDENT_DESC", 1, text_limit).alias("accident_description"))


def _twice_cut_cell(c: str) -> Column:
    return grid_cell(float_cut(float_cut(c)))


def _once_cut_cell(c: str) -> Column:
    return grid_cell(float_cut(c))


def float_location_cells(zones: DataFrame, numbered_points: DataFrame) -> DataFrame:
    """Location cells on the floating-point grid: raw zone coordinates cut twice, crime points once.

    A cut value is k / 10000 as a double, so two cut values are equal exactly when
    their integer cells k are; cells stand in for the doubles in the join.
    """
    zone_cells = zones.select(
        F.col("location_id").cast("int").alias("location_id"),
        _twice_cut_cell("latitude").alias("lat_cell"),
        _twice_cut_cell("longitude").alias("lon_cell"),
    )
    point_cells = numbered_points.select(
        "location_id", _once_cut_cell("latitude").alias("lat_cell"), _once_cut_cell("longitude").alias("lon_cell")
    )
    return _located(zone_cells.unionByName(point_cells))


def arrest_score_float_cells(arrests: DataFrame, zones: DataFrame, numbered_points: DataFrame) -> DataFrame:
    """Arrest scores on the floating-point grid: arrests and zones cut twice, crime points once."""
    return score_prepared(prepared_arrests(arrests, _twice_cut_cell), float_location_cells(zones, numbered_points))

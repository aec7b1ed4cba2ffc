"""Declared schemas of the raw inputs and of the stored tables.

Inputs are read with these schemas instead of inferring types, which saves a full scan
and turns a changed feed into an error instead of silently misread columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

I, L, D, S = T.IntegerType(), T.LongType(), T.DoubleType(), T.StringType()
NTZ = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TRIP_COLUMNS = [
    ("VendorID", I), ("tpep_pickup_datetime", NTZ), ("tpep_dropoff_datetime", NTZ),
    ("passenger_count", I), ("trip_distance", D), ("RatecodeID", I), ("store_and_fwd_flag", S),
    ("PULocationID", I), ("DOLocationID", I), ("payment_type", I), ("fare_amount", D),
    ("extra", D), ("mta_tax", D), ("tip_amount", D), ("tolls_amount", D),
    ("improvement_surcharge", D), ("total_amount", D),
]
# One row per trip as delivered, with the monthly file it arrived in.
TRIP_RECORDS = _schema(*TRIP_COLUMNS, ("source_file", S))
# The feed's columns without the file name, as written in a monthly CSV file.
TRIP_FILE = _schema(*TRIP_COLUMNS)
# Raw text sample of the feed: every field a string, plus the 2019 surcharge column.
TRIP_TEXT = _schema(*[(n, S) for n, _ in TRIP_COLUMNS], ("congestion_surcharge", S))

# The six trip columns that scoring reads; a trip is complete when none is null or NaN.
SCORED_TRIP_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "passenger_count", "trip_distance", "PULocationID", "total_amount",
]

ARREST_RECORDS = _schema(
    ("ARREST_KEY", L), ("ARREST_DATE", S), ("PD_CD", I), ("PD_DESC", S), ("KY_CD", I),
    ("OFNS_DESC", S), ("LAW_CODE", S), ("LAW_CAT_CD", S), ("ARREST_BORO", S),
    ("ARREST_PRECINCT", I), ("JURISDICTION_CODE", I), ("AGE_GROUP", S), ("PERP_SEX", S),
    ("X_COORD_CD", L), ("Y_COORD_CD", L), ("Latitude", D), ("Longitude", D),
)

ACCIDENT_RECORDS = _schema(
    ("ACCIDENT_KEY", L), ("ACCIDENT_TIME", NTZ), ("ACCIDENT_TYPE", I), ("ACCIDENT_DESC", S), ("Latitude", D), ("Longitude", D),
)

ZONE_POINTS = _schema(
    ("location_id", I), ("zone", S), ("borough", S), ("service_zone", S), ("longitude", D), ("latitude", D),
)

CRIME_POINTS = _schema(("longitude", D), ("latitude", D), ("location_id", I), ("borough", S))

# Stored tables.
# A location's point is kept as binary geometry with its coordinate system, longitude first.
LOCATIONS = _schema(("location_id", I), ("detail", S), ("geometry", T.BinaryType()))
TRIP_SCORES = _schema(
    ("location_id", I), ("event_time", NTZ), ("distance_avg", I), ("psg_count_avg", I),
    ("amount_avg", I), ("count", I), ("score", I),
)
ARREST_SCORES = _schema(
    ("location_id", I), ("event_time", NTZ), ("crime_ky_cd", I), ("crime_description", S), ("score", I),
)
ACCIDENT_SCORES = _schema(
    ("location_id", I), ("event_time", NTZ), ("accident_type", I), ("accident_description", S),
)

# Table names in the scoring database, their keys and their text limits.
LOCATIONS_TABLE = "locations_meta_data"
TRIP_SCORES_TABLE = "taxi_travel_score"
ARREST_SCORES_TABLE = "crime_arrest_score"
ACCIDENT_SCORES_TABLE = "accident_score"
TABLE_SCHEMAS = {
    LOCATIONS_TABLE: LOCATIONS,
    TRIP_SCORES_TABLE: TRIP_SCORES,
    ARREST_SCORES_TABLE: ARREST_SCORES,
    ACCIDENT_SCORES_TABLE: ACCIDENT_SCORES,
}
# The tables that a scoring run fills, in its order.
SCORING_TABLES = [LOCATIONS_TABLE, ARREST_SCORES_TABLE, TRIP_SCORES_TABLE]
TABLE_KEYS = {
    LOCATIONS_TABLE: ["location_id"],
    TRIP_SCORES_TABLE: ["location_id", "event_time"],
    ARREST_SCORES_TABLE: ["location_id", "event_time", "crime_ky_cd"],
    ACCIDENT_SCORES_TABLE: [],
}
TEXT_LIMITS = {ARREST_SCORES_TABLE: {"crime_description": 200}, ACCIDENT_SCORES_TABLE: {"accident_description": 200}}

"""Readers of the raw input tables with declared schemas.

Each table is one Parquet dataset named ``<name>.parquet`` under a data folder. The
reader checks the stored columns against the declared schema before reading, so a
feed whose columns changed in name or type fails at once rather than being misread.
Only the schema is compared (a footer read); no data is scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sitescore import schemas


class SchemaMismatch(ValueError):
    """The stored columns differ from the declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_columns(actual: T.StructType, declared: T.StructType, what: str, exact: bool = False) -> None:
    """Raise SchemaMismatch unless every declared column exists with the declared type and, if exact, no other one does."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name} is {have[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if exact:
        problems += [f"undeclared {n}" for n in have if n not in declared.fieldNames()]
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, declared: T.StructType, exact: bool = False) -> DataFrame:
    """Read a Parquet dataset, verify it against a declared schema and return its declared columns."""
    df = spark.read.parquet(path)
    check_columns(df.schema, declared, path, exact)
    return df.select(*[f.name for f in declared.fields])


def trip_records(spark: SparkSession, data_dir: str, exact: bool = False) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "trip_records"), schemas.TRIP_RECORDS, exact)


def trip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "trip_text"), schemas.TRIP_TEXT)


def arrest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "arrest_records"), schemas.ARREST_RECORDS)


def accident_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "accident_records"), schemas.ACCIDENT_RECORDS)


def zone_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "zone_points"), schemas.ZONE_POINTS)


def crime_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "crime_points"), schemas.CRIME_POINTS)

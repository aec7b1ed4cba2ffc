"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import math
import os
from dataclasses import dataclass
from pathlib import Path

import duckdb

TABLES = ["trip_records", "trip_text", "arrest_records", "zone_points", "crime_points", "accident_records"]


def reference_sql(module_file: str, name: str) -> str:
    return (Path(module_file).parent / f"{name}.sql").read_text()


@dataclass
class Result:
    columns: list[tuple[str, str]]
    rows: list[tuple]


def duckdb_rows(data_dir: str, sql: str) -> Result:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    con.execute(sql)
    return Result([(d[0], _family(str(d[1]))) for d in con.description], con.fetchall())


def _family(kind: str) -> str:
    """Whole numbers of any width are alike, as are decimals and doubles."""
    kind = kind.lower()
    for family, names in {"list": ("array", "[", "list"), "whole": ("int", "long"), "real": ("double", "float", "decimal"), "text": ("string", "varchar"), "time": ("timestamp",), "number": ("number",)}.items():
        if any(n in kind for n in names):
            return family
    return kind


def _norm(v):
    """Comparable form of a cell. NaN equals itself, and null only null."""
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9) + 0.0
    return v


def _rows(rows: list[tuple]) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(spark_df, expected: Result) -> None:
    assert [(n, _family(t)) for n, t in spark_df.dtypes] == expected.columns
    a, b = _rows([tuple(r) for r in spark_df.collect()]), _rows(expected.rows)
    assert len(a) == len(b), f"row count {len(a)} vs {len(b)}"
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"

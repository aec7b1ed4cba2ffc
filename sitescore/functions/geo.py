"""Grid cells, points and distances.

The location grid is one ten-thousandth of a degree (about 11 m north-south by 8 m
east-west in New York). A coordinate's cell is the integer part, cut toward zero, of
10,000 times the value rounded to 10 decimals. Going through ``decimal`` makes the cut
exact: a value already on the grid keeps its cell, which plain double arithmetic does
not guarantee (40.7011 * 10000 is 407010.99999999994).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitescore.functions.common import ColumnLike, as_col

GRID_SCALE = 10000
SRID_WGS84 = 4326
# Mean earth radius in metres used for great-circle distances.
EARTH_RADIUS_M = 6371008.8


def grid_cell(coord: ColumnLike, scale: int = GRID_SCALE) -> Column:
    """Exact integer grid cell of a coordinate in degrees; null stays null.

    40.70115 gives 407011, 40.7011 gives 407011, -73.98915 gives -739891 and
    -0.00005 gives 0.
    """
    dec = as_col(coord).try_cast("decimal(18,10)")
    return (dec * F.lit(scale)).try_cast("int")


def cell_degrees(cell: ColumnLike, scale: int = GRID_SCALE) -> Column:
    """The nearest double to a cell's corner value in degrees (cell / 10,000)."""
    return as_col(cell).cast("double") / F.lit(float(scale))


def truncate_degrees(coord: ColumnLike, scale: int = GRID_SCALE) -> Column:
    """A coordinate cut toward zero to the grid (4 decimals), exactly, as a double."""
    return cell_degrees(grid_cell(coord, scale), scale)


def float_cut(coord: ColumnLike, scale: int = GRID_SCALE) -> Column:
    """Cut a coordinate the floating-point way: trunc(x * 10000) / 10000 in doubles.

    Each step is IEEE double arithmetic with the truncation to a 32-bit integer, so a
    value already on the grid can slip one cell toward zero (40.7011 gives 40.701).
    Applying it twice reproduces cells produced by a double cut.
    """
    return (as_col(coord) * F.lit(float(scale))).try_cast("int") / F.lit(float(scale))


def make_point(lon: ColumnLike, lat: ColumnLike, srid: int = SRID_WGS84) -> Column:
    """A point as struct<longitude, latitude, srid>; srid is null unless both coordinates exist."""
    lo, la = as_col(lon), as_col(lat)
    present = lo.isNotNull() & la.isNotNull()
    return F.struct(
        lo.alias("longitude"),
        la.alias("latitude"),
        F.when(present, F.lit(srid)).alias("srid"),
    )


def point_text(lon: ColumnLike, lat: ColumnLike, srid: int = SRID_WGS84) -> Column:
    """Extended well-known text 'SRID=4326;POINT(x y)', longitude first; null if a coordinate is null.

    Doubles are written as the shortest decimal that reads back as the same value,
    without an exponent.
    """
    lo, la = as_col(lon), as_col(lat)
    text = F.concat(
        F.lit(f"SRID={srid};POINT("), plain_double_text(lo), F.lit(" "), plain_double_text(la), F.lit(")")
    )
    return F.when(lo.isNotNull() & la.isNotNull(), text)


def plain_double_text(x: ColumnLike) -> Column:
    """Shortest round-trip decimal text of a double, never in exponent form.

    Spark renders doubles with Java's shortest representation; casting that text to a
    decimal and back to text expands any exponent while keeping the same digits.
    """
    as_text = as_col(x).cast("string")
    expanded = F.when(
        F.lower(as_text).contains("e"), as_text.try_cast("decimal(38,20)").cast("string")
    ).otherwise(as_text)
    # Drop trailing fraction zeros and a bare trailing point: 40.748400 -> 40.7484, 73.0 -> 73.
    return F.regexp_replace(F.regexp_replace(expanded, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")


POINT_TEXT_PATTERN = r"^SRID=([0-9]+);POINT\(\s*(\S+)\s+(\S+)\s*\)$"


def point_text_longitude(text: ColumnLike) -> Column:
    """The x (longitude) number of 'SRID=n;POINT(x y)' as a double; null if the text is null."""
    return F.regexp_extract(as_col(text), POINT_TEXT_PATTERN, 2).try_cast("double")


def point_text_latitude(text: ColumnLike) -> Column:
    """The y (latitude) number of 'SRID=n;POINT(x y)' as a double; null if the text is null."""
    return F.regexp_extract(as_col(text), POINT_TEXT_PATTERN, 3).try_cast("double")


# Extended well-known binary, big-endian: a point that names its coordinate system.
POINT_HEADER = bytes.fromhex("0020000001")
_MANTISSA = 2**52


def _double_bytes(x: Column) -> Column:
    """The 8 bytes of a double, by exact divisions by powers of two; null gives those of NaN."""
    size = F.abs(x)
    guess = F.floor(F.log2(size))
    part = size / F.pow(F.lit(2.0), guess)
    power = guess + F.when(part >= 2, 1).when(part < 1, -1).otherwise(0)
    bits = (power + 1023) * F.lit(_MANTISSA) + ((size / F.pow(F.lit(2.0), power) - 1) * float(_MANTISSA)).cast("bigint")
    signed = F.when(x < 0, bits.bitwiseOR(F.lit(-(2**63)))).otherwise(bits)
    known = F.when(x.isNull() | F.isnan(x), F.lit(0x7FF8 << 48)).when(size < 2.0**-1022, F.lit(0).cast("bigint")).otherwise(signed)
    return F.unhex(F.lpad(F.hex(known), 16, "0"))


def _bits_double(b: Column, at: int) -> Column:
    """The double in 8 bytes of a binary, in the byte order that its first byte names; NaN gives null."""
    turned = F.concat(*[F.substring(b, at + 7 - i, 1) for i in range(8)])
    digits = F.hex(F.when(F.substring(b, 1, 1) == F.lit(b"\x01"), turned).otherwise(F.substring(b, at, 8)))
    bits = F.conv(digits, 16, -10).cast("bigint")
    power = F.shiftrightunsigned(bits, 52).bitwiseAND(F.lit(2047))
    size = (bits.bitwiseAND(F.lit(_MANTISSA - 1)) / float(_MANTISSA) + 1) * F.pow(F.lit(2.0), power - 1023)
    return F.when(power == 0, 0.0).when(power < 2047, F.when(bits < 0, -size).otherwise(size))


def point_binary(lon: ColumnLike, lat: ColumnLike, srid: int = SRID_WGS84) -> Column:
    """A point as extended well-known binary, longitude first, as spatial databases store it.

    A single missing coordinate is written as NaN. Without both, the point is null.
    """
    lo, la = as_col(lon), as_col(lat)
    point = F.concat(F.lit(POINT_HEADER + srid.to_bytes(4, "big")), _double_bytes(lo), _double_bytes(la))
    return F.when(lo.isNotNull() | la.isNotNull(), point)


def binary_point(point: ColumnLike) -> tuple[Column, Column]:
    """Longitude and latitude of a point in extended well-known binary that names its coordinate system, in either byte order."""
    return _bits_double(as_col(point), 10), _bits_double(as_col(point), 18)


def haversine_m(lat1: ColumnLike, lon1: ColumnLike, lat2: ColumnLike, lon2: ColumnLike,
                radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(as_col(lat1)), F.radians(as_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(as_col(lon2)) - F.radians(as_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius_m) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))

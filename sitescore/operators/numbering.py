"""Dense, gap-free row numbering in a global order, without a single-task window.

``row_number().over(Window.orderBy(...))`` moves every row into one task. Here rows are
range-partitioned on the order keys (Spark samples the keys to pick balanced bounds),
stored in order, numbered within each range, and shifted by the number of rows in all earlier ranges.
The per-range sizes table has one row per partition, so broadcasting it is bounded
by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitescore.sources.store import scratch_dir


def dense_number(df: DataFrame, order_cols: list[str], id_col: str, base: int = 0,
                 partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = base + 1, base + 2, ... in ascending order of ``order_cols``.

    Rows tied on every order column take consecutive ids in an unspecified order.
    """
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    path = scratch_dir(df.sparkSession, "numbering")
    # stored once, so that ranges are the same for their sizes and for their rows
    ranged.sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path).withColumn("_range", F.expr("_at div 8589934592"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    return (
        rows.join(F.broadcast(offsets), "_range")
        .withColumn(id_col, (F.lit(base + 1) + F.col("_offset") + F.col("_at") % 8589934592).cast("int"))
        .drop("_range", "_at", "_offset")
    )

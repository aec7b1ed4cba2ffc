"""As-of joins: each row with the latest row of its key before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitescore.sources.store import stored


def latest_before(rows: DataFrame, history: DataFrame, key: str, time: str, values: list[str], partitions: int | None = None) -> DataFrame:
    """rows with the columns values of the latest history row of the same key whose time is at or before their own.

    Both have key and time. values are null where there is no such row, or key or time is null. Of history rows at one
    time, the one with the largest values counts.

    Both sides are merged in one order of key and time, cut into ranges of similar size. Each range starts from
    the last history row before it, which is looked up in a table with one row per range and key. So a key with a large
    share of the rows is spread over many ranges, and no task holds more than one.
    """
    sides = history.select(key, time, F.struct(*values).alias("_value"), F.lit(None).cast(rows.select(F.struct("*")).schema[0].dataType).alias("_row")).dropna(subset=[key, time])
    asked = rows.select(key, time, F.lit(None).cast(sides.schema["_value"].dataType).alias("_value"), F.struct("*").alias("_row"))
    order = [F.col(key), F.col(time), F.col("_value").isNull(), F.col("_value")]
    both = sides.unionByName(asked.dropna(subset=[key, time]))
    ranged = both.repartitionByRange(partitions, *order) if partitions else both.repartitionByRange(*order)
    merged = stored(ranged.sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()), "merged").withColumn("_range", F.expr("_at div 8589934592"))

    last = merged.where(F.col("_value").isNotNull()).groupBy(key, "_range").agg(F.max_by("_value", "_at").alias("_last"))
    spans = merged.select(key, "_range").distinct().join(last, [key, "_range"], "left")
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select(key, "_range", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    so_far = Window.partitionBy(key, "_range").orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = merged.withColumn("_found", F.last("_value", ignorenulls=True).over(so_far)).where(F.col("_row").isNotNull()).join(carried, [key, "_range"])
    value = F.coalesce("_found", "_carried")
    done = found.select("_row.*", *[value[v].alias(v) for v in values])
    alone = rows.where(F.col(key).isNull() | F.col(time).isNull())
    return done.unionByName(alone.select("*", *[F.lit(None).cast(history.schema[v].dataType).alias(v) for v in values]))

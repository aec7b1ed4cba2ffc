"""Feed quality: repeated deliveries, late rows, incomplete rows and load audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitescore.operators import demand, safety

OK, INCOMPLETE = "ok", "incomplete"
#: Rows that one task compares with each other; larger feeds take more tasks, not more memory.
ROWS_PER_TASK = 500_000
FILE_MONTH_PATTERN = r"([0-9]{4})-([0-9]{2})"


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key; for feeds whose repeated keys repeat the whole row.

    Deduplication aggregates map-side first, so a key delivered many times shuffles
    once per task, not once per copy.
    """
    return df.dropDuplicates([key])


def split_complete(trips: DataFrame) -> DataFrame:
    """Every trip with its six scored columns, source_file and status 'ok' or 'incomplete'."""
    return trips.select(
        *[F.col(c) for c in demand.SCORED_TRIP_COLUMNS],
        "source_file",
        F.when(demand.complete(trips), F.lit(OK)).otherwise(F.lit(INCOMPLETE)).alias("status"),
    )


def file_month_start(source_file: str = "source_file"):
    """Midnight of the first day of the yyyy-MM month named in a file name."""
    y = F.regexp_extract(F.col(source_file), FILE_MONTH_PATTERN, 1).try_cast("int")
    m = F.regexp_extract(F.col(source_file), FILE_MONTH_PATTERN, 2).try_cast("int")
    return F.make_date(y, m, F.lit(1)).cast("timestamp_ntz")


def by_end_of_file_month():
    """Whether a pickup lies before the end of its file's month, however old. Later ones, and none at all, are clock faults."""
    pickup, end = F.col(demand.PICKUP), F.add_months(file_month_start(), 1).cast("timestamp_ntz")
    return pickup.isNotNull() & F.coalesce(pickup < end, F.lit(True))


def late_rows_per_file(trips: DataFrame) -> DataFrame:
    """Per monthly file: rows, rows picked up before its month, rows at or after the next month."""
    start = file_month_start()
    nxt = F.add_months(F.to_date(start), 1).cast("timestamp_ntz")
    pickup = F.col(demand.PICKUP)
    return trips.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(pickup < start).alias("late_rows"),
        F.count_if(pickup >= nxt).alias("future_rows"),
        F.min(pickup).alias("earliest_pickup"),
        F.max(pickup).alias("latest_pickup"),
    )


def _exact_key(df: DataFrame, c: str):
    # Grouping folds -0.0 into 0.0; text keeps every double distinct while NaN stays equal to NaN.
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return F.col(c).cast("string").alias(c)
    return F.col(c)


def equal_rows_together(df: DataFrame, rows_per_task: int) -> DataFrame:
    """df with equal rows in the same partition, and about rows_per_task rows in each."""
    return df.repartition(max(1, -(-df.count() // rows_per_task)), *df.columns)


def repeats_per_file(trips: DataFrame) -> DataFrame:
    """Per monthly file: rows, distinct rows over all columns, and the repeats between them."""
    rows = equal_rows_together(trips.select(*[_exact_key(trips, c) for c in trips.columns]), ROWS_PER_TASK)
    copies = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    return copies.groupBy("source_file").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).withColumn("repeated", F.col("rows") - F.col("distinct_rows"))


def match_audit(arrests: DataFrame, locations: DataFrame) -> DataFrame:
    """One row of totals around arrest matching and counting, each counted from its own output."""
    matched = safety.arrest_location_match(arrests, locations)
    unmatched = safety.unmatched_arrests(arrests, locations)
    scores = safety.arrest_score(arrests, locations)
    parts = [
        arrests.agg(F.count(F.lit(1)).alias("v")).withColumn("metric", F.lit("arrests_in")),
        matched.agg(F.count(F.lit(1)).alias("v")).withColumn("metric", F.lit("matched_pairs")),
        unmatched.agg(F.count(F.lit(1)).alias("v")).withColumn("metric", F.lit("unmatched")),
        scores.agg(F.count(F.lit(1)).alias("v")).withColumn("metric", F.lit("score_rows")),
        scores.agg(F.coalesce(F.sum("score"), F.lit(0)).cast("bigint").alias("v")).withColumn(
            "metric", F.lit("score_total")),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    metrics = ["arrests_in", "matched_pairs", "unmatched", "score_rows", "score_total"]
    return stacked.groupBy().pivot("metric", metrics).agg(F.first("v")).select(
        *[F.col(m).cast("bigint").alias(m) for m in metrics]
    )

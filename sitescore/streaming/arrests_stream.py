"""Streaming arrest jobs: running daily counts against fixed locations, and key deduplication.

Arrest records land as Parquet files. State and progress live in a checkpoint
folder; results are written through idempotent upserts or an exactly-once file sink,
so restarts neither lose nor double-count records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescore import schemas
from sitescore.operators import safety
from sitescore.operators.locations import location_cells
from sitescore.sources.store import SnapshotTable
from sitescore.streaming.trips_stream import upsert

CELL_KEYS = ["lat_cell", "lon_cell", "event_time", "KY_CD"]


def arrest_file_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(schemas.ARREST_RECORDS).option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def scores_from_cells(cells: DataFrame, locations: DataFrame) -> DataFrame:
    """Arrest scores from per-(cell, day, code) counts and smallest descriptions."""
    loc = location_cells(locations)
    counts = cells.join(loc, ["lat_cell", "lon_cell"])
    dictionary = counts.where(F.col("KY_CD").isNotNull()).groupBy("KY_CD").agg(F.min("d").alias("OFNS_DESC"))
    return counts.join(dictionary, "KY_CD", "left").select(
        F.col("location_id").cast("int").alias("location_id"), "event_time",
        F.col("KY_CD").alias("crime_ky_cd"), F.col("OFNS_DESC").alias("crime_description"),
        F.col("n").cast("int").alias("score"),
    )


def run_arrest_scores(spark: SparkSession, landing_dir: str, locations: DataFrame, checkpoint_dir: str,
                      cell_table: SnapshotTable, score_table: SnapshotTable, files_per_batch: int = 1) -> DataFrame:
    """Keep daily arrest counts per location and offence current as arrest records arrive.

    State is kept per (cell, day, code): a count and the smallest description. No
    record is dropped for lateness. Each batch upserts the changed cells and rebuilds
    the (small) score table from the cell table and the fixed locations, so a code's
    description follows the smallest one seen so far.
    """
    prepared = safety.prepared_arrests(arrest_file_stream(spark, landing_dir, files_per_batch))
    state = prepared.where(F.col("lat_cell").isNotNull() & F.col("lon_cell").isNotNull()).groupBy(*CELL_KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.min("OFNS_DESC").alias("d")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        upsert(cell_table, batch, CELL_KEYS)
        score_table.replace(scores_from_cells(cell_table.read(), locations))

    q = (state.writeStream.outputMode("update").foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    q.awaitTermination()
    return score_table.read()


def run_arrest_dedup(spark: SparkSession, landing_dir: str, checkpoint_dir: str, out_dir: str,
                     files_per_batch: int = 1) -> DataFrame:
    """Emit each arrest record the first time its key arrives and never again.

    Seen keys live in checkpointed state for the life of the stream (no watermark, so
    a copy however late is still recognised); the file sink's log makes a restarted
    batch write nothing twice.
    """
    records = arrest_file_stream(spark, landing_dir, files_per_batch)
    q = (records.dropDuplicates(["ARREST_KEY"]).writeStream.format("parquet").outputMode("append")
         .option("path", out_dir).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(out_dir)

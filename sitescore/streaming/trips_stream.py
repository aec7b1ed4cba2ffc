"""Streaming trip jobs: running demand scores, exactly-once ingest and watermarked hourly counts.

Monthly trip files land in a folder as Parquet; each query reads them as a file
stream, one file per micro-batch by default, and keeps its progress and aggregation
state in a checkpoint folder, so a restarted query resumes where it stopped with no
row lost or counted twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitescore import schemas
from sitescore.functions.times import hour_start
from sitescore.operators import demand, quality
from sitescore.sources.daily import DayTable
from sitescore.sources.store import SnapshotTable, list_children, stored

KEYS = ["location_id", "event_time"]
LATE, CLOCK_FAULT = "late", "clock fault"
ZONE_HOURS = T.StructType([T.StructField("location_id", T.IntegerType()), T.StructField("hour_start", T.TimestampNTZType()),
                           T.StructField("trips", T.LongType())])
HOUR_COUNTS = T.StructType([*ZONE_HOURS, T.StructField("latest_pickup", T.TimestampNTZType())])
UNCOUNTED = T.StructType([*schemas.TRIP_RECORDS, T.StructField("reason", T.StringType())])


def trip_file_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(schemas.TRIP_RECORDS).option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def upsert(table: SnapshotTable, changed: DataFrame, keys: list[str]) -> None:
    """Replace the rows of the changed keys in a snapshot table (idempotent for a replayed batch). Null keys equal each other."""
    if table.exists():
        stored, new = table.read(), changed.select(*[F.col(k).alias(f"_{k}") for k in keys])
        same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
        merged = stored.join(new, same, "left_anti").unionByName(changed)
    else:
        merged = changed
    table.replace(merged)


def run_trip_scores(spark: SparkSession, landing_dir: str, checkpoint_dir: str, table: DayTable,
                    files_per_batch: int = 1) -> DataFrame:
    """Keep zone-hour demand scores current as trip files land; no trip is dropped for lateness.

    Update mode emits the full current state of every zone-hour a batch touched, and
    each batch upserts those rows into the score table, rewriting only their days. The query runs until the
    landed files are consumed and returns the score table.
    """
    state = demand.score_sums(demand.scored_trips(trip_file_stream(spark, landing_dir, files_per_batch)), KEYS)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(stored(demand.finish_scores(batch, KEYS), "changed-scores"), KEYS)

    q = (state.writeStream.outputMode("update").foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    q.awaitTermination()
    return table.read()


def run_trip_ingest(spark: SparkSession, landing_dir: str, checkpoint_dir: str, trips_dir: str,
                    quarantine_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Write complete trips to the trip table and incomplete ones to quarantine, each exactly once.

    Two file-sink queries share the landing folder; each sink commits files through its
    own log, so a restarted query never writes a batch twice.
    """
    marked = quality.split_complete(trip_file_stream(spark, landing_dir, files_per_batch))
    queries = []
    for status, out in ((quality.OK, trips_dir), (quality.INCOMPLETE, quarantine_dir)):
        queries.append(
            marked.where(F.col("status") == status).writeStream.format("parquet").outputMode("append")
            .option("path", out).option("checkpointLocation", f"{checkpoint_dir}/{status}")
            .trigger(availableNow=True).start()
        )
    for q in queries:
        q.awaitTermination()
    return spark.read.parquet(trips_dir).unionByName(spark.read.parquet(quarantine_dir))


BURSTS = T.StructType([T.StructField("location_id", T.IntegerType()), T.StructField("burst_start", T.TimestampNTZType()),
                       T.StructField("burst_end", T.TimestampNTZType()), T.StructField("trips", T.LongType())])


def joined_bursts(bursts: DataFrame, gap: str, keys: list[str]) -> DataFrame:
    """Bursts of equal keys joined where one starts less than gap after the end of another."""
    in_time = Window.partitionBy(*keys).orderBy("burst_start", "burst_end")
    reach = F.max("burst_end").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("burst_start") < reach + F.lit(gap).cast("interval"), 0).otherwise(1)
    return bursts.withColumn("_opens", opens).withColumn("_burst", F.sum("_opens").over(in_time)).groupBy(*keys, "_burst").agg(
        F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"), F.sum("trips").alias("trips")).drop("_burst")


def pickup_spells(trips: DataFrame, gap: str) -> DataFrame:
    """Trips of a zone added up per stretch of time as long as gap. Pickups in one stretch are less than gap apart, so they share a burst."""
    at = F.col(demand.PICKUP)
    known = trips.where(F.col("PULocationID").isNotNull() & at.isNotNull())
    return known.groupBy(F.col("PULocationID").alias("location_id"), F.window(at, gap).alias("_stretch")).agg(
        F.min(at).alias("burst_start"), F.max(at).alias("burst_end"), F.count("*").alias("trips")).drop("_stretch")


def trip_bursts(trips: DataFrame, gap: str) -> DataFrame:
    """Spells of pickups in a zone that follow each other in less than gap. Those of a day are found first, so a busy zone is spread over tasks."""
    spells = pickup_spells(trips, gap).withColumn("_day", F.to_date("burst_start"))
    return joined_bursts(joined_bursts(spells, gap, ["location_id", "_day"]).drop("_day"), gap, ["location_id"])


def run_trip_bursts(spark: SparkSession, landing_dir: str, checkpoint_dir: str, out_dir: str, gap: str = "30 minutes") -> DataFrame:
    """Each zone's bursts of trips over a stream: location_id, burst_start, burst_end and trips.

    A late trip can lengthen a stored burst or join two. Every file's bursts are joined with those stored
    after the file before it, so a file repeated after a stop gives the same rows again and no trip counts twice.
    The gap is a fixed length of time, so it can't be zero or given in months.
    """
    def bursts_of(batch_id: int) -> SnapshotTable:
        return SnapshotTable(spark, out_dir, f"batch={batch_id:09d}")

    def add_file(batch: DataFrame, batch_id: int) -> None:
        before = bursts_of(batch_id - 1).read() if batch_id else spark.createDataFrame([], BURSTS)
        bursts_of(batch_id).replace(joined_bursts(before.unionByName(trip_bursts(batch, gap)), gap, ["location_id"]))

    q = (trip_file_stream(spark, landing_dir).writeStream.foreachBatch(add_file)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    q.awaitTermination()
    batches = list_children(spark, out_dir)
    return SnapshotTable(spark, out_dir, batches[-1]).read() if batches else spark.createDataFrame([], BURSTS)


def _hour_closed(latest: str | None, lateness: str) -> Column:
    """Whether an hour ends at or before the clock, which stands ``lateness`` before the latest pickup."""
    clock = F.lit(latest).cast("timestamp_ntz") - F.lit(lateness).cast("interval")
    return F.coalesce(F.col("hour_start") + F.expr("INTERVAL 1 HOUR") <= clock, F.lit(False))


def _latest_pickup(hours: DataFrame) -> str | None:
    # The hour of the latest pickup is never closed, so the hours at hand always include it.
    return hours.agg(F.max("latest_pickup").cast("string")).first()[0]


def _read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The rows of all batches. A batch written again after a stop counts once."""
    batches = [SnapshotTable(spark, folder, b).committed_snapshots() for b in list_children(spark, folder)]
    paths = [snapshots[-1] for snapshots in batches if snapshots]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def uncounted_trips(spark: SparkSession, out_dir: str) -> DataFrame:
    """The trips that run_hourly_window_counts left out of every hour, with the reason: late or clock fault."""
    return _read_batches(spark, f"{out_dir}/uncounted", UNCOUNTED)


def run_hourly_window_counts(spark: SparkSession, landing_dir: str, checkpoint_dir: str, out_dir: str,
                             lateness: str = "2 hours") -> DataFrame:
    """Trips per pickup zone and clock hour, each hour closed once the clock passes its end.

    After each file the clock stands at the latest pickup so far, minus ``lateness``. Trips
    whose hour had closed before their file began are late. Pickups after their file's month are
    clock faults; they don't move the clock, so one far-future time cannot close every open hour
    at once. Both go to ``uncounted`` in out_dir with the reason; all other trips count, null zones
    as a group of their own.

    Each file adds the hours that it closes to ``closed``. Hours still open after the last file are
    returned with them, and a later run goes on counting them. Every batch starts from the counts of
    the one before, so a batch repeated after a stop gives the same rows again.
    """
    def counts_of(batch_id: int) -> SnapshotTable:
        return SnapshotTable(spark, f"{out_dir}/counts", f"batch={batch_id:09d}")

    def count_file(batch: DataFrame, batch_id: int) -> None:
        before = counts_of(batch_id - 1).read() if batch_id else spark.createDataFrame([], HOUR_COUNTS)
        closed_before = _hour_closed(_latest_pickup(before), lateness)
        reason = F.when(~quality.by_end_of_file_month(), CLOCK_FAULT).when(closed_before, LATE)
        trips = batch.withColumn("hour_start", hour_start(demand.PICKUP)).withColumn("reason", reason)
        new = trips.where(F.col("reason").isNull()).select(
            F.col("PULocationID").alias("location_id"), "hour_start", F.lit(1).cast("long").alias("trips"),
            F.col(demand.PICKUP).alias("latest_pickup"))
        counts = counts_of(batch_id).replace(
            before.where(~closed_before).unionByName(new).groupBy("location_id", "hour_start")
            .agg(F.sum("trips").alias("trips"), F.max("latest_pickup").alias("latest_pickup")))
        SnapshotTable(spark, f"{out_dir}/closed", f"batch={batch_id:09d}").replace(
            counts.where(_hour_closed(_latest_pickup(counts), lateness)).drop("latest_pickup"))
        SnapshotTable(spark, f"{out_dir}/uncounted", f"batch={batch_id:09d}").replace(
            trips.where(F.col("reason").isNotNull()).drop("hour_start"))

    q = (trip_file_stream(spark, landing_dir).writeStream.foreachBatch(count_file)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    q.awaitTermination()
    closed = _read_batches(spark, f"{out_dir}/closed", ZONE_HOURS)
    batches = list_children(spark, f"{out_dir}/counts")
    if not batches:
        return closed
    last = SnapshotTable(spark, f"{out_dir}/counts", batches[-1]).read()
    return closed.unionByName(last.where(~_hour_closed(_latest_pickup(last), lateness)).drop("latest_pickup"))

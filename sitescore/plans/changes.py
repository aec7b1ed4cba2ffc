"""Trip scores brought up to date file by file, with a list of the rows that each file changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescore import schemas
from sitescore.operators import demand
from sitescore.sources.daily import DayTable
from sitescore.sources.store import new_run_id, stored

KEYS = ["location_id", "event_time"]


class ScoreChanges:
    """Applies files of trips, in any order, to stored sums per zone and hour.

    Sums are exact whole numbers, so scores after any number of files are those of all trips at once. A file's
    sums and changes become visible in one step, together with the note that it has been applied. A file that is
    delivered again changes nothing, and one that stopped midway is applied anew.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.sums = DayTable(spark, root, "sums", demand.SUMS)

    def scores(self) -> DataFrame:
        """The current trip scores."""
        return demand.finish_scores(self.sums.read(), KEYS)

    def apply(self, trips: DataFrame, source_file: str) -> None:
        if source_file in self.sums.applied():
            return
        new = stored(demand.score_sums(demand.scored_trips(trips), KEYS), "new-sums")
        days = self.sums.days_of(new)
        both = self.sums.read(days).withColumn("_new", F.lit(0)).unionByName(new.withColumn("_new", F.lit(1)))
        sums = [F.sum(c).alias(c) for c in new.columns if c not in KEYS]
        merged = stored(both.groupBy(*KEYS).agg(*sums, F.min("_new").alias("_inserted"), F.max("_new").alias("_changed")), "merged-sums")
        changes = merged.where("_changed = 1")
        path = f"{self.root}/changes/{new_run_id()}"
        demand.finish_scores(changes, [*KEYS, "_inserted"]).withColumn("change", F.when(F.col("_inserted") == 1, "insert").otherwise("update")).drop("_inserted").write.parquet(path)
        self.sums.replace_days(merged, days, source_file, path)

    def changes(self) -> DataFrame:
        """Every row that each applied file added or changed, with its values after that file."""
        columns = ["source_file", *KEYS, "change", *[c for c in schemas.TRIP_SCORES.fieldNames() if c not in KEYS]]
        files = self.sums.applied()
        if not files:
            none = self.spark.createDataFrame([], schemas.TRIP_SCORES)
            return none.withColumns({"source_file": F.lit(""), "change": F.lit("")}).select(columns)
        # one short entry per file
        names = F.create_map(*[F.lit(x) for name, path in files.items() for x in (path.rsplit("/", 1)[1], name)])
        folder = F.element_at(F.split(F.input_file_name(), "/"), -2)
        return self.spark.read.parquet(*files.values()).withColumn("source_file", names[folder]).select(columns)

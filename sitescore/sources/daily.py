"""A stored table kept by day, of which a change rewrites only the days it touches.

Each change writes its days to a new folder and then a new log: for every day the folder that holds
it now, and for every applied source what it left behind. Readers follow the latest committed log, so a change is
seen whole or not at all, together with the note that its source has been applied.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitescore.sources.store import SnapshotTable, list_children, new_run_id

_LOG = "days map<string,string>, applied map<string,string>"
NO_DAY = "none"


class DayTable:
    """Rows of one schema, by the day of their column time; rows without a time have a folder of their own."""

    def __init__(self, spark: SparkSession, root: str, name: str, schema: T.StructType, time: str = "event_time"):
        self.spark, self.path, self.schema, self.time = spark, f"{root.rstrip('/')}/{name}", schema, time
        self.log = SnapshotTable(spark, self.path, "log")

    def _state(self) -> tuple[dict[str, str], dict[str, str]]:
        if not self.log.exists():
            return {}, {}
        row = self.log.read().first()
        return dict(row.days), dict(row.applied)

    def with_day(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("_day", F.coalesce(F.to_date(self.time).cast("string"), F.lit(NO_DAY)))

    def days_of(self, rows: DataFrame) -> list[str]:
        """The days of rows: one short text each, however many rows there are."""
        return sorted(r[0] for r in self.with_day(rows).select("_day").distinct().collect())

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """All rows, or those of some days."""
        stored, _ = self._state()
        paths = [f"{self.path}/{stored[d]}/_day={d}" for d in (stored if days is None else days) if d in stored]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def applied(self) -> dict[str, str]:
        """What each applied source left behind, by its name."""
        return self._state()[1]

    def replace_days(self, rows: DataFrame, days: Iterable[str], source: str | None = None, left: str = "") -> None:
        """Make rows the whole content of days, and note source as applied."""
        stored, applied = self._state()
        folder = f"days/{new_run_id()}"
        self.with_day(rows.select(self.schema.fieldNames())).repartition("_day").write.partitionBy("_day").parquet(f"{self.path}/{folder}")
        written = {c.removeprefix("_day=") for c in list_children(self.spark, f"{self.path}/{folder}")}
        stored = {d: f for d, f in stored.items() if d not in set(days)} | {d: folder for d in days if d in written}
        applied |= {source: left} if source is not None else {}
        self.log.replace(self.spark.createDataFrame([(stored, applied)], _LOG).coalesce(1))

    def upsert(self, changed: DataFrame, keys: list[str]) -> None:
        """Replace the rows with the keys of changed, and add those with new keys. Null keys equal each other."""
        days = self.days_of(changed)
        same = F.lit(True)
        for k in keys:
            same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
        kept = self.read(days).join(changed.select(*[F.col(k).alias(f"_{k}") for k in keys]), same, "left_anti")
        self.replace_days(kept.unionByName(changed.select(kept.columns)), days)

    def unused_folders(self) -> list[str]:
        """Folders that no day is read from any more. They may be removed once no reader of an earlier log is left."""
        used = set(self._state()[0].values())
        return [f"{self.path}/days/{f}" for f in list_children(self.spark, f"{self.path}/days") if f"days/{f}" not in used]

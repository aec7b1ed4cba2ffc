"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sitescore.sources.store import scratch_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """df written once under ``spark.checkpoint.dir`` and read back: no later step computes it
    again, and a lost executor takes none of it along."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

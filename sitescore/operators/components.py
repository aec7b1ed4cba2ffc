"""Connected components of a graph of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescore.sources.store import scratch_dir


def _stored(df: DataFrame) -> DataFrame:
    path = scratch_dir(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Edges (a, b) with the smallest of a and all its b as low. A sum by node, then a join, so a
    node with very many edges is pre-aggregated and its join can be split."""
    low = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return edges.join(low, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """For edges (a, b) of long ids: node and component, its smallest reachable node. Nodes that are
    the smallest of their component are left out, and so are edges with a null or to themselves.

    Each round hangs every node's larger neighbours, then its smaller ones, on the smallest node
    near it, until nothing moves and each component is a star. Distances shrink by a factor each
    round, so even a long chain takes few rounds.
    """
    edges = _stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _stored(_to_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        smaller = _to_smallest(larger)
        edges = _stored(
            smaller.select("a", F.col("low").alias("b")).unionAll(smaller.select(F.col("b").alias("a"), F.col("low").alias("b")))
            .filter("a <> b").distinct()
        )

"""Iterative graph algorithms as DataFrame joins and aggregations.

Both algorithms iterate joins of a small vertex table against an edge table. Lineage
is cut every few rounds with ``checkpoint()`` (reliable, in ``spark.checkpoint.dir``),
so plans stay short and a lost executor recomputes at most a few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitescore.operators.components import connected_components

CHECKPOINT_EVERY = 5


def ensure_checkpoint_dir(df: DataFrame) -> None:
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        configured = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("spark.checkpoint.dir is not set; iterative jobs checkpoint there")
        sc.setCheckpointDir(configured)


# ---------------------------------------------------------------- PageRank

def flow_edges(trips: DataFrame) -> DataFrame:
    """Weighted edges pickup zone → drop-off zone: trips with both zones, repeats counted."""
    return (
        trips.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
        .groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-11,
                      max_iter: int = 400, rounds_per_job: int = 10) -> DataFrame:
    """Stationary rank of every node of a weighted directed graph (src, dst, w).

    r(v) = (1 - d) / N + d * (sum_u r(u) w(u, v) / W(u) + sum_{dangling u} r(u) / N),
    iterated until the L1 change over a block of rounds is below ``tol``; ranks sum to 1.

    Ranks always sum to 1, so the dangling mass of a round is 1 minus what the edges
    carried; it is spread evenly with a sum over the node table (one row per node).
    ``rounds_per_job`` rounds are chained lazily and then checkpointed, which keeps
    plans short and the number of Spark jobs small.
    """
    ensure_checkpoint_dir(edges)
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = nodes.checkpoint()
    n = nodes.count()
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_weight"))
    norm = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p")).checkpoint()
    ranks = nodes.withColumn("r", F.lit(1.0 / n)).checkpoint()
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    done = 0
    while done < max_iter:
        new = ranks
        for _ in range(rounds_per_job):
            contrib = new.join(norm, new.node == norm.src).groupBy(F.col("dst").alias("node")).agg(
                F.sum(F.col("r") * F.col("p")).alias("c")
            )
            carried = nodes.join(contrib, "node", "left").select("node", F.coalesce("c", F.lit(0.0)).alias("c"))
            new = carried.select(
                "node",
                (F.lit((1.0 - damping) / n) + F.lit(damping) * F.col("c")
                 + F.lit(damping / n) * (F.lit(1.0) - F.sum("c").over(everything))).alias("r"),
            )
        new = new.checkpoint()
        done += rounds_per_job
        delta = new.join(ranks.withColumnRenamed("r", "old"), "node").agg(
            F.sum(F.abs(F.col("r") - F.col("old")))
        ).first()[0]
        ranks = new
        if delta is None or delta < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {delta} after {done} rounds; allow more rounds or a larger tolerance")
    total = ranks.agg(F.sum("r")).first()[0]
    return ranks.select(F.col("node").cast("int").alias("location_id"), (F.col("r") / F.lit(total)).alias("rank"))


# ---------------------------------------------------------------- connected components

NEIGHBOURS = [(dy, dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1) if (dy, dx) != (0, 0)]
# Cell ids that sort like (lat_cell, lon_cell): lon cells lie within +-1,800,000.
LON_SPAN = 4_000_000
LON_SHIFT = 2_000_000


def cell_id(lat_cell, lon_cell):
    """A bigint that orders cells by lat_cell, then lon_cell."""
    return lat_cell.cast("bigint") * F.lit(LON_SPAN) + (lon_cell.cast("bigint") + F.lit(LON_SHIFT))


def touching_components(cells: DataFrame) -> DataFrame:
    """Connected groups of grid cells (lat_cell, lon_cell) under 8-neighbour touching.

    Returns each cell with component_lat, component_lon (the smallest cell of its
    group by lat, then lon) and component_cells. Each cell probes its at most 8
    neighbours, so the edge table is linear in the cells.
    """
    ensure_checkpoint_dir(cells)
    v = cells.select("lat_cell", "lon_cell", cell_id(F.col("lat_cell"), F.col("lon_cell")).alias("id")).checkpoint()
    offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy, dx in NEIGHBOURS])
    probes = v.select("id", "lat_cell", "lon_cell", F.explode(offsets).alias("o")).select(
        "id", cell_id(F.col("lat_cell") + F.col("o.dy"), F.col("lon_cell") + F.col("o.dx")).alias("nid")
    )
    edges = probes.join(v.select(F.col("id").alias("nid")), "nid").select(F.col("id").alias("a"), F.col("nid").alias("b"))
    labels = v.join(connected_components(edges).withColumnRenamed("node", "id"), "id", "left").select(
        "id", F.coalesce("component", "id").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_cells"))
    roots = v.select(F.col("id").alias("label"), F.col("lat_cell").alias("component_lat"),
                     F.col("lon_cell").alias("component_lon"))
    return (
        v.join(labels, "id").join(sizes, "label").join(roots, "label")
        .select("lat_cell", "lon_cell", "component_lat", "component_lon", "component_cells")
    )

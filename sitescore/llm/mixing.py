"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected in the mix target / source size times. The expected
copies are summed up along the source, one random offset is added, and a document is emitted
once for each whole number that the running sum crosses at it. Documents stand in order of
size, so large and small ones are taken in proportion and the words taken differ from the
target by about one document at most.

The running sum needs no window over a source: documents are range-partitioned by source and
size, and each range only has to know how many documents of its sources earlier ranges hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitescore.llm.stored import stored
from sitescore.llm.words import WORD
from sitescore.plans.joins import broadcast_if_small

#: Weights of the sources in order of name, repeating.
WEIGHTS = (1, 2, 3)
#: No source, and no document, enters the mix more often than this.
MAX_COPIES = 3
#: Random offsets tried for each source; the one whose mix has a size nearest the target is used.
DRAWS = 32


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """The words to take from each source: sizes (source, source_size) with target added.

    The sources share the sum of all sizes by weight. One that would get over max_copies times
    its size gets just that, and the others share the rest by weight. With sources in order of
    size over weight, those that meet their limit come first, so running sums find the share of
    the others.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights) + 1)
    before = Window.orderBy("limit_per_weight", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    limit = F.col("source_size") * float(max_copies)
    ranked = (
        sizes.withColumn("weight", weight.cast("double")).withColumn("limit_per_weight", limit / F.col("weight"))
        .withColumn("share", (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
                    / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    )
    # the first source whose limit isn't met sets the share for it and all after it; their own would be lower
    share = F.max(F.when(F.col("limit_per_weight") >= F.col("share"), F.col("share"))).over(everything)
    return ranked.withColumn("share", share).select("source", "source_size", F.least(limit, F.coalesce(F.col("weight") * F.col("share"), limit)).alias("target"))


def mix(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", source: str = "source", keep: list[str] | None = None,
        weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 0) -> DataFrame:
    """How often each document enters the mix.

    Returns the columns in keep (default: all) with size (words in the text, 0 for null),
    source_size, target (of the source) and copies; input columns of these names are replaced.
    Null sources are one source, last in order. Repeated rows count as documents of their own.
    Equal seeds give equal mixes.
    """
    names = [c for c in keep or docs.columns if c not in ("size", "source_size", "target", "copies")]
    plain = {n: f"c{i}" for i, n in enumerate(names)}  # so that no input column has the name of a step here
    rows = docs.select(*[F.col(n).alias(c) for n, c in plain.items()], F.col(source).alias("_source"), word_count(F.col(text)).alias("size"), F.xxhash64(doc_id).alias("_tie"))
    ranked = stored(
        rows.repartitionByRange(F.asc_nulls_last("_source"), "size", "_tie").sortWithinPartitions(F.asc_nulls_last("_source"), "size", "_tie")
        .withColumn("_at", F.monotonically_increasing_id()),
        "mix",
    )
    # one row for each range and source in it
    ranges = stored(ranked.groupBy(F.expr("_at div 8589934592").alias("_range"), "_source").agg(F.min("_at").alias("first"), F.count("*").alias("docs"), F.sum("size").alias("words")), "mix-ranges")
    targets = source_targets(ranges.groupBy(F.col("_source").alias("source")).agg(F.sum("words").alias("source_size")), weights, max_copies)
    earlier = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        ranges.withColumn("before", F.coalesce(F.sum("docs").over(earlier), F.lit(0)))
        .join(targets, F.col("_source").eqNullSafe(F.col("source"))).select("_range", F.col("_source").alias("_of"), "first", "before", "source_size", "target")
    )
    expected = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_copies)))).otherwise(0.0)
    placed = (
        ranked.withColumn("_r", F.expr("_at div 8589934592"))
        .join(broadcast_if_small(stored(ranges, "mix-offsets")), (F.col("_r") == F.col("_range")) & F.col("_source").eqNullSafe(F.col("_of")))
        .withColumns({"_expected": expected, "_n": F.col("before") + F.col("_at") - F.col("first")})
    )

    def copies(offset: Column) -> Column:
        crossed = lambda n: F.floor(n * F.col("_expected") + offset)
        return F.least(crossed(F.col("_n") + 1) - crossed(F.col("_n")), F.lit(max_copies)).cast("int")

    drawn = F.pmod(F.xxhash64(F.lit(seed), "_source"), F.lit(2**20)) / 2**20
    draws = [F.pmod(drawn + i / DRAWS, F.lit(1.0)) for i in range(DRAWS)]
    off_target = lambda d: F.abs(F.sum(F.col("size") * copies(d)) - F.first("target"))
    best = placed.groupBy("_source").agg(F.array(*map(off_target, draws)).alias("off")).select(
        F.col("_source").alias("_of_offset"), F.get(F.array(*draws), (F.array_position("off", F.array_min("off")) - 1).cast("int")).alias("_offset"))
    return (
        placed.join(broadcast_if_small(stored(best, "mix-draws")), F.col("_source").eqNullSafe(F.col("_of_offset")))
        .withColumn("copies", copies(F.col("_offset"))).select(*[F.col(c).alias(n) for n, c in plain.items()], "size", "source_size", "target", "copies")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as :func:`mix` says, with the columns of docs."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    given = {k: options.pop(k, k) for k in ("text", "doc_id", "source")}
    plain = mix(docs.toDF(*names), **{k: names[docs.columns.index(v)] for k, v in given.items()}, **options)
    return plain.filter("copies > 0").select(*names, F.explode(F.sequence(F.lit(1), F.col("copies")))).select(names).toDF(*docs.columns)

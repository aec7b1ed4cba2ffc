"""Hard negatives by inner product, found without scoring every pair.

Vectors are put in buckets of similar length, longest first. In a bucket, a score turns into a
smallest cosine between the two directions. That limits each single coordinate of the other
direction to a range around the anchor's own value times that cosine. A bucket keeps every
coordinate's values sorted, so a range is a slice of a list. The slices of the anchor's largest
coordinates are intersected, and only vectors in all of them are scored exactly.

Vectors and anchors meet as tiles of bounded size. Vectors are dealt to ranges by length and anchors
to groups by the length they need, so a group skips the ranges whose vectors are all too short.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitescore.llm.stored import stored
from sitescore.plans.joins import broadcast_if_small

#: Vectors in a bucket, vectors in a range, and anchors in a group.
BUCKET, RANGE, GROUP = 2048, 8192, 4096
#: Lengths in one range differ by this factor at most.
STEP = 1.25
#: Coordinates whose ranges are intersected.
FOCUS = 6


class Bucket:
    """Vectors of similar length with the sorted values of each coordinate of their directions."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, labels: np.ndarray):
        self.ids, self.vectors, self.labels = ids, vectors, labels
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        self.longest = lengths.max()
        directions = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(directions, axis=0, kind="stable")
        self.sorted = np.take_along_axis(directions, self.order, axis=0)

    def candidates(self, anchor: np.ndarray, lowest: float) -> np.ndarray | slice:
        """The vectors that may score lowest or more with the anchor; a few more are among them."""
        length = np.sqrt(anchor @ anchor)
        if lowest <= 0 or not length:
            return slice(None)  # a shorter vector may then score as much as a longer one
        cosine = lowest / (length * self.longest)
        if cosine > 1 + 1e-9:
            return np.zeros(0, np.int64)
        cosine = min(cosine, 1.0)
        focus = np.argsort(-np.abs(anchor), kind="stable")[:FOCUS]
        found, slices = None, []
        for f in focus:
            own = anchor[f] / length
            middle, reach = own * cosine, np.sqrt(max(0.0, (1 - cosine**2) * (1 - own**2)))
            # the range is where the angle to the anchor can still be small enough; past the anchor's own value it is open to the end
            low = middle - reach if own > -cosine else -1.0
            high = middle + reach if own < cosine else 1.0
            a, b = np.searchsorted(self.sorted[:, f], [low - 1e-9, high + 1e-9])
            slices.append((b - a, f, a, b))
        for n, f, a, b in sorted(slices):
            if n == len(self.ids):
                break  # the other ranges hold everything too
            inside = self.order[a:b, f]
            if found is None:
                found = inside
            else:
                mask = np.zeros(len(self.ids), bool)
                mask[inside] = True
                found = found[mask[found]]
        # picking out most of a bucket takes longer than scoring all of it
        return slice(None) if found is None or 2 * len(found) > len(self.ids) else found


def buckets_of(ids: np.ndarray, vectors: np.ndarray, labels: np.ndarray) -> list[Bucket]:
    order = np.argsort(-(vectors * vectors).sum(axis=1), kind="stable")
    return [Bucket(ids[at], vectors[at], labels[at]) for at in (order[i : i + BUCKET] for i in range(0, len(order), BUCKET))]


def best_between(buckets: list[Bucket], anchor: np.ndarray, wanted, bounds: list[tuple[float, float]], k: int) -> list[list[tuple]]:
    """For each (lowest, highest) of bounds, the k best (score, id) between the two, ties to the smaller id.

    wanted takes arrays of ids and labels and tells which rows count.
    """
    best: list[list[tuple]] = [[] for _ in bounds]
    for bucket in buckets:
        # a full list only takes scores as high as its last one
        open_ = [max(low, b[-1][0]) if len(b) == k else low for (low, high), b in zip(bounds, best) if low <= high]
        if not open_:
            break
        near = bucket.candidates(anchor, min(open_))
        ids, scores = bucket.ids[near], bucket.vectors[near] @ anchor
        right = wanted(ids, bucket.labels[near]) & (scores >= min(open_))
        ids, scores = ids[right], scores[right]
        for i, (low, high) in enumerate(bounds):
            fits = np.flatnonzero((scores >= low) & (scores <= high))
            if len(fits) > k:
                fits = fits[scores[fits] >= np.partition(scores[fits], len(fits) - k)[len(fits) - k]]
            best[i] = sorted([*best[i], *zip(scores[fits].tolist(), ids[fits].tolist())], key=lambda x: (-x[0], x[1]))[:k]
    return best


def _length_step(length) -> Column:
    return F.when(length > 0, F.floor(F.log(length) / float(np.log(STEP)))).otherwise(-10_000)


def _tiles(rows: DataFrame, anchors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides with the tiles in which they meet. Rows have part, d, id and length; anchors have need, the smallest length that can matter to them."""
    def dealt(side: DataFrame, length: str, most: int, edge, name: str) -> tuple[DataFrame, DataFrame]:
        side = side.withColumn("step", _length_step(F.col(length)))
        sizes = side.groupBy("part", "d", "step").agg(F.ceil(F.count("*") / most).cast("int").alias("n"), edge(length).alias(length))
        sizes = stored(sizes, "tile-sizes")
        keys = ["part", "d", "step"]
        side = side.join(broadcast_if_small(sizes.drop(length)), keys).withColumn(name, F.struct("step", F.pmod(F.xxhash64("id"), F.col("n")).cast("int").alias("i")))
        all_of = F.transform(F.sequence(F.lit(0), F.col("n") - 1), lambda i: F.struct("step", i.alias("i")))
        return side.drop("step", "n"), sizes.select("part", "d", length, F.explode(all_of).alias(name))

    anchors = anchors.select(*[F.col(c).alias(c) for c in anchors.columns])  # columns of their own, as both sides come from one table
    rows, ranges = dealt(rows, "length", RANGE, F.max, "r")
    anchors, groups = dealt(anchors, "need", GROUP, F.min, "g")
    met = stored(ranges.join(groups, ["part", "d"]).filter(F.col("length") >= F.col("need") * (1 - 1e-9)).select("part", "d", "r", "g"), "tiles")
    return rows.join(broadcast_if_small(met), ["part", "d", "r"]), anchors.join(broadcast_if_small(met), ["part", "d", "g"])


def _numbers(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    flat = table.column("v").combine_chunks().flatten().to_numpy()
    return table.column("id").to_numpy(), flat.reshape(len(table), -1).astype(np.float64), table.column("label").to_numpy()


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, between: tuple[int, int] = (80, 100),
                   vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor, its best rows of the same label, and for each of these the best rows of other labels
    whose score lies between the two percentages of the positive's own score.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score. The score is the
    inner product with the anchor; higher ones come first, ties by the smaller id. vector holds integers, as
    :func:`sitescore.llm.topk.whole_steps` gives them. Rows with a null id, label or vector take no part,
    nor do anchors without a positive or a negative. Of rows that share an id, the one with the smallest label and vector
    counts. Vectors of different lengths aren't compared. Scores are exact while they are below 2**53.
    """
    given = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<long>").alias("v"), is_anchor.alias("anchor"))
    rows = given.dropna(subset=["id", "label", "v"]).filter(F.size("v") > 0).groupBy("id").agg(F.min(F.struct("label", "v", "anchor")).alias("x")).select("id", "x.*")
    square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    rows = stored(rows.select("*", F.size("v").alias("d"), F.sqrt(square).alias("length")), "vectors")
    anchors = rows.filter("anchor")
    keys = ("part", "d", "r", "g")

    def own_label(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            buckets = buckets_of(*_numbers(left))
            for me, anchor, _ in zip(*_numbers(right)):
                best, = best_between(buckets, anchor, lambda ids, labels: ids != me, [(-np.inf, np.inf)], positives)
                found += [(me, i, s) for s, i in best]
        return pa.table([pa.array([int(f[i]) for f in found], pa.int64()) for i in range(3)], names=["id", "positive_id", "positive_score"])

    index, asked = _tiles(rows.drop("anchor").withColumn("part", F.col("label")), anchors.select("id", "label", "v", "d", F.col("label").alias("part"), F.lit(0.0).alias("need")))
    best = index.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(own_label, "id long, positive_id long, positive_score long")
    order = Window.partitionBy("id").orderBy(F.desc("positive_score"), "positive_id")
    pairs = best.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= positives)
    # a handful of positives for each anchor
    pairs = pairs.groupBy("id").agg(F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("positive_scores"))
    lowest, highest = between

    def other_labels(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            buckets = buckets_of(*_numbers(left))
            known = zip(right.column("positive_ids").to_pylist(), right.column("positive_scores").to_pylist())
            for me, anchor, own, (ids_, scores_) in zip(*_numbers(right), known):
                bounds = [(-(-lowest * s // 100), highest * s // 100) for s in scores_]
                best = best_between(buckets, anchor, lambda ids, labels: labels != own, bounds, negatives)
                found += [(me, p, i, ps, s) for p, ps, some in zip(ids_, scores_, best) for s, i in some]
        return pa.table([pa.array([int(f[i]) for f in found], pa.int64()) for i in range(5)], names=names)

    names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
    need = F.greatest(F.array_min("positive_scores") * lowest / 100 / F.greatest("length", F.lit(1e-300)), F.lit(0.0))
    asked = stored(anchors.join(pairs, "id"), "positives").select("id", "label", "v", "d", "positive_ids", "positive_scores", F.lit(0).alias("part"), need.alias("need"))
    index, asked = _tiles(rows.drop("anchor").withColumn("part", F.lit(0)), asked)
    best = index.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(other_labels, ", ".join(f"{n} long" for n in names))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives).select("anchor_id", "positive_id", "rank", *names[2:])

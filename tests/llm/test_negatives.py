"""Hard negatives against a brute-force search over made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitescore.llm import negatives


def brute_force(rows, anchors, positives=5, kept=5):
    out = []
    for a in anchors:
        if a not in rows:
            continue
        label, vector = rows[a]
        scores = sorted((-int(np.dot(v, vector)), i, own) for i, (own, v) in rows.items() if i != a)
        for ps, p in [(-s, i) for s, i, own in scores if own == label][:positives]:
            fits = [(-s, i) for s, i, own in scores if own != label and 80 * ps <= -100 * s <= 100 * ps][:kept]
            out += [(a, p, n + 1, i, ps, s) for n, (s, i) in enumerate(fits)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(4, 8)) * 30
    made = {i: (int(draw.integers(0, 3)), (centres[i % 4] + draw.normal(size=8) * 12 * (1 + i % 5)).astype(int).tolist()) for i in range(600)}
    made[700] = made[701] = made[100]  # ties
    made[702] = (1, [0] * 8)
    made[800] = (9, made[3][1])  # alone with its label
    return made


def test_equals_brute_force(spark, rows, monkeypatch):
    for name, value in (("BUCKET", 16), ("RANGE", 60), ("GROUP", 4)):
        monkeypatch.setattr(negatives, name, value)
    odd = [(900, None, [1] * 8), (1000, 1, None), (None, 1, [1] * 8), (100, *rows[100])]
    table = spark.createDataFrame([*((i, *r) for i, r in rows.items()), *odd], "vec_id long, label int, embedding array<int>").withColumn("id", F.lit("x"))
    got = sorted(tuple(r) for r in negatives.hard_negatives(table, F.col("vec_id") % 100 == 0).collect())
    assert got == brute_force(rows, range(0, 1100, 100)) and len(got) > 50
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") % 100 == 0).isEmpty()


def test_candidates_lose_nothing_and_skip_most_of_clustered_vectors():
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(40, 16))
    centres *= 4 / np.linalg.norm(centres, axis=1)[:, None]
    vectors = np.floor(256 * (centres[np.arange(2000) % 40] + draw.normal(size=(2000, 16)) * 0.05))
    bucket, looked_at = negatives.Bucket(np.arange(2000), vectors, np.zeros(2000)), 0
    for anchor in vectors[:200]:
        scores = vectors @ anchor
        for share in (0.5, 0.8, 0.95, 1.0, 1.01):
            near = np.arange(2000)[bucket.candidates(anchor, share * scores.max())]
            assert set(np.flatnonzero(scores >= share * scores.max())) <= set(near.tolist())
            looked_at += len(near) if share == 0.95 else 0
    assert looked_at < 0.2 * 200 * 2000

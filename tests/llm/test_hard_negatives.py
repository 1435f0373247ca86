"""Hard negatives against a search through all pairs, on made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from gridcast.llm import hardneg

SCHEMA = "id long, label int, vector array<float>, score string"


def expected(rows: list[tuple], every: int) -> list[tuple]:
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, label, v in whole:
        if i % every:
            continue
        near = sorted((-sum(a * b for a, b in zip(v, w, strict=False)), j, other) for j, other, w in whole if j != i)
        for s, j, _ in [n for n in near if n[2] == label][:5]:
            fit = [n for n in near if n[2] != label and -30 * s <= -100 * n[0] <= -90 * s][:10]
            out += [(i, j, rank, n[1], -s, -n[0]) for rank, n in enumerate(fit, 1)]
    return sorted(out)


def made_up(count: int, size: int, seed: int) -> list[tuple]:
    """Clustered vectors, with a large group of equal ones."""
    rng = random.Random(seed)
    centres = [[float(np.float32(rng.gauss(0, 1))) for _ in range(size)] for _ in range(5)]
    return [(i, i % 4, centres[0] if i % 3 == 0 else [float(np.float32(c + rng.gauss(0, 0.7))) for c in centres[i % 5]], "") for i in range(count)]


def found(spark, rows: list[tuple], every: int) -> list[tuple]:
    return sorted(tuple(r) for r in hardneg.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % every == 0).collect())


def test_same_as_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hardneg, "ANCHOR_BYTES", 600)  # several passes
    rows = made_up(700, 8, 2)
    assert found(spark, rows, 50) == expected(rows, 50)


def test_odd_rows(spark):
    rows = made_up(40, 3, 3) + [
        (None, 1, [1.0, 2.0, 3.0], ""), (100, None, [1.0, 2.0, 3.0], ""), (110, 1, None, ""), (120, 1, [1.0, None, 0.0], ""),
        (130, 1, [float("nan"), 0.0, 0.0], ""), (140, 1, [float("inf"), 0.0, 0.0], ""), (150, 2, [], ""), (160, 2, [0.0, 0.0, 0.0], ""), (170, 3, [2.0], ""),
    ]
    assert found(spark, rows, 10) == expected(rows, 10)
    assert found(spark, [], 10) == []
    assert found(spark, rows[1:2], 10) == []


def test_bounds_hold_for_every_pair():
    rng = np.random.default_rng(4)
    vectors = np.floor(rng.normal(size=(600, 6)) * rng.choice([1, 300], (600, 1)))
    anchors, block = vectors[:100], vectors[100:]
    references = hardneg.reference_directions(vectors)
    angles, norms = hardneg._angles(anchors, references)
    for start in range(0, 500, 10):
        own = block[start : start + 10]
        theirs, lengths = hardneg._angles(own, references)
        low, high = hardneg.score_bounds(angles, norms, theirs.min(0), theirs.max(0), lengths.min(), lengths.max())
        exact = hardneg.scores(anchors, own)
        assert (low[:, None] <= exact).all() and (exact <= high[:, None]).all()


def test_large_scores_stay_exact():
    big = np.array([[2**30 + 1, 3]], float)
    assert hardneg.scores(big, big)[0, 0] == (2**30 + 1) ** 2 + 9

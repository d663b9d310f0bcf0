"""Hard negatives against a plain search over all rows, on vectors made up for these tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigil.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, block string, rank string"


def brute_force(rows, positives=5, negatives=10):
    usable = {}
    for i, v, label, *_ in rows:
        if i is None or v is None or label is None or any(x is None or not math.isfinite(x) for x in v):
            continue
        usable[i] = (label, [math.floor(256 * float(np.float32(x))) for x in v])
    out = set()
    for a, (label, vector) in usable.items():
        if a % 10:
            continue
        scores = {i: sum(x * y for x, y in zip(v, vector)) for i, (_, v) in usable.items()}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if usable[i][0] == label and i != a][:positives]:
            found = [i for i in order if usable[i][0] != label and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            out |= {(a, p, k, i, scores[p], scores[i]) for k, i in enumerate(found[:negatives], 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(3, 13))
    out = [(i, (centres[i % 3] + rng.normal(size=13)).tolist(), int(rng.integers(0, 3)), "x", "y") for i in range(400)]
    out += [(400 + i, out[1][1], i % 3, "x", "y") for i in range(60)]
    out += [out[10], out[11], (500, None, 1, "x", "y"), (510, [1.0, None], 1, "x", "y"), (520, [float("nan")], 1, "x", "y"),
            (530, [float("inf")] * 13, 1, "x", "y"), (540, [0.5] * 13, None, "x", "y"), (None, [0.5] * 13, 1, "x", "y"),
            (550, [], 2, "x", "y"), (560, [3.0, -900.25], 0, "x", "y")]
    return out


@pytest.mark.parametrize("block", [4096, 50])
def test_negatives_match_brute_force(spark, rows, block, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS", block // 4)
    table = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found)) > 1000
    assert set(map(tuple, found)) == brute_force(rows)


def test_no_rows_give_no_negatives(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).count() == 0


def test_table_scores_are_inner_products():
    rng = np.random.default_rng(2)
    for size in (1, 300, 2 ** 25):
        anchors, vectors = rng.integers(-size, size, (7, 24)), rng.integers(-size, size, (30, 24))
        scores = hard_negatives.table_scores(anchors, hard_negatives.bit_planes(vectors))
        assert (scores == anchors @ vectors.T).all()

"""The per-record GP likelihood on a worked example, and the mortality model's invariants."""

import math
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from vigil.operators import evaluation, mtgp
from vigil.operators.features import ID, LABEL


def merged(t, task, y):
    cells = pd.DataFrame({"t": t, "task": task, "y": y}).groupby(["t", "task"]).y
    both = cells.agg(["mean", "count"]).reset_index()
    within = cells.apply(lambda v: ((v - v.mean()) ** 2).sum()).to_numpy()
    return both["t"].to_numpy(), both["task"].to_numpy(), both["mean"].to_numpy(), both["count"].to_numpy(float), within


def made_up_long(spark):
    """Made-up records: a long smooth signal, one with too few points, one with an infinite value."""
    rng = np.random.default_rng(5)
    hours = np.arange(0, 240, 0.5)
    K = 400 * np.exp(-0.5 * (hours[:, None] - hours) ** 2 / 9.0) + 4 * np.eye(len(hours))
    y = np.linalg.cholesky(K) @ rng.normal(size=len(hours))
    rows = [(1, i, int(60 * h), "HR", float(v)) for i, (h, v) in enumerate(zip(hours, y))]
    rows += [(2, i, i, "HR", 80.0) for i in range(3)]
    rows += [(3, i, i, "Urine", math.inf if i == 4 else float(i)) for i in range(12)]
    return spark.createDataFrame([("a", *r) for r in rows], "folder string, recordid bigint, line_no bigint, "
                                                            "time_min bigint, parameter string, value double")


def test_fits_recover_length_scale_and_give_every_record_a_status(spark):
    long = made_up_long(spark)
    fits = {r.recordid: r for r in mtgp.mtgp_fits(long).collect()}
    assert {k: r.status for k, r in fits.items()} == {1: "ok", 2: "too_few", 3: "infinite_value"}
    assert fits[1].n_points == 480 and 2.3 < fits[1].ell < 3.9 and 2 < fits[1].noise < 8
    again = {r.recordid: r for r in mtgp.mtgp_fits(long.repartition(7)).collect()}
    assert math.isclose(again[1].ell, fits[1].ell, rel_tol=1e-3)
    handover = mtgp.hyperparameter_table(spark.createDataFrame([fits[1]], mtgp.mtgp_fits(long).schema))
    hidden = long.filter("recordid = 1 and line_no % 10 != 4")
    filled = {r.time_h: r for r in mtgp.mtgp_fill_gaps(hidden, handover, step_h=0.5, noise=fits[1].noise)
              .filter("task = 0").collect()}
    gaps = [r for r in long.filter("recordid = 1 and line_no % 10 = 4").collect()]
    errors = [filled[r.time_min / 60].mean - r.value for r in gaps]
    assert len(gaps) == 48 and not any(filled[r.time_min / 60].observed for r in gaps)
    assert math.sqrt(sum(e * e for e in errors) / len(errors)) < 5


def test_refresh_fits_only_records_whose_points_changed(spark):
    # Made-up records: 1 comes again in another order, 2 with one value more often, 3 is gone, 4 is new, 5 has few points.
    def stay(record, points, folder="a"):
        return [(folder, record, i, t, "HR", v) for i, (t, v) in enumerate(points)]
    points = [(30 * i, 80.0 + 5 * math.sin(i / 3)) for i in range(24)]
    schema = "folder string, recordid bigint, line_no bigint, time_min bigint, parameter string, value double"
    old = spark.createDataFrame(stay(1, points) + stay(2, points) + stay(3, points) + stay(5, points[:4]), schema)
    new = spark.createDataFrame(stay(1, points[::-1], "b") + [("a", 1, 99, 5, "Glucose", 9.0)] + stay(2, [*points, points[0]])
                                + stay(4, points) + stay(5, points[:3]), schema)
    # Marks show which rows are taken over from the earlier fits.
    before = mtgp.refresh_fits(old, starts=1).withColumn("iterations", F.lit(-1)).cache()
    after = mtgp.refresh_fits(new, before, starts=1).cache()
    assert {r.recordid: r.iterations == -1 for r in after.collect()} == {1: True, 2: False, 4: False, 5: False}
    found = {r.recordid: r for r in mtgp.fit_changes(before, after).collect()}
    assert {k: (r.action, r.points_before, r.points_after) for k, r in found.items()} == {
        1: ("kept", 24, 24), 2: ("refitted", 24, 25), 3: ("removed", 24, None), 4: ("new", None, 24)}
    assert found[1].ell_before == found[1].ell_after > 0 and found[4].ell_before is None


def made_up_features(spark, n=120):
    # Made-up feature rows for the test: risk rises with x1; x2 holds nulls, NaN and infinities.
    rng = np.random.default_rng(7)
    rows = []
    for i in range(n):
        x1 = float(rng.normal())
        x2 = [None, float("nan"), float("inf"), -float("inf")][i % 4] if i % 5 == 0 else float(rng.normal())
        label = int(x1 + 0.3 * rng.normal() > 0.8)
        rows.append((i, x1, x2, label))
    return spark.createDataFrame(rows, f"{ID} bigint, x1 double, x2 double, {LABEL} int")


def brute_auc(rows):
    pos, neg = [p for p, y in rows if y == 1], [p for p, y in rows if y == 0]
    pairs = [(a > b) + 0.5 * (a == b) for a in pos for b in neg]
    return sum(pairs) / len(pairs) if pairs else None


def test_group_auc_matches_all_pairs(spark):
    rng = np.random.default_rng(2)
    rows = [(int(g), float(rng.integers(0, 9)) / 8, int(rng.integers(0, 2))) for g in rng.integers(0, 3, 200)]
    rows += [(7, 0.5, 1), (7, 0.1, 1), (1, None, 1), (1, 0.5, None)]
    found = {r.g: r for r in evaluation.auc_by_group(spark.createDataFrame(rows, "g int, p double, y int"), "g", "y", "p").collect()}
    for group in (0, 1, 2):
        assert math.isclose(found[group].auc, brute_auc([(p, y) for g, p, y in rows if g == group and p is not None]))
    assert found[7].auc is None and found[7].positives == 2


def test_hidden_points_are_restored_better_than_by_their_mean(spark):
    long = made_up_long(spark).withColumn("line_no", F.col("line_no") + 1)
    found = mtgp.gap_fill_accuracy(long, starts=1).collect()
    assert [(r.recordid, r.task, r.hidden) for r in found] == [(1, 0, 48)]
    assert found[0].rmse < 0.5 * found[0].baseline_rmse and found[0].coverage > 0.8

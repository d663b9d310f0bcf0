"""Laws of the seeded stratified split, folds, class weights and the confusion matrix."""

import math

from pyspark.sql import functions as F

from vigil.operators import evaluation
from vigil.operators.features import ID, LABEL
from vigil.plans import feature_jobs


def counts(df, *keys):
    return {tuple(r[:-1]): r[-1] for r in df.groupBy(*keys).count().collect()}


def test_split_and_folds_laws(spark, small_dir):
    rows = feature_jobs.labelled_features(spark, small_dir).select(ID, LABEL)
    n = rows.count()
    split = evaluation.stratified_split(rows)
    by_part = counts(split, "part")
    assert by_part[("test",)] == math.ceil(0.2 * n)
    per_class = counts(rows, LABEL)
    test_per_class = counts(split.filter(F.col("part") == "test"), LABEL)
    for (label,), c in per_class.items():
        assert abs(test_per_class.get((label,), 0) - 0.2 * c) <= 1
    again = evaluation.stratified_split(rows.repartition(7, F.rand(1)))
    key = [ID, LABEL, "part"]
    assert sorted(map(tuple, split.select(key).collect())) == sorted(map(tuple, again.select(key).collect()))

    train = split.filter(F.col("part") == "train").drop("part")
    folds = evaluation.stratified_folds(train)
    assert folds.count() == train.count()
    sizes = counts(folds, LABEL, "fold")
    for label in {k[0] for k in sizes}:
        per_fold = [sizes.get((label, f), 0) for f in range(5)]
        assert max(per_fold) - min(per_fold) <= 1


def test_balanced_weights_example(spark):
    rows = spark.createDataFrame([(i, y) for i, y in enumerate([0, 0, 0, 1, 1])], f"{ID} bigint, {LABEL} int")
    got = {r[LABEL]: (r.rows, r.weight) for r in evaluation.balanced_weights(rows).collect()}
    assert got[0][0] == 3 and math.isclose(got[0][1], 5 / 6)
    assert got[1][0] == 2 and math.isclose(got[1][1], 5 / 4)


def test_confusion_example(spark):
    saps = [0.1, 0.3, 0.5, 0.3, 0.9]
    labels = [0, 0, 0, 1, 1]
    rows = [(i, s * 34, 0, 0, 0, y) for i, (s, y) in enumerate(zip(saps, labels))]
    outcomes = spark.createDataFrame(rows, "record_id bigint, saps_i double, sofa int, length_of_stay int, "
                                           "survival int, in_hospital_death int")
    r = evaluation.threshold_confusion_matrix(outcomes).first()
    assert (r.tn, r.fp, r.fn, r.tp) == (1, 2, 0, 2)
    assert math.isclose(r.accuracy, 0.6)
    assert math.isclose(r.fp_share, 2 / 3) and r.fn_share == 0.0

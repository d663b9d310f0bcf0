"""Exact quantiles and risk factors against pandas on small made-up columns."""

import math

import numpy as np
from pyspark.sql import functions as F

from vigil.operators import evaluation, risk
from vigil.operators.ranks import quantile, running_counts


def test_medians_of_missing_and_even_columns(spark):
    rows = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, None), (4.0, None), (None, None)], "a double, b double")
    assert [tuple(r) for r in evaluation.impute_medians(rows, ["a", "b"]).collect()] == [("a", 2.5, 1)]


def test_quantiles_match_pandas(spark):
    rng = np.random.default_rng(2)
    columns = {"wide": rng.normal(size=301) * 10.0 ** rng.integers(-8, 8, 301), "ties": rng.integers(-2, 3, 200) * 1.0,
               "one": np.array([7.5]), "ends": np.array([-math.inf, 0.0, 1.0, math.inf])}
    rows = spark.createDataFrame([(k, float(v)) for k, vs in columns.items() for v in vs], "k string, value double")
    counts = rows.groupBy("k", "value").agg(F.count("*").alias("n"))
    got = (running_counts(counts, "k", "value", ["n"]).groupBy("k")
           .agg(*[quantile("value", "n", p).alias(str(i)) for i, p in enumerate((0.25, 0.5, 0.75))]))
    for r in got.collect():
        if r.k == "ends":
            assert r[2] == 0.5
        else:
            assert np.allclose(r[1:], np.quantile(columns[r.k], [0.25, 0.5, 0.75]), rtol=1e-12)


def test_separation_counts_pairs(spark):
    """Made-up ages: the share of pairs with the older death, ties half."""
    ages, died = [80.0, 70.0, 70.0, 40.0, 50.0], [1, 1, 0, 0, None]
    factors = spark.createDataFrame([(i, "Age", a) for i, a in enumerate(ages)], "recordid bigint, factor string, value double")
    labels = spark.createDataFrame([*enumerate(died), (0, 1)], "recordid bigint, mortality int")
    rows = {r.factor: r for r in risk.separation(factors, labels).collect()}
    pairs = [(a > b) + (a == b) / 2 for a in (80, 80, 70) for b in (70, 40)]
    assert len(rows) == 9 and tuple(rows["Age"])[1:] == (3, 2, 80.0, 55.0, sum(pairs) / len(pairs))
    assert tuple(rows["GCS_mean"])[1:] == (0, 0, None, None, None)

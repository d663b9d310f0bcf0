"""Profiles against the reference SQL and the hand-worked wide table."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql
from vigil.operators import cleaning, profile, static
from vigil.plans import profile_jobs as jobs

LONG = cleaning.CLEAN_LONG_TABLE_SQL
STATIC = static.repaired_static_table_sql(LONG)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_cohort_profiles_match_sql(spark, which, small_dir, odd_dir, duck_small, duck_odd):
    d, con = (small_dir, duck_small) if which == "small" else (odd_dir, duck_odd)
    assert_matches_sql(jobs.cohort_long(spark, d), con, profile.COHORT_LONG_SQL)
    assert_matches_sql(jobs.cohort_time_pivot(spark, d), con, profile.COHORT_MINUTE_MEANS_SQL)
    assert_matches_sql(jobs.cohort_missing_percent(spark, d), con, profile.COHORT_MISSING_SHARE_SQL)
    assert_matches_sql(jobs.cohort_describe(spark, d), con, profile.COHORT_DESCRIPTION_SQL)
    assert_matches_sql(jobs.cohort_correlation(spark, d), con, profile.COHORT_PAIR_CORRELATION_SQL,
                       rel_tol=1e-7, abs_tol=1e-7)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_record_profiles_match_sql(spark, which, small_dir, odd_dir, duck_small, duck_odd):
    d, con = (small_dir, duck_small) if which == "small" else (odd_dir, duck_odd)
    assert_matches_sql(jobs.record_time_pivot(spark, d), con, profile.record_minute_means_sql(LONG))
    assert_matches_sql(jobs.record_describe(spark, d), con, profile.record_description_sql(LONG))
    assert_matches_sql(jobs.record_correlation(spark, d, 1440), con,
                       profile.record_pair_correlation_sql(LONG, 1440), rel_tol=1e-7, abs_tol=1e-7)
    assert_matches_sql(jobs.record_top_correlations(spark, d, 1440), con,
                       profile.record_top_pairs_sql(LONG, 1440), rel_tol=1e-7, abs_tol=1e-7)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_static_profiles_match_sql(spark, which, small_dir, odd_dir, duck_small, duck_odd):
    d, con = (small_dir, duck_small) if which == "small" else (odd_dir, duck_odd)
    assert_matches_sql(jobs.static_missing_percent(spark, d), con, profile.static_missing_share_sql(STATIC))
    assert_matches_sql(jobs.static_describe(spark, d), con, profile.static_description_sql(STATIC))


def wide_example(spark):
    rows = []
    table = {"A": [1, 2, 3, 4], "B": [1, 3, 2, None], "C": [4, 3, 2, 1], "D": [7, 7, 7, 7]}
    for p, vals in table.items():
        for t, v in enumerate(vals):
            if v is not None:
                rows.append(("set-a", 1, len(rows), t, p, float(v)))
    return spark.createDataFrame(rows, "folder string, recordid long, line_no long, time_min long, "
                                       "parameter string, value double")


def test_hand_worked_profile(spark):
    cells = profile.record_time_pivot(wide_example(spark))
    a = profile.record_describe(cells).filter("parameter = 'A'").collect()[0]
    assert (a["count"], a.mean, round(a.std, 6), a.q25, a.q50, a.q75) == (4, 2.5, 1.290994, 1.75, 2.5, 3.25)
    corr = profile.record_correlation(cells)
    assert all(r.corr is None for r in corr.filter("param1 = 'D' or param2 = 'D'").collect())
    top = [(r.param1, r.param2, round(r.corr, 6)) for r in profile.top_correlations(corr).orderBy("rank").collect()]
    assert top == [("B", "A", 0.5), ("C", "B", -0.5), ("C", "A", -1.0)]
    lines = {r.parameter: r.line for r in profile.summary_lines(profile.record_describe(cells)).collect()}
    assert lines["A"] == "- **A**: mean=2.50, σ=1.29, min=1.00, max=4.00"
    assert lines["D"] == "- **D**: mean=7.00, σ=0.00, min=7.00, max=7.00"


def test_summary_line_formatting(spark):
    df = spark.createDataFrame([(1, "X", 0.125, None, -0.001, 2.675)],
                               "recordid long, parameter string, mean double, std double, min double, max double")
    line = profile.summary_lines(df).collect()[0].line
    assert line == "- **X**: mean=0.12, σ=nan, min=-0.00, max=2.67"


def test_approximate_summaries_within_bounds(spark, small_dir):
    long = cleaning.ingest_record_files(spark.read.parquet(f"{small_dir}/vitals_raw.parquet"))
    exact = {r.parameter: r for r in long.filter(F.col("parameter").isNotNull()).groupBy("parameter")
             .agg(F.count_distinct("recordid").alias("records"), F.count("*").alias("rows")).collect()}
    for r in profile.parameter_reach_approx(long).collect():
        e = exact[r.parameter]
        assert r.rows == e.rows and abs(r.records - e.records) <= 0.05 * e.records
    values = {}
    for r in long.filter(F.col("parameter").isin("HR", "Temp", "Urine")).collect():
        values.setdefault(r.parameter, []).append(r.value)
    import math
    for r in profile.parameter_quantiles_approx(long).filter(F.col("parameter").isin("HR", "Temp", "Urine")).collect():
        vs = sorted(values[r.parameter])
        n = len(vs)
        target = math.ceil(r.p * n)
        ranks = [i + 1 for i, v in enumerate(vs) if v == r.value]
        assert any(abs(k - target) <= 0.01 * n + 1 for k in ranks), (r, target)


def test_correlation_of_large_values_with_small_changes(spark):
    """Made-up series: one moves by a tiny share of its size, one holds equal values."""
    rows = [(1, i, "big", 2e9 + 0.1 * i) for i in range(20)] + [(1, i, "rise", float(i)) for i in range(20)]
    rows += [(1, i, "flat", 97.3) for i in range(20) for _ in range(3)]
    long = spark.createDataFrame(rows, "recordid bigint, time_min bigint, parameter string, value double")
    cells = profile.record_time_pivot(long.repartition(7))
    corr = {(r.param1, r.param2): r["corr"] for r in profile.record_correlation(cells).collect()}
    assert corr[("big", "rise")] > 0.999 and corr[("big", "big")] == 1
    assert corr[("flat", "rise")] is None and corr[("flat", "flat")] is None

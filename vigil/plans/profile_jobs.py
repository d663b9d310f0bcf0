"""Dashboard profiles as jobs: the cohort extract, the static table and every record's page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.operators import profile
from vigil.plans.ingest_jobs import clean_long, static_table
from vigil.sources.tables import read_table


def cohort_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cohort extract as numeric minutes, parameter names and numeric values."""
    return profile.cohort_long(read_table(spark, tables_dir, "cohort_series"))


def cohort_time_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.cohort_time_pivot(cohort_long(spark, tables_dir))


def cohort_missing_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.cohort_missing_percent(cohort_time_pivot(spark, tables_dir))


def cohort_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.cohort_describe(cohort_time_pivot(spark, tables_dir))


def cohort_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.cohort_correlation(cohort_time_pivot(spark, tables_dir))


def static_missing_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.missing_percent(static_table(spark, tables_dir))


def static_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.static_describe(static_table(spark, tables_dir))


def record_time_pivot(spark: SparkSession, tables_dir: str, grain: int = 1) -> DataFrame:
    return profile.record_time_pivot(clean_long(spark, tables_dir), grain)


def record_describe(spark: SparkSession, tables_dir: str, grain: int = 1) -> DataFrame:
    return profile.record_describe(record_time_pivot(spark, tables_dir, grain))


def record_correlation(spark: SparkSession, tables_dir: str, grain: int = 1) -> DataFrame:
    return profile.record_correlation(record_time_pivot(spark, tables_dir, grain))


def record_top_correlations(spark: SparkSession, tables_dir: str, grain: int = 1, k: int = 5) -> DataFrame:
    return profile.top_correlations(record_correlation(spark, tables_dir, grain), k)


def record_summary_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.summary_lines(record_describe(spark, tables_dir, 1))


def record_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.record_series(clean_long(spark, tables_dir))


def parameter_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.parameter_quantiles_approx(clean_long(spark, tables_dir))


def parameter_reach_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.parameter_reach_approx(clean_long(spark, tables_dir))

"""Declared schemas of the input tables, so that no scan infers types."""

from pyspark.sql import types as T

from vigil.operators.constants import DEFAULT_TASKS

VITALS_RAW = T.StructType([
    T.StructField("folder", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("file_mtime", T.TimestampType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("time_text", T.StringType()),
    T.StructField("parameter", T.StringType()),
    T.StructField("value_text", T.StringType()),
])

PATIENT_OUTCOMES = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("saps_i", T.IntegerType()),
    T.StructField("sofa", T.IntegerType()),
    T.StructField("length_of_stay", T.IntegerType()),
    T.StructField("survival", T.IntegerType()),
    T.StructField("in_hospital_death", T.IntegerType()),
])

COHORT_SERIES = T.StructType([
    T.StructField("time_text", T.StringType()),
    T.StructField("parameter", T.StringType()),
    T.StructField("value_text", T.StringType()),
])


def hyperparam_columns(num_tasks: int = len(DEFAULT_TASKS)) -> list[str]:
    """``sigma2, ell``, the task mixing matrix ``W`` by rows, then ``kappa``: 2 + T^2 + T names."""
    return (["sigma2", "ell"]
            + [f"W_{i}_{j}" for i in range(num_tasks) for j in range(num_tasks)]
            + [f"kappa_{i}" for i in range(num_tasks)])


GP_HYPERPARAMS = T.StructType(
    [T.StructField("recordid", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in hyperparam_columns()])

SCHEMAS = {
    "vitals_raw": VITALS_RAW,
    "patient_outcomes": PATIENT_OUTCOMES,
    "cohort_series": COHORT_SERIES,
    "gp_hyperparams": GP_HYPERPARAMS,
}

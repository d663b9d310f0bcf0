"""Feature-table and outcome jobs: labels, indicators, the training table and its checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import evaluation, features, mtgp, profile, risk, sax
from vigil.plans.ingest_jobs import clean_long, static_table, store
from vigil.plans.mtgp_jobs import fitted_hyperparam_handover
from vigil.session import stored_table
from vigil.operators.constants import DEFAULT_TASKS
from vigil.sources.tables import read_table


def outcome_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.outcome_labels(read_table(spark, tables_dir, "patient_outcomes"))


def icu_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_table(spark, f"{store(spark, tables_dir)}/icu_indicators",
                        lambda: features.icu_indicators(static_table(spark, tables_dir)))


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Static features, ICU indicators, handed-over hyperparameters and labels, joined and written."""
    return stored_table(spark, f"{store(spark, tables_dir, 'gp_hyperparams', 'patient_outcomes')}/feature_table",
                        lambda: features.feature_table(icu_indicators(spark, tables_dir),
                                                       read_table(spark, tables_dir, "gp_hyperparams"),
                                                       outcome_labels(spark, tables_dir)),
                        features.write_with_csv)


def feature_table_from_fits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training table with hyperparameters from this library's own fits, written."""
    return stored_table(spark, f"{store(spark, tables_dir, 'patient_outcomes')}/feature_table_from_fits",
                        lambda: features.feature_table(icu_indicators(spark, tables_dir),
                                                       fitted_hyperparam_handover(spark, tables_dir),
                                                       outcome_labels(spark, tables_dir)),
                        features.write_with_csv)


def sax_symbol_mortality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which symbolic trajectories go with death: the death rate per segment, parameter and symbol."""
    return features.mortality_by_symbol(sax.sax_symbols(clean_long(spark, tables_dir)),
                                        outcome_labels(spark, tables_dir))


def risk_factor_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each named risk factor separates deaths from survivors."""
    cells = profile.record_time_pivot(clean_long(spark, tables_dir).filter(F.col("parameter").isin(list(DEFAULT_TASKS))))
    factors = risk.risk_factors(static_table(spark, tables_dir), profile.record_describe(cells),
                                mtgp.mtgp_task_correlation(read_table(spark, tables_dir, "gp_hyperparams")))
    return risk.separation(factors, outcome_labels(spark, tables_dir))


def labelled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_table(spark, tables_dir).filter(F.col(features.LABEL).isNotNull())


def feature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.feature_profile(feature_table(spark, tables_dir))


def hyperparam_handover_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the handed-over hyperparameters; records with conflicting versions go to a quarantine table."""
    folder = store(spark, tables_dir, "gp_hyperparams")
    check = stored_table(spark, f"{folder}/hyperparam_check", lambda: features.hyperparam_handover_check(
        read_table(spark, tables_dir, "gp_hyperparams"), mtgp.min_points_gate(clean_long(spark, tables_dir))))
    stored_table(spark, f"{folder}/hyperparam_quarantine", lambda: features.hyperparam_quarantine(check))
    return check


def outcome_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.outcome_class_balance(read_table(spark, tables_dir, "patient_outcomes"))


def mortality_by_icu_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.mortality_by_icu_type(static_table(spark, tables_dir), outcome_labels(spark, tables_dir))


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded, class-stratified 20% test part of the labelled feature rows."""
    split = evaluation.stratified_split(labelled_features(spark, tables_dir))
    return split.select(features.ID, features.LABEL, "part")


def training_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = evaluation.stratified_split(labelled_features(spark, tables_dir))
    return split.filter(F.col("part") == "train").drop("part")


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    folds = evaluation.stratified_folds(training_part(spark, tables_dir))
    return folds.select(features.ID, features.LABEL, "fold")


def impute_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = labelled_features(spark, tables_dir)
    return evaluation.impute_medians(table, features.feature_columns(table))


def balanced_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.balanced_weights(labelled_features(spark, tables_dir))


def severity_score_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.severity_score_auc(read_table(spark, tables_dir, "patient_outcomes"))


def threshold_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.threshold_confusion_matrix(read_table(spark, tables_dir, "patient_outcomes"))

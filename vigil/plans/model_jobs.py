"""Model jobs: train and evaluate once, store the result, and answer later questions from it.

The whole run (clean long table, quarantine, static table, ICU indicators, feature
table, trained model, split, fold scores and metrics) is written stage by stage below
the checkpoint folder under a key made of the input tables' fingerprint and the model
settings. A later job (or a rerun after a stop) with the same inputs reads the completed
stages instead of redoing them; changed inputs give a new key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import training
from vigil.operators.constants import (
    DEFAULT_LEARNING_RATE,
    DEFAULT_LEAVES,
    DEFAULT_SEED,
    DEFAULT_THRESHOLD,
    DEFAULT_TREES,
)
from vigil.operators.features import ID, LABEL, feature_columns
from vigil.plans.feature_jobs import feature_table, feature_table_from_fits, icu_indicators, outcome_labels, training_part
from vigil.plans.ingest_jobs import ingest_record_files, store
from vigil.plans.mtgp_jobs import fitted_hyperparam_handover
from vigil.session import input_fingerprint, stored_table, table_complete, work_dir
from vigil.sources.tables import read_table, table_path

MODEL_INPUTS = ("vitals_raw", "gp_hyperparams", "patient_outcomes")


def model_store(spark: SparkSession, tables_dir: str, table: str, trees: int, learning_rate: float, leaves: int,
                seed: int) -> str:
    key = input_fingerprint(spark, [table_path(tables_dir, t) for t in MODEL_INPUTS])
    return work_dir(spark, "models", f"{key}-{table}-t{trees}-r{learning_rate}-l{leaves}-s{seed}")


def staged_run(spark: SparkSession, tables_dir: str, features: Callable[[SparkSession, str], DataFrame] = feature_table,
               trees: int = DEFAULT_TREES, learning_rate: float = DEFAULT_LEARNING_RATE, leaves: int = DEFAULT_LEAVES,
               seed: int = DEFAULT_SEED):
    """Run ingest, static repair, features and training as stages that each write a table.

    A stage whose output is complete is read back instead of redone, so a rerun after a
    stop resumes at the first unfinished stage. ``features`` is the job that builds the training
    table. Returns ``(folder, model, metrics, split, cv)``; the model is the one that was saved.
    """
    folder = model_store(spark, tables_dir, features.__name__, trees, learning_rate, leaves, seed)
    parts = {name: f"{folder}/{name}" for name in ("split", "cv", "metrics")}
    # Metrics go last: their completion marks the whole run as done.
    if not table_complete(spark, parts["metrics"]):
        ingest_record_files(spark, tables_dir)
        model, metrics, split, cv = training.train_and_evaluate(
            features(spark, tables_dir), seed=seed, trees=trees, learning_rate=learning_rate, leaves=leaves)
        training.save_model(model, f"{folder}/model")
        for name, df in (("split", split), ("cv", cv), ("metrics", metrics)):
            df.write.mode("overwrite").parquet(parts[name])
    model = training.load_model(f"{folder}/model")
    return (folder, model) + tuple(spark.read.parquet(parts[n]) for n in ("metrics", "split", "cv"))


def trained(spark: SparkSession, tables_dir: str, **settings):
    """``(model, metrics, split, cv)`` for the tables, trained now or loaded from the store."""
    return staged_run(spark, tables_dir, **settings)[1:]


def records_to_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job: clean tables, feature table (Parquet and CSV), saved model, metrics."""
    return staged_run(spark, tables_dir)[2]


def train_and_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics of the class-balanced boosted-tree model: CV AUC, test AUC, accuracy, confusion."""
    return trained(spark, tables_dir)[1]


def cross_validate_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC-AUC of each of the five stratified folds of the training part."""
    return trained(spark, tables_dir)[3]


def test_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = trained(spark, tables_dir)[2]
    return split.filter(F.col("part") == "test").drop("part")


def predict_probability(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Probability of death and the label at the threshold for the test part."""
    model = trained(spark, tables_dir)[0]
    return training.predict_probability(model, test_part(spark, tables_dir), threshold)


def model_save_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the model to a fresh folder, load it back and score the test part with both."""
    model = trained(spark, tables_dir)[0]
    path = work_dir(spark, "saved-models", fresh=True)
    training.save_model(model, path)
    loaded = training.load_model(path)
    if training.load_model(path + "-missing") is not None:
        raise RuntimeError("loading a missing model folder must give nothing")
    rows = training.with_probability(model, test_part(spark, tables_dir), "probability_saved")
    return training.with_probability(loaded, rows, "probability_loaded").select(
        ID, "probability_saved", "probability_loaded")


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feature's share of the trained model's importance, ranked."""
    model, _, split, _ = trained(spark, tables_dir)
    rows = training.feature_importance(model, feature_columns(split.drop("part")))
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def calibrated_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The test part in ten groups by rising probability: predicted and true risk against actual deaths."""
    model = trained(spark, tables_dir)[0]
    return training.risk_by_group(model, training.predict_probability(model, test_part(spark, tables_dir)))


def explain_patient_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which features raise or lower each patient's predicted risk, whether or not the outcome is known."""
    patients = icu_indicators(spark, tables_dir).join(read_table(spark, tables_dir, "gp_hyperparams"), ID)
    return training.explain_risk(trained(spark, tables_dir)[0], patients)


def tree_settings_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated ROC-AUC of the training part by number of leaves and trees. Written once."""
    def search() -> DataFrame:
        train = training_part(spark, tables_dir)
        return training.tree_settings_search(train, feature_columns(train))
    return stored_table(spark, f"{store(spark, tables_dir, 'gp_hyperparams', 'patient_outcomes')}/tree_settings", search)


def score_new_patients(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Risk of death of every patient whose outcome is unknown.

    The model is trained on features from this library's own fits and loaded from its folder. Patients
    without a fit of their own have no score.
    """
    model = staged_run(spark, tables_dir, feature_table_from_fits)[1]
    known = outcome_labels(spark, tables_dir).filter(F.col(LABEL).isNotNull())
    patients = icu_indicators(spark, tables_dir).join(known, ID, "left_anti")
    return training.score_patients(model, patients, fitted_hyperparam_handover(spark, tables_dir), threshold)

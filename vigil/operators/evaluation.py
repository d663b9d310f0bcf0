"""Sampling designs and evaluation metrics for the mortality model.

Stratified split and folds need an exact, seeded rank of rows within each class. A
window partitioned by the label alone would put each class in one task, so rows are
ranked inside (label, hash bucket) groups and offset by the running size of the
earlier buckets: the bucket-size table has a fixed bound (classes x buckets), and the
rank is the same whatever the input partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.operators.constants import DEFAULT_SEED, DEFAULT_THRESHOLD
from vigil.operators.features import ID, LABEL
from vigil.operators.ranks import quantile, running_counts

RANK_BUCKET_BITS = 10


def seeded_hash(df: DataFrame, seed: int, salt: str) -> Column:
    """A 64-bit hash of the whole row content, the seed and a purpose salt."""
    return F.xxhash64(F.lit(seed), F.lit(salt), *[F.col(c) for c in df.columns])


def stratified_rank(df: DataFrame, label: str, seed: int, salt: str) -> DataFrame:
    """Add ``_rank``: 1-based position of each row in a seeded shuffle of its class."""
    h = seeded_hash(df, seed, salt)
    keyed = (df.withColumn("_h", h)
             .withColumn("_bucket", F.shiftrightunsigned(F.col("_h"), 64 - RANK_BUCKET_BITS)))
    sizes = keyed.groupBy(label, "_bucket").agg(F.count("*").alias("_size"))
    before = Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    within = Window.partitionBy(label, "_bucket").orderBy("_h", *[c for c in df.columns])
    return (keyed.join(F.broadcast(offsets), [label, "_bucket"])
            .withColumn("_rank", F.col("_offset") + F.row_number().over(within))
            .drop("_h", "_bucket", "_offset"))


def class_counts(df: DataFrame, label: str = LABEL) -> dict:
    """Rows per class, a handful of values, gathered to plan exact allocations."""
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def test_allocation(counts: dict, test_size: float) -> dict:
    """Test rows per class: ``ceil(test_size * n)`` in total, each within 1 of its share."""
    frac = Fraction(test_size).limit_denominator(10 ** 9)
    n = sum(counts.values())
    total = math.ceil(frac * n)
    base = {c: math.floor(frac * k) for c, k in counts.items()}
    extra = total - sum(base.values())
    order = sorted(counts, key=lambda c: (-(frac * counts[c] - base[c]), str(c)))
    for c in order[:extra]:
        base[c] += 1
    return base


def stratified_split(table: DataFrame, test_size: float = 0.2, seed: int = DEFAULT_SEED,
                     label: str = LABEL) -> DataFrame:
    """Every labelled row with ``part`` 'test' or 'train', class shares kept."""
    rows = table.filter(F.col(label).isNotNull())
    allocation = test_allocation(class_counts(rows, label), test_size)
    quota = F.create_map(*[x for c, t in allocation.items() for x in (F.lit(c), F.lit(t))])
    ranked = stratified_rank(rows, label, seed, "split")
    part = F.when(F.col("_rank") <= F.element_at(quota, F.col(label)), "test").otherwise("train")
    return ranked.withColumn("part", part).drop("_rank")


def stratified_folds(train: DataFrame, k: int = 5, seed: int = DEFAULT_SEED, label: str = LABEL) -> DataFrame:
    """Assign rows to ``k`` shuffled folds; within a class fold sizes differ by at most 1."""
    ranked = stratified_rank(train, label, seed, "folds")
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_rank")


def impute_medians(train: DataFrame, features: Sequence[str], by: str | None = None) -> DataFrame:
    """Median and NULL count of each feature over the given rows; all-NULL features omitted.

    Exact medians by linear interpolation, so the mean of the two middle values. With ``by``, an
    integer column, every group of rows has medians of its own.
    """
    group = [by] if by else []
    long = train.select(*group, *[F.col(c).cast("double").alias(c) for c in features]).unpivot(
        group, list(features), "feature", "value")
    keys = F.struct(*group, "feature").alias("key")
    counts = long.groupBy(keys, "value").agg(F.count("*").alias("rows"))
    nulls = counts.filter("value is null").select("key", F.col("rows").alias("nulls"))
    medians = (running_counts(counts.filter("value is not null"), "key", "value", ["rows"])
               .groupBy("key").agg(quantile("value", "rows", 0.5).alias("median")))
    return (medians.join(nulls, "key", "left")
            .select(*[f"key.{c}" for c in group], "key.feature", "median", F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls")))


def balanced_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Per class: rows and ``weight = n / (2 * n_c)``, so both classes weigh the same."""
    counts = train.groupBy(label).agg(F.count("*").alias("rows"))
    total = train.select(F.count("*")).scalar()
    return counts.select(F.col(label).cast("int").alias(label), "rows",
                         (total / (F.lit(2.0) * F.col("rows"))).alias("weight"))


def roc_auc(scored: DataFrame, label: str, score: str) -> float | None:
    """Exact area under the ROC curve, ties counting half; None if a class is absent.

    Uses the distributed exact curve (no binning): scores are sorted across the cluster
    and the curve is integrated from per-partition cumulative counts.
    """
    data = (scored.filter(F.col(label).isNotNull() & F.col(score).isNotNull())
            .select(F.col(label).cast("double").alias("label"), F.col(score).cast("double").alias("raw")))
    counts = data.agg(F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") != 1).alias("n")).first()
    if not counts.p or not counts.n:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label",
                                              metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(data))


def auc_by_group(scored: DataFrame, group: str, label: str, score: str) -> DataFrame:
    """Each group's exact area under the ROC curve, ties counting half, and its class sizes.

    The area is the share of pairs of a positive and a negative in which the positive scores higher.
    It comes from running counts of distinct scores. It is NULL where a class is absent.
    """
    known = scored.filter(F.col(label).isNotNull() & F.col(score).isNotNull())
    counts = known.groupBy(group, score).agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    pairs = F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / 2))
    return (running_counts(counts, group, score, ["pos", "neg"]).groupBy(group)
            .agg(pairs.alias("_pairs"), F.max("pos_total").alias("positives"), F.max("neg_total").alias("negatives"))
            .select(group, F.try_divide("_pairs", F.col("positives") * F.col("negatives")).alias("auc"), "positives", "negatives"))


def confusion_metrics(scored: DataFrame, label: str, probability: str,
                      threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """tn, fp, fn, tp, accuracy and per-class error shares at ``probability >= threshold``."""
    pred = F.col(probability) >= threshold
    y = F.col(label)
    m = scored.agg(F.count_if((y == 0) & ~pred).alias("tn"), F.count_if((y == 0) & pred).alias("fp"),
                   F.count_if((y == 1) & ~pred).alias("fn"), F.count_if((y == 1) & pred).alias("tp"))
    total = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    return m.select("tn", "fp", "fn", "tp",
                    F.try_divide(F.col("tn") + F.col("tp"), total).cast("double").alias("accuracy"),
                    F.try_divide(F.col("fp"), F.col("tn") + F.col("fp")).cast("double").alias("fp_share"),
                    F.try_divide(F.col("fn"), F.col("fn") + F.col("tp")).cast("double").alias("fn_share"))


def known_scores(outcomes: DataFrame, score: str) -> DataFrame:
    """Labelled outcome rows with a known score (``-1`` means unknown)."""
    return outcomes.filter(F.col("in_hospital_death").isNotNull() & F.col(score).isNotNull()
                           & (F.col(score) != -1))


def severity_score_auc(outcomes: DataFrame, score: str = "saps_i") -> DataFrame:
    """How well an admission severity score separates deaths from survivors (one row)."""
    rows = known_scores(outcomes, score)
    auc = roc_auc(rows, "in_hospital_death", score)
    counts = rows.agg(F.count_if(F.col("in_hospital_death") == 1).alias("positives"),
                      F.count_if(F.col("in_hospital_death") != 1).alias("negatives"))
    return counts.select(F.lit(score).alias("score"), F.lit(auc).cast("double").alias("auc"),
                         "positives", "negatives")


def threshold_confusion_matrix(outcomes: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                               divisor: float = 34.0) -> DataFrame:
    """Confusion matrix of the stand-in risk ``saps_i / divisor`` against in-hospital death."""
    rows = (outcomes.filter(F.col("in_hospital_death").isNotNull() & (F.col("saps_i") >= 0))
            .withColumn("p", F.col("saps_i") / F.lit(divisor)))
    return confusion_metrics(rows, "in_hospital_death", "p", threshold)


# Reference SQL: pairwise AUC and the confusion matrix over ``patient_outcomes``.
def score_auc_sql(score: str = "saps_i") -> str:
    return f"""
WITH r AS (SELECT in_hospital_death AS y, {score} AS s FROM patient_outcomes
           WHERE in_hospital_death IS NOT NULL AND {score} IS NOT NULL AND {score} <> -1),
g AS (SELECT s, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y <> 1) AS neg FROM r GROUP BY s),
c AS (SELECT s, pos, neg, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT '{score}' AS score,
       (SELECT sum(pos * (below + neg / 2.0)) FROM c) / ((SELECT sum(pos) FROM g) * (SELECT sum(neg) FROM g)) AS auc,
       (SELECT count(*) FILTER (WHERE y = 1) FROM r) AS positives,
       (SELECT count(*) FILTER (WHERE y <> 1) FROM r) AS negatives
"""


def stand_in_confusion_sql(threshold: float = DEFAULT_THRESHOLD, divisor: float = 34.0) -> str:
    return f"""
WITH r AS (SELECT in_hospital_death AS y, saps_i / {divisor} >= {threshold} AS pred FROM patient_outcomes
           WHERE in_hospital_death IS NOT NULL AND saps_i >= 0),
m AS (SELECT count(*) FILTER (WHERE y = 0 AND NOT pred) AS tn, count(*) FILTER (WHERE y = 0 AND pred) AS fp,
             count(*) FILTER (WHERE y = 1 AND NOT pred) AS fn, count(*) FILTER (WHERE y = 1 AND pred) AS tp FROM r)
SELECT tn, fp, fn, tp, (tn + tp) / nullif(tn + fp + fn + tp, 0) AS accuracy,
       fp / nullif(tn + fp, 0) AS fp_share, fn / nullif(fn + tp, 0) AS fn_share FROM m
"""


def class_weight_sql(rows_sql: str) -> str:
    return f"""
SELECT CAST(mortality AS INTEGER) AS mortality, count(*) AS rows,
       (SELECT count(*) FROM ({rows_sql}) a) / (2.0 * count(*)) AS weight
FROM ({rows_sql}) r GROUP BY mortality
"""


def feature_median_sql(rows_sql: str, features: Sequence[str]) -> str:
    parts = [f"SELECT '{c}' AS feature, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS median, "
             f"count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM ({rows_sql}) r" for c in features]
    return f"SELECT * FROM ({' UNION ALL '.join(parts)}) m WHERE median IS NOT NULL"

# Reference SQL for the ROC-AUC of the admission severity score.
SEVERITY_SCORE_AUC_SQL = score_auc_sql("saps_i")

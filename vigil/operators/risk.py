"""Named risk factors against outcomes: does a high or a low value go with death?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.features import ID, LABEL
from vigil.operators.ranks import quantile, running_counts

# Volatile signals, by their deviation over the stay.
VOLATILE_SIGNALS = ("HR", "RespRate", "Temp", "NIMAP", "Urine", "GCS")
FACTORS = ("Age", "GCS_mean", *[f"{p}_std" for p in VOLATILE_SIGNALS], "HR_RespRate_rho")


def risk_factors(static: DataFrame, description: DataFrame, couplings: DataFrame) -> DataFrame:
    """One row per record and factor, ``(recordid, factor, value)``, rounded to 6 decimals."""
    ages = static.select(ID, F.lit("Age").alias("factor"), F.col("Age").alias("value"))
    means = description.filter("parameter = 'GCS'").select(ID, F.lit("GCS_mean"), "mean")
    deviations = (description.filter(F.col("parameter").isin(list(VOLATILE_SIGNALS)))
                  .select(ID, F.concat("parameter", F.lit("_std")), "std"))
    rho = (couplings.filter("task1 = 'HR' and task2 = 'RespRate'").groupBy(ID).agg(F.avg("rho").alias("value"))
           .select(ID, F.lit("HR_RespRate_rho"), "value"))
    return (ages.union(means).union(deviations).union(rho)
            .filter(F.abs("value") < float("inf")).withColumn("value", F.round("value", 6)))


def separation(factors: DataFrame, labels: DataFrame) -> DataFrame:
    """Per factor: deaths, survivors, their medians, and the ROC-AUC of the factor's value.

    The area is the share of (death, survivor) pairs in which the death has the higher value, ties
    counting half. It comes from counts per distinct value and the running number of survivors below.
    """
    names = factors.sparkSession.createDataFrame([(f,) for f in FACTORS], "factor string")
    rows = factors.join(labels.filter(F.col(LABEL).isNotNull()), ID)
    counts = (rows.groupBy("factor", "value")
              .agg(F.count_if(F.col(LABEL) == 1).alias("deaths"), F.count_if(F.col(LABEL) == 0).alias("survivors")))
    ranked = running_counts(counts, "factor", "value", ["deaths", "survivors"])
    wins = F.sum(F.col("deaths") * (F.col("survivors_before") + F.col("survivors") / 2))
    result = ranked.groupBy("factor").agg(
        F.sum("deaths").alias("deaths"), F.sum("survivors").alias("survivors"),
        *[quantile("value", c, 0.5).alias(f"median_{c}") for c in ("deaths", "survivors")],
        wins.alias("_wins"))
    return (names.join(result, "factor", "left")
            .select("factor", F.coalesce("deaths", F.lit(0)).alias("deaths"),
                    F.coalesce("survivors", F.lit(0)).alias("survivors"), "median_deaths", "median_survivors",
                    F.try_divide("_wins", F.col("deaths").cast("double") * F.col("survivors")).alias("auc")))

"""The static table: one row per stay with its last descriptors, repaired."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.operators.constants import (
    AGE_LIMIT,
    AGE_REPLACEMENT,
    GENDER_CODES,
    HEIGHT_DIVISOR,
    HEIGHT_LIMIT,
    ICU_TYPE_CODES,
    POUNDS_PER_KG,
    STATIC_PARAMETERS,
    WEIGHT_LIMIT,
)
from vigil.operators.cleaning import CLEAN_LONG_TABLE_SQL

STATIC_COLUMNS = ["recordid", "Age", "Gender", "Height", "ICUType", "Weight"]


def last_static_values(long: DataFrame, names=STATIC_PARAMETERS) -> DataFrame:
    """Each record's latest value of every static parameter, one column per name.

    "Latest" is the largest ``time_min``, ties to the larger ``line_no``, then the later
    folder. A single grouped aggregation of conditional ``max_by``: partial aggregation
    combines each task's rows before the shuffle, so a record with many lines is cheap.
    """
    rows = long.filter(F.col("parameter").isin(list(names)))
    order = F.struct("time_min", "line_no", "folder")
    aggs = [F.max_by(F.when(F.col("parameter") == n, F.col("value")),
                     F.when(F.col("parameter") == n, order)).alias(n) for n in names]
    return rows.groupBy("recordid").agg(*aggs)


def repair_static(df: DataFrame) -> DataFrame:
    """Static repairs, applied after choosing the last values (a late -1 hides good ones)."""
    age, gender, height, weight, icu = (F.col(c) for c in
                                        ("Age", "Gender", "Height", "Weight", "ICUType"))

    def within(c: Column, codes) -> Column:
        return F.when(c.isin(list(codes)), c)

    return (df
            .withColumn("Age", F.when(age > AGE_LIMIT, F.lit(AGE_REPLACEMENT)).otherwise(age))
            .withColumn("Gender", within(gender, GENDER_CODES))
            .withColumn("Height", F.when(height > HEIGHT_LIMIT, height / HEIGHT_DIVISOR)
                        .when(height > 0, height))
            .withColumn("Weight", F.when(weight > WEIGHT_LIMIT, weight / POUNDS_PER_KG)
                        .when(weight > 0, weight))
            .withColumn("ICUType", within(icu, ICU_TYPE_CODES)))


def static_table(long: DataFrame) -> DataFrame:
    """``(recordid, Age, Gender, Height, ICUType, Weight)`` from the clean long table."""
    return repair_static(last_static_values(long)).select(*STATIC_COLUMNS)


def _last_value_sql(name: str) -> str:
    return (f"max_by(value, (time_min, line_no, folder)) FILTER (WHERE parameter = '{name}') "
            f"AS {name}")


def last_static_values_sql(long_sql: str) -> str:
    """Reference SQL: last value per static parameter, over a long-table query text."""
    aggs = ",\n  ".join(_last_value_sql(n) for n in STATIC_PARAMETERS)
    return f"SELECT recordid,\n  {aggs}\nFROM ({long_sql}) l GROUP BY recordid"


def repaired_static_table_sql(long_sql: str) -> str:
    """Reference SQL: the static table, chosen then repaired."""
    return f"""
SELECT recordid,
  CASE WHEN Age > 130 THEN 91.4 ELSE Age END AS Age,
  CASE WHEN Gender IN (0, 1) THEN Gender END AS Gender,
  CASE WHEN Height > 250 THEN Height / 10 WHEN Height > 0 THEN Height END AS Height,
  CASE WHEN ICUType IN (1, 2, 3, 4) THEN ICUType END AS ICUType,
  CASE WHEN Weight > 300 THEN Weight / 2.20462 WHEN Weight > 0 THEN Weight END AS Weight
FROM ({last_static_values_sql(long_sql)}) s
"""

# Reference SQL for the repaired static table, over ``vitals_raw``.
REPAIRED_STATIC_TABLE_SQL = repaired_static_table_sql(CLEAN_LONG_TABLE_SQL)

"""The training feature table and the checks around it.

Static descriptors, ICU-type indicators, the handed-over per-record model
hyperparameters and outcome labels are joined on ``recordid``. Every input is one row
per stay (or close to it), so the joins shuffle on the same key once and reuse that
partitioning; none of them broadcasts a table that grows with the cohort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions import round_half_even
from vigil.functions.sql_text import round2_sql
from vigil.operators.constants import ICU_TYPE_CODES
from vigil.sources.schemas import hyperparam_columns
from vigil.operators.mtgp import POINT_GATE_SQL
from vigil.operators.sax import SYMBOL_GRID_SQL
from vigil.operators.static import REPAIRED_STATIC_TABLE_SQL

LABEL = "mortality"
ID = "recordid"


def outcome_labels(outcomes: DataFrame) -> DataFrame:
    """Outcomes as ``(recordid, mortality)``; repeats, conflicts and NULL labels are kept."""
    return outcomes.select(F.col("record_id").cast("bigint").alias(ID),
                           F.col("in_hospital_death").cast("int").alias(LABEL))


def icu_indicators(static: DataFrame) -> DataFrame:
    """Replace ``ICUType`` by one 0/1 column per level present; NULL gives all zeros.

    The present levels are bounded metadata (at most the four valid codes), collected
    before the projection is built.
    """
    present = {r[0] for r in static.select("ICUType").distinct().collect() if r[0] is not None}
    levels = [k for k in ICU_TYPE_CODES if k in present]
    indicators = [F.col("ICUType").eqNullSafe(F.lit(k)).cast("int").alias(f"ICUType_{int(k)}")
                  for k in levels]
    others = [c for c in static.columns if c != "ICUType"]
    return static.select(*others, *indicators)


def feature_table(indicators: DataFrame, hyperparams: DataFrame, labels: DataFrame) -> DataFrame:
    """Indicators x hyperparameters x labels, inner joins on ``recordid``; keys are not checked."""
    hyper_cols = [c for c in hyperparams.columns if c != ID]
    static_cols = [c for c in ("Age", "Gender", "Height", "Weight") if c in indicators.columns]
    icu_cols = sorted(c for c in indicators.columns if c.startswith("ICUType_"))
    return (indicators.join(hyperparams, ID).join(labels, ID)
            .select(ID, *static_cols, *icu_cols, *hyper_cols, LABEL))


def feature_columns(table: DataFrame) -> list[str]:
    """Every column but the id and the label."""
    return [c for c in table.columns if c not in (ID, LABEL)]


def write_with_csv(table: DataFrame, parquet_path: str, mode: str = "overwrite") -> None:
    """Write the table as CSV with a header in ``<parquet_path>_csv``, then as Parquet.

    Parquet goes last: once it is complete, a rerun after a stop can rely on both.
    """
    table.write.mode(mode).option("header", True).csv(f"{parquet_path}_csv")
    table.write.mode(mode).parquet(parquet_path)


def _profile_struct(c: str) -> Column:
    v = F.col(c).cast("double")
    nulls = F.count_if(F.col(c).isNull())
    return F.struct(F.lit(c).alias("column"), F.count(F.lit(1)).alias("rows"), nulls.alias("nulls"),
                    F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
                    F.min(v).alias("min"), F.max(v).alias("max"))


def feature_profile(table: DataFrame) -> DataFrame:
    """Per column but ``recordid``: rows, nulls, missing share and basic statistics.

    One aggregation computes every column's statistics at once; its single row is then
    exploded into one row per column.
    """
    cols = [c for c in table.columns if c != ID]
    wide = table.agg(F.array(*[_profile_struct(c) for c in cols]).alias("_s"))
    return (wide.select(F.explode("_s").alias("s")).select("s.*")
            .withColumn("missing_pct", round_half_even(F.lit(100.0) * F.col("nulls") / F.col("rows"), 2))
            .select("column", "rows", "nulls", "missing_pct", "mean", "std", "min", "max"))


def hyperparam_handover_check(hyperparams: DataFrame, gate: DataFrame) -> DataFrame:
    """Per record of the hand-over: copies, distinct versions, invalid values, coverage.

    ``gate`` is the per-record point count over the model tasks (one row per record of
    the long table), as produced by :func:`vigil.operators.mtgp.min_points_gate`.
    """
    values = hyperparam_columns()
    positive = ["sigma2", "ell"] + [c for c in values if c.startswith("kappa_")]
    bad = None
    for c in values:
        term = F.isnan(F.col(c)) | (F.abs(F.col(c)) == float("inf"))
        if c in positive:
            term = term | (F.col(c) <= 0)
        bad = term if bad is None else bad | term
    per_record = (hyperparams.groupBy(ID)
                  .agg(F.count("*").alias("copies"),
                       F.count_distinct(*[F.col(c) for c in values]).alias("distinct_versions"),
                       F.max(bad).alias("invalid")))
    return (per_record.join(gate.select(ID, "n_points").withColumnRenamed("n_points", "_n"), ID, "left")
            .select(ID, "copies", "distinct_versions", "invalid",
                    F.col("_n").isNotNull().alias("in_long"),
                    F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_points")))


def hyperparam_quarantine(check: DataFrame) -> DataFrame:
    """Records whose hand-over rows disagree (more than one distinct version)."""
    return check.filter(F.col("distinct_versions") > 1)


def outcome_class_balance(outcomes: DataFrame) -> DataFrame:
    """Rows, records and shares per label (NULL its own row), with conflicting records."""
    labels = outcome_labels(outcomes)
    flags = (labels.groupBy(ID)
             .agg((F.max((F.col(LABEL) == 0).cast("int")) * F.max((F.col(LABEL) == 1).cast("int")) > 0)
                  .alias("_conflict")))
    labelled = labels.filter(F.col(LABEL).isNotNull()).select(F.count("*")).scalar()
    return (labels.join(flags, ID)
            .groupBy(LABEL)
            .agg(F.count("*").alias("rows"), F.count_distinct(ID).alias("records"),
                 F.count_distinct(F.when(F.col("_conflict") & F.col(LABEL).isin(0, 1), F.col(ID)))
                 .alias("conflicting"))
            .select(LABEL, "rows", "records",
                    F.when(F.col(LABEL).isNotNull(), F.try_divide(F.col("rows"), labelled)).alias("share"),
                    "conflicting"))


def mortality_by_symbol(symbols: DataFrame, labels: DataFrame) -> DataFrame:
    """Deaths and death rate per segment, parameter and SAX symbol (NULL its own group)."""
    return (symbols.join(labels.filter(F.col(LABEL).isNotNull()), ID).groupBy("segment", "parameter", "symbol")
            .agg(F.count("*").alias("rows"), F.count_if(F.col(LABEL) == 1).alias("deaths"))
            .withColumn("death_rate", F.col("deaths") / F.col("rows")))


def mortality_by_icu_type(static: DataFrame, labels: DataFrame) -> DataFrame:
    """Deaths, death rate and mean age per ICU type (NULL its own group)."""
    joined = static.join(labels, ID).filter(F.col(LABEL).isNotNull())
    return (joined.groupBy("ICUType")
            .agg(F.count("*").alias("rows"), F.count_if(F.col(LABEL) == 1).alias("deaths"),
                 F.avg("Age").alias("mean_age"))
            .select("ICUType", "rows", "deaths", (F.col("deaths") / F.col("rows")).alias("death_rate"),
                    "mean_age"))


# Reference SQL over the input tables (``long_sql`` and ``static_sql`` are query texts).
OUTCOME_LABELS_SQL = "SELECT record_id AS recordid, in_hospital_death AS mortality FROM patient_outcomes"

OUTCOME_CLASS_COUNTS_SQL = f"""
WITH l AS ({OUTCOME_LABELS_SQL}),
f AS (SELECT recordid, bool_or(mortality = 0) AND bool_or(mortality = 1) AS c FROM l GROUP BY recordid)
SELECT mortality, count(*) AS rows, count(DISTINCT recordid) AS records,
       CASE WHEN mortality IS NOT NULL THEN count(*) / (SELECT count(mortality) FROM l) END AS share,
       count(DISTINCT CASE WHEN c AND mortality IN (0, 1) THEN recordid END) AS conflicting
FROM l JOIN f USING (recordid) GROUP BY mortality
"""


def icu_indicator_sql(static_sql: str) -> str:
    ind = ", ".join(f"CAST(coalesce(ICUType = {k}, false) AS INTEGER) AS ICUType_{k}" for k in (1, 2, 3, 4))
    return f"SELECT recordid, Age, Gender, Height, Weight, {ind} FROM ({static_sql}) s"


def training_table_sql(static_sql: str) -> str:
    hyper = ", ".join(f"h.{c}" for c in hyperparam_columns())
    return f"""
SELECT i.*, {hyper}, o.mortality
FROM ({icu_indicator_sql(static_sql)}) i JOIN gp_hyperparams h USING (recordid)
JOIN ({OUTCOME_LABELS_SQL}) o USING (recordid)
"""


def death_rate_by_icu_type_sql(static_sql: str) -> str:
    return f"""
SELECT ICUType, count(*) AS rows, count(*) FILTER (WHERE mortality = 1) AS deaths,
       count(*) FILTER (WHERE mortality = 1) / count(*) AS death_rate, avg(Age) AS mean_age
FROM ({static_sql}) s JOIN ({OUTCOME_LABELS_SQL}) o USING (recordid)
WHERE mortality IS NOT NULL GROUP BY ICUType
"""


def handover_check_sql(gate_sql: str) -> str:
    values = hyperparam_columns()
    positive = ["sigma2", "ell"] + [c for c in values if c.startswith("kappa_")]
    terms = [f"isnan({c}) OR isinf({c})" + (f" OR {c} <= 0" if c in positive else "") for c in values]
    bad = " OR ".join(f"({t})" for t in terms)
    cols = ", ".join(values)
    return f"""
WITH h AS (SELECT recordid, count(*) AS copies, count(DISTINCT ({cols})) AS distinct_versions,
                  bool_or({bad}) AS invalid FROM gp_hyperparams GROUP BY recordid)
SELECT h.*, g.recordid IS NOT NULL AS in_long, coalesce(g.n_points, 0) AS n_points
FROM h LEFT JOIN ({gate_sql}) g USING (recordid)
"""


def column_profile_sql(table_sql: str, columns) -> str:
    parts = [f"""SELECT '{c}' AS "column", count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls,
  {round2_sql(f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*)")} AS missing_pct,
  avg(CAST({c} AS DOUBLE)) AS mean, stddev_samp(CAST({c} AS DOUBLE)) AS std,
  min(CAST({c} AS DOUBLE)) AS min, max(CAST({c} AS DOUBLE)) AS max FROM ({table_sql}) t""" for c in columns]
    return " UNION ALL ".join(parts)


def death_rate_by_symbol_sql(symbols_sql: str) -> str:
    return f"""
SELECT segment, parameter, symbol, count(*) AS rows, count(*) FILTER (WHERE mortality = 1) AS deaths,
       count(*) FILTER (WHERE mortality = 1) / count(*) AS death_rate
FROM ({symbols_sql}) s JOIN ({OUTCOME_LABELS_SQL}) o USING (recordid)
WHERE mortality IS NOT NULL GROUP BY ALL
"""


# Reference SQL for indicators, the training table, death rates and the hand-over check.
ICU_INDICATORS_SQL = icu_indicator_sql(REPAIRED_STATIC_TABLE_SQL)
TRAINING_TABLE_SQL = training_table_sql(REPAIRED_STATIC_TABLE_SQL)
DEATH_RATE_BY_ICU_TYPE_SQL = death_rate_by_icu_type_sql(REPAIRED_STATIC_TABLE_SQL)
HANDOVER_CHECK_SQL = handover_check_sql(POINT_GATE_SQL)
DEATH_RATE_BY_SYMBOL_SQL = death_rate_by_symbol_sql(SYMBOL_GRID_SQL)

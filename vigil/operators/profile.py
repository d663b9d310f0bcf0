"""Profiles of per-minute series: pivots, descriptions, missingness and correlations.

A *cell* is the mean of all values of one parameter in one time bucket, optionally per
record. Descriptions and correlations run over cells, never over raw lines, so every
group is bounded by the number of time buckets in a stay (or in the cohort's window)
rather than by how many lines were recorded. That bound is what lets the exact
quantiles and the pairwise statistics below stay exact at any data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions import elapsed_minutes, format_fixed2, parse_number, round_half_even
from vigil.functions.sql_text import round2_sql
from vigil.operators.constants import SAX_PARAMETERS
from vigil.operators.cleaning import CLEAN_LONG_TABLE_SQL
from vigil.operators.ranks import quantile, running_counts
from vigil.operators.static import REPAIRED_STATIC_TABLE_SQL

QUARTILES = (0.25, 0.5, 0.75)
DESCRIBE_COLUMNS = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]


def named(name: str = "parameter") -> Column:
    """Parameter name present and containing a non-space character."""
    c = F.col(name)
    return c.isNotNull() & c.rlike(r"\S")


def cell_mean(value: str) -> Column:
    """The mean, held between the extremes: equal values have exactly that value as their mean."""
    return F.greatest(F.min(value), F.least(F.max(value), F.avg(value)))


# ---- cohort extract --------------------------------------------------------------

def cohort_long(series: DataFrame) -> DataFrame:
    """The dashboard's cohort extract as ``(time_min double, parameter, value double)``."""
    return (series.filter(named())
            .select(elapsed_minutes(F.col("time_text")).cast("double").alias("time_min"),
                    F.col("parameter"),
                    parse_number(F.col("value_text")).alias("value")))


def cohort_time_pivot(cohort: DataFrame) -> DataFrame:
    """Mean of all patients' values per (minute, parameter), with the number averaged."""
    return (cohort.filter(F.col("time_min").isNotNull() & F.col("value").isNotNull())
            .groupBy("time_min", "parameter")
            .agg(cell_mean("value").alias("value"), F.count("*").alias("n")))


def cohort_missing_percent(cells: DataFrame) -> DataFrame:
    """Share of observed minutes in which no value of each parameter was recorded.

    The number of observed minutes is a scalar subquery, planned once and broadcast as a
    single value.
    """
    minutes = cells.select(F.count_distinct("time_min")).scalar()
    per_param = cells.groupBy("parameter").agg(F.count("*").alias("cells"))
    pct = round_half_even(F.lit(100.0) * (minutes - F.col("cells")) / minutes, 2)
    return per_param.select("parameter", pct.alias("missing_pct"), F.lit("double").alias("dtype"))


# ---- per-record pivot ------------------------------------------------------------

def record_time_pivot(long: DataFrame, grain: int = 1) -> DataFrame:
    """Per (record, bucket, parameter): mean value and count; ``bucket = floor(time_min / grain)``."""
    bucket = F.floor(F.col("time_min") / F.lit(grain)).cast("bigint")
    return (long.filter(named())
            .withColumn("bucket", bucket)
            .groupBy("recordid", "bucket", "parameter")
            .agg(cell_mean("value").alias("value"), F.count("*").alias("n")))


def record_series(long: DataFrame, recordids: Sequence[int] | None = None,
                  parameters: Sequence[str] = SAX_PARAMETERS) -> DataFrame:
    """Per-minute points of chosen records (default all) and parameters, for plotting."""
    rows = long.filter(F.col("parameter").isin(list(parameters)))
    if recordids is not None:
        rows = rows.filter(F.col("recordid").isin(list(recordids)))
    return (record_time_pivot(rows, 1)
            .select("recordid", "parameter", F.col("bucket").alias("time_min"), "value"))


# ---- descriptions ----------------------------------------------------------------

def describe(cells: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Count, mean, sample deviation, extremes and linear-interpolation quartiles per key."""
    q = F.percentile(F.col(value), list(QUARTILES))
    return (cells.groupBy(*keys)
            .agg(F.count(value).alias("count"), F.avg(value).alias("mean"),
                 F.stddev_samp(value).alias("std"), F.min(value).alias("min"),
                 q.alias("_q"), F.max(value).alias("max"))
            .select(*keys, "count", "mean", "std", "min",
                    F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75"), "max"))


def rounded(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Round the given double columns to 2 decimals, halves to even."""
    return df.select(*[round_half_even(F.col(c), 2).alias(c) if c in columns else F.col(c)
                       for c in df.columns])


def cohort_describe(cells: DataFrame) -> DataFrame:
    return rounded(describe(cells, ["parameter"]), [c for c in DESCRIBE_COLUMNS if c != "count"])


def record_describe(cells: DataFrame) -> DataFrame:
    return describe(cells, ["recordid", "parameter"])


def summary_lines(description: DataFrame) -> DataFrame:
    """One text line per (record, parameter): ``- **P**: mean=M, σ=S, min=A, max=B``."""
    line = F.concat(F.lit("- **"), F.col("parameter"), F.lit("**: mean="), format_fixed2(F.col("mean")),
                    F.lit(", σ="), format_fixed2(F.col("std")),
                    F.lit(", min="), format_fixed2(F.col("min")),
                    F.lit(", max="), format_fixed2(F.col("max")))
    return description.select("recordid", "parameter", line.alias("line"))


# ---- correlations ----------------------------------------------------------------

# Means of a few values differ by this share at most when only their rounding differs.
ROUNDING = 1e-13


def varies(value: str) -> Column:
    """Whether a series of cell means changes by more than the rounding of those means."""
    lo, hi = F.min(value), F.max(value)
    return (hi - lo) > F.lit(ROUNDING) * F.greatest(F.abs(lo), F.abs(hi))


def _pearson(sxy: Column, sxx: Column, syy: Column, n: Column, x_varies: Column, y_varies: Column) -> Column:
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    clipped = F.when(r > 1, F.lit(1.0)).when(r < -1, F.lit(-1.0)).otherwise(r)
    return F.when((n >= 2) & x_varies & y_varies, clipped)


def _correlations(cells: DataFrame, keys: Sequence[str], bucket: str) -> DataFrame:
    """Correlations of all ordered pairs of parameters over the buckets where both have a cell.

    A bucket's cells are gathered once (at most one for each parameter) and its pairs go straight
    into partial sums, so a long stay is spread over its buckets. What is gathered for each key
    after that are its pairs, bounded by the number of parameters.
    """
    def pair(a: Column, b: Column) -> Column:
        return F.struct(a["parameter"].alias("param1"), b["parameter"].alias("param2"), a["value"].alias("x"), b["value"].alias("y"))
    gathered = cells.groupBy(*keys, bucket).agg(F.sort_array(F.collect_list(F.struct("parameter", "value"))).alias("_cells"))
    pairs = F.flatten(F.transform("_cells", lambda a, i: F.transform(
        F.slice("_cells", i + 1, F.size("_cells")), lambda b: pair(a, b))))
    r = _pearson(F.regr_sxy("y", "x"), F.regr_sxx("y", "x"), F.regr_syy("y", "x"), F.count("*"), varies("x"), varies("y"))
    same = F.col("param1") == F.col("param2")
    found = (gathered.select(*keys, F.inline(pairs)).groupBy(*keys, "param1", "param2")
             .agg(r.alias("corr"), F.count("*").alias("n"))
             .withColumn("corr", F.when(same & F.col("corr").isNotNull(), F.lit(1.0)).otherwise(F.col("corr"))))

    # Pairs that never meet are the numbers i * size + j that no pair found has.
    per_key = found.groupBy(*keys).agg(F.collect_list(F.struct("param1", "param2", "corr", "n")).alias("_found"),
                                       F.sort_array(F.collect_list(F.when(same, F.col("param1")))).alias("_names"))
    size = F.size("_names")

    def number(a: Column, b: Column) -> Column:
        return ((F.array_position("_names", a) - 1) * size + F.array_position("_names", b) - 1).cast("int")
    mirrored = F.transform(F.filter("_found", lambda p: p["param1"] != p["param2"]), lambda p: F.struct(
        p["param2"].alias("param1"), p["param1"].alias("param2"), p["corr"].alias("corr"), p["n"].alias("n")))
    met = per_key.filter(size > 0).select(*keys, "_names", F.concat("_found", mirrored).alias("_met"))
    apart = F.transform(
        F.array_except(F.sequence(F.lit(0), size * size - 1), F.transform("_met", lambda p: number(p["param1"], p["param2"]))),
        lambda k: F.struct(F.get("_names", F.floor(k / size).cast("int")).alias("param1"), F.get("_names", k % size).alias("param2"),
                           F.lit(None).cast("double").alias("corr"), F.lit(0).cast("bigint").alias("n")))
    return met.select(*keys, F.inline(F.concat("_met", apart)))


def record_correlation(cells: DataFrame) -> DataFrame:
    """Pearson r of every ordered pair of a record's parameters over shared buckets.

    ``cells`` is :func:`record_time_pivot` output. Pairs that never share a bucket have
    ``n = 0`` and NULL ``corr``; the diagonal is 1 or NULL.
    """
    return _correlations(cells, ["recordid"], "bucket")


def cohort_correlation(cells: DataFrame) -> DataFrame:
    """Pearson r of every ordered pair of the cohort's parameters over shared minutes."""
    return _correlations(cells, [], "time_min")


def top_correlations(correlations: DataFrame, k: int = 5) -> DataFrame:
    """Per record, the ``k`` most positive correlations of distinct pairs (``param1 > param2``).

    Ranked with a window per record over at most P^2 pair rows, P the record's number of
    parameters, so the window input is bounded by the vocabulary, not the line count.
    """
    pairs = correlations.filter((F.col("param1") > F.col("param2")) & F.col("corr").isNotNull())
    # Correlations equal up to rounding noise tie, and ties go to the names.
    rank_key = F.rint(F.col("corr") * 1e12)
    w = Window.partitionBy("recordid").orderBy(rank_key.desc(), "param1", "param2")
    return (pairs.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("recordid", F.col("rank").cast("int").alias("rank"), "param1", "param2", "corr"))


# ---- static table and whole-cohort parameter summaries --------------------------

def missing_percent(df: DataFrame) -> DataFrame:
    """Per column: percentage of NULLs (2 decimals, halves to even) and the type name.

    One aggregation over the table, then the single result row is unpivoted.
    """
    total = F.count(F.lit(1))
    aggs = [round_half_even(F.lit(100.0) * F.count_if(F.col(c).isNull()) / total, 2).alias(c)
            for c in df.columns]
    wide = df.agg(*aggs)
    types = dict(df.dtypes)
    return wide.unpivot([], df.columns, "column", "missing_pct").select(
        "column", "missing_pct",
        F.element_at(F.create_map(*[x for c in df.columns for x in (F.lit(c), F.lit(types[c]))]),
                     F.col("column")).alias("dtype"))


def static_describe(static: DataFrame, columns: Sequence[str] = ("Age", "Height", "Weight")) -> DataFrame:
    """Describe static columns over their non-null values; an all-null column has count 0."""
    cols = list(columns)
    long = static.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [], cols, "column", "value")
    known = long.filter(F.col("value").isNotNull())
    counts = running_counts(known.groupBy("column", "value").agg(F.count("*").alias("_rows")), "column", "value", ["_rows"])
    quartiles = counts.groupBy("column").agg(
        *[quantile("value", "_rows", p).alias(f"q{round(100 * p)}") for p in QUARTILES])
    present = (known.groupBy("column")
               .agg(F.count("*").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
                    F.min("value").alias("min"), F.max("value").alias("max"))
               .join(quartiles, "column").select("column", *DESCRIBE_COLUMNS))
    spark = static.sparkSession
    all_columns = spark.createDataFrame([(c,) for c in cols], "column string")
    out = all_columns.join(present, "column", "left").withColumn(
        "count", F.coalesce(F.col("count"), F.lit(0)).cast("bigint"))
    return rounded(out, [c for c in DESCRIBE_COLUMNS if c != "count"])


def parameter_quantiles_approx(long: DataFrame, probabilities=(0.05, 0.25, 0.5, 0.75, 0.95),
                               accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles per parameter from mergeable sketches (rank error n/accuracy)."""
    probs = list(probabilities)
    agg = (long.filter(F.col("parameter").isNotNull()).groupBy("parameter")
           .agg(F.percentile_approx("value", probs, accuracy).alias("_v"), F.count("*").alias("n")))
    return (agg.select("parameter", "n", F.posexplode("_v").alias("_i", "value"))
            .select("parameter", F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1).alias("p"),
                    "value", "n"))


def parameter_reach_approx(long: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct records per parameter (HyperLogLog++), with exact row counts."""
    return (long.filter(F.col("parameter").isNotNull()).groupBy("parameter")
            .agg(F.approx_count_distinct("recordid", rsd).alias("records"), F.count("*").alias("rows")))


# ---- reference SQL ---------------------------------------------------------------


COHORT_LONG_SQL = r"""
SELECT CAST(TRY_CAST(regexp_extract(time_text, '^\s*(\d+):(\d+)\s*$', 1) AS BIGINT) * 60
            + TRY_CAST(regexp_extract(time_text, '^\s*(\d+):(\d+)\s*$', 2) AS BIGINT) AS DOUBLE) AS time_min,
       parameter,
       CASE WHEN isnan(v) THEN NULL ELSE v END AS value
FROM (SELECT *, TRY_CAST(nullif(regexp_extract(value_text,
        '(?i)^\s*([+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|inf(?:inity)?|nan))\s*$', 1), '') AS DOUBLE) AS v
      FROM cohort_series) s
WHERE parameter IS NOT NULL AND regexp_matches(parameter, '\S')
"""

COHORT_MINUTE_MEANS_SQL = f"""
SELECT time_min, parameter, greatest(min(value), least(max(value), avg(value))) AS value, count(*) AS n
FROM ({COHORT_LONG_SQL}) c WHERE time_min IS NOT NULL AND value IS NOT NULL GROUP BY ALL
"""

COHORT_MISSING_SHARE_SQL = f"""
WITH cells AS ({COHORT_MINUTE_MEANS_SQL})
SELECT parameter, {round2_sql("100.0 * ((SELECT count(DISTINCT time_min) FROM cells) - count(*)) / (SELECT count(DISTINCT time_min) FROM cells)")} AS missing_pct,
       'double' AS dtype
FROM cells GROUP BY parameter
"""


def description_sql(cells_sql: str, keys: str, rounding: bool) -> str:
    """Reference SQL: count, mean, sample deviation, extremes and quartiles per key."""
    r = round2_sql if rounding else (lambda e: e)
    return f"""
SELECT {keys}, count(value) AS count, {r('avg(value)')} AS mean, {r('stddev_samp(value)')} AS std,
       {r('min(value)')} AS min, {r('quantile_cont(value, 0.25)')} AS q25,
       {r('quantile_cont(value, 0.5)')} AS q50, {r('quantile_cont(value, 0.75)')} AS q75,
       {r('max(value)')} AS max
FROM ({cells_sql}) c GROUP BY {keys}
"""


COHORT_DESCRIPTION_SQL = description_sql(COHORT_MINUTE_MEANS_SQL, "parameter", True)


def correlation_sql(cells_sql: str, keys: list[str], bucket: str) -> str:
    """Reference SQL: Pearson r of every ordered pair of parameters over shared buckets."""
    k = ", ".join(keys)
    on_keys = " AND ".join([f"a.{c} = b.{c}" for c in keys] or ["TRUE"])
    sel_keys = "".join(f"p.{c}, " for c in keys)
    return f"""
WITH cells AS ({cells_sql}),
params AS (SELECT DISTINCT {k + ', ' if k else ''}parameter FROM cells),
pairs AS (SELECT {''.join(f'a.{c}, ' for c in keys)}a.parameter AS param1, b.parameter AS param2
          FROM params a JOIN params b ON {on_keys}),
joined AS (SELECT {''.join(f'a.{c}, ' for c in keys)}a.parameter AS param1, b.parameter AS param2,
                  a.value AS x, b.value AS y
           FROM cells a JOIN cells b ON {on_keys} AND a.{bucket} = b.{bucket}),
mom AS (SELECT {k + ', ' if k else ''}param1, param2, count(*) AS n, regr_sxy(y, x) AS sxy,
               regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy,
               max(x) - min(x) > {ROUNDING} * greatest(abs(min(x)), abs(max(x))) AS xv,
               max(y) - min(y) > {ROUNDING} * greatest(abs(min(y)), abs(max(y))) AS yv
        FROM joined GROUP BY ALL)
SELECT {sel_keys}p.param1, p.param2,
       CASE WHEN m.n >= 2 AND m.xv AND m.yv THEN
         CASE WHEN p.param1 = p.param2 THEN 1.0 ELSE greatest(-1.0, least(1.0, m.sxy / sqrt(m.sxx * m.syy))) END
       END AS corr,
       coalesce(m.n, 0) AS n
FROM pairs p LEFT JOIN mom m USING ({k + ', ' if k else ''}param1, param2)
"""


COHORT_PAIR_CORRELATION_SQL = correlation_sql(COHORT_MINUTE_MEANS_SQL, [], "time_min")


def record_minute_means_sql(long_sql: str, grain: int = 1) -> str:
    return f"""
SELECT recordid, CAST(floor(time_min / {grain}) AS BIGINT) AS bucket, parameter,
       greatest(min(value), least(max(value), avg(value))) AS value, count(*) AS n
FROM ({long_sql}) l WHERE parameter IS NOT NULL AND regexp_matches(parameter, '\\S') GROUP BY ALL
"""


def record_description_sql(long_sql: str, grain: int = 1) -> str:
    return description_sql(record_minute_means_sql(long_sql, grain), "recordid, parameter", False)


def record_pair_correlation_sql(long_sql: str, grain: int = 1) -> str:
    return correlation_sql(record_minute_means_sql(long_sql, grain), ["recordid"], "bucket")


def record_top_pairs_sql(long_sql: str, grain: int = 1, k: int = 5) -> str:
    return f"""
SELECT recordid, CAST(rank AS INTEGER) AS rank, param1, param2, corr FROM (
  SELECT *, row_number() OVER (PARTITION BY recordid ORDER BY round(corr * 1e12) DESC, param1, param2) AS rank
  FROM ({record_pair_correlation_sql(long_sql, grain)}) c
  WHERE param1 > param2 AND corr IS NOT NULL) r
WHERE rank <= {k}
"""


def static_missing_share_sql(static_sql: str) -> str:
    cols = [("recordid", "bigint"), ("Age", "double"), ("Gender", "double"), ("Height", "double"),
            ("ICUType", "double"), ("Weight", "double")]
    parts = [f"SELECT '{c}' AS \"column\", {round2_sql(f'100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*)')} "
             f"AS missing_pct, '{t}' AS dtype FROM ({static_sql}) s" for c, t in cols]
    return " UNION ALL ".join(parts)


def static_description_sql(static_sql: str) -> str:
    parts = [f"SELECT '{c}' AS \"column\", {c} AS value FROM ({static_sql}) s" for c in ("Age", "Height", "Weight")]
    long = " UNION ALL ".join(parts)
    return description_sql(f"SELECT * FROM ({long}) u WHERE value IS NOT NULL", '"column"', True)


def record_points_sql(long_sql: str, parameters=SAX_PARAMETERS) -> str:
    names = ", ".join(f"'{p}'" for p in parameters)
    return f"""
SELECT recordid, parameter, bucket AS time_min, value FROM ({record_minute_means_sql(long_sql, 1)}) c
WHERE parameter IN ({names})
"""

# Reference SQL for the record and static profiles, over the input tables.
RECORD_MINUTE_MEANS_SQL = record_minute_means_sql(CLEAN_LONG_TABLE_SQL)
RECORD_DESCRIPTION_SQL = record_description_sql(CLEAN_LONG_TABLE_SQL)
RECORD_PAIR_CORRELATION_SQL = record_pair_correlation_sql(CLEAN_LONG_TABLE_SQL)
RECORD_TOP_PAIRS_SQL = record_top_pairs_sql(CLEAN_LONG_TABLE_SQL)
RECORD_POINTS_SQL = record_points_sql(CLEAN_LONG_TABLE_SQL)
STATIC_MISSING_SHARE_SQL = static_missing_share_sql(REPAIRED_STATIC_TABLE_SQL)
STATIC_DESCRIPTION_SQL = static_description_sql(REPAIRED_STATIC_TABLE_SQL)

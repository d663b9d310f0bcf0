"""Exact quantiles of columns of any length, from ranks found in parallel.

Values are first reduced to counts per distinct value. Each group's values are then cut into ordered
ranges whose number is bounded, running totals over the ranges give each range its offset, and
positions are counted within the ranges. No task or buffer holds a whole column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES_PER_DOUBLING = 64


def value_range(value: Column) -> Column:
    """A whole number that never falls as ``value`` rises; NaN comes last."""
    size = F.floor((F.log2(F.abs(value)) + 1100) * RANGES_PER_DOUBLING)
    return (F.when(F.isnan(value), F.lit(2 ** 62)).when(value == 0, F.lit(0))
            .when(F.abs(value) == float("inf"), F.signum(value).cast("bigint") * F.lit(2 ** 61))
            .otherwise(F.signum(value).cast("bigint") * size))


def running_counts(counts: DataFrame, group: str, value: str, columns: Sequence[str]) -> DataFrame:
    """Add ``<c>_before`` and ``<c>_total``: the group's count below each distinct value, and in all."""
    placed = counts.withColumn("_range", value_range(F.col(value)))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy(group, "_range").agg(*[F.sum(c).alias(f"_{c}") for c in columns])
    offsets = ranges.select(
        F.col(group).alias("_group"), F.col("_range").alias("_at"),
        *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}_offset") for c in columns],
        *[F.sum(f"_{c}").over(Window.partitionBy(group)).alias(f"{c}_total") for c in columns])
    within = Window.partitionBy(group, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return (placed.join(offsets, (F.col(group) == F.col("_group")) & (F.col("_range") == F.col("_at")))
            .select(*counts.columns, *[f"{c}_total" for c in columns],
                    *[(F.col(f"_{c}_offset") + F.coalesce(F.sum(c).over(within), F.lit(0))).alias(f"{c}_before")
                      for c in columns]))


def quantile(value: str, count: str, p: float) -> Column:
    """Aggregate over :func:`running_counts` rows: the quantile by linear interpolation; NULL if empty."""
    position = F.lit(p) * (F.col(f"{count}_total") - 1)
    before, upto = F.col(f"{count}_before"), F.col(f"{count}_before") + F.col(count)

    def at(index: Column) -> Column:
        return F.max(F.when((before <= index) & (index < upto), F.col(value)))

    low, high = at(F.floor(position)), at(F.ceil(position))
    share = F.max(position - F.floor(position))
    return F.when(low == high, low).otherwise(low * (1 - share) + high * share)

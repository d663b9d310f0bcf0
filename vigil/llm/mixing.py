"""Mixing sources to target weights by temperature, as budgeted block permutations."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from vigil.llm.common import split_words, staged
from vigil.sources.tables import read_table

# Entropy to reach, as a share of that of equal weights.
TARGET_EVENNESS = 0.95
# Passes over a source, at most. This limit comes before the entropy.
MAX_PASSES = 2.0
BLOCKS = 64
# Ranges of the order hash in one pass over a source, so that no task sorts a whole source.
RANGES = 1024
CANDIDATES = 15
ROUNDS = 5


def word_count(text_column: str) -> Column:
    """The number of words of a text; 0 for null."""
    return F.coalesce(F.size(split_words(F.col(f"`{text_column}`"))), F.lit(0)).cast("bigint")


def source_tokens(rows: DataFrame) -> DataFrame:
    """Tokens of each source, from rows with ``_source`` and ``_tokens``."""
    return rows.groupBy("_source").agg(F.sum("_tokens").cast("double").alias("_total"))


def mixing_exponent(totals: DataFrame, evenness: float = TARGET_EVENNESS, max_passes: float = MAX_PASSES) -> float:
    """The exponent from 0 to 1 for the sources' token shares.

    A lower exponent makes the weights more equal and repeats small sources more often. The
    result is the highest one that reaches the target entropy, or the lowest within the limit
    of passes if that is higher. Each round tries ``CANDIDATES`` exponents in one aggregation and
    keeps the interval between the two that differ, as bisection does with one.
    """
    size = F.col("_total")
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        tried = [low + (high - low) * k / (CANDIDATES + 1) for k in range(1, CANDIDATES + 1)]
        sums = [part for k, a in enumerate(tried) for part in (
            F.sum(F.pow(size, F.lit(a))).alias(f"w{k}"), F.sum(F.pow(size, F.lit(a)) * F.ln(size)).alias(f"l{k}"))]
        row = totals.filter(size > 0).agg(F.count("*").alias("n"), F.max(size).alias("most"), F.min(size).alias("least"), *sums).first()
        if row["n"] < 2:
            return 1.0

        def may_rise(k: int, a: float, row=row) -> bool:
            entropy = math.log(row[f"w{k}"]) - a * row[f"l{k}"] / row[f"w{k}"]
            return (row["most"] / row["least"]) ** (1 - a) > max_passes or entropy >= evenness * math.log(row["n"])

        rising = [a for k, a in enumerate(tried) if may_rise(k, a)]
        low = max([low, *rising])
        high = min([high, *(a for a in tried if a > low)])
    return high


def mix_sources(rows: DataFrame, id_column: str = "doc_id", source_column: str = "source",
                text_column: str = "text", tokens_column: str | None = None, evenness: float = TARGET_EVENNESS,
                max_passes: float = MAX_PASSES, blocks: int = BLOCKS) -> DataFrame:
    """Repeat rows so that the sources have their target weights, in ``blocks`` of equal mix.

    The token budget is the smallest one that uses every row at least once. The largest source is
    passed over once, and others up to ``max_passes`` times. Every pass is a new permutation, and
    the last one ends where the source's budget does. Adds ``pass_no`` from 0 and ``block`` from
    0, and replaces input columns of these names. Tokens are the text's words, or what
    ``tokens_column`` says. Reading block after block keeps the target
    weights throughout. Null is a source of its own. Rows without a word are used once. Repeated
    rows count as rows of their own.
    """
    names = [c for c in rows.columns if c not in ("pass_no", "block")]
    kept = [F.col(f"`{c}`") for c in names]
    tokens = F.col(f"`{tokens_column}`") if tokens_column else word_count(text_column)
    source = F.coalesce(F.concat(F.lit("="), F.col(f"`{source_column}`").cast("string")), F.lit("null"))
    read = rows.select(*kept, source.alias("_source"), tokens.alias("_tokens"))
    totals = staged(rows.sparkSession, source_tokens(read), "source-tokens")
    exponent = mixing_exponent(totals, evenness, max_passes)

    most = totals.agg(F.max("_total")).first()[0] or 0.0
    passes = F.when(F.col("_total") > 0, F.pow(F.lit(float(most)) / F.col("_total"), F.lit(1 - exponent))).otherwise(1.0)
    plan = totals.select("_source", "_total", F.greatest(F.lit(1.0), F.round(passes, 9)).alias("_passes"))
    last = (F.ceil("_passes") - 1).cast("int")
    order = F.xxhash64("_pass", F.col(f"`{id_column}`"))
    dealt = (read.join(plan, "_source")
             .withColumn("_pass", F.explode(F.sequence(F.lit(0), F.when(F.col("_tokens") > 0, last).otherwise(0))))
             .withColumn("_order", order).withColumn("_range", F.pmod(order, F.lit(RANGES)).cast("int")))

    # Where each range starts in its pass, in tokens: from ids and counts alone.
    group = Window.partitionBy("_source", "_pass")
    starts = (dealt.groupBy("_source", "_pass", "_range").agg(F.sum("_tokens").alias("_sum"))
              .select("_source", "_pass", "_range", F.coalesce(
                  F.sum("_sum").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start")))
    within = (Window.partitionBy("_source", "_pass", "_range").orderBy("_order", F.col(f"`{id_column}`"))
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (dealt.withColumn("_within", F.coalesce(F.sum("_tokens").over(within), F.lit(0)))
              .join(starts, ["_source", "_pass", "_range"])
              .withColumn("_at", F.col("_pass") * F.col("_total") + F.col("_start") + F.col("_within")))
    budget = F.col("_passes") * F.col("_total")
    block = F.when(budget > 0, F.least(F.floor(F.col("_at") / budget * blocks), F.lit(blocks - 1))).otherwise(0)
    return (placed.filter((F.col("_pass") == 0) | (F.col("_at") < budget))
            .select(*kept, F.col("_pass").alias("pass_no"), block.cast("int").alias("block")))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every use of every document in the mix: doc_id, source, pass and block."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count("text").alias("tokens"))
    counted = staged(spark, documents, "document-tokens")
    return mix_sources(counted, tokens_column="tokens").select("doc_id", "source", "pass_no", "block")

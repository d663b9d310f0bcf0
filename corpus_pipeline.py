"""The corpus pipeline: from raw documents to sharded training data.

Each stage takes all the rows that the stage before it kept, and its result is written before
the next one reads it. The stages up to the mix return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import decontamination, mixing, near_duplicates, quality, sharding
from vigil.llm.common import staged, text_key
from vigil.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules or the model reject."""
    return quality.keep_good_documents(docs, quality.fit_quality_model(docs, read_table(spark, sf_dir, "labels")))


def one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of similar ones: the one with the smallest id.

    Of several rows with that id, the one with the smallest digest of the text stays. Documents
    without an id or a text stay if no other document is similar. Classes are made of texts alone,
    so that different texts stay even if they share an id.
    """
    texts = docs.select(F.xxhash64("text").alias("text_id"), "text")
    classes = (near_duplicates.similar_documents(texts, "text_id").filter("text_key is not null")
               .select("class_id", "text_key").distinct())
    keyed = docs.withColumn("_text_key", text_key("text"))
    chosen = (keyed.select("doc_id", F.col("_text_key").alias("text_key")).join(classes, "text_key").groupBy("class_id")
              .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("_best"))
              .select(F.col("_best.doc_id").alias("_id"), F.col("_best.text_key").alias("_key")))
    kept = keyed.filter("_text_key is not null").join(
        chosen, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key")), "leftsemi")
    return (kept.dropDuplicates(["doc_id", "_text_key"]).union(keyed.filter("_text_key is null")).drop("_text_key"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that benchmark passages contaminate."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources until the sources have their target weights."""
    return mixing.mix_sources(docs).select(*docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its shard and its slot there."""
    return sharding.assign_shards(docs, "doc_id")


STAGES = [
    ("quality rules", good_quality),
    ("n-gram Jaccard join", one_of_each_class),
    ("benchmark decontamination", without_benchmarks),
    ("mixing sources to target weights", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(spark, stage(spark, docs, sf_dir), "pipeline")
    return docs

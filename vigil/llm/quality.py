"""Quality rules for documents: boosted trees over statistics of the text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.boosted_trees import BoostedTrees, fit_trees
from vigil.llm.common import word_hashes
from vigil.sources.tables import read_table

# Labelled documents that the model is fitted on, at most. Everything else reads all rows.
TRAINING_ROWS = 20_000
MIN_WORDS = 50
SYMBOLS = b"#*$%&|<>"
SPACE_OR_CONTINUATION = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
UPPER = bytes(range(ord("A"), ord("Z") + 1))
DIGITS = b"0123456789"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# The statistics that the trees see. -1: more of it can only lower the score; 0: free.
FEATURES = {
    "log_words": 0, "word_length": 0, "symbols_per_word": -1, "duplicate_line_share": -1,
    "repeated_word_share": -1, "upper_case_share": -1, "exclamations_per_word": -1,
    "adjacent_repeat_share": -1, "distinct_word_share": 0, "digit_share": 0, "stops_per_word": 0,
}


def repeated_words(hashes: np.ndarray) -> int:
    """How many words stand in a three-word window that the text has twice or more."""
    if len(hashes) < 4:
        return 0
    a, b, c = (np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
    windows = hashes[:-2] * a + (hashes[1:-1] ^ (hashes[1:-1] >> np.uint64(31))) * b + (hashes[2:] >> np.uint64(7)) * c + hashes[2:]
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    starts = np.concatenate([order[1:][same], order[:-1][same]])
    covered = np.zeros(len(hashes), bool)
    for shift in range(3):
        covered[starts + shift] = True
    return int(covered.sum())


def text_statistics(text: bytes | None) -> tuple[tuple[int, ...], tuple[float, ...]]:
    """The counts and the model's features of one text; a null text has no words."""
    text = text or b""
    words = text.split()
    n = len(words)
    chars = len(text.translate(None, SPACE_OR_CONTINUATION))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip()]
    duplicates = len(lines) - len(set(lines))
    hashes = word_hashes(words)
    repeats = repeated_words(hashes)
    some = max(1, n)
    letters = max(1, chars)
    return (n, chars, symbols, duplicates, repeats), (
        float(np.log1p(n)), chars / some, symbols / some, duplicates / max(1, len(lines)), repeats / some,
        (len(text) - len(text.translate(None, UPPER))) / letters, text.count(b"!") / some,
        float((hashes[1:] == hashes[:-1]).sum()) / some, len(set(words)) / some,
        (len(text) - len(text.translate(None, DIGITS))) / letters, text.count(b".") / some)


def statistics_of(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    both = [text_statistics(t) for t in texts]
    return (np.array([c for c, _ in both], np.int64).reshape(len(both), len(COUNTS)),
            np.array([f for _, f in both], float).reshape(len(both), len(FEATURES)))


def training_sample(documents: DataFrame, labels: DataFrame, id_column: str, text_column: str,
                    max_rows: int) -> DataFrame:
    """(features, quality) of at most ``max_rows`` labelled documents, chosen by a hash of the id.

    The chosen labels are few by construction, so they are broadcast to the documents.
    """
    known = labels.filter("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = max_rows / max(1, known.count())
    chance = F.pmod(F.xxhash64(F.lit("training"), F.col("doc_id")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = known.filter(chance < share).limit(max_rows).select(F.col("doc_id").alias("_id"), "quality")

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series(list(statistics_of(texts)[1]))

    texts = documents.select(F.col(id_column).alias("_id"), F.col(text_column).cast("binary").alias("_text"))
    return texts.join(F.broadcast(chosen), "_id").select(features("_text").alias("features"), "quality").limit(max_rows)


def fit_quality_model(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      max_rows: int = TRAINING_ROWS) -> BoostedTrees:
    """Fit the trees on a bounded sample of ``labels`` (doc_id, quality 0 or 1).

    Without any usable label the model accepts everything.
    """
    rows = training_sample(documents, labels, id_column, text_column, max_rows).toPandas()
    x = np.array(rows["features"].tolist(), float).reshape(len(rows), len(FEATURES))
    return fit_trees(x, rows["quality"].to_numpy(float), np.array(list(FEATURES.values())))


def quality_judge(model: BoostedTrees, min_score: float = 0.5):
    """A vectorised function from texts (as binary) to their counts, ``base_failed`` and ``kept``."""
    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, kept boolean, score double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        counts, features = statistics_of(texts)
        out = pd.DataFrame(counts, columns=list(COUNTS))
        out["base_failed"] = (out.n_words < MIN_WORDS) | (100 * out.n_repeat_words > 50 * out.n_words)
        out["score"] = model.probability(features)
        out["kept"] = ~out.base_failed & (out.score >= min_score)
        return out[[*COUNTS, "base_failed", "kept", "score"]]
    return judge


def judge_documents(documents: DataFrame, model: BoostedTrees, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per document: its id, counts, ``base_failed``, ``kept`` and the model's ``score``.

    Null and empty texts have no words and fail the base rules. Repeated rows stay, and other
    columns of the input are not read.
    """
    read = documents.select(F.col(id_column), F.col(text_column).cast("binary").alias("_text"))
    return read.select(id_column, quality_judge(model)("_text").alias("_q")).select(id_column, "_q.*")


def keep_good_documents(documents: DataFrame, model: BoostedTrees, text_column: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text passes the rules and the model."""
    judged = documents.withColumn("_quality", quality_judge(model)(F.col(text_column).cast("binary")))
    return judged.filter("_quality.kept").drop("_quality")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts and the verdict for every row of ``documents``."""
    documents = read_table(spark, tables_dir, "documents")
    return judge_documents(documents, fit_quality_model(documents, read_table(spark, tables_dir, "labels")))

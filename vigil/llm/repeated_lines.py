"""Removing lines that an earlier line repeats, exactly or but for one word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.common import split_words, staged
from vigil.sources.tables import read_table

# One word is at most a third of a line of this length. In a shorter line, no word may be replaced or missing.
MIN_WORDS = 3
# Up to this many words a line is one block of running_xor.
BLOCK = 64


def half_keys(words: Column) -> Column:
    """Hashes of a line's first and last words, up to half of it.

    One edit leaves the words before or after it as they were. So two lines within one edit share
    one of these keys, whichever of them is longer by a word.
    """
    n = F.size(words)

    def halves(h: Column) -> Column:
        return F.array(F.xxhash64(F.slice(words, F.lit(1), h), h, F.lit(0)),
                       F.xxhash64(F.slice(words, n - h + 1, h), h, F.lit(1)))
    both = F.concat(halves(F.floor(n / 2).cast("int")), halves(F.greatest(F.floor((n - 1) / 2), F.lit(1)).cast("int")))
    # A line can be one word short of the shortest that may miss a word.
    return F.when(n >= MIN_WORDS - 1, F.array_distinct(both)).otherwise(F.array().cast("array<bigint>"))


def running_xor(values: Column) -> Column:
    """Element i combines the first i values.

    Appending copies an array, so the values of a long line go in blocks of about the root of their number.
    """
    n = F.size(values)
    step = F.greatest(F.lit(BLOCK), F.ceil(F.sqrt(n)).cast("int"))

    def block(part: Column, start: Column) -> Column:
        combined = F.aggregate(part, F.array(start), lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1).bitwiseXOR(x))))
        return F.slice(combined, F.lit(2), step)
    blocks = F.aggregate(F.sequence(F.lit(0), F.floor((n - 1) / step).cast("int")), F.array(F.array(F.lit(0).cast("bigint"))),
                         lambda acc, b: F.concat(acc, F.array(block(F.slice(values, b * step + 1, step),
                                                                    F.element_at(F.element_at(acc, -1), -1)))))
    return F.flatten(blocks)


def deletion_neighbourhood(lines: DataFrame) -> DataFrame:
    """Hashed variants of lines (line, first, words): the line itself and the line without each word.

    Lines of fewer than ``MIN_WORDS`` words have only themselves.
    ``at`` is the place of the missing word, or -1 for the line itself. A variant's hash combines
    the hashes of its words and of their places, so all variants of a line take one pass over it.
    """
    n = F.size("words")
    hashed = lines.select("line", "first", n.alias("n"), F.transform("words", lambda w, i: F.xxhash64(w, i)).alias("here"),
                          F.transform("words", lambda w, i: F.xxhash64(w, i - 1)).alias("earlier"))
    placed = hashed.select("line", "first", "n", running_xor(F.col("here")).alias("before"), running_xor(F.col("earlier")).alias("after"))
    whole = F.struct(F.lit(-1).alias("at"), F.xxhash64(F.element_at("before", -1), "n").alias("variant"))
    without = F.transform(F.sequence(F.lit(0), F.col("n") - 1), lambda i: F.struct(
        i.alias("at"), F.xxhash64(F.get("before", i).bitwiseXOR(F.element_at("after", -1)).bitwiseXOR(F.get("after", i + 1)),
                                  F.col("n") - 1).alias("variant")))
    variants = F.when(F.col("n") >= MIN_WORDS, F.concat(F.array(whole), without)).otherwise(F.array(whole))
    return placed.select("line", "first", F.inline(variants))


def earliest_partners(variants: DataFrame) -> DataFrame:
    """(line, partner): the earliest place of a line within one edit, where it comes first.

    Equal variants prove the distance: lines that miss a word at the same place differ in that word,
    and a whole line that equals another one without a word differs by that word. Lines that miss
    words at different places can be two edits apart and do not count. Each group is reduced to its
    earliest members, so no pairs are listed.
    """
    whole = F.col("at") < 0
    replaced = (variants.filter(~whole).groupBy("variant", "at").agg(F.min("first").alias("partner"), F.max("first").alias("_last"))
                .filter("partner < _last").select("variant", "at", "partner"))
    edited = (variants.groupBy("variant").agg(F.min(F.when(whole, F.col("first"))).alias("_whole"),
                                              F.min(F.when(~whole, F.col("first"))).alias("_less"))
              .filter("_whole is not null and _less is not null"))
    found = (variants.join(replaced, ["variant", "at"]).select("line", "first", "partner")
             .union(variants.join(edited, "variant").select(
                 "line", "first", F.when(whole, F.col("_less")).otherwise(F.col("_whole")))))
    return found.filter("partner < first").groupBy("line").agg(F.min("partner").alias("partner"))


def repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc, removed): for each document, the numbers of its lines that repeat an earlier one.

    Lines are ordered by document id and line number, from 0. A line goes if an equal one comes
    earlier, or one that differs by a replaced, added or missing word. The earliest stays. The word
    has to be less than half of the longer line: "Read more" does not repeat "Read this". Blank
    lines are not counted or removed. Documents without an id are left alone, and rows that share an
    id and a text are one document.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text")).filter("doc is not null")
    text_lines = (texts.select("doc", F.posexplode(F.split("text", "\n")).alias("no", "line"))
                  .select("doc", "no", F.xxhash64("line").alias("id"), "line"))
    split = text_lines.select("doc", "no", "id", split_words(F.col("line")).alias("words")).filter(F.size("words") > 0)
    lines = staged(spark, split.select("doc", "no", "id", half_keys(F.col("words")).alias("halves")), "lines")
    place = F.struct("doc", "no")
    firsts = lines.groupBy("id").agg(F.min(place).alias("first"), F.max(place).alias("last"))

    halves = lines.select("id", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("id").alias("_a"), F.max("id").alias("_b")).filter("_a < _b").select("half")
    near = halves.join(shared, "half").select("id").distinct()
    wanted = near.join(firsts, "id").select("id", "first.doc", "first.no")
    candidates = staged(spark, text_lines.join(wanted, ["id", "doc", "no"]).select(
        F.col("id").alias("line"), F.struct("doc", "no").alias("first"), split_words(F.col("line")).alias("words"))
        .dropDuplicates(["line"]), "line-candidates")
    partners = earliest_partners(deletion_neighbourhood(candidates))

    removable = (firsts.join(partners, firsts["id"] == partners["line"], "left")
                 .filter("first < last or partner is not null")
                 .select("id", "first", F.col("partner").isNotNull().alias("near")))
    return (lines.join(removable, "id").filter(F.col("near") | (F.struct("doc", "no") > F.col("first")))
            .groupBy("doc").agg(F.sort_array(F.collect_set("no")).alias("removed")))


def remove_repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents, with all their columns, without the lines that earlier lines repeat."""
    found = repeated_lines(documents, id_column, text_column).select(F.col("doc").alias("_doc"), F.col("removed").alias("_removed"))
    kept = F.filter(F.split(F.col(f"`{text_column}`"), "\n"), lambda line, i: ~F.array_contains("_removed", i))
    text = F.when(F.col("_removed").isNull(), F.col(f"`{text_column}`")).otherwise(F.array_join(kept, "\n"))
    return (documents.join(found, documents[id_column] == found["_doc"], "left").withColumn(text_column, text)
            .drop("_doc", "_removed"))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the numbers of its lines and of those that earlier lines repeat, and which these are."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    n_lines = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: F.trim(line, F.lit(" \t\v\f\r")) != ""))
    found = repeated_lines(documents).withColumnRenamed("doc", "doc_id")
    return (documents.select("doc_id", n_lines.cast("bigint").alias("n_lines")).join(found, "doc_id", "left")
            .select("doc_id", "n_lines", F.coalesce(F.size("removed"), F.lit(0)).cast("bigint").alias("n_removed"),
                    F.coalesce("removed", F.array().cast("array<int>")).alias("removed_lines")))

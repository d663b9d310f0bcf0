"""Removing long word sequences that an earlier document already has."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField,
                               StructType)

from vigil.llm.common import map_rows, staged, word_hashes
from vigil.sources.tables import read_table

SPAN = 50
# Words of an edge of the graph. Each span of SPAN words holds SPAN - EDGE + 1 candidates, and the
# one with the smallest hash is in the graph, so equal spans have equal edges.
EDGE = 16
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2 ** 64))
MIX = np.uint64(0xFF51AFD7ED558CCD)
PLACE_BITS = np.uint64(30)
# Marks a path that reaches the first or last word of a text.
END = np.uint64(0xC4CEB9FE1A85EC53)


class Spans:
    """The hashes and graph edges of one document's words."""

    def __init__(self, words: list[bytes], span: int, edge: int):
        n = len(words)
        self.n, self.span, self.edge = n, span, edge
        self.sums = np.zeros(n + 1, np.uint64)
        self.sums[1:] = np.add.accumulate(word_hashes(words) * powers(BASE, n))
        self.shifts = powers(INVERSE, n)
        ranks = scrambled(self.hashes(np.arange(n - edge + 1), edge))
        places = np.arange(n - edge + 1, dtype=np.uint64)
        packed = (ranks >> PLACE_BITS << PLACE_BITS) | places
        least = sliding_minimum(packed, span - edge + 1)
        # The edge's place for each span, which never moves back.
        chosen = (least & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
        first = np.concatenate([[True], chosen[1:] != chosen[:-1]])
        self.places = chosen[first]
        self.edge_of_span = np.cumsum(first) - 1
        self.edges = self.hashes(self.places, edge)

    def hashes(self, starts: np.ndarray, lengths) -> np.ndarray:
        """Hashes of word sequences, which do not depend on where these stand."""
        part = self.sums[starts + lengths] - self.sums[starts]
        return part * self.shifts[starts] + np.asarray(lengths).astype(np.uint64) * MIX

    def paths(self) -> tuple[np.ndarray, np.ndarray]:
        """For each edge, the hash of the words from the edge before through it, and of those from
        it through the next one; at the ends of the text, of all words there and a mark of the end.

        Without the mark, a text that starts or ends where a neighbouring edge does would seem to
        hold that edge, and with it the path beyond."""
        starts = np.concatenate([[0], self.places])
        ends = np.concatenate([self.places + self.edge, [self.n]])
        joined = self.hashes(starts, ends - starts)
        before, after = joined[:-1].copy(), joined[1:].copy()
        before[0] ^= END
        after[-1] ^= END
        return before, after


def powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base)
    out[:1] = 1
    return np.multiply.accumulate(out)


def scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * MIX
    return x ^ (x >> np.uint64(29))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:-step], out[step:])
        have += step
    return out


def signed(x: np.ndarray) -> list[int]:
    return x.view(np.int64).tolist()


EDGE_SCHEMA = StructType([StructField(c, LongType()) for c in ("doc", "edge", "before", "after")])


def graph_edges(texts: DataFrame, span: int, edge: int) -> DataFrame:
    """The edges of each document, with the paths that lead in and out."""
    def edges(doc, text):
        words = text.split() if text else []
        if len(words) >= span:
            found = Spans(words, span, edge)
            before, after = found.paths()
            yield from zip([doc] * len(before), signed(found.edges), signed(before), signed(after), strict=True)
    return map_rows(texts, edges, EDGE_SCHEMA)


def repeated_edges(edges: DataFrame) -> DataFrame:
    """For each document, its edges that others have too: a list of (edge, first_doc, joins).

    Bit 0 of ``joins`` says that the same words lead to the edge wherever it stands, bit 1 that the
    same words follow. Such an edge does not branch on that side.
    """
    shared = (edges.groupBy("edge").agg(
        F.min("doc").alias("first_doc"), F.max("doc").alias("_last"),
        ((F.min("before") == F.max("before")).cast("int")
         + 2 * (F.min("after") == F.max("after")).cast("int")).alias("joins"))
        .filter("first_doc < _last").drop("_last"))
    return (edges.select("doc", "edge").join(shared, "edge")
            .groupBy("doc").agg(F.collect_set(F.struct("edge", "first_doc", "joins")).alias("known")))


def judge_spans(found: Spans, doc: int, known: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Which spans an earlier document surely has, and which must be compared by their hash.

    Edges that do not branch are compacted to one path: each occurrence of an edge brings the whole
    path with it. A span inside its edge's path is therefore in the same documents as the edge.
    """
    table = np.array(sorted((k["edge"], k["first_doc"], k["joins"]) for k in known), np.int64)
    edges = found.edges.view(np.int64)
    at = np.minimum(np.searchsorted(table[:, 0], edges), len(table) - 1)
    shared = table[at, 0] == edges
    joins = np.where(shared, table[at, 2], 0)
    count = len(edges)
    # A path reaches back to the edge before the first one of a run of joined edges.
    order = np.arange(count)
    run = np.maximum.accumulate(np.where(joins & 1, -1, order))
    left = np.where(run < 0, 0, found.places[np.maximum(run, 0)])
    run = np.minimum.accumulate(np.where(joins & 2, count, order)[::-1])[::-1]
    right = np.where(run >= count, found.n, found.places[np.minimum(run, count - 1)] + found.edge)
    starts, edge = np.arange(found.n - found.span + 1), found.edge_of_span
    inside = (left[edge] <= starts) & (starts + found.span <= right[edge])
    earlier = shared & (table[at, 1] < doc)
    return inside & earlier[edge], ~inside & shared[edge]


def span_owners(texts: DataFrame, span: int, edge: int) -> DataFrame:
    """The hashes of the spans that branch, one row per document and hash."""
    def hashes(doc, text, known):
        words = text.split() if text and known else []
        if len(words) >= span:
            found = Spans(words, span, edge)
            _, open_spans = judge_spans(found, doc, known)
            for value in signed(np.unique(found.hashes(np.flatnonzero(open_spans), span))):
                yield doc, value
    schema = StructType([StructField("doc", LongType()), StructField("span", LongType())])
    return map_rows(texts, hashes, schema)


def remove_repeated_spans(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          span: int = SPAN, edge: int = EDGE) -> DataFrame:
    """Per document its id, ``n_words``, ``n_removed``, ``kept_sha256`` and ``removed``.

    A word is removed if it lies in ``span`` consecutive words that also stand in a document with a
    smaller id. All spans are judged on the input. ``removed`` lists the removed runs of words as
    [first, end). Rows stay one to one: rows that share an id do not count as earlier than each
    other, and a document without an id is neither changed nor compared. A null text has no words.
    Other columns of the input are not read.

    The texts are dealt out by id once: both steps that read them beside their edges have the same
    join, whose exchange Spark reuses. Edges and the spans that branch are small beside the texts.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).cast("bigint").alias("doc"), F.col(text_column).cast("binary").alias("text"))
    edges = staged(spark, graph_edges(texts.filter("doc is not null"), span, edge), "span-edges")
    known = staged(spark, repeated_edges(edges), "span-known")
    informed = texts.join(known, "doc", "left")
    owners = span_owners(informed, span, edge)
    firsts = (owners.groupBy("span").agg(F.min("doc").alias("_first"), F.max("doc").alias("_last"))
              .filter("_first < _last").drop("_last"))
    repeated = (owners.join(firsts, "span").filter("_first < doc").groupBy("doc")
                .agg(F.collect_list("span").alias("repeated")))

    def clean(doc, text, known, repeated):
        words = text.split() if text else []
        removed = np.zeros(len(words) + 1, np.int64)
        if known and len(words) >= span:
            found = Spans(words, span, edge)
            gone, open_spans = judge_spans(found, doc, known)
            if repeated:
                places = np.flatnonzero(open_spans)
                gone[places[np.isin(found.hashes(places, span).view(np.int64), np.array(repeated, np.int64))]] = True
            starts = np.flatnonzero(gone)
            np.add.at(removed, starts, 1)
            np.add.at(removed, starts + span, -1)
        covered = np.cumsum(removed)[:-1] > 0
        edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8)))
        kept = [w for w, gone in zip(words, covered.tolist(), strict=True) if not gone] if len(edges) else words
        yield (doc, len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest(),
               edges.reshape(-1, 2).tolist())

    schema = StructType([
        StructField(id_column, LongType()), StructField("n_words", LongType()), StructField("n_removed", LongType()),
        StructField("kept_sha256", StringType()), StructField("removed", ArrayType(ArrayType(IntegerType())))])
    return map_rows(informed.join(repeated, "doc", "left"), clean, schema)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of documents before it."""
    return remove_repeated_spans(read_table(spark, tables_dir, "documents")).drop("removed")

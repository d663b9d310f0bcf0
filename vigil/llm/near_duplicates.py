"""Joining documents whose word n-grams are similar, with Bayesian pruning of candidates."""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from vigil.llm.common import arrow_fields, map_rows, staged, text_key, word_hashes
from vigil.llm.components import connected_components
from vigil.sources.tables import read_table

NGRAM = 5
SIMILARITY = 0.8
# MinHash values of a document, in bands. Two documents are compared if they agree in a whole
# band; a pair with similarity 0.8 misses all bands with probability 3e-6.
BANDS = 24
ROWS = 4
HASHES = BANDS * ROWS
# Values compared before each look at the posterior, and the probability below which a pair is dropped.
STEP = 16
TOLERANCE = 1e-6
# Members of a band's group that one task compares with each other. Larger groups are tiled.
TILE = 512

MULTIPLIERS = np.random.default_rng(5).integers(0, 2 ** 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = np.random.default_rng(6).integers(0, 2 ** 63, HASHES, np.uint64)


def ngram_set(text: bytes | None, ngram: int = NGRAM) -> np.ndarray:
    """The sorted hashes of a text's n-grams. A shorter text with words is one n-gram."""
    words = text.split() if text else []
    if len(words) <= ngram:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashes = word_hashes(words)
    count = len(words) - ngram + 1
    mixed = np.zeros(count, np.uint64)
    for k in range(ngram):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[k:k + count]
    return np.unique(mixed)


def min_hashes(grams: np.ndarray) -> np.ndarray:
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(grams), 4096):
        least = np.minimum(least, (grams[at:at + 4096, None] * MULTIPLIERS + OFFSETS).min(axis=0))
    return (least >> np.uint64(32)).astype(np.uint32)


def band_keys(values: np.ndarray) -> list[int]:
    return [xxhash.xxh3_64_intdigest(values[b * ROWS:(b + 1) * ROWS].tobytes(), b) - 2 ** 63 for b in range(BANDS)]


def fewest_matches(similarity: float, tolerance: float = TOLERANCE, step: int = STEP) -> list[int]:
    """For each number of values compared, the matches a pair needs to stay.

    With a uniform prior, m matches of n leave a Beta(m + 1, n - m + 1) posterior. Its probability
    above the threshold t equals that of at most m successes in n + 1 trials with chance t.
    """
    needed = []
    for n in range(step, HASHES + 1, step):
        total, m = 0.0, -1
        while total < tolerance:
            m += 1
            total += comb(n + 1, m) * similarity ** m * (1 - similarity) ** (n + 1 - m)
        needed.append(m)
    return needed


def group_pairs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of rows within consecutive groups of these sizes."""
    starts = np.cumsum(sizes) - sizes
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for size in np.unique(sizes[sizes > 1]):
        i, j = np.triu_indices(size, 1)
        at = starts[sizes == size][:, None]
        left.append((at + i).ravel())
        right.append((at + j).ravel())
    return np.concatenate(left), np.concatenate(right)


def surviving_pairs(values: np.ndarray, left: np.ndarray, right: np.ndarray, needed: list[int]):
    """Drop pairs as soon as their matches so far make the threshold improbable."""
    matches = np.zeros(len(left), np.int64)
    for k, least in enumerate(needed):
        part = slice(k * STEP, (k + 1) * STEP)
        matches = matches + (values[left, part] == values[right, part]).sum(axis=1)
        stays = matches >= least
        left, right, matches = left[stays], right[stays], matches[stays]
    return left, right


def first_shared_band(values: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    same = (values[left] == values[right]).reshape(len(left), BANDS, ROWS).all(axis=2)
    return same.argmax(axis=1)


def in_whole_groups(batches, key: str = "tile"):
    """Regroup Arrow batches sorted by ``key`` so that no group is cut in two."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        last = keys[-1]
        cut = int(np.searchsorted(keys.to_numpy(), last.as_py()))
        if cut or waiting and waiting[-1].column(key)[-1] != last:
            yield pa.Table.from_batches([*waiting, batch.slice(0, cut)])
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield pa.Table.from_batches(waiting)


def group_sizes(keys: np.ndarray) -> np.ndarray:
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    return np.diff(edges)


PARTNERS = StructType([StructField("tile", LongType()), StructField("node", LongType()),
                       StructField("partners", ArrayType(LongType()))])


def prune_tiles(members: DataFrame, similarity: float) -> DataFrame:
    """Compare the MinHash values within each tile and list each member's surviving partners.

    A pair that meets in several bands is only looked at in the first of them. Both members of a
    pair get a row; the one with the larger id has the list.
    """
    needed = fewest_matches(similarity)

    def prune(batches):
        target = pa.schema(arrow_fields(PARTNERS))
        for table in in_whole_groups(batches):
            tiles, nodes = table["tile"].to_numpy(), table["node"].to_numpy()
            side, band = table["side"].to_numpy(), table["band"].to_numpy()
            values = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint32).reshape(len(nodes), HASHES)
            sizes = group_sizes(tiles)
            for sizes_part, offset in bounded_parts(sizes):
                left, right = group_pairs(sizes_part)
                left, right = left + offset, right + offset
                # A tile of two blocks only compares across them; side is -1 in a tile of one.
                across = (side[left] != side[right]) | (side[left] < 0)
                left, right = surviving_pairs(values, left[across], right[across], needed)
                once = first_shared_band(values, left, right) == band[left]
                left, right = left[once], right[once]
                if not len(left):
                    continue
                swap = nodes[left] > nodes[right]
                low, high = np.where(swap, right, left), np.where(swap, left, right)
                order = np.argsort(high, kind="stable")
                rows = np.unique(np.concatenate([low, high]))
                ends = np.searchsorted(high[order], rows, side="right")
                begins = np.searchsorted(high[order], rows, side="left")
                partners = nodes[low[order]]
                lists = [partners[a:b] for a, b in zip(begins, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tiles[rows]), pa.array(nodes[rows]), pa.array(lists, pa.list_(pa.int64()))],
                    schema=target)
    return members.mapInArrow(prune, PARTNERS)


def bounded_parts(sizes: np.ndarray, most_pairs: int = 500_000):
    """Runs of whole groups with a bounded number of pairs, and the row where each run starts."""
    pairs = np.cumsum(sizes * (sizes - 1) // 2)
    part = pairs // most_pairs
    offset = 0
    for which in np.unique(part):
        chosen = sizes[part == which]
        yield chosen, offset
        offset += int(chosen.sum())


LINKS = StructType([StructField("node", LongType()), StructField("links", LongType()), StructField("root", LongType())])


def verify_tiles(rows: DataFrame, similarity: float, ngram: int) -> DataFrame:
    """Compute the exact similarity of the listed pairs.

    Returns per tile and document its links, counted in documents, and the smallest document that
    the tile's links connect it to. That keeps what is connected without a row for every pair.
    """
    def verify(batches):
        target = pa.schema(arrow_fields(LINKS))
        for table in in_whole_groups(batches):
            sizes = group_sizes(table["tile"].to_numpy())
            at = 0
            for size in sizes.tolist():
                part, at = table.slice(at, size), at + size
                out = verify_tile(part["node"].to_pylist(), part["copies"].to_pylist(), part["partners"].to_pylist(),
                                  (t.as_py() for t in part["text"]), similarity, ngram)
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], schema=target)
    return rows.mapInArrow(verify, LINKS)


def verify_tile(nodes, copies, partners, texts, similarity: float, ngram: int) -> list[tuple[int, int, int]]:
    grams = {node: ngram_set(text, ngram) for node, text in zip(nodes, texts, strict=True)}
    weight = dict(zip(nodes, copies, strict=True))
    links = dict.fromkeys(nodes, 0)
    root = {node: node for node in nodes}

    def find(node: int) -> int:
        while root[node] != node:
            root[node] = node = root[root[node]]
        return node

    for node, others in dict(zip(nodes, partners, strict=True)).items():
        own = grams[node]
        for other in others:
            theirs = grams[other]
            both = len(own) + len(theirs)
            # |A & B| / |A | B| >= s, without the division
            if min(len(own), len(theirs)) * (1 + similarity) < similarity * both - 1e-9:
                continue
            joined = np.concatenate([own, theirs])
            joined.sort(kind="stable")
            common = int(np.count_nonzero(joined[1:] == joined[:-1]))
            if common * (1 + similarity) >= similarity * both - 1e-9:
                links[node] += weight[other]
                links[other] += weight[node]
                a, b = find(node), find(other)
                root[max(a, b)] = min(a, b)
    return [(node, n, find(node)) for node, n in links.items() if n]


def similar_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      similarity: float = SIMILARITY, ngram: int = NGRAM) -> DataFrame:
    """One row per document: its id, ``class_id``, ``n_links`` and ``text_key``.

    Two documents are linked if the Jaccard similarity of their sets of ``ngram`` consecutive words
    is at least ``similarity``. ``n_links`` counts a document's links, and ``class_id`` is the
    smallest id that links lead to. Equal texts are compared as one. Texts without words have no
    links but those to equal texts, and null texts none at all. Rows that share an id count as one
    document with several texts: they are in one class, and each row has the links of its own text.
    A document without an id is named by a hash of its text. Rows stay one to one, and other columns
    of the input are not read.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).cast("bigint").alias("doc"), F.col(text_column).cast("binary").alias("text"))
    keyed = texts.withColumn("key", text_key("text"))
    # Texts are compared under a hash of their own, as an id can have several. Ids only name the classes.
    named = keyed.filter("key is not null").withColumn("node", F.xxhash64("key"))
    nodes = staged(spark, named.groupBy("key", "node").agg(F.coalesce(F.min("doc"), F.first("node")).alias("name"),
                                                           F.count("*").alias("copies")), "near-texts")

    sketch_type = StructType([StructField("node", LongType()), StructField("sketch", BinaryType()),
                              StructField("bands", ArrayType(LongType()))])

    def sketch(name, text):
        grams = ngram_set(text, ngram)
        if len(grams):
            values = min_hashes(grams)
            yield name, values.tobytes(), band_keys(values)

    sketches = staged(spark, map_rows(named.select("node", "text"), sketch, sketch_type), "near-sketches")
    bands = sketches.select("node", F.posexplode("bands").alias("band", "value")).distinct()
    groups = bands.groupBy("band", "value").agg(F.count("*").alias("size")).filter("size > 1")
    # Blocks of a group are compared with themselves and with each other, one tile for each pair.
    blocks = F.ceil(F.col("size") / F.lit(TILE)).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    tiles = (bands.join(groups, ["band", "value"]).withColumn("blocks", blocks).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("node", "band", F.xxhash64("band", "value", F.least("own", "other"), F.greatest("own", "other")).alias("tile"),
                     F.when(F.col("own") == F.col("other"), -1).otherwise((F.col("own") > F.col("other")).cast("int")).alias("side")))
    one_sketch = sketches.select("node", "sketch").dropDuplicates(["node"])
    members = tiles.join(one_sketch, "node").repartition("tile").sortWithinPartitions("tile")
    pairs = staged(spark, prune_tiles(members, similarity), "near-pairs")

    compared = (pairs.join(nodes.select("node", "copies"), "node").join(named.select("node", "text").dropDuplicates(["node"]), "node")
                .select("tile", "node", "copies", "partners", "text").repartition("tile").sortWithinPartitions("tile"))
    links = staged(spark, verify_tiles(compared, similarity, ngram), "near-links")
    several = (named.filter("doc is not null").groupBy("doc").agg(F.min("node").alias("root"), F.max("node").alias("_last"))
               .filter("root < _last").select("doc", "root"))
    same_id = named.join(several, "doc").filter("node != root").select("node", "root")
    components = connected_components(links.filter("node != root").select("node", "root").union(same_id))
    class_names = (components.join(nodes.select("node", "name"), "node")
                   .groupBy("component").agg(F.min("name").alias("class_id")))
    classes = components.join(class_names, "component").select("node", "class_id")
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    answers = (nodes.join(counted, "node", "left").join(classes, "node", "left")
               .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("class_id", "name").alias("class_id")))
    return (keyed.select("doc", "key").join(answers, "key", "left")
            .select(F.col("doc").alias(id_column), F.coalesce("class_id", "doc").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"), F.col("key").alias("text_key")))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of similar documents and the number of links of every document."""
    return similar_documents(read_table(spark, tables_dir, "documents")).drop("text_key")

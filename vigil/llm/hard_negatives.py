"""Mining hard negatives for contrastive training, with exact scores from subset-sum tables."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.common import staged
from vigil.llm.near_duplicates import in_whole_groups
from vigil.sources.tables import read_table

# Vectors in a block, anchors in a group, and anchors whose tables are held at once.
BLOCK = 4096
ANCHORS = 1024
TABLES = 64
SCALE = 256
# Scaled components beyond this size could overflow a 64-bit score.
LARGEST = 2 ** 26

BLOCKS = "block bigint, ids binary, labels binary, planes int, bits binary"
GROUPS = "team bigint, anchor_ids binary, anchor_labels binary, vectors binary"
POSITIVES = "team bigint, anchor_id bigint, positive_id bigint, positive_score bigint"
NEGATIVES = "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"


def whole_vectors(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and scaled integer vectors of the usable rows, one for each id, by id."""
    lists = table["vector"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    scaled = np.floor(flat * SCALE)
    row = np.repeat(np.arange(len(sizes)), sizes)
    usable = np.ones(len(sizes), bool)
    usable[row[~(np.abs(scaled) < LARGEST)]] = False
    vectors = np.zeros((len(sizes), width), np.int64)
    inside = usable[row]
    column = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    vectors[row[inside], column[inside]] = scaled[inside]
    ids, labels = table["id"].to_numpy()[usable], table["label"].to_numpy()[usable]
    vectors = vectors[usable]
    order = np.lexsort((*vectors.T[::-1], labels, ids))
    order = order[np.concatenate([[True], ids[order][1:] != ids[order][:-1]])] if len(order) else order
    return ids[order], labels[order], vectors[order]


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Bytes by plane, group of eight dimensions and vector: one bit of each of the eight components.

    Components are two's complement numbers, so the last plane holds the signs.
    """
    top = max(int(vectors.max(initial=0)), -int(vectors.min(initial=0)) - 1)
    planes = top.bit_length() + 1
    bits = (vectors[None] >> np.arange(planes)[:, None, None]) & 1
    return np.ascontiguousarray(np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").transpose(0, 2, 1))


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight dimensions, the sums of all 256 subsets of each anchor's components."""
    groups = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), np.int64)
    for k in range(8):
        sums[:, 2 ** k:2 ** (k + 1)] = sums[:, :2 ** k] + groups[:, k, None]
    return sums


def table_scores(anchors: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Inner products by anchor and vector, from lookups, shifts and sums.

    A byte of a vector's bit plane picks the sum of the anchor's components where its bits are set.
    Planes are added from the highest, doubling in between; that of the signs counts negative.
    """
    sums = subset_sums(anchors)
    most = 2 ** len(bits) * int(np.abs(anchors).sum(axis=1).max(initial=0))
    sums = sums.astype(np.int32 if most < 2 ** 31 else np.int64)
    total = np.zeros((bits.shape[2], len(anchors)), sums.dtype)
    for k in range(len(bits) - 1, -1, -1):
        total *= 2
        for group, picked in zip(sums, bits[k], strict=True):
            if k == len(bits) - 1:
                total -= group[picked]
            else:
                total += group[picked]
    return total.T


def vector_blocks(rows: DataFrame, key: str, count: int, width: int, for_anchors: bool) -> DataFrame:
    """Pack rows into ``count`` blocks of about equal size, one row each."""
    names = [f.split()[0] for f in (GROUPS if for_anchors else BLOCKS).split(", ")]

    def pack(batches):
        for table in in_whole_groups(batches, "block"):
            edges = np.flatnonzero(np.diff(table["block"].to_numpy(), prepend=-1, append=-1))
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                part = table.slice(start, end - start)
                ids, labels, vectors = whole_vectors(part, width)
                if not len(ids):
                    continue
                head = [part["block"][0].as_py(), ids.astype(np.int64).tobytes(), labels.astype(np.int64).tobytes()]
                if for_anchors:
                    values = [*head, vectors.tobytes()]
                else:
                    bits = bit_planes(vectors)
                    values = [*head, len(bits), bits.tobytes()]
                types = [pa.int64(), pa.binary(), pa.binary(), *([pa.int32()] if not for_anchors else []), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], names=names)

    return (rows.withColumn("block", F.pmod(F.xxhash64(F.lit(key), "id"), F.lit(count)))
            .repartition(count, "block").sortWithinPartitions("block")
            .mapInArrow(pack, GROUPS if for_anchors else BLOCKS))


def unpack(row: dict, width: int):
    ids, labels = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64)
    bits = np.frombuffer(row["bits"], np.uint8).reshape(row["planes"], width // 8, len(ids))
    anchor_ids, anchor_labels = np.frombuffer(row["anchor_ids"], np.int64), np.frombuffer(row["anchor_labels"], np.int64)
    return ids, labels, bits, anchor_ids, anchor_labels, np.frombuffer(row["vectors"], np.int64).reshape(-1, width)


def block_positives(row: dict, width: int, positives: int) -> list[np.ndarray]:
    """Each anchor's best rows of its own label within one block."""
    ids, labels, bits, anchor_ids, anchor_labels, vectors = unpack(row, width)
    out = []
    for label in np.unique(anchor_labels):
        same, asked = np.flatnonzero(labels == label), np.flatnonzero(anchor_labels == label)
        for at in range(0, len(asked) if len(same) else 0, TABLES):
            part = asked[at:at + TABLES]
            scores = table_scores(vectors[part], bits[:, :, same]).astype(np.int64)
            best = np.argsort(-scores, axis=1, kind="stable")[:, :positives + 1]
            anchor = np.repeat(anchor_ids[part], best.shape[1])
            found, score = ids[same][best].ravel(), np.take_along_axis(scores, best, 1).ravel()
            other = found != anchor
            out.append(np.stack([np.full(other.sum(), row["team"]), anchor[other], found[other], score[other]]))
    return out


def block_negatives(row: dict, width: int, negatives: int, low: int, high: int) -> list[np.ndarray]:
    """For each anchor and positive, the best rows of other labels in range within one block."""
    ids, labels, bits, anchor_ids, anchor_labels, vectors = unpack(row, width)
    pairs = np.array([[p["anchor_id"], p["positive_id"], p["positive_score"]] for p in row["pairs"]], np.int64)
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    out = []
    for at in range(0, len(anchor_ids), TABLES):
        scores = table_scores(vectors[at:at + TABLES], bits).astype(np.int64)
        for anchor, label, own in zip(anchor_ids[at:], anchor_labels[at:], scores, strict=False):
            first, last = np.searchsorted(pairs[:, 0], [anchor, anchor + 1])
            asked = pairs[first:last]
            least, most = -(-low * asked[:, 2] // 100), high * asked[:, 2] // 100
            if not (least <= most).any():
                continue
            other = np.flatnonzero((labels != label) & (own >= least.min()) & (own <= most.max()))
            other = other[np.argsort(-own[other], kind="stable")]
            found = own[other]
            begins = np.searchsorted(-found, -most, side="left")
            ends = np.minimum(np.searchsorted(-found, -least, side="right"), begins + negatives)
            for pair, begin, end in zip(asked, begins, ends, strict=True):
                if begin < end:
                    out.append(np.stack([*np.repeat(pair[[0, 1, 2], None], end - begin, 1), ids[other[begin:end]], found[begin:end]]))
    return out


def per_tile(tiles: DataFrame, make, schema: str) -> DataFrame:
    names = [f.split()[0] for f in schema.split(", ")]

    def run(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                found = make(batch.slice(k, 1).to_pylist()[0])
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found, axis=1)], names=names)
    return tiles.mapInArrow(run, schema)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_column: str = "vec_id", vector_column: str = "embedding",
                   label_column: str = "label", positives: int = 5, negatives: int = 10, low: int = 30,
                   high: int = 90) -> DataFrame:
    """For each anchor and each of its ``positives`` nearest rows of its label, the nearest rows of
    other labels whose score is between ``low`` and ``high`` percent of the positive's.

    A score is the inner product of the vectors in whole 256ths, rounded down; ties go to the smaller
    id. All anchors are scored against all rows, block by block. Rows with a null id or label, or
    with a null, infinite or huge (2 ** 18 and more) component or no vector take no part. Shorter
    vectors count as padded with zeros. Of rows that share an id, the one with the smallest label, then
    vector, stands for all. Other columns are not read. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = (vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(label_column).cast("bigint").alias("label"),
                           F.col(vector_column).alias("vector"), is_anchor.alias("asks"))
            .filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
                    & ~F.exists("vector", lambda x: x.isNull())))
    size = rows.agg(F.count("*").alias("rows"), F.count_if("asks").alias("anchors"), F.max(F.size("vector")).alias("width")).first()
    width = 8 * max(1, ceil((size.width or 0) / 8))
    count, teams = max(1, ceil(size.rows / BLOCK)), max(1, ceil(size.anchors / ANCHORS))
    blocks = staged(spark, vector_blocks(rows.drop("asks"), "vectors", count, width, False), "negative-blocks")
    anchors = staged(spark, vector_blocks(rows.filter("asks").drop("asks"), "anchors", teams, width, True), "negative-anchors")

    def tiles(asking: DataFrame) -> DataFrame:
        every = asking.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<bigint>")))
        # Spark underrates the size of the repeated anchors, so it may not choose to broadcast them.
        return every.repartition(count, "block").hint("merge").join(blocks.repartition(count, "block"), "block")

    def ranked(found: DataFrame, keys: list[str], score: str, of: str, most: int) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), of))
        return found.withColumn("rank", place).filter(F.col("rank") <= most)

    nearest = per_tile(tiles(anchors), lambda row: block_positives(row, width, positives), POSITIVES)
    pairs = ranked(nearest, ["team", "anchor_id"], "positive_score", "positive_id", positives)
    # A group holds a bounded number of anchors, and each of them a bounded number of positives.
    asked = pairs.groupBy("team").agg(F.collect_list(F.struct("anchor_id", "positive_id", "positive_score")).alias("pairs"))
    asking = staged(spark, anchors.join(asked, "team"), "negative-pairs")
    found = per_tile(tiles(asking), lambda row: block_negatives(row, width, negatives, low, high), NEGATIVES)
    return (ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; every seventh embedding has its next label."""
    table = read_table(spark, tables_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(table.withColumn("label", label), F.col("vec_id") % 100 == 0)

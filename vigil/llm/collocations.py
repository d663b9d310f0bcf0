"""Mining phrases whose words occur together far more often than apart."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.common import staged
from vigil.llm.near_duplicates import in_whole_groups
from vigil.llm.quotient_filter import Packing, compact, merged, mixed
from vigil.sources.tables import read_table

LONGEST = 5
MIN_COUNT = 100
TOP = 2000
# Bytes of text in a chunk, words that share a vocabulary, and counters that a task gathers before it
# sends them on.
CHUNK_BYTES = 4_000_000
BOOK_WORDS = 400_000
HELD_COUNTERS = 4_000_000
# Bits of the table that tells which shorter phrases are frequent; its size is fixed.
FREQUENT_BITS = 26

# Sentence marks and line ends part the text; a full stop stands for all of them.
MARKS = bytes.maketrans(b",;:!?\n\v\f\r\t", b"......... ")

CHUNKS = "book bigint, lang string, words array<string>, counts array<bigint>, tokens binary"
RUNS = "quotient bigint, remainders binary, counts binary, kind string"
PHRASES = "ids array<int>, a bigint, slot bigint"


class Book:
    """The vocabulary of one language in a task: each word's number and count."""

    def __init__(self, number: int, lang: str):
        self.number, self.lang = number, lang
        self.index: dict[bytes, int] = {b".": -1}
        self.counts = np.zeros(0, np.int64)

    def tokens(self, texts: list[bytes]) -> np.ndarray:
        """The texts as word numbers. Ends of pieces and texts are -1.

        A-Z are lower-cased; a word is a run of anything but spaces and tabs.
        """
        tokens = b".".join(texts).lower().translate(MARKS).replace(b".", b" . ").split()
        new = [w for w in dict.fromkeys(tokens) if w not in self.index]
        self.index.update(zip(new, range(len(self.index) - 1, len(self.index) - 1 + len(new)), strict=True))
        numbers = np.fromiter(map(self.index.__getitem__, tokens), np.int32, len(tokens))
        counts = np.bincount(numbers[numbers >= 0], minlength=len(self.index) - 1)
        counts[:len(self.counts)] += self.counts
        self.counts = counts
        return numbers

    def rows(self, tokens: np.ndarray | None = None) -> pa.RecordBatch:
        """A row with a chunk of the texts, or the one with the words."""
        words = None if tokens is not None else [w.decode("utf-8", "replace") for w in list(self.index)[1:]]
        values = [self.number, self.lang, words, None if words is None else self.counts, None if tokens is None else tokens.tobytes()]
        types = [pa.int64(), pa.string(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)],
                                          names=["book", "lang", "words", "counts", "tokens"])


def text_chunks(documents: DataFrame) -> DataFrame:
    """Texts in chunks of one language, and the vocabularies that tell what their numbers mean."""
    def run(batches):
        number = TaskContext.get().partitionId() << 32
        books: dict[str, Book] = {}
        waiting: dict[str, list[bytes]] = {}
        size = 0

        def chunks():
            nonlocal number
            for lang, texts in waiting.items():
                if lang not in books:
                    number += 1
                    books[lang] = Book(number, lang)
                yield books[lang].rows(books[lang].tokens(texts))
                if len(books[lang].index) > BOOK_WORDS:
                    yield books.pop(lang).rows()

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                if text.is_valid:
                    waiting.setdefault(lang, []).append(text.as_buffer().to_pybytes())
                    size += len(waiting[lang][-1])
                if size >= CHUNK_BYTES:
                    yield from chunks()
                    waiting, size = {}, 0
        yield from chunks()
        for book in books.values():
            yield book.rows()
    return documents.mapInArrow(run, CHUNKS)


def frequent_entries(chunks: DataFrame, least: int) -> DataFrame:
    """The vocabulary entries of words that occur ``least`` times in their language.

    The entries of a word meet once. There they get the word's count ``a`` and its number ``id``.
    The numbers are nearly gapless.
    """
    buckets = 256
    entries = (chunks.filter("words is not null").select("book", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "entry"))
               .select("book", "lang", "at", F.col("entry.words").alias("word"), F.col("entry.counts").alias("count")))
    often = (entries.withColumn("a", F.sum("count").over(Window.partitionBy("lang", "word"))).filter(F.col("a") >= least)
             .withColumn("bucket", F.pmod(F.xxhash64("lang", "word"), F.lit(buckets))))
    place = F.dense_rank().over(Window.partitionBy("bucket").orderBy("lang", "word"))
    return often.select("book", "at", "lang", "word", "a", ((place - 1) * buckets + F.col("bucket")).cast("int").alias("id"))


def coded_chunks(chunks: DataFrame, entries: DataFrame) -> DataFrame:
    """The chunks as numbers of frequent words. Any other word parts the text like a full stop."""
    ids = (entries.groupBy("book").agg(F.collect_list(F.struct("at", "id")).alias("pairs"))
           .select("book", F.col("pairs.at").alias("at"), F.col("pairs.id").alias("ids")))

    def run(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                tokens = np.frombuffer(batch["tokens"][k].as_py(), np.int32)
                at, found = (batch[c][k].values.to_numpy() for c in ("at", "ids"))
                # The last entry answers for -1.
                table = np.full(max(int(tokens.max(initial=0)), int(at.max())) + 2, -1, np.int32)
                table[at] = found
                yield pa.RecordBatch.from_arrays([pa.array([table[tokens].tobytes()], pa.binary())], names=["codes"])
    return chunks.filter("tokens is not null").select("book", "tokens").join(ids, "book").mapInArrow(run, "codes binary")


def slots(number: list[np.ndarray]) -> np.ndarray:
    """Where a phrase's bit lies in the table of frequent phrases."""
    total = number[0]
    for limb in number[1:]:
        total = mixed(total, 1) ^ limb
    return (mixed(total, 2) >> np.uint64(64 - FREQUENT_BITS)).astype(np.int64)


def phrase_numbers(codes: np.ndarray, packing: Packing, shorter: Packing | None, frequent: np.ndarray | None):
    """The packed phrases of one length in a chunk, without those that hold an infrequent shorter one."""
    length = packing.length
    starts = np.flatnonzero(codes[:len(codes) - length + 1] >= 0) if len(codes) >= length else np.zeros(0, np.int64)
    for k in range(1, length):
        starts = starts[codes[starts + k] >= 0]
    if shorter is not None:
        part = [codes[starts + k] for k in range(length)]
        at = slots(shorter.pack(part[:-1]))
        keep = frequent[at >> 3] >> (at & 7) & 1 == 1
        starts = starts[keep]
        at = slots(shorter.pack([p[keep] for p in part[1:]]))
        starts = starts[frequent[at >> 3] >> (at & 7) & 1 == 1]
    return packing.pack([codes[starts + k] for k in range(length)])


def frequent_phrases(coded: DataFrame, packing: Packing, shorter: Packing | None, frequent, least: int) -> DataFrame:
    """All phrases of one length that occur ``least`` times, counted in quotient filters.

    Each task counts its chunks in filters. Their runs are dealt by quotient and merged.
    """
    names = [f.split()[0] for f in RUNS.split(", ")]

    def count(batches):
        table = frequent.value if frequent is not None else None
        held, size = [], 0

        def send():
            for runs in packing.merged_runs(held):
                rows = [(q, rest, c.tobytes(), c.dtype.str) for q, rest, c in runs]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=names)

        for batch in batches:
            for codes in batch["codes"]:
                number, counts = merged(phrase_numbers(np.frombuffer(codes.as_py(), np.int32), packing, shorter, table))
                held.append((number, compact(counts)))
                size += len(counts)
                if size > HELD_COUNTERS:
                    yield from send()
                    held, size = [], 0
        if held:
            yield from send()

    def merge(batches):
        for table in in_whole_groups(batches, "quotient"):
            quotients = table["quotient"].to_numpy()
            edges = np.flatnonzero(np.diff(quotients, prepend=-1, append=-1))
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                part = table.slice(start, end - start)
                numbers = [packing.numbers(int(quotients[start]), r) for r in part["remainders"].to_pylist()]
                counts = [np.frombuffer(c, k) for c, k in zip(part["counts"].to_pylist(), part["kind"].to_pylist(), strict=True)]
                number, total = merged([np.concatenate(c) for c in zip(*numbers, strict=True)], np.concatenate(counts))
                often = total >= least
                number = [n[often] for n in number]
                ids = np.stack(packing.unpack(number), axis=1).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, ids.size + 1, packing.length), pa.int32()), pa.array(ids.ravel()))
                yield pa.RecordBatch.from_arrays([lists, pa.array(total[often]), pa.array(slots(number))], names=["ids", "a", "slot"])

    runs = coded.mapInArrow(count, RUNS)
    return runs.repartition("quotient").sortWithinPartitions("quotient").mapInArrow(merge, PHRASES)


def frequent_table(phrases: DataFrame) -> np.ndarray:
    """One bit for each slot that a frequent phrase has: at most 2 ** FREQUENT_BITS, however many phrases."""
    words = phrases.groupBy(F.shiftright("slot", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow()
    table = np.zeros(2 ** (FREQUENT_BITS - 6), np.int64)
    table[words["at"].to_numpy()] = words["bits"].to_numpy()
    return table.view(np.uint8)


def scored(phrases: DataFrame, words: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase with its lowest-scoring cut in two: ``floor(1000 * a * n / (l * r))``."""
    counts = phrases.select("ids", "a").union(words.select(F.array("id"), "a"))
    cut = (phrases.select("ids", "a", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
           .withColumn("left", F.slice("ids", F.lit(1), F.col("k")))
           .withColumn("right", F.slice("ids", F.col("k") + 1, F.size("ids") - F.col("k"))))
    parts = (cut.join(counts.select(F.col("ids").alias("left"), F.col("a").alias("l")), "left")
             .join(counts.select(F.col("ids").alias("right"), F.col("a").alias("r")), "right"))
    langs = words.select(F.col("id").alias("first"), "lang").join(totals, "lang")
    score = F.expr("cast(1000 * cast(a as decimal(20)) * cast(n as decimal(15)) as decimal(38)) div (cast(l as decimal(18)) * cast(r as decimal(18)))")
    return (parts.withColumn("first", F.element_at("ids", 1)).join(langs, "first").withColumn("score", score)
            .groupBy("ids", "a", "lang", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("ids", "a", "lang", "n", "cut.score", "cut.l", "cut.r"))


def collocations(documents: DataFrame, text_column: str = "text", lang_column: str = "lang", least: int = MIN_COUNT,
                 top: int | None = TOP) -> DataFrame:
    """Each language's ``top`` phrases of two to five words, by how much more often they occur than
    their parts would meet by chance.

    Counts are exact, over all texts. A phrase counts if it occurs ``least`` times within pieces between
    sentence marks. It is dropped if a longer phrase holds it every time. Phrases grow word by word: a
    longer one is only counted where both phrases of one word less are frequent. A null language
    is ``und``, a null text has no words, and other columns are not read. An empty table gives no phrases.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    chunks = staged(spark, text_chunks(texts), "phrase-chunks")
    entries = staged(spark, frequent_entries(chunks, least), "phrase-entries")
    words = staged(spark, entries.select("lang", "word", "a", "id").distinct(), "phrase-words")
    totals = (chunks.filter("words is not null").select("lang", F.aggregate("counts", F.lit(0).cast("bigint"), lambda s, x: s + x).alias("n"))
              .groupBy("lang").agg(F.sum("n").alias("n")))
    size = words.agg(F.max("id").alias("last"), F.sum("a").alias("tokens")).first()
    width = max(1, int(size["last"] or 0).bit_length())
    quotient = max(6, int(size["tokens"] or 0) // 500_000).bit_length() + 3
    coded = staged(spark, coded_chunks(chunks, entries), "phrase-codes")

    found, shorter, frequent = [], None, None
    for length in range(2, LONGEST + 1):
        packing = Packing(length, width, quotient)
        found.append(staged(spark, frequent_phrases(coded, packing, shorter, frequent, least), "phrases"))
        shorter, frequent = packing, spark.sparkContext.broadcast(frequent_table(found[-1])) if length < LONGEST else None
    phrases = found[0]
    for longer in found[1:]:
        phrases = phrases.union(longer)

    # The longest phrase that always holds another also holds one of a word more that does.
    inner = phrases.filter(F.size("ids") > 2).select("a", F.explode(F.array(
        F.slice("ids", F.lit(1), F.size("ids") - 1), F.slice("ids", F.lit(2), F.size("ids") - 1))).alias("ids"))
    held = inner.groupBy("ids").agg(F.max("a").alias("longer"))
    kept = (scored(phrases, words, totals).join(held, "ids", "left")
            .filter(F.coalesce("longer", F.lit(0)) < F.col("a")).drop("longer"))
    spelt = (kept.select("ids", F.posexplode("ids").alias("at", "id")).join(words.select("id", "word"), "id")
             .groupBy("ids").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("pairs"))
             .select("ids", F.array_join("pairs.word", " ").alias("phrase")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = kept.join(spelt, "ids").withColumn("rank", place.cast("bigint"))
    if top is not None:
        ranked = ranked.filter(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of every language."""
    return collocations(read_table(spark, tables_dir, "documents"))

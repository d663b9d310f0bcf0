"""Finding and removing benchmark passages in training documents."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.common import staged
from vigil.sources.tables import read_table

WINDOW = 13
# A document is contaminated when benchmark windows cover at least one word in so many.
COVERED_ONE_IN = 20
# Benchmark words in one automaton. A larger benchmark is matched in several passes.
AUTOMATON_WORDS = 2_000_000

# Words are runs of digits, letters a-z and non-ASCII bytes, after A-Z have become a-z. Every
# other byte turns into a space, so positions stay those of the original text.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
               for b in range(256))
HITS = "n_words:long, spans:array<struct<first:long,last:long>>, items:array<string>"


def normal_words(text: bytes | None) -> list[bytes]:
    return text.translate(NORMAL).split() if text else []


class SuffixAutomaton:
    """A generalised suffix automaton over the words of benchmark items.

    A state stands for word sequences that occur in the same places. ``step`` keeps the longest
    suffix of the words read so far that occurs in some item.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self.extend(state, word)
        self.holders: list[set[str]] = [set() for _ in self.next]
        self.whole: list[tuple[tuple[int, str], ...]] = [()] * len(self.next)
        for name, words in items:
            self.record(name, words)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.whole[state] += self.whole[self.link[state]]

    def add_state(self, length: int, link: int, after: dict[bytes, int]) -> int:
        self.next.append(after)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def split(self, state: int, word: bytes) -> int:
        """The state for the word sequences that end with ``word`` after ``state``'s longest one."""
        old = self.next[state][word]
        if self.length[old] == self.length[state] + 1:
            return old
        new = self.add_state(self.length[state] + 1, self.link[old], dict(self.next[old]))
        self.link[old] = new
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]
        return new

    def extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self.split(last, word)
        new = self.add_state(self.length[last] + 1, 0, {})
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self.split(state, word)
        return new

    def record(self, name: str, words: list[bytes]) -> None:
        """Note in which states the item's windows lie."""
        state = 0
        for word in words:
            state = self.next[state][word]
            at = state
            while self.length[at] >= self.window and name not in self.holders[at]:
                self.holders[at].add(name)
                at = self.link[at]
        if 0 < len(words) < self.window:
            self.whole[state] += ((len(words), name),)

    def match(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Spans [first, last] covered by windows, and the items these belong to."""
        after, link, length, whole, window = self.next, self.link, self.length, self.whole, self.window
        spans: list[list[int]] = []
        items: set[str] = set()
        state = matched = 0
        for i, word in enumerate(words):
            to = after[state].get(word)
            while to is None and state:
                state = link[state]
                matched = length[state]
                to = after[state].get(word)
            if to is None:
                continue
            state = to
            matched += 1
            if matched >= window:
                cover(spans, i - window + 1, i)
                at = state
                while length[link[at]] >= window:
                    at = link[at]
                items |= self.holders[at]
            for size, name in whole[state]:
                if size <= matched:
                    cover(spans, i - size + 1, i)
                    items.add(name)
        return spans, items


def cover(spans: list[list[int]], first: int, last: int) -> None:
    """Add a span that ends at or after all others, and merge those that it touches."""
    while spans and spans[-1][1] >= first - 1:
        first = min(first, spans.pop()[0])
    spans.append([first, last])


def item_blocks(items: Iterator[tuple[str | None, bytes | None]], window: int,
                block_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """Items as names and words, in blocks of bounded size.

    An item longer than a block is cut into parts that share ``window`` - 1 words, which keeps
    all of its windows.
    """
    block: list[tuple[str, list[bytes]]] = []
    size = 0
    for name, text in items:
        words = normal_words(text)
        at = 0
        while at < len(words):
            part = words[at:at + block_words]
            if block and size + len(part) > block_words:
                yield block
                block, size = [], 0
            block.append((name or "", part))
            size += len(part)
            at = len(words) if at + block_words >= len(words) else at + block_words - window + 1
    yield block


def find_hits(documents: DataFrame, items: DataFrame, hits: str, text_column: str = "text", window: int = WINDOW,
              block_words: int = AUTOMATON_WORDS) -> DataFrame:
    """Add the column ``hits``: the text's number of words, covered spans and items found.

    ``items`` has ``item_id`` and ``text``. A window is ``window`` consecutive words of an item, or
    the whole of a shorter one that has words. One pass over the documents matches a block of
    ``block_words`` benchmark words. A larger benchmark takes more passes, with the documents and
    the hits so far written in between, so neither the driver nor a task holds more than a block.
    Null texts have no words. A null item id becomes an empty name.
    """
    spark = documents.sparkSession
    text = F.col(f"`{text_column}`").cast("binary")
    listed = items.select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    rows, before = documents, F.lit(None).cast(f"struct<{HITS}>")
    for number, block in enumerate(item_blocks(((r[0], r[1]) for r in listed.toLocalIterator()), window, block_words)):
        if number:
            rows, before = staged(spark, rows, "benchmark-hits"), F.col(hits)
        rows = rows.withColumn(hits, matcher(spark, block, window)(text, before))
    return rows


# The automaton that this Python worker used last, by its key. Later tasks of the worker use it again.
AUTOMATA: dict[str, SuffixAutomaton] = {}


def worker_automaton(key: str, items: Broadcast, window: int) -> SuffixAutomaton:
    if key not in AUTOMATA:
        AUTOMATA.clear()
        AUTOMATA[key] = SuffixAutomaton(items.value, window)
    return AUTOMATA[key]


def matcher(spark: SparkSession, block: list[tuple[str, list[bytes]]], window: int):
    """A vectorised function that adds a block's hits to those found before."""
    shared = spark.sparkContext.broadcast(block)
    key = uuid.uuid4().hex

    @F.pandas_udf(HITS)
    def match(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        automaton = worker_automaton(key, shared, window)
        out = []
        for text, old_spans, old_items in zip(texts, before["spans"], before["items"], strict=True):
            words = normal_words(text)
            spans, items = automaton.match(words)
            if old_spans is not None and len(old_spans):
                merged: list[list[int]] = []
                for first, last in sorted([*spans, *((s["first"], s["last"]) for s in old_spans)], key=lambda s: s[1]):
                    cover(merged, first, last)
                spans, items = merged, items | set(old_items)
            out.append((len(words), [{"first": a, "last": b} for a, b in spans], sorted(items)))
        return pd.DataFrame(out, columns=["n_words", "spans", "items"])
    return match


def covered_words(hits: str) -> Column:
    return F.aggregate(F.col(f"{hits}.spans"), F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"] + 1)


def is_contaminated(hits: str, one_in: int = COVERED_ONE_IN) -> Column:
    return (covered_words(hits) > 0) & (one_in * covered_words(hits) >= F.col(f"{hits}.n_words"))


def without_spans(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """The texts without the words in the spans and what stands between these words."""
    out = []
    for text, cuts in zip(texts, spans, strict=True):
        if text is None or cuts is None or not len(cuts):
            out.append(None if text is None else text.decode("utf-8", "replace"))
            continue
        places = [m.span() for m in re.finditer(rb"\S+", text.translate(NORMAL))]
        parts, at = [], 0
        for cut in cuts:
            parts.append(text[at:places[cut["first"]][0]])
            at = places[cut["last"]][1]
        out.append(b"".join([*parts, text[at:]]).decode("utf-8", "replace"))
    return pd.Series(out, dtype=object)


def decontaminate(documents: DataFrame, items: DataFrame, text_column: str = "text", window: int = WINDOW,
                  one_in: int = COVERED_ONE_IN, max_span: int | None = None) -> DataFrame:
    """Drop contaminated documents; with ``max_span``, also cut longer spans out of the others.

    Rows keep their columns, and those without a hit stay as they are.
    """
    rows = find_hits(documents, items, "_hits", text_column, window)
    rows = rows.filter(~is_contaminated("_hits", one_in))
    if max_span is not None:
        long_spans = F.filter("_hits.spans", lambda s: s["last"] - s["first"] + 1 > max_span)
        cut = F.pandas_udf(without_spans, "string")(F.col(f"`{text_column}`").cast("binary"), long_spans)
        rows = rows.withColumn(text_column, F.when(F.size(long_spans) > 0, cut).otherwise(F.col(f"`{text_column}`")))
    return rows.drop("_hits")


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words benchmark items cover, which items, and the verdict."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_hits(documents, read_table(spark, tables_dir, "benchmark"), "_hits")
    items = F.array_sort(F.array_distinct("_hits.items"))
    return found.select(
        "doc_id", "_hits.n_words", covered_words("_hits").alias("n_hit"), F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), is_contaminated("_hits").alias("contaminated"))

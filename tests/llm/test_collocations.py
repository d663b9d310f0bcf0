"""Phrase mining against plain counting, on texts made up for these tests."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from vigil.llm import collocations
from vigil.llm.quotient_filter import Packing, merged

LOWER = {c: c + 32 for c in range(65, 91)}
SCHEMA = "lang string, text string, a string, word string"


def brute_force(rows, least, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text, *_ in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, every in counts.items():
        often = {p: a for p, a in every.items() if a >= least}
        held = Counter()
        for phrase, a in often.items():
            for i in range(len(phrase)):
                for j in range(i + 2, len(phrase) + 1):
                    if j - i < len(phrase):
                        held[phrase[i:j]] = max(held[phrase[i:j]], a)
        found = []
        for phrase, a in often.items():
            if len(phrase) > 1 and held[phrase] < a:
                score, k = min((1000 * a * totals[lang] // (often[phrase[:k]] * often[phrase[k:]]), k) for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), often[phrase[:k]], often[phrase[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    words = ["a", "B", "é", "Éa", "new", "york", "city", "of", "\x1c", "10%", "ｙ", "…"]
    marks = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", "?"]
    rows = [(rng.choice(["en", "en", "fr", None]), "".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randint(0, 60))), "x", "y")
            for _ in range(300)]
    rows += [("en", "In New York City of lights. " * 40, "x", "y"), ("de", None, "x", "y"), (None, "", "x", "y"), ("und", "a a a a a a " * 500, "x", "y")]
    return rows + rows[:20]


@pytest.mark.parametrize("least, top, held, size, book", [(5, 2000, 4_000_000, 4_000_000, 400_000), (30, 7, 50, 300, 5)])
def test_phrases_match_plain_counting(spark, rows, least, top, held, size, book, monkeypatch):
    monkeypatch.setattr(collocations, "HELD_COUNTERS", held)
    monkeypatch.setattr(collocations, "CHUNK_BYTES", size)
    monkeypatch.setattr(collocations, "BOOK_WORDS", book)
    found = collocations.collocations(spark.createDataFrame(rows, SCHEMA), least=least, top=top).collect()
    expected = brute_force(rows, least, top)
    assert len(expected) > 10
    assert sorted(map(tuple, found)) == sorted(expected)


def test_no_texts_have_no_phrases(spark, rows):
    empty = spark.createDataFrame([], SCHEMA)
    assert collocations.collocations(empty).count() == 0
    assert collocations.collocations(spark.createDataFrame(rows[:5], SCHEMA), least=1000).count() == 0


@pytest.mark.parametrize("length, width", [(2, 1), (2, 15), (4, 16), (5, 13), (5, 25), (5, 31)])
def test_filters_lose_nothing(length, width):
    rng = np.random.default_rng(width)
    ids = rng.integers(0, min(2 ** width, 40), (length, 3000)) * (2 ** width // min(2 ** width, 40))
    packing = Packing(length, width, 6)
    number, counts = merged(packing.pack(list(ids)))
    back = Counter()
    for quotient, remainders, part in packing.runs(number, counts):
        columns = packing.unpack(packing.numbers(quotient, remainders))
        back.update(dict(zip(zip(*(c.tolist() for c in columns), strict=True), part.tolist(), strict=True)))
    assert back == Counter(zip(*ids.tolist(), strict=True))


@pytest.mark.parametrize("length, width", [(2, 1), (2, 15), (5, 25)])
def test_merged_counters_are_those_of_all_numbers(length, width):
    rng = np.random.default_rng(width)
    packing = Packing(length, width, 6)
    counters = [merged(packing.pack(list(rng.integers(0, 2 ** width, (length, 100_000))))) for _ in range(8)]
    number, counts = merged([np.concatenate(c) for c in zip(*(n for n, _ in counters), strict=True)], np.concatenate([c for _, c in counters]))
    expected = {q: (rest, c.tolist()) for q, rest, c in packing.runs(number, counts)}
    found = [(q, rest, c.tolist()) for runs in packing.merged_runs(counters) for q, rest, c in runs]
    assert len(found) == len(expected) and {q: (rest, c) for q, rest, c in found} == expected


def test_counters_are_merged_in_little_memory():
    packing = Packing(5, 25, 10)
    rng = np.random.default_rng(3)
    counters = [merged(packing.pack(list(rng.integers(0, 2 ** 25, (5, 100_000))))) for _ in range(8)]
    held = sum(a.nbytes for number, counts in counters for a in [*number, counts])
    tracemalloc.start()
    for runs in packing.merged_runs(counters):
        for _ in runs:
            pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < held / 2

"""Each text operator against a brute-force version or a round trip, on rows built here.

All texts, addresses and pages are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vigil.llm import (boosted_trees, decontamination, html_text, mixing, near_duplicates, quality, repeated_lines,
                       repeated_spans, sharding, url_filters, warc)

WORD = r"[^\x20\x09-\x0D]+"
DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, n_words string"


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdeghilmnorstué", k=rng.randint(2, 8))) for _ in range(n)]


def texts() -> list[tuple[int | None, str | None]]:
    base = prose(1, 200)
    edited = [*base]
    edited[100] = "edited"
    passage = prose(2, 70)
    rows = [(i, " ".join(prose(100 + i, 120))) for i in range(10, 16)]
    rows += [(20, " ".join(base)), (21, " ".join(base)), (22, " ".join(edited)), (23, " ".join(base[:150] + prose(3, 60)))]
    rows += [(30 + i, " ".join(prose(40 + i, 30) + passage + prose(60 + i, 30))) for i in range(4)]
    rows += [(40, None), (41, ""), (42, " \n "), (None, " ".join(base)), (43, "one"), (44, "one"), (21, " ".join(base)),
             (45, " ".join(prose(9, 40_000)))]
    return rows


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en", "a" if i and i % 3 else None, 1, "clash") for i, t in texts()]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


def ordered(rows):
    return sorted(map(tuple, rows), key=lambda r: tuple((v is None, v) for v in r))


def test_repeated_spans_match_brute_force(documents, nothing):
    first: dict[tuple, int] = {}
    words = [(i, re.findall(WORD, t or "")) for i, t in texts()]
    for i, w in words:
        for k in range(len(w) - 49) if i is not None else ():
            first[tuple(w[k:k + 50])] = min(i, first.get(tuple(w[k:k + 50]), i))
    expected = []
    for i, w in words:
        gone = {p for k in range(len(w) - 49) if i is not None and first[tuple(w[k:k + 50])] < i for p in range(k, k + 50)}
        kept = " ".join(x for p, x in enumerate(w) if p not in gone)
        expected.append((i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    assert ordered(repeated_spans.remove_repeated_spans(documents).drop("removed").collect()) == ordered(expected)
    assert repeated_spans.remove_repeated_spans(nothing).count() == 0


def test_spans_beyond_the_end_of_a_cut_copy_stay(spark):
    rng = random.Random(4)
    rows, expected = [], {}
    for group in range(0, 6000, 3):
        words, cut = [f"{group}w{i}" for i in range(130)], rng.randint(1, 40)
        first, gone = (words[cut:], [cut, 130]) if group % 2 else (words[:-cut], [0, 130 - cut])
        rows += [(group, " ".join(first)), (group + 1, " ".join(words)), (group + 2, " ".join(words))]
        expected |= {group: [], group + 1: [gone], group + 2: [[0, 130]]}
    found = repeated_spans.remove_repeated_spans(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.doc_id: r.removed for r in found.collect()} == expected


def test_similarity_join_matches_brute_force(documents, nothing):
    rows = texts()
    grams = []
    for _, text in rows:
        w = re.findall(WORD, text or "")
        grams.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    links = [sum(a != b and bool(x | y) and len(x & y) >= 0.8 * len(x | y) for b, y in enumerate(grams))
             for a, x in enumerate(grams)]
    found = near_duplicates.similar_documents(documents)
    expected = [(i, n) for (i, _), n in zip(rows, links, strict=True)]
    assert ordered(found.select("doc_id", "n_links").collect()) == ordered(expected)
    classes = {r.doc_id: r.class_id for r in found.filter("doc_id is not null").collect()}
    assert classes[20] == classes[21] == classes[22] == 20
    assert classes[43] == classes[44] == 43 and classes[40] == 40
    assert near_duplicates.similar_documents(nothing).count() == 0


def test_all_texts_of_an_id_are_compared(spark):
    texts = [" ".join(prose(200 + i, 80)) for i in range(8)]
    rows = [(1, t) for t in texts] + [(10 + i, t + " end") for i, t in enumerate(texts)] + [(30, " ".join(prose(300, 80)))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = near_duplicates.similar_documents(docs)
    expected = [(i, 1, 1) for i in [1] * 8 + list(range(10, 18))] + [(30, 30, 0)]
    assert ordered(found.select("doc_id", "class_id", "n_links").collect()) == expected
    assert ordered(corpus_pipeline.one_of_each_class(spark, docs, "").collect()) == ordered([*rows[:8], rows[-1]])


def test_pruning_keeps_similar_pairs():
    needed = near_duplicates.fewest_matches(0.8)
    assert needed == sorted(needed) and needed[-1] < 0.8 * near_duplicates.HASHES
    left, right = near_duplicates.group_pairs(np.array([1, 3, 2]))
    assert sorted(zip(left.tolist(), right.tolist(), strict=True)) == [(1, 2), (1, 3), (2, 3), (4, 5)]


def test_benchmark_hits_match_brute_force(spark, nothing):
    long, short = prose(5, 40), ["Rare", "answer"]
    items = spark.createDataFrame([(1, " ".join(long)), (2, " ".join(short)), (10, " ".join(long[5:25])), (3, None),
                                   (4, "--"), (2, " ".join(short))], "item_id bigint, text string")
    rows = [(1, " ".join(prose(6, 50) + long[3:30] + prose(7, 50))), (2, "the RARE, answer!"), (3, None), (4, ""),
            (5, " ".join(long[:12])), (6, " ".join(prose(8, 100) + short)), (2, "the RARE, answer!")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")

    def normal(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows: dict[tuple, set[str]] = {}
    for name, text in items.collect():
        w = normal(text)
        for k in range(max(1, len(w) - 12)) if w else ():
            windows.setdefault(tuple(w[k:k + 13]), set()).add(str(name))
    expected = []
    for i, text in rows:
        w, hit, names = normal(text), set(), set()
        for size in {len(k) for k in windows}:
            for k in range(len(w) - size + 1):
                if found := windows.get(tuple(w[k:k + size])):
                    names |= found
                    hit.update(range(k, k + size))
        expected.append((i, len(w), len(hit), ",".join(sorted(names)), bool(hit) and 20 * len(hit) >= len(w)))
    for block_words in (2_000_000, 30):
        got = decontamination.find_hits(docs, items, "h", block_words=block_words).select(
            "doc_id", "h.n_words", decontamination.covered_words("h"), F.array_join(F.array_sort("h.items"), ","),
            decontamination.is_contaminated("h"))
        assert ordered(got.collect()) == ordered(expected)
    kept = decontamination.decontaminate(docs, items, max_span=1)
    assert {r.doc_id: r.text for r in kept.collect()} == {
        3: None, 4: "", 5: rows[4][1], 6: " ".join(prose(8, 100)) + " "}
    assert decontamination.decontaminate(nothing, items).columns == nothing.columns


def test_repeated_lines(spark, nothing):
    line = prose(11, 14)
    changed, shorter = [*line], line[:6] + line[7:]
    changed[3] = "other"
    two = [*changed]
    two[9] = "again"
    docs = spark.createDataFrame([
        (1, " ".join(line) + "\n\nshort line"), (2, "\n".join([" ".join(changed), " ".join(shorter), "short lines"])),
        (3, " ".join(two) + "\nshort line\nshort line"), (4, None), (5, ""), (None, " ".join(line))], "doc_id bigint, text string")
    found = {r.doc: r.removed for r in repeated_lines.repeated_lines(docs).collect()}
    assert found == {2: [0, 1], 3: [0, 1, 2]}
    clean = {r.doc_id: r.text for r in repeated_lines.remove_repeated_lines(docs).collect()}
    assert clean[2] == "short lines" and clean[3] == "" and clean[4] is None and clean[None] == " ".join(line)
    assert repeated_lines.repeated_lines(nothing).count() == 0


def test_long_line_without_breaks(spark):
    words = [f"w{i * 7919 % 100_003}" for i in range(60_000)]
    changed, other = [*words], [*words]
    changed[40_000] = "other"
    other[100] = other[59_000] = "again"
    docs = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate([words, changed, other, words[:63] + words[64:]])],
                                 "doc_id bigint, text string")
    assert {r.doc: r.removed for r in repeated_lines.repeated_lines(docs).collect()} == {1: [0], 3: [0]}


def test_short_lines_repeat_but_for_one_word(spark):
    lines = ["Share on Twitter", "Share on Facebook", "Share this on Facebook", "Read more", "Read this", "Read more here",
             "Read", "All rights are reserved", "All rights reserved", "rights reserved", "Some rights were reserved",
             "on Share Twitter"]
    docs = spark.createDataFrame([(1, "\n".join(lines))], "doc_id bigint, text string")
    assert [r.removed for r in repeated_lines.repeated_lines(docs).collect()] == [[1, 2, 5, 8, 9]]


def test_shards_are_gapless_and_grow_into_the_new_one(spark, nothing):
    rows = spark.range(5000).withColumn("shard", F.lit("clash")).union(spark.createDataFrame([(None, "x"), (7, "x")], "id bigint, shard string"))
    found = sharding.assign_shards(rows, "id", ranges=16).collect()
    assert len(found) == 5002
    for shard in range(8):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots))) and 500 < len(slots) < 750
    moved = [r for r in found if r.shard != r.grown_shard]
    assert {r.grown_shard for r in moved} == {8} and 450 < len(moved) < 660
    assert sharding.assign_shards(nothing, "doc_id").count() == 0


def test_mix_uses_every_row_within_the_limit(spark, nothing):
    rows = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 2400, "big").when(F.col("id") < 2990, "small").alias("source"),
        F.repeat(F.lit("word "), (F.col("id") % 7).cast("int")).alias("text"))
    mixed = mixing.mix_sources(rows, max_passes=3.0).collect()
    uses = Counter(r.doc_id for r in mixed)
    assert len(uses) == 3000 and max(uses.values()) <= 3
    tokens = Counter()
    for r in mixed:
        tokens[r.source] += r.doc_id % 7
    assert tokens["big"] == sum(i % 7 for i in range(2400))
    whole = sum(i % 7 for i in range(2990, 3000))
    assert 2.7 * whole <= tokens[None] <= 3 * whole + 6
    assert mixing.mix_sources(nothing).count() == 0


def test_archives_round_trip(spark, tmp_path):
    big = "é" * 300_000
    rows = [(3, "http://a/%20\nb", "x" * 100), (1, "http://b", "x" * 100), (2, None, "short"), (4, "u", "short"),
            (5, "u", None), (6, "u", big), (None, "u", "x" * 100)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r.page_id: r for r in warc.read_archives(warc.archive_pages(spark, pages), with_payload=True).collect()}
    assert len(found) == len(rows)
    for page, url, html in rows:
        payload = (html or "").encode()
        r = found[page]
        revisit = page in (3, None)
        assert (r.url, r.payload_bytes, r.payload_digest) == (url, len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 1) if revisit else ("response", None))
        assert r.payload is None if revisit else bytes(r.payload) == payload


def test_page_text():
    article = "<h1>Title &amp; more</h1><p>First\n  <b>bold</b> text, long enough to be dense.<p>Short.<ul><li>One<li>Two</ul>"
    page = ("<html><head><title>T</title><style>p{}</style></head><body class='has-sidebar'><header>Site</header>"
            "<nav><ul><li><a href=x>Menu</a></ul></nav><div class='cookie-notice'>Accept</div>"
            f"<article>{article}<aside>Aside</aside><form>Sign <input></form></article>"
            "<div id='comments'><article>A reader's long remark about everything in the article</article></div>"
            "<script>var a='<p>no</p>'</script><footer>Foot</footer>")
    expected = "Title & more\nFirst bold text, long enough to be dense.\nShort.\nOne\nTwo"
    assert html_text.main_text(page) == expected
    assert html_text.main_text(page.replace("<article>", "<div>").replace("</article>", "</div>")) == expected
    assert [html_text.main_text(x) for x in (None, "", "<p></p>", "<nav>x</nav>")] == [""] * 4


def test_page_text_keeps_all_parts_of_an_article():
    long = "".join(f"<p>{' '.join(prose(i, 40))}</p>" for i in range(6))
    body = re.sub("</p>", "\n", long.replace("<p>", "")).strip()
    menu = "<div><p><a href=a>Home</a></p><p><a href=b>About</a></p></div>"
    post = f"<div><h1><a href=c>Title</a></h1><div>{long}</div><div><p>A short section.</p></div></div>"
    assert html_text.main_text(f"<body>{menu}{post}</body>") == f"Title\n{body}\nA short section."
    articles = f"<body><article>{long}</article><article>{long}</article></body>"
    assert html_text.main_text(articles) == f"{body}\n{body}"


def test_page_text_keeps_headings_and_survives_any_markup():
    text = " ".join(prose(1, 40))
    article = (f"<article><header><h1>Title</h1></header><h2 class='section-header'>Part</h2><p class='share-price'>{text}</p>"
               "<div class='share-buttons'>Share</div><p>End</p></article>")
    assert html_text.main_text(f"<div class='site-header'>Site</div>{article}") == f"Title\nPart\n{text}\nEnd"
    for odd in ("<![foo[bar]]>", "<![CDATA[x]]>", "<![if !IE]>", "<!x>", "<?php x ?>", "</>", "<!-->"):
        assert html_text.main_text(f"<p>{text}</p>{odd}<p>Rest</p>") == f"{text}\nRest", odd
    for odd in ("<![", "<![foo[", "<!", "<", "&#", "<a href='", "<p", "<!--", "</"):
        assert html_text.main_text(f"<p>{text}</p>{odd}").startswith(text), odd
    rng = random.Random(6)
    for _ in range(300):
        html_text.main_text("".join(rng.choices(["<", ">", "<!", "[", "]]>", "--", "</p>", "<div>", "<a ", "'", "=", "&amp", "x ", "\0"], k=60)))


def test_page_text_is_chosen_by_density():
    long, teaser = " ".join(prose(1, 300)), "<article><a href=a>More</a></article>"
    assert html_text.main_text(f"<div><p>{long}</p></div><div>{teaser * 3}</div>") == long


def test_page_text_of_deep_and_long_pages():
    text = " ".join(prose(1, 40))
    for tag in ("div", "b", "p", "ul><li", "table><tr><td"):
        found = html_text.main_text(f"<{tag}>{text}" * 20_000)
        assert found.count(text) == 20_000, tag


def test_no_pages_have_no_text(spark):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string, text string")
    assert html_text.extract_text(pages).count() == 0


def test_url_rules(spark):
    urls = {"http://WWW.Example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
            "https://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
            "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
            "http://x.net/fr/#a": ("x.net", "/fr/", "net/fr/", "block"),
            "http://a.org": ("a.org", "", None, "allow"), "casino": ("", "", None, "block"),
            "http://cheap-ads.org/": ("cheap-ads.org", "/", None, "block"),
            "http://windows.org/free": ("windows.org", "/free", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id bigint, url string, host string")
    found = url_filters.judge_urls(pages).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == list(urls.values())


def test_text_counts():
    text = "a b c a b c\nx|# é\nx|# é\n \n"
    counts, _ = quality.text_statistics(text.encode())
    assert counts == (10, 14, 4, 1, 6)
    assert quality.text_statistics(None)[0] == (0, 0, 0, 0, 0)


def test_trees_learn_and_stay_monotonic():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(4000, 3))
    y = (x[:, 0] - x[:, 1] ** 2 + rng.normal(size=4000) * 0.3 > -0.5).astype(float)
    model = boosted_trees.fit_trees(x[:3000], y[:3000], np.array([1, 0, -1]))
    assert ((model.probability(x[3000:]) > 0.5) == y[3000:]).mean() > 0.88
    line = np.tile(x[:50], (40, 1, 1)).transpose(1, 0, 2).copy()
    line[:, :, 0] = np.linspace(-3, 3, 40)
    assert (np.diff(model.score(line.reshape(-1, 3)).reshape(50, 40)) >= -1e-9).all()
    assert (boosted_trees.fit_trees(x[:0], y[:0], np.zeros(3)).probability(x) > 0.5).all()

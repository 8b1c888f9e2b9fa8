"""Corpus operators against plain versions of themselves, on rows built here.

All texts are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tidemark.llm import (
    benchmark_overlap,
    language_profiles,
    line_quality,
    mixing,
    page_text,
    sharding,
    shingle_join,
    toxicity,
    web_archive,
)
from tidemark.llm.components import connected_components
from tidemark.session import work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, lang string, source string, n_tokens long, score double"


def texts_frame(spark, texts):
    """Documents with ids from 0, and extra columns named like results."""
    rows = [(i, text, "en", "ab"[i % 2] if i % 5 else None, -1, -1.0) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def random_texts(seed: int, count: int, words: int = 60) -> list:
    """Texts of which most are edited copies of a few, with odd ones among them."""
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    roots = [draw.choices(vocabulary, k=draw.randint(1, words)) for _ in range(count // 8)]
    texts = [None, "", " \n ", "A b", "a  B", "one two three four five", "Z" * 5000]
    while len(texts) < count:
        copy = list(draw.choice(roots))
        for _ in range(draw.randint(0, 3)):
            copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
        texts.append(" ".join(copy))
    return texts


def fold(text: str) -> str:
    return re.sub("[A-Z]+", lambda found: found[0].lower(), text)


def components_by_comparing_all(texts: list) -> list:
    sets = []
    for text in texts:
        words = WORD.findall(fold(text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if one == old else one for one in group]
    return [(i, len(sets[i]), group[i]) for i in range(len(texts))]


@pytest.mark.parametrize("seed", [1, 2])
def test_near_copies_equal_comparing_all(spark, monkeypatch, seed):
    monkeypatch.setattr(shingle_join, "TREE_SHINGLES", 300)  # so that groups have several blocks
    monkeypatch.setattr(shingle_join, "SEARCH_SHINGLES", 100)
    texts = random_texts(seed, 160)
    documents = texts_frame(spark, texts)
    found = shingle_join.similar_documents(documents).select("doc_id", "n_shingles", "component_id")
    want = components_by_comparing_all(texts)
    assert sorted(map(tuple, found.collect())) == want
    kept = shingle_join.one_of_each_group(documents.union(documents))
    assert kept.columns == documents.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == [i for i, _, group in want if i == group]


def test_short_texts_link_with_copies_of_one_word_more(spark):
    texts = []
    for i in range(40):
        words = " ".join(f"t{i}w{j}" for j in range(8))
        texts += [words, f"{words} more" if i % 2 else f"more {words}"]
    found = shingle_join.similar_documents(texts_frame(spark, texts)).select("doc_id", "component_id")
    assert sorted(map(tuple, found.collect())) == [(i, i - i % 2) for i in range(len(texts))]


def test_components_of_a_long_path(spark):
    path = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(90, 91), (7, 7)], "a long, b long"))
    found = dict(map(tuple, connected_components(path).collect()))
    assert found == {**{i: 0 for i in range(61)}, 90: 90, 91: 90}


def test_operators_take_an_empty_table(spark):
    none, labels = texts_frame(spark, []), spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    assert shingle_join.similar_documents(none).count() == 0
    assert line_quality.line_quality(none).count() == 0
    assert language_profiles.document_languages(none).count() == 0
    assert mixing.mixed_sizes(none).count() == 0
    assert sharding.shuffle_into_shards(none).count() == 0
    assert toxicity.document_toxicity(none, labels).count() == 0
    assert benchmark_overlap.benchmark_overlap(none, items).count() == 0


def test_line_rules(spark):
    good = "This is a plain sentence with nothing wrong in it at all.\n"
    other = "Another plain sentence, which says something else, follows the first one here.\n"
    long = "".join(" ".join(f"word{line * 10 + i}" for i in range(10)) + ".\n" for line in range(8))
    menu = "Home | News | Sport | Weather | Travel | Shop | Contact\n"
    texts = [long, long + menu, menu * 12, long + "We use cookies. Read our privacy policy.\n", good + good + other, "", None]
    rows = line_quality.clean_lines(texts_frame(spark, texts)).orderBy("doc_id").collect()
    assert [row["kept"] for row in rows] == [True, True, False, True, False, False, False]
    assert rows[1]["clean_text"] == long and rows[3]["clean_text"] == long
    assert rows[4]["n_dup_lines"] == 1 and rows[4]["clean_text"] == good + other
    assert rows[1]["n_symbols"] == 6 and rows[5]["n_words"] == rows[6]["n_words"] == 0


def test_languages_of_held_out_texts(spark):
    draw = random.Random(3)
    letters = {"aa": "abcdeilmn", "bb": "opqrstuvw", "cc": "αβγδεζηθ"}
    rows = []
    for i in range(300):
        lang = draw.choice(sorted(letters))
        words = ("".join(draw.choices(letters[lang], k=draw.randint(2, 8))) for _ in range(12))
        rows.append((i, " ".join(words), lang))
    rows += [(300, None, "aa"), (301, "12 34 !", None)]
    found = {r["doc_id"]: r for r in language_profiles.document_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    held_out = [row for row in rows[:300] if found[row[0]]["held_out"]]
    assert len(held_out) > 30 and all(found[i]["lang_pred"] == lang for i, _, lang in held_out)
    assert all(found[i]["lang_pred"] == "und" and found[i]["score"] == 0 for i in (300, 301))


def test_mix_meets_its_targets(spark):
    draw = random.Random(4)
    rows = [(i, "w " * draw.randint(0, 30), draw.choice(["a", "a", "a", "b", "c", None])) for i in range(4000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mixed_sizes(documents).join(documents.select("doc_id", "source"), "doc_id").collect()
    totals = {}
    for row in mixed:
        assert row["taken"] % max(row["size"], 1) == 0 and row["taken"] <= 3 * row["size"]
        size, taken, _ = totals.get(row["source"], (0, 0, 0))
        totals[row["source"]] = size + row["size"], taken + row["taken"], row["target"]
    everything = sum(size for size, _, _ in totals.values())
    assert sum(target for _, _, target in totals.values()) == pytest.approx(everything)
    assert all(abs(taken - target) <= 30 for _, taken, target in totals.values())
    # By the weights 5, 2, 1 and 5, null would get more than three times its size if it were small.
    open_sources = {name: target for name, (size, _, target) in totals.items() if target < 3 * size - 1}
    weights = {"a": 5, "b": 2, "c": 1, None: 5}
    assert len({round(target / weights[name], 3) for name, target in open_sources.items()}) == 1
    assert mixing.mixed_documents(documents).columns == documents.columns


def test_shards_are_gapless_and_grow_by_moving_out(spark):
    documents = texts_frame(spark, random_texts(5, 500))
    rows = sharding.shard_listing(documents, f"{work_dir(spark, 'test-shards')}/shards", 4).collect()
    again = sharding.shuffle_into_shards(documents, 4, bucket_bytes=2000)
    for name in range(4):
        slots = sorted(row["slot"] for row in rows if row["shard"] == name)
        assert slots == list(range(len(slots)))
        slots = sorted(row["slot"] for row in again.where(F.col("shard") == name).collect())
        assert slots == list(range(len(slots)))
    assert sorted(row["doc_id"] for row in rows) == list(range(500))
    moved = [row for row in rows if row["grown_shard"] != row["shard"]]
    assert moved and all(row["grown_shard"] == 4 for row in moved)


def test_copies_of_a_record_spread_over_buckets(spark, monkeypatch):
    monkeypatch.setattr(sharding, "COPIES", 100)
    rows = [(7, "again and again")] * 2950 + [(None, None)] * 20 + [(i, f"text {i}") for i in range(50)]
    runs = []
    for parts in (3, 5):
        records = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
        shuffled = sharding.shuffle_into_shards(records, shards=2, bucket_bytes=1000).collect()
        runs.append(sorted(map(tuple, shuffled), key=lambda row: row[2:]))
    assert runs[0] == runs[1]
    assert sorted(row[:2] for row in runs[0] if row[0] is not None) == sorted(row for row in rows if row[0] is not None)
    assert len(runs[0]) == len(rows)
    places = [slot for _, _, shard, slot in runs[0] if shard == runs[0][0][2]]
    assert places == list(range(len(places)))
    placed = sharding.into_buckets(records, 2, 24, "doc_id", "text", 0, 1000).where("record.doc_id = 7")
    copies = [row["count"] for row in placed.groupBy("shard", "bucket").count().collect() if row["count"] > 1]
    assert sum(copies) >= 2949 and max(copies) < 500


def test_model_learns_a_pair_of_terms():
    """Neither word is toxic alone, only both together."""
    import numpy as np

    draw = np.random.default_rng(6)
    has = draw.integers(0, 2, (4000, 2))
    label = (has[:, 0] & has[:, 1]).astype(float)
    text, term = np.nonzero(np.concatenate([has, np.ones((4000, 1), int)], axis=1))
    model = toxicity.fit(text, term, label)
    scores = model.score(np.array([1, 2, 3, 3]), np.array([0, 1, 0, 1]), 4)
    assert (scores[:3] < 0.3).all() and scores[3] > 0.7


def test_benchmark_passages_are_found_and_removed(spark):
    item = "The quick brown fox, as everyone knows, jumps over the lazy dog near the old mill."
    own = "Nothing of this text stands in any test item, so all of it has to stay where it is. " * 3
    texts = [own, own + item.upper() + " End.", item, "short item", "", None]
    items = spark.createDataFrame([(1, item), (2, "Short item"), (3, None), (None, "never met")], "item_id long, text string")
    documents = texts_frame(spark, texts)
    rows = {r["doc_id"]: r for r in benchmark_overlap.benchmark_overlap(documents, items).collect()}
    assert [rows[i]["n_hit"] for i in range(6)] == [0, 16, 16, 2, 0, 0]
    assert rows[1]["items_sha256"] == hashlib.sha256(b"1").hexdigest() and rows[0]["items_sha256"] == hashlib.sha256(b"").hexdigest()
    left = benchmark_overlap.without_benchmark(documents, items)
    assert left.columns == documents.columns
    assert {r["doc_id"]: r["text"] for r in left.collect()} == {0: own, 1: own + ". End.", 4: "", 5: None}


def test_passages_that_close_up_again_and_again_are_removed(spark):
    """Each removal brings the next passage together."""
    items = spark.createDataFrame([(1, "alpha beta")], "item_id long, text string")
    documents = spark.createDataFrame([(0, "alpha " * 1200 + "beta " * 1200 + "and other words that stay " * 600)], "doc_id long, text string")
    (found,) = benchmark_overlap.match_benchmark(documents, items).collect()
    assert found["clean_text"].split() == "and other words that stay".split() * 600


def test_sharding_and_copies_with_odd_tables(spark):
    documents = texts_frame(spark, ["one two three four five six"] * 3 + ["seven", None])
    assert sharding.shard_listing(documents.limit(0), f"{work_dir(spark, 'test-shards')}/none").collect() == []
    named = documents.withColumns({name: F.lit(7) for name in ("bits", "first_id", "text_key")})
    kept = shingle_join.one_of_each_group(named)
    assert kept.columns == named.columns and sorted(row["doc_id"] for row in kept.collect()) == [0, 3, 4]


def test_page_text_keeps_articles_and_drops_repeated_frames(spark):
    frame = "Welcome to our little site about gardens and more"
    page = "<body><div>{frame}</div><div>Only this page says {n} about roses and {n} tulips</div></body>"
    html = [page.format(frame=frame, n=i) for i in range(3)]
    html.append(
        "<title>x</title><nav>Menu</nav><article><h1>Fish &amp; chips</h1><p><b>One\n two<br>three<p>Four"
        "<script>var t='</p>'</script></p><div class='user-comments'>First!</div></article><footer>End</footer>"
    )
    html += [None, "", "plain text"]
    rows = [(i, "https://a.example/x", text) for i, text in enumerate(html)]
    found = page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{work_dir(spark, 'test-pages')}/x")
    texts = {row["page_id"]: row["text"] for row in found.collect()}
    assert [texts[i] for i in range(3)] == [f"Only this page says {i} about roses and {i} tulips" for i in range(3)]
    assert texts[3] == "Fish & chips\n\nOne two three\n\nFour"
    assert (texts[4], texts[5], texts[6]) == ("", "", "plain text")


def test_page_text_keeps_what_articles_share(spark):
    frame = "All rights reserved by the publisher of this site"
    shared = "As the old gardener said, roses want sun and patience."
    quoted = "This notice about the flower show was sent to several papers."
    texts = [f"Story {i} begins here. {shared} Then story {i} ends." for i in range(8)]
    html = [f"<div>{text}</div><div>{quoted if i < 3 else i}</div><div>{frame}</div>" for i, text in enumerate(texts)]
    rows = [(i, f"https://a.example/{i}", text) for i, text in enumerate(html)]
    rows += [(i, f"https://b.example/{i}", f"<div>{texts[0]}</div>") for i in range(8, 12)]
    found = page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{work_dir(spark, 'test-pages')}/x")
    want = {i: f"{text}\n\n{quoted if i < 3 else i}" for i, text in enumerate(texts)}
    assert {row["page_id"]: row["text"] for row in found.collect()} == want | {i: texts[0] for i in range(8, 12)}


@pytest.mark.parametrize(
    ("html", "want"),
    [
        ("<div class='has-sidebar'><article>Long text</article><div class='sidebar'>Ad</div></div>", ["Long text"]),
        ("<div class='sidebar-layout'><div>Long text of it</div><div class='sidebar'>Ad</div></div>", ["Long text of it"]),
        ("<form id='page'><nav>Menu</nav><article>Long text</article></form>", ["Long text"]),
        ("<form><div>Long text</div></form><div class='ad'>Buy</div>", ["Long text"]),
        ("<main><form><p>Long text</form></main>", ["Long text"]),
        ("<article><h2 id='social-history'>Past</h2><section id='related-work'>Work</section></article>", ["Past", "Work"]),
        ("<article>Text</article><div class='related'><article>Another, longer one</article></div>", ["Text"]),
        ("<div>Text</div><div id='comments'><article>A longer comment</article></div>", ["Text"]),
        ("<article>Long text<div class='ad'>Buy this now, it is cheap</div></article>", ["Long text"]),
        ("<main><div class='sidebar-layout'><article>Long text</article></div></main>", ["Long text"]),
        ("<main>Text<section id='comments'>A longer comment</section></main>", ["Text"]),
        ("<p class='ad'>Buy" + "<b>" * 9 + "now<p>Long text", ["Long text"]),
        ("<div>Text</div><div class='ad'>A much longer advert than the text</div>", ["Text"]),
        ("<article>Text <p class='share-price'>Up by 3</p><p class='ad-slot'>Buy</p><p class='newsletter-signup-2'>Mail</p></article>", ["Text", "Up by 3"]),
    ],
)
def test_wrappers_keep_their_text(html, want):
    assert [text for text, _ in page_text.page_blocks(html)] == want


def test_archive_round_trip(spark):
    pages = [(5, "http://b.example/1", "same"), (3, None, "same"), (9, "http://b.example/1", "é"), (7, "x y", None), (8, "", "")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    path = f"{work_dir(spark, 'test-archive')}/pages"
    web_archive.write_archive(frame, path, block_entries=2)
    rows = {r["page_id"]: r for r in web_archive.read_records(web_archive.find_captures(spark, path, frame), path).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in rows.items()} == {
        5: ("revisit", 3), 3: ("response", None), 9: ("response", None), 7: ("response", None), 8: ("revisit", 7)
    }
    assert rows[9]["payload"] == "é" and rows[9]["payload_bytes"] == 2 and rows[5]["payload_bytes"] == 4
    assert rows[5]["payload_digest"] == base64.b32encode(hashlib.sha1(b"same").digest()).decode()
    missing = spark.createDataFrame([(1, "http://b.example/1"), (9, "http://b.example/2")], "page_id long, url string")
    assert web_archive.find_captures(spark, path, missing).count() == 0

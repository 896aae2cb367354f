"""Corpus operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from patronage.llm import (decontamination, near_duplicates, page_text, quality_model, quality_rules,
                           repeated_passages, secret_scan, sharding, source_mixing, training_order)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, shard string, row int"


def make_docs() -> list[tuple]:
    """Made-up documents with copies, near copies, shared passages and odd rows."""
    rnd = random.Random(5)
    vocabulary = ["the", "of", "and", "in"] + ["".join(rnd.choices("abcdefgh", k=rnd.randint(3, 9))) for _ in range(900)]
    texts = [" ".join(rnd.choices(vocabulary, k=rnd.randint(60, 300))) for _ in range(60)]
    passage = " ".join(rnd.choices(vocabulary, k=70))
    for i in range(12):
        words = texts[i].split()
        words[rnd.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
        texts.append(texts[20 + i] + "\n" + passage)
        texts.append(texts[3])
    texts += ["", None, " \t\n", "one", "One", "a b", "x" * 50_000, "a " * 30_000, " é ü 😀"]
    rows = [(i, t, f"s{i % 4}" if i % 7 else None, "x", i) for i, t in enumerate(texts)]
    return rows + [rows[0], rows[0], (None, texts[5], None, None, None), (7, "another text under a used id", "s1", "", 0)]


@pytest.fixture(scope="module")
def rows():
    return make_docs()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def words_of(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def shingles(text, size):
    words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i:i + size]) for i in range(len(words) - size + 1))


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicate_groups_equal_all_pairs(docs, rows, size):
    sets = [shingles(r[1], size) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if sets[i] and 100 * shared >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old = group[i]
                group = [group[j] if g == old else g for g in group]
    expected = []
    for i, r in enumerate(rows):
        ids = [rows[k][0] for k in range(len(rows)) if group[k] == group[i] and rows[k][0] is not None]
        first = min(ids) if sets[i] else r[0]
        expected.append((str(r[0]), len(sets[i]), first, r[0] is not None and r[0] == first))
    got = near_duplicates.near_duplicates(docs, shingle_words=size).collect()
    assert sorted((str(r.doc_id), r.n_shingles, r.component_id, r.kept) for r in got) == sorted(expected)


def test_one_row_of_every_group_stays(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(30)) for name in "abc")
    docs = spark.createDataFrame([(1, one), (1, two), (2, two), (5, one), (5, one)] + [(None, three)] * 6 + [(None, one)],
                                 "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(str, kept)) == sorted(str(r) for r in docs.where("doc_id = 1").collect() + docs.where(
        "doc_id is null").limit(1).collect())


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 20_000)
    monkeypatch.setattr(near_duplicates, "PIVOTS", 2)
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join(base[:k % 57] + [f"n{k}"] + base[k % 57 + 1:]) for k in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_duplicates.near_duplicates(docs, shingle_words=2).collect()
    assert {r.component_id for r in got} == {0} and len(got) == 120


@pytest.mark.parametrize("most", [1000, 12, 3])
def test_chance_agreement_joins_no_cells(spark, monkeypatch, most):
    """Families of close signatures that all agree in one chunk; in large keys, what is left may be joined unseen."""
    monkeypatch.setattr(near_duplicates, "KEY_NODES", most)
    rnd = np.random.default_rng(8)
    places = near_duplicates.CHUNKS * near_duplicates.PLACES
    marks = []
    for _ in range(5):
        family = rnd.integers(0, 2**16, places, dtype=np.uint16)
        family[:near_duplicates.PLACES] = 7
        for _ in range(4):
            marks.append(family.copy())
            marks[-1][rnd.choice(np.arange(6, places), 10, replace=False)] = rnd.integers(0, 2**16, 10)
    nodes = spark.createDataFrame([(i, bytearray(m.tobytes())) for i, m in enumerate(marks)],
                                  "node long, signature binary")
    cells = {r.node: r.cell for r in near_duplicates.candidate_cells(nodes).collect()}
    assert all(cells[i] == cells[i - i % 4] for i in range(20))
    assert len(set(cells.values())) == 5 if most == 1000 else cells[0] == 0


def test_repeated_passages_equal_window_search(docs, rows):
    first = {}
    for r in rows:
        words, rank = words_of(r[1]), float("inf") if r[0] is None else r[0]
        for k in range(len(words) - 49):
            key = tuple(words[k:k + 50])
            first[key] = min(first.get(key, rank), rank)
    expected = []
    for r in rows:
        words, rank = words_of(r[1]), float("inf") if r[0] is None else r[0]
        gone = {i for k in range(len(words) - 49) if first[tuple(words[k:k + 50])] < rank for i in range(k, k + 50)}
        expected.append((str(r[0]), len(words), len(gone)))
    marked, trimmed = repeated_passages.repeated_passages(docs)
    removed = {r.row: r.n_removed for r in trimmed.collect()}
    got = [(str(r.doc_id), r.n_words, r.n_words if r.copied else removed.get(r.row, 0)) for r in marked.collect()]
    assert sorted(got) == sorted(expected)


def test_equal_rows_lose_the_same_passages(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    docs = spark.createDataFrame([(1, "first " + passage)] + [(5, passage + " own end")] * 300 + [(None, passage + " own end")] * 300,
                                 "doc_id long, text string")
    marked, trimmed = repeated_passages.repeated_passages(docs)
    got = Counter((r.doc_id, r.n_removed, r.kept_text) for r in marked.where("not copied").join(trimmed, "row").collect())
    assert got == {(5, 60, "own end"): 300}
    assert marked.where("copied and doc_id is null").count() == 300


def test_leaks_are_all_found_and_nothing_else(spark, docs, rows):
    items = [(1, " ".join(words_of(rows[2][1])[10:50]).upper()), (2, None), (3, "not in any document at all, really not"),
             (4, "one"), (5, " ".join(words_of(rows[20][1])[:25] + ["extra"]))]
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = [(str(r[0]), i) for r in rows for i, t in items for s in [shingles((t or "").lower(), 5)]
                if s and 100 * len(s & shingles(r[1], 5)) >= 80 * len(s)]
    assert sorted((str(r.doc_id), r.item_id) for r in found) == sorted(expected) and expected


def test_short_items_are_found_in_longer_texts(spark):
    docs = spark.createDataFrame([(1, "They say that Paris is nice in the spring"), (2, "paris is"), (3, "is nice Paris")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, "Paris is nice"), (2, "Paris"), (3, "paris is")], "item_id long, text string")
    found = decontamination.find_leaks(docs, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (1, 2), (1, 3), (2, 2), (2, 3), (3, 2)]


@pytest.mark.parametrize("most, passes", [(2_000_000, 1), (100, 3)])
def test_items_of_many_files_share_passes(spark, monkeypatch, most, passes):
    monkeypatch.setattr(decontamination, "BLOCK_SHINGLES", most)
    texts = [" ".join(f"w{i}x{k}" for k in range(14)) for i in range(29)]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string").repartition(8)
    docs = spark.createDataFrame([(i, "so " + t + " it is") for i, t in enumerate(texts)], "doc_id long, text string")
    built = []
    monkeypatch.setattr(decontamination, "_search", lambda indexes, search=decontamination._search: (
        built.append(1), search(indexes))[1])
    found = decontamination.find_leaks(docs, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(29)] and len(built) == passes


def test_secrets_and_linked_parts(spark):
    # Made-up credentials; none of them is real.
    key = "Zx9" + "aB3/" * 9 + "Q"
    texts = [f'é😀 PassWord = "hunter2hunter" id AKIA{"A1B2" * 4} {key}', f"just a long word {key} here", "token: abc", None, "",
             "deadbeef" * 4 + " and more", f"AKIA{'X' * 16} " + "word " * 400 + key, "secret:token:abcdefgh"]
    got = secret_scan.scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    spans = {r.doc_id: [(secret_scan.KINDS[s.order], (texts[r.doc_id] or "")[s.start:s.end]) for s in r.spans] for r in got}
    assert spans[0] == [("assign", 'PassWord = "hunter2hunter'), ("access", "AKIA" + "A1B2" * 4), ("key", key)]
    assert spans[1] == spans[2] == spans[3] == spans[4] == spans[7] == []
    assert spans[5] == [("hex", "deadbeef" * 4)]
    assert spans[6] == [("access", "AKIA" + "X" * 16)]


def linked_parts(spark, text):
    got = secret_scan.scan_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    return [(secret_scan.KINDS[s.order], text[s.start:s.end]) for s in got.spans]


def test_key_right_after_its_name(spark):
    # Made-up credentials; none of them is real.
    access, key = "AKIA" + "A1B2" * 4, "Zx9" + "aB3/" * 9 + "Q"
    assert linked_parts(spark, f"AWS_ACCESS_KEY_ID={access}\nAWS_SECRET_ACCESS_KEY={key}\n") == [("access", access), ("key", key)]


def test_account_after_a_long_token(spark):
    # A made-up token and account name.
    token = "token=" + "aZ." * 700
    assert linked_parts(spark, f"{token} username: somebody") == [("assign", token), ("account", "username: somebody")]


def test_quality_counts(docs, rows):
    got = quality_rules.rate_texts(docs).select("doc_id", "quality.*", "row").collect()
    assert len(got) == len(rows)
    by_text = {}
    for r in rows:
        words = words_of(r[1])
        triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        seen = {}
        for t in triples:
            seen[t] = seen.get(t, 0) + 1
        covered = {i + k for i, t in enumerate(triples) if seen[t] > 1 for k in range(3)}
        by_text.setdefault(str(r[0]), set()).add((len(words), sum(map(len, words)), len(covered)))
    assert all((r.n_words, r.word_chars, r.n_repeat_words) in by_text[str(r.doc_id)] for r in got)
    assert quality_rules.keep_good_texts(docs).columns == docs.columns
    assert quality_rules.keep_good_texts(docs).count() == sum(r.kept for r in got)


def test_stop_words_are_asked_only_of_listed_languages(spark):
    polish = "Wczoraj wieczorem zażółcona gęś poszła nad jezioro, gdzie spotkała łabędzia, żurawia oraz małą kaczkę. "
    russian = "Вчера вечером старый рыбак вышел из дома и медленно пошёл вдоль берега реки. "
    malay = "Nelayan tua itu keluar rumah kemarin malam lalu berjalan pelan menyusuri tepi sungai. "
    junk = "qwer asdf zxcv uiop hjkl bnmt "
    texts = [(1, polish, None), (2, russian, None), (3, malay, "ms"), (4, junk, None), (5, junk, "en")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    assert {r.doc_id for r in quality_rules.rate_texts(docs, least_words=5).where("quality.kept").collect()} == {1, 2, 3}


def test_mix_meets_targets(docs, rows):
    drawn = source_mixing.draw_mix(docs).select("doc_id", "source", "mix.*").collect()
    assert len(drawn) == len(rows)
    for source in {r.source for r in drawn}:
        mine = [r for r in drawn if r.source == source]
        assert sum(r["size"] for r in mine) == mine[0].source_size
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= max(r["size"] for r in mine)
    assert all(len(r.shards) == r.copies <= 3 for r in drawn)
    mixed = source_mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in drawn)


def test_targets_and_dealt_blocks():
    assert source_mixing.fill_targets([100, 1, 1], [1, 2, 3]) == [96.0, 3.0, 3.0]
    dealt = source_mixing.deal_blocks([40, 7, 0], 6, seed=1)
    assert dealt.sum(0).tolist() == [40, 7, 0] and set(dealt.sum(1).tolist()) <= {7, 8}


def test_shards_keep_equal_texts_together(docs, rows):
    got = sharding.shard_directory(docs.where("doc_id < 90"), shards=3).collect()
    slots, homes = {}, {}
    for r in got:
        homes.setdefault((r.text_crc32, r["size"]), set()).add(r.shard)
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(shards) == 1 for shards in homes.values())


def test_best_fit_fills_shards_exactly():
    sizes = [5, 4, 3, 2, 1]
    load = [0, 0, 0]
    for size, shard in zip(sizes, sharding.best_fit_decreasing(sizes, 3, 5)):
        load[shard] += size
    assert load == [5, 5, 5]


def test_training_order_is_a_permutation():
    for n in (1, 2, 3, 100, 1025):
        assert sorted(training_order.permute(np.arange(n), n, key=9)) == list(range(n))
    assert list(training_order.permute(np.arange(9), 9, 1)) != list(training_order.permute(np.arange(9), 9, 2))


def test_shards_in_training_order_hold_every_text(spark, docs, rows):
    ranks = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()
    end, length = 50_256, 64
    shards = training_order.training_shards(docs, ranks, end, length=length, sequences_per_shard=32).collect()
    assert [r.shard for r in shards] == list(range(len(shards))) and len(shards) > training_order.SHARDS_PER_TASK
    assert [r.first_slot for r in shards] == [32 * i for i in range(len(shards))]
    assert all(r.n_sequences == 32 and len(r.data) == 32 * r.stride for r in shards[:-1])
    stream = np.frombuffer(b"".join(bytes(r.data) for r in shards), "<u2").reshape(-1, length)
    slots = training_order.permute(np.arange(len(stream)), len(stream), key=1)
    encoding = training_order.load_encoding(ranks)
    texts, ids = Counter(), []
    for token in stream[slots].ravel().tolist():
        if token == end:
            texts[encoding.decode(ids)] += 1
            ids = []
        else:
            ids.append(token)
    expected = Counter(r[1] or "" for r in rows)
    assert not ids and texts - expected == Counter({"": texts[""] - expected[""]}) and not expected - texts
    assert training_order.training_shards(docs.limit(0), ranks, end).count() == 0


def test_page_text(spark):
    template = "<nav><ul><li>Home<li>News</ul></nav><div><p>Read our paper every day</p></div>"
    plain = [(i, f"http://Site.example/{i}", f"<html><body>{template}<p>Story {i} &amp; more<br>text</p></body>") for i in range(8)]
    odd = [(90, None, None), (91, "", ""), (92, "http://b.example/", "<article><h1>A &lt;b&gt;</h1><p>x <b>y</b>z<p>w<aside>no</aside>"
                                                               "<div class='comments'><p>me too</p></div></article><footer>f</footer>")]
    got = {r.page_id: r.text for r in page_text.extract_text(
        spark.createDataFrame(plain + odd, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i} & more text" for i in range(8)} | {90: "", 91: "", 92: "A <b>\n\nx yz\n\nw"}


def page_texts(spark, sources):
    """The texts of made-up pages of one host."""
    pages = [(i, f"http://site.example/{i}", source) for i, source in enumerate(sources)]
    got = page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(got, key=lambda r: r.page_id)]


def test_copied_pages_keep_their_text(spark):
    article = "<div id=page><div>Daily paper</div><article><h1>Copied</h1><p>The same story</p></article></div>"
    assert page_texts(spark, [article] * 8) == ["Copied\n\nThe same story"] * 8
    assert page_texts(spark, ["<div><p>No article element</p></div>"] * 8) == ["No article element"] * 8


def test_notices_in_articles_and_text_around_teasers(spark):
    notice = "<div><p>Read our paper every day</p></div>"
    assert page_texts(spark, [f"<article><h2>Story</h2><p>Number {i}</p>{notice}</article>" for i in range(8)]) == [
        f"Story\n\nNumber {i}" for i in range(8)]
    teaser = "<p>The main text of page {} is here</p><article><p>Teaser {}</p></article>"
    assert page_texts(spark, [notice + teaser.format(i, i) for i in range(8)]) == [
        f"The main text of page {i} is here\n\nTeaser {i}" for i in range(8)]
    copied = "".join(f"<p>Paragraph {k}</p>" for k in range(9))
    assert page_texts(spark, [f"<article>{copied}<p>Seen {i} times</p></article>" for i in range(8)]) == [
        "\n\n".join([f"Paragraph {k}" for k in range(9)] + [f"Seen {i} times"]) for i in range(8)]


def test_names_do_not_remove_the_article():
    def read(source):
        return [text for text, _, _ in page_text.read_page(source)]

    story = "<h1>Title</h1><p>Story</p>"
    for wrapper in ("content has-sidebar", "page social"):
        assert read(f"<div class='{wrapper}'><article>{story}</article></div>") == ["Title", "Story"]
        assert read(f"<article><h1>Title</h1><div class='{wrapper}'><p>Story</p></div></article>") == ["Title", "Story"]
    assert read("<article><p>Story</p><section id='related-work'><h2 id='related-work'>Related work</h2><p class='notice'>"
                "See <a class='share'>this</a></p></section></article>") == ["Story", "Related work", "See this"]
    assert read(f"<article>{story}<div class='share'>Share</div></article><div id='comments'><article><p>Me too</p></article></div>"
                ) == ["Title", "Story"]


def test_names_do_not_take_the_text():
    """Made-up pages whose layout or paragraphs have names that otherwise mark menus, notices and the like."""
    def read(source):
        return [text for text, _, _ in page_text.read_page(source)]

    story = "<p>The first part of the story</p><p>The second part</p>"
    parts = ["The first part of the story", "The second part"]
    assert read(f"<body><form id='f'><div>{story}</div></form></body>") == parts
    assert read(f"<body><nav>Menu</nav><div class='widget'>{story}</div><div class='widget'>Rain</div></body>") == parts
    assert read(f"<article>{story}<div id='share-prices'>Prices fell</div><div class='notice-period'>Two weeks</div>"
                "<div class='share-buttons'>Post</div></article>") == [*parts, "Prices fell", "Two weeks"]
    assert read(f"<h1>Title</h1>{story}<div id='comments'>{'<p>Me too</p>' * 50}</div>") == ["Title", *parts]


def test_unclosed_tags_take_linear_time():
    started = time.perf_counter()
    page_text.read_page("<p>x</p><" + "a" * 1_000_000)
    page_text.read_page("<p>x</p><a " + "b" * 1_000_000)
    assert time.perf_counter() - started < 5


@pytest.mark.parametrize("negatives", [True, False])
def test_classifier_needs_no_bad_labels(spark, rows, negatives):
    """Half of the made-up texts are good, and a part of those are labelled."""
    rnd = random.Random(2)
    good = [(i, " ".join(rnd.choices(words_of(rows[i % 50][1]), k=120))) for i in range(800)]
    bad = [(800 + i, " ".join(w + "###" for w in rnd.choices(words_of(rows[i % 50][1]), k=90))) for i in range(800)]
    labels = spark.createDataFrame([(i, int(i < 800)) for i in range(0, 1600 if negatives else 800, 3)], "doc_id long, quality int")
    docs = spark.createDataFrame(good + bad, "doc_id long, text string")
    got = quality_model.score_quality(docs, labels).where("held_out").collect()
    assert sum(r.predicted == int(r.doc_id < 800) for r in got) >= 0.95 * len(got)


def test_classifier_without_texts_or_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (5, 1), (2, 0), (None, 1), (3, None)], "doc_id long, quality int")
    assert quality_model.score_quality(docs.limit(0), labels).count() == 0
    assert {r.score for r in quality_model.score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert {r.score for r in quality_model.score_quality(docs, labels.where("quality = 0")).collect()} == {0.5}
    assert quality_model.score_quality(docs, labels).count() == 2


def test_classifier_separates_held_out_texts(spark, rows):
    rnd = random.Random(1)
    good = [(i, " ".join(rnd.choices(words_of(rows[i % 50][1]), k=120))) for i in range(600)]
    bad = [(600 + i, " ".join(w + "###" for w in rnd.choices(words_of(rows[i % 50][1]), k=90))) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i < 600)) for i in range(800)], "doc_id long, quality int")
    docs = spark.createDataFrame(good + bad + [(900, None), (None, "x")], "doc_id long, text string")
    got = quality_model.score_quality(docs, labels).where("held_out").collect()
    assert sum(r.predicted == int(r.doc_id < 600) for r in got if r.doc_id < 800) >= 0.95 * len(got)


@pytest.mark.parametrize("in_order", [True, False])
def test_mix_keeps_columns_of_any_name(spark, docs, in_order):
    names = ("mix", "shard", "order", "number", "size", "units", "copies", "target")
    named = docs.select("doc_id", "text", "source", *[F.lit(i).alias(name) for i, name in enumerate(names)])
    mixed = source_mixing.mixed_documents(named, in_order=in_order)
    assert mixed.columns == named.columns
    taken = {r.doc_id: r.copies for r in source_mixing.draw_mix(docs).select("doc_id", "mix.copies").collect()}
    found = Counter(r.doc_id for r in mixed.where("mix = 0 and target = 7").collect())
    rows = Counter(r.doc_id for r in docs.collect())
    assert all(found[i] == n * rows[i] for i, n in taken.items() if i not in (None, 7))


def test_pipeline_runs_over_odd_documents(spark):
    """All stages in a row, over the copy of the tables with NULLs and repeated rows."""
    root = str(Path(os.environ["TEST_DATA_DIR"], "odd"))
    done = corpus_pipeline.run(spark, root)
    assert {"doc_id", "text", "source", "shard"} <= set(done.columns)
    assert done.count() > 100 and done.where("shard not between 0 and 23").count() == 0


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert all(t.count() == 0 for t in repeated_passages.repeated_passages(none))
    assert decontamination.find_leaks(docs, items).count() == 0
    assert sharding.shard_directory(none, 3).count() == source_mixing.draw_mix(none).count() == 0
    assert quality_rules.keep_good_texts(none).count() == secret_scan.scan_secrets(none).count() == 0

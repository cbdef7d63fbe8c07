"""Corpus operators against brute force; all texts are made up for the tests."""

import hashlib
import os
import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import cut_repeated_passages, keep_one_of_near_copies
from tessera.llm.fingerprints import fingerprints_of_edits, paragraph_digests
from tessera.llm.language import identify_languages
from tessera.llm.main_text import extract_main_text
from tessera.llm.mixing import mix_documents, plan_mix
from tessera.llm.near_dedup import near_duplicates
from tessera.llm.packing import _document_ids, _word_ids, _WordIds, pack_documents
from tessera.llm.quality import document_quality
from tessera.llm.repeats import cut_repeats
from tessera.llm.search import top_k
from tessera.llm.texts import _lean_batches, _powers, likely_among, map_batches, prefix_sums
from tessera.llm.token_counts import token_counts

SCHEMA = "doc_id long, text string, lang string, source string, n_shingles string, cut_note string"


def _words(rng, n):
    return " ".join("".join(rng.choice(list("abcdeéß"), 4)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(5)
    base = _words(rng, 300).split()
    near = [" ".join(base[:i] + ["new"] + base[i + 1:]) for i in (20, 90, 200)]
    shared = _words(rng, 120)
    return [" ".join(base), *near, " ".join(base).upper().replace("É", "é"), _words(rng, 50) + shared + _words(rng, 9),
            shared + " end", None, "", " \n ", "one", "one two three four", "one two  three four", "x" * 900,
            "a<|endoftext|>b  c \n d", *(_words(rng, 40) + ".\n" + _words(rng, 30) + "." for _ in range(20))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, None if i % 5 == 0 else f"s{i % 4}", "kept", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_near_duplicates(docs, texts, empty):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = sorted(map(tuple, near_duplicates(docs).collect()))
    assert found == [(i, len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group))]
    assert near_duplicates(empty).count() == 0


def test_near_duplicates_that_are_like_no_centre(spark):
    def version(group, edited):
        words = [f"w{i}" for i in range(300)]
        words[100:122] = [f"g{group}x{i}" for i in range(22)]
        if edited:
            words[200:218] = [f"c{group}x{i}" for i in range(18)]
        return " ".join(words)

    texts = [version(94, False), version(130, False), version(194, False), version(194, True)]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {0: 0, 1: 1, 2: 2, 3: 2}


def test_pipeline_keeps_one_of_copies_at_82_percent(spark):
    words = [f"w{i}" for i in range(204)]
    texts = [" ".join(words), " ".join(words[:90] + [f"new{i}" for i in range(16)] + words[106:])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.doc_id for r in keep_one_of_near_copies(spark, docs, "").collect()] == [0]
    assert near_duplicates(docs).filter("kept").count() == 2


def test_repeats(docs, texts, empty):
    data = [(t or "").encode() for t in texts]
    seen = {}
    for i, text in enumerate(data):
        for at in range(len(text) - 399):
            seen.setdefault(text[at:at + 400], []).append((i, at))
    gone = [np.zeros(len(t), bool) for t in data]
    for places in seen.values():
        if len(places) > 1:
            for i, at in places:
                gone[i][at:at + 400] = True
    want = {i: bytes(b for b, g in zip(t, cut) if not g) for i, (t, cut) in enumerate(zip(data, gone))}
    assert {r[0]: bytes(r[1]) for r in cut_repeats(docs).select("doc_id", "cut.kept").collect()} == want
    assert cut_repeats(empty).count() == 0


def test_pipeline_cuts_passages_of_more_than_50_words(spark):
    long, short = (" ".join(f"{c}{i}é" for i in range(n)) for c, n in (("a", 51), ("b", 50)))
    texts = [f"one {long} two", f"three four {long}", f"five {short} six", f"{short} seven", None, ""]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    found = {r.doc_id: r.text for r in cut_repeated_passages(spark, docs, "").collect()}
    assert found == dict(enumerate(["one  two", "three four ", *texts[2:]]))


def test_token_counts_and_packing(docs, texts, empty):
    count, pack = _vocabulary("byte_bpe_50k.json"), _vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(count)
    want = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert {r.doc_id: r.n_tokens for r in token_counts(docs, count).collect()} == want
    library = Tokenizer.from_file(pack)
    ids, sequences = {}, {}
    for r in sorted(pack_documents(docs, pack, 64).collect(), key=lambda r: (r.doc_id, r.start)):
        ids.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert ids == {i: library.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    for pieces in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 64
    assert token_counts(empty, count).count() == pack_documents(empty, pack).count() == 0


def test_later_steps_free_the_words_kept_for_packing(spark, docs):
    def kept(batches):
        for batch in batches:
            n = _word_ids.cache_info().currsize
            yield pa.record_batch({"n": pa.array([n] * len(batch), pa.int64())})

    pack_documents(docs, _vocabulary("word_bpe_49k.json")).count()
    assert map_batches(docs.select("doc_id"), kept, "n long").agg(F.max("n")).first()[0] == 0


def test_rows_without_a_key_are_left_out_before_a_join(spark):
    rows = spark.range(-5000, 5000).withColumnRenamed("id", "doc_id")
    keys = spark.range(-4999, 5000, 7).withColumnRenamed("id", "node")
    found = {r.doc_id for r in likely_among(rows, "doc_id", keys).collect()}
    assert found >= set(range(-4999, 5000, 7)) and len(found) < 1500
    assert likely_among(rows, "doc_id", keys.limit(0)).count() == 0


def test_later_steps_free_the_tables_kept_for_hashes():
    def hashed(batches):
        for batch in batches:
            prefix_sums(np.zeros(9, np.uint8))
            yield len(_powers)

    assert list(hashed(_lean_batches(iter([None]), "one"))) == [2]
    assert list(len(_powers) for _ in _lean_batches(iter([None]), "other")) == [0]


def test_words_kept_for_packing_take_little_memory():
    # Invented words, all different.
    texts = [pa.array([" ".join(f"w{n}x{i}" for i in range(20_000))]) for n in range(5)]
    with open(_vocabulary("word_bpe_49k.json"), encoding="utf-8") as f:
        words = _WordIds(f.read())
    _document_ids(pa.array(["warm up"]), words)
    tracemalloc.start()
    before = pa.total_allocated_bytes()
    for text in texts:
        ids, _ = _document_ids(text, words)
        assert ids.tolist() == words.tokenizer.encode(text[0].as_py(), add_special_tokens=False).ids + [1]
    del ids
    kept = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    assert kept < 80 * 100_000


def test_mix_meets_its_targets(docs, empty):
    mixed = plan_mix(docs).select("source", "mix.*")
    for r in mixed.groupBy("source").agg(F.sum("taken"), F.max("target"), F.max("source_size")).collect():
        assert abs(r[1] - r[2]) <= 0.5 and r[2] <= 2 * r[3]
    words = F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))
    assert mix_documents(docs).agg(words).first()[0] == mixed.agg(F.sum("taken")).first()[0]
    assert plan_mix(empty).count() == 0


def test_fingerprints(docs, texts, empty):
    rows = sorted(fingerprints_of_edits(docs).collect(), key=lambda r: r.doc_id)
    prints = {r[0]: set(r[1] or ()) for r in docs.select("doc_id", paragraph_digests(F.col("text"))).collect()}
    for r in rows:
        own, other = texts[r.doc_id] or "", texts[r.doc_id - 1] or ""
        half = len(own) // 2
        assert r.edited_sha256 == hashlib.sha256((own[:len(own) - half] + other[:half]).encode()).hexdigest()
        a, b = prints[r.doc_id], prints[(r.doc_id - 1) % len(texts)]
        assert r.near_next == pytest.approx(len(a & b) / len(a | b) if a | b else 1)
    assert fingerprints_of_edits(empty).count() == 0


def test_edited_lines_without_sentences_stay_alike(spark):
    texts = [" ".join(f"{c}{i}" for i in range(400)) for c in "abc"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(r.near_edited > 0.2 and r.near_next == 0 for r in fingerprints_of_edits(docs).collect())


def test_search(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-9, 9, (300, 6))
    vectors[50:120] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1, None, 1, 1, 1, 1])]
    got = top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), "vec_id % 20 = 0", 7)
    want = []
    for q in range(0, 300, 20):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:7]
        want += [(q, k + 1, i, scores[i]) for k, i in enumerate(best)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_languages_and_quality(spark, empty):
    rng = np.random.default_rng(3)
    kinds = {"en": ["the", "and", "with", "house"], "de": ["der", "und", "mit", "haus"]}
    rows = [(i, " ".join(rng.choice(kinds[k], 30)) + (" junk" * 5 if i % 4 == 0 else ""), None if i % 10 == 1 else k, "h")
            for i in range(200) for k in [("en", "de")[i % 2]]] + [(900, None, "en", None), (901, "12 34 !?", None, "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r for r in identify_languages(docs).collect()}
    assert all(found[i].language == ("en", "de")[i % 2] and found[i].kept for i in range(200))
    assert not found[900].kept and not found[901].kept
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(100)], "doc_id long, quality int, toxic int")
    held_out = {r.doc_id: r.kept for r in document_quality(docs, labels).collect() if 100 <= r.doc_id < 200}
    assert np.mean([kept == (i % 4 > 0) for i, kept in held_out.items()]) > 0.95
    assert identify_languages(empty).count() == 0
    assert document_quality(empty, labels).count() == 0


def test_rare_languages_are_kept(spark):
    greek = F.col("doc_id") % 1600 == 0
    georgian = F.col("doc_id").isin(1, 2)
    docs = spark.range(40000).withColumnRenamed("id", "doc_id").select(
        "doc_id", F.when(greek, "το σπίτι και η θάλασσα με τον ήλιο").when(georgian, "სახლი და ზღვა მზე")
        .otherwise("the house and the sea with the sun").alias("text"),
        F.when(greek, "el").when(georgian, "ka").otherwise("en").alias("lang"), F.lit("h").alias("source"))
    found = identify_languages(docs).groupBy("language", "kept").count().collect()
    assert sorted(map(tuple, found)) == [("el", True, 25), ("en", True, 39973), ("ka", True, 2)]


def test_main_text():
    article = "<h1>Head</h1><p>First <b>bo</b>ld&amp;\n text.<p>" + "More of it. " * 20
    for page in (f"<nav><a href=x>Menu</a></nav><article>{article}</article><footer>Foot</footer>",
                 f"<div id=menu>Menu</div><div class=text>{article}</div><div class=comments>Nice</div>"):
        assert extract_main_text(page) == "Head First bold& text. " + ("More of it. " * 20).strip()
    assert extract_main_text(None) == extract_main_text("") == ""


def test_main_text_of_unusual_markup():
    text = "Plain words of the story, long enough to count. " * 5
    whole = text.strip()
    for page in (f"<p>{text}</p><![foo bar]>", f"<![if IE]><p>Old</p><![endif]><article><p>{text}</p></article>".replace("<p>Old</p>", ""),
                 f"<div class=no-sidebar><h2></h2><p>{text}</p></div>", f"<body><div class='page with-sidebar'><p>{text}</p></div>",
                 f"<article><p>{text}</p></article><section id=discussion><article class=comment>So true</article></section>",
                 f"<section class=x><article class=comment>First!</article></section><article><p>{text}</p></article>",
                 f"<div><p>{text}</p></div><div>Copyright by somebody, who wrote all this text a while ago</div>"):
        assert extract_main_text(page) == whole, page
    assert extract_main_text(f"<article><p>{text}</p></article><article><p>{text}</p></article>") == f"{whole} {whole}"
    assert extract_main_text(f"<article><p class=social>Kept.</p><p>{text}</p></article>") == f"Kept. {whole}"


def test_main_text_of_deep_nesting_takes_linear_time():
    start = time.process_time()
    for page in ("<b>" * 30000 + "word", "<div>" * 30000 + "word", "<b>" * 15000 + "<p>word" * 15000,
                 "<b>" * 15000 + "</i>" * 15000 + "word"):
        assert extract_main_text(page).startswith("word")
    assert time.process_time() - start < 10


def test_token_counts_do_not_depend_on_other_texts(spark):
    rng = np.random.default_rng(9)
    parts = ["\0", " ", "\n", "\t", "\u00a0", "\u2003", "\r", "night", "a", "x ", "'s", "12", "é", "<|endoftext|>", "\x85"]
    texts = ["x \0night", "night  a", "\u00a0", " ", "\n", " a", *("".join(rng.choice(parts, rng.integers(1, 9))) for _ in range(3000))]
    library = Tokenizer.from_file(_vocabulary("byte_bpe_50k.json"))
    for order in (1, -1):
        rows = list(enumerate(texts))[::order]
        found = token_counts(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), _vocabulary("byte_bpe_50k.json"))
        assert {r.doc_id: r.n_tokens for r in found.collect()} == {
            i: len(library.encode(t, add_special_tokens=False).ids) for i, t in rows}


def test_many_near_copies_of_a_long_text(spark):
    words = [f"w{i}" for i in range(20000)]
    copies = [" ".join([*words[:i], "new", *words[i + 1:]]) for i in range(0, 3000, 10)]
    found = near_duplicates(spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}


def test_long_regular_words_are_told_apart(spark):
    # hashes that wrap at a power of two can't tell this sequence from its complement
    word = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    other = word.translate(str.maketrans("ab", "ba"))
    rows = spark.createDataFrame([(1, word), (2, other), (3, word)], "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in near_duplicates(rows).collect()} == {(1, 1), (2, 2), (3, 1)}
    assert {r.doc_id: r.cut.n_removed for r in cut_repeats(rows, 1000).collect()} == {1: 1024, 2: 0, 3: 1024}

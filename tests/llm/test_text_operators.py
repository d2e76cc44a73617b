"""Each text operator against a brute-force version on small rows made here,
odd ones included. All texts, numbers and keys are invented for the tests."""

import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tableprep.llm import decontamination, hilbert, line_cleaning, mixing, near_duplicates, personal_data, repeated_text
from tableprep.llm import secret_scan, token_files, web_pages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def docs(spark):
    """Prose, copies, near copies, a null, empty and very long texts, repeated rows, columns with names used inside."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("aeioustrnl", k=rng.randint(2, 9))) for _ in range(3000)]
    prose = lambda n: ". ".join(" ".join(rng.choices(vocabulary, k=12)) for _ in range(n // 12)) + "."
    texts = [prose(rng.choice([60, 120, 300])) for _ in range(40)]
    near = texts[0].split(" ")
    near[30] = "changed"
    texts += [texts[0], texts[0], " ".join(near), None, "", "one", "Ünï cödé two", texts[1] + "\n" + texts[2], prose(30_000), "a b c " * 200]
    rows = [(i, t, ["s1", "s2", None][i % 3], i, i) for i, t in enumerate(texts)]
    rows.append(rows[5])
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, lines int").cache()


def texts_of(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def test_mix_reaches_its_targets_and_reruns_agree(docs):
    mixed = mixing.mix_copies(docs, F.lit(10).cast("long"))
    rows = mixed.collect()
    assert rows == mixed.collect() and len(rows) == docs.count()
    shares = {r.source: r.mix.target / r.mix.source_size for r in rows}
    total = sum(r.mix.size for r in rows)
    assert sum({r.source: r.mix.target for r in rows}.values()) == pytest.approx(1.5 * total)
    assert max(shares.values()) <= 2 and all(r.mix.copies <= 2 for r in rows)
    assert mixing.mix_sources(docs).columns == docs.columns
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_shards_differ_by_one_row_at_most(docs):
    placed = hilbert.hilbert_shards(docs, ["source", "size"], ["doc_id"], shards=4)
    slots = {}
    for r in placed.collect():
        slots.setdefault(r.place.shard, []).append(r.place.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert hilbert.hilbert_shards(docs.limit(0), ["source", "size"], ["doc_id"]).count() == 0


def test_neighbours_on_the_curve_are_neighbours_in_space(spark):
    grid = spark.range(64).select((F.col("id") % 8).alias("x"), F.floor(F.col("id") / 8).alias("y"))
    path = hilbert._curve_position(grid.select("x", "y", F.col("x").cast("int").alias("a"), F.col("y").cast("int").alias("b")), ["a", "b"], 3, "at")
    cells = [(r.x, r.y) for r in path.orderBy("at").collect()]
    assert all(abs(a - c) + abs(b - d) == 1 for (a, b), (c, d) in zip(cells, cells[1:]))


def test_line_statistics_match_a_plain_count(docs):
    judged = line_cleaning.line_cleaned(docs)
    for r in judged.collect():
        text, found = r.text or "", r[judged.columns[-1]]
        words = WORD.findall(text)
        runs = list(zip(words, words[1:], words[2:]))
        often = Counter(runs)
        covered = {i + j for i, run in enumerate(runs) if often[run] > 1 for j in range(3)}
        assert (found.n_words, found.word_chars, found.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert not (found.base_failed and found.kept)


def test_navigation_and_shouting_go_and_prose_stays(spark):
    prose = " ".join(f"word{i}" for i in range(60)) + "."
    menu = " | ".join(f"Entry{i}" for i in range(60))
    shout = " ".join(f"NOW{i}!!" for i in range(60))
    rows = spark.createDataFrame([(0, prose), (1, menu), (2, shout), (3, f"{prose}\nHome | News | About")], "doc_id int, text string")
    assert {r.doc_id: r.text for r in line_cleaning.clean_lines(rows).collect()} == {0: prose, 3: prose}


def test_repeated_text_matches_every_window_compared(docs):
    length, texts = 200, [(i, t.encode()) for i, t in texts_of(docs)]
    windows = Counter(t[a:a + length] for _, t in texts for a in range(len(t) - length + 1))
    want = Counter()
    for i, t in texts:
        gone = bytearray(len(t))
        for a in range(len(t) - length + 1):
            if windows[t[a:a + length]] > 1:
                gone[a:a + length] = b"\1" * length
        want[i, bytes(b for b, g in zip(t, gone) if not g)] += 1
    assert Counter((r.doc_id, bytes(r.kept)) for r in repeated_text.remove_repeats(docs).collect()) == want


def test_near_duplicates_match_all_pairs_compared(docs):
    def shingles(text):
        words = WORD.findall(text.lower())
        return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets = {i: shingles(t) for i, t in texts_of(docs)}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 10 * len(sets[a] & sets[b]) >= 9 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicates(docs, words=3, share=0.9).collect()
    assert {r.doc_id: r.component for r in found} == group
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_benchmark_items_are_found_whole_and_not_in_part(spark, docs):
    texts = [t for _, t in texts_of(docs) if len(t) > 1000][:3]
    item = "which river runs through the quiet town. it is the silver brook"
    rows = spark.createDataFrame([(1, texts[0] + " " + item + " " + texts[1]), (2, texts[2] + " which river runs"), (3, None), (4, item)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "lone")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.contaminated(rows, items).collect()) == [(1, 7), (4, 7)]


def test_personal_data_patterns():
    text = "a@b.co_x@y.zz 10.0.0.1 300.1.1.1 and 4111 1111 1111 1111 +1 (375) 555-4393"
    assert [(k, text[a:b]) for a, b, k in personal_data.pattern_spans(text)] == [
        ("email", "a@b.co"), ("email", "_x@y.zz"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (375) 555-4393")]


def test_tagger_finds_held_out_forms():
    rng = random.Random(1)
    number = lambda: f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    texts = [f"{'some words here ' * rng.randint(1, 4)}{number()} and version {rng.randint(1, 9)}.0 of it" for _ in range(500)]
    tagger = personal_data.CharTagger(personal_data.KINDS).fit(personal_data.training_examples(texts[:400]))
    held_out = [t.replace("+1 ", "") for t in texts[400:]]
    found = personal_data.all_spans(held_out, tagger)
    assert sum(any(s["kind"] == "phone" for s in spans) for spans in found) >= 90


def test_small_tables_and_rare_kinds_are_tagged(spark):
    # Made-up addresses and numbers: one usual phone number among many texts with plain numbers.
    rows = [(i, f"chapter {i} was read by {i * 7} people in the town") for i in range(60)]
    rows += [(100, "call +1 (375) 555-4393 today"), (101, "write to jane.roe [at] mail.example today"), (102, "call (375) 555-4393 today")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = {r.doc_id: [s.kind for s in r.spans] for r in personal_data.find_personal_data(docs, personal_data.learn_tagger(docs)).collect()}
    assert [found[i] for i in (100, 101, 102)] == [["phone"], ["email"], ["phone"]] and not any(found[i] for i in range(60))


@needs_tokenizer
def test_random_strings_are_secrets_and_digests_are_not(spark):
    key = "xK9fQ2vLw8ZtR4mBn7Yc3Jd6"  # invented
    rows = [(0, f"key {key} end"), (1, "sum d41d8cd98f00b204e9800998ecf8427E"), (2, "internationalisation-of-words2"), (3, None)]
    found = {r.doc_id: [s.kind for s in r.spans] for r in secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert found[0] == ["random"] and "random" not in found[1] and not found[2] and not found[3]


@needs_tokenizer
def test_token_files_round_trip(docs, scratch):
    import numpy as np
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY))
    rows = docs.dropDuplicates(["doc_id"])
    files = token_files.write_token_files(rows, scratch, length=64)
    start = 0
    found = {r.id: r for r in token_files.read_token_files(files, scratch).collect()}
    for i, text in sorted(texts_of(rows)):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_pages_give_their_article(spark):
    page = lambda n: (f"<html><head><title>T{n}</title></head><body><nav><a>Home</a></nav><div class='sidebar'>Side {n}</div><article>"
                      f"<h1>Title {n}</h1>" + "".join(f"<p>Par  {i} &amp; <b>more</b>" for i in range(n)) + "<div class=comments>No!</div></article>"
                      "<footer>End</footer></body></html>")
    rows = [(n, "http://h.example/x", page(n)) for n in range(1, 5)] + [(9, None, None), (10, "http://h.example/y", "")]
    found = {r.page_id: r.text for r in web_pages.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert found[2] == "Title 2\nPar 0 & more\nPar 1 & more" and found[9] == found[10] == ""

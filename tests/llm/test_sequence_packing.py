"""Packing: every token lands once, sequences are full, documents come back whole."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from tableprep.llm import sequence_packing

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
COLUMNS = "doc_id long, text string, start int, rest string"


def tokens(text):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_documents_come_back_from_full_sequences(spark):
    rng = random.Random(6)
    words = ["the", "river", "Été", "日本", "x1", "\n\n", "  ", "it's", "<|endoftext|>"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 200))) for _ in range(150)]
    texts += [None, "", "word " * 20_000, *[texts[0]] * 40]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    pieces = sequence_packing.pack_documents(spark.createDataFrame(rows, COLUMNS).repartition(5), length=64)
    found, places = defaultdict(list), defaultdict(list)
    for r in pieces.collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        found[r.doc_id].append((r.start, r.doc_tokens, ids))
        places[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        runs = sorted(found[i])
        whole = [x for _, _, ids in runs for x in ids]
        assert whole == tokens(text) and {n for _, n, _ in runs} == {len(whole)}
        assert [s for s, _, _ in runs] == np.cumsum([0, *(len(ids) for _, _, ids in runs[:-1])]).tolist()
    sizes = []
    for runs in places.values():
        runs = sorted(runs)
        assert [o for o, _ in runs] == np.cumsum([0, *(n for _, n in runs[:-1])]).tolist()
        sizes.append(sum(n for _, n in runs))
    assert sorted(sizes)[1:] == [64] * (len(sizes) - 1) and sorted(places) == list(range(len(places)))
    joined = {r.sequence_id: (r.n_tokens, len(r.ids)) for r in sequence_packing.assemble_sequences(pieces).collect()}
    assert joined == {s: (sum(n for _, n in runs), 4 * sum(n for _, n in runs)) for s, runs in places.items()}


def test_the_fit_uses_up_a_histogram_made_of_combinations():
    rng = np.random.default_rng(3)
    sets = sequence_packing.combinations(40)
    assert (sets.sum(1) == 40).all() and len(np.unique(sets, axis=0)) == len(sets)
    made = rng.choice(len(sets), 12, replace=False)
    counts = np.bincount(sets[made].ravel(), minlength=40) * 100.0
    counts[0] = 0
    repeats = sequence_packing.fit_repeats(counts, sets)
    used = np.bincount(sets.ravel(), np.repeat(repeats, 3), 40)
    assert repeats.min() >= 0 and np.abs(used[1:] - counts[1:]).sum() < 0.05 * counts.sum()


def test_most_rests_stay_whole():
    counts = np.bincount(np.random.default_rng(5).integers(1, 128, 20_000), minlength=128)
    plan = sequence_packing.plan_sequences(counts)
    loose = sum(counts[size] - first for size, first, _, step in plan.tolist() if step < 128)
    assert loose < 0.1 * counts.sum()


def test_an_empty_table_gives_no_pieces(spark):
    assert sequence_packing.pack_documents(spark.createDataFrame([], COLUMNS)).count() == 0

"""Importance sampling against a plain computation over all n-grams."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from tableprep.llm import importance_sampling

COLUMNS = "doc_id long, text string, rank int, open string"


def plain_buckets(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def plain_scores(docs, target):
    found = {i: plain_buckets(t) for i, t in docs}
    source, like = Counter(b for _, f in found.values() for b in f), Counter(b for t in target for b in plain_buckets(t)[1])
    total, total_like = sum(source.values()), sum(like.values())
    gain = lambda b: math.floor(1000 * math.log((like[b] + 1) * (total + 10_000) / ((source[b] + 1) * (total_like + 10_000))))
    rows = {}
    for i, (_, features) in found.items():
        draw = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, features))
        rows[i] = [len(features), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296))), None]
    ranked = sorted((-rows[i][2], i) for i, (n, _) in found.items() if n >= 20)
    for rank, (_, i) in enumerate(ranked[:5 * len(ranked) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(r) for i, r in rows.items()}


def test_scores_and_ranks_match_a_plain_computation(spark):
    rng = random.Random(9)
    words = ["River", "stone", "Été", "über", "日本", "x1", "it's", "a-b", "under_score", "the", "THE", "of"]
    texts = [rng.choice([" ", "\n", ", ", "\x7f"]).join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(200)]
    texts += [None, "", "...", "one", texts[0], texts[0], "word " * 50_000]
    docs = list(enumerate(texts))
    target = ["the river of stone", None, "über the river", ""]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], COLUMNS).repartition(6)
    like = spark.createDataFrame([(t,) for t in target], "text string")
    scored = importance_sampling.importance_scores(table, like)
    assert {r.doc_id: tuple(r)[1:] for r in scored.collect()} == plain_scores(docs, target)
    drawn = importance_sampling.draw_documents(table, like, percent=10)
    assert drawn.columns == table.columns and 0 < drawn.count() <= 20


def test_target_like_documents_are_drawn_more_often(spark):
    rng = random.Random(2)
    prose = lambda words: " ".join(rng.choices(words, k=30))
    near, far = ["river", "stone", "bridge", "water"], ["ledger", "invoice", "budget", "tax"]
    rows = [(i, prose(near if i % 10 == 0 else far), 1, "x") for i in range(1000)]
    like = spark.createDataFrame([(prose(near),) for _ in range(50)], "text string")
    drawn = importance_sampling.draw_documents(spark.createDataFrame(rows, COLUMNS), like).collect()
    assert len(drawn) == 50 and all(r.doc_id % 10 == 0 for r in drawn)


def test_empty_tables(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert importance_sampling.importance_scores(none, none).count() == 0
    one = spark.createDataFrame([(1, "a b", 1, "x")], COLUMNS)
    assert importance_sampling.importance_scores(one, none).first().n_features == 3

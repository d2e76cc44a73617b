"""Vector codes against a plain computation that compares every part with every entry."""

import hashlib
import math
import random

import numpy as np

from tableprep.llm import vector_codes

COLUMNS = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(vectors, parts, entries, rounds):
    whole = [[math.floor(1024 * x) for x in v] for v in vectors]
    width = len(whole[0]) // parts
    pieces = [[v[p * width:(p + 1) * width] for v in whole] for p in range(parts)]
    books = [[list(x) for x in own[:entries]] for own in pieces]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda x, book: min((distance(x, e), i) for i, e in enumerate(book))
    for _ in range(rounds):
        for own, book in zip(pieces, books):
            groups = {}
            for x in own:
                groups.setdefault(nearest(x, book)[1], []).append(x)
            for i, members in groups.items():
                book[i] = [sum(column) // len(members) for column in zip(*members)]
    found = [[nearest(x, book) for x in own] for own, book in zip(pieces, books)]
    return books, [("".join(f"{f[i][1]:02x}" for f in found), sum(f[i][0] for f in found)) for i in range(len(vectors))]


def test_codes_match_a_plain_computation(spark):
    rng = random.Random(4)
    near = lambda v: [float(np.float32(x + rng.choice([0, 0.001]))) for x in v]
    vectors = [[float(np.float32(rng.gauss(0, 0.2))) for _ in range(8)] for _ in range(60)]
    vectors += [near(v) for v in vectors[:30]] + [vectors[3]] * 20
    odd = [None, [], [1.0] * 4, vectors[0][:7] + [None], vectors[0][:7] + [float("nan")], vectors[0][:7] + [float("-inf")]]
    rows = [(i, v, i % 3 or None, "x") for i, v in enumerate(vectors)] + [(1000 + i, v, 1, "x") for i, v in enumerate(odd)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, COLUMNS).repartition(5)
    books = vector_codes.learn_codebooks(table, entries=16)
    want_books, want = plain_codes(vectors, 4, 16, 4)
    assert books.astype(int).tolist() == want_books
    found = {r.vec_id: (bytes(r.code).hex(), r.error) for r in vector_codes.encode_vectors(table, books).collect()}
    assert found == dict(enumerate(want))
    text = ",".join(str(x) for book in want_books for entry in book for x in entry)
    assert vector_codes.codebooks_digest(books) == hashlib.sha256(text.encode()).hexdigest()


def test_a_block_smaller_than_the_trie_changes_nothing(monkeypatch):
    rng = np.random.default_rng(1)
    parts, _ = vector_codes._in_order(rng.integers(-3, 3, (500, 5)).astype(float))
    entries = rng.integers(-3, 3, (9, 5)).astype(float)
    all_pairs = ((parts[:, None] - entries) ** 2).sum(2)
    monkeypatch.setattr(vector_codes, "BLOCK", 7)
    nearest, distance = vector_codes.nearest_entries(parts, entries)
    assert (nearest == all_pairs.argmin(1)).all() and (distance == all_pairs.min(1)).all()


def test_an_empty_table_gives_no_codes(spark):
    table = spark.createDataFrame([], COLUMNS)
    assert vector_codes.encode_vectors(table, vector_codes.learn_codebooks(table)).count() == 0


def test_errors_add_up_by_label(spark, scratch):
    rows = [(i, [float(i), 1.0, 0.5, 2.0], None if i % 2 else 7, "x") for i in range(300)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{scratch}/embeddings.parquet")
    found = vector_codes.compress_embeddings(spark, scratch).collect()
    for odd in (0, 1):
        own = [r for r in found if r.vec_id % 2 == odd]
        assert len(own) == 150 and {r.label_error for r in own} == {sum(r.error for r in own)}

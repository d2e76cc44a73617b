"""Draw the documents that read most like a target collection.

Both collections are described by hashed word n-grams. A bucket's gain is the log
ratio of its share in the target to its share in the documents; a document's
weight is the sum of its n-grams' gains. Gumbel noise, seeded by the document's
id, turns picking the highest scores into a draw with odds by weight.

Texts are scanned as UTF-8 bytes: separators collapse to single spaces, and a
regular expression, matched with overlaps between word bounds, gives all n-grams
that begin at a word as slices, whose CRCs pick the buckets.

Each text is scanned once; its bucket numbers are stored, since the gains are only
known when all documents are counted.

Odd rows: a null text or one without words has no features and weight 0; rows that
share an id share the noise and are all scored; an empty table gives an empty
result, an empty target equal shares for all buckets. Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import math
import re
import string
import zlib
from collections.abc import Iterator
from itertools import chain
from operator import methodcaller

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableprep.llm.common import ship_package, small_batches, table
from tableprep.session import materialize

BUCKETS = 10_000
LONGEST = 3
FEWEST_WORDS = 20
PERCENT = 5
SEED = 42

# Words are runs of ASCII letters, digits and all characters beyond ASCII.
SEPARATORS = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())


def ngram_pattern(longest: int) -> regex.Pattern:
    """Matches at every word of a text whose words are set apart by single spaces.
    Group n from the end is the run of n words that begins there, shorter where the text ends."""
    pattern = rb"([^ ]+)"
    for _ in range(longest - 1):
        pattern = rb"(" + pattern + rb"(?: [^ ]+)?+)"
    return regex.compile(rb"(?<![^ ])" + pattern + rb"(?![^ ])")


def ngram_buckets(text: str | None, pattern: regex.Pattern, buckets: int = BUCKETS) -> list[np.ndarray]:
    """The buckets of all runs of one word, of two words and so on."""
    plain = SEPARATORS.sub(b" ", (text or "").encode().translate(LOWER)).strip(b" ")
    spans = map(methodcaller("group", *range(pattern.groups, 0, -1)), pattern.finditer(plain, overlapped=True))
    found = np.fromiter(map(zlib.crc32, chain.from_iterable(spans) if pattern.groups > 1 else spans), np.int64) % buckets
    found = found.reshape(-1, pattern.groups)
    # The last words begin no full run of two or more.
    return [found[:max(0, len(found) - n), n] for n in range(pattern.groups)]


def _scan(docs: DataFrame, id: str, text: str, longest: int, buckets: int) -> DataFrame:
    """(id, n_words, features) with the bucket numbers of all n-grams, written once."""
    width = "<u2" if buckets <= 1 << 16 else "<u4"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = ngram_pattern(longest)
        for batch in small_batches(batches):
            found = [ngram_buckets(t.as_py(), pattern, buckets) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array([len(f[0]) for f in found], pa.int64()),
                                   pa.array([np.concatenate(f).astype(width).tobytes() for f in found], pa.binary())],
                                  names=["id", "n_words", "features"])

    rows = docs.select(docs[id].alias("id"), docs[text].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return materialize(rows.mapInArrow(scan, f"id {kind}, n_words long, features binary"), "ngram-buckets")


def _numbers(features: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """All bucket numbers of a batch in a row, and how many each text has."""
    width = np.dtype("<u2" if buckets <= 1 << 16 else "<u4")
    rows = features.to_pylist()
    return np.frombuffer(b"".join(rows), width), np.array([len(r) // width.itemsize for r in rows], np.int64)


def _counts(scanned: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall in each bucket. One row per task and bucket at most is moved."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(_numbers(batch.column(0), buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for bucket, n in scanned.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, rounded down."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def _noise(seed: int, id: object) -> int:
    """Gumbel noise in thousandths, from a hash of seed and id."""
    draw = int(hashlib.sha256(f"{seed}:{id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))


def importance_scores(docs: DataFrame, target: DataFrame, percent: int = PERCENT, fewest_words: int = FEWEST_WORDS, seed: int = SEED,
                      longest: int = LONGEST, buckets: int = BUCKETS, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_features, weight, score, rank) of every document. Of those with
    ``fewest_words`` words or more, ``percent`` per cent are drawn and have a rank."""
    ship_package(docs.sparkSession)
    scanned = _scan(docs, id, text, longest, buckets)
    like = _scan(target.select(F.lit(0).alias("id"), target[text].alias("text")), "id", "text", longest, buckets)
    gains = bucket_gains(_counts(scanned, buckets), _counts(like, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            numbers, sizes = _numbers(batch.column(2), buckets)
            total, ends = np.append(0, np.cumsum(gains[numbers])), np.cumsum(sizes)
            weight = total[ends] - total[ends - sizes]
            noise = np.array([_noise(seed, i) for i in batch.column(0).to_pylist()], np.int64)
            yield pa.record_batch([batch.column(0), pa.array(batch.column(1).to_numpy() >= fewest_words), pa.array(sizes), pa.array(weight),
                                   pa.array(weight + noise)], names=["id", "open", "n_features", "weight", "score"])

    kind = scanned.schema["id"].dataType.simpleString()
    scored = scanned.mapInArrow(weigh, f"id {kind}, open boolean, n_features long, weight long, score long")
    # Written in order, each row with its number inside its partition; counts per partition then place it in the whole order.
    ordered = materialize(scored.orderBy(F.desc("open"), F.desc("score"), "id").withColumn("at", F.monotonically_increasing_id()), "score-order")
    part = F.shiftright("at", 33)
    parts = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.count_if("open").alias("n_open"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                         F.expr(f"sum(n_open) over () * {int(percent)} div 100").alias("drawn"))
    # One row per partition of the sort, so always small enough to broadcast.
    rank = F.col("before") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return ordered.join(F.broadcast(parts), part == F.col("part")).select(
        F.col("id").alias(id), "n_features", "weight", "score", F.when(rank <= F.col("drawn"), rank).alias("rank"))


def draw_documents(docs: DataFrame, target: DataFrame, id: str = "doc_id", **options: object) -> DataFrame:
    """The drawn documents with all their columns. Options as for ``importance_scores``."""
    drawn = importance_scores(docs, target, id=id, **options).where("rank is not null").select(id)
    return docs.join(drawn.distinct(), id, "left_semi")


def sample_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's weight and score against the benchmark's texts, and its rank if drawn."""
    return importance_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))

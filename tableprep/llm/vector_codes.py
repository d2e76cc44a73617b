"""Compress vectors to a few bytes each: product quantisation with exact integer codebooks.

A vector's components become integers and are cut into equal parts. Each part has
a codebook; a part's code is the index of its nearest entry. Codebooks start from
the vectors with the smallest ids and are refined a few times.

Only distinct parts are compared with the entries, each weighted by how often it
occurs. In lexicographic order they form a trie: parts with the same first
components share a path, and so the distances summed up along it. The walk goes
depth first, over up to ``BLOCK`` neighbouring nodes at a time; at the leaves the
nearest entry and the weighted sums for its next position are known.

Odd rows: vectors that are null, hold null or non-finite components, or are not of
the table's most frequent length are left out. Rows with a null id get a code and
come last among the starting vectors. Repeated rows count as often as they occur.
An empty table gives an empty result. Distances are exact below 2^53.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.llm.common import ship_package, table
from tableprep.session import materialize

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Nodes of the trie that are walked together.
BLOCK = 256


def _in_order(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows in lexicographic order, and the place of each row among them."""
    order = np.lexsort(rows.T[::-1])
    ranked = rows[order]
    new = np.append(True, (ranked[1:] != ranked[:-1]).any(1))
    place = np.empty(len(rows), np.int64)
    place[order] = np.cumsum(new) - 1
    return ranked[new], place


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry of each part (the lower one of equals) and the
    squared distance to it. Parts are distinct and in lexicographic order."""
    axes = np.ascontiguousarray(entries.T)
    # The depth at which a part leaves the path of the one before it.
    fork = np.append(-1, (parts[1:] != parts[:-1]).argmax(1))
    nearest, distance = np.empty(len(parts), np.int64), np.empty(len(parts))

    def walk(first: int, last: int, depth: int, so_far: np.ndarray) -> None:
        """so_far: for each node at this depth above parts first to last, its distances to all entries."""
        if depth == len(axes):
            nearest[first:last] = so_far.argmin(1)
            distance[first:last] = so_far[np.arange(last - first), nearest[first:last]]
            return
        starts = first + np.flatnonzero(fork[first:last] <= depth)
        above = np.cumsum(fork[starts] < depth) - 1
        ends = np.append(starts[1:], last)
        for at in range(0, len(starts), BLOCK):
            step = parts[starts[at:at + BLOCK], depth][:, None] - axes[depth]
            step *= step
            step += so_far[above[at:at + BLOCK]]
            walk(starts[at], ends[at:at + BLOCK][-1], depth + 1, step)

    if len(parts):
        walk(0, len(parts), 0, np.zeros((1, len(entries))))
    return nearest, distance


def _whole_vectors(vectors: DataFrame, id: str, vector: str) -> tuple[DataFrame, int]:
    """The usable rows as (id, vector), and the length of their vectors."""
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(vectors[id].alias("id"), vectors[vector].alias("vector")).where(F.col("vector").isNotNull() & finite)
    lengths = rows.groupBy(F.size("vector").alias("length")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("vector") == (most["length"] if most else 0)), most["length"] if most else 0


def _integers(vectors: pa.Array, parts: int, scale: float) -> np.ndarray:
    """Whole numbers by vector, part and place within the part."""
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * scale) + 0.0
    return flat.reshape(len(vectors), parts, -1)


def learn_codebooks(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES,
                    rounds: int = ROUNDS, scale: float = SCALE) -> np.ndarray:
    """The codebooks, by part, entry and place within the part. The vectors' length must be a multiple of ``parts``."""
    ship_package(vectors.sparkSession)
    rows, length = _whole_vectors(vectors, id, vector)
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).toArrow()
    if not length or not len(first):
        return np.zeros((parts, 0, length // parts))
    books = _integers(first["vector"].combine_chunks(), parts, scale).transpose(1, 0, 2)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if len(b)):
            for part, own in enumerate(_integers(batch.column(0), parts, scale).transpose(1, 0, 2)):
                distinct, place = _in_order(own)
                offsets = np.arange(len(distinct) + 1, dtype=np.int32) * distinct.shape[1]
                yield pa.record_batch([pa.array(np.full(len(distinct), part, np.int32)), pa.ListArray.from_arrays(offsets, distinct.ravel()),
                                       pa.array(np.bincount(place))], names=["part", "value", "n"])

    pieces = rows.select("vector").mapInArrow(cut, "part int, value array<double>, n long")
    pieces = pieces.groupBy("part", "value").agg(F.sum("n").alias("n")).sortWithinPartitions("part", "value")
    pieces = materialize(pieces, "vector-parts")

    for _ in range(rounds):
        def gather(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            # Per part and entry: how many parts chose it, and the sums of their components.
            sums = np.zeros((parts, books.shape[1], 1 + books.shape[2]))
            for batch in (b for b in batches if len(b)):
                part, n = batch.column(0).to_numpy(), batch.column(2).to_numpy()
                values = batch.column(1).flatten().to_numpy().reshape(len(batch), -1)
                for p in np.unique(part):
                    own, place = _in_order(values[part == p])
                    weight = np.bincount(place, weights=n[part == p])
                    nearest, _ = nearest_entries(own, books[p])
                    for i, column in enumerate([weight, *(own * weight[:, None]).T]):
                        sums[p, :, i] += np.bincount(nearest, weights=column, minlength=books.shape[1])
            p, e = np.nonzero(sums[:, :, 0])
            yield pa.record_batch([pa.array(p), pa.array(e), pa.array(list(sums[p, e]), pa.list_(pa.float64()))], names=["part", "entry", "sums"])

        found = pieces.mapInArrow(gather, "part long, entry long, sums array<double>").groupBy("part", "entry").agg(
            *(F.sum(F.col("sums")[i]) for i in range(1 + books.shape[2])))
        books = books.copy()
        for p, e, n, *total in found.collect():
            books[p, e] = np.floor_divide(total, n)
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, id: str = "vec_id", vector: str = "embedding", scale: float = SCALE) -> DataFrame:
    """(id, code, error) of every usable vector: one byte per part, and the
    squared distance to the entries that the code names."""
    ship_package(vectors.sparkSession)
    rows, _ = _whole_vectors(vectors, id, vector)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if len(b)):
            codes, error = np.empty((len(batch), len(books)), np.uint8), np.zeros(len(batch))
            for part, own in enumerate(_integers(batch.column(1), len(books), scale).transpose(1, 0, 2)):
                distinct, place = _in_order(own)
                nearest, distance = nearest_entries(distinct, books[part])
                codes[:, part] = nearest[place]
                error += distance[place]
            code = pa.FixedSizeBinaryArray.from_buffers(pa.binary(len(books)), len(batch), [None, pa.py_buffer(codes.tobytes())])
            yield pa.record_batch([batch.column(0), code.cast(pa.binary()), pa.array(error)], names=["id", "code", "error"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, code binary, error double").select(
        F.col("id").alias(id), "code", F.col("error").cast("long").alias("error"))


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, written in decimal with commas between."""
    return hashlib.sha256(",".join(str(int(x)) for x in books.ravel()).encode()).hexdigest()


def compress_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's code and error, and the error of all embeddings with its label."""
    vectors = table(spark, tables_dir, "embeddings")
    books = learn_codebooks(vectors)
    labelled = vectors.select(F.struct("vec_id", "label").alias("vec_id"), "embedding")
    coded = materialize(encode_vectors(labelled, books).select("vec_id.vec_id", "vec_id.label", "code", "error"), "vector-codes")
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))

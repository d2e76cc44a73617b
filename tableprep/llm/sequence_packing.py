"""Pack tokenized documents into sequences of equal length with next to no padding.

Whole windows of a document fill sequences by themselves; what is left of it is
shorter than one. How many such rests have each length is a small histogram, so
the plan is made from it alone, whatever the size of the corpus:

1. List all combinations of two or three lengths that fill a sequence.
2. Find by non-negative least squares how often to repeat each combination so that
   together they use up the histogram.
3. Round the repeats, within what there is. The rests that this leaves over are laid
   end to end and cut where a sequence ends.

The plan numbers the rests of each length and gives runs of numbers a place in the
stream of sequences. A task counts its own rests; a small table of these counts
tells each task where its numbers start, so no rest has to meet another one.

Odd rows: a null or empty text becomes the end id alone; repeated rows are packed
as often as they occur; an empty table gives no pieces. Extra columns are ignored.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableprep.llm.common import ship_package, small_batches, table
from tableprep.session import materialize

VOCABULARY = "byte_bpe_50k.tiktoken"
# How this vocabulary splits a text before merging, and the one token it adds.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
END_ID = 0
SEQUENCE = 1024
#: Combinations taken up in one step of the least-squares fit, and steps at most. Both only decide how many rests are cut.
STEP = 128
STEPS = 20


@lru_cache(maxsize=1)
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def combinations(length: int) -> np.ndarray:
    """All sets of two or three lengths that add up to ``length``, as rows of three with 0 for none."""
    rows = [np.zeros((0, 3), np.int64)]
    for a in range(length // 3 + 1):
        b = np.arange(max(a, 1), (length - a) // 2 + 1)
        rows.append(np.stack([np.full(len(b), a), b, length - a - b], 1))
    return np.concatenate(rows)


def fit_repeats(counts: np.ndarray, sets: np.ndarray) -> np.ndarray:
    """Non-negative repeats of the sets whose lengths together come nearest to
    ``counts`` (by length, 0 unused) in the sum of squares. Active-set method: the
    most promising sets are added, the fit is solved, and sets that come out
    negative are dropped until none does."""
    repeats, chosen = np.zeros(len(sets)), np.empty(0, np.int64)
    for _ in range(STEPS):
        gap = counts - np.bincount(sets[chosen].ravel(), np.repeat(repeats[chosen], 3), len(counts))
        gap[0] = 0
        promise = gap[sets].sum(1)
        promise[chosen] = 0
        new = np.argsort(-promise, kind="stable")[:STEP]
        new = new[promise[new] > 1e-6 * counts.sum()]
        if not len(new):
            break
        chosen = np.concatenate([chosen, new])
        while len(chosen):
            uses = np.zeros((len(counts), len(chosen)))
            np.add.at(uses, (sets[chosen].ravel(), np.repeat(np.arange(len(chosen)), 3)), 1)
            uses[0] = 0
            # The small addend keeps dependent sets solvable.
            best = np.linalg.solve(uses.T @ uses + 1e-6 * np.eye(len(chosen)), uses.T @ counts)
            if best.min() >= 0:
                break
            chosen = chosen[best > 0]
        else:
            best = np.empty(0)
        repeats[:] = 0
        repeats[chosen] = best
    return repeats


def plan_sequences(counts: np.ndarray) -> np.ndarray:
    """Where rests go, by length and number. Rows (length, first, place, step): the
    rest with number first + i starts at token place + i * step of all sequences.
    counts[n] is the number of rests of length n, counts[0] that of whole windows."""
    length = len(counts)
    rows, used, sequence = [(0, 0, 0, length)], np.zeros(length, np.int64), int(counts[0])
    sets = combinations(length)
    repeats = fit_repeats(np.append(0, counts[1:]).astype(float), sets)
    for at in np.argsort(-repeats, kind="stable")[:np.count_nonzero(repeats)]:
        lengths = sets[at][sets[at] > 0]
        own, times = np.unique(lengths, return_counts=True)
        n = int(min(np.ceil(repeats[at] - 1e-6), *((counts[own] - used[own]) // times)))
        if n > 0:
            for size, offset in zip(lengths, np.cumsum(lengths) - lengths):
                rows.append((size, used[size], sequence * length + offset, length))
                used[size] += n
            sequence += n
    place = sequence * length
    for size in range(length - 1, 0, -1):
        if counts[size] > used[size]:
            rows.append((size, used[size], place, size))
            place += int(counts[size] - used[size]) * size
    return np.array(sorted(rows), np.int64)


def _tokenize(docs: DataFrame, id: str, text: str, vocabulary: str, end_id: int, length: int) -> DataFrame:
    """Up to two rows per document, its whole windows (rest 0) and its rest, each
    with its number among those of its task."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, part, seen = _encoding(vocabulary), TaskContext.get().partitionId(), np.zeros(length, np.int64)
        width = "<u2" if max(encoding.n_vocab - 1, end_id) < 1 << 16 else "<u4"
        for batch in small_batches(batches):
            rows = []
            for doc, value in enumerate(batch.column(1).to_pylist()):
                ids = np.array([*encoding.encode(value or "", allowed_special="all"), end_id], width)
                whole = len(ids) // length * length
                for start, run, rest in ((0, ids[:whole], 0), (whole, ids[whole:], len(ids) - whole)):
                    if len(run):
                        windows = 1 if rest else len(run) // length
                        rows.append((doc, start, len(ids), rest, seen[rest], windows, run.tobytes()))
                        seen[rest] += windows
            doc, *rest = zip(*rows) if rows else ([],) * 7
            kinds = [pa.int64()] * 5 + [pa.binary()]
            yield pa.record_batch([batch.column(0).take(pa.array(doc, pa.int64())), pa.array([part] * len(rows), pa.int64()),
                                   *(pa.array(c, k) for c, k in zip(rest, kinds))],
                                  names=["id", "part", "start", "doc_tokens", "rest", "number", "windows", "ids"])

    rows = docs.select(docs[id].alias("id"), docs[text].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return materialize(rows.mapInArrow(encode, f"id {kind}, part long, start long, doc_tokens long, rest long, number long, windows long, "
                                               "ids binary"), "document-tokens")


def pack_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", vocabulary: str | None = None, end_id: int = END_ID,
                   length: int = SEQUENCE) -> DataFrame:
    """The pieces that documents are cut into: (id, start, length, doc_tokens,
    sequence_id, offset, ids), ids being little-endian 32-bit integers. Planning
    takes time by the cube of ``length`` and none by the number of documents."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    ship_package(docs.sparkSession)
    tokens = _tokenize(docs, id, text, vocabulary, end_id, length)
    per_task = tokens.groupBy("part", "rest").agg(F.sum("windows").alias("n"))
    counts = np.zeros(length, np.int64)
    for rest, n in per_task.groupBy("rest").agg(F.sum("n")).collect():
        counts[rest] = n
    plan = plan_sequences(counts)
    # One number to search for: the length above 40 bits for the rest's number.
    keys = (plan[:, 0] << 40) + plan[:, 1]
    wide = max(_encoding(vocabulary).n_vocab - 1, end_id) >= 1 << 16

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            start, total, rest, number = (batch.column(i).to_numpy() for i in (1, 2, 3, 4))
            row = np.searchsorted(keys, (rest << 40) + number, "right") - 1
            at = plan[row, 2] + (number - plan[row, 1]) * plan[row, 3]
            rows = []
            for doc, (ids, at, start, total) in enumerate(zip(batch.column(5).to_pylist(), at.tolist(), start.tolist(), total.tolist())):
                ids, done = np.frombuffer(ids, "<u4" if wide else "<u2").astype("<u4"), 0
                while done < len(ids):
                    sequence, offset = divmod(at + done, length)
                    run = ids[done:done + length - offset]
                    rows.append((doc, start + done, len(run), total, sequence, offset, run.tobytes()))
                    done += len(run)
            doc, *rest = zip(*rows) if rows else ([],) * 7
            kinds = [pa.int64()] * 5 + [pa.binary()]
            yield pa.record_batch([batch.column(0).take(pa.array(doc, pa.int64())), *(pa.array(c, k) for c, k in zip(rest, kinds))],
                                  names=["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    earlier = Window.partitionBy("rest").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select("part", "rest", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = tokens.join(offsets, ["part", "rest"]).select("id", "start", "doc_tokens", "rest", F.expr("number + before"), "ids")
    kind = tokens.schema["id"].dataType.simpleString()
    return numbered.mapInArrow(place, f"id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
                               ).withColumnRenamed("id", id)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """(sequence_id, n_tokens, ids): the pieces of each sequence in a row, without padding."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, piece: F.concat(done, piece["ids"]))
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("ids"))


def pack_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place and checksum."""
    pieces = pack_documents(table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

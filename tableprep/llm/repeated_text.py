"""Remove text that occurs more than once anywhere in a corpus.

A byte goes if it lies in a string of ``length`` bytes that also starts
elsewhere, in another text or the same one. Sorting every suffix of a corpus is
out of reach, so a sparse suffix array does it without losing a match:

1. Among the 32-byte grams of every window of ``length`` bytes, the one with the
   lowest hash is its anchor. Equal windows have equal anchors, and about one
   position in 85 is an anchor.
2. Anchors whose gram occurs once are dropped. If all occurrences of a gram stand
   in the same context, its windows are repeated and nothing needs sorting.
3. Where contexts differ, each distinct one is cut out once, and the suffixes at
   its window starts are put in order by deep-shallow sorting; equal neighbours
   are the repeated windows.
4. The repeated windows are merged per text and cut out.

Odd rows: a null or short text stays as it is; rows equal in id and text repeat
each other; an empty table gives an empty result. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.llm.common import ship_package, small_batches, table
from tableprep.llm.shingles import mix
from tableprep.llm.suffixes import repeated_suffixes
from tableprep.session import materialize

LENGTH = 200
GRAM = 32
# Window starts handled at a time, and the bits that hold a position among them.
_BLOCK, _BITS = 1 << 18, np.uint64(20)
_BYTE = np.random.default_rng(2).integers(1, 2**64, 256, np.uint64) | np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_POWER = np.cumprod(np.full(_BLOCK + (1 << 12), _STEP, np.uint64), dtype=np.uint64)
_UNPOWER = np.cumprod(np.full(_BLOCK + (1 << 12), pow(_STEP, -1, 2**64), np.uint64), dtype=np.uint64)


def _anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of all windows in up to _BLOCK + length - 1 bytes: the gram's hash,
    the context's hash, the anchor's place, its first and its last window."""
    grams = _BYTE[data]
    size = 1
    while size < GRAM:
        grams = grams[:-size] * np.uint64(pow(_STEP, size, 2**64)) + grams[size:]
        size *= 2
    grams = mix(grams)
    low = grams >> _BITS << _BITS | np.arange(len(grams), dtype=np.uint64)
    size, width = 1, length - GRAM + 1
    while size * 2 <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    low = np.minimum(low[:len(low) - (width - size)], low[width - size:])
    anchor = (low & np.uint64((1 << int(_BITS)) - 1)).astype(np.int64)
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    last = np.append(first[1:], len(anchor)) - 1
    anchor = anchor[first]
    sums = np.append(np.uint64(0), np.cumsum(_BYTE[data ^ np.uint8(0xA5)] * _POWER[:len(data)], dtype=np.uint64))
    context = mix((sums[last + length] - sums[first]) * _UNPOWER[first] + (anchor - first).astype(np.uint64))
    return grams[anchor], context, anchor, first, last


def _occurrences(docs: DataFrame, length: int) -> DataFrame:
    """(gram, context, key, at, high, low): an anchor at byte ``at`` of text ``key``
    serves the windows that begin ``high`` to ``low`` bytes before it."""
    names = ["gram", "context", "key", "at", "high", "low"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [np.empty((6, 0), np.int64)]
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else ()
                for at in range(0, len(data) - length + 1, _BLOCK):
                    gram, context, anchor, first, last = _anchors(data[at:at + _BLOCK + length - 1], length)
                    found.append(np.stack([gram.view(np.int64), context.view(np.int64), np.full(len(gram), key), anchor + at,
                                           anchor - first, anchor - last]))
            columns = np.concatenate(found, axis=1)
            yield pa.record_batch([pa.array(c) if i < 4 else pa.array(c.astype(np.int16)) for i, c in enumerate(columns)], names=names)

    return docs.select("key", "text").mapInArrow(find, "gram long, context long, key long, at long, high short, low short")


def _resolve(contexts: DataFrame, length: int) -> DataFrame:
    """Of each distinct context (gram, context, n, high, low, bytes): the first and
    the last of its windows that are repeated."""
    width = 2 * length + 8

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in chain(batches, [None]):
            parts = [b for b in (rest, batch) if b is not None and len(b)]
            if not parts:
                continue
            rows = pa.Table.from_batches(parts).combine_chunks()
            gram = rows["gram"].to_numpy()
            end = len(gram) if batch is None else int(np.flatnonzero(gram == gram[-1])[0])
            rest = rows.slice(end).combine_chunks().to_batches()[0] if end < len(rows) else None
            if end:
                yield from solve(rows.slice(0, end), gram[:end])

    def solve(rows: pa.Table, gram: np.ndarray) -> Iterator[pa.RecordBatch]:
        n, high, low = (rows[c].to_numpy().astype(np.int64) for c in ("n", "high", "low"))
        texts = np.frombuffer(b"".join(b.ljust(width, b"\0") for b in rows["bytes"].to_pylist()), np.uint8).reshape(-1, width)
        count = high - low + 1
        row = np.repeat(np.arange(len(gram)), count)
        start = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        # Equal windows have their anchor in the same place.
        group = np.unique(gram, return_inverse=True)[1][row] * length + high[row] - start
        again = repeated_suffixes(texts, row, start, group, length) | (n[row] > 1)
        row, back = row[again], (high[row] - start)[again]
        first, last = np.full(len(gram), -1), np.full(len(gram), length)
        np.maximum.at(first, row, back)
        np.minimum.at(last, row, back)
        hit = pa.array(first >= 0)
        yield pa.record_batch([rows["gram"].combine_chunks(), rows["context"].combine_chunks(), pa.array(first), pa.array(last)],
                              names=["gram", "context", "first", "last"]).filter(hit)

    return contexts.mapInArrow(sort, "gram long, context long, first long, last long")


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(key, start, end): byte ranges of texts (key, text) whose windows are all
    repeated; ranges of one text may overlap."""
    found = _occurrences(docs, length)
    stats = found.groupBy("gram").agg(F.count("*").alias("n"), F.min("context").alias("x"), F.max("context").alias("y"))
    stats = stats.where("n > 1").select("gram", (F.col("x") != F.col("y")).alias("mixed"))
    again = materialize(found.join(stats, "gram"), "repeated-grams")
    span = lambda first, last: ((F.col("at") - first).alias("start"), (F.col("at") - last + length).alias("end"))

    mixed = again.where("mixed")
    kinds = materialize(mixed.groupBy("gram", "context").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "at", "high", "low")).alias("one")), "contexts")
    cuts = kinds.groupBy(F.col("one.key").alias("key")).agg(F.collect_list(F.struct("gram", "context", "n", "one")).alias("cuts"))
    # Rows equal in id and text share a key and give the same pieces.
    texts = docs.join(cuts, "key").dropDuplicates(["key"])
    pieces = texts.select(F.encode("text", "UTF-8").alias("bytes"), "cuts").select(F.explode(F.transform("cuts", lambda c: F.struct(
        c["gram"].alias("gram"), c["context"].alias("context"), c["n"].alias("n"), c["one"]["high"].alias("high"), c["one"]["low"].alias("low"),
        F.substring("bytes", (c["one"]["at"] - c["one"]["high"] + 1).cast("int"),
                    (c["one"]["high"] - c["one"]["low"] + length).cast("int")).alias("bytes")))).alias("c")).select("c.*")
    solved = _resolve(pieces.repartition("gram").sortWithinPartitions("gram"), length)
    sorted_ = mixed.join(materialize(solved, "sorted-contexts"), ["gram", "context"]).select("key", *span(F.col("first"), F.col("last")))
    return again.where("not mixed").select("key", *span(F.col("high"), F.col("low"))).unionByName(sorted_)


def remove_repeats(docs: DataFrame, length: int = LENGTH, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_bytes, spans, kept): each text's size, its removed byte ranges
    (start, end) and the bytes that remain."""
    ship_package(docs.sparkSession)
    rows = docs.select(docs[id].alias("id"), docs[text].alias("text"), F.xxhash64(docs[id], docs[text]).alias("key"))
    spans = repeated_spans(rows.select("key", "text"), length)
    spans = spans.groupBy("key").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in small_batches(batches):
            texts, all_spans, kept = batch.column(1).cast(pa.binary()), [], []
            for data, own in zip(texts.to_pylist(), batch.column(2).to_pylist()):
                merged: list[dict] = []
                for s in own or ():
                    if merged and s["start"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], s["end"])
                    else:
                        merged.append(s)
                bounds = [0, *(x for s in merged for x in (s["start"], s["end"])), len(data or b"")]
                kept.append(b"".join((data or b"")[a:b] for a, b in zip(bounds[::2], bounds[1::2])))
                all_spans.append(merged)
            yield pa.record_batch([batch.column(0), pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()), pa.array(all_spans, kind),
                                   pa.array(kept, pa.binary())], names=["id", "n_bytes", "spans", "kept"])

    joined = rows.join(spans, "key", "left").select("id", "text", "spans")
    kind = rows.schema["id"].dataType.simpleString()
    return joined.mapInArrow(cut, f"id {kind}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary").withColumnRenamed("id", id)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once text repeated over 200 bytes is gone."""
    found = remove_repeats(table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))

"""Tokenize a corpus into Arrow files of equal-length sequences.

The documents' token ids, each followed by an end id, form one long stream in
id order. Each task writes its range of documents to an Arrow IPC file whose
batches hold two fixed-size lists: ``ids`` (16 bits wide if the vocabulary fits)
and ``mask`` (true for a token, false for the padding after the file's last one). All sequences have the same length,
so sequence n of a memory-mapped file is a pointer calculation away. A second
file beside it lists where each document starts.

A task names its files anew on every attempt and reports them only when it is
done; the returned table of files therefore never has half-written ones, and
what a lost executor leaves behind is ignored.

Odd rows: a null or empty text becomes the end id alone; rows with equal ids are
ordered by their text; an empty table gives no files. Extra columns are ignored.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableprep.llm.common import ship_package, small_batches, table
from tableprep.session import materialize, new_run_dir

VOCABULARY = "word_bpe_49k.json"
END_ID = 2
SEQUENCE = 2048
#: Sequences per Arrow batch.
BATCH = 128
#: Words whose tokens a worker remembers; only speed depends on it.
REMEMBERED_WORDS = 1_000_000
# Marks that a vocabulary's split pattern keeps together after a word.
MARKS = ".,;:!?*#$%&|()"


class WordEncoder:
    """Encodes texts word by word and remembers each word's tokens.

    That equals encoding whole texts for every tokenizer that drops white space
    and never merges across it.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer, self.plain = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        probe = self.tokenizer.encode("Été, the END!!", add_special_tokens=False).ids
        self.splits_plainly = probe == self._plain_ids(["été ,", "the", "end !!"]) and self.closes[probe].sum() == 5
        self.forget()

    def forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.ids, self.ends = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _plain_ids(self, words: list[str]) -> list[int]:
        return self.plain.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids

    def _remember(self, words: list[str], ids: list[int], sizes: np.ndarray) -> None:
        self.slots.update(zip(words, range(len(self.slots), len(self.slots) + len(words))))
        self.ids = np.concatenate([self.ids, np.array(ids, np.uint32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])

    def _learn(self, words: list[str]) -> None:
        """Latin letters with or without marks after them need no normalising and
        split into those two parts, so they are encoded in one string, three times
        as fast; a token that closes a part shows where each word ends."""
        simple, parts, others = [], [], []
        for word in words:
            low = word.lower()
            stem = low.rstrip(MARKS)
            if self.splits_plainly and stem.isalpha() and max(stem) < "\u0250":
                simple.append(word)
                parts.append(stem if len(stem) == len(low) else f"{stem} {low[len(stem):]}")
            else:
                others.append(word)
        for at in range(0, len(simple), 50_000):
            part = parts[at:at + 50_000]
            ids = self._plain_ids(part)
            ends = np.flatnonzero(self.closes[ids])[np.cumsum([1 + (" " in x) for x in part]) - 1]
            self._remember(simple[at:at + 50_000], ids, np.diff(ends, prepend=-1))
        for at in range(0, len(others), 50_000):
            part = others[at:at + 50_000]
            encoded = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            self._remember(part, encoded.ids, np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(part)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids in a row, and how many each text has."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.slots) + len(distinct) > REMEMBERED_WORDS:
            self.forget()
        self._learn([w for w in distinct if w not in self.slots])
        slots = np.fromiter(map(self.slots.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        starts, sizes = self.ends[slots], self.ends[slots + 1] - self.ends[slots]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        bounds = words.offsets.to_numpy()
        return ids, np.diff(ends[bounds - bounds[0]])


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _sequences(ids: np.ndarray, n_real: int, length: int) -> pa.RecordBatch:
    mask = np.arange(len(ids)) < n_real
    lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), length) for x in (ids, mask)]
    return pa.record_batch(lists, names=["ids", "mask"])


def write_token_files(docs: DataFrame, path: str, id: str = "doc_id", text: str = "text", vocabulary: str | None = None,
                      end_id: int = END_ID, length: int = SEQUENCE) -> DataFrame:
    """Write docs to Arrow files under path, a folder that all executors share,
    and return one row per file: part (its place in the order), file, first (ids
    in all earlier files), n_docs, n_tokens."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    ship_package(docs.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(folder, recursive=True)
        part = TaskContext.get().partitionId()
        name, writer, index = f"{folder}/part-{part:06d}-{uuid.uuid4().hex[:8]}", None, None
        wide = np.uint16 if max(len(_encoder(vocabulary).closes) - 1, end_id) < 1 << 16 else np.uint32
        n_docs, n_tokens, rest = 0, 0, np.empty(0, wide)
        for batch in small_batches(batches):
            if writer is None:
                writer = pa.ipc.new_file(store.open_output_stream(f"{name}.arrow"), _sequences(rest, 0, length).schema)
                index_schema = pa.schema([("id", batch.schema.field(0).type), ("start", pa.int64()), ("n_tokens", pa.int64())])
                index = pa.ipc.new_file(store.open_output_stream(f"{name}.docs.arrow"), index_schema)
            ids, sizes = _encoder(vocabulary).encode(batch.column(1))
            ids, sizes = np.insert(ids.astype(wide), np.cumsum(sizes), end_id), sizes + 1
            index.write(pa.record_batch([batch.column(0), pa.array(n_tokens + np.cumsum(sizes) - sizes), pa.array(sizes)],
                                        schema=index_schema))
            n_docs, n_tokens, rest = n_docs + len(batch), n_tokens + len(ids), np.concatenate([rest, ids])
            whole = len(rest) // length * length
            for at in range(0, whole, BATCH * length):
                run = rest[at:min(at + BATCH * length, whole)]
                writer.write(_sequences(run, len(run), length))
            rest = rest[whole:]
        if writer is not None:
            if len(rest):
                writer.write(_sequences(np.pad(rest, (0, length - len(rest))), len(rest), length))
            writer.close(), index.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "file": name, "n_docs": n_docs, "n_tokens": n_tokens}])

    rows = docs.select(docs[id].alias("id"), docs[text].alias("text"))
    order = ["id", F.xxhash64("text")]
    files = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        write, "part long, file string, n_docs long, n_tokens long")
    files = materialize(files, "token-file-list")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("part", "file", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("first"), "n_docs", "n_tokens")


def read_token_files(files: DataFrame, path: str, id_type: str = "long") -> DataFrame:
    """One row per document in the files: id, start (ids of all documents before
    it), n_tokens, and the crc32 of its ids as little-endian 32-bit integers."""
    ship_package(files.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(path)
        for row in (r for b in batches for r in b.to_pylist()):
            with store.open_input_file(f"{row['file']}.docs.arrow") as f:
                index = pa.ipc.open_file(f).read_all()
            sizes, sums = index["n_tokens"].to_numpy(), []
            with store.open_input_file(f"{row['file']}.arrow") as f:
                reader = pa.ipc.open_file(f)
                runs = (reader.get_batch(i).column(0).flatten().to_numpy().astype("<u4", copy=False)
                        for i in range(reader.num_record_batches))
                run = next(runs)
                for left in sizes.tolist():
                    crc = 0
                    while left:
                        if not len(run):
                            run = next(runs)
                        crc = zlib.crc32(run[:left], crc)
                        left, run = left - min(left, len(run)), run[left:]
                    sums.append(crc)
            yield from pa.table([index["id"], pc.add(index["start"], row["first"]), index["n_tokens"], pa.array(sums, pa.int64())],
                                names=["id", "start", "n_tokens", "ids_crc32"]).to_batches()

    # One file per task: the files are as large as the partitions that wrote them.
    return files.repartition(max(1, files.count())).mapInArrow(
        read, f"id {id_type}, start long, n_tokens long, ids_crc32 long")


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place, length and checksum, read back from the token files."""
    docs, path = table(spark, tables_dir, "documents"), new_run_dir(spark, "token-files")
    return read_token_files(write_token_files(docs, path), path).withColumnRenamed("id", "doc_id")

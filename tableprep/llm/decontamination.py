"""Find benchmark items inside training documents.

The test items form a small BM25 inverted index whose terms are pairs of
neighbouring words (single words are shared by too many texts to tell passages
apart); every passage of every document is a query against it. Weights are stored as shares of an item's score for its
own text, so one threshold fits short and long items. Postings lie in blocks
that know their largest weight (block-max WAND): items that cannot reach the
threshold are skipped unread, and a passage whose words cannot reach it at all
is never searched. What is retrieved must also hold the item's word runs, of its
question as well as of its answer.

Odd rows: documents and items of fewer than two words match nothing; equal items are
reported each; rows that share an id are reported together; empty tables give an
empty result. Extra columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.llm.common import WORD, ship_package, small_batches, table
from tableprep.llm.shingles import mix, word_hashes
from tableprep.session import materialize

K1, B = 1.2, 0.75
#: Smallest BM25 score of a passage, as a share of the item's score for its own text.
MIN_SCORE = 0.5
#: Smallest share of the item's five-word runs, and of its answer's words, that the passage holds.
MIN_OVERLAP = 0.6
#: An answer of one or two words may be missing where this share of the runs is present: one changed word would hide the item.
NEARLY_ALL = 0.9
RUN = 5
BLOCK = 32
#: Items indexed at a time: what a task holds in memory is bounded, more items take more passes.
ITEMS = 100_000


def _pairs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A term for each word and the next one, and whether both lie in one text."""
    inside = np.ones(len(words), bool)
    inside[bounds[1:][np.diff(bounds) > 0] - 1] = False
    return mix(words * np.uint64(0xD6E8FEB86659FD93) + np.roll(words, -1)), inside


def _bare(words: Sequence[str]) -> set[str]:
    """The distinct words in lower case, without punctuation at their edges."""
    return {m[0].lower() for w in words if (m := re.search(r"[^\W_](?:.*[^\W_])?", w, re.S))}


def _runs(words: np.ndarray) -> np.ndarray:
    """Hashes of the five-word runs; a shorter text is one run."""
    n = min(RUN, len(words))
    runs = np.zeros(len(words) - n + 1 if n else 0, np.uint64)
    for j in range(n):
        runs = mix(runs * np.uint64(0x9E3779B97F4A7C15) + words[j:j + len(runs)])
    return runs


class ItemIndex:
    """BM25 postings of test items with a largest weight per block."""

    def __init__(self, texts: Sequence[str | None]) -> None:
        words, bounds = word_hashes(pa.array(texts, pa.string()))
        self.items = [words[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        self.answers = list(self._answers(texts))
        self.longest = max(map(len, self.items), default=0)
        size = np.diff(bounds)
        terms, inside = _pairs(words, bounds)
        self.terms, code = np.unique(terms[inside], return_inverse=True)
        owner = np.repeat(np.arange(len(size)), size)[inside]
        pairs, tf = np.unique(np.stack([code, owner]), axis=1, return_counts=True)
        term, item = pairs
        df = np.bincount(term, minlength=len(self.terms))
        idf = np.log(1 + (len(size) - df + 0.5) / (df + 0.5))
        weight = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * size[item] / max(1, size.mean())))
        weight /= np.bincount(item, weight, len(size))[item]
        # pairs are in order of term, then item.
        self.first = np.append(0, np.cumsum(df))
        self.item, self.weight = item, weight
        self.most = np.maximum.reduceat(weight, self.first[:-1]) if len(term) else np.empty(0)
        self.blocks = [np.maximum.reduceat(weight[a:b], np.arange(0, b - a, BLOCK)) for a, b in zip(self.first[:-1], self.first[1:])]

    @staticmethod
    def _answers(texts: Sequence[str | None]) -> Iterator[set[str]]:
        """Words of the last line or, in a single line, of the last sentence."""
        for text in texts:
            text = (text or "").strip()
            last = text.rsplit("\n", 1)[-1] if "\n" in text else text.rsplit(". ", 1)[-1]
            yield _bare(re.findall(WORD, last))

    def search(self, terms: np.ndarray, least: float) -> list[tuple[int, float]]:
        """(item, score) of all items that reach ``least`` for distinct terms."""
        at, end = self.first[terms].tolist(), self.first[terms + 1].tolist()
        lists, found = list(range(len(at))), []
        while lists := [i for i in lists if at[i] < end[i]]:
            lists.sort(key=lambda i: self.item[at[i]])
            bound, pivot = 0.0, -1
            for k, i in enumerate(lists):
                bound += self.most[terms[i]]
                if bound >= least:
                    pivot = k
                    break
            if pivot < 0:
                break
            item = self.item[at[lists[pivot]]]
            ahead = [i for i in lists if self.item[at[i]] <= item]
            for i in ahead:
                at[i] += int(np.searchsorted(self.item[at[i]:end[i]], item))
            here = [i for i in ahead if at[i] < end[i]]
            block = [(at[i] - int(self.first[terms[i]])) // BLOCK for i in here]
            if sum(self.blocks[terms[i]][b] for i, b in zip(here, block)) < least:
                # No item up to the nearest end of these blocks, or to the next list, can score enough.
                stops = [int(self.item[min(end[i], int(self.first[terms[i]]) + (b + 1) * BLOCK) - 1]) for i, b in zip(here, block)]
                stops += [int(self.item[at[i]]) - 1 for i in lists if i not in ahead]
                item = max(item, min(stops))
            else:
                score = sum(self.weight[at[i]] for i in here if self.item[at[i]] == item)
                if score >= least:
                    found.append((int(item), float(score)))
            for i in here:
                at[i] += int(np.searchsorted(self.item[at[i]:end[i]], item, side="right"))
        return found

    def overlap(self, item: int, passage: np.ndarray) -> float:
        """Share of the item's runs in the passage."""
        return float(np.isin(_runs(self.items[item]), _runs(passage)).mean())

    def answered(self, item: int, share: float, passage: Sequence[str]) -> bool:
        """Whether the passage, which holds ``share`` of the item's runs, has its answer too."""
        answer = self.answers[item]
        return len(answer) < 3 and share >= NEARLY_ALL or len(answer & _bare(passage)) >= MIN_OVERLAP * len(answer)

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, float, float]]:
        """(text, item, score, overlap), the best passage of each pair."""
        words, bounds = word_hashes(texts)
        if not len(words) or not len(self.terms):
            return
        terms, inside = _pairs(words, bounds)
        code = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = inside & (self.terms[code] == terms)
        mass = np.append(0, np.cumsum(np.where(known, self.most[code], 0)))
        # Passages of two strides: whatever is no longer than a stride lies whole in one of them.
        stride, size = self.longest, np.diff(bounds)
        count = np.maximum(1, -(-size // stride) - 1) * (size > 0)
        text = np.repeat(np.arange(len(size)), count)
        start = bounds[text] + stride * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))
        end = np.minimum(start + 2 * stride, bounds[text + 1])
        best: dict[tuple[int, int], tuple[float, float]] = {}
        for k in np.flatnonzero(mass[end] - mass[start] >= MIN_SCORE).tolist():
            part = slice(start[k], end[k])
            terms = np.unique(code[part][known[part]])
            if self.most[terms].sum() >= MIN_SCORE:
                for item, score in self.search(terms, MIN_SCORE):
                    share = self.overlap(item, words[part])
                    key = int(text[k]), item
                    if share >= MIN_OVERLAP and self.answered(item, share, re.findall(WORD, texts[key[0]].as_py())[
                            start[k] - bounds[key[0]]:end[k] - bounds[key[0]]]):
                        best[key] = max(best.get(key, (0.0, 0.0)), (score, share))
        yield from ((*key, *value) for key, value in best.items())


def contaminated(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                 item_text: str = "text") -> DataFrame:
    """(id, item, score, overlap) for each benchmark item that a document holds."""
    ship_package(docs.sparkSession)
    rows = docs.select(docs[id].alias("id"), docs[text].alias("text"))
    tests = items.select(items[item_id].alias("item"), items[item_text].alias("text"))
    blocks = max(1, -(-tests.count() // ITEMS))
    types = [rows.schema["id"].dataType.simpleString(), tests.schema["item"].dataType.simpleString()]

    def part(block: int) -> DataFrame:
        own = tests.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).orderBy("item", "text").collect()
        names = [r["item"] for r in own]
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex([r["text"] for r in own]))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                found = list(index.value.matches(batch.column(1)))
                at, item, score, share = zip(*found) if found else ([],) * 4
                yield pa.record_batch([batch.column(0).take(pa.array(at, pa.int64())), pa.array([names[i] for i in item], name_type),
                                       pa.array(score, pa.float64()), pa.array(share, pa.float64())], names=["id", "item", "score", "overlap"])

        name_type = pa.int64() if types[1] in ("bigint", "long") else pa.int32() if types[1] == "int" else pa.string()
        return rows.mapInArrow(find, f"id {types[0]}, item {types[1]}, score double, overlap double")

    found = part(0)
    for block in range(1, blocks):
        found = found.unionByName(part(block))
    return found.withColumnsRenamed({"id": id, "item": item_id})


def documents_with_test_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that documents hold: doc_id, item_id, score and overlap."""
    return contaminated(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def drop_contaminated(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", **columns: str) -> DataFrame:
    """docs without those that hold a benchmark item."""
    found = contaminated(docs, items, id, text, **columns).select(id).distinct()
    return docs.join(materialize(found, "contaminated"), id, "left_anti")

"""Join documents whose sets of word n-grams overlap by a given Jaccard share.

No link is lost, and no group of copies is compared pair by pair:

1. Equal sets are collapsed to one representative.
2. Each set is put in one global order, common n-grams last. Two sets that are
   similar enough share an n-gram among their first few (the prefix filter), so
   those n-grams are the buckets of the join.
3. Most near copies already meet the smallest document of one of their first
   buckets. Those links are checked and give preliminary components.
4. Buckets that still hold several components get a signature tree: leaves are
   sets (a bitmap of their n-grams and their size), nodes hold the OR of the
   bitmaps below and the range of sizes. Two trees are walked together; a pair
   of nodes whose largest possible overlap is too small, or that lies within one
   component, is dropped with everything below it.
5. Parity maps (one bit flipped by each n-gram that falls on it, as long as the
   band of sizes needs) give the least number of n-grams in which two sets differ.
   Pairs that may still be similar are checked on the whole texts: first the
   nearest one of every set, then, with the components that this gives, the rest.

Odd rows: texts that are null or without words link with nothing; rows with a
null id are left out, and rows that share an id count as one document, by the
text with the lowest hash; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableprep.functions.links import components
from tableprep.llm.common import ship_package, small_batches, table
from tableprep.llm.shingles import mix, shingle_sets
from tableprep.session import materialize

#: n-grams ordered last because many texts hold them. Only speed depends on them.
COMMON = 20_000
#: Buckets per document through which near copies find a first link.
FIRST = 4
BITS = 512
#: Hash buckets of ids, by which texts outside all candidate pairs are left where they are.
BUCKETS = 1 << 20
LEAF = 16
#: Candidate pairs that a task holds before it passes them on or keeps the nearest only.
MOST_PAIRS = 1 << 20
#: Keys over which the documents of one set are dealt.
DEALS = 16


def _parity(s: np.ndarray) -> bytes:
    """A bit map with at least twice as many bits as the set has members, in which
    each member flips one bit. Where two maps differ, the sets do."""
    bits = max(BITS, 2 << (len(s) - 1).bit_length())
    return np.packbits((np.bincount((s & np.uint64(bits - 1)).view(np.int64), minlength=bits) & 1).astype(np.uint8)).tobytes()


def _folded(marks: bytes, size: int) -> np.ndarray:
    """The parity map of the same set with ``size`` bytes only."""
    return np.bitwise_xor.reduce(np.frombuffer(marks, np.uint8).reshape(-1, size), axis=0)


def _common_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """The n-grams that most texts hold, as far as single batches show it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found, n = np.unique(np.concatenate([*shingle_sets(batch.column(0), words), np.empty(0, np.uint64)]), return_counts=True)
            often = n >= max(4, len(batch) // 500)
            yield pa.record_batch([pa.array(found[often].view(np.int64)), pa.array(n[often])], names=["h", "n"])

    top = docs.select("text").mapInArrow(count, "h long, n long").groupBy("h").agg(F.sum("n").alias("n"))
    rows = top.orderBy(F.desc("n"), "h").limit(COMMON).collect()
    return np.sort(np.array([r["h"] for r in rows], np.int64).view(np.uint64))


def _features(docs: DataFrame, words: int, share: float, common: np.ndarray) -> DataFrame:
    """Per document: size and 128-bit digest of its set, its prefix, its bitmap and its parity map."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for s in shingle_sets(batch.column(1), words):
                late = np.isin(s, common, assume_unique=True)
                first = np.concatenate([s[~late], s[late]])[:len(s) - math.ceil(share * len(s) - 1e-9) + 1]
                bits = np.zeros(BITS, np.uint8)
                bits[s >> np.uint64(55)] = 1
                rows.append((len(s), int(s.sum().view(np.int64)), int(mix(s).sum().view(np.int64)), first.view(np.int64),
                             np.packbits(bits).tobytes(), _parity(s)))
            size, one, two, first, bits, marks = zip(*rows) if rows else ([],) * 6
            yield pa.record_batch([batch.column(0), pa.array(size, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()),
                                   pa.array(first, pa.list_(pa.int64())), pa.array(bits, pa.binary()), pa.array(marks, pa.binary())],
                                  names=["id", "size", "one", "two", "first", "bits", "marks"])

    return docs.select("id", "text").mapInArrow(
        describe, "id long, size long, one long, two long, first array<long>, bits binary, marks binary")


def _may_be_similar(pairs: DataFrame, sets: DataFrame, share: float) -> DataFrame:
    """The pairs (a, b) whose parity maps leave room for enough common n-grams."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for total, x, y in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4))):
                size = min(len(x), len(y))
                apart = int(np.bitwise_count(_folded(x, size) ^ _folded(y, size)).sum())
                good.append(apart <= (1 - share) / (1 + share) * total + 1e-9)
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    one, two = (sets.select(F.col("id").alias(i), F.col("size").alias(f"size_{i}"), F.col("marks").alias(f"marks_{i}")) for i in "ab")
    both = pairs.join(one, "a").join(two, "b").select("a", "b", F.expr("size_a + size_b"), "marks_a", "marks_b")
    return both.mapInArrow(check, "a long, b long")


def _similar(pairs: DataFrame, docs: DataFrame, words: int, share: float) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sides = [shingle_sets(batch.column(i), words) for i in (2, 3)]
            good = []
            for x, y in zip(*sides):
                both = len(np.intersect1d(x, y, assume_unique=True))
                good.append(both > 0 and both >= share * (len(x) + len(y) - both) - 1e-9)
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    # Only texts whose id shares a hash bucket with one of the pairs' ids are moved; the buckets are a few MB at most.
    bucket = lambda id_: F.pmod(F.xxhash64(id_), F.lit(BUCKETS)).alias("bucket")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).select(bucket("id")).distinct()
    docs = docs.withColumn("bucket", bucket("id")).join(F.broadcast(wanted), "bucket", "left_semi")
    one, two = (docs.select(F.col("id").alias(i), F.col("text").alias(f"text_{i}")) for i in "ab")
    texts = pairs.join(one, "a").join(two, "b").select("a", "b", "text_a", "text_b")
    return texts.mapInArrow(check, "a long, b long")


def _band(size: int, share: float) -> int:
    """Similar sets differ in size by a factor of 1 / share at most, so they lie in
    one band of sizes or in two neighbouring ones."""
    return size if share >= 1 else math.floor(math.log(size) / math.log(1 / share) + 1e-9)


def _map_size(band: int, share: float) -> int:
    """Bytes that a parity map needs in a band (and the one below) to tell sets apart.

    Unrelated sets differ in half of the bits. That must clearly exceed the largest
    difference that similar sets of these sizes may have.
    """
    largest = 0 if share >= 1 else (1 / share - 1) * share ** -band
    return max(BITS, 1 << math.ceil(2.4 * largest).bit_length()) // 8


def _placed_sets(sets: DataFrame, share: float) -> DataFrame:
    """Each set in its band of sizes (``home``) and in the next one, (id, band, home,
    size, bits, marks), with its parity map folded to the band's length."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for id_, size, bits, marks in zip(*(c.to_pylist() for c in batch.columns)):
                own = _band(size, share)
                for band in (own, own + 1):
                    rows.append((id_, band, band == own, size, bits, _folded(marks, min(_map_size(band, share), len(marks))).tobytes()))
            columns = zip(*rows) if rows else ([],) * 6
            kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.binary(), pa.binary()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=["id", "band", "home", "size", "bits", "marks"])

    return sets.select("id", "size", "bits", "marks").mapInArrow(
        place, "id long, band long, home boolean, size long, bits binary, marks binary")


def _open_places(places: DataFrame, share: float) -> DataFrame:
    """(h, band, id, n) of the sets that may have a link to another component in
    the bucket (h, band) of n sets.

    Sets that all come from the band below meet there already. Buckets up to the
    size of a leaf are looked at set by set: a similar pair needs to meet only at the
    first n-gram that both have, and all that they share lies from there on.
    """
    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            rows = pa.Table.from_batches([*rest, *([batch] if batch else [])]) if batch or rest else None
            if not rows:
                return
            h, band, _, n, part, home, size, at = (c.to_numpy() for c in rows.columns)
            end = len(rows)
            if batch is not None and n[-1] <= LEAF:  # The last bucket may go on in the next batch.
                end -= int(((h[-LEAF:] == h[-1]) & (band[-LEAF:] == band[-1])).sum())
            keep, after = n[:end] > LEAF, size - at
            for step in range(1, LEAF):
                i = np.flatnonzero((h[:end][:-step] == h[:end][step:]) & (band[:end][:-step] == band[:end][step:]) & (n[:end][step:] <= LEAF))
                if not len(i):
                    break
                j = i + step
                fits = np.minimum(after[i], after[j]) >= share / (1 + share) * (size[i] + size[j]) - 1e-9
                fits &= (part[i] != part[j]) & (home[i] | home[j])
                keep[i[fits]] = keep[j[fits]] = True
            yield from rows.select([0, 1, 2, 3]).slice(0, end).filter(pa.array(keep)).combine_chunks().to_batches()
            rest = rows.slice(end).to_batches()

    places = places.repartition("h", "band")
    counted = places.groupBy("h", "band").agg(F.count("*").alias("n"), F.min("part").alias("x"), F.max("part").alias("y"), F.max("home").alias("home"))
    counted = counted.where((F.col("x") != F.col("y")) & F.col("home")).select("h", "band", "n")
    open_ = places.join(counted, ["h", "band"]).select("h", "band", "id", "n", "part", "home", "size", "at")
    return open_.sortWithinPartitions("h", "band", "size", "id").mapInArrow(prune, "h long, band long, id long, n long")


class _Node:
    """A run of a bucket's sets, in order of size."""

    def __init__(self, rows: slice, size: np.ndarray, part: np.ndarray, bits: np.ndarray) -> None:
        self.rows, self.low, self.high = rows, int(size[rows.start]), int(size[rows.stop - 1])
        self.union = np.bitwise_or.reduce(bits[rows], axis=0)
        self.fewest = int(np.bitwise_count(bits[rows]).sum(1).min())
        one = part[rows.start]
        self.part = int(one) if (part[rows] == one).all() else None
        middle = (rows.start + rows.stop) // 2
        self.below = [] if rows.stop - rows.start <= LEAF else [
            _Node(slice(*r), size, part, bits) for r in ((rows.start, middle), (middle, rows.stop))]


def _fitting(i: np.ndarray, j: np.ndarray, size: np.ndarray, part: np.ndarray, marks: np.ndarray, share: float) -> np.ndarray:
    """Rows (i, j, apart) of those pairs that lie in different components and may be
    similar; ``apart`` is the least number of n-grams in which they differ."""
    low, high = np.minimum(size[i], size[j]), np.maximum(size[i], size[j])
    open_ = (part[i] != part[j]) & (low >= share * high - 1e-9)
    i, j, total = i[open_], j[open_], (low + high)[open_]
    apart = np.bitwise_count(marks[i] ^ marks[j]).sum(1, dtype=np.int64)
    fits = (total - apart) / 2 >= share / (1 + share) * total - 1e-9
    return np.stack([i[fits], j[fits], apart[fits]], 1)


def _tree_pairs(size: np.ndarray, part: np.ndarray, bits: np.ndarray, marks: np.ndarray, share: float) -> Iterator[np.ndarray]:
    """Pairs of a bucket that may be similar and lie in different components, as from ``_fitting``."""
    root = _Node(slice(0, len(size)), size, part, bits)
    todo = [(root, root)]
    while todo:
        x, y = todo.pop()
        if x.part is not None and x.part == y.part:
            continue
        # Members of x are no larger than those of y, so only the sizes' nearest ends matter.
        if x is not y:
            if x.high < share * y.low:
                continue
            shared = int(np.bitwise_count(x.union & y.union).sum())
            overlap = min(x.high - max(0, x.fewest - shared), y.high - max(0, y.fewest - shared))
            if overlap < share / (1 + share) * (x.low + y.low) - 1e-9:
                continue
        if x is y and x.below:
            a, b = x.below
            todo += [(a, a), (a, b), (b, b)]
        elif x.below or y.below:
            todo += [(a, b) for a in x.below or [x] for b in y.below or [y]]
        else:
            i, j = np.meshgrid(np.arange(x.rows.start, x.rows.stop), np.arange(y.rows.start, y.rows.stop), indexing="ij")
            i, j = i[i < j] if x is y else i.ravel(), j[i < j] if x is y else j.ravel()
            yield _fitting(i, j, size, part, marks, share)


def _nearest(pairs: np.ndarray) -> np.ndarray:
    """Of the pairs (i, j, apart) only those that are the nearest of i or of j."""
    ends = np.concatenate([pairs[:, 0], pairs[:, 1]])
    order = np.lexsort((np.tile(pairs[:, 2], 2), ends))
    first = order[np.append(True, np.diff(ends[order]) != 0)[:len(order)]]
    return pairs[np.unique(first % len(pairs))] if len(pairs) else pairs


def _bucket_pairs(buckets: DataFrame, share: float, nearest: bool) -> DataFrame:
    """Candidate pairs of all buckets (h, band, size, id, part, bits, marks): all of
    them, or for every set of a bucket the nearest one."""
    def pairs_of(rows: pa.Table, starts: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
        size, part = (rows[c].to_numpy() for c in ("size", "part"))
        bits, marks = (rows[c].to_pylist() for c in ("bits", "marks"))
        bucket, width = np.repeat(np.arange(len(starts)), ends - starts), np.array([len(m) for m in marks[:ends[-1]]])
        small = np.repeat(ends - starts <= LEAF, ends - starts)
        # Buckets no larger than a leaf need no tree. Those with maps of one length are compared together.
        for length in np.unique(width[small]):
            at = np.flatnonzero(small & (width == length))
            maps = np.frombuffer(b"".join([marks[k] for k in at.tolist()]), np.uint64).reshape(len(at), -1)
            for step in range(1, LEAF):
                i = np.flatnonzero(bucket[at[:-step]] == bucket[at[step:]])
                if not len(i):
                    break
                found = _fitting(i, i + step, size[at], part[at], maps, share)
                found[:, :2] = at[found[:, :2]]
                yield found
        for start, end in zip(starts.tolist(), ends.tolist()):
            if end - start > LEAF:
                own = slice(start, end)
                maps = (np.frombuffer(b"".join(m[own]), np.uint64).reshape(end - start, -1) for m in (bits, marks))
                for found in _tree_pairs(size[own], part[own], *maps, share):
                    yield found + [start, start, 0]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in chain(batches, [None]):
            rows = pa.Table.from_batches([*(rest or []), *([batch] if batch else [])]) if batch or rest else None
            if not rows:
                return
            h, band, id_ = (rows[c].to_numpy() for c in ("h", "band", "id"))
            cuts = np.flatnonzero((np.diff(h) != 0) | (np.diff(band) != 0)) + 1
            ends = np.append(cuts, len(rows)) if batch is None else cuts
            if len(ends):
                found, n = [np.empty((0, 3), np.int64)], 0
                for more in pairs_of(rows, np.append(0, ends[:-1]), ends):
                    found.append(more)
                    n += len(more)
                    if n > MOST_PAIRS:
                        kept = np.concatenate(found)
                        if nearest:
                            kept = _nearest(kept)
                        else:
                            yield _id_pairs(kept, id_)
                            kept = kept[:0]
                        found, n = [kept], 0
                found = np.concatenate(found)
                yield _id_pairs(_nearest(found) if nearest else found, id_)
            rest = rows.slice(int(ends[-1]) if len(ends) else 0).to_batches()

    return buckets.mapInArrow(join, "a long, b long").distinct()


def _id_pairs(pairs: np.ndarray, id_: np.ndarray) -> pa.RecordBatch:
    """The distinct pairs of ids, the smaller id first."""
    ids = np.unique(np.sort(id_[pairs[:, :2]], axis=1), axis=0)
    return pa.record_batch([pa.array(ids[:, 0].copy()), pa.array(ids[:, 1].copy())], names=["a", "b"])


def near_duplicates(docs: DataFrame, words: int = 5, share: float = 0.8, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, size, component) for every document: the size of its set and the
    smallest id that links lead to. Two documents link when the sets of runs of
    ``words`` words overlap by ``share`` of their union or more."""
    ship_package(docs.sparkSession)
    docs = docs.select(docs[id].cast("long").alias("id"), docs[text].alias("text")).where("id is not null")
    features = materialize(_features(docs, words, share, _common_shingles(docs, words)), "shingle-features")
    sized = features.where("size > 0").select("id", "size", "one", "two")
    same = sized.groupBy("size", "one", "two").agg(F.min("id").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Sets that occur more than once are repeated under several keys, over which their documents are dealt.
    same = same.withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(DEALS - 1))))
    same = sized.withColumn("deal", F.pmod(F.xxhash64("id"), F.lit(DEALS)).cast("int")).join(same, ["size", "one", "two", "deal"], "left")
    copies = materialize(same.select("id", F.coalesce("a", "id").alias("a")), "equal-sets")
    sets = features.join(copies.where("id = a").select("id").distinct(), "id").dropDuplicates(["id"])
    sets = materialize(sets.select("id", "size", "first", "bits", "marks"), "distinct-sets")

    # Most n-grams occur in one set only and cannot link anything.
    keys = sets.select("id", "size", F.posexplode("first").alias("at", "h"))
    keys = materialize(keys.join(keys.groupBy("h").agg(F.count("*").alias("n")).where("n > 1").select("h"), "h"), "shared-ngrams")
    turn = Window.partitionBy("id").orderBy("at")
    early = keys.withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= FIRST).drop("at", "turn")
    leads = early.groupBy("h").agg(F.min(F.struct("id", "size")).alias("lead"))
    stars = early.join(leads, "h").where("id <> lead.id").where(
        F.least("size", "lead.size") >= share * F.greatest("size", "lead.size") - F.lit(1e-9))
    stars = stars.select(F.col("lead.id").alias("a"), F.col("id").alias("b")).distinct()
    stars = materialize(_may_be_similar(stars, sets, share), "star-pairs")
    linked = materialize(_similar(stars, docs, words, share), "star-links")
    parts = components(linked)

    # First only the nearest sets of different components are checked. The links they give join most groups, so that few
    # components are left among which every pair has to be looked at. A set that came up in no pair can't in the second round.
    placed = materialize(_placed_sets(sets, share), "placed-sets")
    for nearest in (True, False):
        own = placed.join(parts.withColumnRenamed("component", "part"), "id", "left").withColumn("part", F.coalesce("part", "id"))
        places = keys.select("id", "h", "at").join(own.select("id", "band", "part", "home", "size"), "id")
        open_ = materialize(_open_places(places, share), "open-buckets")
        bits = F.when(F.col("n") > LEAF, F.col("bits")).alias("bits")
        buckets = open_.join(own, ["id", "band"]).select("h", "band", "size", "id", "part", bits, "marks")
        buckets = buckets.repartition("h", "band").sortWithinPartitions("h", "band", "size", "id")
        found = materialize(_bucket_pairs(buckets, share, nearest), "tree-pairs")
        keys = keys.join(found.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "id", "left_semi")
        found = materialize(_may_be_similar(found, sets, share), "near-pairs")
        linked = linked.unionByName(materialize(_similar(found, docs, words, share), "tree-links"))
        parts = components(linked)

    whole = copies.join(parts, copies["a"] == parts["id"], "left").select(copies["id"], F.coalesce("component", "a").alias("component"))
    return features.select("id", "size").join(whole, "id", "left").select(
        F.col("id").alias(id), "size", F.coalesce("component", "id").alias("component"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, share: float = 0.8, id: str = "doc_id", text: str = "text") -> DataFrame:
    """docs with one document of each group of near duplicates, that of the smallest id."""
    groups = near_duplicates(docs, words, share, id, text)
    extra = groups.where(F.col("component") != F.col(id)).select(id)
    return docs.join(materialize(extra, "near-copies"), id, "left_anti")


def link_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents linked by nine tenths of their three-word runs."""
    found = near_duplicates(table(spark, tables_dir, "documents"), words=3, share=0.9)
    return found.select("doc_id", F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))

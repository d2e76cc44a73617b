"""Cut a table into shards along a Hilbert curve over several metadata columns.

Each dimension is quantised into equally filled buckets, the bucket numbers are
turned into one position on the Hilbert curve, and the rows in curve order are
cut into runs of equal length. A shard then covers a small box in every
dimension at once, so min/max statistics let a reader skip most shards
whichever dimension it filters on. All of it is DataFrame expressions.

Odd rows: nulls share the lowest bucket of their dimension; ties on the curve
are ordered by the tie columns; rows equal in all of those are interchangeable;
an empty table gives no rows. Extra columns pass through untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tableprep.llm.common import free_name, table, utf8
from tableprep.session import materialize

BITS = 5
SHARDS = 16
#: Bytes of a text dimension that are compared, after the prefix that all its values share.
TEXT_BYTES = 6


def _numeric_keys(df: DataFrame, dims: Sequence[str]) -> list[Column]:
    """One number per dimension that keeps the order of its values."""
    texts = [c for c in dims if isinstance(df.schema[c].dataType, StringType)]
    ends = df.agg(*(f(c).alias(f"{f.__name__}_{i}") for i, c in enumerate(texts) for f in (F.min, F.max))).first() if texts else ()
    shared = {}
    for i, c in enumerate(texts):
        low, high = ((ends[2 * i + j] or "").encode() for j in (0, 1))
        shared[c] = next((n for n, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))
    keys = []
    for c in dims:
        if c in shared:
            part = F.hex(F.substring(F.encode(F.col(c), "UTF-8"), shared[c] + 1, TEXT_BYTES))
            keys.append(F.conv(F.rpad(part, 2 * TEXT_BYTES, "0"), 16, 10).cast("double"))
        else:
            keys.append(F.col(c).cast("double"))
    return keys


def _curve_position(df: DataFrame, axes: list[str], bits: int, out: str) -> DataFrame:
    """Replace the bucket columns by their position on the Hilbert curve.

    From the highest bit down, each axis either mirrors the first axis or trades
    low bits with it; a Gray code then joins the axes and their bits are woven.
    """
    def step(**changes: Column) -> None:
        nonlocal df
        df = df.withColumns(changes)

    first = axes[0]
    for b in range(bits - 1, 0, -1):
        high, low = F.lit(1 << b), F.lit((1 << b) - 1)
        for axis in axes:
            x, a = F.col(first), F.col(axis)
            is_set = a.bitwiseAND(high) != 0
            if axis == first:
                step(**{first: F.when(is_set, x.bitwiseXOR(low)).otherwise(x)})
            else:
                trade = x.bitwiseXOR(a).bitwiseAND(low)
                step(**{first: F.when(is_set, x.bitwiseXOR(low)).otherwise(x.bitwiseXOR(trade)),
                        axis: F.when(is_set, a).otherwise(a.bitwiseXOR(trade))})
    for before, axis in zip(axes, axes[1:]):
        step(**{axis: F.col(axis).bitwiseXOR(F.col(before))})
    flips = F.lit(0)
    for b in range(bits - 1, 0, -1):
        flips = flips.bitwiseXOR(F.when(F.col(axes[-1]).bitwiseAND(F.lit(1 << b)) != 0, (1 << b) - 1).otherwise(0))
    step(**{out: flips})
    woven = F.lit(0).cast("long")
    for b in range(bits - 1, -1, -1):
        for axis in axes:
            bit = F.shiftright(F.col(axis).bitwiseXOR(F.col(out)), b).bitwiseAND(F.lit(1))
            woven = woven * 2 + bit
    return df.withColumn(out, woven).drop(*axes)


def hilbert_index(df: DataFrame, dims: Sequence[str], bits: int = BITS, name: str = "curve") -> DataFrame:
    """df with the Hilbert position of its quantised dimensions in ``name``."""
    keys = _numeric_keys(df, dims)
    parts = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = df.agg(*(F.percentile_approx(k, parts, 10_000).alias(f"c{i}") for i, k in enumerate(keys))).first()
    axes = [free_name(df, f"axis_{i}") for i in range(len(dims))]

    def bucket(key: Column, cut: list[float] | None) -> Column:
        bounds = F.array(*map(F.lit, sorted(set(cut or [0.0]))))
        return F.coalesce(F.size(F.filter(bounds, lambda b: b < key)), F.lit(0))

    buckets = {axis: bucket(key, cut) for axis, key, cut in zip(axes, keys, cuts)}
    return _curve_position(df.withColumns(buckets), axes, bits, name)


def hilbert_shards(df: DataFrame, dims: Sequence[str], ties: Sequence[str], shards: int = SHARDS,
                   bits: int = BITS) -> DataFrame:
    """df with a struct column ``place`` (shard, slot, curve): shard sizes differ
    by one row at most, slots count from 0 along the curve.

    The sorted rows are written once with their number inside their partition;
    one small table of partition counts then gives every row its place in the
    whole order, so no task sees more than its own range.
    """
    curve, at = free_name(df, "curve"), free_name(df, "place")
    ordered = hilbert_index(df, dims, bits, curve).orderBy(curve, *ties)
    ordered = materialize(ordered.withColumn(at, F.monotonically_increasing_id()), "curve-order")
    part, within = F.shiftright(at, 33), F.col(at).bitwiseAND(F.lit((1 << 33) - 1))
    counts = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    run = Window.orderBy("part")
    starts = counts.select("part", (F.sum("n").over(run) - F.col("n")).alias("start"),
                           F.sum("n").over(Window.partitionBy()).alias("total"))
    starts = starts.select(F.struct("*").alias(free_name(ordered, "start")))
    # One row per partition of the sort, so always small enough to broadcast.
    start = F.col(starts.columns[0])
    placed = ordered.join(F.broadcast(starts), part == start["part"])
    rank, total = start["start"] + within, start["total"]
    shard = F.call_function("div", rank * shards, total)
    first = F.call_function("div", shard * total + (shards - 1), F.lit(shards))
    return placed.select(*df.columns, F.struct(shard.cast("int").alias("shard"), (rank - first).alias("slot"),
                                               F.col(curve).alias("curve")).alias(at))


def write_shards(placed: DataFrame, path: str, place: str = "place") -> None:
    """Write each shard to its own folder ``shard=<n>`` under path, rows in slot order."""
    out = placed.withColumn("shard", F.col(place)["shard"])
    out.repartitionByRange("shard", F.col(place)["slot"]).sortWithinPartitions(
        "shard", F.col(place)["slot"]).write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in 16 shards of equal row count, near in source, language and length."""
    text = utf8(F.col("text"))
    rows = table(spark, tables_dir, "documents").select(
        "doc_id", "source", "lang", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = hilbert_shards(materialize(rows, "shard-keys"), ["source", "lang", "size"], ["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "place.shard", "place.slot",
                         F.lit(None).cast("int").alias("grown_shard"))

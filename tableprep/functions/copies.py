"""Repeated rows of tables in which most rows occur once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.functions.missing import col_ref
from tableprep.session import materialize

#: So many row hashes fit every executor; with more of them, rows are moved to be compared.
FEW_HASHES = 8_000_000


def _repeated_hashes(hashed: DataFrame) -> DataFrame:
    """The values of ``_row_hash`` that occur more than once."""
    repeated = hashed.groupBy("_row_hash").agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1").select("_row_hash")
    repeated = materialize(repeated, "repeated-hashes")
    return F.broadcast(repeated) if repeated.count() <= FEW_HASHES else repeated


def without_copies(df: DataFrame) -> DataFrame:
    """The distinct rows of df, most of which stay where they are.

    A hash of each row is moved and counted. Only rows whose hash occurs more than
    once are moved and compared whole, so rows that merely share a hash are kept.
    """
    hashed = df.withColumn("_row_hash", F.xxhash64(*[col_ref(c) for c in df.columns]))
    repeated = _repeated_hashes(hashed)
    compared = materialize(hashed.join(repeated, "_row_hash", "left_semi").drop("_row_hash").distinct(), "compared-rows")
    return hashed.join(repeated, "_row_hash", "left_anti").drop("_row_hash").unionByName(compared)


def with_firsts(df: DataFrame, order: str, alike: Sequence[str]) -> DataFrame:
    """The distinct rows of df with ``first``: whether a row has the smallest ``order``
    of all rows that are equal in the columns ``alike``. These are all columns but ``order``.

    As in ``without_copies``, rows that are like no other stay where they are.
    """
    hashed = df.withColumn("_row_hash", F.xxhash64(*[col_ref(c) for c in alike]))
    repeated = _repeated_hashes(hashed)
    compared = materialize(hashed.join(repeated, "_row_hash", "left_semi").drop("_row_hash").distinct(), "compared-rows")
    firsts = compared.groupBy(*[col_ref(c) for c in alike]).agg(F.min(col_ref(order)).alias(order))
    both = compared.withColumn("first", F.lit(False)).unionByName(firsts.withColumn("first", F.lit(True)))
    marked = materialize(both.groupBy(*[col_ref(c) for c in df.columns]).agg(F.max("first").alias("first")), "marked-rows")
    return hashed.join(repeated, "_row_hash", "left_anti").drop("_row_hash").withColumn("first", F.lit(True)).unionByName(marked)

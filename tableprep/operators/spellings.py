"""One spelling per category.

Typed-in categories come in many spellings: other case, accents, white space or
punctuation. Two values are spellings of one category when their letters and
digits are the same, and the most frequent spelling stands for all of them.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.functions.missing import col_ref

# Executors need no installed copy of this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def spelling_key(value: str) -> str:
    """The value's letters and digits without case and accents. Digits that other
    characters separate stay apart; a value without any is its own key."""
    folded = unicodedata.normalize("NFD", unicodedata.normalize("NFD", value).casefold())
    kinds = [(c, unicodedata.category(c)) for c in folded]
    plain = "".join(c if kind[0] == "L" or kind == "Nd" else " " for c, kind in kinds if kind[0] != "M")
    key = re.sub(r"(?<!\d) | (?!\d)", "", re.sub(" +", " ", plain))
    return key or f"={value}"


def spelling_map(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """(column_name, value, canonical, row_count) for every distinct present value.

    ``columns`` gives per name the text to read, NULL where it is missing.
    ``canonical`` is the most frequent spelling, ties to the smallest by code
    points. Values are counted first, so that keys are made once per value.
    """
    def keys(values: pd.Series) -> pd.Series:
        return values.map(spelling_key)

    cells = F.array(*[F.struct(F.lit(name).alias("column_name"), c.alias("value")) for name, c in columns.items()])
    counted = df.select(F.inline(cells)).where("value is not null").groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("row_count"))
    keyed = counted.withColumn("key", F.pandas_udf(keys, "string")("value"))
    best = keyed.groupBy("column_name", "key").agg(F.min(F.struct(-F.col("row_count"), "value"))["value"].alias("canonical"))
    return keyed.join(best, ["column_name", "key"]).select("column_name", "value", "canonical", "row_count")


def with_canonical_spellings(df: DataFrame, spellings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """df with every value of ``columns`` replaced by its canonical spelling, other
    columns and the order of columns unchanged."""
    changes = spellings.where("value <> canonical")
    names = df.columns
    for i, name in enumerate(columns):
        old, new = f"__spelling_{i}", f"__canonical_{i}"
        own = changes.where(F.col("column_name") == name).select(F.col("value").alias(old), F.col("canonical").alias(new))
        df = df.join(own, col_ref(name) == F.col(old), "left").withColumn(name, F.coalesce(new, col_ref(name))).drop(old, new)
    return df.select(*[col_ref(name) for name in names])

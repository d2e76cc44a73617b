"""What counts as a missing value.

Typed columns: NULL, and NaN in floating columns (Spark treats NaN as an
ordinary value that sorts above every number, so it is turned into NULL
before any statistic). Text as uploaded: NULL or one of the missing-value
tokens below, compared exactly and case-sensitively.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

# Cell texts read as missing by the CSV reader (exact, case-sensitive).
NA_TOKENS = [
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]


def is_floating(dtype: DataType) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def col_ref(name: str) -> Column:
    """Reference a column by its exact name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_missing(name: str, dtype: DataType) -> Column:
    """NULL, or NaN for floating columns."""
    c = col_ref(name)
    if is_floating(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(name: str, dtype: DataType) -> Column:
    """The value, with NaN turned into NULL."""
    c = col_ref(name)
    if is_floating(dtype):
        return F.when(~F.isnan(c), c)
    return c


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating column, keeping names and order."""
    if not any(is_floating(f.dataType) for f in df.schema.fields):
        return df
    return df.select(*[present(f.name, f.dataType).alias(f.name) for f in df.schema.fields])


def text_missing(c: Column) -> Column:
    """A text cell is missing when NULL or exactly one of the NA tokens."""
    return c.isNull() | c.isin(NA_TOKENS)


def text_present(c: Column) -> Column:
    """The cell text, or NULL when it is missing."""
    return F.when(~text_missing(c), c)

"""Column roles derived from the Spark schema.

Every column gets exactly one role: numerical, categorical, boolean,
datetime or other. Roles decide which profile statistics, cleaning rules and
feature encoders apply to a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType, CharType, DataType, DateType, DecimalType, DoubleType, FloatType,
    IntegralType, NumericType, StringType, StructType, TimestampNTZType, TimestampType,
    VarcharType,
)

NUMERICAL = "numerical"
CATEGORICAL = "categorical"
BOOLEAN = "boolean"
DATETIME = "datetime"
OTHER = "other"


def role_of(dtype: DataType) -> str:
    if isinstance(dtype, BooleanType):
        return BOOLEAN
    if isinstance(dtype, NumericType):
        return NUMERICAL
    if isinstance(dtype, (StringType, CharType, VarcharType)):
        return CATEGORICAL
    if isinstance(dtype, (TimestampType, TimestampNTZType, DateType)):
        return DATETIME
    return OTHER


def is_int_or_float(dtype: DataType) -> bool:
    """Integer, floating or decimal: the columns numeric statistics apply to."""
    return isinstance(dtype, (IntegralType, DoubleType, FloatType, DecimalType))


def columns_by_role(schema: StructType | DataFrame, role: str, exclude=()) -> list[str]:
    if isinstance(schema, DataFrame):
        schema = schema.schema
    return [f.name for f in schema.fields if role_of(f.dataType) == role and f.name not in exclude]


def numeric_columns(schema: StructType | DataFrame, exclude=()) -> list[str]:
    if isinstance(schema, DataFrame):
        schema = schema.schema
    return [f.name for f in schema.fields if is_int_or_float(f.dataType) and f.name not in exclude]


def type_name(dtype: DataType) -> str:
    """The Spark SQL type name, e.g. bigint, double, timestamp_ntz."""
    return dtype.simpleString()


def fixed_width(dtype: DataType) -> int | None:
    """Bytes per value for fixed-width types, None for variable width."""
    name = dtype.typeName()
    widths = {
        "long": 8, "double": 8, "timestamp": 8, "timestamp_ntz": 8,
        "integer": 4, "float": 4, "date": 4, "short": 2, "byte": 1, "boolean": 1,
    }
    if isinstance(dtype, DecimalType):
        return 8 if dtype.precision <= 18 else 16
    return widths.get(name)

"""Writing a table as a headed UTF-8 CSV folder that reads back to the same rows.

Spark's CSV defaults lose information on a round trip: quotes are escaped
with a backslash, leading and trailing spaces are trimmed on write, and
timestamps keep only milliseconds. These options fix that: quotes are
doubled (RFC 4180), spaces are kept, timestamps carry microseconds, and
records may span lines on read. Missing values (NULL, NaN, empty text) are
written as empty fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tableprep.functions.missing import col_ref, present

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
}


def export_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write df as a folder of headed UTF-8 CSV files, missing as empty fields."""
    cols = []
    for f in df.schema.fields:
        v = present(f.name, f.dataType)
        if isinstance(f.dataType, StringType):
            v = F.when(col_ref(f.name) != "", col_ref(f.name))
        cols.append(v.alias(f.name))
    df.select(*cols).write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_exported_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by ``export_csv`` back with the source schema."""
    return (spark.read.schema(schema).options(**CSV_OPTIONS)
                 .option("multiLine", "true").option("mode", "FAILFAST").csv(path))

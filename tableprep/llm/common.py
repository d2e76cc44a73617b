"""Small helpers shared by the text operators."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space is space, tab, line feed, vertical tab, form feed and carriage return; a word is a run of anything else.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of df has it (Spark
    compares names without case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def word_count(text: Column) -> Column:
    """Number of words in a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def utf8(text: Column) -> Column:
    """The text's UTF-8 bytes, empty for null."""
    return F.encode(F.coalesce(text, F.lit("")), "UTF-8")


def ship_package(spark: SparkSession) -> None:
    """Give the executors this library, once per Spark application, so that
    functions running in tasks can import it (and keep caches between tasks)."""
    context = spark.sparkContext
    if getattr(context, "_tableprep_shipped", False):
        return
    root = Path(__file__).resolve().parents[2]
    archive = Path(tempfile.mkdtemp(prefix="tableprep-")) / "tableprep.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted((root / "tableprep").rglob("*.py")):
            out.write(source, source.relative_to(root))
    context.addPyFile(str(archive))
    context._tableprep_shipped = True


def small_batches(batches: Iterable[pa.RecordBatch], limit: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes, one row at least: what
    numpy derives from a batch is many times its size."""
    for batch in batches:
        rows = max(1, len(batch) * limit // max(1, batch.nbytes))
        for at in range(0, len(batch), rows):
            part = batch.slice(at, rows)
            if len(part) > 1 and part.nbytes > 4 * limit:
                yield from small_batches([part], limit)
            else:
                yield part

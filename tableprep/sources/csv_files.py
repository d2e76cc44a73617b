"""Reading uploaded CSV files that are stored whole, one file per row.

Encoding detection is pure Spark (``is_valid_utf8`` over the bytes). Splitting a
file into records cannot be written as column expressions (quoted fields span
lines), so ``parse_csv_files`` hands each file to the standard CSV reader inside a
task and passes its records on in bounded chunks of whole arrays. Everything after
that (missing-value tokens, headers, strict typing, reports) is Spark expressions.

``ingest_csv_files`` keeps a lasting store of uploads up to date. Each run takes in
the files that are new or whose bytes have changed, and logs every file it saw. A
file's records are those that the latest log entry for it points to, so a corrected
file replaces its earlier records, and whatever a stopped run leaves behind without
a log entry is never read; the next run takes those files up again.
"""

from __future__ import annotations

import csv
import io
import re
import sys
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableprep.functions.missing import text_present
from tableprep.functions.parsing import INTEGER_PATTERN, NUMBER_PATTERN, STRICT_FALSE, STRICT_TRUE, strip_space

# The parse runs in Python workers; ship this module's functions with the
# task so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UTF8_BOM = b"\xef\xbb\xbf"
CHUNK_CELLS = 50_000

PARSED_SCHEMA = ("file_id bigint, chunk int, bytes bigint, encoding string, status string, reason string, row_count bigint, "
                 "column_count int, header array<string>, first_record bigint, records array<array<string>>")

OK, ERROR = "ok", "error"


def detect_encoding(files: DataFrame) -> DataFrame:
    """file_id, bytes, encoding ('utf-8' or 'latin1'), has_bom, from the bytes alone."""
    content = F.col("content")
    valid = F.is_valid_utf8(content.cast("string"))
    return files.select(
        "file_id",
        F.octet_length(content).cast("long").alias("bytes"),
        F.when(valid, F.lit("utf-8")).otherwise(F.lit("latin1")).alias("encoding"),
        (F.substring(content, 1, 3) == F.lit(UTF8_BOM)).alias("has_bom"),
    )


def _decode(content: bytes) -> tuple[str, str]:
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        return content.decode("latin-1"), "latin1"
    if text.startswith("\ufeff"):
        text = text[1:]
    return text, "utf-8"


def _unused_characters(text: str) -> Iterator[str]:
    """Characters for private use that don't occur in the text."""
    return (c for c in map(chr, range(0xE000, 0xF8FF)) if c not in text)


def read_records(text: str) -> list[list[str]] | None:
    """All records of a CSV text, the header first, or None if a quote is never closed.

    Comma separated, double-quote quoting with doubled quotes, line breaks allowed
    inside quotes, lines ending in LF or CR LF, blank lines skipped. Text after a
    closing quote belongs to the field, and so does a CR without LF.
    """
    marks = _unused_characters(text)
    end, lone = next(marks), next(marks)
    has_lone = re.search("\r(?!\n)", text) is not None
    if has_lone:
        text = re.sub("\r(?!\n)", lone, text)
    # A quote that is still open swallows the mark at the end.
    records = [r for r in csv.reader(io.StringIO(f"{text}\n{end}", newline="\n")) if r]
    if records.pop() != [end]:
        return None
    return [[c.replace(lone, "\r") for c in r] for r in records] if has_lone else records


def parse_file(content: bytes) -> tuple[dict, list[list[str]]]:
    """Outcome of one file, and its records (none if it can't be read)."""
    text, encoding = _decode(content)
    out = {"bytes": len(content), "encoding": encoding, "status": ERROR, "reason": None, "row_count": None, "column_count": None}
    records = read_records(text) if text.strip() else []
    if not records:
        return dict(out, reason="unclosed_quote" if records is None else "no_header"), []
    if max(map(len, records)) > len(records[0]):
        return dict(out, reason="too_many_fields"), []
    return dict(out, status=OK, row_count=len(records) - 1, column_count=len(records[0])), records


def _parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(2 ** 31 - 1)
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int32(),
             pa.list_(pa.string()), pa.int64(), pa.list_(pa.list_(pa.string()))]
    schema = pa.schema([(column.split(" ")[0], kind) for column, kind in zip(PARSED_SCHEMA.split(", "), kinds)])
    for batch in batches:
        for file_id, content in zip(batch.column(0), batch.column(1)):
            outcome, records = parse_file(content.as_py() or b"")
            header, step = records[0] if records else None, max(1, CHUNK_CELLS // max(1, len(records[0]) if records else 1))
            for chunk, at in enumerate(range(1, max(2, len(records)), step)):
                row = {"file_id": file_id.as_py(), "chunk": chunk, **outcome, "header": header, "first_record": at, "records": records[at:at + step]}
                yield pa.RecordBatch.from_pylist([row], schema=schema)


def parse_csv_files(files: DataFrame) -> DataFrame:
    """Parse every file: its outcome, header and records, in one row or, for large
    files, in several chunks. The outcome stands in each of them."""
    return files.select("file_id", "content").mapInArrow(_parse_partition, PARSED_SCHEMA)


def file_records(parsed: DataFrame) -> DataFrame:
    """file_id, record_no, header, cells (raw text; a short record has fewer)."""
    return parsed.select("file_id", "first_record", "header", F.posexplode("records").alias("_at", "cells")).select(
        "file_id", (F.col("first_record") + F.col("_at")).alias("record_no"), "header", "cells")


def scan_cells(parsed: DataFrame) -> DataFrame:
    """file_id, record_no, field_no, header, value with missing tokens as NULL."""
    cells = file_records(parsed).select("file_id", "record_no", F.posexplode(F.arrays_zip("header", "cells")).alias("_at", "cell"))
    return cells.select("file_id", "record_no", (F.col("_at") + 1).alias("field_no"), F.col("cell.header").alias("header"),
                        text_present(F.col("cell.cells")).alias("value"))


def file_outcomes(parsed: DataFrame) -> DataFrame:
    return parsed.where("chunk = 0").select("file_id", "bytes", "encoding", "status", "reason", "row_count", "column_count")


def strict_column_types(cells: DataFrame) -> DataFrame:
    """Per (file_id, field_no): bigint, double or boolean when every present
    cell parses as such, else string (all-missing columns stay string)."""
    t = strip_space(F.col("value"))
    v = F.col("value")
    stats = cells.groupBy("file_id", "field_no").agg(
        F.count(v).alias("present"),
        F.count_if(t.rlike(NUMBER_PATTERN)).alias("numeric"),
        F.count_if(t.rlike(INTEGER_PATTERN) & t.try_cast("bigint").isNotNull()).alias("integer"),
        F.count_if(v.isin(STRICT_TRUE + STRICT_FALSE)).alias("bools"))
    p = F.col("present")
    dtype = (F.when(p == 0, F.lit("string"))
              .when(F.col("integer") == p, F.lit("bigint"))
              .when(F.col("numeric") == p, F.lit("double"))
              .when(F.col("bools") == p, F.lit("boolean"))
              .otherwise(F.lit("string")))
    return stats.select("file_id", "field_no", dtype.alias("data_type"))


def typed_cells(cells: DataFrame) -> DataFrame:
    """Cells with their column's strict type and the typed value in the
    matching column: as_bigint, as_double, as_boolean (text stays in value)."""
    types = strict_column_types(cells)
    t = strip_space(F.col("value"))
    j = cells.join(types, ["file_id", "field_no"])
    return j.select(
        "file_id", "record_no", "field_no", "header", "data_type", "value",
        F.when(F.col("data_type") == "bigint", t.try_cast("bigint")).alias("as_bigint"),
        F.when(F.col("data_type").isin("bigint", "double"), t.try_cast("double")).alias("as_double"),
        F.when(F.col("data_type") == "boolean", F.col("value").isin(STRICT_TRUE)).alias("as_boolean"))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def run_log(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """One row per run and file it saw: run_no, file_id, outcome ('new', 'unchanged'
    or 'replaced'), bytes, encoding, status, reason, row_count, column_count, digest
    of the bytes, and the part of the store that holds the file's records."""
    path = f"{out_dir}/log"
    return spark.read.parquet(path) if _exists(spark, path) else None


def latest_files(log: DataFrame) -> DataFrame:
    """The log's last entry for every file."""
    newest = Window.partitionBy("file_id").orderBy(F.desc("run_no"))
    return log.withColumn("_turn", F.row_number().over(newest)).where("_turn = 1").drop("_turn")


def ingest_csv_files(files: DataFrame, out_dir: str) -> DataFrame:
    """Bring the store under ``out_dir`` up to date with ``files``; returns this run's log.

    Only new and changed files are parsed. Typed cells of readable ones go to
    ``rows``, unreadable ones with their reason to ``quarantine``, both under a
    part name of the run's own, and the log is written last: it alone makes the
    run's results visible.
    """
    spark = files.sparkSession
    seen = files.select("file_id", F.sha2("content", 256).alias("digest"))
    log = run_log(spark, out_dir)
    run_no, part = 1, uuid.uuid4().hex[:12]
    known = spark.createDataFrame([], "file_id bigint") if log is None else latest_files(log)
    if log is not None:
        run_no = log.agg(F.max("run_no")).first()[0] + 1
        same = seen.join(known.select("file_id", "digest"), ["file_id", "digest"], "left_semi")
        pending = files.join(same, "file_id", "left_anti")
    else:
        pending = files
    staged = f"{out_dir}/_staging/part={part}"
    parse_csv_files(pending).write.parquet(staged)
    parsed = spark.read.schema(PARSED_SCHEMA).parquet(staged)
    typed_cells(scan_cells(parsed)).write.parquet(f"{out_dir}/rows/part={part}")
    fresh = file_outcomes(parsed)
    fresh.where(F.col("status") == ERROR).select("file_id", "reason").write.parquet(f"{out_dir}/quarantine/part={part}")

    details = ["bytes", "encoding", "status", "reason", "row_count", "column_count"]
    before = known.select("file_id", F.lit(True).alias("_known"))
    entries = fresh.join(seen, "file_id").join(before, "file_id", "left").select(
        "file_id", F.when(F.col("_known"), "replaced").otherwise("new").alias("outcome"), *details, "digest", F.lit(part).alias("part"))
    if log is not None:
        entries = entries.unionByName(known.join(same, ["file_id", "digest"], "left_semi").select(
            "file_id", F.lit("unchanged").alias("outcome"), *details, "digest", "part"))
    entries.write.parquet(f"{out_dir}/log/run_no={run_no}")
    return run_log(spark, out_dir).where(F.col("run_no") == run_no)


def stored_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Typed cells of the latest content of every readable file in the store."""
    current = latest_files(run_log(spark, out_dir)).where(F.col("status") == OK).select("file_id", "part")
    return spark.read.parquet(f"{out_dir}/rows").join(current, ["file_id", "part"], "left_semi").drop("part")

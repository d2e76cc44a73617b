"""Staff records out of uploaded CSV files, whatever their header spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.functions.missing import text_present
from tableprep.sources.csv_files import file_records, parse_csv_files

# The spellings of each staff column in a header, by their letters and digits in lower case.
HEADERS = {
    "employee_id": ["employeeid"],
    "age": ["age"],
    "salary": ["salary", "salaryeur"],
    "department": ["department", "dept"],
    "country": ["country"],
    "join_date": ["joindate", "joined"],
    "is_remote": ["isremote", "remote"],
    "performance_score": ["performancescore", "perfscore", "score"],
    "tenure_years": ["tenureyears", "tenure"],
    "office": ["office", "officecode"],
    "notes": ["notes"],
}


def header_key(name: Column) -> Column:
    """The letters and digits of a header field, in lower case."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]", "")


def _first_field(names: list[str]) -> Column:
    """Place of the first header key that is one of the names, from 1, or 0."""
    return F.array_position(F.transform("header", lambda key: key.isin(names)), F.lit(True)).cast("int")


def staff_records(files: DataFrame) -> DataFrame:
    """file_id, record_no, batch_id and the staff columns of every record of every
    readable file. Missing-value tokens are NULL, other text is kept as it is. If
    several header fields name one column, the first counts; a column that no field
    names is NULL.

    A file's header decides once where its columns stand, so no cell is shuffled;
    only the files' batch ids are joined.
    """
    parsed = parse_csv_files(files)
    named = parsed.select("file_id", "first_record", "records", F.transform("header", header_key).alias("header"))
    rows = file_records(named.withColumn("header", F.array(*map(_first_field, HEADERS.values()))))
    cells = [text_present(F.when(F.col("header")[i] > 0, F.get("cells", F.col("header")[i] - 1))).alias(c) for i, c in enumerate(HEADERS)]
    return rows.join(files.select("file_id", "batch_id"), "file_id").select("file_id", "record_no", "batch_id", *cells)

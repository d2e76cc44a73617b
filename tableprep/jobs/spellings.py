"""Jobs that bring the spellings of categories together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.missing import text_present
from tableprep.jobs import read_table
from tableprep.operators.spellings import spelling_map, with_canonical_spellings

STAFF_CATEGORIES = ["department", "country", "office"]
PAYROLL_CATEGORIES = ["cost_center", "grade", "employment_type", "pay_currency"]


def _staff_map(staff: DataFrame) -> DataFrame:
    return spelling_map(staff, {c: text_present(F.col(c)) for c in STAFF_CATEGORIES})


def _payroll_map(payroll: DataFrame) -> DataFrame:
    return spelling_map(payroll, {c: F.col(c) for c in PAYROLL_CATEGORIES})


def category_spelling_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All spellings of the categories of staff lines and payroll entries, with the one to use."""
    return _staff_map(read_table(spark, tables_dir, "staff_rows")).unionByName(
        _payroll_map(read_table(spark, tables_dir, "payroll_metrics")))


def staff_with_canonical_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff lines with one spelling per department, country and office."""
    staff = read_table(spark, tables_dir, "staff_rows")
    return with_canonical_spellings(staff, _staff_map(staff), STAFF_CATEGORIES)


def payroll_with_canonical_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payroll entries with one spelling per cost center, grade, employment type and currency."""
    payroll = read_table(spark, tables_dir, "payroll_metrics")
    return with_canonical_spellings(payroll, _payroll_map(payroll), PAYROLL_CATEGORIES)

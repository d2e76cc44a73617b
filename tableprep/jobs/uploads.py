"""Jobs over uploaded CSV files and CSV exports."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tableprep.jobs import read_table
from tableprep.jobs.payroll_profile import payroll
from tableprep.operators import clean
from tableprep.session import materialize, new_run_dir, workspace_dir
from tableprep.sources import csv_export, csv_files, staff_records


def upload_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "csv_files")


def csv_encoding_detect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uploaded file: byte size, the encoding that reads it, byte-order mark."""
    return csv_files.detect_encoding(upload_files(spark, tables_dir))


def csv_scan_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell of every readable uploaded file, header names and missing
    tokens resolved."""
    return csv_files.scan_cells(csv_files.parse_csv_files(upload_files(spark, tables_dir)))


def csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the workspace's store for these uploads up to date and report each
    file's outcome. The store stays, so a later call reads only new and changed files."""
    store = f"{workspace_dir(spark).rstrip('/')}/csv-store-{hashlib.sha256(tables_dir.rstrip('/').encode()).hexdigest()[:12]}"
    return csv_files.ingest_csv_files(upload_files(spark, tables_dir), store).select(
        "file_id", "bytes", "encoding", "status", "row_count", "column_count")


def files_with_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All uploaded files; a late one takes the place of the earlier file with its id."""
    late = read_table(spark, tables_dir, "late_csv_files")
    return upload_files(spark, tables_dir).join(late.select("file_id"), "file_id", "left_anti").unionByName(late)


def upload_ingest_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the uploads, then those with late files and corrections, into one new
    store; the log says what each run did with each file."""
    store = new_run_dir(spark, "upload-store")
    csv_files.ingest_csv_files(upload_files(spark, tables_dir), store)
    csv_files.ingest_csv_files(files_with_corrections(spark, tables_dir), store)
    return csv_files.run_log(spark, store).select("run_no", "file_id", "outcome", "status", "row_count")


def upload_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All readable uploads as one table of staff records, whatever their header
    spellings, written for the typing, cleaning and feature jobs."""
    files = files_with_corrections(spark, tables_dir)
    return materialize(staff_records.staff_records(files), "upload-records")


def cleaned_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the distinct payroll rows as a headed UTF-8 CSV folder and
    return the folder read back with the source schema."""
    df = payroll(spark, tables_dir)
    distinct, _ = clean.drop_duplicates(df)
    path = new_run_dir(spark, "payroll-csv")
    csv_export.export_csv(distinct, path)
    return csv_export.read_exported_csv(spark, path, df.schema)


CLEANED_CSV_EXPORT_SQL = """
SELECT DISTINCT entry_id, employee_ref, period_start, loaded_at,
       CASE WHEN isnan(base_pay) THEN NULL ELSE base_pay END AS base_pay,
       CASE WHEN isnan(bonus) THEN NULL ELSE bonus END AS bonus,
       CASE WHEN isnan(gross_pay) THEN NULL ELSE gross_pay END AS gross_pay,
       CASE WHEN isnan(hours_worked) THEN NULL ELSE hours_worked END AS hours_worked,
       CASE WHEN isnan(overtime_hours) THEN NULL ELSE overtime_hours END AS overtime_hours,
       sick_days, rating, is_manager,
       nullif(cost_center, '') AS cost_center, nullif(grade, '') AS grade,
       nullif(employment_type, '') AS employment_type, nullif(pay_currency, '') AS pay_currency,
       nullif(legacy_code, '') AS legacy_code, hired_on, nullif(remarks, '') AS remarks
FROM payroll_metrics
"""

"""Whole-service and whole-profile jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableprep.jobs import read_table
from tableprep.jobs.recipes import TABLE_SPECS
from tableprep.plans import profile_bundle, service
from tableprep.session import new_run_dir


def payroll_table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full profile of the payroll table from a few shared passes, as a long table."""
    return profile_bundle.profile_table(read_table(spark, tables_dir, "payroll_metrics"), order_by="entry_id")


def upload_to_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded CSV files to cleaned CSV, feature tables and reports, end to end."""
    return service.run_service(
        spark, read_table(spark, tables_dir, "csv_files"), read_table(spark, tables_dir, "upload_batches"),
        read_table(spark, tables_dir, "cleaning_recipes"), new_run_dir(spark, "service"),
        TABLE_SPECS["staff_rows"].inputs)

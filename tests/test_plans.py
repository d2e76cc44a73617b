"""Checks of physical plans: pruning and pushdown reach the scan, no Python
runs per row, and no window puts the whole table on one task."""

import os

import pytest

from tableprep.jobs import payroll_clean, payroll_features, payroll_profile, staff
from tableprep.operators import clean


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_projection_reaches_scan(spark, tables):
    plan = plan_of(payroll_clean.payroll_fill_mean(spark, tables))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "base_pay" in schema and "remarks" not in schema and "grade" not in schema


def test_filters_pushed_to_scan(spark, tables):
    plan = plan_of(payroll_clean.payroll_drop_missing_rows(spark, tables))
    assert "IsNotNull(period_start)" in plan and "IsNotNull(base_pay)" in plan


@pytest.mark.parametrize("job", [
    payroll_profile.payroll_outlier_row_flags, payroll_clean.payroll_fill_forward, payroll_clean.payroll_drop_outliers_any,
    payroll_features.payroll_feature_model_apply, staff.staff_conversion_report, staff.staff_salary_outliers_by_batch,
])
def test_no_python_in_plans(spark, tables, job):
    plan = plan_of(job(spark, tables))
    assert "EvalPython" not in plan and "MapInPandas" not in plan and "PythonUDF" not in plan


def test_directional_fill_windows_are_partitioned(spark):
    df = spark.range(0, 1000).selectExpr("id", "CASE WHEN id % 7 = 0 THEN NULL ELSE id * 1.0 END AS v")
    out, _ = clean.fill_forward(df, ["v"], "id", rows_per_bucket=100)
    plan = plan_of(out)
    # The running fill is partitioned by bucket; only the per-bucket carry
    # (one row per bucket) is ordered on a single partition.
    assert "hashpartitioning(_b" in plan
    assert out.where("v IS NULL").count() == 1

"""Base pay estimated from the rest of a payroll entry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.jobs import read_table
from tableprep.operators import model_fill
from tableprep.operators.model_fill import FeatureSet
from tableprep.session import new_run_dir

#: Gross pay is base pay plus bonus; entries without it are judged by grade, contract and hours.
PAY_FEATURES = [
    FeatureSet(["gross_pay", "bonus"], needs=["gross_pay"], prior={"gross_pay": 1.0, "bonus": -1.0}),
    FeatureSet(["bonus", "hours_worked", "overtime_hours", "sick_days", "rating", "is_manager"], ["grade", "employment_type"]),
]


def estimate_base_pay(entries: DataFrame, weights: list) -> DataFrame:
    """(entry_id, base_pay, estimate, filled) of payroll entries, new ones or those that the model learned from."""
    base = F.when(~F.isnan("base_pay"), F.col("base_pay"))
    estimate = model_fill.estimate("entry_id", PAY_FEATURES, weights) if weights else F.lit(None).cast("double")
    return entries.select("entry_id", base.alias("base_pay"), estimate.alias("estimate"), F.coalesce(base, estimate).alias("filled"))


def payroll_base_pay_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payroll entries with gaps in base pay filled by a model, which is kept in the workspace."""
    entries = read_table(spark, tables_dir, "payroll_metrics").dropDuplicates(["entry_id"])
    weights = model_fill.fit(entries, "base_pay", "entry_id", PAY_FEATURES)
    if weights:
        model_fill.save(spark, weights, new_run_dir(spark, "base-pay-model"))
    return estimate_base_pay(entries, weights)

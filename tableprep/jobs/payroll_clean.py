"""Cleaning jobs over the monthly payroll table: fills, directional fills,
row and column drops, duplicate and outlier removal, correlated columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableprep.jobs.payroll_profile import payroll
from tableprep.jobs.sqlgen import PAYROLL_COLUMNS, missing_sql, present_double_sql, q
from tableprep.operators import clean

_TYPES = dict(PAYROLL_COLUMNS)
_ALL_P = ", ".join(f"p.{q(c)}" for c, _ in PAYROLL_COLUMNS)

FILL_TARGETS = ["base_pay", "bonus", "hours_worked", "sick_days"]


def payroll_fill_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill gaps in base pay, bonus, hours and sick days with each column's mean."""
    out, _ = clean.fill_mean(payroll(spark, tables_dir), FILL_TARGETS)
    return out.select("entry_id", *FILL_TARGETS)


def _fill_sql(agg: str) -> str:
    stats = ", ".join(f"{agg}({present_double_sql(c, _TYPES[c])}) AS s_{c}" for c in FILL_TARGETS)
    cols = ", ".join(f"coalesce({present_double_sql(c, _TYPES[c])}, s_{c}) AS {c}" for c in FILL_TARGETS)
    return f"WITH s AS (SELECT {stats} FROM payroll_metrics) SELECT entry_id, {cols} FROM payroll_metrics, s"


FILL_MEAN_SQL = _fill_sql("avg")


def payroll_fill_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill gaps in base pay, bonus, hours and sick days with each column's median."""
    out, _ = clean.fill_median(payroll(spark, tables_dir), FILL_TARGETS)
    return out.select("entry_id", *FILL_TARGETS)


FILL_MEDIAN_SQL = _fill_sql("median")

MODE_TARGETS = ["grade", "employment_type", "is_manager", "rating"]


def payroll_fill_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill gaps in grade, employment type, manager flag and rating with each mode."""
    out, _ = clean.fill_mode(payroll(spark, tables_dir), MODE_TARGETS)
    return out.select("entry_id", *MODE_TARGETS)


def mode_sql(c: str, table: str = "payroll_metrics") -> str:
    return (f"(SELECT {q(c)} FROM {table} WHERE {q(c)} IS NOT NULL GROUP BY {q(c)} "
            f"ORDER BY count(*) DESC, {q(c)} LIMIT 1)")


FILL_MODE_SQL = ("SELECT entry_id, " + ", ".join(f"coalesce({q(c)}, {mode_sql(c)}) AS {q(c)}" for c in MODE_TARGETS)
                 + " FROM payroll_metrics")

FORWARD_TARGETS = ["base_pay", "hours_worked"]


def payroll_fill_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carry the last present base pay and hours forward in entry order."""
    out, _ = clean.fill_forward(payroll(spark, tables_dir), FORWARD_TARGETS, order_by="entry_id")
    return out.select("entry_id", *FORWARD_TARGETS)


FILL_FORWARD_SQL = "SELECT entry_id, " + ", ".join(
    f"last_value({present_double_sql(c, _TYPES[c])} IGNORE NULLS) OVER "
    f"(ORDER BY entry_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {c}" for c in FORWARD_TARGETS
) + " FROM payroll_metrics"


def payroll_fill_backward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carry the next present bonus backward in entry order."""
    out, _ = clean.fill_backward(payroll(spark, tables_dir), ["bonus"], order_by="entry_id")
    return out.select("entry_id", "bonus")


FILL_BACKWARD_SQL = (f"SELECT entry_id, first_value({present_double_sql('bonus', 'double')} IGNORE NULLS) OVER "
                     "(ORDER BY entry_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS bonus FROM payroll_metrics")


def payroll_drop_missing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payroll rows whose period start and base pay are both present."""
    out, _ = clean.drop_missing_rows(payroll(spark, tables_dir), ["period_start", "base_pay"])
    return out


DROP_MISSING_ROWS_SQL = (f"SELECT * FROM payroll_metrics WHERE NOT {missing_sql('period_start', 'timestamp_ntz')} "
                         f"AND NOT {missing_sql('base_pay', 'double')}")


def payroll_drop_missing_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which payroll columns are dropped for having at least one gap."""
    report = clean.missing_column_report(payroll(spark, tables_dir))
    return spark.createDataFrame(report, "column_name string, missing_count bigint, dropped boolean")


def payroll_without_gap_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """payroll_metrics without the columns that have at least one gap."""
    out, _ = clean.drop_missing_columns(payroll(spark, tables_dir))
    return out


DROP_MISSING_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {missing_sql(c, t)}) AS BIGINT) AS missing_count, "
    f"count(*) FILTER (WHERE {missing_sql(c, t)}) >= 1 AS dropped FROM payroll_metrics" for c, t in PAYROLL_COLUMNS)


def payroll_drop_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct payroll rows over all 19 columns."""
    out, _ = clean.drop_duplicates(payroll(spark, tables_dir))
    return out


DROP_DUPLICATE_ROWS_SQL = "SELECT DISTINCT * FROM payroll_metrics"


def _fence_cte(cols: list[str], k: float = 1.5) -> str:
    parts = ", ".join(
        f"quantile_cont({present_double_sql(c, _TYPES[c])}, 0.25) AS q1_{c}, "
        f"quantile_cont({present_double_sql(c, _TYPES[c])}, 0.75) AS q3_{c}" for c in cols)
    fences = ", ".join(f"q1_{c} - {k} * (q3_{c} - q1_{c}) AS lo_{c}, q3_{c} + {k} * (q3_{c} - q1_{c}) AS hi_{c}" for c in cols)
    return f"qs AS (SELECT {parts} FROM payroll_metrics), f AS (SELECT {fences} FROM qs)"


def _is_out(c: str) -> str:
    v = present_double_sql(c, _TYPES[c]).replace(q(c), f"p.{q(c)}")
    return f"coalesce({v} < lo_{c} OR {v} > hi_{c}, false)"


def payroll_drop_outliers_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payroll rows that are not IQR outliers in hours worked or base pay."""
    out, _ = clean.drop_outliers(payroll(spark, tables_dir), ["hours_worked", "base_pay"], 1.5, "any")
    return out


DROP_OUTLIERS_ANY_SQL = f"""
WITH {_fence_cte(["hours_worked", "base_pay"])}
SELECT {_ALL_P} FROM payroll_metrics p, f
WHERE NOT ({_is_out("hours_worked")} OR {_is_out("base_pay")})
"""


def payroll_drop_outliers_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payroll rows unless outliers in both hours worked and overtime at once."""
    out, _ = clean.drop_outliers(payroll(spark, tables_dir), ["hours_worked", "overtime_hours"], 1.5, "all")
    return out


DROP_OUTLIERS_ALL_SQL = f"""
WITH {_fence_cte(["hours_worked", "overtime_hours"])}
SELECT {_ALL_P} FROM payroll_metrics p, f
WHERE NOT (
  (lo_hours_worked IS NOT NULL OR lo_overtime_hours IS NOT NULL)
  AND (lo_hours_worked IS NULL OR {_is_out("hours_worked")})
  AND (lo_overtime_hours IS NULL OR {_is_out("overtime_hours")}))
"""


def payroll_drop_correlated_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which numeric payroll columns the greedy 0.90 correlation walk drops."""
    df = payroll(spark, tables_dir)
    _, details = clean.drop_correlated(df, None, 0.90)
    rows = [(c, c in details["dropped"]) for c in details["columns"]]
    return spark.createDataFrame(rows, "column_name string, dropped boolean")


def payroll_without_correlated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """payroll_metrics without the columns the correlation walk drops."""
    out, _ = clean.drop_correlated(payroll(spark, tables_dir), None, 0.90)
    return out


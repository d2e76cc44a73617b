"""Profiling jobs over the monthly payroll table.

payroll_metrics arrives typed; these jobs describe it: headline figures,
gaps per column, sizes, distinct values, skew, outlier fences and flags,
correlations, the quality score and the cleaning advice built on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableprep.jobs import read_table
from tableprep.jobs.sqlgen import (
    PAYROLL_COLUMNS, PAYROLL_NUMERIC, missing_sql, number_sql, pearson_sql, present_double_sql, q,
    values_sql,
)
from tableprep.operators import profile, quality
from tableprep.plans import profile_bundle

PAYROLL = "payroll_metrics"
_TYPES = dict(PAYROLL_COLUMNS)
_NUM = [(c, _TYPES[c]) for c in PAYROLL_NUMERIC]
_STRINGS = [c for c, t in PAYROLL_COLUMNS if t == "string"]


def payroll(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PAYROLL)


def payroll_missing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing count and percentage for every payroll column, most missing first."""
    return profile.missing_summary(payroll(spark, tables_dir))


_MISSING_COUNTS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) FILTER (WHERE {missing_sql(c, t)}) AS missing_count "
    f"FROM payroll_metrics" for c, t in PAYROLL_COLUMNS)

MISSING_SUMMARY_SQL = f"""
WITH m AS ({_MISSING_COUNTS}), n AS (SELECT count(*) AS total FROM payroll_metrics)
SELECT CAST(row_number() OVER (ORDER BY missing_count DESC, column_name) AS INTEGER) AS rank,
       column_name, data_type, CAST(missing_count AS BIGINT) AS missing_count,
       100.0 * missing_count / total AS missing_pct
FROM m, n WHERE total > 0
"""


def payroll_top_missing_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 40 payroll columns with the highest missing share, zeros included."""
    return profile.top_missing_columns(payroll(spark, tables_dir), 40)


TOP_MISSING_COLUMNS_SQL = f"""
WITH m AS ({_MISSING_COUNTS}), n AS (SELECT count(*) AS total FROM payroll_metrics),
p AS (SELECT column_name, CASE WHEN total > 0 THEN 100.0 * missing_count / total ELSE 0.0 END AS missing_pct FROM m, n)
SELECT CAST(row_number() OVER (ORDER BY missing_pct DESC, column_name) AS INTEGER) AS rank, column_name, missing_pct
FROM p ORDER BY missing_pct DESC, column_name LIMIT 40
"""


def payroll_table_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns, missing cells and duplicate rows of the payroll table."""
    return profile.table_overview(payroll(spark, tables_dir))


_MISSING_CELLS = " + ".join(f"count(*) FILTER (WHERE {missing_sql(c, t)})" for c, t in PAYROLL_COLUMNS)

TABLE_OVERVIEW_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS row_count, CAST({len(PAYROLL_COLUMNS)} AS INTEGER) AS column_count,
       CAST({_MISSING_CELLS} AS BIGINT) AS missing_cells,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payroll_metrics)) AS BIGINT) AS duplicate_rows
FROM payroll_metrics
"""


def staff_duplicate_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff rows that repeat an earlier row in every one of the 14 columns."""
    return profile.duplicate_row_count(read_table(spark, tables_dir, "staff_rows"))


DUPLICATE_ROW_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM staff_rows)) AS BIGINT) AS distinct_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM staff_rows)) AS BIGINT) AS duplicate_rows
FROM staff_rows
"""


def payroll_column_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payroll column with its type, profiling role and present-value count."""
    return profile.column_catalog(payroll(spark, tables_dir))


def _role(t: str) -> str:
    return {"bigint": "numerical", "int": "numerical", "double": "numerical", "string": "categorical",
            "boolean": "boolean", "timestamp_ntz": "datetime"}.get(t, "other")


COLUMN_CATALOG_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({i + 1} AS INTEGER) AS position, '{t}' AS data_type, '{_role(t)}' AS role, "
    f"CAST(count(*) FILTER (WHERE NOT {missing_sql(c, t)}) AS BIGINT) AS non_missing FROM payroll_metrics"
    for i, (c, t) in enumerate(PAYROLL_COLUMNS))


def payroll_column_footprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logical storage bytes of each payroll column and of the whole table."""
    return profile.column_footprint(payroll(spark, tables_dir))


def _bytes_sql(c: str, t: str) -> str:
    width = {"bigint": 8, "double": 8, "timestamp_ntz": 8, "int": 4, "boolean": 1}.get(t)
    if width:
        return f"count({q(c)}) * {width}"
    return f"coalesce(sum(strlen({q(c)})), 0)"


_FOOT = " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({_bytes_sql(c, t)} AS BIGINT) AS bytes FROM payroll_metrics"
                           for c, t in PAYROLL_COLUMNS)
COLUMN_FOOTPRINT_SQL = f"""
WITH b AS ({_FOOT})
SELECT column_name, bytes FROM b
UNION ALL SELECT '__total__', CAST(sum(bytes) AS BIGINT) FROM b
"""


def payroll_unique_value_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct present values per payroll column with a preview in table order."""
    return profile.unique_value_summary(payroll(spark, tables_dir), order_by="entry_id")


def payroll_skewness_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bias-adjusted skewness of every numeric payroll column, most skewed first."""
    return profile.skewness_summary(payroll(spark, tables_dir))


SKEWNESS_SUMMARY_SQL = f"""
WITH v AS ({values_sql('payroll_metrics', _NUM)}),
s AS (SELECT column_name,
             CASE WHEN count(v) < 3 THEN NULL WHEN min(v) = max(v) THEN 0.0 ELSE skewness(v) END AS skewness
      FROM v GROUP BY column_name)
SELECT CAST(row_number() OVER (ORDER BY abs(skewness) DESC NULLS LAST, column_name) AS INTEGER) AS rank,
       column_name, skewness, abs(skewness) AS abs_skewness FROM s
"""


def payroll_outlier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IQR fences (k = 1.5) and outlier counts of every numeric payroll column."""
    return profile.outlier_summary(payroll(spark, tables_dir), 1.5)


_FENCES = f"""
v AS ({values_sql('payroll_metrics', _NUM)}),
p AS (SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM v GROUP BY column_name),
f AS (SELECT column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM p)
"""

OUTLIER_SUMMARY_SQL = f"""
WITH {_FENCES},
c AS (SELECT f.column_name, any_value(q1) AS q1, any_value(q3) AS q3, any_value(lower) AS lower,
             any_value(upper) AS upper, count(*) FILTER (WHERE v.v < f.lower OR v.v > f.upper) AS outliers
      FROM f JOIN v ON f.column_name = v.column_name GROUP BY f.column_name),
n AS (SELECT count(*) AS total FROM payroll_metrics)
SELECT CAST(row_number() OVER (ORDER BY outliers DESC, column_name) AS INTEGER) AS rank, column_name, q1, q3,
       lower, upper, CAST(outliers AS BIGINT) AS outliers, 100.0 * outliers / total AS outlier_pct FROM c, n
"""


def payroll_outlier_row_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payroll row: outlier in any numeric column (k = 1.5) and how many."""
    return profile.outlier_row_flags(payroll(spark, tables_dir), keep=["entry_id"], k=1.5)


def _flag_sql(c: str, t: str) -> str:
    v = present_double_sql(c, t)
    return (f"(CASE WHEN {v} < (SELECT lower FROM f WHERE column_name = '{c}') "
            f"OR {v} > (SELECT upper FROM f WHERE column_name = '{c}') THEN 1 ELSE 0 END)")


_FLAG_COUNT = " + ".join(_flag_sql(c, t) for c, t in _NUM)

OUTLIER_ROW_FLAGS_SQL = f"""
WITH {_FENCES}
SELECT entry_id, ({_FLAG_COUNT}) > 0 AS is_outlier, CAST({_FLAG_COUNT} AS INTEGER) AS outlier_count
FROM payroll_metrics
"""


def payroll_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric payroll columns."""
    return profile.correlation_matrix(payroll(spark, tables_dir))


CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS column_x, '{b}' AS column_y, "
    f"{pearson_sql(present_double_sql(a, ta), present_double_sql(b, tb))} AS correlation FROM payroll_metrics"
    for a, ta in _NUM for b, tb in _NUM)


def payroll_correlated_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric payroll column pairs with |r| >= 0.90, strongest first."""
    return profile.correlated_pairs(payroll(spark, tables_dir), 0.90)


_PAIRS = " UNION ALL ".join(
    f"SELECT '{a}' AS feature_1, '{b}' AS feature_2, {i} AS p1, {j} AS p2, "
    f"{pearson_sql(present_double_sql(a, ta), present_double_sql(b, tb))} AS correlation FROM payroll_metrics"
    for i, (a, ta) in enumerate(_NUM) for j, (b, tb) in enumerate(_NUM) if i < j)

CORRELATED_PAIRS_SQL = f"""
WITH p AS ({_PAIRS})
SELECT CAST(row_number() OVER (ORDER BY abs(correlation) DESC, p1, p2) AS INTEGER) AS rank,
       feature_1, feature_2, correlation
FROM p WHERE correlation IS NOT NULL AND abs(correlation) >= 0.90
"""


def payroll_quality_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score 0-100 of the payroll table with its four penalties."""
    return quality.quality_score(payroll(spark, tables_dir), 1.5)


_MIXED = " + ".join(
    f"(CASE WHEN (SELECT count({q(c)}) FROM payroll_metrics) > 0 AND "
    f"(SELECT count({number_sql(q(c))}) FROM payroll_metrics) * 1.0 / (SELECT count({q(c)}) FROM payroll_metrics) >= 0.30 AND "
    f"(SELECT count({number_sql(q(c))}) FROM payroll_metrics) * 1.0 / (SELECT count({q(c)}) FROM payroll_metrics) < 0.90 "
    f"THEN 1 ELSE 0 END)" for c in _STRINGS)

QUALITY_SCORE_SQL = f"""
WITH {_FENCES},
parts AS (
  SELECT count(*) AS total,
         ({_MISSING_CELLS}) AS missing_cells,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payroll_metrics)) AS dups,
         count(*) FILTER (WHERE ({_FLAG_COUNT}) > 0) AS outlier_rows,
         ({_MIXED}) * 1.0 / {len(_STRINGS)} AS dtype_ratio
  FROM payroll_metrics),
pen AS (
  SELECT total,
         CASE WHEN total = 0 THEN 40.0 ELSE 40.0 * missing_cells / (total * {len(PAYROLL_COLUMNS)}) END AS missing_penalty,
         CASE WHEN total = 0 THEN 20.0 ELSE 20.0 * dups / total END AS duplicate_penalty,
         CASE WHEN total = 0 THEN 25.0 ELSE 25.0 * outlier_rows / total END AS outlier_penalty,
         15.0 * dtype_ratio AS dtype_penalty
  FROM parts)
SELECT CAST(CASE WHEN total = 0 THEN 0 ELSE greatest(0, least(100,
            round_even(100.0 - missing_penalty - duplicate_penalty - outlier_penalty - dtype_penalty, 0))) END AS INTEGER) AS score,
       missing_penalty, duplicate_penalty, outlier_penalty, CASE WHEN total = 0 THEN 15.0 ELSE dtype_penalty END AS dtype_penalty
FROM pen
"""


def payroll_cleaning_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-based cleaning advice for the payroll table."""
    return quality.recommendations(payroll(spark, tables_dir))


def payroll_profile_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full profile of the payroll table as one long table with a fixed layout."""
    df = payroll(spark, tables_dir)
    with profile.shared_figures():
        return profile_bundle.long_sections({
            "column_catalog": profile.column_catalog(df),
            "missing_summary": profile.missing_summary(df),
            "column_footprint": profile.column_footprint(df),
            "unique_value_summary": profile.unique_value_summary(df, order_by="entry_id", note=False),
            "skewness_summary": profile.skewness_summary(df),
            "outlier_summary": profile.outlier_summary(df, 1.5),
            "correlated_pairs": profile.correlated_pairs(df, 0.90),
            "table_overview": profile.table_overview(df),
            "quality_score": quality.quality_score(df, 1.5),
            "cleaning_recommendations": quality.recommendations(df),
        })


def payroll_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 payroll rows in entry order."""
    return profile.preview(payroll(spark, tables_dir), order_by="entry_id", n=20)


TABLE_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY entry_id) AS INTEGER) AS rank, *
FROM payroll_metrics ORDER BY entry_id LIMIT 20
"""

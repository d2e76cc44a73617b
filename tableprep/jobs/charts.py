"""Distribution jobs: the tables behind histograms, box plots, category
shares, value counts, scatter density and the missingness sample, plus
sketch-based quantiles and distinct counts for very large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableprep.functions.missing import col_ref, text_present
from tableprep.jobs import read_table
from tableprep.jobs.payroll_profile import payroll
from tableprep.jobs.sqlgen import STAFF_DATA_COLUMNS, present_double_sql, text_present_sql
from tableprep.operators import distributions


def payroll_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of base pay in 30 equal-width bins from its minimum to its maximum."""
    return distributions.histogram(payroll(spark, tables_dir), "base_pay", 30)


HISTOGRAM_SQL = f"""
WITH v AS (SELECT * FROM (SELECT {present_double_sql('base_pay', 'double')} AS v FROM payroll_metrics) WHERE v IS NOT NULL),
s AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 30 AS w FROM v),
g AS (SELECT v, lo, w, least(greatest(CAST(floor((v - lo) / w) AS INTEGER) + 1, 1), 30) AS guess FROM v, s WHERE hi > lo),
a AS (SELECT CASE WHEN v < lo + CAST(guess - 1 AS DOUBLE) * w AND guess > 1 THEN guess - 1
                  WHEN v >= lo + CAST(guess AS DOUBLE) * w AND guess < 30 THEN guess + 1 ELSE guess END AS bin FROM g),
c AS (SELECT bin, count(*) AS n FROM a GROUP BY bin),
b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 31))
SELECT b.bin, lo + CAST(b.bin - 1 AS DOUBLE) * w AS lower, lo + CAST(b.bin AS DOUBLE) * w AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM b CROSS JOIN s LEFT JOIN c ON b.bin = c.bin WHERE s.hi > s.lo
UNION ALL
SELECT 1, lo, hi, (SELECT count(*) FROM v) FROM s WHERE hi = lo
"""


def payroll_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot figures for hours worked."""
    return distributions.box_stats(payroll(spark, tables_dir), "hours_worked")


BOX_STATS_SQL = f"""
WITH v AS (SELECT * FROM (SELECT {present_double_sql('hours_worked', 'double')} AS v FROM payroll_metrics) WHERE v IS NOT NULL),
q AS (SELECT count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT CAST(n AS BIGINT) AS n, q1, median, q3,
       (SELECT min(v) FROM v WHERE v >= lo) AS lower_whisker,
       (SELECT max(v) FROM v WHERE v <= hi) AS upper_whisker,
       CASE WHEN n = 0 THEN NULL ELSE (SELECT CAST(count(*) AS BIGINT) FROM v WHERE v < lo OR v > hi) END AS beyond
FROM f
"""


def payroll_missingness_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable 300-row sample of payroll rows with a 0/1 missing flag per column."""
    table = read_table(spark, tables_dir, "payroll_metrics", spread=False)
    return distributions.missingness_sample(table, keep="entry_id", n=300, seed=42)


def payroll_category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the ten most common cost centers plus one remainder row."""
    return distributions.category_share(payroll(spark, tables_dir), "cost_center", 10)


CATEGORY_SHARE_SQL = """
WITH c AS (SELECT cost_center AS value, count(*) AS n FROM payroll_metrics GROUP BY 1),
r AS (SELECT value, n, row_number() OVER (ORDER BY n DESC, value ASC NULLS LAST) AS rk FROM c)
SELECT CAST(rk AS INTEGER) AS rank, value, false AS is_other, CAST(n AS BIGINT) AS count FROM r WHERE rk <= 10
UNION ALL
SELECT 11, 'Other', true, CAST(sum(n) AS BIGINT) FROM r WHERE rk > 10 HAVING count(*) > 0
"""


def staff_department_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 most frequent raw department values; missing cells as one NULL category."""
    return distributions.value_distribution(read_table(spark, tables_dir, "staff_rows"), "department", 25)


VALUE_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT {text_present_sql('department')} AS value, count(*) AS n FROM staff_rows GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, value ASC NULLS LAST) AS INTEGER) AS rank, value, CAST(n AS BIGINT) AS count
FROM c ORDER BY n DESC, value ASC NULLS LAST LIMIT 25
"""


def payroll_scatter_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point counts of base pay against gross pay on a 50 x 50 grid, by manager flag."""
    return distributions.scatter_density(payroll(spark, tables_dir), "base_pay", "gross_pay", "is_manager", 50)


SCATTER_DENSITY_SQL = f"""
WITH p AS (SELECT * FROM (SELECT {present_double_sql('base_pay', 'double')} AS x,
                                 {present_double_sql('gross_pay', 'double')} AS y, is_manager FROM payroll_metrics)
           WHERE x IS NOT NULL AND y IS NOT NULL),
s AS (SELECT min(x) AS xl, max(x) AS xh, min(y) AS yl, max(y) AS yh FROM p)
SELECT is_manager,
       CAST(CASE WHEN xh = xl THEN 1 ELSE least(floor(50.0 * (x - xl) / (xh - xl)) + 1, 50) END AS INTEGER) AS x_bin,
       CAST(CASE WHEN yh = yl THEN 1 ELSE least(floor(50.0 * (y - yl) / (yh - yl)) + 1, 50) END AS INTEGER) AS y_bin,
       CAST(count(*) AS BIGINT) AS count
FROM p, s GROUP BY ALL
"""


def payroll_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch quartiles (rank error <= 0.01% of n) and exact min/max of numeric payroll columns."""
    return distributions.approx_quantiles(payroll(spark, tables_dir))


def staff_unique_counts_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct present values of each staff data column (exact when small)."""
    staff = read_table(spark, tables_dir, "staff_rows")
    return distributions.approx_distinct(staff, STAFF_DATA_COLUMNS, value_of=lambda c: text_present(col_ref(c)))

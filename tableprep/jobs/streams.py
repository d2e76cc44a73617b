"""Streaming jobs over arriving staff lines.

Each job streams ``staff_rows.parquet`` from the tables folder through the
restartable line loader into a fresh folder of the workspace, runs until
all available input is processed, and returns the resulting state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.jobs import read_table
from tableprep.session import new_run_dir
from tableprep.streaming import roster, staff_lines
from tableprep.streaming.payroll_check import EntryChecker
from tableprep.jobs.sqlgen import NA_TOKENS_SQL, STAFF_DATA_COLUMNS, q, text_present_sql


def _load(spark: SparkSession, tables_dir: str) -> str:
    schema = read_table(spark, tables_dir, "staff_rows").schema
    source = staff_lines.staff_stream_source(spark, tables_dir, "staff_rows.parquet", schema)
    out = new_run_dir(spark, "staff-stream")
    staff_lines.run_stream(source, out)
    return out


def staff_lines_dedup_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arriving staff lines loaded once per (batch_id, line_no)."""
    out = _load(spark, tables_dir)
    lines = staff_lines.loaded_lines(spark, out)
    cols = read_table(spark, tables_dir, "staff_rows").columns
    return lines.select(*[F.col(c) for c in cols])


STAFF_LINES_DEDUP_LOAD_SQL = "SELECT DISTINCT * FROM staff_rows"


def stream_batch_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch over the stream: lines, missing cells, duplicate data rows, arrival span."""
    return staff_lines.batch_overview(spark, _load(spark, tables_dir))


def _missing(c: str) -> str:
    return f"({q(c)} IS NULL OR {q(c)} IN ({NA_TOKENS_SQL}))"


STREAM_BATCH_OVERVIEW_SQL = f"""
WITH l AS (SELECT DISTINCT ON (batch_id, line_no) * FROM staff_rows)
SELECT batch_id, CAST(count(*) AS BIGINT) AS lines,
       CAST({' + '.join(f'count(*) FILTER (WHERE {_missing(c)})' for c in STAFF_DATA_COLUMNS)} AS BIGINT) AS missing_cells,
       CAST(count(*) - count(DISTINCT ({', '.join(q(c) for c in STAFF_DATA_COLUMNS)})) AS BIGINT) AS duplicate_lines,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM l GROUP BY batch_id
"""


def stream_missing_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and data column over the stream: missing count and percentage."""
    return staff_lines.missing_by_batch(spark, _load(spark, tables_dir))


STREAM_MISSING_BY_BATCH_SQL = f"""
WITH l AS (SELECT DISTINCT ON (batch_id, line_no) * FROM staff_rows),
n AS (SELECT batch_id, count(*) AS lines FROM l GROUP BY batch_id),
m AS ({' UNION ALL '.join(f"SELECT batch_id, '{c}' AS column_name, count(*) FILTER (WHERE {_missing(c)}) AS k FROM l GROUP BY batch_id" for c in STAFF_DATA_COLUMNS)})
SELECT m.batch_id, column_name, CAST(k AS BIGINT) AS missing_count, 100.0 * k / lines AS missing_pct
FROM m JOIN n ON m.batch_id = n.batch_id
"""


def employee_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current record of every employee: the last present cell of each column over all uploads."""
    schema = read_table(spark, tables_dir, "staff_rows").schema
    source = staff_lines.staff_stream_source(spark, tables_dir, "staff_rows.parquet", schema)
    out = new_run_dir(spark, "roster")
    uploads = read_table(spark, tables_dir, "upload_batches", spread=False)
    staff_lines.run_stream(source, out, loader=roster.RosterLoader(out, uploads))
    return roster.roster(spark, out)


EMPLOYEE_ROSTER_SQL = f"""
WITH l AS (SELECT DISTINCT ON (batch_id, line_no) * FROM staff_rows),
o AS (SELECT l.*, row_number() OVER (ORDER BY uploaded_at NULLS FIRST, batch_id, line_no) AS place
      FROM l LEFT JOIN upload_batches USING (batch_id) WHERE {text_present_sql('employee_id')} IS NOT NULL)
SELECT employee_id, {', '.join(f"arg_max({text_present_sql(q(c))}, place) AS {q(c)}" for c in roster.CELLS)},
       arg_max(batch_id, place) AS last_batch_id, count(*) AS line_count
FROM o GROUP BY employee_id
"""

#: Entries loaded before this moment are the history that later ones are checked against.
HISTORY_END = "2026-01-01"
CHECKED_NUMBERS = ["base_pay", "bonus", "gross_pay", "hours_worked", "overtime_hours", "sick_days", "rating"]
CHECKED_CATEGORIES = ["cost_center", "grade", "employment_type", "pay_currency"]


def payroll_arrival_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arriving payroll entries with their outlying numbers and unseen categories, judged by the history."""
    payroll = read_table(spark, tables_dir, "payroll_metrics")
    old = F.col("loaded_at") < F.lit(HISTORY_END).cast(payroll.schema["loaded_at"].dataType)
    checker = EntryChecker(new_run_dir(spark, "payroll-check"), "entry_id", CHECKED_NUMBERS, CHECKED_CATEGORIES)
    checker.learn(payroll.where(old))
    checker.run(staff_lines.staff_stream_source(spark, tables_dir, "payroll_metrics.parquet", payroll.schema).where(~old))
    return checker.results(payroll)


def _number(c: str) -> str:
    return f"CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END"


def _outlying(c: str) -> str:
    far = f"1.5 * ({c}_q[2] - {c}_q[1])"
    return f"CASE WHEN {_number(c)} < {c}_q[1] - {far} OR {_number(c)} > {c}_q[2] + {far} THEN '{c}' END"


def _unseen(c: str) -> str:
    return f"CASE WHEN len({c}_known) > 0 AND NOT list_contains({c}_known, {c}) THEN '{c}' END"


PAYROLL_ARRIVAL_CHECK_SQL = f"""
WITH h AS (SELECT {', '.join(f"quantile_cont({_number(c)}, [0.25, 0.75]) AS {c}_q" for c in CHECKED_NUMBERS)},
                  {', '.join(f"coalesce(list(DISTINCT {c}) FILTER (WHERE {c} IS NOT NULL), []) AS {c}_known" for c in CHECKED_CATEGORIES)}
           FROM payroll_metrics WHERE loaded_at < TIMESTAMP '{HISTORY_END}'),
a AS (SELECT DISTINCT ON (entry_id) * FROM payroll_metrics WHERE loaded_at >= TIMESTAMP '{HISTORY_END}'),
r AS (SELECT entry_id, list_filter([{', '.join(map(_outlying, CHECKED_NUMBERS))}], lambda x: x IS NOT NULL) AS outlier_columns,
             list_filter([{', '.join(map(_unseen, CHECKED_CATEGORIES))}], lambda x: x IS NOT NULL) AS unseen_columns
      FROM a, h)
SELECT entry_id, len(outlier_columns) + len(unseen_columns) = 0 AS passed, outlier_columns, unseen_columns FROM r
"""

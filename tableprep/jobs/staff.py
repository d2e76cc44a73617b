"""Jobs over uploaded staff lines: typing of text cells, per-batch profiles,
duplicates within batches and the mixed-type check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableprep.jobs import read_table
from tableprep.jobs.sqlgen import (
    STAFF_DATA_COLUMNS, NUMBER_REGEX_SQL, number_sql, pearson_sql, q, text_present_sql, trimmed_sql,
)
from tableprep.operators import coerce
from tableprep.plans import batches, people, upload_cleaning
from tableprep.session import new_run_dir

STAFF = "staff_rows"


def staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STAFF)


def arriving_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staff table for jobs that leave lines where they are: spread only if it has few splits."""
    return read_table(spark, tables_dir, STAFF)


def staff_coerce_boolean_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The remote-work flag as booleans when 95% of present cells are yes/no tokens."""
    return coerce.coerce_column(staff(spark, tables_dir), "is_remote", "boolean", keep=["batch_id", "line_no"])


_BOOL_TOKEN = f"lower({trimmed_sql(text_present_sql('is_remote'))})"
COERCE_BOOLEAN_FLAGS_SQL = f"""
WITH s AS (SELECT count({text_present_sql('is_remote')}) AS p,
                  count(*) FILTER (WHERE {_BOOL_TOKEN} IN ('true', 'yes', 'y', 't', '1', 'false', 'no', 'n', 'f', '0')) AS k
           FROM staff_rows),
r AS (SELECT CASE WHEN p > 0 THEN k * 1.0 / p ELSE 0.0 END AS ratio FROM s)
SELECT batch_id, line_no, is_remote AS raw,
       CASE WHEN ratio >= 0.95 THEN
            CASE WHEN {_BOOL_TOKEN} IN ('true', 'yes', 'y', 't', '1') THEN true
                 WHEN {_BOOL_TOKEN} IN ('false', 'no', 'n', 'f', '0') THEN false END END AS flag,
       ratio, ratio >= 0.95 AS converted
FROM staff_rows, r
"""


def staff_coerce_numeric_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary text as numbers when 90% of present cells parse."""
    return coerce.coerce_column(staff(spark, tables_dir), "salary", "numeric", keep=["batch_id", "line_no"])


_SALARY = number_sql(text_present_sql("salary"))
COERCE_NUMERIC_SALARY_SQL = f"""
WITH s AS (SELECT count({text_present_sql('salary')}) AS p, count({_SALARY}) AS k FROM staff_rows),
r AS (SELECT CASE WHEN p > 0 THEN k * 1.0 / p ELSE 0.0 END AS ratio FROM s)
SELECT batch_id, line_no, salary AS raw, CASE WHEN ratio >= 0.90 THEN {_SALARY} END AS value,
       ratio, ratio >= 0.90 AS converted
FROM staff_rows, r
"""


def staff_mixed_type_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff data columns that are partly numeric (parse ratio in [0.30, 0.90))."""
    ratios = coerce.numeric_ratios(staff(spark, tables_dir), batches.STAFF_DATA)
    mixed = sum(1 for _, _, r in ratios if 0.30 <= r < 0.90)
    share = mixed / len(batches.STAFF_DATA)
    rows = [(c, p, r, 0.30 <= r < 0.90, share) for c, p, r in ratios]
    return spark.createDataFrame(rows, "column_name string, present bigint, numeric_ratio double, "
                                       "is_mixed boolean, mixed_share double")


_MIXED_PARTS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({text_present_sql(q(c))}) AS present, "
    f"count({number_sql(text_present_sql(q(c)))}) AS k FROM staff_rows" for c in STAFF_DATA_COLUMNS)
MIXED_TYPE_COLUMNS_SQL = f"""
WITH r AS (SELECT column_name, present, CASE WHEN present > 0 THEN k * 1.0 / present ELSE 0.0 END AS numeric_ratio
           FROM ({_MIXED_PARTS}))
SELECT column_name, CAST(present AS BIGINT) AS present, numeric_ratio,
       numeric_ratio >= 0.30 AND numeric_ratio < 0.90 AS is_mixed,
       (SELECT count(*) FILTER (WHERE numeric_ratio >= 0.30 AND numeric_ratio < 0.90) FROM r) * 1.0 / {len(STAFF_DATA_COLUMNS)} AS mixed_share
FROM r
"""


def staff_join_dates_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, join dates parsed with the pattern of the first present value."""
    return batches.join_dates_by_batch(staff(spark, tables_dir))


# (pattern name, regular expression, strptime format, year group, second group or 0)
_DATE_SQL = [
    ("yyyy-MM-dd", "^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "%Y-%m-%d", 1, 0),
    ("yyyy-MM-dd'T'HH:mm:ss", "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$", "%Y-%m-%dT%H:%M:%S", 1, 18),
    ("yyyy/MM/dd", "^[0-9]{4}/[0-9]{2}/[0-9]{2}$", "%Y/%m/%d", 1, 0),
    ("MM/dd/yyyy", "^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "%m/%d/%Y", 7, 0),
    ("dd.MM.yyyy", "^[0-9]{2}[.][0-9]{2}[.][0-9]{4}$", "%d.%m.%Y", 7, 0),
]


def date_parse_sql(v: str, i: int) -> str:
    name, regex, fmt, ypos, spos = _DATE_SQL[i]
    guard = f"regexp_matches({v}, '{regex}') AND CAST(substr({v}, {ypos}, 4) AS INTEGER) >= 1"
    if spos:
        guard += f" AND CAST(substr({v}, {spos}, 2) AS INTEGER) < 60"
    return f"(CASE WHEN {guard} THEN try_strptime({v}, '{fmt}') END)"


def _lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _pattern_of_sql(v: str) -> str:
    return "CASE " + " ".join(f"WHEN {date_parse_sql(v, i)} IS NOT NULL THEN {_lit(n)}" for i, (n, *_) in enumerate(_DATE_SQL)) + " END"


def _parse_named_sql(v: str, pattern: str) -> str:
    return "CASE " + " ".join(f"WHEN {pattern} = {_lit(n)} THEN {date_parse_sql(v, i)}" for i, (n, *_) in enumerate(_DATE_SQL)) + " END"


def _hits_sql() -> str:
    return "CASE " + " ".join(f"WHEN pattern = {_lit(n)} THEN d{i}" for i, (n, *_) in enumerate(_DATE_SQL)) + " ELSE 0 END"


_JD = text_present_sql("join_date")
COERCE_JOIN_DATES_SQL = f"""
WITH l AS (SELECT DISTINCT ON (batch_id, line_no) batch_id, line_no, {_JD} AS v FROM staff_rows),
s AS (SELECT batch_id, count(v) AS present, arg_min(v, line_no) FILTER (WHERE v IS NOT NULL) AS first,
             {', '.join(f'count({date_parse_sql("v", i)}) AS d{i}' for i in range(len(_DATE_SQL)))}
      FROM l GROUP BY batch_id),
p AS (SELECT batch_id, present, {_pattern_of_sql('first')} AS pattern, * EXCLUDE (batch_id, present) FROM s),
d AS (SELECT batch_id, pattern,
             CASE WHEN present > 0 THEN ({_hits_sql()}) * 1.0 / present ELSE 0.0 END AS ratio
      FROM p)
SELECT r.batch_id, r.line_no, r.join_date AS raw,
       CASE WHEN d.pattern IS NOT NULL AND d.ratio >= 0.90 THEN {_parse_named_sql(_JD.replace('join_date', 'r.join_date'), 'd.pattern')} END AS value,
       d.pattern, d.ratio, d.pattern IS NOT NULL AND d.ratio >= 0.90 AS converted
FROM staff_rows r JOIN d ON r.batch_id = d.batch_id
"""


def staff_auto_convert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, every data column typed (boolean, then numeric, then date),
    in long form: one row per line and column with its typed value."""
    return batches.auto_convert_by_batch(arriving_lines(spark, tables_dir))


def staff_conversion_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, each text column that automatic typing converts."""
    return batches.conversion_report_by_batch(staff(spark, tables_dir))


_CELLS = " UNION ALL ".join(
    f"SELECT batch_id, line_no, '{c}' AS column_name, {text_present_sql(q(c))} AS v FROM l" for c in STAFF_DATA_COLUMNS)
_BOOLT = f"lower({trimmed_sql('v')})"
_BOOLEANS = f"{_BOOLT} IN ('true', 'yes', 'y', 't', '1', 'false', 'no', 'n', 'f', '0')"
_NUMBERS = f"regexp_matches({trimmed_sql('v')}, {NUMBER_REGEX_SQL})"
# t: per batch and column the parse counts, and what the strict reading makes of them.
_TYPING_CTES = f"""
l AS (SELECT DISTINCT ON (batch_id, line_no) * FROM staff_rows),
c AS ({_CELLS}),
s AS (SELECT batch_id, column_name, count(*) AS lines, count(v) AS present,
             count(*) FILTER (WHERE {_NUMBERS}) AS numeric,
             count(*) FILTER (WHERE regexp_matches({trimmed_sql('v')}, '^[+-]?[0-9]+$')) AS integer,
             count(*) FILTER (WHERE {_BOOLEANS}) AS booltok,
             count(*) FILTER (WHERE v IN ('True', 'TRUE', 'true', 'False', 'FALSE', 'false')) AS strictbool,
             arg_min(v, line_no) FILTER (WHERE v IS NOT NULL) AS first,
             {', '.join(f'count({date_parse_sql("v", i)}) AS d{i}' for i in range(len(_DATE_SQL)))}
      FROM c GROUP BY batch_id, column_name),
p AS (SELECT *, {_pattern_of_sql('first')} AS pattern FROM s),
r AS (SELECT *, CASE WHEN present > 0 THEN ({_hits_sql()}) * 1.0 / present ELSE 0.0 END AS date_ratio FROM p),
t AS (SELECT *, CASE WHEN integer = numeric THEN 'bigint' ELSE 'double' END AS number_type,
             present > 0 AND numeric = present AS strict_number, present > 0 AND strictbool = present AS strict_boolean FROM r),
listed AS (
  SELECT batch_id, column_name, pattern,
         CASE WHEN booltok * 1.0 / present >= 0.95 THEN 'boolean'
              WHEN numeric * 1.0 / present >= 0.90 THEN number_type ELSE 'timestamp' END AS to_type,
         CASE WHEN booltok * 1.0 / present >= 0.95 THEN 'boolean_map'
              WHEN numeric * 1.0 / present >= 0.90 THEN 'to_numeric' ELSE 'to_datetime' END AS method,
         CASE WHEN booltok * 1.0 / present >= 0.95 THEN booltok * 1.0 / present
              WHEN numeric * 1.0 / present >= 0.90 THEN numeric * 1.0 / present ELSE date_ratio END AS parse_ratio
  FROM t
  WHERE present > 0 AND NOT strict_number AND NOT strict_boolean
        AND (booltok * 1.0 / present >= 0.95 OR numeric * 1.0 / present >= 0.90 OR (pattern IS NOT NULL AND date_ratio >= 0.90)))
"""
CONVERSION_REPORT_BY_BATCH_SQL = f"WITH {_TYPING_CTES} SELECT batch_id, column_name, to_type, method, parse_ratio FROM listed"


def staff_conversion_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw values that automatic typing turns into missing, with how often and
    in how many batches, so that users can repair their source."""
    return batches.conversion_losses(staff(spark, tables_dir))


CONVERSION_LOSSES_SQL = f"""
WITH {_TYPING_CTES}
SELECT c.column_name, v AS raw_value, count(*) AS cells, count(DISTINCT c.batch_id) AS batches
FROM c JOIN listed ON c.batch_id = listed.batch_id AND c.column_name = listed.column_name
WHERE v IS NOT NULL AND NOT CASE method WHEN 'boolean_map' THEN {_BOOLEANS} WHEN 'to_numeric' THEN {_NUMBERS}
                                        ELSE {_parse_named_sql('v', 'pattern')} IS NOT NULL END
GROUP BY 1, 2
"""


def staff_upload_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each upload's columns against the previous upload from the same source
    system: share of missing cells and detected type."""
    return batches.upload_drift(staff(spark, tables_dir), read_table(spark, tables_dir, "upload_batches"))


UPLOAD_DRIFT_SQL = f"""
WITH {_TYPING_CTES},
k AS (SELECT t.batch_id, t.column_name, 100.0 * (lines - present) / lines AS missing_pct,
             CASE WHEN present = 0 THEN NULL WHEN strict_number THEN number_type WHEN strict_boolean THEN 'boolean'
                  ELSE coalesce(to_type, 'string') END AS detected_type
      FROM t LEFT JOIN listed ON t.batch_id = listed.batch_id AND t.column_name = listed.column_name),
u AS (SELECT batch_id, source_system, lag(batch_id) OVER (PARTITION BY source_system ORDER BY uploaded_at, batch_id) AS previous_batch_id
      FROM upload_batches WHERE batch_id IN (SELECT batch_id FROM staff_rows))
SELECT u.batch_id, k.column_name, source_system, previous_batch_id, k.missing_pct, b.missing_pct AS previous_missing_pct,
       k.detected_type, b.detected_type AS previous_type, k.detected_type <> b.detected_type AS type_changed
FROM u JOIN k ON u.batch_id = k.batch_id LEFT JOIN k b ON b.batch_id = previous_batch_id AND b.column_name = k.column_name
"""


def staff_salary_outliers_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, salary coerced to numbers with its IQR fences and outlier count."""
    return batches.salary_outliers_by_batch(staff(spark, tables_dir))


_SAL = number_sql("salary")
SALARY_OUTLIERS_BY_BATCH_SQL = f"""
WITH l AS (SELECT DISTINCT ON (batch_id, line_no) batch_id, line_no, {text_present_sql('salary')} AS salary FROM staff_rows),
c AS (SELECT batch_id, count(salary) AS p, count({_SAL}) AS k FROM l GROUP BY batch_id),
cv AS (SELECT batch_id, p > 0 AND k * 1.0 / p >= 0.90 AS converted FROM c),
v AS (SELECT l.batch_id, {_SAL.replace('salary', 'l.salary')} AS v FROM l JOIN cv ON l.batch_id = cv.batch_id WHERE cv.converted),
f AS (SELECT batch_id, count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM v WHERE v IS NOT NULL GROUP BY batch_id),
g AS (SELECT batch_id, n, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM f),
o AS (SELECT v.batch_id, count(*) FILTER (WHERE v.v < g.lower OR v.v > g.upper) AS outliers FROM v JOIN g ON v.batch_id = g.batch_id GROUP BY v.batch_id)
SELECT cv.batch_id, cv.converted, CAST(CASE WHEN cv.converted THEN coalesce(g.n, 0) ELSE 0 END AS BIGINT) AS parsed,
       g.q1, g.q3, g.lower, g.upper, CAST(coalesce(o.outliers, 0) AS BIGINT) AS outliers
FROM cv LEFT JOIN g ON cv.batch_id = g.batch_id LEFT JOIN o ON cv.batch_id = o.batch_id
"""


def staff_age_tenure_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, Pearson correlation of age with tenure after numeric coercion."""
    return batches.correlation_by_batch(staff(spark, tables_dir), "age", "tenure_years")


_AGE, _TEN = number_sql(text_present_sql("age")), number_sql(text_present_sql("tenure_years"))
AGE_TENURE_CORRELATION_BY_BATCH_SQL = f"""
WITH l AS (SELECT DISTINCT ON (batch_id, line_no) * FROM staff_rows),
c AS (SELECT batch_id,
             count({text_present_sql('age')}) > 0 AND count({_AGE}) * 1.0 / count({text_present_sql('age')}) >= 0.90 AS ca,
             count({text_present_sql('tenure_years')}) > 0
               AND count({_TEN}) * 1.0 / count({text_present_sql('tenure_years')}) >= 0.90 AS ct
      FROM l GROUP BY batch_id),
v AS (SELECT l.batch_id, CASE WHEN ca THEN {_AGE} END AS x, CASE WHEN ct THEN {_TEN} END AS y
      FROM l JOIN c ON l.batch_id = c.batch_id)
SELECT batch_id, CAST(count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS BIGINT) AS pairs,
       {pearson_sql('x', 'y')} AS correlation
FROM v GROUP BY batch_id
"""


def staff_dedupe_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, the first line of each set of lines with identical data cells."""
    return batches.dedupe_by_batch(staff(spark, tables_dir))


_DATA = ", ".join(q(c) for c in STAFF_DATA_COLUMNS)
DEDUPE_STAFF_RECORDS_SQL = f"""
WITH l AS (SELECT DISTINCT ON (batch_id, line_no) * FROM staff_rows)
SELECT batch_id, min(line_no) AS line_no, CAST(count(*) - 1 AS BIGINT) AS dropped_copies
FROM l GROUP BY batch_id, {_DATA}
"""


def staff_batch_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch after its own automatic typing: quality score and penalties."""
    return batches.batch_quality_scores(arriving_lines(spark, tables_dir))


def staff_upload_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and data column: typing decision and profile, plus the batch score."""
    return batches.upload_profile_by_batch(arriving_lines(spark, tables_dir))


def staff_typed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole staff table typed as one table (strict, then tolerant typing)."""
    df = staff(spark, tables_dir)
    out, _ = coerce.auto_convert(df, batches.STAFF_DATA, order_by=("batch_id", "line_no"))
    return out


def staff_repeated_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff lines of all uploads that probably describe the same person, in groups."""
    return people.repeated_people(arriving_lines(spark, tables_dir))


def staff_cleaned_by_advice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every upload typed, filled and without repeated records; returns the filled cells."""
    return upload_cleaning.clean_uploads(arriving_lines(spark, tables_dir), new_run_dir(spark, "cleaned-uploads"))

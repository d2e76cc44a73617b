"""Small builders for the DuckDB SQL that states what a job returns.

The SQL is kept deliberately plain (one UNION ALL branch per column) so a
reader can check it against the job's description line by line.
"""

from __future__ import annotations

# Columns of payroll_metrics in table order, with their Spark SQL types.
PAYROLL_COLUMNS = [
    ("entry_id", "bigint"), ("employee_ref", "bigint"), ("period_start", "timestamp_ntz"),
    ("loaded_at", "timestamp_ntz"), ("base_pay", "double"), ("bonus", "double"),
    ("gross_pay", "double"), ("hours_worked", "double"), ("overtime_hours", "double"),
    ("sick_days", "int"), ("rating", "int"), ("is_manager", "boolean"), ("cost_center", "string"),
    ("grade", "string"), ("employment_type", "string"), ("pay_currency", "string"),
    ("legacy_code", "string"), ("hired_on", "timestamp_ntz"), ("remarks", "string"),
]
PAYROLL_NUMERIC = [c for c, t in PAYROLL_COLUMNS if t in ("bigint", "int", "double")]

# Data cells of staff_rows, in table order.
STAFF_DATA_COLUMNS = [
    "employee_id", "age", "salary", "department", "country", "join_date", "is_remote",
    "performance_score", "tenure_years", "office", "notes",
]

NA_TOKENS_SQL = ("'', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', "
                 "'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'")

NUMBER_REGEX_SQL = r"'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'"


def q(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def missing_sql(name: str, typ: str) -> str:
    if typ == "double":
        return f"({q(name)} IS NULL OR isnan({q(name)}))"
    return f"({q(name)} IS NULL)"


def present_double_sql(name: str, typ: str) -> str:
    if typ == "double":
        return f"CASE WHEN isnan({q(name)}) THEN NULL ELSE {q(name)} END"
    return f"CAST({q(name)} AS DOUBLE)"


def values_sql(table: str, cols: list[tuple[str, str]]) -> str:
    """(column_name, v) rows of present values as double, one branch per column."""
    parts = [f"SELECT '{c}' AS column_name, {present_double_sql(c, t)} AS v FROM {table}" for c, t in cols]
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE v IS NOT NULL"


_WS = r"[\s\p{Z}\x{0B}\x{85}]"


def trimmed_sql(expr: str) -> str:
    """The text without Unicode white space at either end."""
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def text_present_sql(expr: str) -> str:
    return f"CASE WHEN {expr} IS NULL OR {expr} IN ({NA_TOKENS_SQL}) THEN NULL ELSE {expr} END"


def number_sql(expr: str) -> str:
    """The parsed number of a text cell, NULL when it does not parse."""
    t = trimmed_sql(expr)
    return f"CASE WHEN regexp_matches({t}, {NUMBER_REGEX_SQL}) THEN TRY_CAST({t} AS DOUBLE) END"


def pearson_sql(x: str, y: str) -> str:
    return (f"CASE WHEN regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
            f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END")

"""Feature jobs over the monthly payroll table: imputation, scaling,
encoders, date parts, and the fitted feature build applied to new rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.jobs.payroll_clean import mode_sql
from tableprep.jobs.payroll_profile import payroll
from tableprep.jobs.sqlgen import PAYROLL_COLUMNS, present_double_sql, q
from tableprep.operators import features
from tableprep.operators.features import FeatureModel, FeatureOptions, fit_features
from tableprep.functions.missing import present
from tableprep.functions.stats import modes
from tableprep.session import new_run_dir

_TYPES = dict(PAYROLL_COLUMNS)
TINY = "2.220446049250313e-15"

NUMERIC_INPUTS = ["base_pay", "bonus", "gross_pay", "hours_worked", "overtime_hours", "sick_days", "rating"]
CATEGORICAL_INPUTS = ["cost_center", "grade", "employment_type", "pay_currency"]
BOOLEAN_INPUTS = ["is_manager"]
DATETIME_INPUTS = ["period_start", "loaded_at", "hired_on"]
SCALE_TARGETS = ["base_pay", "bonus", "hours_worked"]


def _pv(c: str) -> str:
    return present_double_sql(c, _TYPES[c])


def payroll_impute_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median-fill every numeric payroll measure, as doubles."""
    df = payroll(spark, tables_dir)
    model = fit_features(df, numeric=NUMERIC_INPUTS, options=FeatureOptions("median", "label", "none"))
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    return df.select("entry_id", *[F.coalesce(present(c, dtypes[c]).cast("double"), F.lit(fill)).alias(c)
                                   for c, fill, _, _ in model.numeric])


IMPUTE_NUMERIC_SQL = (
    "WITH m AS (SELECT " + ", ".join(f"median({_pv(c)}) AS m_{c}" for c in NUMERIC_INPUTS) + " FROM payroll_metrics) "
    "SELECT entry_id, " + ", ".join(f"coalesce({_pv(c)}, m_{c}) AS {c}" for c in NUMERIC_INPUTS)
    + " FROM payroll_metrics, m")

MOST_FREQUENT_TARGETS = ["cost_center", "grade", "employment_type", "pay_currency", "is_manager"]


def payroll_impute_most_frequent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent present value (ties to the smallest) of each categorical
    and boolean payroll column, as text, with its count."""
    found = modes(payroll(spark, tables_dir), MOST_FREQUENT_TARGETS)
    rows = []
    for c in MOST_FREQUENT_TARGETS:
        if c in found:
            v, n = found[c]
            rows.append((c, ("true" if v else "false") if isinstance(v, bool) else str(v), n))
    return spark.createDataFrame(rows, "column_name string, fill_value string, count bigint")


IMPUTE_MOST_FREQUENT_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{c}' AS column_name, CAST({q(c)} AS VARCHAR) AS fill_value, CAST(count(*) AS BIGINT) AS count "
    f"FROM payroll_metrics WHERE {q(c)} IS NOT NULL GROUP BY {q(c)} ORDER BY count(*) DESC, {q(c)} LIMIT 1)"
    for c in MOST_FREQUENT_TARGETS)


def _scaled(spark: SparkSession, tables_dir: str, scaling: str) -> DataFrame:
    df = payroll(spark, tables_dir)
    model = fit_features(df, numeric=SCALE_TARGETS, options=FeatureOptions("median", "label", scaling))
    out = model.transform(df, keep=["entry_id"])
    return out.select("entry_id", *[F.col(f"num__{c}").alias(c) for c, *_ in model.numeric])


def payroll_scale_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median-impute, then standardise base pay, bonus and hours (population sd)."""
    return _scaled(spark, tables_dir, "standard")


def payroll_scale_minmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median-impute, then rescale base pay, bonus and hours to 0..1."""
    return _scaled(spark, tables_dir, "minmax")


def payroll_scale_robust(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median-impute, then centre on the median and divide by the IQR."""
    return _scaled(spark, tables_dir, "robust")


_IMPUTED = ("WITH m AS (SELECT " + ", ".join(f"median({_pv(c)}) AS m_{c}" for c in SCALE_TARGETS) + " FROM payroll_metrics), "
            "i AS (SELECT entry_id, " + ", ".join(f"coalesce({_pv(c)}, m_{c}) AS {c}" for c in SCALE_TARGETS)
            + " FROM payroll_metrics, m)")


def _div(expr: str) -> str:
    return f"(CASE WHEN {expr} < {TINY} THEN 1.0 ELSE {expr} END)"


SCALE_STANDARD_SQL = (_IMPUTED + ", s AS (SELECT " + ", ".join(f"avg({c}) AS a_{c}, stddev_pop({c}) AS s_{c}" for c in SCALE_TARGETS)
                      + " FROM i) SELECT entry_id, " + ", ".join(f"({c} - a_{c}) / {_div('s_' + c)} AS {c}" for c in SCALE_TARGETS)
                      + " FROM i, s")
SCALE_MINMAX_SQL = (_IMPUTED + ", s AS (SELECT " + ", ".join(f"min({c}) AS a_{c}, max({c}) - min({c}) AS s_{c}" for c in SCALE_TARGETS)
                    + " FROM i) SELECT entry_id, " + ", ".join(f"({c} - a_{c}) / {_div('s_' + c)} AS {c}" for c in SCALE_TARGETS)
                    + " FROM i, s")
SCALE_ROBUST_SQL = (_IMPUTED + ", s AS (SELECT " + ", ".join(
    f"quantile_cont({c}, 0.5) AS a_{c}, quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) AS s_{c}" for c in SCALE_TARGETS)
    + " FROM i) SELECT entry_id, " + ", ".join(f"({c} - a_{c}) / {_div('s_' + c)} AS {c}" for c in SCALE_TARGETS)
    + " FROM i, s")


def payroll_encode_onehot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hot encode the mode-filled pay grade as an array over its sorted vocabulary."""
    df = payroll(spark, tables_dir)
    model = fit_features(df, categorical=["grade"], options=FeatureOptions("median", "onehot", "none"))
    return features.onehot_array(df.select("entry_id", "grade"), "grade", model).drop("grade")


ENCODE_ONEHOT_SQL = f"""
WITH f AS (SELECT entry_id, coalesce(grade, {mode_sql('grade')}) AS grade_filled FROM payroll_metrics),
v AS (SELECT DISTINCT grade_filled AS v FROM f WHERE grade_filled IS NOT NULL)
SELECT entry_id, grade_filled,
       (SELECT list(CASE WHEN v.v = f.grade_filled THEN 1.0 ELSE 0.0 END ORDER BY v.v) FROM v) AS onehot
FROM f
"""

LABEL_TARGETS = ["cost_center", "grade", "employment_type"]


def payroll_encode_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label codes (sorted vocabulary, mode-filled) of cost center, grade and employment type."""
    df = payroll(spark, tables_dir)
    model = fit_features(df, categorical=LABEL_TARGETS, options=FeatureOptions("median", "label", "none"))
    out = model.transform(df, keep=["entry_id"])
    return out.select("entry_id", *[F.col(f"cat__{c}").alias(c) for c, _, _ in model.categorical])


def _label_sql(cols: list[str], fit_table: str, rows_table: str, unseen: bool) -> tuple[str, str]:
    """CTEs that give per column the filled value's code (and joins)."""
    ctes, joins, exprs = [], [], []
    for c in cols:
        ctes.append(f"md_{c} AS ({mode_sql(c, fit_table)[1:-1]})")
        ctes.append(f"v_{c} AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS DOUBLE) AS code FROM "
                    f"(SELECT DISTINCT {q(c)} AS v FROM {fit_table} WHERE {q(c)} IS NOT NULL))")
        joins.append(f"LEFT JOIN v_{c} ON v_{c}.v = coalesce(r.{q(c)}, (SELECT {q(c)} FROM md_{c}))")
        exprs.append(f"{'coalesce(' if unseen else ''}v_{c}.code{', -1.0)' if unseen else ''} AS {q(c)}")
    return ", ".join(ctes), " ".join(joins), exprs


_LC, _LJ, _LE = _label_sql(LABEL_TARGETS, "payroll_metrics", "payroll_metrics", False)
ENCODE_LABEL_SQL = f"WITH {_LC} SELECT r.entry_id, {', '.join(_LE)} FROM payroll_metrics r {_LJ}"


def payroll_datetime_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, month, day and weekday (Monday = 0) of period start and hire date."""
    return features.datetime_parts(payroll(spark, tables_dir), ["period_start", "hired_on"], keep=["entry_id"])


def _dt_sql(c: str) -> str:
    return (f"CAST(year({q(c)}) AS DOUBLE) AS dt__{c}__year, CAST(month({q(c)}) AS DOUBLE) AS dt__{c}__month, "
            f"CAST(day({q(c)}) AS DOUBLE) AS dt__{c}__day, CAST(isodow({q(c)}) - 1 AS DOUBLE) AS dt__{c}__dayofweek")


DATETIME_PARTS_SQL = f"SELECT entry_id, {_dt_sql('period_start')}, {_dt_sql('hired_on')} FROM payroll_metrics"


def payroll_boolean_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mode-filled manager flag as a 0/1 feature."""
    df = payroll(spark, tables_dir)
    model = fit_features(df, boolean=["is_manager"], options=FeatureOptions("median", "label", "none"))
    return model.transform(df, keep=["entry_id"])


BOOLEAN_FEATURES_SQL = (f"SELECT entry_id, CAST(coalesce(is_manager, {mode_sql('is_manager')}) AS DOUBLE) AS bool__is_manager "
                        "FROM payroll_metrics")


def payroll_category_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary with label code and row count of each categorical payroll column."""
    return features.category_vocabulary(payroll(spark, tables_dir), CATEGORICAL_INPUTS)


CATEGORY_VOCABULARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, v AS value, CAST(row_number() OVER (ORDER BY v) - 1 AS BIGINT) AS code, "
    f"CAST(n AS BIGINT) AS row_count FROM (SELECT coalesce({q(c)}, {mode_sql(c)}) AS v, count(*) AS n "
    f"FROM payroll_metrics GROUP BY 1) WHERE v IS NOT NULL" for c in CATEGORICAL_INPUTS)


def fit_payroll_features(df: DataFrame, options: FeatureOptions) -> FeatureModel:
    return fit_features(df, numeric=NUMERIC_INPUTS, categorical=CATEGORICAL_INPUTS, boolean=BOOLEAN_INPUTS,
                        datetime=DATETIME_INPUTS, options=options)


def payroll_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit median imputation, standard scaling, label encoding, boolean and
    date-part features on all payroll rows, write the all-double feature
    table and the fitted model, and return the written table."""
    df = payroll(spark, tables_dir)
    model = fit_payroll_features(df, FeatureOptions("median", "label", "standard"))
    out = new_run_dir(spark, "feature-table")
    model.save(f"{out}/model")
    model.transform(df, keep=["entry_id"]).write.mode("overwrite").parquet(f"{out}/features")
    return spark.read.parquet(f"{out}/features")


def payroll_feature_model_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit feature statistics on entries before 2026, store them, then load
    the stored model and encode the later entries (unseen categories -1)."""
    df = payroll(spark, tables_dir)
    cutoff = F.col("period_start") < F.lit("2026-01-01").cast("timestamp_ntz")
    fit_rows = df.where(cutoff)
    new_rows = df.where(~F.coalesce(cutoff, F.lit(False)))
    model = fit_payroll_features(fit_rows, FeatureOptions("median", "label", "standard"))
    path = new_run_dir(spark, "feature-model")
    model.save(path)
    stored = FeatureModel.load(spark, path)
    return stored.transform(new_rows, keep=["entry_id"])


def _pv_rows(c: str) -> str:
    return present_double_sql(c, _TYPES[c]).replace(q(c), f"r.{q(c)}")


def _feature_sql(fit: str, rows: str, unseen: bool) -> str:
    num_m = ", ".join(f"median({_pv(c)}) AS m_{c}" for c in NUMERIC_INPUTS)
    imp = ", ".join(f"coalesce({_pv(c)}, (SELECT m_{c} FROM nm)) AS {c}" for c in NUMERIC_INPUTS)
    num_s = ", ".join(f"avg({c}) AS a_{c}, stddev_pop({c}) AS s_{c}" for c in NUMERIC_INPUTS)
    lc, lj, le = _label_sql(CATEGORICAL_INPUTS, "fit", "rows", unseen)
    parts = {"year": "year({})", "month": "month({})", "day": "day({})", "dayofweek": "(isodow({}) - 1)"}
    dt_modes = ", ".join(
        f"dm_{c}_{p} AS (SELECT CAST({e.format(q(c))} AS DOUBLE) AS v FROM fit WHERE {q(c)} IS NOT NULL "
        f"GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)" for c in DATETIME_INPUTS for p, e in parts.items())
    num_out = ", ".join(
        f"(coalesce({_pv_rows(c)}, (SELECT m_{c} FROM nm)) - (SELECT a_{c} FROM ns)) / "
        f"{_div(f'(SELECT s_{c} FROM ns)')} AS num__{c}" for c in NUMERIC_INPUTS)
    cat_out = ", ".join(e.replace(f" AS {q(c)}", f" AS cat__{c}") for e, c in zip(le, CATEGORICAL_INPUTS))
    bool_out = f"CAST(coalesce(r.is_manager, {mode_sql('is_manager', 'fit')}) AS DOUBLE) AS bool__is_manager"
    dt_out = ", ".join(f"coalesce(CAST({e.format('r.' + q(c))} AS DOUBLE), (SELECT v FROM dm_{c}_{p})) AS dt__{c}__{p}"
                       for c in DATETIME_INPUTS for p, e in parts.items())
    return (f"WITH fit AS ({fit}), rows AS ({rows}), nm AS (SELECT {num_m} FROM fit), "
            f"ni AS (SELECT {imp} FROM fit), ns AS (SELECT {num_s} FROM ni), {lc}, {dt_modes} "
            f"SELECT r.entry_id, {num_out}, {cat_out}, {bool_out}, {dt_out} FROM rows r {lj}")


FEATURE_TABLE_BUILD_SQL = _feature_sql("SELECT * FROM payroll_metrics", "SELECT * FROM payroll_metrics", False)
FEATURE_MODEL_APPLY_SQL = _feature_sql(
    "SELECT * FROM payroll_metrics WHERE period_start < TIMESTAMP '2026-01-01'",
    "SELECT * FROM payroll_metrics WHERE period_start IS NULL OR period_start >= TIMESTAMP '2026-01-01'", True)


def payroll_feature_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The features, in order, of the default one-hot build on payroll entries."""
    model = fit_payroll_features(payroll(spark, tables_dir), FeatureOptions("median", "onehot", "standard"))
    return model.catalog(spark).withColumn("position", F.col("position").cast("int"))


_CATALOG_PARTS = (
    [f"SELECT 1 AS b, {i} AS i, '' AS v, 'num__{c}' AS feature_name, 'num' AS block, '{c}' AS source_column "
     f"FROM payroll_metrics HAVING count({_pv(c)}) > 0" for i, c in enumerate(NUMERIC_INPUTS)]
    + [f"SELECT 2, {i}, v, 'cat__{c}_' || v, 'cat', '{c}' FROM (SELECT DISTINCT {q(c)} AS v FROM payroll_metrics "
       f"WHERE {q(c)} IS NOT NULL)" for i, c in enumerate(CATEGORICAL_INPUTS)]
    + ["SELECT 3, 0, '', 'bool__is_manager', 'bool', 'is_manager' FROM payroll_metrics HAVING count(is_manager) > 0"]
    + [f"SELECT 4, {i * 4 + j}, '', 'dt__{c}__{p}', 'dt', '{c}' FROM payroll_metrics HAVING count({q(c)}) > 0"
       for i, c in enumerate(DATETIME_INPUTS) for j, p in enumerate(["year", "month", "day", "dayofweek"])]
)
FEATURE_CATALOG_SQL = ("SELECT CAST(row_number() OVER (ORDER BY b, i, v) AS INTEGER) AS position, feature_name, block, "
                       "source_column FROM (" + " UNION ALL ".join(_CATALOG_PARTS) + ")")

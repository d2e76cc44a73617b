"""The full profile of a table in a few shared passes.

Run separately, the profiles repeat most of their statistics (missing
counts feed the summary, the score and the advice; fences feed outliers
and the score). Here every statistic is computed once:

1. one wide aggregate: row count, missing cells and bytes per column and
   numeric parse counts of text columns; plus moments grouped by column and
   correlations grouped by column pair (unpivoted, small generated code);
2. exact quartiles of the numeric columns (bracketed, skew-safe);
3. one grouping by all columns (map-side combined): distinct rows, and
   outlier counts and rows with the fences of pass 2, weighted by copies;
4. distinct values and previews per column (one shuffle on column, value).

The result is a long table: section, column_name, other_column, metric,
value, text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tableprep.functions.missing import col_ref, is_missing
from tableprep.functions.parsing import is_number
from tableprep.functions.roles import CATEGORICAL, DATETIME, NUMERICAL, fixed_width, numeric_columns, role_of, type_name
from tableprep.functions.stats import collect_quantiles
from tableprep.operators import profile, quality

BUNDLE_SCHEMA = ("section string, column_name string, other_column string, metric string, "
                 "value double, text string")


def _adjusted(n, g1, lo, hi):
    if not n or n < 3:
        return None
    if lo == hi:
        return 0.0
    return None if g1 is None else g1 * (n * (n - 1)) ** 0.5 / (n - 2)


def profile_table(df: DataFrame, order_by: str, k: float = 1.5, correlation_threshold: float = 0.90) -> DataFrame:
    spark = df.sparkSession
    fields = df.schema.fields
    dtypes = {f.name: f.dataType for f in fields}
    nums = numeric_columns(df)
    texts = [f.name for f in fields if isinstance(f.dataType, StringType)]

    # Pass 1: one wide aggregate.
    exprs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(fields):
        c = col_ref(f.name)
        exprs.append(F.count_if(is_missing(f.name, f.dataType)).alias(f"m{i}"))
        w = fixed_width(f.dataType)
        size = (F.count(c) * F.lit(w)) if w is not None else F.coalesce(F.sum(F.octet_length(c.cast("string"))), F.lit(0))
        exprs.append(size.cast("long").alias(f"b{i}"))
    for i, c in enumerate(texts):
        exprs += [F.count(col_ref(c)).alias(f"tp{i}"), F.count_if(is_number(col_ref(c))).alias(f"tk{i}")]
    p1 = profile._batched_agg(df, exprs)
    moments = profile.moment_stats(df, nums)
    n = p1["rows"]
    missing = {f.name: p1[f"m{i}"] for i, f in enumerate(fields)}

    # Pass 2: exact quartiles for the fences.
    qs = collect_quantiles(df, nums, [0.25, 0.75])
    fences = {c: (q[1][0], q[1][1], q[1][0] - k * (q[1][1] - q[1][0]), q[1][1] + k * (q[1][1] - q[1][0]))
              for c, q in qs.items()}
    tests = {c: profile.outlier_test(c, dtypes[c], fences[c][2], fences[c][3]) for c in nums if c in fences}
    any_out = F.lit(False)
    for t in tests.values():
        any_out = any_out | t

    # Pass 3: one grouping by all columns gives the distinct
    # rows, and outlier counts are sums over them weighted by their copies.
    grouped = df.groupBy(*[col_ref(f.name) for f in fields]).agg(F.count(F.lit(1)).alias("__c"))
    w = F.col("__c")
    out_exprs = [F.sum(w).alias("rows"), F.count(F.lit(1)).alias("distinct"),
                 F.sum(w * any_out.cast("long")).alias("outlier_rows")]
    out_exprs += [F.sum(w * t.cast("long")).alias(f"o_{i}") for i, t in enumerate(tests.values())]
    p3 = grouped.agg(*out_exprs).collect()[0]
    outliers = {c: p3[f"o_{i}"] or 0 for i, c in enumerate(tests)}
    dups = (p3["rows"] or 0) - (p3["distinct"] or 0)
    outlier_rows = p3["outlier_rows"] or 0

    # Pass 4: distinct values and previews.
    uniques = {r["column_name"]: (r["unique_values"], r["preview"])
               for r in profile.unique_value_summary(df, order_by=order_by).collect()}

    rows = []

    def add(section, column=None, other=None, metric=None, value=None, text=None):
        rows.append((section, column, other, metric, None if value is None else float(value), text))

    for i, f in enumerate(fields):
        add("catalog", f.name, None, "non_missing", n - missing[f.name], f"{type_name(f.dataType)}|{role_of(f.dataType)}")
        add("missing", f.name, None, "missing_count", missing[f.name])
        add("missing", f.name, None, "missing_pct", 100.0 * missing[f.name] / n if n else None)
        add("footprint", f.name, None, "bytes", p1[f"b{i}"])
        uv, pv = uniques.get(f.name, (0, ""))
        add("unique", f.name, None, "unique_values", uv, pv)
    add("footprint", "__total__", None, "bytes", sum(p1[f"b{i}"] for i in range(len(fields))))
    add("duplicates", None, None, "duplicate_rows", dups)
    add("overview", None, None, "rows", n)
    add("overview", None, None, "columns", len(fields))
    add("overview", None, None, "missing_cells", sum(missing.values()))

    skew = {}
    for c in nums:
        m = moments[c]
        if m["n"]:
            skew[c] = _adjusted(m["n"], m["g1"], m["min"], m["max"])
            add("skewness", c, None, "skewness", skew[c])
            add("moments", c, None, "mean", m["mean"])
            add("moments", c, None, "min", m["min"])
            add("moments", c, None, "max", m["max"])
    for c, (q1, q3, lo, hi) in fences.items():
        for metric, v in (("q1", q1), ("q3", q3), ("lower", lo), ("upper", hi), ("outliers", outliers[c]),
                          ("outlier_pct", 100.0 * outliers[c] / n if n else None)):
            add("outliers", c, None, metric, v)
    corr = {pair: r for pair, r in profile.correlations(df, nums).items() if pair[0] != pair[1]}
    for (a, b), r in corr.items():
        add("correlations", a, b, "correlation", r)
    pos = {c: i for i, c in enumerate(nums)}
    strong = sorted([(a, b, r) for (a, b), r in corr.items() if r is not None and abs(r) >= correlation_threshold],
                    key=lambda t: (-abs(t[2]), pos[t[0]], pos[t[1]]))

    mixed = [c for i, c in enumerate(texts) if p1[f"tp{i}"] and
             quality.MIXED_LOW <= p1[f"tk{i}"] / p1[f"tp{i}"] < quality.MIXED_HIGH]
    dtype_ratio = len(mixed) / len(texts) if texts else 0.0
    score = quality.score_from_parts(n, len(fields), sum(missing.values()), dups, outlier_rows, dtype_ratio)
    for metric in ("score", "missing_penalty", "duplicate_penalty", "outlier_penalty", "dtype_penalty"):
        add("quality", None, None, metric, getattr(score, metric))

    # Recommendations from the shared statistics (same rules as quality.recommendations).
    recs = []
    if n:
        for f in sorted(fields, key=lambda f: (-missing[f.name], f.name)):
            pct = 100.0 * missing[f.name] / n
            if pct < 5.0:
                continue
            role = role_of(f.dataType)
            if role == NUMERICAL:
                s = skew.get(f.name)
                action = "median" if s is not None and abs(s) >= 1.0 else "mean"
            elif role == CATEGORICAL:
                action = "mode"
            elif role == DATETIME:
                action = "fill_directional_or_drop"
            else:
                action = "mode_or_drop"
            recs.append(("missing", f.name, None, pct, action))
        if dups > 0:
            recs.append(("duplicates", None, None, float(dups), "drop_duplicates"))
        ranked = sorted(skew.items(), key=lambda kv: (kv[1] is None, -abs(kv[1]) if kv[1] is not None else 0.0, kv[0]))
        for c, s in ranked[:5]:
            if s is not None and abs(s) >= 1.0:
                recs.append(("skew", c, None, s, "robust_scaling"))
        for f in fields:
            if role_of(f.dataType) == CATEGORICAL and uniques.get(f.name, (0, ""))[0] >= 50:
                recs.append(("cardinality", f.name, None, float(uniques[f.name][0]), "label_encoding"))
        if strong:
            a, b, r = strong[0]
            recs.append(("correlation", a, b, r, "drop_one"))
    for rank, (rule, c, other, metric, action) in enumerate(recs, start=1):
        add("recommendations", c, other, rule, metric, f"{rank}|{action}")
    return spark.createDataFrame(rows, BUNDLE_SCHEMA)


def long_sections(results: dict[str, DataFrame]) -> DataFrame:
    """Several profile results in one table with a fixed layout: section,
    column_name, other_column, metric, value, text.

    Each result gives one row per row and further output column: numbers stand in
    value, text in text. Recommendations (results with a rule) give one row each,
    with the rule as metric.
    """
    tables = []
    for section, df in results.items():
        first = next((c for c in ("column_name", "feature_1") if c in df.columns), None)
        other = next((c for c in ("other_column", "feature_2") if c in df.columns), None)
        name = [F.coalesce(F.col(c), F.lit("")) if c else F.lit("") for c in (first, other)]
        if "rule" in df.columns:
            cells = [F.struct(F.col("rule").alias("metric"), F.col("metric").cast("double").alias("value"), F.col("action").alias("text"))]
        else:
            def cell(column: str) -> Column:
                is_text = df.schema[column].dataType == StringType()
                number = F.lit(None) if is_text else F.col(column)
                return F.struct(F.lit(column).alias("metric"), number.cast("double").alias("value"),
                                (F.col(column) if is_text else F.lit(None).cast("string")).alias("text"))

            cells = [cell(c) for c in df.columns if c not in (first, other)]
        tables.append(df.select(F.lit(section).alias("section"), name[0].alias("column_name"), name[1].alias("other_column"), F.inline(F.array(*cells))))
    return reduce(DataFrame.unionByName, tables)

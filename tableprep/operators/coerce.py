"""Typing of text columns: boolean, numeric and date conversion.

A text column converts when enough of its present cells parse: booleans at
0.95, numbers and dates at 0.90; cells that do not parse become missing.
Before that, a strict pass types columns whose every present cell is a
number or an exact true/false spelling, as a strict CSV reader would.

All decisions come from one aggregate of parse counts per column (and per
group, for per-upload typing); conversion is then one projection. Nothing
runs per row in Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tableprep.functions.missing import col_ref, text_present
from tableprep.functions.parsing import (
    DATE_PATTERNS, FALSE_TOKENS, NUMBER_PATTERN, STRICT_FALSE, STRICT_TRUE, TRUE_TOKENS,
    bool_token, is_number, parse_with_named_pattern, parse_with_pattern, strict_bool,
    strip_space, to_number,
)
from tableprep.operators.profile import figure

BOOLEAN_THRESHOLD = 0.95
NUMERIC_THRESHOLD = 0.90
DATETIME_THRESHOLD = 0.90

# Rows in which the first value of a column is looked for before all others.
FIRST_ROWS = 1000

# Result types of a typed text column.
TO_BOOLEAN, TO_BIGINT, TO_DOUBLE, TO_TIMESTAMP, TO_STRING = "boolean", "bigint", "double", "timestamp", "string"


def with_parse_flags(df: DataFrame, value: str = "value") -> DataFrame:
    """Add one boolean per parse rule for a text value column.

    Each rule is evaluated once per cell in a projection (the trimmed text is
    shared), so the aggregates that count them stay small enough for
    whole-stage code generation.
    """
    t, v = F.col("_t"), F.col(value)
    # Most texts begin and end with a visible ASCII character, which is far cheaper to see than to trim.
    bare = v.between("!", "~") & F.substring(v, -1, 1).between("!", "~")
    trimmed = df.withColumn("_t", F.when(bare, v).otherwise(strip_space(v)))
    # Numbers begin with a sign, a point or a digit; other texts need no regular expression.
    is_num = (t >= "+") & (t < ":") & t.rlike(NUMBER_PATTERN)
    is_int = is_num & ~t.contains(".") & ~t.contains("e") & ~t.contains("E")
    # No yes/no token is longer.
    is_bool = (F.octet_length(t) <= max(map(len, TRUE_TOKENS + FALSE_TOKENS))) & F.lower(t).isin(TRUE_TOKENS + FALSE_TOKENS)
    trimmed = trimmed.select(
        "*",
        is_num.alias("_is_num"),
        is_int.alias("_is_int"),
        (is_int & t.try_cast("bigint").isNotNull()).alias("_fits"),
        is_bool.alias("_is_bool"),
        v.isin(STRICT_TRUE + STRICT_FALSE).alias("_is_strict"),
        *[parse_with_pattern(v, i).isNotNull().alias(f"_d{i}") for i in range(len(DATE_PATTERNS))],
    ).drop("_t")
    first_match = F.lit(None).cast("int")
    for i in reversed(range(len(DATE_PATTERNS))):
        first_match = F.when(F.col(f"_d{i}"), F.lit(i)).otherwise(first_match)
    return trimmed.withColumn("_pidx", first_match)


def parse_count_aggs(value: Column, order: Column | None = None) -> list[Column]:
    """Aggregates of parse counts over a table with ``with_parse_flags`` columns, and
    the date pattern of the first present value if there is an ``order``."""
    first = [] if order is None else [F.min_by("_pidx", F.when(value.isNotNull(), order)).alias("first_pattern")]
    return [
        F.count(F.lit(1)).alias("lines"),
        F.count(value).alias("present"),
        F.count_if("_is_num").alias("numeric"),
        F.count_if(F.col("_is_int")).alias("integer"),
        F.count_if(F.col("_is_int") & F.col("_fits")).alias("fitting"),
        F.count_if("_is_bool").alias("booltok"),
        F.count_if("_is_strict").alias("strictbool"),
        *first,
        *[F.count_if(f"_d{i}").alias(f"date{i}") for i in range(len(DATE_PATTERNS))],
    ]


def decide(stats: DataFrame, with_dates: bool = True, strict: bool = True) -> DataFrame:
    """Add to_type, method, parse_ratio, pattern and listed to a table of parse counts.

    listed is true when tolerant typing converts the column (strictly typed
    columns are typed but not listed). to_type is bigint when every number is
    written without point and exponent, whatever its length.
    """
    p = F.col("present")

    def ratio(name: str) -> Column:
        return F.when(p > 0, F.col(name) / p).otherwise(F.lit(0.0))

    num_type = F.when(F.col("integer") == F.col("numeric"), F.lit(TO_BIGINT)).otherwise(F.lit(TO_DOUBLE))
    strict_num = (p > 0) & (F.col("numeric") == p) if strict else F.lit(False)
    strict_bool_ = (p > 0) & (F.col("strictbool") == p) if strict else F.lit(False)
    if with_dates:
        name_of = F.lit(None).cast("string")
        hits = F.lit(0)
        for i, (name, _, _) in enumerate(DATE_PATTERNS):
            name_of = F.when(F.col("first_pattern") == i, F.lit(name)).otherwise(name_of)
            hits = F.when(F.col("first_pattern") == i, F.col(f"date{i}")).otherwise(hits)
        stats = stats.withColumn("_pat", name_of)
        stats = stats.withColumn("_date_ratio", F.when(p > 0, hits / p).otherwise(F.lit(0.0)))
    else:
        stats = stats.withColumn("_pat", F.lit(None).cast("string")).withColumn("_date_ratio", F.lit(0.0))
    pattern, date_ratio = F.col("_pat"), F.col("_date_ratio")
    is_bool = (p > 0) & (ratio("booltok") >= BOOLEAN_THRESHOLD)
    is_num = (p > 0) & (ratio("numeric") >= NUMERIC_THRESHOLD)
    is_date = (p > 0) & pattern.isNotNull() & (date_ratio >= DATETIME_THRESHOLD)
    to_type = (F.when(strict_num, num_type).when(strict_bool_, F.lit(TO_BOOLEAN))
                .when(is_bool, F.lit(TO_BOOLEAN)).when(is_num, num_type)
                .when(is_date, F.lit(TO_TIMESTAMP)).otherwise(F.lit(TO_STRING)))
    method = (F.when(strict_num | strict_bool_, F.lit("strict"))
               .when(is_bool, F.lit("boolean_map")).when(is_num, F.lit("to_numeric"))
               .when(is_date, F.lit("to_datetime")))
    stats = stats.withColumn("to_type", to_type).withColumn("method", method)
    m = F.col("method")
    parse_ratio = (F.when(m == "boolean_map", ratio("booltok")).when(m == "to_numeric", ratio("numeric"))
                    .when(m == "to_datetime", date_ratio).when(m == "strict", F.lit(1.0)))
    return (stats.withColumn("pattern", F.when(m == "to_datetime", pattern))
                 .withColumn("parse_ratio", parse_ratio)
                 .withColumn("listed", m.isNotNull() & (m != "strict"))
                 .withColumn("numeric_ratio", ratio("numeric"))
                 .drop("_pat", "_date_ratio"))


def typed_value(value: Column, to_type: Column, pattern: Column, method: Column) -> tuple[Column, Column, Column, Column]:
    """(text, number, flag, timestamp) of a present cell under its column's decision."""
    number = F.when(to_type.isin(TO_BIGINT, TO_DOUBLE), to_number(value))
    flag = F.when(to_type == TO_BOOLEAN,
                  F.when(method == "strict", strict_bool(value)).otherwise(bool_token(value)))
    ts = F.when(to_type == TO_TIMESTAMP, parse_with_named_pattern(value, pattern))
    text = F.when(to_type == TO_STRING, value)
    return text, number, flag, ts


@figure
def column_decisions(df: DataFrame, columns: Sequence[str] | None = None, order_by=None,
                     missing_tokens: bool = True, strict: bool = True) -> list:
    """Per text column: dict(column, present, to_type, method, parse_ratio, pattern, listed, numeric_ratio, ...).

    ``order_by`` names the column or columns that identify and order the rows:
    dates take the pattern of the first present value, and rows with equal keys
    are copies that count once.
    """
    cols = list(columns) if columns is not None else [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not cols:
        return []
    keys = [order_by] if isinstance(order_by, str) else list(order_by or [])
    order = F.struct(*[col_ref(k) for k in keys]) if keys else F.lit(0)
    usable = text_present if missing_tokens else (lambda raw: raw)
    # The first present value of each column, found without sorting the cells by column.
    # Mostly it is in one of the first rows; only for other columns all rows are searched.
    values = {}
    if keys:
        for row in df.orderBy(*[col_ref(k) for k in keys]).select(*[usable(col_ref(c)).alias(f"v{i}") for i, c in enumerate(cols)]).limit(FIRST_ROWS).collect():
            values.update({c: v for c, v in zip(cols, row) if v is not None and c not in values})
    late = [c for c in cols if c not in values]
    if late:
        found = df.agg(*[F.min_by(usable(col_ref(c)), F.when(usable(col_ref(c)).isNotNull(), order)).alias(f"v{i}") for i, c in enumerate(late)]).first()
        values.update(zip(late, found))
    firsts = df.sparkSession.createDataFrame(list(values.items()), "column_name string, value string")
    patterns = with_parse_flags(firsts).select("column_name", F.col("_pidx").alias("first_pattern"))
    if keys:
        df = df.select(*[col_ref(c) for c in dict.fromkeys([*keys, *cols])]).distinct()
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), col_ref(c).alias("raw")) for c in cols])
    base = df.select(F.inline(cells)).withColumn("value", usable(F.col("raw")))
    stats = with_parse_flags(base).groupBy("column_name").agg(*parse_count_aggs(F.col("value"))).join(patterns, "column_name", "left")
    rows = decide(stats, with_dates=True, strict=strict).collect()
    by = {r["column_name"]: r.asDict() for r in rows}
    return [by[c] for c in cols]


def auto_convert(df: DataFrame, columns: Sequence[str] | None = None, order_by=None,
                 strict: bool = True):
    """Type the text columns of a table; returns (typed DataFrame, report rows).

    Missing-value tokens become NULL first. Strict typing, then boolean,
    numeric and date conversion, in that order; the first that applies wins.
    Report rows: (column, from, to, method, parse_ratio) for converted columns.
    """
    decisions = column_decisions(df, columns, order_by, strict=strict)
    new, report = {}, []
    for d in decisions:
        c = d["column_name"]
        value = text_present(col_ref(c))
        t, m = d["to_type"], d["method"]
        if t == TO_STRING:
            new[c] = value
            continue
        text, number, flag, ts = typed_value(value, F.lit(t), F.lit(d["pattern"]), F.lit(m))
        # A number too long for a bigint would be lost in one, so its column holds doubles.
        whole = strip_space(value).try_cast("bigint") if d["fitting"] == d["integer"] else number
        new[c] = {TO_BIGINT: whole, TO_DOUBLE: number, TO_BOOLEAN: flag, TO_TIMESTAMP: ts}[t]
        if d["listed"]:
            report.append((c, "string", t, m, d["parse_ratio"]))
    out = df.select(*[new[c].alias(c) if c in new else col_ref(c) for c in df.columns])
    return out, report


def coerce_column(df: DataFrame, column: str, kind: str, keep: Sequence[str] = (),
                  threshold: float | None = None) -> DataFrame:
    """One text column coerced over the whole table (all rows count).

    kind 'boolean' or 'numeric'. Returns keep columns, raw, the converted
    value (NULL when missing, not parsing or not converted), ratio and
    converted, the last two repeated on every row.
    """
    raw = col_ref(column)
    value = text_present(raw)
    if kind == "boolean":
        hit, conv, thr = bool_token(value).isNotNull(), bool_token(value), threshold or BOOLEAN_THRESHOLD
    elif kind == "numeric":
        hit, conv, thr = is_number(value), to_number(value), threshold or NUMERIC_THRESHOLD
    else:
        raise ValueError("kind must be 'boolean' or 'numeric'")
    row = df.agg(F.count(value).alias("p"), F.count_if(hit).alias("k")).collect()[0]
    ratio = row["k"] / row["p"] if row["p"] else 0.0
    converted = ratio >= thr
    out_value = conv if converted else F.lit(None).cast("boolean" if kind == "boolean" else "double")
    name = "flag" if kind == "boolean" else "value"
    return df.select(*[col_ref(k) for k in keep], raw.alias("raw"), out_value.alias(name),
                     F.lit(ratio).alias("ratio"), F.lit(converted).alias("converted"))


def numeric_ratios(df: DataFrame, columns: Sequence[str], missing_tokens: bool = True) -> list:
    """[(column, present, numeric_ratio)] over all rows, one pass."""
    exprs = []
    for i, c in enumerate(columns):
        v = text_present(col_ref(c)) if missing_tokens else col_ref(c)
        exprs += [F.count(v).alias(f"p{i}"), F.count_if(is_number(v)).alias(f"k{i}")]
    row = df.agg(*exprs).collect()[0]
    return [(c, row[f"p{i}"], (row[f"k{i}"] / row[f"p{i}"]) if row[f"p{i}"] else 0.0) for i, c in enumerate(columns)]

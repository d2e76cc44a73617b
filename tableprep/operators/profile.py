"""Whole-table profiling: missing values, duplicates, sizes, distinct values,
skewness, outlier fences, correlations and the column catalog.

Each profile is one or two distributed aggregates. Per-column results are
bounded by the number of columns, so they are collected and reshaped into
small DataFrames; per-row results (outlier flags) stay lazy projections.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType, StringType, StructField, StructType

from tableprep.functions.missing import col_ref, is_missing, present
from tableprep.functions.roles import fixed_width, numeric_columns, role_of, type_name
from tableprep.functions.stats import collect_quantiles, long_values, pearson
from tableprep.session import materialize

# Aggregates per pass. One wide pass re-reads the input once; at this width
# Spark may compile the aggregate without whole-stage code generation, which
# costs less than scanning a large table again.
_AGG_BATCH = 500


_FIGURES: ContextVar[dict | None] = ContextVar("figures", default=None)


@contextmanager
def shared_figures() -> Iterator[None]:
    """Within this block, profiles of the same DataFrame compute the figures that
    several of them need only once. Its data must not change meanwhile."""
    token = _FIGURES.set({})
    try:
        yield
    finally:
        _FIGURES.reset(token)


def figure(compute: Callable) -> Callable:
    """Let ``shared_figures`` keep what the function returns for a DataFrame."""
    @wraps(compute)
    def once(df: DataFrame, *args, **options):
        known = _FIGURES.get()
        if known is None:
            return compute(df, *args, **options)
        key = (compute.__name__, id(df), repr(args), repr(options))
        if key not in known:
            known[key] = df, compute(df, *args, **options)  # holding df keeps its id from being used again
        return known[key][1]
    return once


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def _batched_agg(df: DataFrame, exprs: list) -> dict:
    """Run many aggregate expressions in as few passes as possible; return {alias: value}."""
    out: dict = {}
    for i in range(0, len(exprs), _AGG_BATCH):
        row = df.agg(*exprs[i:i + _AGG_BATCH]).collect()[0]
        out.update(row.asDict())
    return out


@figure
def missing_counts(df: DataFrame) -> tuple[int, dict]:
    """(rows, {column: cells that are NULL or NaN}) in one pass."""
    fields = df.schema.fields
    exprs = [F.count(F.lit(1)).alias("__rows")]
    exprs += [F.count_if(is_missing(f.name, f.dataType)).alias(f"m{i}") for i, f in enumerate(fields)]
    vals = _batched_agg(df, exprs)
    return vals["__rows"], {f.name: vals[f"m{i}"] for i, f in enumerate(fields)}


def missing_summary(df: DataFrame) -> DataFrame:
    """rank, column_name, data_type, missing_count, missing_pct for every column,
    most missing first. An empty table gives no rows."""
    n, counts = missing_counts(df)
    rows = []
    if n > 0:
        ordered = sorted(df.schema.fields, key=lambda f: (-counts[f.name], f.name))
        for rank, f in enumerate(ordered, start=1):
            m = counts[f.name]
            rows.append((rank, f.name, type_name(f.dataType), m, 100.0 * m / n))
    schema = StructType([
        StructField("rank", IntegerType()), StructField("column_name", StringType()),
        StructField("data_type", StringType()), StructField("missing_count", LongType()),
        StructField("missing_pct", DoubleType()),
    ])
    return _spark(df).createDataFrame(rows, schema)


def top_missing_columns(df: DataFrame, top_n: int = 40) -> DataFrame:
    """The top_n columns by missing percentage (zeros included): rank, column_name, missing_pct."""
    n, counts = missing_counts(df)
    names = [f.name for f in df.schema.fields]
    pct = {c: (100.0 * counts[c] / n if n else 0.0) for c in names}
    ordered = sorted(names, key=lambda c: (-pct[c], c))[:top_n]
    rows = [(i + 1, c, pct[c]) for i, c in enumerate(ordered)]
    schema = "rank int, column_name string, missing_pct double"
    return _spark(df).createDataFrame(rows, schema)


@figure
def duplicate_counts(df: DataFrame, row_hash: Column | None = None) -> tuple[int, int]:
    """(rows, distinct rows) over all columns; NULL equals NULL and NaN equals NaN.

    Only a hash of each row is shuffled. Whole rows are compared where a hash
    occurs more than once, so rows that merely share one still count as distinct.
    """
    cols = [col_ref(c) for c in df.columns]
    if not cols:
        return df.count(), min(1, df.count())
    rows = df.count()
    hashed = df.withColumn("_row_hash", F.xxhash64(*cols) if row_hash is None else row_hash)
    repeated = hashed.groupBy("_row_hash").agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
    # Spark knows the size of written tables, and moves no other rows if they are small.
    repeated = materialize(repeated, "repeated-hashes")
    copies = repeated.agg(F.sum("_copies")).first()[0]
    if not copies:
        return rows, rows
    return rows, rows - copies + hashed.join(repeated, "_row_hash", "left_semi").select(*cols).distinct().count()


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """row_count, distinct_rows, duplicate_rows of the whole table."""
    n, d = duplicate_counts(df)
    return _spark(df).createDataFrame([(n, d, n - d)], "row_count bigint, distinct_rows bigint, duplicate_rows bigint")


def table_overview(df: DataFrame) -> DataFrame:
    """row_count, column_count, missing_cells, duplicate_rows."""
    n, counts = missing_counts(df)
    _, d = duplicate_counts(df)
    return _spark(df).createDataFrame(
        [(n, len(df.columns), sum(counts.values()), n - d)],
        "row_count bigint, column_count int, missing_cells bigint, duplicate_rows bigint")


def column_catalog(df: DataFrame) -> DataFrame:
    """column_name, position, data_type, role, non_missing."""
    n, counts = missing_counts(df)
    rows = [(f.name, i + 1, type_name(f.dataType), role_of(f.dataType), n - counts[f.name])
            for i, f in enumerate(df.schema.fields)]
    return _spark(df).createDataFrame(
        rows, "column_name string, position int, data_type string, role string, non_missing bigint")


def column_footprint(df: DataFrame) -> DataFrame:
    """Logical bytes per column plus a '__total__' row.

    Text and binary: summed byte lengths of non-NULL values. Fixed-width
    types: non-NULL values times the width. NaN counts as a value.
    """
    exprs = []
    for i, f in enumerate(df.schema.fields):
        c = col_ref(f.name)
        width = fixed_width(f.dataType)
        if width is not None:
            exprs.append((F.count(c) * F.lit(width)).cast("long").alias(f"b{i}"))
        elif isinstance(f.dataType, StringType) or f.dataType.typeName() == "binary":
            exprs.append(F.coalesce(F.sum(F.octet_length(c)), F.lit(0)).cast("long").alias(f"b{i}"))
        else:
            exprs.append(F.coalesce(F.sum(F.octet_length(F.to_json(F.struct(c)))), F.lit(0)).cast("long").alias(f"b{i}"))
    vals = _batched_agg(df, exprs) if exprs else {}
    rows = [(f.name, vals[f"b{i}"]) for i, f in enumerate(df.schema.fields)]
    rows.append(("__total__", sum(v for _, v in rows)))
    return _spark(df).createDataFrame(rows, "column_name string, bytes bigint")


def plain_number(c: Column) -> Column:
    """A double as the shortest plain decimal that reads back to it: 5.0, 0.00012, 12500000.0."""
    text = c.cast("string")
    parts = F.split(text, "E")
    digits = F.regexp_replace(F.regexp_replace(parts[0], "[-.]", ""), "0+$", "")
    power = F.get(parts, F.lit(1)).cast("int")
    whole = F.substr(F.concat(digits, F.repeat(F.lit("0"), power + 1)), F.lit(1), power + 1)
    fraction = F.substr(digits, power + 2)
    large = F.concat(whole, F.lit("."), F.when(fraction == "", F.lit("0")).otherwise(fraction))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.when(~text.contains("E"), text).otherwise(
        F.concat(F.when(c < 0, F.lit("-")).otherwise(F.lit("")), F.when(power >= 0, large).otherwise(small)))


def unique_value_summary(df: DataFrame, order_by: str, preview_items: int = 12,
                         columns: Sequence[str] | None = None, note: bool = True) -> DataFrame:
    """rank, column_name, unique_values, preview (with a note on how many values
    it leaves out, if ``note``).

    Distinct present values per column, with the first ``preview_items``
    distinct values in table order (``order_by`` ascending). All columns
    are unpivoted as text into one (column, value) shuffle with map-side
    combining; the preview keeps a per-column top-k that Spark applies
    before the shuffle (window group limit).
    """
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]

    def as_text(f: StructField) -> Column:
        value = present(f.name, f.dataType)
        if isinstance(f.dataType, (FloatType, DoubleType)):
            value = plain_number(F.when(value == 0, F.lit(0.0).cast(f.dataType)).otherwise(value))  # -0.0 equals 0.0
        return value.cast("string")

    cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"), as_text(f).alias("value")) for f in fields])
    long = df.select(col_ref(order_by).alias("_pos"), F.inline(cells)).where(F.col("value").isNotNull())
    firsts = long.groupBy("column_name", "value").agg(F.min("_pos").alias("_pos"))
    counts = firsts.groupBy("column_name").agg(F.count(F.lit(1)).alias("unique_values"))
    w = Window.partitionBy("column_name").orderBy("_pos", "value")
    heads = (firsts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= preview_items)
                   .groupBy("column_name")
                   .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_rn", "value"))),
                                                 lambda s: s["value"]), ", ").alias("_head")))
    names = _spark(df).createDataFrame([(f.name,) for f in fields], "column_name string")
    out = (names.join(F.broadcast(counts), "column_name", "left").join(F.broadcast(heads), "column_name", "left")
                .select("column_name",
                        F.coalesce("unique_values", F.lit(0)).cast("long").alias("unique_values"),
                        F.coalesce("_head", F.lit("")).alias("_head")))
    more = F.col("unique_values") - preview_items
    out = out.withColumn("preview", F.when(F.lit(note) & (more > 0), F.concat(F.col("_head"), F.lit(", and "), more.cast("string"), F.lit(" others")))
                         .otherwise(F.col("_head")))
    rank = F.row_number().over(Window.orderBy(F.desc("unique_values"), "column_name"))
    return out.select(rank.cast("int").alias("rank"), "column_name", "unique_values", "preview")


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> dict:
    """{column: number of distinct present values}, exact, in one shuffle."""
    if not columns:
        return {}
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), present(c, dtypes[c]).cast("string").alias("value"))
        for c in columns
    ])
    rows = (df.select(F.inline(cells)).where(F.col("value").isNotNull())
              .distinct()
              .groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect())
    out = {c: 0 for c in columns}
    out.update({r["column_name"]: r["n"] for r in rows})
    return out


@figure
def moment_stats(df: DataFrame, columns: Sequence[str]) -> dict:
    """{column: dict(n, mean, min, max, g1)} over present values, one pass.

    Columns are unpivoted and aggregated grouped by column name, so one
    small aggregate serves any number of columns.
    """
    if not columns:
        return {}
    long = long_values(df, columns)
    rows = long.groupBy("column_name").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.min("v").alias("min"),
        F.max("v").alias("max"), F.skewness("v").alias("g1")).collect()
    out = {c: {"n": 0, "mean": None, "min": None, "max": None, "g1": None} for c in columns}
    out.update({r["column_name"]: r.asDict() for r in rows})
    return out


def _adjusted(n: int, g1, lo, hi):
    if n < 3:
        return None
    if lo == hi:
        return 0.0
    if g1 is None:
        return None
    return g1 * (n * (n - 1)) ** 0.5 / (n - 2)


def skewness_values(df: DataFrame, columns: Sequence[str] | None = None) -> dict:
    """{column: adjusted skewness or None} for numeric columns with values."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    ms = moment_stats(df, cols)
    return {c: _adjusted(m["n"], m["g1"], m["min"], m["max"]) for c, m in ms.items() if m["n"] > 0}


def skewness_summary(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """rank, column_name, skewness, abs_skewness; most skewed first, NULLs last."""
    sk = skewness_values(df, columns)
    ordered = sorted(sk.items(), key=lambda kv: (kv[1] is None, -abs(kv[1]) if kv[1] is not None else 0.0, kv[0]))
    rows = [(i + 1, c, s, abs(s) if s is not None else None) for i, (c, s) in enumerate(ordered)]
    return _spark(df).createDataFrame(rows, "rank int, column_name string, skewness double, abs_skewness double")


@figure
def iqr_fences(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> dict:
    """{column: (q1, q3, lower, upper)} from exact interpolated quartiles."""
    qs = collect_quantiles(df, columns, [0.25, 0.75])
    out = {}
    for c in columns:
        if c in qs:
            q1, q3 = qs[c][1]
            out[c] = (q1, q3, q1 - k * (q3 - q1), q3 + k * (q3 - q1))
    return out


def outlier_test(name: str, dtype, lower: float, upper: float):
    """True when the present value lies strictly outside the fences; never NULL."""
    v = present(name, dtype).cast("double")
    return F.coalesce((v < F.lit(lower)) | (v > F.lit(upper)), F.lit(False))


def outlier_summary(df: DataFrame, k: float = 1.5, columns: Sequence[str] | None = None) -> DataFrame:
    """rank, column_name, q1, q3, lower, upper, outliers, outlier_pct."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    fences = iqr_fences(df, cols, k)
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    names = [c for c in cols if c in fences]
    exprs = [F.count(F.lit(1)).alias("__rows")]
    exprs += [F.count_if(outlier_test(c, dtypes[c], fences[c][2], fences[c][3])).alias(f"o{i}")
              for i, c in enumerate(names)]
    vals = _batched_agg(df, exprs)
    n = vals["__rows"]
    stats = [(c, *fences[c], vals[f"o{i}"]) for i, c in enumerate(names)]
    stats.sort(key=lambda r: (-r[5], r[0]))
    rows = [(i + 1, c, q1, q3, lo, hi, o, 100.0 * o / n if n else 0.0)
            for i, (c, q1, q3, lo, hi, o) in enumerate(stats)]
    return _spark(df).createDataFrame(
        rows, "rank int, column_name string, q1 double, q3 double, lower double, upper double, "
              "outliers bigint, outlier_pct double")


def outlier_flag_columns(df: DataFrame, k: float = 1.5, columns: Sequence[str] | None = None):
    """(is_outlier, outlier_count) column expressions with fences fitted on df."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    fences = iqr_fences(df, cols, k)
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    tests = [outlier_test(c, dtypes[c], fences[c][2], fences[c][3]).cast("int") for c in cols if c in fences]
    if not tests:
        return F.lit(False), F.lit(0)
    count = tests[0]
    for t in tests[1:]:
        count = count + t
    return count > 0, count


def outlier_row_flags(df: DataFrame, keep: Sequence[str], k: float = 1.5) -> DataFrame:
    """keep columns plus is_outlier and outlier_count per row."""
    is_out, count = outlier_flag_columns(df, k)
    return df.select(*[col_ref(c) for c in keep], is_out.alias("is_outlier"), count.cast("int").alias("outlier_count"))


@figure
def correlations(df: DataFrame, columns: Sequence[str] | None = None) -> dict:
    """{(a, b): r} for every unordered pair including the diagonal, one pass.

    Each row is unpivoted into one (pair, x, y) row per column pair and a
    single Pearson aggregate runs grouped by pair: the per-row work equals a
    wide aggregate's, but the generated code stays small, and partial
    aggregation leaves one row per pair and task to shuffle.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    if not cols:
        return {}
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    vals = {c: present(c, dtypes[c]).cast("double") for c in cols}
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    cells = F.array(*[F.struct(F.lit(j).alias("pair"), vals[a].alias("x"), vals[b].alias("y"))
                      for j, (a, b) in enumerate(pairs)])
    rows = (df.select(F.inline(cells)).groupBy("pair")
              .agg(pearson(F.col("x"), F.col("y")).alias("r")).collect())
    found = {r["pair"]: r["r"] for r in rows}
    return {p: found.get(j) for j, p in enumerate(pairs)}


def correlation_matrix(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """column_x, column_y, correlation for every ordered pair (long form)."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    rows = []
    if len(cols) >= 2:
        corr = correlations(df, cols)
        for a in cols:
            for b in cols:
                r = corr.get((a, b), corr.get((b, a)))
                rows.append((a, b, r))
    return _spark(df).createDataFrame(rows, "column_x string, column_y string, correlation double")


def correlated_pair_list(df: DataFrame, threshold: float = 0.90, columns: Sequence[str] | None = None) -> list:
    """[(feature_1, feature_2, r)] with |r| >= threshold, strongest first,
    ties by the table positions of feature_1 then feature_2."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    if len(cols) < 2:
        return []
    corr = correlations(df, cols)
    pos = {c: i for i, c in enumerate(cols)}
    pairs = [(a, b, r) for (a, b), r in corr.items() if a != b and r is not None and abs(r) >= threshold]
    pairs.sort(key=lambda t: (-abs(t[2]), pos[t[0]], pos[t[1]]))
    return pairs


def correlated_pairs(df: DataFrame, threshold: float = 0.90, columns: Sequence[str] | None = None) -> DataFrame:
    """rank, feature_1, feature_2, correlation."""
    pairs = correlated_pair_list(df, threshold, columns)
    rows = [(i + 1, a, b, r) for i, (a, b, r) in enumerate(pairs)]
    return _spark(df).createDataFrame(rows, "rank int, feature_1 string, feature_2 string, correlation double")


def preview(df: DataFrame, order_by: str, n: int = 20) -> DataFrame:
    """The first n rows in table order, with rank from 1 (a top-k, not a sort)."""
    top = df.orderBy(col_ref(order_by)).limit(n)
    rank = F.row_number().over(Window.orderBy(col_ref(order_by))).cast("int")
    return top.select(rank.alias("rank"), *[col_ref(c) for c in df.columns])


__all__ = [
    "missing_counts", "missing_summary", "top_missing_columns", "duplicate_counts", "duplicate_row_count",
    "table_overview", "column_catalog", "column_footprint", "unique_value_summary", "moment_stats",
    "skewness_values", "skewness_summary", "iqr_fences", "outlier_test", "outlier_summary",
    "outlier_flag_columns", "outlier_row_flags", "correlations", "correlation_matrix",
    "correlated_pair_list", "correlated_pairs", "preview", "distinct_counts", "shared_figures",
]

"""The numbers behind distribution charts, as small tables.

Histogram bins, box-plot figures, top-k category shares, 2-D point counts,
a repeatable missingness sample, and sketch-based quantiles and distinct
counts for very large inputs. Every result is bounded (bins, k, grid cells)
and computed by aggregates with map-side combining or by top-k operators
that never sort the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.functions.missing import col_ref, is_missing, present, text_present
from tableprep.functions.roles import numeric_columns
from tableprep.functions.stats import collect_quantiles


def _bin_index(v: Column, lo: float, hi: float, nbins: int) -> Column:
    """1-based equal-width bin of v in [lo, hi]; edges lo + i*w belong to the
    upper bin, and hi itself to the last bin."""
    w = (hi - lo) / nbins
    guess = F.least(F.greatest(F.floor((v - F.lit(lo)) / F.lit(w)).cast("int") + 1, F.lit(1)), F.lit(nbins))
    lower = F.lit(lo) + (guess - 1).cast("double") * F.lit(w)
    upper = F.lit(lo) + guess.cast("double") * F.lit(w)
    return (F.when((v < lower) & (guess > 1), guess - 1)
             .when((v >= upper) & (guess < nbins), guess + 1)
             .otherwise(guess))


def histogram(df: DataFrame, column: str, nbins: int = 30) -> DataFrame:
    """bin, lower, upper, count for nbins equal-width bins from min to max.

    Every bin gets a row; with min = max there is one bin; with no present
    values there are no rows.
    """
    dtype = df.schema[column].dataType
    v = present(column, dtype).cast("double")
    spark = df.sparkSession
    st = df.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).collect()[0]
    schema = "bin int, lower double, upper double, count bigint"
    if st["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = st["lo"], st["hi"]
    if lo == hi:
        n = df.where(v.isNotNull()).count()
        return spark.createDataFrame([(1, lo, hi, n)], schema)
    w = (hi - lo) / nbins
    counts = (df.select(v.alias("v")).where(F.col("v").isNotNull())
                .groupBy(_bin_index(F.col("v"), lo, hi, nbins).alias("bin")).agg(F.count(F.lit(1)).alias("count")))
    bins = spark.createDataFrame([(i, lo + (i - 1) * w, lo + i * w) for i in range(1, nbins + 1)],
                                 "bin int, lower double, upper double")
    return (bins.join(F.broadcast(counts), "bin", "left")
                .select("bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def box_stats(df: DataFrame, column: str, whisker: float = 1.5) -> DataFrame:
    """n, q1, median, q3, lower_whisker, upper_whisker, beyond."""
    dtype = df.schema[column].dataType
    spark = df.sparkSession
    schema = ("n bigint, q1 double, median double, q3 double, lower_whisker double, "
              "upper_whisker double, beyond bigint")
    qs = collect_quantiles(df, [column], [0.25, 0.5, 0.75])
    if column not in qs:
        return spark.createDataFrame([(0, None, None, None, None, None, None)], schema)
    n, (q1, med, q3) = qs[column]
    lo_f, hi_f = q1 - whisker * (q3 - q1), q3 + whisker * (q3 - q1)
    v = present(column, dtype).cast("double")
    row = df.agg(F.min(F.when(v >= lo_f, v)).alias("lw"), F.max(F.when(v <= hi_f, v)).alias("uw"),
                 F.count_if((v < lo_f) | (v > hi_f)).alias("beyond")).collect()[0]
    return spark.createDataFrame([(n, q1, med, q3, row["lw"], row["uw"], row["beyond"])], schema)


def top_values(df: DataFrame, value: Column, k: int) -> tuple[list, int, int]:
    """([(value, count)] of the k most frequent, total rows, number of categories).

    NULL is a category of its own and sorts after every value on ties. The
    value counts are one shuffle with map-side combining; the top k is taken
    with a bounded top-k, not a sort of all categories.
    """
    counts = df.select(value.alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.desc("count"), F.col("value").asc_nulls_last()).limit(k).collect()
    tot = counts.agg(F.sum("count").alias("rows"), F.count(F.lit(1)).alias("cats")).collect()[0]
    return [(r["value"], r["count"]) for r in top], (tot["rows"] or 0), (tot["cats"] or 0)


def category_share(df: DataFrame, column: str, top_n: int = 10) -> DataFrame:
    """rank, value, is_other, count: the top_n categories plus one 'Other' row
    summing the rest when there are more."""
    top, rows, cats = top_values(df, col_ref(column), top_n)
    out = [(i + 1, v, False, c) for i, (v, c) in enumerate(top)]
    if cats > top_n:
        out.append((top_n + 1, "Other", True, rows - sum(c for _, c in top)))
    return df.sparkSession.createDataFrame(out, "rank int, value string, is_other boolean, count bigint")


def value_distribution(df: DataFrame, column: str, top_n: int = 25, text_tokens: bool = True) -> DataFrame:
    """rank, value, count of the top_n raw values; missing cells are one NULL
    category (NULL or, for uploaded text, a missing-value token)."""
    c = col_ref(column)
    value = text_present(c) if text_tokens else c
    top, _, _ = top_values(df, value, top_n)
    return df.sparkSession.createDataFrame([(i + 1, v, n) for i, (v, n) in enumerate(top)],
                                           "rank int, value string, count bigint")


def scatter_density(df: DataFrame, x: str, y: str, color: str | None = None, bins: int = 50) -> DataFrame:
    """color, x_bin, y_bin, count over rows where x and y are present.

    bin = 1 + floor(bins * (v - lo) / (hi - lo)), capped at bins; bin 1 when
    hi = lo. Only cells with points get a row.
    """
    xv = present(x, df.schema[x].dataType).cast("double")
    yv = present(y, df.schema[y].dataType).cast("double")
    pts = df.select(xv.alias("_x"), yv.alias("_y"), *([col_ref(color)] if color else [])) \
            .where(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    st = pts.agg(F.min("_x").alias("xl"), F.max("_x").alias("xh"), F.min("_y").alias("yl"), F.max("_y").alias("yh")).collect()[0]

    def bin_of(v: Column, lo, hi) -> Column:
        if lo is None or lo == hi:
            return F.lit(1)
        return F.least(F.floor(F.lit(float(bins)) * (v - F.lit(lo)) / F.lit(hi - lo)).cast("int") + 1, F.lit(bins))

    keys = ([col_ref(color)] if color else []) + [bin_of(F.col("_x"), st["xl"], st["xh"]).alias("x_bin"),
                                                  bin_of(F.col("_y"), st["yl"], st["yh"]).alias("y_bin")]
    return pts.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def missingness_sample(df: DataFrame, keep: str, n: int = 300, seed: int = 42) -> DataFrame:
    """keep column plus missing_<column> (1 when NULL or NaN) for min(n, rows)
    rows drawn with equal chance by a fixed seed.

    Every row has a key, a hash of the seed, its values and its number among its
    copies, and the n smallest keys are kept by a bounded top-k. So the sample
    depends on the rows alone, not on how they are stored or read.
    """
    flags = {f"missing_{f.name}": is_missing(f.name, f.dataType).cast("int") for f in df.schema.fields}
    rows = df.select(col_ref(keep), *[flag.alias(name) for name, flag in flags.items()], F.xxhash64(*[col_ref(c) for c in df.columns]).alias("_row"))
    copies = rows.groupBy(*[col_ref(c) for c in rows.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    keyed = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).withColumn("_key", F.xxhash64(F.lit(seed), "_row", "_copy"))
    return keyed.orderBy("_key", "_row", "_copy").limit(n).select(col_ref(keep), *[col_ref(name) for name in flags])


def approx_quantiles(df: DataFrame, columns: Sequence[str] | None = None,
                     probs: Sequence[float] = (0.25, 0.5, 0.75), accuracy: int = 10000) -> DataFrame:
    """column_name, n, q_min, q25, q50, q75, q_max from one sketch pass.

    Each quantile is a present value within n / accuracy ranks of its target
    (a fixed-size sketch per column); min and max are exact.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    exprs = []
    for i, c in enumerate(cols):
        v = present(c, dtypes[c]).cast("double")
        exprs += [F.count(v).alias(f"n{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"),
                  F.percentile_approx(v, list(probs), accuracy).alias(f"q{i}")]
    row = df.agg(*exprs).collect()[0] if exprs else None
    rows = []
    for i, c in enumerate(cols):
        if row[f"n{i}"]:
            q = row[f"q{i}"]
            rows.append((c, row[f"n{i}"], row[f"lo{i}"], q[0], q[1], q[2], row[f"hi{i}"]))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, n bigint, q_min double, q25 double, q50 double, q75 double, q_max double")


def approx_distinct(df: DataFrame, columns: Sequence[str], value_of=None, rsd: float = 0.01,
                    exact_below: int = 200) -> DataFrame:
    """column_name, approx_distinct: HyperLogLog++ counts of present values.

    The cells are unpivoted and one sketch runs per column name, so the
    aggregate stays a single sketch whatever the column count. Sketches
    merge by register maximum, so the result does not depend on
    partitioning. Columns whose estimate is small are recounted exactly in a
    second pass whose shuffle is bounded by that small cardinality.
    """
    value_of = value_of or (lambda c: col_ref(c))
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), value_of(c).cast("string").alias("value"))
                      for c in columns])
    long = df.select(F.inline(cells))
    rows = long.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).alias("d")).collect()
    est = {c: 0 for c in columns}
    est.update({r["column_name"]: r["d"] for r in rows})
    small = [c for c in columns if est[c] <= exact_below]
    if small:
        exact = (long.where(F.col("column_name").isin(small) & F.col("value").isNotNull()).distinct()
                     .groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect())
        counts = {c: 0 for c in small}
        counts.update({r["column_name"]: r["n"] for r in exact})
        est.update(counts)
    return df.sparkSession.createDataFrame([(c, est[c]) for c in columns], "column_name string, approx_distinct bigint")


__all__ = ["histogram", "box_stats", "top_values", "category_share", "value_distribution",
           "scatter_density", "missingness_sample", "approx_quantiles", "approx_distinct"]

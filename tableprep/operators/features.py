"""Feature building: imputation, scaling, categorical encoding, date parts
and boolean flags, fitted once and applied as one projection.

``fit_features`` learns every statistic with distributed aggregates and
returns a ``FeatureModel``. The model can be saved (scalars as JSON, the
vocabulary as a Parquet table) and loaded to encode new rows without
refitting. Features are all double and named ``num__<col>``,
``cat__<col>`` (label codes), ``cat__<col>_<value>`` (one-hot),
``bool__<col>`` and ``dt__<col>__<part>``, in the blocks num, cat, bool, dt.

The values of all categorical columns are one table (column_name, value, code,
row_count), however many there are: it gives the fill values, and encoding is a
join with it. ``transform`` returns a column per feature; ``transform_long`` a row
per feature without the zeros of one-hot columns, which suits many categories.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableprep.functions.missing import col_ref, present
from tableprep.functions.roles import BOOLEAN, CATEGORICAL, DATETIME, NUMERICAL, role_of
from tableprep.functions.stats import collect_quantiles, modes
from tableprep.session import materialize

NUMERIC_IMPUTATION = ("mean", "median")
CATEGORICAL_ENCODING = ("onehot", "label")
SCALING = ("standard", "minmax", "robust", "none")
DATE_PARTS = ("year", "month", "day", "dayofweek")
# Scales below ten machine epsilons are treated as zero and replaced by 1.
TINY_SCALE = 10 * 2.220446049250313e-16


@dataclass
class FeatureOptions:
    numeric_imputation: str = "median"
    categorical_encoding: str = "onehot"
    scaling: str = "standard"

    def validate(self) -> None:
        if self.numeric_imputation not in NUMERIC_IMPUTATION:
            raise ValueError(f"numeric_imputation must be one of {NUMERIC_IMPUTATION}")
        if self.categorical_encoding not in CATEGORICAL_ENCODING:
            raise ValueError(f"categorical_encoding must be one of {CATEGORICAL_ENCODING}")
        if self.scaling not in SCALING:
            raise ValueError(f"scaling must be one of {SCALING}")


def date_part(c, part: str):
    """Calendar part of a timestamp as double; dayofweek is Monday = 0."""
    if part == "year":
        return F.year(c).cast("double")
    if part == "month":
        return F.month(c).cast("double")
    if part == "day":
        return F.dayofmonth(c).cast("double")
    return F.weekday(c).cast("double")


def datetime_parts(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """keep columns, then dt__<col>__<part> for each column and part (no filling)."""
    parts = [date_part(col_ref(c), p).alias(f"dt__{c}__{p}") for c in columns for p in DATE_PARTS]
    return df.select(*[col_ref(k) for k in keep], *parts)


def learn_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """column_name, value, code, row_count of all present values of text columns.

    Codes number a column's distinct values from 0 in ascending order. Values are
    counted before they are moved, so a frequent one costs a row per task. They are
    written once in sorted order; a small table of how many values of a column
    each sorted partition holds then gives every value its code.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), col_ref(c).cast("string").alias("value")) for c in columns])
    counts = (df.select(F.inline(cells)).where(F.col("value").isNotNull())
                .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count")))
    ordered = counts.orderBy("column_name", "value").withColumn("_at", F.monotonically_increasing_id())
    ordered = materialize(ordered, "vocabulary").withColumn("_part", F.shiftright("_at", 33))
    runs = ordered.groupBy("column_name", "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("column_name").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("column_name", "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return (ordered.join(runs, ["column_name", "_part"])
                   .select("column_name", "value", (F.col("_before") + F.col("_at") - F.col("_first")).alias("code"), "row_count"))


def vocabulary_summary(vocabulary: DataFrame) -> dict:
    """{column: (most frequent value, ties to the smallest; distinct values; rows with a value)}."""
    order = F.struct(-F.col("row_count"), F.col("value"))
    rows = vocabulary.groupBy("column_name").agg(F.min_by("value", order).alias("mode"), F.count(F.lit(1)).alias("size"),
                                                 F.sum("row_count").alias("present")).collect()
    return {r["column_name"]: (r["mode"], r["size"], r["present"]) for r in rows}


@dataclass
class FeatureModel:
    """Fitted statistics of a feature build; ``transform`` applies them."""

    options: FeatureOptions
    numeric: list = field(default_factory=list)      # [column, fill, center, scale]
    categorical: list = field(default_factory=list)  # [column, fill, vocabulary size]
    boolean: list = field(default_factory=list)      # [column, fill]
    datetime: list = field(default_factory=list)     # [column, {part: fill}]
    vocabulary: DataFrame | None = field(default=None, repr=False)  # column_name, value, code

    @property
    def is_onehot(self) -> bool:
        return self.options.categorical_encoding == "onehot"

    @property
    def n_features(self) -> int:
        cats = sum(size for *_, size in self.categorical) if self.is_onehot else len(self.categorical)
        return len(self.numeric) + cats + len(self.boolean) + sum(len(fills) for _, fills in self.datetime)

    def catalog(self, spark: SparkSession) -> DataFrame:
        """position (from 1), feature_name, block, source_column of every feature."""
        rows, firsts, at = [], [], 1

        def add(name: str, block: str, column: str) -> None:
            nonlocal at
            rows.append((at, name, block, column))
            at += 1

        for c, *_ in self.numeric:
            add(f"num__{c}", "num", c)
        for c, _, size in self.categorical:
            if self.is_onehot:
                firsts.append((c, at))
                at += size
            else:
                add(f"cat__{c}", "cat", c)
        for c, _ in self.boolean:
            add(f"bool__{c}", "bool", c)
        for c, fills in self.datetime:
            for p in (p for p in DATE_PARTS if p in fills):
                add(f"dt__{c}__{p}", "dt", c)
        out = spark.createDataFrame(rows, "position bigint, feature_name string, block string, source_column string")
        if firsts:
            first = spark.createDataFrame(firsts, "column_name string, first bigint")
            out = out.unionByName(self.vocabulary.join(first, "column_name").select(
                (F.col("first") + F.col("code")).alias("position"), F.concat(F.lit("cat__"), "column_name", F.lit("_"), "value").alias("feature_name"),
                F.lit("cat").alias("block"), F.col("column_name").alias("source_column")))
        return out

    def feature_names(self) -> list[tuple[str, str, str]]:
        """[(feature_name, block, source_column)] in output order."""
        spark = self.vocabulary.sparkSession if self.vocabulary is not None else SparkSession.active()
        return [tuple(r)[1:] for r in self.catalog(spark).orderBy("position").collect()]

    def output_names(self) -> list[str]:
        """Feature names made unique without regard to case (Spark and Parquet
        resolve names case-insensitively): a later name that differs from an
        earlier one only in case gets a suffix ``~2``, ``~3``, ..."""
        seen: dict = {}
        out = []
        for name, _, _ in self.feature_names():
            n = seen.get(name.lower(), 0) + 1
            seen[name.lower()] = n
            out.append(name if n == 1 else f"{name}~{n}")
        return out

    def _plain(self, df: DataFrame) -> list:
        """[(feature name, expression)] of the numeric block, then of booleans and date parts."""
        dtypes = {f.name: f.dataType for f in df.schema.fields}
        num, rest = [], []
        for c, fill, center, scale in self.numeric:
            v = F.coalesce(present(c, dtypes[c]).cast("double"), F.lit(fill).cast("double"))
            num.append((f"num__{c}", (v - F.lit(center)) / F.lit(scale)))
        for c, fill in self.boolean:
            rest.append((f"bool__{c}", F.coalesce(col_ref(c), F.lit(fill)).cast("double")))
        for c, fills in self.datetime:
            rest += [(f"dt__{c}__{p}", F.coalesce(date_part(col_ref(c), p), F.lit(fills[p]).cast("double")))
                     for p in DATE_PARTS if p in fills]
        return [num, rest]

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """keep columns, then every feature as double; one projection plus one
        join per label-encoded column. Without any usable column the table
        passes through unchanged."""
        if not self.n_features:
            return df
        num, rest = self._plain(df)
        cur, cats = df, []
        if self.is_onehot:
            fills = {c: fill for c, fill, _ in self.categorical}
            cats = [(F.coalesce(col_ref(c), F.lit(fills[c])) == F.lit(name[len(f"cat__{c}_"):])).cast("double")
                    for name, block, c in self.feature_names() if block == "cat"]
        else:
            for i, (c, fill, _) in enumerate(self.categorical):
                codes = self.vocabulary.where(F.col("column_name") == c).select(F.col("value").alias(f"_cv{i}"), F.col("code").alias(f"_cc{i}"))
                cur = cur.join(codes, F.coalesce(col_ref(c), F.lit(fill)) == F.col(f"_cv{i}"), "left")
                cats.append(F.coalesce(F.col(f"_cc{i}").cast("double"), F.lit(-1.0)))
        exprs = [e for _, e in num] + cats + [e for _, e in rest]
        return cur.select(*[col_ref(k) for k in keep], *[e.alias(n) for e, n in zip(exprs, self.output_names())])

    def transform_long(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """keep columns, feature_name and value: one row per row and feature.

        One-hot features that are 0 are left out, so a row has one feature per
        categorical column, or none for a category that the model hasn't seen.
        Without any usable column there are no rows.
        """
        kept = [col_ref(k) for k in keep]
        plain = [F.struct(F.lit(n).alias("feature_name"), e.alias("value")) for block in self._plain(df) for n, e in block]
        out = df.select(*kept, F.inline(F.array(*plain))) if plain else None
        if self.categorical:
            cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.coalesce(col_ref(c), F.lit(fill)).alias("_category"))
                              for c, fill, _ in self.categorical])
            codes = self.vocabulary.select("column_name", F.col("value").alias("_category"), "code")
            coded = df.select(*kept, F.inline(cells)).join(codes, ["column_name", "_category"], "inner" if self.is_onehot else "left")
            name = F.concat(F.lit("cat__"), F.col("column_name"))
            if self.is_onehot:
                coded = coded.select(*kept, F.concat(name, F.lit("_"), "_category").alias("feature_name"), F.lit(1.0).alias("value"))
            else:
                coded = coded.select(*kept, name.alias("feature_name"), F.coalesce(F.col("code").cast("double"), F.lit(-1.0)).alias("value"))
            out = coded if out is None else out.unionByName(coded)
        if out is None:
            return df.select(*kept, F.lit("").alias("feature_name"), F.lit(0.0).alias("value")).limit(0)
        return out

    def save(self, path: str) -> None:
        """Scalars as JSON, the vocabulary as a Parquet table under ``path``."""
        meta = {"options": asdict(self.options), "numeric": self.numeric, "categorical": self.categorical,
                "boolean": self.boolean, "datetime": self.datetime}
        if self.vocabulary is not None:
            self.vocabulary.write.mode("overwrite").parquet(f"{path}/vocabulary")
        SparkSession.active().createDataFrame([(json.dumps(meta, default=str),)], "model string") \
                    .coalesce(1).write.mode("overwrite").text(f"{path}/model")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FeatureModel":
        meta = json.loads(spark.read.text(f"{path}/model").first()[0])
        model = FeatureModel(FeatureOptions(**meta["options"]), meta["numeric"], meta["categorical"], meta["boolean"], meta["datetime"])
        if model.categorical:
            model.vocabulary = spark.read.parquet(f"{path}/vocabulary")
        return model


def fit_features(df: DataFrame, numeric: Sequence[str] = (), categorical: Sequence[str] = (),
                 boolean: Sequence[str] = (), datetime: Sequence[str] = (),
                 options: FeatureOptions | None = None) -> FeatureModel:
    """Fit imputation, scaling, encoders and date-part fills on ``df``.

    Inputs with no present value are left out. Numeric columns are imputed
    (median or mean), then scaled with statistics of the imputed column.
    Categorical and boolean columns are filled with their most frequent
    value (ties to the smallest); date parts with the most frequent part.
    """
    options = options or FeatureOptions()
    options.validate()
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    model = FeatureModel(options)

    # Numeric: fill, then center and scale of the imputed column.
    numeric = list(numeric)
    if options.numeric_imputation == "median":
        qs = collect_quantiles(df, numeric, [0.5])
        fills = {c: qs[c][1][0] for c in numeric if c in qs}
    else:
        row = df.agg(*[F.avg(present(c, dtypes[c]).cast("double")).alias(f"a{i}") for i, c in enumerate(numeric)]).collect()[0] if numeric else {}
        fills = {c: row[f"a{i}"] for i, c in enumerate(numeric) if row[f"a{i}"] is not None}
    kept = [c for c in numeric if c in fills]
    imputed = {c: F.coalesce(present(c, dtypes[c]).cast("double"), F.lit(fills[c])) for c in kept}
    centers = {c: 0.0 for c in kept}
    scales = {c: 1.0 for c in kept}
    if kept and options.scaling in ("standard", "minmax"):
        exprs = []
        for i, c in enumerate(kept):
            if options.scaling == "standard":
                exprs += [F.avg(imputed[c]).alias(f"c{i}"), F.stddev_pop(imputed[c]).alias(f"s{i}")]
            else:
                exprs += [F.min(imputed[c]).alias(f"c{i}"), (F.max(imputed[c]) - F.min(imputed[c])).alias(f"s{i}")]
        row = df.agg(*exprs).collect()[0]
        centers = {c: row[f"c{i}"] for i, c in enumerate(kept)}
        scales = {c: row[f"s{i}"] for i, c in enumerate(kept)}
    elif kept and options.scaling == "robust":
        filled = df.select(*[imputed[c].alias(c) for c in kept])
        qs = collect_quantiles(filled, kept, [0.25, 0.5, 0.75])
        centers = {c: qs[c][1][1] for c in kept}
        scales = {c: qs[c][1][2] - qs[c][1][0] for c in kept}
    for c in kept:
        s = scales[c]
        scale = 1.0 if s is None or (isinstance(s, float) and math.isnan(s)) or abs(s) < TINY_SCALE else s
        model.numeric.append([c, fills[c], centers[c], scale])

    # Categorical columns: fills and codes from one table of counted values.
    if categorical:
        model.vocabulary = learn_vocabulary(df, categorical)
        found = vocabulary_summary(model.vocabulary)
        model.categorical = [[c, *found[c][:2]] for c in categorical if c in found]

    # Boolean columns and date parts: most frequent values, one shuffle.
    bools, dts = list(boolean), list(datetime)
    part_cols = {f"_dt{i}_{j}": (c, p) for i, c in enumerate(dts) for j, p in enumerate(DATE_PARTS)}
    with_parts = df.select(*[col_ref(c) for c in bools],
                           *[date_part(col_ref(c), p).alias(k) for k, (c, p) in part_cols.items()])
    found = modes(with_parts, bools + list(part_cols))
    for c in bools:
        if c in found:
            model.boolean.append([c, found[c][0]])
    for c in dts:
        fills = {p: found[k][0] for k, (cc, p) in part_cols.items() if cc == c and k in found}
        if fills:
            model.datetime.append([c, fills])
    return model


def onehot_array(df: DataFrame, column: str, model: FeatureModel) -> DataFrame:
    """df with ``<column>_filled`` and ``onehot``, an array with one element per
    value of the column's vocabulary: 1.0 at the filled value, else 0.0. A column
    without values gives NULL and an empty array."""
    known = {c: (fill, size) for c, fill, size in model.categorical}
    if column not in known:
        return df.select("*", F.lit(None).cast("string").alias(f"{column}_filled"), F.array().cast("array<double>").alias("onehot"))
    fill, size = known[column]
    codes = model.vocabulary.where(F.col("column_name") == column).select(F.col("value").alias("_value"), F.col("code").cast("int").alias("_code"))
    filled = df.withColumn(f"{column}_filled", F.coalesce(col_ref(column), F.lit(fill)))
    zeros = lambda n: F.array_repeat(F.lit(0.0), n)
    onehot = F.when(F.col("_code").isNull(), zeros(F.lit(size))).otherwise(
        F.concat(zeros(F.col("_code")), F.array(F.lit(1.0)), zeros(F.lit(size - 1) - F.col("_code"))))
    return filled.join(codes, F.col(f"{column}_filled") == F.col("_value"), "left").withColumn("onehot", onehot).drop("_value", "_code")


def inputs_by_role(df: DataFrame, columns: Sequence[str]) -> dict:
    """The given columns that df still has, per role and in the given order;
    columns of other types are no features."""
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    out = {NUMERICAL: [], CATEGORICAL: [], BOOLEAN: [], DATETIME: []}
    for c in columns:
        if c in dtypes and role_of(dtypes[c]) in out:
            out[role_of(dtypes[c])].append(c)
    return out


def category_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """column_name, value, code, row_count after filling NULLs with the mode: the
    vocabulary of each column, its most frequent value counting the gaps too."""
    vocabulary = learn_vocabulary(df, columns)
    rows = df.count()
    fills = [(c, mode, rows - n) for c, (mode, _, n) in vocabulary_summary(vocabulary).items()]
    fills = df.sparkSession.createDataFrame(fills, "column_name string, _mode string, _gaps bigint")
    gaps = F.when(F.col("value") == F.col("_mode"), F.col("_gaps")).otherwise(0)
    return vocabulary.join(fills, "column_name").select("column_name", "value", "code", (F.col("row_count") + gaps).alias("row_count"))


class FeatureBuilder(Estimator):
    """A ``pyspark.ml`` Estimator around ``fit_features``, so the feature build
    can stand in an ML ``Pipeline``; ``fit`` returns a ``FeatureBuilderModel``."""

    def __init__(self, numeric=(), categorical=(), boolean=(), datetime=(), options: FeatureOptions | None = None,
                 keep=()):
        super().__init__()
        self.columns = {"numeric": list(numeric), "categorical": list(categorical), "boolean": list(boolean),
                        "datetime": list(datetime)}
        self.options = options or FeatureOptions()
        self.keep = list(keep)

    def _fit(self, dataset: DataFrame) -> "FeatureBuilderModel":
        fitted = fit_features(dataset, options=self.options, **self.columns)
        return FeatureBuilderModel(fitted, self.keep)


class FeatureBuilderModel(Model):
    """The fitted statistics of a ``FeatureBuilder``; ``transform`` is one
    projection (plus vocabulary joins for label codes)."""

    def __init__(self, fitted: FeatureModel, keep=()):
        super().__init__()
        self.fitted = fitted
        self.keep = list(keep)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.fitted.transform(dataset, keep=self.keep)


__all__ = ["FeatureOptions", "FeatureModel", "fit_features", "datetime_parts", "date_part",
           "learn_vocabulary", "vocabulary_summary", "category_vocabulary", "onehot_array", "inputs_by_role",
           "FeatureBuilder", "FeatureBuilderModel"]

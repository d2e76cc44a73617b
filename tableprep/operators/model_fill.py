"""Fill gaps of a numeric column with values predicted from the other columns.

Rows are dealt into folds by a hash of their key. Each fold has its own linear
model, learned from the other folds only, so no estimate knows the value that it
stands for, and estimates of present values show honestly how good the fills are.

One pass over the rows sums the products of all features per fold; the models are
then solved from matrices whose size depends on the number of features alone. A
model starts from given prior weights and moves away from them as rows are seen,
so even a table with a single known value gets estimates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.missing import col_ref

FOLDS = 5
#: Indicator features per categorical column; its values are hashed to them.
CODES = 16
#: Weight of the prior, in rows' worth of each scaled feature.
PRIOR = 1e-3


@dataclass(frozen=True)
class FeatureSet:
    """Columns to predict from. It serves the rows that have all columns in ``needs``;
    other columns may be missing. ``prior`` gives weights of numeric columns."""

    numeric: Sequence[str]
    categorical: Sequence[str] = ()
    needs: Sequence[str] = ()
    prior: dict[str, float] = field(default_factory=dict)

    def features(self) -> Column:
        """One, then each number with a mark for gaps, then the categories' indicators; NULL where a needed column is missing."""
        values = [F.lit(1.0)]
        for c in self.numeric:
            values += [F.coalesce(finite(c), F.lit(0.0)), finite(c).isNull().cast("double")]
        for c in self.categorical:
            code = F.pmod(F.xxhash64(F.lower(F.trim(col_ref(c)))), F.lit(CODES))
            values += [(code == i).cast("double") for i in range(CODES)]
        enough = F.lit(True)
        for c in self.needs:
            enough = enough & finite(c).isNotNull()
        return F.when(enough, F.array(*values))

    def prior_weights(self) -> np.ndarray:
        start = np.zeros(1 + 2 * len(self.numeric) + CODES * len(self.categorical))
        for i, c in enumerate(self.numeric):
            start[1 + 2 * i] = self.prior.get(c, 0.0)
        return start


def finite(name: str) -> Column:
    """The column as double, NULL when missing, NaN or infinite."""
    value = col_ref(name).cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def _fold(key: str) -> Column:
    return F.pmod(F.xxhash64(col_ref(key)), F.lit(FOLDS)).cast("int")


def _solve(products: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Least-squares weights from the summed products of (features, target)."""
    xx, xy = products[:-1, :-1], products[:-1, -1]
    scale = np.sqrt(np.where(np.diag(xx) > 0, np.diag(xx), 1.0) / max(1.0, products[0, 0]))
    scaled = xx / np.outer(scale, scale) + PRIOR * np.eye(len(start))
    return start + np.linalg.lstsq(scaled, (xy - xx @ start) / scale, rcond=None)[0] / scale


def fit(df: DataFrame, target: str, key: str, sets: Sequence[FeatureSet]) -> list[np.ndarray]:
    """Weights per feature set, one row per fold; an empty list when no row has a target.
    Rows that share a key share a fold."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            fold, y = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for s in range(batch.num_columns - 2):
                x = batch.column(2 + s)
                has = x.is_valid().to_numpy(zero_copy_only=False)
                if has.any():
                    rows = np.column_stack([x.drop_null().flatten().to_numpy().reshape(int(has.sum()), -1), y[has]])
                    for f in np.unique(fold[has]).tolist():
                        mine = rows[fold[has] == f]
                        sums[s, f] = sums.get((s, f), 0) + mine.T @ mine
        for (s, f), total in sums.items():
            n = total.size
            yield pa.record_batch([pa.array(np.full(n, s, np.int32)), pa.array(np.full(n, f, np.int32)),
                                   pa.array(np.arange(n, dtype=np.int32)), pa.array(total.ravel())], names=["s", "fold", "place", "total"])

    known = df.where(finite(target).isNotNull()).select(
        _fold(key).alias("fold"), finite(target).alias("y"), *[s.features().alias(f"x{i}") for i, s in enumerate(sets)])
    totals = known.mapInArrow(multiply, "s int, fold int, place int, total double").groupBy("s", "fold", "place").agg(F.sum("total").alias("total"))
    starts = [s.prior_weights() for s in sets]
    products = [np.zeros((FOLDS, (len(w) + 1) ** 2)) for w in starts]
    rows = totals.collect()
    if not rows:
        return []
    for row in rows:
        products[row["s"]][row["fold"], row["place"]] = row["total"]
    return [np.stack([_solve(np.delete(p, f, axis=0).sum(0).reshape(len(w) + 1, -1), w) for f in range(FOLDS)])
            for p, w in zip(products, starts)]


def estimate(key: str, sets: Sequence[FeatureSet], weights: Sequence[np.ndarray]) -> Column:
    """The prediction for each row, from the first feature set that serves it.
    New rows may be estimated too: every model is sound for a row it never saw."""
    guesses = []
    for features, own in zip(sets, weights):
        table = F.array(*[F.array(*[F.lit(float(w)) for w in fold]) for fold in own])
        products = F.zip_with(features.features(), table[_fold(key)], lambda x, w: x * w)
        guesses.append(F.aggregate(products, F.lit(0.0), lambda total, x: total + x))
    return F.coalesce(*guesses)


def save(spark: SparkSession, weights: Sequence[np.ndarray], path: str) -> None:
    """Keep the learned weights as a small table."""
    rows = [(s, f, [float(w) for w in fold]) for s, own in enumerate(weights) for f, fold in enumerate(own)]
    spark.createDataFrame(rows, "feature_set int, fold int, weights array<double>").coalesce(1).write.parquet(path)


def load(spark: SparkSession, path: str) -> list[np.ndarray]:
    """The weights that ``save`` kept."""
    rows = sorted(spark.read.parquet(path).collect())
    return [np.array([r["weights"] for r in rows if r["feature_set"] == s]) for s in sorted({r["feature_set"] for r in rows})]

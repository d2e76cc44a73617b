"""Cleaning steps: fills, directional fills, row and column drops, duplicate
and outlier removal, and greedy removal of correlated columns.

Every step returns ``(DataFrame, details)``. Statistics are fitted with one
distributed aggregate and applied as a lazy projection or filter, so a chain
of steps stays one plan until an action runs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableprep.functions.missing import col_ref, is_missing, present
from tableprep.functions.roles import NUMERICAL, role_of
from tableprep.functions.stats import collect_quantiles, modes
from tableprep.operators import profile
from tableprep.session import materialize

STRATEGIES = ("mean", "median", "mode", "forward_fill", "backward_fill", "drop_rows", "drop_columns")


def _targets(df: DataFrame, columns: Sequence[str] | None) -> list[str]:
    """None or an empty list means every column."""
    if not columns:
        return list(df.columns)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return list(columns)


def _replace(df: DataFrame, new: dict) -> DataFrame:
    """Replace some columns by expressions, keeping column order."""
    return df.select(*[new[c].alias(c) if c in new else col_ref(c) for c in df.columns])


def _numeric_targets(df: DataFrame, cols: Sequence[str]) -> tuple[list[str], list[str]]:
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    ok = [c for c in cols if role_of(dtypes[c]) == NUMERICAL]
    return ok, [c for c in cols if c not in ok]


def fill_mean(df: DataFrame, columns: Sequence[str] | None = None):
    """Fill numeric gaps (NULL or NaN) with the column mean, as double."""
    cols, skipped = _numeric_targets(df, _targets(df, columns))
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    fills = {}
    if cols:
        row = df.agg(*[F.avg(present(c, dtypes[c]).cast("double")).alias(f"a{i}") for i, c in enumerate(cols)]).collect()[0]
        fills = {c: row[f"a{i}"] for i, c in enumerate(cols)}
    new = {c: F.coalesce(present(c, dtypes[c]).cast("double"), F.lit(fills[c]).cast("double")) for c in cols}
    return _replace(df, new), {"strategy": "mean", "applied": bool(cols), "fills": fills, "skipped": skipped}


def fill_median(df: DataFrame, columns: Sequence[str] | None = None):
    """Fill numeric gaps with the interpolated median, as double."""
    cols, skipped = _numeric_targets(df, _targets(df, columns))
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    qs = collect_quantiles(df, cols, [0.5])
    fills = {c: (qs[c][1][0] if c in qs else None) for c in cols}
    new = {c: F.coalesce(present(c, dtypes[c]).cast("double"), F.lit(fills[c]).cast("double")) for c in cols}
    return _replace(df, new), {"strategy": "median", "applied": bool(cols), "fills": fills, "skipped": skipped}


def fill_mode(df: DataFrame, columns: Sequence[str] | None = None):
    """Fill gaps of any type with the most frequent value (ties: smallest)."""
    cols = _targets(df, columns)
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    found = modes(df, cols)
    new = {c: F.coalesce(present(c, dtypes[c]), F.lit(found[c][0]).cast(dtypes[c])) for c in cols if c in found}
    fills = {c: found[c][0] for c in found}
    return _replace(df, new), {"strategy": "mode", "applied": bool(new), "fills": fills, "skipped": []}


def fill_directional(df: DataFrame, columns: Sequence[str] | None, order_by: str | Sequence[str],
                     backward: bool = False, rows_per_bucket: int = 1_000_000):
    """Carry the last (or, backward, the next) present value over gaps, in
    ``order_by`` order (one column or several), without a distance limit.

    Rows that tie on ``order_by`` must be identical copies. Plan, with no
    single-task window over the table:

    1. collapse copies to one row per key (map-side combined, so a key with
       a third of all rows costs one row);
    2. cut the keys, whatever their type, into ranges of about equally many rows
       and write them in order;
    3. fill inside each range with a running window, and carry each range's last
       present value into the following ones through a window over one row per
       range;
    4. join the filled values back to every row by key.
    """
    keys = [order_by] if isinstance(order_by, str) else list(order_by)
    cols = [c for c in _targets(df, columns) if c not in keys]
    details = {"strategy": "backward_fill" if backward else "forward_fill", "applied": bool(cols), "columns": cols, "order_by": keys}
    if not cols:
        return df, details
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    ids, values = [f"_k{i}" for i in range(len(keys))], [f"_v{i}" for i in range(len(cols))]
    keyed = df.groupBy(*[col_ref(k).alias(i) for k, i in zip(keys, ids)]).agg(
        *[F.max(present(c, dtypes[c])).alias(v) for c, v in zip(cols, values)])
    ranges = max(1, math.ceil(df.count() / rows_per_bucket))
    order = [F.col(i).desc_nulls_last() if backward else F.col(i).asc_nulls_first() for i in ids]
    ordered = keyed.repartitionByRange(ranges, *order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    ordered = materialize(ordered, "fill-order").withColumn("_bucket", F.shiftright("_at", 33))

    running = Window.partitionBy("_bucket").orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = ordered.select(*ids, "_bucket", *[F.last(v, ignorenulls=True).over(running).alias(v) for v in values])
    lasts = ordered.groupBy("_bucket").agg(*[F.max_by(v, F.when(F.col(v).isNotNull(), F.col("_at"))).alias(v) for v in values])
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = lasts.select("_bucket", *[F.last(v, ignorenulls=True).over(earlier).alias(f"_c{v}") for v in values])
    # One row per range, so always small enough to broadcast.
    filled = inner.join(F.broadcast(carry), "_bucket").select(*ids, *[F.coalesce(v, f"_c{v}").alias(v) for v in values])
    same = [col_ref(k).eqNullSafe(F.col(i)) for k, i in zip(keys, ids)]
    joined = df.join(filled, reduce(and_, same), "left")
    new = {c: F.col(v).cast(dtypes[c]) for c, v in zip(cols, values)}
    return joined.select(*[new[c].alias(c) if c in new else df[c] for c in df.columns]), details


def fill_forward(df: DataFrame, columns: Sequence[str] | None, order_by: str | Sequence[str], **kw):
    return fill_directional(df, columns, order_by, backward=False, **kw)


def fill_backward(df: DataFrame, columns: Sequence[str] | None, order_by: str | Sequence[str], **kw):
    return fill_directional(df, columns, order_by, backward=True, **kw)


def drop_missing_rows(df: DataFrame, columns: Sequence[str] | None = None):
    """Drop rows with a gap (NULL or NaN) in any target column."""
    cols = _targets(df, columns)
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~is_missing(c, dtypes[c])
    return df.where(cond), {"strategy": "drop_rows", "applied": True, "columns": cols}


def missing_column_report(df: DataFrame, columns: Sequence[str] | None = None) -> list:
    """[(column, missing_count, dropped)] for the target columns."""
    cols = _targets(df, columns)
    _, counts = profile.missing_counts(df.select(*[col_ref(c) for c in cols]))
    return [(c, counts[c], counts[c] >= 1) for c in cols]


def drop_missing_columns(df: DataFrame, columns: Sequence[str] | None = None):
    """Drop each target column with at least one gap."""
    report = missing_column_report(df, columns)
    dropped = [c for c, _, d in report if d]
    out = df.select(*[col_ref(c) for c in df.columns if c not in dropped])
    return out, {"strategy": "drop_columns", "applied": True, "dropped": dropped, "report": report}


def apply_missing_strategy(df: DataFrame, strategy: str, columns: Sequence[str] | None = None,
                           order_by: str | Sequence[str] | None = None):
    """Dispatch one of the missing-value strategies by name."""
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}; expected one of {STRATEGIES}")
    if strategy == "mean":
        return fill_mean(df, columns)
    if strategy == "median":
        return fill_median(df, columns)
    if strategy == "mode":
        return fill_mode(df, columns)
    if strategy in ("forward_fill", "backward_fill"):
        if order_by is None:
            raise ValueError("directional fills need an order_by column")
        return fill_directional(df, columns, order_by, backward=strategy == "backward_fill")
    if strategy == "drop_rows":
        return drop_missing_rows(df, columns)
    return drop_missing_columns(df, columns)


def drop_duplicates(df: DataFrame, row_id: str | None = None):
    """Keep one row of each set of fully equal rows.

    With ``row_id`` the comparison ignores that column and keeps the row with
    the smallest id (the first in table order).
    """
    if row_id is None:
        return df.dropDuplicates(), {"action": "drop_duplicates"}
    others = [c for c in df.columns if c != row_id]
    kept = df.groupBy(*[col_ref(c) for c in others]).agg(F.min(col_ref(row_id)).alias(row_id))
    return kept.select(*[col_ref(c) for c in df.columns]), {"action": "drop_duplicates", "row_id": row_id}


def drop_outliers(df: DataFrame, columns: Sequence[str], k: float = 1.5, mode: str = "any"):
    """Drop rows outside the IQR fences, fitted once on the input.

    mode 'any': drop a row when any chosen column is an outlier. mode 'all':
    drop it only when every chosen column (with values) is an outlier; a gap
    in any of them keeps the row. An empty column list is a no-op.
    """
    if mode not in ("any", "all"):
        raise ValueError(f"mode must be 'any' or 'all', not {mode!r}")
    cols, _ = _numeric_targets(df, list(columns or []))
    details = {"action": "drop_outliers", "mode": mode, "multiplier": k, "columns": cols}
    if not cols:
        return df, dict(details, fences={})
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    fences = profile.iqr_fences(df, cols, k)
    used = [c for c in cols if c in fences]
    if not used:
        return df, dict(details, fences={})
    tests = [profile.outlier_test(c, dtypes[c], fences[c][2], fences[c][3]) for c in used]
    cond = tests[0]
    for t in tests[1:]:
        cond = (cond | t) if mode == "any" else (cond & t)
    return df.where(~cond), dict(details, fences={c: fences[c] for c in used})


def drop_correlated(df: DataFrame, columns: Sequence[str] | None = None, threshold: float = 0.90):
    """Walk correlated pairs strongest first; drop feature_2 when both remain.

    So with A~B then B~C only B goes. The pair list is bounded by the square
    of the column count, so the walk runs on the driver.
    """
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    cols = [c for c in (columns or df.columns) if role_of(dtypes[c]) == NUMERICAL]
    pairs = profile.correlated_pair_list(df, threshold, cols)
    dropped: list[str] = []
    for a, b, _ in pairs:
        if a not in dropped and b not in dropped:
            dropped.append(b)
    out = df.select(*[col_ref(c) for c in df.columns if c not in dropped])
    return out, {"action": "drop_correlated", "threshold": threshold, "dropped": dropped,
                 "pairs": pairs, "columns": cols}


__all__ = [
    "fill_mean", "fill_median", "fill_mode", "fill_directional", "fill_forward", "fill_backward",
    "drop_missing_rows", "drop_missing_columns", "missing_column_report", "apply_missing_strategy",
    "drop_duplicates", "drop_outliers", "drop_correlated", "STRATEGIES",
]

"""Statistics that Spark's obvious built-ins get wrong or cannot scale.

* ``exact_quantiles``: linearly interpolated quantiles (position (n-1)p of the
  sorted values) without holding every distinct value in one buffer. A
  ``percentile_approx`` sketch brackets each target rank, ties at the bracket
  edges are counted instead of sorted, and only the few values strictly
  inside the bracket are ranked. Works per group, so a hot group is never
  sorted whole.
* ``modes``: the most frequent present value of many columns, ties to the
  smallest, in one shuffle through grouping sets.
* ``pearson``: correlation that is NULL, not an error, for constant columns.
* ``adjusted_skewness``: the bias-adjusted Fisher-Pearson coefficient.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprep.functions.missing import col_ref, present
from tableprep.session import materialize

# Rank error of the bracketing sketch is about n / ACCURACY (rounded up, and
# doubled when partial sketches merge). Brackets reach BRACKET / ACCURACY
# of n on each side of the target, which covers that error plus the one-rank
# difference between rank conventions once a group has SMALL_GROUP values.
# Groups of at most SMALL_GROUP values take Spark's exact ``percentile`` (one
# hash map of at most SMALL_GROUP values per group) instead.
ACCURACY = 10000
BRACKET = 5.0
SMALL_GROUP = 1_000_000


def long_values(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Unpivot numeric columns into (by..., column_name, v) rows of present doubles."""
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), present(c, dtypes[c]).cast("double").alias("v"))
        for c in columns
    ])
    return (df.select(*[col_ref(b) for b in by], F.inline(cells))
              .where(F.col("v").isNotNull() & ~F.isnan("v")))


def quantiles_long(long: DataFrame, keys: Sequence[str], probs: Sequence[float],
                   names: Sequence[str], value: str = "v", counts: DataFrame | None = None) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per ``keys`` group.

    Returns keys, ``n`` (present values) and one double column per name.
    Groups without values give no row. ``counts`` (keys and ``n`` of each group)
    saves a pass over the values where they are known.
    """
    keys = list(keys)
    k = len(probs)
    delta = BRACKET / ACCURACY
    pcts = [max(0.0, p - delta) for p in probs] + [min(1.0, p + delta) for p in probs]
    v = F.col(value)

    def whole(values: DataFrame) -> DataFrame:
        found = values.groupBy(*keys).agg(F.count(v).alias("n"), F.percentile(v, [float(p) for p in probs]).alias("_qs"))
        return found.select(*keys, "n", *[F.col("_qs")[i].alias(name) for i, name in enumerate(names)])

    if counts is None:
        counts = long.groupBy(*keys).agg(F.count(v).alias("n"))
    large = counts.where(F.col("n") > SMALL_GROUP).select(*keys)
    large = materialize(large, "large-groups")
    if large.isEmpty():
        return whole(long)
    # One row per SMALL_GROUP values at most, so small enough to broadcast.
    small, long = long.join(F.broadcast(large), keys, "left_anti"), long.join(F.broadcast(large), keys, "left_semi")

    stats = long.groupBy(*keys).agg(
        F.count(v).alias("_n"),
        F.percentile_approx(v, pcts, ACCURACY).alias("_approx"),
    )
    targets = stats.select(
        *keys, "_n",
        F.posexplode(F.array(*[
            F.struct(F.lit(float(p)).alias("p"),
                     F.col("_approx")[i].alias("lo"),
                     F.col("_approx")[k + i].alias("hi"))
            for i, p in enumerate(probs)
        ])).alias("_idx", "_t"),
    ).select(*keys, "_n", "_idx", "_t.p", "_t.lo", "_t.hi")
    pos = (F.col("_n") - 1).cast("double") * F.col("p")
    targets = (targets
               .withColumn("_r0", F.floor(pos).cast("long"))
               .withColumn("_r1", F.ceil(pos).cast("long"))
               .withColumn("_frac", pos - F.floor(pos)))
    targets = materialize(targets, "quantile-targets")

    j = long.select(*keys, v.alias("_v")).join(F.broadcast(targets), on=keys)
    lo, hi, x = F.col("lo"), F.col("hi"), F.col("_v")
    inside = (x > lo) & (x < hi)
    gkeys = keys + ["_idx"]

    counts = j.groupBy(*gkeys).agg(
        F.count_if(x < lo).alias("_below"),
        F.count_if(x == lo).alias("_eq_lo"),
        F.count_if((x == hi) & (hi != lo)).alias("_eq_hi"),
        F.count_if(inside).alias("_mid_n"),
    )
    t = targets.join(counts, on=gkeys)
    t = (t.withColumn("_m0", F.col("_r0") - F.col("_below") - F.col("_eq_lo"))
          .withColumn("_m1", F.col("_r1") - F.col("_below") - F.col("_eq_lo")))

    mid = j.where(inside).select(*gkeys, x)
    mid = mid.withColumn("_rn", F.row_number().over(Window.partitionBy(*gkeys).orderBy(x)) - 1)
    needed = t.select(*gkeys, "_m0", "_m1")
    picked = (mid.join(needed, on=gkeys)
                 .where((F.col("_rn") == F.col("_m0")) | (F.col("_rn") == F.col("_m1")))
                 .groupBy(*gkeys)
                 .agg(F.max(F.when(F.col("_rn") == F.col("_m0"), x)).alias("_mv0"),
                      F.max(F.when(F.col("_rn") == F.col("_m1"), x)).alias("_mv1")))
    t = t.join(picked, on=gkeys, how="left")

    def value_at(r: str, m: str, mv: str) -> Column:
        rr, mm = F.col(r), F.col(m)
        return (F.when(rr < F.col("_below"), F.lit(None).cast("double"))
                 .when(rr < F.col("_below") + F.col("_eq_lo"), lo)
                 .when(mm < F.col("_mid_n"), F.col(mv))
                 .when(mm - F.col("_mid_n") < F.col("_eq_hi"), hi))

    v0 = value_at("_r0", "_m0", "_mv0")
    v1 = value_at("_r1", "_m1", "_mv1")
    q = F.when(F.col("_frac") == 0, v0).otherwise(v0 + F.col("_frac") * (v1 - v0))
    t = t.select(*keys, "_n", "_idx", q.alias("_q"))
    out = t.groupBy(*keys).agg(
        F.max("_n").alias("n"),
        *[F.max(F.when(F.col("_idx") == i, F.col("_q"))).alias(name) for i, name in enumerate(names)],
    )
    return whole(small).unionByName(out)


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                    names: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles of several numeric columns: (by..., column_name, n, names...)."""
    long = long_values(df, columns, by)
    return quantiles_long(long, list(by) + ["column_name"], probs, names)


def collect_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> dict:
    """{column: (n, [q for each prob])} for columns with at least one present value."""
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    wide = df.select(*[present(c, dtypes[c]).cast("double").alias(f"v{i}") for i, c in enumerate(columns)])
    counts = wide.agg(*[F.count(v).alias(v) for v in wide.columns]).first() if columns else []
    known = {c: n for c, n in zip(columns, counts) if n}
    out = {}
    large = [c for c in known if known[c] > SMALL_GROUP]
    if large:
        found = _wide_quantiles(wide, {f"v{columns.index(c)}": known[c] for c in large}, probs)
        out = {c: (known[c], found[f"v{columns.index(c)}"]) for c in large}
    # Spark's exact percentile for short columns, and for those whose bracket missed
    # a rank (outside the sketch's guarantee).
    rest = [c for c in known if c not in out or any(q is None for q in out[c][1])]
    if rest:
        rows = long_values(df, rest).groupBy("column_name").agg(F.percentile("v", [float(p) for p in probs]).alias("qs")).collect()
        out.update({r["column_name"]: (known[r["column_name"]], list(r["qs"])) for r in rows})
    return out


def _wide_quantiles(wide: DataFrame, counts: dict, probs: Sequence[float]) -> dict:
    """{column: [q for each prob]} by the brackets of ``quantiles_long``, for columns of
    doubles with ``counts`` values. One row of sketches and one of counts serve all
    columns, so no cell is copied but the few inside a bracket. A quantile whose
    bracket missed its rank is None."""
    delta, k = BRACKET / ACCURACY, len(probs)
    edges = [max(0.0, p - delta) for p in probs] + [min(1.0, p + delta) for p in probs]
    sketch = wide.agg(*[F.percentile_approx(v, edges, ACCURACY).alias(v) for v in counts]).first()
    brackets = [(v, sketch[v][i], sketch[v][k + i]) for v in counts for i in range(k)]
    inside = [(F.col(v) > lo) & (F.col(v) < hi) for v, lo, hi in brackets]
    sums = []
    for j, (v, lo, hi) in enumerate(brackets):
        sums += [F.count_if(F.col(v) < lo), F.count_if(F.col(v) == lo), F.count_if((F.col(v) == hi) & F.lit(hi != lo)), F.count_if(inside[j])]
    sums = list(wide.agg(*[x.alias(f"s{j}") for j, x in enumerate(sums)]).first())

    ranks, wanted = [], []
    for j, (v, _, _) in enumerate(brackets):
        at = (counts[v] - 1) * float(probs[j % k])
        below, at_lo, _, between = sums[4 * j:4 * j + 4]
        ranks.append((at, [math.floor(at), math.ceil(at)]))
        wanted += [(F.col("bracket") == j) & (F.col("rank") == r - below - at_lo)
                   for r in set(ranks[j][1]) if 0 <= r - below - at_lo < between]
    middle = {}
    if wanted:
        cells = F.array(*[F.struct(F.lit(j).alias("bracket"), F.when(x, F.col(brackets[j][0])).alias("v")) for j, x in enumerate(inside)])
        few = wide.where(reduce(or_, inside)).select(F.inline(cells)).where("v is not null")
        order = F.row_number().over(Window.partitionBy("bracket").orderBy("v")) - 1
        middle = {(r["bracket"], r["rank"]): r["v"] for r in few.withColumn("rank", order).where(reduce(or_, wanted)).collect()}

    def value_at(j: int, rank: int) -> float | None:
        _, lo, hi = brackets[j]
        below, at_lo, at_hi, between = sums[4 * j:4 * j + 4]
        rank -= below
        if rank < 0 or rank >= at_lo + between + at_hi:
            return None
        return lo if rank < at_lo else hi if rank >= at_lo + between else middle[j, rank - at_lo]

    out = {v: [] for v in counts}
    for j, (v, _, _) in enumerate(brackets):
        at, (first, last) = ranks[j]
        a, b = value_at(j, first), value_at(j, last)
        out[v].append(None if a is None or b is None else a if first == last else a + (at - first) * (b - a))
    return out


def modes(df: DataFrame, columns: Sequence[str]) -> dict:
    """{column: (mode, count)} of present values; ties go to the smallest value.

    One Expand plus one shuffle for all columns (grouping sets), partial
    aggregation before the shuffle, so a hot value costs nothing extra.
    Columns without a present value are absent from the result.
    """
    if not columns:
        return {}
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    aliases = [f"c{i}" for i in range(len(columns))]
    base = df.select(*[present(c, dtypes[c]).alias(a) for c, a in zip(columns, aliases)])
    k = len(columns)
    grouped = (base.groupingSets([[a] for a in aliases], *aliases)
                   .agg(F.count(F.lit(1)).alias("_n"), F.grouping_id().alias("_gid")))
    aggs = []
    for i, a in enumerate(aliases):
        gid = (1 << k) - 1 - (1 << (k - 1 - i))
        mine = (F.col("_gid") == gid) & F.col(a).isNotNull()
        aggs.append(F.min_by(F.col(a), F.when(mine, F.struct((-F.col("_n")).alias("n"), F.col(a).alias("v")))).alias(f"m{i}"))
        aggs.append(F.max(F.when(mine, F.col("_n"))).alias(f"n{i}"))
    row = grouped.agg(*aggs).collect()[0]
    out = {}
    for i, c in enumerate(columns):
        if row[f"n{i}"] is not None:
            out[c] = (row[f"m{i}"], row[f"n{i}"])
    return out


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are present; NULL if constant."""
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    return F.when((sxx > 0) & (syy > 0), F.try_divide(sxy, F.sqrt(sxx * syy)))


def adjusted_skewness(n: Column, g1: Column, lo: Column, hi: Column) -> Column:
    """sqrt(n(n-1))/(n-2) * g1; NULL when n < 3, 0 when every value is equal."""
    nd = n.cast("double")
    return (F.when(n < 3, F.lit(None).cast("double"))
             .when(lo == hi, F.lit(0.0))
             .otherwise(g1 * F.sqrt(nd * (nd - 1)) / (nd - 2)))

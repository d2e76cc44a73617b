import numpy as np
import pandas as pd
import pytest

from tableprep.operators import clean, profile


def _rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy(*cols[:1]).collect()]


@pytest.mark.parametrize("rows_per_bucket", [1, 2, 3, 1000])
def test_directional_fills_match_a_global_fill(spark, rows_per_bucket):
    # Gaps at both ends, a whole bucket without values, NaN beside NULL,
    # and a key repeated as identical copies.
    ids = list(range(1, 21)) + [7, 7, 7]
    vals = {1: None, 2: None, 3: 1.5, 4: None, 5: float("nan"), 6: None, 7: None, 8: None, 9: 4.0, 10: None,
            11: 2.0, 12: None, 13: None, 14: None, 15: 8.0, 16: None, 17: None, 18: 9.0, 19: None, 20: None}
    df = spark.createDataFrame([(i, vals[i], (vals[i] or 0.0) * 2 if i % 3 else None) for i in ids],
                               "id bigint, a double, b double").repartition(4)
    pdf = pd.DataFrame([(i, vals[i], (vals[i] or 0.0) * 2 if i % 3 else None) for i in ids],
                       columns=["id", "a", "b"]).sort_values("id", kind="stable").reset_index(drop=True)
    fwd, _ = clean.fill_forward(df, ["a", "b"], "id", rows_per_bucket=rows_per_bucket)
    bwd, _ = clean.fill_backward(df, ["a", "b"], "id", rows_per_bucket=rows_per_bucket)
    exp_f = pdf.assign(a=pdf.a.ffill(), b=pdf.b.ffill())
    exp_b = pdf.assign(a=pdf.a.bfill(), b=pdf.b.bfill())

    def norm(frame):
        out = sorted((int(r[0]), None if pd.isna(r[1]) else float(r[1]), None if pd.isna(r[2]) else float(r[2]))
                     for r in frame)
        return out

    assert norm(_rows(fwd, ["id", "a", "b"])) == norm(exp_f.itertuples(index=False))
    assert norm(_rows(bwd, ["id", "a", "b"])) == norm(exp_b.itertuples(index=False))


def test_fill_mode_smallest_of_tie(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "s string")
    out, details = clean.fill_mode(df, ["s"])
    assert [r.s for r in out.collect()] == ["b", "a", "b", "a", "a"]
    assert details["fills"] == {"s": "a"}


def test_fill_mean_and_median_keep_all_missing_column(spark):
    df = spark.createDataFrame([(1, None), (2, None), (None, None), (5, None)], "x int, y double")
    out, _ = clean.fill_mean(df, ["x", "y"])
    assert [(r.x, r.y) for r in out.collect()] == [(1.0, None), (2.0, None), (8 / 3, None), (5.0, None)]
    out, _ = clean.fill_median(df, ["x", "y"])
    assert [r.x for r in out.collect()] == [1.0, 2.0, 2.0, 5.0]


def test_unknown_strategy_raises(spark):
    df = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(ValueError):
        clean.apply_missing_strategy(df, "interpolate")


def test_outlier_fences_and_edges(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (5.0,), (5.0,), (6.0,)], "x double")
    out, details = clean.drop_outliers(df, ["x"], 1.5, "any")
    assert sorted(r.x for r in out.collect()) == [5.0] * 4
    # A value exactly on a fence is kept: 1,2,3,4 -> q1 1.75, q3 3.25, upper 5.5.
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (5.5,), (None,)], "x double")
    out, _ = clean.drop_outliers(df, ["x"], 1.5, "any")
    assert out.count() == 6
    with pytest.raises(ValueError):
        clean.drop_outliers(df, ["x"], 1.5, "median")
    same, _ = clean.drop_outliers(df, [], 1.5, "any")
    assert same.count() == 6


def test_drop_outliers_all_keeps_rows_with_gaps(spark):
    rows = [(float(i), float(i)) for i in range(1, 11)] + [(100.0, 100.0), (100.0, None), (100.0, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    out, _ = clean.drop_outliers(df, ["a", "b"], 1.5, "all")
    got = sorted(((r.a, r.b) for r in out.collect() if r.a == 100.0), key=repr)
    assert got == sorted([(100.0, 5.0), (100.0, None)], key=repr)


def test_greedy_correlated_drop(spark):
    rng = np.random.default_rng(1)
    a = rng.normal(size=200)
    b = a + rng.normal(scale=0.05, size=200)
    c = b + rng.normal(scale=0.2, size=200) + np.where(np.arange(200) % 2 == 0, 1.0, -1.0) * 0.0
    # a~b strongest, b~c next, a~c weaker but maybe above 0.9 too: only b and
    # then c (if a~c) are candidates; check against a brute-force walk.
    df = spark.createDataFrame(pd.DataFrame({"a": a, "b": b, "c": c}))
    out, details = clean.drop_correlated(df, None, 0.90)
    corr = pd.DataFrame({"a": a, "b": b, "c": c}).corr()
    pairs = [(x, y, corr.loc[x, y]) for i, x in enumerate("abc") for y in "abc"[i + 1:] if abs(corr.loc[x, y]) >= 0.9]
    pairs.sort(key=lambda t: -abs(t[2]))
    dropped = []
    for x, y, _ in pairs:
        if x not in dropped and y not in dropped:
            dropped.append(y)
    assert details["dropped"] == dropped
    assert out.columns == [c for c in "abc" if c not in dropped]


def test_drop_missing_columns_and_rows(spark):
    df = spark.createDataFrame([(1, float("nan"), "x"), (2, 1.0, None), (3, 2.0, "")], "a int, b double, c string")
    out, details = clean.drop_missing_columns(df)
    assert out.columns == ["a"]
    assert details["dropped"] == ["b", "c"]
    kept, _ = clean.drop_missing_rows(df, ["b", "c"])
    assert [r.a for r in kept.collect()] == [3]


def test_duplicates_nan_and_null_equal(spark):
    df = spark.createDataFrame([(1, float("nan"), None), (1, float("nan"), None), (1, 2.0, None)],
                               "a int, b double, c string")
    assert profile.duplicate_counts(df) == (3, 2)
    out, _ = clean.drop_duplicates(df)
    assert out.count() == 2

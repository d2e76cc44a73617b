import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableprep.functions import stats
from tableprep.operators import profile


def _quartiles(values):
    arr = np.array(values, dtype=float)
    return list(np.quantile(arr, [0.25, 0.5, 0.75]))


def test_quartiles_of_small_column(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "x double")
    n, qs = stats.collect_quantiles(df, ["x"], [0.25, 0.5, 0.75])["x"]
    assert n == 4
    assert qs == pytest.approx([1.75, 3.0, 5.5])


def test_bracketed_quantiles_match_numpy_with_ties_and_groups(spark, monkeypatch):
    # Force the bracketed path: a coarse sketch and a whole-rank limit scaled
    # to it, so groups of ~1500 values are bracketed.
    monkeypatch.setattr(stats, "ACCURACY", 100)
    monkeypatch.setattr(stats, "SMALL_GROUP", 400)
    rng = np.random.default_rng(7)
    n = 6000
    pdf = pd.DataFrame({
        "g": rng.integers(0, 4, n),
        "a": np.where(rng.random(n) < 0.6, 0.0, rng.lognormal(size=n)),
        "b": rng.normal(size=n).round(1),
    })
    pdf.loc[pdf.sample(50, random_state=3).index, "b"] = np.nan
    df = spark.createDataFrame(pdf).repartition(5)
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    names = [f"p{i}" for i in range(len(probs))]
    res = stats.exact_quantiles(df, ["a", "b"], probs, names, by=["g"]).toPandas()
    assert len(res) == 8
    for _, r in res.iterrows():
        vals = pdf.loc[pdf.g == r.g, r.column_name].dropna().to_numpy()
        assert r.n == len(vals)
        assert [r[nm] for nm in names] == pytest.approx(list(np.quantile(vals, probs)), rel=1e-12, abs=1e-12)


def test_long_columns_are_not_unpivoted_for_their_quantiles(spark, monkeypatch):
    monkeypatch.setattr(stats, "ACCURACY", 100)
    monkeypatch.setattr(stats, "SMALL_GROUP", 400)
    monkeypatch.setattr(stats, "long_values", None)
    rng = np.random.default_rng(11)
    pdf = pd.DataFrame({"a": np.where(rng.random(3000) < 0.6, 0.0, rng.lognormal(size=3000)), "b": rng.normal(size=3000).round(1), "c": np.arange(3000.0)})
    pdf.loc[::50, "b"] = np.nan
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    found = stats.collect_quantiles(spark.createDataFrame(pdf).repartition(5), ["a", "b", "c"], probs)
    for c in pdf:
        values = pdf[c].dropna().to_numpy()
        assert found[c][0] == len(values)
        assert found[c][1] == pytest.approx(list(np.quantile(values, probs)), rel=1e-12, abs=1e-12)


def test_group_without_values_gives_no_row(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, 3.0)], "g int, x double")
    res = stats.exact_quantiles(df, ["x"], [0.5], ["m"], by=["g"]).collect()
    assert [(r.g, r.m) for r in res] == [(2, 3.0)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=40))
def test_quantiles_property(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(3)
    n, qs = stats.collect_quantiles(df, ["x"], [0.25, 0.5, 0.75])["x"]
    assert n == len(values)
    assert qs == pytest.approx(_quartiles(values), rel=1e-9, abs=1e-9)


def test_modes_take_smallest_on_ties_and_skip_missing(spark):
    df = spark.createDataFrame(
        [("b", True, 2, 1.0), ("a", False, 1, float("nan")), ("b", False, 2, float("nan")), ("a", True, 1, 2.0),
         (None, None, None, None)],
        "s string, f boolean, i int, d double")
    found = stats.modes(df, ["s", "f", "i", "d"])
    assert found["s"] == ("a", 2)
    assert found["f"] == (False, 2)
    assert found["i"] == (1, 2)
    assert found["d"] == (1.0, 1)


def test_pearson_is_null_for_constant_and_pairwise(spark):
    df = spark.createDataFrame([(1.0, 5.0, 1.0), (2.0, 5.0, None), (3.0, 5.0, 3.0), (4.0, 5.0, 4.5)],
                               "x double, c double, y double")
    row = df.agg(stats.pearson(df.x, df.c).alias("rc"), stats.pearson(df.x, df.y).alias("ry")).collect()[0]
    assert row.rc is None
    expected = np.corrcoef([1.0, 3.0, 4.0], [1.0, 3.0, 4.5])[0, 1]
    assert row.ry == pytest.approx(expected)


def test_adjusted_skewness_edges(spark):
    df = spark.createDataFrame([(1.0, 7.0, 1.0), (2.0, 7.0, 2.0), (4.0, 7.0, None), (10.0, 7.0, None)],
                               "x double, c double, short double")
    sk = profile.skewness_values(df)
    assert sk["x"] == pytest.approx(1.4693, abs=1e-4)
    assert sk["c"] == 0.0
    assert sk["short"] is None
    assert not math.isnan(sk["x"])

"""Each job with a stated SQL result is compared with that SQL run in DuckDB
over the same tables (the smallest scale and the copy with odd rows)."""

import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

import oracle
from tableprep.jobs import charts, payroll_clean, uploads

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def tables(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no tables at {request.param}")
    return path


@pytest.fixture(scope="module")
def duck(tables):
    return oracle.duck(tables)


def test_quantiles_approx_rank_error(spark, tables):
    got = {r.column_name: r for r in charts.payroll_quantiles_approx(spark, tables).collect()}
    pdf = pq.read_table(os.path.join(tables, "payroll_metrics.parquet")).to_pandas()
    for col, r in got.items():
        vals = np.sort(pdf[col].astype(float).dropna().to_numpy())
        n = len(vals)
        assert r.n == n and r.q_min == vals[0] and r.q_max == vals[-1]
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            ranks = np.nonzero(vals == q)[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - p * n)) <= 0.01 * n + 1


def test_unique_counts_approx_within_five_percent(spark, tables):
    got = {r.column_name: r.approx_distinct for r in charts.staff_unique_counts_approx(spark, tables).collect()}
    pdf = pq.read_table(os.path.join(tables, "staff_rows.parquet")).to_pandas()
    tokens = {"", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None", "NaN", "nan",
              "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"}
    for col, approx in got.items():
        exact = len({v for v in pdf[col].dropna() if v not in tokens})
        assert approx == exact if exact <= 100 else abs(approx - exact) <= 0.05 * exact


def test_missingness_sample_is_repeatable(spark, tables):
    a = charts.payroll_missingness_sample(spark, tables).collect()
    b = charts.payroll_missingness_sample(spark, tables).collect()
    rows = pq.read_metadata(os.path.join(tables, "payroll_metrics.parquet")).num_rows
    assert len(a) == min(300, rows) and sorted(a) == sorted(b)
    assert all(v in (0, 1) for r in a for v in list(r)[1:])


def test_drop_correlated_matches_brute_force(spark, tables):
    got = {r.column_name: r.dropped for r in payroll_clean.payroll_drop_correlated_features(spark, tables).collect()}
    pdf = pq.read_table(os.path.join(tables, "payroll_metrics.parquet")).to_pandas()
    cols = list(got)
    num = pdf[cols].astype(float)
    corr = num.corr(min_periods=2)
    pos = {c: i for i, c in enumerate(cols)}
    pairs = [(a, b, corr.loc[a, b]) for a in cols for b in cols
             if pos[a] < pos[b] and not pd.isna(corr.loc[a, b]) and abs(corr.loc[a, b]) >= 0.9]
    pairs.sort(key=lambda t: (-abs(t[2]), pos[t[0]], pos[t[1]]))
    dropped = set()
    for a, b, _ in pairs:
        if a not in dropped and b not in dropped:
            dropped.add(b)
    assert {c for c, d in got.items() if d} == dropped

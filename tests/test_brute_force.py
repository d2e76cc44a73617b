"""Jobs whose result SQL cannot state, checked against direct computations."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from tableprep.operators import profile
from tableprep.jobs import payroll_profile
from tableprep.plans import batches


def test_unique_value_summary_against_pandas(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    got = {r.column_name: r for r in payroll_profile.payroll_unique_value_summary(spark, tables).collect()}
    table = pq.read_table(os.path.join(tables, "payroll_metrics.parquet"))
    texts = {f.name for f in table.schema if str(f.type) == "string"}
    pdf = table.to_pandas().sort_values("entry_id", kind="stable")
    for col in pdf.columns:
        values = pdf[col].dropna()
        assert got[col].unique_values == values.nunique(), col
        shown = got[col].preview.split(" … ")[0]
        expected_items = min(12, values.nunique())
        if col in texts and not values.str.contains(", ").any():
            assert shown.split(", ")[:expected_items] == list(values.astype(str).unique()[:expected_items]), col
        if values.nunique() > 12:
            assert got[col].preview.endswith(f", and {values.nunique() - 12} others")
    ranks = sorted(got.values(), key=lambda r: r.rank)
    assert [r.column_name for r in ranks] == sorted(got, key=lambda c: (-got[c].unique_values, c))


def _staff(spark, rows):
    schema = ("batch_id bigint, line_no bigint, received_at timestamp_ntz, "
              + ", ".join(f"{c} string" for c in batches.STAFF_DATA))
    t = dt.datetime(2024, 1, 1)
    full = [(b, ln, t, *(list(cells) + [None] * (len(batches.STAFF_DATA) - len(cells)))) for b, ln, *cells in rows]
    return spark.createDataFrame(full, schema)


def test_batch_quality_score_by_hand(spark):
    # Made-up lines. Batch 1: ages convert (bigint), one age is an outlier,
    # two lines repeat the same data, one line is delivered twice.
    ages = ["30", "31", "32", "33", "34", "35", "36", "37", "38", "300"]
    rows = [(1, i + 1, "E", a, None, "Ops") for i, a in enumerate(ages)]
    rows += [(1, 11, "E", "30", None, "Ops"), (1, 11, "E", "30", None, "Ops")]
    # Batch 2: text only, half of department missing.
    rows += [(2, 1, "E", None, None, "HR"), (2, 2, "E", None, None, "NA")]
    scores = {r.batch_id: r for r in batches.batch_quality_scores(_staff(spark, rows)).collect()}
    b1 = scores[1]
    n, cols = 11, len(batches.STAFF_DATA)
    missing = n * (cols - 3)  # salary and the 8 unused columns are empty on every line
    assert b1.lines == n and b1.missing_cells == missing and b1.duplicate_lines == 1 and b1.outlier_rows == 1
    assert b1.missing_penalty == pytest.approx(40 * missing / (n * cols))
    assert b1.duplicate_penalty == pytest.approx(20 / n)
    assert b1.outlier_penalty == pytest.approx(25 / n)
    # Text columns of batch 1: employee_id and department, neither partly numeric.
    assert b1.dtype_penalty == 0.0
    assert b1.score == max(0, min(100, round(100 - b1.missing_penalty - b1.duplicate_penalty - b1.outlier_penalty)))
    b2 = scores[2]
    assert b2.lines == 2 and b2.missing_cells == 2 * (cols - 2) + 1 and b2.duplicate_lines == 0


def test_payroll_without_correlated_drops_what_the_walk_drops(spark, data_dir):
    from tableprep.jobs import payroll_clean

    tables = os.path.join(data_dir, "sf0.001")
    dropped = {r.column_name for r in payroll_clean.payroll_drop_correlated_features(spark, tables).collect() if r.dropped}
    kept = payroll_clean.payroll_without_correlated(spark, tables)
    source = pq.read_schema(os.path.join(tables, "payroll_metrics.parquet")).names
    assert kept.columns == [c for c in source if c not in dropped]
    assert kept.count() == pq.read_metadata(os.path.join(tables, "payroll_metrics.parquet")).num_rows


def test_staff_typed_table_follows_the_decisions(spark, data_dir):
    from tableprep.jobs import staff
    from tableprep.operators import coerce

    tables = os.path.join(data_dir, "sf0.001")
    typed = staff.staff_typed_table(spark, tables)
    raw = spark.read.parquet(os.path.join(tables, "staff_rows.parquet"))
    decisions = {d["column_name"]: d["to_type"] for d in coerce.column_decisions(raw, batches.STAFF_DATA,
                                                                                  order_by="line_no")}
    spark_type = {"bigint": "bigint", "double": "double", "boolean": "boolean", "timestamp": "timestamp_ntz",
                  "string": "string"}
    types = dict(typed.dtypes)
    assert {c: types[c] for c in batches.STAFF_DATA} == {c: spark_type[t] for c, t in decisions.items()}
    assert typed.count() == raw.count()


def test_negative_zero_is_no_value_of_its_own(spark):
    df = spark.createDataFrame([(1, -0.0), (2, 0.0), (3, 1.5)], "k int, x double")
    row = profile.unique_value_summary(df, columns=["x"], order_by="k").first()
    assert (row.unique_values, row.preview) == (2, "0.0, 1.5")

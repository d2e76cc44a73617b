"""Recipe runs whose results are computed by hand. All rows are made up."""

import datetime as dt
import json

import pytest
from tableprep.operators import clean

RECIPE = ("recipe_id bigint, step_no int, target_table string, action string, target_columns array<string>, multiplier double, "
          "threshold double, outlier_mode string, feature_options struct<numeric_imputation: string, categorical_encoding: string, scaling: string>")
STAFF = ("batch_id bigint, line_no bigint, received_at timestamp_ntz, employee_id string, age string, salary string, department string, "
         "country string, join_date string, is_remote string, performance_score string, tenure_years string, office string, notes string")
PAYROLL = ("entry_id bigint, employee_ref bigint, period_start timestamp_ntz, loaded_at timestamp_ntz, base_pay double, bonus double, "
           "gross_pay double, hours_worked double, overtime_hours double, sick_days int, rating int, is_manager boolean, cost_center string, "
           "grade string, employment_type string, pay_currency string, legacy_code string, hired_on timestamp_ntz, remarks string")


@pytest.fixture
def tables(spark, scratch):
    day = dt.datetime(2025, 3, 3)
    staff = [(1, n, day, str(n), age, None, "Ops", "SE", "NA", flag, "3", None, None, f"note {n}")
             for n, age, flag in ((1, "30", "yes"), (2, "NA", "no"), (3, "50", "yes"))]
    staff.append(staff[2])
    pay = lambda i, base, grade: (i, 7, day, day, base, 0.0, 5.0, 8.0, 0.0, 1, 3, True, "C1", grade, "full_time", "EUR", None, None, None)
    payroll = [pay(1, 10.0, "G1"), pay(2, None, "g1"), pay(3, 40.0, None), pay(3, 40.0, None)]
    steps = [
        (1, 1, "staff_rows", "auto_convert", None, None, None, None, None),
        (1, 2, "staff_rows", "backward_fill", ["age"], None, None, None, None),
        (1, 3, "staff_rows", "build_features", None, None, None, None, (None, "onehot", "none")),
        (2, 1, "payroll_metrics", "fill_mean", [], None, None, None, None),
        (2, 2, "payroll_metrics", "drop_columns", ["legacy_code", "remarks", "hired_on"], None, None, None, None),
        (2, 3, "payroll_metrics", "build_features", None, None, None, None, ("mean", "label", "minmax")),
        (3, 1, "payroll_metrics", "build_features", None, None, None, None, ("mode", None, None)),
        (4, 1, "payroll_metrics", "fill_mode", None, None, None, None, None),
    ]
    for name, rows, schema in (("staff_rows", staff, STAFF), ("payroll_metrics", payroll, PAYROLL), ("cleaning_recipes", steps, RECIPE)):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


@pytest.mark.parametrize("backward", [False, True])
@pytest.mark.parametrize("keys", [["far"], ["word"], ["one", "two"]])
def test_directional_fills_in_any_order(spark, keys, backward):
    rows = [(i if i < 39 else 10**15, f"w{i:03d}", i // 7, i % 7, float(i) if i % 5 == 2 else None, "x" if i == 20 else None) for i in range(40)]
    df = spark.createDataFrame(rows, "far bigint, word string, one int, two int, v double, s string").repartition(3)
    out, _ = clean.fill_directional(df, ["v", "s"], keys, backward=backward, rows_per_bucket=6)
    near = (lambda i: range(i, 40)) if backward else (lambda i: range(i, -1, -1))
    want = {r[1]: (next((float(j) for j in near(i) if j % 5 == 2), None), next(("x" for j in near(i) if j == 20), None)) for i, r in enumerate(rows)}
    assert {r.word: (r.v, r.s) for r in out.collect()} == want and out.columns == df.columns


def test_long_integers_keep_their_type_and_value(spark):
    from tableprep.operators import coerce

    df = spark.createDataFrame([(1, "12", "9007199254740993"), (2, "1234567890123456789012345", "5")], "id int, a string, b string")
    decided = {d["column_name"]: d["to_type"] for d in coerce.column_decisions(df, ["a", "b"], "id")}
    typed, _ = coerce.auto_convert(df, ["a", "b"], "id")
    assert decided == {"a": "bigint", "b": "bigint"} and dict(typed.dtypes) == {"id": "int", "a": "double", "b": "bigint"}
    assert sorted(tuple(r) for r in typed.collect()) == [(1, 12.0, 9007199254740993), (2, 1234567890123456789012345.0, 5)]

"""Base pay estimates on small made-up payroll tables."""

import numpy as np
import pytest

from tableprep.jobs.pay_estimates import PAY_FEATURES, estimate_base_pay
from tableprep.operators import model_fill

SCHEMA = ("entry_id long, base_pay double, bonus double, gross_pay double, hours_worked double, overtime_hours double, "
          "sick_days int, rating int, is_manager boolean, grade string, employment_type string")


def entries(n=600, seed=3):
    # Made up for the test: gross is base plus bonus, pay rises with the grade.
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        grade = int(rng.integers(1, 9))
        base, bonus = 3000.0 + 500 * grade + float(rng.normal(0, 50)), float(rng.choice([0, 0, 0, 900]))
        rows.append([i, base, bonus, base + bonus + float(rng.normal(0, 5)), 160.0, 0.0, 0, 3, False, f"G{grade}", "full_time"])
    return rows


def estimates(spark, rows):
    df = spark.createDataFrame([tuple(r) for r in rows], SCHEMA)
    weights = model_fill.fit(df, "base_pay", "entry_id", PAY_FEATURES)
    return {r.entry_id: r for r in estimate_base_pay(df, weights).collect()}, weights


def test_estimates_are_close_with_and_without_gross_pay(spark):
    rows = entries()
    for r in rows[::10]:
        r[3] = None
    truth = {r[0]: r[1] for r in rows}
    for r in rows[::7]:
        r[1] = None if r[0] % 2 else float("nan")
    found, _ = estimates(spark, rows)
    error = lambda some: np.mean([abs(found[r[0]].estimate - truth[r[0]]) for r in some])
    assert error([r for r in rows if r[3] is not None]) < 10
    assert error([r for r in rows if r[3] is None]) < 100
    for r in rows[::7]:
        assert found[r[0]].base_pay is None and found[r[0]].filled == found[r[0]].estimate
    assert found[1].filled == rows[1][1]


def test_an_estimate_does_not_know_its_own_value(spark):
    rows = entries(100)
    before, _ = estimates(spark, rows)
    rows[5][1] = 1e7
    after, _ = estimates(spark, rows)
    assert after[5].estimate == pytest.approx(before[5].estimate, rel=1e-9)
    assert any(abs(after[i].estimate - before[i].estimate) > 1 for i in after if i != 5)


def test_tables_with_one_or_no_known_value(spark):
    rows = entries(3)
    for r in rows[1:]:
        r[1] = None
    found, _ = estimates(spark, rows)
    assert all(r.estimate is not None for r in found.values())
    assert found[0].estimate == pytest.approx(rows[0][3] - rows[0][2])
    rows[0][1] = None
    found, weights = estimates(spark, rows)
    assert weights == [] and all(r.estimate is None and r.filled is None for r in found.values())


def test_a_saved_model_estimates_the_same(spark, scratch):
    _, weights = estimates(spark, entries(50))
    model_fill.save(spark, weights, f"{scratch}/model")
    assert all((a == b).all() for a, b in zip(weights, model_fill.load(spark, f"{scratch}/model"), strict=True))

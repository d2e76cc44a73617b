"""The profile bundle computes every statistic once; its numbers must equal
the separate profile jobs on the same table."""

import os

import pytest

from tableprep.jobs import payroll_profile, service


@pytest.fixture(scope="module")
def bundle(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    rows = service.payroll_table_profile(spark, tables).collect()
    return tables, {(r.section, r.column_name, r.other_column, r.metric): (r.value, r.text) for r in rows}


def test_bundle_matches_separate_profiles(spark, bundle):
    tables, got = bundle
    for r in payroll_profile.payroll_missing_summary(spark, tables).collect():
        assert got[("missing", r.column_name, None, "missing_count")][0] == r.missing_count
    for r in payroll_profile.payroll_skewness_summary(spark, tables).collect():
        value = got[("skewness", r.column_name, None, "skewness")][0]
        assert (value is None and r.skewness is None) or value == pytest.approx(r.skewness)
    for r in payroll_profile.payroll_outlier_summary(spark, tables).collect():
        assert got[("outliers", r.column_name, None, "outliers")][0] == r.outliers
        assert got[("outliers", r.column_name, None, "q1")][0] == pytest.approx(r.q1)
    q = payroll_profile.payroll_quality_score(spark, tables).first()
    assert got[("quality", None, None, "score")][0] == q.score
    assert got[("quality", None, None, "outlier_penalty")][0] == pytest.approx(q.outlier_penalty)
    ov = payroll_profile.payroll_table_overview(spark, tables).first()
    assert got[("duplicates", None, None, "duplicate_rows")][0] == ov.duplicate_rows


def test_bundle_recommendations_match(spark, bundle):
    tables, got = bundle
    recs = payroll_profile.payroll_cleaning_recommendations(spark, tables).collect()
    mine = sorted((int(t.split("|")[0]), metric, col, other, t.split("|")[1])
                  for (section, col, other, metric), (v, t) in got.items() if section == "recommendations")
    assert mine == sorted((r.rank, r.rule, r.column_name, r.other_column, r.action) for r in recs)

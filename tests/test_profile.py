"""Profile figures on small made-up tables, computed by hand."""

import datetime as dt

from pyspark.sql import functions as F

from tableprep.operators import distributions, profile


def test_plain_numbers(spark):
    cases = {5.0: "5.0", -0.00012: "-0.00012", 1.25e7: "12500000.0", 1e22: "1" + "0" * 22 + ".0", 123456789.125: "123456789.125", -3e-10: "-0.0000000003",
             0.1: "0.1", 10000000.0: "10000000.0"}
    rows = spark.createDataFrame([(v,) for v in cases], "v double")
    assert {r.v: r.t for r in rows.select("v", profile.plain_number(F.col("v")).alias("t")).collect()} == cases


def test_duplicates_with_and_without_equal_hashes(spark):
    rows = [(1, "a", 0.0), (1, "a", -0.0), (2, None, float("nan")), (2, None, float("nan")), (3, "a", None), (4, "b", 1.0)]
    df = spark.createDataFrame(rows, "i int, s string, d double")
    for row_hash in (None, F.lit(7), F.col("i") % 2):
        assert profile.duplicate_counts(df, row_hash) == (6, 4)
    assert profile.duplicate_counts(df.where("i > 2")) == (2, 2) and profile.duplicate_counts(df.limit(0)) == (0, 0)


def test_the_sample_does_not_depend_on_the_partitioning(spark):
    df = spark.range(2000).select((F.col("id") % 1500).alias("id"), F.when(F.col("id") % 3 == 0, F.lit("x")).alias("s"))
    samples = [sorted(distributions.missingness_sample(df.repartition(n), "id", 300).collect()) for n in (1, 3, 8)]
    assert samples[0] == samples[1] == samples[2] and len(samples[0]) == 300
    copies = spark.range(50).select(F.lit(1).alias("id"))
    assert distributions.missingness_sample(copies, "id", 40).count() == 40


def test_profiles_of_one_table_share_their_figures(spark, monkeypatch):
    df = spark.createDataFrame([(1, 2.0), (2, None), (2, None)], "a int, b double")
    passes, run = [], profile._batched_agg
    monkeypatch.setattr(profile, "_batched_agg", lambda *args: passes.append(1) or run(*args))
    with profile.shared_figures():
        overview, missing = profile.table_overview(df).first(), profile.missing_summary(df).first()
        assert (overview.row_count, overview.missing_cells, overview.duplicate_rows, missing.missing_count) == (3, 2, 1, 2)
        assert len(passes) == 1
        assert profile.missing_counts(df.where("b is null"))[0] == 2
    profile.missing_counts(df)
    assert len(passes) == 3

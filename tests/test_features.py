import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tableprep.operators import features
from tableprep.operators.features import FeatureModel, FeatureOptions, fit_features


@pytest.fixture
def table(spark):
    rows = [
        (1, 1.0, 10, "b", True, dt.datetime(2024, 1, 1)),
        (2, 2.0, 10, "a", False, dt.datetime(2024, 2, 5)),
        (3, 4.0, 10, "b", None, None),
        (4, 10.0, 10, None, True, dt.datetime(2023, 12, 31)),
        (5, None, 10, "G3", None, dt.datetime(2024, 1, 1)),
    ]
    return spark.createDataFrame(rows, "id bigint, x double, c int, s string, f boolean, t timestamp_ntz")


def test_standard_scaling_uses_population_sd_of_imputed(table):
    model = fit_features(table, numeric=["x", "c"], options=FeatureOptions("median", "label", "standard"))
    out = {r.id: r for r in model.transform(table, keep=["id"]).collect()}
    imputed = np.array([1.0, 2.0, 4.0, 10.0, 3.0])
    expected = (imputed - imputed.mean()) / imputed.std()
    assert [out[i].num__x for i in range(1, 6)] == pytest.approx(list(expected))
    # A constant column scales to zeros (divisor replaced by 1).
    assert {out[i].num__c for i in out} == {0.0}


def test_minmax_and_robust(table):
    mm = fit_features(table, numeric=["x"], options=FeatureOptions("median", "label", "minmax"))
    got = sorted(r.num__x for r in mm.transform(table).collect())
    assert got == pytest.approx([0.0, 1 / 9, 2 / 9, 3 / 9, 1.0])
    rb = fit_features(table, numeric=["x"], options=FeatureOptions("median", "label", "robust"))
    imputed = np.array([1.0, 2.0, 4.0, 10.0, 3.0])
    q1, med, q3 = np.quantile(imputed, [0.25, 0.5, 0.75])
    got = sorted(r.num__x for r in rb.transform(table).collect())
    assert got == pytest.approx(sorted((imputed - med) / (q3 - q1)))


def test_label_codes_sorted_and_unseen_minus_one(spark, table):
    model = fit_features(table, categorical=["s"], options=FeatureOptions("median", "label", "none"))
    new = spark.createDataFrame([(9, "a"), (10, "zzz"), (11, None)], "id bigint, s string")
    codes = {r.id: r.cat__s for r in model.transform(new, keep=["id"]).collect()}
    # Vocabulary in code-point order: G3 < a < b; NULL takes the mode 'b'.
    assert codes == {9: 1.0, 10: -1.0, 11: 2.0}


def test_onehot_unseen_all_zero_and_names(spark, table):
    model = fit_features(table, categorical=["s"], options=FeatureOptions("median", "onehot", "none"))
    assert [n for n, _, _ in model.feature_names()] == ["cat__s_G3", "cat__s_a", "cat__s_b"]
    new = spark.createDataFrame([(1, "zzz")], "id bigint, s string")
    row = model.transform(new).first()
    assert list(row) == [0.0, 0.0, 0.0]


def test_onehot_names_that_differ_in_case_stay_writable(spark, scratch):
    df = spark.createDataFrame([("G1",), ("g1",), ("G1",)], "grade string")
    model = fit_features(df, categorical=["grade"], options=FeatureOptions("median", "onehot", "none"))
    out = model.transform(df)
    assert out.columns == ["cat__grade_G1", "cat__grade_g1~2"]
    out.write.mode("overwrite").parquet(f"{scratch}/features")


def test_thousands_of_categories(spark):
    df = spark.range(10_000).select("id", (F.col("id") % 5000).cast("string").alias("s"))
    model = fit_features(df, categorical=["s"], options=FeatureOptions("median", "onehot", "none"))
    values = sorted(str(i) for i in range(5000))
    assert model.n_features == 5000
    assert [n for n, _, _ in model.feature_names()] == [f"cat__s_{v}" for v in values]
    row = features.onehot_array(df.where("id = 7041"), "s", model).first()
    assert row.s_filled == "2041" and sum(row.onehot) == 1.0 and row.onehot[values.index("2041")] == 1.0 and len(row.onehot) == 5000
    assert sorted(tuple(r) for r in model.transform_long(df.where("id < 3"), ["id"]).collect()) == [(i, f"cat__s_{i}", 1.0) for i in range(3)]


def test_long_features_match_the_wide_table(table):
    model = fit_features(table, ["x"], ["s"], ["f"], ["t"], FeatureOptions("median", "label", "minmax"))
    wide = {(r.id, n): r[n] for r in model.transform(table, keep=["id"]).collect() for n in r.asDict() if n != "id"}
    assert {(r.id, r.feature_name): r.value for r in model.transform_long(table, ["id"]).collect()} == wide


def test_unseen_categories_in_long_features(spark, table):
    new = spark.createDataFrame([(9, "zzz"), (10, None)], "id bigint, s string")
    rows = {}
    for encoding in ("label", "onehot"):
        model = fit_features(table, categorical=["s"], options=FeatureOptions("median", encoding, "none"))
        rows[encoding] = sorted(tuple(r) for r in model.transform_long(new, ["id"]).collect())
    assert rows == {"label": [(9, "cat__s", -1.0), (10, "cat__s", 2.0)], "onehot": [(10, "cat__s_b", 1.0)]}


def test_a_table_without_usable_columns_passes_through(spark):
    df = spark.createDataFrame([(1, None, None)], "id bigint, x double, s string")
    model = fit_features(df, numeric=["x"], categorical=["s"])
    assert model.n_features == 0 and model.transform(df).collect() == df.collect()
    assert model.transform_long(df, ["id"]).count() == 0 and model.feature_names() == []


def test_boolean_and_date_parts(table):
    model = fit_features(table, boolean=["f"], datetime=["t"], options=FeatureOptions("median", "label", "none"))
    out = {r.id: r for r in model.transform(table, keep=["id"]).collect()}
    # Mode of f is True (2 against 1); NULL dates take each part's mode.
    assert out[3].bool__f == 1.0 and out[2].bool__f == 0.0
    assert (out[3].dt__t__year, out[3].dt__t__month, out[3].dt__t__day, out[3].dt__t__dayofweek) == (2024.0, 1.0, 1.0, 0.0)
    assert out[4].dt__t__dayofweek == 6.0


def test_datetime_parts_monday_zero(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1),), (dt.datetime(2024, 1, 7),), (None,)], "t timestamp_ntz")
    rows = features.datetime_parts(df, ["t"]).collect()
    assert [r.dt__t__dayofweek for r in rows] == [0.0, 6.0, None]


def test_model_round_trip(spark, table, scratch):
    model = fit_features(table, numeric=["x"], categorical=["s"], boolean=["f"], datetime=["t"],
                         options=FeatureOptions("mean", "label", "standard"))
    model.save(f"{scratch}/model")
    loaded = FeatureModel.load(spark, f"{scratch}/model")
    a = sorted(model.transform(table, keep=["id"]).collect())
    b = sorted(loaded.transform(table, keep=["id"]).collect())
    assert a == b


def test_vocabulary_codes_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 1000).cast("string").alias("a"), (F.col("id") % 3).cast("string").alias("b"))
    # Without merging of small partitions the sorted values lie in several.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        vocabulary = features.learn_vocabulary(df.repartition(7), ["a", "b"]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for column, size in (("a", 1000), ("b", 3)):
        found = sorted((r.code, r.value) for r in vocabulary if r.column_name == column)
        assert found == list(enumerate(sorted(str(i) for i in range(size))))


def test_unknown_options_rejected():
    with pytest.raises(ValueError):
        FeatureOptions("mode", "onehot", "standard").validate()


def test_feature_builder_in_an_ml_pipeline(spark, table):
    from pyspark.ml import Pipeline

    builder = features.FeatureBuilder(numeric=["x"], categorical=["s"], options=FeatureOptions("median", "label", "none"),
                                      keep=["id"])
    model = Pipeline(stages=[builder]).fit(table)
    out = {r.id: r for r in model.transform(table).collect()}
    assert out[5].num__x == 3.0 and out[4].cat__s == 2.0

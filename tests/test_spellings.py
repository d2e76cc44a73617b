"""Spellings of categories, on values made up for the test."""

from pyspark.sql import functions as F

from tableprep.operators.spellings import spelling_key, spelling_map, with_canonical_spellings


def test_keys():
    assert spelling_key("U.S.A.") == spelling_key(" usa") == "usa"
    assert spelling_key("Zürich") == spelling_key("ZÜRICH") and spelling_key("Straße") == spelling_key("STRASSE")
    assert len({spelling_key(v) for v in ("12-3", "123", "1-23", "1 - 2 - 3")}) == 4
    assert spelling_key("HQ - 2") == spelling_key("hq2") and spelling_key("12 -/ 3") == spelling_key("12.3")
    assert len({spelling_key(v) for v in ("-", "--", " ", "")}) == 4


def test_the_most_frequent_spelling_stands_for_all(spark):
    values = ["Sales", "Sales", "SALES", "sales ", "R&D", "r d", "-", None, "", "4-2", "42"]
    df = spark.createDataFrame([(i, v, "x") for i, v in enumerate(values)], "id int, dept string, value string")
    found = spelling_map(df, {"dept": F.col("dept")})
    assert {(r.value, r.canonical, r.row_count) for r in found.collect()} == {
        ("Sales", "Sales", 2), ("SALES", "Sales", 1), ("sales ", "Sales", 1), ("R&D", "R&D", 1), ("r d", "R&D", 1),
        ("-", "-", 1), ("", "", 1), ("4-2", "4-2", 1), ("42", "42", 1)}
    cleaned = with_canonical_spellings(df, found, ["dept"])
    assert cleaned.columns == df.columns
    assert [r.dept for r in cleaned.orderBy("id").collect()] == ["Sales"] * 4 + ["R&D"] * 2 + ["-", None, "", "4-2", "42"]
    assert spelling_map(df.limit(0), {"dept": F.col("dept")}).count() == 0

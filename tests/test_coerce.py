import datetime as dt

from pyspark.sql import functions as F

from tableprep.functions import parsing
from tableprep.operators import coerce, profile
from tableprep.plans import batches


def _one(spark, values, name="v"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i bigint, {name} string")


def test_number_rule(spark):
    texts = ["1", " -2.5 ", "+3.", ".5", "1e5", "2E-3", "1,000", "$5", "1d", "0x1p3", "NaN", "inf", "", "1.2.3", "\t7 "]
    df = _one(spark, texts)
    got = [r.n for r in df.select(parsing.to_number(F.col("v")).alias("n")).orderBy("i").collect()]
    assert got == [1.0, -2.5, 3.0, 0.5, 1e5, 0.002, None, None, None, None, None, None, None, None, 7.0]


def test_boolean_threshold(spark):
    yes = [" Yes", "y", "TRUE", "t", "1", "no", "N", "false", "0", "f"]
    df19 = _one(spark, yes * 2)
    df19 = df19.union(_one(spark, ["maybe"]).select((F.col("i") + 100).alias("i"), "v"))
    # 20 tokens + 1 unknown out of 21 present is 95.2%: converts.
    out = coerce.coerce_column(df19, "v", "boolean")
    row = out.select("ratio", "converted").first()
    assert row.converted and abs(row.ratio - 20 / 21) < 1e-12
    df18 = _one(spark, yes * 2 + ["maybe", "perhaps"])
    out = coerce.coerce_column(df18, "v", "boolean")
    assert not out.first().converted
    assert out.where(F.col("flag").isNotNull()).count() == 0


def test_numeric_ratios_and_mixed(spark):
    cols = {"a": ["1"] * 9 + ["x"], "b": ["1"] * 8 + ["x"] * 2, "c": ["1"] * 3 + ["x"] * 7, "d": ["1"] * 2 + ["x"] * 8}
    rows = list(zip(*cols.values()))
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    ratios = {c: r for c, _, r in coerce.numeric_ratios(df, list(cols))}
    assert ratios == {"a": 0.9, "b": 0.8, "c": 0.3, "d": 0.2}
    decisions = {d["column_name"]: d for d in coerce.column_decisions(df)}
    assert decisions["a"]["method"] == "to_numeric"
    assert decisions["b"]["to_type"] == "string"


def test_strict_typing_before_tolerant(spark):
    df = spark.createDataFrame([("0", "True", "1"), ("1", "false", "0"), ("1", "TRUE", "x")], "a string, b string, c string")
    out, report = coerce.auto_convert(df)
    types = dict(out.dtypes)
    # Strict reading: 0/1 text is a number, True/false is boolean; neither is listed.
    assert types["a"] == "bigint" and types["b"] == "boolean"
    assert [r[0] for r in report] == []
    assert types["c"] == "string"


def test_date_patterns_need_real_dates(spark):
    df = _one(spark, ["2021-02-28", "2021-02-30", "2021-2-3", "0000-01-01", "03/04/2021", "04.03.2021",
                      "2021-01-01T10:20:30", "2021/12/31", " 2021-01-01"])
    parsed = [r.t for r in df.select(parsing.parse_with_pattern(F.col("v"), 0).alias("t")).orderBy("i").collect()]
    assert parsed[0] == dt.datetime(2021, 2, 28) and parsed[1:4] == [None, None, None] and parsed[-1] is None
    pattern = [r.p for r in df.select(parsing.matching_pattern(F.col("v")).alias("p")).orderBy("i").collect()]
    assert pattern == ["yyyy-MM-dd", None, None, None, "MM/dd/yyyy", "dd.MM.yyyy", "yyyy-MM-dd'T'HH:mm:ss",
                       "yyyy/MM/dd", None]


def _staff(spark, rows):
    cols = ["batch_id", "line_no"] + batches.STAFF_DATA
    full = [(b, ln, *(list(vals) + [None] * (len(batches.STAFF_DATA) - len(vals)))) for b, ln, *vals in rows]
    schema = "batch_id bigint, line_no bigint, " + ", ".join(f"{c} string" for c in batches.STAFF_DATA)
    return spark.createDataFrame(full, schema).select(*cols, F.current_timestamp().alias("received_at"))


def test_join_dates_use_first_value_pattern_per_batch(spark):
    # Batch 1 starts with a month-first date: later ISO dates do not fit it.
    rows = [(1, 1, None, None, None, None, None, "03/04/2021"), (1, 2, None, None, None, None, None, "05/06/2021"),
            (1, 3, None, None, None, None, None, "2021-01-01"),
            (2, 1, None, None, None, None, None, "NA"), (2, 2, None, None, None, None, None, "2021-01-01"),
            (2, 3, None, None, None, None, None, "2021-01-01"), (2, 3, None, None, None, None, None, "2021-01-01")]
    out = batches.join_dates_by_batch(_staff(spark, rows)).orderBy("batch_id", "line_no").collect()
    b1 = [r for r in out if r.batch_id == 1]
    assert b1[0].pattern == "MM/dd/yyyy" and abs(b1[0].ratio - 2 / 3) < 1e-12 and not b1[0].converted
    b2 = [r for r in out if r.batch_id == 2]
    assert len(b2) == 4 and all(r.converted for r in b2) and b2[0].value is None
    assert b2[1].value == dt.datetime(2021, 1, 1) and b2[0].ratio == 1.0


def test_conversion_report_by_batch(spark):
    rows = [(1, i, f"E-{i}", str(20 + i), "1,000" if i == 0 else str(1000 * i), "Ops", "US", "2020-01-0" + str(i + 1),
             "Yes" if i % 2 else " no") for i in range(10)]
    report = {r.column_name: r for r in batches.conversion_report_by_batch(_staff(spark, rows)).collect()}
    # 9 of 10 salaries parse (the one with a separator does not): converts at 0.90.
    assert report["salary"].method == "to_numeric" and report["salary"].to_type == "bigint"
    assert abs(report["salary"].parse_ratio - 0.9) < 1e-12
    # 2020-01-010 is not a date: 9 of 10 fit the first value's pattern.
    assert report["join_date"].method == "to_datetime" and abs(report["join_date"].parse_ratio - 0.9) < 1e-12
    assert report["is_remote"].method == "boolean_map"
    assert "age" not in report
    assert "employee_id" not in report


def test_a_date_followed_by_a_line_break_matches_no_pattern(spark):
    from tableprep.functions.parsing import DATE_PATTERNS

    df = spark.createDataFrame([("2021-01-01",), ("2021-01-01\n",)], "d string")
    assert [r[0] for r in df.select(df.d.rlike(DATE_PATTERNS[0][1])).collect()] == [True, False]


def test_columns_are_typed_without_sorting_their_cells(spark, capsys):
    cells = spark.range(9).selectExpr("'c' as column_name", "cast(id as string) as value")
    coerce.with_parse_flags(cells).groupBy("column_name").agg(*coerce.parse_count_aggs(F.col("value"))).explain()
    assert "SortAggregate" not in capsys.readouterr().out
    # Made-up dates: the first present one, by both keys, decides on the pattern.
    dates = [(2, 1, "2020-01-02")] + [(1, n, "02/01/2020" if n else None) for n in range(12)]
    row = coerce.column_decisions(spark.createDataFrame(dates, "a int, b int, d string"), ["d"], ("a", "b"))[0]
    assert (row["pattern"], row["date1"], row["date3"], row["present"]) == ("MM/dd/yyyy", 0, 11, 12)


def test_date_pattern_of_a_column_whose_first_value_comes_late(spark, monkeypatch):
    monkeypatch.setattr(coerce, "FIRST_ROWS", 2)
    rows = [(i, None if i < 5 else "2024/03/01" if i == 5 else "2024-03-01", "x") for i in range(9)]
    decisions = coerce.column_decisions(spark.createDataFrame(rows, "id int, d string, t string"), ["d", "t"], "id")
    assert [(d["column_name"], d["first_pattern"]) for d in decisions] == [("d", 2), ("t", None)]


def test_recipes_on_one_table_share_its_typing(spark):
    df = spark.createDataFrame([(1, "5"), (2, "x")], "id int, d string")
    with profile.shared_figures():
        assert coerce.column_decisions(df, ["d"], "id") is coerce.column_decisions(df, ["d"], "id")

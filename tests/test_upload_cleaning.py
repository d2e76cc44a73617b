"""Uploads cleaned by their own advice, on made-up lines."""

import re

import pytest
from pyspark.sql import functions as F

from tableprep.functions.copies import with_firsts
from tableprep.plans import batches, upload_cleaning
from tableprep.plans.batches import STAFF_DATA

SCHEMA = "batch_id long, line_no long, " + ", ".join(f"{c} string" for c in STAFF_DATA)


def line(batch, number, **cells):
    # Made up for the test.
    usual = {"employee_id": str(number), "age": "40", "salary": "100", "department": "Ops", "join_date": "2020-01-01", "is_remote": "yes"}
    return (batch, number, *[{**usual, **cells}.get(c) for c in STAFF_DATA])


def test_fills_by_kind_and_leaves_repeated_records_out(spark, scratch):
    rows = [line(1, 1, join_date=None, salary="100"), line(1, 2, age="NA", salary="100"),
            line(1, 3, join_date="2021-05-06", age="41", department="HR", is_remote="no"),
            line(1, 4, join_date="", salary=None, department=None, is_remote="?"), line(1, 5, salary="900", department="HR"),
            line(1, 6, employee_id="5", salary="900", department="HR"), line(1, 6, employee_id="5", salary="900", department="HR"),
            line(1, 7, employee_id="7", salary="100", age=None), line(1, 8, employee_id="7", salary="100", age=None),
            line(2, 1, join_date=None, department=None), line(2, 2, join_date="2001-01-01", department="Law")]
    rows[5] = rows[6] = (1, 6, *rows[4][2:])
    found = upload_cleaning.clean_uploads(spark.createDataFrame(rows, SCHEMA), f"{scratch}/cleaned").collect()
    cells = {(r.batch_id, r.line_no, r.column_name): (r.action, r.number, r.text) for r in found}
    assert len(cells) == len(found)
    assert cells[1, 1, "join_date"] == ("directional", None, "2020-01-01 00:00:00")
    assert cells[1, 4, "join_date"] == ("directional", None, "2021-05-06 00:00:00")
    assert cells[2, 1, "join_date"] == ("directional", None, "2001-01-01 00:00:00")
    assert cells[1, 4, "department"] == ("mode", None, "Ops")
    assert cells[2, 1, "department"] == ("mode", None, "Law")
    assert cells[1, 8, "age"][0] == "median" and cells[1, 8, "age"][1] == 40.0
    assert cells[1, 4, "salary"][0] == "median" and cells[1, 4, "salary"][1] == 100.0
    cleaned = {(r.batch_id, r.line_no): r for r in spark.read.parquet(f"{scratch}/cleaned").collect()}
    assert sorted(cleaned) == [(1, n) for n in (1, 2, 3, 4, 5, 7)] + [(2, 1), (2, 2)]
    assert cleaned[1, 4].salary == "100" and cleaned[1, 4].join_date == "2021-05-06 00:00:00" and cleaned[1, 2].age == "40"
    assert cleaned[2, 1].department == "Law" and cleaned[1, 1].notes is None


def test_few_gaps_stay_and_even_numbers_take_the_mean(spark, scratch):
    rows = [line(1, n, age=str(30 + n % 3) if n > 2 else None, salary=None if n == 1 else "5", office=None) for n in range(1, 31)]
    found = upload_cleaning.clean_uploads(spark.createDataFrame(rows, SCHEMA), f"{scratch}/cleaned").collect()
    assert {(r.line_no, r.column_name, r.action) for r in found} == {(1, "age", "mean"), (2, "age", "mean")}
    ages = [30 + n % 3 for n in range(3, 31)]
    assert found[0].number == pytest.approx(sum(ages) / len(ages))


def test_empty_table(spark, scratch):
    assert upload_cleaning.clean_uploads(spark.createDataFrame([], SCHEMA), f"{scratch}/cleaned").collect() == []


def test_dates_reach_over_parts_of_a_batch(spark, scratch, monkeypatch):
    monkeypatch.setattr(batches, "PART_LINES", 2)
    dates = {4: "2020-01-04", 5: "2020-01-05", 11: "2020-01-11"}
    rows = [line(b, n, join_date=dates.get(n)) for b in (1, 2) for n in range(1, 13)] + [line(3, 1, join_date=None)]
    found = upload_cleaning.clean_uploads(spark.createDataFrame(rows, SCHEMA), f"{scratch}/cleaned").where("column_name = 'join_date'").collect()
    near = {1: 4, 2: 4, 3: 4, 6: 5, 7: 5, 8: 5, 9: 5, 10: 5, 12: 11}
    assert {(r.batch_id, r.line_no): r.text for r in found} == {(b, n): f"{dates[at]} 00:00:00" for b in (1, 2) for n, at in near.items()}
    cleaned = spark.read.parquet(f"{scratch}/cleaned").where("batch_id = 2").collect()
    assert {r.line_no: r.join_date for r in cleaned} == {n: f"{dates[near.get(n, n)]} 00:00:00" for n in range(1, 13)}


def test_first_of_equal_rows(spark):
    rows = [(1, 5, "a"), (1, 3, "a"), (1, 3, "a"), (2, 9, "a"), (1, 4, None), (1, 2, None), (1, 8, "b")]
    found = with_firsts(spark.createDataFrame(rows, "batch long, line long, name string"), "line", ["batch", "name"]).collect()
    assert sorted((r.batch, r.line, r.first) for r in found) == [(1, 2, True), (1, 3, True), (1, 4, False), (1, 5, False), (1, 8, True), (2, 9, True)]


def test_lines_are_typed_by_methods_short_enough_to_be_compiled(spark, capsys):
    lines = spark.createDataFrame([line(1, 1)], SCHEMA).withColumn("first", F.lit(True)).withColumn(batches.PART, batches.batch_part())
    decisions = batches.batch_decisions(batches.data_cells(lines, upload_cleaning.FILLED))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the plan has no generated code before it runs
    try:
        capsys.readouterr()
        upload_cleaning.typed_lines(lines, decisions).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # The JVM never compiles methods of more than 8,000 bytes.
    assert sizes and max(sizes) <= 8000

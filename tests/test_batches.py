"""How work over uploaded staff lines is laid out. All lines here are made up."""

import contextlib
import io

import numpy as np
import pytest

from tableprep.functions import copies, stats
from tableprep.plans import batches


def _plan(df):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


@pytest.fixture
def lines(spark):
    rest = [f"cast(null as string) as {c}" for c in batches.STAFF_DATA[3:]]
    return spark.range(200).selectExpr(
        "id % 3 as batch_id", "id as line_no", "cast('2024-01-01' as timestamp_ntz) as received_at", "concat('E', id) as employee_id",
        "cast(20 + id % 40 as string) as age", "cast(1000 * (id % 7) as string) as salary", *rest)


def test_upload_profile_types_each_line_once(lines):
    profile = batches.upload_profile_by_batch(lines)
    assert "RLIKE" not in _plan(profile)
    ages = {r.batch_id: r for r in profile.where("column_name = 'age'").collect()}
    for batch, row in ages.items():
        values = [20 + i % 40 for i in range(200) if i % 3 == batch]
        assert (row.to_type, row.present, row.unique_values) == ("bigint", len(values), len(set(values)))
        assert [row.q1, row.median, row.q3] == pytest.approx(list(np.quantile(values, [0.25, 0.5, 0.75])))


def test_a_large_group_leaves_small_ones_to_the_plain_quantiles(spark, monkeypatch):
    monkeypatch.setattr(stats, "ACCURACY", 100)
    monkeypatch.setattr(stats, "SMALL_GROUP", 400)
    values = spark.range(2000).selectExpr("if(id < 30, cast(id % 3 as int), 9) as g", "cast(id * 7 % 1999 as double) as v")
    got = {r.g: r for r in stats.quantiles_long(values, ["g"], [0.25, 0.5], ["a", "b"]).collect()}
    assert sorted(got) == [0, 1, 2, 9]
    for g, row in got.items():
        mine = [i * 7 % 1999 for i in range(2000) if (i % 3 if i < 30 else 9) == g]
        assert row.n == len(mine) and [row.a, row.b] == pytest.approx(list(np.quantile(mine, [0.25, 0.5])))


def test_batch_scores_type_each_line_once(lines):
    scores = batches.batch_quality_scores(lines.unionByName(lines))
    assert "RLIKE" not in _plan(scores)
    assert {r.batch_id: (r.lines, r.duplicate_lines) for r in scores.collect()} == {0: (67, 0), 1: (67, 0), 2: (66, 0)}


def test_batch_scores_write_no_typed_values(lines, monkeypatch):
    written = {}

    def write(df, name):
        written[name] = df.columns
        return materialize(df, name)

    materialize = batches.materialize
    monkeypatch.setattr(batches, "materialize", write)
    batches.batch_quality_scores(lines)
    assert written["typed-lines"] == ["batch_id", "_part", "numbers", "gaps", "digest"]


def test_typing_moves_no_cells(lines):
    typed = batches.auto_convert_by_batch(lines)
    assert "Exchange hashpartitioning" not in _plan(typed)
    assert {r.to_type for r in typed.where("column_name = 'salary'").collect()} == {"bigint"}
    assert typed.count() == 200 * len(batches.STAFF_DATA)


def test_only_rows_that_may_be_copies_move(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (1, None), (1, None), (2, "a"), (None, "b")], "id int, name string")
    kept = copies.without_copies(rows)
    assert "Exchange hashpartitioning" not in _plan(kept)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, "a"), (1, None), (2, "a"), (None, "b")], key=str)


def test_scores_write_only_lines_that_came_twice_before_typing(lines, monkeypatch):
    written, write = {}, copies.materialize

    def record(df, name):
        written[name] = write(df, name)
        return written[name]

    monkeypatch.setattr(copies, "materialize", record)
    scores = batches.batch_quality_scores(lines.unionByName(lines.where("line_no < 5")))
    assert written["compared-rows"].count() == 5
    assert {r.batch_id: (r.lines, r.duplicate_lines) for r in scores.collect()} == {0: (67, 0), 1: (67, 0), 2: (66, 0)}

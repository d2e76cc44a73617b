"""Groups of lines that describe one person, on made-up lines and against every pair compared."""

import os

from pyspark.sql import functions as F

from tableprep.plans import people

CELLS = people.COMPARED
SCHEMA = "batch_id long, line_no long, " + ", ".join(f"{c} string" for c in CELLS)
# Made up for the test.
ANNA = ["17", "41", "52000", "Sales", "France", "2019-03-01", "yes", "4", "6.5"]


def changed(**cells):
    return [cells.get(c, v) for c, v in zip(CELLS, ANNA)]


def test_one_cell_may_differ_and_chains_count(spark):
    rows = [(2, 1, *ANNA), (2, 1, *ANNA),
            (1, 9, *changed(employee_id="18", salary="5.2e4", department=" SALES ", join_date="03/01/2019")),
            (3, 1, *changed(employee_id="18", age="42")),
            (3, 2, *changed(age=None)), (4, 1, *changed(age=None, salary="NA")),
            (5, 1, *changed(age="50", salary="1", country="Spain"))]
    found = {tuple(r) for r in people.repeated_people(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {(b, n, 1, 9, 4) for b, n in ((2, 1), (1, 9), (3, 1), (3, 2))}


def test_empty_table(spark):
    assert people.repeated_people(spark.createDataFrame([], SCHEMA)).collect() == []


def test_same_groups_as_with_all_pairs_compared(spark, data_dir):
    staff = spark.read.parquet(os.path.join(data_dir, "sf0.001", "staff_rows.parquet"))
    lines = staff.select("batch_id", "line_no", *[people.comparable(c).alias(c) for c in CELLS]).distinct().toPandas()
    ids = list(zip(lines.batch_id.tolist(), lines.line_no.tolist()))
    equal = sum((lines[c].to_numpy()[:, None] == lines[c].to_numpy()[None, :]) & lines[c].notna().to_numpy()[:, None] for c in CELLS)
    group = dict(zip(ids, ids))

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for i, j in zip(*(equal >= len(CELLS) - 1).nonzero()):
        if i < j:
            a, b = sorted((root(ids[i]), root(ids[j])))
            group[b] = a
    sizes = {}
    for x in ids:
        sizes[root(x)] = sizes.get(root(x), 0) + 1
    want = {(*x, *root(x), sizes[root(x)]) for x in ids if sizes[root(x)] > 1}
    assert want
    assert {tuple(r) for r in people.repeated_people(staff).select(*["batch_id", "line_no", "group_batch_id", "group_line_no",
                                                                    F.col("group_size").cast("long")]).collect()} == want


def test_keys_of_many_lines_give_the_same_groups(spark, monkeypatch):
    monkeypatch.setattr(people, "MANY_LINES", 3)
    rows = [(1, n, *ANNA) for n in range(1, 7)] + [(2, 1, *changed(age="42")), (3, 1, *changed(age="42", salary="1"))]
    found = {tuple(r) for r in people.repeated_people(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {(b, n, 1, 1, 8) for b, n, *_ in rows}

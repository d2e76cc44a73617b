import datetime as dt

from pyspark.sql import functions as F

from tableprep.streaming import staff_lines

DATA = staff_lines.STAFF_DATA
SCHEMA = ("batch_id bigint, line_no bigint, received_at timestamp_ntz, "
          + ", ".join(f"{c} string" for c in DATA))


def _row(batch, line, minute, *cells):
    cells = list(cells) + [None] * (len(DATA) - len(cells))
    return (batch, line, dt.datetime(2024, 1, 1, 0, minute), *cells)


# Made-up staff lines: copies of a line, equal data under new line numbers,
# missing tokens and a late line.
PART1 = [_row(1, 1, 0, "E1", "30", "NA"), _row(1, 2, 1, "E2", "", "100"), _row(1, 2, 1, "E2", "", "100"),
         _row(2, 1, 2, "E9", "n/a")]
PART2 = [_row(1, 3, 3, "E1", "30", "NA"), _row(1, 1, 0, "E1", "30", "NA"), _row(2, 2, 4, None, "unknown")]
PART3 = [_row(1, 4, 59, "E4", "-"), _row(2, 1, 2, "E9", "n/a")]


def _write(spark, rows, path):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def _expected(spark, rows):
    lines = spark.createDataFrame(rows, SCHEMA).dropDuplicates(["batch_id", "line_no"]).collect()
    out = {}
    for r in lines:
        o = out.setdefault(r.batch_id, {"lines": 0, "missing": 0, "tuples": set(), "first": r.received_at,
                                        "last": r.received_at})
        o["lines"] += 1
        o["missing"] += sum(1 for c in DATA if r[c] is None or r[c] in ("", "NA", "n/a"))
        o["tuples"].add(tuple(r[c] for c in DATA))
        o["first"] = min(o["first"], r.received_at)
        o["last"] = max(o["last"], r.received_at)
    return {b: (o["lines"], o["missing"], o["lines"] - len(o["tuples"]), o["first"], o["last"]) for b, o in out.items()}


def test_stream_restarts_without_losing_or_doubling(spark, scratch):
    src, out = f"{scratch}/landing", f"{scratch}/state"
    schema = spark.createDataFrame([], SCHEMA).schema
    _write(spark, PART1, f"{src}/part1")
    staff_lines.run_stream(staff_lines.staff_stream_source(spark, src, "part*", schema, 1), out)
    _write(spark, PART2, f"{src}/part2")
    _write(spark, PART3, f"{src}/part3")
    # Restart from the same checkpoint: only the new files are read.
    staff_lines.run_stream(staff_lines.staff_stream_source(spark, src, "part*", schema, 1), out)
    staff_lines.run_stream(staff_lines.staff_stream_source(spark, src, "part*", schema, 1), out)

    loaded = staff_lines.loaded_lines(spark, out)
    assert loaded.count() == loaded.select("batch_id", "line_no").distinct().count() == 6
    got = {r.batch_id: (r.lines, r.missing_cells, r.duplicate_lines, r.first_received, r.last_received)
           for r in staff_lines.batch_overview(spark, out).collect()}
    assert got == _expected(spark, PART1 + PART2 + PART3)
    missing = {(r.batch_id, r.column_name): r.missing_count for r in staff_lines.missing_by_batch(spark, out).collect()}
    assert missing[(1, "age")] == 1 and missing[(1, "salary")] == 3 and missing[(2, "employee_id")] == 1
    assert len(missing) == 2 * len(DATA)


def test_replayed_epoch_gives_same_state(spark, scratch):
    out = f"{scratch}/state"
    loader = staff_lines.StaffLineLoader(out)
    batch = spark.createDataFrame(PART1, SCHEMA)
    loader(batch, 0)
    loader(spark.createDataFrame(PART2, SCHEMA), 1)
    before = sorted(staff_lines.batch_overview(spark, out).collect())
    # A failure after epoch 1 wrote its output: Spark runs epoch 1 again.
    loader(spark.createDataFrame(PART2, SCHEMA), 1)
    assert sorted(staff_lines.batch_overview(spark, out).collect()) == before
    assert staff_lines.loaded_lines(spark, out).where(F.col("batch_id") == 1).count() == 3

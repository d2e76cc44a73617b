import pytest
from pyspark.sql import functions as F

from tableprep.sources import csv_export, csv_files
from tableprep.sources.staff_records import staff_records

# Every file below is made up for the test.
FILES = {
    1: "id,name,score\n1,Ann,10\n2,Bob,\n".encode("utf-8"),
    2: "\ufeffid,\"full name\",note.text\r\n1,\"Smith, J\",\"said \"\"hi\"\"\"\r\n2,,NA\r\n".encode("utf-8"),
    3: "id,city\n1,Zürich\n2,Málaga\n".encode("latin-1"),
    4: b"",
    5: b"   \n  \n",
    6: "id,a\n1,\"unclosed\n2,x\n".encode("utf-8"),
    7: "id,a\n1,x,extra\n".encode("utf-8"),
    8: "id,a\n".encode("utf-8"),
    9: "id,a,b\n1,x\n\n2,\"line\nbreak\",\"\"\n".encode("utf-8"),
}


@pytest.fixture
def files(spark):
    return spark.createDataFrame([(k, 100, f"f{k}.csv", v) for k, v in FILES.items()],
                                 "file_id bigint, batch_id bigint, file_name string, content binary")


def test_encoding_detection(files):
    got = {r.file_id: (r.bytes, r.encoding, r.has_bom) for r in csv_files.detect_encoding(files).collect()}
    assert got[2] == (len(FILES[2]), "utf-8", True)
    assert got[3][1] == "latin1" and got[4] == (0, "utf-8", False)


def test_outcomes(files):
    parsed = csv_files.parse_csv_files(files)
    out = {r.file_id: r for r in csv_files.file_outcomes(parsed).collect()}
    assert (out[1].status, out[1].row_count, out[1].column_count) == ("ok", 2, 3)
    assert out[4].status == "error" and out[4].reason == "no_header"
    assert out[5].status == "error" and out[5].reason == "no_header"
    assert out[6].reason == "unclosed_quote"
    assert out[7].reason == "too_many_fields"
    assert (out[8].status, out[8].row_count) == ("ok", 0)
    assert (out[9].status, out[9].row_count) == ("ok", 2)


def test_cells(files):
    cells = csv_files.scan_cells(csv_files.parse_csv_files(files))
    got = {(r.file_id, r.record_no, r.field_no): (r.header, r.value) for r in cells.collect()}
    assert got[(2, 1, 2)] == ("full name", "Smith, J")
    assert got[(2, 1, 3)] == ("note.text", 'said "hi"')
    assert got[(2, 1, 1)] == ("id", "1")
    assert got[(2, 2, 3)] == ("note.text", None)
    assert got[(3, 1, 2)] == ("city", "Zürich")
    assert got[(1, 2, 3)] == ("score", None)
    # Short record padded; quoted line break kept; quoted empty is missing.
    assert got[(9, 1, 3)] == ("b", None)
    assert got[(9, 2, 2)] == ("a", "line\nbreak")
    assert got[(9, 2, 3)] == ("b", None)
    assert not any(k[0] in (4, 5, 6, 7) for k in got)


def test_strict_types(files):
    cells = csv_files.scan_cells(csv_files.parse_csv_files(files))
    types = {(r.file_id, r.field_no): r.data_type for r in csv_files.strict_column_types(cells).collect()}
    assert types[(1, 1)] == "bigint" and types[(1, 3)] == "bigint" and types[(1, 2)] == "string"


def test_text_after_a_quote_and_lone_carriage_returns_are_kept(spark):
    content = b'id,a\r\n1,"x"y\r\n2,p\rq\r\n3,"m\r\nn\ro"\r\n4,e"f"\r'
    files = spark.createDataFrame([(1, content)], "file_id bigint, content binary")
    parsed = csv_files.parse_csv_files(files)
    assert {r.record_no: r.value for r in csv_files.scan_cells(parsed).where("field_no = 2").collect()} == {
        1: "xy", 2: "p\rq", 3: "m\r\nn\ro", 4: 'e"f"\r'}


def test_large_files_come_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(csv_files, "CHUNK_CELLS", 10)
    files = spark.createDataFrame([(1, "a,b\n".encode() + b"".join(b"%d,x\n" % i for i in range(1, 24)))], "file_id bigint, content binary")
    parsed = csv_files.parse_csv_files(files)
    assert parsed.count() == 5 and csv_files.file_outcomes(parsed).first().row_count == 23
    cells = csv_files.scan_cells(parsed).where("field_no = 1").collect()
    assert sorted((r.record_no, r.value) for r in cells) == [(i, str(i)) for i in range(1, 24)]


def cells_by_file(spark, store):
    rows = csv_files.stored_rows(spark, store).collect()
    found = {}
    for r in rows:
        found.setdefault(r.file_id, []).append((r.record_no, r.field_no))
    assert all(len(set(cells)) == len(cells) for cells in found.values())
    return {k: len(cells) for k, cells in found.items()}


def test_ingest_resumes_without_doubling(spark, files, scratch):
    out = f"{scratch}/ingest"
    assert csv_files.ingest_csv_files(files.where("file_id <= 3"), out).count() == 3
    # A stopped run: rows written, log entries missing. It must stay invisible.
    cells = csv_files.typed_cells(csv_files.scan_cells(csv_files.parse_csv_files(files.where("file_id = 9"))))
    cells.write.parquet(f"{out}/rows/part=stopped")
    assert set(cells_by_file(spark, out)) == {1, 2, 3}
    report = csv_files.ingest_csv_files(files, out)
    assert {r.file_id: r.outcome for r in report.collect()} == {i: "unchanged" if i <= 3 else "new" for i in FILES}
    assert cells_by_file(spark, out) == {1: 6, 2: 6, 3: 4, 9: 6}
    quarantine = {r.file_id for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert quarantine == {4, 5, 6, 7}
    assert csv_files.ingest_csv_files(files, out).where("outcome <> 'unchanged'").count() == 0
    assert cells_by_file(spark, out) == {1: 6, 2: 6, 3: 4, 9: 6}


def test_corrected_files_replace_their_records(spark, files, scratch):
    out = f"{scratch}/store"
    csv_files.ingest_csv_files(files, out)
    corrected = {1: b"id,name\n1,Ann\n", 6: b"id,a\n1,closed\n", 9: b'id,"a\n'}
    late = spark.createDataFrame([(k, 1, "late.csv", v) for k, v in corrected.items()], files.schema)
    second = csv_files.ingest_csv_files(files.where(~F.col("file_id").isin(list(corrected))).unionByName(late), out)
    found = {r.file_id: (r.outcome, r.status, r.row_count) for r in second.collect()}
    assert found[1] == ("replaced", "ok", 1) and found[6] == ("replaced", "ok", 1) and found[9] == ("replaced", "error", None)
    assert found[2] == ("unchanged", "ok", 2) and found[4] == ("unchanged", "error", None)
    assert cells_by_file(spark, out) == {1: 2, 2: 6, 3: 4, 6: 2}


def test_staff_records_whatever_the_header(spark):
    contents = {
        1: '"Employee ID",AGE,Dept.,age,id,Perf. Score\n7,30,Ops,99,x,NA\n8,,"R&D, Oslo"\n',
        2: "salary (EUR),Remote?\n 10 ,yes\n",
        3: "colour,size\nred,1\n",
        4: 'notes\n"open\n',
    }
    files = spark.createDataFrame([(k, 100 + k, "f.csv", v.encode()) for k, v in contents.items()],
                                  "file_id bigint, batch_id bigint, file_name string, content binary")
    found = {(r.file_id, r.record_no): r.asDict() for r in staff_records(files).collect()}
    filled = {k: {c: v for c, v in r.items() if v is not None and c not in ("file_id", "record_no")} for k, r in found.items()}
    assert filled == {(1, 1): {"batch_id": 101, "employee_id": "7", "age": "30", "department": "Ops"},
                      (1, 2): {"batch_id": 101, "employee_id": "8", "department": "R&D, Oslo"},
                      (2, 1): {"batch_id": 102, "salary": " 10 ", "is_remote": "yes"}, (3, 1): {"batch_id": 103}}


def test_export_round_trip(spark, scratch):
    # Made-up rows with text that needs quoting.
    rows = [(1, 'a "quoted", text\nwith a break', 1.1, None), (2, "  padded  ", float("nan"), "Zürich"),
            (3, "", 0.1 + 0.2, "x")]
    df = spark.createDataFrame(rows, "id bigint, t string, d double, s string")
    csv_export.export_csv(df, f"{scratch}/csv")
    back = {r.id: r for r in csv_export.read_exported_csv(spark, f"{scratch}/csv", df.schema).collect()}
    assert back[1].t == 'a "quoted", text\nwith a break' and back[1].s is None
    assert back[2].t == "  padded  " and back[2].d is None and back[2].s == "Zürich"
    assert back[3].t is None and back[3].d == 0.1 + 0.2

"""CSV export parsing and the labeled table's CSV round trip."""

import csv
import io
import math
import tempfile

import pytest

from thermoguard.sources import csv_files as C
from thermoguard.sources.tables import EXPORT_LINES, LABELED_READINGS, read_table

# Export files made up for this test: a byte-order mark, CR line ends, quoted
# commas and quotes, missing-value tokens, short rows, a blank line, and a second
# file whose header lists the columns in another order.
FILES = {
    "a.csv": [
        '﻿id,room_id,noted_date,temp,out/in\r',
        'r1,"hall, east",08-12-2026 09:30,21.5,In\r',
        'r2,"say ""hi""",08-12-2026 09:31,NA,Out\r',
        'r3,lab,08-12-2026 09:32,,In',
        'r4,lab,08-12-2026 09:33,nan,null',
        '',
        'r5,lab',
        'r6,"",08-12-2026 09:34,-3e1,Out',
    ],
    "b.csv": [
        'out/in,temp,id,room_id,noted_date',
        'Out,19.25,s1,roof,09-12-2026 10:00',
        'In,N/A,s2,cellar,09-12-2026 10:01',
    ],
}


def plain_parse():
    out = []
    for lines in FILES.values():
        text = "\n".join(line.lstrip("﻿").rstrip("\r") for line in lines)
        reader = csv.reader(io.StringIO(text))
        header = next(reader)
        for fields in reader:
            if not fields:
                continue
            rec = {}
            for name in C.RAW_CSV_COLUMNS:
                v = fields[header.index(name)] if header.index(name) < len(fields) else None
                if v in C.MISSING_TOKENS:
                    v = None
                rec[C.COLUMN_NAMES.get(name, name)] = v
            if rec["temp"] is not None:
                rec["temp"] = float(rec["temp"])
            out.append(tuple(rec[c] for c in ["id", "room_id", "noted_date", "temp", "out_in"]))
    return sorted(out, key=repr)


def test_parse_export_lines_matches_csv_module(spark):
    rows = [(f, i + 1, line) for f, lines in FILES.items() for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    got = sorted((tuple(r) for r in C.parse_export_lines(df).collect()), key=repr)
    assert got == plain_parse()


def test_parse_without_header_broadcast_gives_the_same_rows(spark, monkeypatch):
    # Too many headers to broadcast: lines meet their header through a shuffle join.
    monkeypatch.setattr(C, "HEADER_BROADCAST_CHARS", 0)
    rows = [(f, i + 1, line) for f, lines in FILES.items() for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    parsed = C.parse_export_lines(df)
    plan = parsed._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan
    got = sorted((tuple(r) for r in parsed.collect()), key=repr)
    assert got == plain_parse()


def test_read_export_files(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, lines in FILES.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    got = sorted((tuple(r) for r in C.read_export_files(spark, folder).collect()), key=repr)
    assert got == plain_parse()


def test_audit_counts_broken_lines(spark):
    # Lines made up for this test, with faults of each kind.
    files = {
        "a.csv": ["\ufeffid,room_id,noted_date,temp,out/in\r", "1,r,d,20.5,In\r", "\r", '"2,x",r,d,NA,Out\r', "3,r,d,,in\r", "4,r,d,1e999,Out\r", "5,r,d,warm,NA\r", "6,r,d\r", '7,"r,d,1\r'],
        "b.csv": ["out/in,id", "In,1", ",2", "Out"],
        "empty.csv": ["id,room_id,noted_date,temp,out/in"],
    }
    rows = [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    got = {r[0]: tuple(r)[1:] for r in C.audit_export_files(df).collect()}
    assert got == {"a.csv": (7, 4, 2, 4, 2), "b.csv": (3, 3, 0, 1, 1), "empty.csv": (0, 0, 0, 0, 0)}


def test_export_table_parses_every_line(spark, odd_dir):
    lines = read_table(spark, odd_dir, EXPORT_LINES)
    parsed = C.parse_export_lines(lines)
    headers = lines.where("line_no = 1").select("file_name").distinct().count()
    data_lines = lines.where("line_no > 1").count()
    blank = lines.where("line_no > 1 and (line = '' or line = '\r')").count()
    assert parsed.count() == data_lines - blank
    assert headers >= 1


def _key(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)


def test_labeled_round_trip(spark, odd_dir):
    labeled = read_table(spark, odd_dir, LABELED_READINGS)
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/labeled"
    C.write_labeled_csv(labeled, path)
    C.write_labeled_csv(labeled, path)  # a second write replaces the first
    back = C.read_labeled_csv(spark, path)
    want = sorted((_key(r) for r in labeled.collect()), key=repr)
    got = sorted((_key(r) for r in back.collect()), key=repr)
    assert got == want


def test_missing_labeled_input_is_an_error(spark):
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/absent"
    with pytest.raises(C.MissingInputError):
        C.read_labeled_csv(spark, path).count()

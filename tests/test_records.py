"""Records that span lines, against a plain reading of the same text."""

import os
import random

import pytest

from plain_csv import plain_records, plain_value
from tidewater.plans.ingest import report_quarantine
from tidewater.plans.validation import record_problems
from tidewater.sources import csv as csv_source
from tidewater.sources.csv import index_records, read_csv_records


def made_up_file(seed: int, rows: int, breaks_off: bool) -> str:
    """Made-up CSV text with quoted commas, quotes and line breaks, blank and over-long lines."""
    chance = random.Random(seed)
    pieces = ["1", "x", "", " y ", '"a,b"', '"say ""so"""', '"two\nlines"', '"\n\n,"', '""', 'mid"dle,q"uote', "NA"]
    lines = [",".join(chance.choice(pieces) for _ in range(chance.choice([3, 3, 3, 2, 4]))) for _ in range(rows)]
    lines[rows // 2] = ""
    lines[rows // 3] = '"' + "long, text\n" * 300 + '",2,3'
    return "\n".join(["a,b,c", *lines, *(['1,"never closed', "", "2,3,4"] if breaks_off else [])])


@pytest.fixture(params=["broadcast", "shuffled"])
def landed(request, tmp_dir, monkeypatch):
    if request.param == "shuffled":
        monkeypatch.setattr(csv_source, "MAX_BROADCAST_CHARS", 0)
    files = {f"in/{name} {seed}+.csv": made_up_file(seed, 400, seed == 2) for seed, name in enumerate("abc")}
    os.makedirs(os.path.join(tmp_dir, "in"))
    for name, text in files.items():
        with open(os.path.join(tmp_dir, name), "w", encoding="utf-8", newline="") as file:
            file.write(text)
    return tmp_dir, files


def test_records_and_quarantine_do_not_depend_on_how_files_are_split(spark, landed):
    root, files = landed
    kept, rejected = [], set()
    for name, text in sorted(files.items()):
        for line_no, line, fields, closed in plain_records(text)[1:]:
            if not closed or len(fields) > 3:
                rejected.add((name, line_no, line, "too_long" if closed else "unclosed_quote"))
            elif line:
                values = [plain_value(field) for field in fields]
                kept.append((len(kept), name, line_no, line, *values, *[None] * (3 - len(values))))
    for size in ("700", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        try:
            records, quarantined, names = read_csv_records(spark, root, across_lines=True)
            rows = index_records(records).orderBy("index").select("index", "file_name", "line_no", "line", *names)
            assert [tuple(row) for row in rows.collect()] == kept
            found = quarantined.select("file_name", "line_no", "line", "reason").collect()
            assert len(found) == len(rejected) and {tuple(row) for row in found} == rejected
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
            spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize("block_lines", [3, 65536])
def test_validation_equals_a_plain_reading(spark, block_lines):
    rows, expected = [], set()
    for seed in range(4):
        text, name = made_up_file(seed, 120, seed > 1), f"f{seed}"
        rows += [(name, number, line) for number, line in enumerate(text.split("\n"), 1)]
        for line_no, line, fields, closed in plain_records(text)[1:]:
            problem = "blank" if not line else "short" if len(fields) < 3 else "long" if len(fields) > 3 else None
            problem = problem if closed else "unclosed_quote"
            if problem:
                expected.add((name, line_no, problem, len(fields)))
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    found = record_problems(lines, block_lines).collect()
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected


def test_report_names_each_bad_value_with_its_record(spark, tmp_dir):
    # Made-up trips: a bad time, a word for a number, a whole number for a double, markers.
    text = 'id,at,miles,note\n1,2021-02-30 08:00:00,5,"a\nb"\nx,,NA,\n 2,2021-02-28 08:00:00,1.5,ok\n1,2,3,4,5\n3,"8:00",,"\n'
    with open(os.path.join(tmp_dir, "yellow_tripdata_1.csv"), "w") as file:
        file.write(text)
    types = {"id": "BIGINT", "at": "TIMESTAMP_NTZ", "miles": "DOUBLE", "note": "STRING"}
    found = report_quarantine(spark, tmp_dir, os.path.join(tmp_dir, "report"), types).drop("file_name")
    assert {tuple(row) for row in found.collect()} == {
        (2, "bad_time", "at", "2021-02-30 08:00:00", '1,2021-02-30 08:00:00,5,"a\nb"'),
        (4, "bad_value", "id", "x", "x,,NA,"),
        (5, "bad_value", "id", " 2", " 2,2021-02-28 08:00:00,1.5,ok"),
        (6, "too_long", None, None, "1,2,3,4,5"),
        (7, "unclosed_quote", None, None, '3,"8:00",,"'),
    }

import os

import pytest

from tidewater.sources.csv import HeaderMismatch, index_records, read_csv_multiline, read_csv_records


def _write(root, name, text):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def test_records_quotes_padding_quarantine_and_blank_lines(spark, tmp_dir):
    # Made-up trip-like lines covering quoting, empty fields, short, long and blank lines.
    text = "\n".join(
        [
            "a,b,c",
            '1,"x, y",3',
            '2,"say ""hi""",',
            ",,",
            "",
            "4,short",
            "5,6,7,8",
            '"7", padded ,NA',
        ]
    )
    _write(tmp_dir, "landing/f1.csv", text)
    kept, bad, names = read_csv_records(spark, tmp_dir, "*.csv")
    assert names == ["a", "b", "c"]
    got = sorted((r.line_no, r.a, r.b, r.c) for r in kept.collect())
    assert got == [
        (2, "1", "x, y", "3"),
        (3, "2", 'say "hi"', None),
        (4, None, None, None),
        (6, "4", "short", None),
        (8, "7", " padded ", "NA"),
    ]
    assert {r.file_name for r in kept.collect()} == {"landing/f1.csv"}
    assert [(r.file_name, r.line_no, r.line, r.reason) for r in bad.collect()] == [
        ("landing/f1.csv", 7, "5,6,7,8", "too_long")
    ]


def test_files_with_different_headers_fail(spark, tmp_dir):
    _write(tmp_dir, "f1.csv", "a,b\n1,2")
    _write(tmp_dir, "f2.csv", "b,a\n1,2")
    with pytest.raises(HeaderMismatch):
        read_csv_records(spark, tmp_dir, "*.csv")


def test_case_only_duplicate_header_fails(spark, tmp_dir):
    _write(tmp_dir, "f1.csv", "a,A\n1,2")
    with pytest.raises(HeaderMismatch):
        read_csv_records(spark, tmp_dir, "*.csv")


def test_multiline_zone_file_keeps_text_exactly(spark, tmp_dir):
    # Made-up zone rows: commas, doubled quotes, a line break, markers and blanks.
    text = '"LocationID","Borough","Zone"\n1,North,Harbor\n2,South,"Mill, ""Old"""\n3,Unknown,NA\n4,N/A,\n5, x ,"Ferry\nAnnex"'
    path = _write(tmp_dir, "taxi_zone_lookup.csv", text)
    rows = [tuple(r) for r in read_csv_multiline(spark, path).collect()]
    assert rows == [
        ("1", "North", "Harbor"),
        ("2", "South", 'Mill, "Old"'),
        ("3", "Unknown", "NA"),
        ("4", "N/A", None),
        ("5", " x ", "Ferry\nAnnex"),
    ]


def test_rows_and_index_do_not_depend_on_how_later_passes_are_split(spark, tmp_dir):
    # A blank and an over-long line now and then, so that index and line number drift apart.
    expected = []
    for name in ("a.csv", "b.csv"):
        lines = ["n,v"]
        for i in range(2, 3000):
            lines.append("" if i % 97 == 0 else "1,2,3" if i % 101 == 0 else f"{i},{name}")
            if lines[-1].endswith(name):
                expected.append((len(expected), i, str(i), name))
        _write(tmp_dir, name, "\n".join(lines))
    for before, after in (("1", "32"), ("32", "1")):
        try:
            spark.conf.set("spark.sql.files.minPartitionNum", before)
            spark.conf.set("spark.sql.files.openCostInBytes", "1000")
            records = index_records(read_csv_records(spark, tmp_dir, "*.csv")[0])
            spark.conf.set("spark.sql.files.minPartitionNum", after)
            rows = records.orderBy("index").collect()
        finally:
            spark.conf.unset("spark.sql.files.minPartitionNum")
            spark.conf.unset("spark.sql.files.openCostInBytes")
        assert [(r["index"], r.line_no, r.n, r.v) for r in rows] == expected


def test_lone_carriage_return_stays_in_its_line(spark, tmp_dir):
    _write(tmp_dir, "a.csv", "a,b\r\n1,x\ry\r\n2,z")
    kept, _, names = read_csv_records(spark, tmp_dir, "*.csv")
    assert names == ["a", "b"]
    assert sorted((r.line_no, r.a, r.b) for r in kept.collect()) == [(2, "1", "x\ry"), (3, "2", "z")]

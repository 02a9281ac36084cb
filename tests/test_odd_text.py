"""Text that once broke the CSV reader and the column rules; all of it is made up."""

import os

from pyspark.sql import functions as F

from tidewater.functions.timestamps import parse_timestamp_lenient
from tidewater.functions.types import infer_types
from tidewater.sources.csv import read_csv_records


def test_long_quoted_field_and_root_name_below_the_root(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "landing", "landing")
    os.makedirs(folder)
    long = "x" * 1_000_000
    with open(os.path.join(folder, "a.csv"), "w") as file:
        file.write(f'one,two\n"{long}",2\n"a ""b"", c",3\n')
    records, overlong, names = read_csv_records(spark, os.path.join(tmp_dir, "landing"), "*.csv")
    rows = records.orderBy("line_no").collect()
    assert [(row.one, row.two) for row in rows] == [(long, "2"), ('a "b", c', "3")]
    assert {row.file_name for row in rows} == {"landing/a.csv"}
    assert names == ["one", "two"] and overlong.count() == 0


def test_text_with_a_final_line_break_is_no_time_or_number(spark):
    frame = spark.createDataFrame([("2021-01-01 00:00:00\n", "1\n"), ("2021-01-01 00:00:00", "1")], "t string, n string")
    assert frame.where(parse_timestamp_lenient(F.col("t")).isNotNull()).count() == 1
    assert infer_types(frame, ["n"]) == {"n": "STRING"}

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tidewater.functions import (
    NULL_MARKERS,
    apply_types,
    infer_types,
    null_markers_to_null,
    parse_timestamps,
    zone_label,
)
from tidewater.functions.types import cast_text, cast_together


def test_every_marker_becomes_null_and_lookalikes_stay(spark):
    values = list(NULL_MARKERS) + ["Na", " NA", "none", "NA ", "text", None]
    df = spark.createDataFrame([(v, 1) for v in values], "a string, n int")
    out = null_markers_to_null(df)
    got = [r.a for r in out.collect()]
    assert got[: len(NULL_MARKERS)] == [None] * len(NULL_MARKERS)
    assert got[len(NULL_MARKERS):] == ["Na", " NA", "none", "NA ", "text", None]
    assert out.schema == df.schema
    twice = null_markers_to_null(out)
    assert [tuple(r) for r in twice.collect()] == [tuple(r) for r in out.collect()]


def test_marker_list_is_a_parameter(spark):
    df = spark.createDataFrame([("x",), ("NA",)], "a string")
    out = null_markers_to_null(df, markers=["x"])
    assert [r.a for r in out.collect()] == [None, "NA"]


def _types(spark, columns):
    n = max(len(v) for v in columns.values())
    rows = [tuple(columns[c][i] if i < len(columns[c]) else None for c in columns) for i in range(n)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    return infer_types(df), df


def test_type_inference_rules(spark):
    types, _ = _types(
        spark,
        {
            "ints": ["1", None, "3", "-4", "+5"],
            "floats": ["1", "2.5"],
            "exp": ["1e5", "-2", ".5"],
            "bools": ["True", "false", "TRUE"],
            "suffixed": ["1d", "2d"],
            "letters": ["y", "n"],
            "empty": [None, None],
            "huge": ["9223372036854775808"],
            "words": ["inf", "1"],
            "nan": ["nan"],
            "dates": ["2021-01-01 00:00:00"],
        },
    )
    assert types == {
        "ints": "BIGINT",
        "floats": "DOUBLE",
        "exp": "DOUBLE",
        "bools": "BOOLEAN",
        "suffixed": "STRING",
        "letters": "STRING",
        "empty": "STRING",
        "huge": "DOUBLE",
        "words": "STRING",
        "nan": "STRING",
        "dates": "STRING",
    }


def test_type_inference_ignores_order_and_splitting(spark):
    rows = [(str(i),) for i in range(50)] + [("2.5",)]
    df = spark.createDataFrame(rows, "a string")
    assert infer_types(df) == {"a": "DOUBLE"}
    assert infer_types(df.repartition(7)) == {"a": "DOUBLE"}
    assert infer_types(df.orderBy(F.desc("a")).coalesce(1)) == {"a": "DOUBLE"}


def test_apply_types_casts_without_rounding(spark):
    df = spark.createDataFrame([("1", "2.5", "True"), ("2", "1e2", "false")], "a string, b string, c string")
    out = apply_types(df, {"a": "BIGINT", "b": "DOUBLE", "c": "BOOLEAN"})
    assert [tuple(r) for r in out.collect()] == [(1, 2.5, True), (2, 100.0, False)]
    assert [f.dataType.simpleString() for f in out.schema] == ["bigint", "double", "boolean"]


def test_texts_cast_together_follow_the_rule_of_each(spark):
    texts = ["7", "+7", "-", "1-2", "1.5", ".5", "1e5", "1d", "inf", " 1", "1,2", "", None, "9223372036854775808"]
    texts += ["2021-01-01 00:00:00", "2021-02-30 00:00:00", "2021-01-01", "2021-01-01 00:00:00 "]
    df = spark.createDataFrame([([a, b],) for a in texts for b in texts], "texts array<string>")

    def alone(name):
        return F.transform("texts", lambda c: cast_text(c, name))

    for name in ("BIGINT", "DOUBLE", "TIMESTAMP_NTZ", "BOOLEAN"):
        assert not df.where(~alone(name).eqNullSafe(cast_together(F.col("texts"), name))).collect()


def test_texts_that_do_not_fit_are_kept_beside_the_cast(spark):
    df = spark.createDataFrame([("1", "x"), ("y", "2"), (None, None)], "a string, b string")
    out = apply_types(df, {"b": "STRING", "a": "BIGINT"}, misfits="texts")
    assert [tuple(r) for r in out.collect()] == [(1, "x", None), (None, "2", ["2", "y"]), (None, None, None)]


def test_code_for_casts_does_not_grow_with_the_columns(spark):
    names = [f"c{i}" for i in range(10)]
    df = spark.createDataFrame([tuple("0123456789"), (None, "x", *"23456789")], names)
    out = apply_types(df, dict.fromkeys(names, "BIGINT"))
    assert [tuple(r) for r in out.collect()] == [tuple(range(10)), (None, None, *range(2, 10))]
    assert out._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1


def test_lenient_parse_keeps_wall_clock_in_a_dst_gap(spark):
    texts = ["2021-03-14 02:30:00", "2021-02-30 08:15:00", "2021-02-01", "junk", None, "2021-1-1 1:2:3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = parse_timestamps(df, ["t"], strict=False)
    assert out.schema["t"].dataType.simpleString() == "timestamp_ntz"
    assert [r.t for r in out.collect()] == [dt.datetime(2021, 3, 14, 2, 30), None, None, None, None, None]


def test_strict_parse_fails_on_invalid_text_and_keeps_null(spark):
    ok = spark.createDataFrame([("2021-03-14 02:30:00",), (None,)], "t string")
    assert [r.t for r in parse_timestamps(ok, ["t"]).collect()] == [dt.datetime(2021, 3, 14, 2, 30), None]
    bad = spark.createDataFrame([("2021-02-30 08:15:00",)], "t string")
    with pytest.raises(PySparkException):
        parse_timestamps(bad, ["t"]).collect()


def test_zone_label_treats_null_parts_as_empty(spark):
    # Zone names here are made up for the test, with a quote, a comma and a line break.
    rows = [("North", "Harbor"), ("Unknown", None), (None, None), (None, 'Mill, "Old"\nAnnex'), (" a ", "É")]
    df = spark.createDataFrame(rows, "b string, z string")
    got = [r.l for r in df.select(zone_label("b", "z").alias("l")).collect()]
    assert got == ["North/Harbor", "Unknown/", "/", '/Mill, "Old"\nAnnex', " a /É"]

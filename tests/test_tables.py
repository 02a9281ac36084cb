import os

import pytest
from pyspark.sql import functions as F

from helpers import bag
from tidewater.sinks import tables


@pytest.fixture
def db(spark, tmp_dir):
    name = "t_" + os.path.basename(tmp_dir).replace("-", "_")
    tables.ensure_database(spark, name, f"{tmp_dir}/wh")
    return name


def test_append_creates_then_matches_by_name_and_keeps_repeats(spark, db):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "k long, v string")
    tables.append_rows(spark, df, f"{db}.t")
    tables.append_rows(spark, df.select("v", "k"), f"{db}.t")
    out = spark.table(f"{db}.t")
    assert out.columns == ["k", "v"]
    assert bag(out.collect()) == bag(df.collect() + df.collect())


def test_append_fills_missing_and_rejects_extra(spark, db):
    df = spark.createDataFrame([(1, "a", 2.0)], "k long, v string, x double")
    tables.create_empty_table(spark, df, f"{db}.t")
    tables.append_rows(spark, df.select("x", "k"), f"{db}.t")
    with pytest.raises(tables.SchemaMismatch):
        tables.append_rows(spark, df.withColumn("extra", F.lit(1)), f"{db}.t")
    assert [tuple(r) for r in spark.table(f"{db}.t").collect()] == [(1, None, 2.0)]


def test_replace_twice_equals_once_and_drops_old_schema(spark, db):
    old = spark.createDataFrame([(1, 2)], "a int, b int")
    new = spark.createDataFrame([("x",), ("x",)], "z string")
    tables.replace_table(old, f"{db}.t")
    tables.replace_table(new, f"{db}.t")
    once = spark.table(f"{db}.t").collect()
    tables.replace_table(new, f"{db}.t")
    assert spark.table(f"{db}.t").columns == ["z"]
    assert spark.table(f"{db}.t").collect() == once


def test_create_empty_over_existing_table(spark, db):
    tables.replace_table(spark.createDataFrame([(1,)], "a int"), f"{db}.t")
    frame = spark.createDataFrame([(1, 7)], "`index` long, `PULocationID` long")
    tables.create_empty_table(spark, frame, f"{db}.t")
    out = spark.table(f"{db}.t")
    assert out.columns == ["index", "PULocationID"] and out.count() == 0


def test_case_only_duplicate_names_are_rejected(spark, db):
    df = spark.createDataFrame([(1, 2)], "a int, b int").toDF("a", "A")
    with pytest.raises(tables.SchemaMismatch):
        tables.replace_table(df, f"{db}.t")

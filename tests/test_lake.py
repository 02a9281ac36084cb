import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidewater.plans import lake


def _lake_rows(spark):
    days = [dt.date(2021, 3, 6), dt.date(2021, 3, 7), None, dt.date(2021, 4, 5)]
    return spark.createDataFrame([(f"f{i}", d) for i, d in enumerate(days)], "source_file string, load_date date")


def test_retention_boundary(spark):
    kept = lake.keep_recent(_lake_rows(spark), "2021-04-05", 30)
    # 2021-03-06 is 30 days old (dropped); 2021-03-07 is 29 (kept); unknown age is kept.
    assert sorted(r.source_file for r in kept.collect()) == ["f1", "f2", "f3"]
    with pytest.raises(ValueError):
        lake.keep_recent(_lake_rows(spark), "2021-04-05", 0)


def test_retention_prunes_partitions(spark, tmp_dir, capsys):
    root = os.path.join(tmp_dir, "lake")
    _lake_rows(spark).write.partitionBy("load_date").parquet(root)
    rows = lake.read_lake(spark, root, _lake_rows(spark).schema)
    lake.scan_dates(rows, "2021-03-07", "2021-03-31").explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(load_date" in plan


def test_daily_load_replaces_only_its_day_and_reruns_the_same(spark, data_root, tmp_dir):
    data_dir = f"{data_root}/sf0.001"
    root = os.path.join(tmp_dir, "lake")
    trips = spark.read.parquet(f"{data_dir}/taxi_trips.parquet")
    files = spark.read.parquet(f"{data_dir}/lake_files.parquet")
    lake.land(spark, trips, files, "source_file", root)
    before = lake.read_lake(spark, root, lake.lake_schema(trips.schema))
    others = sorted(map(tuple, before.where(F.col("load_date") != F.lit("2021-02-04").cast("date")).collect()), key=str)
    day = sorted(map(tuple, before.where(F.col("load_date") == F.lit("2021-02-04").cast("date")).collect()), key=str)
    for _ in range(2):
        again = lake.land_day(spark, trips, files, "source_file", "2021-02-04", root)
        assert sorted(map(tuple, again.collect()), key=str) == day
    after = lake.read_lake(spark, root, lake.lake_schema(trips.schema))
    assert sorted(map(tuple, after.where(F.col("load_date") != F.lit("2021-02-04").cast("date")).collect()), key=str) == others


def test_landing_twice_equals_once(spark, data_root, tmp_dir):
    data_dir = f"{data_root}/sf0.001"
    root = os.path.join(tmp_dir, "lake")
    first = sorted(map(tuple, lake.lake_landing(spark, data_dir, root).collect()), key=str)
    second = sorted(map(tuple, lake.lake_landing(spark, data_dir, root).collect()), key=str)
    assert first == second


def test_object_expiry_actions(spark):
    rows = [
        (1, "a", dt.datetime(2021, 3, 16, 0, 0, 0), True),
        (2, "a", dt.datetime(2021, 3, 16, 0, 0, 1), False),
        (3, "b", dt.datetime(2021, 1, 1), False),
        (4, "c", dt.datetime(2021, 5, 1), True),
    ]
    df = spark.createDataFrame(rows, "generation long, object_name string, created_at timestamp_ntz, is_live boolean")
    got = sorted(tuple(r) for r in lake.expiring_versions(df, "2021-04-15 00:00:00", 30).select("generation", "age_days", "action").collect())
    assert got == [(1, 30, "make_noncurrent"), (3, 104, "delete")]

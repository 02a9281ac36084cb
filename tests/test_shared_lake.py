"""One lake folder written by batch jobs and by a stream."""

import os
import shutil

import pytest

from helpers import bag
from tidewater import workspace
from tidewater.plans import lake
from tidewater.streaming import tables


@pytest.fixture
def trips(spark):
    # Made-up trips from four files, one of them unknown to the inventory; repeated rows stay.
    rows = [(f"f{number % 4}", number // 8, float(number)) for number in range(64)] + [("f0", 0, 0.0)]
    return spark.createDataFrame(rows, "source_file string, line_no long, fare double")


@pytest.fixture
def files(spark):
    rows = [("f0", "2021-02-03 10:00:00"), ("f1", "2021-03-02 10:00:00"), ("f2", "2021-03-04 10:00:00")]
    frame = spark.createDataFrame(rows, "object_name string, created_at string")
    return frame.withColumn("created_at", frame.created_at.cast("timestamp_ntz"))


@pytest.mark.parametrize("batch_at", [0, 1, 2])
def test_batch_and_stream_see_each_others_rows_in_any_order(spark, tmp_dir, trips, files, batch_at):
    root, arriving, checkpoint = (os.path.join(tmp_dir, name) for name in ("lake", "in", "ckpt"))
    new = trips.source_file.isin("f1", "f2")
    for step in range(3):
        if step == batch_at:
            lake.land(spark, trips.where(~new), files, "source_file", root)
        if step < 2:
            trips.where(new & (trips.line_no % 2 == step)).write.mode("append").parquet(arriving)
            tables.stream_lake_landing(spark, arriving, trips.schema, files, root, checkpoint)
    expected = bag(lake.with_load_date(trips, files, "source_file").collect())
    assert bag(lake.read_lake(spark, root, lake.lake_schema(trips.schema)).collect()) == expected
    lake.land_day(spark, trips, files, "source_file", "2021-03-04", root)
    assert bag(lake.read_lake(spark, root, lake.lake_schema(trips.schema)).collect()) == expected


@pytest.mark.parametrize("lost", ["before the move", "during the move", "after the move"])
def test_batch_cut_off_while_it_is_published_lands_once(spark, tmp_dir, trips, files, monkeypatch, lost):
    root, arriving, checkpoint = (os.path.join(tmp_dir, name) for name in ("lake", "in", "ckpt"))
    trips.write.parquet(arriving)
    move = workspace.move_files

    def cut_off(session, source, target, prefix):
        if lost == "during the move":
            shutil.move(f"{source}/load_date=2021-02-03", target)
        elif lost == "after the move":
            move(session, source, target, prefix)
        raise ConnectionError("the job was stopped here")

    monkeypatch.setattr(tables, "move_files", cut_off)
    with pytest.raises(Exception, match="stopped here"):
        tables.stream_lake_landing(spark, arriving, trips.schema, files, root, checkpoint, 100)
    monkeypatch.setattr(tables, "move_files", move)
    landed = tables.stream_lake_landing(spark, arriving, trips.schema, files, root, checkpoint, 100)
    assert bag(landed.collect()) == bag(lake.with_load_date(trips, files, "source_file").collect())


def test_a_batch_meets_only_its_own_files_dates(trips, files):
    listed = tables._listed(files, trips.where("source_file in ('f1', 'f3')"))
    assert listed.columns == files.columns and [row.object_name for row in listed.collect()] == ["f1"]

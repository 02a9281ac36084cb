"""Compaction keeps every row, wherever it is cut off."""

import os

import pytest

from helpers import bag
from tidewater.plans import compaction, lake


@pytest.fixture
def landed(spark, tmp_dir):
    # Made-up rows in many small files; some have no date, some repeat.
    root = os.path.join(tmp_dir, "lake")
    dates = "case when id % 3 = 0 then null else date_add(date'2021-03-01', cast(id % 3 as int)) end"
    rows = spark.range(300).selectExpr("id div 2 as line_no", f"{dates} as load_date")
    rows.repartition(7).write.partitionBy("load_date").parquet(root)
    return root, rows.schema, bag(rows.collect())


def test_few_files_hold_the_same_rows(spark, landed):
    root, schema, expected = landed
    for rows_per_file, most in ((60, 2), (1000, 1)):
        found = compaction.compact(spark, root, schema, rows_per_file)
        assert bag(found.drop("data_file").collect()) == expected
        files = found.groupBy("load_date").agg({"data_file": "count"}).count(), found.select("data_file").distinct().collect()
        assert files[0] == 3 and len(files[1]) <= 3 * most
        assert all(os.path.exists(os.path.join(root, row.data_file)) for row in files[1])


@pytest.mark.parametrize("step", range(3))
def test_run_cut_off_at_any_step_loses_nothing(spark, landed, monkeypatch, step):
    root, schema, expected = landed
    write, calls = lake.write_by_load_date, []

    def cut_off(rows, target, *args, **options):
        calls.append(target)
        if len(calls) == step + 1:
            if step == 1:  # part of the lake is already replaced
                write(rows.where("load_date = date'2021-03-02'").where("line_no < 5"), target, *args, **options)
            raise ConnectionError("stopped")
        write(rows, target, *args, **options)

    monkeypatch.setattr(compaction, "write_by_load_date", cut_off)
    if step < 2:
        with pytest.raises(ConnectionError):
            compaction.compact(spark, root, schema, 60)
    monkeypatch.setattr(compaction, "write_by_load_date", write)
    assert bag(compaction.compact(spark, root, schema, 60).drop("data_file").collect()) == expected


def test_finished_copy_is_put_in_place_without_a_shuffle(spark, landed, monkeypatch):
    root, schema, expected = landed
    write, plans = lake.write_by_load_date, []

    def watch(rows, *args, **options):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        write(rows, *args, **options)

    monkeypatch.setattr(compaction, "write_by_load_date", watch)
    found = compaction.compact(spark, root, schema, 60)
    assert bag(found.drop("data_file").collect()) == expected
    assert ["Repartition" in plan for plan in plans] == [True, False]

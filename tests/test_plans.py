"""Plan checks: where the jobs promise not to shuffle or gather the data, they do not."""

import os

from tidewater.plans import lake, taxi
from tidewater.sources.csv import index_records, read_csv_records


def _plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def _ancestors(plan: str, marker: str) -> list[str]:
    """Operators above the first plan line containing ``marker`` (by tree indentation)."""
    lines = [line for line in plan.splitlines() if line.strip()]
    i = next(k for k, line in enumerate(lines) if marker in line)

    def depth(line):
        return len(line) - len(line.lstrip(" :|+-"))

    out, level = [], depth(lines[i])
    for line in reversed(lines[:i]):
        if depth(line) < level:
            out.append(line.strip(" :|+-"))
            level = depth(line)
    return out


def test_line_numbers_and_index_join_only_broadcast_tables(spark, tmp_dir, capsys):
    os.makedirs(os.path.join(tmp_dir, "in"))
    with open(os.path.join(tmp_dir, "in", "a.csv"), "w") as fh:
        fh.write("\n".join(f"{i},x" for i in range(100)))
    records, _, _ = read_csv_records(spark, tmp_dir, "*.csv")
    plan = _plan(index_records(records), capsys)
    # The scan of the parsed records feeds two broadcast hash joins and a projection: no exchange above it.
    above = _ancestors(plan, "FileScan parquet [line")
    assert sum(op.startswith("BroadcastHashJoin") for op in above) == 2
    assert not any(op.startswith(("Exchange", "Sort", "Window")) for op in above)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_lake_landing_writes_without_shuffling_trips(spark, data_root, capsys):
    data_dir = f"{data_root}/sf0.001"
    trips = spark.read.parquet(f"{data_dir}/taxi_trips.parquet")
    files = spark.read.parquet(f"{data_dir}/lake_files.parquet")
    plan = _plan(lake.with_load_date(trips, files, "source_file"), capsys)
    above = _ancestors(plan, "FileScan parquet [source_file")
    assert any(op.startswith("BroadcastHashJoin") for op in above)
    assert not any(op.startswith(("Exchange", "Sort")) for op in above)


def test_aggregations_combine_before_the_shuffle(spark, data_root, capsys):
    plan = _plan(taxi.duplicate_trip_rows(spark, f"{data_root}/sf0.001"), capsys)
    assert "partial_count" in plan
    plan = _plan(taxi.table_profile(spark, f"{data_root}/sf0.001"), capsys)
    assert "partial_count" in plan and "hashpartitioning" not in plan


def test_ancestor_check_sees_a_shuffle(spark, data_root, capsys):
    trips = spark.read.parquet(f"{data_root}/sf0.001/taxi_trips.parquet")
    above = _ancestors(_plan(trips.repartition(3, "source_file"), capsys), "FileScan parquet")
    assert any(op.startswith("Exchange hashpartitioning") for op in above)

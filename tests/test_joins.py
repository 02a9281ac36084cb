import os

from helpers import bag
from pyspark.sql import functions as F
from tidewater.operators import joins
from tidewater.operators.joins import attach_roles, hot_keys, lookup_join
from tidewater.sources.csv import read_lines


def _sides(spark):
    # A hot key (1) holding most rows, a NULL key, an unmatched key and a repeated
    # lookup key (2).
    big = spark.createDataFrame(
        [(1, "a")] * 40 + [(2, "b"), (None, "c"), (9, "d")], "k long, v string"
    ).repartition(5)
    small = spark.createDataFrame([(1, "one"), (2, "two"), (2, "deux")], "key long, name string")
    return big, small


def test_salted_fallback_equals_broadcast_join(spark):
    big, small = _sides(spark)
    for how in ("inner", "left"):
        broadcast = lookup_join(big, small, ["k"], ["key"], how)
        salted = lookup_join(big, small, ["k"], ["key"], how, max_broadcast_rows=1, salt_buckets=4)
        assert salted.columns == broadcast.columns == ["k", "v", "key", "name"]
        assert bag(salted.collect()) == bag(broadcast.collect())
    inner = lookup_join(big, small, ["k"], ["key"], "inner").collect()
    assert len(inner) == 40 + 2


def test_only_keys_above_a_fair_share_are_spread(spark):
    # Key 7 holds half of all rows, key 8 a quarter, 2,500 others the rest; NULL keys are not counted.
    keys = F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 4 == 1, 8).otherwise(F.col("id") + 100)
    big = spark.range(10_000).select(keys.alias("k"), F.col("id").alias("v"))
    big = big.union(spark.range(5_000).selectExpr("cast(null as long)", "id"))
    named = {spark.range(1).select(F.xxhash64(F.lit(k).cast("long"))).first()[0]: k for k in (7, 8)}
    found = {named[row.key_hash]: row.spread for row in hot_keys(big, ["k"], partitions=16).collect()}
    assert found == {7: 8, 8: 4}
    assert hot_keys(big.where("false"), ["k"]).count() == 0


def test_hot_keys_join_like_a_plain_join_and_fill_several_tasks(spark):
    big = spark.range(8_000).selectExpr("if(id % 2 = 0, 1, id) as k", "id % 3 as part", "id as v")
    # The lookup's key is an int, and key 1 is listed twice.
    rows = [(k, p, f"{k}/{p}") for k in [1, 1, *range(2, 500)] for p in (0, 1, None)]
    small = spark.createDataFrame(rows, "key int, of_part long, name string")
    for how in ("inner", "left"):
        plain = big.join(small, [big.k == small.key, big.part == small.of_part], how)
        joined = lookup_join(big, small, ["k", "part"], ["key", "of_part"], how, max_broadcast_rows=1)
        assert joined.columns == plain.columns and bag(joined.collect()) == bag(plain.collect())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = lookup_join(big, small, ["k"], ["key"], "left", max_broadcast_rows=1)
        tasks = joined.where("k = 1").select(F.spark_partition_id().alias("task")).distinct().count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert tasks > 1


def test_roles_drop_null_and_unmatched_and_repeat_on_duplicate_keys(spark):
    trips = spark.createDataFrame(
        [(1, 2), (2, 1), (None, 1), (1, 9)], "pu long, do long"
    )
    dim = spark.createDataFrame([(1, "North"), (2, "South"), (2, "SOUTH")], "id long, Borough string")
    out = attach_roles(trips, dim, "id", [("pu", "p"), ("do", "d")], ["Borough"], max_broadcast_rows=1)
    assert sorted(tuple(r) for r in out.collect()) == sorted(
        [(1, 2, "North", "South"), (1, 2, "North", "SOUTH"), (2, 1, "South", "North"), (2, 1, "SOUTH", "North")]
    )


def test_offsets_joined_by_shuffle_give_the_same_line_numbers(spark, tmp_dir, monkeypatch, capsys):
    folder = os.path.join(tmp_dir, "in")
    os.makedirs(folder)
    for name, n in (("a.txt", 300), ("b.txt", 7)):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(f"{name}:{i}" for i in range(1, n + 1)))
    expected = {r.line: r.line_no for r in read_lines(spark, tmp_dir, "*.txt").collect()}
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "SALT_BUCKETS", 4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = read_lines(spark, tmp_dir, "*.txt")
        got.explain()
        assert "SortMergeJoin" in capsys.readouterr().out
        rows = got.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert {r.line: r.line_no for r in rows} == expected
    assert all(expected[line] == int(line.split(":")[1]) for line in expected)


def test_file_quality_counts_on_built_rows(spark):
    from tidewater.operators.quality import trip_file_quality

    # Made-up meter times: valid, missing, impossible, outside the month, reversed, long.
    rows = [
        ("raw/yellow_tripdata_2021-02/a.csv", "2021-02-01 10:00:00", "2021-02-01 10:20:00"),
        ("raw/yellow_tripdata_2021-02/a.csv", None, "2021-02-01 10:20:00"),
        ("raw/yellow_tripdata_2021-02/a.csv", "2021-02-30 08:15:00", "2021-02-01 10:20:00"),
        ("raw/yellow_tripdata_2021-02/a.csv", "2021-01-31 23:50:00", "2021-02-01 00:10:00"),
        ("raw/yellow_tripdata_2021-02/a.csv", "2021-02-03 10:00:00", "2021-02-03 09:00:00"),
        ("raw/yellow_tripdata_2021-02/a.csv", "2021-02-03 10:00:00", "2021-02-04 10:00:01"),
        ("raw/yellow_tripdata_2021-02/a.csv", "2021-02-03 10:00:00", "2021-02-04 10:00:00"),
    ]
    df = spark.createDataFrame(rows, "source_file string, tpep_pickup_datetime string, tpep_dropoff_datetime string")
    (r,) = trip_file_quality(df).collect()
    assert tuple(r) == ("raw/yellow_tripdata_2021-02/a.csv", "2021-02", 7, 1, 1, 1, 1, 1)

import datetime as dt
import os

from pyspark.sql import functions as F

from helpers import bag, duck
from tidewater.plans import ingest, taxi
from tidewater.plans.labels import label_trips, label_trips_comma_join, label_trips_inner_join

# Made-up zone and trip files: a quoted zone name, NA and N/A markers, an empty field,
# an unknown drop-off zone, a missing pickup zone, a repeated trip, and a pickup inside
# the 2021-03-14 daylight-saving gap.
ZONES = 'LocationID,Borough,Zone\n1,North,Harbor\n2,South,"Mill, ""Old"""\n3,Unknown,NA\n4,N/A,\n'
TRIPS = "\n".join(
    [
        "tpep_pickup_datetime,tpep_dropoff_datetime,PULocationID,DOLocationID",
        "2021-01-01 00:10:00,2021-01-01 00:25:00,1,2",
        "2021-01-01 01:00:00,2021-01-01 01:05:30,3,1",
        "2021-03-14 02:30:00,2021-03-14 02:45:00,2,4",
        "2021-01-02 08:00:00,2021-01-02 08:20:00,1,99",
        "2021-01-02 09:00:00,,,2",
        "2021-01-01 00:10:00,2021-01-01 00:25:00,1,2",
    ]
)


def _load(spark, tmp_dir):
    os.makedirs(os.path.join(tmp_dir, "landing"))
    with open(os.path.join(tmp_dir, "landing", "zones.csv"), "w") as fh:
        fh.write(ZONES)
    with open(os.path.join(tmp_dir, "landing", "yellow_tripdata_2021-01.csv"), "w") as fh:
        fh.write(TRIPS)
    db = "labels_" + os.path.basename(tmp_dir).replace("-", "_")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{tmp_dir}/wh'")
    zones = ingest.load_zone_csv(spark, f"{tmp_dir}/landing/zones.csv", f"{db}.zones")
    trips = ingest.load_trip_csv(
        spark, tmp_dir, f"{db}.trips", f"{tmp_dir}/quarantine", ingest.TRIP_TIME_COLS
    )
    return trips, zones


def test_hand_derived_labels(spark, tmp_dir):
    trips, zones = _load(spark, tmp_dir)
    fixed = label_trips(trips, zones, id_cols=("index",), parse_times=False)
    written = label_trips(trips, zones, id_cols=("index",), parse_times=False, as_written=True)
    got = sorted((r["index"], r.pickup_loc, r.dropoff_loc) for r in fixed.collect())
    assert got == [
        (0, "North/Harbor", 'South/Mill, "Old"'),
        (1, "Unknown/", "North/Harbor"),
        (2, 'South/Mill, "Old"', "/"),
        (5, "North/Harbor", 'South/Mill, "Old"'),
    ]
    got = sorted((r["index"], r.dropoff_loc) for r in written.collect())
    assert got == [(0, "South/Harbor"), (1, "North/"), (2, '/Mill, "Old"'), (5, "South/Harbor")]
    gap = fixed.where(F.col("index") == 2).first().tpep_pickup_datetime
    assert gap == dt.datetime(2021, 3, 14, 2, 30)


def test_three_spellings_agree(spark, data_dir):
    trips = spark.read.parquet(f"{data_dir}/taxi_trips.parquet")
    zones = spark.read.parquet(f"{data_dir}/taxi_zones.parquet")
    frame = bag(label_trips(trips, zones, as_written=True).collect())
    assert bag(label_trips_comma_join(spark, trips, zones).collect()) == frame
    assert bag(label_trips_inner_join(spark, trips, zones).collect()) == frame


def test_labels_match_sql(spark, data_dir):
    cols, rows = duck(data_dir, taxi.TRIP_LABELS_SQL)
    out = taxi.trip_labels(spark, data_dir)
    assert out.columns == cols
    assert bag(out.collect()) == bag(rows)


def test_label_plan_streams_trips_through_broadcast_joins(spark, data_root, capsys):
    out = taxi.trip_labels(spark, f"{data_root}/sf0.001")
    out.explain()
    plan = capsys.readouterr().out
    assert plan.count("BroadcastHashJoin") == 2
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "hashpartitioning" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(PULocationID), IsNotNull(DOLocationID)]" in plan

import datetime as dt
import os
import shutil

import pytest

from helpers import bag
from tidewater.plans import ingest
from tidewater.plans.labels import label_trips
from tidewater.sinks.tables import ensure_database
from tidewater.streaming import tables
from tidewater.workspace import fresh_name

HEADER = "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,PULocationID,fare_amount"
TYPES = {
    "VendorID": "BIGINT",
    "tpep_pickup_datetime": "TIMESTAMP_NTZ",
    "tpep_dropoff_datetime": "TIMESTAMP_NTZ",
    "PULocationID": "BIGINT",
    "fare_amount": "DOUBLE",
}
# Made-up trip files: a blank line, a marker, an impossible date, a long line.
FILES = {
    "yellow_tripdata_2021-01_p000.csv": [
        HEADER,
        "1,2021-01-01 00:10:00,2021-01-01 00:20:00,4,10.5",
        "",
        "2,2021-01-01 00:11:00,NA,5,3",
    ],
    "yellow_tripdata_2021-01_p001.csv": [
        HEADER,
        "1,2021-02-30 08:15:00,2021-01-01 00:20:00,4,1",
        "1,2021-01-03 00:10:00,2021-01-03 00:20:00,4,2,extra",
    ],
    "yellow_tripdata_2021-02_p000.csv": [
        HEADER,
        "x,2021-02-01 00:10:00,2021-02-01 00:20:00,,7.25",
        "3,2021-03-14 02:30:00,2021-03-14 03:10:00,6,8",
    ],
}


def _land(root, names):
    folder = os.path.join(root, "landing")
    os.makedirs(folder, exist_ok=True)
    for i, name in enumerate(names):
        path = os.path.join(folder, name)
        with open(path, "w") as fh:
            fh.write("\n".join(FILES[name]))
        os.utime(path, (1_600_000_000 + i * 10, 1_600_000_000 + i * 10))


# Made-up files sent again after editing by hand: records over several lines, one never closed.
RESENT = {
    "yellow_tripdata_2021-03_p000.csv": [HEADER, '4,"2021-03-01 00:10:00",,"7",1', '"5\n",2021-03-01 00:10:00,NA,8,2', "", "6,,,9,3"],
    "yellow_tripdata_2021-03_p001.csv": [HEADER, "7,,,1,4", '8,,,2,"5', "9,,,3,6"],
}


def _land_resent(root, first_time=1_600_001_000):
    folder = os.path.join(root, "resent")
    os.makedirs(folder)
    for i, name in enumerate(sorted(RESENT)):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(RESENT[name]))
        os.utime(os.path.join(folder, name), (first_time + i * 10,) * 2)


def _without_last_commit(checkpoint, copy):
    """A copy of a stream's progress from before its last commit: that batch runs again."""
    last = max(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    shutil.copytree(
        checkpoint, copy, ignore=lambda d, names: [n for n in names if d.endswith("commits") and str(last) in n]
    )
    return copy


def _plain_load(spark):
    """Rows that a load of all made-up files should give, (index, vendor, pickup, zone, fare)."""
    day = dt.datetime
    return [
        (0, 1, day(2021, 1, 1, 0, 10), 4, 10.5),
        (1, 2, day(2021, 1, 1, 0, 11), 5, 3.0),
        (2, 1, None, 4, 1.0),
        (3, None, day(2021, 2, 1, 0, 10), None, 7.25),
        (4, 3, day(2021, 3, 14, 2, 30), 6, 8.0),
        (5, 4, day(2021, 3, 1, 0, 10), 7, 1.0),
        (6, None, day(2021, 3, 1, 0, 10), 8, 2.0),
        (7, 6, None, 9, 3.0),
        (8, 7, None, 1, 4.0),
    ]


def test_streaming_labels_with_restart_equal_batch_labels(spark, data_root, tmp_dir):
    data_dir = f"{data_root}/sf0.001"
    trips = spark.read.parquet(f"{data_dir}/taxi_trips.parquet")
    zones = spark.read.parquet(f"{data_dir}/taxi_zones.parquet")
    src = os.path.join(tmp_dir, "trips")
    first, second = trips.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(f"{src}/a")
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    tables.stream_trip_labels(spark, f"{src}/a", trips.schema, zones, out, ckpt)
    second.write.mode("append").parquet(f"{src}/a")
    got = tables.stream_trip_labels(spark, f"{src}/a", trips.schema, zones, out, ckpt)
    assert bag(got.collect()) == bag(label_trips(trips, zones).collect())

"""Keep stored trip labels up to date when a new load of the zone lookup arrives.

The stored table holds each labelled trip with its two zone ids. Trips whose pickup or
drop-off zone changed are labelled again from the raw trips, since they can also appear or
vanish; all other rows stay as stored. Changed zones are few, so both tables are only
filtered, never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import workspace
from tidewater.plans import taxi
from tidewater.plans.labels import label_trips
from tidewater.sinks.tables import ensure_database, replace_table
from tidewater.sources.tables import read_parquet_table

IDS = ("source_file", "line_no", "PULocationID", "DOLocationID")


def store_labels(trips: DataFrame, zones: DataFrame, table: str) -> None:
    """Label all trips and store the labels as ``table``."""
    replace_table(label_trips(trips, zones, IDS).withColumn("relabelled", F.lit(False)), table)


def relabel(spark: SparkSession, trips: DataFrame, zones: DataFrame, changed: DataFrame, table: str) -> DataFrame:
    """Bring ``table`` up to date with ``zones``; returns it.

    ``changed`` lists the ``LocationID`` of zones whose labels differ from those that the table was
    made with. ``relabelled`` tells which rows were made anew.
    """
    scratch = workspace.Scratch(spark)
    zone_ids = changed.select(F.col("LocationID").alias("__zone")).where("__zone is not null").distinct()
    zone_ids = scratch.store(zone_ids, "changed-zones")

    def touched(rows: DataFrame, how: str) -> DataFrame:
        either = (rows["PULocationID"] == zone_ids["__zone"]) | (rows["DOLocationID"] == zone_ids["__zone"])
        return rows.join(F.broadcast(zone_ids), either, how)  # at most one row per zone

    again = label_trips(touched(trips, "left_semi"), zones, IDS).withColumn("relabelled", F.lit(True))
    kept = touched(spark.table(table), "left_anti").withColumn("relabelled", F.lit(False))
    # A table cannot be replaced while it is read.
    updated = scratch.store(kept.unionByName(again), "relabelled")
    replace_table(updated, table)
    scratch.clear()
    return spark.table(table)


TRIP_RELABEL_SQL = f"""
WITH labelled AS (
    {taxi.TRIP_LABELS_SQL.replace("SELECT t.source_file", "SELECT t.PULocationID, t.DOLocationID, t.source_file")
     .replace("JOIN taxi_zones ", "JOIN taxi_zones_next ")}
), changed AS (SELECT LocationID FROM ({taxi.ZONE_LABEL_CHANGES_SQL}))
SELECT * EXCLUDE (PULocationID, DOLocationID),
       coalesce(PULocationID IN (FROM changed) OR DOLocationID IN (FROM changed), false) AS relabelled
FROM labelled
"""


def trip_relabel(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Store the labels of the stored trips, then update them to the next load of the lookup."""
    if table is None:
        database = workspace.fresh_name("labels")
        ensure_database(spark, database, workspace.fresh_dir(spark, database))
        table = f"{database}.trip_labels"
    trips, zones, later = (read_parquet_table(spark, data_dir, t) for t in ("taxi_trips", *taxi.ZONE_LOADS))
    store_labels(trips, zones, table)
    return relabel(spark, trips, later, taxi.zone_label_changes(spark, data_dir), table).drop(*IDS[2:])

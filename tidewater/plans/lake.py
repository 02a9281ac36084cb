"""The lake: trips landed as Parquet by load date, retention, and the warehouse load.

``load_date`` of a raw file is the date its first version was written to the object
store, taken from the bucket inventory (``lake_files``). Rows are written under a lake
root as ``load_date=YYYY-MM-DD`` folders; re-writing replaces only the dates present in
the new rows (dynamic partition overwrite), so a rerun, or a rerun after a crash, gives
the same folders. Readers filter on ``load_date`` and Spark prunes the other folders.

The rows of a date are brought together before they are written, so that a date has few
files. Streams add files of their own to the same folders (``streaming.tables``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater import workspace
from tidewater.operators.joins import fits_broadcast, lookup_join
from tidewater.sinks.tables import ensure_database, replace_table
from tidewater.sources.tables import read_parquet_table

WAREHOUSE_DATABASE = "trips_data_all"
WAREHOUSE_TABLE = "ny_trips"
RETENTION_DAYS = 30


def _date(value: str | dt.date) -> Column:
    return F.lit(str(value)).cast("date")


def landing_dates(lake_files: DataFrame) -> DataFrame:
    """``object_name -> load_date``: the date part of the earliest version's creation."""
    return lake_files.groupBy(F.col("object_name").alias("__object")).agg(
        F.to_date(F.min("created_at")).alias("load_date")
    )


def with_load_date(rows: DataFrame, lake_files: DataFrame, file_col: str) -> DataFrame:
    """Add ``load_date`` by exact file name; NULL when the inventory has no such object."""
    dates = landing_dates(lake_files)
    joined = lookup_join(rows, dates, [file_col], ["__object"], "left")
    return joined.drop("__object")


def lake_schema(rows_schema: T.StructType) -> T.StructType:
    fields = [f for f in rows_schema.fields if f.name != "load_date"]
    return T.StructType(fields + [T.StructField("load_date", T.DateType(), True)])


def write_by_load_date(rows: DataFrame, lake_root: str, replace_dates: bool = True, gather: bool = True) -> None:
    """Write rows under ``lake_root`` by ``load_date``, replacing only the dates present.

    Without ``replace_dates`` the folder must hold nothing but what a failed write left there.

    Each date's rows are brought together first, a busy date's in several tasks: otherwise
    every task would write a small file for every date it holds. Without ``gather`` they are
    written as they come.
    """
    (
        (rows.hint("rebalance", F.col("load_date")) if gather else rows)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if replace_dates else "static")
        .partitionBy("load_date")
        .parquet(lake_root)
    )


def read_lake(spark: SparkSession, lake_root: str, schema: T.StructType) -> DataFrame:
    """The lake folder read back with ``load_date`` from the folder names."""
    return spark.read.schema(schema).option("basePath", lake_root).parquet(lake_root)


def land(spark: SparkSession, rows: DataFrame, lake_files: DataFrame, file_col: str, lake_root: str) -> DataFrame:
    """Land rows in the lake by their file's load date and return the folder read back."""
    dated = with_load_date(rows, lake_files, file_col)
    write_by_load_date(dated, lake_root)
    return read_lake(spark, lake_root, lake_schema(rows.schema))


def lake_landing(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Land the raw trips (times still text) in the lake by load date."""
    lake_root = lake_root or workspace.fresh_dir(spark, "lake")
    trips = read_parquet_table(spark, data_dir, "taxi_trips")
    lake_files = read_parquet_table(spark, data_dir, "lake_files")
    return land(spark, trips, lake_files, "source_file", lake_root)


def warehouse_load(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    database: str = WAREHOUSE_DATABASE,
    table: str = WAREHOUSE_TABLE,
) -> DataFrame:
    """Land the trips, then replace ``trips_data_all.ny_trips`` from the lake folder."""
    lake = lake_landing(spark, data_dir, lake_root)
    ensure_database(spark, database)
    replace_table(lake, f"`{database}`.`{table}`")
    return spark.table(f"`{database}`.`{table}`")


def keep_recent(lake: DataFrame, as_of: str | dt.date, days: int = RETENTION_DAYS) -> DataFrame:
    """Rows fewer than ``days`` days old on ``as_of``; rows of unknown age are kept.

    The predicate is on the partition column only, so Spark lists just the kept folders.
    """
    if not isinstance(days, int) or isinstance(days, bool) or days <= 0:
        raise ValueError(f"days must be a positive integer, got {days!r}")
    cutoff = F.date_sub(_date(as_of), days)
    return lake.where(F.col("load_date").isNull() | (F.col("load_date") > cutoff))


def lake_retention(
    spark: SparkSession,
    data_dir: str,
    as_of: str = "2021-04-05",
    days: int = RETENTION_DAYS,
    lake_root: str | None = None,
    output_root: str | None = None,
) -> DataFrame:
    """Copy the rows inside the retention window to a new folder; the input is untouched."""
    lake = lake_landing(spark, data_dir, lake_root)
    kept = keep_recent(lake, as_of, days)
    output_root = output_root or workspace.fresh_dir(spark, "lake-retained")
    kept.write.mode("errorifexists").partitionBy("load_date").parquet(output_root)
    return read_lake(spark, output_root, lake.schema)


def scan_dates(lake: DataFrame, from_date: str | dt.date, to_date: str | dt.date) -> DataFrame:
    """Rows whose ``load_date`` lies in ``[from_date, to_date]``; only those folders are read."""
    return lake.where(F.col("load_date").between(_date(from_date), _date(to_date)))


def lake_date_range_scan(
    spark: SparkSession,
    data_dir: str,
    from_date: str = "2021-02-01",
    to_date: str = "2021-02-28",
    lake_root: str | None = None,
) -> DataFrame:
    """Lake trip rows landed between two dates, inclusive."""
    return scan_dates(lake_landing(spark, data_dir, lake_root), from_date, to_date)


def land_day(
    spark: SparkSession,
    rows: DataFrame,
    lake_files: DataFrame,
    file_col: str,
    day: str | dt.date,
    lake_root: str,
) -> DataFrame:
    """Write the rows whose file landed on ``day`` as that day's folder, replacing it.

    The inventory is reduced first to the files landed that day, so the trips are only
    semi-joined to a short list of names. The day's folder is overwritten as a whole
    (even with no rows), so a rerun after a crash leaves the same folder, and no other
    day is touched.
    """
    day_str = str(day)
    files = (
        landing_dates(lake_files)
        .where(F.col("load_date") == _date(day_str))
        .select(F.col("__object").alias("__day_file"))
    )
    if fits_broadcast(files):
        day_rows = rows.join(F.broadcast(files), rows[file_col] == files["__day_file"], "left_semi")
    else:
        day_rows = rows.join(files, rows[file_col] == files["__day_file"], "left_semi")
    day_rows.write.mode("overwrite").parquet(f"{lake_root.rstrip('/')}/load_date={day_str}")
    lake = read_lake(spark, lake_root, lake_schema(rows.schema))
    return lake.where(F.col("load_date") == _date(day_str))


def daily_partition_load(
    spark: SparkSession, data_dir: str, day: str = "2021-02-04", lake_root: str | None = None
) -> DataFrame:
    """Per-day entry point: (re)load one load date of trips into the lake."""
    lake_root = lake_root or workspace.fresh_dir(spark, "lake")
    trips = read_parquet_table(spark, data_dir, "taxi_trips")
    lake_files = read_parquet_table(spark, data_dir, "lake_files")
    return land_day(spark, trips, lake_files, "source_file", day, lake_root)


def expiring_versions(
    lake_files: DataFrame, as_of: str | dt.datetime, days: int = RETENTION_DAYS
) -> DataFrame:
    """Object versions the bucket's age rule acts on as of ``as_of``.

    ``age_days`` is whole days from creation to ``as_of``, rounded down. In a versioned
    bucket the rule turns a live version noncurrent and deletes a noncurrent one.
    """
    if not isinstance(days, int) or isinstance(days, bool) or days <= 0:
        raise ValueError(f"days must be a positive integer, got {days!r}")
    as_of_ts = F.lit(str(as_of)).cast("timestamp_ntz")
    age = F.timestamp_diff("DAY", F.col("created_at"), as_of_ts).cast("int")
    return (
        lake_files.where(F.col("created_at") <= as_of_ts)
        .withColumn("age_days", age)
        .where(F.col("age_days") >= days)
        .select(
            "generation",
            "object_name",
            "created_at",
            "age_days",
            F.when(F.col("is_live"), "make_noncurrent").otherwise("delete").alias("action"),
        )
    )


LAKE_OBJECT_EXPIRY_SQL = """
SELECT generation, object_name, created_at,
       CAST(floor((epoch(TIMESTAMP '2021-04-15 00:00:00') - epoch(created_at)) / 86400) AS INTEGER) AS age_days,
       CASE WHEN is_live THEN 'make_noncurrent' ELSE 'delete' END AS action
FROM lake_files
WHERE created_at <= TIMESTAMP '2021-04-15 00:00:00'
  AND floor((epoch(TIMESTAMP '2021-04-15 00:00:00') - epoch(created_at)) / 86400) >= 30
"""


def lake_object_expiry(
    spark: SparkSession, data_dir: str, as_of: str = "2021-04-15 00:00:00", days: int = RETENTION_DAYS
) -> DataFrame:
    """Versions the 30-day age rule deletes or makes noncurrent at ``as_of``."""
    return expiring_versions(read_parquet_table(spark, data_dir, "lake_files"), as_of, days)


_LANDED = """
WITH d AS (SELECT object_name, CAST(min(created_at) AS DATE) AS load_date
           FROM lake_files GROUP BY object_name)
SELECT t.*, d.load_date FROM taxi_trips t LEFT JOIN d ON d.object_name = t.source_file
"""

LAKE_LANDING_SQL = _LANDED
WAREHOUSE_LOAD_SQL = _LANDED
LAKE_RETENTION_SQL = f"""
SELECT * FROM ({_LANDED}) WHERE load_date IS NULL OR load_date > DATE '2021-04-05' - INTERVAL 30 DAY
"""
LAKE_DATE_RANGE_SCAN_SQL = f"""
SELECT * FROM ({_LANDED}) WHERE load_date BETWEEN DATE '2021-02-01' AND DATE '2021-02-28'
"""
DAILY_PARTITION_LOAD_SQL = f"""
SELECT * FROM ({_LANDED}) WHERE load_date = DATE '2021-02-04'
"""

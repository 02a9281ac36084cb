"""Jobs over the landed taxi tables (``taxi_trips``, ``taxi_zones``).

Each job takes the session and the folder holding the tables and returns a lazy
DataFrame. The SQL constants beside them state the same results for DuckDB over views
named after the tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.labels import zone_label
from tidewater.functions.timestamps import parse_timestamps
from tidewater.operators import limits, ordinal, profile, quality
from tidewater.operators.joins import attach_roles
from tidewater.plans import labels
from tidewater.sources.tables import read_parquet_table

TRIP_ORDER = ("source_file", "line_no")
# The zone lookup and the load that replaces it.
ZONE_LOADS = ("taxi_zones", "taxi_zones_next")
ZONE_COLS = ("Borough", "Zone", "service_zone")


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, "taxi_trips")


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, "taxi_zones")


# DuckDB: lenient parse of a meter time, NULL unless the text is a valid date and time.
_PARSE = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
    "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"
)


def _labels_sql(dropoff_zone: str) -> str:
    return f"""
SELECT t.source_file, t.line_no,
       {_PARSE.format(c='t.tpep_pickup_datetime')} AS tpep_pickup_datetime,
       {_PARSE.format(c='t.tpep_dropoff_datetime')} AS tpep_dropoff_datetime,
       concat_ws('', p.Borough, '/', p.Zone) AS pickup_loc,
       concat_ws('', d.Borough, '/', {dropoff_zone}.Zone) AS dropoff_loc
FROM taxi_trips t
JOIN taxi_zones p ON p.LocationID = t.PULocationID
JOIN taxi_zones d ON d.LocationID = t.DOLocationID
"""


TRIP_LABELS_SQL = _labels_sql("d")
TRIP_LABELS_AS_WRITTEN_SQL = _labels_sql("p")


def trip_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip with ``pickup_loc`` and ``dropoff_loc`` as ``Borough/Zone``."""
    return labels.label_trips(_trips(spark, data_dir), _zones(spark, data_dir))


def trip_labels_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labels as the original query computes them: drop-off borough, pickup zone."""
    return labels.label_trips(_trips(spark, data_dir), _zones(spark, data_dir), as_written=True)


def trip_labels_preview(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Up to ``n`` labelled trips, in no order; Spark stops once it has them."""
    return limits.limit_rows(trip_labels(spark, data_dir), n)


def join_implicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The as-written labels, spelled as a comma join with the keys in ``WHERE``."""
    return labels.label_trips_comma_join(spark, _trips(spark, data_dir), _zones(spark, data_dir))


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """The as-written labels, spelled with chained explicit inner joins."""
    return labels.label_trips_inner_join(spark, _trips(spark, data_dir), _zones(spark, data_dir))


DIMENSION_ROLE_LOOKUP_SQL = """
SELECT t.*,
       p.Borough AS pickup_borough, p.Zone AS pickup_zone, p.service_zone AS pickup_service_zone,
       d.Borough AS dropoff_borough, d.Zone AS dropoff_zone, d.service_zone AS dropoff_service_zone
FROM taxi_trips t
JOIN taxi_zones p ON p.LocationID = t.PULocationID
JOIN taxi_zones d ON d.LocationID = t.DOLocationID
"""


def dimension_role_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip column, then the pickup zone's and the drop-off zone's columns."""
    return attach_roles(
        _trips(spark, data_dir),
        _zones(spark, data_dir),
        "LocationID",
        [("PULocationID", "pickup"), ("DOLocationID", "dropoff")],
        ZONE_COLS,
    )


PROJECT_ALIAS_SQL = """
SELECT t.source_file, t.line_no, t.tpep_pickup_datetime, t.tpep_dropoff_datetime,
       t."PULocationID", t."DOLocationID",
       t.total_amount - t.tip_amount AS fare_before_tip
FROM taxi_trips t
"""


def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns by qualified, mixed-case name plus a named expression.

    Names keep their case (``PULocationID``); columns are addressed through the table
    alias, as the original query does. Only the read columns reach the Parquet scan.
    """
    t = _trips(spark, data_dir).alias("t")
    return t.select(
        F.col("t.source_file"),
        F.col("t.line_no"),
        F.col("t.tpep_pickup_datetime"),
        F.col("t.tpep_dropoff_datetime"),
        F.col("t.`PULocationID`"),
        F.col("t.`DOLocationID`"),
        (F.col("t.total_amount") - F.col("t.tip_amount")).alias("fare_before_tip"),
    )


CONCAT_LABEL_SQL = """
SELECT LocationID, concat_ws('', Borough, '/', Zone) AS zone_label FROM taxi_zones
"""


def concat_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone row's ``Borough/Zone`` label; never NULL."""
    zones = _zones(spark, data_dir)
    return zones.select("LocationID", zone_label("Borough", "Zone").alias("zone_label"))


FILTER_EQUAL_AND_SQL = """
SELECT * FROM taxi_trips
WHERE PULocationID = DOLocationID AND tpep_pickup_datetime = tpep_dropoff_datetime
"""


def filter_equal_and(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-length trips within one zone: two column equalities joined by AND.

    Plain ``=`` (not null-safe), so a NULL on either side drops the row. Both
    equalities reach the Parquet scan as pushed filters on their ``IS NOT NULL`` parts.
    """
    trips = _trips(spark, data_dir)
    return trips.where(
        (F.col("PULocationID") == F.col("DOLocationID"))
        & (F.col("tpep_pickup_datetime") == F.col("tpep_dropoff_datetime"))
    )


ROW_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(20 AS INTEGER) AS n_columns FROM taxi_trips
"""


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the trip table."""
    return profile.row_count(_trips(spark, data_dir))


def profile_sql(table: str, columns: list[tuple[str, str]]) -> str:
    """DuckDB statement of :func:`table_profile` for known column names and types."""
    parts = [
        f"SELECT CAST({i + 1} AS INTEGER) AS position, '{name}' AS column_name, "
        f"'{dtype}' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, "
        f'CAST(count(*) - count("{name}") AS BIGINT) AS n_null FROM {table}'
        for i, (name, dtype) in enumerate(columns)
    ]
    return "\nUNION ALL\n".join(parts)


TRIP_COLUMNS = [
    ("source_file", "string"),
    ("line_no", "bigint"),
    ("VendorID", "bigint"),
    ("tpep_pickup_datetime", "string"),
    ("tpep_dropoff_datetime", "string"),
    ("passenger_count", "double"),
    ("trip_distance", "double"),
    ("RatecodeID", "double"),
    ("store_and_fwd_flag", "string"),
    ("PULocationID", "bigint"),
    ("DOLocationID", "bigint"),
    ("payment_type", "bigint"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
]
TABLE_PROFILE_SQL = profile_sql("taxi_trips", TRIP_COLUMNS)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trip column: type, row count and NULL count."""
    return profile.table_profile(_trips(spark, data_dir))


def limit_rows(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Any ``n`` trip rows, in no order."""
    return limits.limit_rows(_trips(spark, data_dir), n)


HEAD_ROWS_SQL = """
SELECT * FROM taxi_trips ORDER BY source_file, line_no LIMIT 5
"""


def head_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` trips in file order (file name by byte value, then line number)."""
    return limits.head_rows(_trips(spark, data_dir), TRIP_ORDER, n)


PARSE_TIMESTAMPS_SQL = f"""
SELECT * REPLACE (
    {_PARSE.format(c='tpep_pickup_datetime')} AS tpep_pickup_datetime,
    {_PARSE.format(c='tpep_dropoff_datetime')} AS tpep_dropoff_datetime)
FROM taxi_trips
"""


def parse_timestamps_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both meter times as TIMESTAMP_NTZ in place; invalid text fails the job."""
    return parse_timestamps(_trips(spark, data_dir), labels.TIME_COLS, strict=True)


def parse_timestamps_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both meter times as TIMESTAMP_NTZ in place; invalid text becomes NULL."""
    return parse_timestamps(_trips(spark, data_dir), labels.TIME_COLS, strict=False)


TRIP_LABEL_REJECTS_SQL = """
SELECT source_file, line_no, PULocationID, DOLocationID,
       CASE WHEN PULocationID IS NULL THEN 'pickup_null'
            WHEN PULocationID NOT IN (SELECT LocationID FROM taxi_zones) THEN 'pickup_unknown'
            WHEN DOLocationID IS NULL THEN 'dropoff_null'
            ELSE 'dropoff_unknown' END AS reason
FROM taxi_trips
WHERE PULocationID IS NULL OR DOLocationID IS NULL
   OR PULocationID NOT IN (SELECT LocationID FROM taxi_zones)
   OR DOLocationID NOT IN (SELECT LocationID FROM taxi_zones)
"""


def trip_label_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips the labelling drops, with why: a NULL or unknown pickup or drop-off zone."""
    return quality.label_rejects(_trips(spark, data_dir), _zones(spark, data_dir))


ZONE_KEY_DUPLICATES_SQL = """
SELECT LocationID, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT (Borough, Zone, service_zone)) AS BIGINT) AS n_versions
FROM taxi_zones GROUP BY LocationID HAVING count(*) >= 2
"""


def zone_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone ids listed more than once, which multiply the trips labelled with them."""
    return quality.zone_key_duplicates(_zones(spark, data_dir))


DUPLICATE_TRIP_ROWS_SQL = """
SELECT source_file, line_no, CAST(count(*) AS BIGINT) AS copies
FROM taxi_trips GROUP BY ALL HAVING count(*) >= 2
"""


def duplicate_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip rows delivered more than once, with how often each occurs.

    A trip row is identified by its file and line: rows equal in both are copies of
    one delivery line, so only those two columns are grouped and shuffled, after
    map-side pre-aggregation.
    """
    return quality.duplicate_rows(_trips(spark, data_dir), TRIP_ORDER)


TRIP_FILE_QUALITY_SQL = f"""
WITH p AS (
  SELECT source_file,
         nullif(regexp_extract(source_file, 'yellow_tripdata_(\\d{{4}}-\\d{{2}})', 1), '') AS file_month,
         tpep_pickup_datetime IS NULL AS pu_null, tpep_dropoff_datetime IS NULL AS do_null,
         {_PARSE.format(c='tpep_pickup_datetime')} AS pu,
         {_PARSE.format(c='tpep_dropoff_datetime')} AS dt
  FROM taxi_trips)
SELECT source_file, any_value(file_month) AS file_month,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE pu_null OR do_null) AS BIGINT) AS n_null_time,
       CAST(count(*) FILTER (WHERE (NOT pu_null AND pu IS NULL) OR (NOT do_null AND dt IS NULL)) AS BIGINT) AS n_bad_time,
       CAST(count(*) FILTER (WHERE pu IS NOT NULL AND strftime(pu, '%Y-%m') <> file_month) AS BIGINT) AS n_outside_month,
       CAST(count(*) FILTER (WHERE dt < pu) AS BIGINT) AS n_negative,
       CAST(count(*) FILTER (WHERE dt > pu + INTERVAL 24 HOURS) AS BIGINT) AS n_over_day
FROM p GROUP BY source_file
"""


def trip_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw trip file: rows with missing, invalid or implausible meter times."""
    return quality.trip_file_quality(_trips(spark, data_dir))


ROW_ORDINAL_SQL = """
SELECT CAST(row_number() OVER (ORDER BY source_file, line_no) - 1 AS BIGINT) AS "index", *
FROM taxi_trips
"""


def row_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """``index``: each trip's 0-based position in file order, then every trip column."""
    return ordinal.ordinal_by_sort(_trips(spark, data_dir), TRIP_ORDER, "index")


def zone_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones whose ``Borough/Zone`` labels differ between two loads of the lookup.

    Labels of trips already loaded depend on them. Each load's labels are listed in byte
    order with repeats, since a zone listed twice doubles its trips; a load that lacks the
    zone has an empty list.
    """
    loads = [
        read_parquet_table(spark, data_dir, table).select(
            "LocationID",
            *(F.when(F.lit(table == own), zone_label("Borough", "Zone")).alias(own) for own in ZONE_LOADS),
        )
        for table in ZONE_LOADS
    ]
    listed = [
        F.sort_array(F.collect_list(own)).alias(name)
        for own, name in zip(ZONE_LOADS, ("old_labels", "new_labels"), strict=True)
    ]
    return loads[0].unionByName(loads[1]).groupBy("LocationID").agg(*listed).where("old_labels <> new_labels")


ZONE_LABEL_CHANGES_SQL = """
WITH labels AS (
    SELECT LocationID, false AS later, concat(Borough, '/', Zone) AS label FROM taxi_zones
    UNION ALL
    SELECT LocationID, true, concat(Borough, '/', Zone) FROM taxi_zones_next
), listed AS (
    SELECT LocationID,
           coalesce(list(label ORDER BY label) FILTER (NOT later), []) AS old_labels,
           coalesce(list(label ORDER BY label) FILTER (later), []) AS new_labels
    FROM labels GROUP BY LocationID
)
SELECT * FROM listed WHERE old_labels <> new_labels
"""

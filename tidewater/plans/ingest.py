"""Full-refresh ingest of landed CSV files into tables.

Trip files: every file under the landing root named ``yellow_tripdata_*.csv`` is read
as lines in file-name order; all headers must be equal. Null markers become NULL, each
column gets a type from all of its values, ``index`` numbers the loaded lines from 0 in
file-name then line order, and the table is replaced in one write after the input has
been read. Lines with more fields than the header, and (when times are parsed) values
that are not valid times, go to a quarantine folder with their file name and line number.

Zone file: read with the multi-line CSV reader, markers nulled, ``LocationID`` cast to
BIGINT, table replaced; it has no ordinal column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.nulls import NULL_MARKERS, null_markers_to_null
from tidewater.functions.types import apply_types, cast_text, columns_by_type, infer_types
from tidewater.sinks.tables import replace_table
from tidewater.sources.csv import index_records, read_csv_multiline, read_csv_records
from tidewater.workspace import Scratch

TRIP_PATTERN = "yellow_tripdata_*.csv"
TRIP_TIME_COLS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")

# Column types of the trip file layout, for loads whose schema is fixed before the data
# is seen (incremental loads): the header's 18 columns in order.
TRIP_CSV_TYPES = {
    "VendorID": "BIGINT",
    "tpep_pickup_datetime": "TIMESTAMP_NTZ",
    "tpep_dropoff_datetime": "TIMESTAMP_NTZ",
    "passenger_count": "BIGINT",
    "trip_distance": "DOUBLE",
    "RatecodeID": "BIGINT",
    "store_and_fwd_flag": "STRING",
    "PULocationID": "BIGINT",
    "DOLocationID": "BIGINT",
    "payment_type": "BIGINT",
    "fare_amount": "DOUBLE",
    "extra": "DOUBLE",
    "mta_tax": "DOUBLE",
    "tip_amount": "DOUBLE",
    "tolls_amount": "DOUBLE",
    "improvement_surcharge": "DOUBLE",
    "total_amount": "DOUBLE",
    "congestion_surcharge": "DOUBLE",
}


def trip_records(
    spark: SparkSession,
    root: str,
    pattern: str = TRIP_PATTERN,
    markers: Sequence[str] = NULL_MARKERS,
    names: Sequence[str] | None = None,
    scratch: Scratch | None = None,
    across_lines: bool = False,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """``(records, overlong, names)``: trip lines as STRING columns with markers nulled."""
    kept, overlong, found = read_csv_records(spark, root, pattern, names, scratch, across_lines)
    return null_markers_to_null(kept, found, markers), overlong, found


def _any_bad(columns: Sequence[str], type_name: str) -> Column:
    """Whether one of the columns holds text that does not fit the type."""
    values = F.array(*[F.col(f"`{c}`").cast("string") for c in columns])
    return F.exists(values, lambda v: v.isNotNull() & cast_text(v, type_name).isNull())


def bad_values(text: DataFrame, types: dict[str, str]) -> DataFrame:
    """Quarantine rows for text that is present but does not fit its column's type.

    One row per bad value: ``file_name``, ``line_no``, the raw ``line``, the reason, the
    column name and the ``value``. The checked columns are unpivoted into (column, value)
    rows, and each value is checked with the same cast that loads it, chosen by the column's
    type: one pass, and a check expression no larger than the number of distinct types. Only
    rows with a bad value are unpivoted.
    """
    checked = {c: t for c, t in types.items() if t != "STRING"}
    if not checked:
        nothing = [F.lit(None).cast("string").alias(c) for c in ("reason", "column_name", "value")]
        return text.where(F.lit(False)).select("file_name", "line_no", "line", *nothing)
    any_bad = F.lit(False)
    for t, names in columns_by_type(checked).items():
        any_bad = any_bad | _any_bad(names, t)
    origin = ["__file", "__line_no", "__line"]
    long_form = text.where(any_bad).select(
        F.col("file_name").alias("__file"),
        F.col("line_no").alias("__line_no"),
        F.col("line").alias("__line"),
        *[F.col(f"`{c}`").cast("string").alias(c) for c in checked],
    ).unpivot(origin, [F.col(f"`{c}`") for c in checked], "column_name", "value")
    type_of = F.create_map(*[F.lit(x) for pair in checked.items() for x in pair])[F.col("column_name")]
    value = F.col("value")
    bad = F.lit(False)
    for t in sorted(set(checked.values())):
        bad = bad | ((F.col("__type") == t) & cast_text(value, t).isNull())
    reason = F.when(F.col("__type") == "TIMESTAMP_NTZ", "bad_time").otherwise("bad_value")
    return (
        long_form.where(value.isNotNull())
        .withColumn("__type", type_of)
        .where(bad)
        .select(
            F.col("__file").alias("file_name"),
            F.col("__line_no").alias("line_no"),
            F.col("__line").alias("line"),
            reason.alias("reason"),
            "column_name",
            "value",
        )
    )


def bad_times(text: DataFrame, time_cols: Sequence[str]) -> DataFrame:
    """Quarantine rows for time text that is present but not a valid time, per column."""
    return bad_values(text, {c: "TIMESTAMP_NTZ" for c in time_cols})


def typed_trips(
    records: DataFrame,
    names: Sequence[str],
    timestamp_cols: Sequence[str] = (),
    types: dict[str, str] | None = None,
) -> tuple[DataFrame, dict[str, str]]:
    """Cast the STRING columns to their inferred types; parse the time columns."""
    chosen = dict(types) if types is not None else infer_types(records, names)
    for c in timestamp_cols:
        chosen[c] = "TIMESTAMP_NTZ"
    return apply_types(records, chosen), chosen


def load_trip_csv(
    spark: SparkSession,
    root: str,
    table: str,
    quarantine_path: str,
    timestamp_cols: Sequence[str] = (),
    pattern: str = TRIP_PATTERN,
    markers: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Replace ``table`` with the trip files under ``root``; return the table.

    ``quarantine_path`` is a new folder for this run's quarantined lines; an existing
    folder is never overwritten.
    """
    scratch = Scratch(spark)
    records, overlong, names = trip_records(spark, root, pattern, markers, scratch=scratch)
    typed, _ = typed_trips(index_records(records), names, timestamp_cols)
    overlong.unionByName(bad_times(records, timestamp_cols)).write.mode("errorifexists").parquet(
        quarantine_path
    )
    replace_table(typed.select("index", *[F.col(f"`{n}`") for n in names]), table)
    scratch.clear()
    return spark.table(table)


def land_trip_csv(
    spark: SparkSession,
    root: str,
    lake_files: DataFrame,
    lake_root: str,
    quarantine_path: str,
    pattern: str = TRIP_PATTERN,
) -> DataFrame:
    """Land parsed trip lines in the lake by their file's landing date.

    Rows are those of the ingest with both times parsed, without ``index`` but with the
    ``file_name`` and ``line_no`` of their line; ``load_date`` comes from the inventory
    entry whose name equals the file name. Returns the lake folder read back.
    """
    from tidewater.plans.lake import land

    scratch = Scratch(spark)
    records, overlong, names = trip_records(spark, root, pattern, scratch=scratch)
    typed, _ = typed_trips(records, names, TRIP_TIME_COLS)
    overlong.unionByName(bad_times(records, TRIP_TIME_COLS)).write.mode("errorifexists").parquet(
        quarantine_path
    )
    rows = typed.select("file_name", "line_no", *[F.col(f"`{n}`") for n in names])
    landed = land(spark, rows, lake_files, "file_name", lake_root)
    scratch.clear()
    return landed


def load_trip_csv_to_jdbc(
    spark: SparkSession,
    root: str,
    url: str,
    table: str,
    properties: dict[str, str],
    quarantine_path: str,
    num_partitions: int = 8,
    pattern: str = TRIP_PATTERN,
    timestamp_cols: Sequence[str] = (),
) -> DataFrame:
    """The trip ingest with the result written to a JDBC table (drop, create, insert)."""
    from tidewater.sinks.jdbc import write_jdbc
    from tidewater.sources.jdbc import read_jdbc_table

    scratch = Scratch(spark)
    records, overlong, names = trip_records(spark, root, pattern, scratch=scratch)
    typed, _ = typed_trips(index_records(records), names, timestamp_cols)
    overlong.unionByName(bad_times(records, timestamp_cols)).write.mode("errorifexists").parquet(
        quarantine_path
    )
    out = typed.select("index", *[F.col(f"`{n}`") for n in names])
    write_jdbc(out, url, table, properties, mode="overwrite", num_partitions=num_partitions)
    scratch.clear()
    return read_jdbc_table(spark, url, table, properties, "index", num_partitions)


def report_quarantine(
    spark: SparkSession,
    root: str,
    report_path: str,
    types: dict[str, str] | None = None,
    pattern: str = TRIP_PATTERN,
) -> DataFrame:
    """Write down everything that a load of the trip files under ``root`` would quarantine.

    One row per record with too many fields (``too_long``) or a quote that never closes
    (``unclosed_quote``), and per value that is no valid time (``bad_time``) or does not fit its
    column's type (``bad_value``), with file, first line and the record's whole text. Records may
    span lines. ``types`` are those of the load, the trip layout's by default.
    """
    scratch = Scratch(spark)
    records, rejected, _ = trip_records(spark, root, pattern, scratch=scratch, across_lines=True)
    found = rejected.unionByName(bad_values(records, types or TRIP_CSV_TYPES))
    columns = ["file_name", "line_no", "reason", "column_name", "value", "line"]
    found.select(*columns).write.mode("errorifexists").parquet(report_path)
    scratch.clear()
    return spark.read.parquet(report_path)


def load_zone_csv(
    spark: SparkSession, path: str, table: str, markers: Sequence[str] = NULL_MARKERS
) -> DataFrame:
    """Replace ``table`` with the zone lookup CSV at ``path``; no ordinal column."""
    zones = null_markers_to_null(read_csv_multiline(spark, path), markers=markers)
    typed = zones.withColumn("LocationID", F.col("LocationID").try_cast("bigint"))
    replace_table(typed, table)
    return spark.table(table)

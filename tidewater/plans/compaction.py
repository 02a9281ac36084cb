"""Rewrite the many small files of a lake into few large ones.

The compacted rows are first written aside as a whole. Only then do they replace the lake's
folders, and a mark tells when that is done. A run that finds such a copy without its mark was
cut off while replacing: it puts the copy in place again, which gives the same folders.
Finish an interrupted run in this way before other jobs write to the lake.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater import workspace
from tidewater.plans.lake import lake_landing, read_lake, write_by_load_date
from tidewater.workspace import list_names, path_exists

ROWS_PER_FILE = 1_000_000


def _put_in_place(spark: SparkSession, copy: str, lake_root: str, schema: T.StructType) -> None:
    """Replace the lake's folders by those of the copy, file by file, then mark the copy as done."""
    rows = read_lake(spark, copy, schema)
    path, block = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    found = rows.select(path.alias("file"), block.alias("block")).distinct()
    files, parts = found.agg(F.count_distinct("file"), F.count("*")).first()
    # Rows of one file stay together: they do as read, unless tasks read parts of a file.
    if parts > files:
        rows = rows.withColumn("__file", path).repartition(files, "load_date", "__file").drop("__file")
    write_by_load_date(rows, lake_root, gather=False)
    spark.range(0).write.mode("overwrite").parquet(f"{copy}/_done")


def compact(spark: SparkSession, lake_root: str, schema: T.StructType, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Compact every ``load_date`` folder; returns the lake with ``data_file``, each row's file.

    A date with n rows gets at most ``1 + n / rows_per_file`` files, rounded down.
    """
    if rows_per_file < 1:
        raise ValueError(f"rows_per_file must be positive, got {rows_per_file!r}")
    aside = f"{lake_root.rstrip('/')}/_compacting"
    for name in list_names(spark, aside):
        if path_exists(spark, f"{aside}/{name}/_SUCCESS") and not path_exists(spark, f"{aside}/{name}/_done/_SUCCESS"):
            _put_in_place(spark, f"{aside}/{name}", lake_root, schema)
    lake = read_lake(spark, lake_root, schema)
    sizes = lake.groupBy(F.col("load_date").alias("__date")).agg(
        F.floor(1 + F.count("*") / rows_per_file).alias("__files")
    )
    # One row per date.
    same = F.col("load_date").eqNullSafe(F.col("__date"))
    dealt = lake.join(F.broadcast(sizes), same).withColumn(
        "__part", F.pmod(F.monotonically_increasing_id(), F.col("__files"))
    )
    copy = f"{aside}/{uuid.uuid4().hex}"
    write_by_load_date(
        dealt.repartition("load_date", "__part").drop("__date", "__files", "__part"), copy, False, gather=False
    )
    _put_in_place(spark, copy, lake_root, schema)
    return with_data_file(read_lake(spark, lake_root, schema))


def with_data_file(lake: DataFrame) -> DataFrame:
    """Add ``data_file``, the path below the lake root of the file that holds the row."""
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return lake.withColumn("data_file", F.regexp_extract(path, "(load_date=[^/]*/[^/]*)$", 1))


def lake_compaction(
    spark: SparkSession, data_dir: str, lake_root: str | None = None, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Land the stored trips in the lake, then compact it."""
    lake_root = lake_root or workspace.fresh_dir(spark, "lake")
    landed = lake_landing(spark, data_dir, lake_root)
    return compact(spark, lake_root, landed.schema, rows_per_file)

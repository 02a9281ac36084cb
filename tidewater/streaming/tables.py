"""Trip labelling and lake landing run continuously over trips arriving as files.

Both are stateless per row: each arriving trip row meets a static table (the zones, or
the per-file landing dates from the bucket inventory).

Labels are appended by Spark's file sink, whose commit log makes the output exactly-once
across stops and restarts from the checkpoint. Readers of such a folder see only what that log
lists, so the lake, which batch jobs write to as well, is filled another way: each stream
batch is written aside as a whole, then its files are moved into the lake. What has been written
aside is never written again, and what has been moved is gone from there, so a batch that runs
again finishes the move and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from tidewater.operators.joins import fits_broadcast
from tidewater.plans.labels import label_trips
from tidewater.plans.lake import lake_schema, read_lake, with_load_date, write_by_load_date
from tidewater.workspace import move_files, path_exists


def trip_stream(
    spark: SparkSession, trips_dir: str, schema: T.StructType, max_files_per_trigger: int = 1
) -> DataFrame:
    """Trip rows of Parquet files arriving in ``trips_dir``."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .parquet(trips_dir)
    )


def _drain(writer: DataStreamWriter, checkpoint: str) -> None:
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def stream_trip_labels(
    spark: SparkSession,
    trips_dir: str,
    trips_schema: T.StructType,
    zones: DataFrame,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Label arriving trips against the static zones; return the output read back."""
    labelled = label_trips(trip_stream(spark, trips_dir, trips_schema, max_files_per_trigger), zones)
    _drain(labelled.writeStream.format("parquet").outputMode("append").option("path", output), checkpoint)
    return spark.read.parquet(output)


def _listed(lake_files: DataFrame, batch: DataFrame) -> DataFrame:
    """The inventory's entries for a batch's files: the whole of it is never sent around for each batch."""
    names = batch.select(F.col("source_file").alias("__name")).distinct()
    names = F.broadcast(names) if fits_broadcast(names) else names
    return lake_files.join(names, lake_files["object_name"] == names["__name"], "left_semi")


def stream_lake_landing(
    spark: SparkSession,
    trips_dir: str,
    trips_schema: T.StructType,
    lake_files: DataFrame,
    lake_root: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Append arriving trips under their load-date folders; return the lake read back.

    Batch jobs may write to the same lake before, between and after the stream's batches.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The checkpoint's own identifier: a new stream never meets the files of an old one.
        stream = spark.read.json(f"{checkpoint}/metadata").first()["id"]
        aside = f"{lake_root.rstrip('/')}/_arriving/{stream}/{batch_id}"
        if not path_exists(spark, f"{aside}/_SUCCESS"):
            dated = with_load_date(batch, _listed(lake_files, batch), "source_file")
            write_by_load_date(dated, aside, replace_dates=False)
        move_files(spark, aside, lake_root, f"{stream}-{batch_id}")

    trips = trip_stream(spark, trips_dir, trips_schema, max_files_per_trigger)
    _drain(trips.writeStream.foreachBatch(handle), checkpoint)
    return read_lake(spark, lake_root, lake_schema(trips_schema))

"""Data-quality reports over trips and zones.

All are aggregations with partial (map-side) aggregation, so a hot key such as one busy
file or one row delivered many times is pre-combined in every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.timestamps import parse_timestamp_lenient
from tidewater.operators.joins import lookup_join


def duplicate_rows(df: DataFrame, key_cols: Sequence[str] | None = None) -> DataFrame:
    """Rows occurring two or more times, with ``copies``.

    Rows are repeats when equal in every column (NULL equal to NULL). When the data
    guarantees that rows equal in ``key_cols`` are copies, pass them: only those columns
    are then grouped and shuffled. Output: the key columns and ``copies``.
    """
    cols = list(key_cols or df.columns)
    return (
        df.groupBy(*[F.col(f"`{c}`") for c in cols])
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def zone_key_duplicates(
    zones: DataFrame,
    key: str = "LocationID",
    value_cols: Sequence[str] = ("Borough", "Zone", "service_zone"),
) -> DataFrame:
    """Keys listed more than once, with ``copies`` and ``n_versions``.

    ``n_versions`` counts distinct value tuples; wrapping them in a struct makes NULL
    equal to NULL (a plain ``count(DISTINCT a, b)`` would skip tuples holding a NULL).
    """
    return (
        zones.groupBy(F.col(f"`{key}`"))
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct(*[F.col(f"`{c}`") for c in value_cols])).alias(
                "n_versions"
            ),
        )
        .where(F.col("copies") >= 2)
        .select(F.col(f"`{key}`"), F.col("copies").cast("bigint"), F.col("n_versions").cast("bigint"))
    )


def label_rejects(
    trips: DataFrame,
    zones: DataFrame,
    pickup_key: str = "PULocationID",
    dropoff_key: str = "DOLocationID",
    zone_key: str = "LocationID",
    id_cols: Sequence[str] = ("source_file", "line_no"),
) -> DataFrame:
    """Trips the two-role zone join drops, with the first reason that applies.

    Reasons, in order: ``pickup_null``, ``pickup_unknown``, ``dropoff_null``,
    ``dropoff_unknown``. The zone keys are de-duplicated first, so the left joins that
    flag a match never multiply trips.
    """
    keys = zones.select(F.col(f"`{zone_key}`").alias("__k")).where(F.col("__k").isNotNull()).distinct()
    pk = keys.select(F.col("__k").alias("__pk"), F.lit(True).alias("__p_hit"))
    dk = keys.select(F.col("__k").alias("__dk"), F.lit(True).alias("__d_hit"))
    base = trips.select(*[F.col(f"`{c}`") for c in id_cols], F.col(f"`{pickup_key}`"), F.col(f"`{dropoff_key}`"))
    flagged = lookup_join(base, pk, [pickup_key], ["__pk"], "left")
    flagged = lookup_join(flagged, dk, [dropoff_key], ["__dk"], "left")
    reason = (
        F.when(F.col(f"`{pickup_key}`").isNull(), "pickup_null")
        .when(F.col("__p_hit").isNull(), "pickup_unknown")
        .when(F.col(f"`{dropoff_key}`").isNull(), "dropoff_null")
        .when(F.col("__d_hit").isNull(), "dropoff_unknown")
    )
    return (
        flagged.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*[F.col(f"`{c}`") for c in id_cols], F.col(f"`{pickup_key}`"), F.col(f"`{dropoff_key}`"), "reason")
    )


def _file_month(file_col: str):
    """``yyyy-MM`` after ``yellow_tripdata_`` in a file name; NULL when absent."""
    month = F.regexp_extract(F.col(file_col), r"yellow_tripdata_(\d{4}-\d{2})", 1)
    return F.when(month != "", month)


def trip_file_quality(
    trips: DataFrame,
    file_col: str = "source_file",
    pickup_col: str = "tpep_pickup_datetime",
    dropoff_col: str = "tpep_dropoff_datetime",
) -> DataFrame:
    """Per raw file: rows with missing, invalid or implausible meter times.

    ``file_month`` is the ``yyyy-MM`` after ``yellow_tripdata_`` in the file name.
    Counts: ``n_rows``; ``n_null_time`` (either time NULL); ``n_bad_time`` (either time
    present but not a valid ``yyyy-MM-dd HH:mm:ss``); ``n_outside_month`` (valid pickup
    outside the file's month); ``n_negative`` (drop-off before pickup); ``n_over_day``
    (drop-off more than 24 hours after pickup). A row may count in several columns.
    """
    pu_text, do_text = F.col(f"`{pickup_col}`"), F.col(f"`{dropoff_col}`")
    pu, do = parse_timestamp_lenient(pu_text), parse_timestamp_lenient(do_text)
    staged = trips.select(
        F.col(f"`{file_col}`").alias("__f"),
        pu_text.isNull().alias("__pu_null"),
        do_text.isNull().alias("__do_null"),
        pu.alias("__pu"),
        do.alias("__do"),
    )
    pu_c, do_c = F.col("__pu"), F.col("__do")
    bad = (~F.col("__pu_null") & pu_c.isNull()) | (~F.col("__do_null") & do_c.isNull())
    both = pu_c.isNotNull() & do_c.isNotNull()

    def n(cond):
        return F.count(F.when(cond, 1)).cast("bigint")

    per_file = staged.groupBy("__f").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        n(F.col("__pu_null") | F.col("__do_null")).alias("n_null_time"),
        n(bad).alias("n_bad_time"),
        n(pu_c.isNotNull() & (F.date_format(pu_c, "yyyy-MM") != _file_month("__f"))).alias(
            "n_outside_month"
        ),
        n(both & (do_c < pu_c)).alias("n_negative"),
        n(both & (do_c > pu_c + F.expr("INTERVAL 24 HOURS"))).alias("n_over_day"),
    )
    return per_file.select(
        F.col("__f").alias(file_col),
        _file_month("__f").alias("file_month"),
        "n_rows",
        "n_null_time",
        "n_bad_time",
        "n_outside_month",
        "n_negative",
        "n_over_day",
    )

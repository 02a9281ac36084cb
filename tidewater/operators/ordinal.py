"""Gap-free row ordinals without a single-task window.

A global ``row_number()`` over an ``ORDER BY`` runs in one task, and
``monotonically_increasing_id`` leaves gaps between partitions. Here the rows are first
stored together with the position that ``monotonically_increasing_id`` gave them while
they were written. A small table with one row per split (a run of rows that one task wrote
in order) then says how far each split's positions must be shifted. Everything is derived
from stored values, so the result does not depend on how later reads cut the files, on the
number of cores, or on the kind of join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.joins import lookup_join
from tidewater.workspace import Scratch


def split_shifts(
    stored: DataFrame, split_cols: Sequence[str], position: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """What to add to the stored ``position`` of each split's rows to count from 0.

    Splits follow each other in ``split_cols`` order; with ``group_cols``, the count starts
    again in each group. One row per split: the window sees only this small table.
    """
    w = (Window.partitionBy(*group_cols) if group_cols else Window).orderBy(*split_cols)
    earlier = F.coalesce(F.sum("__n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        stored.groupBy(*split_cols)
        .agg(F.min(position).alias("__first"), F.count(F.lit(1)).alias("__n"))
        .select(*[F.col(c).alias(f"__of_{c}") for c in split_cols], (earlier - F.col("__first")).alias("__shift"))
    )


def ordinal_of_stored(
    rows: DataFrame,
    shifts: DataFrame,
    split_cols: Sequence[str],
    position: str,
    name: str,
    start: int = 0,
) -> DataFrame:
    """Add ``name``: the stored position shifted to a gap-free count from ``start``."""
    keys = [f"__of_{c}" for c in split_cols]
    value = (F.col(position) + F.col("__shift") + F.lit(start)).cast("bigint")
    return lookup_join(rows, shifts, split_cols, keys).withColumn(name, value).drop("__shift", *keys)


def ordinal_by_sort(
    df: DataFrame, order_cols: Sequence[str], name: str = "index", start: int = 0
) -> DataFrame:
    """Add ``name`` as the 0-based rank in ``order_cols`` order, placed first.

    Rows equal in ``order_cols`` take consecutive ranks in any order. The range-partitioned
    sort has a tie-breaker, so that a key repeated a billion times is spread over many tasks.
    """
    ordered = (
        df.withColumn("__tie", F.monotonically_increasing_id())
        .orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in order_cols], "__tie")
        .drop("__tie")
        .withColumn("__range", F.spark_partition_id())
        .withColumn("__pos", F.monotonically_increasing_id())
    )
    stored = Scratch(df.sparkSession).store(ordered, "sorted-rows")
    shifts = split_shifts(stored, ["__range"], "__pos")
    ranked = ordinal_of_stored(stored, shifts, ["__range"], "__pos", "__rank", start)
    return ranked.select(F.col("__rank").alias(name), *[F.col(f"`{c}`") for c in df.columns])

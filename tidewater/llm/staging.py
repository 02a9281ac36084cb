"""Helpers shared by the corpus operators: stored intermediate tables and bounded batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.workspace import fresh_dir, fresh_name

#: Characters of text that one step inside a task handles at a time.
SLICE_CHARS = 2_000_000


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write a frame once to the shared folder and read it back.

    Later steps then neither repeat the work nor depend on executors that made it.
    """
    path = fresh_dir(frame.sparkSession, label)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def stored_by_key(frame: DataFrame, key: str, label: str) -> DataFrame:
    """As :func:`stored`, in buckets by a key: joins on it do not shuffle these rows again.

    Spark keeps buckets for tables only, so the files are a table until they are read back.
    """
    spark, name = frame.sparkSession, fresh_name(label)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = frame.write.format("parquet").option("compression", "zstd").option("path", fresh_dir(spark, label))
    writer.bucketBy(buckets, key).saveAsTable(name)
    table = spark.table(name)
    # The table lies in a folder of its own, whose files stay.
    spark.sql(f"DROP TABLE {name}")
    return table


def hash_sample(frame: DataFrame, column: str, count: int) -> DataFrame:
    """``count`` distinct values of a column, all if it has fewer: those of the smallest hashes.

    The number of distinct values sets a bound on the hash first, with half as many again to
    spare. So about ``1.5 * count`` values leave their tasks, however large the table is.
    """
    values = frame.select(column, F.xxhash64(column).alias("hash")).where(F.col(column).isNotNull())
    distinct = values.agg(F.approx_count_distinct("hash", 0.02)).first()[0]
    share = min(1.0, 1.5 * count / max(distinct, 1))
    bound = min(int(share * 2**64) - 2**63, 2**63 - 1)
    near = values.where(F.col("hash") <= bound).groupBy("hash").agg(F.min(column).alias(column))
    return near.orderBy("hash").limit(count).select(column)


def text_slices(
    frames: Iterable[pd.DataFrame], column: str, max_chars: int = SLICE_CHARS
) -> Iterator[pd.DataFrame]:
    """Cut batches into runs of rows of about ``max_chars`` characters, one row at least."""
    for frame in frames:
        lengths = np.array([0 if text is None else len(text) for text in frame[column]], dtype=np.int64)
        groups = (lengths.cumsum() - lengths) // max_chars
        start = 0
        for end in range(1, len(frame) + 1):
            if end == len(frame) or groups[end] != groups[start]:
                yield frame.iloc[start:end].reset_index(drop=True)
                start = end

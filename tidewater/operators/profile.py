"""Shape and per-column profiles, each a single aggregation pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``n_rows`` (repeats counted) and ``n_columns``."""
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
    )


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, column_name, data_type, n_rows, n_null.

    ``data_type`` is the lower-case Spark SQL type name. ``count(c)`` counts non-NULL
    values, so NaN and empty text are not NULL. All counts come from one aggregation
    (partial aggregation per task, one row out), then ``inline`` unpivots the row.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__n")]
    aggs += [F.count(F.col(f"`{f.name}`")).alias(f"__c{i}") for i, f in enumerate(fields)]
    counts = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("__n").cast("bigint").alias("n_rows"),
            (F.col("__n") - F.col(f"__c{i}")).cast("bigint").alias("n_null"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.inline(F.array(*rows)))

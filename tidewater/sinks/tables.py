"""Catalog tables: create empty, replace, and append by column name.

Tables are Parquet-backed catalog tables. Every write is a single Spark write job, so a
replace happens in one step once its input has been read, and an append that does not
fit the target is rejected before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class SchemaMismatch(ValueError):
    """An append whose columns cannot be aligned with the target table."""


def _check_names(df: DataFrame) -> None:
    seen: dict[str, str] = {}
    for name in df.columns:
        low = name.lower()
        if low in seen:
            raise SchemaMismatch(
                f"columns {seen[low]!r} and {name!r} differ only by case; "
                "a table cannot hold both"
            )
        seen[low] = name


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` when missing, at ``location`` when given."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def replace_table(df: DataFrame, table: str) -> None:
    """Replace the table's schema and rows with the frame's (no ordinal column added)."""
    _check_names(df)
    df.write.mode("overwrite").format("parquet").saveAsTable(table)


def create_empty_table(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Drop ``table`` if present and recreate it with ``df``'s schema and no rows."""
    _check_names(df)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    df.limit(0).write.format("parquet").saveAsTable(table)


def align_to_table(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Reorder, fill and cast ``df`` to the columns of ``table``.

    Columns are matched by name, case-insensitively as the catalog does. A target column
    missing from ``df`` becomes NULL; a column of ``df`` the target lacks is an error.
    """
    target = spark.table(table).schema
    by_lower = {c.lower(): c for c in df.columns}
    target_lower = {f.name.lower() for f in target.fields}
    extra = [c for c in df.columns if c.lower() not in target_lower]
    if extra:
        raise SchemaMismatch(f"columns {extra} are not in table {table}")
    return df.select(
        *[
            (
                F.col(f"`{by_lower[f.name.lower()]}`").cast(f.dataType)
                if f.name.lower() in by_lower
                else F.lit(None).cast(f.dataType)
            ).alias(f.name)
            for f in target.fields
        ]
    )


def append_rows(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Append by column name, keeping duplicates; create the table when it is missing."""
    _check_names(df)
    if not table_exists(spark, table):
        df.write.format("parquet").saveAsTable(table)
        return
    align_to_table(spark, df, table).write.mode("append").format("parquet").saveAsTable(table)

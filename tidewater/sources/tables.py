"""Stored tables: Parquet folders and catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_parquet_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored under ``data_dir`` (``{data_dir}/{name}.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, name: str, alias: str | None = None) -> DataFrame:
    """Scan a catalog table by qualified (``db.table``) or bare name, optionally aliased.

    A missing table raises an ``AnalysisException``. Column names and their case are the
    table's; rows come back as stored, repeats included.
    """
    df = spark.table(name)
    return df.alias(alias) if alias else df

"""Shape check of landed CSV text: report every record that is not well formed.

Input is the physical lines of the files: ``(file_name, line_no, line)``. A record is one
line, or several when a quoted field holds a line break: a line continues the record
while the quotes seen so far in the file are unbalanced. The first record of a file is
its header, whose field count is the file's width. Every later record that is blank,
has fewer or more fields than the width, or is still inside quotes at the end of the file
is reported once, at its first line.

No file is gathered in one task: ``sources.quotes`` finds each line's record from counts of
quotes. A line's commas outside quotes are counted for both cases, that it starts outside and
inside them, so a record's field count is a sum over its lines. The text itself is read once
and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import workspace
from tidewater.operators.joins import lookup_join
from tidewater.sources.quotes import FILE, PIECE, PLACE, count_char, locate_records, odd_quotes
from tidewater.sources.tables import read_parquet_table

BLOCK_LINES = 65_536


def _commas(text: Column) -> Column:
    """Commas outside quotes; a quote that stays open reaches to the end."""
    return count_char(F.regexp_replace(text, r'"[^"]*+(?:"|\z)', ""), ",")


def record_problems(lines: DataFrame, block_lines: int = BLOCK_LINES, scratch: workspace.Scratch | None = None) -> DataFrame:
    """One row per malformed record: file_name, line_no, problem, n_fields."""
    line = F.col("line")
    counts = lines.select(
        F.col("file_name").alias(FILE),
        F.floor((F.col("line_no") - 1) / F.lit(block_lines)).cast("bigint").alias(PIECE),
        F.col("line_no").alias(PLACE),
        odd_quotes(line).alias("__odd"),
        _commas(line).alias("__commas_0"),
        _commas(F.concat(F.lit('"'), line)).alias("__commas_1"),
        (line == "").alias("__empty"),
    )
    located = locate_records(counts, scratch or workspace.Scratch(lines.sparkSession)).withColumn(
        "__commas", F.when(F.col("__open") == 0, F.col("__commas_0")).otherwise(F.col("__commas_1"))
    )
    # A line that starts a record and leaves no quote open is a record; only others are put together.
    alone = (F.col("__record") == F.col(PLACE)) & (F.col("__odd") == 0)
    single = located.where(alone).select(
        FILE,
        "__record",
        F.lit(False).alias("__unclosed"),
        F.when(~F.col("__empty"), F.col("__commas") + 1).otherwise(0).cast("int").alias("n_fields"),
    )
    several = located.where(~alone).groupBy(FILE, "__record").agg(
        (F.sum("__odd") % 2 == 1).alias("__unclosed"), (F.sum("__commas") + 1).cast("int").alias("n_fields")
    )
    records = single.unionByName(several)
    widths = records.where(F.col("__record") == 1).select(
        F.col(FILE).alias("__of_file"), F.col("n_fields").alias("__width")
    )
    problem = (
        F.when(F.col("n_fields") == 0, "blank")
        .when(F.col("__unclosed"), "unclosed_quote")
        .when(F.col("n_fields") < F.col("__width"), "short")
        .when(F.col("n_fields") > F.col("__width"), "long")
    )
    return (
        lookup_join(records.where(F.col("__record") > 1), widths, [FILE], ["__of_file"], "left")
        .withColumn("problem", problem)
        .where("problem is not null")
        .select(F.col(FILE).alias("file_name"), F.col("__record").alias("line_no"), "problem", "n_fields")
    )


def csv_line_validation(
    spark: SparkSession, data_dir: str, report_path: str | None = None
) -> DataFrame:
    """Validate every landed file's lines and write the report as a Parquet table.

    ``report_path`` must be a new folder; by default one is made under the shared root.
    """
    lines = read_parquet_table(spark, data_dir, "csv_lines")
    report_path = report_path or workspace.fresh_dir(spark, "csv-line-report")
    scratch = workspace.Scratch(spark)
    record_problems(lines, scratch=scratch).write.mode("errorifexists").parquet(report_path)
    scratch.clear()
    return spark.read.parquet(report_path)

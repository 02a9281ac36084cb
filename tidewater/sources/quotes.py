"""Find out which lines of CSV files form one record, in parallel over pieces of the files.

A record goes on over a line break while a quote is open, so where a line stands depends on
all quotes before it in the file. Each piece of a file is therefore scanned for both cases, as
if it started outside and inside quotes. A small table with one row per piece then tells which
case holds. Only counts pass through this scan, never the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.joins import lookup_join
from tidewater.workspace import Scratch

FILE, PIECE, PLACE = "__file", "__piece", "__place"


def count_char(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def odd_quotes(line: Column) -> Column:
    """1 if the line opens or closes a quote that reaches over its end, else 0."""
    return (count_char(line, '"') % 2).cast("int")


def locate_records(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Add ``__record``, the place of the line that starts a line's record, and ``__open`` (0 or 1).

    ``lines`` has ``__file``, ``__piece`` (pieces of a file follow each other in this order),
    ``__place`` (lines of a piece do, in this one), ``__odd`` (see :func:`odd_quotes`) and any
    other columns. ``__open`` tells whether the line starts inside quotes.
    """
    inside = Window.partitionBy(FILE, PIECE).orderBy(PLACE)
    before = F.coalesce(F.sum("__odd").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2
    scanned = lines.withColumn("__before", before)
    for case in (0, 1):
        start = F.when(F.col("__before") == case, F.col(PLACE))
        scanned = scanned.withColumn(f"__start_{case}", F.max(start).over(inside))
    scanned = scratch.store(scanned, "quote-scan")

    earlier = Window.partitionBy(FILE).orderBy(PIECE).rowsBetween(Window.unboundedPreceding, -1)
    pieces = scanned.groupBy(FILE, PIECE).agg(
        F.sum("__odd").alias("__odd"), F.max("__start_0").alias("__last_0"), F.max("__start_1").alias("__last_1")
    )
    case = F.coalesce(F.sum("__odd").over(earlier), F.lit(0)) % 2
    last = F.when(F.col("__case") == 0, F.col("__last_0")).otherwise(F.col("__last_1"))
    pieces = pieces.withColumn("__case", case).withColumn("__last", last)
    pieces = pieces.select(
        F.col(FILE).alias("__of_file"),
        F.col(PIECE).alias("__of_piece"),
        "__case",
        F.last("__last", ignorenulls=True).over(earlier).alias("__carried"),
    )
    own = F.when(F.col("__case") == 0, F.col("__start_0")).otherwise(F.col("__start_1"))
    located = lookup_join(scanned, scratch.store(pieces, "quote-pieces"), [FILE, PIECE], ["__of_file", "__of_piece"])
    return located.select(
        *lines.columns,
        F.coalesce(own, F.col("__carried")).alias("__record"),
        ((F.col("__before") + F.col("__case")) % 2).alias("__open"),
    )

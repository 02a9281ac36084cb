"""Null markers found in raw CSV text."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Field texts read as missing values, compared case-sensitively with the whole field:
# the default marker set of the pandas CSV reader that the loaded files were written for.
NULL_MARKERS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def null_markers_to_null(
    df: DataFrame,
    columns: Iterable[str] | None = None,
    markers: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Turn every field equal to a marker into NULL, in one projection.

    Applies to string columns only (``columns`` defaults to all of them); other columns
    pass through. Applying it twice equals applying it once.
    """
    string_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    targets = set(string_cols if columns is None else columns) & string_cols
    marker_list = [F.lit(m) for m in markers]
    projected = []
    for name in df.columns:
        col = F.col(f"`{name}`")
        if name in targets:
            projected.append(F.when(~col.isin(*marker_list), col).alias(name))
        else:
            projected.append(col)
    return df.select(*projected)

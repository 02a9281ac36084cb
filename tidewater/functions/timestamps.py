"""Parse meter times into zone-less timestamps.

Times are wall-clock text ``yyyy-MM-dd HH:mm:ss`` without a zone. They are parsed to
``TIMESTAMP_NTZ`` so nothing is shifted: ``2021-03-14 02:30:00`` stays 02:30 even where
daylight saving skips that hour. The text must have exactly that layout (a pattern check)
and be a real date and time (the cast checks days per month and hour ranges).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
_LAYOUT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(f"`{c}`") if isinstance(c, str) else c


def parse_timestamp_lenient(c: Column | str) -> Column:
    """TIMESTAMP_NTZ of valid text; NULL for NULL, impossible dates, other layouts, junk."""
    c = _col(c)
    return F.when(c.rlike(_LAYOUT), c.try_cast("timestamp_ntz")).cast("timestamp_ntz")


def is_valid_timestamp_text(c: Column | str) -> Column:
    """True for valid text, False for non-NULL invalid text, NULL for NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), parse_timestamp_lenient(c).isNotNull())


def parse_timestamp_strict(c: Column | str, name: str = "value") -> Column:
    """As :func:`parse_timestamp_lenient` but the query fails on non-NULL invalid text."""
    c = _col(c)
    parsed = parse_timestamp_lenient(c)
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"invalid {name} timestamp text: "), c)),
    ).otherwise(parsed).cast("timestamp_ntz")


def parse_timestamps(df: DataFrame, columns: Iterable[str], strict: bool = True) -> DataFrame:
    """Replace text columns in place (same names and positions) with parsed timestamps."""
    columns = list(columns)
    if strict:
        return df.withColumns({c: parse_timestamp_strict(c, c) for c in columns})
    return df.withColumns({c: parse_timestamp_lenient(c) for c in columns})

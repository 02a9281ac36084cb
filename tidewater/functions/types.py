"""Pick a type for each text column from all of its values, then cast.

Rule, over the non-NULL values of a column:

* BIGINT  if every value is an optional sign and digits that fit 64 bits;
* DOUBLE  if every value is a decimal number (sign, digits, at most one point, optional
          exponent; words such as ``inf`` or ``nan`` are not numbers);
* BOOLEAN if every value is ``true`` or ``false`` in any case;
* STRING  otherwise, and for a column without non-NULL values.

Dates and times stay STRING. The decision is one aggregation with partial (map-side)
aggregation, so its cost is a single pass and its result a single row of flags; it does
not depend on row order or on how the input is split.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Spark's own casts also take blanks, words, suffixes and other layouts. Where nothing but these is
# in the values of a row, joined by commas, they hold none of that, and a plain cast follows the rule.
_PLAIN = {
    "BIGINT": r"[0-9+,-]++",
    "DOUBLE": r"[0-9eE+.,-]++",
    "TIMESTAMP_NTZ": r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:,|\z)",
}


def _is_long(c: Column) -> Column:
    return c.rlike(_INTEGER) & c.try_cast("bigint").isNotNull()


def _is_double(c: Column) -> Column:
    return c.rlike(_DECIMAL)


def _is_bool(c: Column) -> Column:
    return F.lower(c).isin("true", "false")


def infer_types(df: DataFrame, columns: Iterable[str] | None = None) -> dict[str, str]:
    """Return ``{column: 'BIGINT' | 'DOUBLE' | 'BOOLEAN' | 'STRING'}`` for string columns."""
    names = list(df.columns if columns is None else columns)
    if not names:
        return {}
    aggs = []
    for i, name in enumerate(names):
        c = F.col(f"`{name}`")
        # One bit per candidate type the value fits; AND over all values keeps the
        # candidates every value fits. NULLs are skipped by the aggregate.
        mask = (
            F.when(_is_long(c), 1).otherwise(0)
            + F.when(_is_double(c), 2).otherwise(0)
            + F.when(_is_bool(c), 4).otherwise(0)
        )
        aggs.append(F.bit_and(F.when(c.isNotNull(), mask)).alias(f"m{i}"))
    flags = df.agg(*aggs).first()
    result = {}
    for i, name in enumerate(names):
        m = flags[f"m{i}"]
        if m is None:
            result[name] = "STRING"
        elif m & 1:
            result[name] = "BIGINT"
        elif m & 2:
            result[name] = "DOUBLE"
        elif m & 4:
            result[name] = "BOOLEAN"
        else:
            result[name] = "STRING"
    return result


def cast_text(c: Column, type_name: str) -> Column:
    """Cast text to an inferred type; values that do not fit become NULL."""
    if type_name == "BIGINT":
        return F.when(_is_long(c), c.try_cast("bigint")).cast("bigint")
    if type_name == "DOUBLE":
        return F.when(_is_double(c), c.try_cast("double")).cast("double")
    if type_name == "BOOLEAN":
        return F.when(_is_bool(c), F.lower(c) == F.lit("true")).cast("boolean")
    if type_name == "TIMESTAMP_NTZ":
        from tidewater.functions.timestamps import parse_timestamp_lenient

        return parse_timestamp_lenient(c)
    return c.cast("string")


def columns_by_type(types: dict[str, str]) -> dict[str, list[str]]:
    """The columns to cast to each type; text needs no cast."""
    return {t: [c for c, own in types.items() if own == t] for t in sorted(set(types.values()) - {"STRING"})}


def cast_together(values: Column, type_name: str) -> Column:
    """:func:`cast_text` for each text of an array."""
    each = F.transform(values, lambda c: cast_text(c, type_name))
    if type_name not in _PLAIN:
        return each
    plain = F.regexp_replace(F.array_join(values, ","), _PLAIN[type_name], "") == ""
    return F.when(plain, values.try_cast(f"array<{type_name}>")).otherwise(each)


def apply_types(df: DataFrame, types: dict[str, str], misfits: str | None = None) -> DataFrame:
    """Cast the named text columns in place, keeping column order.

    ``misfits`` names a further column, for rows with text that does not fit its type: all their
    texts, in the order of ``types``. It is NULL for other rows.

    Columns of one type are cast together as an array: an expression for each column makes code
    too large for Java to compile.
    """
    groups = columns_by_type({n: types[n] for n in df.columns if n in types})
    arrays = [
        cast_together(F.array(*[F.col(f"`{n}`") for n in names]), t).alias(f"__as_{t}") for t, names in groups.items()
    ]
    casts = {n: F.get(F.col(f"__as_{t}"), i).alias(n) for t, names in groups.items() for i, n in enumerate(names)}
    texts = {n: cast_text(F.col(f"`{n}`"), t).alias(n) for n, t in types.items() if t == "STRING"}
    columns = [(casts | texts).get(n, F.col(f"`{n}`")) for n in df.columns]
    if misfits:
        lost = F.lit(False)
        for n, value in casts.items():
            lost = lost | (F.col(f"`{n}`").isNotNull() & value.isNull())
        columns.append(F.when(lost, F.array(*[F.col(f"`{n}`") for n in types])).alias(misfits))
    return df.select("*", *arrays).select(*columns)

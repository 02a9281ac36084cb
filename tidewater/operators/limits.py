"""Row limits: an unordered limit and a first-n in a given order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _check_n(n) -> int:
    if n is None or isinstance(n, bool) or not isinstance(n, int):
        raise ValueError(f"a row limit must be an integer, got {n!r}")
    if n < 0:
        raise ValueError(f"a row limit must be 0 or more, got {n}")
    return n


def limit_rows(df: DataFrame, n: int) -> DataFrame:
    """Any ``min(n, rows)`` rows, in no order. Spark stops reading once it has ``n``."""
    return df.limit(_check_n(n))


def head_rows(df: DataFrame, order_cols: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order_cols`` order.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps its best ``n`` rows
    and only those reach the final merge, so nothing is fully sorted.
    """
    n = _check_n(n)
    return df.orderBy(*[F.col(f"`{c}`").asc() for c in order_cols]).limit(n)

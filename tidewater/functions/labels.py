"""``Borough/Zone`` labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zone_label(borough: Column | str, zone: Column | str) -> Column:
    """``borough + '/' + zone`` where a NULL part counts as empty text.

    ``concat`` would make the whole label NULL and ``concat_ws('/', ...)`` would drop the
    slash; ``concat_ws`` with an empty separator skips only the NULL parts, so
    ``Unknown`` with a NULL zone gives ``Unknown/`` and two NULLs give ``/``.
    """
    return F.concat_ws("", borough, F.lit("/"), zone)

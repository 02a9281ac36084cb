"""Label each trip with the zones where it started and ended.

The zone table is joined twice, once per role (pickup, drop-off). It is a fixed-size
dimension, so after a row-count check it is broadcast and the trips are streamed through
two hash joins in one stage: the trip table is never shuffled, and the busiest zone is
no hotter than any other.

Three spellings produce the same rows:

* :func:`label_trips` - the DataFrame API;
* :func:`label_trips_comma_join` - a comma join with the keys in ``WHERE``;
* :func:`label_trips_inner_join` - chained explicit ``JOIN ... ON``.

``as_written=True`` reproduces the original query text, whose drop-off label takes the
*pickup* zone's name; the default labels each role from its own zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.labels import zone_label
from tidewater.functions.timestamps import parse_timestamp_lenient
from tidewater.operators.joins import MAX_BROADCAST_ROWS, attach_roles, fits_broadcast

TIME_COLS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")


def _timed_trips(trips: DataFrame, id_cols: Sequence[str], parse_times: bool) -> DataFrame:
    times = [
        (parse_timestamp_lenient(c) if parse_times else F.col(c)).alias(c) for c in TIME_COLS
    ]
    return trips.select(
        *[F.col(f"`{c}`") for c in id_cols], *times, F.col("PULocationID"), F.col("DOLocationID")
    )


def label_trips(
    trips: DataFrame,
    zones: DataFrame,
    id_cols: Sequence[str] = ("source_file", "line_no"),
    as_written: bool = False,
    parse_times: bool = True,
) -> DataFrame:
    """One row per trip and pair of matching pickup and drop-off zone rows.

    Columns: ``id_cols``, both meter times (parsed from text to TIMESTAMP_NTZ when
    ``parse_times``, invalid text giving NULL), ``pickup_loc`` and ``dropoff_loc``.
    """
    timed = _timed_trips(trips, id_cols, parse_times)
    joined = attach_roles(
        timed,
        zones,
        "LocationID",
        [("PULocationID", "pu"), ("DOLocationID", "do")],
        ["Borough", "Zone"],
    )
    dropoff_zone = F.col("pu_zone") if as_written else F.col("do_zone")
    return joined.select(
        *[F.col(f"`{c}`") for c in id_cols],
        *TIME_COLS,
        zone_label(F.col("pu_borough"), F.col("pu_zone")).alias("pickup_loc"),
        zone_label(F.col("do_borough"), dropoff_zone).alias("dropoff_loc"),
    )


def _hint(zones: DataFrame) -> str:
    return "/*+ BROADCAST(zpu, zdo) */" if fits_broadcast(zones, MAX_BROADCAST_ROWS) else ""


def _select_list(id_cols: Sequence[str], as_written: bool) -> str:
    drop_zone = "zpu.`Zone`" if as_written else "zdo.`Zone`"
    ids = ", ".join(f"t.`{c}`" for c in id_cols)
    return f"""{ids},
        t.tpep_pickup_datetime,
        t.tpep_dropoff_datetime,
        concat_ws('', zpu.`Borough`, '/', zpu.`Zone`) AS pickup_loc,
        concat_ws('', zdo.`Borough`, '/', {drop_zone}) AS dropoff_loc"""


def label_trips_comma_join(
    spark: SparkSession,
    trips: DataFrame,
    zones: DataFrame,
    id_cols: Sequence[str] = ("source_file", "line_no"),
    as_written: bool = True,
) -> DataFrame:
    """The labelling as a three-table comma join, keys in ``WHERE`` (plans as two joins)."""
    timed = _timed_trips(trips, id_cols, True)
    zone_cols = zones.select("LocationID", "Borough", "Zone")
    return spark.sql(
        f"""SELECT {_hint(zone_cols)} {_select_list(id_cols, as_written)}
        FROM {{t}} t, {{z}} zpu, {{z}} zdo
        WHERE t.`PULocationID` = zpu.`LocationID`
          AND t.`DOLocationID` = zdo.`LocationID`""",
        t=timed,
        z=zone_cols,
    )


def label_trips_inner_join(
    spark: SparkSession,
    trips: DataFrame,
    zones: DataFrame,
    id_cols: Sequence[str] = ("source_file", "line_no"),
    as_written: bool = True,
) -> DataFrame:
    """The labelling as chained explicit inner joins."""
    timed = _timed_trips(trips, id_cols, True)
    zone_cols = zones.select("LocationID", "Borough", "Zone")
    return spark.sql(
        f"""SELECT {_hint(zone_cols)} {_select_list(id_cols, as_written)}
        FROM {{t}} t
        JOIN {{z}} zpu ON t.`PULocationID` = zpu.`LocationID`
        JOIN {{z}} zdo ON t.`DOLocationID` = zdo.`LocationID`""",
        t=timed,
        z=zone_cols,
    )

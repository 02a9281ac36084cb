"""Reports over trips, each trip counted once however often its line was delivered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.labels import zone_label
from tidewater.functions.timestamps import parse_timestamp_lenient
from tidewater.operators.joins import lookup_join
from tidewater.sources.tables import read_parquet_table

TIMES = ("tpep_pickup_datetime", "tpep_dropoff_datetime")


def _single_trips(trips: DataFrame, *columns: str) -> DataFrame:
    """The columns of each (file, line): copies of a line are equal, so they fall together.

    Few lines have copies. Looking for them before the exchange would only fill the memory
    of the tasks that read.
    """
    keys = ["source_file", "line_no"]
    return trips.select(*keys, *columns).repartition(*keys).distinct()


def _with_zone_label(rows: DataFrame, zones: DataFrame, key: str, name: str) -> DataFrame:
    """Add the zone's label; the least one by bytes if the zone is listed several times."""
    labels = zones.groupBy(F.col("LocationID").alias("__zone")).agg(F.min(zone_label("Borough", "Zone")).alias(name))
    return lookup_join(rows, labels, [key], ["__zone"], "left").drop("__zone")


def revenue_by_zone_and_month(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per pickup month and zone; missing months and zones are groups of their own.

    Amounts are summed as decimals, so the order of rows never shows. Labels are looked up
    for the groups, not for the trips, and a busy zone is summed up in every task first.
    """
    amount = F.coalesce(F.col("total_amount").try_cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)"))
    month = F.trunc(parse_timestamp_lenient(TIMES[0]).cast("date"), "month")
    groups = (
        _single_trips(trips, "PULocationID", TIMES[0], "total_amount")
        .groupBy(month.alias("month"), "PULocationID")
        .agg(F.count("*").alias("trips"), F.sum(amount).cast("decimal(20,2)").alias("revenue"))
    )
    labelled = _with_zone_label(groups, zones, "PULocationID", "pickup_loc")
    return labelled.select("month", "PULocationID", "pickup_loc", "trips", "revenue")


def _reached_by(tenths: int, kind: str) -> Column:
    """The smallest value of a kind that so many tenths of a group's values don't exceed."""
    enough = (F.col("kind") == kind) & F.col("value").isNotNull() & (10 * F.col("up_to") >= tenths * F.col("known"))
    return F.min(F.when(enough, F.col("value")))


def routes(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """For each pair of pickup and drop-off zones, its trips and what they usually take and cost.

    Equal values are counted first and then summed up in sorted order, so that no task
    holds all values of a busy pair in memory.
    """
    start, end = (parse_timestamp_lenient(name) for name in TIMES)
    pair = ["PULocationID", "DOLocationID"]
    # Subtracting wall-clock times is exact; timestamp_diff would see the session zone's gaps.
    seconds = (end - start).cast("interval second").cast("bigint").cast("double")
    amount = F.when(~F.isnan("total_amount"), F.col("total_amount"))
    values = [F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in (("s", seconds), ("a", amount))]
    counted = (
        _single_trips(trips, *pair, *TIMES, "total_amount")
        .select(*pair, F.inline(F.array(*values)))
        .groupBy(*pair, "kind", "value")
        .agg(F.count("*").alias("n"))
    )
    own = Window.partitionBy(*pair, "kind")
    known = F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0))
    so_far = own.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    groups = (
        counted.withColumns({"up_to": known.over(so_far), "known": known.over(own)})
        .groupBy(*pair)
        .agg(
            F.sum(F.when(F.col("kind") == "s", F.col("n"))).alias("trips"),
            _reached_by(5, "s").cast("bigint").alias("median_seconds"),
            _reached_by(9, "s").cast("bigint").alias("p90_seconds"),
            _reached_by(5, "a").alias("median_amount"),
            _reached_by(9, "a").alias("p90_amount"),
        )
    )
    for key, name in (("PULocationID", "pickup_loc"), ("DOLocationID", "dropoff_loc")):
        groups = _with_zone_label(groups, zones, key, name)
    figures = ["trips", "median_seconds", "p90_seconds", "median_amount", "p90_amount"]
    return groups.select(*pair, "pickup_loc", "dropoff_loc", *figures)


_PARSED = (
    "CASE WHEN regexp_full_match({0}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
    "THEN try_strptime({0}, '%Y-%m-%d %H:%M:%S') END"
)
_SINGLE = f"""
WITH single AS (
    SELECT DISTINCT ON (source_file, line_no) *,
           {_PARSED.format(TIMES[0])} AS started, {_PARSED.format(TIMES[1])} AS ended
    FROM taxi_trips
), labels AS (
    SELECT LocationID, min(concat(Borough, '/', Zone)) AS label FROM taxi_zones GROUP BY LocationID
)"""

ZONE_MONTH_REVENUE_SQL = f"""{_SINGLE}
SELECT CAST(date_trunc('month', started) AS DATE) AS month, PULocationID, any_value(label) AS pickup_loc,
       count(*) AS trips,
       CAST(coalesce(sum(CAST(total_amount AS DECIMAL(18, 2))), 0) AS DECIMAL(20, 2)) AS revenue
FROM single LEFT JOIN labels ON LocationID = PULocationID GROUP BY 1, 2
"""

ROUTE_PROFILE_SQL = f"""{_SINGLE}
SELECT PULocationID, DOLocationID, any_value(p.label) AS pickup_loc, any_value(d.label) AS dropoff_loc,
       count(*) AS trips,
       quantile_disc(date_diff('second', started, ended), 0.5) AS median_seconds,
       quantile_disc(date_diff('second', started, ended), 0.9) AS p90_seconds,
       quantile_disc(total_amount, 0.5) FILTER (NOT isnan(total_amount)) AS median_amount,
       quantile_disc(total_amount, 0.9) FILTER (NOT isnan(total_amount)) AS p90_amount
FROM single LEFT JOIN labels p ON p.LocationID = PULocationID LEFT JOIN labels d ON d.LocationID = DOLocationID
GROUP BY 1, 2
"""


def zone_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`revenue_by_zone_and_month` of the stored trips."""
    return revenue_by_zone_and_month(*(read_parquet_table(spark, data_dir, t) for t in ("taxi_trips", "taxi_zones")))


def route_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`routes` of the stored trips."""
    return routes(*(read_parquet_table(spark, data_dir, t) for t in ("taxi_trips", "taxi_zones")))

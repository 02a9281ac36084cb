"""Route figures are exact, and no group's values are held together."""

from tidewater.plans import reports


def test_route_figures_count_values_in_order(spark):
    # Made-up trips: one busy pair with 1 to 20 dollars, most of them several times; some have no amount.
    rows = "1 as PULocationID, 2 as DOLocationID, 'a.csv' as source_file, id as line_no, '2021-03-14 01:59:00' as start"
    amount = "case when id < 200 then double(id % 20 + 1) when id % 2 = 0 then double('nan') end as total_amount"
    trips = spark.range(230).selectExpr(*rows.split(", "), "'2021-03-14 03:00:01' as end", amount)
    trips = trips.withColumnsRenamed(dict(zip(("start", "end"), reports.TIMES, strict=True)))
    zones = spark.createDataFrame([(1, "Queens", "Astoria")], "LocationID long, Borough string, Zone string")
    found = reports.routes(trips.union(trips), zones)
    assert [tuple(row) for row in found.collect()] == [(1, 2, "Queens/Astoria", None, 230, 3661, 3661, 10.0, 18.0)]
    assert "percentile" not in found._jdf.queryExecution().optimizedPlan().toString()

"""Each table job equals its DuckDB statement on the small and the odd tables."""

import pytest

from helpers import bag, duck
from tidewater.plans import lake, relabel, reports, taxi

CASES = [
    (taxi.trip_labels, taxi.TRIP_LABELS_SQL),
    (taxi.trip_labels_as_written, taxi.TRIP_LABELS_AS_WRITTEN_SQL),
    (taxi.join_implicit, taxi.TRIP_LABELS_AS_WRITTEN_SQL),
    (taxi.join_inner, taxi.TRIP_LABELS_AS_WRITTEN_SQL),
    (taxi.dimension_role_lookup, taxi.DIMENSION_ROLE_LOOKUP_SQL),
    (taxi.concat_label, taxi.CONCAT_LABEL_SQL),
    (taxi.project_alias, taxi.PROJECT_ALIAS_SQL),
    (taxi.filter_equal_and, taxi.FILTER_EQUAL_AND_SQL),
    (taxi.row_count, taxi.ROW_COUNT_SQL),
    (taxi.table_profile, taxi.TABLE_PROFILE_SQL),
    (taxi.head_rows, taxi.HEAD_ROWS_SQL),
    (taxi.parse_timestamps_lenient, taxi.PARSE_TIMESTAMPS_SQL),
    (taxi.trip_label_rejects, taxi.TRIP_LABEL_REJECTS_SQL),
    (taxi.zone_key_duplicates, taxi.ZONE_KEY_DUPLICATES_SQL),
    (taxi.zone_label_changes, taxi.ZONE_LABEL_CHANGES_SQL),
    (taxi.duplicate_trip_rows, taxi.DUPLICATE_TRIP_ROWS_SQL),
    (taxi.trip_file_quality, taxi.TRIP_FILE_QUALITY_SQL),
    (taxi.row_ordinal, taxi.ROW_ORDINAL_SQL),
    (reports.zone_month_revenue, reports.ZONE_MONTH_REVENUE_SQL),
    (reports.route_profile, reports.ROUTE_PROFILE_SQL),
    (relabel.trip_relabel, relabel.TRIP_RELABEL_SQL),
    (lake.lake_landing, lake.LAKE_LANDING_SQL),
    (lake.warehouse_load, lake.WAREHOUSE_LOAD_SQL),
    (lake.lake_retention, lake.LAKE_RETENTION_SQL),
    (lake.lake_date_range_scan, lake.LAKE_DATE_RANGE_SCAN_SQL),
    (lake.daily_partition_load, lake.DAILY_PARTITION_LOAD_SQL),
    (lake.lake_object_expiry, lake.LAKE_OBJECT_EXPIRY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, data_dir, job, sql):
    cols, rows = duck(data_dir, sql)
    out = job(spark, data_dir)
    assert out.columns == cols
    assert bag(out.collect()) == bag(rows)


def test_strict_parse_equals_lenient_on_valid_text(spark, data_dir):
    assert bag(taxi.parse_timestamps_strict(spark, data_dir).collect()) == bag(
        taxi.parse_timestamps_lenient(spark, data_dir).collect()
    )


def test_limits(spark, data_dir):
    cols, rows = duck(data_dir, "SELECT least(100, count(*)) FROM taxi_trips")
    out = taxi.limit_rows(spark, data_dir).collect()
    assert len(out) == rows[0][0]
    every = bag(spark.read.parquet(f"{data_dir}/taxi_trips.parquet").collect())
    assert not bag(out) - every
    preview = taxi.trip_labels_preview(spark, data_dir).collect()
    assert len(preview) == min(100, taxi.trip_labels(spark, data_dir).count())
    with pytest.raises(ValueError):
        taxi.limit_rows(spark, data_dir, -1)
    with pytest.raises(ValueError):
        taxi.limit_rows(spark, data_dir, None)


def test_every_trip_is_labelled_or_rejected_never_both(spark, data_dir):
    rejects = {(r.source_file, r.line_no) for r in taxi.trip_label_rejects(spark, data_dir).collect()}
    labelled = {(r.source_file, r.line_no) for r in taxi.trip_labels(spark, data_dir).collect()}
    trips = {(r.source_file, r.line_no) for r in spark.read.parquet(f"{data_dir}/taxi_trips.parquet").collect()}
    assert not rejects & labelled
    assert rejects | labelled == trips

"""Reports and data-quality queries against their result SQL."""

from __future__ import annotations

import pytest
from table_rows import assert_same_rows, duck

from tripkit.plans import models as m
from tripkit.plans import quality as qa
from tripkit.plans import reports as r
from tripkit.plans import scorecards as s

CASES = [
    (r.run_conformed_trips, r.CONFORMED_TRIPS_QUERY_SQL, False),
    (r.run_daily_trip_summary, r.DAILY_TRIP_SUMMARY_SQL, False),
    (r.run_monthly_trip_counts, r.MONTHLY_TRIP_COUNTS_SQL, False),
    (r.run_ratecode_trip_counts, r.RATECODE_TRIP_COUNTS_SQL, False),
    (r.run_long_distance_trips, r.LONG_DISTANCE_TRIPS_SQL, False),
    (r.run_late_file_rows, r.LATE_FILE_ROWS_SQL, False),
    (r.run_passenger_count_trips, r.PASSENGER_COUNT_TRIPS_SQL, False),
    (r.run_payment_type_totals, r.PAYMENT_TYPE_TOTALS_SQL, False),
    (r.run_vendor_dropoff_day_trips, r.VENDOR_DROPOFF_DAY_TRIPS_SQL, False),
    (r.run_zero_fare_by_vendor, r.ZERO_FARE_BY_VENDOR_SQL, False),
    (r.run_negative_amount_trips, r.NEGATIVE_AMOUNT_TRIPS_SQL, False),
    (r.run_backward_trips_count, r.BACKWARD_TRIPS_COUNT_SQL, False),
    (r.run_zone_daily_revenue, r.ZONE_DAILY_REVENUE_SQL, False),
    (r.run_zone_pair_trips, r.ZONE_PAIR_TRIPS_SQL, False),
    (r.run_borough_revenue, r.BOROUGH_REVENUE_SQL, False),
    (r.run_top_revenue_zones, r.TOP_REVENUE_ZONES_SQL, True),
    (r.run_tip_totals_by_dropoff_zone, r.TIP_TOTALS_BY_DROPOFF_ZONE_SQL, False),
    (r.run_monthly_quality_summary, r.MONTHLY_QUALITY_SUMMARY_SQL, False),
    (r.run_hourly_trip_counts, r.HOURLY_TRIP_COUNTS_SQL, False),
    (r.run_yellow_green_zone_share, r.YELLOW_GREEN_ZONE_SHARE_SQL, False),
    (r.run_zone_hour_demand, r.ZONE_HOUR_DEMAND_SQL, False),
    (r.run_tip_rate_by_payment_hour, r.TIP_RATE_BY_PAYMENT_HOUR_SQL, False),
    (s.run_vendor_month_scorecard, s.VENDOR_MONTH_SCORECARD_SQL, False),
    (s.run_airport_trip_summary, s.AIRPORT_TRIP_SUMMARY_SQL, False),
    (s.run_zone_taxi_balance, s.ZONE_TAXI_BALANCE_SQL, False),
    (qa.run_check_unique_zone_ids, qa.CHECK_UNIQUE_ZONE_IDS_SQL, False),
    (qa.run_check_not_null_trip_fields, qa.CHECK_NOT_NULL_TRIP_FIELDS_SQL, False),
    (qa.run_check_not_null_zone_names, qa.CHECK_NOT_NULL_ZONE_NAMES_SQL, False),
    (qa.run_duplicate_trip_rows, qa.DUPLICATE_TRIP_ROWS_SQL, False),
    (qa.run_monthly_column_profile, qa.MONTHLY_COLUMN_PROFILE_SQL, False),
    (qa.run_zone_join_loss, qa.ZONE_JOIN_LOSS_SQL, False),
    (qa.run_distinct_dropoff_ids, qa.DISTINCT_DROPOFF_IDS_SQL, False),
    (qa.run_zone_loss_by_month, qa.ZONE_LOSS_BY_MONTH_SQL, False),
    (m.run_declared_checks, m.DECLARED_CHECKS_SQL, False),
    (qa.run_dropoff_date_partition_sizes, qa.DROPOFF_DATE_PARTITION_SIZES_SQL, False),
]


@pytest.mark.parametrize("run,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_report_matches_sql(spark, request, folder_name, run, sql, ordered):
    folder = request.getfixturevalue(folder_name)
    assert_same_rows(run(spark, folder), duck(folder), sql, ordered=ordered)

"""Reports on a few hand-made trips, with the expected rows written out."""

from __future__ import annotations

import datetime as dt

import pytest

from tripkit.plans import reports, scorecards
from tripkit.schemas import CONFORMED_COLUMNS, MONEY_COLUMNS

TYPES = {"service": "string", "store_and_fwd_flag": "string", "file_month": "string", "pickup_ts": "timestamp_ntz",
         "dropoff_ts": "timestamp_ntz", "trip_distance": "double", **dict.fromkeys(MONEY_COLUMNS, "double")}
ZONES = [(1, "Queens", "Field", "Airports"), (1, "Queens", "Field", "Other"), (2, "Bronx", None, "Boro"), (3, None, "Shore", "Boro")]


def trip(pickup, dropoff, pu, do, distance, fare, total, vendor=1, rate=1, month="2024-05", service="yellow"):
    at = [dt.datetime.fromisoformat(t) if t else None for t in (pickup, dropoff)]
    known = dict(service=service, vendor_id=vendor, pickup_ts=at[0], dropoff_ts=at[1], trip_distance=distance, ratecode_id=rate,
                 pu_location_id=pu, do_location_id=do, fare_amount=fare, total_amount=total, tip_amount=0.1, payment_type=rate,
                 passenger_count=vendor, file_month=month)
    return tuple(known.get(c) for c in CONFORMED_COLUMNS)


@pytest.fixture(scope="module")
def trips(spark):
    rows = [
        trip("2024-05-01 10:59:59", "2024-05-01 11:00:00", 1, 2, 2.5, 10.1, 12.2),
        trip("2024-05-01 10:59:59", "2024-05-01 11:00:00", 1, 2, 2.5, 10.1, 12.2),
        trip("2024-04-30 23:50:00", "2024-05-01 00:10:00", 2, 1, 100.0, 0.0, -5.0, rate=None),
        trip("2024-05-02 08:00:00", "2024-05-02 07:59:00", 9, None, 0.0, None, None, vendor=None),
        trip(None, "2024-05-02 07:00:00", None, 3, None, 3.0, 3.5, vendor=None),
        trip("2024-05-03 09:00:00", None, 1, 1, 1.0, 7.0, 8.0, service="green"),
    ]
    return spark.createDataFrame(rows, ", ".join(f"{c} {TYPES.get(c, 'bigint')}" for c in CONFORMED_COLUMNS))


@pytest.fixture(scope="module")
def zones(spark):
    return spark.createDataFrame(ZONES, "LocationID bigint, Borough string, Zone string, service_zone string")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def day(n, month=5):
    return dt.date(2024, month, n)


def test_vendor_month_scorecard(trips):
    assert rows(scorecards.vendor_month_scorecard(trips)) == sorted([
        ("yellow", 1, "2024-05", 3, 1, 0, 1, 1, 1, 0, 1, 19.4),
        ("yellow", None, "2024-05", 2, 0, 1, 0, 0, 0, 1, 1, 3.5),
        ("green", 1, "2024-05", 1, 0, 0, 0, 0, 0, 0, 0, 8.0),
    ], key=str)


def test_airport_trip_summary_counts_a_trip_once(trips, zones):
    found = scorecards.airport_trip_summary(trips.selectExpr("*", "IF(service = 'green', NULL, 1.25D) AS airport_fee"), zones)
    assert rows(found) == sorted([
        ("yellow", day(1), 2, 2, 0, 20.2, None, None, None, 2.5),
        ("yellow", day(1, 4), 1, 0, 1, 0.0, None, None, None, 1.25),
        ("green", day(1), 1, 1, 1, 7.0, None, None, None, None),
    ], key=str)


def test_zone_taxi_balance(trips):
    hour = lambda d, h, month=5: dt.datetime(2024, month, d, h)
    assert rows(scorecards.zone_taxi_balance(trips)) == sorted([
        (1, hour(1, 10), 2, 0, -2), (2, hour(1, 11), 0, 2, 2), (2, hour(30, 23, 4), 1, 0, -1), (1, hour(1, 0), 0, 1, 1),
        (9, hour(2, 8), 1, 0, -1), (None, hour(2, 7), 0, 1, 1), (3, hour(2, 7), 0, 1, 1), (1, hour(3, 9), 1, 0, -1),
    ], key=str)


def test_counts_per_group(trips):
    assert rows(reports.monthly_trip_counts(trips)) == sorted([
        ("yellow", day(1), 3), ("yellow", day(1, 4), 1), ("yellow", None, 1), ("green", day(1), 1)], key=str)
    assert rows(reports.late_file_rows(trips)) == sorted([("yellow", "2024-05", "2024-04", 1), ("yellow", "2024-05", None, 1)], key=str)
    assert rows(reports.long_distance_trips(trips)) == [("yellow", "2024-05", 1)]
    assert rows(reports.ratecode_trip_counts(trips)) == sorted([("yellow", 1, 4), ("yellow", None, 1), ("green", 1, 1)], key=str)
    assert rows(reports.passenger_count_trips(trips)) == sorted([(1, 4), (None, 2)], key=str)
    assert rows(reports.zero_fare_by_vendor(trips)) == [(1, 1)]
    assert rows(reports.negative_amount_trips(trips)) == [("2024-05", 1)]
    assert rows(reports.backward_trips_count(trips)) == [(1,)]
    assert rows(reports.vendor_dropoff_day_trips(trips)) == sorted([(day(1), 1, 3), (day(2), None, 2), (None, 1, 1)], key=str)


def test_exact_sums(trips):
    assert rows(reports.payment_type_totals(trips)) == sorted([(1, 5, 0.5, 35.9), (None, 1, 0.1, -5.0)], key=str)
    assert rows(reports.daily_trip_summary(trips)) == sorted([
        ("yellow", day(1), 2, 5.0, 24.4), ("yellow", day(30, 4), 1, 100.0, -5.0), ("yellow", day(2), 1, 0.0, None),
        ("yellow", None, 1, None, 3.5), ("green", day(3), 1, 1.0, 8.0)], key=str)


def test_zone_reports_drop_unlisted_ids_and_repeat_double_listings(trips, zones):
    assert rows(reports.zone_pair_trips(trips, zones)) == sorted([
        (1, "Field", 2, None, 4), (2, None, 1, "Field", 2), (1, "Field", 1, "Field", 4)], key=str)
    assert rows(reports.borough_revenue(trips, zones)) == sorted([("Queens", 6, 64.8), ("Bronx", 1, -5.0)], key=str)
    assert rows(reports.zone_daily_revenue(trips, zones)) == sorted([
        (day(1), 1, "Field", 48.8), (day(30, 4), 2, None, -5.0), (day(3), 1, "Field", 16.0)], key=str)

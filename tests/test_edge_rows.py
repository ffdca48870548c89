"""The questions on nine hand-built trips covering window edges, NULLs and unknown zones."""

from __future__ import annotations

import datetime as dt

import pytest

from tripkit.plans import questions as q

TRIP_SCHEMA = (
    "pickup_ts timestamp_ntz, trip_distance double, pu_location_id bigint, "
    "do_location_id bigint, tip_amount double, total_amount double"
)
ZONE_SCHEMA = "LocationID bigint, Borough string, Zone string, service_zone string"


def ts(text):
    return dt.datetime.fromisoformat(text) if text else None


@pytest.fixture(scope="module")
def trips(spark):
    rows = [
        (ts("2025-11-01 00:00:00"), 1.0, 74, 75, 2.0, 10.0),
        (ts("2025-10-31 23:59:59"), 0.5, 74, 75, 9.0, 12.0),
        (ts("2025-12-01 00:00:00"), 0.5, 74, 75, 8.0, 11.0),
        (ts("2025-11-18 08:00:00"), 100.0, 74, 76, None, 50.0),
        (ts("2025-11-18 23:59:59"), 99.5, 75, 74, 1.0, 60.25),
        (ts("2025-11-18 12:00:00"), None, 76, 74, 0.0, None),
        (ts("2025-11-18 13:00:00"), 0.0, 999, 74, 3.0, 70.0),
        (ts("2025-11-30 23:59:59"), 2.0, 74, 999, 7.0, 20.0),
        (None, 3.0, 74, 75, 6.0, 15.0),
    ]
    return spark.createDataFrame(rows, TRIP_SCHEMA)


@pytest.fixture(scope="module")
def zones(spark):
    rows = [(74, "B", "Alpha", "S"), (75, "B", "Beta", "S"), (76, "B", None, "S")]
    return spark.createDataFrame(rows, ZONE_SCHEMA)


def test_short_trip_count(trips):
    assert q.short_trip_count(trips).collect()[0]["trips"] == 2


def test_short_trip_count_is_zero_when_nothing_matches(trips):
    assert q.short_trip_count(trips, "2030-01-01", "2030-02-01").collect()[0]["trips"] == 0


def test_top_distance_days(trips):
    got = [tuple(r) for r in q.top_distance_days(trips).collect()]
    assert got == [
        (dt.date(2025, 11, 18), 99.5),
        (None, 3.0),
        (dt.date(2025, 11, 30), 2.0),
        (dt.date(2025, 11, 1), 1.0),
        (dt.date(2025, 10, 31), 0.5),
    ]


def test_pickup_zone_revenue(trips, zones):
    got = [tuple(r) for r in q.pickup_zone_revenue(trips, zones).collect()]
    assert got == [(76, None, None), (75, "Beta", 60.25), (74, "Alpha", 50.0)]


def test_pickup_zone_revenue_counts_a_twice_listed_zone_twice(spark, trips, zones):
    doubled = zones.unionByName(spark.createDataFrame([(75, "B", "Beta", "S")], ZONE_SCHEMA))
    got = [tuple(r) for r in q.pickup_zone_revenue(trips, doubled).collect()]
    assert got == [(76, None, None), (75, "Beta", 120.5), (74, "Alpha", 50.0)]


def test_tips_by_dropoff_zone(trips, zones):
    got = [tuple(r) for r in q.tips_by_dropoff_zone(trips, zones).collect()]
    assert got == [(74, 76, None, None), (74, 75, "Beta", 2.0)]


def test_year_count(trips):
    assert q.year_count(trips, 2025).collect()[0]["trips"] == 8


def test_zero_fare_count_counts_negative_zero(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,), (None,), (0.01,), (0.0,)], "fare_amount double")
    assert q.zero_fare_count(df).collect()[0]["trips"] == 3

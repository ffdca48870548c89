"""Fare-per-mile outliers against exact quartiles computed by brute force."""

from __future__ import annotations

import datetime as dt

from tripkit.plans.quality import fare_per_mile_outliers

SCHEMA = "pu_location_id bigint, do_location_id bigint, trip_distance double, fare_amount double, pickup_ts timestamp_ntz"


def _rank_value(values, q):
    """The smallest value with at least a share q of the values at or below it."""
    ordered = sorted(values)
    for v in ordered:
        if sum(x <= v for x in ordered) >= q * len(ordered):
            return v
    return ordered[-1]


def _order(pair):
    return (pair[0] is not None, pair[0] or 0, pair[1])


def test_outliers_match_exact_quartile_fences(spark):
    t = dt.datetime(2024, 2, 1, 9, 0)
    rows = []
    for i in range(60):
        rows.append((74, 75, 2.0, 10.0 + (i % 6), t))  # typical fares around 5-7.5 per mile
    rows += [(74, 75, 2.0, 400.0, t), (74, 75, 10.0, 1.0, t)]  # made up for the test: far too high and far too low
    for i in range(30):
        rows.append((None, 75, 1.0, 3.0 + (i % 3), t))  # NULL pickup id is its own pair
    rows += [(None, 75, 1.0, 90.0, t), (74, 75, 0.0, 12.0, t), (74, 75, 1.0, 0.0, t), (74, 75, None, 5.0, t)]
    found = fare_per_mile_outliers(spark.createDataFrame(rows, SCHEMA)).collect()
    got = sorted(((r["pu_location_id"], r["fare_amount"]) for r in found), key=_order)

    expected = []
    pairs = {}
    for r in rows:
        if r[2] is not None and r[3] is not None and r[2] > 0 and r[3] > 0:
            pairs.setdefault((r[0], r[1]), []).append(r)
    for members in pairs.values():
        values = [m[3] / m[2] for m in members]
        q1, q3 = _rank_value(values, 0.25), _rank_value(values, 0.75)
        for m, v in zip(members, values):
            if v < q1 - 3 * (q3 - q1) or v > q3 + 3 * (q3 - q1):
                expected.append((m[0], m[3]))
    assert got == sorted(expected, key=_order)
    assert (74, 400.0) in got and (74, 1.0) in got and (None, 90.0) in got


def test_prices_within_one_band_are_no_outliers(spark):
    t = dt.datetime(2024, 2, 1, 9, 0)
    rows = [(1, 2, 1.0, 5.0 + k / 100_000, t) for k in range(50)] + [(1, 2, 1.0, 9.0, t)]
    found = fare_per_mile_outliers(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r["fare_amount"] for r in found] == [9.0]

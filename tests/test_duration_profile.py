"""Approximate trip quartiles against a brute-force rank check on the same rows."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from tripkit.functions.timefns import wall_seconds
from tripkit.plans import reports


def _rank_ok(values, q, got, tolerance):
    below = sum(v < got for v in values)
    at_most = sum(v <= got for v in values)
    n = len(values)
    return below - tolerance * n <= q * n <= at_most + tolerance * n


def test_quartiles_hold_their_rank_and_clock_faults_are_counted(spark):
    start = dt.datetime(2024, 3, 9, 22, 0)
    rows = []
    for i in range(400):
        pickup = start + dt.timedelta(minutes=7 * i)
        minutes = (i * 37) % 95 + 1
        rows.append(("yellow", pickup, pickup + dt.timedelta(minutes=minutes), float((i * 13) % 40) / 4))
    rows += [
        ("yellow", start, start - dt.timedelta(minutes=5), 1.0),  # drop-off before pickup
        ("yellow", start, start + dt.timedelta(days=2), 1.0),  # lasts days
        ("yellow", None, start, 1.0),
        ("yellow", start, start + dt.timedelta(minutes=3), None),
    ]
    trips = spark.createDataFrame(rows, "service string, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, trip_distance double")
    out = reports.trip_duration_profile(trips).collect()
    by_month = {r["pickup_month"]: r for r in out}
    for month, r in by_month.items():
        kept = [x for x in rows if x[1] and dt.date(x[1].year, x[1].month, 1) == month]
        assert r["trips"] == len(kept)
        durations = [(x[2] - x[1]).total_seconds() / 60 for x in kept]
        distances = [x[3] for x in kept if x[3] is not None]
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert _rank_ok(durations, q, r[f"duration_min_{name}"], 1e-4)
            assert _rank_ok(distances, q, r[f"distance_{name}"], 1e-4)
    assert sum(r["trips"] for r in out) == 403
    assert [sum(r[c] for r in out) for c in ("backward_trips", "day_long_trips")] == [1, 1]


def test_wall_seconds_ignore_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2024, 3, 10, 1, 30), dt.datetime(2024, 3, 10, 3, 30))], "a timestamp_ntz, b timestamp_ntz"
        )
        gap = df.select((wall_seconds(F.col("b")) - wall_seconds(F.col("a"))).alias("s")).first()["s"]
        assert gap == 7200 and not math.isnan(gap)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)

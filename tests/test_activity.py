"""Taxis under way, feed outages, refunds, usual fares and the revenue model. All single rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from table_rows import assert_same_rows, duck, rows_of_spark

from tripkit.plans import activity, fares, revenue_model

CASES = [
    (activity.run_taxis_under_way, activity.TAXIS_UNDER_WAY_SQL),
    (activity.run_feed_outages, activity.FEED_OUTAGES_SQL),
    (activity.run_refund_matches, activity.REFUND_MATCHES_SQL),
    (revenue_model.run_revenue_model, revenue_model.REVENUE_MODEL_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_their_sql(spark, request, folder_name, run, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same_rows(run(spark, folder), duck(folder), sql)


def ts(day, hour=0, minute=0):
    return dt.datetime(2024, 1, day, hour, minute)


def test_taxis_are_counted_over_midnight_and_days_without_changes(spark):
    rows = [(7, ts(1, 23), ts(2, 1)), (7, ts(1, 23, 30), ts(5)), (7, ts(2, 1), ts(2, 2)), (7, ts(3), ts(3)), (7, ts(4), ts(3)), (7, None, ts(3)), (None, ts(1), ts(2))]
    trips = spark.createDataFrame(rows, "pu_location_id long, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz")
    got = sorted(rows_of_spark(activity.taxis_under_way(trips)), key=lambda r: (r[0] is None, r[1]))
    assert got == [
        (7, ts(1, 23), ts(1, 23, 30), 1), (7, ts(1, 23, 30), ts(2, 2), 2), (7, ts(2, 2), ts(5), 1), (7, ts(5), None, 0),
        (None, ts(1), ts(2), 1), (None, ts(2), None, 0),
    ]


def test_a_regular_feed_has_no_outage_and_a_silent_day_is_a_gap(spark):
    def feed(vendor, day, n):
        return [("yellow", vendor, dt.datetime(2024, 3, day, 5), "2024-03")] * n

    rows = [r for day in range(1, 32) for r in feed(1, day, 30) + feed(None, day, {12: 0, 20: 90}.get(day, 30))]
    trips = spark.createDataFrame(rows, "service string, vendor_id long, pickup_ts timestamp_ntz, file_month string")
    assert sorted(rows_of_spark(activity.feed_outages(trips))) == [
        ("yellow", None, dt.date(2024, 3, 12), 0, 30.0, "gap"), ("yellow", None, dt.date(2024, 3, 20), 90, 30.0, "spike"),
    ]


def conformed(spark, *rows):
    schema = "service string, file_month string, pickup_ts timestamp_ntz, pu_location_id long, fare_amount double, tip_amount double, total_amount double"
    return spark.createDataFrame([(*r, 1.1, None, 2.2) for r in rows], schema)


def test_a_file_that_arrives_again_replaces_what_it_gave(spark, tmp_path):
    january, march = dt.datetime(2024, 1, 9), dt.datetime(2024, 3, 9)
    first = [("yellow", "2024-01", january, 1), ("yellow", "2024-01", january, 2), ("yellow", "2024-01", march, 1)]
    late = [("yellow", "2024-02", january, 1), ("yellow", "2024-02", None, None), ("green", "2024-01", january, 1)]
    again = [("yellow", "2024-01", january, 1)]
    for name, arrivals in {"a": (first, late, again), "b": (late, first, first, again, late), "c": (again + late,)}.items():
        for rows in arrivals:
            revenue_model.add_files(conformed(spark, *rows), str(tmp_path / name))
        model = revenue_model.revenue_model(spark, str(tmp_path / name))
        revenue_model.check_model(model)
        assert sorted(rows_of_spark(model), key=str) == [
            ("green", dt.date(2024, 1, 1), 1, 1, 1.1, None, 2.2),
            ("yellow", None, None, 1, 1.1, None, 2.2),
            ("yellow", dt.date(2024, 1, 1), 1, 2, 2.2, None, 4.4),
        ]
    revenue_model.add_files(conformed(spark).where("false"), str(tmp_path / "a"), [("yellow", "2024-01"), ("yellow", "2024-02")])
    assert revenue_model.revenue_model(spark, str(tmp_path / "a")).count() == 1


def test_an_untouched_month_is_not_written_again(spark, tmp_path):
    folder = str(tmp_path / "model")
    revenue_model.add_files(conformed(spark, ("yellow", "2024-01", dt.datetime(2024, 1, 9), 1)), folder)
    before = {p.name for p in (tmp_path / "model/model/service=yellow/pickup_month=2024-01-01").iterdir()}
    revenue_model.add_files(conformed(spark, ("yellow", "2024-02", dt.datetime(2024, 2, 9), 1)), folder)
    assert {p.name for p in (tmp_path / "model/model/service=yellow/pickup_month=2024-01-01").iterdir()} == before


@pytest.mark.parametrize("folder_name", ["sf001", "sf01", "odd"])
def test_fares_are_estimated_within_a_third_of_the_error_of_the_median(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    found = fares.run_fare_estimates(spark, folder)
    pairs = [(r["fare_amount"], r["estimated_fare"]) for r in found.collect()]
    con = duck(folder)
    [(median, rows)] = con.sql("SELECT median(fare_amount) FILTER (file_month < '2024-06'), COUNT(*) FILTER (file_month = '2024-06') FROM yellow_trips").fetchall()
    assert len(pairs) == rows and all(0 < estimate < 10_000 for _, estimate in pairs)
    known = [(fare, estimate) for fare, estimate in pairs if fare is not None]
    assert 3 * sum(abs(f - e) for f, e in known) <= sum(abs(f - median) for f, _ in known)


def test_money_in_the_scored_file_changes_no_estimate(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/yellow_trips.parquet")
    model = fares.learn_fares(trips.where("file_month < '2024-06'"))
    scored = trips.where("file_month = '2024-06'")
    other = scored.withColumns({c: fares.F.lit(999.0) for c in scored.columns if c.endswith(("amount", "tax", "surcharge", "fee"))}).withColumn("payment_type", fares.F.lit(4))
    key = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "RatecodeID", "estimated_fare"]
    assert sorted(map(str, fares.estimate_fares(scored, model).select(*key).collect())) == sorted(map(str, fares.estimate_fares(other, model).select(*key).collect()))


def test_an_empty_history_gives_finite_estimates(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/yellow_trips.parquet").limit(3)
    assert [r[0] for r in fares.estimate_fares(trips, fares.learn_fares(trips.where("false"))).select("estimated_fare").collect()] == [0.0] * 3

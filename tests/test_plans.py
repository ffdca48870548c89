"""Plan properties the queries rely on at scale: pushdown, pruning, join strategy."""

from __future__ import annotations

import re

import pytest

from tripkit.plans import models, quality, questions, reports


def plan_text(df) -> str:
    """The physical plan with file-scan details written out in full."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return plan_text(df)


def test_day_filter_and_columns_reach_the_scan(spark, sf001):
    plan = plan_text(questions.run_pickup_zone_revenue(spark, sf001))
    assert "GreaterThanOrEqual(lpep_pickup_datetime,2025-11-18T00:00)" in plan
    assert "LessThan(lpep_pickup_datetime,2025-11-19T00:00)" in plan
    assert "ReadSchema: struct<lpep_pickup_datetime:timestamp_ntz,PULocationID:int,total_amount:double>" in plan


def test_pickup_zone_filter_reaches_the_scan(spark, sf001):
    plan = plan_text(questions.run_tips_by_dropoff_zone(spark, sf001))
    assert "EqualTo(PULocationID,74)" in plan


@pytest.mark.parametrize(
    "run,pushed",
    [
        (reports.run_long_distance_trips, "GreaterThanOrEqual(trip_distance,100.0)"),
        (reports.run_zero_fare_by_vendor, "EqualTo(fare_amount,0.0)"),
        (reports.run_negative_amount_trips, "LessThan(total_amount,0.0)"),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_thresholds_reach_the_scan(spark, sf001, run, pushed):
    assert pushed in plan_text(run(spark, sf001))


def test_not_null_checks_of_a_model_share_a_scan(spark, sf001):
    plan = plan_text(models.run_declared_checks(spark, sf001))
    assert plan.count("yellow_trips.parquet") == 2  # the trips, and those of one year


@pytest.mark.parametrize(
    "run",
    [
        questions.run_pickup_zone_revenue,
        questions.run_tips_by_dropoff_zone,
        reports.run_zone_pair_trips,
        reports.run_borough_revenue,
        reports.run_tip_totals_by_dropoff_zone,
        quality.run_zone_join_loss,
    ],
    ids=lambda f: f.__name__,
)
def test_zone_joins_are_broadcast(spark, sf001, run):
    plan = executed_plan(run(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    "run", [questions.run_pickup_zone_revenue, reports.run_zone_pair_trips, reports.run_borough_revenue], ids=lambda f: f.__name__
)
def test_trips_are_aggregated_before_the_zone_join(spark, sf001, run):
    plan = executed_plan(run(spark, sf001))
    join_at = plan.index("BroadcastHashJoin")
    below = plan[join_at:]
    # the trip side of the join is an aggregate's output, not the trip scan itself
    assert re.search(r"HashAggregate\(keys=\[pu_location_id", below)


def test_top_k_keeps_only_k_rows_per_task(spark, sf001):
    plan = plan_text(questions.run_top_distance_days(spark, sf001))
    assert "TakeOrderedAndProject" in plan

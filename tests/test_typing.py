"""Typing by name: integer codes, NaN, text numbers and timestamps, missing columns."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from tripkit.functions import casting
from tripkit.operators.conform import MissingColumnError, conform_declared, conformed_trips
from tripkit.sources.zones import null_missing_tokens


def _one(df, column):
    return [r[0] for r in df.select(column).collect()]


def test_integral_text_and_missing_tokens(spark):
    df = spark.createDataFrame([("1.0",), ("",), ("NaN",), (None,), ("7",), (" 3 ",)], "v string")
    got = _one(df.select(casting.text_to_long("v").alias("v")), "v")
    assert got == [1, None, None, None, 7, 3]


# Corrupted values made up for the test.
@pytest.mark.parametrize("bad", ["1.5", "abc"])
def test_bad_integer_text_fails_naming_the_column(spark, bad):
    df = spark.createDataFrame([("2",), (bad,)], "passenger_count string")
    with pytest.raises(PySparkException, match="passenger_count"):
        df.select(casting.text_to_long("passenger_count")).collect()


def test_integral_doubles_nan_and_null(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (-3.0,)], "v double")
    assert _one(df.select(casting.double_to_long("v").alias("v")), "v") == [1, None, None, -3]


def test_fractional_double_code_fails_naming_the_column(spark):
    df = spark.createDataFrame([(1.0,), (1.5,)], "RatecodeID double")
    with pytest.raises(PySparkException, match="RatecodeID"):
        df.select(casting.double_to_long("RatecodeID")).collect()


def test_timestamps_strict_and_lenient(spark):
    # 'junk' and 30 February are made up for the test.
    df = spark.createDataFrame([("2024-01-02 03:04:05",), ("junk",), ("2024-02-30 00:00:00",), ("",)], "t string")
    named = df.withColumnRenamed("t", "tpep_pickup_datetime")
    lenient = _one(df.select(casting.text_to_timestamp("t", strict=False).alias("t")), "t")
    assert lenient == [dt.datetime(2024, 1, 2, 3, 4, 5), None, None, None]
    with pytest.raises(PySparkException, match="tpep_pickup_datetime"):
        named.select(casting.text_to_timestamp("tpep_pickup_datetime", strict=True)).collect()


def test_declared_column_missing_fails_naming_it(spark):
    df = spark.createDataFrame([(1, 2.0)], "VendorID int, trip_distance double")
    with pytest.raises(MissingColumnError, match="passenger_count"):
        conform_declared(df, "green", strict_time=False)


def test_zone_tokens_are_whole_field_and_case_sensitive(spark):
    values = ["N/A", " N/A", "n/a ", "Unknown", "NA", "", "null", "None", "NULL", "nan", "n/a"]
    df = spark.createDataFrame([(v,) for v in values], "Zone string")
    got = _one(null_missing_tokens(df), "Zone")
    assert got == [None, " N/A", "n/a ", "Unknown", None, None, None, None, None, None, None]


def test_conformed_green_trips_read_nan_as_null(spark):
    schema = (
        "VendorID int, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
        "store_and_fwd_flag string, RatecodeID double, PULocationID int, DOLocationID int, "
        "passenger_count double, trip_distance double, fare_amount double, extra double, mta_tax double, "
        "tip_amount double, tolls_amount double, ehail_fee double, improvement_surcharge double, "
        "total_amount double, payment_type double, trip_type double, congestion_surcharge double, file_month string"
    )
    t = dt.datetime(2025, 11, 3, 8, 0)
    row = (2, t, t, "N", 1.0, 74, 75, float("nan"), 1.5, 9.0, 0.0, 0.5, float("nan"), 0.0, None, 1.0, 11.0, 1.0, 1.0, 0.0, "2025-11")
    out = conformed_trips(spark.createDataFrame([row], schema), "green").collect()[0]
    assert out["service"] == "green" and out["vendor_id"] == 2
    assert out["passenger_count"] is None and out["tip_amount"] is None
    assert out["ratecode_id"] == 1 and out["payment_type"] == 1
    assert out["pickup_ts"] == t and out["file_month"] == "2025-11"

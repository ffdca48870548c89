"""A folder of named Parquet tables, ``<folder>/<name>.parquet``.

The trip tables in such a folder carry a ``file_month`` column naming the
monthly source file each row arrived in; jobs that work on "the monthly
files" treat every ``file_month`` group as one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

YELLOW_TRIPS = "yellow_trips"
GREEN_TRIPS = "green_trips"
YELLOW_TRIPS_TEXT = "yellow_trips_text"
YELLOW_TRIPS_TEXT_RESENT = "yellow_trips_text_resent"
YELLOW_TRIPS_2025 = "yellow_trips_2025"
TAXI_ZONES = "taxi_zones"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def yellow_trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, YELLOW_TRIPS)


def green_trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, GREEN_TRIPS)


def yellow_trips_text(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, YELLOW_TRIPS_TEXT)


def taxi_zones(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TAXI_ZONES)

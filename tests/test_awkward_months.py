"""Months that arrive emptied, with other column types, or with fields that do not read. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.types import StringType

from tripkit.functions.casting import declared_sql, text_to_timestamp
from tripkit.schemas import MISSING_VALUE_TOKENS, YELLOW_COLUMN_ORDER
from tripkit.sources.zones import read_zone_csv

NOON = dt.datetime(2024, 1, 5, 12)
COLUMNS = "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count "


def month(spark, folder, number, rows, kind="double"):
    value = float if kind == "double" else int
    made = [(1, NOON, NOON, value(k)) for k in range(rows)]
    path = f"{folder}/yellow_tripdata_2024-0{number}.parquet"
    rows = spark.createDataFrame(made, COLUMNS + kind)
    others = [c for c in YELLOW_COLUMN_ORDER if c not in rows.columns]
    rows.selectExpr("*", *(f"CAST(NULL AS double) AS {c}" for c in others)).coalesce(1).write.mode("overwrite").parquet(path)


def counts(rows):
    return {str(r["source_month"]): r["count"] for r in rows.groupBy("source_month").count().collect()}


@pytest.mark.parametrize("text", ["2021", "2021-01", "2021-01-05 10:00:00+05:00"])
def test_other_forms_of_time_fail_the_load_and_name_the_column(spark, text):
    rows = spark.createDataFrame([(text,)], "pickup string")
    with pytest.raises(Exception, match="column pickup"):
        rows.select(text_to_timestamp("pickup", strict=True)).collect()


@pytest.mark.parametrize("kind,value", [("bigint", 2), ("double", 2.0), ("string", "2"), ("timestamp_ntz", NOON)])
def test_missing_value_tokens_are_null_in_every_declared_type(spark, kind, value):
    texts = [*MISSING_VALUE_TOKENS, None, str(value)]
    rows = spark.createDataFrame([(text,) for text in texts], "n string")
    assert [r[0] for r in rows.selectExpr(declared_sql("n", StringType(), kind)).collect()] == [None] * (len(texts) - 1) + [value]


def test_a_zone_named_like_a_number_stays_text(spark, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_text("LocationID,Borough,Zone,service_zone\n1,3,007,1.5\n")
    assert [tuple(r) for r in read_zone_csv(spark, str(path)).collect()] == [(1, "3", "007", "1.5")]

"""Models: named queries stored as tables or views, and the checks declared on them.

A model is a function returning a DataFrame. :func:`materialize` stores it
as a table (a full copy) or exposes it as a view (a stored query); a later
model reads an earlier one by name with ``spark.table``, so models simply
run in program order. :func:`run_checks` evaluates declared uniqueness and
not-null checks and reports, per check, how many violations it found.

:func:`run_declared_checks` applies the pattern to the trip tables: the
zone lookup and the conformed yellow trips as models, a 2024 model built on
the trips model by name, and unique and not-null checks on their keys.

The two starter models are the smallest example of the pattern: the first
is the rows ``1`` and ``NULL`` stored as a table, the second its ``id = 1``
subset exposed as a view. Their declared checks are ``unique`` and
``not_null`` on ``id`` for both; ``not_null`` on the first model fails with
one violation, since that model keeps its NULL row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.schemas import MISSING_VALUE_TOKENS

from tripkit.functions.timefns import in_year
from tripkit.operators.checks import check_unique
from tripkit.operators.conform import conformed_trips
from tripkit.sources import tables
from tripkit.sources.zones import zones_from_table

TABLE = "table"
VIEW = "view"


def materialize(spark: SparkSession, df: DataFrame, name: str, kind: str = VIEW, location: str | None = None) -> DataFrame:
    """Store ``df`` as table ``name`` (``kind='table'``) or expose it as a view.

    A view over session data is a temporary view; reading it re-runs the
    model's query each time.
    """
    if kind == TABLE:
        writer = df.write.mode("overwrite").format("parquet")
        if location:
            writer = writer.option("path", location)
        writer.saveAsTable(name)
    elif kind == VIEW:
        df.createOrReplaceTempView(name)
    else:
        raise ValueError(f"unknown materialization {kind!r}")
    return spark.table(name)


def first_starter_model(spark: SparkSession) -> DataFrame:
    """The rows 1 and NULL, as one integer column ``id``."""
    one = spark.range(1).select(F.lit(1).alias("id"))
    missing = spark.range(1).select(F.lit(None).alias("id"))
    return one.unionByName(missing)


def second_starter_model(spark: SparkSession, first: str) -> DataFrame:
    """The rows of model ``first`` whose ``id`` is 1."""
    return spark.table(first).where(F.col("id") == 1)


def _described(model: str, column: str, test: str) -> Column:
    return F.struct(F.lit(model).alias("model"), F.lit(column).alias("column"), F.lit(test).alias("test")).alias("check")


def run_checks(spark: SparkSession, checks: list[tuple[str, str, str]]) -> DataFrame:
    """Evaluate ``(model, column, test)`` checks; ``test`` is 'unique' or 'not_null'.

    Returns one row per check with ``failures``, the number of violating
    rows (for 'unique': the number of repeated values), and ``passed``. All
    not-null checks of a model share one scan of it.
    """
    counted = []
    required: dict[str, list[str]] = {}
    for model, column, test in checks:
        if test == "unique":
            repeated = check_unique(spark.table(model), column).agg(F.count(F.lit(1)).alias("failures"))
            counted.append(repeated.select(_described(model, column, test), "failures").select("check.*", "failures"))
        elif test == "not_null":
            required.setdefault(model, []).append(column)
        else:
            raise ValueError(f"unknown check {test!r}")
    for model, columns in required.items():
        missing = spark.table(model).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        each = F.array(*[F.struct(_described(model, c, "not_null"), F.col(c).alias("failures")) for c in columns])
        counted.append(missing.select(F.inline(each)).select("check.*", "failures"))
    result = counted[0]
    for more in counted[1:]:
        result = result.unionByName(more)
    return result.withColumn("passed", F.col("failures") == 0)


def build_starter_models(
    spark: SparkSession,
    first: str = "starter_table_model",
    second: str = "starter_view_model",
    location: str | None = None,
) -> DataFrame:
    """Build both starter models in order, then run their four declared checks."""
    materialize(spark, first_starter_model(spark), first, TABLE, location)
    materialize(spark, second_starter_model(spark, first), second, VIEW)
    return run_checks(
        spark,
        [(first, "id", "unique"), (first, "id", "not_null"), (second, "id", "unique"), (second, "id", "not_null")],
    )


# Declared checks of the trip models: (model, column, test).
TRIP_MODEL_CHECKS = [
    ("zone_lookup_model", "LocationID", "unique"),
    ("zone_lookup_model", "LocationID", "not_null"),
    ("zone_lookup_model", "Zone", "not_null"),
    ("yellow_trip_model", "vendor_id", "not_null"),
    ("yellow_trip_model", "pickup_ts", "not_null"),
    ("yellow_trips_2024_model", "dropoff_ts", "not_null"),
]


def build_trip_models(spark: SparkSession, folder: str) -> None:
    """The trip models, built in order: the zone lookup as loaded, the
    conformed yellow trips, and the 2024 trips built on the latter by name."""
    materialize(spark, zones_from_table(tables.taxi_zones(spark, folder)), "zone_lookup_model", VIEW)
    materialize(spark, conformed_trips(tables.yellow_trips(spark, folder), "yellow"), "yellow_trip_model", VIEW)
    yearly = spark.table("yellow_trip_model").where(in_year(F.col("pickup_ts"), 2024))
    materialize(spark, yearly, "yellow_trips_2024_model", VIEW)


def run_declared_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Build the trip models over a folder of tables and run their declared checks."""
    build_trip_models(spark, folder)
    return run_checks(spark, TRIP_MODEL_CHECKS)


DECLARED_CHECKS_SQL = """
WITH zones AS (SELECT LocationID,
                      CASE WHEN Zone IN ({tokens}) THEN NULL ELSE Zone END AS Zone FROM taxi_zones),
results AS (
  SELECT 'zone_lookup_model' AS model, 'LocationID' AS "column", 'unique' AS test,
         (SELECT COUNT(*) FROM (SELECT LocationID FROM zones WHERE LocationID IS NOT NULL
                                GROUP BY 1 HAVING COUNT(*) > 1)) AS failures
  UNION ALL SELECT 'zone_lookup_model', 'LocationID', 'not_null', (SELECT COUNT(*) FROM zones WHERE LocationID IS NULL)
  UNION ALL SELECT 'zone_lookup_model', 'Zone', 'not_null', (SELECT COUNT(*) FROM zones WHERE Zone IS NULL)
  UNION ALL SELECT 'yellow_trip_model', 'vendor_id', 'not_null', (SELECT COUNT(*) FROM yellow_trips WHERE VendorID IS NULL)
  UNION ALL SELECT 'yellow_trip_model', 'pickup_ts', 'not_null',
         (SELECT COUNT(*) FROM yellow_trips WHERE tpep_pickup_datetime IS NULL)
  UNION ALL SELECT 'yellow_trips_2024_model', 'dropoff_ts', 'not_null',
         (SELECT COUNT(*) FROM yellow_trips WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
            AND tpep_pickup_datetime < TIMESTAMP '2025-01-01 00:00:00' AND tpep_dropoff_datetime IS NULL)
)
SELECT model, "column", test, failures, failures = 0 AS passed FROM results
""".replace("{tokens}", ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_VALUE_TOKENS))

"""A stored revenue model that stays current while month files arrive.

Two tables lie under the model's folder. ``contributions`` keeps what each file adds to
each group, partitioned by file; ``model`` sums them up, partitioned by service and pickup
month. An arriving file replaces its own contributions, and only the pickup months that it
touches, or touched before, are summed up again. No trip is read twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.functions.sums import as_fixed
from tripkit.operators.conform import conformed_union
from tripkit.plans.sql_fragments import conformed_sql, exact_sum_sql
from tripkit.schemas import FILE_MONTH
from tripkit.session import scratch_path, stored
from tripkit.sources import tables

KEY = ["service", "pickup_month", "pu_location_id"]
FILE = ["service", FILE_MONTH]
AMOUNTS = ["fare_amount", "tip_amount", "total_amount"]

_CONTRIBUTIONS = (
    "pickup_month date, pu_location_id bigint, trips bigint, "
    + ", ".join(f"{c} decimal(30,2)" for c in AMOUNTS) + ", service string, file_month string"
)


class ModelError(ValueError):
    """The stored model breaks one of its declared checks."""


def _contributions(spark: SparkSession, folder: str) -> DataFrame:
    try:
        return spark.read.schema(_CONTRIBUTIONS).parquet(f"{folder}/contributions")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _CONTRIBUTIONS)


def add_files(trips: DataFrame, folder: str, files: list[tuple[str, str]] | None = None) -> None:
    """Bring the model under ``folder`` up to date with newly arrived month files.

    ``trips`` holds all conformed rows of one or more files, told apart by ``service`` and
    ``file_month``. A file that came before loses its earlier contributions. ``files`` names
    the files that arrived; it is needed only where one of them has no rows.

    A run that stops can be repeated: groups that a file no longer has stay among its
    contributions with no trips, so a repeated run knows which months to sum up again.
    """
    spark = trips.sparkSession
    arrived = trips.groupBy(*FILE, F.trunc("pickup_ts", "month").alias("pickup_month"), "pu_location_id").agg(
        F.count("*").alias("trips"), *(F.sum(as_fixed(F.col(c))).cast("decimal(30,2)").alias(c) for c in AMOUNTS)
    )
    arrived = stored(arrived, "arrived-revenue")
    named = arrived.select(*FILE).distinct()
    if files:
        named = named.union(spark.createDataFrame(files, "service string, file_month string")).distinct()
    before = _contributions(spark, folder).join(named, FILE, "left_semi")
    gone = before.select(*FILE, "pickup_month", "pu_location_id", F.lit(0).alias("trips"), *(F.lit(None).alias(c) for c in AMOUNTS))
    # A group that is still there has its new numbers beside the empty row.
    renewed = stored(arrived.unionByName(gone).groupBy(*FILE, *KEY[1:]).agg(
        F.sum("trips").alias("trips"), *(F.sum(c).cast("decimal(30,2)").alias(c) for c in AMOUNTS)), "renewed-revenue")
    _replace_partitions(renewed, f"{folder}/contributions", FILE)

    touched = renewed.select("service", F.col("pickup_month").alias("month")).distinct()
    everything = _contributions(spark, folder)
    same_month = (everything["service"] == touched["service"]) & everything["pickup_month"].eqNullSafe(touched["month"])
    groups = everything.join(touched, same_month, "left_semi").groupBy(*KEY).agg(
        F.sum("trips").alias("trips"), *(F.sum(c).cast("double").alias(c) for c in AMOUNTS)
    )
    # A month that lost its last trip keeps one row without trips, which names its partition; readers do not see it.
    _replace_partitions(groups, f"{folder}/model", ["service", "pickup_month"])


def _replace_partitions(rows: DataFrame, path: str, by: list[str]) -> None:
    """Replace the partitions that ``rows`` has rows for."""
    writer = rows.repartition(*by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*by).parquet(path)


def revenue_model(spark: SparkSession, folder: str) -> DataFrame:
    """The model: trips and exact sums per service, pickup month and pickup zone."""
    schema = "pu_location_id bigint, trips bigint, fare_amount double, tip_amount double, total_amount double, service string, pickup_month date"
    return spark.read.schema(schema).parquet(f"{folder}/model").where("trips > 0").select(*KEY, "trips", *AMOUNTS)


def check_model(model: DataFrame) -> None:
    """Raise :class:`ModelError` unless the key is unique and the service never null."""
    found = model.groupBy(*KEY).count().agg(F.count_if(F.col("count") > 1), F.count_if(F.col("service").isNull())).first()
    if any(found):
        raise ModelError(f"{found[0]} repeated keys, {found[1]} keys without a service")


def run_revenue_model(spark: SparkSession, folder: str) -> DataFrame:
    """The model after all yellow and green month files have arrived, the latest first and one of them twice."""
    trips = conformed_union(tables.yellow_trips(spark, folder), tables.green_trips(spark, folder))
    months = sorted({r[0] for r in trips.select(FILE_MONTH).distinct().collect()}, reverse=True)
    target, half = scratch_path(spark, "revenue-model"), len(months) // 2
    for arriving in (months[:half], months[half - 1:] if half else months):
        add_files(trips.where(F.col(FILE_MONTH).isin(arriving)), target)
    model = revenue_model(spark, target)
    check_model(model)
    return model


REVENUE_MODEL_SQL = f"""
SELECT service, CAST(date_trunc('month', pickup_ts) AS DATE) AS pickup_month, pu_location_id, COUNT(*) AS trips,
       {', '.join(f"{exact_sum_sql(c)} AS {c}" for c in AMOUNTS)}
FROM ({conformed_sql('yellow')} UNION ALL {conformed_sql('green')}) GROUP BY ALL
"""

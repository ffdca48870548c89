"""Data-quality queries: checks, duplicates, profiles and join coverage.

Checks return their violating rows (zero rows means the check passed). The
profile and the join-coverage count each read the trips once in a single
aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripkit.operators.checks import check_not_null, check_unique, duplicate_rows
from tripkit.operators.conform import conformed_trips, conformed_union
from tripkit.operators.joins import flag_listed
from tripkit.operators.profile import column_profile
from tripkit.plans.sql_fragments import CONFORMED_TRIPS_SQL, ZONES_AS_LOADED_SQL
from tripkit.session import stored
from tripkit.sources import tables
from tripkit.sources.zones import zones_from_table


def zone_join_loss(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips an inner zone join drops, for the pickup and for the drop-off id.

    A trip is lost when its id is NULL or equals no listed id; listing an
    id twice does not change the count.
    """
    ids = trips.select("pu_location_id", "do_location_id")
    flagged = flag_listed(ids, zones, "pu_location_id", "_pu_listed")
    flagged = flag_listed(flagged, zones, "do_location_id", "_do_listed")
    counts = flagged.agg(
        F.count(F.when(F.col("_pu_listed").isNull(), 1)).alias("pickup"),
        F.count(F.when(F.col("_do_listed").isNull(), 1)).alias("dropoff"),
    )
    return counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("role"), F.col("pickup").alias("unmatched")),
                F.struct(F.lit("dropoff").alias("role"), F.col("dropoff").alias("unmatched")),
            )
        ).alias("_r")
    ).select("_r.role", "_r.unmatched")


def zone_loss_by_month(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per service and month file: rows, and rows whose pickup or drop-off id the lookup lacks.

    Tracks how well the lookup covers the trips over time; a NULL id counts
    as unmatched.
    """
    ids = trips.select("service", "file_month", "pu_location_id", "do_location_id")
    flagged = flag_listed(ids, zones, "pu_location_id", "_pu_listed")
    flagged = flag_listed(flagged, zones, "do_location_id", "_do_listed")
    return flagged.groupBy("service", "file_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_pu_listed").isNull(), 1)).alias("pickup_unmatched"),
        F.count(F.when(F.col("_do_listed").isNull(), 1)).alias("dropoff_unmatched"),
    )


# How many interquartile ranges beyond the quartiles a fare per mile must lie
# to count as an outlier, and the width of the price bands that quartiles are read from.
OUTLIER_FENCE = 3.0
OUTLIER_BAND = 0.001


def fare_per_mile_outliers(trips: DataFrame, fence: float = OUTLIER_FENCE, band: float = OUTLIER_BAND) -> DataFrame:
    """Trips whose fare per mile lies far outside the typical range of their zone pair.

    Over trips with a positive distance and fare, the trips of each (pickup,
    drop-off) pair are counted in narrow bands of fare per mile: each spans a
    share ``band`` of its price. Quartiles are read from these counts, the first as the
    lowest and the third as the highest price of its band, so trips that differ less
    than a band never look far apart, and a pair holding a large share of the trips
    is never gathered in one task. A trip is an outlier when its fare per mile lies more than
    ``fence`` interquartile ranges below the first or above the third quartile.
    The per-pair table is bounded by the number of zone pairs and joins back as
    a size-checked broadcast.
    """
    priced = trips.where((F.col("trip_distance") > 0) & (F.col("fare_amount") > 0)).withColumn(
        "fare_per_mile", F.col("fare_amount") / F.col("trip_distance")
    )
    pair = ["pu_location_id", "do_location_id"]
    counts = priced.groupBy(*pair, F.floor(F.ln("fare_per_mile") / band).alias("_band")).agg(
        F.count("*").alias("_trips"), F.min("fare_per_mile").alias("_lowest"), F.max("fare_per_mile").alias("_highest")
    )
    so_far = F.sum("_trips").over(Window.partitionBy(*pair).orderBy("_band"))
    total = F.sum("_trips").over(Window.partitionBy(*pair))
    quartile = lambda share, edge: F.min(F.when(F.col("_so_far") >= share * F.col("_total"), F.col(edge)))
    per_pair = (
        counts.select("*", so_far.alias("_so_far"), total.alias("_total"))
        .groupBy(F.col("pu_location_id").alias("_pu"), F.col("do_location_id").alias("_do"))
        .agg(quartile(0.25, "_lowest").alias("pair_q1"), quartile(0.75, "_highest").alias("pair_q3"))
    )
    joined = priced.join(
        stored(per_pair, "pair-quartiles"),
        F.col("pu_location_id").eqNullSafe(F.col("_pu")) & F.col("do_location_id").eqNullSafe(F.col("_do")),
        "inner",
    ).drop("_pu", "_do")
    spread = F.col("pair_q3") - F.col("pair_q1")
    outside = (F.col("fare_per_mile") < F.col("pair_q1") - fence * spread) | (
        F.col("fare_per_mile") > F.col("pair_q3") + fence * spread
    )
    return joined.where(outside)


def monthly_column_profile(trips: DataFrame, month_column: str = "file_month") -> DataFrame:
    """Profile of each month file: type and non-null count per column, and rows."""
    return column_profile(trips, group_by=month_column).select(
        F.col(month_column).alias("file_month"), "column_name", "data_type", "non_null", "rows"
    )


# --- runs over a folder of tables -------------------------------------------


def run_check_unique_zone_ids(spark: SparkSession, folder: str) -> DataFrame:
    zones = tables.taxi_zones(spark, folder).select(F.col("LocationID").cast("bigint").alias("LocationID"))
    return check_unique(zones, "LocationID")


def run_check_not_null_trip_fields(spark: SparkSession, folder: str, column: str = "VendorID") -> DataFrame:
    return check_not_null(tables.yellow_trips(spark, folder), column)


def run_check_not_null_zone_names(spark: SparkSession, folder: str) -> DataFrame:
    zones = zones_from_table(tables.taxi_zones(spark, folder))
    return check_not_null(zones, "Zone").select("LocationID", "Borough", "Zone", "service_zone")


def run_duplicate_trip_rows(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_rows(tables.yellow_trips(spark, folder))


def run_monthly_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_column_profile(tables.yellow_trips(spark, folder))


def run_zone_join_loss(spark: SparkSession, folder: str) -> DataFrame:
    trips = conformed_trips(tables.yellow_trips(spark, folder), "yellow")
    return zone_join_loss(trips, zones_from_table(tables.taxi_zones(spark, folder)))


def run_zone_loss_by_month(spark: SparkSession, folder: str) -> DataFrame:
    trips = conformed_union(tables.yellow_trips(spark, folder), tables.green_trips(spark, folder))
    return zone_loss_by_month(trips, zones_from_table(tables.taxi_zones(spark, folder)))


def run_fare_per_mile_outliers(spark: SparkSession, folder: str) -> DataFrame:
    trips = conformed_union(tables.yellow_trips(spark, folder), tables.green_trips(spark, folder))
    return fare_per_mile_outliers(trips)


def run_distinct_dropoff_ids(spark: SparkSession, folder: str) -> DataFrame:
    return tables.yellow_trips(spark, folder).select("DOLocationID").distinct()


def run_dropoff_date_partition_sizes(spark: SparkSession, folder: str) -> DataFrame:
    trips = tables.yellow_trips(spark, folder)
    return trips.groupBy(F.to_date("tpep_dropoff_datetime").alias("dropoff_date")).agg(
        F.count(F.lit(1)).alias("rows")
    )


# --- result SQL --------------------------------------------------------------

# Columns of the yellow trip files and their stored types.
YELLOW_FILE_COLUMNS = [
    ("VendorID", "int"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "double"),
    ("trip_distance", "double"),
    ("RatecodeID", "double"),
    ("store_and_fwd_flag", "string"),
    ("PULocationID", "int"),
    ("DOLocationID", "int"),
    ("payment_type", "bigint"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
    ("Airport_fee", "double"),
]


def _present_sql(column: str, type_name: str) -> str:
    if type_name == "double":
        return f"COUNT(CASE WHEN {column} IS NOT NULL AND NOT isnan({column}) THEN 1 END)"
    return f"COUNT({column})"


CHECK_UNIQUE_ZONE_IDS_SQL = """
SELECT CAST(LocationID AS BIGINT) AS LocationID, COUNT(*) AS occurrences
FROM taxi_zones WHERE LocationID IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1
"""

CHECK_NOT_NULL_TRIP_FIELDS_SQL = "SELECT * FROM yellow_trips WHERE VendorID IS NULL"

CHECK_NOT_NULL_ZONE_NAMES_SQL = f"""
WITH zones AS ({ZONES_AS_LOADED_SQL})
SELECT LocationID, Borough, Zone, service_zone FROM zones WHERE Zone IS NULL
"""

DUPLICATE_TRIP_ROWS_SQL = f"""
SELECT {', '.join(c for c, _ in YELLOW_FILE_COLUMNS)}, file_month, COUNT(*) AS occurrences
FROM yellow_trips GROUP BY ALL HAVING COUNT(*) > 1
"""

MONTHLY_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT file_month, '{c}' AS column_name, '{t}' AS data_type, {_present_sql(c, t)} AS non_null, "
    f"COUNT(*) AS rows FROM yellow_trips GROUP BY file_month"
    for c, t in YELLOW_FILE_COLUMNS
)

ZONE_JOIN_LOSS_SQL = """
WITH ids AS (SELECT DISTINCT CAST(LocationID AS BIGINT) AS id FROM taxi_zones WHERE LocationID IS NOT NULL)
SELECT 'pickup' AS role, COUNT(*) AS unmatched FROM yellow_trips
WHERE PULocationID IS NULL OR PULocationID NOT IN (SELECT id FROM ids)
UNION ALL
SELECT 'dropoff' AS role, COUNT(*) AS unmatched FROM yellow_trips
WHERE DOLocationID IS NULL OR DOLocationID NOT IN (SELECT id FROM ids)
"""

DISTINCT_DROPOFF_IDS_SQL = "SELECT DISTINCT DOLocationID FROM yellow_trips"

DROPOFF_DATE_PARTITION_SIZES_SQL = """
SELECT CAST(tpep_dropoff_datetime AS DATE) AS dropoff_date, COUNT(*) AS rows FROM yellow_trips GROUP BY 1
"""

ZONE_LOSS_BY_MONTH_SQL = f"""
WITH trips AS ({CONFORMED_TRIPS_SQL}),
ids AS (SELECT DISTINCT CAST(LocationID AS BIGINT) AS id FROM taxi_zones WHERE LocationID IS NOT NULL)
SELECT service, file_month, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE pu_location_id IS NULL OR pu_location_id NOT IN (SELECT id FROM ids)) AS pickup_unmatched,
       COUNT(*) FILTER (WHERE do_location_id IS NULL OR do_location_id NOT IN (SELECT id FROM ids)) AS dropoff_unmatched
FROM trips GROUP BY 1, 2
"""

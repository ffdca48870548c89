"""Scorecards over both services: data quality per vendor, airport trips, and the balance of taxis per zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.functions.sums import exact_sum
from tripkit.functions.timefns import month_start, outside_file_month
from tripkit.operators.conform import conformed_trips, conformed_union
from tripkit.operators.joins import flag_listed
from tripkit.plans.questions import DISTANCE_CAP
from tripkit.plans.sql_fragments import CONFORMED_TRIPS_SQL, ZONES_AS_LOADED_SQL, conformed_sql, exact_sum_sql
from tripkit.sources import tables
from tripkit.sources.zones import zones_from_table

#: The service zone that marks an airport in the zone lookup.
AIRPORTS = "Airports"

AIRPORT_SUMS = ("fare_amount", "extra", "improvement_surcharge", "congestion_surcharge", "airport_fee")


def vendor_month_scorecard(trips: DataFrame, cap: float = DISTANCE_CAP) -> DataFrame:
    """Per service, vendor and month file: rows, rows with each fault, and exact revenue.

    A row counts under every fault it has. NULL is a fault only of the rate code
    and of the pickup time; a NULL vendor is a group of its own.
    """
    faults = {
        "no_ratecode": F.col("ratecode_id").isNull(),
        "zero_distance": F.col("trip_distance") == 0,
        "long_distance": F.col("trip_distance") >= cap,
        "zero_fare": F.col("fare_amount") == 0,
        "negative_total": F.col("total_amount") < 0,
        "backward": F.col("dropoff_ts") < F.col("pickup_ts"),
        "outside_month": outside_file_month(F.col("pickup_ts"), F.col("file_month")),
    }
    return trips.groupBy("service", "vendor_id", "file_month").agg(
        F.count(F.lit(1)).alias("trips"),
        *[F.count_if(fault).alias(name) for name, fault in faults.items()],
        exact_sum(F.col("total_amount")).alias("total_amount"),
    )


def airport_trip_summary(trips: DataFrame, zones: DataFrame, marker: str = AIRPORTS) -> DataFrame:
    """Per service and pickup month: the trips that start or end at an airport, and their exact fares and surcharges.

    ``trips`` are conformed trips with an ``airport_fee``. An id is an airport if
    any of its listings has ``marker`` as its service zone. A trip between two
    airports is one trip, counted both as leaving and as arriving.
    """
    airports = zones.where(F.col("service_zone") == marker)
    flagged = flag_listed(flag_listed(trips, airports, "pu_location_id", "leaves"), airports, "do_location_id", "arrives")
    return (
        flagged.where("leaves OR arrives")
        .groupBy("service", month_start(F.col("pickup_ts")).alias("pickup_month"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count("leaves").alias("from_airport"),
            F.count("arrives").alias("to_airport"),
            *[exact_sum(F.col(c)).alias(c) for c in AIRPORT_SUMS],
        )
    )


def zone_taxi_balance(trips: DataFrame) -> DataFrame:
    """Per zone and wall-clock hour: trips that leave, trips that arrive, and arrivals less departures.

    Each end of a trip counts by itself; an end without a time does not count,
    and a NULL zone is a group of its own.
    """
    ends = F.array(
        F.struct(F.col("pu_location_id").alias("location_id"), F.col("pickup_ts").alias("ts"), F.lit(1).alias("leaves")),
        F.struct(F.col("do_location_id").alias("location_id"), F.col("dropoff_ts").alias("ts"), F.lit(0).alias("leaves")),
    )
    day, hour = F.to_date("ts").alias("day"), F.hour("ts").alias("h")
    return (
        trips.select(F.inline(ends)).where("ts IS NOT NULL")
        .groupBy("location_id", day, hour)
        .agg(F.sum("leaves").alias("departures"), F.sum(1 - F.col("leaves")).alias("arrivals"))
        .select(
            "location_id",
            F.expr("make_timestamp_ntz(year(day), month(day), day(day), h, 0, 0)").alias("hour"),
            "departures", "arrivals", (F.col("arrivals") - F.col("departures")).alias("net"),
        )
    )


def _both(spark: SparkSession, folder: str) -> DataFrame:
    return conformed_union(tables.yellow_trips(spark, folder), tables.green_trips(spark, folder))


def run_vendor_month_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return vendor_month_scorecard(_both(spark, folder))


def run_airport_trip_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Airport trips of both services; only yellow trips carry an airport fee."""
    yellow = conformed_trips(tables.yellow_trips(spark, folder), "yellow", {"airport_fee": "Airport_fee"})
    green = conformed_trips(tables.green_trips(spark, folder), "green", {"airport_fee": "CAST(NULL AS DOUBLE)"})
    return airport_trip_summary(yellow.unionByName(green), zones_from_table(tables.taxi_zones(spark, folder)))


def run_zone_taxi_balance(spark: SparkSession, folder: str) -> DataFrame:
    return zone_taxi_balance(_both(spark, folder))


VENDOR_MONTH_SCORECARD_SQL = f"""WITH trips AS ({CONFORMED_TRIPS_SQL})
SELECT service, vendor_id, file_month, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE ratecode_id IS NULL) AS no_ratecode,
       COUNT(*) FILTER (WHERE trip_distance = 0) AS zero_distance,
       COUNT(*) FILTER (WHERE trip_distance >= 100) AS long_distance,
       COUNT(*) FILTER (WHERE fare_amount = 0) AS zero_fare,
       COUNT(*) FILTER (WHERE total_amount < 0) AS negative_total,
       COUNT(*) FILTER (WHERE dropoff_ts < pickup_ts) AS backward,
       COUNT(*) FILTER (WHERE pickup_ts IS NULL OR strftime(pickup_ts, '%Y-%m') <> file_month) AS outside_month,
       {exact_sum_sql('total_amount')} AS total_amount
FROM trips GROUP BY 1, 2, 3
"""

AIRPORT_TRIP_SUMMARY_SQL = f"""WITH zones AS ({ZONES_AS_LOADED_SQL}),
airports AS (SELECT LocationID AS id FROM zones WHERE service_zone = 'Airports'),
trips AS ({conformed_sql('yellow', 'Airport_fee')} UNION ALL {conformed_sql('green', 'CAST(NULL AS DOUBLE)')}),
flagged AS (SELECT *, coalesce(pu_location_id IN (SELECT id FROM airports), false) AS leaves,
                   coalesce(do_location_id IN (SELECT id FROM airports), false) AS arrives FROM trips)
SELECT service, CAST(date_trunc('month', pickup_ts) AS DATE) AS pickup_month, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE leaves) AS from_airport, COUNT(*) FILTER (WHERE arrives) AS to_airport,
       {", ".join(f"{exact_sum_sql(c)} AS {c}" for c in AIRPORT_SUMS)}
FROM flagged WHERE leaves OR arrives GROUP BY 1, 2
"""

ZONE_TAXI_BALANCE_SQL = f"""WITH trips AS ({CONFORMED_TRIPS_SQL}),
ends AS (SELECT pu_location_id AS location_id, date_trunc('hour', pickup_ts) AS hour, 1 AS leaves FROM trips
         UNION ALL SELECT do_location_id, date_trunc('hour', dropoff_ts), 0 FROM trips)
SELECT location_id, hour, CAST(SUM(leaves) AS BIGINT) AS departures, CAST(SUM(1 - leaves) AS BIGINT) AS arrivals,
       CAST(SUM(1 - 2 * leaves) AS BIGINT) AS net
FROM ends WHERE hour IS NOT NULL GROUP BY 1, 2
"""

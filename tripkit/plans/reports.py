"""Trip reports over both services and over the zone lookup.

These widen the questions of :mod:`tripkit.plans.questions`: daily,
monthly and hourly summaries of both services, per-zone revenue over every
day, zone pairs, boroughs, payment types, vendors, per-month dirt counts
and duration quartiles. Every report is one aggregate with map-side partial
aggregation, so a pickup zone or a date that holds a large share of the
trips costs one partial row per task. Reports that name zones aggregate per
zone id first and join the lookup only to that result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.functions.sums import as_fixed, exact_sum
from tripkit.functions.timefns import in_time_range, month_label, month_start, outside_file_month, wall_seconds
from tripkit.operators.conform import conformed_trips, conformed_union
from tripkit.operators.joins import join_zone
from tripkit.plans.questions import DISTANCE_CAP, MONTH_WINDOW, TOP_K
from tripkit.plans.sql_fragments import (
    CONFORMED_TRIPS_SQL,
    ZONES_AS_LOADED_SQL,
    conformed_sql,
    exact_sum_sql,
)
from tripkit.sources import tables
from tripkit.sources.zones import zones_from_table


def daily_trip_summary(trips: DataFrame) -> DataFrame:
    """Per service and pickup date: trips, summed distance and summed total."""
    return trips.groupBy("service", F.to_date("pickup_ts").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        exact_sum(F.col("trip_distance")).alias("total_distance"),
        exact_sum(F.col("total_amount")).alias("total_amount"),
    )


def monthly_trip_counts(trips: DataFrame) -> DataFrame:
    """Trips per service and pickup month (first day of the month)."""
    return trips.groupBy("service", month_start(F.col("pickup_ts")).alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def ratecode_trip_counts(trips: DataFrame) -> DataFrame:
    """Trips per service and rate code, codes read as integers."""
    return trips.groupBy("service", "ratecode_id").agg(F.count(F.lit(1)).alias("trips"))


def long_distance_trips(trips: DataFrame, cap: float = DISTANCE_CAP) -> DataFrame:
    """Trips at or above the distance cap, per service and month file."""
    return (
        trips.where(F.col("trip_distance") >= cap)
        .groupBy("service", "file_month")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def late_file_rows(trips: DataFrame) -> DataFrame:
    """Rows whose pickup month differs from their month file, per service and month pair.

    A NULL pickup gives a NULL pickup month, which always counts.
    """
    return (
        trips.where(outside_file_month(F.col("pickup_ts"), F.col("file_month")))
        .groupBy("service", "file_month", month_start(F.col("pickup_ts")).alias("_month"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("service", "file_month", month_label(F.col("_month")).alias("pickup_month"), "rows")
    )


def passenger_count_trips(trips: DataFrame) -> DataFrame:
    """Trips per passenger count, the count read as an integer."""
    return trips.groupBy("passenger_count").agg(F.count(F.lit(1)).alias("trips"))


def payment_type_totals(trips: DataFrame) -> DataFrame:
    """Trips, summed tips and summed totals per payment type."""
    return trips.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        exact_sum(F.col("tip_amount")).alias("tip_amount"),
        exact_sum(F.col("total_amount")).alias("total_amount"),
    )


def vendor_dropoff_day_trips(trips: DataFrame) -> DataFrame:
    """Trips per drop-off date and vendor; a trip ending after midnight counts on its drop-off day."""
    return trips.groupBy(F.to_date("dropoff_ts").alias("dropoff_date"), "vendor_id").agg(
        F.count(F.lit(1)).alias("trips")
    )


def zero_fare_by_vendor(trips: DataFrame) -> DataFrame:
    """Trips with a fare of exactly zero, per vendor."""
    return trips.where(F.col("fare_amount") == 0).groupBy("vendor_id").agg(F.count(F.lit(1)).alias("trips"))


def negative_amount_trips(trips: DataFrame) -> DataFrame:
    """Trips with a negative total amount, per month file."""
    return trips.where(F.col("total_amount") < 0).groupBy("file_month").agg(F.count(F.lit(1)).alias("trips"))


def backward_trips_count(trips: DataFrame) -> DataFrame:
    """Trips whose drop-off time is strictly before their pickup time."""
    return trips.where(F.col("dropoff_ts") < F.col("pickup_ts")).agg(F.count(F.lit(1)).alias("trips"))


def zone_daily_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Summed total amount per pickup date and pickup zone, over every day."""
    per_id = trips.groupBy(F.to_date("pickup_ts").alias("pickup_date"), "pu_location_id").agg(
        F.sum(as_fixed(F.col("total_amount"))).alias("_sum")
    )
    named = join_zone(per_id, zones, "pu_location_id", {"Zone": "zone"})
    return named.groupBy("pickup_date", "pu_location_id", "zone").agg(
        F.sum("_sum").cast("double").alias("total_amount")
    )


def zone_pair_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per pickup zone and drop-off zone pair, with both zone names."""
    per_pair = trips.groupBy("pu_location_id", "do_location_id").agg(F.count(F.lit(1)).alias("_n"))
    named = join_zone(per_pair, zones, "pu_location_id", {"Zone": "pu_zone"})
    named = join_zone(named, zones, "do_location_id", {"Zone": "do_zone"})
    return named.groupBy("pu_location_id", "pu_zone", "do_location_id", "do_zone").agg(
        F.sum("_n").alias("trips")
    )


def borough_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and summed total amount per pickup borough."""
    per_id = trips.groupBy("pu_location_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(as_fixed(F.col("total_amount"))).alias("_sum")
    )
    named = join_zone(per_id, zones, "pu_location_id", {"Borough": "borough"})
    return named.groupBy("borough").agg(
        F.sum("_n").alias("trips"), F.sum("_sum").cast("double").alias("total_amount")
    )


def top_revenue_zones(trips: DataFrame, zones: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k pickup zones with the largest summed total amount; NULL sums first."""
    per_id = trips.groupBy("pu_location_id").agg(F.sum(as_fixed(F.col("total_amount"))).alias("_sum"))
    named = join_zone(per_id, zones, "pu_location_id", {"Zone": "zone"})
    return (
        named.groupBy("pu_location_id", "zone")
        .agg(F.sum("_sum").cast("double").alias("total_amount"))
        .orderBy(F.desc_nulls_first("total_amount"), "pu_location_id", F.asc_nulls_first("zone"))
        .limit(k)
    )


def tip_totals_by_dropoff_zone(
    trips: DataFrame, zones: DataFrame, start=MONTH_WINDOW[0], end=MONTH_WINDOW[1]
) -> DataFrame:
    """Trips and summed tips per drop-off zone for trips picked up in a window.

    Both ids must be listed; an id listed twice counts its trips once per
    listing, on either side.
    """
    per_pair = (
        trips.where(in_time_range(F.col("pickup_ts"), start, end))
        .groupBy("pu_location_id", "do_location_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(as_fixed(F.col("tip_amount"))).alias("_sum"))
    )
    listed = join_zone(per_pair, zones, "pu_location_id")
    named = join_zone(listed, zones, "do_location_id", {"Zone": "zone"})
    return named.groupBy("do_location_id", "zone").agg(
        F.sum("_n").alias("trips"), F.sum("_sum").cast("double").alias("tip_amount")
    )


def monthly_quality_summary(trips: DataFrame, cap: float = DISTANCE_CAP) -> DataFrame:
    """Per service and month file: rows, and how many rows show each kind of dirt.

    Counts rows with no vendor, no rate code (the flagged rows), zero and
    capped-out distances, zero fares, negative totals, drop-off before
    pickup, and a pickup outside the file's month (or none). One aggregate.
    """

    def rows_where(condition) -> F.Column:
        return F.count(F.when(condition, 1))

    return trips.groupBy("service", "file_month").agg(
        F.count(F.lit(1)).alias("rows"),
        rows_where(F.col("vendor_id").isNull()).alias("null_vendor"),
        rows_where(F.col("ratecode_id").isNull()).alias("missing_ratecode"),
        rows_where(F.col("trip_distance") == 0).alias("zero_distance"),
        rows_where(F.col("trip_distance") >= cap).alias("long_distance"),
        rows_where(F.col("fare_amount") == 0).alias("zero_fare"),
        rows_where(F.col("total_amount") < 0).alias("negative_total"),
        rows_where(F.col("dropoff_ts") < F.col("pickup_ts")).alias("backward"),
        rows_where(outside_file_month(F.col("pickup_ts"), F.col("file_month"))).alias("off_month_pickup"),
    )


def hourly_trip_counts(trips: DataFrame) -> DataFrame:
    """Trips and summed total amount per service and wall-clock pickup hour (0-23)."""
    return trips.groupBy("service", F.hour("pickup_ts").alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips"), exact_sum(F.col("total_amount")).alias("total_amount")
    )


def service_zone_share(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup zone and pickup month: yellow and green trips, and the green share.

    Trips are counted per zone id, month and service first; the lookup is
    joined to those counts (an id listed twice counts once per listing).
    """
    month = month_start(F.col("pickup_ts")).alias("pickup_month")
    per_id = trips.groupBy("pu_location_id", month).agg(
        F.count(F.when(F.col("service") == "yellow", 1)).alias("_y"),
        F.count(F.when(F.col("service") == "green", 1)).alias("_g"),
    )
    named = join_zone(per_id, zones, "pu_location_id", {"Zone": "zone"})
    counted = named.groupBy("pu_location_id", "zone", "pickup_month").agg(
        F.sum("_y").alias("yellow_trips"), F.sum("_g").alias("green_trips")
    )
    return counted.withColumn(
        "green_share", F.col("green_trips") / (F.col("yellow_trips") + F.col("green_trips"))
    )


def zone_hour_demand(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup zone and hour of the week: trips and average trips per week.

    ``hour_of_week`` runs from 0 (Monday 00:00-01:00) to 167; the average
    divides by the number of calendar weeks (Monday to Sunday) that hold any
    pickup, a single number from one aggregate. Trips are counted per zone id
    first; the lookup joins those counts.
    """
    dated = trips.where(F.col("pickup_ts").isNotNull())
    week = F.date_trunc("week", F.col("pickup_ts"))
    weeks = dated.agg(F.countDistinct(week).alias("weeks")).scalar()
    hour_of_week = ((F.dayofweek("pickup_ts") + 5) % 7) * 24 + F.hour("pickup_ts")
    per_id = dated.groupBy("pu_location_id", hour_of_week.alias("hour_of_week")).agg(F.count(F.lit(1)).alias("_n"))
    named = join_zone(per_id, zones, "pu_location_id", {"Zone": "zone"})
    counted = named.groupBy("pu_location_id", "zone", "hour_of_week").agg(F.sum("_n").alias("trips"))
    return counted.withColumn("trips_per_week", F.col("trips") / weeks.cast("double"))


def tip_rate_by_payment_hour(trips: DataFrame) -> DataFrame:
    """Per service, payment type and pickup hour: how often and how much riders tip.

    ``tipped_share`` is the share of trips with a positive tip; ``tip_to_fare``
    the exact summed tip over the exact summed fare (NULL when the fares sum
    to zero or are all missing).
    """
    summed = trips.groupBy("service", "payment_type", F.hour("pickup_ts").alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(F.col("tip_amount") > 0, 1)).alias("tipped_trips"),
        F.sum(as_fixed(F.col("tip_amount"))).alias("_tips"),
        F.sum(as_fixed(F.col("fare_amount"))).alias("_fares"),
    )
    return summed.select(
        "service",
        "payment_type",
        "pickup_hour",
        "trips",
        "tipped_trips",
        (F.col("tipped_trips") / F.col("trips")).alias("tipped_share"),
        F.col("_tips").cast("double").alias("tip_amount"),
        F.col("_fares").cast("double").alias("fare_amount"),
        F.when(F.col("_fares") != 0, F.col("_tips").cast("double") / F.col("_fares").cast("double")).alias("tip_to_fare"),
    )


# Minutes from which a trip counts as lasting days.
DAY_MINUTES = 24 * 60
# Accuracy of the approximate quartiles: rank error at most 1/accuracy of the rows.
QUARTILE_ACCURACY = 10_000


def trip_duration_profile(trips: DataFrame, accuracy: int = QUARTILE_ACCURACY) -> DataFrame:
    """Per service and pickup month: trips, clock faults and approximate quartiles.

    Every trip with both times counts, also in the quartiles of its wall-clock
    minutes; ``backward_trips`` end before they begin and ``day_long_trips`` last a
    day or more. The distance quartiles are those of the trips that have one. The quartiles come from mergeable
    sketches, combined map-side, so no group is ever gathered in one place.
    """
    minutes = (wall_seconds(F.col("dropoff_ts")) - wall_seconds(F.col("pickup_ts"))) / 60.0
    timed = trips.where("pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL").select("service", month_start(F.col("pickup_ts")).alias("pickup_month"), minutes.alias("_min"), "trip_distance")
    quartiles = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    profiled = timed.groupBy("service", "pickup_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("_min") < 0).alias("backward_trips"),
        F.count_if(F.col("_min") >= DAY_MINUTES).alias("day_long_trips"),
        F.percentile_approx("_min", quartiles, accuracy).alias("_d"),
        F.percentile_approx("trip_distance", quartiles, accuracy).alias("_t"),
    )
    return profiled.select(
        "service",
        "pickup_month",
        "trips",
        "backward_trips",
        "day_long_trips",
        *[F.col("_d")[i].alias(f"duration_min_p{q}") for i, q in enumerate((25, 50, 75))],
        *[F.col("_t")[i].alias(f"distance_p{q}") for i, q in enumerate((25, 50, 75))],
    )


# --- runs over a folder of tables -------------------------------------------


def _yellow(spark: SparkSession, folder: str, stored: str = "true") -> DataFrame:
    """Yellow trips; ``stored`` is a condition on the stored columns, which the scan can use."""
    return conformed_trips(tables.yellow_trips(spark, folder).where(stored), "yellow")


def _green(spark: SparkSession, folder: str) -> DataFrame:
    return conformed_trips(tables.green_trips(spark, folder), "green")


def _both(spark: SparkSession, folder: str) -> DataFrame:
    return conformed_union(tables.yellow_trips(spark, folder), tables.green_trips(spark, folder))


def _zones(spark: SparkSession, folder: str) -> DataFrame:
    return zones_from_table(tables.taxi_zones(spark, folder))


def run_conformed_trips(spark: SparkSession, folder: str) -> DataFrame:
    return _both(spark, folder)


def run_daily_trip_summary(spark: SparkSession, folder: str) -> DataFrame:
    return daily_trip_summary(_both(spark, folder))


def run_monthly_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_trip_counts(_both(spark, folder))


def run_ratecode_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ratecode_trip_counts(_both(spark, folder))


def run_long_distance_trips(spark: SparkSession, folder: str) -> DataFrame:
    far = f"trip_distance >= {DISTANCE_CAP}"
    yellow, green = tables.yellow_trips(spark, folder), tables.green_trips(spark, folder)
    return long_distance_trips(conformed_union(yellow.where(far), green.where(far)))


def run_late_file_rows(spark: SparkSession, folder: str) -> DataFrame:
    return late_file_rows(_both(spark, folder))


def run_monthly_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_quality_summary(_both(spark, folder))


def run_trip_duration_profile(spark: SparkSession, folder: str) -> DataFrame:
    return trip_duration_profile(_both(spark, folder))


def run_yellow_green_zone_share(spark: SparkSession, folder: str) -> DataFrame:
    return service_zone_share(_both(spark, folder), _zones(spark, folder))


def run_zone_hour_demand(spark: SparkSession, folder: str) -> DataFrame:
    return zone_hour_demand(_both(spark, folder), _zones(spark, folder))


def run_tip_rate_by_payment_hour(spark: SparkSession, folder: str) -> DataFrame:
    return tip_rate_by_payment_hour(_both(spark, folder))


def run_hourly_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_trip_counts(_both(spark, folder))


def run_passenger_count_trips(spark: SparkSession, folder: str) -> DataFrame:
    return passenger_count_trips(_yellow(spark, folder))


def run_payment_type_totals(spark: SparkSession, folder: str) -> DataFrame:
    return payment_type_totals(_yellow(spark, folder))


def run_vendor_dropoff_day_trips(spark: SparkSession, folder: str) -> DataFrame:
    return vendor_dropoff_day_trips(_yellow(spark, folder))


def run_zero_fare_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    return zero_fare_by_vendor(_yellow(spark, folder, "fare_amount = 0"))


def run_negative_amount_trips(spark: SparkSession, folder: str) -> DataFrame:
    return negative_amount_trips(_yellow(spark, folder, "total_amount < 0"))


def run_backward_trips_count(spark: SparkSession, folder: str) -> DataFrame:
    return backward_trips_count(_yellow(spark, folder))


def run_zone_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return zone_daily_revenue(_green(spark, folder), _zones(spark, folder))


def run_zone_pair_trips(spark: SparkSession, folder: str) -> DataFrame:
    return zone_pair_trips(_yellow(spark, folder), _zones(spark, folder))


def run_borough_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return borough_revenue(_yellow(spark, folder), _zones(spark, folder))


def run_top_revenue_zones(spark: SparkSession, folder: str) -> DataFrame:
    return top_revenue_zones(_yellow(spark, folder), _zones(spark, folder))


def run_tip_totals_by_dropoff_zone(spark: SparkSession, folder: str) -> DataFrame:
    return tip_totals_by_dropoff_zone(_green(spark, folder), _zones(spark, folder))


# --- result SQL --------------------------------------------------------------

_BOTH = f"WITH trips AS ({CONFORMED_TRIPS_SQL})"
_YELLOW = f"WITH trips AS ({conformed_sql('yellow')})"
_GREEN_ZONES = f"WITH trips AS ({conformed_sql('green')}), zones AS ({ZONES_AS_LOADED_SQL})"
_YELLOW_ZONES = f"WITH trips AS ({conformed_sql('yellow')}), zones AS ({ZONES_AS_LOADED_SQL})"

CONFORMED_TRIPS_QUERY_SQL = f"{_BOTH} SELECT * FROM trips"

DAILY_TRIP_SUMMARY_SQL = f"""{_BOTH}
SELECT service, CAST(pickup_ts AS DATE) AS pickup_date, COUNT(*) AS trips,
       {exact_sum_sql('trip_distance')} AS total_distance, {exact_sum_sql('total_amount')} AS total_amount
FROM trips GROUP BY 1, 2
"""

MONTHLY_TRIP_COUNTS_SQL = f"""{_BOTH}
SELECT service, CAST(date_trunc('month', pickup_ts) AS DATE) AS pickup_month, COUNT(*) AS trips
FROM trips GROUP BY 1, 2
"""

RATECODE_TRIP_COUNTS_SQL = f"""{_BOTH}
SELECT service, ratecode_id, COUNT(*) AS trips FROM trips GROUP BY 1, 2
"""

LONG_DISTANCE_TRIPS_SQL = f"""{_BOTH}
SELECT service, file_month, COUNT(*) AS trips FROM trips WHERE trip_distance >= 100 GROUP BY 1, 2
"""

LATE_FILE_ROWS_SQL = f"""{_BOTH}
SELECT service, file_month, strftime(pickup_ts, '%Y-%m') AS pickup_month, COUNT(*) AS rows
FROM trips
WHERE pickup_ts IS NULL OR strftime(pickup_ts, '%Y-%m') <> file_month
GROUP BY 1, 2, 3
"""

PASSENGER_COUNT_TRIPS_SQL = f"""{_YELLOW}
SELECT passenger_count, COUNT(*) AS trips FROM trips GROUP BY 1
"""

PAYMENT_TYPE_TOTALS_SQL = f"""{_YELLOW}
SELECT payment_type, COUNT(*) AS trips, {exact_sum_sql('tip_amount')} AS tip_amount,
       {exact_sum_sql('total_amount')} AS total_amount
FROM trips GROUP BY 1
"""

VENDOR_DROPOFF_DAY_TRIPS_SQL = f"""{_YELLOW}
SELECT CAST(dropoff_ts AS DATE) AS dropoff_date, vendor_id, COUNT(*) AS trips FROM trips GROUP BY 1, 2
"""

ZERO_FARE_BY_VENDOR_SQL = f"""{_YELLOW}
SELECT vendor_id, COUNT(*) AS trips FROM trips WHERE fare_amount = 0 GROUP BY 1
"""

NEGATIVE_AMOUNT_TRIPS_SQL = """
SELECT file_month, COUNT(*) AS trips FROM yellow_trips WHERE total_amount < 0 GROUP BY 1
"""

BACKWARD_TRIPS_COUNT_SQL = """
SELECT COUNT(*) AS trips FROM yellow_trips WHERE tpep_dropoff_datetime < tpep_pickup_datetime
"""

ZONE_DAILY_REVENUE_SQL = f"""{_GREEN_ZONES}
SELECT CAST(t.pickup_ts AS DATE) AS pickup_date, t.pu_location_id, z.Zone AS zone,
       {exact_sum_sql('t.total_amount')} AS total_amount
FROM trips t JOIN zones z ON t.pu_location_id = z.LocationID
GROUP BY 1, 2, 3
"""

ZONE_PAIR_TRIPS_SQL = f"""{_YELLOW_ZONES}
SELECT t.pu_location_id, z1.Zone AS pu_zone, t.do_location_id, z2.Zone AS do_zone, COUNT(*) AS trips
FROM trips t
JOIN zones z1 ON t.pu_location_id = z1.LocationID
JOIN zones z2 ON t.do_location_id = z2.LocationID
GROUP BY 1, 2, 3, 4
"""

BOROUGH_REVENUE_SQL = f"""{_YELLOW_ZONES}
SELECT z.Borough AS borough, COUNT(*) AS trips, {exact_sum_sql('t.total_amount')} AS total_amount
FROM trips t JOIN zones z ON t.pu_location_id = z.LocationID
GROUP BY 1
"""

TOP_REVENUE_ZONES_SQL = f"""{_YELLOW_ZONES}
SELECT t.pu_location_id, z.Zone AS zone, {exact_sum_sql('t.total_amount')} AS total_amount
FROM trips t JOIN zones z ON t.pu_location_id = z.LocationID
GROUP BY 1, 2 ORDER BY 3 DESC NULLS FIRST, 1, 2 NULLS FIRST LIMIT 5
"""

TIP_TOTALS_BY_DROPOFF_ZONE_SQL = f"""{_GREEN_ZONES}
SELECT t.do_location_id, z2.Zone AS zone, COUNT(*) AS trips, {exact_sum_sql('t.tip_amount')} AS tip_amount
FROM trips t
JOIN zones z1 ON t.pu_location_id = z1.LocationID
JOIN zones z2 ON t.do_location_id = z2.LocationID
WHERE t.pickup_ts >= TIMESTAMP '2025-11-01 00:00:00' AND t.pickup_ts < TIMESTAMP '2025-12-01 00:00:00'
GROUP BY 1, 2
"""

MONTHLY_QUALITY_SUMMARY_SQL = f"""{_BOTH}
SELECT service, file_month, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE vendor_id IS NULL) AS null_vendor,
       COUNT(*) FILTER (WHERE ratecode_id IS NULL) AS missing_ratecode,
       COUNT(*) FILTER (WHERE trip_distance = 0) AS zero_distance,
       COUNT(*) FILTER (WHERE trip_distance >= 100) AS long_distance,
       COUNT(*) FILTER (WHERE fare_amount = 0) AS zero_fare,
       COUNT(*) FILTER (WHERE total_amount < 0) AS negative_total,
       COUNT(*) FILTER (WHERE dropoff_ts < pickup_ts) AS backward,
       COUNT(*) FILTER (WHERE pickup_ts IS NULL OR strftime(pickup_ts, '%Y-%m') <> file_month) AS off_month_pickup
FROM trips GROUP BY 1, 2
"""

HOURLY_TRIP_COUNTS_SQL = f"""{_BOTH}
SELECT service, CAST(hour(pickup_ts) AS INTEGER) AS pickup_hour, COUNT(*) AS trips,
       {exact_sum_sql('total_amount')} AS total_amount
FROM trips GROUP BY 1, 2
"""

YELLOW_GREEN_ZONE_SHARE_SQL = f"""WITH trips AS ({CONFORMED_TRIPS_SQL}), zones AS ({ZONES_AS_LOADED_SQL}),
counted AS (
  SELECT t.pu_location_id, z.Zone AS zone, CAST(date_trunc('month', t.pickup_ts) AS DATE) AS pickup_month,
         COUNT(*) FILTER (WHERE t.service = 'yellow') AS yellow_trips,
         COUNT(*) FILTER (WHERE t.service = 'green') AS green_trips
  FROM trips t JOIN zones z ON t.pu_location_id = z.LocationID
  GROUP BY 1, 2, 3
)
SELECT *, CAST(green_trips AS DOUBLE) / (yellow_trips + green_trips) AS green_share FROM counted
"""

ZONE_HOUR_DEMAND_SQL = f"""WITH trips AS ({CONFORMED_TRIPS_SQL}), zones AS ({ZONES_AS_LOADED_SQL}),
weeks AS (SELECT COUNT(DISTINCT date_trunc('week', pickup_ts)) AS n FROM trips WHERE pickup_ts IS NOT NULL),
counted AS (
  SELECT t.pu_location_id, z.Zone AS zone,
         CAST(((dayofweek(t.pickup_ts) + 6) % 7) * 24 + hour(t.pickup_ts) AS INTEGER) AS hour_of_week,
         COUNT(*) AS trips
  FROM trips t JOIN zones z ON t.pu_location_id = z.LocationID
  WHERE t.pickup_ts IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT c.*, CAST(c.trips AS DOUBLE) / (SELECT n FROM weeks) AS trips_per_week FROM counted c
"""

TIP_RATE_BY_PAYMENT_HOUR_SQL = f"""WITH trips AS ({CONFORMED_TRIPS_SQL}),
summed AS (
  SELECT service, payment_type, CAST(hour(pickup_ts) AS INTEGER) AS pickup_hour, COUNT(*) AS trips,
         COUNT(*) FILTER (WHERE tip_amount > 0) AS tipped_trips,
         {exact_sum_sql('tip_amount')} AS tip_amount,
         {exact_sum_sql('fare_amount')} AS fare_amount
  FROM trips GROUP BY 1, 2, 3
)
SELECT service, payment_type, pickup_hour, trips, tipped_trips,
       CAST(tipped_trips AS DOUBLE) / trips AS tipped_share, tip_amount, fare_amount,
       CASE WHEN fare_amount <> 0 THEN tip_amount / fare_amount END AS tip_to_fare
FROM summed
"""

"""The analytical questions asked of the loaded trip tables.

Each question is a function of DataFrames (conformed trips, and the zone
lookup where it needs names) with its usual constants as default
parameters, plus a ``run_*`` form that reads a folder of tables. Each has
result SQL (DuckDB, over the raw tables) that states what it returns.

Plans, briefly:

* counts are a filter and a global aggregate: partial counts per task, one
  tiny final stage;
* per-zone sums aggregate trips per zone id first and join the lookup only
  to that small result (see :mod:`tripkit.operators.joins`);
* top-k keeps ``limit`` next to ``orderBy`` so the planner takes the k
  largest per task instead of sorting everything;
* per-trip listings join the lookup as a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.functions.sums import as_fixed, exact_sum
from tripkit.functions.timefns import in_time_range, in_year, on_date
from tripkit.operators.conform import conformed_trips
from tripkit.operators.joins import join_zone
from tripkit.plans.sql_fragments import ZONES_AS_LOADED_SQL, conformed_sql, exact_sum_sql
from tripkit.sources import tables
from tripkit.sources.zones import zones_from_table

# Default parameters of the questions.
MONTH_WINDOW = ("2025-11-01", "2025-12-01")
SHORT_TRIP_MILES = 1.0
DISTANCE_CAP = 100.0
TOP_K = 5
REVENUE_DAY = "2025-11-18"
TIPS_PICKUP_ZONE = 74
COUNT_YEAR = 2020


def count_as(df: DataFrame, name: str = "trips") -> DataFrame:
    """One row holding the number of rows of ``df`` (0 when empty)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def short_trip_count(
    trips: DataFrame, start=MONTH_WINDOW[0], end=MONTH_WINDOW[1], max_distance: float = SHORT_TRIP_MILES
) -> DataFrame:
    """Trips picked up in ``[start, end)`` with a distance of at most ``max_distance``."""
    return count_as(
        trips.where(in_time_range(F.col("pickup_ts"), start, end) & (F.col("trip_distance") <= max_distance))
    )


def top_distance_days(trips: DataFrame, cap: float = DISTANCE_CAP, k: int = TOP_K) -> DataFrame:
    """The ``k`` pickup dates with the largest summed distance of trips below ``cap``.

    NULL pickups form one date group. Ties on the k-th place are broken by
    the earlier date.
    """
    return (
        trips.where(F.col("trip_distance") < cap)
        .groupBy(F.to_date("pickup_ts").alias("pickup_date"))
        .agg(exact_sum(F.col("trip_distance")).alias("total_distance"))
        .orderBy(F.desc_nulls_first("total_distance"), F.asc_nulls_first("pickup_date"))
        .limit(k)
    )


def pickup_zone_revenue(trips: DataFrame, zones: DataFrame, day=REVENUE_DAY) -> DataFrame:
    """Summed ``total_amount`` per pickup zone for trips picked up on ``day``.

    Ordered by the sum, largest first with NULL sums ahead. Trips with a
    NULL or unlisted pickup id drop out; an id listed twice counts twice.
    """
    per_id = (
        trips.where(on_date(F.col("pickup_ts"), day))
        .groupBy("pu_location_id")
        .agg(F.sum(as_fixed(F.col("total_amount"))).alias("_sum"))
    )
    named = join_zone(per_id, zones, "pu_location_id", {"Zone": "zone"})
    return (
        named.groupBy("pu_location_id", "zone")
        .agg(F.sum("_sum").cast("double").alias("total_amount"))
        .orderBy(F.desc_nulls_first("total_amount"), "pu_location_id", F.asc_nulls_first("zone"))
    )


def tips_by_dropoff_zone(
    trips: DataFrame, zones: DataFrame, start=MONTH_WINDOW[0], end=MONTH_WINDOW[1], pickup_id: int = TIPS_PICKUP_ZONE
) -> DataFrame:
    """Every trip from one pickup zone in a window, with its drop-off zone and tip.

    Both ids must be listed in the lookup; the largest tip comes first,
    NULL tips ahead of all.
    """
    picked = trips.where(
        in_time_range(F.col("pickup_ts"), start, end) & (F.col("pu_location_id") == pickup_id)
    ).select("pu_location_id", "do_location_id", "tip_amount")
    from_listed = join_zone(picked, zones.where(F.col("LocationID") == pickup_id), "pu_location_id")
    named = join_zone(from_listed, zones, "do_location_id", {"Zone": "zone"})
    return named.select("pu_location_id", "do_location_id", "zone", "tip_amount").orderBy(
        F.desc_nulls_first("tip_amount"), "do_location_id", F.asc_nulls_first("zone")
    )


def year_count(trips: DataFrame, year: int = COUNT_YEAR) -> DataFrame:
    """Trips picked up in one calendar year, whatever month file they came in."""
    return count_as(trips.where(in_year(F.col("pickup_ts"), year)))


def zero_fare_count(trips: DataFrame, fare_column: str = "fare_amount") -> DataFrame:
    """Trips whose fare is exactly zero (0.0 and -0.0 both count)."""
    return count_as(trips.where(F.col(fare_column) == 0))


# --- runs over a folder of tables -------------------------------------------


def _green(spark: SparkSession, folder: str) -> DataFrame:
    return conformed_trips(tables.green_trips(spark, folder), "green")


def _zones(spark: SparkSession, folder: str) -> DataFrame:
    return zones_from_table(tables.taxi_zones(spark, folder))


def run_short_trip_count(spark: SparkSession, folder: str) -> DataFrame:
    return short_trip_count(_green(spark, folder))


def run_top_distance_days(spark: SparkSession, folder: str) -> DataFrame:
    return top_distance_days(_green(spark, folder))


def run_pickup_zone_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return pickup_zone_revenue(_green(spark, folder), _zones(spark, folder))


def run_tips_by_dropoff_zone(spark: SparkSession, folder: str) -> DataFrame:
    return tips_by_dropoff_zone(_green(spark, folder), _zones(spark, folder))


def run_green_year_count(spark: SparkSession, folder: str) -> DataFrame:
    return year_count(_green(spark, folder))


# --- result SQL --------------------------------------------------------------

SHORT_TRIP_COUNT_SQL = """
SELECT COUNT(*) AS trips FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2025-11-01 00:00:00'
  AND lpep_pickup_datetime < TIMESTAMP '2025-12-01 00:00:00'
  AND trip_distance <= 1
"""

TOP_DISTANCE_DAYS_SQL = f"""
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date,
       {exact_sum_sql('trip_distance')} AS total_distance
FROM green_trips WHERE trip_distance < 100
GROUP BY 1 ORDER BY 2 DESC NULLS FIRST, 1 ASC NULLS FIRST LIMIT 5
"""

PICKUP_ZONE_REVENUE_SQL = f"""
WITH zones AS ({ZONES_AS_LOADED_SQL}), trips AS ({conformed_sql('green')})
SELECT t.pu_location_id, z.Zone AS zone, {exact_sum_sql('t.total_amount')} AS total_amount
FROM trips t JOIN zones z ON t.pu_location_id = z.LocationID
WHERE CAST(t.pickup_ts AS DATE) = DATE '2025-11-18'
GROUP BY 1, 2 ORDER BY 3 DESC NULLS FIRST, 1, 2 NULLS FIRST
"""

TIPS_BY_DROPOFF_ZONE_SQL = f"""
WITH zones AS ({ZONES_AS_LOADED_SQL}), trips AS ({conformed_sql('green')})
SELECT t.pu_location_id, t.do_location_id, z2.Zone AS zone, t.tip_amount
FROM trips t
JOIN zones z ON t.pu_location_id = z.LocationID
JOIN zones z2 ON t.do_location_id = z2.LocationID
WHERE t.pickup_ts >= TIMESTAMP '2025-11-01 00:00:00' AND t.pickup_ts < TIMESTAMP '2025-12-01 00:00:00'
  AND t.pu_location_id = 74
ORDER BY 4 DESC NULLS FIRST, 2, 3 NULLS FIRST
"""

GREEN_YEAR_COUNT_SQL = """
SELECT COUNT(*) AS trips FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2020-01-01 00:00:00'
  AND lpep_pickup_datetime < TIMESTAMP '2021-01-01 00:00:00'
"""

"""What trips tell over time: taxis under way, failing feeds, and refunds with the charges they cancel."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripkit.functions.casting import nan_to_null
from tripkit.operators.conform import conformed_union
from tripkit.plans.sql_fragments import conformed_sql
from tripkit.schemas import FILE_MONTH
from tripkit.sources import tables


def taxis_under_way(trips: DataFrame) -> DataFrame:
    """Per pickup zone, the trips under way between any two moments at which their number changes.

    Trips are reduced to one change per zone and second. Sums run within each zone and day,
    which has 86,400 seconds at most, and each day starts from the sum of the days before;
    so no task holds a busy zone as a whole.
    """
    valid = trips.where("pickup_ts < dropoff_ts")
    moves = F.explode(F.array(
        F.struct(F.col("pickup_ts").alias("from_ts"), F.lit(1).alias("change")),
        F.struct(F.col("dropoff_ts").alias("from_ts"), F.lit(-1).alias("change")),
    )).alias("move")
    changes = valid.select("pu_location_id", moves).groupBy("pu_location_id", "move.from_ts").agg(F.sum("move.change").alias("change"))
    changes = changes.where("change <> 0").withColumn("day", F.to_date("from_ts"))
    days = changes.groupBy("pu_location_id", "day").agg(F.sum("change").alias("total"), F.min("from_ts").alias("first_ts"))
    by_zone = Window.partitionBy("pu_location_id").orderBy("day")
    days = days.select(
        F.col("pu_location_id").alias("zone"), F.col("day").alias("of_day"), F.lead("first_ts").over(by_zone).alias("next_day_ts"),
        (F.sum("total").over(by_zone) - F.col("total")).alias("before"),
    )
    rows = changes.join(days, changes["pu_location_id"].eqNullSafe(days["zone"]) & (changes["day"] == days["of_day"]))
    by_day = Window.partitionBy("pu_location_id", "day").orderBy("from_ts")
    return rows.select(
        "pu_location_id", "from_ts", F.coalesce(F.lead("from_ts").over(by_day), "next_day_ts").alias("to_ts"),
        (F.col("before") + F.sum("change").over(by_day)).alias("under_way"),
    )


def run_taxis_under_way(spark: SparkSession, folder: str) -> DataFrame:
    return taxis_under_way(conformed_union(tables.yellow_trips(spark, folder), tables.green_trips(spark, folder)))


#: A day's usual count is the median of so many days before and after it, on the same weekday.
NEAR_DAYS = 28


def feed_outages(trips: DataFrame) -> DataFrame:
    """Days on which a vendor sent far fewer or far more trips than on the same weekdays around them.

    Only counts per service, vendor and day are compared. Days without trips count 0 if they
    lie in a calendar month of which the service has a file.
    """
    counts = trips.groupBy("service", "vendor_id", F.to_date("pickup_ts").alias("pickup_date")).agg(F.count("*").alias("trips"))
    first = F.to_date(F.concat(FILE_MONTH, F.lit("-01")))
    months = trips.select("service", FILE_MONTH).distinct()
    days = months.select("service", F.explode(F.sequence(first, F.last_day(first))).alias("pickup_date"))
    series = trips.select("service", "vendor_id").distinct().join(days, "service").select(
        "service", "vendor_id", "pickup_date", F.lit(0).cast("long").alias("trips"))
    covered = days.select("service", "pickup_date")
    filled = counts.join(covered, ["service", "pickup_date"], "left_semi").unionByName(series)
    daily = filled.groupBy("service", "vendor_id", "pickup_date").agg(F.sum("trips").alias("trips"))

    number = F.datediff("pickup_date", F.lit("1970-01-01"))
    daily = daily.withColumn("day", number)
    around = Window.partitionBy("service", "vendor_id", F.col("day") % 7).orderBy("day")
    others = F.concat(
        F.collect_list("trips").over(around.rangeBetween(-NEAR_DAYS, -1)), F.collect_list("trips").over(around.rangeBetween(1, NEAR_DAYS))
    )
    ordered = daily.withColumn("near", F.sort_array(others)).where("size(near) > 0")
    usual = F.expr("(near[(size(near) - 1) DIV 2] + near[size(near) DIV 2]) / 2D").alias("usual_trips")
    compared = ordered.select("service", "vendor_id", "pickup_date", "trips", usual)
    kind = F.when(F.col("trips") * 2 < F.col("usual_trips"), "gap").when(F.col("trips") > 2 * F.col("usual_trips"), "spike")
    return compared.where("abs(trips - usual_trips) > 4 * sqrt(usual_trips + 1)").withColumn("kind", kind).where("kind IS NOT NULL")


def run_feed_outages(spark: SparkSession, folder: str) -> DataFrame:
    yellow = [tables.yellow_trips(spark, folder), tables.read_table(spark, folder, tables.YELLOW_TRIPS_2025)]
    narrow = [df.select(F.lit("yellow").alias("service"), *_counted("tpep")) for df in yellow]
    narrow.append(tables.green_trips(spark, folder).select(F.lit("green").alias("service"), *_counted("lpep")))
    return feed_outages(reduce(DataFrame.unionByName, narrow))


def _counted(prefix: str) -> list[Column]:
    return [F.col("VendorID").cast("long").alias("vendor_id"), F.col(f"{prefix}_pickup_datetime").alias("pickup_ts"), F.col(FILE_MONTH)]


TRIP = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "trip_distance"]


def refund_matches(trips: DataFrame) -> DataFrame:
    """Refunds of the same trip and amount, with the charges that they cancel and the money kept.

    One aggregation over all month files; no refund is joined with a charge.
    """
    total = nan_to_null(F.col("total_amount"))
    amounts = trips.where(total != 0).groupBy(*TRIP, F.abs(total).alias("amount")).agg(
        F.count_if(total > 0).alias("charges"), F.count_if(total < 0).alias("refunds")
    )
    kept = (F.col("amount").cast("decimal(20,2)") * (F.col("charges") - F.col("refunds"))).cast("double")
    return amounts.where("refunds > 0").withColumn("kept_amount", kept)


def run_refund_matches(spark: SparkSession, folder: str) -> DataFrame:
    months = [tables.yellow_trips(spark, folder), tables.read_table(spark, folder, tables.YELLOW_TRIPS_2025)]
    ids = {c: F.col(c).cast("long") for c in ("VendorID", "PULocationID", "DOLocationID")}
    return refund_matches(reduce(DataFrame.unionByName, [m.withColumns(ids).select(*TRIP, "total_amount") for m in months]))


TAXIS_UNDER_WAY_SQL = f"""
WITH trips AS (SELECT * FROM ({conformed_sql('yellow')} UNION ALL {conformed_sql('green')}) WHERE pickup_ts < dropoff_ts),
changes AS (
  SELECT pu_location_id, ts, SUM(change) AS change
  FROM (SELECT pu_location_id, pickup_ts AS ts, 1 AS change FROM trips UNION ALL SELECT pu_location_id, dropoff_ts, -1 FROM trips)
  GROUP BY ALL HAVING SUM(change) <> 0
)
SELECT pu_location_id, ts AS from_ts, LEAD(ts) OVER w AS to_ts, CAST(SUM(change) OVER w AS BIGINT) AS under_way
FROM changes WINDOW w AS (PARTITION BY pu_location_id ORDER BY ts)
"""

_ALL_FEEDS_SQL = """
SELECT 'yellow' AS service, VendorID AS vendor_id, tpep_pickup_datetime AS ts, file_month FROM yellow_trips
UNION ALL SELECT 'yellow', VendorID, tpep_pickup_datetime, file_month FROM yellow_trips_2025
UNION ALL SELECT 'green', VendorID, lpep_pickup_datetime, file_month FROM green_trips
"""

FEED_OUTAGES_SQL = f"""
WITH feeds AS ({_ALL_FEEDS_SQL}),
days AS (
  SELECT service, CAST(unnest(generate_series(d, last_day(d), INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT DISTINCT service, CAST(file_month || '-01' AS DATE) AS d FROM feeds)
),
daily AS (
  SELECT s.service, s.vendor_id, day, COUNT(f.ts) AS trips
  FROM (SELECT DISTINCT service, vendor_id FROM feeds) s JOIN days USING (service)
  LEFT JOIN feeds f ON f.service = s.service AND f.vendor_id IS NOT DISTINCT FROM s.vendor_id AND CAST(f.ts AS DATE) = day
  GROUP BY ALL
),
compared AS (
  SELECT a.service, a.vendor_id, a.day, a.trips, median(b.trips) AS usual
  FROM daily a JOIN daily b ON a.service = b.service AND a.vendor_id IS NOT DISTINCT FROM b.vendor_id
   AND abs(a.day - b.day) IN (7, 14, 21, 28)
  GROUP BY ALL
)
SELECT service, vendor_id, day AS pickup_date, trips, CAST(usual AS DOUBLE) AS usual_trips, CASE WHEN trips < usual THEN 'gap' ELSE 'spike' END AS kind
FROM compared WHERE abs(trips - usual) > 4 * sqrt(usual + 1) AND (trips * 2 < usual OR trips > usual * 2)
"""

REFUND_MATCHES_SQL = f"""
WITH trips AS (
  SELECT {', '.join(TRIP)}, total_amount FROM yellow_trips UNION ALL SELECT {', '.join(TRIP)}, total_amount FROM yellow_trips_2025
)
SELECT {', '.join(TRIP)}, abs(total_amount) AS amount, COUNT(*) FILTER (total_amount > 0) AS charges,
       COUNT(*) FILTER (total_amount < 0) AS refunds,
       -CAST(SUM(CASE WHEN total_amount < 0 THEN 1 ELSE -1 END * CAST(abs(total_amount) AS DECIMAL(18,2))) AS DOUBLE) AS kept_amount
FROM trips WHERE total_amount <> 0 AND NOT isnan(total_amount) GROUP BY ALL HAVING refunds > 0
"""

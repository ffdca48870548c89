"""Usual fares, learned from past trips, to show where a meter ran wrong.

The model is a table of medians. Trips are put into cells of alike distance, duration and
rate code; a trip's estimate is the median fare of its cell, or of a wider one where too few
trips taught the narrow one. Fares are counted in steps of ten cents first, so a median
needs no sorted list of all trips of a cell and a busy cell is no hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripkit.schemas import FILE_MONTH
from tripkit.session import stored
from tripkit.sources import tables

SCORED_MONTH = "2024-06"

#: Narrowest first: the columns that name a cell at each level.
LEVELS = (("distance_step", "minutes_step", "rate"), ("distance_step", "minutes_step"), ("distance_step",), ("minutes_step",), ())

#: Trips that must have taught a cell before it is used. The last level is always used.
LEAST_TRIPS = 20

SCORED = ["VendorID", "tpep_pickup_datetime", "PULocationID", "DOLocationID", "trip_distance", "fare_amount"]


def _step(value: Column, width: float, least: float, most: float) -> Column:
    """Steps on a logarithmic scale, each ``width`` wider than the last; null outside the range of use."""
    return F.when((value >= least) & (value <= most), F.floor(F.log(value / least) / F.log(F.lit(1 + width))))


def _cells(trips: DataFrame) -> DataFrame:
    """The trips with the columns that name their cells. No amount and no payment type takes part."""
    minutes = F.timestamp_diff("SECOND", "tpep_pickup_datetime", "tpep_dropoff_datetime") / 60
    return trips.withColumns({
        "distance_step": _step(F.col("trip_distance"), 0.06, 0.05, 200),
        "minutes_step": _step(minutes, 0.15, 0.5, 600),
        "rate": F.coalesce(F.col("RatecodeID").cast("double"), F.lit(0.0)),
    })


def learn_fares(trips: DataFrame, least_trips: int = LEAST_TRIPS) -> DataFrame:
    """The median fare of every cell at every level: ``level``, the cell's columns and ``usual``.

    Rows without a fare, and refunds, teach nothing. Without any rows the model is empty.
    """
    names = LEVELS[0]
    fare = F.floor(F.col("fare_amount") * 10)
    taught = _cells(trips).where("fare_amount > 0 AND fare_amount < 100000 AND NOT isnan(fare_amount)")
    counts = stored(taught.groupBy(*names, fare.alias("fare")).agg(F.count("*").alias("trips")), "fare-counts")
    models = []
    for level, cell in enumerate(LEVELS):
        known = counts.where(" AND ".join(f"{c} IS NOT NULL" for c in cell) or "true")
        summed = known.groupBy(*cell, "fare").agg(F.sum("trips").alias("trips"))
        below = Window.partitionBy(*cell).orderBy("fare")
        ranked = summed.select(*cell, "fare", F.sum("trips").over(below).alias("up_to"), F.sum("trips").over(Window.partitionBy(*cell)).alias("all"))
        middle = ranked.where("up_to * 2 >= all").groupBy(*cell).agg(((F.min("fare") + 0.5) / 10).alias("usual"), F.max("all").alias("all"))
        used = middle.where(F.col("all") >= (least_trips if cell else 1))
        absent = [F.lit(None).cast(counts.schema[c].dataType).alias(c) for c in names if c not in cell]
        models.append(used.select(F.lit(level).alias("level"), *cell, *absent, "usual").select("level", *names, "usual"))
    model = models[0]
    for wider in models[1:]:
        model = model.unionByName(wider)
    return stored(model, "usual-fares")


def estimate_fares(trips: DataFrame, model: DataFrame) -> DataFrame:
    """The trips with ``estimated_fare``: the usual fare of the narrowest cell that the model knows.

    Every row gets a finite estimate, whatever is missing in it; it is 0 if the model is
    empty. Rows that agree in time, distance and rate code have the same estimate.
    """
    rows, columns = _cells(trips), trips.columns
    for level, cell in enumerate(LEVELS):
        known = model.where(F.col("level") == level).select(*cell, F.col("usual").alias(f"usual_{level}"))
        if cell:
            rows = rows.join(known, list(cell), "left")
        else:
            overall = known.first()
            rows = rows.withColumn(f"usual_{level}", F.lit(overall[0] if overall else 0.0))
    return rows.select(*columns, F.coalesce(*(f"usual_{level}" for level in range(len(LEVELS)))).alias("estimated_fare"))


def run_fare_estimates(spark: SparkSession, folder: str, month: str = SCORED_MONTH) -> DataFrame:
    """Every trip of one month file beside the fare that the earlier files make usual."""
    trips = tables.yellow_trips(spark, folder)
    model = learn_fares(trips.where(F.col(FILE_MONTH) < month))
    return estimate_fares(trips.where(F.col(FILE_MONTH) == month), model).select(*SCORED, "estimated_fare")

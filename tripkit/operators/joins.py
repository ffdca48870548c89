"""Joining trips to the zone lookup.

The lookup is a dimension of a few hundred rows, but nothing guarantees its
size, so the planner chooses the join by its bytes: a broadcast while it is
small, else a shuffle join with adaptive skew handling for hot zone ids.

Reports that aggregate trips per zone aggregate *before* joining: trips are
first reduced to one row per zone id (with map-side partial aggregation, so
a zone holding a large share of the trips costs one row per task), and only
that small result meets the lookup. The join then never sees trip rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def zone_side(zones: DataFrame, key: str, columns: dict[str, str] | None = None) -> DataFrame:
    """The lookup reduced to its id (renamed ``key``) and renamed columns."""
    cols = [F.col("LocationID").cast("bigint").alias(key)]
    cols += [F.col(src).alias(dst) for src, dst in (columns or {}).items()]
    return zones.select(*cols)


def join_zone(
    trips: DataFrame,
    zones: DataFrame,
    trip_key: str,
    columns: dict[str, str] | None = None,
) -> DataFrame:
    """Inner join of ``trips`` to the lookup on ``trips[trip_key] = LocationID``.

    Trips whose id is NULL or unlisted drop out; an id listed twice joins
    once per listing. ``columns`` maps lookup columns to output names.
    """
    key = f"__zone_{trip_key}"
    side = zone_side(zones, key, columns)
    joined = trips.join(side, trips[trip_key] == side[key], "inner")
    return joined.drop(key)


def zone_id_flags(zones: DataFrame, key: str, flag: str) -> DataFrame:
    """Distinct lookup ids with a constant flag, for counting unmatched trips."""
    return zone_side(zones, key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))


def flag_listed(trips: DataFrame, zones: DataFrame, trip_key: str, flag: str) -> DataFrame:
    """Left join that adds ``flag`` = true when ``trips[trip_key]`` is a listed id.

    The lookup ids are made distinct first, so the join never repeats a trip.
    """
    key = f"__listed_{trip_key}"
    side = zone_id_flags(zones, key, flag)
    return trips.join(side, trips[trip_key] == side[key], "left").drop(key)


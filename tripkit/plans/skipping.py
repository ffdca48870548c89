"""A table layout in which a filter on either zone or on the pickup time alone skips most files.

Sorting by one column helps only filters on that column. Here each row gets a place on a
curve that winds through all three: the columns are cut into steps of equal size, and the bits
of the three step numbers take turns. Files hold neighbouring stretches of the curve, so each
file covers a small part of every column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.session import scratch_path
from tripkit.sources import tables

LAYOUT_COLUMNS = {"pu": "PULocationID", "do": "DOLocationID", "pickup": "tpep_pickup_datetime"}

#: Each column is cut into two to the power of so many steps.
STEP_BITS = 5


def _order(column: str, kind: str) -> Column:
    """The column as a number that orders its values."""
    return F.unix_micros(F.col(column).cast("timestamp")) if kind.startswith("timestamp") else F.col(column).cast("long")


def curve_place(rows: DataFrame, columns: list[str], bits: int = STEP_BITS) -> Column:
    """Each row's place on the curve; missing values count as smallest.

    Steps come from approximate quantiles, so a value that a tenth of all rows hold fills
    steps of its own instead of stretching those of others.
    """
    kinds = dict(rows.dtypes)
    shares = [k / (1 << bits) for k in range(1, 1 << bits)]
    cuts = rows.select(*(F.percentile_approx(_order(c, kinds[c]), shares, 1000).alias(c) for c in columns)).first()
    place = F.lit(0).cast("long")
    for k, column in enumerate(columns):
        limits = sorted(set(cuts[column] or []))
        known = F.array(*map(F.lit, limits)) if limits else F.expr("CAST(array() AS array<bigint>)")
        step = F.coalesce(F.size(F.filter(known, lambda cut: cut < _order(column, kinds[column]))), F.lit(0))
        for bit in range(bits):
            place = place.bitwiseOR(F.shiftleft(F.shiftright(step, bit).bitwiseAND(1).cast("long"), bit * len(columns) + k))
    return place


def write_skipping_layout(rows: DataFrame, target: str, columns: list[str], files: int = 128) -> None:
    """Replace the table at ``target`` with ``rows`` in at most ``files`` files along the curve.

    Rows at one place are dealt by their other values where they are too many for a file.
    """
    placed = rows.withColumn("_place", curve_place(rows, columns))
    placed.repartitionByRange(files, "_place", *columns).drop("_place").write.mode("overwrite").parquet(target)


def file_ranges(table: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Rows, smallest and largest values of every stored file; ``columns`` gives each column's short name."""
    ends = [end for name, c in columns.items() for end in (F.min(c).alias(f"{name}_min"), F.max(c).alias(f"{name}_max"))]
    return table.groupBy(F.col("_metadata.file_name").alias("file")).agg(F.count("*").alias("rows"), *ends)


def run_zone_time_layout(spark: SparkSession, folder: str) -> DataFrame:
    """The files of the yellow trips, stored for filters on either zone or the pickup time."""
    target = scratch_path(spark, "zone-time-layout")
    write_skipping_layout(tables.yellow_trips(spark, folder), target, list(LAYOUT_COLUMNS.values()))
    return file_ranges(spark.read.parquet(target), LAYOUT_COLUMNS)

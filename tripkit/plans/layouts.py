"""Table layouts over landed monthly trip files, and the queries that compare them.

Three layouts hold the same trips:

* an **external** table registered over the monthly Parquet files in place
  (nothing copied; dropping it leaves the files);
* a **plain** stored copy, unpartitioned;
* a **partitioned** stored copy with one partition per drop-off date and the
  rows of each partition clustered by vendor.

The partitioned copy is written through a rebalance on the drop-off date:
a date's rows go to one write task, which sorts them by vendor, so a date's
folder holds one file ordered by vendor, whose row groups carry tight vendor
statistics for readers to skip on. Adaptive execution sizes the write tasks
from the real shuffle sizes: a date holding a large share of all trips is
split over several tasks (each file still sorted by vendor) and small dates
share a task, so no task writes an outsized file, and no sampling pass
reads the input before the write.

Filters on the drop-off date go to the partition column, so the planner
reads only the folders in range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.functions.timefns import date_between

# Default names and parameters.
EXTERNAL_PATTERN = "yellow_tripdata_2024-*"
DROPOFF_RANGE = ("2024-03-01", "2024-03-15")
LOCATION_COLUMNS = ("PULocationID", "DOLocationID")


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _quote_text(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_external_table(spark: SparkSession, name: str, location: str, file_format: str = "parquet") -> DataFrame:
    """Register (or re-register) a table over files in place, copying nothing.

    ``location`` may be a glob such as ``<folder>/yellow_tripdata_2024-*``.
    An earlier *external* definition of the name is replaced; a managed
    table of that name is refused, since dropping it would delete its data.
    """
    if spark.catalog.tableExists(name):
        table_type = spark.catalog.getTable(name).tableType
        if table_type == "MANAGED":
            raise ValueError(f"{name} is a managed table; refusing to replace it with an external one")
        spark.sql(f"DROP TABLE {_quote_identifier(name)}")
    spark.sql(
        f"CREATE TABLE {_quote_identifier(name)} USING {file_format} "
        f"OPTIONS (path {_quote_text(location)})"
    )
    return spark.table(name)


def refresh_table(spark: SparkSession, name: str) -> DataFrame:
    """Re-list a table's files so that files added since registration are read."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def month_of_path(path: Column) -> Column:
    """The 'yyyy-MM' in a monthly file's name, such as ``..._tripdata_2024-06...``."""
    return F.regexp_extract(path, r"_tripdata_([0-9]{4}-[0-9]{2})", 1)


def rows_per_month_file(table: DataFrame) -> DataFrame:
    """Row count per monthly file of a file-backed table, by the month in its name."""
    return table.groupBy(month_of_path(F.col("_metadata.file_path")).alias("file_month")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def _save(df: DataFrame, name: str, location: str | None, partition_by: str | None = None, max_records_per_file: int | None = None) -> None:
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)


def create_plain_table(spark: SparkSession, source: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """Create or replace an unpartitioned stored copy of ``source``.

    The target must not be the table ``source`` reads; replacing removes
    its previous contents.
    """
    _save(source, name, location)
    return spark.table(name)


def with_dropoff_date(source: DataFrame, timestamp: str = "tpep_dropoff_datetime", date_column: str = "dropoff_date") -> DataFrame:
    """``source`` plus the wall-clock calendar date of its drop-off time."""
    return source.withColumn(date_column, F.to_date(F.col(timestamp)))


def clustered_by_date(
    source: DataFrame,
    timestamp: str = "tpep_dropoff_datetime",
    cluster_by: str = "VendorID",
    date_column: str = "dropoff_date",
) -> DataFrame:
    """Rows laid out for a date-partitioned write, clustered by ``cluster_by``.

    The rebalance keeps each date in as few tasks as its size allows; with
    adaptive execution off it falls back to a plain hash repartition on the
    date.
    """
    dated = with_dropoff_date(source, timestamp, date_column)
    return dated.hint("rebalance", date_column).sortWithinPartitions(date_column, cluster_by)


def create_partitioned_table(
    spark: SparkSession,
    source: DataFrame,
    name: str,
    location: str | None = None,
    timestamp: str = "tpep_dropoff_datetime",
    cluster_by: str = "VendorID",
    date_column: str = "dropoff_date",
    max_records_per_file: int | None = None,
) -> DataFrame:
    """Create or replace a copy partitioned by drop-off date and clustered by vendor.

    A trip that ends after midnight belongs to its drop-off date; a NULL
    drop-off time gives the NULL date partition.
    """
    laid_out = clustered_by_date(source, timestamp, cluster_by, date_column)
    _save(laid_out, name, location, partition_by=date_column, max_records_per_file=max_records_per_file)
    return spark.table(name)


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def vendors_in_date_range(
    spark: SparkSession,
    name: str,
    first=DROPOFF_RANGE[0],
    last=DROPOFF_RANGE[1],
    timestamp: str = "tpep_dropoff_datetime",
    date_column: str = "dropoff_date",
) -> DataFrame:
    """Distinct vendors among trips dropped off between two dates, both included.

    On a table partitioned by ``date_column`` the filter is on the
    partition column, so only the partitions in range are read; on any
    other table it is on the date of the drop-off time.
    """
    table = spark.table(name)
    if date_column in partition_columns(spark, name):
        in_range = date_between(F.col(date_column), first, last)
    else:
        in_range = date_between(F.to_date(F.col(timestamp)), first, last)
    return table.where(in_range).select("VendorID").distinct()


def count_rows(table: DataFrame) -> DataFrame:
    """One row, ``rows``: the number of rows, repeats counted."""
    return table.agg(F.count(F.lit(1)).alias("rows"))


def distinct_values(table: DataFrame, column: str) -> DataFrame:
    """The distinct values of one column, NULL included. Not a count."""
    return table.select(column).distinct()


def project(table: DataFrame, columns=LOCATION_COLUMNS) -> DataFrame:
    """The named columns of every row; only those columns are read."""
    return table.select(*columns)


def layout_agreement(layouts: dict[str, DataFrame], baseline: str = "external") -> DataFrame:
    """Row count per layout, and whether its rows equal the baseline's as a multiset.

    All layouts are tagged and grouped together on every column in one
    aggregate (NULL equal to NULL), giving each distinct row's count in each
    layout; a layout matches when every distinct row has the baseline's
    count. The comparison is exact, not a fingerprint.
    """
    names = list(layouts)
    columns = layouts[baseline].columns
    tagged = None
    for i, name in enumerate(names):
        part = layouts[name].select(*columns).withColumn("_layout", F.lit(i))
        tagged = part if tagged is None else tagged.unionByName(part)
    per_row = tagged.groupBy(*columns).agg(
        *[F.count(F.when(F.col("_layout") == i, 1)).alias(f"_n{i}") for i in range(len(names))]
    )
    base = names.index(baseline)
    totals = per_row.agg(
        *[F.sum(f"_n{i}").alias(f"_rows{i}") for i in range(len(names))],
        *[F.count(F.when(F.col(f"_n{i}") != F.col(f"_n{base}"), 1)).alias(f"_diff{i}") for i in range(len(names))],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("layout"),
                F.coalesce(F.col(f"_rows{i}"), F.lit(0)).cast("bigint").alias("rows"),
                (F.col(f"_diff{i}") == 0).alias("matches"),
            )
            for i, name in enumerate(names)
        ]
    )
    return totals.select(F.explode(entries).alias("_l")).select("_l.layout", "_l.rows", "_l.matches")

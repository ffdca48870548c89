"""Trip tables in a relational database over JDBC.

Loading replaces the database table with an empty one of the frame's
schema, then appends every partition in batches of ``batch_rows`` rows.
Each write task sends its partition in one database transaction when the
database supports them, so a task retried after an executor is lost does
not leave a partial copy behind. ``max_connections`` caps how many tasks
write at once, to protect the database.

Reading back splits the table on a numeric column into ``num_partitions``
ranges read in parallel, and asks for zone-less timestamps so wall-clock
values come back unchanged.

The JDBC driver of the target database must be on Spark's class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BATCH_ROWS = 100_000


def replace_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict | None = None,
    batch_rows: int = BATCH_ROWS,
    max_connections: int | None = None,
) -> None:
    """Replace ``table`` with an empty table of ``df``'s schema, then append ``df`` in batches."""
    props = dict(properties or {})
    df.limit(0).write.mode("overwrite").jdbc(url, table, properties=props)
    writer = df.write.mode("append").option("batchsize", batch_rows)
    if max_connections:
        writer = writer.option("numPartitions", max_connections)
    writer.jdbc(url, table, properties=props)


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read ``table``, split on ``partition_column`` when bounds are given."""
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    reader = spark.read
    if partition_column is not None:
        return reader.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    return reader.jdbc(url, table, properties=props)


def load_trips(
    spark: SparkSession,
    typed_trips: DataFrame,
    url: str,
    table: str = "yellow_taxi_data",
    properties: dict | None = None,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Replace the database table with typed trips, then read it back."""
    replace_table(typed_trips, url, table, properties, batch_rows)
    return read_table(spark, url, table, properties)

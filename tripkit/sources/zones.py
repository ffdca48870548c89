"""The zone lookup: reading it with fixed types and missing-value tokens.

The lookup is a small CSV. Every field that equals a missing-value token
(see :data:`tripkit.schemas.MISSING_VALUE_TOKENS`) becomes NULL; everything
else keeps its case, spaces and Unicode. ``LocationID`` is ``bigint``; all other
columns are text, also when every value looks like a number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tripkit.functions.casting import missing_token_to_null


def null_missing_tokens(df: DataFrame) -> DataFrame:
    """Replace whole-field missing-value tokens by NULL in every text column."""
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.select(
        *[missing_token_to_null(F.col(c)).alias(c) if c in text_cols else F.col(c) for c in df.columns]
    )


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a zone lookup CSV with a header, tokens to NULL, ``LocationID`` as bigint, the rest as text."""
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return zones_from_table(raw)


def zones_from_table(zones: DataFrame) -> DataFrame:
    """The zone lookup as the CSV reader would give it, from a typed table.

    Text columns get the missing-value rule; ``LocationID`` is bigint.
    """
    cleaned = null_missing_tokens(zones)
    return cleaned.withColumn("LocationID", F.col("LocationID").cast("bigint"))


def write_zone_table(zones: DataFrame, table: str, location: str | None = None) -> None:
    """Replace the zones table with the given rows (schema and contents)."""
    writer = zones.write.mode("overwrite").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(table)


def load_zones(spark: SparkSession, csv_path: str, table: str = "zones", location: str | None = None) -> DataFrame:
    """Load the zone lookup CSV and replace the zones table; returns the table."""
    write_zone_table(read_zone_csv(spark, csv_path), table, location)
    return spark.table(table)

"""Distinct counts and quartiles for any range of months, from small summaries kept per month.

A month file is read once, when it arrives. Its summary holds, for every numeric column, the
number of values and two sketches of bounded size that can be merged: one for the number of
different values, one for their order. A range of months merges the summaries in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from tripkit.schemas import FILE_MONTH
from tripkit.session import scratch_path
from tripkit.sources import tables

#: Accuracy of the sketches: distinct counts within about 2 %, ranks within about 0.5 %.
DISTINCT_BITS = 12
QUANTILE_K = 800


def summarize_months(trips: DataFrame, target: str, month_col: str = FILE_MONTH) -> None:
    """Store the summaries of the months in ``trips`` under ``target``, in place of those months' earlier ones."""
    numeric = [f for f in trips.schema.fields if isinstance(f.dataType, NumericType)]
    sketches = []
    for field in numeric:
        value = F.col(field.name).cast("double")
        if isinstance(field.dataType, (DoubleType, FloatType)):
            value = F.nanvl(value, F.lit(None).cast("double"))
        value = value + F.lit(0.0)  # one zero, not two
        sketches.append(F.struct(
            F.lit(field.name).alias("column_name"), F.count(value).alias("non_null"),
            F.hll_sketch_agg(value.cast("string"), DISTINCT_BITS).alias("distinct"),
            F.kll_sketch_agg_double(value, QUANTILE_K).alias("ranks"),
        ))
    summaries = trips.groupBy(month_col).agg(F.array(*sketches).alias("all")).select(month_col, F.inline("all"))
    writer = summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(month_col).parquet(target)


def range_summaries(spark: SparkSession, target: str, month_col: str = FILE_MONTH) -> DataFrame:
    """Every column over every range of stored months, both ends included, from the summaries alone.

    Distinct counts and quartiles are approximate; quartiles are NULL for columns without values.
    """
    stored = spark.read.parquet(target).withColumn(month_col, F.col(month_col).cast("string"))
    months = sorted(r[0] for r in stored.select(month_col).distinct().collect())
    known = F.array(*map(F.lit, months)) if months else F.expr("CAST(array() AS array<string>)")
    begun = stored.withColumn("first_month", F.explode(F.filter(known, lambda m: m <= F.col(month_col))))
    within = begun.withColumn("last_month", F.explode(F.filter(known, lambda m: m >= F.col(month_col))))
    merged = within.groupBy("first_month", "last_month", "column_name").agg(
        F.sum("non_null").alias("non_null"), F.hll_union_agg("distinct").alias("distinct"),
        F.kll_merge_agg_double(F.when(F.col("non_null") > 0, F.col("ranks"))).alias("ranks"),
    )
    quartiles = [
        F.when(F.col("non_null") > 0, F.kll_sketch_get_quantile_double("ranks", F.lit(share))).alias(name)
        for name, share in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))
    ]
    return merged.select("first_month", "last_month", "column_name", "non_null", F.hll_sketch_estimate("distinct").alias("distinct_values"), *quartiles)


def run_month_range_summaries(spark: SparkSession, folder: str) -> DataFrame:
    target = scratch_path(spark, "month-summaries")
    summarize_months(tables.yellow_trips(spark, folder), target)
    return range_summaries(spark, target)

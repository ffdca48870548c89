"""Land month files as a stream, each trip once although later files send it again.

The stream remembers a digest of every row of the last months, whether it was landed or
repeated. Landed rows and digests lie in partitions named by month and batch. A batch that was
cut off is done again under the same name and ignores what it left behind, so stopping at any
point changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tripkit.plans.layouts import month_of_path
from tripkit.schemas import FILE_MONTH
from tripkit.session import stored
from tripkit.streaming.landing import LANDING_BATCH, arriving_files

_SEEN = f"digest string, {FILE_MONTH} string, {LANDING_BATCH} bigint"


def row_digest(rows: DataFrame) -> Column:
    """A digest that two rows share only if every column is equal, null to null."""
    values = [
        (F.col(f.name) + F.lit(0.0) if isinstance(f.dataType, (DoubleType, FloatType)) else F.col(f.name)).alias(f.name) for f in rows.schema.fields
    ]
    return F.sha2(F.to_json(F.struct(*values)), 256)


def _seen(spark: SparkSession, folder: str, batch: int) -> DataFrame:
    """The digests that batches before this one left."""
    try:
        seen = spark.read.schema(_SEEN).parquet(f"{folder}/seen")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        seen = spark.createDataFrame([], _SEEN)
    return seen.where(F.col(LANDING_BATCH) < batch)


def _months_before(month: Column, n: int) -> Column:
    return F.date_format(F.add_months(F.to_date(F.concat(month, F.lit("-01"))), -n), "yyyy-MM")


def land_new_trips(files: DataFrame, batch: int, folder: str, months_back: int) -> None:
    """Land the rows of one batch of files that no file of their own or the months before holds."""
    spark = files.sparkSession
    parts = [spark.read.parquet(r["path"]).withColumn(FILE_MONTH, month_of_path(F.lit(r["path"]))) for r in files.collect()]
    if not parts:
        return
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    arrived = stored(rows.withColumn("digest", row_digest(rows.drop(FILE_MONTH))).dropDuplicates([FILE_MONTH, "digest"]), "arrived-trips")
    oldest = arrived.agg(_months_before(F.min(FILE_MONTH), months_back)).first()[0]
    # Digests of older months are not read again: the stream has forgotten them.
    known = _seen(spark, folder, batch).where(F.col(FILE_MONTH) >= oldest).select("digest", FILE_MONTH)
    own = arrived.select("digest", FILE_MONTH)
    blocked = known.unionByName(own).select("digest", F.explode(F.array(
        *(_months_before(F.col(FILE_MONTH), -n) for n in range(1, months_back + 1)))).alias(FILE_MONTH)).unionByName(known)
    new = arrived.join(blocked.distinct(), ["digest", FILE_MONTH], "left_anti").drop("digest")
    for name, table in (("trips", new), ("seen", own)):
        writer = table.withColumn(LANDING_BATCH, F.lit(batch).cast("long")).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(FILE_MONTH, LANDING_BATCH).parquet(f"{folder}/{name}")


def land_available_trips(spark: SparkSession, arrivals: str, folder: str, checkpoint: str, months_back: int = 2, files_per_batch: int | None = None) -> None:
    """Land every month file under ``arrivals`` that earlier runs have not taken, then stop.

    Files must arrive in month order. A trip counts as repeated if a file of its own month or of
    the ``months_back`` calendar months before holds an equal row.
    """
    query = (
        arriving_files(spark, arrivals, files_per_batch).writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda files, batch: land_new_trips(files, batch, folder, months_back)).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def new_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The landed trips, with the month of the file that landed each."""
    landed = spark.read.option("mergeSchema", "true").parquet(f"{folder}/trips").drop(LANDING_BATCH)
    return landed.withColumn(FILE_MONTH, F.col(FILE_MONTH).cast("string"))

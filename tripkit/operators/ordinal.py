"""Row ordinals: each row's 0-based position inside the file it was read from.

Spark reads a file in splits, one task per split, and keeps the rows of a
split in file order. The position of a row is therefore the number of rows
in the file's earlier splits plus its position inside its own split. The
per-split counts are one small aggregate (one row per split, so bounded by
the input size divided by the split size); a running sum over each file's
splits gives their offsets, which are joined back to the rows. No row is
moved to a single task and no window runs over the rows themselves.

Parquet readers expose each row's position in its file directly
(``_metadata.row_index``); for them no aggregate or join is needed at all.

The input must be the DataFrame a file reader returned, before any other
transformation, because the file and split of each row come from the
reader's hidden ``_metadata`` column.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _reader_row_index(read: DataFrame, name: str) -> DataFrame | None:
    """The reader's own per-file row index, when its format provides one."""
    try:
        return read.select(F.col("_metadata.row_index").cast("bigint").alias(name), *read.columns)
    except AnalysisException:
        return None


def with_file_row_index(read: DataFrame, name: str = "index") -> DataFrame:
    """``read`` with a leading column ``name``: each row's 0-based position in its file."""
    direct = _reader_row_index(read, name)
    if direct is not None:
        return direct
    columns = read.columns
    rows = read.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row_id"),
    )
    splits = rows.groupBy("_file", "_split").agg(
        F.count(F.lit(1)).alias("_split_rows"), F.min("_row_id").alias("_split_first")
    )
    earlier = Window.partitionBy("_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_split_rows").over(earlier), F.lit(0))).drop(
        "_split_rows"
    )
    indexed = rows.join(offsets, ["_file", "_split"], "inner")
    position = (F.col("_offset") + F.col("_row_id") - F.col("_split_first")).cast("bigint")
    return indexed.select(position.alias(name), *columns)

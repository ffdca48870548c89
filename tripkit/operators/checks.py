"""Data checks. Each returns its violations; zero rows means the check passed.

These are the uniqueness and not-null tests that the models declare, plus
whole-row duplicate detection. Aggregates combine map-side before the
shuffle, so a key holding a large share of the rows costs one partial row
per task. Duplicate detection first shuffles row hashes rather than rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tripkit.session import stored


def check_unique(df: DataFrame, columns: list[str] | str, count_name: str = "occurrences") -> DataFrame:
    """Non-NULL key values that occur more than once, with their row counts.

    Rows with a NULL in any key column are ignored, as a uniqueness test does.
    """
    cols = [columns] if isinstance(columns, str) else list(columns)
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    return (
        df.where(present)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Every row whose ``column`` is NULL (NaN is a value, not NULL)."""
    return df.where(F.col(column).isNull())


def row_hash(df: DataFrame) -> Column:
    """A 64-bit hash of every column of a row.

    Floating zeros are normalised first (-0.0 to 0.0), so rows that grouping
    treats as equal always hash alike; NULLs and NaNs hash consistently.
    """
    parts = []
    for f in df.schema.fields:
        c = F.col(f.name)
        parts.append(c + F.lit(0.0).cast(f.dataType) if isinstance(f.dataType, (DoubleType, FloatType)) else c)
    return F.xxhash64(*parts)


def duplicate_rows(df: DataFrame, count_name: str = "occurrences") -> DataFrame:
    """Each distinct row occurring more than once, with how often it occurs.

    Rows are equal when every column is equal, NULL equal to NULL. Two
    passes keep the shuffle small: the first shuffles only one 64-bit hash
    per row and keeps the hashes seen more than once (stored in the
    session's shared folder, so the planner knows their size); the second keeps the rows with such a hash
    and groups those on their real values. Hash collisions can only add
    candidates, so the result is exact. The first pass runs when this
    function is called.
    """
    repeated = stored(
        df.select(row_hash(df).alias("_row_hash"))
        .groupBy("_row_hash")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("_row_hash"),
        "repeated-hashes",
    )
    candidates = df.join(repeated, row_hash(df) == repeated["_row_hash"], "left_semi")
    return (
        candidates.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def passed(violations: DataFrame) -> bool:
    """True when a check returned no rows; reads at most one row."""
    return violations.limit(1).count() == 0

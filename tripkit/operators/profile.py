"""Column profiles: row count, and type and non-null count of every column.

The profile is one aggregate (optionally per group, such as per month file)
followed by an explode into one row per column, so a table of any width or
length is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def present(c: Column, is_floating: bool) -> Column:
    """True when a value is neither NULL nor, for floating types, NaN."""
    return c.isNotNull() & ~F.isnan(c) if is_floating else c.isNotNull()


def column_profile(df: DataFrame, group_by: str | None = None) -> DataFrame:
    """Per column: ``column_name``, ``data_type``, ``non_null`` and ``rows``.

    With ``group_by``, one profile per value of that column (which is then
    not profiled itself). ``data_type`` is Spark's simple type name.
    """
    fields = [f for f in df.schema.fields if f.name != group_by]
    counts = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(fields):
        is_floating = isinstance(f.dataType, (DoubleType, FloatType))
        counts.append(F.count(F.when(present(F.col(f.name), is_floating), 1)).alias(f"_nn{i}"))
    grouped = df.groupBy(group_by) if group_by else df.groupBy()
    stats = grouped.agg(*counts)
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_nn{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    keys = [group_by] if group_by else []
    return stats.select(*keys, F.explode(entries).alias("_c"), "rows").select(
        *keys, "_c.column_name", "_c.data_type", "_c.non_null", "rows"
    )

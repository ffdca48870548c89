"""One table over month files whose columns come, go, change their spelling and change their type.

Under the table's folder, ``rows`` keeps every month as its file has it, and ``columns`` keeps
the name and type of each column in each month. The table's schema follows from the latter,
so nothing is written again when a later month widens a type, and months can arrive in any order.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.functions.casting import quote
from tripkit.schemas import SOURCE_MONTH

_INTEGERS = ["tinyint", "smallint", "int", "bigint"]
_COLUMNS = f"position int, column_name string, data_type string, {SOURCE_MONTH} string"


class ColumnTypeError(TypeError):
    """A column has types in different months that no common type holds."""


def merged_type(name: str, types: set[str]) -> str:
    """The type that holds all of ``types``: the widest integer, or double for integers and doubles."""
    if len(types) == 1:
        return next(iter(types))
    if types <= set(_INTEGERS):
        return max(types, key=_INTEGERS.index)
    if types <= {*_INTEGERS, "double"}:
        return "double"
    raise ColumnTypeError(f"column {name}: no common type for {', '.join(sorted(types))}")


def merged_columns(months: dict[str, list[tuple[str, str]]]) -> dict[str, tuple[str, str]]:
    """The table's columns from the ``(name, type)`` lists of its months, by name in lower case.

    Names that differ only in case are one column, spelled as in the latest month that has
    it. Columns stand in the order of the earliest month, later ones behind.
    """
    types, spelled = defaultdict(set), {}
    for month in sorted(months):
        for name, kind in months[month]:
            types[name.lower()].add(kind)
            spelled[name.lower()] = name
    return {key: (name, merged_type(name, types[key])) for key, name in spelled.items()}


def column_types(spark: SparkSession, folder: str) -> DataFrame:
    """The report of every column's name and type in each month file of the table."""
    try:
        return spark.read.schema(_COLUMNS).parquet(f"{folder}/columns")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _COLUMNS)


def _known(spark: SparkSession, folder: str) -> dict[str, list[tuple[str, str]]]:
    months = defaultdict(list)
    for row in sorted(column_types(spark, folder).collect()):
        months[row[SOURCE_MONTH]].append((row["column_name"], row["data_type"]))
    return months


def add_months(spark: SparkSession, files: dict[str, str], folder: str) -> None:
    """Take month files (month: path) into the table under ``folder``.

    A month that arrives again replaces its own rows. If a column's type cannot be merged
    with that of other months, :class:`ColumnTypeError` names it and nothing is written.
    """
    opened = {month: spark.read.parquet(path) for month, path in files.items()}
    arriving = {month: rows.dtypes for month, rows in opened.items()}
    merged_columns({**_known(spark, folder), **arriving})
    for month, rows in opened.items():
        rows.write.mode("overwrite").parquet(f"{folder}/rows/{SOURCE_MONTH}={month}")
    told = [(k, name, kind, month) for month, columns in arriving.items() for k, (name, kind) in enumerate(columns)]
    report = spark.createDataFrame(told, _COLUMNS).repartition(SOURCE_MONTH)
    report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(SOURCE_MONTH).parquet(f"{folder}/columns")


def merged_table(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the table, ``source_month`` last; a column that a month's file lacks is NULL in its rows.

    Months with equal columns are read in one scan, so filters and column pruning reach the files.
    """
    months = _known(spark, folder)
    columns, alike = merged_columns(months), defaultdict(list)
    for month, own in months.items():
        alike[tuple(own)].append(f"{folder}/rows/{SOURCE_MONTH}={month}")
    parts = []
    for own, paths in alike.items():
        rows = spark.read.option("basePath", f"{folder}/rows").parquet(*paths)
        present = {name.lower(): quote(name) for name, _ in own}
        values = [F.expr(f"CAST({present.get(key, 'NULL')} AS {kind})").alias(name) for key, (name, kind) in columns.items()]
        parts.append(rows.select(*values, F.col(SOURCE_MONTH).cast("string").alias(SOURCE_MONTH)))
    return reduce(DataFrame.unionAll, parts)

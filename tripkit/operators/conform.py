"""Casting trip columns by name, and the conformed two-service trip table.

Columns are always matched by *name*, never by position: CSV files may carry
their columns in any order and monthly Parquet files may store a column as
long in one month and double in the next. Declared columns are typed under
the loader's rules (:mod:`tripkit.functions.casting`); undeclared columns
pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripkit.functions.casting import declared_sql, quote, readable_sql, sql_text
from tripkit.schemas import (
    CONFORMED_COLUMNS,
    CONFORMED_NAMES,
    DECLARED_TRIP_TYPES,
    DROPOFF_COLUMN,
    FILE_MONTH,
    PICKUP_COLUMN,
    timestamp_columns,
)


class MissingColumnError(ValueError):
    """A declared column is absent from the input."""


def declared_types(service: str) -> dict[str, str]:
    """The declared type of every typed column of one service's trips."""
    return {**DECLARED_TRIP_TYPES, **{c: "timestamp_ntz" for c in timestamp_columns(service)}}


def typed_columns(df: DataFrame, service: str, strict_time: bool) -> dict[str, str]:
    """SQL typing each declared column of ``df``, by column name.

    Raises :class:`MissingColumnError` naming any declared column the input lacks.
    """
    types = declared_types(service)
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in types if c not in present]
    if missing:
        raise MissingColumnError(f"declared column(s) missing from the input: {', '.join(missing)}")
    return {name: declared_sql(name, present[name], target, strict_time) for name, target in types.items()}


def conform_declared(
    df: DataFrame,
    service: str,
    strict_time: bool,
    column_order: list[str] | None = None,
) -> DataFrame:
    """Type the declared columns of a trip frame by name; keep the others.

    ``strict_time`` decides whether unreadable timestamp text fails the job
    (the CSV loader) or becomes NULL (the Parquet loader). A declared column
    missing from the input raises :class:`MissingColumnError` naming it.
    Output columns follow ``column_order`` (declared columns in that order,
    then the remaining input columns in input order), or the input order.
    The whole projection is one ``selectExpr``.
    """
    typed = typed_columns(df, service, strict_time)
    if column_order:
        leading = [c for c in column_order if c in df.columns]
        names = leading + [c for c in df.columns if c not in set(leading)]
    else:
        names = df.columns
    return df.selectExpr(*[f"{typed[c]} AS {quote(c)}" if c in typed else quote(c) for c in names])


def rejected_columns(df: DataFrame, service: str) -> str:
    """SQL for the names of a row's declared columns whose values cannot be read as their types."""
    present = {f.name: f.dataType for f in df.schema.fields}
    tests = {c: readable_sql(c, present[c], target) for c, target in declared_types(service).items() if c in present}
    named = [f"IF({test}, NULL, {sql_text(c)})" for c, test in tests.items() if test != "true"]
    return f"array_compact(array({', '.join(['CAST(NULL AS STRING)', *named])}))"


def conformed_trips(df: DataFrame, service: str, extra: dict[str, str] | None = None) -> DataFrame:
    """One service's trips under the shared names and types.

    Adds ``service``; keeps ``file_month`` when the input has it (NULL
    otherwise). Columns outside the shared set are not carried, except those
    that ``extra`` names, given as SQL over the input.
    """
    typed = typed_columns(df, service, strict_time=False)
    exprs = {
        "service": sql_text(service),
        "pickup_ts": typed[PICKUP_COLUMN[service]],
        "dropoff_ts": typed[DROPOFF_COLUMN[service]],
        FILE_MONTH: quote(FILE_MONTH) if FILE_MONTH in df.columns else "CAST(NULL AS STRING)",
    }
    for source, target in CONFORMED_NAMES.items():
        exprs[target] = typed[source]
    further = [f"{sql} AS {name}" for name, sql in (extra or {}).items()]
    return df.selectExpr(*[f"{exprs[c]} AS {c}" for c in CONFORMED_COLUMNS], *further)


def conformed_union(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Yellow and green trips together under the shared names; repeats kept."""
    return conformed_trips(yellow, "yellow").unionByName(conformed_trips(green, "green"))

"""Typing rules for raw trip fields, as Spark SQL expressions.

Each rule is written once as SQL expression text over a column, so a whole
projection of typed columns is built with a single ``selectExpr`` call, and
the same text backs the ``Column`` helpers. All of it runs inside the JVM
(whole-stage code generation); failing values raise through ``raise_error``
with the column's name in the message, so the job fails on the first such
row. No rule depends on the session time zone or the ANSI setting: every
cast that could fail is guarded or a ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tripkit.schemas import MISSING_VALUE_TOKENS

# Magnitude from which a number no longer fits a 64-bit integer (2^63).
_LONG_LIMIT = "9.223372036854775E18D"


def quote(name: str) -> str:
    """A column name as a quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """A Python string as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


_TOKENS = ", ".join(sql_text(t) for t in MISSING_VALUE_TOKENS)


def _fail_sql(column_name: str, problem: str, value: str) -> str:
    message = sql_text(f"column {column_name}: {problem}: ")
    return f"raise_error(concat({message}, coalesce(CAST({value} AS STRING), 'NULL')))"


def nan_to_null_sql(e: str) -> str:
    return f"nanvl({e}, CAST(NULL AS DOUBLE))"


def missing_token_sql(e: str) -> str:
    return f"(CASE WHEN {e} IN ({_TOKENS}) THEN CAST(NULL AS STRING) ELSE {e} END)"


def double_to_long_sql(e: str, column_name: str) -> str:
    """Integral doubles to bigint; NULL and NaN to NULL; a fraction fails."""
    v = nan_to_null_sql(f"CAST({e} AS DOUBLE)")
    bad = f"{v} IS NOT NULL AND ({v} % 1.0D <> 0 OR abs({v}) >= {_LONG_LIMIT})"
    return f"(CASE WHEN {bad} THEN {_fail_sql(column_name, 'value is not an integer', v)} ELSE CAST({v} AS BIGINT) END)"


def decimal_to_long_sql(e: str, column_name: str) -> str:
    bad = f"{e} IS NOT NULL AND ({e} % 1 <> 0 OR abs({e}) >= {_LONG_LIMIT})"
    return f"(CASE WHEN {bad} THEN {_fail_sql(column_name, 'value is not an integer', e)} ELSE CAST({e} AS BIGINT) END)"


def text_to_long_sql(e: str, column_name: str) -> str:
    """Integral text ('2', '2.0') to bigint; missing fields to NULL; other text fails.

    The text goes through a wide decimal so that '2.0' is accepted and '2.5'
    rejected without any rounding on the way.
    """
    s = missing_token_sql(e)
    d = f"try_cast({s} AS DECIMAL(38,18))"
    return (
        f"(CASE WHEN {s} IS NOT NULL AND {d} IS NULL THEN {_fail_sql(column_name, 'not a number', s)} "
        f"WHEN {d} % 1 <> 0 THEN {_fail_sql(column_name, 'value is not an integer', s)} "
        f"WHEN abs({d}) >= {_LONG_LIMIT} THEN {_fail_sql(column_name, 'integer out of range', s)} "
        f"ELSE CAST({d} AS BIGINT) END)"
    )


def text_to_double_sql(e: str, column_name: str) -> str:
    """Numeric text to double; missing tokens and 'NaN' to NULL; other text fails."""
    s = missing_token_sql(e)
    v = f"try_cast({s} AS DOUBLE)"
    return (
        f"(CASE WHEN {s} IS NOT NULL AND {v} IS NULL THEN {_fail_sql(column_name, 'not a number', s)} "
        f"ELSE {nan_to_null_sql(v)} END)"
    )


def text_to_timestamp_sql(e: str, column_name: str, strict: bool) -> str:
    """'yyyy-MM-dd HH:mm:ss' text to a wall-clock ``timestamp_ntz``.

    Strict parsing fails on text that is not a valid timestamp (including
    impossible dates such as 30 February); lenient parsing gives NULL and
    keeps the row.
    """
    s = missing_token_sql(e)
    stated = f"{s} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$'"
    ts = f"(CASE WHEN {stated} THEN try_cast({s} AS TIMESTAMP_NTZ) END)"
    if not strict:
        return ts
    return f"(CASE WHEN {s} IS NOT NULL AND {ts} IS NULL THEN {_fail_sql(column_name, 'not a timestamp', s)} ELSE {ts} END)"


def to_long_sql(e: str, source_type: DataType, column_name: str) -> str:
    if isinstance(source_type, (IntegralType, BooleanType)):
        return f"CAST({e} AS BIGINT)"
    if isinstance(source_type, (DoubleType, FloatType)):
        return double_to_long_sql(e, column_name)
    if isinstance(source_type, DecimalType):
        return decimal_to_long_sql(e, column_name)
    if isinstance(source_type, StringType):
        return text_to_long_sql(e, column_name)
    raise TypeError(f"column {column_name}: cannot read {source_type.simpleString()} as bigint")


def to_double_sql(e: str, source_type: DataType, column_name: str) -> str:
    if isinstance(source_type, (DoubleType, FloatType)):
        return nan_to_null_sql(f"CAST({e} AS DOUBLE)")
    if isinstance(source_type, (IntegralType, DecimalType)):
        return f"CAST({e} AS DOUBLE)"
    if isinstance(source_type, StringType):
        return text_to_double_sql(e, column_name)
    raise TypeError(f"column {column_name}: cannot read {source_type.simpleString()} as double")


def to_timestamp_sql(e: str, source_type: DataType, column_name: str, strict: bool) -> str:
    if isinstance(source_type, TimestampNTZType):
        return e
    if isinstance(source_type, TimestampType):
        # A zoned instant is read as the wall clock of the session zone.
        return f"CAST({e} AS TIMESTAMP_NTZ)"
    if isinstance(source_type, StringType):
        return text_to_timestamp_sql(e, column_name, strict)
    if strict:
        raise TypeError(f"column {column_name}: cannot read {source_type.simpleString()} as a timestamp")
    return f"try_cast({e} AS TIMESTAMP_NTZ)"


def declared_sql(column_name: str, source_type: DataType, target: str, strict_time: bool = True) -> str:
    """SQL typing one column to a declared type (bigint, double, string or timestamp_ntz).

    ``strict_time`` is for fields of text files: unreadable times fail, and missing-value
    tokens are NULL in text columns too.
    """
    e = quote(column_name)
    if target == "bigint":
        return to_long_sql(e, source_type, column_name)
    if target == "double":
        return to_double_sql(e, source_type, column_name)
    if target == "string":
        if not isinstance(source_type, StringType):
            return f"CAST({e} AS STRING)"
        return missing_token_sql(e) if strict_time else e
    if target == "timestamp_ntz":
        return to_timestamp_sql(e, source_type, column_name, strict_time)
    raise ValueError(f"unsupported declared type {target!r}")


def readable_sql(column_name: str, source_type: DataType, target: str) -> str:
    """SQL telling whether strict typing to a declared type accepts a value; missing ones are accepted."""
    e = quote(column_name)
    if isinstance(source_type, StringType):
        s = missing_token_sql(e)
        if target == "bigint":
            d = f"try_cast({s} AS DECIMAL(38,18))"
            return f"({s} IS NULL OR coalesce({d} % 1 = 0 AND abs({d}) < {_LONG_LIMIT}, false))"
        if target == "double":
            return f"({s} IS NULL OR try_cast({s} AS DOUBLE) IS NOT NULL)"
        if target == "timestamp_ntz":
            return f"({s} IS NULL OR {text_to_timestamp_sql(e, column_name, strict=False)} IS NOT NULL)"
    elif target == "bigint" and isinstance(source_type, (DoubleType, FloatType, DecimalType)):
        v = e if isinstance(source_type, DecimalType) else nan_to_null_sql(f"CAST({e} AS DOUBLE)")
        return f"({v} IS NULL OR ({v} % 1 = 0 AND abs({v}) < {_LONG_LIMIT}))"
    return "true"


# --- Column helpers ------------------------------------------------------------


def nan_to_null(c: Column) -> Column:
    """A double column with NaN replaced by NULL (NaN means missing)."""
    return F.nanvl(c, F.lit(None).cast("double"))


def missing_token_to_null(c: Column, tokens=MISSING_VALUE_TOKENS) -> Column:
    """Text with any whole-field missing-value token replaced by NULL."""
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def double_to_long(column_name: str) -> Column:
    """Integral doubles to bigint; NULL and NaN to NULL; a fraction fails the job."""
    return F.expr(double_to_long_sql(quote(column_name), column_name))


def text_to_long(column_name: str) -> Column:
    """Integral text to bigint; missing fields to NULL; other text fails the job."""
    return F.expr(text_to_long_sql(quote(column_name), column_name))


def text_to_double(column_name: str) -> Column:
    """Numeric text to double; missing tokens to NULL; other text fails the job."""
    return F.expr(text_to_double_sql(quote(column_name), column_name))


def text_to_timestamp(column_name: str, strict: bool) -> Column:
    """Timestamp text to ``timestamp_ntz``; strict fails on bad text, lenient gives NULL."""
    return F.expr(text_to_timestamp_sql(quote(column_name), column_name, strict))

"""SQL fragments shared by the result SQL of several queries.

The result SQL states, in DuckDB's dialect over the raw tables, what a
query returns; tests compare each Spark query with it. These fragments
spell out the typing rules once.
"""

from __future__ import annotations

from tripkit.schemas import MISSING_VALUE_TOKENS, MONEY_COLUMNS

_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_VALUE_TOKENS)


def token_null_sql(column: str) -> str:
    """SQL for a text column with missing-value tokens turned into NULL."""
    return f"CASE WHEN {column} IN ({_TOKENS_SQL}) THEN NULL ELSE {column} END"


def as_bigint_sql(column: str) -> str:
    """SQL for an integral double read as BIGINT, NaN as NULL."""
    return f"CASE WHEN isnan({column}) THEN NULL ELSE CAST({column} AS BIGINT) END"


def double_sql(column: str) -> str:
    """SQL for a double column with NaN read as NULL."""
    return f"CASE WHEN isnan({column}) THEN NULL ELSE {column} END"


def exact_sum_sql(column: str) -> str:
    """SQL for the exact two-decimal sum of a double column, as a double."""
    return f"CAST(SUM(CAST(CASE WHEN isnan({column}) THEN NULL ELSE {column} END AS DECIMAL(18,2))) AS DOUBLE)"


# The zone lookup as the zone loader gives it.
ZONES_AS_LOADED_SQL = f"""
SELECT CAST(LocationID AS BIGINT) AS LocationID,
       {token_null_sql('Borough')} AS Borough,
       {token_null_sql('Zone')} AS Zone,
       {token_null_sql('service_zone')} AS service_zone
FROM taxi_zones
"""


_MONEY_SQL = ",\n       ".join(f"{double_sql(c)} AS {c}" for c in MONEY_COLUMNS)


def conformed_sql(service: str, airport_fee: str | None = None) -> str:
    """SQL for one service's trips under the shared column names, on request with an airport fee."""
    further = f", {airport_fee} AS airport_fee" if airport_fee else ""
    prefix = "tpep" if service == "yellow" else "lpep"
    table = f"{service}_trips"
    return f"""
SELECT '{service}' AS service,
       CAST(VendorID AS BIGINT) AS vendor_id,
       {prefix}_pickup_datetime AS pickup_ts,
       {prefix}_dropoff_datetime AS dropoff_ts,
       {as_bigint_sql('passenger_count')} AS passenger_count,
       {double_sql('trip_distance')} AS trip_distance,
       {as_bigint_sql('RatecodeID')} AS ratecode_id,
       store_and_fwd_flag,
       CAST(PULocationID AS BIGINT) AS pu_location_id,
       CAST(DOLocationID AS BIGINT) AS do_location_id,
       {as_bigint_sql('payment_type')} AS payment_type,
       {_MONEY_SQL},
       file_month{further}
FROM {table}
"""


CONFORMED_TRIPS_SQL = f"{conformed_sql('yellow')} UNION ALL {conformed_sql('green')}"


def _text_bigint_sql(column: str) -> str:
    return f"CAST(TRY_CAST({token_null_sql(column)} AS DECIMAL(38,18)) AS BIGINT)"


def _text_double_sql(column: str) -> str:
    return f"TRY_CAST({token_null_sql(column)} AS DOUBLE)"


_TEXT_IDS = ("VendorID", "PULocationID", "DOLocationID", "passenger_count", "RatecodeID", "payment_type")
_TEXT_TIMES = ("tpep_pickup_datetime", "tpep_dropoff_datetime")


def typed_text_sql(table: str) -> str:
    """SQL for CSV trip rows typed by name, without the rows that hold an unreadable field."""
    doubles = ("trip_distance", *MONEY_COLUMNS)
    integral = [f"({token_null_sql(c)} IS NULL OR COALESCE(TRY_CAST({token_null_sql(c)} AS DECIMAL(38,18)) % 1 = 0, false))" for c in _TEXT_IDS]
    kinds = {**dict.fromkeys(doubles, "DOUBLE"), **dict.fromkeys(_TEXT_TIMES, "TIMESTAMP")}
    others = [f"({token_null_sql(c)} IS NULL OR TRY_CAST({token_null_sql(c)} AS {kind}) IS NOT NULL)" for c, kind in kinds.items()]
    return f"""
SELECT file_month, {', '.join(f"TRY_CAST({token_null_sql(c)} AS TIMESTAMP) AS {c}" for c in _TEXT_TIMES)},
       {', '.join(f"{_text_bigint_sql(c)} AS {c}" for c in _TEXT_IDS)},
       {', '.join(f"{_text_double_sql(c)} AS {c}" for c in doubles)},
       {token_null_sql('store_and_fwd_flag')} AS store_and_fwd_flag, airport_fee
FROM {table} WHERE {' AND '.join(integral + others)}
"""

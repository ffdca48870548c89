"""Column names and declared types of the trip and zone data.

Loaders keep the source files' own column names. Analytical queries that
serve both services work on the *conformed* names below, reached by one
rename in :func:`tripkit.operators.conform.conformed_trips`.
"""

from __future__ import annotations

SERVICES = ("yellow", "green")

# Declared types of the trip loaders, by source column name. Integer codes and
# counts are nullable 64-bit integers; distance and money are doubles.
DECLARED_TRIP_TYPES: dict[str, str] = {
    "VendorID": "bigint",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "RatecodeID": "bigint",
    "store_and_fwd_flag": "string",
    "PULocationID": "bigint",
    "DOLocationID": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
}

# The two time columns of each service, parsed as wall-clock timestamps.
PICKUP_COLUMN = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime"}
DROPOFF_COLUMN = {"yellow": "tpep_dropoff_datetime", "green": "lpep_dropoff_datetime"}


def timestamp_columns(service: str) -> list[str]:
    return [PICKUP_COLUMN[service], DROPOFF_COLUMN[service]]


# Column order of a typed yellow trip table. CSV files may carry their
# columns in any order; the typed table always has this order, followed by
# any undeclared columns in the order the file gave them.
YELLOW_COLUMN_ORDER = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
]

MONEY_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
]

# Source column -> conformed name, shared by both services.
CONFORMED_NAMES: dict[str, str] = {
    "VendorID": "vendor_id",
    "passenger_count": "passenger_count",
    "trip_distance": "trip_distance",
    "RatecodeID": "ratecode_id",
    "store_and_fwd_flag": "store_and_fwd_flag",
    "PULocationID": "pu_location_id",
    "DOLocationID": "do_location_id",
    "payment_type": "payment_type",
    **{c: c for c in MONEY_COLUMNS},
}

# Column order of the conformed trip table.
CONFORMED_COLUMNS = [
    "service",
    "vendor_id",
    "pickup_ts",
    "dropoff_ts",
    "passenger_count",
    "trip_distance",
    "ratecode_id",
    "store_and_fwd_flag",
    "pu_location_id",
    "do_location_id",
    "payment_type",
    *MONEY_COLUMNS,
    "file_month",
]

# Zone lookup columns; only LocationID is typed, the rest are text.
ZONE_COLUMNS = ["LocationID", "Borough", "Zone", "service_zone"]

# Tokens that the zone lookup reader (and the CSV trip loader, for its typed
# columns) treats as a missing value when a field equals one of them exactly
# and case-sensitively. These are the pandas CSV reader's default
# missing-value markers, so files prepared for pandas load alike.
MISSING_VALUE_TOKENS = (
    "",
    "N/A",
    "NA",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "1.#IND",
    "1.#QNAN",
    "-1.#IND",
    "-1.#QNAN",
)

# Name of the column the source tables use for the month file a row came in.
FILE_MONTH = "file_month"
# Name of the partition column of a landed table.
SOURCE_MONTH = "source_month"

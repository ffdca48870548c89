"""Reading test tables in DuckDB and comparing rows with them."""

from __future__ import annotations

import duckdb

TABLE_NAMES = (
    "yellow_trips", "green_trips", "yellow_trips_text", "yellow_trips_text_resent", "yellow_trips_2025", "taxi_zones",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the folder's tables as views under their names."""
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float) and value != value:
        return "NaN"
    return value


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in con.sql(sql).fetchall()]


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def assert_same_rows(df, con, sql: str, ordered: bool = False) -> None:
    """The Spark result equals the SQL result as a multiset (or a list)."""
    got, want = rows_of_spark(df), rows_of_sql(con, sql)
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"

"""The file-skipping layout and the stream of new trips against plain versions. Streamed rows are made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest

from tripkit.plans.skipping import LAYOUT_COLUMNS, file_ranges, write_skipping_layout
from tripkit.streaming.new_trips import land_available_trips, new_trips


@pytest.mark.parametrize("folder_name", ["sf001", "sf01", "odd"])
def test_each_column_alone_skips_most_files(spark, request, tmp_path, folder_name):
    trips = spark.read.parquet(f"{request.getfixturevalue(folder_name)}/yellow_trips.parquet")
    write_skipping_layout(trips, str(tmp_path / "table"), list(LAYOUT_COLUMNS.values()))
    table = spark.read.parquet(str(tmp_path / "table"))
    files = file_ranges(table, LAYOUT_COLUMNS).collect()
    total = trips.count()
    assert len(files) <= 128 and sum(f["rows"] for f in files) == total
    assert trips.exceptAll(table).isEmpty()
    for name, column in LAYOUT_COLUMNS.items():
        values = Counter(r[0] for r in trips.select(column).collect() if r[0] is not None)
        ranges = [(f[f"{name}_min"], f[f"{name}_max"], f["rows"]) for f in files if f[f"{name}_min"] is not None]
        read = sum(n * sum(rows for low, high, rows in ranges if low <= v <= high) for v, n in values.items())
        assert read / total / values.total() <= 0.5 + max(values.values()) / total


def test_a_repeated_trip_lands_once_within_the_remembered_months(spark, tmp_path):
    sent = {
        "2025-01": [(1, None), (1, None), (2, 0.5), (3, None)], "2025-02": [(2, 0.5), (None, 1.0)],
        "2025-03": [(1, None), (2, 0.5)], "2025-04": [(3, None), (4, 0.0)], "2025-05": [(1, None)],
    }
    arrivals, folder, checkpoint = (str(tmp_path / part) for part in ("arrivals", "landed", "checkpoint"))
    for month, rows in sent.items():
        for part, some in enumerate((rows[:2], rows)):  # each month comes as two files that overlap
            spark.createDataFrame(some, "n int, x double").coalesce(1).write.parquet(f"{arrivals}/yellow_tripdata_{month}.parquet/part={part}")
        if month != "2025-02":
            land_available_trips(spark, arrivals, folder, checkpoint, files_per_batch=1 if month == "2025-01" else None)
    landed = sorted(((r["file_month"], r["n"], r["x"]) for r in new_trips(spark, folder).collect()), key=str)
    assert landed == sorted([
        ("2025-01", 1, None), ("2025-01", 2, 0.5), ("2025-01", 3, None), ("2025-02", None, 1.0), ("2025-04", 3, None), ("2025-04", 4, 0.0),
    ], key=str)

"""Comparing two copies of a table by digests, against a count of every row."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from table_rows import assert_same_rows, duck

from tripkit.plans import digests
from tripkit.sources import tables

SCHEMA = "day string, vendor int, fare double, flag string"
COLUMNS = ["vendor", "fare", "flag"]


def compared(spark, first, second, leaves=8):
    frames = [spark.createDataFrame(rows, SCHEMA) for rows in (first, second)]
    trees = [digests.leaf_digests(f, "day", COLUMNS, leaves) for f in frames]
    found = digests.differing_rows(*frames, "day", COLUMNS, *trees, leaves=leaves).collect()
    whole = digests.compare_partitions(*frames, "day", COLUMNS).collect()
    return {tuple(r)[:4]: tuple(r)[4:] for r in found}, {r["day"]: tuple(r)[1:] for r in whole}


def test_every_differing_row_is_found_and_no_other(spark):
    rng = random.Random(4)
    first = [(rng.choice(["a", "b", "c", None]), rng.choice([1, 2, None]), rng.choice([0.0, 2.5, None]), rng.choice(["Y", None])) for _ in range(400)]
    second = list(first)
    rng.shuffle(second)
    assert compared(spark, first, second)[0] == {}

    changed = second[:-3] + [("a", 9, 1.0, None), ("d", 1, None, "Y"), ("d", 1, None, "Y")]
    found, whole = compared(spark, first, changed)
    before, after = Counter(first), Counter(changed)
    assert found == {k: (before[k], after[k]) for k in before | after if before[k] != after[k]}
    days = {k[0] for k in found}
    for day in {r[0] for r in first + changed}:
        counts = tuple(sum(r[0] == day for r in rows) for rows in (first, changed))
        assert whole[day] == (*counts, day not in days)


def test_a_null_that_moves_to_the_next_column_is_a_difference(spark):
    found, _ = compared(spark, [("a", None, None, "1")], [("a", 1, None, None)])
    assert len(found) == 2


def test_copies_without_rows(spark):
    assert compared(spark, [], []) == ({}, {})
    assert compared(spark, [], [("a", 1, 1.0, "Y")]) == ({("a", 1, 1.0, "Y"): (0, 1)}, {"a": (0, 1, False)})


def test_only_differing_partitions_are_read_in_full(spark, tmp_path):
    rows = [(f"day{k % 5}", k, float(k), "Y") for k in range(100)]
    copies = []
    for name, some in (("first", rows), ("second", [*rows[:-1], ("day4", 99, 0.5, "Y")])):
        spark.createDataFrame(some, SCHEMA).write.partitionBy("day").parquet(str(tmp_path / name))
        copies.append(spark.read.parquet(str(tmp_path / name)))
    trees = [digests.leaf_digests(c, "day", COLUMNS) for c in copies]
    found = digests.differing_rows(*copies, "day", COLUMNS, *trees)
    assert {tuple(r) for r in found.collect()} == {("day4", 99, 99.0, "Y", 1, 0), ("day4", 99, 0.5, "Y", 0, 1)}
    plan = found._jdf.queryExecution().toString()
    assert "day4" in plan and "day3" not in plan


LINE_CHANGES_SQL = """
WITH both_sent AS (
  SELECT *, 0 AS second FROM yellow_trips_text
  UNION ALL BY NAME SELECT *, 1 AS second FROM yellow_trips_text_resent
)
SELECT file_month, * EXCLUDE (file_month, second),
       COUNT(*) FILTER (second = 0) AS first_copies, COUNT(*) FILTER (second = 1) AS second_copies
FROM both_sent GROUP BY ALL HAVING first_copies <> second_copies
"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_lines_that_a_second_delivery_writes_differently(spark, request, folder):
    folder = request.getfixturevalue(folder)
    first = tables.yellow_trips_text(spark, folder)
    second = tables.read_table(spark, folder, tables.YELLOW_TRIPS_TEXT_RESENT)
    columns = [c for c in second.columns if c != "file_month"]
    trees = [digests.leaf_digests(rows, "file_month", columns) for rows in (first, second)]
    assert_same_rows(digests.differing_rows(first, second, "file_month", columns, *trees), duck(folder), LINE_CHANGES_SQL)

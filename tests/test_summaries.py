"""Month summaries and smallest keys against plain versions. Single rows are made up for the tests."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from table_rows import duck

from tripkit.plans.keys import run_smallest_trip_keys, smallest_keys
from tripkit.plans.summaries import range_summaries, run_month_range_summaries, summarize_months


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
def test_ranges_are_within_the_allowed_error(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    con = duck(folder)
    found = run_month_range_summaries(spark, folder).collect()
    months = [r[0] for r in con.sql("SELECT DISTINCT file_month FROM yellow_trips").fetchall()]
    assert len(found) == len(months) * (len(months) + 1) // 2 * 16
    for r in random.Random(2).sample(found, 60):
        c, low = r["column_name"], [r["q1"], r["median"], r["q3"]]
        value = f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE {c} END"
        shares = ", ".join(f"AVG(CAST(v < {q} AS INT)), AVG(CAST(v <= {q} AS INT))" for q in low)
        [(n, distinct, *ranks)] = con.sql(
            f"SELECT COUNT(v), COUNT(DISTINCT v), {shares} FROM (SELECT {value} AS v FROM yellow_trips "
            f"WHERE file_month BETWEEN '{r['first_month']}' AND '{r['last_month']}')").fetchall()
        assert r["non_null"] == n and abs(r["distinct_values"] - distinct) <= max(1, distinct / 10)
        for share, below, up_to in zip((0.25, 0.5, 0.75), ranks[::2], ranks[1::2], strict=True):
            assert below <= share + 0.02 and up_to >= share - 0.02


def test_a_month_that_arrives_again_replaces_its_summary(spark, tmp_path):
    target, schema = str(tmp_path / "summaries"), "file_month string, n int, x double"
    summarize_months(spark.createDataFrame([("2024-01", 1, None), ("2024-02", 5, float("nan"))], schema), target)
    summarize_months(spark.createDataFrame([("2024-01", 2, None), ("2024-01", 3, None)], schema), target)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in range_summaries(spark, target).collect()}
    assert found["2024-01", "2024-01", "n"] == (2, 2, 2.0, 2.0, 3.0)
    assert found["2024-01", "2024-02", "n"][:2] == (3, 3)
    assert found["2024-01", "2024-02", "x"] == (0, 0, None, None, None)


def plain_keys(rows, names):
    rows = set(rows)
    for size in range(1, len(names) + 1):
        keys = [chosen for chosen in combinations(range(len(names)), size) if len({tuple(r[k] for k in chosen) for r in rows}) == len(rows)]
        if keys:
            return {tuple(names[k] for k in key) for key in keys}


@pytest.mark.parametrize("seed", [1, 2])
def test_smallest_keys_equal_the_trial_of_all_sets(spark, seed):
    rng, names = random.Random(seed), ["a", "b", "c", "d", "e"]
    rows = [tuple(rng.choice((None, 1, 2, 3)) for _ in names) for _ in range(25)]
    found = smallest_keys(spark.createDataFrame(rows * 2, ", ".join(f"{n} int" for n in names)))
    assert set(found) == plain_keys(rows, names) and len(set(found)) == len(found)


def test_smallest_keys_hold_over_many_parts_and_values_that_most_rows_share(spark):
    rng, names = random.Random(3), ["a", "b", "c", "d", "e"]
    rows = [(rng.choice((None, 0, 0, 0, k)), rng.randrange(9), rng.randrange(40), rng.choice((0.0, -0.0, float("nan"), None)), str(k % 60)) for k in range(300)]
    found = smallest_keys(spark.createDataFrame(rows * 2, "a int, b int, c int, d double, e string"), size=15)
    assert set(found) == plain_keys([(*r[:3], "nan" if r[3] != r[3] else r[3], r[4]) for r in rows], names)


def test_the_search_for_keys_writes_little(spark, sf01):
    """Rows are dealt a few times in all, not once for every set that is tried."""
    tracker, trips = spark.sparkContext.statusTracker(), spark.read.parquet(f"{sf01}/yellow_trips.parquet").drop("file_month")
    spark.sparkContext.setJobGroup("keys", "smallest keys")
    try:
        assert smallest_keys(trips)
        stages = {s for job in tracker.getJobIdsForGroup("keys") for s in tracker.getJobInfo(job).stageIds}
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(stages) <= 60


def test_one_row_is_told_by_any_column_and_no_rows_have_no_key(spark):
    one = spark.createDataFrame([(1, None), (1, None)], "a int, b int")
    assert smallest_keys(one) == [("a",), ("b",)]
    assert smallest_keys(one.where("false")) == []


def test_trip_keys_tell_all_trips_apart(spark, odd):
    con = duck(odd)
    trips = "(SELECT DISTINCT * EXCLUDE (file_month) FROM yellow_trips)"
    [(total,)] = con.sql(f"SELECT COUNT(*) FROM {trips}").fetchall()
    keys = run_smallest_trip_keys(spark, odd).collect()
    assert keys and len({r["size"] for r in keys}) == 1
    for r in keys:
        assert con.sql(f"SELECT COUNT(*) FROM (SELECT DISTINCT {r['key_columns']} FROM {trips})").fetchall() == [(total,)]

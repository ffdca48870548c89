"""Checks return their violations; the starter models pass three checks and fail one."""

from __future__ import annotations

import os

from tripkit.operators.checks import check_not_null, check_unique, duplicate_rows, passed
from tripkit.operators.profile import column_profile
from tripkit.plans.models import build_starter_models, first_starter_model


def test_check_unique_ignores_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,), (2,)], "id bigint")
    assert [tuple(r) for r in check_unique(df, "id").collect()] == [(1, 2)]


def test_check_not_null_keeps_nan(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (None,)], "v double")
    assert check_not_null(df, "v").count() == 2


def test_duplicate_rows_treat_null_as_equal(spark):
    rows = [(1, None), (1, None), (1, None), (2, "a"), (2, "b")]
    df = spark.createDataFrame(rows, "a int, b string")
    assert [tuple(r) for r in duplicate_rows(df).collect()] == [(1, None, 3)]


def test_profile_counts_nan_as_missing(spark):
    df = spark.createDataFrame([(1, float("nan")), (None, 2.0), (3, None)], "a int, b double")
    got = {r["column_name"]: (r["data_type"], r["non_null"], r["rows"]) for r in column_profile(df).collect()}
    assert got == {"a": ("int", 2, 3), "b": ("double", 1, 3)}


def test_first_model_has_one_and_null(spark):
    assert sorted(first_starter_model(spark).collect(), key=lambda r: r[0] is None) == [(1,), (None,)]


def test_starter_models_three_checks_pass_one_fails(spark, tmp_path):
    result = build_starter_models(spark, "first_model_t", "second_model_t", os.path.join(str(tmp_path), "first"))
    got = {(r["model"], r["test"]): (r["failures"], r["passed"]) for r in result.collect()}
    assert got == {
        ("first_model_t", "unique"): (0, True),
        ("first_model_t", "not_null"): (1, False),
        ("second_model_t", "unique"): (0, True),
        ("second_model_t", "not_null"): (0, True),
    }
    assert not passed(check_not_null(spark.table("first_model_t"), "id"))
    assert [tuple(r) for r in spark.table("second_model_t").collect()] == [(1,)]


def test_duplicate_rows_match_plain_grouping_with_odd_values(spark):
    rows = [
        (1, 0.0, "a"), (1, -0.0, "a"),          # equal under grouping
        (2, float("nan"), None), (2, float("nan"), None), (2, float("nan"), None),
        (None, None, None), (None, None, None),
        (3, 1.5, "x"), (3, 1.5, "y"), (4, None, "z"),
    ] + [(9, 9.0, "hot")] * 50
    df = spark.createDataFrame(rows, "a int, b double, c string")
    plain = df.groupBy(*df.columns).count().where("count > 1")
    got = sorted((tuple(r) for r in duplicate_rows(df).collect()), key=str)
    want = sorted((tuple(r) for r in plain.collect()), key=str)
    assert len(got) == 4 and [g[-1] for g in got] == [w[-1] for w in want]
    assert [str(g) for g in got] == [str(w) for w in want]

"""Month files whose columns differ, merged into one table. All rows are made up for the tests."""

from __future__ import annotations

import itertools

import pytest

from tripkit.plans.merging import ColumnTypeError, add_months, column_types, merged_table, merged_type

FILES = {
    "2024-01": ("Fee double, id int, flag string", [(1.5, 1, "Y"), (1.5, 1, "Y")]),
    "2024-02": ("id bigint, count bigint, fee double", [(2**40, 3, None)]),
    "2025-01": ("id int, count double", [(7, 0.5)]),
}


@pytest.fixture
def files(spark, tmp_path):
    for month, (schema, rows) in FILES.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / month))
    return {month: str(tmp_path / month) for month in FILES}


@pytest.mark.parametrize("order", list(itertools.permutations(FILES))[::2])
def test_columns_and_values_stay_in_any_order_of_arrival(spark, tmp_path, files, order):
    folder = str(tmp_path / "table")
    add_months(spark, {order[0]: files[order[0]]}, folder)
    add_months(spark, {month: files[month] for month in order[1:]}, folder)
    add_months(spark, {order[0]: files[order[0]]}, folder)
    table = merged_table(spark, folder)
    assert table.dtypes == [("fee", "double"), ("id", "bigint"), ("flag", "string"), ("count", "double"), ("source_month", "string")]
    assert sorted(map(tuple, table.collect()), key=str) == sorted([
        (1.5, 1, "Y", None, "2024-01"), (1.5, 1, "Y", None, "2024-01"), (None, 2**40, None, 3.0, "2024-02"), (None, 7, None, 0.5, "2025-01"),
    ], key=str)
    assert column_types(spark, folder).where("source_month = '2024-02' AND column_name = 'fee'").select("data_type").collect() == [("double",)]


def test_types_without_a_common_one_fail_by_name_and_write_nothing(spark, tmp_path, files):
    folder = str(tmp_path / "table")
    add_months(spark, {"2024-01": files["2024-01"]}, folder)
    spark.createDataFrame([("x",)], "ID string").write.parquet(str(tmp_path / "bad"))
    with pytest.raises(ColumnTypeError, match="column ID"):
        add_months(spark, {"2025-02": str(tmp_path / "bad")}, folder)
    assert merged_table(spark, folder).count() == 2
    assert merged_type("n", {"int", "smallint"}) == "int"

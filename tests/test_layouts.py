"""External, plain and partitioned layouts: refresh, pruning, clustering and agreement."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq

from tripkit.plans import layouts

SCHEMA = "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, fare_amount double"


def trips_for(month: int):
    rows = []
    for day in range(1, 29):
        for vendor in (2, 1, None, 6):
            pickup = dt.datetime(2024, month, day, 23, 30)
            rows.append((vendor, pickup, pickup + dt.timedelta(minutes=45), float(day % 3)))
    return rows


def write_months(spark, folder, months):
    for m in months:
        spark.createDataFrame(trips_for(m), SCHEMA).write.parquet(
            os.path.join(folder, f"yellow_tripdata_2024-{m:02d}.parquet")
        )


def test_external_table_refresh_and_drop_keeps_files(spark, tmp_path):
    folder = str(tmp_path)
    write_months(spark, folder, [1, 2])
    table = layouts.register_external_table(spark, "ext_t", f"{folder}/yellow_tripdata_2024-*")
    assert table.count() == 2 * 112
    write_months(spark, folder, [3])
    refreshed = layouts.refresh_table(spark, "ext_t")
    per_file = {r["file_month"]: r["rows"] for r in layouts.rows_per_month_file(refreshed).collect()}
    assert per_file == {"2024-01": 112, "2024-02": 112, "2024-03": 112}
    layouts.register_external_table(spark, "ext_t", f"{folder}/yellow_tripdata_2024-0[12]*")
    assert spark.table("ext_t").count() == 2 * 112
    spark.sql("DROP TABLE ext_t")
    assert len(glob.glob(f"{folder}/yellow_tripdata_2024-*")) == 3


def test_partitioned_layout_prunes_clusters_and_agrees(spark, tmp_path):
    folder = str(tmp_path / "files")
    write_months(spark, folder, [2, 3])
    external = layouts.register_external_table(spark, "ext_p", f"{folder}/yellow_tripdata_2024-*")
    plain = layouts.create_plain_table(spark, external, "plain_p", str(tmp_path / "plain"))
    part_location = str(tmp_path / "partitioned")
    part = layouts.create_partitioned_table(spark, external, "part_p", part_location)

    # A trip that ends after midnight is stored under its drop-off date.
    late = part.where("tpep_pickup_datetime = TIMESTAMP_NTZ'2024-02-28 23:30:00'").select("dropoff_date").distinct()
    assert [r[0] for r in late.collect()] == [dt.date(2024, 2, 29)]

    # Inside every file of every date partition, rows are ordered by vendor.
    for path in glob.glob(f"{part_location}/dropoff_date=*/*.parquet"):
        vendors = pq.read_table(path, columns=["VendorID"]).column(0).to_pylist()
        keyed = [(-1 if v is None else v) for v in vendors]
        assert keyed == sorted(keyed), path

    pruned = layouts.vendors_in_date_range(spark, "part_p")
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
    scanned = spark.table("part_p").where("dropoff_date BETWEEN DATE'2024-03-01' AND DATE'2024-03-15'")
    assert len(scanned.inputFiles()) == len(glob.glob(f"{part_location}/dropoff_date=2024-03-0*/*.parquet")) + len(
        glob.glob(f"{part_location}/dropoff_date=2024-03-1[0-5]/*.parquet")
    )
    expected = {1, 2, 6, None}
    assert {r[0] for r in pruned.collect()} == expected
    assert {r[0] for r in layouts.vendors_in_date_range(spark, "plain_p").collect()} == expected

    agreement = layouts.layout_agreement({"external": external, "plain": plain, "partitioned": part.drop("dropoff_date")})
    assert {tuple(r) for r in agreement.collect()} == {("external", 224, True), ("plain", 224, True), ("partitioned", 224, True)}
    short = plain.where("NOT (VendorID = 6 AND fare_amount = 0.0)")
    disagreement = layouts.layout_agreement({"external": external, "plain": short})
    assert {r["layout"]: r["matches"] for r in disagreement.collect()} == {"external": True, "plain": False}


def test_projection_reads_only_named_columns(spark, tmp_path):
    folder = str(tmp_path)
    write_months(spark, folder, [1])
    df = spark.read.parquet(folder + "/yellow_tripdata_2024-01.parquet")
    plan = layouts.project(df, ["VendorID"])._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<VendorID:int>" in plan


def test_a_hot_date_is_split_over_several_sorted_files(spark, tmp_path):
    hot = dt.datetime(2024, 5, 5, 12, 0)
    rows = [((i % 3) + 1, hot, hot + dt.timedelta(seconds=i), float(i % 7)) for i in range(30000)]
    for day in range(1, 5):
        t = dt.datetime(2024, 5, day, 8, 0)
        rows += [(2, t, t + dt.timedelta(minutes=5), 1.0)] * 3
    source = spark.createDataFrame(rows, SCHEMA)
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.advisoryPartitionSizeInBytes",)}
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        location = str(tmp_path / "hot")
        table = layouts.create_partitioned_table(spark, source, "hot_p", location)
        assert table.count() == len(rows)
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    hot_files = glob.glob(f"{location}/dropoff_date=2024-05-05/*.parquet")
    assert len(hot_files) > 1
    assert sum(pq.read_metadata(f).num_rows for f in hot_files) == 30000
    for path in hot_files:
        vendors = pq.read_table(path, columns=["VendorID"]).column(0).to_pylist()
        assert vendors == sorted(vendors)

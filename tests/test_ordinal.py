"""Row ordinals agree with the rows' positions in the files, over several splits."""

from __future__ import annotations

import gzip
import os

import pyarrow.parquet as pq

from tripkit.operators.ordinal import with_file_row_index


def write_lines(path, n, compress):
    opener = gzip.open if compress else open
    with opener(path, "wt") as out:
        out.write("a,b\n")
        for i in range(n):
            # every seventh row repeats its neighbour, so equal rows must still get distinct positions
            value = i - 1 if i % 7 == 0 and i else i
            out.write(f"{value},row{value}\n")


def test_positions_follow_file_order_across_splits(spark, tmp_path):
    plain = os.path.join(str(tmp_path), "plain.csv")
    packed = os.path.join(str(tmp_path), "packed.csv.gz")
    write_lines(plain, 5000, compress=False)
    write_lines(packed, 3000, compress=True)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        for path, n in ((plain, 5000), (packed, 3000)):
            read = spark.read.option("header", True).csv(path)
            assert read.rdd.getNumPartitions() > 1 or path.endswith(".gz")
            got = sorted((r["index"], r["a"]) for r in with_file_row_index(read).collect())
            want = [(i, str(i - 1 if i % 7 == 0 and i else i)) for i in range(n)]
            assert got == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_parquet_positions_come_from_the_reader(spark, tmp_path):
    path = os.path.join(str(tmp_path), "rows.parquet")
    # one file with several row groups, read in several splits
    rows = [(i % 11, f"r{i % 11}") for i in range(20000)]
    spark.createDataFrame(rows, "a int, b string").coalesce(1).write.option("parquet.block.size", 16384).parquet(path)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        read = spark.read.parquet(path)
        indexed = with_file_row_index(read)
        assert "Exchange" not in indexed._jdf.queryExecution().executedPlan().toString()
        got = sorted((r["index"], r["a"]) for r in indexed.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    stored = pq.read_table(path).column("a").to_pylist()
    assert got == list(enumerate(stored))

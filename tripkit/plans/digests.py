"""Finding the rows in which two copies of a table differ, without comparing equal parts.

Each copy gets a small tree of digests that do not depend on the order of rows: the
rows of a partition are dealt to leaves by their content, a leaf's digest is the sum of
its rows' hashes, and a partition's digest is the sum of its leaves'. Digests can be
stored beside a copy. Comparing two trees from the top finds the partitions and then
the leaves that differ; only rows of those leaves are shuffled and compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.session import stored

#: Leaves of each partition's rows.
LEAVES = 256

_SUMS = ["n_rows", "low", "high", "other_low", "other_high"]


def _hash(columns: list[str], *salt: Column) -> Column:
    # The hash skips nulls, so it also takes in which columns are null.
    return F.xxhash64(*salt, *columns, *(F.col(c).isNull() for c in columns))


def leaf_of(columns: list[str], leaves: int = LEAVES) -> Column:
    """The leaf of a row, by its content in the compared columns."""
    return F.pmod(_hash(columns), F.lit(leaves)).cast("int")


def leaf_digests(rows: DataFrame, part: str, columns: list[str], leaves: int = LEAVES) -> DataFrame:
    """One row per partition and leaf: the number of rows and sums over two hashes of each row.

    Each hash is added up in halves of 32 bits, which leaves room for two billion rows a
    leaf. Repeated rows count as often as they occur. Rows are summed in their own task
    first, so only digests are shuffled.
    """
    one, two = _hash(columns), _hash(columns, F.lit("other"))
    low = lambda c: F.col(c).bitwiseAND(F.lit(0xFFFFFFFF))
    high = lambda c: F.shiftrightunsigned(c, 32)
    hashed = rows.select(F.col(part).alias("part"), leaf_of(columns, leaves).alias("leaf"), one.alias("one"), two.alias("two"))
    return hashed.groupBy("part", "leaf").agg(
        F.count("*").alias("n_rows"), F.sum(low("one")).alias("low"), F.sum(high("one")).alias("high"),
        F.sum(low("two")).alias("other_low"), F.sum(high("two")).alias("other_high"),
    )


def unequal(first: DataFrame, second: DataFrame, keys: list[str]) -> DataFrame:
    """The keys (``part``, or ``part`` and ``leaf``) at which two trees of digests differ, a missing key included."""
    both = first.withColumn("_sign", F.lit(1)).unionByName(second.withColumn("_sign", F.lit(-1)))
    gaps = both.groupBy(*keys).agg(*(F.sum(F.col(c).cast("decimal(28,0)") * F.col("_sign")).alias(c) for c in _SUMS))
    return gaps.where(" OR ".join(f"{c} <> 0" for c in _SUMS)).select(*keys)


def differing_rows(
    first: DataFrame, second: DataFrame, part: str, columns: list[str], first_digests: DataFrame, second_digests: DataFrame,
    leaves: int = LEAVES,
) -> DataFrame:
    """The distinct rows of which two copies hold different numbers, with ``first_copies`` and ``second_copies``.

    ``columns`` are compared and returned after ``part``. The digests are those of
    ``leaf_digests`` over the same columns and leaves. Where a copy is stored by ``part``,
    only its differing partitions are read.
    """
    parts = [r[0] for r in unequal(first_digests, second_digests, ["part"]).collect()]  # no more than partitions in the catalog
    named = F.col("part").isin([p for p in parts if p is not None])
    suspect = F.coalesce(named, F.lit(None in parts))
    found = stored(unequal(first_digests.where(suspect), second_digests.where(suspect), ["part", "leaf"]), "differing-leaves")

    def touched(rows: DataFrame, side: int) -> DataFrame:
        value = F.col(part)
        within = rows.where(value.isin([p for p in parts if p is not None]) | (value.isNull() if None in parts else F.lit(False)))
        placed = within.select(value.alias("_part"), *(F.col(c) for c in columns), leaf_of(columns, leaves).alias("_leaf"))
        return placed.join(found, F.expr("_part <=> part AND _leaf = leaf"), "left_semi").withColumn("_side", F.lit(side))

    copies = touched(first, 0).unionByName(touched(second, 1)).groupBy("_part", *columns).agg(
        F.count_if(F.expr("_side = 0")).alias("first_copies"), F.count_if(F.expr("_side = 1")).alias("second_copies")
    )
    return copies.where("first_copies <> second_copies").withColumnRenamed("_part", part)


def compare_partitions(first: DataFrame, second: DataFrame, part: str, columns: list[str]) -> DataFrame:
    """Per partition, the rows in two copies of a table and whether they are the same rows.

    Returns ``part`` under its own name, ``first_rows``, ``second_rows`` and ``matches``.
    """
    digests = [stored(leaf_digests(rows, part, columns), "digests") for rows in (first, second)]
    both = digests[0].withColumn("_side", F.lit(0)).unionByName(digests[1].withColumn("_side", F.lit(1)))
    rows = both.groupBy("part").agg(
        *(F.coalesce(F.sum(F.when(F.col("_side") == k, F.col("n_rows"))), F.lit(0)).alias(n) for k, n in enumerate(("first_rows", "second_rows")))
    )
    apart = unequal(*digests, ["part"]).withColumnRenamed("part", "_apart").withColumn("_differs", F.lit(True))
    joined = rows.join(apart, F.expr("part <=> _apart"), "left")
    return joined.select(F.col("part").alias(part), "first_rows", "second_rows", F.col("_differs").isNull().alias("matches"))

"""Comparing the rows of a group with each other in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.llm.components import connected_components
from tripkit.session import stored


def tiled(rows: DataFrame, group: str, row_id: str, size: int) -> DataFrame:
    """Deal rows into tiles of about ``size`` rows so that all pairs of a group meet.

    Groups of up to ``size`` rows lie whole in a tile that they may share with
    others. The rows of a larger group are split into blocks by their id, and
    every two blocks meet in a tile of their own. Adds ``tile``, ``block`` and
    ``across``: where that is true, only pairs from different blocks are to be
    compared. Then each pair of a group is compared exactly once, and a group
    that holds a third of all rows is spread over as many tasks as it needs.
    """
    counts = rows.groupBy(group).agg(F.count("*").alias("group_rows"))
    total = counts.where(f"group_rows <= {size}").agg(F.sum("group_rows")).first()[0] or 0
    shared = max(1, -(-total // size))
    half = max(1, size // 2)
    sized = rows.join(counts.withColumn("blocks", F.expr(f"CAST(CEIL(IF(group_rows <= {size}, 1, group_rows / {half})) AS INT)")), group)
    met = sized.withColumn("block", F.pmod(F.xxhash64(row_id), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    own = F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other"))
    return met.select(
        *rows.columns, "block",
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64(group), F.lit(shared))).otherwise(own).alias("tile"),
        (F.col("block") != F.col("other")).alias("across"),
    )


def connecting_links(rows: DataFrame, group: str, row_id: str, size: int, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links that connect all similar rows of each group, without comparing those already connected.

    ``compare`` takes rows dealt as by ``tiled`` and returns links ``a``, ``b`` that
    connect all similar rows of each tile. Groups of up to ``size`` rows are compared
    whole. In larger ones each row first meets one block and a few leaders, which go to
    every block: that is linear in the group and connects most of a family of near
    copies. Then only rows that are still apart meet.
    """
    counts = rows.groupBy(group).agg(F.count("*").alias("group_rows")).where(f"group_rows > {size}")
    wide = stored(counts.select(F.col(group).alias("_group"), "group_rows"), "wide-groups")
    if wide.isEmpty():
        return compare(tiled(rows, group, row_id, size))
    narrow = compare(tiled(rows.join(wide, F.col(group) == F.col("_group"), "left_anti"), group, row_id, size))
    large = rows.join(wide, F.col(group) == F.col("_group"))
    met = stored(compare(_with_leaders(large, group, row_id, size)).distinct(), "links-to-leaders")
    joined = connected_components(met).withColumnsRenamed({"id": "_id", "component": "_joined"})
    apart = large.join(joined, F.col(row_id) == F.col("_id"), "left").withColumn("_joined", F.coalesce("_joined", row_id))
    return narrow.union(met).union(compare(_still_apart(apart, rows.columns, group, row_id, size)))


def _with_leaders(large: DataFrame, group: str, row_id: str, size: int) -> DataFrame:
    """Each row in one block of its group, and about a tenth of a block's number of leaders in all blocks."""
    half = max(1, size // 2)
    parts = F.ceil(F.col("group_rows") / half).cast("int")
    leads = F.pmod(F.xxhash64(row_id, F.lit("leader")), F.ceil(F.col("group_rows") * 10 / half)) == 0
    own = F.pmod(F.xxhash64(row_id), parts).cast("int")
    blocks = F.when(leads, F.sequence(F.lit(0), parts - 1)).otherwise(F.array(own))
    kept = [c for c in large.columns if c not in ("_group", "group_rows")]
    return large.select(*kept, F.explode(blocks).alias("block")).select(
        "*", F.xxhash64(group, "block").alias("tile"), F.lit(False).alias("across")
    )


def _still_apart(large: DataFrame, columns: list[str], group: str, row_id: str, size: int) -> DataFrame:
    """Rows of a group dealt so that every two rows meet that are not ``_joined`` yet.

    Connected rows that fill a block have blocks of their own, which never meet each
    other; all others share blocks.
    """
    half = max(1, size // 2)
    families = large.groupBy("_group", "_joined").agg(F.count("*").alias("members"))
    pools = families.groupBy("_group").agg(F.sum(F.when(F.col("members") < half, F.col("members")).otherwise(0)).alias("members"))
    # One row for every ``half`` rows at most: blocks of connected rows, and one pool for the others of each group.
    kinds = stored(
        families.where(f"members >= {half}").union(pools.select("_group", F.lit(None), "members"))
        .select(F.col("_group").alias("_of"), F.col("_joined").alias("_alone"), F.ceil(F.col("members") / half).alias("_parts")),
        "blocks",
    )
    alone = kinds.where("_alone IS NOT NULL")
    pooled = kinds.where("_alone IS NULL").select(F.col("_of").alias("_pool"), F.col("_parts").alias("_pool_parts"))
    blocks = kinds.where("_parts > 0").select(
        F.col("_of").alias("_with"), F.col("_alone").alias("_other_alone"), "_parts",
        F.explode(F.expr("sequence(0L, _parts - 1)")).alias("_place"),
    ).select("_with", "_other_alone", F.xxhash64("_with", "_other_alone", "_place").alias("other"))
    placed = (
        large.join(pooled, F.col("_group") == F.col("_pool"))
        .join(alone, F.expr("_group = _of AND _joined = _alone"), "left")
        .withColumn("block", F.xxhash64("_group", "_alone", F.pmod(F.xxhash64(row_id), F.coalesce("_parts", "_pool_parts"))))
    )
    met = placed.join(blocks, F.expr("_group = _with AND coalesce(_alone <> _other_alone, true)"))
    return met.select(
        *columns, "block", F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other")).alias("tile"),
        (F.col("block") != F.col("other")).alias("across"),
    )


def runs(keys: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """An order that puts equal keys together, and the begin and end of each run of two or more."""
    order = np.argsort(keys, kind="stable")
    cuts = np.flatnonzero(np.diff(keys[order])) + 1
    begins, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(keys)]))
    several = ends - begins > 1
    return order, list(zip(begins[several].tolist(), ends[several].tolist(), strict=True))

"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.session import stored

#: Links that one task connects at once.
LINKS = 100_000


def connected_components(links: DataFrame, *, size: int = LINKS) -> DataFrame:
    """The smallest reachable id of every linked id.

    ``links`` has the whole-number columns ``a`` and ``b``; direction, repeats and loops do not
    matter, and links with a null end are ignored. Returns ``id`` and
    ``component``, one row per id that has a link to another one.

    Links are dealt by their larger end into parts of about ``size``. Each part is connected
    by itself, which leaves every id linked to the smallest one that it reaches there. Then
    each part is told where the ids that it links to are linked themselves, and connects
    again, until nothing is left to tell. An id with very many links is told once to each
    part, so it never fills a task.
    """
    pairs = stored(
        links.where("a <> b").select(F.greatest("a", "b").cast("long").alias("u"), F.least("a", "b").cast("long").alias("v")), "links"
    )
    parts = max(1, -(-pairs.count() // size))
    part = F.pmod(F.xxhash64("u"), F.lit(parts)).alias("part")
    edges = stored(_connected(pairs.select("u", "v", part, F.lit(False).alias("told"))), "links")
    while parts > 1:
        asked = edges.groupBy("v").agg(F.collect_set(part).alias("parts"))
        above = edges.select(F.col("u").alias("v"), F.col("v").alias("above"))
        told = stored(asked.join(above, "v").select(F.col("v").alias("u"), F.col("above").alias("v"), F.explode("parts").alias("part")), "told")
        if told.isEmpty() and edges.where("away").isEmpty():
            break
        dealt = edges.select("u", "v", part, F.lit(False).alias("told")).union(told.select("*", F.lit(True)))
        edges = stored(_connected(dealt), "links")
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(roots)


def _connected(dealt: DataFrame) -> DataFrame:
    """Every id of a part with the smallest id that it reaches there.

    ``away`` marks ids whose own links lie in another part. What a part was told of
    them is left out where it learned nothing new.
    """

    def connect(part: pa.Table) -> pa.Table:
        u, v, told = (part[c].to_numpy() for c in ("u", "v", "told"))
        ids, ends = np.unique(np.concatenate((u, v)), return_inverse=True)
        above, below = ends[: len(u)], ends[len(u) :]
        root = forest(len(ids), above, below)
        own, known = np.zeros(len(ids), bool), np.zeros(len(ids), bool)
        own[above[~told]] = True
        known[above[told & (root[above] == below)]] = True
        kept = np.flatnonzero((root != np.arange(len(ids))) & (own | ~known))
        return pa.table({"u": ids[kept], "v": ids[root[kept]], "away": ~own[kept]})

    return dealt.groupBy("part").applyInArrow(connect, "u long, v long, away boolean")


def forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` points, the smallest point that the links a-b connect it to."""
    root = np.arange(n)
    while len(a):
        least = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], least)
        np.minimum.at(root, root[b], least)
        root = root[root]
        if (root == before).all() and (root[a] == root[b]).all():
            break
    return root

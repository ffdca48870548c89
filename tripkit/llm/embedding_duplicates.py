"""Near-duplicate embeddings: exact links at a cosine threshold from 8-bit products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.llm.components import connected_components, forest
from tripkit.llm.tiles import runs, tiled
from tripkit.session import stored

#: Vectors that are compared at once.
TILE = 4096


def embedding_duplicates(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", *,
    threshold: float = 0.93, tile: int = TILE,
) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``threshold``.

    Returns one row per input row: ``id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id reachable over links) and ``kept`` (whether
    that is the row itself). Rows without a label, and vectors that are null, empty,
    zero or hold a null, infinite or NaN component, have no links; neither have rows
    without an id. Only vectors of equal length are compared.

    Equal vectors are compared once, and count as often as they occur. All others
    of a label meet in tiles of bounded size. A tile multiplies 8-bit vectors; with
    the quantisation error of each vector the product bounds the true cosine, and
    only pairs that may reach the threshold are computed in double precision.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")
    )
    finite = "forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    usable = F.expr(f"id IS NOT NULL AND label IS NOT NULL AND coalesce({finite} AND exists(vector, x -> x <> 0), false)")
    classes = stored(
        rows.where(usable).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .withColumn("class", F.xxhash64("label", F.size("vector"))),
        "vectors",
    )
    compared = stored(
        tiled(classes.select("class", "id", "copies", "vector"), "class", "id", tile).groupBy("tile").applyInArrow(
            _comparer(threshold), "a long, b long, links long"
        ),
        "compared",
    )
    groups = connected_components(compared.select("a", "b")).withColumnRenamed("id", "class_id")
    links = compared.groupBy(F.col("a").alias("class_id")).agg(F.sum("links").alias("links"))
    described = classes.withColumnRenamed("id", "class_id").join(groups, "class_id", "left").join(links, "class_id", "left")
    described = described.select(
        "label", "vector", F.coalesce("component", "class_id").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )
    alone = F.when(usable, True)
    result = rows.withColumn("usable", alone).join(
        described.withColumn("usable", F.lit(True)), ["usable", "label", "vector"], "left"
    )
    return result.select(
        "id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    ).withColumn("kept", F.expr("id <=> component_id"))


def _comparer(threshold: float):
    """Compares the vectors of a tile.

    Returns for each vector the copies that it links to in this tile, and one link
    towards the smallest vector that its links lead to; as many rows as vectors.
    """

    def compare(tile: pa.Table) -> pa.Table:
        tile = tile.combine_chunks()
        group, ids, copies, block, across = (tile[c].to_numpy() for c in ("class", "id", "copies", "block", "across"))
        values = tile["vector"].combine_chunks()
        bounds, flat = values.offsets.to_numpy(), values.values.to_numpy().astype(np.float64)
        order, found = runs(group)
        out = []
        for begin, end in found:
            rows = order[begin:end]
            rows = rows[np.argsort(ids[rows])]
            vectors = np.stack([flat[bounds[r] : bounds[r + 1]] for r in rows])
            parts = block[rows] if across[rows[0]] else None
            a, b = linked_pairs(vectors, threshold, parts)
            linked = np.bincount(a, copies[rows[b]], len(rows)) + np.bincount(b, copies[rows[a]], len(rows))
            root = forest(len(rows), a, b)
            some = np.flatnonzero(linked)
            out.append((ids[rows[some]], ids[rows[root[some]]], linked[some].astype(np.int64)))
        columns = [np.concatenate([x[k] for x in out]) if out else np.zeros(0, np.int64) for k in range(3)]
        return pa.table(dict(zip(("a", "b", "links"), columns, strict=True)))

    return compare


def linked_pairs(
    vectors: np.ndarray, threshold: float, parts: np.ndarray | None = None, step: int = 1024
) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of rows (a < b) whose cosine in double precision reaches the threshold.

    With ``parts``, only pairs from different parts. For unit vectors x, y and their
    quantised forms p, q the cosine is at most p.q + |x - p| + |p| |y - q|.
    """
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    norms = np.sqrt((scaled * scaled).sum(axis=1))
    unit = scaled / norms[:, None]
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    error = np.sqrt(((unit - codes * scale[:, None]) ** 2).sum(axis=1))
    length = 1 + error
    # Sums of products of 8-bit values are exact in single precision up to a thousand dimensions.
    wide = codes.astype(np.float32 if vectors.shape[1] <= 1024 else np.float64)
    found = []
    for first in range(0, len(vectors), step):
        some = slice(first, first + step)
        product = wide[some] @ wide[first:].T
        bound = product * scale[some, None] * scale[first:] + error[some, None] + length[some, None] * error[first:]
        near = np.triu(bound >= threshold - 1e-9, 1)
        if parts is not None:
            near &= parts[some, None] != parts[first:]
        a, b = np.nonzero(near)
        for k in range(0, len(a), 200_000):
            i, j = a[k : k + 200_000] + first, b[k : k + 200_000] + first
            exact = np.einsum("ij,ij->i", scaled[i], scaled[j]) / (norms[i] * norms[j])
            found.append((i[exact >= threshold], j[exact >= threshold]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))

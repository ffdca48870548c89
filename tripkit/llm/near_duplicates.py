"""Near-duplicate documents: a similarity join along chosen paths of minwise tokens.

Documents are sets of word shingles. Texts with the same set are joined first, so
that copies cost one comparison however many there are. Each remaining document
then descends several independent trees: at every node it follows a few minwise
tokens of its set, and documents that choose the same token meet in the same
child. Similar documents keep meeting, others part. Small nodes are compared
exhaustively, by sketches; a node that stays wide after a few levels is compared
in blocks. Documents whose sketches are close form clumps, and within each clump
the full sets decide which documents are linked. In wide nodes and clumps, documents
that a few leaders already connect are not compared with each other again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.llm import wordcodes
from tripkit.llm.components import connected_components, forest
from tripkit.llm.tiles import connecting_links, runs
from tripkit.session import stored

#: Minwise tokens kept per document.
TOKENS = 64
#: Tokens that a document follows at each node.
BRANCHES = 2
#: Documents up to which a node is compared as a whole.
NODE = 2000
#: Levels below the first at which wider nodes branch.
LEVELS = 3
#: Documents whose full sets are compared at once.
CLUMP = 1000

_FACTORS = wordcodes.mix(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
    width: int = 5, percent: int = 80, recall: float = 0.99999, node: int = NODE, clump: int = CLUMP,
) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union.

    ``width`` is the number of words in a shingle and ``recall`` the share of
    links at the threshold that the trees are to find. ``node`` and ``clump`` bound the
    documents that one task compares by sketches and by full sets. Returns ``id``,
    ``n_shingles``, ``component_id`` (the smallest id reachable over links) and
    ``kept`` (whether that is the document itself), one row per input row.

    A text shorter than a shingle is one shingle; null and empty texts have no
    shingles and no links. A row without an id keeps its row, has no component
    and is kept. Rows that repeat an id count as one document.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = stored(_sketches(rows, width), "sketches")
    classes = (
        sketches.where("id IS NOT NULL AND n_shingles > 0")
        .groupBy("content").agg(F.min("id").alias("class_id"))
    )
    tokens = stored(
        sketches.join(classes, (sketches.id == classes.class_id) & (sketches.content == classes.content), "left_semi")
        .select("id", "tokens"),
        "tokens",
    )
    clumps = connected_components(_close(tokens, percent / 100, recall, node))
    sets = _sets(rows.join(clumps.select("id"), "id", "left_semi"), width).join(clumps, "id")
    grouped = connected_components(_linked(stored(sets, "sets"), percent, clump)).withColumnRenamed("id", "class_id")
    component = classes.join(grouped, "class_id", "left").select(
        "content", F.coalesce("component", "class_id").alias("component")
    )
    result = sketches.join(component, "content", "left").select(
        "id", "n_shingles", F.expr("IF(id IS NULL OR n_shingles = 0, id, component)").alias("component_id")
    )
    return result.withColumn("kept", F.expr("id <=> component_id"))


def _sketches(rows: DataFrame, width: int) -> DataFrame:
    """Size, digest and minwise tokens of every document's shingle set."""
    schema = pa.schema(
        [("id", pa.int64()), ("n_shingles", pa.int64()), ("content", pa.binary()), ("tokens", pa.list_(pa.int32()))]
    )

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in wordcodes.words(batch["text"], wordcodes.NOT_SPACE):
                codes, bounds = wordcodes.distinct_per_text(*wordcodes.shingles(found, width))
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                tokens = np.zeros((len(sizes), TOKENS), np.int32)
                digest = np.zeros((len(sizes), 2), np.uint64)
                if len(full):
                    for k, factor in enumerate(_FACTORS):
                        high = (codes * factor).view(np.uint32)[1::2]
                        tokens[full, k] = np.minimum.reduceat(high, bounds[full]).view(np.int32)
                    digest[full, 0] = np.add.reduceat(codes, bounds[full])
                    digest[full, 1] = np.add.reduceat(wordcodes.mix(codes ^ _FACTORS[0]), bounds[full])
                offsets = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * TOKENS)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].slice(found.first, len(sizes)).cast(pa.int64()),
                        pa.array(sizes.astype(np.int64)),
                        pa.array([d.tobytes() for d in digest], pa.binary()),
                        pa.ListArray.from_arrays(offsets, pa.array(tokens.ravel())),
                    ],
                    schema=schema,
                )

    return rows.mapInArrow(sketch, "id long, n_shingles long, content binary, tokens array<int>")


def _sets(rows: DataFrame, width: int) -> DataFrame:
    """The full shingle set of every document."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in wordcodes.words(batch["text"], wordcodes.NOT_SPACE):
                codes, bounds = wordcodes.distinct_per_text(*wordcodes.shingles(found, width))
                sets = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(codes.view(np.int64)))
                ids = batch["id"].slice(found.first, len(sets)).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([ids, sets], names=["id", "shingles"])

    return rows.mapInArrow(shingle, "id long, shingles array<long>")


def _close(tokens: DataFrame, similarity: float, recall: float, size: int) -> DataFrame:
    """Links that connect all documents whose sketches may belong to similar sets.

    Sketches of sets at the threshold fall below the bound used here, five
    standard errors lower, about once in a million pairs.
    """
    least = math.floor(TOKENS * similarity - 5 * math.sqrt(TOKENS * similarity * (1 - similarity)))

    def compare(tile: pa.Table) -> pa.Table:
        tile = tile.combine_chunks()
        node, ids, block, across = (tile[c].to_numpy() for c in ("node", "id", "block", "across"))
        sketch = tile["tokens"].combine_chunks().flatten().to_numpy().reshape(-1, TOKENS)
        order, found = runs(node)
        links = []
        for begin, end in found:
            rows = order[begin:end]
            a, b = [], []
            for k in range(0, len(rows), 64):
                some = rows[k : k + 64]
                same = np.zeros((len(some), len(rows)), np.uint8)
                for t in range(TOKENS):
                    same += sketch[some, t][:, None] == sketch[rows, t]
                near = same >= least
                if across[rows[0]]:
                    near &= block[some][:, None] != block[rows]
                i, j = np.nonzero(near)
                a.append(i + k)
                b.append(j)
            root = forest(len(rows), np.concatenate(a), np.concatenate(b))
            moved = np.flatnonzero(root != np.arange(len(rows)))
            links.append((ids[rows[moved]], ids[rows[root[moved]]]))
        return _as_links(links)

    nodes = stored(_together(_roots(tokens, _trees(similarity, recall))), "nodes")
    ready = None
    for _ in range(LEVELS):
        wide = stored(nodes.groupBy("node").agg(F.count("*").alias("n")).where(f"n > {size}").select("node"), "wide-nodes")
        below = stored(_together(_children(nodes.join(wide, "node", "left_semi"), tokens)), "nodes")
        narrow = nodes.join(wide, "node", "left_anti")
        ready = ready.union(narrow) if ready else narrow
        nodes = below
        if nodes.isEmpty():
            break
    found = connecting_links(
        ready.union(nodes), "node", "id", size,
        lambda dealt: dealt.join(tokens, "id").groupBy("tile").applyInArrow(compare, "a long, b long"),
    )
    return stored(found.distinct(), "close")


def _linked(sets: DataFrame, percent: int, size: int) -> DataFrame:
    """Links that connect all documents of each clump whose full sets overlap enough."""

    def compare(tile: pa.Table) -> pa.Table:
        tile = tile.combine_chunks()
        clump, ids, block, across = (tile[c].to_numpy() for c in ("component", "id", "block", "across"))
        shingles = tile["shingles"].combine_chunks()
        bounds, codes = shingles.offsets.to_numpy(), shingles.values.to_numpy()
        order, found = runs(clump)
        links = []
        for begin, end in found:
            rows = order[begin:end]
            sizes = bounds[rows + 1] - bounds[rows]
            common = _overlaps([codes[bounds[r] : bounds[r + 1]] for r in rows])
            near = 100 * common >= percent * (sizes[:, None] + sizes - common)
            if across[rows[0]]:
                near &= block[rows][:, None] != block[rows]
            root = forest(len(rows), *np.nonzero(near))
            moved = np.flatnonzero(root != np.arange(len(rows)))
            links.append((ids[rows[moved]], ids[rows[root[moved]]]))
        return _as_links(links)

    return connecting_links(
        sets, "component", "id", size, lambda dealt: dealt.groupBy("tile").applyInArrow(compare, "a long, b long")
    )


def _overlaps(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """The number of codes that every two sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, code, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[code] > 1
    owner, code = owner[shared], (np.cumsum(uses > 1) - 1)[code[shared]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    common = np.zeros((len(sets), len(sets)), np.int64)
    for first in range(0, int(code[-1]) + 1 if len(code) else 0, columns):
        begin, end = np.searchsorted(code, (first, first + columns))
        has = np.zeros((len(sets), min(columns, int(code[-1]) + 1 - first)), np.float32)
        has[owner[begin:end], code[begin:end] - first] = 1
        common += (has @ has.T).astype(np.int64)
    return common


def _as_links(links: list[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
    ends = [np.concatenate([x[k] for x in links]) if links else np.zeros(0, np.int64) for k in (0, 1)]
    return pa.table({"a": ends[0].astype(np.int64), "b": ends[1].astype(np.int64)})


def _trees(similarity: float, recall: float) -> int:
    """Trees needed for a pair at the threshold to meet with probability ``recall``.

    A pair parts in one tree with the probability q that no common path survives:
    the smallest solution of q = (1 - similarity * (1 - q)) ** BRANCHES.
    """
    parted = 0.0
    for _ in range(1000):
        parted = (1 - similarity * (1 - parted)) ** BRANCHES
    return max(1, math.ceil(math.log(1 - recall) / math.log(parted)))


def _roots(tokens: DataFrame, trees: int) -> DataFrame:
    """The first nodes of every tree: the tokens at the tree's first positions."""
    at = [F.xxhash64(F.lit(k), F.element_at("tokens", k % TOKENS + 1)) for k in range(trees * BRANCHES)]
    return tokens.select(F.explode(F.array(*at)).alias("node"), "id")


def _children(nodes: DataFrame, tokens: DataFrame) -> DataFrame:
    """The nodes below: each node chooses positions, each document has its token there."""
    place = [F.pmod(F.xxhash64("node", F.lit(k)), F.lit(TOKENS)).cast("int") for k in range(BRANCHES)]
    below = [F.xxhash64("node", p, F.element_at("tokens", p + 1)) for p in place]
    return nodes.join(tokens, "id").select(F.explode(F.array_distinct(F.array(*below))).alias("node"), "id")


def _together(nodes: DataFrame) -> DataFrame:
    """Only nodes that hold more than one document."""
    shared = nodes.groupBy("node").agg(F.count("*").alias("n")).where("n > 1").select("node")
    return nodes.join(shared, "node", "left_semi")

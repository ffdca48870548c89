"""Packing documents into training sequences of a fixed number of tokens."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.llm.byte_bpe import byte_bpe
from tripkit.session import stored

#: Pieces that are packed together. The loss against one common packing is below one sequence per group.
GROUP = 20_000


def pack(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", *,
    capacity: int = 2048, separator: int = 0, group: int = GROUP,
) -> DataFrame:
    """Place every document's tokens in as few sequences of ``capacity`` tokens as possible.

    ``tokenizer`` is the path of a byte-level BPE file that all workers can open.
    A document is its ids and then ``separator``; null and empty texts are the
    separator alone. Only documents longer than a sequence are cut, into full pieces
    behind a first one that may be shorter. Returns one row per piece: ``id``,
    ``piece``, ``start`` (ids of the document before it), ``length``, ``ids_crc32``
    (over little-endian unsigned 32-bit ids), ``sequence_id`` and ``offset``.

    Pieces are dealt at random into groups of about ``group``, each packed by one
    task from numbers alone; no text leaves the task that encodes it.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pieces = stored(_pieces(rows, tokenizer, capacity, separator), "pieces")
    groups = max(1, -(-pieces.count() // group))

    def place(key: tuple[pa.Scalar, ...], members: pa.Table) -> pa.Table:
        bins, offsets = fill(members["length"].to_numpy(), capacity)
        members = members.drop_columns(["part"])
        members = members.append_column("sequence_id", pa.array(bins + (key[0].as_py() << 32)))
        return members.append_column("offset", pa.array(offsets))

    part = F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(groups)).alias("part")
    schema = "id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return pieces.select("*", part).groupBy("part").applyInArrow(place, schema)


def _pieces(rows: DataFrame, tokenizer: str, capacity: int, separator: int) -> DataFrame:
    names = ("id", "piece", "start", "length", "ids_crc32")
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe(tokenizer)
        for batch in batches:
            out = []
            for doc, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                ids = np.append(encoder.encode(text.as_py() or ""), separator).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                edges = [0, *range(first, len(ids) + 1, capacity)]
                for k, (begin, end) in enumerate(zip(edges, edges[1:], strict=False)):
                    out.append((doc, k, begin, end - begin, zlib.crc32(ids[begin:end].tobytes())))
            columns = zip(*out, strict=True) if out else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=names)

    return rows.mapInArrow(cut, "id long, piece int, start long, length long, ids_crc32 long")


def fill(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """A bin for every length, and its offset there.

    Lengths first go, longest first, where they leave the smallest gap. Then
    :func:`improve` shifts weight from emptier to fuller bins until no bin can be
    emptied any more.
    """
    bins = np.zeros(len(lengths), np.int64)
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    gaps = 0  # bit g is set while some bin has a gap of g
    count = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = gaps >> length
        if fitting:
            gap = length + (fitting & -fitting).bit_length() - 1
            at = free[gap].pop()
            if not free[gap]:
                gaps ^= 1 << gap
        else:
            gap, at = capacity, count
            count += 1
        bins[item] = at
        free[gap - length].append(at)
        gaps |= 1 << (gap - length)
    bins = improve(lengths, bins, capacity)
    order = np.lexsort((np.arange(len(bins)), bins))
    before = np.cumsum(lengths[order]) - lengths[order]
    first = np.searchsorted(bins[order], bins[order])
    offsets = np.zeros(len(bins), np.int64)
    offsets[order] = before - before[first] if len(bins) else 0
    return bins, offsets


def improve(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Local search: empty bins by moving or exchanging documents with fuller ones.

    The emptiest bin gives a document away to a bin with room, or exchanges one
    for a shorter one, or two for one, of a fuller bin. Each step moves weight from
    an emptier to a fuller bin, so the sum of squared fills grows and the search ends.
    A round tries every underfull bin. The search ends at the fewest bins that can
    hold all documents, after a round without a step, or after two that emptied no bin.
    """
    bins = bins.copy()
    fills = np.bincount(bins, weights=lengths).astype(np.int64)
    fewest, idle = -(-int(lengths.sum()) // capacity), 0
    while idle < 2 and np.count_nonzero(fills) > fewest:
        before = np.count_nonzero(fills)
        items = np.flatnonzero(fills[bins] < capacity)  # documents of full bins never move
        if not _round(items, lengths[items].astype(np.int64), bins, fills, capacity, fewest):
            break
        idle = 0 if np.count_nonzero(fills) < before else idle + 1
    return np.unique(bins, return_inverse=True)[1].astype(np.int64)


def _round(items, sizes, bins, fills, capacity, fewest):
    """Try to empty each bin once, the emptiest first; the number of steps taken."""
    left, steps = np.count_nonzero(fills), 0
    at = bins[items]
    for source in np.argsort(fills, kind="stable").tolist():
        if left == fewest:
            break
        if not 0 < fills[source] < capacity:
            continue
        while fills[source]:
            step = _step(sizes, at, fills, source, capacity)
            if step is None:
                break
            steps += 1
            given, taken, target = step
            at[given], at[taken] = target, source
            shift = int(sizes[given].sum() - sizes[taken].sum())
            fills[target] += shift
            fills[source] -= shift
        left -= not fills[source]
    bins[items] = at
    return steps


def _step(sizes, at, fills, source, capacity):
    """Documents that ``source`` gives and takes, and the bin it deals with; None if nothing helps."""
    own = np.flatnonzero(at == source)
    mine, which = np.unique(sizes[own], return_index=True)
    others = (fills >= fills[source]) & (fills < capacity)
    others[source] = False
    gaps = np.where(others, capacity - fills, -1)
    fitting = mine[mine <= gaps.max()]
    if len(fitting):
        targets = np.flatnonzero(gaps >= fitting[-1])
        return own[which[[len(fitting) - 1]]], own[:0], int(targets[np.argmin(gaps[targets])])
    # The largest total that a bin can hold in place of a document of each size, and of any size up to it.
    gap = gaps[at]
    reach = np.zeros(capacity + 1, np.int64)
    open_to = np.flatnonzero(gap > 0)
    np.maximum.at(reach, sizes[open_to], sizes[open_to] + gap[open_to])
    reach = np.maximum.accumulate(reach)
    one, two = np.triu_indices(len(mine), 1)
    twice = np.flatnonzero(np.bincount(np.searchsorted(mine, sizes[own])) > 1)
    weights = np.concatenate((mine, mine[one] + mine[two], 2 * mine[twice]))
    taken = np.searchsorted(reach, weights)  # the shortest document that each total can replace
    gain = weights - taken
    best = int(np.argmax(gain))
    if gain[best] <= 0:
        return None
    if best < len(mine):
        given = own[which[[best]]]
    elif best < len(mine) + len(one):
        given = own[which[[one[best - len(mine)], two[best - len(mine)]]]]
    else:
        given = own[sizes[own] == mine[twice[best - len(mine) - len(one)]]][:2]
    fits = open_to[(sizes[open_to] == taken[best]) & (gap[open_to] >= gain[best])]
    other = fits[np.argmin(gap[fits])]
    return given, np.array([other]), int(at[other])

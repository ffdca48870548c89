"""Removing passages that occur more than once, by a sparse suffix array.

A passage is repeated if its bytes also start anywhere else. Comparing the suffix
at every byte would take many times the size of the corpus, so suffixes are taken
only at anchors: each window of ``length`` bytes has as its anchor the short
substring with the smallest code. Equal windows have equal anchors at equal
places, so only windows around the same anchor need comparing. A segment is the
text of neighbouring windows with a common anchor.

* An anchor that occurs once ends the search for all windows around it.
* Segments with equal text are repeated throughout, however many there are.
* One of each of the others goes to a bucket of suffixes: sampled splitters divide
  them by their leading text, the anchor, and each bucket sorts the suffixes at its
  windows by multikey quicksort and compares neighbours. Equal windows have equal
  leading text, so they never lie on two sides of a splitter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.llm import wordcodes
from tripkit.llm.frequent import join_dealt
from tripkit.session import stored

#: Bytes of an anchor.
ANCHOR = 40
#: Segments that one bucket compares at once.
BUCKET = 40_000


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, length: int = 200) -> DataFrame:
    """Cut every byte that a repeated string of ``length`` bytes covers.

    Strings are judged on the input, may overlap, and lie within one document.
    Returns one row per input row: ``id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (runs of removed bytes), ``kept_sha256`` (of the bytes that stay, in order) and
    ``kept`` (these bytes; a cut may fall within a character). Null texts are empty;
    texts shorter than ``length`` stay whole. All copies of a text are cut alike.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("code"), F.octet_length(text).alias("n_bytes")
    )
    segments = stored(_segments(rows, length), "segments")
    anchors = stored(
        segments.groupBy("anchor").agg(F.count("*").alias("uses"), (F.min("content") != F.max("content")).alias("mixed"))
        .where("uses > 1"),
        "anchors",
    )
    shared = stored(join_dealt(segments, anchors, ["anchor"], ["code", "id", "first"]), "shared")
    place = F.struct("code", "n_bytes", "id", "first", "starts", "lead")
    contents = stored(
        shared.groupBy("anchor", "content", "mixed").agg(F.count("*").alias("copies"), F.min(place).alias("place")), "contents"
    )
    again = contents.where("copies > 1").select("anchor", "content", F.col("copies").alias("uses"))
    whole = join_dealt(shared, again, ["anchor", "content"], ["code", "id", "first"]).select(
        "code", "n_bytes", F.col("first").alias("begin"), F.expr(f"first + starts - 1 + {length}").alias("end")
    )
    parts = _compared(rows, contents.where("mixed"), length)
    spans = whole.union(parts).groupBy("code", "n_bytes").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    return _cut(rows.join(spans, ["code", "n_bytes"], "left").select("id", "text", "spans"))


def _segments(rows: DataFrame, length: int) -> DataFrame:
    """All segments: their first window, their number of windows, and the codes of anchor and text."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, text_start in wordcodes.blocks(batch["text"]):
                if len(data) < length:
                    continue
                passages = wordcodes.Passages(data)
                anchor = _least(passages.all_of(ANCHOR), length - ANCHOR + 1)
                text = np.repeat(np.arange(len(text_start) - 1), np.diff(text_start))[: len(anchor)]
                inside = np.arange(len(anchor)) + length <= text_start[text + 1]
                fresh = np.ones(len(anchor), bool)
                fresh[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
                begin = np.flatnonzero(fresh & inside)
                if not len(begin):
                    continue
                last = np.flatnonzero(inside & np.concatenate((fresh[1:] | ~inside[1:], [True])))
                owner = text[begin]
                part = batch.select(["code", "n_bytes", "id"]).take(pa.array(owner + first))
                yield pa.RecordBatch.from_arrays(
                    [
                        *part.columns, pa.array((begin - text_start[owner]).astype(np.int32)),
                        pa.array((last - begin + 1).astype(np.int32)), pa.array((anchor[begin] - begin).astype(np.int16)),
                        pa.array(passages.codes(anchor[begin], anchor[begin] + ANCHOR).view(np.int64)),
                        pa.array(passages.codes(begin, last + length).view(np.int64)),
                    ],
                    names=["code", "n_bytes", "id", "first", "starts", "lead", "anchor", "content"],
                )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.select("id", "text", "code", "n_bytes").mapInArrow(
        split, f"code long, n_bytes int, id {kind}, first int, starts int, lead short, anchor long, content long"
    )


def _least(codes: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` codes, the place of the smallest, the first of equal ones."""
    n = len(codes) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    rank = np.full(-(-len(codes) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    rank[: len(codes)] = (codes >> np.uint64(32) << np.uint64(32)) | np.arange(len(codes), dtype=np.uint64)
    rows = rank.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(behind[:n], ahead[width - 1 : width - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _compared(rows: DataFrame, contents: DataFrame, length: int) -> DataFrame:
    """The repeated parts of segments whose anchor also occurs with other text around it.

    A very frequent anchor has several buckets; each sees all its segments but
    compares only its own share of their windows.
    """
    shares = contents.groupBy("anchor").agg(F.ceil(F.count("*") / BUCKET).cast("int").alias("shares"))
    wanted = (
        contents.join(shares, "anchor")
        .select("place.*", F.struct("anchor", "content", "copies", "shares", "place.first", "place.starts", "place.lead").alias("segment"))
        .groupBy("code", "n_bytes", "id").agg(F.collect_list("segment").alias("segments"))
        .withColumnRenamed("id", "owner")
    )
    found = rows.join(wanted, ["code", "n_bytes"]).where("id <=> owner").select("code", "n_bytes", "text", "segments")
    size = f"segment.starts - 1 + {length}"
    texts = stored(
        found.select("code", "n_bytes", F.encode("text", "utf-8").alias("bytes"), F.explode("segments").alias("segment"))
        .select("code", "n_bytes", "segment.*", F.expr(f"substring(bytes, segment.first + 1, {size})").alias("bytes")),
        "suffixes",
    )
    texts = texts.withColumn("leading", F.expr(f"substring(bytes, lead + 1, {ANCHOR})"))
    dealt = texts.withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
    buckets = max(1, -(-texts.count() // BUCKET))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, pieces, ats, owners, places = [], [], [], [], []
        count = size = 0
        for batch in batches:
            data, bounds = wordcodes.text_buffers(batch["bytes"])
            for k in range(0, len(batch), 5000):
                edge = bounds[k : k + 5001]
                starts = batch["starts"].slice(k, 5000).to_numpy().astype(np.int64)
                owner = np.repeat(np.arange(len(starts)), starts)
                place = np.arange(len(owner)) - np.repeat(np.cumsum(starts) - starts, starts)
                at = edge[owner] - edge[0] + place
                text = data[edge[0] : edge[-1]]
                share, shares = (batch[c].slice(k, 5000).to_numpy()[owner].astype(np.uint64) for c in ("share", "shares"))
                own = np.ones(len(at), bool)
                if shares.max() > 1:
                    own = wordcodes.Passages(text).codes(at, at + length) % shares == share
                pieces.append(text)
                ats.append(at[own] + size)
                size += len(text)
                owners.append((owner[own] + k + count).astype(np.int32))
                places.append(place[own].astype(np.int16))
            kept.append(batch.select(["code", "n_bytes", "first", "copies", "content"]))
            count += len(batch)
        if not count:
            return
        table = pa.Table.from_batches(kept)
        at, owner, place = (np.concatenate(x) for x in (ats, owners, places))
        order, group = equal_suffixes(np.concatenate(pieces), at, length)
        owner, place = owner[order], place[order]
        content = table["content"].to_numpy()[owner]
        first = np.searchsorted(group, np.arange(group[-1] + 1 if len(group) else 0))
        differs = np.bincount(group, content != content[first][group]) > 0
        found = differs[group] & (table["copies"].to_numpy()[owner] == 1)
        owner, place = owner[found], place[found].astype(np.int64)
        order = np.lexsort((place, owner))
        owner, place = owner[order], place[order]
        edge = np.concatenate(([True], (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1))) if len(owner) else np.zeros(0, bool)
        begin = np.flatnonzero(edge)
        end = np.append(begin[1:], len(owner)) - 1 if len(begin) else begin
        part = table.select(["code", "n_bytes"]).take(pa.array(owner[begin]))
        offset = table["first"].to_numpy()[owner[begin]]
        part = part.append_column("begin", pa.array((offset + place[begin]).astype(np.int32)))
        part = part.append_column("end", pa.array((offset + place[end] + length).astype(np.int32)))
        yield from part.to_batches()

    return dealt.repartitionByRange(buckets, "leading", "share").mapInArrow(compare, "code long, n_bytes int, begin int, end int")


def equal_suffixes(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes that share their first ``length`` bytes with another one, sorted by them, and their groups from 0.

    Multikey quicksort with eight bytes as one key: each pass sorts the suffixes of
    a group by their next key, unless all have the same, which divides the group, and
    leaves out those that stand alone. ``at`` holds the places of the suffixes in ``data``.
    """
    keys = np.ndarray(max(0, len(data) - 7), ">u8", data.tobytes(), strides=(1,))
    order, group = np.arange(len(at)), np.zeros(len(at), np.int64)
    for depth in range(0, length, 8):
        key = keys[at[order] + min(depth, length - 8)].astype(np.uint64)
        begin = np.flatnonzero(np.diff(group, prepend=-1))
        size = np.diff(begin, append=len(group))
        differs = key != np.repeat(key[begin], size)
        mixed = np.flatnonzero(np.repeat(np.add.reduceat(differs, begin, dtype=np.int64) > 0, size)) if len(begin) else begin
        rank = mixed[np.lexsort((key[mixed], group[mixed]))]
        order[mixed], key[mixed] = order[rank], key[rank]
        fresh = np.ones(len(order) + 1, bool)
        fresh[1:-1] = (group[1:] != group[:-1]) | (key[1:] != key[:-1])
        shared = ~(fresh[:-1] & fresh[1:])
        order, group = order[shared], np.cumsum(fresh[:-1])[shared]
    return order, np.unique(group, return_inverse=True)[1]


def _cut(rows: DataFrame) -> DataFrame:
    schema = pa.schema([
        ("id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
        ("kept_sha256", pa.string()), ("kept", pa.binary()),
    ])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch["text"], batch["spans"].to_pylist(), strict=True):
                text = text.as_py().encode()
                kept, at, runs = [], 0, 0
                for span in sorted(spans or [], key=lambda s: s["begin"]):
                    if span["begin"] > at or not runs:
                        kept.append(text[at : span["begin"]])
                        runs += 1
                    at = max(at, span["end"])
                kept = b"".join([*kept, text[at:]])
                out.append((len(text), len(text) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept))
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), schema.types[1:], strict=True)] if out else [pa.array([], t) for t in schema.types[1:]]
            yield pa.RecordBatch.from_arrays([batch["id"].cast(pa.int64()), *columns], schema=schema)

    return rows.mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")

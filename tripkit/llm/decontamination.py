"""Finding benchmark questions and answers inside documents.

Texts are compared as words: runs of ASCII letters, digits and characters beyond
ASCII, with A-Z read as a-z. Every run of ``width`` words of a benchmark item is a
window; an item of fewer words is one window. All windows go into one Aho-Corasick
automaton over word numbers, so each document is read once whatever the number of
windows, and every hit is mapped back to where its words stand in the original text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripkit.llm import wordcodes
from tripkit.session import stored

#: Bytes of benchmark text that one automaton holds; a larger benchmark is searched in several passes.
BLOCK_BYTES = 4_000_000

_RESULT = "n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
    item_col: str = "item_id", item_text_col: str = "text", width: int = 13, share: float = 0.05,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The words of every document that lie inside an occurrence of a benchmark window.

    Returns one row per document: ``id``, ``n_words``, ``n_hit``, ``items`` (the ids
    of the items found, as sorted distinct strings), ``spans`` (byte offsets of the
    hit passages in the original UTF-8 text, end exclusive) and ``contaminated``:
    whether at least ``share`` of the words are hit. Null and empty texts have no
    words. Items without words are never found; hits of items without an id count,
    but cannot be named. Repeated items and rows are harmless. An id can be of any
    type, also a struct of the whole row, which then needs no join with the result.

    The benchmark is sent to the workers in blocks of at most ``block_bytes``, so
    its size is bounded for every worker; documents pass once per block.
    """
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumns(
        {"n_words": F.lit(0).cast("long"), "items": F.expr("CAST(array() AS array<string>)"),
         "spans": F.expr("CAST(array() AS array<struct<start:int,end:int>>)"), "n_hit": F.lit(0).cast("long")}
    )
    blocks = _blocks(benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")), block_bytes)
    for k, block in enumerate(blocks):
        found = _search(stored(found, "searched") if k else found, block, width)
    share_hit = F.expr(f"n_hit > 0 AND n_hit >= CAST({share} AS DECIMAL(10, 6)) * n_words")
    return found.select("id", "n_words", "n_hit", "items", "spans", share_hit.alias("contaminated"))


def _blocks(items: DataFrame, block_bytes: int) -> Iterator[list[tuple[str | None, str]]]:
    """The benchmark's items in blocks of bounded size; one empty block if there are none."""
    block, size = [], 0
    for item, text in items.where("text IS NOT NULL").distinct().toLocalIterator():
        if block and size + len(text) * 4 > block_bytes:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text) * 4
    yield block


@lru_cache(maxsize=1)
def _automaton(block: tuple[tuple[str | None, str], ...], width: int):
    """The vocabulary's sorted word codes, and an automaton over word numbers (from 1)."""
    found = list(wordcodes.words(pa.array([text for _, text in block], pa.string()), wordcodes.ALPHANUMERIC))
    vocabulary = np.unique(np.concatenate([f.codes for f in found])) if found else np.zeros(0, np.uint64)
    windows: dict[tuple[int, ...], set[str]] = {}
    for f in found:
        numbers = (np.searchsorted(vocabulary, f.codes) + 1).tolist()
        for k, count in enumerate(f.counts.tolist()):
            own = numbers[f.bounds[k] : f.bounds[k] + count]
            for at in range(max(1, count - width + 1) if count else 0):
                windows.setdefault(tuple(own[at : at + width]), set()).add(block[f.first + k][0])
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for window, items in windows.items():
        automaton.add_word(window, (len(window), items))
    automaton.make_automaton()
    return vocabulary, automaton if windows else None


def _search(docs: DataFrame, block: list[tuple[str | None, str]], width: int) -> DataFrame:
    """Add one block's hits to those that the documents carry."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(block))
    columns = ["id", "text", "n_words", "n_hit", "items", "spans"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, automaton = _automaton(shared.value, width)
        for batch in batches:
            for f in wordcodes.words(batch["text"], wordcodes.ALPHANUMERIC):
                part = batch.slice(f.first, len(f.counts))
                ends, lengths, items = _hits(f, vocabulary, automaton)
                earlier = {k: spans for k, spans in enumerate(part["spans"].to_pylist()) if spans}
                edge = np.zeros(len(f.codes) + 1, np.int32)
                np.add.at(edge, ends - lengths + 1, 1)
                np.add.at(edge, ends + 1, -1)
                hit = np.cumsum(edge[:-1]) > 0
                for k, spans in earlier.items():
                    begin = f.start[f.bounds[k] : f.bounds[k + 1]] - f.text_start[k]
                    for span in spans:
                        hit[f.bounds[k] + np.searchsorted(begin, span["start"]) : f.bounds[k] + np.searchsorted(begin, span["end"])] = True
                named = [set(x) for x in part["items"].to_pylist()]
                for text, names in zip((np.searchsorted(f.bounds, ends, "right") - 1).tolist(), items, strict=True):
                    named[text] |= names
                yield pa.RecordBatch.from_arrays(
                    [
                        part["id"], part["text"], pa.array(f.counts.astype(np.int64)),
                        pa.array(np.diff(np.concatenate(([0], np.cumsum(hit)))[f.bounds]).astype(np.int64)),
                        pa.array([sorted(x - {None}) for x in named], pa.list_(pa.string())), _spans(f, hit),
                    ],
                    names=columns,
                )

    return docs.select("id", "text", "items", "spans").mapInArrow(
        search, StructType([docs.schema["id"], *StructType.fromDDL(f"text string, {_RESULT}")])
    )


def _hits(f: wordcodes.Words, vocabulary: np.ndarray, automaton) -> tuple[np.ndarray, np.ndarray, list[set]]:
    """The last word and length of every window found, and the items it belongs to.

    All texts of the block are scanned as one sequence with a zero, which no
    window holds, between them and for every word that the benchmark lacks.
    """
    if automaton is None or not len(f.codes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), []
    at = np.minimum(np.searchsorted(vocabulary, f.codes), len(vocabulary) - 1)
    numbers = np.where(vocabulary[at] == f.codes, at + 1, 0)
    text = np.repeat(np.arange(len(f.counts)), f.counts)
    sequence = np.zeros(len(numbers) + len(f.counts), np.int64)
    sequence[np.arange(len(numbers)) + text] = numbers
    found = list(automaton.iter(tuple(sequence.tolist())))
    place = np.array([end for end, _ in found], np.int64)
    breaks = f.bounds[1:] + np.arange(len(f.counts))
    ends = place - np.searchsorted(breaks, place)
    return ends, np.array([length for _, (length, _) in found], np.int64), [items for _, (_, items) in found]


def _spans(f: wordcodes.Words, hit: np.ndarray) -> pa.Array:
    """Runs of hit words as byte offsets within each text."""
    cut = np.zeros(len(hit) + 1, bool)
    cut[f.bounds] = True
    begin = np.flatnonzero(hit & (~np.concatenate(([False], hit[:-1])) | cut[:-1])) if len(hit) else np.zeros(0, np.int64)
    end = np.flatnonzero(hit & (~np.concatenate((hit[1:], [False])) | cut[1:])) if len(hit) else begin
    text = np.searchsorted(f.bounds, begin, "right") - 1
    fields = [pa.array((x - f.text_start[text]).astype(np.int32)) for x in (f.start[begin], f.end[end])]
    offsets = np.searchsorted(text, np.arange(len(f.counts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, ["start", "end"]))


def items_digest(items: Column) -> Column:
    """SHA-256 over the comma-joined item ids."""
    return F.sha2(F.array_join(items, ","), 256)

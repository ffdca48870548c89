"""Spelling variants: words one edit apart, and the usual form that a rare word stands for.

One inserted, deleted or replaced character moves a word's vector of letter counts by two
at most. Words of each length lie in a k-d tree over these vectors, whose upper part deals
them to tasks; each word is also sent to the boxes near it, in the trees of its own and the
two neighbouring lengths. There a local tree finds the words in reach, and only these are
compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.llm.kd_tree import Tree, grow
from tripkit.session import stored

RUN = r"[A-Za-zÀ-ÿ]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Dimensions of a vector: a to z, and six that all other characters share.
DIMENSIONS = 32
#: Counts beyond this are equal to it; that never makes a distance larger.
MOST = 100

#: Vectors in a leaf of the trees that tasks search.
LEAF = 32

_FOUND = "word string, n long, form string, form_n long, n_near long"


def written_words(docs: DataFrame, text_col: str = "text", shortest: int = 7) -> DataFrame:
    """The rows of ``docs`` once for each word of their text, which gives way to ``word``.

    Words are longest runs of Latin letters, A to Z in lower case, of ``shortest`` letters or more.
    """
    others = [c for c in docs.columns if c not in (text_col, "word")]
    runs = F.filter(F.regexp_extract_all(text_col, F.lit(RUN), 0), lambda run: F.length(run) >= shortest)
    rows = docs.select(*others, F.explode(runs).alias("word"))
    plain = F.octet_length("word") == F.length("word")
    return rows.withColumn("word", F.when(plain, F.lower("word")).otherwise(F.translate("word", _UPPER, _UPPER.lower())))


def spelling_variants(
    occurrences: DataFrame, *, shortest: int = 7, least: int = 2, ratio: int = 10, cell: int = 40_000, sample: int = 200_000,
) -> DataFrame:
    """Group the spellings in ``word``, which has one row per occurrence.

    Words of ``shortest`` characters or more that occur ``least`` times or more count; null
    is no word. Two are near if one inserted, deleted or replaced character makes them equal.
    Returns one row per word: ``n``, its occurrences; ``n_near``, its near words; ``form``,
    the near word with the most occurrences (the first in code-point order of several) if it
    has ``ratio`` times those of the word, and ``form_n``; ``root``, where following forms
    ends. Words without a form are their own root.

    A task holds about ``cell`` words of one length and those near them. The boxes come from
    at most ``sample`` words, which affects the balance of tasks, never the result.
    """
    counted = occurrences.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(f"n >= {least}")
    words = stored(counted, "words")
    trees = _trees(words, cell, sample)
    dealt = words.select("word", "n").mapInArrow(lambda batches: _dealt(batches, trees), "length int, leaf int, home boolean, word string, n long")
    found = stored(dealt.groupBy("length", "leaf").applyInArrow(lambda group: _near(group, ratio), _FOUND), "near-words")
    roots = _roots(found.where("form IS NOT NULL").select("word", "form"))
    root = F.coalesce("root", "word").alias("root")
    return found.join(roots, "word", "left").select("word", "form", root, "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms to the last one. Each step multiplies the occurrences, so a few doublings reach it."""
    roots = forms.withColumnRenamed("form", "root")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(roots.join(onward, "root").select("word", "next"), "roots")
        if further.isEmpty():
            return roots
        roots = stored(roots.join(further, "word", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def _trees(words: DataFrame, cell: int, sample: int) -> dict[int, Tree]:
    """For each length with more than ``cell`` words, boxes that hold about so many, from a sample of the words."""
    sizes = words.groupBy(F.length("word").alias("length")).count().where(F.col("count") > cell).collect()
    total = sum(r["count"] for r in sizes)
    trees = {}
    for length, count in sizes:
        share = max(1, sample * count // total)
        some = words.where(F.length("word") == length).select("word").orderBy(F.xxhash64("word")).limit(share)
        drawn = vectors_of(codes_of(some.toArrow()["word"].to_pylist()))
        trees[length] = grow(drawn, max(1, len(drawn) * cell // count), tight=False)
    return trees


def codes_of(words: list[str]) -> np.ndarray:
    """The code points of words of one length, a row each, in one byte each if that is enough."""
    codes = np.array(words, f"<U{len(words[0])}").view(np.uint32).reshape(len(words), -1)
    return codes.astype(np.uint8) if codes.max() < 256 else codes


def vectors_of(codes: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each word."""
    lower = (codes >= 97) & (codes <= 122)
    letters = np.where(lower, codes - 97, 26 + codes % (DIMENSIONS - 26)).astype(np.intp)
    vectors, rows = np.zeros((len(codes), DIMENSIONS), np.int32), np.arange(len(codes))
    for column in letters.T:
        vectors[rows, column] += 1
    return np.minimum(vectors, MOST).astype(np.int16)


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    """Each length that occurs, with the places of its words."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        yield int(length), np.flatnonzero(lengths == length)


def _dealt(batches: Iterator[pa.RecordBatch], trees: dict[int, Tree]) -> Iterator[pa.RecordBatch]:
    """Send every word to its own box, its home, and to the boxes that may hold near words."""
    for batch in batches:
        words = batch.column("word").to_pylist()
        for length, places in _by_length(words):
            vectors = None
            for other in (length - 1, length, length + 1):
                sent, boxes, home = np.arange(len(places)), np.zeros(len(places), np.int64), np.full(len(places), other == length)
                if other in trees:
                    if vectors is None:
                        vectors = vectors_of(codes_of([words[k] for k in places]))
                    near = trees[other].near(vectors, vectors, 2 if other == length else 1)
                    sent, boxes = (np.concatenate(column) for column in zip(*near, strict=True))
                    held = vectors[sent]
                    home = ((trees[other].low[boxes] <= held) & (held <= trees[other].high[boxes])).all(1) & (other == length)
                rows = batch.take(pa.array(places[sent]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(sent), other), pa.int32()), pa.array(boxes, pa.int32()), pa.array(home), rows["word"], rows["n"]],
                    ["length", "leaf", "home", "word", "n"],
                )


def _near(group: pa.Table, ratio: int) -> pa.Table:
    """The near words of all home words of a box."""
    words, n = group["word"].to_pylist(), group["n"].to_numpy()
    home = np.flatnonzero(group["home"].to_numpy(zero_copy_only=False))
    # Candidates for a form, best first: by occurrences, then in code-point order.
    order = np.array(sorted(range(len(words)), key=lambda k: (-n[k], words[k])), np.int64)
    rank = np.empty(len(words), np.int64)
    rank[order] = np.arange(len(words))
    best, near = np.full(len(words), len(words)), np.zeros(len(words), np.int64)
    if len(home):
        own = codes_of([words[k] for k in home])
        for length, held in _by_length(words):
            for a, b in _pairs(own, codes_of([words[k] for k in held])):
                np.add.at(near, home[a], 1)
                np.minimum.at(best, home[a], rank[held[b]])
    form = np.append(order, 0)[best[home]]
    usual = (near[home] > 0) & (n[form] >= ratio * n[home])
    return pa.table({
        "word": group["word"].take(pa.array(home)), "n": n[home],
        "form": pa.array([words[k] if good else None for k, good in zip(form, usual, strict=True)], pa.string()),
        "form_n": pa.array(n[form], mask=~usual), "n_near": near[home],
    })


def _pairs(own: np.ndarray, others: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows of ``own`` and ``others`` that are one edit apart."""
    # One edit changes one count by one, or two if the lengths are equal: the squared distance is the plain one.
    reach = 2 if own.shape[1] == others.shape[1] else 1
    mine, theirs = vectors_of(own), vectors_of(others)
    asking, tree = grow(mine, LEAF), grow(theirs, LEAF)
    leaves = asking.leaves()
    mine, theirs = mine.astype(np.float32), theirs.astype(np.float32)
    my_size, their_size = (mine ** 2).sum(1), (theirs ** 2).sum(1)
    for asked, boxes in tree.near(asking.low[leaves], asking.high[leaves], reach):
        starts = np.flatnonzero(np.diff(asked, prepend=-1))
        for start, near in zip(starts, np.split(boxes, starts)[1:], strict=True):
            a, b = asking.members[leaves[asked[start]]], np.concatenate([tree.members[k] for k in near])
            apart = my_size[a][:, None] + their_size[b] - 2 * (mine[a] @ theirs[b].T)
            i, j = np.nonzero(apart <= reach)
            a, b = a[i], b[j]
            edited = one_edit(own[a], others[b])
            yield a[edited], b[edited]


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether exactly one edit turns each word of ``a`` into that of ``b``; lengths differ by one at most."""
    if a.shape[1] == b.shape[1]:
        return np.count_nonzero(a != b, axis=1) == 1
    if a.shape[1] > b.shape[1]:
        a, b = b, a
    front = np.cumprod(a == b[:, :-1], axis=1, dtype=np.int8).sum(1, dtype=np.int64)
    back = np.cumprod((a == b[:, 1:])[:, ::-1], axis=1, dtype=np.int8).sum(1, dtype=np.int64)
    return front + back >= a.shape[1]

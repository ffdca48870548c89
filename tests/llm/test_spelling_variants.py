"""Spelling variants against a comparison of all words. All words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tripkit.llm.kd_tree import grow
from tripkit.llm.spelling_variants import spelling_variants, written_words


def is_one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plain_variants(counts):
    near = {w: [v for v in counts if is_one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), counts[w], len(near[w]), form[w] and counts[form[w]]) for w in counts}


def occurrences(seed):
    """Frequent words, misspellings of them, misspellings of those, near-anagrams, other alphabets, and long words."""
    rng = random.Random(seed)
    base = ["".join(rng.choice("abcé") for _ in range(rng.choice((7, 8, 9)))) for _ in range(60)] + ["x" * 3000, "þþþþþþþ", "жжжжжжжж", "ÿÿÿÿÿÿÿ"]
    words = Counter({word: rng.choice((2, 30, 400)) for word in base})
    for _ in range(3):
        for word in rng.sample(sorted(words), 60):
            place = rng.randrange(len(word))
            edited = word[:place] + rng.choice(("", "a", "é", word[place] + "b")) + word[place + 1:]
            words[edited] += rng.choice((1, 2, 3, 30))
    return words


@pytest.mark.parametrize("cell", [20, 40_000])
def test_variants_equal_the_comparison_of_all_words(spark, cell):
    words = occurrences(cell)
    rows = [(word, "x") for word, n in words.items() for _ in range(n)] + [(None, "x"), ("", "x"), ("short", "x"), ("short", "x")]
    found = spelling_variants(spark.createDataFrame(rows, "word string, form string"), cell=cell, sample=300)
    want = plain_variants({w: n for w, n in words.items() if len(w) >= 7 and n >= 2})
    assert {r["word"]: tuple(r)[1:] for r in found.collect()} == want
    assert any(form and root != form for form, root, *_ in want.values())


def test_words_are_runs_of_latin_letters_with_plain_capitals_lowered(spark):
    docs = spark.createDataFrame([(1, "Señorita,ÉCOLIERS colour_wörtlich абвгдежз longer7letters"), (2, None), (3, "")], "doc_id int, text string")
    found = [tuple(r) for r in written_words(docs).collect()]
    assert found == [(1, "señorita"), (1, "École"[:1] + "coliers"), (1, "wörtlich"), (1, "letters")]


def test_no_words_give_no_rows(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).isEmpty()


@pytest.mark.parametrize("tight", [True, False])
def test_the_tree_finds_every_vector_in_reach(tight):
    rng = np.random.default_rng(5)
    vectors, asked = rng.integers(0, 4, (500, 6)).astype(np.int16), rng.integers(0, 5, (40, 6)).astype(np.int16)
    tree = grow(vectors, 8, tight)
    assert sorted(np.concatenate([tree.members[k] for k in tree.leaves()])) == list(range(500))
    for reach in (0, 1, 2):
        found = {(q, v) for a, b in tree.near(asked, asked, reach) for q, box in zip(a, b, strict=True) for v in tree.members[box]}
        near = {(q, v) for q in range(40) for v in range(500) if np.abs(asked[q] - vectors[v]).sum() <= reach}
        assert near <= found and len(found) < 40 * 500

"""Learned models, licence passages, personal data and packed pieces against plain versions. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tripkit.llm.language import _forward_backward
from tripkit.llm.licenses import scan_licenses
from tripkit.llm.packing import pack
from tripkit.llm.personal_data import KINDS, find_personal_data
from tripkit.llm.quality import _features, follow_the_leader

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_regularised_leader_follows_its_formulas():
    texts, labels = ["good words, good text", "bad bad junk !!", "good junk", ""], [1, 0, 1, 0]
    alpha, beta, l1, l2 = 0.3, 1.0, 0.05, 0.1
    examples = []
    for _, features, bounds in _features(pa.array(texts)):
        for k in range(len(bounds) - 1):
            own = Counter(features[bounds[k] : bounds[k + 1]].tolist())
            examples.append({f: n / math.sqrt(own.total()) for f, n in own.items()} | {"bias": 1.0})
    z, n = Counter(), Counter()

    def weight(f):
        if abs(z[f]) <= l1:
            return 0.0
        return -(z[f] - math.copysign(l1, z[f])) / ((beta + math.sqrt(n[f])) / alpha + l2)

    for _ in range(4):
        for values, label in zip(examples, labels, strict=True):
            w = {f: weight(f) for f in values}
            chance = 1 / (1 + math.exp(-sum(w[f] * x for f, x in values.items())))
            for f, x in values.items():
                g = (chance - label) * x
                z[f] += g - (math.sqrt(n[f] + g * g) - math.sqrt(n[f])) / alpha * w[f]
                n[f] += g * g
    weights, bias = follow_the_leader(pa.array(texts), np.array(labels), 4)
    assert math.isclose(bias, weight("bias"), abs_tol=1e-12) and np.count_nonzero(weights) > 3
    assert np.allclose([weights[f] for f in z if f != "bias"], [weight(f) for f in z if f != "bias"])


def test_word_labels_have_the_chances_that_all_sequences_give_them():
    rng = np.random.default_rng(1)
    scores, transitions = rng.normal(size=(7, 3)), rng.normal(size=(3, 3))
    begin, length = np.array([2, 0, 6]), np.array([4, 2, 1])
    chances, pairs = np.zeros((7, 3)), np.zeros((3, 3))
    for first, size in zip(begin, length, strict=True):
        weights = {}
        for labels in itertools.product(range(3), repeat=int(size)):
            own = sum(scores[first + k, label] for k, label in enumerate(labels))
            weights[labels] = math.exp(own + sum(transitions[a, b] for a, b in itertools.pairwise(labels)))
        for labels, weight in weights.items():
            for k, label in enumerate(labels):
                chances[first + k, label] += weight / sum(weights.values())
            for a, b in itertools.pairwise(labels):
                pairs[a, b] += weight / sum(weights.values())
    found = _forward_backward(scores, begin, length, transitions)
    assert np.allclose(found[0], chances) and np.allclose(found[1], pairs)


def test_licence_passages_are_the_best_of_all_windows(spark):
    rng = random.Random(8)
    notices = {"A": "you may copy and share this work for any use you like", "B": "no part of this work may be sold or lent"}
    texts = []
    for _ in range(60):
        words = notices[rng.choice("AB")].split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = rng.choice(["work", "other", "you", "may copy"])
        texts.append(" ".join([*rng.choices(["you", "plain", "may"], k=4), *words, *rng.choices(["like", "text", "or"], k=4)]))
    expected = {}
    for k, text in enumerate(texts):
        pairs, best = list(itertools.pairwise(text.split())), 0
        for notice in notices.values():
            own = Counter(itertools.pairwise(notice.split()))
            for a in range(len(pairs)):
                for b in range(a + 1, len(pairs) + 1):
                    best = max(best, 2 * (Counter(pairs[a:b]) & own).total() / (b - a + own.total()))
        if best >= 0.8:
            expected[k] = round(best, 9)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    templates = spark.createDataFrame(list(notices.items()), "license string, notice string")
    found = {r["id"]: round(r["similarity"], 9) for r in scan_licenses(docs, templates).collect()}
    assert found == expected and 10 < len(found) < 60


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def test_forms_of_personal_data_equal_plain_patterns(spark):
    rng = random.Random(3)
    parts = ["a", "b-c", "@", "@", ".", ".", "1", "25", "256", "007", " ", "-", "+", "(", ")", "é", "4111 1111 1111 1111", "+1 988 555 2485", "10.0.0.1", "x@y.z"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(1500)]
    checks = {
        "email": lambda m: True,
        "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
        "card": lambda m: 12 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m)),
        "phone": lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15,
    }
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in found:
        for kind in KINDS:
            expected = [m.span() for m in re.finditer(FORMS[kind], texts[row["id"]]) if checks[kind](m[0])]
            assert [tuple(s) for s in row[kind]] == expected, (kind, texts[row["id"]])


def test_pieces_hold_the_ids_of_their_document_in_order(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, rng = Tokenizer.from_file(path), random.Random(5)
    texts = [None, "", "one", *(" ".join(rng.choices(["stone", "water", "42", "é"], k=n)) for n in (30, 63, 64, 65, 700))]
    expected = set()
    for k, text in enumerate(texts):
        ids, start, piece = [*library.encode(text or "", add_special_tokens=False).ids, 0], 0, 0
        while start < len(ids):
            size = (len(ids) - start - 1) % 64 + 1
            expected.add((k, piece, start, size, zlib.crc32(np.array(ids[start : start + size], "<u4").tobytes())))
            start, piece = start + size, piece + 1
    packed = pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, capacity=64).collect()
    assert {(r["id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in packed} == expected and len(packed) == len(expected)

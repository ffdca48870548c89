"""Counts and verdicts of the quality rules against plain versions. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tripkit.llm.host_rules import COUNTS, judge_documents, text_counts, usual_rate

TEXTS = [
    None, "", " \n\t ", "one", "one two three", "a b c a b c", "a a a a a", "a b c d a b c x b c d", "x\n x\nx\n\nx \n\ny\r\ny\r",
    "é ü 😀 # $% <b> a|b", "  b c", "w " * 3000, "\n" * 200_000 + "end", " ".join(map(str, range(5000))) + " 7 8 9",
]


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0d]", line)]
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {k + j for k, window in enumerate(windows) if seen[window] > 1 for j in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_plain_ones(spark):
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choice("ab \n#é") for _ in range(60)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert {r["doc_id"]: tuple(r[c] for c in COUNTS) for r in text_counts(docs).collect()} == dict(enumerate(map(plain_counts, texts)))


GOOD = " ".join(f"word{k}" for k in range(60))
BAD = " ".join(["buy now #1 $$$ cheap"] * 20)


def test_a_host_that_mostly_fails_loses_its_good_documents(spark):
    rows = [("bad.example", BAD)] * 30 + [("bad.example", GOOD)] * 3
    rows += [(f"good{k % 9}.example", GOOD) for k in range(90)] + [("new.example", GOOD), (None, GOOD), (None, BAD), ("good1.example", None)]
    docs = spark.createDataFrame([(k, *row, 1, "x") for k, row in enumerate(rows)], "doc_id int, host string, text string, n_words int, kept string")
    found = {r["id"]: r for r in judge_documents(docs).collect()}
    assert len(found) == len(rows)
    for key, (host, text) in enumerate(rows):
        assert found[key]["kept"] == (text == GOOD and host != "bad.example")
        assert found[key]["host_failed"] == (host == "bad.example")


def test_one_bad_document_does_not_condemn_a_new_host(spark):
    rows = [(k, f"good{k % 60}.example", BAD if k < 60 or k % 5 == 0 and k < 120 else GOOD) for k in range(1200)]
    rows += [(1200, "new.example", BAD), (1201, "bad.example", GOOD)] + [(2000 + k, "bad.example", BAD) for k in range(50)]
    found = {r["id"]: r["host_failed"] for r in judge_documents(spark.createDataFrame(rows, "doc_id int, host string, text string")).collect()}
    assert found[1201] and not found[1200] and not found[0]


def test_the_usual_rate_weighs_more_where_hosts_differ_less(spark):
    def weight(pairs):
        return usual_rate(spark.createDataFrame(pairs, "failed int, total int"), "failed", "total")

    assert weight([(10, 100), (10, 100), (10, 100)]) == (pytest.approx(0.1), float("inf"))
    assert weight([(0, 100), (100, 100)])[1] < weight([(5, 100), (25, 100)])[1]


def test_an_empty_table_gives_no_rows(spark):
    assert judge_documents(spark.createDataFrame([], "doc_id int, host string, text string")).isEmpty()

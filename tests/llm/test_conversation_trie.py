"""The prefix tree of conversations against a plain count. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tripkit.llm.conversation_trie import conversation_keys, conversation_trie
from tripkit.llm.radix_tree import Node, insert

SCHEMA = "conv_id long, turn long, role string, text string, path string, depth int"


def plain_trie(conversations):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def below(path):
        yield path
        for child in children[path]:
            yield from below(child)

    rows = []
    for path, found in members.items():
        subtree = list(below(path))
        ends = ",".join(str(c) for c in sorted(found) if conversations[c] == path)
        rows.append((
            min(found), len(path), min(members[path[:-1]]) if path else None, len(found), len(children[path]),
            sum(not children[p] for p in subtree), sum((len(members[p]) - 1) * len(p[-1][1]) for p in subtree if p),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def made_up(seed):
    """Conversations that often begin alike, one of them repeated many times; some turns lack a role, text or number."""
    rng = random.Random(seed)
    rows = []
    for conv in rng.sample(range(10_000), 120):
        for turn in range(rng.choice((1, 2, 3, 6))):
            rows.append((conv, turn or None, rng.choice(("user", None)), rng.choice(("hé 😀", "yes", "", None)), "x", 1))
    for conv in range(20_000, 20_040):
        rows += [(conv, 0, "user", "hé 😀", "x", 1), (conv, 1, "user", "yes", "x", 1)]
    return rows


@pytest.mark.parametrize("chunk", [1, 7])
def test_nodes_equal_a_plain_count(spark, chunk):
    rows = made_up(chunk)
    conversations = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        conversations[conv].append((turn is not None, turn or 0, role or "", text or ""))
    plain = {conv: tuple(t[2:] for t in sorted(turns)) for conv, turns in conversations.items()}
    keys = conversation_keys(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted((tuple(r) for r in conversation_trie(keys, chunk).collect()), key=str) == plain_trie(plain)


def test_turns_with_one_number_are_ordered_by_role_and_text_and_rows_without_an_id_are_left_out(spark):
    rows = [(1, 0, "user", "b", "", 0), (1, 0, "user", "a", "", 0), (1, 0, "user", "a", "", 0), (None, 0, "user", "a", "", 0),
            (2, 0, "user", "a", "", 0), (2, 1, "user", "a", "", 0), (2, 2, "user", "b", "", 0)]
    found = conversation_trie(conversation_keys(spark.createDataFrame(rows, SCHEMA))).collect()
    assert sorted((r["depth"], r["conv_id"], r["n_convs"]) for r in found) == [(0, 1, 2), (1, 1, 2), (2, 1, 2), (3, 1, 2)]


def test_conversations_without_turns_end_at_the_root_and_no_conversations_give_no_nodes(spark):
    keys = spark.createDataFrame([(5, []), (3, [])], "conv_id long, turns array<binary>")
    [root] = conversation_trie(keys).collect()
    assert tuple(root) == (3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,5").hexdigest())
    assert conversation_trie(keys.where("false")).isEmpty()


def test_a_very_long_conversation_has_a_node_for_each_turn(spark):
    rows = spark.range(20_000).selectExpr("id % 2 AS conv_id", "id AS turn", "'user' AS role", "CAST(id DIV 2 AS string) AS text")
    found = conversation_trie(conversation_keys(rows))
    assert sorted(tuple(r) for r in found.select("depth", "n_convs", "n_leaves").collect()) == [(d, 2, 1) for d in range(10_001)]


@pytest.mark.parametrize("letters", [2, 20, 256])
def test_the_radix_tree_holds_every_key_in_every_layout(letters):
    rng = random.Random(letters)
    root, want, got = Node(b"", 0), defaultdict(list), {}
    for value in range(3000):
        key = bytes(rng.randrange(letters) for _ in range(rng.randrange(6)))
        insert(root, key, value)
        want[key].append(value)
    nodes = [(root, b"")]
    while nodes:
        node, path = nodes.pop()
        path += node.prefix
        if node.values:
            got[path] = node.values
        nodes += [(child, path + bytes((byte,))) for byte, child in node.sorted_children()]
    assert got == want

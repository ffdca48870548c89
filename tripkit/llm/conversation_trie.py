"""The prefix tree of conversations: which openings they share, and what sharing them saves.

Every distinct turn has an id of fixed width, so a conversation is a byte string and two
conversations share their first turns where their strings share whole ids. The strings are
sorted over the cluster and cut into chunks; each chunk grows an adaptive radix tree, whose
nodes at whole turns are the nodes of the result. Only the nodes on a chunk's first and
last path can continue in the next chunk, and only those are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripkit.llm.radix_tree import Node, insert, shared_length
from tripkit.session import stored

#: Bytes of a turn id: a 128-bit digest of the turn, then the code points of its text, big-endian.
TURN_BYTES = 20

#: Conversations in one tree.
CHUNK = 50_000

#: Leading characters that order turns of one conversation with the same number and role.
TIE_CHARS = 40

COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")

_NODE = pa.schema([
    ("chunk", pa.string()), ("path", pa.binary()), ("parent_path", pa.binary()), ("depth", pa.int64()),
    ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()), *((c, pa.int64()) for c in COUNTS),
    ("ends_sha256", pa.string()), ("ends", pa.string()), ("first_end", pa.int64()),
    ("first_key", pa.binary()), ("last_key", pa.binary()),
])
_NODE_SQL = (
    "chunk string, path binary, parent_path binary, depth long, conv_id long, parent_conv_id long, "
    + ", ".join(f"{c} long" for c in COUNTS)
    + ", ends_sha256 string, ends string, first_end long, first_key binary, last_key binary"
)


def turn_id(role: Column, text: Column) -> Column:
    """The id of a turn; a missing role or text counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    told = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    return F.unhex(F.concat(told, F.lpad(F.hex(F.length(text)), 8, "0")))


def conversation_keys(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``turns``, the ids of its turns in order.

    Turns are ordered by ``turn``, nulls first; those with the same number by role, then by
    text (its first 40 characters, then its id). Repeated turns stay. Rows without a
    conversation id are left out. A conversation's ids must fit in one task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    one = F.struct("turn", role.alias("role"), F.left(text, F.lit(TIE_CHARS)).alias("start"), turn_id(role, text).alias("id"))
    grouped = turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(one)).alias("turns"))
    return grouped.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turns.id").alias("turns"))


def conversation_trie(conversations: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """The nodes of the prefix tree of ``conversations``, as :func:`conversation_keys` returns them.

    A node stands for a distinct sequence of first turns; its members are the conversations
    that begin with it. One row per node: ``conv_id`` (the smallest member), ``depth`` in
    turns, ``parent_conv_id`` (null for the root), ``n_convs`` members, ``n_children``,
    ``n_leaves`` (childless nodes at or below it), ``saved_tokens`` (code points that need no
    second processing when every shared turn at or below it is processed once) and
    ``ends_sha256`` (SHA-256 of the ids of the conversations that end there, ascending and
    joined by commas). Conversations without turns end at the root. Without conversations
    there are no nodes. Ids must be unique; other columns are ignored.
    """
    keys = conversations.select("conv_id", "turns")
    ordered = keys.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    found = stored(ordered.mapInArrow(lambda batches: _grown(batches, chunk), _NODE_SQL), "trie-chunks")
    nodes, edges = found.where("first_key IS NULL"), found.where("first_key IS NOT NULL")

    in_order = Window.orderBy("first_key", "conv_id")
    seams = edges.select(F.lag("last_key").over(in_order).alias("last_key"), "first_key").where("last_key IS NOT NULL")
    counted_twice = seams.mapInArrow(_corrections, _NODE_SQL)
    parts = nodes.where("path IS NOT NULL")
    total = parts.unionByName(counted_twice).groupBy("path").agg(
        F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.max("parent_path").alias("parent_path"),
        *(F.sum(c).alias(c) for c in COUNTS),
    )
    ends = parts.where("ends IS NOT NULL").select("path", "first_end", "ends")
    ends = ends.repartition("path").sortWithinPartitions("path", "first_end")
    total = stored(total.join(ends.mapInArrow(_digests, "path binary, ends_sha256 string"), "path", "left"), "trie-seams")

    # Nodes below a seam learn their parent's smallest member chunk by chunk, so a parent with very many children is no hot key.
    parents = total.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("above"))
    known = parts.select("chunk", F.col("path").alias("parent_path")).join(parents, "parent_path")
    inner = nodes.where("path IS NULL")
    below = inner.where("parent_path IS NOT NULL").join(known, ["chunk", "parent_path"]).withColumn("parent_conv_id", F.col("above"))
    seam_nodes = total.join(parents, "parent_path", "left").withColumn("parent_conv_id", F.col("above"))
    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256"]
    no_ends = F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")
    result = inner.where("parent_path IS NULL").select(columns).union(below.select(columns)).union(seam_nodes.select(columns))
    return result.select(*columns[:-1], no_ends)


def _grown(batches: Iterator[pa.RecordBatch], chunk: int) -> Iterator[pa.RecordBatch]:
    """Grow a tree of every ``chunk`` sorted conversations and tell its nodes."""
    root, first, last, seen = Node(b"", 0), None, None, 0
    for batch in batches:
        for conv, turns in zip(batch.column("conv_id").to_pylist(), batch.column("turns"), strict=True):
            last = b"".join(turn.as_buffer() for turn in turns.values) if len(turns.values) else b""
            if first is None:
                first = last, conv
            insert(root, last, conv)
            seen += 1
            if seen == chunk:
                yield from _told(root, *first, last)
                root, first, seen = Node(b"", 0), None, 0
    if seen:
        yield from _told(root, *first, last)


def _paths(key: bytes) -> list[bytes]:
    """A digest of each sequence of first turns of a key, from none to all."""
    state, told = hashlib.blake2b(digest_size=16), []
    for at in range(0, len(key) + 1, TURN_BYTES):
        told.append(state.copy().digest())
        state.update(key[at:at + TURN_BYTES])
    return told


def _text_length(turn: bytes) -> int:
    return int.from_bytes(turn[-4:], "big")


def _batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == 5000:
            yield pa.RecordBatch.from_pylist(held, _NODE)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, _NODE)


def _told(root: Node, first: bytes, first_conv: int, last: bytes) -> Iterator[pa.RecordBatch]:
    name = hashlib.blake2b(first + b"%d" % first_conv, digest_size=16).hexdigest()
    yield pa.RecordBatch.from_pylist([{"chunk": name, "first_key": first, "last_key": last, "conv_id": first_conv}], _NODE)
    yield from _batches({"chunk": name} | row for row in _tree_rows(root, _paths(first), _paths(last)))


def _tree_rows(root: Node, first: list[bytes], last: list[bytes]) -> Iterator[dict]:
    """The nodes of a tree at whole turns, with their counts within the tree.

    Nodes on the first or last path of the tree have their ``path``, and the ids of the
    conversations that end there in ``ends``. Nodes right below them have their ``parent_path``.
    """
    order, entries = [], [(root, None, b"", True, True)]
    while entries:  # parents before children
        node, above, turn, on_first, on_last = entries.pop()
        # The bytes since the last whole turn above, and where whole turns end in them.
        turn += node.prefix
        start = node.end - len(turn)
        whole = [at for at in range(TURN_BYTES, len(turn) + 1, TURN_BYTES)]
        lengths = [_text_length(turn[at - TURN_BYTES:at]) for at in whole]
        depth = start // TURN_BYTES
        children = node.sorted_children()
        place = len(order)
        order.append([node, above, depth, lengths, on_first, on_last, len(node.values), min(node.values, default=None), 0, 0, 0])
        rest = turn[whole[-1]:] if whole else turn
        for k, (byte, child) in enumerate(children):
            entries.append((
                child, place, rest + bytes((byte,)),
                on_first and not node.values and k == 0, on_last and k == len(children) - 1,
            ))
    for entry in reversed(order):  # children before parents: members, smallest, children, leaves, saved
        _, above, _, lengths, _, _, n, least, tops, leaves, saved = entry
        if above is None:
            continue
        up = order[above]
        up[6] += n
        up[7] = least if up[7] is None else min(up[7], least)
        up[8] += 1 if lengths else tops
        up[9] += leaves if tops else 1
        up[10] += saved + (n - 1) * sum(lengths)
    nearest = []  # for each tree node, the last whole turn at or above it: its smallest member, and its path if on a seam
    for node, above, depth, lengths, on_first, on_last, n, least, tops, leaves, saved in order:
        parent, parent_path = nearest[above] if above is not None else (None, None)
        levels = [(depth + k, length) for k, length in enumerate(lengths, 1)]
        if above is None:
            levels = [(0, 0)]
        saved += (n - 1) * sum(lengths)
        for k, (level, length) in enumerate(levels, 1):
            deepest = k == len(levels)
            ends = ",".join(map(str, node.values)) if deepest and node.values else None
            path = first[level] if on_first else last[level] if on_last else None
            row = {
                "depth": level, "conv_id": least, "parent_conv_id": parent, "parent_path": parent_path, "path": path,
                "n_convs": n, "n_children": tops if deepest else 1, "n_leaves": leaves if tops else 1, "saved_tokens": saved,
            }
            if path is not None:
                row |= {"ends": ends, "first_end": node.values[0] if ends else None}
            elif ends:
                row["ends_sha256"] = hashlib.sha256(ends.encode()).hexdigest()
            yield row
            saved -= (n - 1) * length
            parent, parent_path = least, path
        nearest.append((parent, parent_path))


def _corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What two neighbouring trees both counted, for each node that they share.

    The child on the shared path counts once, and so do its texts. If the earlier tree ends
    with a conversation that ends at the last shared node, it took that node for a leaf, and
    the later tree counts it again or has children there.
    """
    def rows() -> Iterator[dict]:
        for batch in batches:
            for last, first in zip(batch.column("last_key").to_pylist(), batch.column("first_key").to_pylist(), strict=True):
                shared = shared_length(last, first) // TURN_BYTES
                path = first[:shared * TURN_BYTES]
                again = 0
                for depth, digest in reversed(list(enumerate(_paths(path)))):
                    if depth:
                        again += _text_length(path[(depth - 1) * TURN_BYTES:depth * TURN_BYTES])
                    yield {
                        "path": digest, "depth": depth, "n_convs": 0, "n_children": -int(depth < shared),
                        "n_leaves": -int(len(last) == len(path)), "saved_tokens": again,
                    }

    yield from _batches(rows())


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the id lists of each path, which arrive in order, without holding them together."""
    path, state = None, None
    for batch in batches:
        told = []
        for key, ends in zip(batch.column("path").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            if key != path:
                if path is not None:
                    told.append((path, state.hexdigest()))
                path, state = key, hashlib.sha256(ends.encode())
            else:
                state.update(b"," + ends.encode())
        if told:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*told, strict=True)], ["path", "ends_sha256"])
    if path is not None:
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([state.hexdigest()])], ["path", "ends_sha256"])

"""The prefixes that conversations share, as a trie.

A node is a distinct sequence of first turns. Conversations that start with it can share the work done for
these turns, such as a key-value cache or a training loss computed once.

Conversations are sorted by digests of their turns and cut into blocks; each block is a trie in balanced
parentheses (see ``balanced_parentheses``) whose subtree totals come from cumulative arrays. Only the nodes
on a block's first and last path, its spines, can go on in other blocks. What hangs from each of them is
summed up in one record, and these few records are sorted and cut into blocks in turn, until one block holds
all that is left. So a prefix that a third of all conversations share is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.llm.balanced_parentheses import Trie, build_trie, range_minimum
from driftwood.llm.text import count_words
from driftwood.session import scratch_root

# Turns, conversations counted as one more each, that make up a block.
BLOCK_TURNS = 400_000
DIGEST = 16

NODE = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ends_sha256 string, key binary, parent_key binary, block bigint"
)
RECORD = "path binary, words array<bigint>, conv_id bigint, convs bigint, children bigint, leaves bigint, saved bigint"
ENDS = "key binary, conv_id bigint, ids string"
TYPES = [
    pa.struct([*[(c, pa.int64()) for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")],
               ("ends_sha256", pa.string()), ("key", pa.binary()), ("parent_key", pa.binary()), ("block", pa.int64())]),
    pa.struct([("path", pa.binary()), ("words", pa.list_(pa.int64())),
               *[(c, pa.int64()) for c in ("conv_id", "convs", "children", "leaves", "saved")]]),
    pa.struct([("key", pa.binary()), ("conv_id", pa.int64()), ("ids", pa.string())]),
]
SUMS = ("convs", "children", "leaves", "saved")


def gather_messages(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``messages`` (role and text in order) from one row per turn.

    Turns are ordered by ``turn``, NULL first; equal ones by role, then text. A NULL role or text becomes empty.
    Every row is a turn, repeated ones too. Rows without ``conv_id`` are left out.
    """
    turn = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    gathered = turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return gathered.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("messages"))


def _digest(message: Column) -> Column:
    role, text = (F.coalesce(message[c], F.lit("")) for c in ("role", "text"))
    return F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))


def prefix_nodes(conversations: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per distinct prefix of the conversations' ``messages``, the empty one included.

    ``conv_id`` is the smallest conversation that starts with the prefix, ``parent_conv_id`` that of the prefix
    without its last message, ``n_convs`` how many start with it. ``n_children`` counts the prefixes one message
    longer and ``n_leaves`` the childless ones in the subtree, which includes its top. ``saved_tokens`` adds up, over the
    subtree, the words of the last message once for each conversation but the first. ``ends_sha256`` is the SHA-256
    of the ids, in order and joined by commas, of the conversations that end here.

    Conversations without messages (NULL or empty) end at the empty prefix. A NULL role or text counts as
    empty. Rows without ``conv_id`` are left out; every other row is a conversation of its own. No conversations, no rows.
    """
    scratch_root(conversations.sparkSession)
    messages = F.coalesce("messages", F.array())
    records = conversations.where("conv_id IS NOT NULL").select(
        F.unhex(F.array_join(F.transform(messages, _digest), "")).alias("path"),
        F.transform(messages, lambda m: count_words(m["text"])).alias("words"),
        "conv_id",
        F.lit(1).cast("bigint").alias("convs"),
        *[F.lit(0).cast("bigint").alias(c) for c in SUMS[1:]],
    )
    records = records.checkpoint()
    levels, ends = [], None
    while True:
        last = bool(levels) and (records.agg(F.sum(F.size("words") + 1)).first()[0] or 0) <= block_turns
        order = [F.col("path"), F.col("conv_id")]
        placed = records.coalesce(1) if last else records.repartitionByRange(*order)
        coded = placed.sortWithinPartitions(*order).mapInArrow(
            _encoder(len(levels), last, block_turns), f"node struct<{NODE}>, record struct<{RECORD}>, ends struct<{ENDS}>"
        )
        coded = coded.checkpoint()
        levels.append(coded.where("node IS NOT NULL").select("node.*"))
        if ends is None:
            ends = coded.where("ends IS NOT NULL").select("ends.*")
        if last:
            break
        records = coded.where("record IS NOT NULL").select("record.*")
    return _joined(levels, ends)


def _joined(levels: list[DataFrame], ends: DataFrame) -> DataFrame:
    """All nodes, with what only later levels know: parents on a spine, and digests of ids from several blocks."""
    first, merged, *later = levels
    for level in later:
        merged = merged.union(level)
    digests = ends.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(_hash_ends, "key binary, digest string")
    merged = merged.join(digests, "key", "left").withColumn(
        "ends_sha256", F.coalesce("digest", F.lit(hashlib.sha256().hexdigest()))
    )
    nodes = first.unionByName(merged.drop("digest"))
    # Most nodes may hang from the same one: each block looks its spines up once, and its nodes join those.
    hanging = nodes.where("parent_key IS NOT NULL")
    spines = hanging.select("block", "parent_key").distinct()
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    hanging = hanging.join(spines.join(parents, "parent_key"), ["block", "parent_key"]).withColumn("parent_conv_id", F.col("parent"))
    return nodes.where("parent_key IS NULL").unionByName(hanging.drop("parent")).drop("key", "parent_key", "block")


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each run of rows with the same key, however long it is."""
    key, digest = None, hashlib.sha256()
    for batch in batches:
        found = []
        for own, ids in zip(batch["key"].to_pylist(), batch["ids"]):
            if own == key:
                digest.update(b",")
            else:
                if key is not None:
                    found.append((key, digest.hexdigest()))
                key, digest = own, hashlib.sha256()
            digest.update(ids.as_buffer())
        yield _digest_rows(found)
    if key is not None:
        yield _digest_rows([(key, digest.hexdigest())])


def _digest_rows(found: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([k for k, _ in found], pa.binary()), pa.array([d for _, d in found], pa.string())], ["key", "digest"]
    )


def _encoder(level: int, last: bool, block_turns: int):
    """What turns sorted records into nodes, records of the spines, and ids that end on them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, block in enumerate(_blocks(batches, None if last else block_turns)):
            found = _encode(block, (level << 56) | (task << 24) | number, level == 0, last)
            for kind, rows in enumerate(found):
                for start in range(0, len(rows), 10_000):
                    part = rows[start : start + 10_000]
                    columns = [pa.array(part if k == kind else [None] * len(part), t) for k, t in enumerate(TYPES)]
                    yield pa.RecordBatch.from_arrays(columns, ["node", "record", "ends"])

    return run


def _blocks(batches: Iterator[pa.RecordBatch], block_turns: int | None) -> Iterator[pa.Table]:
    """The records of one task in blocks of about so many turns, or all in one."""
    held, turns = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            turns += len(batch["words"].flatten()) + batch.num_rows
        if block_turns is not None and turns > block_turns:
            yield pa.Table.from_batches(held)
            held, turns = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _encode(block: pa.Table, number: int, conversations: bool, last: bool) -> tuple[list[dict], list[dict], list[dict]]:
    paths = block["path"].to_pylist()
    lengths = np.array([len(p) // DIGEST for p in paths], np.int64)
    trie = build_trie(lengths, np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2))
    words = block["words"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    size = len(trie.depth)
    last_words = np.zeros(size, np.int64)
    last_words[1:] = words[starts[trie.opened_by[1:]] + trie.depth[1:] - 1]

    own = {c: np.zeros(size, np.int64) for c in SUMS}
    for c in SUMS:
        np.add.at(own[c], trie.end, block[c].to_numpy())
    lowest = np.full(size, np.iinfo(np.int64).max)
    np.minimum.at(lowest, trie.end, block["conv_id"].to_numpy())
    convs = trie.totals(own["convs"])
    leaves = trie.totals(own["leaves"] + (trie.leaf & (own["children"] == 0)))
    children = own["children"] + np.bincount(trie.parent[1:], minlength=size)
    saved = trie.totals(own["saved"] + (convs - 1) * last_words)
    smallest = range_minimum(lowest, np.arange(size), trie.stop)

    def key(node: int) -> bytes:
        return hashlib.md5(paths[trie.opened_by[node]][: DIGEST * trie.depth[node]]).digest()

    spine = np.zeros(size, bool)
    if not last:
        spine[trie.path(int(trie.end[0])) + trie.path(int(trie.end[-1]))] = True
    ended, ends = _ends(trie, block["conv_id"].to_pylist(), spine, key) if conversations else ({}, [])
    none = hashlib.sha256().hexdigest()
    keys = {int(v): key(v) for v in np.flatnonzero(spine)}
    done = np.flatnonzero(~spine)
    columns = [x[done].tolist() for x in (smallest, trie.depth, trie.parent, convs, children, leaves, saved)]
    names = ("conv_id", "depth", "parent", "n_convs", "n_children", "n_leaves", "saved_tokens")
    nodes = []
    for v, *values in zip(done.tolist(), *columns):
        node = dict(zip(names, values), block=number)
        parent = node.pop("parent")
        node["parent_conv_id"] = None if parent < 0 or parent in keys else int(smallest[parent])
        node["parent_key"] = keys.get(parent)
        node["key"] = None if conversations else key(v)
        node["ends_sha256"] = ended.get(v, none) if conversations else None
        nodes.append(node)

    hanging = done[spine[trie.parent[done]] & (done > 0)]
    for c, values in zip(SUMS, (convs, np.ones(size, np.int64), leaves, saved)):
        np.add.at(own[c], trie.parent[hanging], values[hanging])
    np.minimum.at(lowest, trie.parent[hanging], smallest[hanging])
    records = []
    for v in keys:
        if own["convs"][v]:
            first, depth = trie.opened_by[v], trie.depth[v]
            record = {c: int(own[c][v]) for c in SUMS} | {"conv_id": int(lowest[v]), "path": paths[first][: DIGEST * depth]}
            records.append(record | {"words": words[starts[first] : starts[first] + depth].tolist()})
    return nodes, records, ends


def _ends(trie: Trie, ids: list[int], spine: np.ndarray, key) -> tuple[dict[int, str], list[dict]]:
    """Digests of the ids that end at each node; for nodes on a spine the ids themselves."""
    digests, ends = {}, []
    starts = np.flatnonzero(np.diff(trie.end, prepend=-1))
    for start, stop in zip(starts, [*starts[1:], len(ids)]):
        node, joined = int(trie.end[start]), ",".join(map(str, ids[start:stop]))
        if spine[node]:
            ends.append({"key": key(node), "conv_id": ids[start], "ids": joined})
        else:
            digests[node] = hashlib.sha256(joined.encode()).hexdigest()
    return digests, ends

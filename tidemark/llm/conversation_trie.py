"""Conversations as a tree of shared openings, built from vertical bitmaps.

A shard holds some thousand whole conversations. For each position and turn it keeps the set
of conversations that have this turn there, as the bits of one integer. Going down from the
root, the intersection of a node's set with the sets of the next position gives its children.
Spark then adds up the nodes that several shards have, so no shard needs to hold a whole
subtree, however many conversations share an opening.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.storage import RunTables
from tidemark.llm.text_arrays import WORD_PATTERN

#: Turns in a shard; a longer conversation has a shard of its own.
SHARD_TURNS = 16384
ROOT = bytes(16)
NO_END = hashlib.sha256(b"").hexdigest()

_NODES = """shard long, node int, parent int, depth long, key binary, members long, conv_id long,
            words long, ended array<long>"""
_PARTS = """key binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long,
            n_leaves long, saved_tokens long"""


def bit_numbers(bits: int) -> np.ndarray:
    """The positions of the set bits, ascending."""
    raw = np.frombuffer(bits.to_bytes(bits.bit_length() + 7 >> 3, "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(raw, bitorder="little"))


def shard_nodes(conversations: list[tuple[int, list[bytes], list[int]]]) -> list[tuple]:
    """The tree of some conversations, parents before their children.

    Each conversation has an id, its turns and their word counts; ids ascend. A node has its
    parent's place (-1 for the root), depth, key (a digest of its turns), number of members,
    smallest member, words of its last turn and the members that end there.
    """
    postings: dict[tuple[int, bytes], int] = defaultdict(int)
    ends: dict[int, int] = defaultdict(int)
    for number, (_, turns, _) in enumerate(conversations):
        for place, turn in enumerate(turns):
            postings[place, turn] |= 1 << number
        ends[len(turns)] |= 1 << number
    out: list[tuple] = []
    open_ = [((1 << len(conversations)) - 1, -1, 0, ROOT, 0)]
    while open_:
        members, parent, depth, key, words = open_.pop()
        ended = members & ends.get(depth, 0)
        first = (members & -members).bit_length() - 1
        ids = [conversations[i][0] for i in bit_numbers(ended)] if ended else []
        node, rest = len(out), members ^ ended
        out.append((parent, depth, key, members.bit_count(), conversations[first][0], words, ids))
        while rest:
            _, turns, counts = conversations[(rest & -rest).bit_length() - 1]
            child = members & postings[depth, turns[depth]]
            rest ^= child
            below = hashlib.blake2b(key + turns[depth], digest_size=16).digest()
            open_.append((child, node, depth + 1, below, counts[depth]))
    return out


def _whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, list[bytes], list[int]]]]:
    """Cut rows sorted by conversation into shards. A row without a turn only names its conversation."""
    held: list[tuple[int, list[bytes], list[int]]] = []
    size = 0
    for batch in batches:
        for conv_id, turn, words in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "id", "words"))):
            if not held or held[-1][0] != conv_id:
                if size >= SHARD_TURNS:
                    yield held
                    held, size = [], 0
                held.append((conv_id, [], []))
                size += 1
            if turn is not None:
                held[-1][1].append(turn)
                held[-1][2].append(words)
                size += 1
    if held:
        yield held


def _local_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in _whole_conversations(batches):
        nodes = shard_nodes(shard)
        parent, depth, key, members, conv_id, words, ended = map(list, zip(*nodes))
        yield pa.RecordBatch.from_arrays(
            [pa.array([shard[0][0]] * len(nodes), pa.int64()), pa.array(range(len(nodes)), pa.int32()), pa.array(parent, pa.int32()),
             pa.array(depth, pa.int64()), pa.array(key, pa.binary()), pa.array(members, pa.int64()), pa.array(conv_id, pa.int64()),
             pa.array(words, pa.int64()), pa.array(ended, pa.list_(pa.int64()))],
            names=["shard", "node", "parent", "depth", "key", "members", "conv_id", "words", "ended"])


def _add_up(shard: pa.Table) -> pa.Table:
    """Sums over the subtrees of one shard. What shards share counts where its smallest member is."""
    shard = shard.sort_by("node")
    parent = shard["parent"].to_numpy()
    own = shard["own"].to_numpy(zero_copy_only=False).astype(np.int64)
    first = shard["first"].to_numpy()
    leaves = (own * shard["childless"].to_numpy(zero_copy_only=False)).tolist()
    saved = ((shard["members"].to_numpy() - own) * shard["words"].to_numpy()).tolist()
    for node in range(len(parent) - 1, 0, -1):
        leaves[parent[node]] += leaves[node]
        saved[parent[node]] += saved[node]
    children = np.bincount(parent[1:], own[1:], len(parent)).astype(np.int64)
    return pa.table({
        "key": shard["key"], "depth": shard["depth"], "conv_id": shard["first"],
        "parent_conv_id": pa.array(first[parent], pa.int64(), mask=parent < 0), "n_convs": shard["n_convs"],
        "n_children": children, "n_leaves": pa.array(leaves, pa.int64()), "saved_tokens": pa.array(saved, pa.int64())})


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per key over its ids, which come sorted; only the running digest is held."""
    key, digest = None, hashlib.sha256()
    for batch in batches:
        found = []
        for own, conv_id in zip(batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()):
            if own == key:
                digest.update(b",%d" % conv_id)
                continue
            if key is not None:
                found.append((key, digest.hexdigest()))
            key, digest = own, hashlib.sha256(b"%d" % conv_id)
        if found:
            yield pa.RecordBatch.from_pydict({"key": [k for k, _ in found], "ends_sha256": [d for _, d in found]})
    if key is not None:
        yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [digest.hexdigest()]})


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct opening of conversations (conv_id, turn, role, text) as a node of a tree.

    ``conversations`` (conv_id) may name further ones that have no turn. A node is a sequence
    of turns, compared by role and text; the root is the empty one. Per node: conv_id, the
    smallest conversation that starts with it; depth; parent_conv_id, that of the parent
    (null for the root); n_convs; n_children; n_leaves, nodes without children in its subtree,
    itself included; saved_tokens, the words that a store of the subtree saves by holding
    shared turns once; ends_sha256, the SHA-256 of the ids that end there, ascending and
    joined by commas.

    Turns are ordered by turn, null first; turns with the same number come in a fixed order.
    Null roles and texts count as empty. Rows without a conv_id are left out. A repeated row
    is a further turn. No conversations give no nodes. Texts are read once and travel as digests.
    A task holds one shard, or a single longer conversation as 16 bytes and a count per turn.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("id"),
        F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("words"))
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        rows = rows.unionByName(named, allowMissingColumns=True)
    stored = RunTables(turns.sparkSession, "conversation-trie").store
    nodes = stored(rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "id")
                   .select("conv_id", "id", "words").mapInArrow(_local_trees, _NODES), "nodes")

    same = Window.partitionBy("key")
    shared = nodes.select(
        "shard", "node", "parent", "depth", "key", "members", "words", F.min("conv_id").over(same).alias("first"),
        F.sum("members").over(same).alias("n_convs"), (F.col("conv_id") == F.min("conv_id").over(same)).alias("own"),
        (F.sum(F.size("ended")).over(same) == F.sum("members").over(same)).alias("childless"))
    sums = shared.groupBy("shard").applyInArrow(_add_up, _PARTS).groupBy("key").agg(
        *(F.min(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs")),
        *(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")))
    ends = (nodes.select("key", F.explode("ended").alias("conv_id")).repartition("key").sortWithinPartitions("key", "conv_id")
            .mapInArrow(_end_digests, "key binary, ends_sha256 string"))
    return sums.join(ends, "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_END)).alias("ends_sha256"))

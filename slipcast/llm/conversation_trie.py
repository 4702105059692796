"""The prefix tree of a set of conversations: which openings they share, and what a cache of them saves.

Conversations are sorted by their turns and cut into shards. In a shard, every pair of a position and a
turn has a bitset of the conversations that have this turn there. From the root down, the bitset of a
node is intersected with those of the next position: each result is a child, its bits are the child's
conversations, and the conversations that go no further are the node's end list.

A node whose conversations lie in several shards gets a row from each. All its figures are sums over
conversations, given how many turns each shares with the one before it in the sorted order, so the rows
are added up. However many conversations share an opening, no task holds more of them than a shard.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import md5, sha256
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slipcast.session import fresh_dir

#: Conversations of a shard at most, and turns, about.
SHARD, SHARD_TURNS = 4096, 1 << 18
#: Bytes of a turn's hash.
WIDTH = 16


class Trie(NamedTuple):
    nodes: DataFrame
    ends: DataFrame


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path`` (the hashes of its turns, one after the other) and ``words`` (of each turn)."""
    role, text = F.coalesce(turns["role"], F.lit("")), F.coalesce(turns["text"], F.lit(""))
    turn = F.struct(
        turns["turn"], F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")).alias("hash"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
    )
    rows = turns.select(turns["conv_id"].cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col("conv_id").cast("long"), F.lit(None)))
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.unhex(F.array_join("turns.hash", "")).alias("path"), F.col("turns.words").alias("words"))


def shared_turns(a: bytes, b: bytes) -> int:
    """Turns that two paths have in common at their start."""
    low, high = 0, min(len(a), len(b)) // WIDTH
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[: middle * WIDTH] == b[: middle * WIDTH] else (low, middle - 1)
    return low


_SORTED = "part int, shard int, place long, conv_id long, path binary, words array<int>, shared int, forks boolean"


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers sorted conversations, deals them into shards and compares each with the one before."""
    part, shard, place, held, turns, before = TaskContext.get().partitionId(), 0, 0, 0, 0, None
    for batch in batches:
        added = []
        for path in batch.column("path").to_pylist():
            if held == SHARD or (held and turns + len(path) // WIDTH > SHARD_TURNS):
                shard, held, turns = shard + 1, 0, 0
            shared = -1 if before is None else shared_turns(before, path)
            added.append((part, shard, place, shared, before is not None and len(before) > shared * WIDTH))
            held, turns, place, before = held + 1, turns + len(path) // WIDTH, place + 1, path
        part_, shard_, place_, shared_, forks = zip(*added, strict=True) if added else ((),) * 5
        columns = [pa.array(part_, pa.int32()), pa.array(shard_, pa.int32()), pa.array(place_, pa.int64()), *(batch.column(c) for c in ("conv_id", "path", "words"))]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(shared_, pa.int32()), pa.array(forks, pa.bool_())], [c.split(" ")[0] for c in _SORTED.split(", ")])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``shared`` and ``forks`` of the first conversation in each part, given the last one of the part before."""
    for batch in batches:
        pairs = list(zip(batch.column("before").to_pylist(), batch.column("path").to_pylist(), strict=True))
        shared = [-1 if before is None else shared_turns(before, path) for before, path in pairs]
        forks = [before is not None and len(before) > n * WIDTH for (before, _), n in zip(pairs, shared, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("part"), pa.array(shared, pa.int32()), pa.array(forks, pa.bool_())], ["part", "shared", "forks"])


_NODE = pa.schema([
    ("part", pa.int32()), ("shard", pa.int32()), ("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
    ("n_leaves", pa.int64()), ("shared", pa.int64()), ("above", pa.int64()), ("parent_conv_id", pa.int64()), ("ends", pa.list_(pa.int64())),
])
_NODE_DDL = "part int, shard int, node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, shared long, above long, parent_conv_id long, ends array<long>"


def shard_nodes(ids: list[int], paths: list[bytes], words: list[list[int]], shared: list[int], forks: list[bool]) -> Iterator[tuple]:
    """A row for each node of a shard's sorted conversations.

    ``shared`` are the turns that a conversation has in common with the one before it, -1 if there is
    none, and ``forks`` tells whether that one has others after them.
    """
    having: dict[tuple[int, bytes], int] = defaultdict(int)
    ending: dict[int, int] = defaultdict(int)
    for i, path in enumerate(paths):
        for depth in range(len(path) // WIDTH):
            having[depth, path[depth * WIDTH : (depth + 1) * WIDTH]] |= 1 << i
        ending[len(path) // WIDTH] |= 1 << i
    said = [[0, *accumulate(w)] for w in words]
    # A conversation adds a leaf if it leaves the path of the one before it, not if it only goes on or repeats it.
    leaves = [0, *accumulate(int(f and len(p) > s * WIDTH) for p, s, f in zip(paths, shared, forks, strict=True))]
    common = [0, *accumulate(total[max(n, 0)] for total, n in zip(said, shared, strict=True))]

    open_nodes = [(b"", None, 0, (1 << len(paths)) - 1, None)] if paths else []
    while open_nodes:
        node, parent, depth, members, parent_conv = open_nodes.pop()
        first, n = (members & -members).bit_length() - 1, members.bit_count()
        # The conversations of a node lie side by side; only the first of all may open it.
        opens = shared[first] < depth or shared[first] < 0
        start, stop = first + opens, first + n
        here = members & ending[depth]
        rest, children, smallest = members ^ here, 0, min(ids[first:stop])
        while rest:
            low = (rest & -rest).bit_length() - 1
            turn = paths[low][depth * WIDTH : (depth + 1) * WIDTH]
            child = rest & having[depth, turn]
            rest ^= child
            children += shared[low] <= depth
            open_nodes.append((md5(node + turn).digest(), node, depth + 1, child, smallest))
        yield (
            node, parent, depth, smallest, n, children, int(opens) + leaves[stop] - leaves[start],
            common[stop] - common[start], said[first][max(depth - 1, 0)], parent_conv, ids[first : first + here.bit_count()],
        )


def _solve(key: tuple, shard: pa.Table) -> pa.Table:
    columns = shard.sort_by("place").select(["conv_id", "path", "words", "shared", "forks"]).to_pydict().values()
    rows = [(*(k.as_py() for k in key), *node) for node in shard_nodes(*columns)]
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _NODE, strict=True)], schema=_NODE)


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The nodes of the conversations' prefix tree, and the conversations that end at each.

    ``turns`` has conv_id, turn, role and text. A conversation's turns are ordered by ``turn``, null
    first, equal ones by a hash of what they say; turns are equal if role and text are, where null is an
    empty string. ``conversations`` may list conversations (conv_id) so that those without turns count
    too. Rows without a conv_id and other columns are ignored. No conversations give no nodes.

    ``nodes`` has a row for each distinct opening, the empty one included: ``node`` and ``parent`` name
    it, ``depth`` is its number of turns, ``conv_id`` and ``parent_conv_id`` are the smallest
    conversation that starts with it and with its parent, ``n_convs`` counts those conversations,
    ``n_children`` the openings one turn longer and ``n_leaves`` those in its subtree that nothing
    continues. ``saved_words`` are the words that need no second reading if each opening in the subtree
    is read once. ``ends`` has ``node``, ``shard`` and ``conv_ids``, ascending lists whose order is that
    of the shards.
    """
    spark, folder = turns.sparkSession, fresh_dir(turns.sparkSession, "conversation_trie")
    ranged = conversation_paths(turns, conversations).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    ranged.mapInArrow(_number, _SORTED).write.parquet(f"{folder}/sorted")
    rows = spark.read.parquet(f"{folder}/sorted")

    # One row for each part: how its first conversation compares with the last one before it.
    ends = rows.groupBy("part").agg(F.min_by("path", "place").alias("path"), F.max_by("path", "place").alias("last"))
    seams = ends.select("part", "path", F.lag("last").over(Window.orderBy("part")).alias("before")).mapInArrow(_compare, "part int, shared int, forks boolean")
    firsts = rows.where("place = 0").drop("shared", "forks").join(seams, "part")
    whole = rows.where("place > 0").unionByName(firsts)
    whole.groupBy("part", "shard").applyInArrow(_solve, _NODE_DDL).write.parquet(f"{folder}/nodes")
    found = spark.read.parquet(f"{folder}/nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "shared")]
    first = [F.first(c).alias(c) for c in ("parent", "depth", "above", "parent_conv_id")]
    merged = found.groupBy("node").agg(F.min("conv_id").alias("conv_id"), *sums, *first)
    merged = merged.withColumn("saved_words", F.col("shared") - (F.col("n_convs") - 1) * F.col("above")).drop("shared", "above")
    # A parent that lies in one shard is known there. Those in several are the openings at the seams of
    # shards, so few that their written table is small next to the nodes, however many children they have.
    split = found.groupBy(F.col("node").alias("parent")).agg(F.min("conv_id").alias("smallest"), F.count(F.lit(1)).alias("shards")).where("shards > 1")
    split.drop("shards").write.parquet(f"{folder}/split")
    nodes = merged.join(spark.read.parquet(f"{folder}/split"), "parent", "left")
    nodes = nodes.withColumn("parent_conv_id", F.coalesce("smallest", "parent_conv_id")).drop("smallest")
    return Trie(nodes, found.where(F.size("ends") > 0).select("node", F.struct("part", "shard").alias("shard"), F.col("ends").alias("conv_ids")))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    for batch in batches:
        done = []
        for name, ids in zip(batch.column("node").to_pylist(), batch.column("conv_ids").to_pylist(), strict=True):
            text = ",".join(map(str, ids)).encode()
            if name == node:
                digest.update(b"," + text)
            else:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = name, sha256(text)
        yield _digests(done)
    yield _digests([(node, digest.hexdigest())] if digest else [])


def _digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], ["node", "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``, the SHA-256 of its ending conversations' ids joined by commas. Lists are hashed as they stream by."""
    ordered = ends.repartition("node").sortWithinPartitions("node", "shard").select("node", "conv_ids")
    return ordered.mapInArrow(_digest, "node binary, ends_sha256 string")

"""The trie of conversation prefixes: which openings conversations share, and what sharing saves.

A node of depth ``d`` stands for one distinct sequence of ``d`` first turns; the root has none.
Where many conversations start alike, a model server or a trainer can process the common turns
once, and ``saved_tokens`` says how much text that spares.

Conversations are sorted by their turns and cut into shards of about equal size, even within a
group of equal conversations.  Each shard writes its part of the trie as balanced parentheses, one
pair for each node (:class:`Parentheses`).  Finding the closing parenthesis of a node delimits its
subtree; counts of leaves and sums of savings over a subtree are then differences of two cumulative
values.  Only nodes on the path to the first or the last conversation of a shard (its spines) can
go on in a neighbouring shard.  Their parts are added up in the end, and what two neighbours both
counted is taken back along the path that they share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.components import checkpointed
from tidewater.session import ship_package

TURN_BYTES = 16
MEASURES = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_PART = pa.schema([
    ("shard", pa.int32()), ("on_first", pa.bool_()), ("on_last", pa.bool_()), ("path_id", pa.binary()),
    ("parent_path", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()),
    *[(m, pa.int64()) for m in MEASURES], ("text_length", pa.int64())])
_PART_SQL = ("shard int, on_first boolean, on_last boolean, path_id binary, parent_path binary, conv_id bigint, "
             "depth bigint, parent_conv_id bigint, " + ", ".join(f"{m} bigint" for m in MEASURES) + ", text_length bigint")


def gather_turns(rows: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` with ``turns``: the role and text of its rows, ordered by ``turn``.

    A NULL turn number comes first, and rows with equal numbers are ordered by role and text.
    Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return gathered.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def turn_paths(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``path`` and ``lengths`` of every conversation.

    The path holds 16 bytes for each turn, a digest of its role and text, so that equal openings
    are equal beginnings of paths.  The lengths are the characters of each turn's text.
    """
    def digest(turn):
        role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
        return F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))

    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    return conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.unhex(F.array_join(F.transform(turns, digest), "")).alias("path"),
        F.transform(turns, lambda t: F.length(F.coalesce(t["text"], F.lit(""))).cast("bigint")).alias("lengths"))


class Parentheses:
    """A sequence of balanced parentheses, given as steps of 1 (opening) and -1 (closing).

    ``excess`` counts the open pairs after each step.  Its minima over blocks of 2, 4, 8, ...
    steps let a search skip whole blocks.
    """

    def __init__(self, steps: np.ndarray):
        self.steps, self.excess = steps, np.cumsum(steps)
        self.opening = np.flatnonzero(steps > 0)
        leaf = np.zeros(len(steps), np.int64)
        leaf[:-1] = (steps[:-1] > 0) & (steps[1:] < 0)
        self.leaves = np.concatenate([[0], np.cumsum(leaf)])

    @staticmethod
    def _first_below(values: np.ndarray, start: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """For each start, the first position from there on whose value is at most the bound.

        There must be one.
        """
        blocks = [values]
        while len(last := blocks[-1]) > 1:
            even = np.append(last, last[-1]) if len(last) % 2 else last
            blocks.append(np.minimum(even[::2], even[1::2]))
        at, level, active = start.copy(), np.full(len(start), len(blocks) - 1), np.arange(len(start))
        for k, least in enumerate(blocks[:-1]):
            # Only the right half of a larger block is looked at by itself.
            found = (at[active] % 2 == 1) & (least[np.minimum(at[active], len(least) - 1)] <= bound[active])
            level[active[found]] = k
            active = active[~found]
            at[active] = (at[active] + 1) // 2
        for k in range(len(blocks) - 2, -1, -1):
            below = np.flatnonzero(level > k)
            at[below] *= 2
            at[below] += blocks[k][at[below]] > bound[below]
        return at

    def closing(self) -> np.ndarray:
        """Where each opened pair closes."""
        return self._first_below(self.excess, self.opening + 1, self.excess[self.opening] - 1)

    def parents(self) -> np.ndarray:
        """Number of the pair around each pair, in order of opening; -1 for the outermost."""
        # Read backwards, the excess falls by two where the surrounding pair opens.
        backwards = np.concatenate([[-1, 0], self.excess])[::-1]
        last = len(backwards) - 1
        around = last - 1 - self._first_below(backwards, last - 1 - self.opening, self.excess[self.opening] - 2)
        return np.where(around < 0, -1, np.searchsorted(self.opening, around))


def _common_turns(turns: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """How many first turns each path shares with the one before; -1 for the first."""
    shared = np.minimum(size[1:], size[:-1])
    pair = np.repeat(np.arange(len(shared)), shared)
    step = np.arange(len(pair)) - np.repeat(np.cumsum(shared) - shared, shared)
    differs = np.flatnonzero((turns[begin[pair] + step] != turns[begin[pair + 1] + step]).any(axis=1))
    pairs, first = np.unique(pair[differs], return_index=True)
    shared[pairs] = step[differs[first]]
    return np.concatenate([[-1], shared])


def _prefix_ids(path: bytes) -> list[bytes]:
    """Digests of all beginnings of a path, from none of its turns to all."""
    digest, found = hashlib.md5(usedforsecurity=False), []
    for k in range(0, len(path) + 1, TURN_BYTES):
        found.append(digest.digest())
        digest.update(path[k : k + TURN_BYTES])
    return found


def _shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The part of the trie that the sorted conversations of one partition form."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    ids = table.column("conv_id").to_numpy()
    paths = table.column("path").to_pylist()
    lengths = np.concatenate([np.zeros(0, np.int64), *(c.flatten().to_numpy() for c in table.column("lengths").chunks)])
    size = np.array([len(p) // TURN_BYTES for p in paths])
    begin = np.cumsum(size) - size
    turns = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
    shared = _common_turns(turns, begin, size)

    opened = size - shared
    closed = np.append(0, size[:-1] - shared[1:])
    counts = np.append(np.column_stack([closed, opened]).ravel(), size[-1] + 1)
    tree = Parentheses(np.repeat(np.resize([-1, 1], len(counts)), counts))
    start = np.cumsum(closed + opened) - opened

    closing, parent = tree.closing(), tree.parents()
    depth = tree.excess[tree.opening] - 1
    first = np.repeat(np.arange(len(ids)), opened)
    last = np.searchsorted(start, closing, "right") - 1
    n_convs = last - first + 1
    smallest = np.minimum.reduceat(np.append(ids, 0), np.column_stack([first, last + 1]).ravel())[::2]
    text_length = np.where(depth > 0, np.append(lengths, 0)[begin[first] + depth - 1], 0)
    saved = np.concatenate([[0], np.cumsum((n_convs - 1) * text_length)])
    number, within = np.arange(len(depth)), (closing - tree.opening + 1) // 2
    n_leaves = tree.leaves[closing] - tree.leaves[tree.opening]

    on_first, on_last = first == 0, last == len(ids) - 1
    path_id = np.full(len(depth), None, object)
    ends = np.cumsum(opened) - 1
    for i in np.flatnonzero(opened):
        path_id[ends[i]] = hashlib.md5(paths[i], usedforsecurity=False).digest()
    for spine, path in ((on_first, paths[0]), (on_last, paths[-1])):
        path_id[spine] = np.array([*_prefix_ids(path), None], object)[depth[spine]]
    inner = parent >= 0
    under_spine = inner & (on_first | on_last)[parent]
    columns = {
        "shard": np.full(len(depth), TaskContext.get().partitionId()), "on_first": on_first, "on_last": on_last,
        "path_id": path_id, "parent_path": np.where(under_spine, path_id[parent], None), "conv_id": smallest, "depth": depth,
        "parent_conv_id": np.where(inner & ~under_spine, smallest[parent].astype(object), None), "n_convs": n_convs,
        "n_children": np.bincount(parent[inner], minlength=len(depth)), "n_leaves": n_leaves,
        "saved_tokens": saved[number + within] - saved[number], "text_length": text_length}
    yield pa.RecordBatch.from_arrays([pa.array(columns[f.name]).cast(f.type) for f in _PART], schema=_PART)


def _counted_twice(spines: DataFrame) -> DataFrame:
    """What neighbouring shards both counted, as amounts to add to the sums of their nodes.

    The last path of a shard and the first path of the next share their upper nodes.  Each of
    those was one node in both: its child on the shared path counts once too often, so does the
    end of the last path if the next shard goes on from there, and the text of every shared node
    below is saved once more.
    """
    follows = spines.select("shard").distinct().select("shard", F.lag("shard").over(Window.orderBy("shard")).alias("before"))
    last = spines.where("on_last").select("shard", "path_id", "depth", "text_length", F.max("depth").over(Window.partitionBy("shard")).alias("end"))
    first = spines.where("on_first").join(follows, "shard").select(F.col("before").alias("shard"), "path_id")
    deepest = F.max("depth").over(Window.partitionBy("shard"))
    below = F.sum("text_length").over(Window.partitionBy("shard").orderBy(F.desc("depth")))
    return last.join(first, ["shard", "path_id"]).select(
        "path_id", F.lit(0).alias("n_convs"), (-(F.col("depth") < deepest).cast("bigint")).alias("n_children"),
        (-(F.col("end") == deepest).cast("bigint")).alias("n_leaves"), below.alias("saved_tokens"))


def prefix_trie(paths: DataFrame) -> DataFrame:
    """All nodes of the trie of conversations, given by their :func:`turn_paths`.

    One row for each node: ``conv_id`` (the smallest conversation that starts with it), ``depth``,
    ``parent_conv_id`` (the parent's ``conv_id``; NULL for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes in its subtree, which includes the node itself),
    ``saved_tokens`` (over its subtree, the characters that need not be repeated because
    conversations share a turn) and ``path_id`` (the MD5 digest of its path, NULL if no
    conversation ends there and no shard does).  ``conv_id`` and ``depth`` together name a node.
    Conversations without turns belong to the root alone; without conversations there is no root.
    """
    ship_package(paths.sparkSession)
    ordered = paths.select("conv_id", "path", "lengths").repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    parts = checkpointed(ordered.mapInArrow(_shard, _PART_SQL))
    spines = parts.where("on_first or on_last")
    sums = spines.select("path_id", *MEASURES, "conv_id", "depth", "parent_path").unionByName(_counted_twice(spines), allowMissingColumns=True)
    whole = sums.groupBy("path_id").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_path").alias("parent_path"),
        *[F.sum(m).alias(m) for m in MEASURES])
    whole = checkpointed(whole)
    parents = whole.select(F.col("path_id").alias("parent_path"), F.col("conv_id").alias("spine_parent"))
    columns = ["conv_id", "depth", "parent_conv_id", *MEASURES, "path_id"]
    inner = parts.where("not on_first and not on_last")
    hanging = inner.where("parent_path is not null").drop("parent_conv_id").join(parents, "parent_path")
    return (inner.where("parent_path is null").select(columns)
            .unionByName(hanging.withColumnRenamed("spine_parent", "parent_conv_id").select(columns))
            .unionByName(whole.join(parents, "parent_path", "left").withColumnRenamed("spine_parent", "parent_conv_id").select(columns)))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each path's ascending ids; a path's ids may come in any number of batches."""
    path, digest = None, hashlib.sha256()
    for batch in batches:
        if not batch.num_rows:
            continue
        paths, ids = batch.column("path_id").to_pylist(), batch.column("conv_id").to_pylist()
        edges = [i for i in range(len(paths)) if i == 0 or paths[i] != paths[i - 1]] + [len(paths)]
        done = []
        for begin, end in zip(edges, edges[1:]):
            text = ",".join(map(str, ids[begin:end])).encode()
            if paths[begin] == path:
                digest.update(b"," + text)
                continue
            if path is not None:
                done.append((path, digest.hexdigest()))
            path, digest = paths[begin], hashlib.sha256(text)
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["path_id", "ends_sha256"])
    if path is not None:
        yield pa.RecordBatch.from_arrays([pa.array([path], pa.binary()), pa.array([digest.hexdigest()])], ["path_id", "ends_sha256"])


def ending_digests(paths: DataFrame) -> DataFrame:
    """For every node at which conversations end, a digest of which ones.

    ``ends_sha256`` is the SHA-256 of their ids, ascending and joined by commas, in lower-case hex.
    The ids of a node are hashed as they stream by, so equal conversations may be any number.
    """
    ends = paths.select(F.unhex(F.md5("path")).alias("path_id"), "conv_id")
    return ends.repartition("path_id").sortWithinPartitions("path_id", "conv_id").mapInArrow(_digests, "path_id binary, ends_sha256 string")


def describe_trie(conversations: DataFrame) -> DataFrame:
    """The nodes of :func:`prefix_trie` with the digest of the conversations that end at each.

    ``conversations`` has ``conv_id`` and ``turns`` (role and text; NULL ones read as empty), as
    :func:`gather_turns` gives them; other columns are ignored.
    """
    paths = checkpointed(turn_paths(conversations))
    nodes = prefix_trie(paths).join(ending_digests(paths), "path_id", "left")
    return nodes.select("conv_id", "depth", "parent_conv_id", *MEASURES, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))

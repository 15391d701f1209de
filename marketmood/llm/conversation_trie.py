"""Prefix trie of conversations: which ones open with the same turns, and what sharing these would save.

Conversations are sorted by their turns, so those that start alike lie side by side. Next to each stands the
number of turns that it shares with the one before (its LCP). The conversations under a prefix
of ``d`` turns are then the longest stretch around any of them without an LCP below ``d``. A sparse
table of range minima finds both ends of that stretch by binary search, for each prefix on its own,
so all prefixes of a block are looked up at once.

Blocks of the sorted order are worked on apart. A prefix whose stretch reaches over the edge of a block gives one
piece a block, and only these few pieces are put together afterwards, by the hash of their turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmood.llm.ranking import ranked
from marketmood.llm.source_mix import word_count
from marketmood.session import run_dir

#: Conversations of a block: 2 to the power of this.
BLOCK_BITS = 12
#: Bytes that stand for a turn's role and text.
TURN_BYTES = 16


class Trie(NamedTuple):
    #: ``conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens``
    nodes: DataFrame
    #: ``conv_id, depth, part, ends``: ids of the conversations that end at a node, ascending over its parts.
    ends: DataFrame


class RangeMinimum:
    """Sparse table: the minima of all stretches whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.rows = [values]
        while 2 ** len(self.rows) <= len(values):
            half, last = 2 ** (len(self.rows) - 1), self.rows[-1]
            self.rows.append(np.minimum(last[:-half], last[half:]))

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least values from ``first`` to ``last``, both included."""
        power = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), self.rows[0].dtype)
        for k in np.unique(power):
            own = power == k
            out[own] = np.minimum(self.rows[k][first[own]], self.rows[k][last[own] + 1 - 2**k])
        return out

    def extent(self, at: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last row of the stretch around each row ``at`` that is joined by values of ``least`` or more;
        value ``i`` joins row ``i`` to the row before. Each end is searched by itself."""
        left, right, n = at.copy(), at.copy(), len(self.rows[0])
        for k in range(len(self.rows) - 1, -1, -1):
            row, step = self.rows[k], 2**k
            from_right, from_left = right + 1, left + 1 - step
            right += step * ((from_right + step <= n) & (row[np.minimum(from_right, n - step)] >= least))
            left -= step * ((from_left > 0) & (row[np.clip(from_left, 0, n - step)] >= least))
        return left, right


def shared_turns(turns: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Number of first turns that each row has in common with the row before; -1 for the first row."""
    most = np.minimum(length[1:], length[:-1])
    pair = np.repeat(np.arange(len(most)), most)
    depth = np.arange(most.sum()) - np.repeat(np.cumsum(most) - most, most)
    differ = np.flatnonzero((turns[start[:-1][pair] + depth] != turns[start[1:][pair] + depth]).any(axis=1))
    pairs, first = np.unique(pair[differ], return_index=True)
    most[pairs] = depth[differ[first]]
    return np.r_[-1, most]


def _prefix_hashes(path: bytes) -> list[bytes]:
    """Hash of the first 0, 1, 2 ... turns."""
    running = sha256()
    out = [running.digest()]
    for i in range(0, len(path), TURN_BYTES):
        running.update(path[i:i + TURN_BYTES])
        out.append(running.digest())
    return out


PIECES = (
    "depth long, conv_id long, parent_conv_id long, key binary, parent_key binary, n_convs long, n_children long, "
    "n_leaves long, shared long, before long, part long, ends array<long>"
)


def _pieces(key: tuple, table: pa.Table) -> pa.Table:
    """The nodes of a block of sorted conversations; a node that reaches over its edge gets a ``key``."""
    table = table.sort_by("place").combine_chunks()
    block, place = key[0].as_py(), table["place"].to_numpy()
    own = np.flatnonzero(place >> BLOCK_BITS == block)
    if not len(own):
        return pa.schema([(c.split()[0], pa.list_(pa.int64()) if "array" in c else pa.binary() if "binary" in c else pa.int64())
                          for c in PIECES.split(", ")]).empty_table()
    paths = table["path"].to_pylist()
    length = np.array([len(p) // TURN_BYTES for p in paths])
    start = np.cumsum(length) - length
    lcp = shared_turns(np.frombuffer(b"".join(paths), np.uint64).reshape(-1, TURN_BYTES // 8), start, length)
    # Words of a row's turns, as a running total over the whole block.
    words = np.r_[0, np.cumsum(table["words"].combine_chunks().flatten().to_numpy())].astype(np.int64)
    after = lcp[own[-1] + 1] if own[-1] + 1 < len(lcp) else -1
    lcp, length, start, conv = lcp[own], length[own], start[own], table["conv_id"].to_numpy()[own]
    n, first, last = len(own), paths[own[0]], paths[own[-1]]

    # Every prefix once: at the first row of the block that has it.
    fresh = np.where(np.arange(n) == 0, 0, lcp + 1)
    count = length + 1 - fresh
    row = np.repeat(np.arange(n), count)
    depth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + fresh[row]
    joined, least_id = RangeMinimum(lcp), RangeMinimum(conv)

    def reaches_over(left: np.ndarray, right: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (left == 0) & (lcp[0] >= depth) & (depth >= 0), (right == n - 1) & (after >= depth) & (depth >= 0)

    left, right = joined.extent(row, depth)
    parent_left, parent_right = joined.extent(row, depth - 1)
    edges, parent_edges = reaches_over(left, right, depth), reaches_over(parent_left, parent_right, depth - 1)
    hashes = [_prefix_hashes(p) if any(e[i].any() for e in (edges, parent_edges)) else [] for i, p in enumerate((first, last))]

    def keys(edges: tuple[np.ndarray, np.ndarray], depth: np.ndarray) -> pa.Array:
        return pa.array([hashes[0][d] if a else hashes[1][d] if b else None for a, b, d in zip(*edges, depth.tolist())], pa.binary())

    children = (row > 0) | (depth > lcp[0])
    codes, n_children = np.unique((parent_left * (depth.max() + 2) + depth)[children], return_counts=True)
    code = left * (depth.max() + 2) + depth + 1
    found = np.minimum(np.searchsorted(codes, code), max(0, len(codes) - 1))
    leaves = np.r_[0, np.cumsum(np.r_[lcp[1:], after] < length)]
    shared = words[start + np.maximum(lcp, 0)] - words[start]
    total = np.r_[0, np.cumsum(shared)]
    ending = np.where(depth == length[row], 1, 0)  # rows that repeat the one before end where it ends
    ending[ending == 1] = np.diff(np.r_[row[ending == 1], n])
    return pa.table({
        "depth": depth, "conv_id": least_id.between(left, right),
        "parent_conv_id": pa.array(least_id.between(parent_left, parent_right), mask=depth == 0),
        "key": keys(edges, depth), "parent_key": keys(parent_edges, depth - 1),
        "n_convs": right - left + 1,
        "n_children": np.where(codes[found] == code, n_children[found], 0) if len(codes) else np.zeros(len(row), np.int64),
        "n_leaves": leaves[right + 1] - leaves[left],
        "shared": total[right + 1] - total[left] - np.where(lcp[left] < depth, shared[left], 0),
        "before": words[start[row] + np.maximum(depth - 1, 0)] - words[start[row]],
        "part": np.full(len(row), block),
        "ends": pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(ending)], pa.int32()), pa.array(conv)),
    })


def conversation_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> Trie:
    """The trie of all conversations in ``turns`` (``conv_id, turn, role, text``).

    A node stands for a sequence of first turns that at least one conversation has, and is named by
    the smallest ``conv_id`` among its ``n_convs`` members and its ``depth``; the root has no turns. ``saved_tokens`` counts the words
    below and at the node that would not be repeated if each node were stored or computed once.

    Turns are taken in the order of ``turn``, null first; turns of equal number in an order that depends on their content alone. A null role or text counts as
    empty, and a null ``conv_id`` as no conversation. ``conv_ids`` adds conversations without any turn. Without conversations
    there are no nodes. One row holds a whole conversation, at some 20 bytes a turn.
    """
    spark = turns.sparkSession
    base = run_dir(spark, "conversation-trie")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * TURN_BYTES)
    spoken = turns.select("conv_id", F.struct("turn", digest.alias("digest"), word_count(F.col("text")).alias("words")).alias("spoken"))
    if conv_ids is not None:
        spoken = spoken.unionByName(conv_ids.select("conv_id"), allowMissingColumns=True)
    whole = spoken.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("spoken")).alias("spoken")).select(
        F.lit("").alias("all"), F.col("conv_id").cast("long"), F.unhex(F.array_join("spoken.digest", "")).alias("path"), F.col("spoken.words").alias("words"))
    whole.write.parquet(f"{base}/conversations")
    whole = spark.read.schema(whole.schema).parquet(f"{base}/conversations")
    in_order = ranked(whole, "all", ["path", "conv_id"], f"{base}/sorted")
    # A block also gets the rows beside it, to compare its own outermost rows with.
    near = F.array_distinct(F.transform(F.array(*[F.col("place") + i for i in (-1, 0, 1)]), lambda p: F.shiftright(p, BLOCK_BITS)))
    in_order.select("place", "conv_id", "path", "words", F.explode(near).alias("block")).groupBy("block").applyInArrow(
        _pieces, PIECES).write.parquet(f"{base}/pieces")
    pieces = spark.read.parquet(f"{base}/pieces")
    numbers = ["n_convs", "n_children", "n_leaves", "shared"]
    wide = pieces.where("key is not null").groupBy("key", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.first("parent_key").alias("parent_key"), F.first("before").alias("before"),
        *[F.sum(c).alias(c) for c in numbers])
    wide.write.parquet(f"{base}/wide")
    wide = spark.read.schema(wide.schema).parquet(f"{base}/wide")
    names = wide.select("key", F.col("conv_id").alias("wide_id"))
    nodes = pieces.where("key is null").drop("key", "part", "ends").unionByName(wide.drop("key"), allowMissingColumns=True)
    nodes = nodes.join(names.withColumnRenamed("key", "parent_key"), "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("wide_id", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        (F.col("shared") - (F.col("n_convs") - 1) * F.col("before")).alias("saved_tokens"))
    ends = pieces.where(F.size("ends") > 0).join(names, "key", "left").select(
        F.coalesce("wide_id", "conv_id").alias("conv_id"), "depth", "part", "ends")
    return Trie(nodes, ends)


def end_digests(ends: DataFrame) -> DataFrame:
    """``conv_id, depth, ends_sha256``: hash of the comma-joined ids of the conversations that end at each node.

    The parts of a node are read in order and hashed as they pass, so a node may have any number of them."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for conv_id, depth, ids in zip(batch["conv_id"].to_pylist(), batch["depth"].to_pylist(), batch["ends"]):
                text = ",".join(map(str, ids.values.to_pylist())).encode()
                if (conv_id, depth) == node:
                    running.update(b"," + text)
                    continue
                if node:
                    done.append((*node, running.hexdigest()))
                node, running = (conv_id, depth), sha256(text)
            yield rows(done)
        if node:
            yield rows([(*node, running.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [(), (), ()]
        return pa.record_batch([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())],
                               names=["conv_id", "depth", "ends_sha256"])

    ordered = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part")
    return ordered.mapInArrow(digest, "conv_id long, depth long, ends_sha256 string")

"""Merkle tree over the rows of a dataset, with the proof of every row.

A row's leaf is the hash of its fields. The leaves of a group (a language, say) are ordered by id and
hashed together two by two up to one digest, and the digests of all groups likewise up to the root
of the dataset. Whoever holds the root can then check any single row with its proof: the digests that
stand beside its path.

Trees are cut into blocks of ``BLOCK_LEVELS`` levels. A block is stored in van Emde Boas order: the upper
half of its levels lies together, followed by each subtree below it, all of them in the same order again.
``address`` gives the place of a node without pointers; building a block and reading the siblings
of its leaves both go through it, and nodes that are close in the tree are close in memory at every
scale. The roots of the blocks are the leaves of the next, far smaller, table of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmood.llm.ranking import ranked
from marketmood.session import run_dir

#: Levels of a block above its leaves: one task holds the digests of 4,096 leaves at a time.
BLOCK_LEVELS = 12
DIGEST = 32
HEX = np.frombuffer("".join(f"{i:02x}" for i in range(256)).encode(), np.uint8).reshape(256, 2)


def leaf_digest(fields: list[Column]) -> Column:
    """Hash of a row: each field as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to along ``proof``; the row is genuine if it equals the dataset's."""
    def step(node: Column, beside: Column) -> Column:
        sibling = F.substring(beside, 2, 2 * DIGEST)
        return F.sha2(F.when(beside.startswith("L"), F.concat(sibling, node)).otherwise(F.concat(node, sibling)), 256)

    return F.aggregate(proof, leaf, step)


def siblings(proof: Column) -> Column:
    """The digests of a proof without their sides, one after the other."""
    return F.array_join(F.transform(proof, lambda beside: F.substring(beside, 2, 2 * DIGEST)), "")


def address(depth: int, index: np.ndarray, levels: int) -> np.ndarray:
    """Places of the nodes ``index`` (from the left) at ``depth`` of a tree of ``levels`` levels of nodes."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return address(depth, index, upper)
    lower, below = levels - upper, depth - upper
    inside = address(below, index & ((1 << below) - 1), lower)
    return 2**upper - 1 + (index >> below) * (2**lower - 1) + inside


@lru_cache(maxsize=64)
def _level(depth: int, levels: int) -> np.ndarray:
    return address(depth, np.arange(1 << depth), levels)


def _heights(n_group: int, n_block: int) -> int:
    """Levels above the leaves of a block: all of them, unless it holds its whole group."""
    return BLOCK_LEVELS if n_group > 1 << BLOCK_LEVELS else max(0, n_block - 1).bit_length()


def build_block(leaves: bytes, height: int) -> np.ndarray:
    """All digests of a block in van Emde Boas order; places without a node stay zero."""
    tree = np.zeros((2 ** (height + 1) - 1, DIGEST), np.uint8)
    row = np.frombuffer(leaves, np.uint8).reshape(-1, DIGEST)
    tree[_level(height, height + 1)[:len(row)]] = row
    for depth in range(height - 1, -1, -1):
        # The hex digits of a level are at once the inputs of the level above, pair after pair.
        text = tree[_level(depth + 1, height + 1)[:len(row)]].tobytes().hex().encode()
        hashed = b"".join(sha256(text[i:i + 4 * DIGEST]).digest() for i in range(0, len(text), 4 * DIGEST))
        row = np.frombuffer(hashed, np.uint8).reshape(-1, DIGEST)
        tree[_level(depth, height + 1)[:len(row)]] = row
    return tree


def read_proofs(tree: np.ndarray, height: int, n: int, at: np.ndarray, above: list[str]) -> tuple[pa.Array, pa.Array]:
    """Digests and proofs of the leaves ``at`` of a block of ``n`` leaves; ``above`` ends each proof."""
    steps = height + len(above)
    text = np.zeros((len(at), steps, 1 + 2 * DIGEST), np.uint8)
    width = np.full((len(at), steps), 1 + 2 * DIGEST)
    node = at
    for step in range(height):
        beside, depth = node ^ 1, height - step
        known = beside < n
        text[:, step, 0] = np.where(node & 1, ord("L"), ord("R"))
        text[:, step, 1:] = HEX[tree[_level(depth, height + 1)[np.where(known, beside, 0)]]].reshape(len(at), -1)
        width[~known, step] = 0  # a node without a sibling is hashed alone
        node, n = node >> 1, (n + 1) >> 1
    for step, beside in enumerate(above, height):
        text[:, step, :len(beside)] = np.frombuffer(beside.encode(), np.uint8)
        width[:, step] = len(beside)
    flat = text[np.arange(1 + 2 * DIGEST) < width[:, :, None]].tobytes()
    ends = np.r_[0, np.cumsum(width)].astype(np.int32)
    strings = pa.StringArray.from_buffers(width.size, pa.py_buffer(ends), pa.py_buffer(flat))
    proofs = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * steps, pa.int32()), strings)
    leaves = HEX[tree[_level(height, height + 1)[at]]].reshape(len(at), -1).tobytes().decode()
    return pa.array([leaves[i:i + 2 * DIGEST] for i in range(0, len(leaves), 2 * DIGEST)], pa.string()), proofs


NODES = "group string, block long, n long, n_block long, digest string, tree binary"


def _build(table: pa.Table) -> pa.Table:
    table = table.sort_by("place")
    n = table["n"][0].as_py()
    height = _heights(n, len(table))
    tree = build_block(bytes.fromhex("".join(table["digest"].to_pylist())), height)
    return pa.table({
        "group": table["group"][:1], "block": table["block"][:1], "n": table["n"][:1], "n_block": pa.array([len(table)], pa.int64()),
        "digest": [tree[0].tobytes().hex()], "tree": pa.array([tree.tobytes()], pa.binary())})


def _grow(leaves: DataFrame, base: str) -> list[DataFrame]:
    """Stored tables of blocks over ``leaves`` (``group, place, n, digest``), from the leaves upwards."""
    spark, tables, block = leaves.sparkSession, [], F.shiftright("place", BLOCK_LEVELS).alias("block")
    while True:
        path = f"{base}/{len(tables)}"
        leaves.select("group", "place", "n", "digest", block).groupBy("group", "block").applyInArrow(_build, NODES).write.parquet(path)
        tables.append(spark.read.parquet(path))
        wide = tables[-1].where(F.col("n") > 1 << BLOCK_LEVELS)
        if wide.isEmpty():
            return tables
        leaves = wide.select("group", F.col("block").alias("place"), F.ceil(F.col("n") / (1 << BLOCK_LEVELS)).alias("n"), "digest")


def _roots(tables: list[DataFrame]) -> DataFrame:
    """``group, digest`` of every group: the root of the block that holds all of it."""
    return reduce(DataFrame.unionByName, [t.where(F.col("n") <= 1 << BLOCK_LEVELS).select("group", "digest") for t in tables])


def _prove(rows: DataFrame, tables: list[DataFrame], above: DataFrame, schema: str, base: str) -> DataFrame:
    """``rows`` (``group, place, row``) with the digest and the proof of each, read from the blocks.
    ``above`` has what every proof of a ``group`` ends with, and the group's ``subroot``."""

    def read(rows: pa.Table, blocks: pa.Table) -> pa.Table:
        block = blocks.to_pylist()[0]
        height = _heights(block["n"], block["n_block"])
        tree = np.frombuffer(block["tree"], np.uint8).reshape(-1, DIGEST)
        at = rows["place"].to_numpy() & ((1 << BLOCK_LEVELS) - 1)
        digests, proofs = read_proofs(tree, height, block["n_block"], at, block["above"])
        return pa.table({"group": rows["group"], "place": rows["place"], "row": rows["row"], "digest": digests, "proof": proofs,
            "subroot": pa.array([block["subroot"]] * len(rows), pa.string())})

    spark, inside = rows.sparkSession, None
    for level in range(len(tables) - 1, -1, -1):
        whole = F.col("n") <= 1 << BLOCK_LEVELS
        blocks = tables[level].where(whole).join(above, "group")
        if inside is not None:  # blocks that are leaves of a block of the level above
            blocks = blocks.unionByName(tables[level].where(~whole).join(
                inside.select("group", F.col("place").alias("block"), F.col("proof").alias("above"), "subroot"), ["group", "block"]))
        if level:
            own = tables[level - 1].where(~whole).select("group", F.col("block").alias("place"), F.lit(0).alias("row"))
        else:
            own = rows
        kind = "int" if level else schema
        columns = f"group string, place long, row {kind}, digest string, proof array<string>, subroot string"
        inside = own.withColumn("block", F.shiftright("place", BLOCK_LEVELS)).groupBy("group", "block").cogroup(
            blocks.groupBy("group", "block")).applyInArrow(read, columns)
        if level:
            inside.write.parquet(f"{base}/{level}")
            inside = spark.read.parquet(f"{base}/{level}")
    return inside


def merkle_proofs(
    docs: DataFrame, fields: list[str], id_col: str = "doc_id", group_col: str = "lang", received: dict[str, str] | None = None,
) -> DataFrame:
    """One row per input row: ``doc_id, leaf, subroot, root, proof, received_leaf``.

    ``fields`` are hashed in the given order. ``subroot`` is the digest of the row's group, ``root`` that
    of the whole dataset. ``proof`` lists the digests beside the row's path from the bottom up, each after an L
    or R for its side; it is empty where a node has no sibling. ``received`` names columns that hold
    fields as another copy of the dataset has them, and ``received_leaf`` is the hash of that copy's row: fold it along the
    proof to see whether the copy is intact.

    A null group comes first, a null id before other ids; rows that repeat an id are ordered by their leaf and
    proved each. Other columns are ignored. An empty table gives an empty result.
    """
    base = run_dir(docs.sparkSession, "merkle-manifest")
    received = received or {}
    leaf = leaf_digest([F.col(f) for f in fields])
    other = leaf_digest([F.col(received.get(f, f)) for f in fields]) if received else leaf
    # Groups as texts that are never null and keep their order byte by byte.
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    hashed = docs.select(group.alias("group"), F.col(id_col).alias("id"), leaf.alias("digest"), other.alias("received"))
    hashed.write.parquet(f"{base}/hashed")  # the texts are read once
    hashed = docs.sparkSession.read.schema(hashed.schema).parquet(f"{base}/hashed")
    leaves = ranked(hashed, "group", ["id", "digest"], f"{base}/leaves")
    blocks = _grow(leaves, f"{base}/groups")
    subroots = _roots(blocks).withColumnRenamed("group", "name").withColumn("group", F.lit(""))
    subroots = ranked(subroots, "group", ["name"], f"{base}/subroots")
    top = _grow(subroots, f"{base}/top")
    root = _roots(top).first()
    nothing = docs.sparkSession.createDataFrame([("", [], "")], "group string, above array<string>, subroot string")
    paths = _prove(subroots.select("group", "place", F.col("name").alias("row")), top, nothing, "string", f"{base}/top-proofs")
    paths.select(F.col("row").alias("group"), F.col("digest").alias("subroot"), F.col("proof").alias("above")).write.parquet(f"{base}/paths")
    paths = docs.sparkSession.read.parquet(f"{base}/paths")
    rows = leaves.select("group", "place", F.struct("id", "received").alias("row"))
    proved = _prove(rows, blocks, paths, rows.schema["row"].dataType.simpleString(), f"{base}/proofs")
    return proved.select(
        F.col("row.id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", F.lit(root.digest if root else None).cast("string").alias("root"),
        "proof", F.col("row.received").alias("received_leaf"))

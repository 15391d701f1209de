"""Texts as blocks of word codes, and totals of keys over all blocks.

Counting things that are as many as the words of a corpus (n-grams, shingles) with one row each
costs far more than the counting itself. Here a row holds a block of some thousand texts as
compressed arrays. Each block reports every distinct key once with its own sum; Spark
shuffles the reports by key range, and the totals go back to the block, aligned with its keys. A key
that a third of all texts share is therefore still only one entry a block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmood.llm.words import hash_words, slices, text_bytes

#: Bytes of text in a block; a longer single text has a block of its own.
BLOCK_BYTES = 16 * 2**20
#: Keys that one task sums.
KEYS_A_TASK = 1_500_000
BLOCKS = "block long, n_words long, ids binary, no_id binary, flags binary, sizes binary, codes binary, words binary"


def pack(values: np.ndarray, ascending: bool = False) -> bytes:
    """Compressed array; the bytes of equal rank lie together, of ascending numbers the steps."""
    values = np.ascontiguousarray(values)
    if ascending and len(values):
        values = np.r_[values[:1], np.diff(values)]
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(data: bytes, dtype, ascending: bool = False) -> np.ndarray:
    size, dtype = int.from_bytes(data[:8], "little"), np.dtype(dtype)
    planes = np.frombuffer(pa.decompress(data[8:], size, codec="zstd", asbytes=True), np.uint8) if size else np.zeros(0, np.uint8)
    values = np.ascontiguousarray(planes.reshape(dtype.itemsize, -1).T).view(dtype).ravel()
    return np.cumsum(values, dtype=dtype) if ascending else values


def to_blocks(docs: DataFrame, id_col: str, text_col: str, flag=None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per block of texts: ``ids``, ``flags`` (one boolean a text), ``sizes`` (words a
    text), ``codes`` (the words, numbered inside the block) and ``words`` (their hashes)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        serial = TaskContext.get().partitionId() << 20
        for batch in batches:
            ids, texts, flags = batch.columns
            for first, last in slices(np.diff(text_bytes(texts)[1]) + 1, block_bytes):
                own = ids.slice(first, last - first)
                hashes, sizes = hash_words(texts.slice(first, last - first))
                codes, words = pd.factorize(hashes)
                row = {
                    "block": serial, "n_words": len(hashes), "ids": pack(own.fill_null(0).to_numpy()),
                    "no_id": pack(own.is_null().to_numpy(zero_copy_only=False)),
                    "flags": pack(flags.slice(first, last - first).to_numpy(zero_copy_only=False).astype(bool)),
                    "sizes": pack(sizes), "codes": pack(codes.astype(np.uint32)), "words": pack(words.astype(np.uint64)),
                }
                serial += 1
                yield pa.RecordBatch.from_pylist([row], schema=SCHEMA)

    flag = F.lit(True) if flag is None else F.coalesce(flag, F.lit(False))
    return docs.select(F.col(id_col).cast("long"), F.col(text_col), flag).mapInArrow(encode, BLOCKS)


SCHEMA = pa.schema([(c.split()[0], pa.int64() if c.endswith("long") else pa.binary()) for c in BLOCKS.split(", ")])


def key_parts(n_keys: int) -> int:
    """Number of key ranges, a power of two, for so many keys."""
    return 1 << max(0, math.ceil(math.log2(max(1, n_keys) / KEYS_A_TASK)))


def _part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where the ranges of ascending ``keys`` start and end."""
    bounds = np.arange(1, parts, dtype=np.uint64) * np.uint64(2**64 // parts) if parts > 1 else np.zeros(0, np.uint64)
    return np.r_[0, np.searchsorted(keys, bounds), len(keys)]


def report(block: int, keys: np.ndarray, values: np.ndarray, parts: int) -> pd.DataFrame:
    """A block's distinct ``keys`` (uint64) with one or more columns of ``values``, by key range."""
    order = np.argsort(keys)
    keys, values = keys[order], np.asarray(values, np.float64).reshape(len(keys), np.size(values) // max(1, len(keys)))[order]
    at = _part_of(keys, parts)
    return pd.DataFrame([
        {"part": p, "block": block, "keys": pack(keys[a:b], True), "values": pack(values[a:b].ravel())}
        for p, (a, b) in enumerate(zip(at[:-1], at[1:])) if b > a
    ], columns=["part", "block", "keys", "values"])


REPORT = "part int, block long, keys binary, values binary"
TOTALS = "kind string, part int, block long, totals binary, first binary, histogram array<long>, sum double"


def totals(reports: DataFrame, kind: str, columns: int = 1, most: int = 6) -> DataFrame:
    """Totals of all reported keys, sent back to each block in the order of its keys.

    ``first`` marks the keys for which the block is the first that reports them, so that each
    distinct key can be counted once. One row of each range also has the number of distinct keys
    whose first total is 1, 2 ... ``most``, or more, and the sum of these totals.
    """

    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("block")
        keys = [unpack(k, np.uint64, True) for k in pdf["keys"]]
        values = np.concatenate([unpack(v, np.float64) for v in pdf["values"]]).reshape(-1, columns)
        ends = np.cumsum([len(k) for k in keys])
        keys = np.concatenate(keys)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        start = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sums = np.add.reduceat(values[order], start, axis=0)
        out, first = np.empty_like(values), np.zeros(len(keys), bool)
        out[order] = np.repeat(sums, np.diff(np.r_[start, len(keys)]), axis=0)
        first[order[start]] = True
        histogram = np.bincount(np.clip(sums[:, 0], 0, most + 1).astype(int), minlength=most + 2)[1:]
        return pd.DataFrame([{
            "kind": kind, "part": pdf["part"].iloc[0], "block": block, "totals": pack(out[a:b].ravel()), "first": pack(first[a:b]),
            "histogram": None if a else histogram, "sum": 0.0 if a else float(sums[:, 0].sum()),
        } for block, a, b in zip(pdf["block"], np.r_[0, ends[:-1]], ends)])

    return reports.groupBy("part").applyInPandas(add, TOTALS)


def align(answers: pd.DataFrame, kind: str, keys: np.ndarray, columns: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """``totals`` and ``first`` of a block's ``keys``, in the order in which they were reported."""
    own = answers[answers["kind"] == kind].sort_values("part")
    order = np.argsort(keys)
    out, first = np.zeros((len(keys), columns)), np.zeros(len(keys), bool)
    if len(own):
        out[order] = np.concatenate([unpack(t, np.float64) for t in own["totals"]]).reshape(-1, columns)
        first[order] = np.concatenate([unpack(f, bool) for f in own["first"]])
    return (out[:, 0] if columns == 1 else out), first

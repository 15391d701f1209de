"""Merkle proofs against a tree that is built level by level, on small rows that the test makes up."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketmood.llm import merkle_manifest as manifest

SCHEMA = "doc_id long, lang string, text string, n_chars long, `group` string, received_n_chars long"


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(*fields):
    return digest(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def tree(level):
    """Root of ``level`` and the siblings of each of its nodes from the bottom up."""
    paths, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for path, node in zip(paths, at):
            if node ^ 1 < len(level):
                path.append(level[node ^ 1])
        level, at = [digest(*level[i:i + 2]) for i in range(0, len(level), 2)], [node // 2 for node in at]
    return level[0], paths


@pytest.mark.parametrize("levels", [1, 2, 3, 5, 8, 13])
def test_addresses_are_a_van_emde_boas_order(levels):
    places = [manifest.address(d, np.arange(2**d), levels) for d in range(levels)]
    assert sorted(np.concatenate(places).tolist()) == list(range(2**levels - 1))
    if levels > 1:  # the upper half lies together, and each subtree below it
        upper, below = levels // 2, levels - levels // 2
        assert max(places[upper - 1]) < 2**upper - 1
        for root in range(2**upper):
            own = np.concatenate([places[upper + d][root << d:(root + 1) << d] for d in range(below)])
            assert own.max() - own.min() == 2**below - 2


@pytest.fixture(scope="module")
def rows():
    counts = {"en": 37, "de": 9, "é": 8, "": 1, None: 5, "zz": 2}
    out = [(lang, i) for lang, n in counts.items() for i in range(n)]
    out = [(1000 - i * 7 % 997, lang, [f"text {i}", "same", None, "", "ñ" * 5000][i % 5], i if i % 4 else None, "clash", i + (i % 3 == 0))
           for i, (lang, _) in enumerate(out)]
    return out + [out[3], (None, "en", "no id", 1, "clash", 1)]


@pytest.mark.parametrize("levels", [2, 12])
def test_proofs(spark, rows, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    key = lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:4]))
    trees = [tree([leaf(*r[:4]) for r in sorted(groups[g], key=key)]) for g in names]
    root, tops = tree([t[0] for t in trees])
    want = sorted((str(r[0]), leaf(*r[:4]), t[0], root, "".join(path + top), leaf(*r[:3], r[5] if r[3] is not None else None))
                  for g, t, top in zip(names, trees, tops) for r, path in zip(sorted(groups[g], key=key), t[1]))
    docs = docs.withColumn("received_n_chars", F.when(F.col("n_chars").isNotNull(), F.col("received_n_chars")))
    proofs = manifest.merkle_proofs(docs, ["doc_id", "lang", "text", "n_chars"], received={"n_chars": "received_n_chars"})
    got = proofs.select(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("None")), "leaf", "subroot", "root", manifest.siblings(F.col("proof")), "received_leaf",
        manifest.fold_proof(F.col("leaf"), F.col("proof")) == F.col("root"),
        (manifest.fold_proof(F.col("received_leaf"), F.col("proof")) == F.col("root")) == (F.col("leaf") == F.col("received_leaf"))).collect()
    assert sorted(tuple(r)[:6] for r in got) == want
    assert all(r[6] and r[7] for r in got)


def test_no_rows(spark):
    proofs = manifest.merkle_proofs(spark.createDataFrame([], SCHEMA), ["doc_id", "text"])
    assert proofs.collect() == [] and "proof" in proofs.columns

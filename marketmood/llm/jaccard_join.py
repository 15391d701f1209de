"""Near-duplicate documents by an exact Jaccard join over word shingles.

Two documents are linked when their sets of shingles overlap enough. With the shingles of every
document ordered from rare to frequent, linked documents share one in a short prefix. Documents with the
same prefix and size form a group; pairs of groups that share a prefix shingle are filtered by size
and position, and only then expanded to their members, whose whole sets are compared.

The result names components, not pairs, so pairs inside a component already found are not
needed: a first pass compares each group with one other per shingle, the one with the fewest rarer
shingles, which joins most copies at a cost proportional to their number. The second pass compares
everything that could still link two different components; there, a bitmap of each set rules out
inside the join nearly all texts that are alike but not alike enough. Identical sets are one document
throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmood.llm.components import connected_components
from marketmood.llm.token_blocks import REPORT, align, key_parts, pack, report, to_blocks, totals, unpack
from marketmood.llm.words import mix, shingle
from marketmood.session import run_dir

SHINGLE_WORDS = 5
MIN_PERCENT = 75
#: Nearly every shingle is rare, so small blocks repeat few keys and save memory.
BLOCK_BYTES = 6 * 2**20
SETS = "node long, doc_id long, n_shingles long, s1 long, s2 long"
PREFIXES = "node long, n long, g1 long, g2 long, tokens array<long>, places array<int>, items binary, marks array<long>"
#: Bits of a set's bitmap, a multiple of 64. Two bitmaps never differ in more bits than their sets in shingles.
MARK_BITS = 1024
#: Pairs of rows of one shingle that a task compares; the rows of more frequent ones are split.
PAIRS_A_SHARE = 250_000


def _sets(row, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a block's texts, ascending in each, and where each text's start."""
    sizes = unpack(row.sizes, np.int64)
    hashes, n = shingle(unpack(row.words, np.uint64)[unpack(row.codes, np.uint32)], sizes, words)
    ends = np.cumsum(n)
    for start, end in zip(ends - n, ends):
        hashes[start:end].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[(ends - n)[n > 0]] = True
    return hashes[new], np.r_[0, np.cumsum(np.add.reduceat(np.r_[new, False].astype(np.int64), ends - n) * (n > 0))]


def _distinct(items: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of a block, in how many of its texts they are, and where each item is."""
    order = np.argsort(items)
    ordered = items[order]
    start = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(items) else np.zeros(0, np.int64)
    counts = np.diff(np.r_[start, len(items)])
    where = np.empty(len(items), np.int64)
    where[order] = np.repeat(np.arange(len(start)), counts)
    return ordered[start], counts, where


def _marks(items: np.ndarray) -> np.ndarray:
    """For each of ``MARK_BITS`` remainders, whether an odd number of shingles has it, as 64-bit numbers."""
    odd = np.bincount((items % np.uint64(MARK_BITS)).astype(np.int64), minlength=MARK_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    A document's set holds its distinct sequences of ``shingle_words`` words (lower case in A-Z);
    a shorter text is one sequence. Documents link when their common shingles are at least
    ``min_percent`` percent of their joint ones, and ``component_id`` is the smallest id that links
    lead to. Texts without words, and null texts, have no shingles and are alone. Rows that repeat
    an id are documents of their own; null ids are returned and never name a component.
    """
    spark, base = docs.sparkSession, run_dir(docs.sparkSession, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    blocks = stored(to_blocks(docs, id_col, text_col, block_bytes=BLOCK_BYTES), "blocks")
    parts = key_parts(blocks.agg(F.sum("n_words")).first()[0] or 0)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for pdf in batches for r in pdf.itertuples()):
            items, at = _sets(row, shingle_words)
            n, filled = np.diff(at), np.flatnonzero(np.diff(at))
            sums = np.zeros((2, len(n)), np.uint64)
            for i in range(2 if len(filled) else 0):
                sums[i, filled] = np.add.reduceat(mix(items + np.uint64(i + 1)), at[:-1][filled])
            ids = pd.array(unpack(row.ids, np.int64), "Int64")
            ids[unpack(row.no_id, bool)] = pd.NA
            yield pd.DataFrame({
                "node": (row.block << 20) + np.arange(len(n)), "doc_id": ids, "n_shingles": n,
                "s1": sums[0].view(np.int64), "s2": sums[1].view(np.int64)})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for pdf in batches for r in pdf.itertuples()):
            yield report(row.block, *_distinct(_sets(row, shingle_words)[0])[:2], parts)

    sets = stored(blocks.mapInPandas(describe, SETS), "sets")
    same = ["n_shingles", "s1", "s2"]
    classes = stored(sets.where("n_shingles > 0").groupBy(*same).agg(F.min("node").alias("first"), F.count("*").alias("copies")), "classes")
    shared = totals(blocks.mapInPandas(count, REPORT), "shingle").select("kind", "part", "block", "totals", "first")

    def list_firsts(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("first")
        return pd.DataFrame([{
            "kind": "class", "part": 0, "block": pdf["first"].iloc[0] >> 20,
            "totals": pack(pdf["first"].to_numpy() & (2**20 - 1)), "first": pack(pdf["copies"].to_numpy())}])

    firsts = classes.groupBy(F.shiftright("first", 20)).applyInPandas(list_firsts, shared.schema)

    def prefixes(blocks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        out = []
        for row in blocks.itertuples():
            items, at = _sets(row, shingle_words)
            keys, _, where = _distinct(items)
            in_texts = align(answers, "shingle", keys)[0][where]
            own = answers[answers["kind"] == "class"]
            for first, copies in zip(own["totals"], own["first"]):
                for i, same in zip(unpack(first, np.int64), unpack(copies, np.int64)):
                    mine, often = items[at[i]:at[i + 1]], in_texts[at[i]:at[i + 1]]
                    n = len(mine)
                    most = n - -(-min_percent * n // 100) + 1
                    order = np.lexsort((mine, often))[:most]
                    places = np.flatnonzero(often[order] > same)  # others are in this text only
                    if not len(places):
                        continue
                    prefix = mine[order]
                    turn = np.arange(1, len(prefix) + 1, dtype=np.uint64)
                    out.append((
                        (row.block << 20) + i, n, *(int(mix(prefix + turn * np.uint64(s)).sum().view(np.int64)) for s in (3, 5)),
                        prefix[places].view(np.int64), places.astype(np.int32), pack(mine, True), _marks(mine)))
        return pd.DataFrame(out, columns=[c.split()[0] for c in PREFIXES.split(", ")])

    documents = stored(
        blocks.groupBy("block").cogroup(shared.unionByName(firsts).groupBy("block")).applyInPandas(prefixes, PREFIXES), "prefixes")
    lead = documents.groupBy("g1", "g2", "n").agg(F.min("node").alias("group"))
    members = stored(documents.select("node", "n", "g1", "g2").join(lead, ["g1", "g2", "n"]).select("node", "group"), "members")
    postings = stored(
        documents.join(members.where("node = group").select("node"), "node", "left_semi")
        .select(F.col("node").alias("group"), "n", F.explode(F.arrays_zip("tokens", "places")).alias("x"))
        .select(F.col("x.tokens").alias("token"), "group", "n", F.col("x.places").alias("place")), "postings")

    def possible(a: str, b: str):
        """Size and position filter, for a shingle that may be the first that both have."""
        n1, n2 = F.col(f"{a}.n"), F.col(f"{b}.n")
        rest = F.least(n1 - F.col(f"{a}.place"), n2 - F.col(f"{b}.place"))
        return (100 * F.least(n1, n2) >= min_percent * F.greatest(n1, n2)) & ((100 + min_percent) * rest >= min_percent * (n1 + n2))

    def links(pairs: DataFrame) -> DataFrame:
        """Those pairs of documents ``a, b`` whose whole sets overlap enough."""
        def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                keep = []
                for left, right in zip(pdf["left"], pdf["right"]):
                    both = np.concatenate([unpack(left, np.uint64, True), unpack(right, np.uint64, True)])
                    both.sort()
                    common = int((both[1:] == both[:-1]).sum())
                    keep.append(100 * common >= min_percent * (len(both) - common))
                yield pdf.loc[np.array(keep, bool), ["a", "b"]]

        items = documents.select("node", "items")
        return pairs.join(items.toDF("a", "left"), "a").join(items.toDF("b", "right"), "b").mapInPandas(compare, "a long, b long")

    # First pass: each group with the one of like size that shares a shingle and has the fewest rarer
    # ones (among edited copies, the least edited), and each member with the first of its group.
    band = F.floor(F.log("n") / -np.log((min_percent + 100) / 200)).alias("band")
    banded = postings.select("*", band)
    hubs = banded.groupBy("token", "band").agg(F.min(F.struct("place", "n", "group")).alias("hub"))
    near = banded.alias("p").join(hubs.select("token", "band", "hub.*").alias("h"), ["token", "band"]).where(
        (F.col("p.group") != F.col("h.group")) & possible("p", "h")).select(F.col("h.group").alias("a"), F.col("p.group").alias("b"))
    inside = members.where("node <> group").select(F.col("group").alias("a"), F.col("node").alias("b"))
    pairs = near.unionByName(inside).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    found = connected_components(links(pairs), f"{base}/first")

    # Second pass: all other group pairs whose members lie in different components. For each
    # shingle, the rows outside its most frequent component meet all its rows. Where a group has one
    # member in a component, that member's bitmap stands for it.
    placed = stored(members.join(found, "node", "left").select("node", "group", F.coalesce("component", "node").alias("component")), "placed")
    marks = [f"m{i}" for i in range(MARK_BITS // 64)]
    single = placed.groupBy("group", "component").agg(F.min("node").alias("node"), F.count("*").alias("members")).join(
        documents.select("node", "marks"), "node").select("group", "component", (F.col("members") == 1).alias("alone"), *(F.col("marks")[i].alias(m) for i, m in enumerate(marks)))
    units = postings.join(placed.select("group", "component").distinct(), "group")
    per_token = units.groupBy("token", "component").count().groupBy("token").agg(
        F.max_by("component", "count").alias("most"), F.count("*").alias("n_components"), F.sum("count").alias("rows"), F.max("count").alias("at_most")).where(
        "n_components > 1").withColumn("shares", F.ceil(F.col("rows") * (F.col("rows") - F.col("at_most")) / PAIRS_A_SHARE)).drop("rows", "at_most")
    open_units = stored(units.join(per_token, "token").join(single, ["group", "component"]), "open")
    differing = sum((F.bit_count(F.col(f"x.{m}").bitwiseXOR(F.col(f"y.{m}"))) for m in marks), F.lit(0))
    alike = ~F.col("x.alone") | ~F.col("y.alone") | ((100 + min_percent) * differing <= (100 - min_percent) * (F.col("x.n") + F.col("y.n")))
    few = open_units.where("component <> most").withColumn("share", F.pmod(F.xxhash64("group"), "shares")).alias("x")
    every = open_units.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1))).alias("y")
    across = few.join(every, ["token", "share"]).where((F.col("x.component") != F.col("y.component")) & possible("x", "y") & alike).select(
        F.col("x.group").alias("g"), F.col("x.component").alias("c"), F.col("y.group").alias("h"), F.col("y.component").alias("d")).distinct()
    side = lambda node, group, component: placed.select(
        F.col("node").alias(node), F.col("group").alias(group), F.col("component").alias(component))
    pairs = across.join(side("a", "g", "c"), ["g", "c"]).join(side("b", "h", "d"), ["h", "d"]).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    more = links(pairs)
    of = lambda node, name: placed.select(F.col("node").alias(node), F.col("component").alias(name))
    joined = connected_components(more.join(of("a", "c"), "a").join(of("b", "d"), "b").select(F.col("c").alias("a"), F.col("d").alias("b")), f"{base}/second")
    final = placed.join(joined.toDF("component", "top"), "component", "left").select(F.col("node").alias("first"), F.coalesce("top", "component").alias("top"))

    named = sets.join(classes.drop("copies"), same, "left").join(final, "first", "left").select(
        "doc_id", "n_shingles", F.coalesce("top", "first", "node").alias("top"))
    names = named.groupBy("top").agg(F.min("doc_id").alias("component_id"))
    return named.join(names, "top").select("doc_id", "n_shingles", "component_id")

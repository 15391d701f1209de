"""Filter URLs by host and path rules with cascades of Bloom filters.

A rule such as ``example.net/en/`` fits a host, its subdomains and every path that starts with the
rule's. All keys that any URL of the corpus could match form a finite universe, so a Bloom filter
can be made exact over it: the first level encodes the listed keys, the second the universe's
false positives of the first, the third the listed keys that the second would take for false
positives, and so on until no key is misjudged. Looking up a URL then needs no join, only the
filters, whose size depends on the number of rules and not on the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.session import run_dir

#: (rule, verdict); the rule is a host followed by a path prefix.
DEFAULT_RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)
#: Filters over this size aren't broadcast; the rule list has then to be split.
MAX_FILTER_BYTES = 256 * 2**20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


@dataclass
class Cascade:
    """Alternating Bloom filters; each level is ``(bits as uint64 words, number of hashes)``."""

    levels: list[tuple[np.ndarray, int]] = field(default_factory=list)

    def member(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the keys with hashes ``a`` and ``b`` (uint64) are listed."""
        listed = np.zeros(len(a), bool)
        left = np.arange(len(a))
        for depth, (words, hashes) in enumerate(self.levels):
            hit = np.ones(len(left), bool)
            for i in range(hashes):
                bit = _mix(a[left] + np.uint64(depth * 64 + i) * b[left]) % np.uint64(len(words) * 64)
                hit &= (words[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
            listed[left[~hit]] = depth % 2 == 1
            left = left[hit]
        listed[left] = len(self.levels) % 2 == 1
        return listed

    @property
    def size(self) -> int:
        return sum(words.nbytes for words, _ in self.levels)


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit numbers, so that every bit of the input reaches every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def build_cascade(listed: DataFrame, others: DataFrame, max_bytes: int = MAX_FILTER_BYTES) -> Cascade:
    """Cascade that tells ``listed`` from ``others``, both tables of key hashes ``a, b`` without
    a common row. Spark filters the keys and sets the bits; the driver receives only the words of
    the filters, of a size checked before."""
    cascade = Cascade()
    sides = [listed, others]
    counts = [df.count() for df in sides]
    while counts[len(cascade.levels) % 2]:
        depth = len(cascade.levels)
        mine, against = depth % 2, 1 - depth % 2
        n, m = counts[mine], counts[against]
        # A first level so exact that its false positives are about as few as the listed keys.
        hashes = max(1, math.ceil(math.log2(max(2.0, m / n)))) if depth == 0 else 1
        words = math.ceil(n * max(2, hashes) * 1.45 / 64) + 1
        if cascade.size + words * 8 > max_bytes:
            raise ValueError(f"the filter for {counts[0]} rules needs over {max_bytes} bytes; split the rules")

        def set_bits(batches, depth=depth, hashes=hashes, words=words):
            bits = np.zeros(words, np.uint64)
            for pdf in batches:
                a, b = (pdf[c].to_numpy(np.int64).view(np.uint64) for c in "ab")
                for i in range(hashes):
                    bit = _mix(a + np.uint64(depth * 64 + i) * b) % np.uint64(words * 64)
                    np.bitwise_or.at(bits, (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
            at = np.flatnonzero(bits)
            yield pd.DataFrame({"word": at, "bits": bits[at].view(np.int64)})

        made = sides[mine].mapInPandas(set_bits, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
        filled = np.zeros(words, np.uint64)
        filled[made["word"].to_numpy(np.int64)] = made["bits"].to_numpy(np.int64).view(np.uint64)
        cascade.levels.append((filled, hashes))
        level = Cascade([(filled, hashes)])

        def passing(batches, level=level, depth=depth):
            for pdf in batches:
                a, b = (pdf[c].to_numpy(np.int64).view(np.uint64) for c in "ab")
                hit = np.ones(len(a), bool)
                words, hashes = level.levels[0]
                for i in range(hashes):
                    bit = _mix(a + np.uint64(depth * 64 + i) * b) % np.uint64(len(words) * 64)
                    hit &= (words[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
                yield pdf[hit]

        sides[against] = sides[against].mapInPandas(passing, "a long, b long")
        counts[against] = sides[against].count()
    return cascade


def rule_table(spark: SparkSession, rules=DEFAULT_RULES) -> DataFrame:
    return spark.createDataFrame([(r, v) for r, v in rules], "rule string, verdict string")


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host, path, rule, verdict`` added (replacing columns of those names).

    ``rules`` has ``rule`` (host and path prefix) and ``verdict``, each rule once; the longest
    fitting rule decides, of equally long ones that with the longer host. Without a fitting rule,
    ``rule`` is null and the verdict is ``default``. Null and malformed URLs have an empty host
    and path, which no rule fits. An empty rule table leaves every URL to ``default``.
    """
    spark = pages.sparkSession
    listed = rules.select(
        "rule", "verdict", F.size(F.split(F.substring_index("rule", "/", 1), r"\.")).alias("labels"),
        (F.length("rule") - F.length(F.substring_index("rule", "/", 1))).alias("path_chars"),
    )
    # Rules have a handful of shapes; only keys of those shapes can match.
    shapes = [(r.labels, r.path_chars) for r in listed.select("labels", "path_chars").distinct().orderBy("labels", "path_chars").collect()]
    verdicts = [r.verdict for r in listed.select("verdict").distinct().orderBy("verdict").collect()]
    host, path = url_parts(F.col(url_col))
    # Other columns travel as one, so their names clash with none of those below.
    added = ["host", "path", "rule", "verdict"]
    row = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c not in added]).alias("row")
    parsed = pages.select(row, host.alias("host"), path.alias("path"))
    if not shapes:
        return parsed.select("row.*", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    labels = F.split("host", r"\.")
    key = lambda n, chars: F.when(
        (F.size(labels) >= n) & (F.length("path") >= chars) & (F.col("host") != ""),
        F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, chars)),
    )
    keys = F.filter(F.array(*[key(n, chars) for n, chars in shapes]), lambda k: k.isNotNull())
    longest_first = F.transform(
        F.reverse(F.array_sort(F.transform(keys, lambda k: F.struct(F.length(k), F.length(F.substring_index(k, "/", 1)), k.alias("key"))))),
        lambda s: s["key"])
    hashes = lambda k: (F.xxhash64(k).alias("a"), F.xxhash64(F.lit(1), k).alias("b"))
    parsed = parsed.withColumn("keys", longest_first)

    base = run_dir(spark, "judge-urls")
    parsed.select(F.explode("keys").alias("key")).distinct().select("key", *hashes(F.col("key"))).write.parquet(f"{base}/universe")
    universe = spark.read.parquet(f"{base}/universe")
    cascades = {}
    for verdict in verdicts:
        mine = listed.where(F.col("verdict") == verdict).select(F.col("rule").alias("key"))
        cascades[verdict] = build_cascade(
            mine.select(*hashes(F.col("key"))), universe.join(mine, "key", "left_anti").select("a", "b"))
    held = spark.sparkContext.broadcast(cascades)

    @F.pandas_udf("struct<at: int, verdict: string>")
    def first_listed(a: pd.Series, b: pd.Series) -> pd.DataFrame:
        n = a.map(len).to_numpy(np.int64)
        at, verdict = np.full(len(a), -1), np.full(len(a), None, object)
        if n.sum():
            flat = [np.concatenate([np.asarray(x, np.int64) for x in s]).view(np.uint64) for s in (a, b)]
            row = np.repeat(np.arange(len(n)), n)
            place = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            best = np.full(len(n), np.iinfo(np.int64).max)
            for name, cascade in held.value.items():
                hit = cascade.member(*flat)
                first = np.full(len(n), np.iinfo(np.int64).max)
                np.minimum.at(first, row[hit], place[hit])
                verdict[first < best] = name
                best = np.minimum(best, first)
            found = best < np.iinfo(np.int64).max
            at[found] = best[found]
        return pd.DataFrame({"at": at, "verdict": verdict})

    each = lambda i: F.transform("keys", lambda k: hashes(k)[i])
    return parsed.withColumn("found", first_listed(each(0), each(1))).select(
        "row.*", "host", "path", F.when(F.col("found.at") >= 0, F.get("keys", F.col("found.at"))).alias("rule"),
        F.coalesce("found.verdict", F.lit(default)).alias("verdict"))

"""Katz back-off language model: log-probabilities of whole texts.

The probability of a word is that of its pair with the word before it, if training text holds the
pair, discounted by Good-Turing; what the discounts free goes to unseen pairs, in
proportion to the probability of the word alone, which is discounted in the same way. The back-off
weights are normalised exactly over all words and one unknown word. Counts cover the
whole corpus and are stored by key range and block of texts; no table of words or pairs is ever held
by one task or the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmood.llm.token_blocks import REPORT, align, key_parts, report, to_blocks, totals, unpack
from marketmood.llm.words import mix
from marketmood.session import run_dir

#: Counts above this are trusted and not discounted.
TRUSTED = 5
#: Count that every distribution holds back for what training text doesn't show.
HELD_BACK = 0.5
END = np.uint64(0x243F6A8885A308D3)
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def discounts(histogram: list[int]) -> np.ndarray:
    """Katz's factors for counts 0 (unused), 1 ... TRUSTED from the numbers of keys seen once, twice
    and so on. Where the sample is too small for a valid estimate, half a count is taken off."""
    n = np.r_[0.0, np.asarray(histogram, float)]
    r = np.arange(1, TRUSTED + 1)
    with np.errstate(all="ignore"):
        rest = (TRUSTED + 1) * n[TRUSTED + 1] / n[1]
        d = ((r + 1) * n[r + 1] / n[r] / r - rest) / (1 - rest)
    return np.r_[1.0, d if np.all(np.isfinite(d) & (d > 0) & (d <= 1)) else (r - 0.5) / r]


def _discounted(counts: np.ndarray, d: np.ndarray) -> np.ndarray:
    return counts * np.where(counts <= TRUSTED, d[np.minimum(counts, TRUSTED).astype(int)], 1.0)


class _Block:
    """A block's tokens with an end after each text, and its distinct pairs."""

    def __init__(self, row):
        self.ids, self.no_id = unpack(row.ids, np.int64), unpack(row.no_id, bool)
        self.train, sizes = unpack(row.flags, bool), unpack(row.sizes, np.int64)
        words = unpack(row.words, np.uint64)
        self.words = np.r_[words, END]
        self.sizes = sizes + 1
        self.tokens = np.full(self.sizes.sum(), len(words), np.int64)
        inside = np.ones(len(self.tokens), bool)
        self.ends = np.cumsum(self.sizes)
        inside[self.ends - 1] = False
        self.tokens[inside] = unpack(row.codes, np.uint32)
        self.learn = np.repeat(self.train, self.sizes)

    def pairs(self) -> None:
        before = np.r_[len(self.words) - 1, self.tokens[:-1]]  # a text starts after an end
        pair = before * len(self.words) + self.tokens
        order = np.argsort(pair)
        pair = pair[order]
        start = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]])
        self.first_word, self.second_word = np.divmod(pair[start], len(self.words))
        self.pair_counts = np.add.reduceat(self.learn[order].astype(float), start)
        self.pair_of = np.empty(len(order), np.int64)
        self.pair_of[order] = np.repeat(np.arange(len(start)), np.diff(np.r_[start, len(order)]))
        self.pair_keys = mix(self.words[self.first_word] * np.uint64(0x5851F42D4C957F2D) + self.words[self.second_word])


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    The model learns from documents for which ``learn`` holds. Tokens are words (lower case in A-Z)
    and an end after each text, so empty and null texts have one. ``score`` is the model's log10
    probability of the text, ``base_score`` that of single words with a tenth added to each count.
    Rows that repeat an id are scored each; without any training text all words are unknown.
    """
    spark, base = docs.sparkSession, run_dir(docs.sparkSession, "back-off")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    blocks = stored(to_blocks(docs, id_col, text_col, learn), "blocks")
    parts = key_parts(blocks.agg(F.sum("n_words")).first()[0] or 0)

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for pdf in batches for r in pdf.itertuples()):
            b = _Block(row)
            yield report(row.block, b.words, np.bincount(b.tokens[b.learn], minlength=len(b.words)), parts)

    def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for pdf in batches for r in pdf.itertuples()):
            b = _Block(row)
            b.pairs()
            yield report(row.block, b.pair_keys, b.pair_counts, parts)

    words = stored(totals(blocks.mapInPandas(count_words, REPORT), "word"), "words")
    pairs = stored(totals(blocks.mapInPandas(count_pairs, REPORT), "pair"), "pairs")

    def summary(df: DataFrame) -> tuple[list[int], float]:
        row = df.where("histogram is not null").agg(
            *[F.coalesce(F.sum(F.get("histogram", F.lit(i))), F.lit(0)) for i in range(TRUSTED + 2)], F.coalesce(F.sum("sum"), F.lit(0.0))).first()
        return list(row[:-1]), row[-1]

    word_numbers, n = summary(words)
    distinct = sum(word_numbers)
    d1, d2 = discounts(word_numbers), discounts(summary(pairs)[0])
    given = n - sum((1 - d1[r]) * r * word_numbers[r - 1] for r in range(1, TRUSTED + 1))
    unknown = (n + HELD_BACK - given) / (n + HELD_BACK)

    def alone(counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, _discounted(counts, d1) / (n + HELD_BACK), unknown)

    def sum_histories(blocks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        out = [report(0, np.zeros(0, np.uint64), np.zeros(0), parts)]
        for row in blocks.itertuples():
            b = _Block(row)
            b.pairs()
            counts, _ = align(answers, "word", b.words)
            seen, first = align(answers, "pair", b.pair_keys)
            own = first & (seen > 0)  # each distinct pair is added up by one block
            history = b.first_word[own]
            sums = np.stack([
                np.bincount(history, _discounted(seen[own], d2), len(b.words)),
                np.bincount(history, alone(counts[b.second_word[own]]), len(b.words))], axis=1)
            out.append(report(row.block, b.words, sums, parts))
        return pd.concat(out, ignore_index=True)

    back = lambda df: df.select("kind", "part", "block", "totals", "first")
    joined = lambda answers: blocks.groupBy("block").cogroup(answers.groupBy("block"))
    histories = stored(totals(joined(back(words).unionByName(back(pairs))).applyInPandas(sum_histories, REPORT), "history", 2), "histories")

    def score(blocks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame(columns=[c.split()[0] for c in SCORES.split(", ")])]
        for row in blocks.itertuples():
            b = _Block(row)
            b.pairs()
            counts, _ = align(answers, "word", b.words)
            seen, _ = align(answers, "pair", b.pair_keys)
            sums, _ = align(answers, "history", b.words, 2)
            total = counts + HELD_BACK
            weight = (1 - sums[:, 0] / total) / (1 - sums[:, 1])
            p = np.where(
                seen > 0, _discounted(seen, d2) / total[b.first_word], weight[b.first_word] * alone(counts)[b.second_word])
            add = lambda x: np.add.reduceat(x, b.ends - b.sizes)
            plain = np.log10((counts + 0.1) / (n + 0.1 * (distinct + 1)))
            ids = pd.array(b.ids, "Int64")
            ids[b.no_id] = pd.NA
            out.append(pd.DataFrame({
                "doc_id": ids, "held_out": ~b.train, "n_tokens": b.sizes, "n_known": add((counts > 0).astype(np.int64)[b.tokens]),
                "train_tokens": int(n), "base_score": add(plain[b.tokens]), "score": add(np.log10(p)[b.pair_of])}))
        return pd.concat(out[1:] or out, ignore_index=True)

    answers = back(words).unionByName(back(pairs)).unionByName(back(histories))
    return joined(answers).applyInPandas(score, SCORES)

"""Toxicity of texts, learnt from confirmed toxic examples and unlabelled text.

Confirmed examples are few and the absence of a label says nothing, so a classifier that took all
other text as clean would learn wrong. The risk of calling clean text toxic is instead estimated
from unlabelled text, corrected by the share of toxic text in it (the class prior) and never let
below zero: the non-negative positive-unlabelled risk. Linear classifiers over the words of a
text minimise it with NumPy in one task, on samples of bounded size; Spark then scores
every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmood.llm.words import hash_words, slices

#: Most confirmed and unlabelled texts that a model is trained on.
MAX_CONFIRMED = 4_000
MAX_UNLABELLED = 12_000
CLASSIFIERS = 5
#: A word is a feature if its share among confirmed texts exceeds that among unlabelled ones by so
#: many standard errors.
FEATURE_Z = 4.0
MAX_FEATURES = 512
STEPS = 600


@dataclass
class ToxicityModel:
    """Words (hashes, ascending), their weights and the intercept, averaged over the classifiers."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of being toxic for each text; every word counts once a text."""
        hashes, counts = hash_words(texts, letters_only=True)
        out = np.full(len(counts), self.bias)
        if len(self.words) and len(hashes):
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            hit = self.words[at] == hashes
            rows = np.repeat(np.arange(len(counts)), counts)[hit]
            once = np.sort(rows * len(self.words) + at[hit])
            once = once[np.r_[True, once[1:] != once[:-1]]] if len(once) else once
            np.add.at(out, once // len(self.words), self.weights[once % len(self.words)])
        return 1 / (1 + np.exp(-out))


def fit(texts: pa.Array, confirmed: np.ndarray, drawn: np.ndarray, prior: float, seed: int = 0) -> ToxicityModel:
    """Train on the ``confirmed`` texts and those ``drawn`` from all text, which may be confirmed too.
    Without both kinds every score is ``prior``."""
    prior = min(max(prior, 1e-4), 0.5)
    base = float(np.log(prior / (1 - prior)))
    nothing = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), base)
    hashes, counts = hash_words(texts, letters_only=True)
    n_confirmed, n_other = int(confirmed.sum()), int(drawn.sum())
    if not n_confirmed or not n_other or not len(hashes):
        return nothing
    order = np.argsort(hashes, kind="stable")
    word, doc = hashes[order], np.repeat(np.arange(len(counts)), counts)[order]
    new = np.r_[True, (word[1:] != word[:-1]) | (doc[1:] != doc[:-1])]
    word, doc = word[new], doc[new]
    first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
    inside = np.add.reduceat(confirmed[doc].astype(float), first)
    outside = np.add.reduceat(drawn[doc].astype(float), first)
    share, other = inside / n_confirmed, outside / n_other
    pooled = (inside + outside) / (n_confirmed + n_other)
    error = np.sqrt(pooled * (1 - pooled) * (1 / n_confirmed + 1 / n_other)) + 1e-12
    z = np.where((inside >= 3) & (share > 2 * other), (share - other) / error, 0)
    chosen = z > max(FEATURE_Z, np.sort(z)[-MAX_FEATURES - 1] if len(z) > MAX_FEATURES else 0)
    if not chosen.any():
        return nothing
    feature = np.where(chosen, np.cumsum(chosen) - 1, -1)[np.cumsum(np.r_[False, np.diff(word) != 0])]
    doc, feature = doc[feature >= 0], feature[feature >= 0]
    dense = np.zeros((len(counts), int(chosen.sum())), np.float32)
    dense[doc, feature] = 1
    rng = np.random.default_rng(seed)
    # Most texts have the same few features or none: keep each such row once, with its number.
    rows, row = np.unique(dense, axis=0, return_inverse=True)
    row = row.ravel()
    draw = lambda of: np.bincount(rng.choice(row[of], len(row[of])), minlength=len(rows)) / len(row[of])
    fits = [_minimise(rows, draw(confirmed), draw(drawn), prior) for _ in range(CLASSIFIERS)]
    return ToxicityModel(word[first][chosen], np.mean([w for w, _ in fits], axis=0), float(np.mean([b for _, b in fits])))


def _minimise(x: np.ndarray, confirmed: np.ndarray, other: np.ndarray, prior: float) -> tuple[np.ndarray, float]:
    """One classifier over the rows ``x``, which have the given shares in a bootstrap sample of the
    confirmed and of all text: Adam steps on
    ``prior * E_c[loss(+)] + max(0, E_u[loss(-)] - prior * E_c[loss(-)])`` with the logistic loss."""
    w, m, v = (np.zeros(x.shape[1] + 1, np.float32) for _ in range(3))
    w[-1] = np.log(prior / (1 - prior))
    for step in range(1, STEPS + 1):
        z = x @ w[:-1] + w[-1]
        p, loss = 1 / (1 + np.exp(-z)), np.logaddexp(0, z)
        clean = (other - prior * confirmed) * p
        # A negative estimate means overfitting: step back out of it instead of further in.
        of_row = prior * confirmed * (p - 1) + clean if (other - prior * confirmed) @ loss >= 0 else -clean
        g = np.r_[x.T @ of_row.astype(np.float32), of_row.sum()]
        g[:-1] += 1e-4 * w[:-1]
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def train_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", toxic_col: str = "toxic",
    learn_from: Column | None = None, max_confirmed: int = MAX_CONFIRMED, max_unlabelled: int = MAX_UNLABELLED,
) -> ToxicityModel:
    """Fit on documents for which ``learn_from`` holds (all by default): those labelled 1 in
    ``labels`` are confirmed toxic, all others unlabelled. The class prior is the share of 1 among
    the labels. Samples are drawn by a hash of the id, up to about the given bounds. Null ids, null
    labels and ids without a document are ignored; null texts count as empty."""
    allowed = F.lit(True) if learn_from is None else learn_from
    usable = labels.select(F.col(id_col).alias("id"), F.col(toxic_col).alias("toxic")).where("id is not null and toxic is not null")
    named = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), allowed.alias("allowed")).where("allowed and id is not null")
    # The rule for learning may use the id; apply it to the labels through the documents' rule.
    known = usable.join(named.select("id").distinct(), "id").groupBy("id").agg(F.max("toxic").alias("toxic"))
    counts = known.agg(F.count("*").alias("n"), F.coalesce(F.sum((F.col("toxic") == 1).cast("int")), F.lit(0)).alias("toxic")).first()
    total = named.count()
    pick = lambda most, n: F.pmod(F.xxhash64("id", F.lit(7)), F.lit(1_000_000)) < int(1_000_000 * min(1.0, most / max(n, 1)))
    confirmed = known.where("toxic = 1").where(pick(max_confirmed, counts["toxic"])).select("id").limit(2 * max_confirmed)
    sample = named.join(F.broadcast(confirmed.withColumn("confirmed", F.lit(True))), "id", "left").where(
        F.col("confirmed") | pick(max_unlabelled, total)
    ).select("text", F.coalesce("confirmed", F.lit(False)).alias("confirmed"), pick(max_unlabelled, total).alias("drawn"), F.xxhash64("id").alias("order"))
    prior = counts["toxic"] / counts["n"] if counts["n"] else 0.0

    def train(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["order", "text"])
        model = fit(pa.array(pdf["text"], pa.large_string()), pdf["confirmed"].to_numpy(bool), pdf["drawn"].to_numpy(bool), prior)
        return pd.DataFrame({"words": [model.words.view(np.int64)], "weights": [model.weights], "bias": [model.bias]})

    row = sample.groupBy(F.lit(0).alias("all")).applyInPandas(train, "words array<long>, weights array<double>, bias double").first()
    if row is None:
        return fit(pa.array([], pa.large_string()), np.zeros(0, bool), np.zeros(0, bool), prior)
    return ToxicityModel(np.array(row["words"], np.int64).view(np.uint64), np.array(row["weights"]), row["bias"])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability ``score`` (0 to 1) that the whole text is toxic; null and
    empty texts get the score of a text without any telling word."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            column = pa.array(texts, pa.large_string())
            sizes = np.maximum(1, np.diff(np.frombuffer(column.buffers()[1], np.int64)[:len(column) + 1]))
            parts = [held.value.score(column.slice(a, b - a)) for a, b in slices(sizes, 2**24)]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn(score_col, score(F.col(text_col)))

"""Scorer output: dating, validation, batch selection and global normalisation."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmood.functions.dates import date_from_digits

SCORE_FILE_COLUMNS = ("batch", "origin", "name", "weight")


class ScoresRead(NamedTuple):
    scores: DataFrame
    quarantine: DataFrame


def date_scores(raw: DataFrame) -> DataFrame:
    """Add ``date`` from the digits of ``name`` (null unless eight digits form a real date)."""
    return raw.select("batch", "origin", "name", date_from_digits("name").alias("date"), "weight")


def read_score_files(raw: DataFrame) -> ScoresRead:
    """Typed daily scores ``(batch, origin, date, weight)``; rows with an invalid date, null
    origin, or null or NaN weight are quarantined with the reason. Every other row is kept once
    per occurrence, repeats and rescored files included."""
    missing = [c for c in SCORE_FILE_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"score files lack the columns {missing}")
    dated = date_scores(raw.select(
        F.col("batch").cast("string"), F.col("origin").cast("string"),
        F.col("name").cast("string"), F.col("weight").cast("double"),
    ))
    reason = (
        F.when(F.col("date").isNull(), F.lit("file name gives no valid yyyyMMdd date"))
        .when(F.col("origin").isNull(), F.lit("no origin"))
        .when(F.col("weight").isNull() | F.isnan("weight"), F.lit("no weight"))
    )
    tagged = dated.withColumn("reason", reason)
    scores = tagged.where(F.col("reason").isNull()).select("batch", "origin", "date", "weight")
    quarantine = tagged.where(F.col("reason").isNotNull())
    return ScoresRead(scores, quarantine)


def union_score_batches(scores: DataFrame, batches: Sequence[str] | None = None) -> DataFrame:
    """Rows of the chosen batches (all when ``batches`` is None), every occurrence kept."""
    if batches is None:
        return scores
    return scores.where(F.col("batch").isin(list(batches)))


def normalise_scores(scores: DataFrame) -> DataFrame:
    """``(w - min) / (max - min)`` with one minimum and maximum over every row; a zero range
    gives null weights. The bounds are a one-row aggregate, broadcast to every task."""
    bounds = scores.agg(F.min("weight").alias("__lo"), F.max("weight").alias("__hi"))
    out = scores.crossJoin(F.broadcast(bounds)).withColumn(
        "weight",
        F.when(F.col("__hi") > F.col("__lo"),
               (F.col("weight") - F.col("__lo")) / (F.col("__hi") - F.col("__lo"))),
    )
    return out.drop("__lo", "__hi")

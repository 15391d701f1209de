"""Typed inputs of the study, read from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmood.operators import corpus, market, panel, scores, sentiment
from marketmood.sources.tables import read_table

DEFAULT_SYMBOL = "MRC40"
DEFAULT_MODEL = 1


def corpus_lines(spark: SparkSession, tables_dir: str) -> corpus.CorpusRead:
    return corpus.read_corpus(read_table(spark, tables_dir, "news_lines"))


def score_rows(spark: SparkSession, tables_dir: str) -> scores.ScoresRead:
    return scores.read_score_files(read_table(spark, tables_dir, "file_scores"))


def market_rows(spark: SparkSession, tables_dir: str, symbols=None) -> market.MarketRead:
    return market.market_returns(read_table(spark, tables_dir, "market_quotes"), symbols)


def supplied_model(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> sentiment.LexiconModel:
    return sentiment.lexicon_model(
        read_table(spark, tables_dir, "sentiment_models"),
        read_table(spark, tables_dir, "sentiment_lexicon"),
        model_id,
    )


def normalised_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.normalise_scores(score_rows(spark, tables_dir).scores)


def study_panel(spark: SparkSession, tables_dir: str, symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    """Normalised scores of all batches aligned with one instrument's returns."""
    returns = market_rows(spark, tables_dir, [symbol]).returns
    return panel.news_market_panel(normalised_scores(spark, tables_dir), returns)

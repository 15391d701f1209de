"""Questions beyond the study's own report: which model to trust, whether the relation is more than chance, what moved
sentiment, and what the signal would have earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.operators import causality, corpus, event_study, model_evaluation, panel, scores, sentiment, stories, walk_forward, word_trends
from marketmood.plans import inputs
from marketmood.plans.output import output_dir, run_folder, store
from marketmood.plans.pages import archive_headline_corpus
from marketmood.plans.study import filled_panels
from marketmood.sources.tables import read_table

SYMBOL = inputs.DEFAULT_SYMBOL


def evaluate_sentiment_models(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accuracy and AUC of each supplied model and of the learned one, on headlines that it hasn't seen."""
    tables = [read_table(spark, tables_dir, name) for name in ("sentiment_labels", "sentiment_models", "sentiment_lexicon")]
    out = output_dir(spark, "evaluate_sentiment_models", out_dir)
    return model_evaluation.evaluate_models(*tables, keep=lambda table, name: store(table, f"{out}/{name}"))


def walk_forward_backtest(spark: SparkSession, tables_dir: str, symbol: str = SYMBOL, up_signal: str = "SELL") -> DataFrame:
    """What following the signal would have earned day by day, against holding the instrument."""
    returns = inputs.market_rows(spark, tables_dir, [symbol]).returns
    return walk_forward.walk_forward(inputs.score_rows(spark, tables_dir).scores, returns, up_signal)


def granger_causality_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per outlet: does past sentiment help to predict the market, or the market sentiment?"""
    return causality.granger(filled_panels(spark, tables_dir).filled)


def correlation_chance_test(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per outlet: could its weekly correlation with the market be chance?"""
    out = output_dir(spark, "correlation_chance_test", out_dir)
    tests = store(causality.chance_test(filled_panels(spark, tables_dir).filled), f"{out}/tests")
    return causality.discovery_rates(tests)


def news_event_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every instrument moved in the days around unusually good or bad news."""
    events = event_study.news_events(inputs.score_rows(spark, tables_dir).scores)
    return event_study.event_study(events, inputs.market_rows(spark, tables_dir).returns)


def sentiment_drivers(spark: SparkSession, tables_dir: str, model_id: int = inputs.DEFAULT_MODEL) -> DataFrame:
    """The ten words that moved each outlet's sentiment most from one month to the next."""
    raw = read_table(spark, tables_dir, "news_lines")
    lines = corpus.clean_lines(corpus.captured_lines(raw))
    return word_trends.sentiment_drivers(lines, raw, inputs.supplied_model(spark, tables_dir, model_id))


def story_leaders(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How many lines each outlet printed before, after or on the day of similar ones of other outlets."""
    raw = read_table(spark, tables_dir, "news_lines")
    lines = corpus.clean_lines(corpus.captured_lines(raw))
    out = output_dir(spark, "story_leaders", out_dir)
    worded = store(stories.worded_lines(lines), f"{out}/words")
    return stories.story_leaders(worded, raw, keep=lambda table, name: store(table, f"{out}/{name}"))


def market_trained_sentiment(spark: SparkSession, tables_dir: str, symbol: str = SYMBOL, out_dir: str | None = None) -> DataFrame:
    """Daily scores by models learned from how the market moved after earlier news. The latest month's model is stored
    for ``sentiment.load_model``."""
    out = output_dir(spark, "market_trained_sentiment", out_dir)
    raw = read_table(spark, tables_dir, "news_lines")
    captured = corpus.captured_lines(raw)
    lines = corpus.latest_captures(corpus.clean_lines(captured), raw).select(F.col("pos").alias("line"), "date", "text")
    calendar = store(word_trends.next_trading_days(captured, inputs.market_rows(spark, tables_dir, [symbol]).returns), f"{out}/calendar")
    known = store(word_trends.taught_lines(lines, calendar), f"{out}/words")
    daily = store(word_trends.market_trained_scores(known), f"{out}/daily")
    latest = daily.agg(F.trunc(F.max("date"), "month")).first()[0]
    if latest:
        taught = known.where(F.col("month") < F.lit(latest)).select(F.col("up").alias("label"), F.col("words").alias("toks"))
        sentiment.save_model(sentiment.fit_token_model(taught), run_folder(f"{out}/model"))
    return daily


def archive_headline_panel(spark: SparkSession, tables_dir: str, model_id: int = inputs.DEFAULT_MODEL, symbol: str = SYMBOL,
                           low: float = 0.1, out_dir: str | None = None) -> DataFrame:
    """Stored archive pages -> headlines -> daily scores -> gap-free panel with market change. Scores, the filled
    panel and the one of complete rows are stored."""
    out = output_dir(spark, "archive_headline_panel", out_dir)
    headlines = archive_headline_corpus(spark, tables_dir, out_dir=run_folder(f"{out}/headlines"))
    kept = sentiment.filter_scores(sentiment.score_lines(headlines, inputs.supplied_model(spark, tables_dir, model_id)), low)
    daily = store(sentiment.daily_sentiment(kept), f"{out}/daily_scores")
    returns = inputs.market_rows(spark, tables_dir, [symbol]).returns
    series = panel.filled_daily_panel(panel.news_market_panel(scores.normalise_scores(daily), returns))
    store(series.complete, f"{out}/complete")
    return store(series.filled, f"{out}/filled")

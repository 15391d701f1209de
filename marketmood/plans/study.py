"""Panel-level jobs: alignment, correlations, lead/lag scans, backtests and line fits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.functions.dates import from_epoch_day
from marketmood.operators import backtest, charts, correlation, panel, regression
from marketmood.operators.correlation import ABSOLUTE, YEARLESS
from marketmood.operators import scores as score_ops
from marketmood.sources.tables import read_table
from marketmood.plans import inputs
from marketmood.plans.output import output_dir, run_folder, store
from marketmood.sources.panel_csv import read_panel_csv, write_panel_csv

SYMBOL = inputs.DEFAULT_SYMBOL


# --- panels ---------------------------------------------------------------------------------

def news_market_panel(spark: SparkSession, tables_dir: str, symbol: str = SYMBOL,
                      out_dir: str | None = None) -> DataFrame:
    """The panel every analysis reads, stored as headerless CSV; unusable score and quote
    rows are stored apart with their reasons."""
    out = output_dir(spark, "news_market_panel", out_dir)
    read_scores = inputs.score_rows(spark, tables_dir)
    read_market = inputs.market_rows(spark, tables_dir, [symbol])
    store(read_scores.quarantine, f"{out}/quarantine/scores")
    store(read_market.quarantine, f"{out}/quarantine/quotes")
    p = panel.news_market_panel(score_ops.normalise_scores(read_scores.scores), read_market.returns)
    write_panel_csv(p, f"{out}/panel")
    return read_panel_csv(spark, f"{out}/panel")


def align_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One panel per instrument in the quotes."""
    return panel.align_panel(inputs.normalised_scores(spark, tables_dir), inputs.market_rows(spark, tables_dir).returns)


def first_origin(p: DataFrame) -> DataFrame:
    """A one-row table holding the alphabetically first origin of a panel."""
    return p.agg(F.min("origin").alias("__slice"))


def origin_slice(spark: SparkSession, tables_dir: str, origin: str | None = None) -> DataFrame:
    """One origin's rows plus market-only rows (default origin: the alphabetically first)."""
    p = inputs.study_panel(spark, tables_dir)
    if origin is not None:
        return panel.origin_slice(p, origin)
    chosen = F.broadcast(first_origin(p))
    return p.crossJoin(chosen).where(
        (F.col("origin") == F.col("__slice")) | F.col("origin").isNull()
    ).drop("__slice")


def complete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel.complete_rows(inputs.study_panel(spark, tables_dir))


def complete_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel.complete_calendar(inputs.study_panel(spark, tables_dir))


def neutral_fill(spark: SparkSession, tables_dir: str, weight: float = 0.5, change: float = 0.0) -> DataFrame:
    return panel.neutral_fill(panel.complete_calendar(inputs.study_panel(spark, tables_dir)), weight, change)


def calendar_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel.calendar_keys(inputs.study_panel(spark, tables_dir))


def filled_panels(spark: SparkSession, tables_dir: str) -> panel.FilledPanel:
    return panel.filled_daily_panel(inputs.study_panel(spark, tables_dir))


def filled_daily_panel(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gap-free per-origin daily panel with neutral fills; the complete-rows panel is stored
    beside it."""
    out = output_dir(spark, "filled_daily_panel", out_dir)
    fp = filled_panels(spark, tables_dir)
    filled = store(fp.filled, f"{out}/filled")
    store(fp.complete, f"{out}/complete")
    return filled


# --- weekly tables and correlations -----------------------------------------------------------

def weekly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    means = correlation.weekly_means(inputs.study_panel(spark, tables_dir), (), ABSOLUTE)
    return means.select(from_epoch_day("week").alias("week_start"), "weight", "change")


def same_day_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation.same_day(inputs.study_panel(spark, tables_dir))


def weekly_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation.weekly(inputs.study_panel(spark, tables_dir), (), ABSOLUTE)


def day_lag_pairs(spark: SparkSession, tables_dir: str, lags: Sequence[int] = (1, -1, 2)) -> DataFrame:
    return correlation.day_lag_pairs(inputs.study_panel(spark, tables_dir), lags)


def day_lag_correlation(spark: SparkSession, tables_dir: str, lags: Sequence[int] = (1, -1, 2)) -> DataFrame:
    return correlation.day_lag(inputs.study_panel(spark, tables_dir), lags)


def week_lag_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    means = correlation.weekly_means(inputs.study_panel(spark, tables_dir), (), ABSOLUTE)
    pairs = correlation.week_lag_pairs(means, (), ABSOLUTE.week_step)
    start = from_epoch_day("week")
    label = F.concat_ws("/", F.date_format(start, "yyyy-MM-dd"), F.date_format(F.date_add(start, 7), "yyyy-MM-dd"))
    return pairs.select("direction", start.alias("week_start"), label.alias("label"), "weight", "change")


def week_lag_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    grid = spark.createDataFrame([(-1,), (1,)], "lag int")
    stats = correlation.week_lag(inputs.study_panel(spark, tables_dir), (), ABSOLUTE)
    return grid.join(stats, "lag", "left").select(
        "lag", "r", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def _report(spark: SparkSession, tables_dir: str, cal, name: str, out_dir: str | None) -> DataFrame:
    out = output_dir(spark, name, out_dir)
    aligned = store(inputs.study_panel(spark, tables_dir), f"{out}/panel")  # every figure reads it again
    scoped = panel.scoped_slices(aligned)
    return store(correlation.correlation_report(scoped, cal), f"{out}/report")


def correlation_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pooled and per-origin correlations (same day, weekly, day lags 1/-1/2, week leads)."""
    return _report(spark, tables_dir, ABSOLUTE, "correlation_report", out_dir)


def yearless_correlation_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The correlation report on the original yearless day and week keys."""
    return _report(spark, tables_dir, YEARLESS, "yearless_correlation_report", out_dir)


def outlet_lead_lag_scan(spark: SparkSession, tables_dir: str, lags: Sequence[int] = tuple(range(-7, 8))) -> DataFrame:
    """Per outlet (its slice) and calendar-day lag: correlation of sentiment with change."""
    scoped = panel.scoped_slices(inputs.study_panel(spark, tables_dir), include_all=False)
    scan = correlation.day_lag(scoped, lags, ["scope"], ABSOLUTE)
    return scan.select(F.col("scope").alias("origin"), "lag", "r", "n")


def instrument_origin_correlations(spark: SparkSession, tables_dir: str, lags: Sequence[int] = (0, 1)) -> DataFrame:
    """Every instrument against every outlet, same day and news leading by one day."""
    returns = inputs.market_rows(spark, tables_dir).returns
    return correlation.every_instrument(inputs.normalised_scores(spark, tables_dir), returns, lags)


# --- chart tables and fits -------------------------------------------------------------------

def weekly_chart_tables(spark: SparkSession, tables_dir: str, chart_specs=None, out_dir: str | None = None) -> DataFrame:
    """Weekly means and one-week lead pairs per scope; each chart is stored as CSV with a
    header row, one folder per chart."""
    out = output_dir(spark, "weekly_chart_tables", out_dir)
    tables = store(charts.weekly_chart_tables(inputs.study_panel(spark, tables_dir), chart_specs), f"{out}/tables")
    tables.write.mode("errorifexists").option("header", True).partitionBy("chart").csv(run_folder(f"{out}/csv"))
    return tables


def chart_line_fits(spark: SparkSession, tables_dir: str, chart_specs=None) -> DataFrame:
    """Least-squares line of change on sentiment for every chart table."""
    tables = charts.weekly_chart_tables(inputs.study_panel(spark, tables_dir), chart_specs)
    return regression.linear_fit(tables, "weight", "change", ["chart"])


def linear_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regression.linear_fit(inputs.study_panel(spark, tables_dir))


# --- backtests -----------------------------------------------------------------------------

def daily_indicator(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backtest.daily_indicator(filled_panels(spark, tables_dir).filled)


def trade_signal(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    return backtest.trade_signal(daily_indicator(spark, tables_dir), threshold)


def label_hits(spark: SparkSession, tables_dir: str, up_signal: str = "SELL") -> DataFrame:
    return backtest.label_hits(trade_signal(spark, tables_dir), up_signal)


def next_day_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backtest.next_day_return(daily_indicator(spark, tables_dir))


def two_day_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backtest.two_day_return(daily_indicator(spark, tables_dir))


def hit_rate(spark: SparkSession, tables_dir: str, threshold: float = 0.5, up_signal: str = "SELL") -> DataFrame:
    daily = store(daily_indicator(spark, tables_dir), output_dir(spark, "hit_rate", None))
    return backtest.hit_rate(daily, threshold, up_signal)


def signal_hit_rates(spark: SparkSession, tables_dir: str, threshold: float = 0.5, up_signal: str = "SELL",
                     out_dir: str | None = None) -> DataFrame:
    """Hit rates of the three horizons on the filled and on the complete panel, stored.

    The horizons share one stored indicator table per panel, one row a day."""
    out = output_dir(spark, "signal_hit_rates", out_dir)
    fp = panel.filled_daily_panel(store(inputs.study_panel(spark, tables_dir), f"{out}/panel"))
    parts = [
        backtest.hit_rate(store(backtest.daily_indicator(table), f"{out}/indicator/{name}"), threshold, up_signal)
        .withColumn("panel", F.lit(name))
        for name, table in (("filled", fp.filled), ("complete", fp.complete))
    ]
    rates = parts[0].unionByName(parts[1]).select("panel", "horizon", "correct", "total", "accuracy")
    return store(rates, f"{out}/hit_rates")


def export_panel_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the panel as headerless CSV and read it back by position, checking field counts."""
    out = output_dir(spark, "export_panel_csv", out_dir)
    write_panel_csv(inputs.study_panel(spark, tables_dir), f"{out}/panel")
    return read_panel_csv(spark, f"{out}/panel")


# --- score files and quotes ----------------------------------------------------------------

def read_score_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed, dated scorer rows; unusable rows are stored apart with their reason."""
    out = output_dir(spark, "read_score_files", out_dir)
    read = inputs.score_rows(spark, tables_dir)
    store(read.quarantine, f"{out}/quarantine")
    return read.scores


def date_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_ops.date_scores(read_table(spark, tables_dir, "file_scores"))


def union_score_batches(spark: SparkSession, tables_dir: str, batches=None) -> DataFrame:
    return score_ops.union_score_batches(inputs.score_rows(spark, tables_dir).scores, batches)


def normalise_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.normalised_scores(spark, tables_dir)


def market_returns(spark: SparkSession, tables_dir: str, symbols=None, out_dir: str | None = None) -> DataFrame:
    """Dated daily changes per instrument; quote rows with unreadable dates are stored apart."""
    out = output_dir(spark, "market_returns", out_dir)
    read = inputs.market_rows(spark, tables_dir, symbols)
    store(read.quarantine, f"{out}/quarantine")
    return read.returns

"""Trading-signal backtests: does the day's sentiment call the market's direction?

A day's indicator (mean sentiment across outlets) above a threshold is a BUY signal, else
SELL. By the study's convention a flat or rising market is a hit for SELL (``up_signal``), so
high sentiment counts as right when the market falls. These are in-sample descriptive
statistics: normalisation sees future extremes and two horizons include the signal day's own
return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmood.functions.stats import round_half_away

HORIZONS = ("same_day", "next_day", "two_day")


def exact_mean(c: str):
    """Mean of a column of decimal quotes, summed exactly as decimals so that the result does
    not depend on the order in which tasks add their partial sums."""
    return F.avg(F.col(c).cast("decimal(30,12)")).cast("double")


def daily_indicator(panel: DataFrame) -> DataFrame:
    """``(date, indicator, change)``: mean weight of the day's rows and mean change rounded to
    two places (halves away from zero on the shortest decimal form of the mean)."""
    return panel.groupBy("date").agg(
        F.avg("weight").alias("indicator"), round_half_away(exact_mean("change"), 2).alias("change")
    )


def _next_day(daily: DataFrame) -> DataFrame:
    nxt = daily.select(F.date_sub("date", 1).alias("date"), F.col("change").alias("next_change"))
    return daily.join(nxt, "date", "inner")


def next_day_return(daily: DataFrame) -> DataFrame:
    """Day ``d``'s indicator with the change of calendar day ``d + 1`` (both days present)."""
    return _next_day(daily).select("date", "indicator", F.col("next_change").alias("change"))


def two_day_return(daily: DataFrame) -> DataFrame:
    """Day ``d``'s indicator with the compounded change of ``d`` and ``d + 1``, rounded to two
    places: ``((1 + c(d)/100) * (1 + c(d+1)/100) - 1) * 100``."""
    compound = ((F.lit(1.0) + F.col("change") / 100) * (F.lit(1.0) + F.col("next_change") / 100) - 1) * 100
    return _next_day(daily).select("date", "indicator", round_half_away(compound, 2).alias("change"))


def trade_signal(daily: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Drop days lacking indicator (null or NaN) or change, then BUY when
    ``indicator >= threshold``, else SELL."""
    kept = daily.where(
        F.col("indicator").isNotNull() & ~F.isnan("indicator") & F.col("change").isNotNull()
    )
    return kept.select(
        "date", "indicator", "change",
        F.when(F.col("indicator") >= threshold, F.lit("BUY")).otherwise(F.lit("SELL")).alias("signal"),
    )


def label_hits(signals: DataFrame, up_signal: str = "SELL") -> DataFrame:
    """``correct`` is true when ``(change >= 0) == (signal == up_signal)``; a flat day is a rise."""
    return signals.select(
        "date", "signal", "change",
        ((F.col("change") >= 0) == (F.col("signal") == F.lit(up_signal))).alias("correct"),
    )


def hit_rate(daily: DataFrame, threshold: float = 0.5, up_signal: str = "SELL") -> DataFrame:
    """``(horizon, correct, total, accuracy)`` for the same day, next day and two days;
    ``accuracy`` is null when ``total`` is 0. Each horizon is one global aggregate."""
    tables = {"same_day": daily, "next_day": next_day_return(daily), "two_day": two_day_return(daily)}
    parts = None
    for name in HORIZONS:
        hits = label_hits(trade_signal(tables[name], threshold), up_signal)
        agg = hits.agg(
            F.count_if("correct").cast("bigint").alias("correct"), F.count(F.lit(1)).cast("bigint").alias("total")
        ).select(F.lit(name).alias("horizon"), "correct", "total")
        parts = agg if parts is None else parts.unionByName(agg)
    return parts.withColumn(
        "accuracy", F.try_divide(F.col("correct").cast("double"), F.col("total").cast("double"))
    )

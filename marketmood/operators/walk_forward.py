"""Trading on the sentiment signal with nothing but what was known at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

THRESHOLD = 0.5


def known_signals(scores: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(news_date, indicator, signal)`` of each day of ``scores`` (``date, weight``).

    The day's mean weight is placed between the least and the greatest weight seen up to that day. A day has no
    signal while all weights so far are equal."""
    daily = scores.groupBy("date").agg(F.avg("weight").alias("mean"), F.min("weight").alias("low"), F.max("weight").alias("high"))
    so_far = Window.orderBy("date")  # one row a day
    known = daily.select("date", "mean", F.min("low").over(so_far).alias("low"), F.max("high").over(so_far).alias("high")).where("high > low")
    placed = known.select(F.col("date").alias("news_date"), F.round((F.col("mean") - F.col("low")) / (F.col("high") - F.col("low")), 9).alias("indicator"))
    return placed.withColumn("signal", F.when(F.col("indicator") >= threshold, "BUY").otherwise("SELL"))


def walk_forward(scores: DataFrame, returns: DataFrame, up_signal: str = "SELL", threshold: float = THRESHOLD) -> DataFrame:
    """``(date, news_date, indicator, signal, held, change, strategy, benchmark)`` per trading day.

    ``returns`` has ``date, change`` (percent) of one instrument; a date's change is the mean of its rows, dates without any are no
    trading days. Each follows the latest signal before it, and is dropped if there is none. ``strategy`` and
    ``benchmark`` tell what one unit of money has become: held on days whose signal is ``up_signal``, or always."""
    days = returns.where("change is not null").groupBy("date").agg(F.avg(F.col("change").cast("decimal(30,12)")).cast("double").alias("change"))
    signals = known_signals(scores, threshold)
    news = F.struct("news_date", "indicator", "signal")
    # News of a day sorts after its trading day, so a day sees earlier news only.
    both = days.select("date", F.lit(0).alias("kind"), "change", F.lit(None).cast("struct<news_date:date,indicator:double,signal:string>").alias("news")).unionByName(
        signals.select(F.col("news_date").alias("date"), F.lit(1).alias("kind"), F.lit(None).cast("double").alias("change"), news.alias("news")))
    so_far = Window.orderBy("date", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    followed = both.withColumn("news", F.last("news", ignorenulls=True).over(so_far)).where("kind = 0 and news is not null").select("date", "change", "news.*")
    growth, until = 1 + F.col("change") / 100, Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = F.col("signal") == up_signal
    return followed.select(
        "date", "news_date", "indicator", "signal", held.alias("held"), "change",
        F.product(F.when(held, growth).otherwise(1.0)).over(until).alias("strategy"), F.product(growth).over(until).alias("benchmark"))

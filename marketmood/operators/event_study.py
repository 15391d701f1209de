"""How instruments move around days of unusually good or bad news."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmood.operators.sizing import broadcast_if_small


def news_events(scores: DataFrame, deviations: float = 2.0) -> DataFrame:
    """``(date, event)``: dates whose mean weight is more than ``deviations`` sample standard deviations above (good)
    or below (bad) the mean of all dates."""
    daily = scores.groupBy("date").agg(F.avg("weight").alias("indicator"))
    usual = daily.agg(F.avg("indicator").alias("m"), (deviations * F.stddev_samp("indicator")).alias("far"))
    event = F.when(F.col("indicator") > F.col("m") + F.col("far"), "good").when(F.col("indicator") < F.col("m") - F.col("far"), "bad")
    return daily.crossJoin(F.broadcast(usual)).select("date", event.alias("event")).where("event is not null")


def event_study(events: DataFrame, returns: DataFrame, around: int = 5) -> DataFrame:
    """``(symbol, event, day, n, abnormal, t_stat)``: the mean change of each instrument ``day`` trading days after an event, less its
    mean over all trading days.

    Day 0 is the first trading day on or after the event. Events without ``around`` trading days on either side are left out. Days without
    any change are no trading days; a day's change is the mean of its rows. ``t_stat`` is null for a single event or equal changes."""
    days = returns.where("change is not null").groupBy("symbol", "date").agg(F.avg(F.col("change").cast("decimal(30,12)")).cast("double").alias("change"))
    order, whole = Window.partitionBy("symbol").orderBy("date"), Window.partitionBy("symbol")  # one row a trading day
    days = days.select(
        "symbol", "date", F.row_number().over(order).alias("at"), F.lag("date").over(order).alias("before"), F.count("*").over(whole).alias("last"),
        "change", (F.col("change") - F.avg("change").over(whole)).alias("abnormal"))
    # Each trading day stands for the dates since the one before it.
    covered = days.where((F.col("at") > around) & (F.col("at") <= F.col("last") - around)).select(
        "symbol", "at", F.explode(F.sequence(F.date_add("before", 1), "date")).alias("date"))
    wanted = covered.join(broadcast_if_small(events), "date").select("symbol", "event", "at", F.explode(F.sequence(F.lit(-around), F.lit(around))).alias("day"))
    moves = wanted.withColumn("at", F.col("at") + F.col("day")).join(days.select("symbol", "at", "change", "abnormal"), ["symbol", "at"])
    spread = F.when(F.min("change") < F.max("change"), F.stddev_samp("change"))
    return moves.groupBy("symbol", "event", "day").agg(
        F.count("*").alias("n"), F.avg("abnormal").alias("abnormal"), (F.avg("abnormal") / (spread / F.sqrt(F.count("*")))).alias("t_stat"))

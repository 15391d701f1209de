"""What single words tell over time: which ones moved an outlet's sentiment, and which came before a rising market."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmood.functions.text import tokens
from marketmood.operators.corpus import latest_captures
from marketmood.operators.sentiment import BROADCAST_MAX_TOKENS, LexiconModel, logistic
from marketmood.operators.sizing import broadcast_if_small


def month_of(date) -> Column:
    return F.trunc(date, "month")


def sentiment_drivers(lines: DataFrame, raw: DataFrame, model: LexiconModel, most: int = 10) -> DataFrame:
    """``(origin, month, rank, token, contribution)``: the words that changed an outlet's mean log-odds most since the
    month before, if both months have lines.

    ``lines`` are captured lines of the stored rows ``raw``. A word contributes its weight times the change in how often it
    occurs per line; every occurrence counts. Replaced captures are dropped first, as texts take less room than their words. Lines are
    counted along with their words, as an empty one each, so texts are read and moved once."""
    words = F.concat(F.array(F.lit("")), F.coalesce(tokens("text"), F.array().cast("array<string>")))
    kept = latest_captures(lines.select("origin", month_of("date").alias("month"), "path", "captured_at", "text"), raw)
    found = kept.select("origin", "month", F.explode(words).alias("token"))
    weighted = found.join(broadcast_if_small(model.weights), "token", "left").where("weight is not null or token = ''")
    monthly = weighted.groupBy("origin", "month", "token", "weight").agg(F.count("*").alias("n"))
    n_lines = F.max(F.when(F.col("token") == "", F.col("n"))).over(Window.partitionBy("origin", "month"))
    # A month's rates count for it, and against the month after it.
    rate = F.col("n") / n_lines
    both = F.array(F.struct("month", F.col("rate")), F.struct(F.add_months("month", 1).alias("month"), (-F.col("rate")).alias("rate")))
    moves = monthly.withColumn("rate", rate).select("origin", "token", "weight", F.explode(both).alias("of")).groupBy("origin", "of.month", "token").agg(
        F.round(F.first("weight") * F.sum("of.rate"), 9).alias("contribution"), F.count("*").alias("months"))
    compared = F.max((F.col("token") == "") & (F.col("months") == 2)).over(Window.partitionBy("origin", "month"))
    order = Window.partitionBy("origin", "month").orderBy(F.desc(F.abs("contribution")), "token")
    ranked = moves.withColumn("compared", compared).where("compared and contribution <> 0").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= most).select("origin", "month", "rank", "token", "contribution")


def next_trading_days(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """``(date, trading_day, month, change, up)``: the first trading day after each calendar date that ``lines`` may have.

    ``up`` is 1 if the market rose on it, 0 if it fell, and null if it stood still. One row a calendar day, so windows are small."""
    days = returns.where("change is not null").groupBy("date").agg(F.avg(F.col("change").cast("decimal(30,12)")).cast("double").alias("change"))
    span = lines.agg(F.min("date").alias("first")).crossJoin(days.agg(F.max("date").alias("last"))).where("first <= last")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("date")).join(days.select("date", F.struct("date", "change").alias("day")), "date", "left")
    later = Window.orderBy("date").rowsBetween(1, Window.unboundedFollowing)
    following = calendar.select("date", F.first("day", ignorenulls=True).over(later).alias("next")).where("next is not null")
    change = F.col("next.change")
    return following.select(
        "date", F.col("next.date").alias("trading_day"), month_of("next.date").alias("month"), change.alias("change"),
        F.when(change > 0, 1).when(change < 0, 0).alias("up"))


def taught_lines(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """``(line, trading_day, month, change, up, words)``: the words of each of ``lines`` (``line, date, text``) with the trading day after it.

    ``calendar`` comes from ``next_trading_days``; lines without such a day are dropped."""
    return lines.join(broadcast_if_small(calendar), "date").select("line", "trading_day", "month", "change", "up", tokens("text").alias("words"))


def market_trained_scores(known: DataFrame) -> DataFrame:
    """``(date, n_lines, score, change, hit)`` per trading day: how a model learned from the market judged the day's news.

    ``known`` comes from ``taught_lines`` and is read several times. For every month a model is learned from the news of all
    trading days before it: word counts are summed by month, and running sums give all models at once. A month is left out
    while only rises or only falls came before it. ``hit`` is null on days without change."""
    ups = lambda: [F.count_if(F.col("up") == 1).alias("n1"), F.count_if(F.col("up") == 0).alias("n0")]
    counts = known.select("month", "up", F.explode("words").alias("token")).groupBy("token", "month").agg(*ups())
    rows = known.groupBy("month").agg(*ups())
    earlier = Window.partitionBy("token").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("token", "month", "n1", "n0", F.sum("n1").over(earlier).alias("b1"), F.sum("n0").over(earlier).alias("b0")).fillna(0)
    new = F.count_if((F.col("b1") + F.col("b0") == 0) & (F.col("n1") + F.col("n0") > 0)).alias("new")
    months = before.groupBy("month").agg(F.sum("n1").alias("tokens1"), F.sum("n0").alias("tokens0"), new)
    past = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    models = rows.join(months, "month", "left").fillna(0).select(
        "month", *[F.sum(c).over(past).alias(c) for c in ("n1", "n0", "tokens1", "tokens0", "new")]
    ).where("n1 > 0 and n0 > 0").withColumn("bias", F.log(F.col("n1") / F.col("n0")))
    weight = F.log((F.col("b1") + 1) / (F.col("tokens1") + F.col("new"))) - F.log((F.col("b0") + 1) / (F.col("tokens0") + F.col("new")))
    weights = before.drop("n1", "n0").where("b1 + b0 > 0").join(F.broadcast(models), "month").select("token", "month", weight.alias("weight"))
    # Lines keep their day and bias while their words are weighed, so they needn't be joined again.
    judged = known.join(F.broadcast(models.select("month", "bias")), "month")
    line = ["line", "trading_day", "change", "bias"]
    words = judged.select(*line, "month", F.explode_outer("words").alias("token"))
    scored = words.join(broadcast_if_small(weights, BROADCAST_MAX_TOKENS), ["token", "month"], "left").groupBy(*line).agg(F.sum("weight").alias("z"))
    score = F.round(F.avg(logistic(F.col("bias") + F.coalesce("z", F.lit(0.0)))), 9)
    daily = scored.groupBy(F.col("trading_day").alias("date"), "change").agg(F.count("*").alias("n_lines"), score.alias("score"))
    hit = F.when(F.col("change") != 0, (F.col("score") >= 0.5) == (F.col("change") > 0))
    return daily.select("date", "n_lines", "score", "change", hit.alias("hit"))

"""Weekly series: resampling, mean imputation and classical seasonal decomposition.

A series is ``(series_id, week_end, value)``: one row per series and week, weeks running Monday
to Sunday and carrying the Sunday's date. Windows are always partitioned by ``series_id``, so
many series are processed in parallel; one weekly series stays small (about 52 rows a year).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmood.functions.dates import week_end_sunday

SERIES_COLUMNS = ["series_id", "week_end", "value"]


def _weekly_mean(daily: DataFrame, key: str, value: str) -> DataFrame:
    return daily.groupBy(F.col(key).alias("series_id"), week_end_sunday("date").alias("week_end")).agg(
        F.avg(value).alias("value")
    )


def _all_weeks(daily: DataFrame, key: str) -> DataFrame:
    bounds = daily.groupBy(F.col(key).alias("series_id")).agg(
        week_end_sunday(F.min("date")).alias("lo"), week_end_sunday(F.max("date")).alias("hi")
    )
    return bounds.select(
        "series_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_end")
    )


def resample_weekly(daily: DataFrame, key: str = "origin", value: str = "change") -> DataFrame:
    """Weekly mean of ``value`` per ``key``, one row per week from the week of the first date to
    that of the last; a week without rows (or only null values) is null."""
    weeks = _all_weeks(daily, key)
    means = _weekly_mean(daily, key, value)
    return weeks.join(means, ["series_id", "week_end"], "left").select(*SERIES_COLUMNS)


def impute_mean(series: DataFrame) -> DataFrame:
    """Null weeks take the mean of the series' non-null weekly values (each week once)."""
    w = Window.partitionBy("series_id")
    return series.withColumn("value", F.coalesce(F.col("value"), F.avg("value").over(w))).select(*SERIES_COLUMNS)


def weekly_change_series(returns: DataFrame) -> DataFrame:
    """Per instrument: the daily calendar from its first to last quote day, days without a quote
    row counted as change 0.0 (null changes of existing rows stay null), then the weekly mean
    change, and weeks whose values are all null imputed with the series mean."""
    bounds = returns.groupBy("symbol").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = bounds.select("symbol", F.explode(F.sequence("lo", "hi")).alias("date"))
    quoted = returns.select("symbol", "date", "change", F.lit(True).alias("__quoted"))
    daily = days.join(quoted, ["symbol", "date"], "left").select(
        "symbol", "date", F.when(F.col("__quoted").isNull(), F.lit(0.0)).otherwise(F.col("change")).alias("change")
    )
    return impute_mean(resample_weekly(daily, "symbol", "change"))


def seasonal_decompose(series: DataFrame, period: int = 52) -> DataFrame:
    """Classical additive decomposition per series: ``value = trend + seasonal + residual``.

    The trend is a centred moving average (for an even period ``m``, weights 1/2 at both ends
    of ``m + 1`` points, else ``m`` equal weights), null where the window leaves the series.
    The seasonal part is the mean of ``value - trend`` per position modulo ``m``, less the mean
    of those ``m`` means. Series shorter than two full periods give no rows."""
    order = Window.partitionBy("series_id").orderBy("week_end")
    whole = Window.partitionBy("series_id")
    half = period // 2
    s = series.select(
        *SERIES_COLUMNS,
        (F.row_number().over(order) - 1).alias("i"),
        F.count(F.lit(1)).over(whole).alias("n"),
    ).where(F.col("n") >= 2 * period)
    if period % 2 == 0:
        inner = F.sum("value").over(order.rowsBetween(-(half - 1), half - 1))
        cnt = F.count("value").over(order.rowsBetween(-(half - 1), half - 1))
        edges = 0.5 * (F.lag("value", half).over(order) + F.lead("value", half).over(order))
        trend = F.when((F.col("i") >= half) & (F.col("i") < F.col("n") - half) & (cnt == period - 1),
                       (inner + edges) / period)
    else:
        inner = F.sum("value").over(order.rowsBetween(-half, half))
        cnt = F.count("value").over(order.rowsBetween(-half, half))
        trend = F.when((F.col("i") >= half) & (F.col("i") < F.col("n") - half) & (cnt == period), inner / period)
    s = s.withColumn("trend", trend).withColumn("phase", F.col("i") % period)
    phase_means = s.groupBy("series_id", "phase").agg(F.avg(F.col("value") - F.col("trend")).alias("pm"))
    centre = phase_means.groupBy("series_id").agg(F.avg("pm").alias("pm_mean"))
    seasonal = phase_means.join(centre, "series_id").select(
        "series_id", "phase", (F.col("pm") - F.col("pm_mean")).alias("seasonal")
    )
    out = s.join(seasonal, ["series_id", "phase"], "left")
    return out.select(
        *SERIES_COLUMNS, "trend", "seasonal",
        F.when(F.col("trend").isNotNull(), F.col("value") - F.col("trend") - F.col("seasonal")).alias("residual"),
    )

"""Pearson correlations of sentiment (``weight``) and market change on a panel.

Scopes: every function takes ``scope_cols`` so that one job computes many panels at once
(the pooled panel, each origin slice, each instrument). Calendars:

* ``absolute``: real dates; weeks start on Sunday and are keyed by their Sunday.
* ``yearless``: the original study's keys without the year (day of year, Sunday-week
  number), which merge years and break lags at New Year.

Calendar-day lags pair every sentiment row of day ``d`` with every change row of day ``d + L``.
Instead of materialising those pairs (their number grows with the square of the rows per day)
each side is first reduced to per-day count, sum, sum of squares, minimum and maximum; the
pair sums then follow from one join of day summaries: ``N = sum nx*ny``,
``Sx = sum sx*ny``, ``Sxx = sum sxx*ny``, ``Sxy = sum sx*sy`` (and likewise for ``y``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmood.functions.dates import epoch_day, from_epoch_day, week_of_year_yearless, week_start_sunday
from marketmood.functions.stats import pair_count, pearson, pearson_from_sums


@dataclass(frozen=True)
class Calendar:
    name: str

    def day_key(self) -> Column:
        if self.name == "absolute":
            return epoch_day("date")
        return F.dayofyear("date")

    def week_key(self) -> Column:
        if self.name == "absolute":
            return epoch_day(week_start_sunday("date"))
        return week_of_year_yearless("date")

    @property
    def week_step(self) -> int:
        return 7 if self.name == "absolute" else 1


ABSOLUTE = Calendar("absolute")
YEARLESS = Calendar("yearless")


def calendar(name: str) -> Calendar:
    if name not in ("absolute", "yearless"):
        raise ValueError(f"unknown calendar {name!r}")
    return Calendar(name)


def same_day(panel: DataFrame, scope_cols: Sequence[str] = ()) -> DataFrame:
    """``(scope..., r, n)``: correlation of weight and change over rows holding both."""
    return panel.groupBy(*scope_cols).agg(
        pearson("weight", "change").alias("r"), pair_count("weight", "change").alias("n")
    )


def weekly_means(panel: DataFrame, scope_cols: Sequence[str] = (), cal: Calendar = ABSOLUTE) -> DataFrame:
    """``(scope..., week, weight, change)``: per week, the mean of non-null weights and of
    non-null changes over rows (a day's change counts once per row carrying it)."""
    return panel.groupBy(*scope_cols, cal.week_key().alias("week")).agg(
        F.avg("weight").alias("weight"), F.avg("change").alias("change")
    )


def weekly(panel: DataFrame, scope_cols: Sequence[str] = (), cal: Calendar = ABSOLUTE) -> DataFrame:
    """``(scope..., r, n)``: correlation of weekly mean weight and weekly mean change."""
    return same_day(weekly_means(panel, scope_cols, cal), scope_cols)


def week_lag_pairs(means: DataFrame, scope_cols: Sequence[str] = (), step: int = 7) -> DataFrame:
    """Pairs of week ``w`` and week ``w + step`` (both present): ``market_leads`` pairs the
    change of ``w`` with the weight of ``w + step``; ``news_leads`` the weight of ``w`` with the
    change of ``w + step``. Columns ``(scope..., direction, week, weight, change)``."""
    a = means.select(*scope_cols, "week", F.col("weight").alias("w0"), F.col("change").alias("c0"))
    b = means.select(*scope_cols, (F.col("week") - step).alias("week"),
                     F.col("weight").alias("w1"), F.col("change").alias("c1"))
    j = a.join(b, [*scope_cols, "week"], "inner")
    market = j.select(*scope_cols, F.lit("market_leads").alias("direction"), "week",
                      F.col("w1").alias("weight"), F.col("c0").alias("change"))
    news = j.select(*scope_cols, F.lit("news_leads").alias("direction"), "week",
                    F.col("w0").alias("weight"), F.col("c1").alias("change"))
    return market.unionByName(news)


def week_lag(panel: DataFrame, scope_cols: Sequence[str] = (), cal: Calendar = ABSOLUTE) -> DataFrame:
    """``(scope..., lag, r, n)``: lag -1 is market leading by a week, lag 1 news leading."""
    pairs = week_lag_pairs(weekly_means(panel, scope_cols, cal), scope_cols, cal.week_step)
    lag = F.when(F.col("direction") == "market_leads", F.lit(-1)).otherwise(F.lit(1))
    return pairs.groupBy(*scope_cols, lag.alias("lag")).agg(
        pearson("weight", "change").alias("r"), pair_count("weight", "change").alias("n")
    )


def day_summaries(panel: DataFrame, scope_cols: Sequence[str] = (), cal: Calendar = ABSOLUTE) -> DataFrame:
    """Per scope and day key: count, sum, sum of squares, min and max of the non-null weights
    (``x``) and of the non-null changes (``y``). A partial aggregate: skewed days are
    combined inside each task before the shuffle."""
    x, y = F.col("weight"), F.col("change")
    return panel.groupBy(*scope_cols, cal.day_key().alias("k")).agg(
        F.count(x).alias("nx"), F.sum(x).alias("sx"), F.sum(x * x).alias("sxx"),
        F.min(x).alias("minx"), F.max(x).alias("maxx"),
        F.count(y).alias("ny"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy"),
        F.min(y).alias("miny"), F.max(y).alias("maxy"),
    )


def _pair_statistics(days: DataFrame, by: Sequence[str]) -> DataFrame:
    """``(by..., r, n)`` over all pairs of a day's weights with the changes beside them, from the sums of both."""
    sums = days.groupBy(*by).agg(
        F.sum(F.col("nx") * F.col("ny")).alias("n"),
        F.sum(F.col("sx") * F.col("ny")).alias("Sx"),
        F.sum(F.col("sy") * F.col("nx")).alias("Sy"),
        F.sum(F.col("sxx") * F.col("ny")).alias("Sxx"),
        F.sum(F.col("syy") * F.col("nx")).alias("Syy"),
        F.sum(F.col("sx") * F.col("sy")).alias("Sxy"),
        (F.min("minx") == F.max("maxx")).alias("xc"),
        (F.min("miny") == F.max("maxy")).alias("yc"),
    )
    r = pearson_from_sums(*[F.col(c) for c in ("n", "Sx", "Sy", "Sxx", "Syy", "Sxy", "xc", "yc")])
    return sums.select(*by, r.alias("r"), "n")


def day_lag(
    panel: DataFrame,
    lags: Sequence[int] = (1, -1, 2),
    scope_cols: Sequence[str] = (),
    cal: Calendar = ABSOLUTE,
    scopes: DataFrame | None = None,
) -> DataFrame:
    """``(scope..., lag, r, n)`` for every scope and requested lag, even without pairs.

    ``scopes`` lists the scopes to report (default: those present in the panel).
    """
    spark = panel.sparkSession
    scope_cols = list(scope_cols)
    days = day_summaries(panel, scope_cols, cal)
    xs = days.where(F.col("nx") > 0).select(*scope_cols, "k", "nx", "sx", "sxx", "minx", "maxx")
    ys = days.where(F.col("ny") > 0).select(
        *scope_cols, F.col("k").alias("ky"), "ny", "sy", "syy", "miny", "maxy"
    )
    lag_df = spark.createDataFrame([(int(v),) for v in lags], "lag int")
    shifted = xs.crossJoin(F.broadcast(lag_df)).withColumn("ky", F.col("k") + F.col("lag"))
    stats = _pair_statistics(shifted.join(ys, [*scope_cols, "ky"], "inner"), [*scope_cols, "lag"])
    if scopes is None:
        scopes = panel.select(*scope_cols).distinct() if scope_cols else None
    grid = lag_df if scopes is None else scopes.crossJoin(F.broadcast(lag_df))
    return grid.join(stats, [*scope_cols, "lag"], "left").select(
        *scope_cols, "lag", "r", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def every_instrument(scores: DataFrame, returns: DataFrame, lags: Sequence[int] = (0, 1)) -> DataFrame:
    """``(symbol, origin, lag, r, n)``: what ``day_lag`` gives for the slice of every outlet on the panel of every instrument.

    No panel is built: scores and returns are reduced to one row a day each, and only these are joined. A panel repeats
    a score for every quote of its day, and a quote for every score of the outlet; on days without any score it holds the quotes once.
    So each day's sums count that many times."""
    spark = scores.sparkSession
    lag_df = F.broadcast(spark.createDataFrame([(int(v),) for v in lags], "lag int"))
    x, y = F.col("weight"), F.col("change")
    news = scores.groupBy("origin", epoch_day("date").alias("k")).agg(
        F.count("*").alias("rows"), F.count(x).alias("nx"), F.sum(x).alias("sx"), F.sum(x * x).alias("sxx"), F.min(x).alias("minx"), F.max(x).alias("maxx"))
    market = returns.groupBy("symbol", epoch_day("date").alias("k")).agg(
        F.count("*").alias("quotes"), F.count(y).alias("ny"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy"), F.min(y).alias("miny"), F.max(y).alias("maxy"))
    later = news.select("origin", F.col("k").alias("ky"), F.col("rows").alias("times"))
    days = news.select(F.col("k").alias("ky"), F.lit(0).alias("none")).distinct()
    left = news.where("nx > 0").crossJoin(lag_df).withColumn("ky", F.col("k") + F.col("lag")).join(later, ["origin", "ky"], "left").join(days, "ky", "left")
    left = left.withColumn("times", F.coalesce("times", "none", F.lit(1))).where("times > 0")
    same_day = market.select("symbol", "k", "quotes")
    right = market.where("ny > 0").drop("quotes").withColumnRenamed("k", "ky").crossJoin(lag_df).withColumn("k", F.col("ky") - F.col("lag")).join(
        same_day, ["symbol", "k"], "left").fillna({"quotes": 1}).drop("ky")
    times = F.col("times") * F.col("quotes")
    paired = left.join(right, ["k", "lag"]).withColumns({c: F.col(c) * times for c in ("nx", "sx", "sxx")})
    stats = _pair_statistics(paired, ["symbol", "origin", "lag"])
    grid = returns.select("symbol").distinct().crossJoin(scores.select("origin").distinct()).crossJoin(lag_df)
    return grid.join(stats, ["symbol", "origin", "lag"], "left").select(
        "symbol", "origin", "lag", "r", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def day_lag_pairs(panel: DataFrame, lags: Sequence[int] = (1, -1, 2)) -> DataFrame:
    """Every row with a weight on day ``d`` paired with every row with a change on ``d + L``:
    ``(lag, date, weight, change)``, ``date`` being the news day."""
    spark = panel.sparkSession
    lag_df = F.broadcast(spark.createDataFrame([(int(v),) for v in lags], "lag int"))
    xs = panel.where(F.col("weight").isNotNull()).select(epoch_day("date").alias("k"), "weight")
    ys = panel.where(F.col("change").isNotNull()).select(epoch_day("date").alias("ky"), "change")
    shifted = xs.crossJoin(lag_df).withColumn("ky", F.col("k") + F.col("lag"))
    return shifted.join(ys, "ky", "inner").select("lag", from_epoch_day("k").alias("date"), "weight", "change")


def correlation_report(
    scoped: DataFrame, cal: Calendar = ABSOLUTE, lags: Sequence[int] = (1, -1, 2)
) -> DataFrame:
    """All report figures for every ``scope`` of a scoped panel (see ``panel.scoped_slices``):
    ``(scope, metric, lag, r, n)`` with metrics ``same_day``, ``weekly``, ``day_lag`` (per lag)
    and ``week_lag`` (-1, 1); scope ``all`` also gets ``same_day_complete``, which skips
    incomplete rows and therefore equals ``same_day``."""
    scope = ["scope"]
    same = same_day(scoped, scope).select("scope", F.lit("same_day").alias("metric"), F.lit(0).alias("lag"), "r", "n")
    complete = (
        same_day(scoped.where("scope = 'all'"), scope)  # incomplete rows don't count as pairs
        .select("scope", F.lit("same_day_complete").alias("metric"), F.lit(0).alias("lag"), "r", "n")
    )
    week = weekly(scoped, scope, cal).select("scope", F.lit("weekly").alias("metric"), F.lit(0).alias("lag"), "r", "n")
    scopes = scoped.select("scope").distinct()
    days = day_lag(scoped, lags, scope, cal, scopes).select("scope", F.lit("day_lag").alias("metric"), "lag", "r", "n")
    week_grid = scopes.crossJoin(F.broadcast(scoped.sparkSession.createDataFrame([(-1,), (1,)], "lag int")))
    weeks = (
        week_grid.join(week_lag(scoped, scope, cal), ["scope", "lag"], "left")
        .select("scope", F.lit("week_lag").alias("metric"), "lag", "r",
                F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
    )
    return same.unionByName(complete).unionByName(week).unionByName(days).unionByName(weeks).select(
        "scope", "metric", F.col("lag").cast("int"), "r", F.col("n").cast("bigint")
    )

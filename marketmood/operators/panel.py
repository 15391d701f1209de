"""The panel: normalised daily news scores aligned with daily market returns on date.

A panel row is ``(date, origin, weight, change)``. A day's market change repeats on every score
row of that day, a score row without a market row has a null change, and a market day without
any score row is one row with null origin and weight ("market-only").
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmood.functions.dates import week_of_year_yearless, week_start_sunday
from marketmood.operators.sizing import broadcast_if_small

PANEL_COLUMNS = ["date", "origin", "weight", "change"]


def news_market_panel(scores: DataFrame, market: DataFrame) -> DataFrame:
    """Full outer join on date of scores ``(origin, date, weight)`` and one instrument's
    returns ``(date, change)``."""
    s = scores.select("date", "origin", "weight")
    m = market.select("date", "change")
    return s.join(m, "date", "full").select(*PANEL_COLUMNS)


def align_panel(scores: DataFrame, market: DataFrame) -> DataFrame:
    """One panel per instrument: ``(symbol, date, origin, weight, change)``.

    The result is a full outer join on date for each instrument. It has a row per score and instrument, which only arise in the
    last join: what is shuffled before is the scores and one row per instrument and day with scores, without change if it wasn't quoted.
    """
    s = scores.select("date", "origin", "weight")
    m = market.select("symbol", "date", "change")
    wanted = s.select("date").distinct().crossJoin(broadcast_if_small(m.select("symbol").distinct()))
    # A fixed number of partitions, since small inputs make many rows here.
    n = s.sparkSession.sparkContext.defaultParallelism * 4
    days = wanted.join(m, ["symbol", "date"], "left").repartition(n, "date")
    scored = s.repartition(n, "date").join(days.hint("merge"), "date")
    market_only = m.join(wanted, ["symbol", "date"], "left_anti").select(
        "symbol", "date", F.lit(None).cast("string").alias("origin"), F.lit(None).cast("double").alias("weight"), "change")
    return scored.select("symbol", *PANEL_COLUMNS).unionByName(market_only)


def origin_slice(panel: DataFrame, origin: str) -> DataFrame:
    """Rows of ``origin`` (exact, case-sensitive) plus the market-only rows."""
    return panel.where((F.col("origin") == F.lit(origin)) | F.col("origin").isNull())


def scoped_slices(panel: DataFrame, keys: list[str] | None = None, include_all: bool = True) -> DataFrame:
    """Every origin slice of a panel at once, as rows tagged with ``scope``.

    Rows of an origin get ``scope = origin``; each market-only row is copied to every origin
    (a broadcast of the checked-size outlet list); with ``include_all`` the whole panel is
    added again under ``scope = 'all'``. ``keys`` (such as ``symbol``) keep panels apart.
    """
    keys = list(keys or [])
    own = panel.where(F.col("origin").isNotNull()).withColumn("scope", F.col("origin"))
    outlets = broadcast_if_small(own.select(*keys, F.col("origin").alias("__o")).distinct())
    market_only = panel.where(F.col("origin").isNull())
    copied = market_only.join(outlets, keys, "inner") if keys else market_only.crossJoin(outlets)
    copied = copied.withColumn("scope", F.col("__o")).drop("__o")
    parts = own.unionByName(copied)
    if include_all:
        parts = parts.unionByName(panel.withColumn("scope", F.lit("all")))
    return parts


def complete_rows(panel: DataFrame) -> DataFrame:
    """Rows with a value in every column; NaN counts as missing."""
    cond = F.lit(True)
    for c in panel.columns:
        cond = cond & F.col(c).isNotNull()
        if dict(panel.dtypes)[c] in ("double", "float"):
            cond = cond & ~F.isnan(c)
    return panel.where(cond)


def complete_calendar(panel: DataFrame) -> DataFrame:
    """Add a row with null origin, weight and change for every day missing between the
    panel's first and last dates; existing rows are kept unchanged."""
    bounds = panel.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    calendar = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("date")
    )
    missing = calendar.join(panel.select("date").distinct(), "date", "left_anti")
    empty = missing.select(
        "date", F.lit(None).cast("string").alias("origin"),
        F.lit(None).cast("double").alias("weight"), F.lit(None).cast("double").alias("change"),
    )
    return panel.select(*PANEL_COLUMNS).unionByName(empty)


def neutral_fill(panel: DataFrame, weight: float = 0.5, change: float = 0.0) -> DataFrame:
    """Null weight -> ``weight``, null change -> ``change``; origin stays as it is."""
    return panel.fillna({"weight": weight, "change": change})


class FilledPanel(NamedTuple):
    filled: DataFrame
    complete: DataFrame


def filled_daily_panel(panel: DataFrame, weight: float = 0.5, change: float = 0.0) -> FilledPanel:
    """Gap-free daily series per origin.

    An origin's series is its rows plus every market-only row relabelled with the origin; its
    calendar runs from the series' first to last date, and a day without a row gets one row
    with null values, then filled with the neutral values. ``complete`` holds the series rows
    with both values present, before filling. Columns: ``origin, date, weight, change``.
    """
    cols = ["origin", "date", "weight", "change"]
    series = scoped_slices(panel, include_all=False).select(
        F.col("scope").alias("origin"), "date", "weight", "change"
    )
    bounds = series.groupBy("origin").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    calendar = bounds.select("origin", F.explode(F.sequence("lo", "hi")).alias("date"))
    missing = calendar.join(series.select("origin", "date").distinct(), ["origin", "date"], "left_anti")
    empty = missing.select(
        "origin", "date", F.lit(None).cast("double").alias("weight"), F.lit(None).cast("double").alias("change")
    )
    filled = neutral_fill(series.unionByName(empty), weight, change).select(*cols)
    complete = complete_rows(series).select(*cols)
    return FilledPanel(filled, complete)


def calendar_keys(panel: DataFrame) -> DataFrame:
    """Add ``day_of_year``, ``week_start`` (Sunday on or before the date) and the yearless
    Sunday-week number ``week_of_year``."""
    return panel.withColumns({
        "day_of_year": F.dayofyear("date"),
        "week_start": week_start_sunday("date"),
        "week_of_year": week_of_year_yearless("date"),
    })

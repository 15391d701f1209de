"""Weekly chart tables: weekly means and one-week lead pairs, per chosen scope."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmood.functions.dates import from_epoch_day
from marketmood.operators.correlation import ABSOLUTE, week_lag_pairs, weekly_means
from marketmood.operators.panel import scoped_slices

KINDS = ("weekly", "market_leads", "news_leads")


def weekly_chart_tables(panel: DataFrame, charts: Sequence[tuple[str, str, str]] | None = None) -> DataFrame:
    """``(chart, week_start, weight, change)`` for charts given as ``(name, scope, kind)``.

    ``scope`` is ``all`` or an origin (its slice keeps market-only rows); ``kind`` is
    ``weekly`` (the week's means), ``market_leads`` (change of week ``w`` with weight of
    ``w + 7`` days) or ``news_leads`` (weight of ``w`` with change of ``w + 7``). ``week_start``
    is ``w``, the Sunday that starts the week. All scopes are computed in one pass. Without
    ``charts``, every kind is drawn for ``all`` and for each origin, named ``<scope>_<kind>``.
    """
    spark = panel.sparkSession
    scoped = scoped_slices(panel)
    if charts is None:
        kinds = spark.createDataFrame([(k,) for k in KINDS], "kind string")
        spec = scoped.select("scope").distinct().crossJoin(F.broadcast(kinds)).select(
            F.concat_ws("_", "scope", "kind").alias("chart"), "scope", "kind"
        )
    else:
        for _, _, kind in charts:
            if kind not in KINDS:
                raise ValueError(f"unknown chart kind {kind!r}")
        spec = F.broadcast(spark.createDataFrame([tuple(c) for c in charts], "chart string, scope string, kind string"))
        scoped = scoped.where(F.col("scope").isin(sorted({c[1] for c in charts})))
    means = weekly_means(scoped, ["scope"], ABSOLUTE)
    weekly = means.select("scope", F.lit("weekly").alias("kind"), "week", "weight", "change")
    leads = week_lag_pairs(means, ["scope"], ABSOLUTE.week_step).select(
        "scope", F.col("direction").alias("kind"), "week", "weight", "change"
    )
    tables = weekly.unionByName(leads)
    return tables.join(spec, ["scope", "kind"], "inner").select(
        "chart", from_epoch_day("week").alias("week_start"), "weight", "change"
    )

"""Least-squares lines of market change on sentiment, with R squared."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmood.functions.stats import pearson, varies


def linear_fit(df: DataFrame, x: str = "weight", y: str = "change", group_cols: Sequence[str] = ()) -> DataFrame:
    """``(group..., intercept, slope, r2, n)`` over rows where both ``x`` and ``y`` are present.

    ``slope = Sxy / Sxx``, ``intercept = mean y - slope * mean x``, ``r2`` the squared Pearson
    correlation; all three are null with fewer than two points or no spread in ``x``, and
    ``r2`` also when ``y`` has no spread. Built from Spark's ``regr_*`` aggregates.
    """
    xc, yc = F.col(x), F.col(y)
    ok = (F.regr_count(yc, xc) >= 2) & varies(xc, yc)
    slope = F.when(ok, F.try_divide(F.regr_sxy(yc, xc), F.regr_sxx(yc, xc)))
    intercept = F.when(ok, F.regr_avgy(yc, xc) - slope * F.regr_avgx(yc, xc))
    r = pearson(xc, yc)
    return df.groupBy(*group_cols).agg(
        intercept.alias("intercept"), slope.alias("slope"),
        F.when(ok, r * r).alias("r2"), F.regr_count(yc, xc).alias("n"),
    )

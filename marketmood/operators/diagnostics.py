"""Residual checks of fitted series models, as Spark aggregates over many series.

Output rows ``(series_id, kind, x, y)``: ``standardized`` (index, standardised residual),
``histogram`` (bin centre, density), ``density`` (grid point, Gaussian kernel density),
``normal_qq`` (normal quantile, ordered standardised residual) and ``acf`` (lag, autocorrelation).
"""

from __future__ import annotations

from statistics import NormalDist

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

BINS = 10
GRID = 50
MAX_LAG = 10


@pandas_udf(T.DoubleType())
def _normal_quantile(p: pd.Series) -> pd.Series:
    nd = NormalDist()
    return p.map(lambda v: nd.inv_cdf(v) if v is not None and 0 < v < 1 else None)


def residual_diagnostics(resid: DataFrame) -> DataFrame:
    """``resid``: ``(series_id, week_end, error)``."""
    order = Window.partitionBy("series_id").orderBy("week_end")
    whole = Window.partitionBy("series_id")
    r = resid.where(F.col("error").isNotNull()).select(
        "series_id",
        (F.row_number().over(order) - 1).alias("i"),
        ((F.col("error") - F.avg("error").over(whole)) / F.stddev_samp("error").over(whole)).alias("z"),
        F.count(F.lit(1)).over(whole).alias("n"),
    ).where(F.col("z").isNotNull())

    standardized = r.select("series_id", F.lit("standardized").alias("kind"), F.col("i").cast("double").alias("x"),
                            F.col("z").alias("y"))

    span = r.groupBy("series_id").agg(F.min("z").alias("lo"), F.max("z").alias("hi"), F.count(F.lit(1)).alias("n"),
                                      F.stddev_samp("z").alias("sd"))
    width = (F.col("hi") - F.col("lo")) / BINS
    binned = r.join(span.drop("n"), "series_id").withColumn(
        "b", F.least(F.floor((F.col("z") - F.col("lo")) / width), F.lit(BINS - 1)).cast("int")
    )
    hist = binned.groupBy("series_id", "b").agg(F.count(F.lit(1)).alias("c"))
    histogram = hist.join(span, "series_id").select(
        "series_id", F.lit("histogram").alias("kind"),
        (F.col("lo") + (F.col("b") + 0.5) * width).alias("x"),
        (F.col("c") / (F.col("n") * width)).alias("y"),
    )

    bandwidth = F.col("sd") * F.pow(F.col("n"), F.lit(-0.2))
    grid = span.select("series_id", "lo", "hi", "n", bandwidth.alias("h"),
                       F.explode(F.sequence(F.lit(0), F.lit(GRID - 1))).alias("g"))
    grid = grid.withColumn("gx", F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("g") / (GRID - 1))
    kern = grid.join(r.select("series_id", "z"), "series_id").select(
        "series_id", "g", "gx", "n", "h",
        F.exp(-0.5 * F.pow((F.col("gx") - F.col("z")) / F.col("h"), 2)) / F.sqrt(F.lit(2 * 3.141592653589793)),
    ).toDF("series_id", "g", "gx", "n", "h", "k")
    density = kern.groupBy("series_id", "g", "gx", "n", "h").agg(F.sum("k").alias("s")).select(
        "series_id", F.lit("density").alias("kind"), F.col("gx").alias("x"), (F.col("s") / (F.col("n") * F.col("h"))).alias("y")
    )

    ranked = r.select("series_id", "z", "n", F.row_number().over(Window.partitionBy("series_id").orderBy("z")).alias("k"))
    qq = ranked.select("series_id", F.lit("normal_qq").alias("kind"),
                       _normal_quantile(F.col("k") / (F.col("n") + 1)).alias("x"), F.col("z").alias("y"))

    lags = resid.sparkSession.range(1, MAX_LAG + 1).select(F.col("id").cast("int").alias("lag"))
    a = r.select("series_id", "i", "z")
    b = r.select("series_id", F.col("i").alias("j"), F.col("z").alias("z2"))
    pairs = a.crossJoin(F.broadcast(lags)).withColumn("j", F.col("i") + F.col("lag")).join(b, ["series_id", "j"])
    num = pairs.groupBy("series_id", "lag").agg(F.sum(F.col("z") * F.col("z2")).alias("num"))
    den = r.groupBy("series_id").agg(F.sum(F.col("z") * F.col("z")).alias("den"))
    acf = num.join(den, "series_id").select(
        "series_id", F.lit("acf").alias("kind"), F.col("lag").cast("double").alias("x"),
        F.try_divide(F.col("num"), F.col("den")).alias("y"),
    )
    return standardized.unionByName(histogram).unionByName(density).unionByName(qq).unionByName(acf)

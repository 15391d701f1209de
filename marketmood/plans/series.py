"""Weekly series jobs: resampling, decomposition, unit-root tests and seasonal ARIMA."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.operators import adf, diagnostics, sarima, timeseries
from marketmood.plans import inputs
from marketmood.plans.study import filled_panels

PREDICT_FROM = "2019-01-01"


def weekly_change_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each instrument's weekly mean change (Monday to Sunday weeks, mean-imputed gaps)."""
    return timeseries.weekly_change_series(inputs.market_rows(spark, tables_dir).returns)


def resample_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each origin's filled daily panel resampled to weekly mean change."""
    return timeseries.resample_weekly(filled_panels(spark, tables_dir).filled, "origin", "change")


def impute_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly mean change of each origin's complete rows, empty weeks imputed by the mean."""
    complete = filled_panels(spark, tables_dir).complete
    return timeseries.impute_mean(timeseries.resample_weekly(complete, "origin", "change"))


def seasonal_decomposition(spark: SparkSession, tables_dir: str, period: int = 52) -> DataFrame:
    return timeseries.seasonal_decompose(weekly_change_series(spark, tables_dir), period)


def adf_unit_root_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return adf.adf_test(weekly_change_series(spark, tables_dir))


def sarima_order_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 729 orders (p,d,q)(P,D,Q,7) fitted to every weekly series."""
    return sarima.order_search(weekly_change_series(spark, tables_dir))


def sarima_best_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sarima.best_order(sarima_order_search(spark, tables_dir))


def sarima_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sarima.coefficients(weekly_change_series(spark, tables_dir))


def _predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sarima.insample_predictions(weekly_change_series(spark, tables_dir))


def sarima_insample_predictions(spark: SparkSession, tables_dir: str, since: str = PREDICT_FROM) -> DataFrame:
    """One-step in-sample predictions from ``since`` on (the fit uses the whole series)."""
    return _predictions(spark, tables_dir).where(F.col("week_end") >= F.lit(since).cast("date"))


def sarima_prediction_error(spark: SparkSession, tables_dir: str, since: str = PREDICT_FROM) -> DataFrame:
    return prediction_error(sarima_insample_predictions(spark, tables_dir, since))


def prediction_error(predictions: DataFrame) -> DataFrame:
    """``(series_id, mse, rmse)`` to two places; null for series without predictions."""
    mse = F.avg(F.col("error") * F.col("error"))
    return predictions.groupBy("series_id").agg(F.round(mse, 2).alias("mse"), F.round(F.sqrt(mse), 2).alias("rmse"))


def sarima_residual_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.residual_diagnostics(_predictions(spark, tables_dir).select("series_id", "week_end", "error"))

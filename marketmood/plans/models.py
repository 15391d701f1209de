"""Clustering jobs over the panel's complete days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketmood.operators import kmeans
from marketmood.plans import inputs

# Centres used when none are given: low, middle and high normalised sentiment on a flat market.
DEFAULT_CENTRES = ((0, 0.25, 0.0), (1, 0.5, 0.0), (2, 0.75, 0.0))


def kmeans_elbow(spark: SparkSession, tables_dir: str, ks: Sequence[int] = range(1, 20)) -> DataFrame:
    return kmeans.elbow(kmeans.kmeans_points(inputs.study_panel(spark, tables_dir)), ks)


def kmeans_centres(spark: SparkSession, tables_dir: str, ks: Sequence[int] = range(2, 6)) -> DataFrame:
    return kmeans.centres(kmeans.kmeans_points(inputs.study_panel(spark, tables_dir)), ks)


def kmeans_assign_days(spark: SparkSession, tables_dir: str,
                       centres: Sequence[tuple[int, float, float]] = DEFAULT_CENTRES) -> DataFrame:
    return kmeans.assign(kmeans.kmeans_points(inputs.study_panel(spark, tables_dir)), centres)

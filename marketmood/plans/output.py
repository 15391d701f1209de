"""Where jobs store their results."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from marketmood.session import run_dir


def output_dir(spark: SparkSession, name: str, out_dir: str | None) -> str:
    """``out_dir`` when given, else a fresh folder for this run on the shared storage."""
    return out_dir.rstrip("/") if out_dir else run_dir(spark, name)


def run_folder(path: str) -> str:
    """A new folder under ``path`` for what this run writes; the last one by name is the latest."""
    return f"{path}/run-{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet in a folder of this run under ``path`` and return the stored table.

    A job can so run again into the same ``path`` without touching what an earlier run left
    there. Reading the table back cuts the lineage of everything that produced it."""
    path = run_folder(path)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)

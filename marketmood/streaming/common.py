"""Tables that a stream adds to, one folder per micro-batch.

A batch only ever writes its own folders, and reads those of earlier batches. One that runs again after a stop
replaces what it had written, so every line or page counts once wherever the stream was stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_files(spark: SparkSession, path: str, schema: str, files_per_batch: int | None) -> DataFrame:
    """Parquet files under ``path`` as a stream, in arrival order and at most ``files_per_batch`` at a time."""
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store the rows of a batch; the folder counts only once Spark has marked it as complete."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str, until: int | None = None) -> DataFrame:
    """Rows of all complete batches (up to ``until``) with the column ``batch``."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    done = hadoop.Path(f"{path}/batch=*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done) or []
    folders = [status.getPath().getParent() for status in found]
    kept = [str(f) for f in folders if until is None or int(f.getName().split("=")[1]) <= until]
    schema = f"{schema}, batch bigint"
    if not kept:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*kept)


def latest_version(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Of the rows that several batches wrote for the same ``keys``, those of the last one."""
    last = rows.groupBy(*keys).agg(F.max("batch").alias("batch"))
    return rows.join(last, [*keys, "batch"], "left_semi").drop("batch")

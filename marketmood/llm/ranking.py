"""Places of rows in the order of their group, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: ``monotonically_increasing_id`` counts the rows of a partition in its lower bits.
ROW_BITS = 33


def ranked(rows: DataFrame, group: str, order: list[str], path: str, place: str = "place", size: str = "n") -> DataFrame:
    """``rows`` with their ``place`` (from 0) in the order of their ``group``, and the group's ``size``.

    Ranges of (group, order) are sorted apart and stored at ``path``, so a group of any size is spread
    over tasks. Only the sizes of the ranges, a few rows a task, are added up by a window.
    Rows that are equal in ``order`` get consecutive places; nulls come first.
    """
    in_order = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn("_at", F.monotonically_increasing_id())
    in_order.write.parquet(path)
    stored = rows.sparkSession.read.schema(in_order.schema).parquet(path).withColumn("_part", F.shiftright("_at", ROW_BITS))
    runs = stored.groupBy(group, "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        group, "_part", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(Window.partitionBy(group)).alias(size))
    return stored.join(runs, [group, "_part"]).select(*rows.columns, (F.col("_at") + F.col("_shift")).alias(place), size)

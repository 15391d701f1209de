"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``); the component is one of its nodes.

    Each round merges every node into its smallest neighbour and contracts the edges, so the
    number of rounds grows with the logarithm of the longest path. Rounds are stored under
    ``folder``, on storage that all executors share.
    """
    spark = edges.sparkSession
    edges.select("a", "b").write.parquet(f"{folder}/edges-0")
    edges = spark.read.parquet(f"{folder}/edges-0")
    left = edges.where("a <> b")
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    turn = 0
    while not left.isEmpty():
        turn += 1
        both = left.select("a", "b").union(left.select("b", "a"))
        parent = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("from"), F.least("a", "b").alias("to"))
        parent.write.parquet(f"{folder}/parents-{turn}")
        parent = spark.read.parquet(f"{folder}/parents-{turn}")
        up = parent.select(F.col("from").alias("to"), F.col("to").alias("top"))
        parent = parent.join(up, "to").select("from", F.col("top").alias("to"))  # two steps at once
        labels.join(parent.withColumnRenamed("from", "component"), "component", "left").select(
            "node", F.coalesce("to", "component").alias("component")).write.parquet(f"{folder}/labels-{turn}")
        labels = spark.read.parquet(f"{folder}/labels-{turn}")
        left.join(parent.select(F.col("from").alias("a"), F.col("to").alias("c")), "a").join(
            parent.select(F.col("from").alias("b"), F.col("to").alias("d")), "b"
        ).where("c <> d").select(F.col("c").alias("a"), F.col("d").alias("b")).distinct().write.parquet(f"{folder}/edges-{turn}")
        left = spark.read.parquet(f"{folder}/edges-{turn}")
    return labels

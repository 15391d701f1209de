"""Exact duplicates of whole texts by deterministic block naming.

Every text is cut into fixed-size blocks of bytes. Sorting the blocks brings equal ones
together, and each distinct block gets an integer name. Adjacent names are then paired and the
distinct pairs named in the same way, until every text has one name. Two texts with the same
number of blocks are equal exactly when their names are equal; no hash decides equality.

The text is shuffled once; all later levels move a few integers per block. Blocks that occur
very often (copies of one text may be a third of a table) are named apart and spread over all
tasks, so no task receives all copies.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmood.session import run_dir

BLOCK_BYTES = 4096
#: Keys named apart: the most frequent ones, if they have so many rows. At most this many keys
#: are held by the driver or broadcast; any other key has less than 1 / FREQUENT_KEYS of all rows.
FREQUENT_KEYS = 1000
FREQUENT_ROWS = 1000
SPREAD = 4096


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical byte for byte; null counts as empty. Of equal texts the row
    with the largest id is kept; of rows that repeat both id and text, one. A null id is smaller
    than any other. Other columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    base = run_dir(spark, "exact-duplicates")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).select(
        "doc_id", F.sha2("text", 256).alias("sha"), F.col("text").cast("binary").alias("bytes"),
        F.monotonically_increasing_id().alias("row"),
    )
    blocks = F.greatest(F.lit(1), F.ceil(F.octet_length("bytes") / BLOCK_BYTES).cast("int"))
    cut = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda i: F.col("bytes").substr(i * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES)),
    )
    pieces = rows.withColumn("blocks", blocks).select(
        "row", "blocks", "doc_id", "sha", F.posexplode(cut).alias("pos", "a")
    ).select(
        "row", "blocks", "pos", "a", F.lit(None).cast("long").alias("b"),
        F.monotonically_increasing_id().alias("place"),
        F.when(F.col("pos") == 0, F.struct("doc_id", "sha")).alias("owner"),
    )
    _name(pieces).write.parquet(f"{base}/level-0")
    names = spark.read.parquet(f"{base}/level-0")
    owners = names.where("pos = 0").select("row", "blocks", "owner.*")
    longest = names.agg(F.max("blocks")).first()[0] or 1
    done = names.where("blocks = 1").select("row", "name")
    for level in range(1, math.ceil(math.log2(longest)) + 1):
        half = 2 ** (level - 1)
        pairs = names.where(F.col("blocks") > half).groupBy("row", "blocks", F.expr("pos div 2").alias("pos")).agg(
            F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("a"),
            F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))).alias("b"),
            F.min("place").alias("place"),
        )
        _name(pairs.withColumn("owner", F.lit(None).cast("int"))).drop("owner").write.parquet(f"{base}/level-{level}")
        names = spark.read.parquet(f"{base}/level-{level}")
        done = done.unionByName(names.where(F.col("blocks") <= 2 * half).select("row", "name"))
    named = owners.join(done, "row")
    groups = named.groupBy("blocks", "name").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size")
    )
    return named.join(groups, ["blocks", "name"]).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), F.col("sha").alias("text_sha256"),
    )


def _name(rows: DataFrame) -> DataFrame:
    """Replace the key ``(a, b)`` of each row by an integer ``name``, equal exactly for equal keys:
    the smallest ``place`` of any row with that key, or a negative number for frequent keys."""
    key = F.xxhash64("a", "b")
    frequent = [
        r.key for r in rows.groupBy(key.alias("key")).count().where(F.col("count") >= FREQUENT_ROWS)
        .orderBy(F.desc("count"), "key").limit(FREQUENT_KEYS).collect()
    ]
    same = Window.partitionBy("a", "b", "spread")
    if not frequent:
        rows = rows.withColumn("fixed", F.lit(None).cast("long")).withColumn("spread", F.lit(0))
    else:
        names = rows.where(key.isin(frequent)).select("a", "b").distinct().select(
            F.col("a").alias("a2"), F.col("b").alias("b2"),
            (-F.row_number().over(Window.orderBy("a", "b"))).cast("long").alias("fixed"),
        )
        rows = rows.join(F.broadcast(names), F.col("a").eqNullSafe(F.col("a2")) & F.col("b").eqNullSafe(F.col("b2")), "left")
        common = F.col("fixed").isNotNull()
        rows = rows.select(
            "row", "blocks", "pos", "place", "owner", "fixed",
            F.when(~common, F.col("a")).alias("a"), F.when(~common, F.col("b")).alias("b"),
            F.when(common, 1 + F.pmod(F.xxhash64("place"), F.lit(SPREAD))).otherwise(0).alias("spread"),
        )
    return rows.select(
        "row", "blocks", "pos", "place", "owner",
        F.coalesce("fixed", F.min("place").over(same)).alias("name"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with all its columns, without the rows that ``exact_duplicates`` doesn't keep."""
    found = exact_duplicates(docs, id_col, text_col).where("kept").select(
        F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_sha"), (F.col("group_size") > 1).alias("copies"))
    # The whole row travels as one column, so its own names clash with none of these.
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).alias("id"),
        F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("sha"))
    matched = rows.join(found, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("sha") == F.col("kept_sha")))
    repeated = matched.where("copies").dropDuplicates(["id", "sha"])
    return matched.where("not copies").unionByName(repeated).select("row.*")

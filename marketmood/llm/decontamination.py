"""Find benchmark passages in documents, word for word.

A window is a run of consecutive words of a benchmark item. A document can hold a window only if it holds every
shingle of it, so one necessary shingle is enough to look for: the one that is rarest in all documents.
These shingles are joined with those of the documents. The place of the shingle in its window then says where
the window would have to start; if it fits into the document there, the words are compared one by one.

Everything is done by Spark's own functions. Documents are never shuffled: the windows are broadcast, in
several passes if there are many of them, and only matches leave the scan.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmood.session import run_dir

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: Windows that are broadcast in one pass over the documents, some 200 bytes each.
WINDOWS_A_PASS = 200_000
#: Words of a document whose matches are put together in one group.
STRETCH = 2**16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """Runs of digits, letters and all other characters beyond ASCII; A to Z in lower case."""
    lower = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lower, SEPARATORS), "")


def _shingle(words: Column, at: Column, size: int) -> Column:
    return F.xxhash64(F.lit(size), *[F.get(words, at + i) for i in range(size)])


def item_windows(items: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    """``window, items``: each distinct run of ``window`` words, or of all words of a shorter item, and the
    ids of the items that have it."""
    words = items.select(F.col(id_col).cast("string").alias("item"), plain_words(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    runs = F.explode(F.transform(starts, lambda i: F.slice("words", i, window))).alias("window")
    return words.select("item", runs).groupBy("window").agg(F.collect_set("item").alias("items"))


def _places(docs: DataFrame, sizes: list[int]) -> DataFrame:
    """One row per word of each document with the hash of the shingle that starts there, and one before
    the first word without any (``at`` is -1), which stands for the document itself."""
    # The outer form keeps Spark from testing the words in a filter first, which would split the text twice.
    split = docs.select("doc_id", "same", "words", F.posexplode_outer(F.concat(F.array(F.lit("")), F.col("words"))).alias("pos", "_"))
    at = (F.col("pos") - 1).alias("at")
    found = split.select("doc_id", "same", "words", at)
    shingles = [F.when(F.col("at") >= 0, _shingle(F.col("words"), F.col("at"), size)) for size in sizes]
    if len(shingles) == 1:
        return found.withColumn("shingle", shingles[0])
    longer = F.when(F.col("at") >= 0, F.array(*shingles)).otherwise(F.array(F.lit(None).cast("long")))
    return found.withColumn("shingle", F.explode_outer(longer))


def contaminated_words(
    docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """One row per input row: ``doc_id, n_words, n_hit, items``.

    ``n_hit`` counts the words that lie inside any occurrence of a window, and ``items`` lists in order the ids (as
    texts) of the items whose windows occur. Null and empty texts have no words and no hits; items
    without words are never found. Items may repeat ids and texts; one without an id gives hits, but isn't listed.
    Rows that repeat an id are searched each. Other columns are ignored.
    """
    spark = docs.sparkSession
    base = run_dir(spark, "decontamination")
    windows = item_windows(items, window, item_id_col, item_text_col)
    windows.write.parquet(f"{base}/windows")
    windows = spark.read.schema(windows.schema).parquet(f"{base}/windows")
    stats = windows.agg(F.sum(1 + F.size("items")), F.collect_set(F.least(F.size("window"), F.lit(SHINGLE_WORDS)))).first()
    passes, sizes = max(1, math.ceil((stats[0] or 0) / WINDOWS_A_PASS)), sorted(stats[1]) or [SHINGLE_WORDS]
    windows = windows.withColumn("turn", F.pmod(F.xxhash64("window"), F.lit(passes)).cast("int"))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("same"), plain_words(F.col(text_col)).alias("words"))
    places = _places(texts, sizes)

    own = F.least(F.size("window"), F.lit(SHINGLE_WORDS))
    offsets = F.explode(F.sequence(F.lit(0), F.size("window") - own)).alias("offset")
    hashed = reduce(lambda rest, size: F.when(own == size, _shingle(F.col("window"), F.col("offset"), size)).otherwise(rest), sizes, F.lit(None))
    shingles = windows.select("*", offsets).withColumn("shingle", hashed)
    counts = []
    for turn in range(passes):
        known = F.broadcast(shingles.where(F.col("turn") == turn).select("shingle").distinct())
        places.select("shingle").join(known, "shingle").groupBy("shingle").count().write.parquet(f"{base}/counts/turn={turn}")
        counts.append(spark.read.schema("shingle long, count long").parquet(f"{base}/counts/turn={turn}").withColumn("turn", F.lit(turn)))
    rarity = F.struct(F.coalesce("count", F.lit(0)).alias("documents"), "offset", "shingle")
    rarest = shingles.join(reduce(DataFrame.unionByName, counts), ["turn", "shingle"], "left").groupBy("window").agg(
        F.min(rarity).alias("rarest"), F.first("items").alias("items"), F.first("turn").alias("turn"))
    # No document has a shingle that wasn't counted, so windows with such a shingle are out.
    rarest.where("rarest.documents > 0").select("window", "items", "turn", "rarest.offset", "rarest.shingle").write.parquet(f"{base}/rarest")
    rarest = spark.read.schema("window array<string>, items array<string>, turn int, offset int, shingle long").parquet(f"{base}/rarest")

    start, length = F.col("at") - F.col("offset"), F.size("window")
    fits = (start >= 0) & (start + length <= F.size("words"))
    for turn in range(passes):
        wanted = F.broadcast(rarest.where(F.col("turn") == turn).drop("turn").withColumnRenamed("shingle", "wanted"))
        same = (F.col("shingle") == F.col("wanted")) & fits & (F.slice("words", start + 1, length) == F.col("window"))
        # Each document stays as one row in the first pass, with or without matches.
        found = places.join(wanted, same, "left").where((F.col("at") == -1) & F.lit(turn == 0) | F.col("wanted").isNotNull()).select(
            "doc_id", "same", F.size("words").alias("n_words"), start.alias("first"), (start + length - 1).alias("last"), "items")
        found.write.parquet(f"{base}/found/turn={turn}")
    found = spark.read.schema(found.schema).parquet(*[f"{base}/found/turn={turn}" for turn in range(passes)])

    # Words under several windows count once. Matches are merged by stretches of a document, so a very
    # long one isn't gathered whole.
    stretches = F.array_distinct(F.array(*[F.floor(F.coalesce(c, F.lit(0)) / STRETCH) for c in ("first", "last")]))
    pieces = found.select("*", F.explode(stretches).alias("stretch"))
    begin, end = F.greatest("first", F.col("stretch") * STRETCH), F.least("last", (F.col("stretch") + 1) * STRETCH - 1)
    span = F.when(F.col("first").isNotNull(), F.struct(begin.alias("begin"), end.alias("end")))

    def cover(done: Column, span: Column) -> Column:
        new = F.greatest(span["end"] - F.greatest(span["begin"] - 1, done["end"]), F.lit(0))
        return F.struct((done["words"] + new).alias("words"), F.greatest(done["end"], span["end"]).alias("end"))

    nothing = F.struct(F.lit(0).cast("long").alias("words"), F.lit(-1).cast("long").alias("end"))
    covered = F.aggregate(F.array_sort(F.collect_set(span)), nothing, cover, lambda done: done["words"])
    merged = pieces.groupBy("doc_id", "same", "stretch").agg(
        F.first("n_words").alias("n_words"), covered.alias("n_hit"), F.flatten(F.collect_set("items")).alias("items"),
        F.count_if(F.col("first").isNull()).alias("copies"))
    result = merged.groupBy("doc_id", "same").agg(
        F.first("n_words").cast("long").alias("n_words"), F.sum("n_hit").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"), F.sum("copies").alias("copies"))
    copies = F.explode(F.sequence(F.lit(1), F.col("copies")))  # equal texts under one id were searched together
    return result.select("doc_id", "n_words", "n_hit", "items", copies.alias("_")).drop("_")

"""Mix the documents of several sources to target weights.

A low-discrepancy schedule decides which source each slot of the mix comes from: slot ``i`` takes
the golden-ratio point ``frac(i * 0.618...)`` and looks it up among the cumulative shares of the
sources, so every stretch of the mix holds every source close to its share. Each source's
documents are shuffled, laid end to end and cut into blocks of equally many words; the n-th slot of
a source gets its n-th block, starting over when all blocks are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmood.operators.sizing import broadcast_if_small
from marketmood.session import run_dir

WORDS = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCK_WORDS = 1024
GOLDEN = 0.6180339887498949
#: The table of sources (a few numbers each) is broadcast up to this many, and joined by a shuffle beyond.
MAX_SOURCES = 100_000
#: Documents of one source are numbered in so many separate ranges of their shuffle key.
RANGES = 4096


def word_count(text: Column) -> Column:
    """Number of words (runs of anything but ASCII white space); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    Sources in code-point order, null last, get ``weights`` in turn and share the total size by
    them. A target stops at ``max_repeats`` times its source's size; the excess is shared again by
    weight among the others until none is above. One row per source, so a single window is small.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("weight", F.element_at(turn, (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int")))
    # With level t, each source gets min(cap, t * weight); the sources that reach their cap are
    # those with the smallest cap / weight. Find how many do, from running sums in that order.
    ratio = F.when(F.col("source_size") > 0, max_repeats * F.col("source_size") / F.col("weight")).otherwise(0.0)
    by_ratio = Window.orderBy("ratio", F.col("source").isNull(), F.col("source").cast("binary"))
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levelled = ranked.withColumn("ratio", ratio).withColumn(
        "level",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum(F.col("source_size") * max_repeats).over(before), F.lit(0.0)))
        / F.sum("weight").over(rest),
    ).withColumn("level", F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(everything))
    return levelled.select(
        "source", "source_size",
        F.least(F.col("source_size") * F.lit(float(max_repeats)), F.coalesce(F.col("level"), F.lit(float("inf"))) * F.col("weight")).alias("target"),
    )


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights=WEIGHTS, max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS, seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Returns ``(sized, mix)``.

    ``sized``: one row per document: ``doc_id, source, size`` (words; 0 for null or empty text),
    ``source_size, target``. ``mix``: the pieces in the order of training: ``slot, source, doc_id,
    size, from_word, n_words``. A source's pieces add up to its target, rounded down; no piece is
    taken more than ``max_repeats`` times. Rows that repeat an id count as documents of their
    own. The order depends on ids and ``seed`` alone, so runs agree. Other columns are ignored.
    """
    counted = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    spark, base = docs.sparkSession, run_dir(docs.sparkSession, "mix-sources")
    counted.write.parquet(f"{base}/counted")
    counted = spark.read.parquet(f"{base}/counted")
    source_key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # joins nulls too
    keyed = counted.withColumn("key", source_key).withColumn("shuffled", F.xxhash64("doc_id", F.lit(seed), "size")).withColumn(
        "range", F.pmod(F.shiftrightunsigned("shuffled", 40), F.lit(RANGES)))
    ranges = keyed.groupBy("source", "key", "range").agg(F.sum("size").alias("range_size"))
    sizes = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    source_targets(sizes, weights, max_repeats).withColumn("key", source_key).drop("source").coalesce(1).write.parquet(f"{base}/targets")
    targets = spark.read.parquet(f"{base}/targets")
    starts = ranges.withColumn(
        "start", F.sum("range_size").over(Window.partitionBy("key").orderBy("range")) - F.col("range_size")
    ).select("key", "range", "start")
    sized = counted.withColumn("key", source_key).join(broadcast_if_small(targets, MAX_SOURCES), "key").drop("key")

    inside = Window.partitionBy("key", "range").orderBy("shuffled", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    laid = keyed.where("size > 0").withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(starts, ["key", "range"]).select(
        "key", "source", "doc_id", "size", (F.col("start") + F.col("inside")).alias("at"))
    block = F.explode(F.sequence(F.expr(f"at div {block_words}"), F.expr(f"(at + size - 1) div {block_words}")))
    pieces = laid.select("*", block.alias("block")).select(
        "key", "source", "doc_id", "size", "block",
        F.greatest(F.col("at"), F.col("block") * block_words).alias("from"),
        F.least(F.col("at") + F.col("size"), (F.col("block") + 1) * block_words).alias("to"), "at",
    )
    slots = _schedule(targets, block_words)
    start = F.col("round") * F.col("source_size")
    room = F.floor("target") - start  # words of this round that the target still holds
    mix = slots.join(pieces, ["key", "block"]).withColumn("n_words", F.least(F.col("to"), room) - F.col("from")).where("n_words > 0").select(
        "slot", "source", "doc_id", "size", (F.col("from") - F.col("at")).alias("from_word"), "n_words")
    return sized, mix


def _schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """Slots ``slot, key, round, block``: the source of each by its golden-ratio point, and the
    block by the slot's rank among those of its source. A source whose share of the points falls
    short of its blocks by a few gets the missing slots at the end."""
    # Blocks of a round, whole rounds, and blocks of the last, partial round.
    t = targets.where("target >= 1").withColumn("per_round", F.ceil(F.col("source_size") / block_words)).withColumn(
        "rounds", F.floor(F.floor("target") / F.col("source_size"))
    ).withColumn("need", F.col("rounds") * F.col("per_round") + F.ceil((F.floor("target") - F.col("rounds") * F.col("source_size")) / block_words))
    order, every = Window.orderBy("key"), Window.partitionBy()
    t = t.withColumn("total", F.sum("need").over(every)).withColumn("sources", F.count("*").over(every)).withColumn("high", F.sum("need").over(order)).withColumn("low", F.col("high") - F.col("need"))
    # The slots are dealt out in runs, each made by its own task from the run's number.
    run = 100_000
    points = t.select(F.max("total").alias("total"), F.count("*").alias("sources")).where("total > 0").select(
        "total", "sources", F.explode(F.expr(f"sequence(0, (total - 1) div {run})")).alias("run")
    ).repartition(F.col("run")).select("total", "sources", F.explode(F.expr(f"sequence(run * {run}, least((run + 1) * {run}, total) - 1)")).alias("slot")).select(
        "total", "sources", "slot", ((F.col("slot") * GOLDEN) % 1.0 * F.col("total")).alias("point"))
    # Points meet sources in bins about as many as the sources, so no point is compared with all of them.
    width = F.greatest(F.lit(1), F.expr("total div sources"))
    bins = F.explode(F.sequence(F.floor(F.col("low") / width), F.floor((F.col("high") - 1) / width))).alias("bin")
    shares = t.where("need > 0").select("key", "low", "high", bins)
    at_bin = points.withColumn("bin", F.floor(F.col("point") / width))
    dealt = at_bin.join(broadcast_if_small(shares, MAX_SOURCES), "bin").where("point >= low and point < high").select("slot", "key")
    part = dealt.withColumn("run", F.expr(f"slot div {run}"))
    before = part.groupBy("key", "run").count().withColumn(
        "before", F.sum("count").over(Window.partitionBy("key").orderBy("run")) - F.col("count"))
    ranked = part.withColumn("rank", F.row_number().over(Window.partitionBy("key", "run").orderBy("slot")) - 1).join(
        before.select("key", "run", "before"), ["key", "run"]).select("key", "slot", (F.col("rank") + F.col("before")).alias("rank"))
    given = before.groupBy("key").agg(F.sum("count").alias("given"))
    missing = t.join(given, "key", "left").withColumn("given", F.coalesce("given", F.lit(0))).where("given < need").select(
        "key", (F.col("total") + F.col("low")).alias("slot"), F.explode(F.expr("sequence(given, need - 1)")).alias("rank"))
    return ranked.unionByName(missing).join(broadcast_if_small(t.select("key", "need", "per_round", "source_size", "target"), MAX_SOURCES), "key").where("rank < need").select(
        "slot", "key", "source_size", "target",
        F.expr("rank div per_round").alias("round"), F.expr("rank % per_round").alias("block"))


def taken_words(docs: DataFrame, **options) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken``; ``taken`` counts the
    words that the mix holds of it, repeats included. Rows that repeat an id (and size and source)
    share what was taken of them evenly."""
    sized, mix = mix_sources(docs, **options)
    same = F.struct(F.coalesce("doc_id", F.lit(-1)), F.col("doc_id").isNull(), "size", F.coalesce("source", F.lit("")), F.col("source").isNull())
    taken = mix.groupBy(same.alias("row")).agg(F.sum("n_words").alias("taken"))
    copies = sized.groupBy(same.alias("row"), "doc_id", "source", "size", "source_size", "target").agg(F.count("*").alias("copies"))
    return copies.join(taken, "row", "left").withColumn("taken", F.coalesce("taken", F.lit(0))).select(
        "doc_id", "source", "size", "source_size", "target", "taken", "copies", F.explode(F.expr("sequence(1, copies)")).alias("copy")
    ).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.expr("taken div copies") + F.when(F.col("copy") <= F.expr("taken % copies"), 1).otherwise(0)).alias("taken"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """``docs`` with all columns, each whole document as often as the mix takes it.

    A document of which the last round takes a part only (at most one a source and round) counts as taken
    once more. Documents without words are never taken.
    """
    _, mix = mix_sources(docs, id_col, text_col, source_col, **options)
    source = lambda c: F.coalesce(F.concat(F.lit("="), c), F.lit(""))
    taken = mix.groupBy(F.col("doc_id").alias("id"), "size", source(F.col("source")).alias("source")).agg(F.sum("n_words").alias("taken"))
    # The whole row travels as one column, so its own names clash with none of these.
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).alias("id"), word_count(F.col(text_col)).alias("size"),
        source(F.col(source_col)).alias("source"))
    # Rows that repeat an id share what was taken of them.
    copies = sized.groupBy("id", "size", "source").agg(F.count("*").alias("copies"))

    def same(left: DataFrame, right: DataFrame) -> Column:
        return left["id"].eqNullSafe(right["id"]) & (left["size"] == right["size"]) & (left["source"] == right["source"])

    times = taken.join(copies, same(taken, copies)).select(
        taken["id"], taken["size"], taken["source"], F.ceil(F.col("taken") / F.col("copies") / taken["size"]).alias("times"))
    return sized.join(times, same(sized, times)).select("row", F.explode(F.expr("sequence(1, times)"))).select("row.*")

"""How well sentiment models tell positive from negative headlines.

The learned model is judged on headlines it hasn't seen: one model per annotator, from the rows of all others.
These models aren't fitted one by one. Each is the count of every token over all rows, less the rows with
a text that its annotator labelled, so one pass gives them all.

Tables with a row per text or word are joined by sorting: broadcasts of them would all pass through the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmood.functions.text import tokens
from marketmood.operators.sentiment import logistic
from marketmood.operators.sizing import broadcast_if_small

FITTED = "fitted"
#: Scores have nine decimals; a bucket holds those that agree in the first four, at most 100,000 distinct ones.
BUCKETS = 10_000


def supplied_scores(labelled: DataFrame, models: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``(model, score, n1, n0)``: each distinct text of ``labelled`` (``text, n1, n0``) under each supplied model."""
    weights = lexicon.select("model_id", "token", F.col("weight").cast("double")).dropDuplicates(["model_id", "token"])
    words = labelled.select("text", F.explode(tokens("text")).alias("token"))
    sums = words.join(broadcast_if_small(weights), "token").groupBy("text", "model_id").agg(F.sum("weight").alias("z"))
    every = labelled.crossJoin(broadcast_if_small(models.select("model_id", F.col("bias").cast("double"))))
    return every.join(sums.hint("merge"), ["text", "model_id"], "left").select(
        F.col("model_id").cast("string").alias("model"), logistic(F.col("bias") + F.coalesce("z", F.lit(0.0))).alias("score"), "n1", "n0")


def held_out_scores(rows: DataFrame, keep: Callable[[DataFrame, str], DataFrame] = lambda df, name: df) -> DataFrame:
    """``(model, score, n1, n0)``: the rows of each annotator under the model learned from the others.

    ``rows`` has ``annotator, text, n1, n0``, one row per annotator and text. Texts that an annotator labelled teach
    their model nothing, whoever else labelled them. An annotator whose model would lack a class is left out.
    ``keep`` may store a table that is read several times."""
    texts = rows.groupBy("text").agg(F.sum("n1").alias("n1"), F.sum("n0").alias("n0"))
    both = lambda c: [F.sum("n1").alias(f"{c}1"), F.sum("n0").alias(f"{c}0")]
    counts = texts.select("n1", "n0", F.explode(tokens("text")).alias("token")).groupBy("token").agg(*both("all"))
    total = counts.agg(F.sum("all1").alias("tokens1"), F.sum("all0").alias("tokens0"), F.count("*").alias("vocabulary")).crossJoin(
        texts.agg(*both("rows")))
    # What each annotator's model has to do without.
    seen = rows.select("annotator", "text", F.col("n1").alias("own1"), F.col("n0").alias("own0")).join(texts.hint("merge"), "text")
    seen = keep(seen.withColumn("words", tokens("text")), "seen")
    left_out = seen.select("annotator", "n1", "n0", F.explode("words").alias("token")).groupBy("annotator", "token").agg(*both("out"))
    known = keep(left_out.join(counts.hint("merge"), "token").select(
        "annotator", "token", "out1", "out0", (F.col("all1") - F.col("out1")).alias("left1"), (F.col("all0") - F.col("out0")).alias("left0")), "known")
    gone = known.groupBy("annotator").agg(
        F.sum("out1").alias("out1"), F.sum("out0").alias("out0"), F.count_if((F.col("left1") == 0) & (F.col("left0") == 0)).alias("words"))
    fewer = seen.groupBy("annotator").agg(F.sum("n1").alias("less1"), F.sum("n0").alias("less0")).join(gone, "annotator", "left").fillna(0)
    vocabulary = F.col("vocabulary") - F.col("words")
    models = keep(fewer.crossJoin(F.broadcast(total)).select(
        "annotator", (F.col("rows1") - F.col("less1")).alias("rows1"), (F.col("rows0") - F.col("less0")).alias("rows0"),
        (F.col("tokens1") - F.col("out1") + vocabulary).alias("size1"), (F.col("tokens0") - F.col("out0") + vocabulary).alias("size0"),
    ).where("rows1 > 0 and rows0 > 0").withColumn("bias", F.log(F.col("rows1") / F.col("rows0"))), "models")
    small = broadcast_if_small(models)
    weight = F.log((F.col("left1") + 1) / F.col("size1")) - F.log((F.col("left0") + 1) / F.col("size0"))
    weights = known.where("left1 + left0 > 0").join(small, "annotator").select("annotator", "token", weight.alias("weight"))
    sums = seen.select("annotator", "text", F.explode("words").alias("token")).join(weights.hint("merge"), ["annotator", "token"]).groupBy(
        "annotator", "text").agg(F.sum("weight").alias("z"))
    return seen.join(small.select("annotator", "bias"), "annotator").join(sums.hint("merge"), ["annotator", "text"], "left").select(
        F.lit(FITTED).alias("model"), logistic(F.col("bias") + F.coalesce("z", F.lit(0.0))).alias("score"),
        F.col("own1").alias("n1"), F.col("own0").alias("n0"))


def accuracy_and_auc(scored: DataFrame, names: DataFrame, keep: Callable[[DataFrame, str], DataFrame] = lambda df, name: df) -> DataFrame:
    """``(model, n, accuracy, auc)`` for each of ``names`` (``model``) from rows of ``(model, score, n1, n0)``.

    ``auc`` is the chance that a positive row scores higher than a negative one, ties counting half. It comes from the
    number of rows at each distinct score: those below are added up by buckets of scores first, so no task sorts them all."""
    at = keep(scored.groupBy("model", F.round("score", 9).alias("score")).agg(F.sum("n1").alias("n1"), F.sum("n0").alias("n0")).withColumn(
        "bucket", F.floor(F.col("score") * BUCKETS)), "scores")
    before = Window.partitionBy("model").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = at.groupBy("model", "bucket").agg(F.sum("n0").alias("n0")).select(
        "model", "bucket", F.coalesce(F.sum("n0").over(before), F.lit(0)).alias("lower"))
    inside = Window.partitionBy("model", "bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    below = at.withColumn("inside", F.coalesce(F.sum("n0").over(inside), F.lit(0))).join(buckets.hint("merge"), ["model", "bucket"])
    wins = F.sum(F.col("n1") * (F.col("lower") + F.col("inside") + F.col("n0") / 2))
    right = F.sum(F.when(F.col("score") >= 0.5, F.col("n1")).otherwise(F.col("n0")))
    n1, n0 = F.sum("n1"), F.sum("n0")
    figures = below.groupBy("model").agg(
        (n1 + n0).alias("n"), F.try_divide(right.cast("double"), n1 + n0).alias("accuracy"),
        F.try_divide(wins, n1.cast("double") * n0).alias("auc"))
    return names.join(figures, "model", "left").select("model", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "accuracy", "auc")


def evaluate_models(labels: DataFrame, models: DataFrame, lexicon: DataFrame,
                    keep: Callable[[DataFrame, str], DataFrame] = lambda df, name: df) -> DataFrame:
    """``(model, n, accuracy, auc)`` of every supplied model and of the one learned from ``labels`` (label 0 or 1).

    ``keep(table, name)`` may store tables that are read several times, so that they are worked out once."""
    is_ = lambda label, name: F.count_if(F.col("label") == label).alias(name)
    rows = labels.where(F.col("label").isin(0, 1)).groupBy("annotator", "text").agg(is_(1, "n1"), is_(0, "n0"))
    rows = keep(rows, "rows")
    texts = rows.groupBy("text").agg(F.sum("n1").alias("n1"), F.sum("n0").alias("n0"))
    names = models.select(F.col("model_id").cast("string").alias("model")).unionByName(models.sparkSession.createDataFrame([(FITTED,)], "model string"))
    return accuracy_and_auc(supplied_scores(texts, models, lexicon).unionByName(held_out_scores(rows, keep)), names, keep)

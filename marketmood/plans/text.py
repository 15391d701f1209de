"""Text jobs: the stored corpus, cleaning, lexicon scoring and daily sentiment."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.operators import corpus, panel, scores, sentiment
from marketmood.plans import inputs
from marketmood.plans.output import output_dir, run_folder, store
from marketmood.sources.corpus_store import read_stored_corpus, write_corpus as store_corpus
from marketmood.sources.score_files import read_score_file_lines, write_score_files
from marketmood.sources.tables import read_table

CHECKPOINT = "2019-07-03"
LOW = 0.1
DAILY_COLUMNS = ["origin", "date", "weight", "n_lines"]


def read_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dated corpus lines; rows whose file name gives no valid date are stored apart."""
    out = output_dir(spark, "read_corpus", out_dir)
    read = inputs.corpus_lines(spark, tables_dir)
    store(read.quarantine, f"{out}/quarantine")
    return read.lines


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.clean_lines(inputs.corpus_lines(spark, tables_dir).lines)


def clean_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned corpus renumbered from 1 per origin and day, stored partitioned by origin and day."""
    out = output_dir(spark, "clean_corpus", out_dir)
    cleaned = corpus.renumber(corpus.clean_lines(inputs.corpus_lines(spark, tables_dir).lines))
    store_corpus(cleaned, f"{out}/corpus")
    return read_stored_corpus(spark, f"{out}/corpus")


def since_checkpoint(spark: SparkSession, tables_dir: str, checkpoint: str = CHECKPOINT) -> DataFrame:
    return corpus.since_checkpoint(inputs.corpus_lines(spark, tables_dir).lines, checkpoint)


def score_lines(spark: SparkSession, tables_dir: str, model_id: int = inputs.DEFAULT_MODEL) -> DataFrame:
    """Every corpus line (uncleaned) scored by a supplied lexicon model."""
    lines = inputs.corpus_lines(spark, tables_dir).lines
    return sentiment.score_lines(lines, inputs.supplied_model(spark, tables_dir, model_id))


def filter_scores(spark: SparkSession, tables_dir: str, low: float = LOW, high: float | None = None) -> DataFrame:
    return sentiment.filter_scores(score_lines(spark, tables_dir), low, high)


def daily_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean of kept line scores over uncleaned lines (model 1, low 0.1)."""
    return daily_scores(spark, tables_dir, clean=False).select("origin", "date", "weight", "n_lines")


def daily_scores(spark: SparkSession, tables_dir: str, model_id: int = inputs.DEFAULT_MODEL,
                 clean: bool = True, low: float = LOW, lines: DataFrame | None = None,
                 model: sentiment.LexiconModel | None = None) -> DataFrame:
    """Captured lines -> (optionally) clean -> score -> drop scores below ``low`` -> daily means.

    Replaced captures are dropped after scoring, so that only scores are shuffled, never text. Lines are scored without
    their origin and date, which follow from the path and would only make these rows larger."""
    raw = read_table(spark, tables_dir, "news_lines")
    if lines is None:
        lines = corpus.captured_lines(raw)
    if clean:
        lines = corpus.clean_lines(lines)
    if model is None:
        model = inputs.supplied_model(spark, tables_dir, model_id)
    kept = sentiment.filter_scores(sentiment.score_lines(lines.drop("origin", "date"), model), low)
    return sentiment.daily_sentiment(corpus.latest_captures(kept, raw, add_day=True)).select(*DAILY_COLUMNS)


def daily_sentiment_scores(spark: SparkSession, tables_dir: str, model_id: int = inputs.DEFAULT_MODEL,
                           clean: bool = True, low: float = LOW, out_dir: str | None = None) -> DataFrame:
    """Daily sentiment per origin, stored as a table partitioned by date."""
    out = output_dir(spark, "daily_sentiment_scores", out_dir)
    return store(daily_scores(spark, tables_dir, model_id, clean, low), f"{out}/daily_scores")


# --- incremental scoring ---------------------------------------------------------------------

def append_daily_scores(batch: DataFrame, store_path: str) -> None:
    """Add a batch of daily scores to the stored table, replacing the batch's dates only.

    The table is partitioned by date and written with dynamic partition overwrite, so running
    the same batch again, or again after a stop midway, leaves each origin and day once."""
    (
        batch.select(*DAILY_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(store_path)
    )


def read_daily_store(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.schema("origin string, weight double, n_lines bigint, date date").parquet(store_path).select(
        *DAILY_COLUMNS
    )


def read_checkpoint(spark: SparkSession, store_path: str) -> str | None:
    """The last day scored into the store, or None before the first batch."""
    rows = spark.read.text(f"{store_path}_checkpoint").collect() if _exists(spark, f"{store_path}_checkpoint") else []
    return json.loads(rows[-1][0])["last_date"] if rows else None


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def write_checkpoint(spark: SparkSession, store_path: str, last_date: str) -> None:
    """Record the checkpoint in a one-line file; written only after the batch is committed."""
    body = spark.createDataFrame([(json.dumps({"last_date": last_date}),)], "value string")
    body.coalesce(1).write.mode("overwrite").text(f"{store_path}_checkpoint")


def incremental_daily_scores(spark: SparkSession, tables_dir: str, checkpoint: str | None = CHECKPOINT,
                             out_dir: str | None = None) -> DataFrame:
    """Score only the days after ``checkpoint`` and add them to the stored daily scores; returns these days.

    ``None`` goes on from the store's own checkpoint. A store without one is first given the days up to ``checkpoint``, scored in
    the same pass as those after it. Days are added by partition overwrite, so a day scored again is replaced, and only then does
    the store's checkpoint advance."""
    out = output_dir(spark, "incremental_daily_scores", out_dir)
    store_path = f"{out}/daily_scores"
    lines = corpus.captured_lines(read_table(spark, tables_dir, "news_lines"))
    model = inputs.supplied_model(spark, tables_dir)
    stored = read_checkpoint(spark, store_path)
    checkpoint = checkpoint or stored or CHECKPOINT
    if stored is None:
        scored = store(daily_scores(spark, tables_dir, lines=lines, model=model), f"{out}/all_days")
        append_daily_scores(scored.where(F.col("date") <= F.lit(checkpoint).cast("date")), store_path)
        write_checkpoint(spark, store_path, checkpoint)
        later = corpus.since_checkpoint(scored, checkpoint)
    else:
        later = daily_scores(spark, tables_dir, lines=corpus.since_checkpoint(lines, checkpoint), model=model)
    batch = store(later, f"{out}/batch")
    append_daily_scores(batch, store_path)
    last = batch.agg(F.max("date")).first()[0]
    write_checkpoint(spark, store_path, max(str(last or checkpoint), stored or ""))
    return batch


# --- stored formats --------------------------------------------------------------------------

def write_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the corpus partitioned by origin and day, rewrite the days after the checkpoint
    (replacing only those partitions) and read everything back."""
    out = output_dir(spark, "write_corpus", out_dir)
    lines = inputs.corpus_lines(spark, tables_dir).lines
    root = f"{out}/corpus"
    store_corpus(lines, root)
    store_corpus(corpus.since_checkpoint(lines, CHECKPOINT), root)
    return read_stored_corpus(spark, root)


def export_score_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily scores written in the scorer's tab-separated format and read back."""
    path = run_folder(f"{output_dir(spark, 'export_score_files', out_dir)}/weighted")
    write_score_files(daily_scores(spark, tables_dir), path)
    return read_score_file_lines(spark, path)


# --- model fitting ---------------------------------------------------------------------------

def fit_lexicon_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Naive Bayes token weights and bias from the labelled headlines, stored as a model."""
    out = output_dir(spark, "fit_lexicon_model", out_dir)
    return sentiment.model_table(_stored_model(spark, tables_dir, out))


def _stored_model(spark: SparkSession, tables_dir: str, out: str) -> sentiment.LexiconModel:
    """The model learned from the labels, from a new folder under ``out``."""
    path = run_folder(f"{out}/model")
    sentiment.save_model(sentiment.fit_lexicon_model(read_table(spark, tables_dir, "sentiment_labels")), path)
    return sentiment.load_model(spark, path)


def learned_daily_sentiment(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily sentiment of the cleaned corpus scored with a model fitted on the labels."""
    out = output_dir(spark, "learned_daily_sentiment", out_dir)
    return store(daily_scores(spark, tables_dir, model=_stored_model(spark, tables_dir, out)), f"{out}/daily_scores")


def text_to_market_panel(spark: SparkSession, tables_dir: str, model_id: int = inputs.DEFAULT_MODEL,
                         symbol: str = inputs.DEFAULT_SYMBOL, out_dir: str | None = None) -> DataFrame:
    """Raw text -> cleaned, scored daily means -> normalised -> aligned with market returns."""
    out = output_dir(spark, "text_to_market_panel", out_dir)
    daily = store(daily_scores(spark, tables_dir, model_id), f"{out}/daily_scores")
    returns = inputs.market_rows(spark, tables_dir, [symbol]).returns
    p = panel.news_market_panel(scores.normalise_scores(daily), returns)
    return store(p, f"{out}/panel")

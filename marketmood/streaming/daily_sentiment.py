"""Daily sentiment kept current while corpus lines arrive as a stream.

Every batch adds up its kept line scores by stored file and capture. The lines of a capture may arrive in
several files or batches: their sums add up. A later capture of a file replaces the earlier one (the latest
``captured_at`` wins), files captured long after their date still count, and each batch writes a new
version of the days that it touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketmood.operators.corpus import captured_lines, clean_lines
from marketmood.operators.sentiment import LexiconModel, score_lines
from marketmood.streaming.common import latest_version, read_batches, read_files, write_batch

STATE_SCHEMA = "path string, captured_at timestamp_ntz, origin string, date date, s double, n bigint"
DAILY_SCHEMA = "origin string, date date, weight double, n_lines bigint"
LINE_SCHEMA = "line_id bigint, path string, line_no int, text string, captured_at timestamp_ntz"


def capture_scores(lines: DataFrame, model: LexiconModel, low: float = 0.1) -> DataFrame:
    """Sum ``s`` and count ``n`` of the kept scores of each capture's cleaned lines, zero if none is kept.

    The lines are read once: those that cleaning drops stay as one empty row a capture, so that every capture is known."""
    scored = score_lines(clean_lines(captured_lines(lines), mark=True), model)
    score = F.when(F.col("kept") & (F.col("score") >= low), F.col("score"))
    return scored.groupBy("path", "captured_at", "origin", "date").agg(
        F.coalesce(F.sum(score), F.lit(0.0)).alias("s"), F.count(score).alias("n"))


def _update(out_dir: str, model: LexiconModel, low: float):
    state_path, daily_path = f"{out_dir}/state", f"{out_dir}/daily"

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(capture_scores(batch, model, low), state_path, batch_id)
        state = read_batches(batch.sparkSession, state_path, STATE_SCHEMA, until=batch_id)
        touched = state.where(F.col("batch") == batch_id).select("origin", "date").distinct()
        captures = state.join(touched, ["origin", "date"], "left_semi").groupBy("origin", "date", "path", "captured_at").agg(
            F.sum("s").alias("s"), F.sum("n").alias("n"))
        files = captures.groupBy("origin", "date", "path").agg(F.max_by(F.struct("s", "n"), "captured_at").alias("last"))
        write_batch(files.groupBy("origin", "date").agg(
            F.try_divide(F.sum("last.s"), F.sum("last.n").cast("double")).alias("weight"), F.sum("last.n").alias("n_lines")), daily_path, batch_id)

    return process


def start(spark: SparkSession, source_dir: str, out_dir: str, model: LexiconModel, low: float = 0.1,
          files_per_batch: int | None = 1) -> StreamingQuery:
    """Start the stream over Parquet files of line rows in ``source_dir`` (processed in
    arrival order); progress lives in ``<out_dir>/checkpoint``. Without ``files_per_batch``, all
    files that have arrived make one batch."""
    stream = read_files(spark, source_dir, LINE_SCHEMA, files_per_batch)
    return (
        stream.writeStream.foreachBatch(_update(out_dir, model, low))
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def read_daily(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current daily sentiment: ``(origin, date, weight, n_lines)`` for days with kept lines."""
    daily = latest_version(read_batches(spark, f"{out_dir}/daily", DAILY_SCHEMA), ["origin", "date"])
    return daily.where(F.col("n_lines") > 0).select("origin", "date", "weight", "n_lines")

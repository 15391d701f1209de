"""The archive headline corpus kept current while stored archive pages arrive as a stream.

Every batch stores its successful fetches with their headlines. Of several fetches of a url the latest counts; a
failed fetch is never stored, so it never removes a good page. Each batch then writes a new version of the days
that it touched, merging the editions' headlines as the batch job does. A day left without headlines
keeps one marker row (``pos = 0``), so that its old lines are replaced; ``read_corpus`` leaves markers out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketmood.operators import pages
from marketmood.streaming.common import latest_version, read_batches, read_files, write_batch

PAGE_SCHEMA = "page_id bigint, url string, fetched_at timestamp_ntz, status int, html string"
STATE_SCHEMA = (
    "url string, page_id bigint, fetched_at timestamp_ntz, origin string, edition string, "
    "heads array<struct<pos:int, text:string>>, date date"
)
CORPUS_SCHEMA = "origin string, date date, pos int, text string"


def _page_state(batch: DataFrame, editions) -> DataFrame:
    good = pages.archive_keys(batch.where((F.col("status") == 200) & F.col("html").isNotNull()))
    good = good.where(F.col("origin").isNotNull() & F.col("date").isNotNull() & F.col("edition").isin(list(editions)))
    w = Window.partitionBy("url").orderBy(F.desc("fetched_at"), F.desc("page_id"))
    latest = good.withColumn("__r", F.row_number().over(w)).where("__r = 1").drop("__r")
    heads = pages.extract_headlines(latest.select("page_id", "url", "status", "html"))
    grouped = heads.groupBy("page_id").agg(F.sort_array(F.collect_list(F.struct("pos", "text"))).alias("heads"))
    return latest.select("url", "page_id", "fetched_at", "origin", "edition", "date").join(
        grouped, "page_id", "left"
    ).select("url", "page_id", "fetched_at", "origin", "edition",
             F.coalesce("heads", F.array().cast("array<struct<pos:int,text:string>>")).alias("heads"), "date")


def _update(out_dir: str, editions):
    state_path, corpus_path = f"{out_dir}/state", f"{out_dir}/corpus"

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(_page_state(batch, editions), state_path, batch_id)
        state = read_batches(batch.sparkSession, state_path, STATE_SCHEMA, until=batch_id)
        touched = state.where(F.col("batch") == batch_id).select("origin", "date").distinct()
        fetches = state.join(touched, ["origin", "date"], "left_semi").groupBy("origin", "date", "edition", "url").agg(
            F.max_by(F.struct("page_id", "heads"), F.struct("fetched_at", "page_id")).alias("last"))
        rows = fetches.select("last.page_id", "origin", "date", "edition", F.explode("last.heads").alias("h")).select(
            "page_id", "origin", "date", "edition", "h.pos", "h.text")
        days = pages.distinct_headlines(rows, editions).select("origin", "date", "pos", "text")
        markers = touched.select("origin", "date", F.lit(0).alias("pos"), F.lit(None).cast("string").alias("text"))
        write_batch(days.unionByName(markers), corpus_path, batch_id)

    return process


def start(spark: SparkSession, source_dir: str, out_dir: str, editions=pages.EDITIONS,
          files_per_batch: int | None = 1) -> StreamingQuery:
    """Start the stream over Parquet files of archive fetches in ``source_dir``; progress lives
    in ``<out_dir>/checkpoint``. Without ``files_per_batch``, all files that have arrived make one batch."""
    stream = read_files(spark, source_dir, PAGE_SCHEMA, files_per_batch)
    return (
        stream.writeStream.foreachBatch(_update(out_dir, editions))
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def read_corpus(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current headline corpus ``(origin, date, pos, text)``."""
    corpus = latest_version(read_batches(spark, f"{out_dir}/corpus", CORPUS_SCHEMA), ["origin", "date"])
    return corpus.where(F.col("pos") > 0).select("origin", "date", "pos", "text")

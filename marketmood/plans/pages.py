"""Page jobs: front pages and archive pages turned into the daily text corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.operators import pages
from marketmood.plans.output import output_dir, store
from marketmood.sources.corpus_store import read_stored_corpus, write_corpus
from marketmood.sources.tables import read_table


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.page_text(read_table(spark, tables_dir, "front_pages"))


def front_page_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Visible lines of each origin's latest usable front page per day, stored partitioned by
    origin and day; the count of skipped (failed) fetches is stored beside it."""
    out = output_dir(spark, "front_page_corpus", out_dir)
    fp = read_table(spark, tables_dir, "front_pages")
    store(pages.failed_fetches(fp), f"{out}/fetch_counts")
    write_corpus(pages.front_page_corpus(fp), f"{out}/corpus")
    return read_stored_corpus(spark, f"{out}/corpus")


def archive_sources(archive: DataFrame) -> DataFrame:
    """The sources named in stored archive urls."""
    return pages.archive_keys(archive).where(F.col("origin").isNotNull()).select("origin").distinct()


def archive_manifest(spark: SparkSession, tables_dir: str, sources=None, start=None, end=None,
                     editions=pages.EDITIONS) -> DataFrame:
    """Wanted archive urls (default: every stored source over the stored date span)."""
    archive = read_table(spark, tables_dir, "archive_pages")
    return pages.archive_manifest(archive, sources if sources is not None else archive_sources(archive),
                                  start, end, editions)


def extract_headlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.extract_headlines(read_table(spark, tables_dir, "archive_pages"))


def distinct_headlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily headline lists from each url's latest good fetch, first of each repeat kept."""
    archive = read_table(spark, tables_dir, "archive_pages")
    latest = pages.latest_good_fetch(archive).select("page_id")
    return pages.distinct_headlines(pages.extract_headlines(archive.join(latest, "page_id", "left_semi")))


def archive_headline_corpus(spark: SparkSession, tables_dir: str, sources=None, start=None, end=None,
                            editions=pages.EDITIONS, out_dir: str | None = None) -> DataFrame:
    """Headline corpus of archive sources for a date range, stored partitioned by origin and
    day (days without headlines are not written)."""
    out = output_dir(spark, "archive_headline_corpus", out_dir)
    archive = read_table(spark, tables_dir, "archive_pages")
    manifest = pages.archive_manifest(
        archive, sources if sources is not None else archive_sources(archive), start, end, editions
    )
    write_corpus(pages.headline_corpus(archive, manifest), f"{out}/corpus")
    return read_stored_corpus(spark, f"{out}/corpus")

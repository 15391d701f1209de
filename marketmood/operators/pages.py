"""Stored web pages -> text: front-page visible text, archive manifests and headlines."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketmood.functions.text import decoded_lines, without_markup
from marketmood.operators.html_tree import archive_headlines
from marketmood.operators.numbering import number_within_groups
from marketmood.operators.sizing import broadcast_if_small

EDITIONS = ("m", "t", "n")
ARCHIVE_URL = r"^https://archivo\.(.+)\.example/ediciones/([0-9]{4})/([0-9]{2})/([0-9]{2})/([^/]+)/portada\.html$"


def usable(pages: DataFrame) -> DataFrame:
    """Fetches with status 200 and a non-empty body."""
    return pages.where((F.col("status") == 200) & F.col("html").isNotNull() & (F.length("html") > 0))


def page_text(pages: DataFrame) -> DataFrame:
    """``(page_id, pos, text)``: the visible lines of every usable page, ``pos`` from 1.

    Narrow: each page is handled inside its task by built-in regular expressions; only its
    entities pass through the Arrow-batched decoder."""
    plain = usable(pages).select("page_id", without_markup("html").alias("plain"))
    return plain.select(
        "page_id", F.posexplode(decoded_lines("plain")).alias("pos0", "text")
    ).select("page_id", (F.col("pos0") + 1).cast("int").alias("pos"), "text")


def latest_front_pages(pages: DataFrame) -> DataFrame:
    """``(page_id, origin, date)`` of the latest usable fetch per origin and UTC date; only
    ids and times are shuffled, never page bodies."""
    dated = usable(pages).select("page_id", "origin", F.to_date("fetched_at").alias("date"), "fetched_at")
    return dated.groupBy("origin", "date").agg(
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id")
    )


def front_page_corpus(pages: DataFrame) -> DataFrame:
    """``(origin, date, pos, text)``: lines of the latest usable fetch of each origin and day."""
    winners = broadcast_if_small(latest_front_pages(pages))
    text = page_text(pages.join(winners.select("page_id"), "page_id", "left_semi"))  # others aren't parsed
    return text.join(winners, "page_id", "inner").select("origin", "date", "pos", "text")


def failed_fetches(pages: DataFrame) -> DataFrame:
    """One row: how many fetches were skipped (status not 200, or no body)."""
    bad = (F.col("status") != 200) | F.col("status").isNull() | F.col("html").isNull() | (F.length("html") == 0)
    return pages.agg(F.count_if(bad).alias("skipped_pages"), F.count(F.lit(1)).alias("pages"))


# --- archive pages ---------------------------------------------------------------------------

def archive_keys(pages: DataFrame) -> DataFrame:
    """Add ``origin``, ``date`` and ``edition`` parsed from the archive url."""
    iso = F.concat_ws("-", *[F.regexp_extract("url", ARCHIVE_URL, i) for i in (2, 3, 4)])
    return pages.withColumns({
        "origin": F.when(F.col("url").rlike(ARCHIVE_URL), F.regexp_extract("url", ARCHIVE_URL, 1)),
        "date": F.try_to_date(iso, "yyyy-MM-dd"),
        "edition": F.when(F.col("url").rlike(ARCHIVE_URL), F.regexp_extract("url", ARCHIVE_URL, 5)),
    })


def archive_url(origin, date, edition):
    return F.format_string(
        "https://archivo.%s.example/ediciones/%s/%s/portada.html",
        origin, F.date_format(date, "yyyy/MM/dd"), edition,
    )


def latest_good_fetch(pages: DataFrame) -> DataFrame:
    """``(url, page_id)`` of each url's latest fetch with status 200 and a body."""
    good = pages.where((F.col("status") == 200) & F.col("html").isNotNull())
    return good.groupBy("url").agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))


def archive_manifest(
    pages: DataFrame,
    sources: DataFrame | Sequence[str],
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    editions: Sequence[str] = EDITIONS,
) -> DataFrame:
    """``(origin, date, edition, url, page_id)``: every source, day of ``[start, end]`` and
    edition, matched to its latest good fetch (null page_id when none).

    ``sources`` is a list or a one-column DataFrame of names; without ``start``/``end`` the
    range spans the dates of the stored pages. Start after end gives no rows."""
    spark = pages.sparkSession
    if not isinstance(sources, DataFrame):
        sources = spark.createDataFrame([(s,) for s in sources], "origin string")
    else:
        sources = sources.toDF("origin")
    eds = spark.createDataFrame([(e, i) for i, e in enumerate(editions)], "edition string, edition_rank int")
    if start is None or end is None:
        span = archive_keys(pages).agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
        lo = F.col("lo") if start is None else F.lit(str(start)).cast("date")
        hi = F.col("hi") if end is None else F.lit(str(end)).cast("date")
        days = span.where(lo <= hi).select(F.explode(F.sequence(lo, hi)).alias("date"))
    else:
        days = spark.range(1).where(F.lit(str(start)).cast("date") <= F.lit(str(end)).cast("date")).select(
            F.explode(F.sequence(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))).alias("date")
        )
    wanted = sources.crossJoin(days).crossJoin(F.broadcast(eds)).withColumn(
        "url", archive_url(F.col("origin"), F.col("date"), F.col("edition"))
    )
    return wanted.join(latest_good_fetch(pages), "url", "left").select(
        "origin", "date", "edition", "url", "page_id"
    )


HEADLINE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("origin", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("edition", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("text", T.StringType()),
])


def _headlines_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = {"page_id": [], "origin": [], "date": [], "edition": [], "pos": [], "text": []}
        for page_id, origin, date, edition, body in pdf[["page_id", "origin", "date", "edition", "html"]].itertuples(
            index=False
        ):
            if not isinstance(body, str):
                continue
            for i, t in enumerate(archive_headlines(body), start=1):
                out["page_id"].append(page_id)
                out["origin"].append(origin)
                out["date"].append(date)
                out["edition"].append(edition)
                out["pos"].append(i)
                out["text"].append(t)
        yield pd.DataFrame(out)


def extract_headlines(pages: DataFrame) -> DataFrame:
    """``(page_id, origin, date, edition, pos, text)`` of every fetch with status 200 and a
    body; an edition missing a required headline gives no rows. Pages are parsed inside their
    tasks (Arrow batches to Python), with no shuffle."""
    good = archive_keys(pages.where((F.col("status") == 200) & F.col("html").isNotNull()))
    return good.select("page_id", "origin", "date", "edition", "html").mapInPandas(_headlines_of, HEADLINE_SCHEMA)


def distinct_headlines(headlines: DataFrame, editions: Sequence[str] = EDITIONS) -> DataFrame:
    """``(origin, date, pos, edition, text)``: a day's headlines in edition order then position,
    keeping the first of each exact repeat within the day, renumbered from 1."""
    rank = F.array_position(F.array(*[F.lit(e) for e in editions]), F.col("edition"))
    firsts = headlines.withColumn("__rank", rank).groupBy("origin", "date", "text").agg(
        F.min(F.struct("__rank", "pos", "edition")).alias("__first")
    )
    ordered = firsts.select(
        "origin", "date", "text",
        F.col("__first.__rank").alias("__rank"), F.col("__first.pos").alias("__pos"), F.col("__first.edition").alias("edition"),
    )
    numbered = number_within_groups(ordered, ["origin", "date"], ["__rank"], ["__pos"], "pos")
    return numbered.select("origin", "date", "pos", "edition", "text")


def headline_corpus(pages: DataFrame, manifest: DataFrame) -> DataFrame:
    """``(origin, date, pos, text)`` from the manifest's matched fetches; days without any
    headline have no rows."""
    chosen = broadcast_if_small(manifest.where(F.col("page_id").isNotNull()).select("page_id").distinct())
    picked = pages.join(chosen, "page_id", "left_semi")
    return distinct_headlines(extract_headlines(picked)).select("origin", "date", "pos", "text")
